"""Sequence operators on small made-up token tables."""

from pyspark.sql import functions as F

from kiln.operators.sequences import causal_attention, long_form, shifted_pairs, sinusoidal_position, words_of
from kiln.plans import quotes


def test_position_vector_worked_case(spark):
    df = spark.createDataFrame([(1,)], "pos int")
    (row,) = df.select(F.array(*sinusoidal_position(F.col("pos"), 4)).alias("v")).collect()
    assert [round(v, 6) for v in row.v] == [0.841471, 0.540302, 0.01, 0.99995]


def test_attention_laws(spark):
    df = spark.createDataFrame([(1, [5, 0, 7, 7, 2]), (2, [3, 4])], "quote_id bigint, tokens array<bigint>")
    vectors = F.transform("x", quotes.position_embedding)
    w = (shifted_pairs(df).select("quote_id", F.posexplode(causal_attention(vectors, quotes.EMBED_DIM)).alias("q_pos", "w"))
         .select("quote_id", "q_pos", F.posexplode("w").alias("k_pos", "weight")))
    rows = w.collect()
    assert all(r.k_pos <= r.q_pos for r in rows)
    sums = {}
    for r in rows:
        sums[(r.quote_id, r.q_pos)] = sums.get((r.quote_id, r.q_pos), 0.0) + r.weight
    assert all(abs(s - 1.0) < 1e-12 for s in sums.values())
    assert {(r.quote_id, r.q_pos, r.k_pos): r.weight for r in rows}[(1, 0, 0)] == 1.0
    assert len(rows) == 4 * 5 // 2 + 1


def test_long_form_round_trip_and_token_zero(spark):
    df = spark.createDataFrame([(1, [0, 0, 3]), (2, [9, 0])], "quote_id bigint, tokens array<bigint>")
    pairs = shifted_pairs(df)
    lf = long_form(pairs, "quote_id")
    back = lf.groupBy("quote_id").agg(F.array_sort(F.collect_list(F.struct("pos", "token", "target"))).alias("s"))
    got = {r.quote_id: ([t.token for t in r.s], [t.target for t in r.s]) for r in back.collect()}
    assert got == {1: ([0, 0], [0, 3]), 2: ([9], [0])}


def test_validation_reasons(spark):
    q = spark.createDataFrame([(1, "a", None, [0, 1]), (2, "a", "c", [1]), (3, "a", "c", [0, 99]),
                               (4, "a", "c", [])],
                              "quote_id bigint, author string, category string, tokens array<bigint>")
    v = spark.createDataFrame([(0, "the", 5), (1, ".", 2)], "token_id bigint, word string, count bigint")
    valid, bad = quotes.check_quotes(q, v)
    assert [r.quote_id for r in valid.collect()] == [1]
    assert {r.quote_id: r.reason for r in bad.collect()} == {2: "too_short", 3: "unknown_token",
                                                            4: "too_short"}
    decoded = words_of(valid, "quote_id", "tokens", v).select(F.concat_ws(" ", "words").alias("t"))
    assert decoded.first().t == "the ."


def test_validation_does_not_shuffle_the_quotes(spark, sf_small, capsys):
    quotes.valid_quotes(spark, sf_small).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_decoding_with_sparse_ids_joins(spark):
    q = spark.createDataFrame([(1, [5, 0, 5]), (2, [0])], "quote_id bigint, tokens array<bigint>")
    v = spark.createDataFrame([(0, "a", 1), (5, "b", 1)], "token_id bigint, word string, count bigint")
    got = {r.quote_id: r.w for r in words_of(q, "quote_id", "tokens", v).select(
        "quote_id", F.concat_ws(" ", "words").alias("w")).collect()}
    assert got == {1: "b a b", 2: "a"}
