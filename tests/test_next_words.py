"""The next-word model on small made-up quotes, and against SQL."""

import pytest

from kiln.plans import next_words
from tests.oracle import assert_matches_sql


def quotes(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "quote_id bigint, tokens array<bigint>")


def test_longest_known_context_decides(spark):
    counts = next_words.count_followers(next_words.word_steps(quotes(spark, [[1, 2, 3], [1, 2, 3], [1, 2, 4], [5, 2, 4], [6, 2, 4], [0, 0], [7], None])))
    model = next_words.choose_followers(counts)
    steps = next_words.word_steps(quotes(spark, [[1, 2, 9], [8, 2, 9], [9, 9]]))
    got = {(r["quote_id"], r["pos"]): (r["target"], r["context"], r["prediction"]) for r in next_words.predict_next(steps, model).collect()}
    # 2 follows other words five times, more often than any other.
    assert got == {(0, 0): (2, 1, 2), (0, 1): (9, 2, 3), (1, 0): (2, 0, 2), (1, 1): (9, 1, 4), (2, 0): (9, 0, 2)}


def test_nothing_to_learn_from(spark):
    model = next_words.choose_followers(next_words.count_followers(next_words.word_steps(quotes(spark, [[1]]))))
    (row,) = next_words.predict_next(next_words.word_steps(quotes(spark, [[1, 2]])), model).collect()
    assert tuple(row) == (0, 0, 2, 0, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predictions_match_sql(spark, data_root, scratch_dir, folder):
    got = next_words.quote_next_word_model(spark, f"{data_root}/{folder}", out=scratch_dir)
    assert_matches_sql(got, next_words.QUOTE_NEXT_WORD_MODEL_SQL, f"{data_root}/{folder}", ["quotes", "vocabulary"])
    assert spark.read.parquet(f"{scratch_dir}/accuracy").selectExpr("sum(n)").first()[0] == got.count()
