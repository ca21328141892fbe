"""Tokenized quotations: validation against the vocabulary, next-token pairs
in padded and long form, position embeddings, first-layer attention, word
decoding, a seeded split with per-epoch batches, and token-level evaluation.

A quote is a row with its word ids in reading order.  Token 0 is a real word,
so padded sequences carry their true length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.relational import head_rows
from kiln.operators.sequences import (
    causal_attention,
    long_form,
    pad_right,
    shifted_pairs,
    sinusoidal_position,
    unknown_token_ids,
    words_of,
)
from kiln.operators.splits import assign_batches, split_random
from kiln.session import output_dir
from kiln.sources.tables import read_table

MIN_TOKENS = 2
EMBED_DIM = 8
# Stand-in token vectors: element j = ((token * (j + 1)) mod 17) / 17 - 0.5.
STAND_IN_MODULUS = 17
BATCH_SIZE, BATCH_EPOCHS, SEED = 128, (0, 1, 2), 0
FIRST_ROWS = 600
LOG_EPS = 1e-8


def check_quotes(quotes: DataFrame, vocabulary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid quotes, and the others with a reason ('too_short' or 'unknown_token')."""
    short = F.col("tokens").isNull() | (F.size("tokens") < MIN_TOKENS)
    long_enough = quotes.where(~short)
    # Written first: Spark then knows how few they are, and joins them without moving the quotes.
    found = output_dir(quotes.sparkSession, "unknown_tokens")
    unknown_token_ids(long_enough, "quote_id", "tokens", vocabulary).write.parquet(found)
    unknown = quotes.sparkSession.read.parquet(found).withColumn("_unknown", F.lit(True))
    checked = quotes.join(unknown, "quote_id", "left").withColumn(
        "reason", F.when(short, F.lit("too_short")).when(F.col("_unknown"), F.lit("unknown_token")))
    valid = checked.where(F.col("reason").isNull()).select(*quotes.columns)
    quarantine = checked.where(F.col("reason").isNotNull()).select(*quotes.columns, "reason")
    return valid, quarantine


def valid_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    quotes = read_table(spark, base_dir, "quotes")
    return check_quotes(quotes, read_table(spark, base_dir, "vocabulary"))[0]


def next_token_pairs(valid: DataFrame) -> DataFrame:
    return shifted_pairs(valid).select("quote_id", "x", "y", "length")


def token_weights(vocabulary: DataFrame) -> DataFrame:
    """weight = 1 - count / total over the given corpus counts."""
    total = vocabulary.agg(F.sum("count")).scalar()
    return vocabulary.select("token_id", "word", (1 - F.col("count") / total).alias("weight"))


def stand_in_token_vector(token: F.Column) -> list[F.Column]:
    return [((token * (j + 1)) % STAND_IN_MODULUS) / STAND_IN_MODULUS - 0.5 for j in range(EMBED_DIM)]


def position_embedding(token: F.Column, pos: F.Column) -> F.Column:
    """Stand-in token vector plus position vector."""
    return F.array(*[(a + b).cast("double") for a, b in
                     zip(stand_in_token_vector(token), sinusoidal_position(pos, EMBED_DIM))])


def quote_split_of(valid: DataFrame) -> DataFrame:
    return split_random(valid, "quote_id", seed=SEED, train_size=0.8)


# --- jobs over the tables -------------------------------------------------


def quote_ingest_validation(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the valid quotes and the quarantine with reasons; return the valid table."""
    target = output_dir(spark, "quote_ingest_validation", out)
    valid, quarantine = check_quotes(read_table(spark, base_dir, "quotes"),
                                     read_table(spark, base_dir, "vocabulary"))
    quarantine.write.mode("errorifexists").parquet(f"{target}/quarantine")
    valid.write.mode("errorifexists").parquet(f"{target}/quotes")
    return spark.read.parquet(f"{target}/quotes")


def quote_next_token_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_token_pairs(valid_quotes(spark, base_dir))


def quote_padding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pad x and y with zeros to the longest quote's token count."""
    valid = valid_quotes(spark, base_dir)
    width = valid.agg(F.max(F.size("tokens"))).scalar()
    pairs = next_token_pairs(valid).withColumn("width", width.cast("int"))
    zero = F.lit(0).cast("bigint")
    return pairs.select("quote_id", pad_right(F.col("x"), F.col("width"), zero).alias("x_padded"),
                        pad_right(F.col("y"), F.col("width"), zero).alias("y_padded"), "length", "width")


def quote_token_long_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return long_form(next_token_pairs(valid_quotes(spark, base_dir)), "quote_id")


def quote_token_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_weights(read_table(spark, base_dir, "vocabulary"))


def quote_position_embedding(spark: SparkSession, base_dir: str) -> DataFrame:
    return quote_token_long_form(spark, base_dir).select(
        "quote_id", "pos", position_embedding(F.col("token"), F.col("pos")).alias("embedding"))


def quote_attention_first_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    # Quotes that begin with the same words begin with the same weights, which are stored in less space side by side.
    pairs = next_token_pairs(valid_quotes(spark, base_dir)).sortWithinPartitions("x")
    weights = pairs.select("quote_id", F.posexplode(
        causal_attention(F.transform("x", position_embedding), EMBED_DIM)).alias("q_pos", "weights"))
    return weights.select("quote_id", "q_pos", F.posexplode("weights").alias("k_pos", "weight"))


def quote_decode_text(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = valid_quotes(spark, base_dir)
    decoded = words_of(valid, "quote_id", "tokens", read_table(spark, base_dir, "vocabulary"))
    return decoded.select("quote_id", F.concat_ws(" ", "words").alias("text"))


def quote_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return quote_split_of(valid_quotes(spark, base_dir)).select("quote_id", "split")


def quote_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    train = quote_split_of(valid_quotes(spark, base_dir)).where(F.col("split") == "train")
    return assign_batches(train, "quote_id", BATCH_SIZE, BATCH_EPOCHS, seed=SEED)


def quote_first_rows(spark: SparkSession, base_dir: str, n: int = FIRST_ROWS) -> DataFrame:
    """The ``n`` valid quotes with the smallest ids; ``n = 0`` keeps all."""
    return head_rows(valid_quotes(spark, base_dir), n, ["quote_id"]).select("quote_id", "tokens")


def quote_token_cross_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unigram stand-in: p(t) = count(t) / total, prediction the most counted token."""
    vocabulary = read_table(spark, base_dir, "vocabulary")
    total = vocabulary.agg(F.sum("count")).scalar()
    top = vocabulary.orderBy(F.col("count").desc(), "token_id").limit(1).select(
        F.col("token_id").alias("_top")).scalar()
    counts = vocabulary.select(F.col("token_id").alias("target"), (F.col("count") / total).alias("_p"))
    # Equal tokens have equal losses, so they are counted before they meet the vocabulary.
    tokens = quote_token_long_form(spark, base_dir).groupBy("target").agg(F.count("*").alias("_n")).join(
        counts, "target", "left")
    loss = -(1 - F.col("_p")) * F.log(F.col("_p") + F.lit(LOG_EPS))
    n = F.sum("_n")
    return tokens.agg(
        F.coalesce(n, F.lit(0)).alias("n_tokens"),
        F.try_divide(F.sum(loss * F.col("_n")), F.sum(F.when(loss.isNotNull(), F.col("_n")))).alias("loss"),
        F.try_divide(F.sum(F.when(F.col("target") == top, F.col("_n")).otherwise(0)).cast("double"), n).alias("accuracy"))


# --- reference SQL ---------------------------------------------------------

_VALID = """
SELECT q.* FROM quotes q
WHERE q.tokens IS NOT NULL AND len(q.tokens) >= 2
  AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(q.tokens) AS t) u
                  WHERE u.t NOT IN (SELECT token_id FROM vocabulary))
"""

QUOTE_INGEST_VALIDATION_SQL = _VALID

QUOTE_NEXT_TOKEN_PAIRS_SQL = f"""
SELECT quote_id, tokens[1:len(tokens) - 1] AS x, tokens[2:] AS y, CAST(len(tokens) - 1 AS INTEGER) AS length
FROM ({_VALID}) v
"""

QUOTE_PADDING_SQL = f"""
WITH p AS ({QUOTE_NEXT_TOKEN_PAIRS_SQL}),
w AS (SELECT CAST(max(len(tokens)) AS INTEGER) AS width FROM ({_VALID}) v)
SELECT quote_id, list_concat(x, list_transform(range(width - length), lambda i: 0::BIGINT)) AS x_padded,
  list_concat(y, list_transform(range(width - length), lambda i: 0::BIGINT)) AS y_padded, length, width
FROM p, w
"""

QUOTE_TOKEN_LONG_FORM_SQL = f"""
SELECT quote_id, CAST(i AS INTEGER) AS pos, x[i + 1] AS token, y[i + 1] AS target
FROM ({QUOTE_NEXT_TOKEN_PAIRS_SQL}) p, range(length) r(i)
"""

QUOTE_TOKEN_WEIGHTS_SQL = """
SELECT token_id, word, 1 - count / (SELECT sum(count) FROM vocabulary) AS weight FROM vocabulary
"""

QUOTE_POSITION_EMBEDDING_SQL = f"""
SELECT quote_id, pos, list_transform(range(8), lambda j:
  ((token * (j + 1)) % 17) / 17 - 0.5
  + CASE WHEN j % 2 = 0 THEN sin(pos * pow(10000, -2 * (j // 2) / 8))
         ELSE cos(pos * pow(10000, -2 * (j // 2) / 8)) END) AS embedding
FROM ({QUOTE_TOKEN_LONG_FORM_SQL}) l
"""

QUOTE_ATTENTION_FIRST_LAYER_SQL = f"""
WITH e AS ({QUOTE_POSITION_EMBEDDING_SQL}),
s AS (
  SELECT a.quote_id, a.pos AS q_pos, b.pos AS k_pos,
    list_sum(list_transform(range(8), lambda j: a.embedding[j + 1] * b.embedding[j + 1])) / sqrt(8) AS s
  FROM e a JOIN e b ON a.quote_id = b.quote_id AND b.pos <= a.pos
),
m AS (SELECT *, exp(s - max(s) OVER (PARTITION BY quote_id, q_pos)) AS e FROM s)
SELECT quote_id, CAST(q_pos AS INTEGER) AS q_pos, CAST(k_pos AS INTEGER) AS k_pos,
  e / sum(e) OVER (PARTITION BY quote_id, q_pos) AS weight
FROM m
"""

QUOTE_DECODE_TEXT_SQL = f"""
SELECT v.quote_id, string_agg(voc.word, ' ' ORDER BY u.i) AS text
FROM ({_VALID}) v, LATERAL (SELECT unnest(v.tokens) AS t, unnest(range(len(v.tokens))) AS i) u
JOIN vocabulary voc ON voc.token_id = u.t
GROUP BY v.quote_id
"""

QUOTE_SPLIT_SQL = f"""
WITH r AS (
  SELECT quote_id, row_number() OVER (ORDER BY md5('0:' || CAST(quote_id AS VARCHAR)), quote_id) AS rn,
         count(*) OVER () AS n
  FROM ({_VALID}) v
)
SELECT quote_id, CASE WHEN rn <= floor(n * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split FROM r
"""

QUOTE_BATCHES_SQL = f"""
WITH t AS (SELECT quote_id FROM ({QUOTE_SPLIT_SQL}) s WHERE split = 'train'),
r AS (
  SELECT e.epoch, quote_id, row_number() OVER (PARTITION BY e.epoch
    ORDER BY md5('0:' || CAST(e.epoch AS VARCHAR) || ':' || CAST(quote_id AS VARCHAR)), quote_id) - 1 AS r
  FROM t, (VALUES (0), (1), (2)) e(epoch)
)
SELECT CAST(epoch AS INTEGER) AS epoch, quote_id, CAST(floor(r / 128) AS INTEGER) AS batch_id FROM r
"""

QUOTE_FIRST_ROWS_SQL = f"SELECT quote_id, tokens FROM ({_VALID}) v ORDER BY quote_id LIMIT 600"

QUOTE_TOKEN_CROSS_ENTROPY_SQL = f"""
WITH l AS ({QUOTE_TOKEN_LONG_FORM_SQL}),
tot AS (SELECT sum(count) AS total FROM vocabulary),
top AS (SELECT token_id AS top FROM vocabulary ORDER BY count DESC, token_id LIMIT 1),
p AS (SELECT l.target, v.count / tot.total AS p FROM l JOIN vocabulary v ON v.token_id = l.target, tot)
SELECT count(*) AS n_tokens, -avg((1 - p) * ln(p + 1e-8)) AS loss,
  avg(CASE WHEN target = (SELECT top FROM top) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p
"""
