"""Token-sequence tables: one row per sequence with its token ids as an array.

Shifting, padding and position vectors are array expressions.  Lookups
against a vocabulary either hold it in every task as an array indexed by
token id, when a first pass shows its ids are dense and few enough, or join
the exploded tokens with it.
Attention pairs every position of a sequence with those before it inside the
sequence's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.arrays import let, spread

# Vocabularies up to this many rows may be held in every task.
MAX_MAP_ROWS = 200_000


def shifted_pairs(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Add ``x`` (all but the last token), ``y`` (all but the first) and ``length``."""
    n = F.size(tokens)
    return df.withColumns({
        "x": F.slice(tokens, 1, n - 1),
        "y": F.slice(tokens, 2, n - 1),
        "length": (n - 1).cast("int"),
    })


def pad_right(values: Column, width: Column, pad: Column) -> Column:
    """``values`` followed by ``pad`` up to ``width`` elements."""
    return F.concat(values, F.array_repeat(pad, (width - F.size(values)).cast("int")))


def long_form(pairs: DataFrame, key: str) -> DataFrame:
    """One row per position of ``x``: ``key, pos, token, target``."""
    exploded = pairs.select(key, F.posexplode(F.arrays_zip("x", "y")).alias("pos", "_xy"))
    return exploded.select(key, F.col("pos").cast("int"), F.col("_xy.x").alias("token"),
                           F.col("_xy.y").alias("target"))


def sinusoidal_position(pos: Column, d: int) -> list[Column]:
    """Element 2i = sin(pos * 10000^(-2i/d)), element 2i + 1 the cosine."""
    out = []
    for e in range(d):
        i = e // 2
        angle = pos.cast("double") * F.lit(10000.0 ** (-2.0 * i / d))
        out.append(F.sin(angle) if e % 2 == 0 else F.cos(angle))
    return out


def dot(a: Column, b: Column, width: int) -> Column:
    """Dot product of two arrays of a known width, as plain compiled arithmetic."""
    return sum((a[i] * b[i] for i in range(1, width)), a[0] * b[0])


def causal_attention(vectors: Column, width: int) -> Column:
    """For each position of an array of vectors, its weights over itself and earlier positions.

    score = q . k / sqrt(width) with identity projections; the softmax runs over
    the keys of one query.  Everything happens inside the row.
    """
    def weights(all_: Column) -> Column:
        def over_keys(q: Column, at: Column) -> Column:
            scores = F.transform(F.slice(all_, 1, at + 1), lambda k: dot(q, k, width) / F.lit(float(width) ** 0.5))
            powers = let(scores, lambda s: F.zip_with(s, spread(F.array_max(s), s), lambda x, m: F.exp(x - m)))
            return let(powers, lambda e: F.zip_with(
                e, spread(F.aggregate(e, F.lit(0.0), lambda total, x: total + x), e), lambda x, total: x / total))

        return F.transform(all_, over_keys)

    return let(vectors, weights)


def dense_vocabulary(vocabulary: DataFrame, key: str, value: str) -> Column | None:
    """The vocabulary values as one array indexed by key, or None.

    Only a vocabulary whose keys are exactly 0..n-1 with n at most
    ``MAX_MAP_ROWS`` qualifies; each task then reads a token's value by
    position.  Any other vocabulary is joined instead.
    """
    shape = vocabulary.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"),
                           F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if not (0 < shape.n <= MAX_MAP_ROWS and shape.d == shape.n and shape.lo == 0
            and shape.hi == shape.n - 1):
        return None
    ordered = F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).alias("v"))))
    return vocabulary.agg(F.transform(ordered, lambda s: s["v"])).scalar()


def unknown_token_ids(df: DataFrame, id_col: str, tokens: str, vocabulary: DataFrame,
                      vocab_key: str = "token_id") -> DataFrame:
    """Ids of the rows holding a token that is not a vocabulary key.

    The exploded tokens are anti-joined with the vocabulary keys; only the
    rare rows with an unknown token leave the map side.
    """
    exploded = df.select(id_col, F.explode(tokens).alias("_t"))
    keys = vocabulary.select(F.col(vocab_key).alias("_t"))
    return exploded.join(keys, "_t", "left_anti").select(id_col).distinct()


def words_of(df: DataFrame, id_col: str, tokens: str, vocabulary: DataFrame,
             key: str = "token_id", value: str = "word", out: str = "words") -> DataFrame:
    """Add ``out``: the vocabulary value of each token, in token order."""
    table = dense_vocabulary(vocabulary, key, value)
    if table is not None:
        held = df.withColumn("_vocab", table)
        return held.withColumn(out, F.transform(
            tokens, lambda t: F.try_element_at(F.col("_vocab"), (t + 1).cast("int")))).drop("_vocab")
    exploded = df.select(id_col, F.posexplode(tokens).alias("_pos", "_t"))
    looked = exploded.join(vocabulary.select(F.col(key).alias("_t"), F.col(value).alias("_w")), "_t", "left")
    regrouped = looked.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_w"))).alias("_pw"))
    return df.join(regrouped.select(id_col, F.transform("_pw", lambda s: s["_w"]).alias(out)),
                   id_col, "left")
