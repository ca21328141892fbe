"""Exact duplicates by composable polynomial fingerprints, settled by comparing the texts.

A text's normal form is the text without white space.  Its fingerprint is the
value of its bytes as a polynomial, modulo two primes, so the fingerprints of
neighbouring chunks combine by shifting the first by the length of the second.
Long texts are split, their chunks hashed in parallel and combined.  Texts with
equal fingerprints are then compared chunk by chunk with the one that stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import materialize
from kiln.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
#: Product of the primes 10**18 + 3 and 10**18 + 9: equal values agree modulo both.
MODULUS = (10**18 + 3) * (10**18 + 9)
#: Characters of a chunk.
CHUNK = 1 << 16
#: Parts that the copies of one text are elected in, so that no task gets all of a large group.
SPREAD = 64
#: Copies that are compared with the text that stays in one task.
COMPARED = 256


def fingerprint(data: bytes, modulus: int = MODULUS) -> int:
    """The bytes as digits of a base-256 number, modulo ``modulus``."""
    return int.from_bytes(data, "big") % modulus


def combine(first: int, second: int, second_length: int, modulus: int = MODULUS) -> int:
    """The fingerprint of two byte strings in a row, from theirs and the length of the second."""
    return (first * pow(256, second_length, modulus) + second) % modulus


def _chunks(text: Column, chunk: int) -> Column:
    """The text in pieces of ``chunk`` characters; one empty piece for an empty text."""
    last = F.greatest((F.length(text) - 1) / chunk, F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * chunk + 1, F.lit(chunk)))


def document_key() -> Column:
    """Tells documents apart where ids repeat or are missing: the id with a hash of the text."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def fingerprints(texts: DataFrame, chunk: int = CHUNK, modulus: int = MODULUS) -> DataFrame:
    """``fingerprint, n_bytes`` in place of ``normal``; equal rows may come out as one.

    ``normal`` must not be null, nor longer than ``n_chars``.

    Texts of one chunk are hashed where they are; the chunks of longer ones are
    spread over the cluster and their fingerprints combined in order.
    """
    @F.pandas_udf("struct<fingerprint: string, n_bytes: long>")
    def of_chunk(parts: pd.Series) -> pd.DataFrame:
        data = [p.encode() for p in parts]
        return pd.DataFrame({"fingerprint": [f"{fingerprint(d, modulus):x}" for d in data],
                             "n_bytes": [len(d) for d in data]})

    @F.pandas_udf("struct<fingerprint: string, n_bytes: long>")
    def of_parts(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in parts:
            rows = []
            for text in batch:
                value = length = 0
                for part in text:
                    value = combine(value, int(part["fingerprint"], 16), part["n_bytes"], modulus)
                    length += part["n_bytes"]
                rows.append((f"{value:x}", length))
            yield pd.DataFrame(rows, columns=["fingerprint", "n_bytes"])

    rest = [c for c in texts.columns if c != "normal"]
    long = F.col("n_chars") > chunk  # of the text as it came, so that only one of the passes builds its normal form
    short = texts.where(~long).select(*rest, of_chunk("normal").alias("p"))
    parts = (
        texts.where(long)
        .select(*rest, F.posexplode(_chunks(F.col("normal"), chunk)).alias("at", "part"))
        .repartition(*rest, "at")
        .select(*rest, "at", of_chunk("part").alias("p"))
        # A set, as a row that occurs twice brings each of its chunks twice.
        .groupBy(*rest).agg(F.sort_array(F.collect_set(F.struct("at", "p.fingerprint", "p.n_bytes"))).alias("parts"))
        .select(*rest, of_parts("parts").alias("p"))
    )
    return short.unionByName(parts).select(*rest, "p.*")


def deduplicate(docs: DataFrame, chunk: int = CHUNK, modulus: int = MODULUS) -> DataFrame:
    """``document, doc_id, keep_id, group_size, kept`` for every document, ``document`` being its :func:`document_key`.

    Texts are equal when they agree without white space; a null text counts as
    empty, and empty texts are equal.  Of equal texts, the one with the most
    characters stays, the smallest ``doc_id`` among ties, a missing one last.
    Rows with the same id and text are one document; rows that share an id but
    not the text are documents of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(document_key().alias("document"), "doc_id", F.length(text).alias("n_chars"),
                        F.translate(text, SPACES, "").alias("normal"))
    open_ = materialize(fingerprints(texts, chunk, modulus).distinct())
    settled = None
    while True:
        groups = _elect(open_)
        copies = materialize(groups.where("document <> keeper").select("document", "keeper", "group_size"))
        differing = materialize(_differing(texts.select("document", "normal"), copies, chunk))
        if differing.isEmpty():
            break
        # Different texts with one fingerprint: settle those equal to the keeper, and elect among the rest.
        same = materialize(open_.join(differing, "document", "left_anti"))
        done = _elect(same)
        settled = done if settled is None else settled.unionByName(done)
        open_ = materialize(open_.join(differing, "document", "left_semi"))
    result = groups if settled is None else settled.unionByName(groups)
    return result.select("document", "doc_id", "keep_id", "group_size", (F.col("document") == F.col("keeper")).alias("kept"))


def _elect(open_: DataFrame) -> DataFrame:
    """``document, doc_id, keeper, keep_id, group_size``; a group is summed up, and met by its rows, in parts."""
    text = ["fingerprint", "n_bytes"]
    open_ = open_.withColumn("part", F.pmod(F.xxhash64("document"), F.lit(SPREAD)))
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("first"), "document", "doc_id"))
    parts = open_.groupBy(*text, "part").agg(best.alias("best"), F.count("*").alias("n"))
    groups = parts.groupBy(*text).agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
    found = parts.select(*text, "part").join(groups, text).select(
        *text, "part", F.col("best.document").alias("keeper"), F.col("best.doc_id").alias("keep_id"), "group_size")
    return open_.join(found, [*text, "part"]).select("document", "doc_id", "keeper", "keep_id", "group_size")


def _differing(texts: DataFrame, copies: DataFrame, chunk: int) -> DataFrame:
    """Copies of which some chunk isn't that of the document that stays.

    The text that stays is sent once for every ``COMPARED`` of its copies.
    """
    def parts(documents: DataFrame) -> DataFrame:
        found = texts.join(documents, "document")
        return found.select(*documents.columns, F.posexplode(_chunks(F.col("normal"), chunk)).alias("at", "part"))

    group = F.pmod(F.xxhash64("document"), F.ceil(F.col("group_size") / COMPARED))
    copies = copies.select("document", "keeper", group.alias("group"))
    kept = parts(copies.select(F.col("keeper").alias("document"), "group").distinct())
    kept = kept.select(F.col("document").alias("keeper"), "group", "at", F.col("part").alias("kept_part"))
    both = parts(copies).join(kept, ["keeper", "group", "at"], "left")
    return both.where(~F.col("part").eqNullSafe(F.col("kept_part"))).select("document").distinct()


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the row that stays for its text and the digest of its normal form."""
    docs = read_table(spark, sf_dir, "documents")
    normal = F.translate(F.coalesce(F.col("text"), F.lit("")), SPACES, "")
    digests = docs.select(document_key().alias("document"), F.sha2(normal, 256).alias("text_sha256")).dropDuplicates(["document"])
    return deduplicate(docs).join(digests, "document").drop("document")
