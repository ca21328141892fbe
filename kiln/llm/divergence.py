"""How far the sources of each language differ in their words.

Each task folds whole documents into stripes: for a term, the number of
documents that hold it and its occurrences by source.  Stripes leave the task
when it holds many, and those of one term are merged.  The merged stripes of
frequent terms then give every divergence in one more pass.

A source's share ``p`` of a term is smoothed and counted in whole billionths;
two shares diverge by ``(p - q)^2 / (p + q)``, rounded down.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import output_dir
from kiln.sources.tables import read_table

#: Stripes a task holds before it passes them on.
HELD_STRIPES = 200_000
#: Numbers worked on at a time.
BLOCK = 1 << 20
#: A-Z to lower case and any other ASCII character that is no letter to a space.
_LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))

_SCORES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()),
                     ("value", pa.int64())])
_SCORES_SQL = "lang string, source string, part string, item string, value long"

#: Term to its number of documents and its occurrences by source.
Stripes = dict[bytes, list]


def terms(text: str) -> list[bytes]:
    """Runs of letters, A-Z in lower case; every character beyond ASCII is a letter."""
    return text.encode().translate(_LETTERS).split()


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of all documents of a task."""
    stripes: dict[str, Stripes] = {}
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            of_lang = stripes.setdefault(lang, {})
            for term, n in Counter(terms(text)).items():
                stripe = of_lang.get(term)
                if stripe is None:
                    of_lang[term] = [1, {source: n}]
                else:
                    stripe[0] += 1
                    counts = stripe[1]
                    counts[source] = counts.get(source, 0) + n
            if sum(map(len, stripes.values())) > HELD_STRIPES:
                yield from map(_striped, stripes.items())
                stripes.clear()
    yield from map(_striped, stripes.items())


def _striped(stripes: tuple[str, Stripes]) -> pa.RecordBatch:
    lang, of_lang = stripes
    counts = [counts for _, counts in of_lang.values()]
    ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array([lang], pa.string()).take(pa.array(np.zeros(len(of_lang), np.int32))),
        pa.array(list(of_lang), pa.binary()),
        pa.array([n for n, _ in of_lang.values()], pa.int64()),
        pa.MapArray.from_arrays(ends, pa.array(list(chain.from_iterable(counts)), pa.string()),
                                pa.array([n for c in counts for n in c.values()], pa.int64())),
    ], names=["lang", "term", "n_docs", "counts"])


def merged_stripes(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, term, n_docs, counts`` of terms in at least ``min_docs`` documents of a language."""
    stripes = docs.select("lang", "source", "text").mapInArrow(
        _fold, "lang string, term binary, n_docs long, counts map<string, long>").repartition("lang", "term")
    # One row for each source of a stripe; the first one brings the stripe's documents.
    rows = stripes.select("lang", "term", "n_docs", F.posexplode("counts").alias("nth", "source", "n"))
    sums = rows.groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("nth") == 0, F.col("n_docs")).otherwise(0)).alias("n_docs"))
    merged = sums.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"))
    return merged.where(F.col("n_docs") >= min_docs).withColumn("term", F.col("term").cast("string"))


def shares(counts: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """``1 + 10**9 * (count + 2) // (total + 2 * n_terms)``, exact for totals up to 9e15."""
    whole = np.asarray(totals, np.int64) + 2 * n_terms
    share, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):  # three digits at a time, as the product may not fit
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _scores(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _SCORES]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCORES)], schema=_SCORES)


def _diverge(top: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergences of the task's terms: sums by pair of sources, and each source's ``top`` terms."""
    pairs: dict[str, np.ndarray] = {}
    names: dict[str, list[str]] = {}
    best: dict[tuple[str, str], list[tuple[int, str]]] = {}
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        for (lang, n_terms), found in groupby(rows, key=lambda row: (row[0], row[1])):
            found = list(found)
            names[lang], totals = found[0][2], np.asarray(found[0][3], np.int64)
            place = {source: i for i, source in enumerate(names[lang])}
            sums = pairs.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
            step = BLOCK // len(place) + 1
            for at in range(0, len(found), step):
                part = found[at:at + step]
                counts = np.zeros((len(part), len(place)), np.int64)
                for i, row in enumerate(part):
                    for source, count in row[5]:
                        counts[i, place[source]] = count
                p = shares(counts, totals, n_terms)
                q = shares(counts.sum(axis=1), totals.sum(), n_terms)
                for i, source in enumerate(names[lang]):
                    sums[i] += divergence(p, p[:, i:i + 1]).sum(axis=0)
                    over = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
                    values = divergence(p[over, i], q[over]).tolist()
                    more = [(-value, part[k][4]) for value, k in zip(values, over.tolist())]
                    best[lang, source] = heapq.nsmallest(top, best.get((lang, source), []) + more)
    rows = [(lang, source, "term", term, -value) for (lang, source), found in best.items() for value, term in found]
    yield _scores(rows)
    for lang, sums in pairs.items():
        for source, values in zip(names[lang], sums):
            yield _scores([(lang, source, "pair", item, value)
                           for item, value in zip(names[lang], values.tolist()) if item != source])


def source_divergence(docs: DataFrame, out: str, min_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs.

    Part ``pair`` has the source's divergence from every other source of the
    language, summed over all terms in at least ``min_docs`` of its documents
    (0 without such terms).  Part ``term`` has the ``top`` terms that the source
    uses more than the language does.  Null text, languages and sources count
    as empty.  A task holds one number for each pair of a language's sources,
    as the result does.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    merged_stripes(docs, min_docs).write.parquet(f"{out}/stripes")
    stripes = spark.read.parquet(f"{out}/stripes")

    counts = stripes.select("lang", F.explode("counts").alias("source", "n")).unionByName(
        docs.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("n")))
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    langs = langs.join(stripes.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left")
    langs.write.parquet(f"{out}/langs")
    langs = spark.read.parquet(f"{out}/langs")

    rows = stripes.join(langs, "lang").select("lang", "n_terms", "sources.source", "sources.total", "term", "counts")
    scores = rows.mapInArrow(lambda batches: _diverge(top, batches), _SCORES_SQL)
    pairs = langs.select("lang", F.explode("sources.source").alias("source"), "sources").select(
        "lang", "source", F.lit("pair").alias("part"), F.explode("sources.source").alias("item"),
        F.lit(0).cast("long").alias("value")).where("source <> item")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        scores.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(ranked)).where((F.col("part") == "pair") | (F.col("rank") <= top))
    )


def document_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(read_table(spark, sf_dir, "documents"), output_dir(spark, "source-divergence"))
