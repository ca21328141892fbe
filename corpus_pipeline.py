"""From raw documents to packed training sequences, in five stages.

Each stage takes the table that the one before wrote and works on all of it.
Run it with ``run(spark, "/data/tables")``, where the folder holds
``documents.parquet`` and ``labels.parquet``.

Ids should be unique.  Where they aren't, no stage multiplies rows or loses a
text: a row that occurs twice is one document from the second stage on, rows
that share an id but not the text go only when all of them would, and rows
without an id are left out of scoring and of the search for near copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.dedup import deduplicate, document_key
from kiln.llm.mixture import mix, sized
from kiln.llm.packing import pack, token_pieces
from kiln.llm.quality import score_documents
from kiln.llm.similar import similar_components
from kiln.llm.tokens import read_tokenizer, tokenizer_file
from kiln.session import output_dir
from kiln.sources.tables import read_table

#: Columns that hold a stage's own values while it joins them with the documents.
KEY, COPIES = "_kiln_document", "_kiln_copies"


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the folder's labels, doesn't reject."""
    scores = score_documents(docs, read_table(spark, sf_dir, "labels"))
    rejected = scores.groupBy("doc_id").agg(F.max("predicted").alias("best")).where("best = 0")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    kept = deduplicate(docs).where("kept").select(F.col("document").alias(KEY))
    return docs.withColumn(KEY, document_key()).join(kept, KEY, "left_semi").dropDuplicates([KEY]).drop(KEY)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of texts that share four fifths of their five-word shingles."""
    known = docs.where("doc_id is not null")
    groups = similar_components(known, output_dir(spark, "pipeline-similar"), width=5, percent=80)
    copies = groups.groupBy("doc_id").agg(F.min("component_id").alias("least"), F.max("component_id").alias("most")).where(
        "least < doc_id and most < doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    rows = docs.withColumn(KEY, document_key())
    taken = mix(sized(rows, KEY)).groupBy(KEY).agg(F.max("copies").alias(COPIES)).where(F.col(COPIES) > 0)
    return rows.join(taken, KEY).withColumn(COPIES, F.explode(F.sequence(F.lit(1), COPIES))).drop(KEY, COPIES)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 1,024 tokens."""
    pieces = token_pieces(docs, read_tokenizer(tokenizer_file()), end_id=2, capacity=1024)
    return pack(pieces, 1024, output_dir(spark, "pipeline-packed"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("n-gram jaccard join", without_near_copies),
    ("mixing sources", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents; each result is written and read again."""
    out = output_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
