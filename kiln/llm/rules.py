"""Quality rules as a short-circuit cascade, ordered by rejections per cost.

A rule is a condition over the text and a few statistics of it.  A bounded
sample tells what each rule costs and how much it rejects; the rules then stand
in one CASE expression, the best bargain first, so a text that an early rule
rejects never pays for the later ones.  The order changes the work and never
the verdict.  Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import materialize
from kiln.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Rows that costs and rejection rates are estimated on.
SAMPLE_ROWS = 2_000
#: How often each rule runs over the sample, so that its time stands clear of the job's own.
REPEATS = 20

#: SQL conditions; a document is rejected when one is true.
RULES: dict[str, str] = {
    "many symbols": "n_symbols > 0.1 * n_words",
    "repeated lines": "n_dup_lines > 0.6 * n_lines",
    "word length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "mostly capitals": r"regexp_count(text, '\\p{Lu}') > 0.3 * word_chars",
    "exclamations": "regexp_count(text, '!') > 0.2 * n_words",
    "few letters": r"length(text) - length(regexp_replace(text, '\\p{L}+', '')) < 0.4 * word_chars",
}


def with_repeated_words(docs: DataFrame, words: str, name: str, width: int = 3) -> DataFrame:
    """Add how many words lie in a window of ``width`` words found twice or more, first finds included.

    Every window becomes one number, its hash in the high bits and its place in
    the low ones, as many as the text needs.  Sorted, equal windows are
    neighbours.  Each place found covers the words up to the next, ``width`` at
    most.  The steps are columns of their own because each is read several times.
    """
    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get("_hashes", i + k) for k in range(width)])

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(_shift("shiftrightunsigned", a) == _shift("shiftrightunsigned", b), F.lit(False))

    def repeated(w: Column, i: Column) -> Column:
        return same(w, F.get("_sorted", i - 1)) | same(w, F.get("_sorted", i + 1))

    def covered(start: Column, i: Column) -> Column:
        return F.least(F.coalesce(F.get("_starts", i + 1) - start, F.lit(width)), F.lit(width))

    windows = F.greatest(F.size(words) - (width - 1), F.lit(0))
    return (
        docs.withColumns({"_hashes": F.transform(words, lambda w: F.xxhash64(w)), "_bits": F.length(F.bin(windows))})
        .withColumn("_sorted", F.sort_array(F.transform(
            F.slice("_hashes", 1, windows), lambda _, i: _shift("shiftleft", window(i)) + i)))
        .withColumn("_starts", F.sort_array(F.transform(
            F.filter("_sorted", repeated), lambda w: w - _shift("shiftleft", _shift("shiftrightunsigned", w)))))
        .withColumn(name, F.aggregate(F.transform("_starts", covered), F.lit(0).cast("long"), lambda a, b: a + b))
        .drop("_hashes", "_bits", "_sorted", "_starts")
    )


def _shift(direction: str, value: Column) -> Column:
    return F.call_function(direction, value, F.col("_bits"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts of ``text``; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    counted = (
        docs.withColumn("_words", F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
        .withColumn("_lines", lines)
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        })
    )
    return with_repeated_words(counted, "_words", "n_repeat_words").drop("_words", "_lines")


def order_rules(docs: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on about ``sample_rows`` rows, best first.

    Statistics are computed for the sample alone, which is drawn from all partitions.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    texts = materialize(docs.select("text").sample(share, seed=0))
    sample = materialize(text_statistics(texts)).withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def run(rejects: Column) -> tuple[float, int]:
        start = time.perf_counter()
        found = sample.agg(F.count(F.when(rejects, "_turn"))).first()[0]
        return time.perf_counter() - start, found

    run(F.lit(False))  # the first job also compiles code
    idle, _ = run(F.lit(False))
    worth = {}
    for name, rejects in rules.items():
        seconds, found = run(F.expr(rejects))
        worth[name] = found / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: (-worth[name], name))


def first_failed(order: list[str], rules: dict[str, str] = RULES) -> Column:
    """The first rule in ``order`` that rejects the row, or null; later rules are then not evaluated."""
    failed = F.lit(None).cast("string")
    for name in reversed(order):
        failed = F.when(F.expr(rules[name]), F.lit(name)).otherwise(failed)
    return failed


def filter_by_rules(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add the text statistics, ``base_failed`` and ``kept`` to every document.

    The base rule rejects texts under 50 words and texts of which more than
    half the words lie in repeated three-word windows; null and empty texts
    fail it.  A document is kept when neither it nor a rule of the cascade
    rejects it.
    """
    docs = docs.withColumn("text", F.coalesce(F.col("text"), F.lit("")))
    base = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    cascade = first_failed(order_rules(docs, rules), rules)
    return text_statistics(docs).withColumn("base_failed", base).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(cascade.isNull()))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict for every document of the folder."""
    return filter_by_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
