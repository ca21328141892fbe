"""Repeated lines, source divergence and the manifest against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import divergence, lines, manifest
from kiln.llm.order import ranked
from kiln.llm.texts import SPACES, ascii_lower

UPPER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Made up for the test: lines many texts share, odd letters and white space, nulls, repeated rows and ids."""
    rng = random.Random(5)
    shared = ["All rights reserved by the authors.", "  ALL RIGHTS reserved by the authors.\t", "Ünder Änderung vorbehalten, ÉTÉ",
              "ünder Änderung vorbehalten, ÉTÉ", "İstanbul'da yağmur yağıyor", "short line", "", " ", "exactly twenty chars", "nineteen characters"]
    rows = []
    for i in range(90):
        text = "\n".join(rng.choice([*shared, f"own line number {i} of this text", "😀 漢字 " * 6]) for _ in range(rng.randrange(12)))
        rows.append((i * 3, text, rng.choice(["en", "de", None, ""]), rng.choice(["web", "books", None]), len(text), "clash"))
    rows += [(None, shared[0], "en", "web", 1, "x"), (None, None, None, None, None, None), (7, None, "fr", "web", None, "x"),
             (9, "\n".join([shared[0], "a", shared[0]]), "en", "web", 2, "x"), (9, "b\n" + shared[0], "en", "web", 3, "x"),
             (1000, "\n".join(["A line in a very long text 😀"] * 5 + [f"line {k} of a very long text" for k in range(20_000)]), "en", "web", 4, "x"),
             rows[5], rows[5], rows[6]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, line string").repartition(4)


def test_only_ascii_letters_are_lowered(spark):
    texts = ["ABC xyz", "ÀB", "İI", "", None, "Σ😀Z"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(ascii_lower(F.col("t"))).collect()
    assert [r[0] for r in got] == [t and t.translate(UPPER) for t in texts]


def expected_lines(rows, min_docs=3):
    holders = defaultdict(set)

    def keys(text):
        return [(line, line.strip(SPACES).translate(UPPER)) for line in (text or "").split("\n")]

    for doc_id, text in rows:
        for _, key in keys(text):
            if len(key) >= 20:
                holders[key].add(-1 if doc_id is None else doc_id)
    expected = []
    for doc_id, text in rows:
        own = -1 if doc_id is None else doc_id
        stay = [line for line, key in keys(text) if len(holders[key]) < min_docs or max(holders[key]) == own]
        n = len(keys(text))
        expected.append((doc_id, n, n - len(stay), "\n".join(stay)))
    return Counter(expected)


@pytest.mark.parametrize("batches", [1, 10])
def test_repeated_lines_match_a_plain_count(docs, scratch_dir, batches):
    got = lines.drop_repeated_lines(docs, scratch_dir, batches=batches)
    assert Counter(map(tuple, got.collect())) == expected_lines([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert not [t.name for t in docs.sparkSession.catalog.listTables() if t.name.startswith("kiln_lines")]


def test_lines_beyond_the_most_common_ones(docs, scratch_dir, monkeypatch):
    monkeypatch.setattr(lines, "COMMON", 1)
    got = lines.drop_repeated_lines(docs, scratch_dir)
    assert Counter(map(tuple, got.collect())) == expected_lines([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_runs_hold_each_line_once_and_stay_few(spark):
    runs = lines.LineRuns(spark, fanout=2)
    try:
        for i in range(7):
            batch = [(i * 10 + k, b"%d" % (k * i % 9)) for k in range(10)]
            runs.add(spark.createDataFrame(batch, "doc_id long, line binary"))
        assert len(runs.runs()) == 3  # 7 = 4 + 2 + 1
        held = [r[0] for run in runs.runs() for r in spark.table(run).select("line").collect()]
        assert len(held) == len(set(held))
        found = {bytes(r["line"]): (r["n_docs"], r["last_id"]) for r in runs.frequent(1).collect()}
    finally:
        runs.drop()
    where = defaultdict(list)
    for i in range(7):
        for k in range(10):
            where[b"%d" % (k * i % 9)].append(i * 10 + k)
    assert found == {line: (len(ids), max(ids)) for line, ids in where.items()}


def test_jobs_on_an_empty_table(docs, scratch_dir):
    none = docs.where("false")
    assert lines.drop_repeated_lines(none, f"{scratch_dir}/lines").count() == 0
    assert divergence.source_divergence(none, f"{scratch_dir}/sources").count() == 0
    rows = none.select("doc_id", "lang", F.lit("a").alias("leaf"), F.lit("a").alias("received"))
    assert manifest.audit(rows, f"{scratch_dir}/manifest").count() == 0


def expected_divergence(rows, min_docs, top):
    counts, n_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", a or "", s or "") for t, a, s in rows):
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(UPPER))
        counts[lang, source].update(found)
        n_docs[lang].update(set(found))
        groups[lang].add(source)
    result = set()
    for lang, sources in groups.items():
        kept = [t for t, n in n_docs[lang].items() if n >= min_docs]

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // (p[s][t] + p[o][t]) for t in kept), o) for o in sources - {s}]
            over = [(-((p[s][t] - whole[t])**2 // (p[s][t] + whole[t])), t) for t in kept
                    if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(over)[:top])):
                result |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("held", [3, 200_000])
def test_divergence_matches_a_plain_count(docs, scratch_dir, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_STRIPES", held)
    got = [tuple(r) for r in divergence.source_divergence(docs, scratch_dir, min_docs=4, top=3).collect()]
    expected = expected_divergence([(r["text"], r["lang"], r["source"]) for r in docs.collect()], 4, 3)
    assert len(got) == len(expected) and set(got) == expected


def test_shares_are_exact_for_huge_counts():
    counts, total = np.array([[0], [5], [10**14 + 7], [8 * 10**15]]), 8 * 10**15 + 10**14 + 12
    expected = [1 + 10**9 * (int(c) + 2) // (total + 8) for c in counts[:, 0]]
    assert divergence.shares(counts, np.array([total]), 4)[:, 0].tolist() == expected


def test_places_rise_with_the_key_in_every_group(spark, scratch_dir):
    rows = [(g, i * 7 % 501) for g, n in (("a", 501), ("b", 3), ("c", 1)) for i in range(n)]
    got = ranked(spark.createDataFrame(rows, "g string, k long").repartition(5), "g", ["k"], f"{scratch_dir}/ranked").collect()
    for group in "abc":
        keys = sorted(k for g, k in rows if g == group)
        found = sorted((r["at"], r["k"], r["n"]) for r in got if r["g"] == group)
        assert found == [(i, k, len(keys)) for i, k in enumerate(keys)]


def fold(level):
    """Levels of digests above ``level``, which comes first."""
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        run = at // 8 * 8
        found += [d for i, d in enumerate(level[run:run + 8], run) if i != at]
        at //= 8
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 70, None: 9, "": 8, "de": 1, "é": 513}, {f"l{i:02}": i % 3 + 1 for i in range(20)}])
def test_proofs_match_a_plain_tree(spark, scratch_dir, sizes):
    rows = [(i, lang, sha(f"{lang} {i}"), sha("other" if i % 3 == 0 else f"{lang} {i}"))
            for lang, n in sizes.items() for i in range(n)]
    got = manifest.audit(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, received string"), scratch_dir)
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [fold([leaf for _, found, leaf, _ in rows if found == lang]) for lang in order]
    whole = fold([tree[-1][0] for tree in trees])
    expected = {}
    for i, lang, leaf, received in rows:
        k = order.index(lang)
        proof = siblings(trees[k], i) + siblings(whole, k)
        expected[leaf] = (i, trees[k][-1][0], whole[-1][0], sha("".join(proof)), leaf == received)
    found = {r["leaf"]: (r["doc_id"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in got.collect()}
    assert found == expected


def test_manifest_with_repeated_rows_and_ids(docs, scratch_dir):
    leaf = manifest.digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), leaf.alias("received"))
    copies = rows.unionByName(rows.where("doc_id = 9").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(40)))).drop("n"))
    got = manifest.audit(copies, scratch_dir).collect()
    assert len(got) == copies.count() and all(r["verified"] for r in got)


def test_digest_tells_nulls_and_lengths_apart(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(manifest.digest(F.col("a"), F.col("b"), F.col("c")))
    assert row.first()[0] == sha("2:12-2:é")
