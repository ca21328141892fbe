"""Rules, quality, exact copies and near copies against plain Python versions."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kiln.llm import dedup, quality, rules, similar
from kiln.llm.components import add_links, connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 997}" for i in range(30_000))
# Made up for the test: empty, repeated, unusual and very long texts.
TEXTS = [None, "", " \t\n", "a", "a b c", "A B C", "a b c a b c a b c", "one\ntwo\none\n\none", "é ß 漢字 😀 é ß 漢字",
         LONG, LONG + " end", LONG, "x" * 200_000, "x" * 200_000 + " ", "###$$$ ||| |||", "a b a b"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, source string")


@pytest.fixture(scope="module")
def empty_docs(odd_docs):
    return odd_docs.where("false")


def expected_statistics(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics_match_a_plain_count(odd_docs):
    got = {r["doc_id"]: tuple(r)[1:] for r in rules.text_statistics(odd_docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: expected_statistics(t) for i, t in enumerate(TEXTS)}


def test_rule_order_never_changes_the_verdict(odd_docs):
    stats = rules.text_statistics(odd_docs)
    names = list(rules.RULES)
    verdicts = [
        {r[0]: r[1] for r in stats.select("doc_id", rules.first_failed(order).isNull()).collect()}
        for order in (names, names[::-1])
    ]
    assert verdicts[0] == verdicts[1]
    assert sorted(rules.order_rules(odd_docs)) == sorted(names)


def test_rules_on_an_empty_table(empty_docs):
    assert rules.filter_by_rules(empty_docs).count() == 0


def test_fingerprints_of_chunks_combine():
    data = bytes(range(256)) * 5
    for cut in (0, 1, 700, len(data)):
        a, b = data[:cut], data[cut:]
        assert dedup.combine(dedup.fingerprint(a), dedup.fingerprint(b), len(b)) == dedup.fingerprint(data)


@pytest.mark.parametrize("modulus", [dedup.MODULUS, 7])
def test_copies_match_a_plain_grouping(odd_docs, modulus):
    """With a tiny modulus most fingerprints collide, and the comparison has to tell the texts apart."""
    docs = odd_docs.where("doc_id <> 9") if modulus == 7 else odd_docs
    groups = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "")].append((-len(r["text"] or ""), r["doc_id"]))
    expected = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"])
           for r in dedup.deduplicate(docs, chunk=1 << 12, modulus=modulus).collect()}
    assert got == expected


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("modulus", [dedup.MODULUS, 3])
def test_copies_with_repeated_and_missing_ids_in_many_parts(spark, monkeypatch, modulus):
    """Made up for the test: one text in most rows, ids that repeat with the same and with another text."""
    monkeypatch.setattr(dedup, "COMPARED", 4)
    rows = [(i, "same " * 9 + " " * (i % 3)) for i in range(60)] + [(None, "same" * 9), (None, "alone"), (7, "other"), (7, "other"),
                                                                   (7, "o ther"), (3, None), (4, ""), (8, "y" * 5000), (8, "y" * 5000)]
    got = dedup.deduplicate(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), chunk=1 << 10, modulus=modulus)
    documents = set(rows)
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[plain(text)].append((-len(text or ""), doc_id is None, doc_id))
    found = got.collect()
    assert Counter(r["doc_id"] for r in found) == Counter(i for i, _ in documents)
    assert sum(r["kept"] for r in found) == len(groups)
    expected = Counter((i, min(g)[2], len(g)) for g in groups.values() for *_, i in g)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected


def test_copies_of_an_empty_table(empty_docs):
    assert dedup.deduplicate(empty_docs).count() == 0


def shingles(text, width=4):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected_components(texts, width=4, percent=85):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_copies_match_all_pairs(spark, scratch_dir, width, percent):
    base = [f"w{i}" for i in range(120)]
    texts = dict(enumerate(TEXTS))
    # A chain of texts, each one word further from the first, and texts that share a long passage.
    for k in range(40):
        texts[100 + k] = " ".join(base[:3 * k] + [f"new{j}" for j in range(0)] + base[3 * k + 1:])
        texts[200 + k] = " ".join(base[:60] + [f"own{k}-{j}" for j in range(40)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in similar.similar_components(docs, f"{scratch_dir}/similar", width, percent).collect()}
    assert got == expected_components(texts, width, percent)


def test_pipeline_drops_texts_that_share_four_fifths(spark):
    """200 new words after 1,000 leave a similarity of 0.833, and 300 leave 0.769."""
    words = [f"w{i}" for i in range(1000)]
    texts = [" ".join(words + [f"new{n}-{i}" for i in range(n)]) for n in (0, 200, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {0, 2}


@pytest.fixture(scope="module")
def unruly(spark):
    """Made up for the test: repeated rows, ids with two texts, missing ids, nulls, and columns named like the stages' own."""
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(900)}" for _ in range(80)) for _ in range(40)]
    rows = [(i, t, "en", "web" if i % 3 else None, len(t)) for i, t in enumerate(texts)]
    rows += [rows[1], rows[1], (2, texts[3] + " ", "en", "web", 1), (5, "another text of five", None, "books", None),
             (None, "a text without an id", "en", "web", 3), (None, texts[4] + " more", "en", "web", 3), (41, None, None, None, None),
             (42, "", "en", "web", 0), (43, texts[6] + " end", "en", "web", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    return docs.withColumns({c: F.lit("clash") for c in ("copy", "copies", "kept", "document", "best", "component_id", "size", "shards")})


def test_stages_neither_multiply_nor_lose_texts(spark, unruly):
    rows = [(r["doc_id"], r["text"]) for r in unruly.collect()]
    single = corpus_pipeline.distinct_texts(spark, unruly, "")
    assert single.columns == unruly.columns
    assert sorted(plain(r["text"]) for r in single.collect()) == sorted({plain(t) for _, t in rows})
    apart = corpus_pipeline.without_near_copies(spark, single, "")
    assert apart.columns == unruly.columns
    kept = {(r["doc_id"], r["text"]) for r in apart.collect()}
    gone = {(r["doc_id"], r["text"]) for r in single.collect()} - kept
    assert {i for i, _ in gone} == {43}
    mixed = corpus_pipeline.mixed_sources(spark, apart, "")
    assert mixed.columns == unruly.columns
    times = Counter((r["doc_id"], r["text"]) for r in mixed.collect())
    assert set(times) <= kept and max(times.values()) == 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_from_unruly_documents_to_gapless_sequences(spark, unruly, scratch_dir, empty):
    docs = unruly.where("false") if empty else unruly
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i % 4 > 0)) for i in range(0 if empty else 40)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    ends = {}
    for r in corpus_pipeline.run(spark, scratch_dir).orderBy("sequence_id", "offset").collect():
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert bool(ends) != empty and max(ends.values(), default=0) <= 1024


def test_variants_of_one_text_that_differ_by_about_the_limit(spark, scratch_dir, monkeypatch):
    """Two edits bring most variants just below the similarity, so many pairs are close and few link."""
    monkeypatch.setattr(similar, "HUBS", (1, 1))
    draw = random.Random(5)
    texts = []
    for _ in range(150):
        words = [f"w{i}" for i in range(100)]
        for at in draw.sample(range(100), 2):
            words[at] = f"new{draw.randrange(5)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in similar.similar_components(docs, f"{scratch_dir}/variants").collect()}
    assert got == expected_components(dict(enumerate(texts)))


def test_near_copies_of_an_empty_table(empty_docs, scratch_dir):
    assert similar.similar_components(empty_docs, f"{scratch_dir}/similar").count() == 0


def test_words_hash_alike_wherever_windows_end(monkeypatch):
    text = ("One two  three\n" * 50 + "x" * 90 + " end").encode()
    whole = similar.word_hashes(text)
    monkeypatch.setattr(similar, "WINDOW", 16)
    assert (similar.word_hashes(text) == whole).all()
    assert len(whole) == len(text.split())


def test_links_added_in_steps_give_the_components_of_all(spark):
    rng = random.Random(9)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]
    components = None
    for step in (edges[:40], edges[40:41], edges[41:]):
        components = add_links(components, spark.createDataFrame(step, "a long, b long"))
    whole = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, components.collect())) == sorted(map(tuple, whole.collect()))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(1000, 1000 + i) for i in range(1, 30)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(51)} | {1000 + i: 1000 for i in range(30)}


def test_classifier_on_held_out_rows(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality.score_documents(docs, labels)
    right, n = scores.where("held_out").join(labels, "doc_id").agg(
        F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right / n > 0.95
    assert scores.count() == docs.count()


def test_classifier_without_labels_or_rows(odd_docs, empty_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = quality.score_documents(odd_docs, none).collect()
    assert len(scores) == len(TEXTS)
    assert all(0 <= r["score"] <= 1 for r in scores)
    assert quality.score_documents(empty_docs, none).count() == 0


def test_text_digest_is_that_of_the_normal_form(spark, sf_small):
    row = dedup.document_copies(spark, sf_small).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf_small}/documents.parquet").where(F.col("doc_id") == row["doc_id"]).first()["text"]
    assert row["text_sha256"] == hashlib.sha256("".join(WORD.findall(text)).encode()).hexdigest()
