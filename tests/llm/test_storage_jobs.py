"""Chat, token files, packing, archives, shards and mixes: round trips and laws."""

import gzip
import io
import os
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import chat, mixture, packing, sharding, token_files, tokens, warc
from kiln.llm.order import with_running

# Made up for the test: empty, odd and long texts, white space runs and control strings.
TEXTS = [None, "", " ", "a  b ", " a \n b", "x\n y z q", "don't stop 12 3\t4", "« ok » a\x85 b", "\\l<|turn|>",
         "</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\nhi", "a\\nb\\\\", "word " * 9_000, "😀 é 漢字"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(3 * i - 5, t, None if i % 3 else f"s{i % 2}", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")


@pytest.fixture(scope="module")
def tokenizer_json():
    return tokens.read_tokenizer(tokens.tokenizer_file())


@lru_cache
def plain_tokenizer(tokenizer_json):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(tokenizer_json, text):
    return plain_tokenizer(tokenizer_json).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_lookup_gives_the_ids_of_whole_texts(monkeypatch, file):
    rng = random.Random(2)
    # Made up for the test: any mix of words, marks and white space.
    bits = ["a", "b c", " ", "  ", "\n", "\n\n", "\t", "é", "漢", "12", "'s", "###", "<|endoftext|>", "\r\n", "\xa0", "\u200b", "word", "\x85", " \n", "\n "]
    texts = TEXTS + ["".join(rng.choices(bits, k=rng.randrange(20))) for _ in range(2000)]
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 60)  # words are forgotten and learned again
    monkeypatch.setattr(tokens, "TOGETHER", 7)
    tokenizer_json = tokens.read_tokenizer(tokens.tokenizer_file(file))
    encoder = tokens.Encoder(tokenizer_json)
    got = [ids for i in range(0, len(texts), 50) for ids in encoder.encode(texts[i:i + 50])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [plain_ids(tokenizer_json, t) for t in texts]


def test_plain_words_are_merged_without_splitting_them_again(monkeypatch, tokenizer_json):
    letters = [chr(c) for c in range(0x500) if chr(c).isalpha()]
    # Made up for the test: every Latin, Greek and Cyrillic letter inside, before and behind others, with punctuation.
    texts = ["First " + " ".join(f"{c}a{c}b{c}{m}" for c in letters for m in ("", ".", "',\n\"")),
             "Then it stops.\nIt's (well) \u00e9t\u00e9, \u0441\u043b\u043e\u0432\u043e! \u03bb\u03cc\u03b3\u03bf\u03c2'"]
    encoder = tokens.Encoder(tokenizer_json)
    got = encoder.encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [plain_ids(tokenizer_json, t) for t in texts]

    split, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda parts: split.extend(parts) or encode(parts))
    encoder.encode(["New words, more words;\nall of them plain!"])
    assert split == ["New"]


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(1000)), [0, 1 << 40]])
def test_elias_fano_selects_every_value(values):
    sequence = token_files.EliasFano.encode(np.asarray(values, dtype=np.int64), max(values, default=0) + 1)
    assert sequence.decode().tolist() == values
    assert [sequence.select(i) for i in range(len(values))] == values


def test_elias_fano_is_small():
    values = np.sort(np.random.default_rng(1).integers(0, 10_000_000, 10_000))
    sequence = token_files.EliasFano.encode(values, 10_000_000)
    size = sum(part.nbytes for part in (sequence.low, sequence.high, sequence.places))
    assert size * 8 < len(values) * 13


def test_token_file_round_trip():
    ids = [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 70, 1)]
    file = io.BytesIO()
    token_files.write_tokens(file, [-4, 2, 2, 9], ids, 2)
    file.seek(0)
    read = token_files.TokenFile(file)
    assert [(d, s, i.tobytes()) for d, s, i in read.documents()] == [
        (-4, 0, ids[0]), (2, 3, ids[1]), (2, 3, ids[2]), (9, 73, ids[3])]
    assert read.tokens(2)[0] == 3 and read.tokens(2)[1].tobytes() == ids[2]


def test_token_files_hold_all_documents_in_order(odd_docs, tokenizer_json, scratch_dir):
    files = token_files.write_token_files(odd_docs, tokenizer_json, 0, f"{scratch_dir}/t", file_tokens=100)
    got = {r["doc_id"]: (r["start"], r["n_tokens"]) for r in token_files.read_token_files(files).collect()}
    start, expected = 0, {}
    for i, text in enumerate(TEXTS):
        n = len(plain_ids(tokenizer_json, text)) + 1
        expected[3 * i - 5] = (start, n)
        start += n
    assert got == expected
    nothing = token_files.write_token_files(odd_docs.where("false"), tokenizer_json, 0, f"{scratch_dir}/e")
    assert token_files.read_token_files(nothing).count() == 0


@pytest.mark.parametrize("lengths", [
    [], [1024], [1] * 5000, [513] * 9, [341, 342, 343, 511, 513, 100] * 500,
    random.Random(1).choices(range(1, 1025), k=20_000),
])
def test_plan_places_every_length_near_the_bound(lengths):
    runs = packing.plan_sequences(dict(Counter(lengths)), 1024)
    held = Counter()
    for count, inside in runs:
        assert count > 0 and 0 < sum(inside) <= 1024
        for length in inside:
            held[length] += count
    assert held == Counter(lengths)
    bound = max(-(-sum(lengths) // 1024), sum(n > 512 for n in lengths))
    assert sum(count for count, _ in runs) <= 1.1 * bound + 1


def test_pieces_fill_sequences_without_gaps(odd_docs, tokenizer_json, scratch_dir):
    pieces = packing.token_pieces(odd_docs, tokenizer_json, 2, 1024)
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in packing.pack(pieces, 1024, f"{scratch_dir}/p").collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids"]))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0] + [n for _, n in sorted(places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 1024
    for i, text in enumerate(TEXTS):
        cut = sorted(documents[3 * i - 5])
        joined = np.frombuffer(b"".join(bytes(p[3]) for p in cut), "<u4").tolist()
        assert joined == plain_ids(tokenizer_json, text) + [2]
        assert all(p[2] == 1024 for p in cut[1:])


def test_packing_joins_counts_that_are_too_many_to_hold(odd_docs, tokenizer_json, scratch_dir, monkeypatch):
    pieces = packing.token_pieces(odd_docs.repartition(3), tokenizer_json, 2, 64)
    held = packing.pack(pieces, 64, f"{scratch_dir}/held")
    monkeypatch.setattr(packing, "HELD_COUNTS", 0)
    joined = packing.pack(pieces, 64, f"{scratch_dir}/joined")
    assert len({(r["sequence_id"], r["offset"]) for r in joined.collect()}) == joined.count() == held.count()
    assert packing.pack(pieces.where("false"), 64, f"{scratch_dir}/none").count() == 0


def test_escapes_hide_marks_and_come_back():
    for text in filter(None, TEXTS):
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in ("<|", "</s>", "[INST]", "[/INST]"))


def test_records_of_every_layout_become_turns(spark):
    # Made-up records, one for each way of writing the same exchange.
    records = [
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "id": 7}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"prompt": "q", "completion": "a"}',
        '{"instruction": "q", "input": null, "output": "a"}',
        '{"question": "q", "answer": "a", "source": {"url": "u"}}',
        '{"unknown": 1}', "not json", None,
    ]
    table = spark.createDataFrame(list(enumerate(records)), "id long, record string")
    got = defaultdict(list)
    for r in chat.canonical_turns(table, "id").orderBy("conv_id", "part").collect():
        got[r["conv_id"]].append((r["role"], r["text"]))
    assert all(got[i] == [("user", "q"), ("assistant", "a")] for i in range(5))
    assert all(got[i] == [(None, "")] for i in range(5, 8))


def test_the_hash_of_the_paths_selects_the_mapping(monkeypatch):
    record = {"prompt": "q", "response": "a", "id": 3}  # made up for the test
    key, turns = chat.record_turns(record)
    assert turns == [("user", "q"), ("assistant", "a")]
    monkeypatch.setitem(chat.MAPPINGS, key, ("answer", "question"))
    assert chat.record_turns(record | {"question": "Q", "answer": "A", "id": 4})[1] != [("user", "Q")]
    assert chat.record_turns(record)[1] == [("user", ""), ("assistant", "")]


def test_extra_fields_of_known_names_lose_no_turn():
    # Made-up records that also have fields of other layouts, filled or null.
    exchange = [("user", "q"), ("assistant", "a")]
    messages = [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]
    others = dict.fromkeys(["messages", "conversations", "role", "text", "content", "prompt", "completion", "response",
                            "question", "answer", "instruction", "input", "output"])
    for record, expected in [
        ({"instruction": "q", "input": "i", "output": "a", "text": "q i a"}, [("user", "q\n\ni"), ("assistant", "a")]),
        ({"messages": messages, "prompt": "q"}, exchange),
        (others | {"messages": messages}, exchange),
        (others | {"prompt": "q", "response": "a"}, exchange),
        (others | {"question": "q", "answer": "a"}, exchange),
        (others | {"instruction": "q", "output": "a"}, exchange),
        (others | {"role": "user", "text": "q"}, [("user", "q")]),
        ({"role": "user", "text": None}, [("user", "")]),
    ]:
        assert chat.record_turns(record)[1] == expected


def test_conversations_are_read_back_whole(spark):
    rows = [(1, i, ("user", "assistant", None)[i % 3], t) for i, t in enumerate(TEXTS)] + [(2, 0, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.formatted_conversations(table).collect()}
    learned = "".join(t or "" for i, t in enumerate(TEXTS) if i % 3 == 1)
    assert got[1]["n_turns"] == len(TEXTS) and got[1]["loss_chars"] == len(learned)
    assert got[2]["loss_chars"] == 0
    assert chat.formatted_conversations(table.where("false")).count() == 0


def test_archive_ranges_share_records_without_loss():
    pages = [os.urandom(50 * i) for i in range(30)]
    data = b"".join(warc.warc_record(i, f"http://x/{i} é", p, None) for i, p in enumerate(pages))
    for step in (7, 100, 5000, len(data)):
        found = [warc.parse_record(r) for at in range(0, len(data), step)
                 for r in warc.records_in(io.BytesIO(data), at, min(at + step, len(data)))]
        assert [(f["record_id"], f["payload"]) for f in found] == [(f"urn:page:{i}", p) for i, p in enumerate(pages)]


def test_archives_of_other_writers_are_read():
    # Made-up records: a description of the archive without a URI, a page and a revisit with few headers.
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:a-1>\r\n"
        b"Content-Type: application/warc-fields\r\nContent-Length: 11\r\n\r\nsoftware: x\r\n\r\n",
        b"WARC/1.0\r\nwarc-type: response\r\nwarc-record-id: <urn:uuid:b-f>\r\nwarc-target-uri:http://x/\r\n"
        b"content-type: application/http; msgtype=response\r\ncontent-length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:c-0>\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    data = b"".join(map(gzip.compress, records))
    found = [warc.parse_record(r) for r in warc.records_in(io.BytesIO(data), 0, len(data))]
    assert [(f["record_id"], f["url"], f["payload"]) for f in found] == [
        ("urn:uuid:a-1", None, b"software: x"), ("urn:uuid:b-f", "http://x/", b"hi"), ("urn:uuid:c-0", None, None)]


def test_equal_payloads_are_revisits(spark, scratch_dir):
    html = ["a", None, "", "a", "b", "é" * 100_000]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {int(r["record_id"].removeprefix("urn:page:")): r for r in warc.read_archives(warc.write_archives(pages, f"{scratch_dir}/w"), 512).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {
        0: None, 1: None, 2: "urn:page:1", 3: "urn:page:0", 4: None, 5: None}
    assert got[3]["payload_digest"] == got[0]["payload_digest"] and got[3]["payload_bytes"] == 1
    nothing = warc.write_archives(pages.where("false"), f"{scratch_dir}/e")
    assert warc.read_archives(nothing).count() == 0


def test_cheapest_flow_moves_the_fewest_bytes():
    rng = random.Random(3)
    for _ in range(30):
        supply = [rng.randint(0, 50) for _ in range(5)]
        total = sum(supply)
        demand = [total * (j + 1) // 4 - total * j // 4 for j in range(4)]
        flow = sharding.cheapest_flow(supply, demand, [[int(i != j) for j in range(4)] for i in range(5)])
        assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(5)] == supply
        assert [sum(n for (_, j), n in flow.items() if j == k) for k in range(4)] == demand
        stay = sum(min(a, b) for a, b in zip(supply, demand))
        assert sum(n for (i, j), n in flow.items() if i != j) == total - stay


def test_cheapest_flow_takes_back_a_costly_choice():
    flow = sharding.cheapest_flow([1, 1], [1, 1], [[1, 2], [1, 9]])
    assert flow == {(0, 1): 1, (1, 0): 1}


def test_resharding_keeps_every_row(odd_docs, spark, scratch_dir):
    got = sharding.reshard(odd_docs, F.lit(0), 1, 3, f"{scratch_dir}/s")
    rows = got.collect()
    assert sorted(r["doc_id"] for r in rows) == [3 * i - 5 for i in range(len(TEXTS))]
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.reshard(odd_docs.where("false"), F.lit(0), 1, 3, f"{scratch_dir}/e").count() == 0


def test_running_totals_have_no_gaps(spark):
    rows = spark.range(500).selectExpr("id AS doc_id", "id % 2 AS g", "id % 7 AS size")
    for g in (0, 1):
        group = sorted((r["nth"], r["before"], r["size"]) for r in with_running(rows, ["g"], "size").collect() if r["g"] == g)
        assert [r[0] for r in group] == list(range(250))
        assert [r[1] for r in group] == np.cumsum([0] + [r[2] for r in group])[:-1].tolist()


def test_mix_comes_near_targets_and_repeats_twice_at_most(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "array('a', 'b', 'c', NULL)[if(id % 3 = 0, 0, id % 4)] AS source",
                                        "id % 50 AS size")
    got = mixture.mix(rows).groupBy("source").agg(
        F.first("source_size"), F.first("target"), F.sum(F.col("size") * F.col("copies")), F.max("copies")).collect()
    total = sum(r[1] for r in got)
    assert sum(r[2] for r in got) == pytest.approx(1.5 * total)
    for _, size, target, taken, copies in got:
        assert target <= 2 * size + 1e-6 and copies <= 2
        assert abs(taken - target) <= 1.5 * total / (16 * 1024) + 50  # a block and one document


def plain_quotas(targets, shards, blocks):
    """Blocks one by one to the source with the highest quotient, the first one among equals."""
    held, ends = dict.fromkeys(targets, 0), []
    for _ in range(shards):
        for _ in range(blocks):
            source = max(targets, key=lambda s: targets[s] / (2 * held[s] + 1))
            held[source] += 1
        ends.append(dict(held))
    return {s: [end[s] for end in ends] for s in targets if held[s]}


@pytest.mark.parametrize("targets", [
    {"a": 1.0}, {"a": 5.0, "b": 5.0, "c": 5.0, None: 5.0}, {"a": 1e9, "b": 3.0, "c": 1e6 + 0.5},
    {f"s{i:02}": float(i * i) for i in range(30)},
])
def test_quotas_go_to_the_highest_quotients(spark, targets):
    table = spark.createDataFrame(list(targets.items()), "source string, target double")
    got = {r["source"]: r["ends"] for r in mixture.apportion(table, shards=5, blocks=37).collect()}
    assert got == plain_quotas(targets, 5, 37)


def test_every_shard_gets_its_quota_of_each_source(spark):
    """One-word documents, both sources taken more than once: second copies fill the later shards."""
    rows = spark.range(16_000).selectExpr("id AS doc_id", "if(id % 4 = 0, 'b', 'a') AS source", "1L AS size")
    placed = mixture.mix(rows, blocks=300, shards=8)  # ten words a block
    assert placed.where("size(shards) <> copies").isEmpty()
    held = placed.select("source", "target", F.explode("shards").alias("shard")).groupBy("source", "target", "shard").count()
    got = {(r["source"], r["shard"]): r["count"] for r in held.collect()}
    quotas = plain_quotas({r["source"]: r["target"] for r in held.collect()}, 8, 300)
    for source, ends in quotas.items():
        assert [got[source, shard] for shard in range(8)] == [10 * (b - a) for a, b in zip([0, *ends], ends)]


def test_mix_of_empty_texts_and_tables(odd_docs):
    assert mixture.mix(mixture.sized(odd_docs)).count() == len(TEXTS)
    assert mixture.mix(mixture.sized(odd_docs.where("false"))).count() == 0
    assert mixture.mix(mixture.sized(odd_docs.where("text IS NULL"))).first()["target"] == 0
