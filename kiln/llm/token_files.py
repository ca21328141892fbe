"""Token-id files whose document boundaries are Elias-Fano sequences.

A file holds the ids of its documents in one array.  Where each document
starts is a rising sequence; its low bits stand in a packed array and its high
bits in a bit vector with one set bit per document, about two bits each.  A
table of every 256th set bit makes finding any boundary a short local search.
The documents' ids are kept the same way.

Layout, all little-endian: magic, header length and a JSON header; then the
sections it lists, in order.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.storage import new_file, stored_file
from kiln.llm.tokens import encoder, read_tokenizer, tokenizer_file
from kiln.session import output_dir
from kiln.sources.tables import read_table

MAGIC = b"KILNTOK1"
#: Set bits between two entries of the select table.
STRIDE = 256
#: Texts encoded at a time.
BATCH = 500


@dataclass
class EliasFano:
    """A rising sequence of non-negative numbers below ``limit``."""

    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    places: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray, limit: int) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        low_bits = max(0, (limit // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros((int(ones[-1]) if n else 0) // 8 * 8 + 8, dtype=np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::STRIDE].astype("<u4"))

    def select(self, i: int) -> int:
        """The ``i``-th value."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(self.places[i // STRIDE])
        byte, left = start // 8, i % STRIDE
        first = np.unpackbits(self.high[byte:byte + 1], bitorder="little")
        left += int(first[:start % 8].sum())
        while True:
            found = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64], bitorder="little"))
            if left < len(found):
                one = byte * 8 + int(found[left])
                break
            left -= len(found)
            byte += 64
        at = np.arange(i * self.low_bits, (i + 1) * self.low_bits)
        low = (self.low[at // 8] >> (at % 8)) & 1
        return ((one - i) << self.low_bits) + sum(int(b) << k for k, b in enumerate(low))

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        bits = np.unpackbits(self.low, bitorder="little")[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return ((ones - np.arange(self.n)) << self.low_bits) + low


def write_tokens(file: BinaryIO, doc_ids: list[int], ids: list[bytes], id_bytes: int) -> int:
    """Write documents, given in rising ``doc_id`` order as 32-bit ids; returns the number of ids."""
    tokens = np.frombuffer(b"".join(ids), dtype="<u4")
    ends = np.cumsum([len(i) // 4 for i in ids], dtype=np.int64)
    first = doc_ids[0] if doc_ids else 0
    keys = np.asarray(doc_ids, dtype=np.int64) - first if doc_ids else np.empty(0, np.int64)
    sequences = {"ends": EliasFano.encode(ends, len(tokens) + 1),
                 "doc_ids": EliasFano.encode(keys, int(keys[-1]) + 1 if doc_ids else 1)}
    header: dict = {"n_docs": len(doc_ids), "n_tokens": len(tokens), "id_bytes": id_bytes, "first_id": first}
    sections = []
    for name, s in sequences.items():
        sections += [s.low.tobytes(), s.high.tobytes(), s.places.tobytes()]
        header[name] = [s.low_bits, *map(len, sections[-3:])]
    head = json.dumps(header).encode()
    file.write(MAGIC + struct.pack("<I", len(head)) + head + b"".join(sections))
    file.write(tokens.astype(f"<u{id_bytes}").tobytes())
    return len(tokens)


class TokenFile:
    """Documents of one file, by position."""

    def __init__(self, file: BinaryIO):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a token file")
        header = json.loads(file.read(struct.unpack("<I", file.read(4))[0]))
        self.n_docs, self.n_tokens = header["n_docs"], header["n_tokens"]
        self._first, self._id_bytes, self._file = header["first_id"], header["id_bytes"], file
        read = [self._sequence(*header[name]) for name in ("ends", "doc_ids")]
        self.ends, self._keys = read
        self._data = file.tell()

    def _sequence(self, low_bits: int, *lengths: int) -> EliasFano:
        low, high, places = (self._file.read(n) for n in lengths)
        return EliasFano(self.n_docs, low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8),
                         np.frombuffer(places, "<u4"))

    def doc_ids(self) -> np.ndarray:
        return self._keys.decode() + self._first

    def tokens(self, i: int) -> tuple[int, np.ndarray]:
        """Where document ``i`` starts in the file's id array, and its ids."""
        start = self.ends.select(i - 1) if i else 0
        return start, self._ids(start, self.ends.select(i))

    def _ids(self, start: int, end: int) -> np.ndarray:
        self._file.seek(self._data + start * self._id_bytes)
        return np.frombuffer(self._file.read((end - start) * self._id_bytes), f"<u{self._id_bytes}").astype("<u4")

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each document's id, start and token ids, read one after another."""
        start = 0
        for doc_id, end in zip(self.doc_ids().tolist(), self.ends.decode().tolist()):
            yield doc_id, start, self._ids(start, end)
            start = end


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, out: str,
                      id_bytes: int = 4, file_tokens: int = 8_000_000) -> DataFrame:
    """Encode ``text`` (null: empty) and write files in rising ``doc_id`` order under ``out``.

    Returns one row per file: ``address, first_id, n_docs, n_tokens``, and
    ``start``, the number of ids in earlier files.  Each range of ids goes to
    one task, which closes a file once it holds ``file_tokens`` ids.  Every text
    ends with ``end_id``.  ``doc_id`` must not be null; equal ids stay together.
    """
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_json).encode
        doc_ids: list[int] = []
        ids: list[bytes] = []

        def close() -> pd.DataFrame:
            with new_file(out, "tokens.bin") as (address, file):
                n = write_tokens(file, doc_ids, ids, id_bytes)
            row = pd.DataFrame([(address, doc_ids[0], len(doc_ids), n)],
                               columns=["address", "first_id", "n_docs", "n_tokens"])
            doc_ids.clear()
            ids.clear()
            return row

        held = 0
        for batch in batches:
            for rows in np.array_split(np.arange(len(batch)), len(batch) // BATCH + 1):
                part = batch.iloc[rows]
                doc_ids += part["doc_id"].tolist()
                ids += [i + end for i in encode(part["text"])]
                held += sum(map(len, ids[-len(part):])) // 4
                if held >= file_tokens:
                    yield close()
                    held = 0
        if doc_ids:
            yield close()

    written = (
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInPandas(write, "address string, first_id long, n_docs long, n_tokens long")
    )
    index = f"{out}/index"
    written.write.parquet(index)
    earlier = Window.orderBy("first_id", "address").rowsBetween(Window.unboundedPreceding, -1)
    files = docs.sparkSession.read.parquet(index)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files of an index."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                with stored_file(row.address) as file:
                    found = [(doc_id, row.start + start, len(ids), zlib.crc32(ids.tobytes()))
                             for doc_id, start, ids in TokenFile(file).documents()]
                yield pd.DataFrame(found, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, files.count()), "address").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Write all documents as token files with two-byte ids, and read their places and checksums back."""
    files = write_token_files(read_table(spark, sf_dir, "documents"), read_tokenizer(tokenizer or tokenizer_file()), end_id,
                              output_dir(spark, "document_tokens"), id_bytes=2)
    return read_token_files(files)
