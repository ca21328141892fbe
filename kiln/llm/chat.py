"""Canonical chat turns from records of any known layout, and a template that marks them.

The nested paths of a record's fields are hashed, and the hash selects the
mapping that says which fields become which turns.  A hash that is new gets the
mapping of the declared layout that fits it best: of those whose fields are all
there, the one with the fewest nulls.  Other fields don't matter.
Formatted turns are pieces of text; a conversation is its pieces in order, so no
task ever holds a whole conversation.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

#: Field paths of each layout, and the turns they give: (role or role field, text field), per item of a list or once.
#: Of layouts that fit a record equally well, the first is taken, so one with more fields stands before its parts.
LAYOUTS: dict[tuple[str, ...], tuple[str | None, list[tuple[str, str]]]] = {
    ("messages[].content", "messages[].role"): ("messages", [("@role", "content")]),
    ("conversations[].from", "conversations[].value"): ("conversations", [("@from", "value")]),
    ("role", "text"): (None, [("@role", "text")]),
    ("content", "role"): (None, [("@role", "content")]),
    ("completion", "prompt"): (None, [("user", "prompt"), ("assistant", "completion")]),
    ("prompt", "response"): (None, [("user", "prompt"), ("assistant", "response")]),
    ("answer", "question"): (None, [("user", "question"), ("assistant", "answer")]),
    ("input", "instruction", "output"): (None, [("user", "instruction+input"), ("assistant", "output")]),
    ("instruction", "output"): (None, [("user", "instruction"), ("assistant", "output")]),
}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
_KNOWN = {path for paths in LAYOUTS for path in paths}
#: Ends the path of a null.
_NULL = "\0"

OPEN, CLOSE = "<|turn|>", "<|end|>"
#: Marks of this and other chat templates; inside a text their first character is written as an escape.
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])|\\"
_ESCAPES = {"<": r"\l", "[": r"\b", "\\": r"\\", "\n": r"\n"}
_PLAIN = {escaped: plain for plain, escaped in _ESCAPES.items()}


def field_paths(value: Any, at: str = "") -> set[str]:
    """Paths of the leaves of a parsed record, such as ``messages[].role``; those of nulls are marked."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at + _NULL if value is None else at}


@lru_cache(1024)
def normal_paths(paths: frozenset[str]) -> tuple[str, ...]:
    """The paths that some layout uses, in order; other fields don't matter."""
    return tuple(sorted(path for path in paths if path.removesuffix(_NULL) in _KNOWN))


@lru_cache(1024)
def fingerprint(paths: tuple[str, ...]) -> str:
    """Hash of normalised paths."""
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()[:16]


#: Fingerprint to layout, whose entry in ``LAYOUTS`` is the mapping; grows by every new fingerprint.
MAPPINGS: dict[str, tuple[str, ...]] = {fingerprint(tuple(sorted(layout))): layout for layout in LAYOUTS}


def layout_of(paths: tuple[str, ...]) -> tuple[str, ...]:
    """The declared layout that fits normalised paths best; empty if none has all its fields there."""
    there = {path.removesuffix(_NULL) for path in paths}
    fitting = [layout for layout in LAYOUTS if there.issuperset(layout)]
    return min(fitting, key=lambda layout: len(set(layout).difference(paths)), default=())


def record_turns(record: Any) -> tuple[str, list[tuple[str, str]]]:
    """The fingerprint of a parsed record's layout, and its roles and texts; none for an unknown layout."""
    paths = normal_paths(frozenset(field_paths(record)))
    key = fingerprint(paths)
    if key not in MAPPINGS:
        MAPPINGS[key] = layout_of(paths)
    layout = MAPPINGS[key]
    if not layout:
        return key, []
    items, turns = LAYOUTS[layout]
    found = []
    for item in record[items] if items else [record]:
        for role, fields in turns:
            role = _text(item.get(role[1:])) if role[0] == "@" else role
            texts = [_text(item.get(field)) for field in fields.split("+")]
            found.append((ROLES.get(role, role), "\n\n".join(texts[:1] + [t for t in texts[1:] if t])))
    return key, found


def _text(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def canonical_turns(records: DataFrame, conversation: str, position: str | None = None) -> DataFrame:
    """``conv_id, turn, part, layout, role, text``: a row per turn of each record.

    ``records`` has one record per row, as nested columns or as JSON in a single
    column ``record``.  ``conversation`` names the long column that joins rows,
    ``position`` the one that orders them.  Null texts and roles become empty;
    a record of no known layout gives one row without a role.
    """
    fields = [c for c in records.columns if c not in (conversation, position)]
    as_json = F.col("record") if fields == ["record"] else F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    place = F.col(position).cast("long") if position else F.lit(0).cast("long")

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                layout, found = record_turns(_parsed(row["record"]))
                for part, (role, text) in enumerate(found or [(None, "")]):
                    rows.append(row | {"part": part, "layout": layout, "role": role, "text": text})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("part", pa.int32()), ("layout", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])
    chosen = records.select(F.col(conversation).cast("long").alias("conv_id"), place.alias("turn"),
                            as_json.alias("record"))
    return chosen.mapInArrow(turns, "conv_id long, turn long, part int, layout string, role string, text string")


def _parsed(record: str | None) -> Any:
    try:
        return json.loads(record or "null")
    except ValueError:
        return None


def escape(text: str, also: str = "") -> str:
    """The text without control strings; ``unescape`` gives it back."""
    return re.sub(CONTROL + also, lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\[lbn\\]", lambda m: _PLAIN[m[0]], text)


def format_turns(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Add ``formatted``, and ``loss_start`` and ``loss_end``: the characters in it that are learned from.

    Only the texts of role ``learn`` are under the loss mask; both ends are 0 elsewhere.
    """
    @F.pandas_udf("struct<formatted: string, loss_start: long, loss_end: long>")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, text in zip(roles, texts):
            head, body = f"{OPEN}{escape(role or '', '|\n')}\n", escape(text or "")
            mask = (len(head), len(head) + len(body)) if role == learn else (0, 0)
            rows.append((f"{head}{body}{CLOSE}\n", *mask))
        return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end"])

    return turns.withColumn("_f", formatted("role", "text")).select(*turns.columns, "_f.*")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = formatted.removeprefix(OPEN).removesuffix(f"{CLOSE}\n").partition("\n")
    return unescape(role), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back, in order, and sum each conversation up in one row.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the texts under the loss mask.
    Turns at one position are ordered by their text.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, row, hashes = None, None, None

        def closed() -> pa.RecordBatch:
            done = row | {"turns_sha256": hashes[0].hexdigest(), "loss_sha256": hashes[1].hexdigest()}
            return pa.RecordBatch.from_pylist([done], schema=schema)

        for batch in batches:
            for r in batch.to_pylist():
                if row is None or r["conv_id"] != current:
                    if row is not None:
                        yield closed()
                    current, hashes = r["conv_id"], (hashlib.sha256(), hashlib.sha256())
                    row = {"conv_id": current, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                role, text = read_turn(r["formatted"])
                learned = unescape(r["formatted"][r["loss_start"]:r["loss_end"]])
                hashes[0].update(f"{role}\n{text}\n".encode())
                hashes[1].update(learned.encode())
                row["n_turns"] += 1
                row["loss_chars"] += len(learned)
                row["formatted_chars"] += len(r["formatted"])
        if row is not None:
            yield closed()

    columns = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string", "loss_chars": "long",
               "loss_sha256": "string", "formatted_chars": "long"}
    schema = pa.schema([(c, pa.int64() if kind == "long" else pa.string()) for c, kind in columns.items()])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        digest, ", ".join(f"{c} {kind}" for c, kind in columns.items()))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format a table of ``conv_id, turn, role, text`` and read every conversation back."""
    turns = canonical_turns(conversations.select("conv_id", "turn", "role", "text"), "conv_id", "turn")
    return conversation_digests(format_turns(turns))


def chat_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of all formatted conversations of the folder."""
    return formatted_conversations(read_table(spark, sf_dir, "conversations"))
