"""Whole texts to token ids with a tokenizer file, at the speed of a word lookup.

A byte-level tokenizer never merges across a single space or line break between
two visible characters, so a text is cut there and every distinct word is
encoded once per worker, where its tokenizer allows it without the punctuation
behind the word.  The ids equal those of encoding the text in one piece.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: A character that no tokenizer pattern takes for white space or a control mark.
_VISIBLE = r"[^\s\x00-\x20\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]"
#: Where a text is cut.  The space goes; a line break stays at the start of its word.
_CUT = re.compile(f"(?<={_VISIBLE})(?: (?={_VISIBLE})|(?=\n{_VISIBLE}))")
_WORD = re.compile(f"\n?{_VISIBLE}(?:.*{_VISIBLE})?", re.DOTALL)
#: Latin, Greek and Cyrillic letters.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481"
#: A word of letters, and the ASCII punctuation behind it.
_PLAIN = f"^(?P<word>\n?[{_LETTERS}]+)(?P<marks>[!-/:-@\\[-`{{-~]*)$"
_LETTERS_ONLY = re.compile(f"\n?[{_LETTERS}]+")
#: Distinct words a worker remembers; beyond that, those not used lately go.
REMEMBERED_WORDS = 1_000_000
#: New words encoded in one text.
TOGETHER = 1000
_ENCODERS: dict[str, Encoder] = {}


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # marker strings inside a text are ordinary text
        self._model = self._tokenizer.model
        self._words: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}
        self._break, *parts = self._encode(["\n", " a\n b", " a", " b", "a\nb", "a", "b"])
        #: Whether a line break is one id between the ids of its neighbours.
        self._breaks = len(self._break) == 4 and all(
            parts[i] == parts[i + 1] + self._break + parts[i + 2] for i in (0, 3))
        self._letters = _letter_bytes(self._tokenizer) if self._breaks else {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(e.ids, dtype="<u4").tobytes() for e in found]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        texts = [t or "" for t in texts]
        if not texts:
            return []
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
        edges = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        ids, ends, odd = self._encode_words(coded.dictionary)
        places = coded.indices.to_numpy().copy()
        firsts = _strings(coded.dictionary.take(pa.array(places[edges[:-1]])))
        # The first word must end in a visible character, unless it is the whole text.
        cut = np.asarray([not _WORD.fullmatch(w[-1:]) for w in firsts]) & (np.diff(edges) > 1)
        heads = self._encode(firsts)  # no space before these
        places[edges[:-1]] = np.arange(len(ends), len(ends) + len(heads))
        cut |= np.logical_or.reduceat(np.append(odd, np.zeros(len(heads), bool))[places], edges[:-1])
        known = {}
        if cut.any():
            spans = zip(_strings(coded.dictionary), odd.tolist(), [0, *ends.tolist()], ends.tolist())
            known = {w: ids[a:b].tobytes() for w, o, a, b in spans if not o}
        ids, ends = _gather(np.append(ids, np.frombuffer(b"".join(heads), "<u4")),
                            np.append(np.diff(ends, prepend=0), [len(h) // 4 for h in heads]), places)
        ends = ends[edges[1:] - 1].tolist()
        return [self._encode_cut(t, known) if c else ids[a:b].tobytes()
                for t, c, a, b in zip(texts, cut.tolist(), [0, *ends], ends)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words that follow a space, where each word's ids end, and which words can't stand alone."""
        marks = pa.array([""] * len(words), words.type)
        if self._letters:
            plain = pc.extract_regex(words, _PLAIN)
            words, marks = (pc.coalesce(pc.struct_field(plain, i), whole) for i, whole in enumerate((words, marks)))
        words, marks = words.dictionary_encode(), marks.dictionary_encode()
        distinct = _strings(words.dictionary)
        self._learn(set(distinct))
        found = [*map(self._words.get, distinct)]
        odd = np.asarray([ids is None for ids in found])[words.indices.to_numpy()]
        found = [ids or b"" for ids in found] + [self._merge(m) for m in _strings(marks.dictionary)]
        places = np.column_stack([words.indices.to_numpy(), marks.indices.to_numpy() + len(distinct)]).ravel()
        ids, ends = _gather(np.frombuffer(b"".join(found), "<u4"), np.asarray([len(i) // 4 for i in found]), places)
        return ids, ends[1::2], odd

    def _learn(self, words: set[str]) -> None:
        """Remember these words, as far as they can stand alone."""
        if len(self._words) > REMEMBERED_WORDS // 2:
            self._words, self._earlier = {}, self._words
        new = words - self._words.keys()
        again = new & self._earlier.keys()
        self._words.update((w, self._earlier[w]) for w in again)
        new -= again
        if self._letters:
            plain = [w for w in new if _LETTERS_ONLY.fullmatch(w)]
            self._words.update((w, self._break + self._merge(w[1:]) if w[0] == "\n" else self._merge(f" {w}"))
                               for w in plain)
            new.difference_update(plain)
        new = [w for w in new if _WORD.fullmatch(w)]
        broken = [w for w in new if w[0] == "\n"]
        if self._breaks:
            spaced = [w for w in new if w[0] != "\n"]
            self._words.update(zip(spaced, self._encode_together([f" {w}" for w in spaced])))
            self._words.update(zip(broken, (self._break + i for i in self._encode_together([w[1:] for w in broken]))))
        else:
            self._words.update(zip(new, self._encode([w if w[0] == "\n" else f" {w}" for w in new])))

    def _merge(self, part: str) -> bytes:
        """The ids of letters or of punctuation; splitting a text costs the library far more than merging its parts."""
        return array("I", [t.id for t in self._model.tokenize(part.translate(self._letters))]).tobytes() if part else b""

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """The ids of each word, none of which has a line break; a call for each would cost more than its work."""
        groups = ["\n".join(words[i:i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        found = []
        for ids in self._encode(groups):
            breaks = 4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self._break, "<u4"))
            found += [ids[a:b] for a, b in zip([0, *(breaks + 4).tolist()], [*breaks.tolist(), len(ids)])]
        return found

    def _encode_cut(self, text: str, known: dict[str, bytes]) -> bytes:
        """The ids of a text with runs of white space, which is cut only where it is safe."""
        first, *rest = _CUT.split(text)
        odd = iter(self._encode([first, *(w if w[0] == "\n" else f" {w}" for w in rest if w not in known)]))
        return b"".join([next(odd), *(known[w] if w in known else next(odd) for w in rest)])


def _gather(ids: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` at these places one after another, and where each ends."""
    starts, sizes = (np.cumsum(sizes) - sizes)[places], sizes[places]
    ends = np.cumsum(sizes)
    return ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])], ends


def _strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _letter_bytes(tokenizer: Tokenizer) -> dict[int, str]:
    """How the model spells a space and each letter, or nothing unless the tokenizer splits words as GPT-2 does."""
    from tokenizers import pre_tokenizers

    split = tokenizer.pre_tokenizer
    if (not isinstance(split, pre_tokenizers.ByteLevel) or not split.use_regex or split.add_prefix_space
            or tokenizer.normalizer or not all(t.special for t in tokenizer.get_added_tokens_decoder().values())):
        return {}
    letters = re.findall(f"[ {_LETTERS}]", "".join(map(chr, range(0x500))))
    return {ord(c): split.pre_tokenize_str(c)[0][0] for c in letters}


def encoder(tokenizer_json: str) -> Encoder:
    """This worker's encoder for a tokenizer, built once."""
    key = f"{len(tokenizer_json)}:{zlib.crc32(tokenizer_json.encode())}"
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(tokenizer_json)
    return _ENCODERS[key]


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file; tasks get it with their function, so it may lie on the driver alone."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
