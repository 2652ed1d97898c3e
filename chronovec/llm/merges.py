"""Byte-pair merges compiled into a deterministic automaton over tokens, for tokenizers stored as JSON files.

The automaton starts with one arc for every single symbol. Each merge ``u v -> uv`` then adds a gadget: wherever a
path takes arc ``u`` and then ``v``, there is a new arc ``uv`` to where that path led, and ``v`` no longer leaves the
state that ``u`` enters. After the last merge exactly one path spells any given word, and its labels are the word's
tokens (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA").

Written out, the arcs are nearly all pairs of tokens. So the gadgets are kept as made, as tables of each token's
two parts and of the merges, and an arc is worked out from them when a word first needs it, then remembered.

Words are spelled many at a time with NumPy: for every part of a word from its start, the tables hold the last arc and
the number of arcs of its one path. Only words over ``LONG`` bytes go through the same steps one by one.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa

from chronovec.llm.texts import PartHashes, blocks, mix, text_bytes

END = "\n"  # closes a word where the vocabulary marks word ends
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG = 40
TEXT_BYTES = 3_000_000  # texts worked on at once
_ARC_BITS = 20


@lru_cache(maxsize=4)
def char_class(major: str, last: int = sys.maxunicode) -> str:
    """The characters up to ``last`` of a Unicode major category (``L``, ``N``), as ranges for a pattern's brackets."""
    codes = [c for c in range(last + 1) if unicodedata.category(chr(c))[0] == major]
    runs = ([c for _, c in run] for _, run in groupby(enumerate(codes), lambda p: p[1] - p[0]))
    return "".join(f"{re.escape(chr(run[0]))}-{re.escape(chr(run[-1]))}" for run in runs)


@lru_cache(maxsize=8)
def _splitter(pattern: str, latin: bool):
    last = 0xFF if latin else sys.maxunicode
    for mark, ranges in (("{L}", char_class("L", last)), ("{N}", char_class("N", last)), ("{W}", WHITE)):
        pattern = pattern.replace(mark, ranges)
    return re.compile(pattern).findall


def split(pattern: str, text: str) -> list[str]:
    """All matches of a pattern in which ``{L}``, ``{N}`` and ``{W}`` stand for letters, numbers and white space.

    Small classes are much faster, so texts within Latin-1 get a pattern of their own.
    """
    if not text.isascii():
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return _splitter(pattern, False)(text)
    return _splitter(pattern, True)(text)


@lru_cache(maxsize=1)
def byte_chars() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the others are numbered from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class _Table:
    """Numbers by 64-bit key, for many keys at once; -1 where a key is absent."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(10, int(len(keys) * 4).bit_length())
        self.shift, self.wrap = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.values = np.full(1 << bits, -1, dtype=np.int64)
        slots = (keys >> self.shift).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            free = left[self.values[slots[left]] < 0]
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
            slots[left] = (slots[left] + 1) & self.wrap

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys >> self.shift).astype(np.int64)
        found = self.values[slots]
        open_ = np.flatnonzero((found >= 0) & (self.keys[slots] != keys))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.wrap
            at = slots[open_]
            found[open_] = self.values[at]
            open_ = open_[(found[open_] >= 0) & (self.keys[at] != keys[open_])]
        return found


class Automaton:
    """The tokens' automaton of one byte-level merge vocabulary."""

    def __init__(
        self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = "", special: dict[str, int] | None = None
    ):
        back = {c: b for b, c in enumerate(byte_chars())}

        def spelled(token: str) -> bytes:
            body = token[: -len(word_end)] if word_end and token.endswith(word_end) else token
            return bytes(back[c] for c in body) + (END.encode() if len(body) < len(token) else b"")

        self.end = END if word_end else ""
        self.ids = {spelled(token): i for token, i in vocab.items()}
        missing = [b for b in range(256) if bytes([b]) + self.end.encode() not in self.ids or bytes([b]) not in self.ids]
        if missing:
            raise ValueError(f"the vocabulary lacks single bytes: {missing[:5]}")
        # A special token is one arc over a whole word that nothing else can spell.
        self.ids |= {f"{END}{token}{self.end}".encode(): i for token, i in (special or {}).items()}
        size = max(self.ids.values()) + 1
        self.sizes = np.zeros(size, dtype=np.int64)
        self.made = np.zeros(size, dtype=np.int64)  # when a token's gadget was added; 0 for single symbols
        self.left, self.right = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        joined: dict[int, int] = {}
        for when, (left, right) in enumerate(merges, 1):
            self._add_gadget(joined, vocab[left], vocab[right], vocab[left.removesuffix(word_end) + right], when)
        pairs = np.fromiter(joined.keys(), dtype=np.uint64, count=len(joined))
        self.joined = _Table(mix(pairs), np.fromiter(joined.values(), dtype=np.int64, count=len(joined)))
        tokens = sorted(self.ids, key=self.ids.__getitem__)
        raw, offsets = np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum([0, *map(len, tokens)])
        numbers = np.array([self.ids[t] for t in tokens])
        self.sizes[numbers] = np.diff(offsets)
        self.tokens = _Table(PartHashes(raw)(offsets[:-1], offsets[1:]), numbers)
        self.lengths = [k for k in np.unique(self.sizes).tolist() if k]
        self.arc_keys = np.zeros(1 << _ARC_BITS, dtype=np.uint64)
        self.arc_open = np.zeros(1 << _ARC_BITS, dtype=bool)

    def _add_gadget(self, joined: dict[int, int], u: int, v: int, uv: int, when: int) -> None:
        joined[u << 32 | v] = when
        if not self.made[uv]:
            self.made[uv], self.left[uv], self.right[uv] = when, u, v

    def follows(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """For each pair, whether arc ``v`` leaves the state that arc ``u`` enters."""
        keys = mix(u.astype(np.uint64) << np.uint64(32) | v.astype(np.uint64))
        slots = (keys >> np.uint64(64 - _ARC_BITS)).astype(np.int64)
        new = np.flatnonzero(self.arc_keys[slots] != keys)
        out = self.arc_open[slots]
        if len(new):
            out[new] = self._work_out(u[new], v[new])
            self.arc_keys[slots[new]], self.arc_open[slots[new]] = keys[new], out[new]
        return out

    def _work_out(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Go back through the gadgets, the latest first, to the single symbols on either side of the boundary.

        An arc inherits what its parts could do when it was made, so only merges up to then can have cut the pair. Of
        equal merges the one further left comes first, so a merge equal to the right arc's own still cuts.
        """
        out = np.ones(len(u), dtype=bool)
        at, until = np.arange(len(u)), np.full(len(u), np.iinfo(np.int64).max)
        while len(at):
            merged = self.joined.get(mix(u.astype(np.uint64) << np.uint64(32) | v.astype(np.uint64)))
            cut = (merged >= 0) & (merged < until)
            out[at[cut]] = False
            made_u, made_v = self.made[u], self.made[v]
            on = ~cut & ((made_u > 0) | (made_v > 0))
            later = made_u > made_v
            until = np.where(later, made_u, made_v + 1)[on]
            u, v = np.where(later, self.right[u], u)[on], np.where(later, v, self.left[v])[on]
            at = at[on]
        return out

    def paths(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every byte of the words in ``raw``: the last arc and the number of arcs of the path that ends there.

        A prefix's last arc is the one whose string ends there and which may follow the path stored where it
        begins; there is exactly one.
        """
        last, count = np.full(len(raw), -1, dtype=np.int64), np.zeros(len(raw), dtype=np.int64)
        spelling, sizes = PartHashes(raw), np.diff(offsets)
        for word in np.flatnonzero(sizes > LONG).tolist():
            self._walk(raw, int(offsets[word]), int(offsets[word + 1]), last, count)
        short = np.flatnonzero(sizes <= LONG)
        short = short[np.argsort(-sizes[short], kind="stable")]
        starts, lengths = offsets[:-1][short], -sizes[short]
        for size in range(1, LONG + 1):
            first = starts[: np.searchsorted(lengths, -size, side="right")]
            if not len(first):
                break
            for length in reversed(self.lengths):
                if length > size or not len(first):
                    continue
                begin = first + (size - length)
                token = self.tokens.get(spelling(begin, begin + length))
                fits = token >= 0
                if length < size:
                    some = np.flatnonzero(fits)
                    before = last[begin[some] - 1]
                    known = before >= 0
                    fits[some[~known]] = False
                    fits[some[known]] = self.follows(before[known], token[some[known]])
                end = begin[fits] + length - 1
                last[end] = token[fits]
                count[end] = 1 if length == size else count[begin[fits] - 1] + 1
                first = first[~fits]
        return last, count

    def _walk(self, raw: np.ndarray, start: int, end: int, last: np.ndarray, count: np.ndarray) -> None:
        """The steps of ``paths`` for one long word."""
        word = raw[start:end].tobytes()
        for size in range(1, len(word) + 1):
            for length in reversed(self.lengths):
                token = self.ids.get(word[size - length : size]) if length <= size else None
                if token is None:
                    continue
                before = start + size - length - 1
                if length == size or (last[before] >= 0 and self.follows(last[before : before + 1], np.array([token]))[0]):
                    last[start + size - 1] = token
                    count[start + size - 1] = 1 if length == size else count[before] + 1
                    break

    def labels(self, last: np.ndarray, count: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arcs of every word's path in order, and where each word's begin, by going back from the words' ends."""
        full = np.diff(offsets) > 0
        found = np.zeros(len(offsets), dtype=np.int64)
        found[1:][full] = count[offsets[1:][full] - 1]
        places = np.cumsum(found)
        out = np.zeros(places[-1], dtype=np.uint32)
        at, start, place = offsets[1:][full], offsets[:-1][full], places[1:][full] - 1
        while len(at):
            token = last[at - 1]
            out[place] = token
            at = at - self.sizes[token]
            on = at > start
            at, start, place = at[on], start[on], place[on] - 1
        return out, places


def load(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class Coder:
    """Spells the words of many texts by the automaton of one vocabulary file.

    ``pattern`` cuts words out of a chunk, a part of a text that words don't reach beyond. A chunk that occurs several
    times among the texts is cut and spelled once. A special token is a chunk of its own, marked by ``END``.
    """

    pattern = ""

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.automaton = Automaton(model["vocab"], merges, model.get("end_of_word_suffix") or "", self.special)
        longest_first = sorted(self.special, key=len, reverse=True)
        self._specials = re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    def chunks(self, text: str) -> list[str]:
        """A text without special tokens in chunks."""
        raise NotImplementedError

    def all_chunks(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return self.chunks(text)
        found = []
        for part in self._specials.split(text):
            found += [END + part] if part in self.special else self.chunks(part) if part else []
        return found

    def cut(self, texts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Chunks of all texts: where each text's begin, the distinct ones, and which of them stands where."""
        found, offsets = [], [0]
        for text in texts:
            found += self.all_chunks(text)
            offsets.append(len(found))
        coded = pa.array(found, pa.large_string()).dictionary_encode()
        return np.array(offsets), coded.dictionary, coded.indices.to_numpy()

    def words(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words of distinct chunks as bytes, their offsets, and where each chunk's words begin."""
        found, offsets = [], [0]
        for chunk in chunks.to_pylist():
            if chunk.isalpha() or chunk[1:].isalpha() and chunk[0] == " " or chunk[1:] in self.special and chunk[0] == END:
                found.append(chunk)
            else:
                found += split(self.pattern, chunk)
            offsets.append(len(found))
        if self.automaton.end:
            found = [word + END for word in found]
        raw, places = text_bytes(pa.array(found, pa.large_string()))
        return raw, places, np.array(offsets)

    def batches(self, column: pa.Array, size: int = TEXT_BYTES) -> Iterator[list[str]]:
        """The column's texts, null ones empty, ``size`` bytes at a time."""
        _, offsets = text_bytes(column)
        for first, last in blocks(offsets, size):
            yield [text or "" for text in column[first:last].to_pylist()]
