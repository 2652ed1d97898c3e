"""Uncased word-piece encoding of one text: the per-row helper behind the word-piece tokenizer column.

The text is lower-cased, accents are stripped (canonical decomposition, combining marks dropped), it is split on
white space and around every punctuation character, and each word is covered left to right by the longest
vocabulary entry, continuation pieces being written ``##piece``. A word with no full cover, or longer than
``max_chars``, becomes the unknown token.
"""

from __future__ import annotations

import unicodedata


def is_punctuation(ch: str) -> bool:
    """ASCII symbols and every Unicode punctuation character."""
    cp = ord(ch)
    if 33 <= cp <= 47 or 58 <= cp <= 64 or 91 <= cp <= 96 or 123 <= cp <= 126:
        return True
    return unicodedata.category(ch).startswith("P")


def normalize(text: str) -> str:
    """Lower-case, then decompose and drop non-spacing combining marks."""
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")


def split_words(text: str) -> list[str]:
    """White-space chunks, each split around its punctuation characters."""
    out: list[str] = []
    for chunk in text.split():
        start = 0
        for i, ch in enumerate(chunk):
            if is_punctuation(ch):
                if i > start:
                    out.append(chunk[start:i])
                out.append(ch)
                start = i + 1
        if start < len(chunk):
            out.append(chunk[start:])
    return out


def encode_word(word: str, vocab: dict[str, int], unk_id: int, max_chars: int = 100, longest: int | None = None) -> list[int]:
    """Greedy longest-first cover of one word.

    With ``longest``, the length of the longest vocabulary entry, no longer piece is tried, so the work grows with the length
    of the word and not with its square.
    """
    if len(word) > max_chars:
        return [unk_id]
    ids: list[int] = []
    start = 0
    n = len(word)
    while start < n:
        end = n if longest is None else min(n, start + longest)
        found = None
        while end > start:
            piece = word[start:end] if start == 0 else "##" + word[start:end]
            tid = vocab.get(piece)
            if tid is not None:
                found = tid
                break
            end -= 1
        if found is None:
            return [unk_id]
        ids.append(found)
        start = end
    return ids


class WordPieceEncoder:
    """Encodes texts against one vocabulary, remembering words it has already covered."""

    def __init__(self, vocab: dict[str, int], unk_id: int, cls_id: int | None, sep_id: int | None,
                 max_chars: int = 100, cache_size: int = 200_000):
        self.vocab = vocab
        self.unk_id = unk_id
        self.cls_id = cls_id
        self.sep_id = sep_id
        self.max_chars = max_chars
        self.cache_size = cache_size
        self.cache: dict[str, list[int]] = {}
        self.chunks: dict[str, list[int]] = {}
        self.longest = max(map(len, vocab), default=0)

    def word_ids(self, word: str) -> list[int]:
        ids = self.cache.get(word)
        if ids is None:
            ids = encode_word(word, self.vocab, self.unk_id, self.max_chars, self.longest)
            if len(self.cache) < self.cache_size:
                self.cache[word] = ids
        return ids

    def chunk_ids(self, chunk: str) -> list[int]:
        ids = [i for word in split_words(normalize(chunk)) for i in self.word_ids(word)]
        if len(self.chunks) < self.cache_size:
            self.chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        # Normalizing neither makes nor removes white space, so every chunk between white space can be encoded by itself.
        out: list[int] = [] if self.cls_id is None else [self.cls_id]
        known = self.chunks.get
        for chunk in text.split():
            ids = known(chunk)
            out.extend(self.chunk_ids(chunk) if ids is None else ids)
        if self.sep_id is not None:
            out.append(self.sep_id)
        return out
