"""Encoding texts into tokens of a merge vocabulary with word ends, and decoding tokens into text.

Texts are normalized and cut into words as the vocabulary's file prescribes: composed characters (NFC), white space as a
separator only, lower case, then runs of letters, single digits, runs of other characters and English contractions.
Each word is spelled by the merge automaton (:mod:`chronovec.llm.merges`), whose arc labels are the tokens. Decoding
writes the labels of the given tokens one after another, separated by blanks.

Defined cases: a null text is encoded as an empty one and has no tokens; special tokens written inside a text are
encoded as themselves; repeated rows give repeated results; an empty table gives an empty result.
"""

import hashlib
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.llm import merges
from chronovec.llm.texts import read_documents, text_bytes
from chronovec.session import ship_package

VOCABULARY = "word_bpe_49k.json"
RETURNED_BYTES = 1_000_000  # of texts whose tokens are given back at once


class WordCoder(merges.Coder):
    """Encodes and decodes with one vocabulary file of the kind described above."""

    pattern = "'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{W}{L}{N}]+"

    def __init__(self, spec: dict):
        super().__init__(spec)
        labels = {i: token for token, i in [*spec["model"]["vocab"].items(), *self.special.items()]}
        self.labels = pa.array([labels.get(i, "") + " " for i in range(max(labels) + 1)], pa.large_string())
        self._other_space = re.compile("[\x1c-\x1f]")  # white space for str.split(), not for the vocabulary

    def chunks(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final form of sigma
        text = text.lower()
        return re.split(f"[{merges.WHITE}]+", text) if self._other_space.search(text) else text.split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts one after another, and where each text's begin."""
        rows, distinct, which = self.cut(texts)
        raw, words, chunks = self.words(distinct)
        ids, begin = self.automaton.labels(*self.automaton.paths(raw, words), words)
        spelled = pa.LargeListArray.from_arrays(begin[chunks], pa.array(ids)).take(pa.array(which))
        return spelled.flatten().to_numpy(), spelled.offsets.to_numpy()[rows]

    def decode(self, ids: np.ndarray, rows: np.ndarray) -> Iterator[memoryview]:
        """The texts in UTF-8 that rows of tokens stand for."""
        raw, places = text_bytes(self.labels.take(pa.array(ids)))
        for begin, end in zip(places[rows[:-1]].tolist(), places[rows[1:]].tolist(), strict=True):
            yield raw[begin : max(begin, end - 1)].data


class SharedVocabulary:
    """A vocabulary file sent to all executors once, and one coder for it in each of their processes."""

    _coders: dict[tuple, merges.Coder] = {}

    def __init__(self, spark: SparkSession, path: str | None, name: str):
        """Without a path, ``name`` is taken from the folder that ``TOKENIZER_DIR`` names."""
        ship_package(spark)
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], name)
        self.file = (path, os.stat(path).st_mtime_ns)
        self.spec = spark.sparkContext.broadcast(merges.load(path))  # a few megabytes

    def coder(self, kind: type[merges.Coder]) -> merges.Coder:
        key = (kind, self.file)
        if key not in self._coders:
            self._coders.clear()
            self._coders[key] = kind(self.spec.value)
        return self._coders[key]


def token_digests(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """Number of tokens and SHA-256 of the ids and of the decoded text, for every text."""
    vocabulary = SharedVocabulary(spark, path, VOCABULARY)

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = vocabulary.coder(WordCoder)
        for column in columns:
            counts, encoded, decoded = [], [], []
            for texts in coder.batches(column):
                ids, rows = coder.encode(texts)
                counts += np.diff(rows).tolist()
                encoded += [hashlib.sha256(ids[a:b].data).hexdigest() for a, b in zip(rows[:-1], rows[1:], strict=True)]
                decoded += [hashlib.sha256(part).hexdigest() for part in coder.decode(ids, rows)]
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                names=["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return digests(text)


def encoded(coder: WordCoder, columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Every text's tokens and what they decode to, some texts at a time, as both take several times the room of their texts."""
    for column in columns:
        for texts in coder.batches(column, RETURNED_BYTES):
            ids, rows = coder.encode(texts)
            tokens = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids.astype("i4")))
            decoded = pa.array([str(part, "utf-8") for part in coder.decode(ids, rows)], pa.string())
            yield pa.StructArray.from_arrays([tokens, decoded], names=["token_ids", "decoded"])


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, token_ids, decoded``: every text's tokens and what they decode to."""
    vocabulary = SharedVocabulary(docs.sparkSession, path, VOCABULARY)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded(vocabulary.coder(WordCoder), columns)

    return docs.select("doc_id", encode("text").alias("_")).select("doc_id", "_.*")


def digest_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document."""
    return docs.select("doc_id", token_digests(docs.sparkSession, F.col("text"), path).alias("_")).select("doc_id", "_.*")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as token counts and digests."""
    return digest_texts(read_documents(spark, data_dir))
