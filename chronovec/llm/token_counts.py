"""Exact token counts at every prefix, so that budgets and cuts need no second encoding.

Texts are cut into pieces as byte-level vocabularies do: contractions, letters, digits or other characters with the
blank before them, and white space. For each piece a dynamic program stores the count of every prefix: the last token
of a prefix is the one that fits the stored prefix before it. A text's count is the sum over its pieces, and the part
of a text that fits a budget follows from the stored counts.

Defined cases: a null text counts as empty, with no bytes and no tokens; special tokens written inside a text count
as one each and aren't cut; repeated rows give repeated results; an empty table gives an empty result.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.llm import merges
from chronovec.llm.encoding import SharedVocabulary
from chronovec.llm.texts import read_documents

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512


class PrefixCounter(merges.Coder):
    """Counts tokens of one byte-level vocabulary without word ends.

    A blank between two other characters always begins a piece, so texts are cut into chunks there.
    """

    pattern = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{W}{L}{N}]+|[{W}]+(?![^{W}])|[{W}]+"
    _wide_gap = re.compile(f"[{merges.WHITE}] [{merges.WHITE}]|\0")

    def chunks(self, text: str) -> list[str]:
        if not text or self._wide_gap.search(text):
            return [text] if text else []
        return text.removeprefix(" ").replace(" ", "\0 ").split("\0") if text[0] != " " else (
            text.replace(" ", "\0 ").split("\0")[1:]
        )

    def measure(self, texts: list[str], budget: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's tokens, and how many bytes from its start keep within ``budget`` of them.

        A part of a text is counted with the pieces of the whole text, the last one cut.
        """
        rows, distinct, which = self.cut(texts)
        raw, words, chunks = self.words(distinct)
        _, counts = self.automaton.paths(raw, words)
        whole = np.zeros(len(words), dtype=np.int64)
        np.cumsum(counts[words[1:] - 1] if len(words) > 1 else [], out=whole[1:])
        tokens = np.concatenate(([0], np.cumsum(np.diff(whole[chunks])[which])))
        sizes = np.diff(words[chunks])
        sizes -= np.array([c[0] == merges.END and c[1:] in self.special for c in distinct.to_pylist()], dtype=np.int64)
        size = np.concatenate(([0], np.cumsum(sizes[which])))
        total, fitting = np.diff(tokens[rows]), np.diff(size[rows])
        for row in np.flatnonzero(total > budget):
            most = tokens[rows[row]] + budget
            at = np.searchsorted(tokens, most, side="right") - 1  # the chunk in which the budget ends
            fitting[row] = size[at] - size[rows[row]]
            chunk = which[at]
            if sizes[chunk] == words[chunks[chunk + 1]] - words[chunks[chunk]]:
                fitting[row] += self._within(counts, words, whole, chunks[chunk], chunks[chunk + 1], most - tokens[at])
        return total, fitting

    @staticmethod
    def _within(counts, words, whole, first: int, last: int, left: int) -> int:
        """The most bytes of a chunk, made of words ``first`` to ``last``, that have at most ``left`` tokens."""
        word = int(np.searchsorted(whole[first : last + 1] - whole[first], left, side="right")) - 1 + first
        if word == last:
            return int(words[last] - words[first])
        part = np.flatnonzero(counts[words[word] : words[word + 1]] <= left - (whole[word] - whole[first]))
        return int(words[word] - words[first] + (part[-1] + 1 if len(part) else 0))

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2, ... bytes of one text without special tokens, cut into the text's pieces."""
        raw, words, _ = self.words(pa.array([text] if text else [], pa.large_string()))
        _, counts = self.automaton.paths(raw, words)
        before = np.concatenate(([0], np.cumsum(counts[words[1:] - 1]))).astype(np.int64)
        return np.concatenate(([0], counts + np.repeat(before[:-1], np.diff(words))))


def counted(spark: SparkSession, text: Column, limit: int = LIMIT, path: str | None = None) -> Column:
    """``n_tokens`` of a text and ``fitting_bytes``, the length of its start that keeps within ``limit`` tokens."""
    vocabulary = SharedVocabulary(spark, path, VOCABULARY)

    @F.arrow_udf("struct<n_tokens: bigint, fitting_bytes: bigint>")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = vocabulary.coder(PrefixCounter)
        for column in columns:
            found = [counter.measure(texts, limit) for texts in counter.batches(column)]
            tokens, fitting = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
            yield pa.StructArray.from_arrays([pa.array(tokens), pa.array(fitting)], names=["n_tokens", "fitting_bytes"])

    return count(text)


def count_tokens(docs: DataFrame, limit: int = LIMIT, path: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, fitting_bytes`` of every document."""
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        counted(docs.sparkSession, F.col("text"), limit, path).alias("_"),
    ).select("doc_id", "n_bytes", "_.n_tokens", (F.col("_.n_tokens") > limit).alias("over_limit"), "_.fitting_bytes")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document against a limit of 512."""
    return count_tokens(read_documents(spark, data_dir))
