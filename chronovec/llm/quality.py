"""Quality scores by a vote of the nearest labelled documents in a latent-semantic space.

A document's features are the shares of hashed byte triples and of words that repeat the word before them, damped and
weighted by rarity. The leading singular vectors
of a labelled sample's features span the space; each document becomes a unit vector in it. Labelled vectors are few
and bounded, so they travel to every task, where exact cosine products with all of them are computed in blocks. The
nearest ``NEIGHBOURS`` vote with their label, weighted by similarity, and each label's votes are scaled to equal numbers.

Learning: at most ``SLOTS`` documents per label. Labelled documents are dealt into slots by a hash of their text (so
copies share a slot), and the least hash wins its slot. Only ids and hashes meet the labels; the winners' ids, few and
bounded, then travel to the texts. Of neighbours that are equally near, which ones vote is settled by their order of hashes.

Defined cases: a null or empty text has no features and gets the even score 0.5; rows without a label or with an unknown
one teach nothing; if only one label was learned, it is the score of all; without labels every score is 0.5; repeated
rows give repeated results; an empty table gives an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.llm.texts import blocks, fold, read_documents, text_bytes, word_hashes, words
from chronovec.session import ship_package

SLOTS = 1_500
FEATURES = 2_048
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 8
THRESHOLD = 0.7
_ROWS = 1_024


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Shares of hashed byte triples, and last that of doubled words, damped by a square root, for blocks of texts."""
    raw, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        for row in range(first, last, _ROWS):
            end = min(last, row + _ROWS)
            text, offs = raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            part, sizes = text.astype(np.uint32), np.diff(offs)
            out = np.zeros((end - row, FEATURES + 1), dtype=np.float32)
            if len(part) > 2:
                code = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2_654_435_761) >> np.uint32(21)
                owner = np.repeat(np.arange(end - row, dtype=np.int64), sizes)
                inside = owner[:-2] == owner[2:]
                found = np.bincount((owner[:-2] * FEATURES + code)[inside], minlength=len(out) * FEATURES)
                out[:, :-1] = np.sqrt(found.reshape(-1, FEATURES) / np.maximum(sizes - 2, 1)[:, None])
                out[:, -1] = np.sqrt(_doubled_words(text, offs))
            yield out


def _doubled_words(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the share of words that equal the word before them."""
    begin, end, rows = words(raw, offsets)
    hashes = word_hashes(raw, begin, end)
    same = np.concatenate(([0, 0], np.cumsum(hashes[1:] == hashes[:-1])))[: len(hashes) + 1]
    first = np.minimum(rows[:-1] + 1, rows[1:])
    return (same[rows[1:]] - same[first]) / np.maximum(np.diff(rows), 1)


@dataclass
class Voters:
    """The space and the labelled vectors in it; at most two times ``SLOTS`` of them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, rows: np.ndarray) -> np.ndarray:
        found = (rows * self.weights) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The share of the vote for label 1."""
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        nearness = self.place(rows) @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-nearness, count - 1, axis=1)[:, :count]
        votes = np.clip(np.take_along_axis(nearness, nearest, axis=1), 1e-6, 1).astype(np.float64) ** SHARPNESS
        for_one = self.labels[nearest] == 1
        ones = max(1, int((self.labels == 1).sum()))
        zeros = max(1, len(self.labels) - ones)
        good, bad = (votes * for_one).sum(axis=1) / ones, (votes * ~for_one).sum(axis=1) / zeros
        return np.where(rows.any(axis=1), good / (good + bad), 0.5)


def _feature_column(text: Column) -> Column:
    @F.arrow_udf("binary")
    def encoded(column: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for rows in features(column) for row in rows], pa.binary())

    return encoded(text)


def learn_voters(docs: DataFrame, labels: DataFrame, slots: int = SLOTS) -> Voters:
    """Voters from rows of ``doc_id, text`` and of ``doc_id, quality``. At most ``2 * slots`` rows of features reach the driver."""
    ship_package(docs.sparkSession)
    marked = docs.where(F.length("text") > 2).select("doc_id", F.xxhash64("text").alias("mark"))
    known = marked.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
    winners = known.groupBy("quality", F.pmod("mark", F.lit(slots)).alias("slot")).agg(F.min(F.struct("mark", "doc_id")).alias("_"))
    winners = winners.select("quality", "_.*")  # at most 2 * slots rows
    texts = docs.select("doc_id", "text").withColumn("mark", F.xxhash64("text")).join(F.broadcast(winners), ["doc_id", "mark"])
    chosen = texts.dropDuplicates(["quality", "mark"]).select("mark", "quality", _feature_column(F.col("text")).alias("row"))
    found = sorted(chosen.collect())
    table = np.array([np.frombuffer(r.row, dtype=np.float32) for r in found]).reshape(-1, FEATURES + 1)
    labels = np.array([r.quality for r in found], dtype=np.int8)
    weights = np.log((1 + len(table)) / (1 + (table > 0).sum(axis=0))).astype(np.float32) + 1
    table = table * weights
    _, vectors = np.linalg.eigh(table.T @ table)
    voters = Voters(weights, np.ascontiguousarray(vectors[:, : -DIMENSIONS - 1 : -1]), table[:0], labels)
    voters.vectors = voters.place(table / weights)
    return voters


def scored(spark: SparkSession, text: Column, voters: Voters) -> Column:
    """The share of the vote that a text's nearest labelled documents give label 1."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(voters)  # at most 2 * SLOTS vectors

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        found = [sent.value.score(rows) for rows in features(column)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return score(text)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of three folds out of four; the fourth is held out."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    held_out = fold("doc_id", 4) == 2
    voters = learn_voters(docs.where(~held_out), labels)
    return docs.select("doc_id", held_out.alias("held_out"), scored(spark, F.col("text"), voters).alias("score")).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
