"""Tokenizing records, flattening them into token events, counting tokens and building vocabularies.

The token-event table has one row per token occurrence: ``entity_id, record_id, pos, time, label, token_id`` and,
once weighted, ``inv_freq``. It is the input of every sampler and of the sequence builders.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronovec.functions.text import words
from chronovec.session import materialize, new_work_dir, ship_package

# Special tokens in id order, as word-piece vocabularies lay them out.
SPECIAL_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"]

# The largest vocabulary that word lookups copy to every executor; beyond it words are joined with the vocabulary.
MAX_SHIPPED_VOCAB = 5_000_000

# The largest per-token counts table that is broadcast to the token rows (ids and counts are two longs per row).
MAX_BROADCAST_COUNTS = 2_000_000


def vocabulary_dict(vocab: DataFrame) -> dict[str, int]:
    """The vocabulary as a token-to-id dict on the Spark driver; it is as large as the model that uses it."""
    return {r["token"]: int(r["token_id"]) for r in vocab.select("token", "token_id").collect()}


def spread(df: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """Hash-partition ``df`` over the cluster's cores when its input gives fewer partitions than cores.

    A small table stored as one file arrives as a single partition, which would run an expensive per-row step in
    one task. Large inputs already have many partitions and pass through without a shuffle. Streams pass through as
    they are: their micro-batches are partitioned by the file source.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    cols = key_cols or [c for c in df.columns if c in ("entity_id", "record_id", "user_name", "ids")] or df.columns
    return df.repartition(cores, *cols)


def _special_id(table: dict[str, int], token: str) -> int:
    if token not in table:
        raise ValueError(f"vocabulary has no {token} token")
    return table[token]


def tokenize_word_pieces(
    records: DataFrame,
    vocab: DataFrame,
    text_col: str = "text",
    out_col: str = "token_ids",
    boundary: bool = True,
    max_chars: int = 100,
) -> DataFrame:
    """Add uncased word-piece ids of ``text_col``, wrapped in ``[CLS]`` and ``[SEP]``; never padded or cut.

    The encoding runs in an Arrow-batched iterator UDF: each task builds the encoder once from a broadcast copy of
    the vocabulary and remembers words it has already covered. Null texts give null.
    """
    spark = records.sparkSession
    ship_package(spark)
    records = spread(records)
    table = vocabulary_dict(vocab)
    unk = _special_id(table, "[UNK]")
    cls_id = _special_id(table, "[CLS]") if boundary else None
    sep_id = _special_id(table, "[SEP]") if boundary else None
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from chronovec.functions.wordpiece import WordPieceEncoder

        encoder = WordPieceEncoder(shared.value, unk, cls_id, sep_id, max_chars)
        for texts in batches:
            yield pa.array([None if t is None else encoder.encode(t) for t in texts.to_pylist()], pa.list_(pa.int64()))

    return records.withColumn(out_col, encode(F.col(text_col)))


def tokenize_words(
    records: DataFrame,
    vocab: DataFrame,
    text_col: str = "text",
    out_col: str = "token_ids",
    boundary: bool = True,
    unk_id: int = 1,
    cls_id: int = 2,
    sep_id: int = 3,
    max_shipped: int = MAX_SHIPPED_VOCAB,
) -> DataFrame:
    """Word mode: lower-cased letter and digit runs looked up in the vocabulary; others map to ``unk_id``.

    Up to ``max_shipped`` entries the vocabulary is broadcast as a hash table and records stay where they are. A larger
    one is joined on the word. Both give the same ids.
    """
    look_up = _ids_by_hash if vocab.count() <= max_shipped else _ids_by_join
    found = look_up(records.withColumn("_words", words(F.col(text_col))), vocab, unk_id)
    ids = F.col("_ids")
    if boundary:
        ids = F.concat(F.array(F.lit(cls_id).cast("bigint")), ids, F.array(F.lit(sep_id).cast("bigint")))
    return found.withColumn(out_col, F.when(F.col(text_col).isNotNull(), ids)).drop("_words", "_ids")


def _ids_by_hash(records: DataFrame, vocab: DataFrame, unk_id: int) -> DataFrame:
    ship_package(records.sparkSession)
    shared = records.sparkSession.sparkContext.broadcast(vocabulary_dict(vocab))

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        get = shared.value.get
        for found in batches:
            yield found.map(lambda row: None if row is None else [get(word, unk_id) for word in row])

    return records.withColumn("_ids", look_up("_words"))


def _ids_by_join(records: DataFrame, vocab: DataFrame, unk_id: int) -> DataFrame:
    # Written first, so that the row numbers are the same wherever they are read.
    numbered = records.withColumn("_row", F.monotonically_increasing_id())
    numbered = materialize(numbered, new_work_dir(records.sparkSession, "words"))
    flat = numbered.select("_row", F.posexplode("_words").alias("_at", "_word"))
    ids = lookup_token_ids(flat, vocab, "_word", unk_id)
    rows = ids.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("_at", "token_id"))).alias("_found"))
    joined = numbered.join(rows, "_row", "left")
    return joined.withColumn("_ids", F.coalesce(F.col("_found.token_id"), F.array().cast("array<bigint>"))).drop("_row", "_found")


def explode_tokens(
    records: DataFrame,
    ids_col: str = "token_ids",
    tie_cols: list[str] | None = None,
    key_cols: list[str] | None = None,
    keep_cols: list[str] | None = None,
) -> DataFrame:
    """One row per token occurrence, with ``pos`` numbered from 0 within each record key.

    Rows sharing the key (re-sent posts) continue the numbering in ``tie_cols`` order, by default
    ``(time, label, text)``, so the key with ``pos`` stays unique. Empty arrays give no rows.
    """
    key_cols = key_cols or ["entity_id", "record_id"]
    tie_cols = tie_cols if tie_cols is not None else ["time", "label", "text"]
    keep_cols = keep_cols if keep_cols is not None else ["time", "label"]
    w = Window.partitionBy(*key_cols).orderBy(*tie_cols).rowsBetween(Window.unboundedPreceding, -1)
    with_offset = records.withColumn(
        "_offset", F.coalesce(F.sum(F.size(ids_col)).over(w), F.lit(0)).cast("int")
    )
    exploded = with_offset.select(*key_cols, *keep_cols, "_offset", F.posexplode(ids_col).alias("_i", "token_id"))
    return exploded.select(
        *key_cols, (F.col("_offset") + F.col("_i")).cast("int").alias("pos"), *keep_cols, "token_id"
    )


def token_counts(tokens: DataFrame, token_col: str = "token_id") -> DataFrame:
    """Occurrences of each token (not the number of records holding it). Partial counts are combined map-side."""
    return tokens.groupBy(token_col).agg(F.count(F.lit(1)).alias("count"))


def inverse_frequency(tokens: DataFrame, counts: DataFrame | None = None, token_col: str = "token_id") -> DataFrame:
    """Attach ``inv_freq = 1 / count`` of each row's token; a token missing from supplied counts counts as 1.

    The counts table has one row per distinct token. Up to ``MAX_BROADCAST_COUNTS`` rows it is broadcast, so a
    frequent token never becomes a hot shuffle key; a larger one is joined by a shuffle, where adaptive execution
    splits the partitions of frequent tokens.
    """
    counts = token_counts(tokens, token_col) if counts is None else counts
    counts = counts.select(token_col, "count")
    if counts.count() <= MAX_BROADCAST_COUNTS:
        counts = F.broadcast(counts)
    joined = tokens.join(counts, token_col, "left")
    return joined.withColumn("inv_freq", F.lit(1.0) / F.coalesce(F.col("count"), F.lit(1)).cast("double")).drop("count")


def build_vocabulary(
    terms: DataFrame,
    term_col: str,
    max_size: int,
    specials: list[str] | None = None,
) -> DataFrame:
    """A dense vocabulary: the special tokens first (count null), then terms by falling count, ties by term.

    Only the ``max_size - len(specials)`` most frequent terms are kept; that top-k is taken with per-partition
    heaps and one small merge, so the output size, not the data size, bounds the final sort.
    """
    specials = SPECIAL_TOKENS if specials is None else specials
    keep = max_size - len(specials)
    spark = terms.sparkSession
    special_rows = spark.createDataFrame(
        [(i, t, True, None) for i, t in enumerate(specials)][:max_size],
        "token_id bigint, token string, is_special boolean, count bigint",
    )
    if keep <= 0:
        return special_rows
    counted = (
        terms.where(F.col(term_col).isNotNull())
        .where(~F.col(term_col).isin(specials))
        .groupBy(F.col(term_col).alias("token"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    top = counted.orderBy(F.desc("count"), F.asc("token")).limit(keep)
    ranked = top.select(
        (F.row_number().over(Window.orderBy(F.desc("count"), F.asc("token"))) + F.lit(len(specials) - 1))
        .cast("bigint")
        .alias("token_id"),
        "token",
        F.lit(False).alias("is_special"),
        "count",
    )
    return special_rows.unionByName(ranked)


def lookup_token_ids(df: DataFrame, vocab: DataFrame, token_col: str = "token", unk_id: int = 1) -> DataFrame:
    """Replace a token string column by its vocabulary id, unknown tokens taking ``unk_id``.

    The vocabulary is small next to the token table, so Spark broadcasts it when its size allows.
    """
    v = vocab.select(F.col("token").alias("_tok"), F.col("token_id").alias("_tid"))
    return (
        df.join(v, df[token_col] == v["_tok"], "left")
        .withColumn("token_id", F.coalesce(F.col("_tid"), F.lit(unk_id).cast("bigint")))
        .drop("_tok", "_tid")
    )
