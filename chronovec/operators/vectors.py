"""Vector tables: random initialisation, id-to-vector lookups, dot products, element-wise sums and exact search.

A vector table has one row per token id with an ``array<double>``. It is model-sized (vocabulary times dimension),
so joins against it broadcast it once its size has been checked; beyond the limit they fall back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronovec.functions import keyed
from chronovec.session import ship_package

# The largest vector table (in bytes of doubles) that joins copy to every executor.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
PARTIALS_PER_ROW = 128  # partial sums that meet in one row


def dot(a, b) -> Column:
    """Sum of the element-wise product of two equal-length arrays."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def squared_distance(a, b) -> Column:
    """Sum of squared element-wise differences."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def scale(vec, factor) -> Column:
    vec = F.col(vec) if isinstance(vec, str) else vec
    factor = factor if isinstance(factor, Column) else F.lit(float(factor))
    return F.transform(vec, lambda x: x * factor)


def table_bytes(vectors: DataFrame, vec_col: str = "vector") -> int:
    """Bytes of doubles held by a vector table: one small aggregate."""
    row = vectors.agg(F.sum(F.size(vec_col)).alias("n")).first()
    return int(row["n"] or 0) * 8


def sized_for_join(vectors: DataFrame, vec_col: str = "vector", limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """The table marked for broadcast when it is under ``limit`` bytes, as it is for a shuffle join otherwise."""
    return F.broadcast(vectors) if table_bytes(vectors, vec_col) <= limit else vectors


def lookup_vectors(
    df: DataFrame,
    vectors: DataFrame,
    on: str,
    out_col: str = "vector",
    strict: bool = True,
    vectors_sized: DataFrame | None = None,
) -> DataFrame:
    """Attach the vector of ``df[on]``. With ``strict`` an id without a vector fails the job instead of giving null."""
    v = vectors_sized if vectors_sized is not None else sized_for_join(vectors)
    v = v.select(F.col("token_id").alias("_vid"), F.col("vector").alias(out_col))
    joined = df.join(v, df[on] == v["_vid"], "left")
    if strict:
        missing = F.raise_error(F.concat(F.lit("no vector for token id "), F.col(on).cast("string")))
        joined = joined.withColumn(out_col, F.when(F.col("_vid").isNull(), missing).otherwise(F.col(out_col)))
    return joined.drop("_vid")


def init_embeddings(ids: DataFrame, dim: int = 512, seed: int = 42, std: float = 1.0, purpose: str = "init") -> DataFrame:
    """``token_id, vector``: ``dim`` independent N(0, std²) values per id, keyed by seed, id and position."""
    if dim < 1:
        raise ValueError("dim must be positive")
    values = F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda j: keyed.normal(seed, purpose, F.col("token_id"), j) * F.lit(float(std)),
    )
    return ids.select(F.col("token_id").cast("bigint").alias("token_id"), values.alias("vector"))


def sum_vectors(df: DataFrame, key_cols: list[str], vec_col: str, out_col: str | None = None) -> DataFrame:
    """Element-wise sum of ``vec_col`` per key.

    The arrays are flattened to ``(key, dim, value)`` and summed with a grouped aggregate, so partial sums are
    combined map-side and a key with very many rows (a frequent token) is spread over all tasks before the
    exchange. Only the per-key result, one value per dimension, is gathered back into an array.
    """
    out_col = out_col or vec_col
    flat = df.select(*key_cols, F.posexplode(vec_col).alias("_d", "_x"))
    summed = flat.groupBy(*key_cols, "_d").agg(F.sum("_x").alias("_x"))
    return summed.groupBy(*key_cols).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_d", "_x"))), lambda s: s["_x"]).alias(out_col)
    )


def sum_vectors_dense(df: DataFrame, key_cols: list[str], vec_col: str, out_col: str | None = None,
                      weight_col: str | None = None) -> DataFrame:
    """Element-wise sum of ``vec_col`` (each row scaled by ``weight_col`` when given) per key, for wide vectors.

    Each partition first adds its own rows per key with NumPy, so at most one partial vector per key and partition
    leaves the task. The partials of ``PARTIALS_PER_ROW`` neighbouring partitions are added first, then their sums, so no
    row ever gathers the partials of all tasks. Nothing is flattened to one row per dimension, and a row's weight is applied once
    per row inside the task.
    """
    out_col = out_col or vec_col
    spark = df.sparkSession
    ship_package(spark)
    src = df.select(*key_cols, vec_col, *([weight_col] if weight_col else []))
    schema = df.select(*key_cols, vec_col).schema

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            arrays = pdf[vec_col].map(lambda a: np.asarray(a, dtype=np.float64)).to_numpy()
            if weight_col:
                weights = pdf[weight_col].to_numpy(dtype=np.float64)
                arrays = pd.Series([a * w for a, w in zip(arrays, weights)], dtype=object).to_numpy()
                pdf = pdf.drop(columns=[weight_col])
            if len({a.shape for a in arrays}) > 1:
                # Keys of different widths (such as one row per named parameter) are added row by row.
                for row, a in zip(pdf[key_cols].itertuples(index=False, name=None), arrays):
                    acc[row] = acc[row] + a if row in acc else a.copy()
                continue
            codes = pdf.groupby(key_cols, sort=False, dropna=False).ngroup().to_numpy()
            firsts = pdf.drop_duplicates(subset=key_cols).reset_index(drop=True)
            mat = np.stack(arrays)
            sums = np.zeros((len(firsts), mat.shape[1]))
            np.add.at(sums, codes, mat)
            # Group numbers follow first appearance, as the rows of ``firsts`` do.
            for i, row in enumerate(firsts[key_cols].itertuples(index=False, name=None)):
                if row in acc:
                    acc[row] += sums[i]
                else:
                    acc[row] = sums[i].copy()
        if acc:
            keys = list(acc)
            out = pd.DataFrame(keys, columns=key_cols)
            out[vec_col] = [acc[k] for k in keys]
            yield out

    parts = src.mapInPandas(partial, schema)
    parts = parts.withColumn("_group", F.floor(F.spark_partition_id() / PARTIALS_PER_ROW))
    zeros = F.transform(F.element_at("_parts", 1), lambda _: F.lit(0.0))
    total = F.aggregate("_parts", zeros, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))
    for keys in ([*key_cols, "_group"], key_cols):
        gathered = parts.groupBy(*keys).agg(F.collect_list(vec_col).alias("_parts"))
        parts = gathered.select(*keys, total.alias(vec_col))
    return parts.withColumnRenamed(vec_col, out_col)


def exact_topk(queries: np.ndarray, qids: np.ndarray, base: np.ndarray, bids: np.ndarray, k: int):
    """Top ``k`` base rows per query by exact squared distance, ties by id; yields (qid, id, dist) arrays."""
    qn = (queries * queries).sum(1)
    bn = (base * base).sum(1)
    approx = qn[:, None] - 2.0 * queries @ base.T + bn[None, :]
    kk = min(k, base.shape[0])
    out_q, out_b, out_d = [], [], []
    for i in range(queries.shape[0]):
        row = approx[i]
        kth = np.partition(row, kk - 1)[kk - 1]
        margin = 1e-9 * (1.0 + abs(kth) + qn[i])
        cand = np.nonzero(row <= kth + margin)[0]
        diff = base[cand] - queries[i]
        exact = (diff * diff).sum(1)
        order = np.lexsort((bids[cand], exact))[:kk]
        out_q.append(np.full(len(order), qids[i]))
        out_b.append(bids[cand][order])
        out_d.append(exact[order])
    return np.concatenate(out_q), np.concatenate(out_b), np.concatenate(out_d)


def knn_l2(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    query_col: str = "query_id",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Exact ``k`` nearest vectors by squared Euclidean distance: ``query_id, rank, token_id, sq_dist``.

    ``queries`` has ``query_id, vector``. The query matrix is broadcast (its size is checked; larger query sets
    are processed in blocks that each fit), every partition of ``vectors`` keeps its own top ``k`` per query with
    NumPy block products, and one small shuffle of ``k`` candidates per partition and query merges them. Ties are
    broken by token id. No pair table is ever built.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    q = queries.select(F.col(query_col).alias("query_id"), "vector")
    qbytes = table_bytes(q)
    blocks = max(1, -(-qbytes // limit_bytes))
    if blocks > 1:
        q = q.withColumn("_block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    parts = []
    for b in range(blocks):
        qb = q.where(F.col("_block") == b).drop("_block") if blocks > 1 else q
        rows = qb.collect()
        if not rows:
            continue
        qids = np.array([r["query_id"] for r in rows], dtype=np.int64)
        qmat = np.array([list(r["vector"]) for r in rows], dtype=np.float64)
        shared = spark.sparkContext.broadcast((qids, qmat))

        def per_partition(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids_list, vec_list = [], []
            for pdf in batches:
                ids_list.append(pdf["token_id"].to_numpy(dtype=np.int64))
                vec_list.extend(pdf["vector"].tolist())
            if not ids_list or sum(len(x) for x in ids_list) == 0:
                return
            bids = np.concatenate(ids_list)
            base = np.array([np.asarray(v, dtype=np.float64) for v in vec_list])
            qi, qm = shared.value
            step = max(1, 2_000_000 // max(1, base.shape[0]))
            for s in range(0, len(qi), step):
                a, bb, d = exact_topk(qm[s:s + step], qi[s:s + step], base, bids, k)
                yield pd.DataFrame({"query_id": a, "token_id": bb, "sq_dist": d})

        cand = vectors.select("token_id", "vector").mapInPandas(
            per_partition, "query_id bigint, token_id bigint, sq_dist double"
        )
        parts.append(cand)
    if not parts:
        return spark.createDataFrame([], "query_id bigint, rank int, token_id bigint, sq_dist double")
    cand = parts[0]
    for p in parts[1:]:
        cand = cand.unionByName(p)
    w = Window.partitionBy("query_id").orderBy("sq_dist", "token_id")
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "token_id", "sq_dist")
