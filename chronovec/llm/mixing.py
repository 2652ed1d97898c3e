"""Mixing sources to target weights: how often each document is repeated so that every source reaches its share.

A document's size is its number of words. The mix is to hold ``share`` times all words; sources receive it by weight,
but none more than ``max_repeats`` times its own words, and what a full source can't take goes to the others by
weight. A source's repetition rate is its target over its words. Each document is taken ``floor(rate)`` times, and
once more with the rate's fraction as probability, drawn from a hash of the row, so that reruns agree.

Defined cases: a null or empty text has size 0 and is repeated like any other row but adds no words; a null source is a
source of its own, last in order; repeated rows draw alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronovec.llm.texts import read_documents
from chronovec.session import materialize, new_work_dir

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2.0
SEEDS = 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Weights are dealt to the sources in code-point order, repeating. A source's target is ``min(cap, level * weight)``.
    The level at which the targets add up to the wanted total lies before the first source, by ``cap / weight``, at
    whose own level the total is reached; running sums over the per-source totals find it without iterating.
    """
    nth = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.get(dealt, (F.row_number().over(nth) - 1) % len(weights)))
        .withColumn("_cap", F.col("source_size") * max_repeats)
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_wanted", F.least(F.lit(share), F.lit(max_repeats)) * F.sum("source_size").over(everything))
        .withColumn("_capped", F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
        .withColumn(
            "_open", F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        )
        .withColumn("_reached", F.col("_capped") + F.col("_full_at") * F.col("_open") >= F.col("_wanted") * (1 - 1e-12))
        .withColumn(
            "_level",
            F.max(F.when(F.col("_reached"), (F.col("_wanted") - F.col("_capped")) / F.col("_open"))).over(everything),
        )
        .select("source", "source_size", F.least("_cap", F.col("_level") * F.col("_weight")).alias("target"))
    )


def copies(rate: Column, *row: Column, seed: int | Column = 0) -> Column:
    """``floor(rate)`` plus one with the fraction's probability, drawn from a hash of the row's columns."""
    draw = F.shiftrightunsigned(F.xxhash64(seed if isinstance(seed, Column) else F.lit(seed), *row), 11) / F.lit(float(1 << 53))
    whole = F.floor(rate)
    return (whole + F.when(draw < rate - whole, 1).otherwise(0)).cast("int")


def _plan(sizes: DataFrame, seeds: int, **targets) -> DataFrame:
    """``_source, source_size, target, _rate, _seed`` for each source, from rows of ``source, size, row_hash``.

    Chance decides which documents are taken once more, which matters where few or long documents make up a source. So
    the words that each of ``seeds`` seeds would take are added up in one pass, and a source keeps the seed that comes
    nearest to its target, the first of equals.
    """
    spark = sizes.sparkSession
    # Written, the table of sources has a known size, by which Spark broadcasts it or shuffles.
    plan = materialize(source_targets(sizes, **targets), new_work_dir(spark, "mix-targets"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = plan.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("_rate"))
    rated = sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    taken = [F.sum(F.col("size") * copies(F.col("_rate"), F.col("row_hash"), seed=seed)) for seed in range(seeds)]
    off = rated.groupBy("_source").agg(F.array(*taken).alias("taken"), F.first("target").alias("target"))
    away = F.transform("taken", lambda words: F.abs(words - F.col("target")))
    chosen = off.select(F.col("_source").alias("_chosen"), (F.array_position(away, F.array_min(away)) - 1).cast("int").alias("_seed"))
    plan = plan.join(chosen, F.col("_source").eqNullSafe(F.col("_chosen"))).drop("_chosen")
    return materialize(plan, new_work_dir(spark, "mix-plan"))


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def repeat_counts(docs: DataFrame, seeds: int = SEEDS, **targets) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for rows with ``doc_id, text, source``.

    The texts are read once; what follows works on one small row per document.
    """
    slim = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _row_hash().alias("row_hash"))
    slim = materialize(slim, new_work_dir(docs.sparkSession, "mix-sizes"))
    planned = slim.join(_plan(slim, seeds, **targets), F.col("source").eqNullSafe(F.col("_source")))
    return planned.withColumn("copies", copies(F.col("_rate"), F.col("row_hash"), seed=F.col("_seed"))).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix(docs: DataFrame, seeds: int = SEEDS, **targets) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, with their own columns."""
    slim = docs.select("source", word_count(F.col("text")).alias("size"), _row_hash().alias("row_hash"))
    slim = materialize(slim, new_work_dir(docs.sparkSession, "mix-sizes"))
    plan = _plan(slim, seeds, **targets)
    plan = plan.select(*[F.col(c).alias(f"_mix{c}") for c in ("_source", "_rate", "_seed")])
    times = copies(F.col("_mix_rate"), _row_hash(), seed=F.col("_mix_seed"))
    return (
        docs.join(plan, F.col("source").eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), times)))
        .select(*[docs[c] for c in docs.columns])
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document for a mix of 150% of all words, weighted 5, 2, 1 over the sources in turn."""
    return repeat_counts(read_documents(spark, data_dir))
