"""Stored skip-gram draws: validation, decoding and scoring against a vector checkpoint.

A draw is ``example_id, entity, epoch, target, context, labels`` with the positive first in ``context`` and
``labels`` equal to one followed by zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronovec.operators.vectors import dot, lookup_vectors, sized_for_join


def vocabulary_bounds(vocab: DataFrame) -> tuple[int, int, int]:
    """``(min id, max id, number of ids)`` of a vocabulary: one small aggregate."""
    r = vocab.agg(F.min("token_id").alias("lo"), F.max("token_id").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return int(r["lo"]), int(r["hi"]), int(r["n"])


def _in_vocab(ids: Column, lo: int, hi: int) -> Column:
    return ids.between(F.lit(lo), F.lit(hi))


def draw_check_reason(vocab: DataFrame, length: int = 11) -> Column:
    """The first failing check of a draw, or null: null context, length, id range, labels.

    Ids are checked against the vocabulary's id range, which requires the ids to be dense; a vocabulary with
    gaps is refused rather than checked wrongly.
    """
    lo, hi, n = vocabulary_bounds(vocab)
    if hi - lo + 1 != n:
        raise ValueError("vocabulary ids are not dense; id range checks need dense ids")
    ctx = F.col("context")
    labels = F.col("labels")
    bad_len = (F.size(ctx) != F.size(labels)) | (F.size(ctx) != F.lit(length))
    bad_ids = (~_in_vocab(F.col("target"), lo, hi)) | F.exists(ctx, lambda c: c.isNull() | ~_in_vocab(c, lo, hi))
    expected = F.concat(F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), F.size(labels) - F.lit(1)))
    bad_labels = labels.cast("array<double>") != expected
    return (
        F.when(ctx.isNull(), F.lit("null_context"))
        .when(bad_len, F.lit("length"))
        .when(bad_ids, F.lit("id_range"))
        .when(bad_labels, F.lit("labels"))
    )


def validate_draws(draws: DataFrame, vocab: DataFrame, length: int = 11) -> DataFrame:
    """Every draw with ``reason`` (null when valid) and ``valid``."""
    reason = draw_check_reason(vocab, length)
    return draws.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def decode_draws(draws: DataFrame, vocab: DataFrame) -> DataFrame:
    """``example_id, target_token, context_tokens``; ids missing from the vocabulary decode to null.

    The vocabulary travels as one array value in id order (a scalar subquery), so a lookup is an index and needs no
    shuffle.
    """
    last = vocab.agg(F.max("token_id")).first()[0] or 0
    every = draws.sparkSession.range(last + 1).withColumnRenamed("id", "token_id").join(vocab, "token_id", "left")
    entries = F.array_sort(F.collect_list(F.struct("token_id", "token")))
    names = every.agg(F.transform(entries, lambda e: e["token"]).alias("names")).scalar()

    def name(token_id: Column) -> Column:
        return F.when(token_id.between(0, last), F.get(F.col("_vocab"), token_id.cast("int")))

    return draws.withColumn("_vocab", names).select(
        "example_id",
        name(F.col("target")).alias("target_token"),
        F.when(F.col("context").isNotNull(), F.transform("context", name)).alias(
            "context_tokens"
        ),
    )


def score_cells(draws: DataFrame, target: DataFrame, context: DataFrame) -> DataFrame:
    """One row per context entry: ``example_id, epoch, j, context_id, label, z`` with ``z = T[target]·C[context_j]``.

    Both vector tables are model-sized and broadcast after a size check; an id without a vector fails the job.
    """
    cells = draws.select(
        "example_id", "epoch", "target", F.posexplode(F.arrays_zip("context", "labels")).alias("j", "_c")
    ).select("example_id", "epoch", "target", F.col("j").cast("int"), F.col("_c.context").alias("context_id"),
             F.col("_c.labels").cast("double").alias("label"))
    t = lookup_vectors(cells, target, "target", "_tv", vectors_sized=sized_for_join(target))
    c = lookup_vectors(t, context, "context_id", "_cv", vectors_sized=sized_for_join(context))
    return c.select("example_id", "epoch", "j", "context_id", "label", dot("_tv", "_cv").alias("z"))



def draw_scores(cells: DataFrame) -> DataFrame:
    """Per draw from its scored cells: ``example_id, epoch, loss_sum, n_cells, hit``.

    ``hit`` is 1.0 when the positive's score is at least that of every negative (a tie is a hit).
    """
    from chronovec.operators.metrics import bce_cell

    return cells.groupBy("example_id", "epoch").agg(
        F.sum(bce_cell("z", "label")).alias("loss_sum"),
        F.count(F.lit(1)).alias("n_cells"),
        F.max(F.when(F.col("j") == 0, F.col("z"))).alias("_z0"),
        F.max(F.when(F.col("j") > 0, F.col("z"))).alias("_zmax"),
    ).select(
        "example_id", "epoch", "loss_sum", "n_cells",
        F.when(F.col("_zmax").isNull() | (F.col("_z0") >= F.col("_zmax")), F.lit(1.0)).otherwise(F.lit(0.0)).alias("hit"),
    )
