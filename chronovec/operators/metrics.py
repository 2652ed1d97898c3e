"""Losses, accuracy, exact AUROC and model choice over scored tables. All are grouped aggregates in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronovec.operators.ranking import prefix_sums


def bce_cell(z, y) -> Column:
    """Binary cross-entropy of a logit against a 0/1 label, ``max(z,0) - z·y + log1p(exp(-|z|))``; finite for any z."""
    z = F.col(z) if isinstance(z, str) else z
    y = F.col(y) if isinstance(y, str) else y
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def bce_array(zs, ys) -> Column:
    """Sum of :func:`bce_cell` over two aligned arrays."""
    zs = F.col(zs) if isinstance(zs, str) else zs
    ys = F.col(ys) if isinstance(ys, str) else ys
    cells = F.zip_with(zs, ys, lambda z, y: F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z))))
    return F.aggregate(cells, F.lit(0.0), lambda acc, x: acc + x)


def top1_hit(zs) -> Column:
    """1.0 when the first score is at least every other score (a tie goes to the first), else 0.0."""
    zs = F.col(zs) if isinstance(zs, str) else zs
    return (F.element_at(zs, 1) >= F.array_max(zs)).cast("double")


def auroc(scored: DataFrame, by: list[str], score_col: str = "score", label_col: str = "label",
          zero_for_one_class: bool = False) -> DataFrame:
    """Exact AUROC per group: ``by..., p, n, auroc``; ties count one half.

    Rows are first reduced to one row per group and distinct score with its positive and negative counts. The
    negatives below each score come from a range-partitioned running sum, so one large group is still summed by
    many tasks. A group with one class gives null, or 0 with ``zero_for_one_class``.
    """
    per_score = scored.groupBy(*by, F.col(score_col).alias("_s")).agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("bigint").alias("_pos"),
        F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).cast("bigint").alias("_neg"),
    )
    with_below = prefix_sums(per_score, ["_s"], ["_neg"], group_cols=by)
    terms = with_below.withColumn(
        "_t", F.col("_pos").cast("double") * (F.col("_neg_before").cast("double") + F.col("_neg").cast("double") / 2.0)
    )
    agg = terms.groupBy(*by).agg(
        F.sum("_pos").cast("bigint").alias("p"), F.sum("_neg").cast("bigint").alias("n"), F.sum("_t").alias("_area")
    )
    one_class = (F.col("p") == 0) | (F.col("n") == 0)
    fallback = F.lit(0.0) if zero_for_one_class else F.lit(None).cast("double")
    value = F.when(one_class, fallback).otherwise(F.col("_area") / (F.col("p").cast("double") * F.col("n").cast("double")))
    return agg.select(*by, "p", "n", value.alias("auroc"))


def best_rows(history: DataFrame, group_cols: list[str], value_col: str = "value", step_col: str = "step",
              mode: str = "min", carry: list[str] | None = None) -> DataFrame:
    """Per group, the row with the lowest value (``mode='min'``) or highest (any other mode), earliest step on ties.

    A grouped minimum over a struct that leads with the (possibly negated) value and then the step, so no window
    is needed and partial results combine map-side.
    """
    carry = carry or []
    lead = F.col(value_col) if mode == "min" else -F.col(value_col)
    best = history.groupBy(*group_cols).agg(
        F.min(F.struct(lead.alias("_v"), F.col(step_col).alias("_step"), *[F.col(c).alias(f"_c_{c}") for c in carry],
                       F.col(value_col).alias("_value"))).alias("_b")
    )
    return best.select(
        *group_cols,
        *[F.col(f"_b._c_{c}").alias(c) for c in carry],
        F.col("_b._step").alias(step_col),
        F.col("_b._value").alias(value_col),
    )


class PlateauRate:
    """A learning rate that is multiplied by ``factor`` once more than ``patience`` evaluations in a row bring no gain."""

    def __init__(self, rate: float, factor: float = 0.1, patience: int = 1):
        self.rate, self.factor, self.patience, self.bad = rate, factor, patience, 0

    def record(self, gained: bool) -> None:
        self.bad = 0 if gained else self.bad + 1
        if self.bad > self.patience:
            self.rate, self.bad = self.rate * self.factor, 0
