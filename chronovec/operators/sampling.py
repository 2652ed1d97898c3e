"""Drawing skip-gram training examples from token timelines.

Every draw is an aggregate. The row with the least ``-log(u) / w`` over a group is a draw in proportion to ``w``
(an exponential race), so a weighted choice is a ``min_by`` that Spark combines map-side; a long timeline is
never gathered into one task or one array. Each target is chosen first and joined back to its own entity's rows,
which costs one pass over the timeline per draw and never builds all pairs of a timeline. The rows of an entity with a
large share of all events are spread over tasks in these joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronovec.functions import keyed
from chronovec.operators.heavy import join_spread
from chronovec.operators.ranking import global_rank

_TARGET_FIELDS = ["record_id", "pos", "time", "token_id"]
# log(-log u) lies between -36.8 and 3.7 for every keyed u, as these are at least 2**-53 away from 0 and 1.
_SCORE_SPAN = 41.0


def sample_targets(
    tokens: DataFrame,
    draws: int = 1,
    seed: int = 42,
    weight_col: str = "inv_freq",
    entity_col: str = "entity_id",
    extra_fields: list[str] | None = None,
) -> DataFrame:
    """One token row per ``(entity, draw)``, chosen with probability ``weight / Σ weight`` within the entity.

    Returns ``entity, draw, record_id, pos, time, token_id`` (plus ``extra_fields``) of the chosen row.
    """
    fields = _TARGET_FIELDS + (extra_fields or [])
    x = tokens.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    u = keyed.uniform(seed, "target", F.col("draw"), F.col(entity_col), F.col("record_id"), F.col("pos"))
    x = x.withColumn("_score", -F.log(u) / F.col(weight_col))
    return x.groupBy(entity_col, "draw").agg(*[F.min_by(f, "_score").alias(f) for f in fields])


def first_targets(tokens: DataFrame, entity_col: str = "entity_id") -> DataFrame:
    """Per entity, the row with the smallest ``(time, record_id, pos)``: a fixed target for inspection."""
    first = tokens.groupBy(entity_col).agg(F.min(F.struct("time", "record_id", "pos", "token_id")).alias("_t"))
    return first.select(entity_col, F.lit(1).alias("draw"), *[F.col(f"_t.{f}").alias(f) for f in _TARGET_FIELDS])


def _log_kernel(dt: Column, sigma: float) -> Column:
    return -(dt * dt) / F.lit(2.0 * sigma * sigma) - F.lit(math.log(sigma * math.sqrt(2.0 * math.pi)))


def _join_targets(tokens: DataFrame, targets: DataFrame, entity_col: str, *extra: str) -> DataFrame:
    t = targets.select(
        entity_col,
        "draw",
        F.col("record_id").alias("_t_record"),
        F.col("pos").alias("_t_pos"),
        F.col("time").alias("_t_time"),
        F.col("token_id").alias("target"),
        *extra,
    )
    return join_spread(tokens, t, entity_col, ["record_id", "pos"])


def time_kernel_weights(
    tokens: DataFrame, targets: DataFrame, sigma: float = 0.25, entity_col: str = "entity_id"
) -> DataFrame:
    """Gaussian closeness of every event of an entity to its target: ``dt``, ``log_w`` and normalised ``prob``.

    ``prob`` is computed from ``log_w - max(log_w)``, so it stays finite where every weight underflows. The maximum and
    the sum are aggregates attached to the targets, not windows, so a long timeline is summed in parallel.
    """
    keys = [entity_col, "draw"]
    log_w = _log_kernel(F.col("time") - F.col("_t_time"), sigma)
    relative = F.exp(log_w - F.col("_peak"))
    peak = _join_targets(tokens, targets, entity_col).groupBy(*keys).agg(F.max(log_w).alias("_peak"))
    targets = targets.join(peak, keys)
    total = _join_targets(tokens, targets, entity_col, "_peak").groupBy(*keys).agg(F.sum(relative).alias("_total"))
    x = _join_targets(tokens, targets.join(total, keys), entity_col, "_peak", "_total")
    x = x.withColumn("dt", F.col("time") - F.col("_t_time")).withColumn("log_w", log_w)
    return x.withColumn("prob", relative / F.col("_total")).drop("_peak", "_total")


def sample_time_context(
    tokens: DataFrame,
    targets: DataFrame,
    sigma: float = 0.25,
    seed: int = 42,
    exclude_self: bool = False,
    entity_col: str = "entity_id",
) -> DataFrame:
    """One positive per target, drawn from the same entity with weight ``exp(-dt² / 2σ²)``.

    The draw is taken in log space, ``argmin(log(-log u) - log w)``, so a weight that underflows never divides.
    The target row itself can be drawn unless ``exclude_self``. Returns ``entity, draw, target, positive, dt``.

    Where it can, rows so far away that no ``u`` lets them beat it are left out before they are given one.
    """
    x = _join_targets(tokens, targets, entity_col)
    if exclude_self:
        x = x.where(~((F.col("record_id") == F.col("_t_record")) & (F.col("pos") == F.col("_t_pos"))))
    x = x.withColumn("dt", F.col("time") - F.col("_t_time"))
    if not exclude_self:
        x = x.where(F.coalesce(F.abs("dt") <= sigma * math.sqrt(2.0 * _SCORE_SPAN), F.lit(True)))
    u = keyed.uniform(seed, "time_context", F.col("draw"), F.col(entity_col), F.col("record_id"), F.col("pos"))
    x = x.withColumn("_score", F.log(-F.log(u)) + (F.col("dt") * F.col("dt")) / F.lit(2.0 * sigma * sigma))
    return x.groupBy(entity_col, "draw").agg(
        F.first("target").alias("target"),
        F.min_by("token_id", "_score").alias("positive"),
        F.min_by("dt", "_score").alias("dt"),
    )


def timeline_positions(tokens: DataFrame, entity_col: str = "entity_id") -> DataFrame:
    """Add ``tpos``, the 1-based rank of a row in its entity's ``(time, record_id, pos)`` order, and ``n_events``.

    A global rank (range partitioned, so a large entity spreads over many tasks) minus the entity's first rank
    gives the position without a window over the entity.
    """
    ranked = global_rank(tokens, [entity_col, "time", "record_id", "pos"], "_g")
    bounds = ranked.groupBy(entity_col).agg(F.min("_g").alias("_g0"), F.count(F.lit(1)).alias("n_events"))
    return (
        join_spread(ranked, bounds, entity_col, ["record_id", "pos"])
        .withColumn("tpos", F.col("_g") - F.col("_g0") + F.lit(1))
        .drop("_g", "_g0")
    )


def placed_targets(
    tokens: DataFrame, draws: int = 1, seed: int = 42, entity_col: str = "entity_id"
) -> tuple[DataFrame, DataFrame]:
    """All rows with their place ``tpos`` in the timelines of all entities, one after another, and sampled targets.

    The targets also have the places at which their timeline begins and ends, ``first`` and ``n_events``. Only these few rows
    are joined with them.
    """
    placed = global_rank(tokens, [entity_col, "time", "record_id", "pos"], "tpos")
    ends = placed.groupBy(entity_col).agg(F.min("tpos").alias("first"), F.max("tpos").alias("n_events"))
    return placed, sample_targets(placed, draws, seed, entity_col=entity_col, extra_fields=["tpos"]).join(ends, entity_col)


def sample_window_context(
    positioned: DataFrame,
    targets: DataFrame,
    window: int = 5,
    seed: int = 42,
    entity_col: str = "entity_id",
) -> DataFrame:
    """One positive per target, uniform among the rows 1 to ``window`` positions away along the timeline.

    ``positioned`` comes from :func:`timeline_positions` and ``targets`` must carry ``tpos`` and ``n_events``; or both come from
    :func:`placed_targets`.
    The window stops at the timeline's ends, crosses record boundaries and never holds the target itself; a
    one-event timeline gives no row. The chosen position is computed arithmetically and joined once, so no
    pairs within the window are built. Returns ``entity, draw, target, positive, offset``.
    """
    first = F.col("first") if "first" in targets.columns else F.lit(1)
    lo = F.greatest(F.col("tpos") - F.lit(window), first)
    hi = F.least(F.col("tpos") + F.lit(window), F.col("n_events"))
    t = (
        targets.withColumn("_lo", lo)
        .withColumn("_cands", hi - lo)
        .where(F.col("_cands") > 0)
        .withColumn("_u", keyed.text_uniform(seed, "window_context", F.col("draw"), F.col(entity_col)))
        .withColumn("_q", F.col("_lo") + F.floor(F.col("_u") * F.col("_cands")).cast("bigint"))
        .withColumn("_q", F.when(F.col("_q") >= F.col("tpos"), F.col("_q") + F.lit(1)).otherwise(F.col("_q")))
        .select(entity_col, "draw", F.col("token_id").alias("target"), "tpos", "_q")
    )
    p = positioned.select(entity_col, F.col("tpos").alias("_q"), F.col("token_id").alias("positive"))
    return p.join(t.hint("shuffle_hash"), [entity_col, "_q"]).select(
        entity_col, "draw", "target", "positive", (F.col("_q") - F.col("tpos")).cast("int").alias("offset")
    )


def negative_ids(vocab_size: int, k: int, seed: int, *key_parts) -> Column:
    """``k`` ids uniform on ``[0, vocab_size)`` with replacement, keyed by seed and the example's key."""
    if k <= 0:
        return F.array().cast("array<bigint>")

    def one(j: Column) -> Column:
        u = keyed.text_uniform(seed, "negative", *key_parts, j)
        return F.floor(u * F.lit(vocab_size)).cast("bigint")

    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), one)


def sample_negatives(
    examples: DataFrame, vocab_size: int, k: int = 10, seed: int = 42, entity_col: str = "entity_id"
) -> DataFrame:
    """Add ``negatives``: ``k`` uniform vocabulary ids per ``(entity, draw)``; they may repeat or hit anything."""
    return examples.withColumn("negatives", negative_ids(vocab_size, k, seed, F.col("draw"), F.col(entity_col)))


def assemble_examples(positives: DataFrame, vocab_size: int, k: int = 10, seed: int = 42,
                      entity_col: str = "entity_id") -> DataFrame:
    """``context = [positive] + negatives`` and ``labels = [1.0] + k zeros``."""
    with_neg = sample_negatives(positives, vocab_size, k, seed, entity_col)
    labels = F.concat(F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), F.lit(k)))
    return with_neg.select(
        entity_col,
        "draw",
        "target",
        F.concat(F.array(F.col("positive")), F.col("negatives")).alias("context"),
        labels.alias("labels"),
    )


def skipgram_examples(
    tokens: DataFrame,
    vocab_size: int,
    draws: int = 1,
    sigma: float = 0.25,
    k: int = 10,
    seed: int = 42,
    exclude_self: bool = False,
    entity_col: str = "entity_id",
) -> DataFrame:
    """Time-weighted skip-gram examples: a rare-favouring target, a time-near positive, uniform negatives."""
    targets = sample_targets(tokens, draws, seed, entity_col=entity_col)
    positives = sample_time_context(tokens, targets, sigma, seed, exclude_self, entity_col)
    return assemble_examples(positives, vocab_size, k, seed, entity_col)


def window_skipgram_examples(
    tokens: DataFrame,
    vocab_size: int,
    draws: int = 1,
    window: int = 5,
    k: int = 10,
    seed: int = 42,
    entity_col: str = "entity_id",
) -> DataFrame:
    """Positional skip-gram examples: the positive is uniform within ``window`` timeline positions."""
    positioned, targets = placed_targets(tokens, draws, seed, entity_col)
    positives = sample_window_context(positioned, targets, window, seed, entity_col)
    return assemble_examples(positives, vocab_size, k, seed, entity_col)
