"""Which tokens occur close together in time: a join of all events of an entity that lie at most a gap apart.

Time is cut into cells as wide as the gap, so a partner lies in the event's own cell or the next one. Events are dealt out by
entity and cell and copied to the next cell once. Pairs meet only within a cell, and an entity with very many events spreads
over as many tasks as it has cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronovec.session import materialize, new_work_dir


def close_pairs(events: DataFrame, max_gap: int, entity_col: str = "entity_id", token_col: str = "token") -> DataFrame:
    """``entity, token_a, token_b, gap, times`` of different tokens of an entity at most ``max_gap`` seconds apart.

    ``events`` has a whole number of ``seconds``. Equal events are counted first, so repeated ones are met once and ``times``
    is how often their pair occurs. ``token_a`` comes before ``token_b``.
    """
    width = max(int(max_gap), 1)
    points = events.groupBy(F.col(entity_col).alias("entity"), F.col(token_col).alias("token"), "seconds").agg(
        F.count(F.lit(1)).alias("n")
    )
    points = points.withColumn("cell", F.floor(F.col("seconds") / width))
    late = points.select("entity", "cell", F.struct("seconds", "token", "n").alias("late"))
    early = points.select(
        "entity", F.explode(F.array("cell", F.col("cell") + 1)).alias("cell"), F.struct("seconds", "token", "n").alias("early")
    )
    gap = F.col("late.seconds") - F.col("early.seconds")
    # Of two events in one cell each is met by the other; the order by time and token keeps one of the two.
    ordered = F.struct("early.seconds", "early.token") < F.struct("late.seconds", "late.token")
    met = early.join(late, ["entity", "cell"]).where(ordered & (gap <= max_gap) & (F.col("early.token") != F.col("late.token")))
    return met.select(
        "entity",
        F.least("early.token", "late.token").alias("token_a"),
        F.greatest("early.token", "late.token").alias("token_b"),
        gap.alias("gap"),
        (F.col("early.n") * F.col("late.n")).alias("times"),
    )


def affinity(events: DataFrame, sigma: float = 0.25, max_gap: float = 1.5) -> DataFrame:
    """``token_a, token_b, n_entities, weight, lift`` for every two tokens that occur within ``max_gap`` days.

    A pair of events weighs ``exp(-dt² / 2σ²)``, with ``dt`` in days. ``lift`` compares the weight of two tokens with what
    the weights of each with all others would give.
    """
    dt = F.col("gap") / F.lit(86400.0)
    weight = F.exp(-dt * dt / (2 * sigma * sigma)) * F.col("times")
    pairs = close_pairs(events, int(max_gap * 86400))
    per_entity = pairs.groupBy("token_a", "token_b", "entity").agg(F.sum(weight).alias("weight"))
    found = per_entity.groupBy("token_a", "token_b").agg(F.count(F.lit(1)).alias("n_entities"), F.sum("weight").alias("weight"))
    found = materialize(found, new_work_dir(events.sparkSession, "affinity"))
    sums = found.select(F.explode(F.array("token_a", "token_b")).alias("token"), "weight").groupBy("token").agg(F.sum("weight").alias("sum"))
    total = 2 * F.lit(found.agg(F.sum("weight")).first()[0] or 0.0)
    one, other = (sums.select(F.col("token").alias(f"token_{s}"), F.col("sum").alias(f"sum_{s}")) for s in "ab")
    return found.join(one, "token_a").join(other, "token_b").select(
        "token_a", "token_b", "n_entities", "weight", (F.col("weight") * total / (F.col("sum_a") * F.col("sum_b"))).alias("lift")
    )
