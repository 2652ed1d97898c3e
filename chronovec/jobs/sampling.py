"""Jobs that draw skip-gram training examples from the post token table.

Every draw is keyed by the seed, a purpose label, the draw number and the row key, so the same input and seed give
the same rows however Spark partitions the work, and a recomputed task after an executor loss repeats its draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.jobs.posts import post_tokens, word_pieces
from chronovec.operators import sampling as smp

SEED = 42


def _vocab_size(spark: SparkSession, data_dir: str) -> int:
    return word_pieces(spark, data_dir).count()


def sample_targets(spark: SparkSession, data_dir: str, draws: int = 1, seed: int = SEED) -> DataFrame:
    """One token row per author and draw, in proportion to inverse frequency."""
    out = smp.sample_targets(post_tokens(spark, data_dir), draws, seed)
    return out.select("entity_id", "draw", "record_id", "pos", "time", "token_id")


def time_kernel_weights(spark: SparkSession, data_dir: str, sigma: float = 0.25) -> DataFrame:
    """Gaussian closeness of every row of an author to the author's first row."""
    tokens = post_tokens(spark, data_dir)
    targets = smp.first_targets(tokens)
    out = smp.time_kernel_weights(tokens, targets, sigma)
    return out.select("entity_id", "record_id", "pos", "dt", "log_w", "prob")


def sample_time_context(spark: SparkSession, data_dir: str, draws: int = 1, seed: int = SEED, sigma: float = 0.25,
                        exclude_self: bool = False) -> DataFrame:
    """One time-near positive per sampled target."""
    tokens = post_tokens(spark, data_dir)
    targets = smp.sample_targets(tokens, draws, seed)
    out = smp.sample_time_context(tokens, targets, sigma, seed, exclude_self)
    return out.select("entity_id", "draw", "target", "positive", "dt")


def sample_window_context(spark: SparkSession, data_dir: str, draws: int = 1, seed: int = SEED,
                          window: int = 5) -> DataFrame:
    """One positive per sampled target, uniform within ``window`` timeline positions."""
    positioned, targets = smp.placed_targets(post_tokens(spark, data_dir), draws, seed)
    out = smp.sample_window_context(positioned, targets, window, seed)
    return out.select("entity_id", "draw", "target", "positive", "offset")


def sample_negatives(spark: SparkSession, data_dir: str, draws: int = 1, seed: int = SEED, k: int = 10) -> DataFrame:
    """Ten uniform vocabulary ids per author and draw."""
    v = _vocab_size(spark, data_dir)
    targets = smp.sample_targets(post_tokens(spark, data_dir), draws, seed)
    return smp.sample_negatives(targets, v, k, seed).select("entity_id", "draw", "negatives")


def skipgram_examples(spark: SparkSession, data_dir: str, draws: int = 1, seed: int = SEED) -> DataFrame:
    """Time-weighted skip-gram examples, one per author and draw."""
    v = _vocab_size(spark, data_dir)
    return smp.skipgram_examples(post_tokens(spark, data_dir), v, draws, 0.25, 10, seed)


def window_skipgram_examples(spark: SparkSession, data_dir: str, draws: int = 1, seed: int = SEED) -> DataFrame:
    """Positional skip-gram examples with a window of five."""
    v = _vocab_size(spark, data_dir)
    return smp.window_skipgram_examples(post_tokens(spark, data_dir), v, draws, 5, 10, seed)
