"""The post ingest plan: raw export rows to validated records, to token events weighted by rarity, to splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronovec.functions.text import clean_text
from chronovec.operators.split import split_column, write_by_split
from chronovec.operators.tokens import explode_tokens, inverse_frequency, token_counts, tokenize_word_pieces, tokenize_words
from chronovec.session import materialize, new_work_dir, path_exists
from chronovec.sources.posts import read_records

POST_COLUMNS = ["entity_id", "record_id", "time", "label", "text", "token_ids"]
TOKEN_COLUMNS = ["entity_id", "record_id", "pos", "time", "label", "token_id", "inv_freq"]


def tokenize_records(records: DataFrame, vocab: DataFrame, clean_mode: str = "strip", tokenizer: str = "wordpiece",
                     clean: bool = True) -> DataFrame:
    """Add ``token_ids`` to records: cleaned text, then word pieces or, in word mode, whole words."""
    src = records.withColumn("_clean", clean_text(F.col("text"), clean_mode)) if clean else records.withColumn(
        "_clean", F.col("text")
    )
    if tokenizer == "wordpiece":
        out = tokenize_word_pieces(src, vocab, text_col="_clean")
    elif tokenizer == "words":
        out = tokenize_words(src, vocab, text_col="_clean")
    else:
        raise ValueError(f"unknown tokenizer {tokenizer!r}")
    return out.drop("_clean")


def post_token_events(
    raw: DataFrame,
    vocab: DataFrame,
    quarantine_path: str | None = None,
    clean_mode: str = "strip",
    tokenizer: str = "wordpiece",
) -> DataFrame:
    """Token events without weights: ``entity_id, record_id, pos, time, label, token_id``."""
    records = read_records(raw, quarantine_path)
    tokenized = tokenize_records(records, vocab, clean_mode, tokenizer)
    return explode_tokens(tokenized)


def prepare_post_tokens(
    raw: DataFrame,
    vocab: DataFrame,
    quarantine_path: str | None = None,
    clean_mode: str = "strip",
    tokenizer: str = "wordpiece",
    counts: DataFrame | None = None,
    posts_path: str | None = None,
) -> DataFrame:
    """The token-event table with ``inv_freq``: one row per token occurrence of every valid post.

    Counts are taken over the whole table, boundary tokens and repeated rows included. With ``posts_path`` the
    tokenized posts are written there first, so the tokenizer runs once although the counts and the weighted rows both
    need its ids.
    """
    posts = tokenize_records(read_records(raw, quarantine_path), vocab, clean_mode, tokenizer)
    if posts_path is not None:
        posts = materialize(posts.select(*POST_COLUMNS), posts_path)
    return weighted_tokens(posts, counts)


def weighted_tokens(posts: DataFrame, counts: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token events with ``inv_freq`` of tokenized posts, and the posts' columns ``keep``.

    A token is counted where it stands in its post, before any row is moved or repeated for it.
    """
    if counts is None:
        counts = token_counts(posts.select(F.explode("token_ids").alias("token_id")))
        counts = materialize(counts, new_work_dir(posts.sparkSession, "token-counts"))
    events = explode_tokens(posts, keep_cols=["time", "label", *keep])
    return inverse_frequency(events, counts).select(*TOKEN_COLUMNS, *keep)


def prepare_post_splits(
    tokens: DataFrame,
    path: str,
    train_size: float = 0.8,
    seed: int = 42,
    regenerate: bool = True,
    dev_run: bool = False,
) -> DataFrame:
    """Token rows with their entity's split, stored at ``path`` partitioned by split.

    With ``regenerate`` false and a store present, the stored rows are returned as they are. A dev run computes
    the splits without writing them. Tokens that come with a ``split`` keep it.
    """
    spark = tokens.sparkSession
    if not regenerate and path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    if "split" not in tokens.columns:
        tokens = tokens.where(F.col("entity_id").isNotNull()).withColumn("split", split_column(tokens, train_size, seed))
    split_tokens = tokens.select(*TOKEN_COLUMNS, "split")
    if dev_run:
        return split_tokens
    write_by_split(split_tokens, path)
    return spark.read.parquet(path).select(*TOKEN_COLUMNS, "split")

