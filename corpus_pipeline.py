"""From raw documents to training tokens, in five stages.

Each stage is a function of the session, the documents that the stage before it kept, and the folder of the input tables.
It returns documents with the same columns; the last one returns their tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.llm import encoding, language, mixing, near_duplicates, repeats
from chronovec.llm.texts import read_documents
from chronovec.session import materialize, new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told from the runner-up.

    Where no document has a known language, there is nothing to tell apart, and all with a letter are kept.
    """
    dictionaries = language.learn_dictionaries(docs.select("text", "lang"))
    if not dictionaries:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(~language.predicted(spark, F.col("text"), dictionaries)["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 100 bytes out of all documents but the first that holds them."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to its share of the mix."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's tokens, and the text they decode to."""
    return encoding.encode_texts(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``, each one's result written and read again."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), new_work_dir(spark, "stage"))
    return docs
