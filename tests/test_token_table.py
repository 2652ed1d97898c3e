"""How the token table is built: each post is parsed, tokenized and given its split once. All posts are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from chronovec.functions.text import parse_event_time
from chronovec.functions.wordpiece import WordPieceEncoder, normalize, split_words
from chronovec.operators.split import split_by_entity, split_column
from chronovec.plans.posts import prepare_post_tokens
from chronovec.session import new_work_dir
from chronovec.sources.posts import POST_SCHEMA

PIECES = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "a", "b", "##b", ",", "e"]


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_date_is_matched_once(spark):
    dates = spark.createDataFrame([("Mon Apr 06 22:19:45 PDT 2009",), ("Tue Apr 06 22:19:45 PDT 2009",)], "date string").repartition(1)
    parsed = dates.select(parse_event_time(F.col("date")).alias("ts"))
    assert _plan(parsed).count("RLIKE") == 1
    assert sorted(str(row.ts) for row in parsed.collect()) == ["2009-04-06 22:19:45", "None"]


def test_stored_posts_are_not_tokenized_again(spark):
    rows = [(4, 1, "Mon Apr 06 22:19:45 PDT 2009", "", "ann", "ab, a"), (0, 2, "Mon Apr 06 22:19:46 PDT 2009", "", "ben", "b")]
    vocab = spark.createDataFrame([(i, piece) for i, piece in enumerate(PIECES)], "token_id long, token string")
    tokens = prepare_post_tokens(spark.createDataFrame(rows, POST_SCHEMA), vocab, posts_path=new_work_dir(spark, "posts"))
    assert "Python" not in _plan(tokens)
    found = [(r.entity_id, r.pos, r.token_id, r.inv_freq) for r in tokens.orderBy("entity_id", "pos").collect()]
    assert found == [("ann", 0, 2, 0.5), ("ann", 1, 5, 0.5), ("ann", 2, 7, 1.0), ("ann", 3, 8, 1.0), ("ann", 4, 5, 0.5),
                     ("ann", 5, 3, 0.5), ("ben", 0, 2, 0.5), ("ben", 1, 6, 1.0), ("ben", 2, 3, 0.5)]


def test_chunks_are_encoded_as_in_the_whole_text():
    encoder = WordPieceEncoder({piece: i for i, piece in enumerate(PIECES)}, 1, 2, 3)
    for text in ("ab,a  É b", "", " ́a ́", "A ,,b ab ab", "ΑΣ Σ"):
        whole = [i for word in split_words(normalize(text)) for i in encoder.word_ids(word)]
        assert encoder.encode(text) == encoder.encode(text) == [2, *whole, 3]


def test_split_column_needs_no_join(spark):
    tokens = spark.range(500).select(F.concat(F.lit("a"), (F.col("id") % 97).cast("string")).alias("entity_id"))
    marked = tokens.withColumn("split", split_column(tokens, 0.8, 5))
    assert "Join" not in _plan(marked)
    expected = {(r.entity_id, r.split) for r in split_by_entity(tokens, 0.8, 5).collect()}
    assert {(r.entity_id, r.split) for r in marked.distinct().collect()} == expected and len(expected) == 97
