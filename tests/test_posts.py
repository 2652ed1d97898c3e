"""Worked examples for reading, cleaning, tokenizing and weighting posts. All rows are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from chronovec.functions.text import clean_text, parse_event_time
from chronovec.functions.wordpiece import WordPieceEncoder, encode_word
from chronovec.operators.tokens import build_vocabulary, token_counts
from chronovec.plans.posts import prepare_post_tokens
from chronovec.session import new_work_dir
from chronovec.sources.posts import POST_SCHEMA, read_post_csv, read_records, write_post_csv

VOCAB = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "happy", "sad", "dog", "##s", "game", "!"]

RAW = [
    (4, 101, "Mon Apr 06 00:00:00 PDT 2009", "x", "ann", "happy dog"),
    (0, 102, "Mon Apr 06 06:00:00 PDT 2009", "x", "ann", "sad dogs!"),
    (4, 103, "Wed Apr 08 00:00:00 PDT 2009", "x", "ann", "happy game"),
    (0, 201, "Mon Apr 06 12:00:00 PDT 2009", "x", "bob", "@zed sad game"),
    (4, 301, "Tue Apr 07 00:00:00 PDT 2009", "x", "cy", "www"),
]


@pytest.fixture()
def vocab(spark):
    rows = [(i, t, t.startswith("[")) for i, t in enumerate(VOCAB)]
    return spark.createDataFrame(rows, "token_id bigint, token string, is_special boolean")


def test_clean_modes(spark):
    df = spark.createDataFrame([("@walt hello wow",), (" @walt",), (None,), ("",)], "text string")
    out = df.select(clean_text("text", "strip").alias("s"), clean_text("text", "mentions").alias("m")).collect()
    assert [r["s"] for r in out] == ["alt hello wo", " @walt", None, ""]
    assert [r["m"] for r in out] == [" hello wow", " ", None, ""]


def test_parse_dates(spark):
    dates = ["Mon Apr 06 22:19:45 PDT 2009", "Mon Apr 06 22:19:45 PST 2009", "Fri May 01 10:00:00 2009",
             "2009-05-01 10:00:00", "", None]
    df = spark.createDataFrame([(d,) for d in dates], "date string")
    got = [r["ts"] for r in df.select(parse_event_time("date").alias("ts")).collect()]
    assert str(got[0]) == "2009-04-06 22:19:45"
    assert got[1] is None and got[3] is None and got[4] is None and got[5] is None
    assert str(got[2]) == "2009-05-01 10:00:00"


def test_csv_round_trip_keeps_quotes_backslashes_and_nulls(spark):
    rows = [
        (4, 1, "d", "f", "u", 'say "hi", ok'),
        (0, 2, "d", "f", "u", "ends\\"),
        (None, 3, "d", "f", "u", "two\nlines"),
        (2, 4, "d", "f", "u", ""),
        (0, 5, "d", "f", "u", None),
        (0, 6, "d", "f", "u", "  blanks kept  "),
    ]
    df = spark.createDataFrame(rows, POST_SCHEMA)
    path = new_work_dir(spark, "csv-test")
    write_post_csv(df, path)
    back = read_post_csv(spark, path)
    assert sorted(back.collect(), key=lambda r: r["ids"]) == sorted(df.collect(), key=lambda r: r["ids"])


def test_csv_fails_on_a_malformed_label(spark):
    path = new_work_dir(spark, "csv-bad")
    spark.createDataFrame([('"x","1","d","f","u","t"',)], "value string").write.text(path)
    with pytest.raises(Exception):
        read_post_csv(spark, path).collect()


def test_word_pieces():
    table = {t: i for i, t in enumerate(VOCAB)}
    assert encode_word("dogs", table, 1) == [7, 8]
    assert encode_word("cats", table, 1) == [1]
    assert encode_word("d" * 101, table, 1) == [1]
    enc = WordPieceEncoder(table, 1, 2, 3)
    assert enc.encode("Sad DOGS!") == [2, 6, 7, 8, 10, 3]
    assert enc.encode("") == [2, 3]


def test_long_words_get_the_same_pieces_when_only_possible_lengths_are_tried():
    rng = random.Random(8)
    pieces = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 6))) for _ in range(40)} | {"a", "b"}
    table = {piece: i for i, piece in enumerate(sorted(pieces | {"##" + piece for piece in pieces if piece != "b"}), 5)}
    encoder = WordPieceEncoder(table, 1, None, None)
    words = ["".join(rng.choice("aaab") for _ in range(rng.choice([1, 7, 99, 100, 101]))) for _ in range(300)]
    covers = [encode_word(word, table, 1) for word in words]
    assert [encoder.word_ids(word) for word in words] == covers
    assert any(len(cover) > 20 for cover in covers) and [1] in covers


def test_raw_posts_to_token_events(spark, vocab):
    raw = spark.createDataFrame(RAW, POST_SCHEMA)
    tokens = prepare_post_tokens(raw, vocab)
    rows = tokens.orderBy("entity_id", "record_id", "pos").collect()
    assert len(rows) == 21
    by_record = {}
    for r in rows:
        by_record.setdefault(r["record_id"], []).append(r["token_id"])
    assert by_record == {101: [2, 5, 7, 3], 102: [2, 6, 7, 8, 10, 3], 103: [2, 5, 9, 3], 201: [2, 1, 6, 9, 3], 301: [2, 3]}
    times = {r["record_id"]: r["time"] for r in rows}
    assert times == {101: 0.0, 102: 0.25, 103: 2.0, 201: 0.5, 301: 1.0}
    weights = {r["token_id"]: r["inv_freq"] for r in rows}
    assert weights[2] == pytest.approx(0.2) and weights[3] == pytest.approx(0.2)
    for t in (5, 6, 7, 9):
        assert weights[t] == pytest.approx(0.5)
    for t in (1, 8, 10):
        assert weights[t] == pytest.approx(1.0)
    assert {r["label"] for r in rows if r["record_id"] == 101} == {1}
    # Within each token id the weights of its rows add up to one.
    sums = tokens.groupBy("token_id").agg(F.sum("inv_freq").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    counts = token_counts(tokens).agg(F.sum("count")).first()[0]
    assert counts == 21


def test_invalid_rows_are_quarantined_and_no_valid_row_fails(spark):
    raw = spark.createDataFrame(
        [(0, 1, "Mon Apr 06 00:00:00 PST 2009", "x", "ann", "a"), (0, 2, "Mon Apr 06 00:00:00 PDT 2009", "x", "ann", None)],
        POST_SCHEMA,
    )
    q = new_work_dir(spark, "quarantine-test")
    with pytest.raises(ValueError):
        read_records(raw, quarantine_path=q)
    reasons = sorted(r["reason"] for r in spark.read.parquet(q).collect())
    assert reasons == ["bad_date", "null_text"]


def test_vocabulary_puts_specials_first_and_caps(spark):
    words = spark.createDataFrame([(w,) for w in ["b", "a", "b", "c", "a", "b", "d"]], "word string")
    vocab = build_vocabulary(words, "word", 7).orderBy("token_id").collect()
    assert [r["token"] for r in vocab] == ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "b", "a"]
    assert [r["count"] for r in vocab][5:] == [3, 2]
