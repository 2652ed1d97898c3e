"""One quoted file cut into many blocks gives the same records as reading it whole. All rows are made up."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from chronovec.sources.posts import read_large_post_csv, read_post_csv
from chronovec.sources.quoted_lines import quoted_records


@pytest.fixture()
def small_blocks(spark):
    """Blocks of 300 bytes, so that records, and single fields, reach over several of them."""
    names = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(rows: list[tuple], name: str, encoding: str = "utf-8", end: str = "\n") -> str:
    folder = tempfile.mkdtemp(prefix="quoted-")
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as out:
        csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=end).writerows(rows)
    return folder


def _posts(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    bits = ["plain words", "\n", "\n\n", '"', '""', ",", "\\", "é", " ", "\n\"\n", "x" * 40]
    rows = []
    for i in range(n):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(12)))
        if i % 50 == 7:
            text = "\n".join(["a long field"] * 80)  # about 1,000 bytes: several blocks lie within it
        rows.append((rng.choice([0, 4]), i, "d", "f", f"u{i % 9}", text))
    return rows


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_blocks_give_the_rows_of_the_whole_file(spark, small_blocks, encoding):
    rows = _posts(300, seed=3)
    path = _write(rows, "posts.csv", encoding)
    found = read_large_post_csv(spark, path, encoding)
    assert sorted(tuple(r) for r in found.collect()) == sorted(rows)
    whole = read_post_csv(spark, path, encoding)
    assert sorted(tuple(r) for r in whole.collect()) == sorted(rows)


def test_one_file_is_read_by_many_tasks(spark, small_blocks):
    path = _write(_posts(300, seed=4), "posts.csv")
    assert spark.read.option("lineSep", "\n").text(path).rdd.getNumPartitions() > 20


def test_carriage_returns_blank_lines_and_several_files(spark, small_blocks):
    path = _write([("a", "b\r\nc")], "one.csv", end="\r\n")
    with open(os.path.join(path, "two.csv"), "w", newline="") as out:
        out.write('"d","e"\n\n"f",\n')
    open(os.path.join(path, "empty.csv"), "w").close()
    found = sorted(r["record"] for r in quoted_records(spark, path).collect())
    assert found == ['"a","b\r\nc"', '"d","e"', '"f",']


def test_a_malformed_label_fails_and_other_encodings_are_refused(spark):
    path = _write([("x", 1, "d", "f", "u", "t")], "bad.csv")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_large_post_csv(spark, path).collect()
    with pytest.raises(ValueError, match="UTF-16"):
        quoted_records(spark, path, "UTF-16")
