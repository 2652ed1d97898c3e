"""Suffix arrays, Hilbert keys and the neighbour search against plain versions."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from chronovec.llm.neighbours import hilbert_keys, search
from chronovec.llm.suffixes import suffix_array


def test_suffix_array_equals_sorting():
    pick = random.Random(5)
    for n in range(600):
        text = bytes(pick.choice(b"ab" if n % 3 else b"abcd") for _ in range(pick.randint(0, 24))) * (1 + n % 4)
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_search_returns_exact_distances_and_leaves_out_unusable_rows(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=6).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]  # copies: ties go to the lesser ids
    bad = [(900, None), (1000, [0.0] * 6), (1001, [1.0, None] + [0.0] * 4), (1002, [float("nan")] * 6), (1003, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + [rows[5]] + bad, "vec_id long, embedding array<double>")
    found = {}
    for r in search(table, lambda: F.col("vec_id") % 100 == 0, 10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == [0, 100, 200, 300]
    vectors = dict(rows)
    for query, got in found.items():
        true = sorted((float(np.linalg.norm(np.subtract(v, vectors[query]))), i) for i, v in vectors.items() if i != query)[:10]
        assert [got[k + 1][0] for k in range(10)] == [i for _, i in true]
        assert np.allclose([got[k + 1][1] for k in range(10)], [d for d, _ in true])
    assert search(table.limit(0), lambda: F.col("vec_id") % 100 == 0).count() == 0
