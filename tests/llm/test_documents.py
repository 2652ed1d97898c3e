"""Every job over documents against a plain version of what it computes, on rows made up here.

The rows hold null and empty texts, very long ones, repeated rows, equal texts, null ids and columns whose names clash.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chronovec.llm import encoding, fertility, language, merges, mixing, near_duplicates, quality, repeats, sharding, token_counts
from chronovec.session import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, row string, `key` long, score string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def _rows() -> list[tuple]:
    pick = random.Random(3)
    word = lambda: "".join(pick.choice(["th", "er", "in", "ou", "ß", "é", "a"]) for _ in range(pick.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = [prose(pick.randint(1, 120)) for _ in range(40)], prose(60)
    near = [" ".join(w if pick.random() > 0.03 else word() for w in base[5].split()) for _ in range(70)]
    texts = [
        *base, *near, base[7], base[7].upper(), *[f"{prose(20)}\n{passage} {prose(9)}" for _ in range(12)],
        None, "", " \n\t", "one", "two  words", "To " * 900, prose(20_000), "<|endoftext|> x <|ENDOFTEXT|>", "1²Ⅷ \x1c 漢字 İΣ",
    ]
    rows = [(i if i != 9 else None, t) for i, t in enumerate(texts)]
    rows += [rows[3], rows[50], (4, "another text with the id of an earlier one")]
    return [(i, t, ["en", "de", None][n % 3], f"s{n % 7}" if n % 11 else None, 0, 1, "x", 2, "y") for n, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _counted(frame) -> Counter:
    return Counter(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 8])
def test_near_duplicates_are_the_components_of_all_similar_pairs(docs, rows, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets, parent = [], list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for n, (_, text, *_) in enumerate(rows):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        own = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for m, other in enumerate(sets):
            if own and 100 * len(own & other) >= 75 * len(own | other):
                parent[root(n)] = root(m)
        sets.append(own)
    names = defaultdict(list)
    for n, row in enumerate(rows):
        names[root(n)] += [] if row[0] is None else [row[0]]
    expected = Counter((row[0], len(sets[n]), min(names[root(n)], default=None)) for n, row in enumerate(rows))
    assert _counted(near_duplicates.near_duplicates(docs)) == expected
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({root(n) if sets[n] else ("alone", rows[n][:2]) for n in range(len(rows))})


def test_only_classes_that_are_not_connected_yet_are_searched(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    shared = [(i, 100, 1, 200) for i in range(200)] + [(i, 100, 2, 201) for i in range(201)]  # class 200 is alone
    known = spark.createDataFrame([(i, 0) for i in range(200)], "node long, component long")
    shared = spark.createDataFrame(shared, "class long, n long, key long, classes long")
    groups = defaultdict(set)
    for r in near_duplicates.search_groups(shared, known, 75, Scratch(spark, "near")).collect():
        groups[r.key].add(r["class"])
    assert max(map(len, groups.values())) <= 20
    assert {i for group in groups.values() if 200 in group for i in group} == set(range(201))
    assert all(200 in group for group in groups.values())


def test_shingles_with_the_same_classes_are_searched_once(spark):
    shared = [(i, 100, key, 3) for key in range(50) for i in range(3)] + [(i, 100, 50, 2) for i in range(2)]
    shared = spark.createDataFrame(shared, "class long, n long, key long, classes long")
    known = spark.createDataFrame([], "node long, component long")
    found = near_duplicates.search_groups(shared, known, 75, Scratch(spark, "near")).collect()
    assert sorted((r.key, r["class"]) for r in found) == [(0, 0), (0, 1), (0, 2), (50, 0), (50, 1)]


@pytest.mark.parametrize("small", [near_duplicates.SMALL, 50])
def test_a_large_group_of_near_copies_gives_few_pairs(monkeypatch, small):
    monkeypatch.setattr(near_duplicates, "SMALL", small)
    copies, keys = 300, 5
    sets = [np.sort(np.append(np.arange(1, 98), [1000 + i, 2000 + i, 3000 + i]).astype(np.uint64)) for i in range(copies)]
    counts = [np.bincount((s & np.uint64(255)).astype(int), minlength=near_duplicates.GROUPS).astype(np.uint8).tobytes() for s in sets]
    group = {
        "class": range(copies), "n": [100] * copies, "component": range(copies), "counts": counts,
        "detail": [near_duplicates._detail(s) for s in sets], "lows": [list(range(1, near_duplicates.LOWS + 1))] * copies,
    }
    rows = [pa.RecordBatch.from_pydict({"key": [k] * copies, "shingle": [k] * copies, **group}) for k in range(1, keys + 1)]
    found = [pair for batch in near_duplicates._search(75)(iter(rows)) for pair in batch.to_pylist()]
    if small < 100:  # larger sets are only compared by counts here, but each pair comes once
        assert len(found) == copies * (copies - 1) // 2
        assert not any(pair["sure"] for pair in found)
    else:
        assert len(found) == copies - 1
        assert all(pair["sure"] for pair in found)


def test_sets_around_the_size_that_is_compared_whole_are_linked(spark):
    def text(first: int, last: int) -> str:
        return " ".join(f"w{i}" for i in range(first, last))

    texts = [text(0, 240), text(0, 300), text(1000, 1400), text(1020, 1420), text(2000, 2400), text(2100, 2500), text(0, 180)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6}


def test_very_long_texts_are_compared_across_tree_nodes():
    sizes = np.append(np.linspace(50_000, 69_999, near_duplicates.LEAF), np.linspace(70_000, 90_000, near_duplicates.LEAF)).astype(int)
    counts = np.full((len(sizes), near_duplicates.GROUPS), near_duplicates.FULL, dtype=np.uint8)
    found = near_duplicates._Tree(counts, sizes).pairs(np.arange(len(sizes)), 75)
    pairs = {(min(a, b), max(a, b)) for i, j in found for a, b in zip(i.tolist(), j.tolist(), strict=True)}
    assert (near_duplicates.LEAF - 1, near_duplicates.LEAF) in pairs


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 3])
def test_repeats_are_cut_where_a_string_starts_earlier(docs, rows, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    width, first = 100, {}
    order = [(1 << 63 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    for doc, data in order:
        for i in range(len(data) - width + 1):
            first[data[i : i + width]] = min(first.get(data[i : i + width], (doc, i)), (doc, i))
    expected = Counter()
    for (doc, data), row in zip(order, rows, strict=True):
        gone = bytearray(len(data) + 1)
        for i in range(len(data) - width + 1):
            if first[data[i : i + width]] < (doc, i):
                gone[i : i + width] = b"\1" * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[row[0], len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert _counted(repeats.describe_repeats(docs)) == expected
    assert repeats.without_repeats(docs).columns == docs.columns


def test_a_shared_part_shorter_than_a_window_stays(spark):
    pick = random.Random(5)
    shared, letters = "".join(pick.choices("abcdefgh ", k=80)), "abcdefgh "
    texts = ["".join(pick.choices(letters, k=200)) + shared + "".join(pick.choices(letters, k=200)) for _ in range(6)]
    found = repeats.describe_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.doc_id, r.n_bytes, r.n_removed) for r in found.collect()} == {(i, 480, 0) for i in range(6)}


def test_a_frequent_short_line_is_spread_over_tasks(spark, monkeypatch):
    pick = random.Random(6)
    line, letters = "".join(pick.choices("abcdefgh ", k=80)), "abcdefgh "
    texts = ["".join(pick.choices(letters, k=150)) + line + "".join(pick.choices(letters, k=150)) for _ in range(400)]
    monkeypatch.setattr(repeats, "CROWDED", 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    strings = repeats.dealt(repeats.shared_strings(table))
    per_task = strings.groupBy("anchor", F.spark_partition_id().alias("task")).count()
    most = per_task.agg(F.max("count")).first()[0]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert most < 100
    assert repeats.describe_repeats(table).where("n_removed > 0").count() == 0


@needs_tokenizers
def test_tokens_equal_those_of_the_tokenizer_library(docs, rows):
    from tokenizers import Tokenizer

    words, pieces = (Tokenizer.from_file(os.path.join(TOKENIZERS, m.VOCABULARY)) for m in (encoding, token_counts))
    expected, counts = Counter(), Counter()
    for doc, text, *_ in rows:
        ids = words.encode(text or "", add_special_tokens=False).ids
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        decoded = words.decode(ids, skip_special_tokens=False).encode()
        expected[doc, len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(decoded).hexdigest()] += 1
        n = len(pieces.encode(text or "", add_special_tokens=False).ids)
        counts[doc, len((text or "").encode()), n, n > 512] += 1
    assert _counted(encoding.digest_texts(docs)) == expected
    assert _counted(token_counts.count_tokens(docs).drop("fitting_bytes")) == counts


@needs_tokenizers
def test_tokens_and_decoded_texts_come_in_small_parts(monkeypatch):
    coder = encoding.WordCoder(merges.load(os.path.join(TOKENIZERS, encoding.VOCABULARY)))
    texts = [None, "one two three", "", "four", "five six"]
    monkeypatch.setattr(encoding, "RETURNED_BYTES", 13)
    parts = list(encoding.encoded(coder, iter([pa.array(texts), pa.array([], pa.string())])))
    assert [len(part) for part in parts] == [3, 2]
    found = [row for part in parts for row in part.to_pylist()]
    assert [row["decoded"] for row in found] == [" ".join(f"{word}</w>" for word in (text or "").split()) for text in texts]
    for text, row in zip(texts, found, strict=True):
        assert row["token_ids"] == coder.encode([text or ""])[0].tolist()


@needs_tokenizers
def test_a_budget_holds_the_longest_start_that_fits():
    counter = token_counts.PrefixCounter(merges.load(os.path.join(TOKENIZERS, token_counts.VOCABULARY)))
    for text in ["", "a", " the  thing\n \n is  ", "therein" * 30, "x " * 40]:
        counts = counter.prefix_counts(text).tolist()
        for budget in (0, 1, 7, 1000):
            total, fitting = counter.measure([text], budget)
            assert total[0] == counts[-1]
            assert fitting[0] == max(i for i, n in enumerate(counts) if n <= budget)


@needs_tokenizers
def test_basic_measures_of_quality_rules(docs, rows):
    def measures(text):
        words, lines, seen, windows = WORD.findall(text), 0, set(), defaultdict(list)
        for line in filter(WORD.search, text.split("\n")):
            lines += line in seen
            seen.add(line)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        twice = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        failed = len(words) < 20 or 100 * len(twice) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(twice), failed

    found = fertility.judge(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert _counted(found.select(columns)) == Counter((r[0], *measures(r[1] or "")) for r in rows)
    assert found.where("base_failed AND kept").count() == 0


@needs_tokenizers
def test_quality_rules_judge_rare_languages_and_lengths(spark):
    pick = random.Random(2)
    words = "the people of this small town were happy to see their old friends come back home again after many years".split()
    prose = lambda n: " ".join(pick.choices(words, k=n))
    garbled = lambda n: " ".join("".join(pick.choices("#$%&|<>~^qxzj", k=7)) for _ in range(n))  # made up for the test
    common = [(i, prose(pick.randint(95, 105)), "en") for i in range(60)]
    rare = [(100, prose(100), "xx"), (101, prose(300), "en"), (200, garbled(40), "xx"), (201, garbled(300), "en"), (202, garbled(40), None)]
    schema = "doc_id long, text string, lang string"
    for rows in (common + rare, common[:12] + rare[2:3]):
        kept = {r.doc_id: r.kept for r in fertility.judge(spark.createDataFrame(rows, schema)).collect()}
        assert {i for i, k in kept.items() if not k and i >= 100} == {i for i, *_ in rows if i >= 200}
        assert sum(kept[i] for i in kept if i < 100) >= 0.9 * sum(i < 100 for i in kept)


def test_mix_reaches_targets_below_their_caps(docs, rows):
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(WORD.findall(row[1] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, targets = 1.5 * sum(sizes.values()), {}
    while full := [s for s in order if s not in targets and left * weight[s] / sum(weight[o] for o in order if o not in targets) > 2 * sizes[s]]:
        targets |= {s: 2.0 * sizes[s] for s in full}
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    share = sum(weight[o] for o in order if o not in targets)
    targets |= {s: left * weight[s] / share for s in order if s not in targets}
    counted = docs.select("source", mixing.word_count(F.col("text")).alias("size"))
    found = {r.source: (r.source_size, r.target) for r in mixing.source_targets(counted).collect()}
    assert found == {s: (sizes[s], pytest.approx(targets[s])) for s in order}
    taken = mixing.repeat_counts(docs)
    assert taken.where("taken > 2 * size").count() == 0
    assert _counted(taken) == _counted(mixing.repeat_counts(docs))
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs).count() == taken.agg(F.sum("copies")).first()[0]


def test_each_source_takes_the_seed_nearest_to_its_target(spark):
    pick = random.Random(4)
    rows = [(i, "w " * int(10 ** pick.uniform(0, 4)), f"s{i % 4}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    by_source = lambda frame: frame.join(docs.drop("text"), "doc_id").groupBy("source").agg(F.sum("taken"), F.first("target"))
    off = {r[0]: abs(r[1] - r[2]) for r in by_source(mixing.repeat_counts(docs)).collect()}
    hashed = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("h"))
    targets = mixing.source_targets(hashed).collect()
    rate = F.coalesce(*[F.when(F.col("source") == r.source, F.lit(r.target / r.source_size)) for r in targets])
    for seed in range(mixing.SEEDS):
        taken = hashed.groupBy("source").agg(F.sum(F.col("size") * mixing.copies(rate, F.col("h"), seed=seed)).alias("taken")).collect()
        for r in taken:
            target = next(t.target for t in targets if t.source == r.source)
            assert off[r.source] <= abs(r.taken - target) + 1e-6


def test_shards_are_near_equal_and_slots_gapless(docs, rows):
    found = sharding.assign_shards(docs.where("length(text) < 2000 OR text IS NULL"), shards=4).collect()
    loads, slots = Counter(), defaultdict(list)
    for r in found:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    largest = max(r["size"] for r in found)
    assert max(loads.values()) - min(loads.values()) <= 2 * largest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_language_and_quality_are_learned_from_labels(spark):
    pick = random.Random(1)
    words = {"en": ["the", "thing", "was", "here", "with", "them"], "fr": ["le", "chose", "était", "ici", "avec", "eux"]}
    text = lambda lang, n=60: " ".join(pick.choice(words[lang]) for _ in range(n))
    rows = [(i, text(lang := ("en", "fr")[i % 2]), lang, i % 2) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    known = language.learn_dictionaries(table.where("doc_id < 80"))
    probes = spark.createDataFrame([(1, None), (2, ""), (3, "12 ²"), (4, text("fr")), (4, text("en"))], "doc_id long, text string")
    found = language.identify(table.where("doc_id >= 80").select("doc_id", "text").unionByName(probes), known).collect()
    assert all(r.lang_pred == ("en", "fr")[r.doc_id % 2] for r in found if r.doc_id >= 80)
    assert Counter(r.lang_pred for r in found if r.doc_id < 80) == Counter({"und": 3, "fr": 1, "en": 1})
    voters = quality.learn_voters(table.where("doc_id < 80"), table)
    scores = table.where("doc_id >= 80").select("quality", quality.scored(spark, F.col("text"), voters).alias("s")).collect()
    assert all((r.s >= 0.7) == (r.quality == 1) for r in scores)


def test_texts_between_two_languages_are_rejected_at_any_length():
    known = {"en": b"the thing was here with them", "fr": b"le chose etait ici avec eux"}
    for text in ("qwx", "qwx " * 200):
        assert language.judge(text, tuple(known), tuple(known.values()))[2]
    assert not language.judge("the thing was here", tuple(known), tuple(known.values()))[2]


def test_quality_has_a_score_for_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "some text of words"), (3, "some text of words"), (None, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for labels in ([], [(3, 1)], [(3, 1), (3, 1), (None, 0), (2, 7)]):
        voters = quality.learn_voters(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [r[0] for r in docs.select(quality.scored(spark, F.col("text"), voters)).collect()]
        assert scores[:2] == [0.5, 0.5] and all(0 <= s <= 1 for s in scores) and scores[2] == scores[3]
        assert not labels or scores[2] > 0.5
    assert docs.limit(0).select(quality.scored(spark, F.col("text"), voters)).count() == 0


def test_documents_without_any_known_language_are_kept(spark):
    rows = [(1, "a text", None), (2, "12 34", None), (3, None, None), (4, "漢字", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()} == {1, 4}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    results = [near_duplicates.near_duplicates(none), repeats.describe_repeats(none), mixing.repeat_counts(none), sharding.assign_shards(none)]
    results += [encoding.digest_texts(none), token_counts.count_tokens(none), fertility.judge(none)] if TOKENIZERS else []
    results += [language.identify(none, language.learn_dictionaries(none))]
    assert [r.count() for r in results] == [0] * len(results)
