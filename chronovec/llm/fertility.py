"""Quality rules from how a public tokenizer takes to a text.

Prose of a language has a typical number of characters per token, few tokens that fall back to single bytes, and a
typical entropy of its tokens for its length. Text that is garbled, repeated or decorated with symbols falls outside.
The bands of what is typical are measured on all documents of a language and length class: the median, give or take
``REACH`` times the smaller distance from it to a quartile. The smaller one is taken because junk widens one side only.
Documents with equal measures count once, so a much-copied text can't become the norm.

A class with fewer than ``LEAST_ROWS`` different documents takes its bands from a wider pool: its language at neighbouring
lengths, then the whole language, then the script, then all documents. Where a pool mixes languages, the rarer ones lie on
one side of the median, so there the larger distance is taken.

Basic rules come first: at least ``LEAST_WORDS`` words, and at most ``MOST_REPEATED`` percent of words in
eight-word windows that occur twice or more.

Defined cases: a null text has no words and fails the basic rules; a null language is a group of its own, named by the
text's script; a table with fewer than ``LEAST_ROWS`` different documents is judged by all of them; repeated rows give
repeated results; an empty table gives an empty result.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.llm.texts import blocks, mix, read_documents, text_bytes, window_hashes
from chronovec.session import materialize, new_work_dir, ship_package

VOCABULARY = "piece_bpe_32k.model"
LEAST_WORDS, MOST_REPEATED, WINDOW = 20, 30, 8
LEAST_ROWS, REACH = 30, 6.0
#: Pools from narrow to wide: what their documents have in common, and how many length classes they reach each way.
_POOLS = (("group", 0), ("group", 1), ("group", 2), ("group", 4), ("group", None), ("script", None), (None, None))
SYMBOLS = "#*$%&|<>"
TEXT_BYTES = 3_000_000
_FIELDS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "chars_per_token": "double",
    "byte_share": "double",
    "entropy": "double",
    "n_tokens": "bigint",
}
_MEASURES = ("chars_per_token", "byte_share", "entropy")
#: What counts as no spread at all, so that near-constant measures don't reject on a hair's breadth.
_LEAST_SPREAD = {"chars_per_token": 0.02, "byte_share": 0.02, "entropy": 0.05}
_SCRIPTS = ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Han", "Hiragana", "Katakana", "Hangul", "Thai")


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def repeated_words(codes: np.ndarray, width: int = WINDOW) -> int:
    """Words inside windows of ``width`` words that occur twice or more, the first included."""
    windows = window_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), width)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    steps = np.zeros(len(codes) + 1, dtype=np.int64)
    starts = np.flatnonzero(np.isin(windows, twice))
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return int((np.cumsum(steps) > 0).sum())


class Fertility:
    """Measures texts with one sentence-piece model, word by word; equal words of a batch are encoded once."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.model.vocab_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.size)])

    def measure(self, texts: list[str]) -> list[tuple]:
        words, rows = [], [0]
        for text in texts:
            words += text.encode().split()  # bytes are split at ASCII white space only
            rows.append(len(words))
        coded = pa.array(words, pa.binary()).dictionary_encode()
        codes = coded.indices.to_numpy()
        distinct = self.model.encode([word.decode() for word in coded.dictionary.to_pylist()], num_threads=1)
        sizes = np.cumsum([0, *map(len, distinct)])
        flat = np.fromiter((i for ids in distinct for i in ids), dtype=np.int32, count=sizes[-1])
        spelled = pa.LargeListArray.from_arrays(sizes, pa.array(flat)).take(coded.indices)
        ids, places = spelled.flatten().to_numpy(), spelled.offsets.to_numpy()[rows]
        return [
            self._row(text, codes[rows[i] : rows[i + 1]], ids[places[i] : places[i + 1]]) for i, text in enumerate(texts)
        ]

    def _row(self, text: str, codes: np.ndarray, ids: np.ndarray) -> tuple:
        chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
        symbols = sum(map(text.count, SYMBOLS))
        base = (len(codes), chars, symbols, repeated_lines(text), repeated_words(codes))
        if not len(ids):
            return *base, None, None, None, 0
        counts = np.bincount(ids, minlength=self.size)
        some = np.flatnonzero(counts)
        share = counts[some] / len(ids)
        fallback = float(share[self.is_byte[some]].sum())
        return *base, chars / len(ids), fallback, float(-(share * np.log2(share)).sum()), len(ids)


def measured(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """The basic measures and the tokenizer's, for every text. Without a path the model is found by ``TOKENIZER_DIR``."""
    ship_package(spark)
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())  # half a megabyte

    @F.arrow_udf("struct<" + ", ".join(f"{k}: {v}" for k, v in _FIELDS.items()) + ">")
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fertility = Fertility(model.value)
        for column in columns:
            _, offsets = text_bytes(column)
            found = []
            for first, last in blocks(offsets, TEXT_BYTES):
                found += fertility.measure([text or "" for text in column[first:last].to_pylist()])
            types = [pa.float64() if kind == "double" else pa.int64() for kind in _FIELDS.values()]
            values = zip(*found, strict=True) if found else [()] * len(types)
            yield pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names=[*_FIELDS])

    return measure(text)


def script(text: Column) -> Column:
    """The script of the text's first letter."""
    letter = F.regexp_extract(text, r"(\p{L})", 1)
    found = F.lit("other")
    for name in reversed(_SCRIPTS):
        found = F.when(letter.rlike(rf"\p{{Is{name}}}"), name).otherwise(found)
    return found


def _pools(whole: bool) -> Column:
    """The pools around a class, one for each entry of ``_POOLS``; or, with ``whole``, all pools that it is part of."""
    pools = []
    for level, (common, reach) in enumerate(_POOLS):
        name = F.col(common) if common else F.lit("")
        middle = F.lit(0) if reach is None else F.col("length_class")
        for step in range(-reach, reach + 1) if whole and reach else [0]:
            pools.append(F.struct(F.lit(level).alias("level"), name.alias("name"), (middle + step).alias("length")))
    return F.explode(F.array(*pools))


def bands(measures: DataFrame) -> DataFrame:
    """``group, script, length_class`` and a ``<measure>_low`` and ``_high`` for each measure, for every class."""
    spark = measures.sparkSession
    keys = ["group", "script", "length_class"]
    distinct = measures.where(F.col("n_tokens") > 0).select(*keys, "n_tokens", *_MEASURES).distinct()
    classes = materialize(distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")), new_work_dir(spark, "fertility-classes"))
    parts = classes.select(*keys, "rows", _pools(whole=True).alias("pool"))
    large = (F.sum("rows") >= LEAST_ROWS) | (F.col("pool.level") == len(_POOLS) - 1)
    large = parts.groupBy("pool").agg(large.alias("large")).where("large").select("pool")
    chosen = classes.select(*keys, _pools(whole=False).alias("pool")).join(large, "pool").groupBy(*keys).agg(F.min("pool").alias("pool"))
    chosen = materialize(chosen, new_work_dir(spark, "fertility-chosen"))
    parts = materialize(parts.drop("rows").join(chosen.select("pool"), "pool", "left_semi"), new_work_dir(spark, "fertility-pools"))
    quartiles = distinct.join(parts, keys).groupBy("pool").agg(
        *[F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in _MEASURES]
    )
    mixed = F.col("pool.level") >= [common for common, _ in _POOLS].index("script")
    out = [F.col(k) for k in keys]
    for m in _MEASURES:
        low, middle, high = (F.col(m)[i] for i in range(3))
        distance = F.when(mixed, F.greatest(high - middle, middle - low)).otherwise(F.least(high - middle, middle - low))
        reach = F.greatest(distance, F.lit(_LEAST_SPREAD[m])) * REACH
        out += [(middle - reach).alias(f"{m}_low"), (middle + reach).alias(f"{m}_high")]
    return chosen.join(quartiles, "pool").select(*out)


def judge(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The measures of every document, ``base_failed`` and ``kept``, from rows of ``doc_id, text, lang``."""
    spark = docs.sparkSession
    measures = docs.select("doc_id", "lang", script(F.col("text")).alias("script"), measured(spark, F.col("text"), path).alias("_"))
    measures = measures.select("doc_id", F.coalesce("lang", "script").alias("group"), "script", "_.*").withColumn(
        "length_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1))) * 2).cast("int")
    )
    measures = materialize(measures, new_work_dir(spark, "fertility"))
    typical = materialize(bands(measures), new_work_dir(spark, "fertility-bands"))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    inside = F.lit(True)
    for m in _MEASURES:
        inside = inside & F.coalesce(F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(True))
    return measures.join(typical, ["group", "script", "length_class"], "left").select(
        "doc_id",
        *[f for f in _FIELDS if f != "n_tokens"],
        base_failed.alias("base_failed"),
        (~base_failed & inside).alias("kept"),
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by the basic rules and its tokenizer fertility."""
    return judge(read_documents(spark, data_dir))
