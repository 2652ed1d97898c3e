"""Language identification by compression: the language whose dictionary makes a text smallest.

Each language has a dictionary of raw text, made of passages from labelled documents. A text is cut into blocks of
``BLOCK`` characters, so that a long text can't teach the compressor its own language, and every block is compressed with
every dictionary. The language with the fewest bytes over all blocks is predicted; if the runner-up comes too close,
the prediction is rejected.

Learning: a dictionary holds one passage of at most ``PASSAGE`` characters from each of ``PASSAGES`` slots. Labelled
documents are dealt into slots by a hash of their text (so copies share a slot), and the least hash wins its slot. This
bounded sample is all that is learned from.

Defined cases: a text that is null or has no letter is ``und`` with score 0 and rejected; ties go to the language first in
order; repeated rows give repeated results; without labelled rows every text is ``und``; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.llm.texts import fold, read_documents
from chronovec.session import ship_package

UNKNOWN = "und"
PASSAGES = 96
PASSAGE = 1_000
BLOCK = 4_000
LEVEL = 6
#: Rejected: texts whose runner-up is within this share of the smallest size.
LEAST_MARGIN = 0.01
_LETTER = re.compile(r"[^\W\d_]")


def learn_dictionaries(labelled: DataFrame, passages: int = PASSAGES, passage: int = PASSAGE) -> dict[str, bytes]:
    """A dictionary for each ``lang`` from rows of ``text, lang``.

    At most ``passages * passage`` characters per language reach the driver. The passage is cut from the text at a place
    that its hash picks.
    """
    mark = F.xxhash64("text")
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", mark.alias("mark"))
    # At most ``passages`` rows per language, so they travel to the texts and no text travels to them.
    slots = (
        rows.groupBy("lang", F.pmod("mark", F.lit(passages)).alias("slot")).agg(F.min("mark").alias("mark")).drop("slot")
    )
    start = F.pmod(F.shiftright("mark", 8), F.greatest(F.length("text") - passage, F.lit(0)) + 1) + 1
    chosen = (
        rows.join(F.broadcast(slots), ["lang", "mark"])
        .select("lang", "mark", F.lower(F.substring("text", start.cast("int"), F.lit(passage))).alias("part"))
        .distinct()
        .collect()
    )
    parts: dict[str, list[tuple[int, str]]] = {}
    for lang, order, part in chosen:
        parts.setdefault(lang, []).append((order, part))
    return {lang: "\n".join(part for _, part in sorted(parts[lang])).encode() for lang in sorted(parts)}


@lru_cache(maxsize=1)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for raw in dictionaries:
        known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        made.append(
            zstandard.ZstdCompressor(dict_data=known, level=LEVEL, write_content_size=False, write_dict_id=False)
        )
    return made


def compressed_sizes(text: str, dictionaries: tuple[bytes, ...]) -> list[int]:
    """The text's size with each dictionary, over all its blocks."""
    blocks = [text[i : i + BLOCK].lower().encode() for i in range(0, len(text), BLOCK)]
    return [sum(len(c.compress(block)) for block in blocks) for c in _compressors(dictionaries)]


def judge(text: str | None, languages: tuple[str, ...], dictionaries: tuple[bytes, ...]) -> tuple[str, float, bool]:
    """The predicted language, a score from 0 to 1, and whether it is rejected."""
    if not text or not languages or not (text.isalpha() or _has_letter(text)):
        return UNKNOWN, 0.0, True
    sizes = compressed_sizes(text, dictionaries)
    least = min(sizes)
    best = sizes.index(least)
    others = sizes[:best] + sizes[best + 1 :]
    margin = (min(others) - least) / least if others else 1.0
    score = 1 / sum(math.exp(-100 * (size - least) / least) for size in sizes)
    return languages[best], score, margin < LEAST_MARGIN


def _has_letter(text: str) -> bool:
    # The pattern also finds numbers that are no digits, such as a raised 2, so what it finds is looked at again.
    return any(found.group().isalpha() for found in _LETTER.finditer(text))


def predicted(spark: SparkSession, text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``lang_pred``, ``score`` and ``rejected`` of a text. The dictionaries, some 100 kB each, travel with the task."""
    ship_package(spark)
    languages, raw = tuple(dictionaries), tuple(dictionaries.values())

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict(column: pa.Array) -> pa.Array:
        found = [judge(text.as_py(), languages, raw) for text in column]
        names, scores, rejected = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            names=["lang_pred", "score", "rejected"],
        )

    return predict(text)


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every document."""
    found = predicted(docs.sparkSession, F.col("text"), dictionaries).alias("_")
    return docs.select("doc_id", found).select("doc_id", "_.*")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled documents; the last fifth is held out."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    dictionaries = learn_dictionaries(docs.where(~held_out))
    found = predicted(spark, F.col("text"), dictionaries).alias("_")
    return docs.select("doc_id", held_out.alias("held_out"), found).select(
        "doc_id", "held_out", "_.lang_pred", "_.score", "_.rejected"
    )
