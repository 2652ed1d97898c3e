"""Exact removal of repeated passages: bytes inside a string of ``WIDTH`` bytes that also starts earlier.

Every window of ``WIDTH`` bytes is represented by an anchor, the part of ``ANCHOR`` bytes with the least hash in it.
Equal windows have equal anchors at equal places, and neighbouring windows mostly share one, so a text falls into runs of
windows with one anchor each. Anchors that occur once can't belong to a repeat. For the others, the strings that
their runs cover are brought together by anchor. Equal strings are settled at once; where strings of one anchor differ,
the edges of repeats lie, and a suffix array over them (:mod:`chronovec.llm.suffixes`) tells which windows are equal. Of
equal windows all but the earliest are removed: the one of the least ``doc_id``, in it the one that starts first.

A line shorter than a window that very many texts hold gives as many different strings with one anchor. Anchors with more
than ``CROWDED`` strings are therefore spread over tasks by string. Where these differ, they are cut down to stretches of
windows whose hash occurs again; of equal stretches the first is kept, and what still differs is compared window by window.

Texts are judged as they came in, not as they are left. All positions are in bytes of UTF-8.

Defined cases: a null or short text has nothing to remove; rows with one ``doc_id`` are one document, so repeated rows
don't remove each other; a null ``doc_id`` is later than all others; an empty table gives an empty result.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.llm.bits import bit_table, passes
from chronovec.llm.suffixes import equal_windows
from chronovec.llm.texts import PartHashes, blocks, mix, read_documents, text_bytes
from chronovec.session import materialize, new_work_dir, ship_package

WIDTH = 100
ANCHOR, LONG_ANCHOR = 32, 84
SORTED_BYTES = 100_000
CROWDED = 1_000  # any number gives the same result
_PLACE_BITS = np.uint64(28)
_LAST_ID = (1 << 63) - 1
_STRINGS = "anchor long, row long, doc_id long, begin long, size long, string binary, crowded boolean"
_ORDER = ("anchor", "string", "doc_id", "begin")


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(
    raw: np.ndarray, offsets: np.ndarray, anchor: int = ANCHOR
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: its hash, the text, where the first window begins, where the last one ends."""
    if len(raw) < WIDTH:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    hashes = PartHashes(raw).all_of(anchor)
    places = np.arange(len(hashes), dtype=np.uint64)
    anchors = _least((hashes >> _PLACE_BITS << _PLACE_BITS) | places, WIDTH - anchor + 1)
    anchors = (anchors & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    begin = np.arange(len(anchors))
    inside = owner[begin] == owner[begin + WIDTH - 1]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1]) | (owner[1 : len(anchors)] != owner[: len(anchors) - 1])
    first = np.flatnonzero(new)
    stop = inside.copy()
    stop[:-1] &= np.append(new[1:], True)[: len(new) - 1] | ~inside[1:]
    last = np.flatnonzero(stop)
    return hashes[anchors[first]], owner[first], first, last + WIDTH


def _runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, tuple[np.ndarray, ...], np.ndarray]]:
    """For blocks of texts: the first one's row, the bytes and offsets, the runs, and which repeat one of their text."""
    raw, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        offs, part = offsets[first : last + 1] - offsets[first], raw[offsets[first] : offsets[last]]
        anchors, owner, begin, end = runs = anchored_runs(part, offs)
        again = np.zeros(len(anchors), dtype=bool)
        if len(anchors):
            whole = mix(PartHashes(part)(begin, end) ^ mix(owner.astype(np.uint64)))
            _, earliest = np.unique(whole, return_index=True)
            again[:] = True
            again[earliest] = False
        yield first, part, offs, runs, again


def _anchors(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def anchors(column: pa.Array) -> pa.Array:
        lists = []
        for _, _, offs, (found, owner, _, _), again in _runs(column):
            lists += np.split(found[~again].astype(np.int64), np.searchsorted(owner[~again], np.arange(1, len(offs) - 1)))
        return pa.array(lists, pa.list_(pa.int64()))

    return anchors(text)


def _cut_strings(shared, crowded) -> object:
    """Rows ``anchor, row, doc_id, begin, string`` of all runs whose anchor may be shared, and whether it is crowded.

    Where a text repeats a run of its own, the string is null and ``size`` alone tells what to remove.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, crowds = shared.value, crowded.value
        for batch in batches:
            rows, ids = batch["row"].to_numpy(), batch["doc_id"].to_numpy()
            for first, part, offs, (anchors, owner, begin, end), again in _runs(batch["text"]):
                hit = passes(bits, anchors)
                own_repeats = np.flatnonzero(again)
                fresh = np.ones(len(own_repeats), dtype=bool)  # runs side by side are removed as one part
                fresh[1:] = (np.diff(own_repeats) > 1) | (np.diff(owner[own_repeats]) > 0)
                heads = own_repeats[fresh]
                end[heads] = end[own_repeats[np.append(fresh[1:], True)[: len(fresh)]]]
                chosen = np.sort(np.concatenate((np.flatnonzero(hit & ~again), heads)))
                data = part.tobytes()
                strings = [
                    None if repeated else data[a:b]
                    for a, b, repeated in zip(begin[chosen].tolist(), end[chosen].tolist(), again[chosen].tolist(), strict=True)
                ]
                own = owner[chosen]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors[chosen].astype(np.int64)),
                        pa.array(rows[first + own]),
                        pa.array(ids[first + own]),
                        pa.array(begin[chosen] - offs[own]),
                        pa.array(end[chosen] - begin[chosen]),
                        pa.array(strings, pa.binary()),
                        pa.array(passes(crowds, anchors[chosen])),
                    ],
                    names=["anchor", "row", "doc_id", "begin", "size", "string", "crowded"],
                )

    return cut


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed parts as ``row, begin, end``, from rows sorted by ``anchor, string, doc_id, begin``.

    One string is in memory per different string of an anchor, never one per row. Those of crowded anchors aren't kept
    but passed on, as ``row, begin, end, doc_id, string``.
    """
    removed: list[tuple[int, int, int]] = []
    rivals: list[tuple[int, int, int, bytes]] = []  # earliest rows of different strings with one anchor
    waiting: list[tuple[int, int, int, bytes]] = []
    passed_on: list[tuple[int, int, int, int, bytes]] = []
    size = 0

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[name].to_pylist() for name in batch.schema.names), strict=True)

    for _, same_anchor in groupby(rows(), key=itemgetter(0)):
        for string, equal in groupby(same_anchor, key=itemgetter(5)):
            leader = None
            for _, row, doc_id, begin, length, _, crowded in equal:
                if string is not None and leader in (None, (doc_id, begin)):
                    if crowded:
                        passed_on.append((row, begin, begin + length, doc_id, string))
                    elif leader is None:
                        rivals.append((doc_id, begin, row, string))
                    elif rivals[-1][2] != row:
                        rivals.append((doc_id, begin, row, string))  # another row of the same document
                    leader = (doc_id, begin)
                else:
                    removed.append((row, begin, begin + length))
                if len(removed) + len(passed_on) >= 50_000:
                    yield _parts(removed, passed_on)
                    removed, passed_on = [], []
        if len({string for *_, string in rivals}) > 1:
            waiting += rivals
            size += sum(len(string) + 1 for *_, string in rivals)
        rivals = []
        if size >= SORTED_BYTES:
            removed += _later_windows(waiting)
            waiting, size = [], 0
    if waiting:
        removed += _later_windows(waiting)
    if removed or passed_on:
        yield _parts(removed, passed_on)


def _parts(removed: list[tuple[int, int, int]], passed_on: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
    columns = zip(*[(*part, None, None) for part in removed], *passed_on, strict=True)
    types = [pa.int64()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["row", "begin", "end", "doc_id", "string"]
    )


def _windows(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every window of these strings, the string it is in, and its place there."""
    sizes = np.array([len(string) for string in strings])
    ends = np.cumsum(sizes)
    hashes = PartHashes(np.frombuffer(b"".join(strings), dtype=np.uint8)).all_of(WIDTH)
    owner = np.repeat(np.arange(len(strings)), sizes)[: len(hashes)]
    whole = np.flatnonzero(np.arange(len(hashes)) + WIDTH <= ends[owner])
    owner = owner[whole]
    return hashes[whole], owner, whole - (ends - sizes)[owner]


def _counts(shared=None) -> object:
    """How often a batch of strings has each long anchor or, given the shared ones, each window that holds one of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = batch["string"].to_pylist()
            raw = np.frombuffer(b"".join(strings), dtype=np.uint8)
            found, _, begin, end = anchored_runs(raw, np.cumsum([0, *map(len, strings)]), LONG_ANCHOR)
            if shared is not None:
                kept = passes(shared.value, found)
                steps = np.zeros(len(raw) + 1, dtype=np.int64)
                np.add.at(steps, begin[kept], 1)
                np.add.at(steps, end[kept] - WIDTH + 1, -1)
                found = PartHashes(raw).all_of(WIDTH)
                found = found[np.cumsum(steps)[: len(found)] > 0]
            found, times = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(times)], names=["anchor", "times"])

    return count


def _cut_stretches(shared, longest: bool) -> object:
    """The stretches of windows whose hash may occur again, as long as they are or one window each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            strings = batch["string"].to_pylist()
            hashes, owner, within = _windows(strings)
            chosen = np.flatnonzero(passes(shared.value, hashes))
            new = np.ones(len(chosen), dtype=bool)
            if longest:
                new[1:] = (np.diff(chosen) > 1) | (np.diff(owner[chosen]) > 0)
            first, last = chosen[new], chosen[np.append(new[1:], True)[: len(new)]]
            for part in np.array_split(np.arange(len(first)), len(first) // 50_000 + 1):
                own, begin, end = owner[first[part]], within[first[part]], within[last[part]] + WIDTH
                cuts = [strings[i][a:b] for i, a, b in zip(own.tolist(), begin.tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[first[part]].astype(np.int64)),
                        pa.array(batch["row"].to_numpy()[own]),
                        pa.array(batch["doc_id"].to_numpy()[own]),
                        pa.array(batch["begin"].to_numpy()[own] + begin),
                        pa.array(end - begin),
                        pa.array(cuts, pa.binary()),
                        pa.array(np.full(len(part), longest)),
                    ],
                    names=["anchor", "row", "doc_id", "begin", "size", "string", "crowded"],
                )

    return cut


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that equal one of an earlier place, from rows sorted by ``anchor, string, doc_id, begin``."""
    before, earliest = None, None
    for batch in batches:
        removed = []
        for anchor, row, doc_id, begin, _, string, _ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (anchor, string) != before:
                before, earliest = (anchor, string), (doc_id, begin)
            elif (doc_id, begin) != earliest:
                removed.append((row, begin, begin + WIDTH))
        if removed:
            columns = [pa.array(c, pa.int64()) for c in zip(*removed, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "begin", "end"])


def dealt(strings: DataFrame) -> DataFrame:
    """The strings dealt to tasks by anchor, or by anchor and string where an anchor is crowded."""
    return strings.repartition("anchor", F.when(F.col("crowded"), F.col("string")))


def _settle(strings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Removed parts as ``row, begin, end``, and the strings of crowded anchors that are the first of their kind."""
    together = dealt(strings).sortWithinPartitions(*_ORDER)
    found = together.mapInArrow(_find_repeats, "row long, begin long, end long, doc_id long, string binary")
    found = materialize(found, new_work_dir(strings.sparkSession, "repeats-found"))
    first = found.where("string IS NOT NULL").select("row", "doc_id", "begin", "string")
    return found.where("string IS NULL").select("row", "begin", "end"), first


def _compared_by_window(strings: DataFrame) -> DataFrame:
    """Removed parts as ``row, begin, end`` of any number of different strings, ``row, doc_id, begin, string``."""
    shared = None
    for _ in ("long anchors", "windows"):
        counts = strings.mapInArrow(_counts(shared), "anchor long, times long").groupBy("anchor").agg(F.sum("times").alias("times"))
        shared = strings.sparkSession.sparkContext.broadcast(bit_table(counts.where("times > 1"), "anchor"))
    removed, first = _settle(strings.mapInArrow(_cut_stretches(shared, True), _STRINGS))
    windows = first.mapInArrow(_cut_stretches(shared, False), _STRINGS).repartition("anchor").sortWithinPartitions(*_ORDER)
    return removed.unionByName(windows.mapInArrow(_later_copies, "row long, begin long, end long"))


def _later_windows(found: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int]]:
    """The parts of these strings covered by windows that also occur in one of an earlier place.

    Windows whose hash occurs once are ruled out. Of strings that are equal without them, the later ones are removed
    whole, and only what the others cover is sorted.
    """
    out, found = _settled(_trimmed(found))
    found = _trimmed(found) if out else found
    if not found:
        return out
    sizes = np.array([len(string) for *_, string in found])
    text = b"\0".join(string for *_, string in found)
    base = np.cumsum(np.append(0, sizes[:-1] + 1))
    windows = sizes - WIDTH + 1
    owner = np.repeat(np.arange(len(found)), windows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    number = equal_windows(text, base[owner] + within, WIDTH)
    ids, begins = np.array([f[0] for f in found]), np.array([f[1] for f in found])
    where = begins[owner] + within
    order = np.lexsort((where, ids[owner], number))
    start = np.ones(len(order), dtype=bool)
    start[1:] = number[order[1:]] != number[order[:-1]]
    least = order[np.flatnonzero(start)][np.cumsum(start) - 1]
    later = np.zeros(len(order), dtype=bool)
    later[order] = (ids[owner[order]] != ids[owner[least]]) | (where[order] != where[least])
    edges = np.diff(np.concatenate(([0], later.astype(np.int8), [0])))
    for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True):
        for string in range(owner[a], owner[b - 1] + 1):  # a stretch may go on in the next string
            first = within[a] if string == owner[a] else 0
            last = within[b - 1] if string == owner[b - 1] else windows[string] - 1
            out.append((found[string][2], int(begins[string] + first), int(begins[string] + last + WIDTH)))
    return out


def _settled(found: list[tuple[int, int, int, bytes]]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, bytes]]]:
    """The parts of strings that equal one of an earlier place, and the other strings."""
    earliest: dict[bytes, tuple[int, int]] = {}
    for doc_id, begin, _, string in found:
        earliest[string] = min(earliest.get(string, (doc_id, begin)), (doc_id, begin))
    later = [(row, begin, begin + len(string)) for doc_id, begin, row, string in found if (doc_id, begin) != earliest[string]]
    return later, [one for one in found if one[:2] == earliest[one[3]]]


def _trimmed(found: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int, bytes]]:
    """The strings cut down to the windows from the first to the last that may occur again, or left out."""
    hashes, owner, within = _windows([string for *_, string in found])
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    if not len(again):
        return []
    texts, first = np.unique(owner[again], return_index=True)
    last = np.append(first[1:], len(again)) - 1
    out = []
    for text, a, b in zip(texts.tolist(), within[again[first]].tolist(), within[again[last]].tolist(), strict=True):
        doc_id, begin, row, string = found[text]
        out.append((doc_id, begin + a, row, string[a : b + WIDTH]))
    return out


def kept_bytes(text: bytes, parts: np.ndarray) -> tuple[bytes, int]:
    """What remains of a text without some parts (rows of begin and end), and how many stretches were cut out."""
    if not len(parts):
        return text, 0
    steps = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(steps, parts[:, 0], 1)
    np.add.at(steps, parts[:, 1], -1)
    gone = np.cumsum(steps)[:-1] > 0
    stretches = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), stretches


def shared_strings(docs: DataFrame) -> DataFrame:
    """The strings of all anchors that occur more than once, as rows of ``_cut_strings``."""
    spark = docs.sparkSession
    ship_package(spark)
    anchors = docs.select(F.explode(_anchors(F.col("text"))).alias("anchor")).groupBy("anchor").count().where("count > 1")
    anchors = materialize(anchors, new_work_dir(spark, "repeat-anchors"))
    shared, crowded = (spark.sparkContext.broadcast(bit_table(a, "anchor")) for a in (anchors, anchors.where(F.col("count") > CROWDED)))
    rows = docs.select(
        F.xxhash64("doc_id", "text").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"), "text"
    )
    return rows.mapInArrow(_cut_strings(shared, crowded), _STRINGS)


def repeated_parts(docs: DataFrame) -> DataFrame:
    """``row, parts`` for documents with something to remove; ``row`` is the hash of ``doc_id, text``."""
    spark = docs.sparkSession
    found, different = _settle(shared_strings(docs))
    if not different.isEmpty():
        found = found.unionByName(_compared_by_window(different))
    found = found.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("parts"))
    return materialize(found, new_work_dir(spark, "repeats"))


def _with_parts(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """The documents with their removed parts beside them, under column names that are free."""
    row, parts = "_repeat_row", "_repeat_parts"
    found = repeated_parts(docs.select("doc_id", "text")).select(F.col("row").alias(row), F.col("parts").alias(parts))
    return docs.join(found, F.xxhash64("doc_id", "text") == F.col(row), "left"), row, parts


def _pairs(parts: pa.Scalar) -> np.ndarray:
    value = parts.values
    if value is None:
        return np.zeros((0, 2), dtype=np.int64)
    return np.stack([value.field(0).to_numpy(), value.field(1).to_numpy()], axis=1)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; characters that a cut leaves incomplete go, too."""
    joined, row, parts = _with_parts(docs)

    @F.arrow_udf("string")
    def kept(text: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if t.as_py() is None else kept_bytes(t.as_py().encode(), _pairs(p))[0].decode(errors="ignore")
                for t, p in zip(text, removed, strict=True)
            ],
            pa.string(),
        )

    text = F.when(F.col(parts).isNull(), F.col("text")).otherwise(kept("text", parts))
    return joined.withColumn("text", text).drop(row, parts).select(docs.columns)


def describe_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document."""
    joined, _, parts = _with_parts(docs.select("doc_id", "text"))

    @F.arrow_udf("struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>")
    def describe(text: pa.Array, removed: pa.Array) -> pa.Array:
        rows = []
        for t, p in zip(text, removed, strict=True):
            data = (t.as_py() or "").encode()
            kept, spans = kept_bytes(data, _pairs(p))
            rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        types = [pa.int64()] * 3 + [pa.string()]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=["n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )

    return joined.select("doc_id", describe("text", parts).alias("_")).select("doc_id", "_.*")


def describe_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are removed."""
    return describe_repeats(read_documents(spark, data_dir))
