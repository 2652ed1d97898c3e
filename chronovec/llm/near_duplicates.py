"""Near-duplicate documents: an exact Jaccard join of word shingles and its connected components.

A document's set holds its distinct five-word shingles. Documents with equal sets are one class, met once. Classes are
brought together by shingles: two sets as similar as ``SIMILARITY`` share one among the first quarter of each in any
common order. In the order used here, shingles that very many documents share come last, so passages that are repeated
all over don't bring everything together.

Among classes that share such a shingle, pairs are found with an R-tree of count vectors: shingles are hashed into
``GROUPS`` groups, and the sum over groups of the smaller count bounds the overlap of two sets, as it bounds that of a set
with any set in a tree node. What survives is verified on the whole sets. This happens in turns: first each class is
compared with the likely original of the copies around it, then with a few others picked by hash, unless they have that
original in common; then all pairs that aren't connected yet are searched. Shingles whose classes are all connected by then
are left out of the search, as are those that the same classes share as another one. Those with more than ``BLOCK`` classes
are searched in pairs of blocks, each pair a group of its own that any task can take.

Sets of up to ``SMALL`` shingles travel to the search whole. Their links are settled there, and classes that a task has
connected aren't compared again: so a large group of near copies gives about one pair for each class, not all its pairs, and
no link between components is lost. Larger sets are held against each other by closer counts first.

Defined cases: a text of one to four words has one shingle, its whole sequence; a null text or one without words has an
empty set and is linked with nothing; repeated rows are linked; an empty table gives an empty result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronovec.llm.bits import bit_table, passes
from chronovec.llm.components import connected_components
from chronovec.llm.texts import mix, read_documents, shingle_sets
from chronovec.session import Scratch, materialize, new_work_dir, ship_package

SIMILARITY = 75  # percent
GROUPS = 256
LEAF = 64
BLOCK = 4_096  # any number gives the same links
FULL = 255  # counts are kept in a byte; this one stands for any number from it on
FREQUENT_IN_BATCH = 8
SMALL = 256  # sets of up to so many shingles are compared as they are; any number gives the same links
FINE_GROUPS = 1_024  # for a closer bound on larger ones, as long texts fill all of the first groups
LOWS = 16  # a pair that shares many shingles is looked at with one of them; any number gives the same links
SETS = 500  # whole sets in memory at once
CHANCE_HUBS = 4  # any number gives the same links
MOST_FREQUENT = 200_000  # shingles put last; any number gives the same links
_PAIRS = "a long, b long, sure boolean"


def _class(hashes: np.ndarray) -> int | None:
    """One number for a set; none for an empty one."""
    return int(mix(hashes + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)) if len(hashes) else None


def _profiles(text: Column) -> Column:
    """A text's class, set size and group counts; and with a batch's last row, what many of its texts share."""

    @F.arrow_udf("struct<class: bigint, n: bigint, counts: binary, frequent: array<bigint>>")
    def profile(column: pa.Array) -> pa.Array:
        classes, sizes, counts, heads = [], [], [], []
        for found in shingle_sets(column):
            classes.append(_class(found))
            sizes.append(len(found))
            filled = np.bincount((found & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
            counts.append(np.minimum(filled, FULL).astype(np.uint8).tobytes())
            heads.append(found[: len(found) // 2 + 1].copy())
        shared = np.concatenate(heads) if heads else np.zeros(0, np.uint64)
        del heads
        shared.sort()
        again = FREQUENT_IN_BATCH - 1
        frequent = np.unique(shared[again:][shared[again:] == shared[: max(0, len(shared) - again)]]).astype(np.int64).tolist()
        return pa.StructArray.from_arrays(
            [
                pa.array(classes, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(counts, pa.binary()),
                pa.array([None] * (len(sizes) - 1) + [frequent] if sizes else [], pa.list_(pa.int64())),
            ],
            names=["class", "n", "counts", "frequent"],
        )

    return profile(text)


def _leading_shingles(text: Column, last_ones, similarity: int) -> Column:
    """The class of a text and the first shingles of its set, of which any similar set has one among its own first.

    Of copies in one partition only the first has shingles here, so that a large group of them is small when it is dealt out.
    """

    @F.arrow_udf("struct<class: bigint, n: bigint, keys: array<bigint>>")
    def leading(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        late, seen = last_ones.value, set()
        for column in columns:
            classes, sizes, keys = [], [], []
            for found in shingle_sets(column):
                classes.append(_class(found))
                sizes.append(len(found))
                if classes[-1] in seen:
                    keys.append(None)
                    continue
                seen.add(classes[-1])
                wanted = len(found) - -(-similarity * len(found) // 100) + 1 if len(found) else 0
                is_late = late[np.minimum(np.searchsorted(late, found), len(late) - 1)] == found
                first = found[~is_late][:wanted]
                keys.append(np.concatenate((first, found[is_late][: wanted - len(first)])).astype(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["class", "n", "keys"],
            )

    return leading(text)


def _may_link(
    one: np.ndarray, others: np.ndarray, size: np.ndarray, sizes: np.ndarray, similarity: int, most: np.ndarray | None = None
) -> np.ndarray:
    """Whether sets with these group counts and sizes can be similar enough.

    For tree nodes the sizes are their least ones, and ``most`` is the smaller of their largest ones.
    """
    lesser = np.minimum(one, others)
    overlap = lesser.sum(axis=-1, dtype=np.int64)
    overlap = np.where(lesser.max(axis=-1, initial=0) == FULL, np.minimum(size, sizes) if most is None else most, overlap)
    return (100 + similarity) * overlap >= similarity * (size + sizes)


class _Tree:
    """An R-tree over count vectors of one shingle's classes, in leaves of ``LEAF`` points of similar size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points.argmax(axis=1), sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        starts = np.arange(0, len(sizes), LEAF)
        self.tops = np.maximum.reduceat(self.points, starts, axis=0)
        self.least = self.sizes[starts]
        self.most = self.sizes[np.minimum(starts + LEAF, len(sizes)) - 1]

    def pairs(self, components: np.ndarray, similarity: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of different components that may be linked, as places in the input."""
        components = components[self.order]
        for leaf in range(len(self.least)):
            own = slice(leaf * LEAF, (leaf + 1) * LEAF)
            top, most = self.tops[leaf], self.most[leaf]
            # A node is entered if a set as large as the leaf's largest could reach it by the nodes' upper corners.
            near = _may_link(top, self.tops[leaf:], self.least[leaf], self.least[leaf:], similarity, np.minimum(most, self.most[leaf:]))
            near &= similarity * self.least[leaf:] <= 100 * most
            for node in np.flatnonzero(near) + leaf:
                other = slice(node * LEAF, (node + 1) * LEAF)
                links = components[own, None] != components[None, other]
                i, j = np.nonzero(np.triu(links, 1) if node == leaf else links)
                i, j = i + own.start, j + other.start
                fits = _may_link(self.points[i], self.points[j], self.sizes[i], self.sizes[j], similarity)
                yield self.order[i[fits]], self.order[j[fits]]


def _detail(hashes: np.ndarray) -> bytes:
    """A small set itself, or a larger one's counts in ``FINE_GROUPS`` groups."""
    if len(hashes) <= SMALL:
        return hashes.tobytes()
    groups = (hashes >> np.uint64(8) & np.uint64(FINE_GROUPS - 1)).astype(np.int64)
    return np.minimum(np.bincount(groups, minlength=FINE_GROUPS), FULL).astype(np.uint8).tobytes()


def _linked(one: bytes, other: bytes, similarity: int) -> bool:
    """Whether two small sets are similar enough."""
    a, b = np.frombuffer(one, dtype=np.uint64), np.frombuffer(other, dtype=np.uint64)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= similarity * (len(a) + len(b) - both)


def _may_link_closely(one: list[bytes], other: list[bytes], size: np.ndarray, sizes: np.ndarray, similarity: int) -> np.ndarray:
    """Whether larger sets with these details can be similar enough."""
    found = [np.zeros(0, dtype=bool)]
    for first in range(0, len(one), SETS):
        part = slice(first, first + SETS)
        a, b = (np.frombuffer(b"".join(c[part]), dtype=np.uint8).reshape(-1, FINE_GROUPS) for c in (one, other))
        found.append(_may_link(a, b, size[part], sizes[part], similarity))
    return np.concatenate(found)


def _search(similarity: int):
    """Candidate pairs from rows sorted by ``key``, with ``shingle, class, n, component, counts, detail, lows`` of its classes.

    Pairs that are ``sure`` are links.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        above: dict[int, int] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if held[0]["key"][0] == batch["key"][-1]:
                continue  # one key so far
            whole = pa.concat_batches(held)
            keys = whole["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            yield from _pairs_of(whole.slice(0, cut), similarity, above)
            held = [whole.slice(cut)]
        if held:
            yield from _pairs_of(pa.concat_batches(held), similarity, above)

    return candidates


def _top(above: dict[int, int], component: int) -> int:
    while component in above:
        up = above[component]
        if up in above:
            above[component] = above[up]
        component = up
    return component


def _pairs_of(rows: pa.RecordBatch, similarity: int, above: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """The pairs of some keys. ``above`` holds what the task has connected: components, each with another one of its group."""
    keys, shingles, classes, sizes, components = (rows[c].to_numpy() for c in ("key", "shingle", "class", "n", "component"))
    points = np.frombuffer(b"".join(rows["counts"].to_pylist()), dtype=np.uint8).reshape(-1, GROUPS)
    lows, details = rows["lows"].flatten().to_numpy().reshape(-1, LOWS), rows["detail"]
    found: list[tuple[np.ndarray, np.ndarray, bool]] = []

    def settle(i: np.ndarray, j: np.ndarray) -> None:
        # Of the shingles that both have, one is known from the lows of both. The pair is left to that one's group.
        same = (lows[i] == lows[j]) & (lows[i] != 0)
        here = ~same.any(axis=1) | (lows[i, same.argmax(axis=1)] == shingles[i])
        i, j = i[here], j[here]
        small = (sizes[i] <= SMALL).astype(int) + (sizes[j] <= SMALL)
        links = []
        for a, b in zip(i[small == 2].tolist(), j[small == 2].tolist(), strict=True):
            one, other = _top(above, int(components[a])), _top(above, int(components[b]))
            if one != other and _linked(details[a].as_py(), details[b].as_py(), similarity):
                above[one] = other
                links.append((a, b))
        if links:
            found.append((*np.array(links).T, True))
        a, b = i[small == 0], j[small == 0]
        for first in range(0, len(a), SETS):
            x, y = a[first : first + SETS], b[first : first + SETS]
            fits = _may_link_closely(*(details.take(pa.array(c)).to_pylist() for c in (x, y)), sizes[x], sizes[y], similarity)
            found.append((x[fits], y[fits], False))
        found.append((i[small == 1], j[small == 1], False))

    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    lengths = np.diff(np.append(starts, len(keys)))
    one_leaf = np.repeat(lengths <= LEAF, lengths)
    for step in range(1, int(lengths[lengths <= LEAF].max(initial=1))):  # one leaf each: all leaves at once
        i = np.flatnonzero(one_leaf[:-step] & (keys[:-step] == keys[step:]) & (components[:-step] != components[step:]))
        for part in np.array_split(i, len(i) // 20_000 + 1):
            fits = _may_link(points[part], points[part + step], sizes[part], sizes[part + step], similarity)
            settle(part[fits], part[fits] + step)
    for start, length in zip(starts[lengths > LEAF], lengths[lengths > LEAF], strict=True):
        part = slice(start, start + length)
        for i, j in _Tree(points[part], sizes[part]).pairs(components[part], similarity):
            if len(i):
                settle(i + start, j + start)
    if sum(len(i) for i, _, _ in found):
        a, b = (classes[np.concatenate([f[side] for f in found]).astype(np.int64)] for side in (0, 1))
        sure = np.concatenate([np.full(len(i), sure) for i, _, sure in found])
        pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b), sure), axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(pairs[:, 2] == 1)], names=["a", "b", "sure"])


def _details(docs: DataFrame, rows: DataFrame, similarity: int, whole: bool) -> DataFrame:
    """``class, n, detail, set`` of at least the classes of these ``row``s.

    The last one is null unless it is wanted ``whole`` and the set is larger than a small one, or can be linked with such a set.

    A bit table keeps most other documents' sets from being dealt out.
    """
    bits = docs.sparkSession.sparkContext.broadcast(bit_table(rows, "row"))

    def details(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = np.flatnonzero(passes(bits.value, batch["row"].to_numpy().astype(np.uint64)))
            for first in range(0, len(wanted), SETS):
                found = [hashes for hashes in shingle_sets(batch["text"].take(pa.array(wanted[first : first + SETS]))) if len(hashes)]
                sets = [hashes.astype(np.int64) if whole and 100 * len(hashes) >= similarity * SMALL else None for hashes in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([_class(hashes) for hashes in found], pa.int64()),
                        pa.array([len(hashes) for hashes in found], pa.int64()),
                        pa.array([_detail(hashes) for hashes in found], pa.binary()),
                        pa.array(sets, pa.list_(pa.int64())),
                    ],
                    names=["class", "n", "detail", "set"],
                )

    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")
    return texts.mapInArrow(details, "class long, n long, detail binary, set array<bigint>").dropDuplicates(["class"])


def _verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs of classes that are similar enough. Whole larger sets are only brought together where closer counts allow it."""

    @F.arrow_udf("int")
    def verdict(one: pa.Array, other: pa.Array, size: pa.Array, other_size: pa.Array) -> pa.Array:
        """2 for links, 1 for pairs that may be links."""
        sizes = [size.to_numpy(), other_size.to_numpy()]
        small = (sizes[0] <= SMALL).astype(int) + (sizes[1] <= SMALL)
        found = np.ones(len(small), dtype=np.int32)
        for at in np.flatnonzero(small == 2):
            found[at] = 2 * _linked(one[at].as_py(), other[at].as_py(), similarity)
        large = np.flatnonzero(small == 0)
        for at in np.array_split(large, len(large) // SETS + 1):
            found[at] = _may_link_closely(*(c.take(pa.array(at)).to_pylist() for c in (one, other)), *(n[at] for n in sizes), similarity)
        return pa.array(found)

    one, other = (
        sets.select(F.col("class").alias(c), F.col("n").alias(f"n_{c}"), F.col("detail").alias(f"detail_{c}")) for c in "ab"
    )
    judged = pairs.select("a", "b").join(one, "a").join(other, "b").select("a", "b", verdict("detail_a", "detail_b", "n_a", "n_b").alias("verdict"))
    judged = materialize(judged.where("verdict > 0"), new_work_dir(pairs.sparkSession, "near-judged"))
    one, other = (sets.where("set IS NOT NULL").select(F.col("class").alias(c), F.col("set").alias(f"set_{c}")) for c in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    links = judged.where("verdict = 1").join(one, "a").join(other, "b")
    links = links.where(100 * both >= similarity * (F.size("set_a") + F.size("set_b") - both))
    return links.select("a", "b").unionByName(judged.where("verdict = 2").select("a", "b"))


def _members(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """``class, row`` for the ends of the pairs."""
    return pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes.select("class", "row"), "class")




def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    A component is named by its least ``doc_id``; a document linked with nothing is its own.
    """
    return _grouped(docs, similarity).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The documents, with their own columns, but one of each component: that with the least ``doc_id``."""
    grouped = _grouped(docs, similarity)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = grouped.groupBy(F.coalesce("component", "row").alias("group")).agg(F.min_by("row", first).alias("_near_row"))
    kept = materialize(kept.select("_near_row").distinct(), new_work_dir(docs.sparkSession, "near-kept"))
    joined = docs.join(kept, F.xxhash64("doc_id", "text") == F.col("_near_row"))
    return joined.dropDuplicates(["_near_row"]).select(docs.columns)


def _grouped(docs: DataFrame, similarity: int) -> DataFrame:
    """``doc_id, row, n, component, component_id`` for every row; the last two are null where a set is empty."""
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "near")
    docs = docs.select("doc_id", "text")
    profiles = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), _profiles(F.col("text")).alias("_"))
    profiles = scratch.keep("profiles", profiles.select("doc_id", "row", "_.*"))
    classes = profiles.where("n > 0").groupBy("class").agg(
        F.min("doc_id").alias("least_doc"), F.min("row").alias("row"), F.first("n").alias("n"), F.first("counts").alias("counts")
    )
    classes = scratch.keep("classes", classes)

    frequent = profiles.select(F.explode("frequent").alias("key")).groupBy("key").count()
    late = frequent.orderBy(F.desc("count"), "key").limit(MOST_FREQUENT).collect()
    late = np.sort(np.array([r.key for r in late] or [0], dtype=np.int64).astype(np.uint64))
    leading = _leading_shingles(F.col("text"), spark.sparkContext.broadcast(late), similarity)
    keys = docs.select(leading.alias("_")).select("_.class", "_.n", F.explode("_.keys").alias("key"))
    shared = scratch.keep("shared", _shared_keys(keys, similarity))

    stars = scratch.keep("stars", _stars(shared, classes, similarity))
    sets = scratch.keep("sets", _details(docs, _members(stars, classes), similarity, whole=True))
    links = scratch.keep("first-links", _verified(stars.where("first"), sets, similarity))
    under = links.groupBy(F.col("b").alias("class")).agg(F.min("a").alias("above"))
    ends = [under.select(F.col("class").alias(c), F.col("above").alias(f"above_{c}")) for c in "ab"]
    apart = F.coalesce("above_a", "a") != F.coalesce("above_b", "b")
    others = stars.where("NOT first").join(ends[0], "a", "left").join(ends[1], "b", "left").where(apart)
    links = links.unionByName(scratch.keep("links", _verified(others, sets, similarity)))
    scratch.drop("sets")

    groups = search_groups(shared, connected_components(links), similarity, scratch)
    scratch.drop("shared", "stars")
    lows = [F.coalesce(F.min(F.when(F.pmod("shingle", F.lit(LOWS)) == i, F.col("shingle"))), F.lit(0)) for i in range(LOWS)]
    searched = groups.groupBy("class").agg(F.array(*lows).alias("lows")).join(classes.select("class", "row", "counts"), "class")
    searched = scratch.keep("searched", searched)
    details = _details(docs, searched, similarity, whole=False).select("class", "detail")
    rows = groups.join(searched.join(details, "class"), "class").repartition("key").sortWithinPartitions("key")
    rows = rows.select("key", "shingle", "class", "n", "component", "counts", "detail", "lows")
    more = scratch.keep("pairs", rows.mapInArrow(_search(similarity), _PAIRS).distinct())
    scratch.drop("apart", "blocks", "searched")
    unsure = more.where("NOT sure")
    sets = scratch.keep("sets", _details(docs, _members(unsure, classes), similarity, whole=True))
    links = links.unionByName(more.where("sure").select("a", "b")).unionByName(_verified(unsure, sets, similarity))
    links = scratch.keep("all-links", links)
    scratch.drop("sets", "pairs", "first-links", "links")

    grouped = classes.join(connected_components(links).withColumnRenamed("node", "class"), "class", "left").select(
        "class", "least_doc", F.coalesce("component", "class").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("least_doc").alias("component_id"))
    named = grouped.join(names, "component").select("class", "component", "component_id")
    return profiles.join(named, "class", "left").select("doc_id", "row", "n", "component", "component_id")


def _shared_keys(keys: DataFrame, similarity: int) -> DataFrame:
    """The rows of ``class, n, key`` whose key also belongs to another class of similar size, each once.

    ``classes`` is the number of classes with the key. Rows are dealt out once, by key; all else happens where they are then.
    """
    shared = keys.repartition("key").distinct()
    by_size = Window.partitionBy("key").orderBy("n")
    before, after = F.lag("n", 1, 0).over(by_size), F.lead("n").over(by_size)
    near = (100 * before >= similarity * F.col("n")) | F.coalesce(100 * F.col("n") >= similarity * after, F.lit(False))
    counted = shared.withColumn("near", near).withColumn("classes", F.count(F.lit(1)).over(Window.partitionBy("key")))
    return counted.where("near").drop("near")


def _stars(shared: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``a, b`` of each class and a few others that share a shingle with it, where their group counts allow a link.

    An original's shingles are in most of its copies, those of an edited copy in fewer: so the middle of a group shows.
    ``first`` marks one pair for each class ``b``, that with the likeliest original.
    """
    popular = shared.groupBy("class").agg(F.avg((1024 * F.log2("classes")).cast("long")).alias("popularity"))
    end = F.struct("popularity", "class", "n")
    rated = shared.join(popular, "class")
    hubs = [F.min_by(end, F.xxhash64(F.lit(i), "class")) for i in range(CHANCE_HUBS)]
    hubs = rated.groupBy("key").agg(F.array_distinct(F.array(F.max(end), *hubs)).alias("hubs"))
    pairs = rated.join(hubs, "key").select(end.alias("one"), F.explode("hubs").alias("other"))
    similar = 100 * F.least("one.n", "other.n") >= similarity * F.greatest("one.n", "other.n")
    # Of a pair, a is the likelier original.
    pairs = pairs.where(similar & (F.col("one.class") != F.col("other.class"))).select(
        F.greatest("one", "other").alias("upper"), F.least("one", "other").alias("lower")
    )
    pairs = pairs.select(F.col("upper.class").alias("a"), F.col("upper.popularity").alias("popularity"), F.col("lower.class").alias("b"))
    pairs = _bounded(pairs.distinct(), classes, similarity)
    best = pairs.groupBy("b").agg(F.max(F.struct("popularity", "a")).alias("best"))
    return pairs.join(best, "b").select("a", "b", (F.col("a") == F.col("best.a")).alias("first"))


def search_groups(shared: DataFrame, known: DataFrame, similarity: int, scratch: Scratch) -> DataFrame:
    """``key, shingle, class, n, component``: groups of at most two blocks, in which all pairs not connected yet meet.

    It takes rows of ``class, n, key, classes`` and the known components as ``node, component``. What it writes is kept in
    ``scratch`` as ``apart`` and ``blocks``.
    """
    rows = shared.join(known.withColumnRenamed("node", "class"), "class", "left").select(
        "key", "class", "n", "classes", F.coalesce("component", "class").alias("component")
    )
    apart = rows.groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("size"),
        *[F.bit_xor(F.xxhash64(F.lit(i), "class")).alias(f"members_{i}") for i in range(2)],
    )
    # Shingles of one passage have the same classes, and one of them brings all their pairs together.
    apart = apart.where("least != most").groupBy("size", "members_0", "members_1").agg(F.min("key").alias("key"))
    rows = scratch.keep("apart", rows.join(apart.select("key"), "key").withColumn("shingle", F.col("key")))
    out = ["key", "shingle", "class", "n", "component"]

    # In order of components, a large one fills whole blocks, and those needn't be compared with each other.
    place = F.row_number().over(Window.partitionBy("key").orderBy("component", "n", "class")) - 1
    large = rows.where(F.col("classes") > BLOCK).withColumn("block", F.floor(place / BLOCK))
    large = scratch.keep("blocks", large.select(*out, "block"))
    spans = large.groupBy("key", "block").agg(
        *[f(c).alias(f"{name}_{c}") for c in ("n", "component") for name, f in (("least", F.min), ("most", F.max))]
    )
    one, other = (spans.select("key", F.struct(*spans.columns[1:]).alias(side)) for side in ("one", "other"))
    pairs = one.join(other, "key").where(
        (F.col("one.block") <= F.col("other.block"))
        & (F.least("one.least_component", "other.least_component") != F.greatest("one.most_component", "other.most_component"))
        & (similarity * F.col("one.least_n") <= 100 * F.col("other.most_n"))
        & (similarity * F.col("other.least_n") <= 100 * F.col("one.most_n"))
    )
    pairs = pairs.select(
        "key",
        F.xxhash64("key", "one.block", "other.block").alias("pair"),
        F.explode(F.array_distinct(F.array("one.block", "other.block"))).alias("block"),
    )
    large = large.join(pairs, ["key", "block"]).select(F.col("pair").alias("key"), *out[1:])
    return rows.where(F.col("classes") <= BLOCK).select(out).unionByName(large)


def _bounded(pairs: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose group counts allow enough overlap."""

    @F.arrow_udf("boolean")
    def fits(one: pa.Array, other: pa.Array, size: pa.Array, other_size: pa.Array) -> pa.Array:
        found = [np.zeros(0, dtype=bool)]
        for first in range(0, len(one), SETS):
            counts = [c.slice(first, SETS) for c in (one, other)]
            a, b = (np.frombuffer(b"".join(c.to_pylist()), dtype=np.uint8).reshape(len(c), -1) for c in counts)
            sizes = [c.slice(first, SETS).to_numpy() for c in (size, other_size)]
            found.append(_may_link(a, b, *sizes, similarity))
        return pa.array(np.concatenate(found))

    one, other = (
        classes.select(F.col("class").alias(c), F.col("n").alias(f"n_{c}"), F.col("counts").alias(f"counts_{c}")) for c in "ab"
    )
    near = pairs.join(one, "a").join(other, "b")
    return near.where(fits("counts_a", "counts_b", "n_a", "n_b")).select(pairs.columns)


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and component of near duplicates."""
    return near_duplicates(read_documents(spark, data_dir))
