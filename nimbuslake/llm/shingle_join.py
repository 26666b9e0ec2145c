"""Joining documents by the similarity of their word n-grams.

All n-grams have one global order, rare ones first. Similar sets share one of
their first n-grams, so documents meet under those, and what many documents have
in common brings few together. The order comes from counts in a table of fixed
size, over all documents.

Under each n-gram every document is compared with the one of smallest id, by
short sketches that never part similar sets. Only where this leaves several
components is everything under that n-gram compared, tile by tile. Few links of
each group remain; their overlaps are counted exactly, in fragments of the
n-grams' order that are summed for each pair. A group that those links
don't hold together is compared whole, again by tiles.

Documents with equal sets are one node from the start."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake.llm.arrow import documents, pieces, sorted_groups, written
from nimbuslake.llm.words import U, mix, window_names, words_of
from nimbuslake.operators.components import connected_components

HASH_BITS = 48
TILE = 256
PARITY_TILE = 1024
PARITIES = 1024  #: fewest slots of a sketch
FRAGMENT = 4096  #: n-grams counted at a time in a tile
SLOTS = 1 << 20  #: counters that n-grams share
COUNTERS = 1 << 14  #: counters in one row


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 48-bit hashes of each text's ``width``-word shingles, one
    text after the other, and where each begins. A shorter text has one
    shingle, its whole sequence; a text without words has none."""
    words = words_of(texts, lower=True)
    n = np.diff(words.first)
    names = window_names(words.name, width)
    whole = np.flatnonzero(n >= width)
    count = n[whole] - width + 1
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(words.first[whole], count)
    doc, hashes = np.repeat(whole, count), names[at]
    short = np.flatnonzero((n > 0) & (n < width))
    if len(short):
        one = mix(words.name[words.first[short]], 1)
        for k in range(1, width - 1):
            more = n[short] > k
            one[more] = mix(one[more], words.name[words.first[short[more]] + k])
        doc, hashes = np.r_[doc, short], np.r_[hashes, one]
    keyed = np.sort((doc.astype(U) << U(HASH_BITS)) | (hashes >> U(64 - HASH_BITS)))
    keyed = keyed[np.r_[True, keyed[1:] != keyed[:-1]]] if len(keyed) else keyed
    edges = np.searchsorted(keyed, np.arange(len(texts) + 1, dtype=U) << U(HASH_BITS))
    return keyed & U((1 << HASH_BITS) - 1), edges


def rare_first(hashes: np.ndarray, edges: np.ndarray, level: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n-grams of each set in the global order, and how many each set
    gives. Sets whose similarity is ``percent`` or more share one of them."""
    size = np.diff(edges)
    doc = np.repeat(np.arange(len(size)), size)
    order = np.argsort((doc << 8) | level[(hashes & U(SLOTS - 1)).astype(np.int64)], kind="stable")
    count = np.where(size, size - -(-size * percent // 100) + 1, 0)
    return hashes[order][np.arange(len(hashes)) - edges[doc] < count[doc]], count


def parities(hashes: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """For each set, whether the number of its n-grams in each slot is odd. Two
    sets differ in at least as many n-grams as parities. There are at least
    twice as many slots as n-grams, so that long texts are told apart too."""
    size = np.diff(edges)
    slots = np.maximum(PARITIES, 1 << np.ceil(np.log2(np.maximum(size, 1) * 2)).astype(np.int64))
    out: list[bytes] = [b""] * len(size)
    for width in np.unique(slots):
        sets = np.flatnonzero(slots == width)
        for low in range(0, len(sets), max(1, (1 << 22) // int(width))):
            part = sets[low:low + max(1, (1 << 22) // int(width))]
            count = np.zeros((len(part), width), np.uint8)
            for row, k in enumerate(part):
                slot = (hashes[edges[k]:edges[k + 1]] & U(width - 1)).astype(np.int64)
                count[row] = np.bincount(slot, minlength=width) & 1
            for k, bits in zip(part, np.packbits(count, axis=1, bitorder="little"), strict=True):
                out[k] = bits.tobytes()
    return out


def _folded(parity: list[bytes], size: int) -> np.ndarray:
    """Sketches as rows of ``size`` bytes: slots that fall together are added."""
    out = np.zeros((len(parity), size), np.uint8)
    for row, one in enumerate(parity):
        out[row] = np.bitwise_xor.reduce(np.frombuffer(one, np.uint8).reshape(-1, size), axis=0)
    return out


def _described(docs: DataFrame, width: int) -> DataFrame:
    """id, set size, two hashes of the set and its parities. The last rows of
    each task have a ``part`` and hold how many n-grams fell on its counters."""
    schema = "id bigint, n bigint, h1 bigint, h2 bigint, parity binary, part int, counts binary"

    def run(batches):
        seen = np.zeros(SLOTS, np.int64)
        for rows in pieces(batches, "text"):
            hashes, edges = shingle_sets(rows.column("text"), width)
            seen += np.bincount((hashes & U(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
            sums = [np.r_[U(0), np.cumsum(mix(hashes, salt))] for salt in (1, 2)]
            h1, h2 = ((x[edges[1:]] - x[edges[:-1]]).view(np.int64) for x in sums)
            none = pa.nulls(len(h1))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(np.diff(edges)), pa.array(h1), pa.array(h2), pa.array(parities(hashes, edges), pa.binary()),
                 none.cast(pa.int32()), none.cast(pa.binary())], names=["id", "n", "h1", "h2", "parity", "part", "counts"])
        for part, counts in enumerate(seen.reshape(-1, COUNTERS)):
            if counts.any():
                none = pa.nulls(1, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [none, none, none, none, pa.nulls(1, pa.binary()), pa.array([part], pa.int32()), pa.array([counts.tobytes()])],
                    names=["id", "n", "h1", "h2", "parity", "part", "counts"])

    return docs.mapInArrow(run, schema)


def _levels(described: DataFrame) -> np.ndarray:
    """For each counter the logarithm of its n-grams' number, over all documents: a megabyte."""
    def run(batches):
        total: dict[int, np.ndarray] = {}
        for rows in batches:
            for part, counts in zip(rows.column("part").to_pylist(), rows.column("counts").to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
                [np.frexp(t)[1].astype(np.uint8).tobytes() for t in total.values()], pa.binary())], names=["part", "level"])

    out = np.zeros((SLOTS // COUNTERS, COUNTERS), np.uint8)
    parts = described.where("part is not null").select("part", "counts").repartition("part")
    for part, level in parts.mapInArrow(run, "part int, level binary").collect():
        out[part] = np.frombuffer(level, np.uint8)
    return out.reshape(-1)


def _keys(docs: DataFrame, width: int, percent: int, level: np.ndarray) -> DataFrame:
    """(key, id) rows that bring similar documents together."""
    shared = docs.sparkSession.sparkContext.broadcast(level)

    def run(batches):
        for rows in pieces(batches, "text"):
            keys, count = rare_first(*shingle_sets(rows.column("text"), width), shared.value, percent)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.repeat(rows.column("id").to_numpy(), count))],
                                             names=["key", "id"])

    return docs.mapInArrow(run, "key bigint, id bigint")


def _likely_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches don't rule out that they are similar."""
    def side(k: str) -> DataFrame:
        return sets.select(F.col("id").alias(k), F.col("n").alias(f"n{k}"), F.col("parity").alias(f"p{k}"))

    def run(batches):
        for rows in batches:
            na, nb = (rows.column(c).to_numpy() for c in ("na", "nb"))
            near = np.flatnonzero(np.abs(na - nb) * (100 + percent) <= (na + nb) * (100 - percent))
            rows = rows.take(pa.array(near))
            keep = np.zeros(len(near), bool)
            for k, (p, q) in enumerate(zip(rows.column("pa").to_pylist(), rows.column("pb").to_pylist(), strict=True)):
                p, q = _folded([p, q], min(len(p), len(q)))
                keep[k] = int(np.bitwise_count(p ^ q).sum()) * (100 + percent) <= (na[near[k]] + nb[near[k]]) * (100 - percent)
            yield rows.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "na", "nb", "pa", "pb").mapInArrow(run, "a bigint, b bigint")


def _similar_pairs(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar: overlaps are counted in fragments of the n-grams' order and summed."""
    def run(batches):
        for rows in pieces(batches, "ta"):
            (x, ex), (y, ey) = (shingle_sets(rows.column(c), width) for c in ("ta", "tb"))
            overlap, sizes = np.zeros(rows.num_rows, np.int64), np.diff(ex) + np.diff(ey)
            pair = [np.repeat(np.arange(rows.num_rows, dtype=U), np.diff(e)) << U(HASH_BITS) | h for h, e in ((x, ex), (y, ey))]
            for fragment in range(4):
                a, b = (p[(p >> U(HASH_BITS - 2)) & U(3) == fragment] for p in pair)
                both = np.sort(np.r_[a, b])
                overlap += np.bincount((both[1:][both[1:] == both[:-1]] >> U(HASH_BITS)).astype(np.int64), minlength=rows.num_rows)
            yield rows.select(["a", "b"]).filter(pa.array(100 * overlap >= percent * (sizes - overlap)))

    text = [docs.select(F.col("id").alias(k), F.col("text").alias(f"t{k}")) for k in ("a", "b")]
    return pairs.join(text[0], "a").join(text[1], "b").select("a", "b", "ta", "tb").mapInArrow(run, "a bigint, b bigint")


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """As few of the links as connect the same rows of the matrix."""
    root = np.arange(len(linked))
    for i in range(len(linked)):
        others = np.flatnonzero(linked[i])
        for r, k in zip(*np.unique(root[others], return_index=True), strict=True):
            if r != root[i]:
                yield i, int(others[k])
                root[root == r] = root[i]


def _may_be_similar(sizes: np.ndarray, parity: list[bytes], percent: int) -> np.ndarray:
    """Which pairs differ in few enough parities, and in size, to be similar."""
    length = np.array([len(p) for p in parity])
    differ = np.full((len(parity), len(parity)), np.inf, np.float32)
    for few in np.unique(length):  # longer sketches are compared anew at their own length
        at = np.flatnonzero((length >= few) & (length * percent <= few * 200))
        bits = np.unpackbits(_folded([parity[k] for k in at], few), axis=1).astype(np.float32) * 2 - 1
        differ[np.ix_(at, at)] = (few * 8 - bits @ bits.T) / 2
    differ = np.maximum(differ, np.abs(sizes[:, None] - sizes[None, :]))
    return differ * (100 + percent) <= (sizes[:, None] + sizes[None, :]) * (100 - percent)


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets are similar: overlaps are counted fragment by fragment and summed."""
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.flatnonzero(np.bincount(column) > 1)
    place = np.full(len(tokens), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, len(shared), FRAGMENT):
        a, b = np.searchsorted(column, (low, low + FRAGMENT))
        part = np.zeros((len(sets), min(FRAGMENT, len(shared) - low)), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        overlap += part @ part.T
    return 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)


def _links(docs: DataFrame, blocks: DataFrame, size: int, read: Callable[[pa.Table], Callable[[int, int], np.ndarray]]) -> DataFrame:
    """Links (a, b) that connect what is similar within each block of ``docs``.

    A block is dealt into tiles of about ``size`` documents, and each pair of
    tiles is compared on its own. Which links leave a tile depends on the order
    of its rows, so they are sorted by id: a task that runs again gives the same
    links, and those that others have read fit them. ``read(table)`` gives a
    function from a range of the table's rows to the matrix of the similar ones."""
    sizes = blocks.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    tiles = (docs.join(blocks.join(sizes, "block"), "id").withColumn("t", tile)
             .withColumn("u", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("block", F.least("t", "u").alias("i"), F.greatest("t", "u").alias("j"), *docs.columns)
             .repartition("block", "i", "j").sortWithinPartitions("block", "i", "j", "id"))

    def run(batches):
        for table in sorted_groups(batches, ["block", "i", "j"]):
            keys = np.stack([table.column(c).to_numpy() for c in ("block", "i", "j")])
            begin = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
            ids, similar, links = table.column("id").to_numpy(), read(table), []
            for a, b in zip(begin, np.r_[begin[1:], table.num_rows], strict=True):
                links += [(ids[a + i], ids[a + j]) for i, j in _forest(similar(a, b))]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return tiles.mapInArrow(run, "a bigint, b bigint")


def _components(links: DataFrame) -> DataFrame:
    """(id, block) of the documents that the links connect."""
    return connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("block")).checkpoint()


def _open_groups(members: DataFrame, group: str, connected: DataFrame) -> DataFrame:
    """Groups whose members lie in more than one component; of groups with the same members, one."""
    member = F.xxhash64("id")
    block = F.coalesce("block", "id")
    return (members.join(connected, "id", "left").groupBy(group)
            .agg(F.min(block).alias("low"), F.max(block).alias("high"), F.count(F.lit(1)).alias("m"),
                 F.min("id").alias("first"), F.bit_xor(member).alias("all"))
            .where("low < high").groupBy("m", "first", "all").agg(F.min(group).alias(group)).select(group))


def similar_groups(docs: DataFrame, width: int = 3, percent: int = 90, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Two documents are linked if their sets of shingles overlap in at least
    ``percent`` of their union; a component is all that links reach, named by
    its smallest id. Documents without words stand alone. Ids are integers and
    distinct; letters A-Z count as a-z."""
    docs = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    described = written(_described(docs, width), "shingle-sets")
    sets = described.where("part is null").drop("part", "counts")
    same = sets.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("id").alias("first"))
    one_each = docs.join(same.select(F.col("first").alias("id")), "id", "left_semi")
    keys = written(_keys(one_each, width, percent, _levels(described)), "rare-shingles")
    met = keys.groupBy("key").agg(F.min("id").alias("root"), F.count(F.lit(1)).alias("m")).where("m > 1")
    members = written(keys.join(met, "key"), "shared-shingles")
    pairs = members.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct()
    likely = written(_likely_pairs(pairs, sets, percent), "likely-links")

    def by_parity(table: pa.Table) -> Callable[[int, int], np.ndarray]:
        sizes, parity = table.column("n").to_numpy(), table.column("parity").to_pylist()
        return lambda a, b: _may_be_similar(sizes[a:b], parity[a:b], percent)

    def by_overlap(table: pa.Table) -> Callable[[int, int], np.ndarray]:
        found = []
        for rows in pieces(table.to_batches(), "text"):
            hashes, edges = shingle_sets(rows.column("text"), width)
            found += np.split(hashes, edges[1:-1])
        return lambda a, b: _similar(found[a:b], percent)

    members = members.where("m > 2").select("id", "key")
    groups = members.join(_open_groups(members, "key", _components(likely)), "key").withColumnRenamed("key", "block")
    likely = written(likely.unionByName(_links(sets.select("id", "n", "parity"), groups, PARITY_TILE, by_parity)).distinct(), "likely-links")
    blocks = _components(likely)
    links = written(_similar_pairs(likely, docs, width, percent), "similar-links")
    rest = blocks.join(_open_groups(blocks.withColumnRenamed("block", "group"), "group", _components(links))
                       .withColumnRenamed("group", "block"), "block").select("id", "block")
    links = links.unionByName(_links(docs, rest, TILE, by_overlap))
    linked = connected_components(links).withColumnRenamed("node", "first")
    named = same.join(linked, "first", "left").select("n", "h1", "h2", F.coalesce("component", "first").alias("component"))
    return sets.join(named, ["n", "h1", "h2"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The documents with the smallest id of their component, with their own columns."""
    groups = similar_groups(docs, **options)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates: three-word shingles, nine tenths alike."""
    return similar_groups(documents(spark, tables_dir))
