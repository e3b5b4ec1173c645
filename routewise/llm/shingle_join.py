"""Groups of near-duplicate texts: Jaccard join of word shingles with count-vector R-trees.

A text's shingles are hashed into groups; the group counts are a point. The overlap of
two sets is at most the sum of the smaller counts of each group, and for two boxes of
points at most the sum over the smaller upper corners. An R-tree over the points drops
whole pairs of boxes by that bound, and what is left is checked on the sets themselves.

In so many dimensions one tree over everything would compare nearly all of its leaves, so
the trees are sharded. Texts that agree in ``BAND_ROWS`` min-hashes share a shard, in
each of several bands; there are so many bands that a linked pair is in no common shard
with a chance of about 1e-11, which is like that of a hash collision. In the shards only the bound is tested. It leaves
few links; their components are the families, and each text and its set then
travel to one family, where the exact join runs. Families and shards over ``BLOCK_ROWS``
rows are split into blocks that meet pair by pair, so no task holds more than two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType

from routewise.llm.common import LONG, arrow_map, by_range, documents, packed, ragged, staged, unpacked, whole_partition
from routewise.llm.components import connected_components, local_components
from routewise.llm.words import SPACES, mixed, split_words, text_blocks, word_mask

SHINGLE_WORDS = 5
#: Least share, in hundredths, of the common shingles among all of two texts.
SIMILARITY = 75
GROUPS, FULL = 64, 65_535
BAND_ROWS, MISS_CHANCE = 3, 1.2e-11
BLOCK_ROWS = 20_000
LEAF, FAN_OUT = 16, 8
#: Texts of a family that are compared with all others before any other pair.
REPRESENTATIVES = 8
FILTER_BITS = 1 << 26

_WORD_BYTES = word_mask(SPACES)


def band_count(similarity: int) -> int:
    """Bands after which a pair of this similarity shares none with a chance of ``MISS_CHANCE`` at most."""
    if not 1 <= similarity <= 100:
        raise ValueError(f"similarity must be from 1 to 100, not {similarity}")
    agree = (similarity / 100) ** BAND_ROWS
    return 1 if agree == 1 else math.ceil(math.log(MISS_CHANCE) / math.log1p(-agree))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and their bounds."""
    words = split_words(data, offsets, _WORD_BYTES, fold_case=True)
    counts = words.counts()
    first = words.run_starts(k)
    text = np.searchsorted(words.bounds, first, side="right") - 1
    short = np.flatnonzero((counts > 0) & (counts < k))
    hashes = np.concatenate((words.run_hashes(first, first + k), words.run_hashes(words.bounds[short], words.bounds[short + 1])))
    text = np.concatenate((text, short))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def count_vectors(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shingles per group, of each set; ``FULL`` stands for all larger counts."""
    n = len(bounds) - 1
    cell = np.repeat(np.arange(n), np.diff(bounds)) * GROUPS + (hashes % np.uint64(GROUPS)).astype(np.int64)
    return np.minimum(np.bincount(cell, minlength=n * GROUPS), FULL).astype(np.uint16).reshape(n, GROUPS)


def most_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of the smaller coordinates: sets with these counts have no more in common."""
    least = np.minimum(a, b)
    total = least.sum(axis=1, dtype=np.int64)
    if least.size and least.max() == FULL:
        total[(least == FULL).any(axis=1)] = np.iinfo(np.int32).max
    return total


def band_keys(hashes: np.ndarray, starts: np.ndarray, bands: int) -> np.ndarray:
    """The keys of each non-empty set, one for each band."""
    seeds = mixed(np.arange(1, 2 * bands * BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32)
    factors, shifts = seeds[::2] | np.uint32(1), seeds[1::2]
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(starts), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band + 1, dtype=np.uint64)
        for i in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
            key = mixed(key + np.minimum.reduceat((high ^ shifts[i]) * factors[i], starts))
        keys[:, band] = key
    return keys


def _summaries(k: int, bands: int):
    """For each text: set size, a 128-bit digest of the set, its group counts and band keys."""

    def summarise(batches):
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column(1)):
                hashes, bounds = shingle_sets(data, offsets, k)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                digests, keys = np.zeros((2, high - low), dtype=np.uint64), np.zeros(0, dtype=np.uint64)
                if len(full):
                    starts = bounds[full]
                    for i, factor in enumerate((1, 0x9E3779B97F4A7C15)):
                        digests[i, full] = np.add.reduceat(mixed(hashes * np.uint64(factor)), starts)
                    keys = band_keys(hashes, starts, bands).ravel()
                banded = np.concatenate(([0], np.cumsum(bands * (sizes > 0)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests[0].view(np.int64)),
                        pa.array(digests[1].view(np.int64)),
                        packed(count_vectors(hashes, bounds).ravel(), np.arange(high - low + 1) * GROUPS),
                        pa.ListArray.from_arrays(pa.array(banded), pa.array(keys.view(np.int64))),
                    ],
                    ["node", "n_shingles", "digest_a", "digest_b", "counts", "keys"],
                )

    return summarise


def may_link(overlap: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with this overlap reach the similarity."""
    return 100 * overlap >= similarity * (a + b - overlap)


class CountTree:
    """An R-tree, packed bottom-up, over the count vectors of some sets."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, similarity: int):
        self.similarity = similarity
        self.order = self._tiles(counts)
        self.levels = [(counts[self.order], sizes[self.order], sizes[self.order])]
        width = LEAF
        while len(self.levels[-1][0]) > 1:
            upper, least, most = self.levels[-1]
            cut = np.arange(0, len(upper), width)
            self.levels.append((np.maximum.reduceat(upper, cut), np.minimum.reduceat(least, cut), np.maximum.reduceat(most, cut)))
            width = FAN_OUT

    @staticmethod
    def _tiles(counts: np.ndarray) -> np.ndarray:
        """An order that keeps near points together: halves along the widest coordinate."""
        done, open_tiles = [], [np.arange(len(counts))]
        while open_tiles:
            tile = open_tiles.pop()
            if len(tile) <= LEAF:
                done.append(tile)
                continue
            axis = int(np.argmax(counts[tile].std(axis=0)))
            tile = tile[np.argsort(counts[tile, axis], kind="stable")]
            half = -(-len(tile) // 2 // LEAF) * LEAF
            open_tiles += [tile[half:], tile[:half]]
        return np.concatenate(done)

    def pairs(self, label: np.ndarray | None = None):
        """Blocks of pairs of distinct points that the bound does not rule out.

        Given a ``label`` for each point, boxes that hold only points of one label are not compared.
        """
        label = np.arange(len(self.order)) if label is None else label[self.order]
        labels, width = [(label, label)], LEAF
        for points, _, _ in self.levels[:-1]:
            cut = np.arange(0, len(points), width)
            labels.append((np.minimum.reduceat(labels[-1][0], cut), np.maximum.reduceat(labels[-1][1], cut)))
            width = FAN_OUT
        stack = [(len(self.levels) - 1, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
        while stack:
            level, a, b = stack.pop()
            if level and len(a) > 4096:  # the rest waits, so that few pairs are held at a time
                stack.append((level, a[4096:], b[4096:]))
                a, b = a[:4096], b[:4096]
            low, high = labels[level]
            mixed_labels = np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])
            a, b = a[mixed_labels], b[mixed_labels]
            upper, least, most = self.levels[level]
            keep = np.zeros(len(a), dtype=bool)
            for at in range(0, len(a), 8192):
                i, j = a[at : at + 8192], b[at : at + 8192]
                overlap = most_overlap(upper[i], upper[j])
                overlap = np.minimum(overlap, np.minimum(most[i], most[j]))
                keep[at : at + 8192] = may_link(overlap, least[i], least[j], self.similarity)
            a, b = a[keep], b[keep]
            if not level:
                yield self.order[a], self.order[b]
                continue
            width, below = (LEAF if level == 1 else FAN_OUT), len(self.levels[level - 1][0])
            i, j = np.broadcast_arrays(a[:, None, None] * width + np.arange(width)[:, None], b[:, None, None] * width + np.arange(width))
            i, j = i.ravel(), j.ravel()
            fits = (i < below) & (j < below) & ((i < j) if level == 1 else (i <= j))
            stack.append((level - 1, i[fits], j[fits]))


def in_blocks(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """``rows`` with a ``group`` to compare them in: one for a key of up to ``limit`` rows.

    The rows of a larger key are dealt into blocks, and each pair of blocks is a group.
    """
    large = rows.groupBy(key).count().where(F.col("count") > limit)
    large = large.select(key, F.ceil(F.col("count") / limit).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    dealt = rows.join(large, key, "left").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    group = F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))
    return dealt.withColumn("group", group).drop("blocks", "own", "other")


def _links(nodes: np.ndarray, labels: np.ndarray):
    """One link from each node to the first of its component."""
    low, high = nodes[labels], nodes
    both = np.unique(np.stack((low, high), axis=1)[low != high], axis=0)
    for at in range(0, len(both), 100_000):
        part = both[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part[:, 0]), pa.array(part[:, 1])], ["a", "b"])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows by key, and the bounds of the keys in it."""
    order = np.argsort(keys, kind="stable")
    return order, np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0, [True])))


def _family_links(similarity: int):
    """Links between texts of one shard whose group counts allow the similarity."""

    def find(batches):
        table = whole_partition(batches)
        if table is None:
            return
        nodes, sizes = table["node"].to_numpy(), table["n_shingles"].to_numpy()
        counts = unpacked(table["counts"].combine_chunks(), np.uint16).reshape(-1, GROUPS)
        order, bounds = _groups(table["group"].to_numpy())
        ones, others = [], []
        lengths = np.diff(bounds)
        # Shards of one leaf: all rows at once, each with the next, the one after it, ...
        end = np.repeat(bounds[1:], lengths)
        small = np.repeat(lengths <= LEAF, lengths)
        for step in range(1, LEAF):
            at = np.flatnonzero(small & (np.arange(len(order)) + step < end))
            for low in range(0, len(at), 65_536):
                i, j = order[at[low : low + 65_536]], order[at[low : low + 65_536] + step]
                keep = may_link(most_overlap(counts[i], counts[j]), sizes[i], sizes[j], similarity)
                ones.append(i[keep])
                others.append(j[keep])
        for group in np.flatnonzero(lengths > LEAF):
            rows = order[bounds[group] : bounds[group + 1]]
            _, first = np.unique(nodes[rows], return_index=True)
            rows = rows[first]
            label = np.arange(len(rows))
            for a, b in CountTree(counts[rows], sizes[rows], similarity).pairs():
                apart = label[a] != label[b]
                if apart.any():
                    label = local_components(len(rows), label[a[apart]], label[b[apart]])[label]
            ones.append(rows[label])
            others.append(rows)
        if ones:
            a, b = np.concatenate(ones), np.concatenate(others)
            yield from _links(nodes, local_components(len(nodes), a, b))

    return find


def only_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``node, text``) whose node may be in ``members``, to spare a shuffle of all texts.

    Members are marked in a bitmap of ``FILTER_BITS``, so what is broadcast has a fixed bound.
    Others that share a bit with a member stay as well; a join has to follow.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    marks = members.select(F.floor(place / 32).alias("word"), F.pmod(place, F.lit(32)).cast("int").alias("bit"))
    marks = marks.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    bitmap[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def keep(batches):
        for batch in batches:
            at = batch.column(2).to_numpy()
            marked = shared.value[at >> 5] >> (at & 31).astype(np.uint32) & 1
            yield batch.select(["node", "text"]).filter(pa.array(marked.astype(bool)))

    return arrow_map(docs.select("node", "text", place.alias("place")), keep, ("node", LONG), ("text", StringType()))


def set_components(hashes: np.ndarray, bounds: np.ndarray, similarity: int) -> np.ndarray:
    """For each set the first of its component; links are checked on the sets themselves.

    Only the components are kept, never the pairs. Each of a few representatives is compared
    with all sets first, which joins most near copies of one text; after that, only pairs
    in different components are looked at.
    """
    sizes, n = np.diff(bounds), len(bounds) - 1
    _, term = np.unique(hashes, return_inverse=True)
    marked, label = np.zeros(len(hashes), dtype=bool), np.arange(n)

    def link(one: int, others: np.ndarray) -> None:
        own = term[bounds[one] : bounds[one + 1]]
        marked[own] = True
        for at in range(0, len(others), 1024):
            part = others[at : at + 1024]
            part = part[label[part] != label[one]]
            ends = np.concatenate(([0], np.cumsum(sizes[part])))
            shared = by_range(marked[term[ragged(bounds[part], sizes[part])]], ends)
            found = label[part[may_link(shared, sizes[one], sizes[part], similarity)]]
            if len(found):
                joined = np.zeros(n, dtype=bool)
                joined[found] = joined[label[one]] = True
                label[joined[label]] = min(label[one], found.min())
        marked[own] = False

    if n > LEAF:
        reached = np.zeros(n, dtype=bool)
        for _ in range(REPRESENTATIVES):
            if reached.all():
                break
            one = int(np.argmin(reached))
            link(one, np.arange(n))
            reached |= label == label[one]
    if label.any():
        for a, b in CountTree(count_vectors(hashes, bounds), sizes, similarity).pairs(label.copy()):
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            cut = np.flatnonzero(np.diff(a, prepend=-1))
            for one, others in zip(a[cut], np.split(b, cut[1:])):
                link(one, others)
    return label


def _true_links(k: int, similarity: int):
    """Links between the texts of one family, checked on the sets; a tree of links for each component."""

    def find(batches):
        table = whole_partition(batches)
        if table is None:
            return
        order, bounds = _groups(table["group"].to_numpy())
        table = table.take(pa.array(order))
        nodes, texts = table["node"].to_numpy(), table["text"].combine_chunks()
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low < 2:
                continue
            hashes, ends, held = [], [np.zeros(1, dtype=np.int64)], 0
            for _, _, data, offsets in text_blocks(texts.slice(low, high - low)):
                part, inner = shingle_sets(data, offsets, k)
                hashes.append(part)
                ends.append(inner[1:] + held)
                held += len(part)
            yield from _links(nodes[low:high], set_components(np.concatenate(hashes), np.concatenate(ends), similarity))

    return find


def near_duplicate_groups(docs: DataFrame, k: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the least ``doc_id`` that links reach, the row's own included. Case
    of A-Z is ignored. A text of fewer than ``k`` words is one shingle; a null text or one
    without words has none and is linked with nothing. ``doc_id`` is an integer; rows that
    repeat it fall together, and rows without it keep a null component. Other columns are
    ignored. The lower the ``similarity``, the more bands are needed: 46 for 75, 189 for 50.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    summary = staged(
        arrow_map(
            docs, _summaries(k, band_count(similarity)), ("node", LONG), ("n_shingles", LONG), ("digest_a", LONG), ("digest_b", LONG),
            ("counts", BinaryType()), ("keys", ArrayType(LongType())),
        ),
        "shingle-summaries",
    )
    # Equal sets are one class, spoken for by its least document.
    known = summary.where("n_shingles > 0 and node is not null")
    classes = staged(known.groupBy("digest_a", "digest_b").agg(F.min("node").alias("first")), "shingle-classes")
    leaders = known.join(classes.select(F.col("first").alias("node")).distinct(), "node", "left_semi")

    shards = leaders.select("node", F.explode("keys").alias("key"))
    shared = arrow_map(shards.repartition("key"), _shared_keys, ("key", LONG), ("node", LONG))
    points = staged(shared.join(leaders.select("node", "n_shingles", "counts"), "node"), "shingle-points")
    grouped = in_blocks(points, "key", BLOCK_ROWS).select("group", "node", "n_shingles", "counts")
    possible = arrow_map(grouped.repartition("group"), _family_links(similarity), ("a", LONG), ("b", LONG))
    families = staged(connected_components(possible), "shingle-families")

    members = in_blocks(families, "component", BLOCK_ROWS).select("group", "node")
    texts = members.join(only_members(docs, families), "node").select("group", "node", "text")
    links = arrow_map(texts.repartition("group"), _true_links(k, similarity), ("a", LONG), ("b", LONG))
    linked = connected_components(links).select(F.col("node").alias("first"), "component")

    named = classes.join(linked, "first", "left").select("digest_a", "digest_b", F.coalesce("component", "first").alias("component"))
    result = summary.select("node", "n_shingles", "digest_a", "digest_b").join(named, ["digest_a", "digest_b"], "left")
    return result.select(F.col("node").alias("doc_id"), "n_shingles", F.coalesce("component", "node").alias("component_id"))


def _shared_keys(batches):
    """Rows whose key has more than one node."""
    table = whole_partition(batches)
    if table is None:
        return
    keys, nodes = table["key"].to_numpy(), table["node"].to_numpy()
    order, bounds = _groups(keys)
    several = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    rows = order[several]
    for at in range(0, len(rows), 100_000):
        part = rows[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(nodes[part])], ["key", "node"])


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, sf_dir))
