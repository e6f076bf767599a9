"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in a few bits.

The fingerprints form a binary trie.  Joining the trie with itself visits pairs
of nodes together, adds up the bits in which their paths differ and drops a pair
once that exceeds the limit.  To spread the work, the 64 bits are cut into
segments: two fingerprints within the limit agree on all but so many segments, so
each choice of agreeing segments, moved to the front, puts them in one subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.exact import text_or_empty
from ridestack.llm.links import components
from ridestack.llm.shared import only_kept, shuffle_partitions, written

# Fingerprints of one subtree that are joined in one piece of work; larger subtrees are split.
BLOCK = 2048
# Fingerprints that one task holds at a time.
TASK = 1 << 20


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of a text, as a signed 64-bit integer.

    A to Z are lower-cased and ASCII white space separates words.  Each bit is set
    if it is set in over half of the XXH64 hashes (seed 42) of the shingles, repeats
    included.  A shorter text is one shingle; one without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: max(len(words) - shingle_words, 0)] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist())), np.uint64)
    ones = sum(
        np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for part in np.array_split(hashes, len(hashes) // 100_000 + 1)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``copy`` (a hash of the text) and ``fingerprint`` (a signed long) of every document.

    A null text counts as empty.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: simhash(text, shingle_words)).astype("int64")

    return docs.select("doc_id", F.xxhash64(text_or_empty()).alias("copy"), of(text_or_empty()).alias("fingerprint"))


def trie_pairs(values: np.ndarray, left: np.ndarray, right: np.ndarray, distance: int, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``values`` within ``distance`` bits, below the given node pairs.

    ``values`` are uint64.  ``left`` and ``right`` hold a node pair per row, each node
    as the range (from, to) of the values below it, which must be sorted; equal nodes
    stand for the pairs within one node.  The nodes lie ``depth`` bits below the root.
    """
    spent = np.zeros(len(left), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(63 - depth, -2, -1):
        # Two nodes of one value each need no further steps.
        single = (left[:, 1] - left[:, 0] == 1) & (right[:, 1] - right[:, 0] == 1)
        a, b = left[single, 0], right[single, 0]
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= distance)
        found.append((a[near], b[near]))
        left, right, spent = left[~single], right[~single], spent[~single]
        if not len(left):
            break
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        same = left[:, 0] == right[:, 0]
        halves = []
        for node in (left, right):
            middle = node[:, 1] - (ones[node[:, 1]] - ones[node[:, 0]])
            halves.append((np.column_stack([node[:, 0], middle]), np.column_stack([middle, node[:, 1]])))
        (l0, l1), (r0, r1) = halves
        children = [(l0, r0, spent), (l1, r1, spent), (l0, r1, spent + 1), (l1[~same], r0[~same], spent[~same] + 1)]
        left, right, spent = (np.concatenate(part) for part in zip(*children))
        keep = (spent <= distance) & (left[:, 0] < left[:, 1]) & (right[:, 0] < right[:, 1])
        left, right, spent = left[keep], right[keep], spent[keep]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _smallest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the smallest one reachable over the links."""
    lowest = np.arange(count)
    while len(a):
        before = lowest.copy()
        least = np.minimum(lowest[a], lowest[b])
        np.minimum.at(lowest, lowest[a], least)
        np.minimum.at(lowest, lowest[b], least)
        lowest = lowest[lowest]
        if (lowest == before).all():
            break
    return lowest


def _join_subtrees(distance: int, depth: int):
    """Links between fingerprints of a task's subtrees: each to the smallest one it reaches there."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(sort=rows["moved"].to_numpy().view(np.uint64)).sort_values(["tree", "low", "high", "side", "sort"])
        values = rows["sort"].to_numpy()
        keys = rows[["tree", "low", "high", "side"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
        ranges = np.column_stack([starts, np.r_[starts[1:], len(values)]])
        # A split subtree gives pairs of blocks: ``low`` (side 0) comes right before ``high`` (side 1).
        node = keys[starts, :3]
        within = node[:, 1] == node[:, 2]
        left = np.flatnonzero(within | np.r_[(node[1:] == node[:-1]).all(1), False])
        right = left + ~within[left]
        ranges_left, ranges_right = ranges[left], ranges[right]
        links = []
        size = np.diff(ranges_left)[:, 0] * np.diff(ranges_right)[:, 0]
        for group in np.split(np.arange(len(left)), np.flatnonzero(np.diff(np.cumsum(size) // BLOCK**2)) + 1):
            a, b = ranges_left[group, 0].min(), ranges_right[group, 1].max()
            x, y = trie_pairs(values[a:b], ranges_left[group] - a, ranges_right[group] - a, distance, depth)
            links.append((x + a, y + a))
        lowest = _smallest_linked(len(values), *(np.concatenate(side) for side in zip(*links)))
        linked = lowest != np.arange(len(values))
        own = rows["fingerprint"].to_numpy()
        return pd.DataFrame({"a": own[linked], "b": own[lowest[linked]]}).drop_duplicates()

    return join


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance`` bits of each other, directly or over others."""
    spark = distinct.sparkSession
    total = distinct.count()
    # More segments mean longer common paths and smaller subtrees, but more copies.
    segments = distance + 1
    while segments < 2 * distance and total >> (64 * (segments - distance) // segments) > BLOCK:
        segments += 1
    edges = [round(64 * k / segments) for k in range(segments + 1)]
    spans = [(64 - b, b - a) for a, b in zip(edges, edges[1:])]  # shift and width of each segment

    def piece(k: int):
        shift, width = spans[k]
        return F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << width) - 1), width

    trees, depth = [], 64
    for t, common in enumerate(combinations(range(segments), segments - distance)):
        moved, path, length = F.lit(0).cast("long"), F.lit(0).cast("long"), 0
        for k in [*common, *(k for k in range(segments) if k not in common)]:
            bits, width = piece(k)
            moved = F.shiftleft(moved, width).bitwiseOR(bits)
            if k in common:
                path, length = moved, length + width
        depth = min(depth, length)
        trees.append(F.struct(F.xxhash64(F.lit(t), path).alias("tree"), moved.alias("moved")))
    rooted = distinct.select("fingerprint", F.explode(F.array(*trees)).alias("_at")).select("fingerprint", "_at.*")
    rooted = written(rooted, "rooted-fingerprints")

    # A subtree of many fingerprints is cut into blocks, and each pair of blocks is a piece of work.
    large = written(rooted.groupBy("tree").count().where(F.col("count") > BLOCK), "large-subtrees")
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("low"), F.greatest(k, "block").alias("high")))
    work = (
        rooted.join(large, "tree", "left")
        .withColumn("blocks", blocks)
        .withColumn("block", block)
        .select("fingerprint", "tree", "moved", "block", F.explode(others).alias("pair"))
        .select("fingerprint", "tree", "moved", "pair.*", F.when(F.col("block") == F.col("pair.low"), 0).otherwise(1).alias("side"))
    )
    tasks = max(shuffle_partitions(spark), total * len(trees) // TASK)
    return (
        work.groupBy(F.pmod(F.xxhash64("tree", "low", "high"), F.lit(tasks)).alias("task"))
        .applyInPandas(_join_subtrees(distance, depth), "a long, b long")
    )


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """``doc_id``, ``copy`` (a hash of the text), ``fingerprint`` and ``component_id`` of every document."""
    marked = written(fingerprints(docs, shingle_words), "simhash")
    smallest = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-simhash")
    roots = components(near_links(smallest.select("fingerprint"), distance))
    of_print = written(
        smallest.join(roots, smallest["fingerprint"] == roots["node"], "left").select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
        ),
        "simhash-roots",
    )
    of_root = written(of_print.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-components")
    named = of_print.join(of_root, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Per document its ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Equal
    fingerprints, those of empty and null texts included, always link.  A document
    listed twice gives two rows; a null ``doc_id`` names a component only if no
    other does.  Other columns are ignored.
    """
    return _grouped(docs, shingle_words, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``, with all its columns, whatever their names.

    Null and empty texts are near duplicates of each other; a null ``doc_id`` is smaller than any other.
    """
    grouped = _grouped(docs, shingle_words, distance).select("doc_id", F.col("copy").alias("digest"), "component_id")
    row = F.struct("doc_id", "digest")
    groups = grouped.groupBy(F.col("component_id").alias("group_id")).agg(F.min(row).alias("first"), F.count("*").alias("size"))
    groups = written(groups.where("size > 1"), "near-duplicate-groups")
    decisions = grouped.join(groups, F.col("component_id").eqNullSafe(F.col("group_id"))).select("doc_id", "digest", row.eqNullSafe(F.col("first")).alias("kept"))
    return only_kept(docs, F.xxhash64(text_or_empty()), decisions)
