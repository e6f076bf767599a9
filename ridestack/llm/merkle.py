"""A Merkle manifest of a table: one tree per group of rows, and one over the groups.

All nodes of a level are joined with themselves, once for each other place in a
run of siblings, on the place that the sibling must have.  The first node of every
run then stands for its parent.  A row's proof holds its siblings on the way up, so
that a copy of the row can be checked against the root without any other row.

Every join is on a tree and a place in it, so that a group with most of the rows is
spread like any other.  No level passes through the driver, only how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.llm.shared import written

# The parent of a node right below the top of its tree.
TOP = -1


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes and a colon; a null is a hyphen."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(digest: str, proof: str) -> Column:
    """The root that follows from a row's digest and the siblings in its proof."""
    return F.aggregate(proof, F.col(digest), lambda own, run: F.sha2(F.concat(run["before"], own, run["after"]), 256))


def proof_digest(proof: str) -> Column:
    """SHA-256 of all siblings in a proof, lowest level first, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _placed(rows: DataFrame) -> tuple[DataFrame, int]:
    """Numbers the rows of each ``part`` by ``rank``: adds ``tree``, ``place`` and ``total``, the rows of the part.

    Also returns the largest total.

    The rows are sorted into ranges first.  A place is then a row's distance from the
    start of its range, plus the rows of the part in earlier ranges.  ``tree`` rises with ``part``.
    """
    ordered = written(
        rows.repartitionByRange("part", "rank")
        .sortWithinPartitions("part", "rank")
        .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")),
        "merkle-order",
    )
    spans = ordered.groupBy("part", "range").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        F.col("part").alias("of_part"),
        F.col("range").alias("of_range"),
        F.expr("first - coalesce(sum(n) OVER (PARTITION BY part ORDER BY range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("zero"),
        F.expr("min(first) OVER (PARTITION BY part)").alias("tree"),
        F.expr("sum(n) OVER (PARTITION BY part)").alias("total"),
    )
    same = F.col("part").eqNullSafe(F.col("of_part")) & (F.col("range") == F.col("of_range"))
    spans = written(spans, "merkle-spans")
    nodes = ordered.join(spans, same).select("row", "digest", "tree", (F.col("at") - F.col("zero")).alias("place"), "total")
    return nodes, spans.agg(F.max("total")).first()[0] or 0


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Adds the digests of the siblings ``before`` and ``after`` each node, as one text each."""
    slot = F.col("place") % arity
    joined, before, after = nodes, [], []
    for k in range(arity - 1):
        # The k-th other place of the run: from the node's own place on, one further.
        place = F.col("place") - slot + k + F.when(slot <= k, 1).otherwise(0)
        sibling = nodes.select(F.col("tree").alias(f"tree{k}"), F.col("place").alias(f"place{k}"), F.col("digest").alias(f"digest{k}"))
        joined = joined.join(sibling, (F.col("tree") == F.col(f"tree{k}")) & (place == F.col(f"place{k}")), "left")
        before.append(F.when(slot > k, F.col(f"digest{k}")))
        after.append(F.when(slot <= k, F.col(f"digest{k}")))
    return joined.select(*nodes.columns, F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _levels(nodes: DataFrame, largest: int, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each level with their siblings, lowest first, and the top of each tree; ``largest`` is the most leaves of one."""
    levels, tops = [], []
    while True:
        level = written(_with_siblings(nodes, arity), "merkle-level")
        levels.append(level)
        tops.append(level.where("total = 1").select("tree", "digest"))
        if largest <= 1:
            break
        largest = -(-largest // arity)
        nodes = level.where((F.col("total") > 1) & (F.col("place") % arity == 0)).select(
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
            "tree",
            F.expr(f"place div {arity}").alias("place"),
            F.expr(f"(total + {arity - 1}) div {arity}").alias("total"),
        )
    found = tops[0]
    for top in tops[1:]:
        found = found.union(top)
    return levels, written(found, "merkle-tops")


def _proven(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The lowest nodes with what ``tops`` says about their tree, and their siblings put before its ``proof``."""
    known = [c for c in tops.columns if c not in ("tree", "proof")]
    tops = tops.select(F.col("tree").alias("of_tree"), F.lit(TOP).cast("long").alias("parent"), "proof", *known)
    above = tops
    for height in reversed(range(len(levels))):
        level = levels[height] if height == 0 else levels[height].where("total > 1")
        parent = F.when(F.col("total") <= arity, TOP).otherwise(F.expr(f"place div {arity}"))
        siblings = F.when(F.col("total") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(tops.schema["proof"].dataType))
        joined = level.join(above, (F.col("tree") == F.col("of_tree")) & (parent == F.col("parent"))).withColumn(
            "proof", F.concat(siblings, "proof")
        )
        if height:
            paths = joined.select(F.col("tree").alias("of_tree"), F.col("place").alias("parent"), "proof", *known)
            above = written(paths.union(tops), "merkle-paths")
    return joined.select("row", "digest", "proof", *known)


def prove(rows: DataFrame, digest: str, group: str, order: str, arity: int = 3) -> DataFrame:
    """Every row with the top of its group's tree, ``subroot``, the ``root`` over all groups, and its ``proof``.

    The rows' digests, in the column ``digest``, are the leaves; those of a group stand in
    the order of the column ``order``.  Every ``arity`` nodes have one parent, the last
    run of a level may be shorter, and a single leaf is the top itself.  The groups'
    tops are the leaves of the last tree, in the order of the groups.  Nulls come
    first, and a null group is a group like others.  Rows that are equal in ``order``
    stand in the order of their digests, and repeated rows are leaves of their own.

    A proof lists, per level, the digests ``before`` and ``after`` the own one.  All
    columns are kept, but for those with the three new names; leave out long texts.  An
    empty table gives no rows.
    """
    # The number sets repeated rows apart, so that they need not lie in one range.
    rank = F.struct(F.col(order), F.col(digest), F.monotonically_increasing_id())
    leaves = written(rows.select(F.struct("*").alias("row"), F.col(digest).alias("digest"), F.col(group).alias("part"), rank.alias("rank")), "merkle-leaves")
    levels, tops = _levels(*_placed(leaves), arity)
    groups = tops.select(F.struct("tree").alias("row"), "digest", F.lit(0).alias("part"), F.col("tree").alias("rank"))
    upper, root = _levels(*_placed(groups), arity)
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    proven = _proven(upper, root.select("tree", no_proof.alias("proof"), F.col("digest").alias("root")), arity)
    trees = written(proven.select("row.tree", "proof", F.col("digest").alias("subroot"), "root"), "merkle-groups")
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return _proven(levels, trees, arity).select(*kept, "subroot", "root", "proof")
