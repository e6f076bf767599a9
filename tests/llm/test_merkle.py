"""Merkle proofs against trees built in plain Python."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridestack.llm import jobs, merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received_text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves: list[str], arity: int) -> tuple[str, list[list]]:
    """The top, and per leaf its siblings (before, after) on each level."""
    proofs, level = [[] for _ in leaves], [(digest, [n]) for n, digest in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), arity):
            run = level[start : start + arity]
            for k, (_, below) in enumerate(run):
                for n in below:
                    proofs[n].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
            above.append((sha(*(d for d, _ in run)), [n for _, below in run for n in below]))
        level = above
    return level[0][0], proofs


def rows_of(sizes: dict) -> list[tuple]:
    """Made-up documents: so many per source, with odd texts; every fifth copy has lost its text's line breaks."""
    rows = []
    for source, n in sizes.items():
        for k in range(n):
            text = [None, "", "é\n漢", "plain", "a\nb\n" * 50][k % 5]
            number = len(rows) * 7 % 101
            rows.append((number, source, None if k % 3 else "en", k, text, text if text is None or number % 5 else text.replace("\n", "")))
    return rows


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 4, "b": 1}, {"a": 28, "é": 9, "z": 10, "B": 2}])
def test_manifest_check_equals_plain_trees(spark, sizes):
    rows = rows_of(sizes)
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        docs = sorted(groups[source])
        trees.append((docs, *tree([leaf(*d[:5]) for d in docs], 3)))
    root, upper = tree([top for _, top, _ in trees], 3)
    want = Counter()
    for (docs, top, proofs), rest in zip(trees, upper):
        for doc, proof in zip(docs, proofs):
            folded = leaf(*doc[:4], doc[5])
            for before, after in proof + rest:
                folded = sha(before, folded, after)
            siblings = sha(*(before + after for before, after in proof + rest))
            want[doc[0], leaf(*doc[:5]), top, root, siblings, folded, folded == root] += 1
    got = jobs.manifest_check(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert Counter(map(tuple, got.collect())) == want


@pytest.mark.parametrize("arity", [2, 4])
def test_every_leaf_folds_to_the_root(spark, arity):
    # Repeated rows, null numbers, and columns named like the operator's own.
    rows = [(n // 2 if n % 7 else None, "x" if n % 3 else "y", n % 5, "keep") for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, tree string, place int, root string").withColumn("digest", F.sha2(F.concat_ws("|", "doc_id", "place"), 256))
    proven = merkle.prove(docs, "digest", group="tree", order="doc_id", arity=arity)
    assert proven.columns == ["doc_id", "tree", "place", "digest", "subroot", "root", "proof"]
    found = proven.select("doc_id", "tree", "place", "root", merkle.folded_root("digest", "proof").alias("folded")).collect()
    assert Counter((r.doc_id, r.tree, r.place) for r in found) == Counter(row[:3] for row in rows)
    assert {r.folded for r in found} == {found[0].root}


def test_empty_table(spark):
    assert jobs.manifest_check(spark.createDataFrame([], SCHEMA)).count() == 0
