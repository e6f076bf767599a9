"""How far apart the sources of each language are, by the shares of their terms.

The distance of two sources is the sum, over all terms, of the difference of the
term's shares.  Most terms occur in few sources, so it is put together from

* what it would be if no term occurred in either,
* a change per source for the terms that occur in it, from running sums, and
* a correction for the terms that occur in both.

The corrections come from a frequent-pattern tree.  A term's row of nonzero counts,
in the order of the sources, is a path; rows that begin alike share nodes.  Each node
is compared with each of its ancestors once, for all terms below it.  Spark sorts the
rows into ranges, so a task sees the paths of its range in the order of a walk
through the tree and keeps only the path at hand.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestack.llm.shared import written

# Runs of letters and of characters beyond ASCII, in the bytes of a text in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
# Shares are counted in billionths, and every term counts as if it occurred this often more.
UNIT, EXTRA = 1_000_000_000, 5
# Entries that a task holds before it hands them on.
HELD_TERMS, HELD_SUMS = 300_000, 4_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term per language and source, and the documents it occurs in."""
    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            n = len(terms)
            columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(terms, pa.binary()).cast(pa.string())]
            in_docs = docs[lang, source]
            numbers = [pa.array(terms.values(), pa.int64()), pa.array([in_docs[term] for term in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + numbers, ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
            own = Counter(map(re.Match.group, TERM.finditer(text.encode().lower())))
            group = counts[lang, source]
            held -= len(group)
            group.update(own)
            docs[lang, source].update(own.keys())
            held += len(group)
            if held > HELD_TERMS:
                yield from counted()
                counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    yield from counted()


class _Walk:
    """The path to the node at hand, and the corrections of all pairs of sources on closed nodes."""

    def __init__(self):
        self.lang, self.keys, self.terms = None, [], []
        self.places, self.shares, self.absent = (np.zeros(0, np.int64) for _ in range(3))
        self.numbers, self.sums = {}, {}

    def close(self, depth: int) -> None:
        """Leave the nodes below ``depth``; each one is compared with its ancestors."""
        for at in reversed(range(depth, len(self.keys))):
            self.keys.pop()
            terms = self.terms.pop()
            if at == 0:
                break
            self.terms[at - 1] += terms
            share, absent, others, missing = self.shares[at], self.absent[at], self.shares[:at], self.absent[:at]
            change = np.abs(share - others) - np.abs(share - missing) - np.abs(absent - others) + np.abs(absent - missing)
            own = self.places[at]
            if own not in self.sums or len(self.sums[own]) < len(self.numbers):
                grown = np.zeros(2 * len(self.numbers), np.int64)
                before = self.sums.get(own, grown[:0])
                grown[: len(before)] = before
                self.sums[own] = grown
            self.sums[own][self.places[:at]] += terms * change

    def enter(self, lang: str, keys: list[tuple], shares: np.ndarray, absent: np.ndarray, terms: int) -> None:
        """Go to the end of a path that so many terms have."""
        shared = 0
        while shared < min(len(keys), len(self.keys)) and keys[shared] == self.keys[shared]:
            shared += 1
        self.close(shared)
        self.lang = lang
        self.keys += keys[shared:]
        self.terms += [0] * (len(keys) - shared)
        self.terms[-1] += terms
        places = np.array([self.numbers.setdefault(source, len(self.numbers)) for source, _ in keys], np.int64)
        self.places, self.shares, self.absent = places, shares, absent

    def corrections(self) -> pa.RecordBatch:
        """Hands over the sums gathered so far, and forgets them."""
        names, pairs = list(self.numbers), []
        for own, sums in self.sums.items():
            pairs += [(self.lang, names[own], names[other], int(sums[other])) for other in np.flatnonzero(sums)]
        self.sums = {}
        columns = zip(*pairs) if pairs else [[]] * 4
        types = [pa.string(), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], ["lang", "source", "item", "value"])


def _walk_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for pairs of sources, from paths in sorted order and the number of terms that have each."""
    walk = _Walk()
    for batch in batches:
        langs, times = batch.column("lang").to_pylist(), batch.column("terms").to_pylist()
        counts = batch.column("counts")
        flat = counts.flatten()
        keys = list(zip(flat.field("source").to_pylist(), flat.field("n").to_pylist()))
        shares, absent = (flat.field(name).to_numpy() for name in ("share", "absent"))
        ends = np.cumsum(counts.value_lengths().to_numpy()).tolist()
        for lang, terms, start, end in zip(langs, times, [0, *ends], ends):
            if lang != walk.lang:
                walk.close(0)
                yield walk.corrections()
                walk = _Walk()
            walk.enter(lang, keys[start:end], shares[start:end], absent[start:end], terms)
            if len(walk.sums) * len(walk.numbers) > HELD_SUMS:
                yield walk.corrections()
    walk.close(0)
    yield walk.corrections()


def _share(count: str, words: str) -> Column:
    """The share of a term with so many occurrences among so many words, at least 1; exact for any counts."""
    return F.expr(f"1 + cast({UNIT} as decimal(10,0)) * ({count} + {EXTRA}) div nullif({words} + {EXTRA} * kept, 0)")


def _with_rank(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Each ordered pair of sources of a language with the summed difference of their terms' shares."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("at"))
    pairs = groups.select("lang", "source", "kept", "absent").join(others, "lang").where("source <> item")
    # How far a source's own terms are from the other's share of an absent term: each
    # sum of differences follows from the sums over smaller and over all shares.
    points = shares.groupBy("lang", "source", F.col("share").alias("at")).agg(F.count("*").alias("terms"))
    own = Window.partitionBy("lang", "source")
    upto = own.orderBy("at")
    sums = (
        pairs.withColumn("terms", F.lit(0).cast("long"))
        .unionByName(points, allowMissingColumns=True)
        .select(
            "*",
            F.sum("terms").over(own).alias("all_terms"),
            F.sum(F.col("terms") * F.col("at")).over(own).alias("all_shares"),
            F.sum("terms").over(upto).alias("lower_terms"),
            F.sum(F.col("terms") * F.col("at")).over(upto).alias("lower_shares"),
        )
        .where("item IS NOT NULL")
        .withColumn("gap", F.expr("abs(absent - at)"))
        .withColumn("change", F.expr("at * (2 * lower_terms - all_terms) + all_shares - 2 * lower_shares - all_terms * gap"))
    )
    sums = written(sums.select("lang", "source", "item", F.expr("kept * gap + change").alias("value"), "change"), "source-changes")
    paths = (
        shares.groupBy("lang", "term")
        .agg(F.sort_array(F.collect_list(F.struct("source", "n", "share", "absent"))).alias("counts"))
        .groupBy("lang", "counts")
        .agg(F.count("*").alias("terms"))
    )
    walked = written(paths, "term-paths").repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
    both = written(walked.mapInArrow(_walk_paths, "lang string, source string, item string, value long"), "pair-corrections")
    parts = sums.select("lang", "source", "item", "value")
    for rows, value in ((sums, "change"), (both, "value")):
        parts = parts.union(rows.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), value))
    return parts.union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, fewest_docs: int = 30, top: int = 50) -> DataFrame:
    """How the term shares of each source differ from those of the language's other sources and of the language.

    Terms are runs of letters and characters beyond ASCII, with A to Z in lower case;
    those in fewer than ``fewest_docs`` documents of a language are left out.  Part
    ``pair`` has a row per other source with the sum of all differences.  Part ``term`` has
    the ``top`` terms that a source uses more than its language does.  ``rank`` counts from 1
    by falling ``value``, ties by ``item``.

    A null text, lang or source is read as an empty one.  A source without any term, or of
    a language without any, still has its pairs.  A document listed twice counts twice.
    Other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    terms = written(
        counted.groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= fewest_docs),
        "kept-terms",
    )
    counts = terms.select("lang", "term", "all_n", F.inline("counts"))
    languages = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all_n").alias("all_words"))
    groups = written(
        docs.select("lang", "source")
        .distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .fillna(0)
        # Where a language has no terms, no share matters.
        .withColumn("absent", F.coalesce(_share("0", "words"), F.lit(0))),
        "source-groups",
    )
    shares = written(
        counts.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "n", _share("n", "words").alias("share"), "absent", _share("all_n", "all_words").alias("all_share")
        ),
        "term-shares",
    )
    more = shares.where("share > all_share").select("lang", "source", F.col("term").alias("item"), F.expr("share - all_share").alias("value"))
    parts = {"pair": _with_rank(_distances(groups, shares)), "term": _with_rank(more).where(F.col("rank") <= top)}
    pairs, own_terms = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pairs.union(own_terms)
