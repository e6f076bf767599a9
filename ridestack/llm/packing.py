"""Pack tokenized documents into fixed-length training sequences with little padding.

Pieces of over a third of a sequence fit at most two to a sequence, so the
largest is paired with the largest that still fits beside it.  Smaller pieces
then go, largest first, where they leave the least room.  Only lengths matter
for this, and there are no more lengths than tokens in a sequence: Spark counts
the pieces of each length, the plan is made from the counts, and every piece
finds its place in the plan by its number among those of its length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridestack.llm.exact import text_or_empty
from ridestack.llm.shared import written
from ridestack.llm.words import tokenizer_words

PIECE = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()})

# Pieces handed back to Spark at a time.
PIECES_AT_ONCE = 1000


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), PIECE)], schema=PIECE)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """The ids of each document, its end id included, in pieces of at most ``capacity`` ids.

    Only a longer document is cut; its first piece takes the odd rest and the
    others are full.  ``ids`` holds four little-endian bytes per id.  A null text
    counts as empty and gives the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer_words(tokenizer_path)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(texts)):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                if len(rows) >= PIECES_AT_ONCE:
                    yield _piece_batch(rows)
                    rows = []
            if rows:
                yield _piece_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(cut, from_arrow_schema(PIECE))


@dataclass(frozen=True)
class Run:
    """``count`` pieces of one length, from number ``first`` on: ``each`` of them in every sequence from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_runs(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces go, given how many there are of each length from 1 to ``capacity``."""
    left = dict(counts)
    runs: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room -> (first sequence, how many)
    opened = 0

    def place(length: int, count: int, each: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, counts[length] - left[length], count, each, sequence, offset))
        left[length] -= count

    large = sorted(n for n in counts if 3 * n > capacity)
    for a in reversed(large):
        while left[a]:
            beside = next((b for b in reversed(large) if b <= min(a, capacity - a) and left[b] > (a == b)), 0)
            n = left[a] if not beside else left[a] // 2 if beside == a else min(left[a], left[beside])
            place(a, n, 1, opened, 0)
            if beside:
                place(beside, n, 1, opened, a)
            gaps.setdefault(capacity - a - beside, []).append((opened, n))
            opened += n

    rooms = sorted(gaps)
    for s in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[s]:
            at = bisect.bisect_left(rooms, s)
            if at == len(rooms):
                n = -(-left[s] // (capacity // s))
                gaps[capacity] = [(opened, n)]
                rooms.append(capacity)
                opened += n
            room = rooms[at]
            sequence, n = gaps[room].pop()
            if not gaps[room]:
                rooms.pop(at)
            each = min(room // s, left[s])
            used = min(n, left[s] // each)
            place(s, used * each, each, sequence, capacity - room)
            for free, first, many in ((room - each * s, sequence, used), (room, sequence + used, n - used)):
                if many and free:
                    if not gaps.get(free):
                        bisect.insort(rooms, free)
                    gaps.setdefault(free, []).append((first, many))
    return runs


def _numbered(capacity: int):
    """Adds the task's number and each piece's number among the task's pieces of its length."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index("length")).to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            ranked = lengths[order]
            place = np.arange(len(ranked))
            first = np.maximum.accumulate(np.where(np.diff(ranked, prepend=-1) != 0, place, 0))
            number = np.empty(len(ranked), np.int64)
            number[order] = place - first + seen[ranked]
            seen += np.bincount(lengths, minlength=capacity + 1)
            columns = [*batch.columns, pa.array(np.full(len(ranked), task, np.int64)), pa.array(number)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "_task", "_number"])

    return number


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` each takes; ``length`` must lie in 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps.  All other columns pass through.
    """
    spark = pieces.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = written(pieces.mapInArrow(_numbered(capacity), f"{schema}, _task long, _number long"), "pieces")
    counts = written(numbered.groupBy("_task", "length").agg(F.count("*").alias("_count")), "piece-counts")
    # At most one row per length, so both the counts and the plan are small whatever the input.
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    runs = [(r.length, r.first, r.first + r.count, r.each, r.sequence, r.offset) for r in plan_runs(totals, capacity)]
    plan = spark.createDataFrame(runs, "length long, _from long, _to long, _each long, _sequence long, _offset long")
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_task", "length", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    at = F.col("_rank") - F.col("_from")
    return (
        numbered.join(before, ["_task", "length"])
        .withColumn("_rank", F.col("_number") + F.col("_before"))
        .join(F.broadcast(plan), "length")
        .where("_rank >= _from and _rank < _to")
        .select(
            *pieces.columns,
            (F.col("_sequence") + F.floor(at / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + at % F.col("_each") * F.col("length")).alias("offset"),
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed training sequences themselves: ``sequence_id`` and ``ids``, four little-endian bytes each."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda part: F.hex(part["ids"]))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts, "")).alias("ids"))
