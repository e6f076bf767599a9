"""Exact duplicates, found by exchanging compressed fingerprints before any text moves.

Each task sends its sorted fingerprints, Golomb-coded, to the task that owns
their range.  The owner answers with one bit per fingerprint: seen more than
once or not.  Only documents with such a fingerprint have their text shuffled,
to compare it byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.llm.shared import broadcast_if_small, only_kept, shuffle_partitions, written

# A fingerprint has this many bits more than the documents need numbers, so about
# one single document in a thousand is compared for nothing.
SPARE_BITS = 10
# Fingerprints for one owner task.
OWNED = 1 << 20
MESSAGE = ["sender", "owner", "n", "shift", "unary", "rest", "twice"]


def golomb_encode(values: np.ndarray, shift: int) -> tuple[bytes, bytes]:
    """Sorted distinct integers as gaps: quotients by 2**shift in unary, remainders in ``shift`` bits."""
    gaps = np.diff(values, prepend=0).astype(np.int64)
    ends = np.cumsum((gaps >> shift) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(shift)) & 1
    return np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(unary: bytes, rest: bytes, count: int, shift: int) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=count * shift).reshape(count, shift)
    quotients = np.diff(ends, prepend=-1) - 1
    return np.cumsum((quotients << shift) + bits.astype(np.int64) @ (1 << np.arange(shift)))


def _send(owner_shift: int):
    """One message per task and owner: the task's distinct fingerprints and which it holds twice."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [b["fingerprint"].to_numpy() for b in batches]
        if not own:
            return
        values, counts = np.unique(np.concatenate(own), return_counts=True)
        owners = values >> owner_shift
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        sender = TaskContext.get().partitionId()
        for a, b in zip(starts, [*starts[1:], len(values)]):
            # The best remainder width is the logarithm of the usual gap.
            shift = max(owner_shift - int(b - a).bit_length(), 1)
            unary, rest = golomb_encode(values[a:b] - (owners[a] << owner_shift), shift)
            twice = np.packbits(counts[a:b] > 1).tobytes()
            yield pd.DataFrame([(sender, owners[a], b - a, shift, unary, rest, twice)], columns=MESSAGE)

    return send


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """An owner's answer to each sender: a bitmap of the fingerprints held more than once anywhere."""
    sent = [golomb_decode(m.unary, m.rest, m.n, m.shift) for m in messages.itertuples()]
    twice = [np.unpackbits(np.frombuffer(m.twice, np.uint8), count=m.n) for m in messages.itertuples()]
    _, place, seen = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    again = (seen[place] > 1) | np.concatenate(twice).astype(bool)
    bitmaps = np.split(again, np.cumsum(messages["n"].to_numpy())[:-1])
    return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"], "bitmap": [np.packbits(b).tobytes() for b in bitmaps]})


def _marked(owner_shift: int):
    """The fingerprints that the bitmaps mark."""

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in batch.itertuples():
                bits = np.unpackbits(np.frombuffer(m.bitmap, np.uint8), count=m.n).astype(bool)
                values = golomb_decode(m.unary, m.rest, m.n, m.shift)[bits]
                yield pd.DataFrame({"fingerprint": values + (m.owner << owner_shift)})

    return marked


def repeated_fingerprints(fingerprints: DataFrame, bits: int, expected: int) -> DataFrame:
    """Each ``fingerprint`` (an integer of ``bits`` bits) that several rows hold, once or more often."""
    owners = max(shuffle_partitions(fingerprints.sparkSession), expected // OWNED, 1)
    owner_shift = max(bits - math.ceil(math.log2(owners)), 0)
    messages = written(
        fingerprints.select("fingerprint").mapInPandas(
            _send(owner_shift), "sender long, owner long, n long, shift long, unary binary, rest binary, twice binary"
        ),
        "fingerprint-messages",
    )
    answers = messages.groupBy("owner").applyInPandas(_answer, "sender long, owner long, bitmap binary")
    return (
        messages.drop("twice")
        .join(answers, ["sender", "owner"])
        .mapInPandas(_marked(owner_shift), "fingerprint long")
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: the group of byte-identical texts it belongs to.

    ``keep_id`` is the group's largest ``doc_id``; ``kept`` is true for one row of
    the group only, also when a document is listed twice.  A null text counts as
    empty; a null ``doc_id`` is smaller than any other.  Other columns are ignored.
    """
    total = docs.count()
    bits = min(math.ceil(math.log2(total + 1)) + SPARE_BITS, 62)
    text = text_or_empty()
    fingerprint = F.shiftrightunsigned(F.xxhash64(text), 64 - bits).alias("fingerprint")
    row = F.monotonically_increasing_id().alias("row")
    digests = written(docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), fingerprint, row), "text-digests")
    repeated = broadcast_if_small(written(repeated_fingerprints(digests, bits, total).distinct(), "repeated-fingerprints"))
    suspects = digests.join(repeated, "fingerprint", "left_semi")
    compared = (
        docs.select(text.alias("text"), fingerprint)
        .join(repeated, "fingerprint", "left_semi")
        .groupBy(F.sha2("text", 256).alias("text_sha256"))
        .agg((F.min("text") == F.max("text")).alias("identical"))
    )
    groups = (
        suspects.groupBy("text_sha256")
        .agg(F.count("*").alias("size"), F.max(F.struct("doc_id", "row")).alias("last"))
        .join(compared, "text_sha256")
        .select(
            "text_sha256",
            F.when(F.col("identical"), F.col("size"))
            .otherwise(F.raise_error(F.lit("different texts share a SHA-256")).cast("long"))
            .alias("size"),
            "last",
        )
        .where("size > 1")
    )
    # Written first, so that Spark can split the join for a text with very many copies.
    groups = written(groups, "text-groups")
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that ``exact_duplicates`` keeps, with all their columns, whatever their names.

    Null and empty texts are copies of each other.  Of a document listed several times, one row stays.
    """
    copies = exact_duplicates(docs).where("group_size > 1")
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    return only_kept(docs, digest, copies.select("doc_id", F.unhex("text_sha256").alias("digest"), "kept"))
