"""Write tokenized documents to compact binary files and read them back.

A file holds the ids of consecutive documents in blocks (patched frame of
reference): every id less the block's smallest, packed at a width that suits most
ids of the block, with the few wider ones kept whole in a list of exceptions.

    b"PFR1", then five little-endian uint64: documents, ids, blocks, start of the
    block index, start of the document list
    blocks: uint32 smallest id, uint16 width, uint16 exceptions, packed ids,
    uint16 positions and uint32 values of the exceptions
    block index: uint64 start of each block, so that any id can be read alone
    document list: int64 doc_id, uint32 ids, one byte that is 1 for a null doc_id
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestack.llm.exact import text_or_empty
from ridestack.llm.shared import fresh_folder, shuffle_partitions, written
from ridestack.llm.words import tokenizer_words

MAGIC = b"PFR1"
HEADER = struct.Struct("<4s5Q")
BLOCK_HEADER = struct.Struct("<IHH")
BLOCK_IDS = 4096
# This share of a block's ids fits the packed width.
PACKED_SHARE = 0.95
# A file is closed once it holds this many ids.
FILE_IDS = 1 << 22
# Words whose ids a worker keeps, some 150 bytes each.
KEPT_WORDS = 700_000


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to 65,536 ids (uint32)."""
    low = int(ids.min())
    over = (ids - np.uint32(low)).astype("<u4")
    at = int(PACKED_SHARE * (len(over) - 1))
    width = int(np.partition(over, at)[at]).bit_length()
    wide = np.flatnonzero(over >> np.uint32(width)) if width < 32 else np.empty(0, int)
    bits = np.unpackbits(over.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((
        BLOCK_HEADER.pack(low, width, len(wide)),
        np.packbits(bits, bitorder="little").tobytes(),
        wide.astype("<u2").tobytes(),
        over[wide].tobytes(),
    ))


def unpack_block(data: memoryview, count: int) -> np.ndarray:
    """The ``count`` ids of the block at the start of ``data``."""
    low, width, wide = BLOCK_HEADER.unpack_from(data)
    at = BLOCK_HEADER.size
    size = -(-count * width // 8)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width, bitorder="little").reshape(count, width)
    over = np.packbits(bits, axis=1, bitorder="little").view("<u4")[:, 0].copy()
    positions = np.frombuffer(data, "<u2", wide, at + size)
    over[positions] = np.frombuffer(data, "<u4", wide, at + size + 2 * wide)
    return over + np.uint32(low)


def encode_file(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """A file of documents, given each one's ids as four little-endian bytes."""
    every = np.frombuffer(b"".join(ids), "<u4")
    blocks = [pack_block(every[a : a + BLOCK_IDS]) for a in range(0, len(every), BLOCK_IDS)]
    starts = HEADER.size + np.cumsum([0, *map(len, blocks)]).astype("<u8")
    index = int(starts[-1])
    null = np.array([d is None for d in doc_ids], np.uint8)
    documents = [np.array([d or 0 for d in doc_ids], "<i8"), np.array([len(i) // 4 for i in ids], "<u4"), null]
    header = HEADER.pack(MAGIC, len(ids), len(every), len(blocks), index, index + 8 * len(blocks))
    return b"".join([header, *blocks, starts[:-1].tobytes(), *(part.tobytes() for part in documents)])


def decode_file(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The documents of a file: their doc_ids, their numbers of ids, and all ids in a row."""
    magic, documents, total, blocks, index, listed = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    view = memoryview(data)
    starts = np.frombuffer(data, "<u8", blocks, index)
    ids = [unpack_block(view[int(s) :], min(BLOCK_IDS, total - k * BLOCK_IDS)) for k, s in enumerate(starts)]
    doc_ids = np.frombuffer(data, "<i8", documents, listed).tolist()
    counts = np.frombuffer(data, "<u4", documents, listed + 8 * documents)
    null = np.frombuffer(data, np.uint8, documents, listed + 12 * documents)
    return [None if n else d for d, n in zip(doc_ids, null)], counts, np.concatenate(ids) if ids else np.empty(0, np.uint32)


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Tokenize ``docs`` in ascending ``doc_id`` order into files; returns the list of files.

    The list (``task``, ``file``, ``path``, ``first_id``, ``n_ids``) is what counts: a
    task that runs twice leaves a file that the list doesn't name.  ``first_id`` is
    the number of ids in all files before.  A null text counts as empty and a null
    ``doc_id`` comes first; every document ends with ``end_id``.
    """
    folder = folder or fresh_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _folder(folder)
        words, end, task = tokenizer_words(tokenizer_path, KEPT_WORDS), np.uint32(end_id).tobytes(), TaskContext.get().partitionId()
        doc_ids, ids, size, number = [], [], 0, 0

        def close() -> pd.DataFrame:
            name = f"{task:06d}-{number:06d}-{uuid.uuid4().hex[:8]}.ids"
            store.create_dir(base, recursive=True)
            with store.open_output_stream(f"{base}/{name}") as out:
                out.write(encode_file(doc_ids, ids))
            return pd.DataFrame([(task, number, f"{folder}/{name}", size)], columns=["task", "file", "path", "n_ids"])

        for batch in batches:
            for doc_id, encoded in zip(batch["key"], words.encode(batch["text"])):
                doc_ids.append(int(doc_id) if doc_id else None)
                ids.append(encoded + end)
                size += len(ids[-1]) // 4
                if size >= FILE_IDS:
                    yield close()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield close()

    # The hash puts documents with the same doc_id in a fixed order.  The id travels as text, since pandas has no null integers.
    ordered = docs.select("doc_id", text_or_empty().alias("text"), F.xxhash64("text").alias("_tie"))
    ordered = ordered.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
    files = ordered.select(F.col("doc_id").cast("string").alias("key"), "text").mapInPandas(
        write, "task long, file long, path string, n_ids long"
    )
    # One row per file.
    earlier = Window.orderBy("task", "file").rowsBetween(Window.unboundedPreceding, -1)
    return written(written(files, "token-file-list").withColumn("first_id", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document of the listed files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds four little-endian bytes per id.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first in zip(batch["path"], batch["first_id"]):
                store, name = _folder(path)
                with store.open_input_stream(name) as source:
                    doc_ids, counts, ids = decode_file(source.read())
                ends = np.cumsum(counts, dtype=np.int64)
                data = ids.astype("<u4").tobytes()
                for a in range(0, len(doc_ids), 1000):
                    part = slice(a, a + 1000)
                    spans = list(zip((ends - counts)[part].tolist(), ends[part].tolist()))
                    yield pd.DataFrame({
                        "doc_id": pd.array(doc_ids[part], "Int64"),
                        "start": [first + s for s, _ in spans],
                        "ids": [data[4 * s : 4 * e] for s, e in spans],
                    })

    spread = files.select("path", "first_id").repartition(shuffle_partitions(files.sparkSession))
    return spread.mapInPandas(read, "doc_id long, start long, ids binary")
