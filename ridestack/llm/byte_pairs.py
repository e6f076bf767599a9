"""Byte-level BPE in SQL: each task encodes and decodes its texts with DuckDB queries.

A word is a set of rows, one per token with its position.  A recursive query joins
neighbouring rows with the merge table and contracts, in every word at once, the
leftmost pair of lowest rank until no pair of any word can be merged.  Decoding
joins ids with the vocabulary and puts the bytes together in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache, cached_property

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.exact import text_or_empty
from ridestack.llm.words import WordCache

# How texts are split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters of the words that one query encodes, and ids that one query decodes.
ENCODED_LETTERS, DECODED_IDS = 30_000, 200_000
# Words whose ids a worker keeps, some 150 bytes each.
KEPT_WORDS = 400_000

# ``letters`` holds each word's bytes as tokens: word, pos (unique over all words), token.
# A pair's order is its rank first and then its position; both fit one number.
ENCODE_SQL = """
with recursive step as (
    select word, pos, token, pos + 1 as after, 0 as turn from letters
    union all
    (
        with pairs as (
            select a.word, a.pos, b.pos as gone, b.after, merges.token
            from step a
            join step b on b.word = a.word and b.pos = a.after
            join merges on merges.pair = a.token * 4294967296 + b.token
        ),
        best as materialized (
            select word, min(token) as token, arg_min(struct_pack(pos, gone, after), token * 4294967296 + pos) as pair
            from pairs group by word
        )
        select step.word, step.pos,
            case when step.pos = best.pair.pos then best.token else step.token end,
            case when step.pos = best.pair.pos then best.pair.after else step.after end,
            turn + 1
        from step join best on best.word = step.word
        where step.pos <> best.pair.gone
    )
)
select word, token
from step join (select word, max(turn) as turn from step group by word) using (word, turn)
order by word, pos
"""

DECODE_SQL = """
select text, string_agg(characters, '' order by pos) as characters
from ids join vocabulary using (token)
group by text
"""


def _database(name: str, rows: pa.Table) -> duckdb.DuckDBPyConnection:
    db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
    db.register("rows_in", rows)
    db.execute(f"create table {name} as select * from rows_in")
    db.unregister("rows_in")
    return db


class BytePairs:
    """Encoder and decoder for a vocabulary file of base64 tokens and ranks; a token's rank is its id."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.split = regex.compile(SPLIT)
        self.cache = WordCache(self.encode_pieces, KEPT_WORDS)

    # A worker that only encodes or only decodes loads just the table it needs.

    @cached_property
    def merges(self) -> duckdb.DuckDBPyConnection:
        """A database with the token that each pair of tokens merges to."""
        pairs = [
            (self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        return _database("merges", pa.table({"pair": [p for p, _ in pairs], "token": pa.array([t for _, t in pairs], pa.int64())}))

    @cached_property
    def vocabulary(self) -> duckdb.DuckDBPyConnection:
        """A database with each token's bytes, as the characters of the same numbers, since SQL joins text but no binary values."""
        return _database(
            "vocabulary", pa.table({"token": pa.array(self.ranks.values(), pa.int64()), "characters": [t.decode("latin-1") for t in self.ranks]})
        )

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, four little-endian bytes each."""
        sizes = np.array([len(w) for w in words])
        letters = np.frombuffer(b"".join(words), np.uint8)
        self.merges.register(
            "letters", pa.table({"word": np.repeat(np.arange(len(words)), sizes), "pos": np.arange(len(letters)), "token": self.single[letters]})
        )
        found = self.merges.execute(ENCODE_SQL).fetchnumpy()
        ends = np.searchsorted(found["word"], np.arange(len(words)), side="right")
        ids = found["token"].astype("<u4").tobytes()
        return [ids[4 * a : 4 * b] for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = [[word.encode() for word in self.split.findall(piece)] for piece in pieces]
        known = {word: self.ranks.get(word) for words in split for word in words}
        # A word that is a token by itself needs no merging.
        ids = {word: rank.to_bytes(4, "little") for word, rank in known.items() if rank is not None}
        waiting, letters = [], 0
        rest = [word for word, rank in known.items() if rank is None]
        for n, word in enumerate(rest, 1):
            waiting.append(word)
            letters += len(word)
            if letters >= ENCODED_LETTERS or n == len(rest):
                ids.update(zip(waiting, self.encode_words(waiting)))
                waiting, letters = [], 0
        return [b"".join(map(ids.__getitem__, words)) for words in split]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        sizes = np.array([len(t) // 4 for t in texts], np.int64)
        tokens = np.frombuffer(b"".join(texts), "<u4").astype(np.int64)
        self.vocabulary.register("ids", pa.table({"text": np.repeat(np.arange(len(texts)), sizes), "pos": np.arange(len(tokens)), "token": tokens}))
        decoded = dict(self.vocabulary.execute(DECODE_SQL).fetchall())
        return [decoded.get(n, "").encode("latin-1") for n in range(len(texts))]

    def decode_parts(self, texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], list[bytes]]]:
        """The texts' ids and their decoded bytes, for as many texts at a time as hold about DECODED_IDS ids."""
        waiting, size = [], 0
        for ids in texts:
            waiting.append(ids)
            size += len(ids) // 4
            if size >= DECODED_IDS:
                yield waiting, self.decode(waiting)
                waiting, size = [], 0
        if waiting:
            yield waiting, self.decode(waiting)


@cache
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of each whole text, four little-endian bytes each; a null text counts as empty."""

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = byte_pairs(vocabulary_path)
        for batch in texts:
            yield pd.Series(list(pairs.cache.encode(batch)), dtype=object)

    return docs.select("doc_id", ids(text_or_empty()).alias("ids"))


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with the ``decoded`` bytes of its ``ids``."""

    @F.pandas_udf("binary")
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = byte_pairs(vocabulary_path)
        for batch in ids:
            yield pd.Series([text for _, texts in pairs.decode_parts(batch) for text in texts], dtype=object)

    return encoded.withColumn("decoded", decoded("ids"))


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """The rows of ``decode(encode(docs))``, from one worker per task, which needs far less memory than two."""

    @F.pandas_udf("ids binary, decoded binary")
    def coded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(vocabulary_path)
        for batch in texts:
            for ids, decoded in pairs.decode_parts(pairs.cache.encode(batch)):
                yield pd.DataFrame({"ids": ids, "decoded": decoded})

    return docs.select("doc_id", coded(text_or_empty()).alias("coded")).select("doc_id", "coded.*")
