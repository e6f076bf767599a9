"""Encode texts through a cache of their words, so a repeated word is encoded once per worker."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Characters of text that are split into words at a time; splitting takes some 30 bytes for each.
AT_ONCE = 1_000_000
# Words that a cache keeps between texts, unless told otherwise.
KEPT_WORDS = 200_000
# Words that the tokenizer encodes in one call.
WORDS_PER_CALL = 20_000
# White space and plain Latin letters; many of these can be encoded as one string.
PLAIN_WORD = re.compile(r"[ \n]+[A-Za-zÀ-ÖØ-öø-ÿ]+")
WORDS_PER_ROW = 200
ROWS_PER_CALL = WORDS_PER_CALL // WORDS_PER_ROW

# Turns a list of words into the ids of each, four little-endian bytes per id.
EncodeWords = Callable[[list[str]], list[bytes]]

OTHER, SPACE, LETTER, PUNCTUATION = range(4)


@cache
def _kinds() -> np.ndarray:
    """The kind of each code point; only plain Latin letters and ASCII punctuation have kinds of their own.

    The four separator controls count as ordinary characters, as they do for tokenizers.
    """
    kinds = np.array([SPACE if chr(c).isspace() else OTHER for c in range(0x110000)], np.uint8)
    kinds[0x1C:0x20] = OTHER
    kinds[[ord(c) for c in string.punctuation]] = PUNCTUATION
    kinds[[c for c in range(0x100) if chr(c).isalpha() and chr(c) not in "ªµº"]] = LETTER
    return kinds


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and after how many words each text ends.

    A word is cut off before white space and between a letter and punctuation.  The
    tokenizers used here never join characters across these cuts, so words can be
    encoded alone.
    """
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _kinds()[points]
    before, now = kinds[:-1], kinds[1:]
    starts = np.zeros(len(points) + 1, bool)
    starts[1:-1] = ((now == SPACE) & (before != SPACE)) | ((now == PUNCTUATION) & (before == LETTER))
    ends = np.cumsum([len(text) for text in texts])
    starts[0] = starts[ends] = True
    at = np.flatnonzero(starts)
    data = joined.encode()
    if len(data) == len(points):
        offsets = at
    else:
        width = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
        offsets = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])[at]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(at) - 1, buffers), np.searchsorted(at, ends)


class WordCache:
    """Maps texts to token ids, four little-endian bytes each.

    ``encode_words`` turns a list of words into a list of such byte strings.  Some
    ``limit`` words are kept between texts, none of over 64 characters: once half as
    many have come together, those not used since the last time are forgotten.
    """

    def __init__(self, encode_words: EncodeWords, limit: int = KEPT_WORDS):
        self.encode_words, self.limit, self.known, self.earlier = encode_words, limit, {}, {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= AT_ONCE:
                yield from self._encode(waiting)
                waiting, size = [], 0
        if waiting:
            yield from self._encode(waiting)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        words, ends = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = []
        for word in distinct:
            if word not in self.known:
                ids = self.earlier.get(word)
                if ids is None:
                    new.append(word)
                else:
                    self.known[word] = ids
        self.known.update(zip(new, self.encode_words(new)))
        ids = pa.array(map(self.known.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(coded.indices)
        for word in new:
            if len(word) > 64:
                del self.known[word]
        if len(self.known) > self.limit // 2:
            self.known, self.earlier = {}, self.known
        # All ids lie in one buffer; a text's ids end where those of its last word do.
        _, offsets, data = ids.buffers()
        cuts = np.frombuffer(offsets, np.int64)[[0, *ends]].tolist()
        data = memoryview(data or b"")
        found = [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:])]
        del words, coded, ids, data
        # Arrow keeps freed memory for later; workers live on, and other stages need it.
        pa.default_memory_pool().release_unused()
        return iter(found)


@cache
def tokenizer_words(path: str, limit: int = KEPT_WORDS) -> WordCache:
    """The word cache of a tokenizer file, of some ``limit`` words; strings of special tokens in a text are ordinary text."""
    # Spark gives each task its core; by default a batch call starts a thread for every core of the machine.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(words: list[str]) -> list[bytes]:
        calls = (words[at : at + WORDS_PER_CALL] for at in range(0, len(words), WORDS_PER_CALL))
        return [array("I", found.ids).tobytes() for part in calls for found in tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    suffix = tokenizer.model.end_of_word_suffix
    if suffix:
        encode = in_rows(tokenizer, suffix, encode)
    elif isinstance(tokenizer.pre_tokenizer, ByteLevel):
        encode = in_byte_rows(tokenizer, encode)
    return WordCache(encode, limit)


def in_rows(tokenizer: Tokenizer, suffix: str, encode: EncodeWords) -> EncodeWords:
    """``encode`` for a tokenizer that marks the last token of each word, with many plain words in one string.

    Words of other characters go to ``encode``, since the tokenizer may cut them further.
    """
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[number for token, number in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    return _share_rows(tokenizer, PLAIN_WORD.fullmatch, lambda words, ids: last[ids], encode)


def in_byte_rows(tokenizer: Tokenizer, encode: EncodeWords) -> EncodeWords:
    """``encode`` for a tokenizer whose tokens spell out every byte of a text, with many words in one string.

    A word ends with the token that completes its bytes.  Words that don't start with
    white space, or are nothing else, go to ``encode``: tokens could join them to their neighbours.
    """
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        sizes[number] = len(token)

    def is_last(words: list[str], ids: np.ndarray) -> np.ndarray:
        return np.isin(np.cumsum(sizes[ids]), np.cumsum([len(word.encode()) for word in words]))

    return _share_rows(tokenizer, lambda word: word[0] in " \n" and not word[-1].isspace(), is_last, encode)


def _share_rows(
    tokenizer: Tokenizer, fits: Callable[[str], object], is_last: Callable[[list[str], np.ndarray], np.ndarray], encode: EncodeWords
) -> EncodeWords:
    """``encode`` with the words that fit in strings of many, as a string costs the tokenizer more than a word does.

    ``is_last`` tells which ids end a word.
    """

    def encode_rows(words: list[str]) -> list[bytes]:
        shared = [word for word in words if fits(word)]
        rows = ["".join(shared[at : at + WORDS_PER_ROW]) for at in range(0, len(shared), WORDS_PER_ROW)]
        calls = (rows[at : at + ROWS_PER_CALL] for at in range(0, len(rows), ROWS_PER_CALL))
        ids = np.fromiter((i for part in calls for row in tokenizer.encode_batch_fast(part, add_special_tokens=False) for i in row.ids), np.uint32)
        ends = (4 * np.flatnonzero(is_last(shared, ids)) + 4).tolist()
        if len(ends) != len(shared):
            # This tokenizer doesn't end its words at white space.
            return encode(words)
        data = ids.tobytes()
        found = {word: data[a:b] for word, a, b in zip(shared, [0, *ends], ends)}
        others = [word for word in words if word not in found]
        found.update(zip(others, encode(others)))
        return [found[word] for word in words]

    return encode_rows
