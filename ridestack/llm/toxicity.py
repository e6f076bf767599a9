"""Score texts for toxicity after undoing letters that were disguised to slip past a filter.

A disguised stretch ("1d10t", "i d i o t", "idiiiot") is read as a noisy copy of plain
text.  Each of its signs may stand for several letters, repeated ones for one or two,
and separators for nothing; a Viterbi search finds the reading that a character model of
the corpus likes best.  Everywhere else the text has only one reading, so it stays.

A sparse logistic regression over words and stems then scores the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.llm.exact import text_or_empty
from ridestack.llm.shared import written

# What each sign can stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# How unlikely, as negative logarithms, the disguises are.
SWAPPED, REPEATED, DROPPED = 1.0, 1.0, 0.0
# How unlikely it is that a sign among letters means itself, and a separator between single ones.
SIGN_KEPT, SEPARATOR_KEPT = 8.0, 3.0

_LETTER, _SIGN, _PART = r"[^\W\d_]", r"[\d@$]|[!|+](?=[^\W_])", r"(?:[^\W_]|[@$]|[!|+](?=[^\W_]))"
# Single characters set apart in one way, then words with signs among the letters or with a letter three times in a row.
DISGUISED = re.compile(
    rf"(?<![^\W_@$])(?:({_PART})\1*+([ .*_-]{{1,2}}+)(?:({_PART})\3*+\2)+({_PART})\4*+(?!{_PART})"
    rf"|(?={_LETTER}++(?:{_SIGN})|(?:{_SIGN})++{_LETTER}|{_LETTER}*?({_LETTER})\5\5){_PART}++)"
)
# Readings of stretches up to this length are remembered.
SHORT = 32

# The character model knows the letters a to z, one symbol for all other letters and one for the rest.
SYMBOLS, OTHER = 28, 27
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7)


@cache
def _symbols() -> np.ndarray:
    table = np.array([OTHER * chr(c).isalpha() for c in range(0x110000)], np.uint8)
    table[ord("a") : ord("z") + 1] = range(1, 27)
    return table


def _count_triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(SYMBOLS**3, np.int64)
    for batch in batches:
        for text in batch["text"]:
            # Pieces overlap by two characters.
            for start in range(0, len(text), 1 << 20):
                piece = f"  {text[:1 << 20]} " if start == 0 else text[start - 2 : start + (1 << 20)] + " "
                symbols = _symbols()[np.frombuffer(piece.lower().encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
                counts += np.bincount((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], minlength=SYMBOLS**3)
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"triple": seen, "n": counts[seen]})


def character_model(docs: DataFrame) -> np.ndarray:
    """The logarithm of how likely each symbol follows two others, counted over all texts."""
    counts = np.zeros(SYMBOLS**3)
    triples = docs.select(text_or_empty().alias("text")).mapInPandas(_count_triples, "triple long, n long")
    # At most one row per triple of symbols.
    for triple, n in triples.groupBy("triple").agg(F.sum("n")).collect():
        counts[triple] = n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
    return np.log(counts / counts.sum(2, keepdims=True))


def restorer(model: np.ndarray) -> Callable[[str], str]:
    """A function that puts a text in lower case and undoes its disguises."""
    likely = model.tolist()

    @cache
    def readings(sign: str, times: int) -> list[tuple[tuple[int, ...], str, float]]:
        """What a sign that comes so many times in a row can be: its symbols, its text and the price."""
        if sign in " .*_-":
            return [((), "", DROPPED), ((0,), sign, SEPARATOR_KEPT)]
        letters = [(c, SWAPPED) for c in SIGNS.get(sign, "")] or [(sign, 0.0)]
        found = [((0,), sign * times, SIGN_KEPT)] if sign in SIGNS else []
        for letter, price in letters:
            symbol = int(_symbols()[ord(letter)])
            found.append(((symbol,), letter, price + REPEATED * (times > 1)))
            if times > 1:
                found.append(((symbol, symbol), letter * 2, price + REPEATED * (times > 2)))
        return found

    def decode(stretch: str) -> str:
        best = {(0, 0): (0.0, None)}
        for sign, run in groupby(stretch):
            found = {}
            options = readings(sign, min(sum(1 for _ in run), 3))
            for (a, b), (score, path) in best.items():
                for symbols, text, price in options:
                    x, y, total = a, b, score - price
                    for symbol in symbols:
                        total += likely[x][y][symbol]
                        x, y = y, symbol
                    if (x, y) not in found or found[x, y][0] < total:
                        found[x, y] = total, (path, text)
            best = found
        _, path = max((score + likely[a][b][0], n, path) for n, ((a, b), (score, path)) in enumerate(best.items()))[::2]
        parts = []
        while path:
            path, text = path
            parts.append(text)
        return "".join(reversed(parts))

    remembered = lru_cache(20_000)(decode)

    def plain(match: re.Match) -> str:
        stretch = match.group()
        return remembered(stretch) if len(stretch) <= SHORT else decode(stretch)

    return lambda text: DISGUISED.sub(plain, text.lower())


def marks(text: str) -> set[str]:
    """The words of a text and their stems, which end in a star."""
    words = set(WORD.findall(text))
    return words.union(*({word[:k] + "*" for word in words if len(word) > k} for k in STEMS))


def _fit(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, width: int, penalty: float = 0.3, steps: int = 400) -> np.ndarray:
    """Weights, the intercept last, of a logistic regression with an L1 penalty and no negative weights.

    ``rows`` and ``columns`` say which text has which mark.
    """
    w = np.zeros(width + 1)
    share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-6, 1 - 1e-6)
    w[-1] = np.log(share / (1 - share))
    if not len(rows):
        return w

    def times(v: np.ndarray) -> np.ndarray:
        return v[-1] + np.bincount(rows, v[columns], len(toxic))

    def back(u: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(columns, u[rows], width), u.sum())

    # The largest step that converges follows from the largest eigenvalue.
    v, size = np.ones(width + 1), 1.0
    for _ in range(30):
        v = back(times(v / np.linalg.norm(v)))
        size = np.linalg.norm(v)
    ahead = w
    for step in range(steps):
        new = ahead - 4 / size * (back(1 / (1 + np.exp(-times(ahead))) - toxic) + np.append(np.full(width, penalty), 0))
        new[:-1] = np.maximum(new[:-1], 0)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


def fit(docs: DataFrame, labels: DataFrame, model: np.ndarray, at_most: int = 15_000, most_marks: int = 2_000) -> tuple[dict[str, float], float]:
    """The weights of toxic marks and the intercept, learned from the 0 and 1 in ``labels.toxic``.

    About ``at_most`` labelled documents are used, picked by a hash of their ``doc_id``.
    Marks that occur in five or more toxic ones, and there twice as often as chance has
    it, are tried, at most ``most_marks``.  Null labels are left out.
    """
    usable = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    share = at_most / max(usable.count(), 1)
    sample = F.broadcast(usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).limit(2 * at_most))

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restore = restorer(model)
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch[start : start + 100]
                yield pd.DataFrame({"toxic": part["toxic"], "marks": [list(marks(restore(text))) for text in part["text"]]})

    learned = docs.select("doc_id", text_or_empty().alias("text")).join(sample, "doc_id").select("toxic", "text")
    learned = written(learned.mapInPandas(marked, "toxic double, marks array<string>").withColumn("row", F.monotonically_increasing_id()), "toxic-marks")
    toxic = learned.select("row", "toxic").toPandas()
    chance = float(toxic["toxic"].mean()) if len(toxic) else 0.0
    excess = F.col("in_toxic") - chance * F.col("n")
    tried = (
        learned.select("toxic", F.explode("marks").alias("mark"))
        .groupBy("mark")
        .agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("n"))
        .where((F.col("in_toxic") >= 5) & (F.col("in_toxic") > 2 * chance * F.col("n")))
        .orderBy((excess / F.sqrt("n")).desc(), "mark")
        .limit(most_marks)
        .toPandas()["mark"]
    )
    wanted = F.array_intersect("marks", F.array(*map(F.lit, tried))) if len(tried) else F.array().cast("array<string>")
    has = learned.select("row", F.explode(wanted).alias("mark")).toPandas()
    place = pd.Series(range(len(toxic)), toxic["row"])
    columns = pd.Series(range(len(tried)), tried)
    weights = _fit(place[has["row"]].to_numpy(), columns[has["mark"]].to_numpy(), toxic["toxic"].to_numpy(), len(tried))
    return {mark: float(w) for mark, w in zip(tried, weights) if w > 0.001}, float(weights[-1])


def scored(text: Column, model: np.ndarray, weights: dict[str, float], intercept: float) -> Column:
    """How likely a text is toxic, from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restore, finder = restorer(model), ahocorasick.Automaton()
        for mark in {mark.rstrip("*") for mark in weights}:
            finder.add_word(mark, mark)
        finder.make_automaton()

        def total(text: str) -> float:
            found = set()
            for last, mark in finder.iter(text) if weights else ():
                first = last - len(mark)
                if first < 0 or not text[first].isalpha():
                    longer = last + 1 < len(text) and text[last + 1].isalpha()
                    found.add(mark + "*" if longer else mark)
            return intercept + sum(weights.get(mark, 0.0) for mark in found)

        for texts in batches:
            yield pd.Series([1 / (1 + np.exp(-total(restore(text)))) for text in texts], dtype=float)

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from the labels of those not held out.

    One row per row of ``docs``, repeated ones too; a null text counts as empty.  Without
    any toxic label to learn from, all scores are near 0.  Other columns are ignored.
    """
    model = character_model(docs)
    weights, intercept = fit(docs.where(~held_out()), labels, model)
    rated = docs.select("doc_id", held_out().alias("held_out"), scored(text_or_empty(), model, weights, intercept).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
