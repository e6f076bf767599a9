"""Identify a text's language: first its family, then the language within the family.

Both steps use linear support vector machines over character n-grams: one against
the rest for families, one for each pair of languages within a family, where each
pair votes.  Close languages are so compared only with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.llm.exact import text_or_empty

# Languages by family; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
UNDETERMINED = "und"
FEATURES = 4096
# A short excerpt of each training text teaches the models short texts as well.
EXCERPT = 60


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def profile(text: str) -> np.ndarray | None:
    """Root frequencies of hashed letter n-grams of 1 to 3 characters; None without a letter."""
    counts, lettered = np.zeros(FEATURES), False
    for start in range(0, len(text), 1 << 20):
        points = np.frombuffer(text[start : start + (1 << 20)].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        points = np.where(letter, points, 32)
        # One space stands for each run of other characters.
        points = np.r_[np.uint32(32), points[letter | np.r_[True, letter[:-1]]], np.uint32(32)]
        pairs = points[1:] * np.uint32(0x9E3779B1) + points[:-1]
        triples = pairs[1:] * np.uint32(0x85EBCA6B) + points[:-2]
        for grams in (points[points != 32] * np.uint32(0xC2B2AE35), pairs, triples):
            counts += np.bincount((grams * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=FEATURES)
        lettered |= bool(letter.any())
    return np.sqrt(counts / counts.sum()) if lettered else None


def _svm(x: np.ndarray, y: np.ndarray, steps: int = 150, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the intercept) of a linear SVM with squared hinge loss; ``y`` is -1 or 1."""
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - 0.25 * (decay * ahead - 2 * x.T @ (share * slack * y))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Columns of ``weights`` are the families, then the pairs of languages within them."""

    families: tuple[tuple[str, ...], ...]
    pairs: tuple[tuple[str, str], ...]
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a confidence from 0 to 1."""
        features = profile(text)
        if features is None or not self.families:
            return UNDETERMINED, 0.0
        margins = np.r_[features, 1].astype(np.float32) @ self.weights
        trust = 1 / (1 + np.exp(-4 * margins.astype(float)))
        best = int(np.argmax(margins[: len(self.families)]))
        votes = dict.fromkeys(self.families[best], 0.0)
        for (a, b), p in zip(self.pairs, trust[len(self.families) :]):
            if a in votes:
                # A vote counts 1 and the confidence breaks ties.
                votes[a] += (p >= 0.5) + p / 1000
                votes[b] += (p < 0.5) + (1 - p) / 1000
        language = max(votes, key=votes.get)
        against = [p if a == language else 1 - p for (a, b), p in zip(self.pairs, trust[len(self.families) :]) if language in (a, b)]
        return language, float(min([trust[best] if len(self.families) > 1 else 1.0, *against]))


def fit(labelled: DataFrame, per_language: int = 300, at_most: int = 1500) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``labelled``.

    About ``per_language`` rows of each language are used, and ``at_most`` in all,
    picked by a hash of their ``doc_id``.  Rows without a text or a language are
    left out.
    """
    rows = labelled.where("text is not null and lang is not null and doc_id is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    untaught = LanguageModel((), (), np.zeros((FEATURES + 1, 0), np.float32))
    if not sizes:
        return untaught
    wanted = min(per_language, max(at_most // len(sizes), 1))
    share = F.coalesce(*(F.when(F.col("lang") == lang, wanted / n) for lang, n in sizes.items()))

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                middle = max((len(text) - EXCERPT) // 2, 0)
                found = [profile(part) for part in (text, text[middle : middle + EXCERPT])]
                yield pd.DataFrame([(lang, p.astype(np.float32).tobytes()) for p in found if p is not None], columns=["lang", "profile"])

    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("lang", "text").limit(at_most)
    learned = sample.mapInPandas(profiles, "lang string, profile binary").toPandas()
    if learned.empty:
        return untaught
    x = np.frombuffer(b"".join(learned["profile"]), np.float32).reshape(-1, FEATURES)
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    lang = learned["lang"].to_numpy()
    known = sorted(set(lang))
    listed = {code for codes in FAMILIES.values() for code in codes}
    groups = [tuple(c for c in codes if c in known) for codes in FAMILIES.values()] + [(c,) for c in known if c not in listed]
    families = tuple(g for g in groups if g)
    pairs = tuple(pair for family in families for pair in combinations(family, 2))

    def sign(mask: np.ndarray) -> np.ndarray:
        return np.where(mask, 1, -1).astype(np.float32)

    weights = [_svm(x, sign(np.isin(lang, f))) if len(families) > 1 else np.zeros(x.shape[1], np.float32) for f in families]
    for a, b in pairs:
        either = (lang == a) | (lang == b)
        weights.append(_svm(x[either], sign(lang[either] == a)))
    return LanguageModel(families, pairs, np.column_stack(weights))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def predicted(model: LanguageModel, text: Column) -> Column:
    """``lang_pred`` and ``score`` of a text; ``und`` and 0 for one without a letter."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify(docs: DataFrame) -> DataFrame:
    """The predicted language of every document, learned from the labels of those not held out.

    One row per row of ``docs``, repeated ones too.  A null or letterless text is
    ``und``; so is every text when no document has a label.
    """
    model = fit(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), predicted(model, text_or_empty()).alias("_p")).select(
        "doc_id", "held_out", "_p.*"
    )


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents that are in some language, with ``lang`` set to the predicted one.

    Null and letterless texts go.  When there is no labelled text to learn from, all
    others stay with their own ``lang``.
    """
    model = fit(docs.where(~held_out()))
    if not model.families:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    return (
        docs.select(F.struct("*").alias("row"), predicted(model, text_or_empty()).alias("found"))
        .where(F.col("found.lang_pred") != UNDETERMINED)
        .select(F.col("row").withField("lang", F.col("found.lang_pred")).alias("row"))
        .select("row.*")
    )
