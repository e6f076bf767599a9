"""Distances of sources against sums over all terms in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ridestack.llm import divergence

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
WORDS = ["the", "The", "of", "été", "ÉTÉ", "straße", "x", "don't", "漢字", "a1b", "rare", "never"]


def expected(docs: list[tuple], fewest: int, top: int) -> Counter:
    counts, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
        sources[lang].add(source)
    found = Counter()
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= fewest]
        everywhere = sum((counts[lang, s] for s in names), Counter())

        def shares(own: Counter) -> list[int]:
            words = sum(own[t] for t in kept)
            return [1 + 10**9 * (own[t] + 5) // (words + 5 * len(kept)) for t in kept]

        share = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(abs(a - b) for a, b in zip(share[s], share[o])), o.encode()) for o in names - {s}]
            more = [(q - p, t.encode()) for t, p, q in zip(kept, share[s], shares(everywhere)) if p > q and counts[lang, s][t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                found.update((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1))
    return found


def made_up(n: int) -> list[tuple]:
    chance = random.Random(3)
    langs, names = ["en", "de", None, "", "alone"], ["a", "b", "é", "Z", None, ""]
    docs = []
    for _ in range(n):
        lang = chance.choice(langs)
        text = " ".join(chance.choices(WORDS, range(len(WORDS), 0, -1), k=chance.randrange(30)))
        docs.append((lang, "only" if lang == "alone" else chance.choice(names), chance.choice([text, text, None, "?!"])))
    # A source without any term, a repeated row, and a language whose terms are all too rare.
    return docs + [("en", "silent", "...")] + [docs[0]] * 3 + [("few", "a", "one two"), ("few", "b", "")]


def test_equals_sums_over_all_terms(spark):
    docs = made_up(400)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, n int").repartition(5)
    rows = divergence.source_divergence(frame, fewest_docs=8, top=4).collect()
    assert Counter(map(tuple, rows)) == expected(docs, 8, 4)


def test_sums_handed_over_early_are_complete():
    keys = [[("a", 1), ("b", 1)], [("a", 1), ("b", 1), ("c", 2)], [("a", 2), ("c", 2)]]
    def walked(hand_over: bool) -> Counter:
        walk, sums = divergence._Walk(), Counter()
        for path in keys:
            walk.enter("en", path, np.array([n * 10 for _, n in path]), np.full(len(path), 3), 2)
            if hand_over:
                sums.update({tuple(r.values())[1:3]: r["value"] for r in walk.corrections().to_pylist()})
        walk.close(0)
        sums.update({tuple(r.values())[1:3]: r["value"] for r in walk.corrections().to_pylist()})
        return sums

    assert walked(True) == walked(False) and walked(False)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
