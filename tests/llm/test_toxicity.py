"""Disguised insults, made up for the tests, and held-out accuracy on made-up documents."""

import random

import pytest

from ridestack.llm import toxicity

PLAIN = "the old idiot said that a stupid moron is a loser while the miller went to his mill and sat in the sun".split()


@pytest.fixture(scope="module")
def model(spark):
    chance = random.Random(1)
    texts = [(n, " ".join(chance.choices(PLAIN, k=30))) for n in range(200)] + [(None, None), (7, "")]
    return toxicity.character_model(spark.createDataFrame(texts, "doc_id long, text string"))


@pytest.mark.parametrize(
    "text, plain",
    [
        ("You 1d10t!", "you idiot!"),
        ("$tup1d m0ron", "stupid moron"),
        ("i d i o t you", "idiot you"),
        ("l.o.s.e.r", "loser"),
        ("iiidioooot", "idiot"),
        ("A loser, 173.33.203.46 or 555-1234", "a loser, 173.33.203.46 or 555-1234"),
        ("the miller's mill", "the miller's mill"),
        ("", ""),
    ],
)
def test_disguises_are_undone(model, text, plain):
    assert toxicity.restorer(model)(text) == plain


def test_long_odd_texts_take_time_in_proportion(model):
    restored = toxicity.restorer(model)("z" * 300_000 + " " + "a1" * 30_000 + " " + "a b " * 30_000)
    assert restored.startswith("z") and len(restored) < 200_000


def test_held_out_documents(spark):
    chance = random.Random(2)
    clean = [w for w in PLAIN if w not in ("idiot", "stupid", "moron", "loser")]
    docs, labels = [], []
    for n in range(1200):
        words, toxic = chance.choices(clean, k=chance.randrange(5, 60)), int(n % 6 == 0)
        if toxic:
            words[0] = chance.choice(["idiot", "1diot", "m o r o n", "Loser", "stuuupid", "idiotic"])
        docs.append((n, " ".join(words), 0.5))
        labels.append((n, toxic))
    # A null and an empty text, a repeated row, and a column named like a result.
    docs += [(5000, None, 0.5), (5001, "", 0.5), docs[0]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score double")
    rows = toxicity.toxicity(frame, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < 5000]
    assert len(tested) > 200
    assert sum(r.predicted == (r.doc_id % 6 == 0) for r in tested) >= 0.98 * len(tested)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.toxicity(docs, labels).collect()] == [0, 0]
    assert toxicity.toxicity(docs.limit(0), labels).count() == 0
