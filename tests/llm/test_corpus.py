"""The stages of the corpus pipeline together, and text operators against plain Python, on made-up documents."""

import os
import re
import struct
import zlib

import corpus_pipeline
import pytest
import xxhash
from tokenizers import Tokenizer

from ridestack.llm import byte_pairs, language, main_text, neighbours, packing, simhash, token_files, toxicity

SENTENCE = "The old harbour town sells fresh fish to every visitor who comes down from the hills before the morning boats leave again. "
LONG = "".join(f"Boat number {n} brought {n * 7} crates of herring and went home. " for n in range(400))
TEXTS = [LONG, LONG, LONG + "Today.", SENTENCE * 3, SENTENCE, "Ein ganz anderer Satz steht hier.", None, "", "12 34 !!"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _rows():
    return [(n, text, None, "web", len(text or "")) for n, text in enumerate(TEXTS)]


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _brute_force_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[at:at + 4]) for at in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_pipeline_drops_copies_and_packs_the_rest(spark, tmp_path):
    spark.createDataFrame(_rows(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    prints = {n: _brute_force_fingerprint(text) for n, text in enumerate(TEXTS)}
    assert (prints[0] ^ prints[2]).bit_count() <= 4
    # One of the three long texts stays; those without a letter go.
    kept = {r.doc_id for r in placed}
    assert len(kept & {0, 1, 2}) == 1 and not kept & {6, 7, 8} and 5 in kept
    encode = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json")).encode
    for doc_id in kept:
        pieces = sorted((r for r in placed if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = [*encode(TEXTS[doc_id], add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:n]) for n in range(len(pieces))]
        assert sum(r.length for r in pieces) == len(ids)
        for r in pieces:
            part = ids[r.start:r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_fingerprints_match_brute_force(spark):
    found = simhash.near_duplicates(spark.createDataFrame(_rows(), SCHEMA)).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {n: f"{_brute_force_fingerprint(text):016x}" for n, text in enumerate(TEXTS)}


@pytest.mark.parametrize("name", ["language", "main text", "token files", "byte pairs", "neighbours", "near duplicates", "packing", "toxicity"])
def test_empty_tables_give_empty_results(spark, name):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = neighbours.usable(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    multilingual = _tokenizer("byte_bpe_multi_50k.tiktoken")
    jobs = {
        "language": lambda: language.identify(docs),
        "main text": lambda: main_text.extract(spark.createDataFrame([], "page_id long, url string, html string")),
        "token files": lambda: token_files.read_token_files(token_files.write_token_files(docs, _tokenizer("word_bpe_49k.json"), 1)),
        "byte pairs": lambda: byte_pairs.decode(byte_pairs.encode(docs, multilingual), multilingual),
        "neighbours": lambda: neighbours.search(vectors, vectors),
        "near duplicates": lambda: simhash.near_duplicates(docs),
        "packing": lambda: packing.pack(packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"), 1024, 2), 1024),
        "toxicity": lambda: toxicity.toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")),
    }
    assert jobs[name]().count() == 0
