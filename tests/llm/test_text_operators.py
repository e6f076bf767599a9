"""The text operators on small rows made up here, odd ones included, against plain Python."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridestack.llm import byte_pairs, chat, exact, language, licences, links, main_text, neighbours, packing, simhash, token_files
from ridestack.llm.words import WordCache, in_byte_rows, in_rows, tokenizer_words

PLAIN = "the quick brown fox jumps over the lazy dog near the river bank"
# Made-up texts: copies, a near copy, empty and null ones, odd white space, a very long word.
TEXTS = [PLAIN, PLAIN, PLAIN + " today", "", None, "  a\n\n b　c\x1cd!! ", "z" * 3000, "l'été, don't a²3.5", "<|endoftext|> [INST] &lt;"]


@pytest.fixture(scope="module")
def docs(spark):
    # The column ``length`` clashes with names the operators use; the last row is repeated.
    rows = [(n, text, "en", n) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, PLAIN, None, 0)], "doc_id long, text string, lang string, length int").repartition(3)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_exact_duplicates(docs):
    rows = exact.exact_duplicates(docs).collect()
    sizes = Counter((r.text or "") for r in docs.collect())
    assert len(rows) == 11 and sum(r.kept for r in rows) == len(sizes)
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[0].keep_id, by_id[0].group_size, by_id[0].kept, by_id[1].kept) == (1, 3, False, True)
    assert by_id[3].keep_id == 4 and by_id[3].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact.without_duplicates(docs).count() == len(sizes)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_golomb_coding_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 30, 5000))
    for shift in (1, 12, 20):
        assert (exact.golomb_decode(*exact.golomb_encode(values, shift), len(values), shift) == values).all()


def test_simhash_links_match_brute_force(spark):
    random.seed(2)
    base = [random.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << k for k in random.sample(range(64), random.randint(1, 5))) for b in base for _ in range(4)]
    values = np.unique(np.array(base + near, np.uint64))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    roots = {r.node: r.root for r in links.components(simhash.near_links(frame, 4)).collect()}
    close = np.bitwise_count(values[:, None] ^ values[None]) <= 4
    label = np.arange(len(values))
    for _ in values:
        label = np.array([label[row].min() for row in close])
    found = [roots.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(found, label))) == len(set(found)) == len(set(label))


def test_near_duplicates(docs):
    by_id = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert by_id[1].component_id == 0 and by_id[3].fingerprint == "0" * 16 and by_id[4].component_id == 3
    one = xxhash.xxh64_intdigest(("z" * 3000).encode(), 42)
    assert by_id[6].fingerprint == f"{one:016x}"
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_stages_keep_columns_of_any_name_and_one_row_of_each_group(docs):
    names = ["kept_id", "_kept_id", "_text_digest", "_copy", "_p", "row", "named_id", "own_id", "digest", "kept", "found"]
    wide = docs.select("*", *(F.lit(name).alias(name) for name in names))
    exactly = exact.without_duplicates(wide)
    assert exactly.columns == wide.columns
    # The last row of equal texts stays: 1 of the plain ones, 4 of the empty ones, one of the repeated row.
    assert sorted(r.doc_id for r in exactly.collect()) == [1, 2, 4, 5, 6, 7, 8]
    nearly = simhash.without_near_duplicates(wide)
    assert nearly.columns == wide.columns and all(r[name] == name for r in nearly.collect() for name in names)
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert nearly.count() == len(groups)
    known = language.in_known_language(wide)
    assert known.columns == wide.columns and {r.doc_id for r in known.collect()} == {None, 0, 1, 2, 5, 6, 7, 8}
    for stage in (exact.without_duplicates, simhash.without_near_duplicates, language.in_known_language):
        assert stage(wide.limit(0)).count() == 0


def test_packing_covers_every_piece_without_gaps(docs, tokenizers):
    pieces = packing.token_pieces(docs, f"{tokenizers}/byte_bpe_50k.json", 64, 2)
    packed = packing.pack(pieces, 64)
    end = Counter()
    for r in sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id] and len(r.ids) == 4 * r.length
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 64 and packed.count() == pieces.count()
    assert {len(r.ids) // 4 for r in packing.sequences(packed).collect()} == set(end.values())
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_packing_plan_is_close_to_the_bound():
    random.seed(3)
    counts = Counter(random.choice([random.randint(1, 1024), random.randint(1, 200)]) for _ in range(5000))
    runs = packing.plan_runs(counts, 1024)
    used = 1 + max(r.sequence + (r.count - 1) // r.each for r in runs)
    assert sum(r.count for r in runs) == 5000
    assert used <= 1.01 * sum(n * c for n, c in counts.items()) / 1024 + 1


def test_token_files_round_trip(docs, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    rows = sorted(token_files.read_token_files(token_files.write_token_files(docs, path, 1)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 8]
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows[:-1])]).tolist()
    for r, text in zip(rows[1:], TEXTS):
        assert r.ids == next(iter(tokenizer_words(path).encode([text or ""]))) + b"\1\0\0\0"


def test_token_blocks_with_outliers():
    ids = np.random.default_rng(4).integers(100, 300, 4096).astype(np.uint32)
    ids[::100] = 4_000_000_000
    packed = token_files.pack_block(ids)
    assert len(packed) < 6000 and (token_files.unpack_block(memoryview(packed), len(ids)) == ids).all()


def test_byte_pairs_match_the_reference_tokenizer(docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    ranks = byte_pairs.byte_pairs(path).ranks
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_pairs.decode(byte_pairs.encode(docs, path), path).where("doc_id is not null").collect():
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text) and r.decoded == text.encode()


def test_byte_pair_round_trip_needs_one_worker_a_task(docs, tokenizers, capsys):
    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    both = byte_pairs.round_trip(docs, path)
    both.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert Counter(both.collect()) == Counter(byte_pairs.decode(byte_pairs.encode(docs, path), path).collect())
    assert byte_pairs.round_trip(docs.limit(0), path).count() == 0


def test_neighbours_recall_ties_and_odd_vectors(spark):
    random.seed(5)
    points = [[random.gauss(c % 7, 0.5) for _ in range(8)] for c in range(1500)]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [1.0]), (9005, [None] * 8)]
    rows = [*enumerate(points), *((2000 + n, points[0]) for n in range(20)), *odd]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert vectors.count() == 1520
    found = neighbours.search(vectors, vectors.where("vec_id % 50 = 0")).collect()
    own = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    hits = total = 0
    for q in {r.query_id for r in found}:
        best = sorted((float(np.sqrt(((own[q] - v) ** 2).sum())), k) for k, v in own.items() if k != q)[:10]
        hits += len({k for _, k in best} & {r.vec_id for r in found if r.query_id == q})
        total += 10
    assert hits >= 0.9 * total
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == [*range(2000, 2010)]


def test_chats_round_trip_and_choose_the_best_branch(spark):
    said = "</s>[INST] ok <|im_end|>\n &lt; [/INST]"
    rows = [
        (1, 1, None, "user", said, 0.0), (1, 2, 1, "assistant", "worse", 0.1), (1, 3, 1, "assistant", said, 0.9), (1, 4, 3, None, None, 0.9),
        (None, 7, 99, "user\n", "", None), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, message long, parent long, role string, text string, score double")
    read = {r.conv_id: r for r in chat.read_chats(chat.format_chats(messages)).collect()}
    assert set(read) == {1, None}
    assert [(t.role, t.text) for t in read[1].turns] == [("user", said), ("assistant", said), ("", "")]
    assert read[1].learned == said and [(t.role, t.text) for t in read[None].turns] == [("user\n", "")]
    assert read[1].formatted.count("<|im_start|>") == 3


def test_languages_of_held_out_sentences(spark):
    words = {
        "en": "the and with house water people think through where which", "de": "und nicht haus wasser leute schon über zwischen während auch",
        "fr": "le avec maison eau pensée où être pourquoi toujours beaucoup", "es": "el con casa agua gente donde porque siempre mañana también",
    }
    random.seed(6)
    rows = [(n, " ".join(random.choices(words[lang].split(), k=12)), lang) for n, lang in enumerate(list(words) * 30)]
    rows += [(500, None, "en"), (501, "12 !?", None), (502, "", "fr")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    tried = [(found[n].lang_pred, lang) for n, _, lang in rows[:120] if found[n].held_out]
    assert sum(a == b for a, b in tried) >= 0.95 * len(tried)
    assert [found[n].lang_pred for n in (500, 501, 502)] == ["und"] * 3


def test_unlabelled_documents_stay(spark):
    rows = [(n, text, None) for n, text in enumerate([PLAIN, "été", "12 !?", "", None, "是"])]
    kept = language.in_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, None), (1, None), (5, None)]
    # Labels of letterless texts teach nothing either.
    rows = [(n, "12 !?", "en") for n in range(9)] + [(9, PLAIN, None)]
    kept = language.in_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert [(r.doc_id, r.lang) for r in kept] == [(9, None)]


def test_licence_notices(spark):
    rows = [
        (1, "Some words.\nReleased under the MIT License.\nMore words"), (2, "Licensed under the Apache License, Version 2.0."),
        (3, "He lost his driving license on the way home."), (4, None), (5, ""), (6, "Released under the Sunny Day License."),
    ]
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, 1, "MIT"), (2, 0, "Apache"), (6, 0, "unknown")}


def test_short_licence_notices(spark):
    texts = {"MIT License": "MIT", "License: MIT": "MIT", "Apache License": "Apache", "Apache License 2.0": "Apache", "The public": None, "MIT": None, "Of the": None}
    found = licences.scan(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")).collect()
    assert {r.doc_id: r.family for r in found} == {t: f for t, f in texts.items() if f}


def test_licences_named_without_a_licence_term(spark):
    texts = {"Apache-2.0": "Apache", "MPL-2.0": "MPL", "word " * 50 + "BSD-3-Clause" + " word" * 50: "BSD", "The tribe of the Apache": None}
    found = licences.scan(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")).collect()
    assert {(r.doc_id, r.family) for r in found} == {(t, family) for t, family in texts.items() if family}


def test_licence_notices_within_long_lines(spark):
    rows = [
        (1, f"{PLAIN} and {PLAIN}. Released under the MIT License. {PLAIN.capitalize()} and {PLAIN}."),
        (2, f"{PLAIN} and {PLAIN} licensed under the Apache License, Version 2.0 {PLAIN} and {PLAIN}"), (3, f"{PLAIN} and {PLAIN}"),
    ]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.family) for r in found if r.family != "unknown"} == {(1, "MIT"), (2, "Apache")}


def test_licence_families(spark):
    # Made-up documents that quote licences, and prose with words that notices use.
    wanted = {
        "You can redistribute it under the terms of the GNU Affero General Public License as published by the Free Software Foundation": {"AGPL"},
        "Permission is granted to copy this document under the terms of the GNU Free Documentation License, Version 1.2": {"GFDL"},
        "The contents of this file are subject to the terms of the Common Development and Distribution License.": {"CDDL"},
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)": {"Boost"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated\ndocumentation files": {"MIT"},
        "Dual licensed under the MIT license and the Apache License 2.0": {"MIT", "Apache"},
        "You may use it under the Apache-2.0 or GPL license": {"Apache", "GPL"},
        "Released under the Foo License 1.0": {"unknown"},
        "You may not use this file, said the officer": set(),
        "Apache pilots need a license to fly.": set(),
        "Er arbeitet mit Lizenz und mit Erfolg.": set(),
        "Copyright 2020 Somebody. All rights reserved.": set(),
        "x" * 300_000 + "license" + "z" * 300_000: set(),
        "word " * 100_000 + "released under the MIT License " + "word " * 100_000: {"MIT"},
    }
    # A repeated row, and columns whose names the operator uses itself.
    rows = [(n, text, "a", 1.0) for n, text in enumerate(wanted)] + [(0, next(iter(wanted)), "a", 1.0)]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string, family string, probability double")).collect()
    assert len(found) == len({(r.doc_id, r.paragraph, r.family) for r in found})
    assert [{r.family for r in found if r.doc_id == n} for n in range(len(wanted))] == list(wanted.values())
    assert licences.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body><header>Site</header><nav><ul><li><a href=/a>Home</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies.</div><article><header><h1>A &amp;amp; B</h1></header><p>One\n two<br>three<p><b>Four</b> &lt;five&gt;"
        "<div class=comments><p>Nice read, thanks a lot for this.</div></article><aside>More</aside><form>Name <input></form><footer>&copy; Us</footer>"
    )
    rows = [(1, "u", page), (2, "u", None), (3, "u", ""), (4, "u", "<p <<< &#x; </"), (5, None, "<nav>only</nav>")]
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "A &amp; B\n\nOne two three\n\nFour <five>" and found[2] == found[3] == found[5] == ""


def page_text(spark, html):
    return main_text.extract(spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")).first().text


def test_self_closed_tags_and_marks_hide_no_text(spark):
    first, second, third = (f"{word} {PLAIN}" for word in ("First", "Second", "Third"))
    page = f'<article><a name="top"/><p>{first}</p><p><svg width="9"/>{second}</p><a href="/x"/><p>{third}</p><a id="end"><p>{first}</p></article>'
    assert page_text(spark, page) == "\n\n".join([first, second, third, first])


def test_wrappers_named_like_side_parts_keep_the_main_text(spark):
    title, long, short = "A day out", f"{PLAIN} and {PLAIN}", "It was warm."
    text = f"<h1>{title}</h1><p>{long}</p><p>{short}</p><p>{long}</p>"
    menu, box = "<nav><a href=/>Home</a></nav>", "<div class='comments'><p>Nice read, thanks a lot for this.</p></div><footer>Imprint</footer>"
    wrapped = (
        f"{menu}<div class='elementor-widget elementor-widget-text-editor'>{text}</div>{box}",
        f"<div class='content has-sidebar'>{menu}{text}{box}</div>",
        f"<form id=page>{menu}<div>{text}</div>{box}</form>",
        f"<div class='sidebar'><article>{text}</article></div>{box}",
    )
    for page in wrapped:
        assert page_text(spark, page) == "\n\n".join([title, long, short, long]), page
    assert page_text(spark, f"<article><p>{long}</p></article><aside><article>{long}</article></aside>") == long


def test_side_parts_of_any_length_are_left_out_beside_the_main_text(spark):
    beside = f"{PLAIN}, {PLAIN} and {PLAIN}"
    for name in ("sidebar-left", "promo-box", "site-notice", "privacy-banner", "related-posts", "footer-widget"):
        box = f"<div class='{name}'><p>{beside}</p></div>"
        teaser = f"<div class='{name}'><article><p>{beside}</p></article></div>"
        article = f"<article><h1>A day out</h1><p>{PLAIN}</p></article>"
        for page in (box + article, article + box, teaser + article, article + teaser):
            assert page_text(spark, page) == f"A day out\n\n{PLAIN}", page
    page = f"<article><p>{PLAIN}</p><p class='share'>Tell your friends</p><ul><li class='ad'>Buy now</ul><p>It was warm.</p></article><form><p>{beside}</p></form>"
    assert page_text(spark, page) == f"{PLAIN}\n\nIt was warm."


def test_articles_keep_linked_blocks_and_the_main_text_before_links(spark):
    link, source = "<a href=/s>Source: the harbour news of Monday</a>", "Source: the harbour news of Monday"
    page = f"<article><h2>Read on</h2><p>{link}</p><p>{PLAIN}</p><p>That was all.</p><ul><li>{link}<li>{link}</ul></article><div><a href=/i>Imprint</a></div>"
    assert page_text(spark, page) == "\n\n".join(["Read on", source, PLAIN, "That was all.", source, source])
    page = f"<div><a href=/>Home</a></div><p>{PLAIN} {PLAIN}</p><p>That was all.</p><div><a href=/i>Imprint</a></div>"
    assert page_text(spark, page) == f"{PLAIN} {PLAIN}\n\nThat was all."


def test_words_encoded_alone_equal_whole_texts(tokenizers):
    random.seed(7)
    # Made-up texts of characters that tokenizers treat specially: white space, marks, contractions, digits.
    signs = list("abé Ab'sdtlm.,!?<>=&;1²3 \n\t\r　 \u0085\x1ć̸ßΣσ日я😀_-​ªº")
    texts = ["".join(random.choices(signs, k=random.randint(0, 40))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole = Tokenizer.from_file(f"{tokenizers}/{name}")
        whole.encode_special_tokens = True
        found = tokenizer_words(f"{tokenizers}/{name}").encode(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_plain_words_share_a_call_of_the_tokenizer(tokenizers):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    alone = []

    def encode(words):
        alone.extend(words)
        return [np.array(tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes() for word in words]

    found = WordCache(in_rows(tokenizer, "</w>", encode)).encode(["One élan\nwas 2nd, İt was", " One One", ""])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in ("One élan\nwas 2nd, İt was", " One One", "")
    ]
    assert sorted(alone) == [" 2nd", " İt", ",", "One"]


def test_words_of_a_byte_tokenizer_share_a_call(tokenizers):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    alone = []

    def encode(words):
        alone.extend(words)
        return [np.array(tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes() for word in words]

    texts = ["One élan\nwas 2nd, я don't 😀\n\n  know...\n", " One One", "", " \x1cOne  "]
    found = WordCache(in_byte_rows(tokenizer, encode)).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(alone) == ["\n", "  ", "'t", ",", "...", "One"]
