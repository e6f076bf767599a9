"""Find licence notices in texts and tell the family of each, with Spark's DataFrame and ML functions only.

Each line of a text is a paragraph; a line that breaks off within a sentence goes on
with the next.  Every sentence is looked at from its first word to its last, a long one
in overlapping pieces.  A logistic regression over a piece's words and word pairs gives
it a family, ``none`` for ordinary prose or ``unknown`` for a notice of no listed
licence.  A named family must then be confirmed: the wording has to resemble one of its
templates, and to hold a word or pair that sets the family apart from all others.  An
unknown one has to speak of a licence or permission.  Pieces with neither a licence
term, a licence's short name nor a phrase of its text are left out before the regression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"

# How projects name each licence family, and passages of the licences' own texts.
NAMES = {
    "MIT": ("MIT License", "MIT", "MIT-Lizenz", "licence MIT", "licencia MIT", "Expat License"),
    "Apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0", "Apache 2.0 License"),
    "GPL": ("GNU General Public License, version 3", "GNU General Public License", "GPL-3.0-or-later", "GPL-2.0-only", "GNU GPL v2 or later", "GPLv3", "GPLv2", "GPL License"),
    "LGPL": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License", "GNU Library General Public License", "LGPL-2.1-only", "GNU LGPL", "LGPLv3", "LGPL License"),
    "AGPL": ("GNU Affero General Public License, version 3", "GNU Affero General Public License", "AGPL-3.0-only", "GNU AGPL", "AGPLv3", "AGPL License"),
    "GFDL": ("GNU Free Documentation License, Version 1.3", "GNU Free Documentation License", "GFDL-1.3-or-later", "GFDL License"),
    "BSD": ("BSD 3-Clause License", "BSD 2-Clause License", "BSD License", "BSD-3-Clause", "BSD-style license", "New BSD License"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0", "MPL License"),
    "Creative Commons": ("CC BY-NC 4.0", "CC BY-SA 4.0", "CC BY 4.0", "CC0 1.0", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution-ShareAlike License", "Creative Commons License"),
    "CDDL": ("Common Development and Distribution License", "CDDL-1.0", "CDDL License"),
    "Eclipse": ("Eclipse Public License 2.0", "Eclipse Public License", "EPL-2.0", "EPL License"),
    "Boost": ("Boost Software License, Version 1.0", "Boost Software License", "BSL-1.0", "Boost License"),
    "ISC": ("ISC License", "ISC"),
    "zlib": ("zlib License", "Zlib", "zlib/libpng License"),
    "Artistic": ("Artistic License 2.0", "Artistic License", "Artistic-2.0"),
    "EUPL": ("European Union Public Licence", "EUPL-1.2", "EUPL License"),
    "Open Font": ("SIL Open Font License, Version 1.1", "Open Font License", "OFL-1.1"),
    "Unlicense": ("The Unlicense", "Unlicense"),
}
PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "Apache": (
        "You may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "Boost": ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
# Sentences in which a licence is named.
FRAMES = (
    "Released under the {}.", "Licensed under {}.", "Licensed under the {}.", "This work is licensed under a {}.", "This project is licensed under the terms of the {}.",
    "This file is subject to the terms of the {}.", "Distributed under the {}, see the accompanying file.", "Use of this source code is governed by a {}.",
    "Content is available under the {}.", "You should have received a copy of the {} along with this program.",
    "You can redistribute it and modify it under the terms of the {}.", "Veröffentlicht unter der {}.", "Distribué sous {}.", "Publicado bajo la {}.",
)
SHORT_FRAMES = ("{}", "License: {}", "SPDX-License-Identifier: {}")
# Made-up names and general terms stand for all licences not listed above.
OTHER_NAMES = ("Company License", "Example Community License", "Open Harbour License, version 1", "Green Field Public License 2.0", "proprietary licence agreement", "license in the LICENSE file", "LicenseRef-Custom", "own Lizenz", "licence propre", "licencia propia")
OTHER_NOTICES = ("See the LICENSE file for the licence terms.", "This software is provided under a license of the vendor.")
# Ordinary prose with words that notices use: each subject goes with each of the rest.
SUBJECTS = ("The driver", "She", "A small restaurant in the town", "The public company", "Students at MIT")
PREDICATES = (
    "lost the license after the accident.", "applied for a driving licence in May.", "needs a liquor license to open.", "paid the licence fee under protest.",
    "took some artistic license with the story.", "renewed the fishing license on the way home.", "asked whether a license is free for the public.",
    "found the license plate of the car.", "was free to use the software without a license.", "said that permission is granted by the office.", "put the old songs in the public domain.",
)
PROSE = (
    "Der Trainer hat seine Lizenz mit der Prüfung verloren.", "Er arbeitet mit Lizenz und mit Erfolg.", "Il a perdu sa licence de pêche.", "Elle prépare une licence de lettres.",
    "Perdió su licencia de conducir.", "Es licenciado en derecho.", "La empresa ha licenciado a diez personas.",
)
# A notice of no listed licence has one of these terms.
TERMS = (
    r"licen[cs]|lizenz|spdx|\b[al]?gpl|\bgfdl\b|\bcddl\b|\beupl\b|creative\s+commons|\bcc[ -]by\b|\bcc0\b|public\s+domain"
    r"|permission\s+is\s+hereby|permission\s+to\s+use|permission\s+notice|redistribution\s+and\s+use"
)
HAS_TERM = f"(?i)(?:{TERMS})"
# Short names of licences, and phrases of their texts, that stand without such a term.
BARE = (
    r"\b(?:apache|mpl|bsd|epl|bsl|isc|zlib|artistic|ofl|above\s+copyright|free\s+of\s+charge|free\s+and\s+unencumbered"
    r"|source\s+and\s+binary|with\s+or\s+without|without\s+warrant|associated\s+documentation|accompanying\s+documentation)"
)
HAS_SIGN = f"(?i)(?:{TERMS}|{BARE})"
# Words of a piece of a long sentence; the next piece starts after half as many.
PIECE_WORDS = 24
# The part of the word pairs that a notice and a template must share, by the shorter one.
LEAST_SHARED = 0.5


def words(text: Column) -> Column:
    """The lower-case words and numbers of a text; dots within a number stay."""
    return F.array_remove(F.split(F.lower(text), r"(?:[^\p{L}\p{N}.]|\.(?!\p{N}))+"), "")


def pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words; of a single word, the word."""
    return F.when(F.size(words) < 2, words).otherwise(
        F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))
    )


def paragraphs(text: Column) -> Column:
    """The lines of a text; a line break before a small letter that follows no full stop or colon is a space."""
    return F.split(F.regexp_replace(text, r"(?<![.!?:;\s])\r?\n(?=\p{Ll})", " "), "\n")


def pieces(paragraph: Column) -> Column:
    """The sentences of a paragraph with single spaces, those of over PIECE_WORDS words in overlapping pieces."""
    half = PIECE_WORDS // 2

    def cut(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - half, F.lit(1)), F.lit(half))
        return F.transform(starts, lambda at: F.array_join(F.slice(tokens, at, PIECE_WORDS), " "))

    sentences = F.split(paragraph, r"(?<=[.!?;])\s+(?=\p{Lu})")
    return F.flatten(F.transform(F.transform(sentences, lambda s: F.split(s, r"\s+")), cut))


def _with_grams(rows: DataFrame) -> DataFrame:
    """Adds ``pairs`` and ``grams``, the words and word pairs, to rows with ``text``."""
    return rows.withColumn("_words", words(F.col("text"))).withColumn("pairs", pairs(F.col("_words"))).withColumn("grams", F.array_union("_words", "pairs")).drop("_words")


def _labelled_texts() -> list[tuple[str, str]]:
    """Training texts by family: every name in every sentence, the passages, and prose."""
    named = [(family, frame.format(name)) for family, names in NAMES.items() for name in names for frame in (*FRAMES, *SHORT_FRAMES)]
    quoted = [(family, text) for family, texts in PASSAGES.items() for text in texts for _ in range(3)]
    other = [(UNKNOWN, frame.format(name)) for name in OTHER_NAMES for frame in (*FRAMES, "SPDX-License-Identifier: {}")] + [(UNKNOWN, text) for text in OTHER_NOTICES for _ in range(3)]
    prose = [(NONE, f"{subject} {rest}") for subject in SUBJECTS for rest in PREDICATES] + [(NONE, text) for text in PROSE for _ in range(3)]
    return named + quoted + other + prose


@dataclass(frozen=True)
class LicenceModel:
    classes: tuple[str, ...]
    vocabulary: CountVectorizerModel
    regression: LogisticRegressionModel
    # A family below this probability is ``unknown``.
    least: float
    # Words and pairs that only one family's notices have.
    telling: dict[str, list[str]]

    def classify(self, rows: DataFrame) -> DataFrame:
        """One row per family for each row with ``grams`` that is no prose, with the family's ``probability``.

        A text may name several licences, so families don't compete with each other:
        the probability weighs each against ``unknown`` and ``none`` alone; that of
        ``unknown`` is the one that the text is a notice at all.  Grams never trained
        on don't count.
        """
        scored = self.regression.transform(self.vocabulary.transform(rows)).withColumn("_p", vector_to_array("probability"))
        unknown, none = (F.get("_p", F.lit(self.classes.index(c))) for c in (UNKNOWN, NONE))

        def weighed(family: Column, p: Column) -> Column:
            return F.struct(family.alias("family"), F.when(family == UNKNOWN, 1 - none).otherwise(p / (p + unknown + none)).alias("probability"))

        families = F.array(*[F.lit(c) for c in self.classes if c != NONE])
        notices = scored.where(F.col("prediction") != self.classes.index(NONE))
        each = notices.withColumn("_each", F.explode(F.zip_with(families, F.slice("_p", 1, len(self.classes) - 1), weighed)))
        return each.drop("features", "rawPrediction", "prediction", "probability", "_p").select("*", "_each.*").drop("_each")


def fit(spark: SparkSession) -> LicenceModel:
    """Train on the names, passages and prose above.

    A first model sees two thirds of the texts and is tried on the rest: the least
    probability is the one that best parts right families from wrong ones there.
    """
    classes = (*NAMES, UNKNOWN, NONE)
    rows = [(float(classes.index(family)), family, text, n % 3 == 2) for n, (family, text) in enumerate(_labelled_texts())]
    table = _with_grams(spark.createDataFrame(rows, "label double, wanted string, text string, tried boolean").coalesce(1))
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=1.0).fit(table)
    seen = vocabulary.transform(table).cache()
    regression = LogisticRegression(maxIter=40, regParam=0.001, family="multinomial")
    trial = LicenceModel(classes, vocabulary, regression.fit(seen.where("not tried")), 0.0, {})
    tried = trial.classify(table.where("tried")).where(F.col("family") != UNKNOWN)
    likeliest = tried.groupBy("text", "wanted").agg(F.max_by("family", "probability").alias("family"), F.max("probability").alias("probability")).collect()
    named = [(r["probability"], r["family"] == r["wanted"]) for r in likeliest]
    least = max(sorted(p for p, _ in named), key=lambda cut: sum((1 if right else -1) for p, right in named if p >= cut), default=0.5)
    # Bounded by the texts above; a bare number tells nothing.
    owners = table.select("wanted", F.explode("grams").alias("gram")).where(~F.col("gram").rlike(r"(?:^| )[\d.]+(?: |$)"))
    owned = owners.groupBy("gram").agg(F.min("wanted").alias("family"), F.max("wanted").alias("last")).where("family = last").collect()
    telling = {family: sorted(r["gram"] for r in owned if r["family"] == family) for family in NAMES}
    model = LicenceModel(classes, vocabulary, regression.fit(seen), least, telling)
    seen.unpersist()
    return model


def _templates(spark: SparkSession) -> dict[str, list[list[str]]]:
    """The word pairs of every family's names and passages, and of the sentences that name a licence."""
    texts = [(family, frame.format(name)) for family, names in NAMES.items() for name in names for frame in SHORT_FRAMES]
    texts += [(family, text) for family, listed in PASSAGES.items() for text in listed]
    texts += [(UNKNOWN, frame.format("")) for frame in FRAMES] + [(UNKNOWN, text) for text in OTHER_NOTICES]
    found: dict[str, list[list[str]]] = {}
    for row in _with_grams(spark.createDataFrame(texts, "family string, text string").coalesce(1)).collect():
        found.setdefault(row["family"], []).append(row["pairs"])
    return found


def _likeness(pairs: Column, templates: list[list[str]]) -> Column:
    """The greatest part of word pairs shared with a template, by the shorter of the two."""
    listed = F.array(*[F.array(*map(F.lit, template)) for template in templates])
    return F.array_max(F.transform(listed, lambda t: F.size(F.array_intersect(pairs, t)) / F.least(F.size(pairs), F.size(t))))


def _by_family(values: dict[str, Column]) -> Column:
    chosen = F.lit(None)
    for family, value in values.items():
        chosen = F.when(F.col("family") == family, value).otherwise(chosen)
    return chosen


def scan(docs: DataFrame) -> DataFrame:
    """The licence notices of all documents: ``doc_id``, ``paragraph`` (from 0), ``family``, ``probability``, ``shared`` and ``text``.

    A paragraph gives one row per family that it names, or one of family ``unknown``
    if it has a notice but names none.  ``text`` is the likeliest wording, of equally
    likely ones the last in order, and ``shared`` its likeness to the closest template.
    A copyright line alone grants no licence.  Documents without a notice, empty and null ones included, give no row; a
    repeated row adds nothing, and further columns are not read.
    """
    spark = docs.sparkSession
    model, templates = fit(spark), _templates(spark)
    lines = docs.where(F.col("text").rlike(HAS_SIGN)).select("doc_id", F.posexplode(paragraphs(F.col("text"))).alias("paragraph", "line"))
    found = lines.where(F.col("line").rlike(HAS_SIGN)).select("doc_id", "paragraph", F.explode(pieces(F.col("line"))).alias("text")).where(F.col("text").rlike(HAS_SIGN))
    compared = model.classify(_with_grams(found)).withColumns({
        "of_family": _by_family({family: _likeness(F.col("pairs"), templates[family]) for family in NAMES}),
        "of_any": _likeness(F.col("pairs"), templates[UNKNOWN]),
        "tells": _by_family({family: F.arrays_overlap("grams", F.array(*map(F.lit, grams))) for family, grams in model.telling.items()}),
    })
    named = F.coalesce(F.col("tells") & (F.col("probability") >= model.least) & (F.col("of_family") >= LEAST_SHARED), F.lit(False))
    unnamed = (F.col("family") == UNKNOWN) & (F.col("of_any") >= LEAST_SHARED) & F.col("text").rlike(HAS_TERM)
    notices = compared.where(named | unnamed).select(
        "doc_id", "paragraph", "family",
        F.struct("probability", F.when(named, F.col("of_family")).otherwise(F.col("of_any")).alias("shared"), "text").alias("best"),
    )
    best = notices.groupBy("doc_id", "paragraph", "family").agg(F.max("best").alias("best"))
    # At most one entry per family is gathered here.
    gathered = best.groupBy("doc_id", "paragraph").agg(F.collect_list(F.struct("family", "best")).alias("all"))
    kept = F.when(F.size("all") > 1, F.filter("all", lambda n: n["family"] != UNKNOWN)).otherwise(F.col("all"))
    return gathered.select("doc_id", "paragraph", F.explode(kept).alias("notice")).select("doc_id", "paragraph", "notice.family", "notice.best.*")
