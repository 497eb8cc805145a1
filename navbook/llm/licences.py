"""Licence notices in texts: trained classifier, then comparison with known notices.

Each paragraph (line) gets the probability of every licence family from a logistic
regression over the word pairs that it shares with known notices. Paragraphs that
share the same pairs are one weighted example, so it learns from all of the corpus. A paragraph whose best family is not probable enough is unknown;
how probable it must be is read off all paragraphs without a notice. What the classifier names is confirmed by the
share of a known notice's words that the paragraph has, and by the family's own name
or phrase. A paragraph that puts a work under some other licence is "unlisted".
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navbook.session import written
from navbook.llm.text_classifier import TextClassifier, once, words

# Customary notices of each family, as authors put them into their texts.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License.",
        "Distributed under the terms of the Apache License 2.0.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it under the terms of the GNU General Public License.",
        "Released under the GNU GPL version 2 or later.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute this library under the terms of the GNU Lesser General Public License.",
        "Released under the GNU LGPL version 3 or later.",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it under the terms of the GNU Affero General Public License.",
        "Released under the GNU AGPL version 3 or later.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This work is licensed under the Mozilla Public License, version 2.0.",
        "Released under the MPL 2.0.",
    ],
    "EPL": [
        "This program is made available under the terms of the Eclipse Public License 2.0.",
        "This work is licensed under the Eclipse Public License, version 1.0.",
        "Released under the EPL 2.0.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "This project is licensed under the terms of the ISC license.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "Boost": [
        "Distributed under the Boost Software License, Version 1.0.",
        "This work is licensed under the Boost Software License.",
    ],
    "zlib": [
        "Released under the zlib License.",
        "This project is licensed under the terms of the zlib license.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
        "This project is licensed under the terms of the Unlicense.",
    ],
    "Creative Commons": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Content is available under CC BY-SA 3.0 unless otherwise noted.",
    ],
}
# What a family's notices have and no other family's: its name, or its own phrase.
NAMES = {
    "Apache": r"\bapache\b",
    "MIT": r"\bmit\b|free of charge, to any person obtaining",
    "BSD": r"\bbsd\b|in source and binary forms",
    "GPL": r"\bgnu general public\b|\bgpl\b",
    "LGPL": r"\blesser general public\b|\blgpl\b",
    "AGPL": r"\baffero general public\b|\bagpl\b",
    "MPL": r"\bmozilla public\b|\bmpl\b",
    "EPL": r"\beclipse public\b|\bepl\b",
    "ISC": r"\bisc\b|for any purpose with or without fee",
    "Boost": r"\bboost software\b",
    "zlib": r"\bzlib\b",
    "Unlicense": r"\bunlicense\b|\bunencumbered software\b",
    "Creative Commons": r"\bcreative commons\b|\bcc[ -]by\b|\bcc0\b",
}
UNLISTED = "unlisted"
# A work put under a licence, whichever it is.
GRANT = r"\b(licensed|released|distributed|published|available|provided)\b[^.;]{0,60}\bunder\b[^;]{0,100}\blicen[cs]e\b"
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *NOTICES]
# Paragraphs without any of these words stand for "unknown".
TELLING = r"(?i)licen[cs]|copyright|permission|redistribut|\b[LA]?GPL\b|\b[ME]PL\b|\bCC BY\b|public domain"
# Share of plain paragraphs that may pass for a notice.
FALSE_ALARMS = 1e-3
LEAST_OVERLAP = 0.6


def paragraph_words(text: Column) -> Column:
    """Words in lower case without the signs around them."""
    return words(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s.-]|\.(?=\s|$)", " "))


def pairs(tokens: Column) -> Column:
    """Pairs of neighbouring words."""

    def join(t: Column) -> Column:
        firsts = F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0)))
        return F.zip_with(firsts, F.slice(t, 2, 1_000_000_000), lambda a, b: F.concat_ws(" ", a, b))

    return once(tokens, join)


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, paragraph) for every line with a word."""
    lines = F.explode(F.split(text_col, "\n")).alias("paragraph")
    return docs.select(F.col(id_col).alias("doc_id"), lines).where(F.col("paragraph").rlike(r"[^\x20\x09-\x0D]"))


def _has_part_of_a_name(text: Column) -> Column:
    """Whether a text has the plain start of any pattern in NAMES: far quicker to find than the patterns."""
    starts = {name.replace(r"\b", "").split("[")[0] for names in NAMES.values() for name in names.split("|")}
    return reduce(or_, (text.contains(start) for start in sorted(starts)))


def known_notices(spark: SparkSession) -> DataFrame:
    """(label, terms, n) of all notices; those of a family count as one example together."""
    rows = F.array(*(
        F.struct(F.lit(f).alias("label"), F.lit(t).alias("paragraph"), F.lit(1 / len(ts)).alias("n"))
        for f, ts in NOTICES.items() for t in ts
    ))
    inlined = spark.range(1).select(F.inline(rows))
    return inlined.select("label", pairs(paragraph_words(F.col("paragraph"))).alias("terms"), "n")


def train(lines: DataFrame, notices: DataFrame) -> tuple[TextClassifier, float]:
    """The classifier and the least probability of a family that counts as known.

    ``lines`` has terms, plain and digest. All different plain lines count, and together as much as a family.
    """
    plain = lines.where("plain").select("terms", "digest").distinct().groupBy("terms").agg(F.count("*").alias("n"))
    plain = written(plain, "plain")
    total = plain.agg(F.sum("n")).first()[0] or 1
    unknown = plain.select(F.lit(UNKNOWN).alias("label"), "terms", (F.col("n") / total).alias("n"))
    model = TextClassifier(FAMILIES).fit(notices.unionByName(unknown))
    # Rounded, so that there are few different values however many lines there are.
    best = F.round(F.array_max(F.slice("p", 2, len(FAMILIES))), 5)
    limit = model.probabilities(plain).agg(F.percentile(best, F.lit(1 - FALSE_ALARMS), F.col("n"))).first()[0]
    return model, limit or 0.0


def _overlap(tokens: Column, notice: str) -> Column:
    """Share of a notice's distinct words among ``tokens``."""
    own = F.array_distinct(paragraph_words(F.lit(notice)))
    return F.size(F.array_intersect(own, tokens)) / F.size(own)


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices: (doc_id, paragraph, family, probability), one row per paragraph with one.

    ``family`` is UNLISTED for a work under a licence that is none of NOTICES.
    """
    notices = known_notices(docs.sparkSession)
    telling = [row.term for row in notices.select(F.explode("terms").alias("term")).distinct().collect()]
    text = F.lower("paragraph")
    # Only paragraphs that name a licence can be notices; of the others, the terms suffice.
    naming = (_has_part_of_a_name(text) & text.rlike("|".join(NAMES.values()))) | (text.contains("licen") & text.rlike(GRANT))
    shared = F.filter(pairs(paragraph_words(F.col("paragraph"))), lambda t: t.isin(telling))
    lines = written(paragraphs(docs, id_col, text_col).select(
        F.when(naming, F.struct("doc_id", "paragraph")).alias("named"),
        F.array_sort(F.array_distinct(shared)).alias("terms"), (~F.col("paragraph").rlike(TELLING)).alias("plain"),
        F.xxhash64("paragraph").alias("digest"),
    ), "paragraphs")
    model, limit = train(lines, notices)
    scored = model.probabilities(lines.where("named is not null").select("named.*", "terms"))

    def best(p: Column) -> Column:
        """All probabilities, and the greatest of them."""
        return F.struct(p.alias("p"), F.array_max(p).alias("greatest"))

    # A filter inside the explode keeps Spark from scoring a paragraph once more to filter it.
    known = F.filter(F.array(once(F.col("p"), best)), lambda b: (b.p[0] < b.greatest) & (b.greatest > limit))
    named = scored.select("doc_id", "paragraph", F.inline(known))
    tokens = paragraph_words(F.col("paragraph"))
    # Families with much the same notices are near in probability: the likeliest that is confirmed counts.
    confirmed = F.array_max(F.array(*(
        F.when(
            text.rlike(NAMES[family]) & (F.greatest(F.lit(0.0), *(_overlap(tokens, n) for n in notices)) >= LEAST_OVERLAP),
            F.struct(F.col("p")[FAMILIES.index(family)].alias("probability"), F.lit(family).alias("family")),
        )
        for family, notices in NOTICES.items()
    )))
    other = text.rlike(GRANT) & ~text.rlike("|".join(NAMES.values()))
    unlisted = F.when(other, F.struct(F.col("greatest").alias("probability"), F.lit(UNLISTED).alias("family")))
    found = named.select("doc_id", "paragraph", F.coalesce(confirmed, unlisted).alias("found")).where("found is not null")
    return found.select("doc_id", "paragraph", "found.family", "found.probability")


def document_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (doc_id, families, n_notices).

    ``families`` is sorted and empty for documents without a notice, such as those
    with a NULL text. Rows that share an id get the notices of all of them.
    """
    found = find_notices(docs, id_col, text_col).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("family")).alias("families"), F.count("*").alias("n_notices")
    )
    return docs.select(F.col(id_col).alias("doc_id")).join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
    )
