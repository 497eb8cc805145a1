"""Operators on documents, against plain versions of what they promise."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from navbook.llm import (
    licences, packing, personal_data, quality_rules, repeated_passages, similar_documents,
    source_mixing, token_counts,
)
from navbook.llm.text_classifier import TextClassifier
from tests.llm.conftest import frame, prose

GAP = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def tokenizer():
    import os

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def odd(spark, odd_texts):
    return frame(spark, odd_texts).cache()


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(100 + i, "toxic" if i % 2 else "good") for i in range(40)], "doc_id long, label string")


def test_packing_covers_every_token_once(odd, tokenizer):
    pieces = packing.pack_documents(odd, capacity=64).collect()
    sizes = sorted(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd.collect())
    ends = defaultdict(list)
    places = defaultdict(list)
    for p in pieces:
        ends[p.doc_id, p.piece].append(p.start + p.length)
        places[p.sequence_id].append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(sizes)
    assert sum(p.piece == 0 for p in pieces) == len(sizes)
    for spans in places.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 64


def test_sweep_is_close_to_the_least_number_of_sequences():
    counts = {n: 1 + n % 7 for n in range(1, 101)}
    places = packing.sweep(counts, 100)
    assert {length for length, *_ in places} == set(counts)
    used = np.zeros(10_000, int)
    for (length, rank, first, offset), after in zip(places, [*places[1:], (0, 0, 0, 0)]):
        last = after[1] if after[0] == length else counts[length]
        assert (used[first : first + last - rank] <= 100).all()
        np.add.at(used, np.arange(first, first + last - rank), length)
    assert used.max() <= 100
    assert (used > 0).sum() <= 1.02 * sum(k * n for k, n in counts.items()) / 100 + 1


def test_personal_data_formats():
    # Made-up identifiers: example domain, unassigned numbers, test card.
    text = "a@b.c.org 1.2.3.4.5 300.1.1.1 or 4111 1111 1111 1111 or 4111111111111112 or +999 (12) 345-678 @x.y a@b"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.base_spans(text)]
    assert found == [("email", "a@b.c.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+999 (12) 345-678")]


def test_context_reveals_identifiers(spark, odd):
    known = [f"{prose(i, 9)} hotline +99912345{i:03d} {prose(i + 50, 4)}" for i in range(12)]
    docs = frame(spark, [*known, "my hotline 12 345 678 is open", "in total 12 345 678 were sold"], 100).unionByName(odd)
    spans = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert (spans[112], spans[113], spans[0]) == (["phone"], [], [])
    masked = {r.doc_id: r for r in personal_data.mask(docs).collect()}
    assert masked[112].text == "my hotline [PHONE] is open"
    assert (masked[0].text, masked[113].text, masked[112].p) == (None, "in total 12 345 678 were sold", "y")


def test_similar_documents_and_their_links(spark, odd):
    base = prose(77, 120)
    near = [base, base.replace(base.split()[60], "changed", 1), "new " + base, base, prose(78, 120)]
    docs = frame(spark, near, 100).unionByName(odd)
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents.similar_documents(docs).collect()}
    assert [found[100 + i] for i in range(5)] == [(100, 3), (100, 3), (100, 3), (100, 3), (104, 0)]
    assert found[0] == (0, 0) and found[1] == (1, 0) and found[5][0] == 4
    kept = similar_documents.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} & {100, 101, 102, 103, 104} == {100, 104}


def test_large_group_of_near_copies_stays_together(spark):
    base = prose(5, 200).split()
    texts = [" ".join([*base[:i], f"edit{i}", *base[i + 1 :]]) for i in range(90)]
    found = similar_documents.similar_documents(frame(spark, texts)).collect()
    assert {r.class_id for r in found} == {0}


@pytest.mark.parametrize("group", [similar_documents.GROUP, 30])
def test_large_group_has_all_its_links(spark, monkeypatch, group):
    monkeypatch.setattr(similar_documents, "GROUP", group)
    base = prose(5, 200).split()
    texts = [" ".join([*base[:i], f"edit{i}", *base[i + 1 :]]) for i in range(90)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    found = {r.doc_id: r.n_links for r in similar_documents.similar_documents(frame(spark, texts)).collect()}
    assert all(found[i] <= n for i, n in enumerate(links))
    # The search for pairs is random: it may miss a few, though hardly any as alike as these.
    assert sum(found.values()) >= 0.995 * sum(links)


def test_repeated_passages(spark, odd):
    passage = prose(9, 20)
    texts = [f"{prose(10 + i, 15)} {passage} {prose(30 + i, 15)}" for i in range(6)]
    docs = frame(spark, texts, 100).unionByName(odd)
    first, expected = {}, {}
    rows = sorted((r.doc_id, GAP.findall(r.text or "")) for r in docs.collect() if r.doc_id is not None)
    for i, words in rows:
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), i)
    for i, words in rows:
        gone = {k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < i for k in range(at, at + 13)}
        expected.setdefault(i, []).append(" ".join(w for k, w in enumerate(words) if k not in gone))
    found = defaultdict(list)
    for r in repeated_passages.remove_repeated(docs).collect():
        found[r.doc_id].append(r.kept)
    assert {i: sorted(v) for i, v in found.items() if i is not None} == {i: sorted(v) for i, v in expected.items()}


def test_quality_rules(spark, odd):
    plain = [prose(i, 80) for i in range(60)]
    junk = ["".join(f"{w}%%$ " for w in prose(99, 80).split()), "same five words again here " * 20]
    docs = frame(spark, plain + junk, 100).unionByName(odd)
    found = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    assert all(found[100 + i].kept for i in range(60))
    assert not any(found[i].kept for i in (0, 1, 2, 3, 160, 161))
    assert (found[160].metrics.n_symbols, found[161].metrics.n_repeat_words, found[161].base_failed) == (240, 100, True)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(100, 160))


def test_token_counts_follow_edits(spark, odd, tokenizer):
    n = F.length(F.coalesce("text", F.lit("")))
    spots = [(F.lit(0), F.lit(0), "  New"), (F.floor(n / 3), F.floor(n / 2), ""), (n, n + 5, " end")]
    edits = F.array(*(F.struct(a.cast("int").alias("start"), b.cast("int").alias("end"), F.lit(t).alias("text")) for a, b, t in spots))
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("edits", edits)
    found = {r.doc_id: r for r in token_counts.recount(docs).collect()}
    for row in docs.collect():
        text = row.text or ""
        new = "  New" + text[: len(text) // 3] + text[len(text) // 2 :] + " end"
        counts = tuple(len(tokenizer.encode(t, add_special_tokens=False).ids) for t in (text, new))
        assert (found[row.doc_id].n_before, found[row.doc_id].n_after) == counts
    assert found[7].encoded_chars < 110_000


def test_rates_meet_targets(spark, odd, labels):
    texts = [prose(i, 50) + (" vile filth" if i % 2 else "") for i in range(80)]
    docs = frame(spark, texts, 100).unionByName(odd.where("length(text) < 1000 or text is null"))
    targets = {"good": 0.9, "poor": 0.0, "toxic": 0.1}
    rates = source_mixing.document_rates(docs, labels, targets).cache()
    total = rates.agg(F.sum("tokens")).first()[0]
    share = rates.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("p")[2]) / total).first()[0]
    assert share == pytest.approx(0.1, abs=0.01)
    # Documents after the 40th were not in the training.
    held_out = rates.where("doc_id between 140 and 179").collect()
    assert all((r.p[2] > 0.5) == (r.doc_id % 2 == 1) for r in held_out)
    kept = {r.doc_id for r in source_mixing.sample_to_targets(docs, labels, targets).collect()}
    assert kept >= {100 + i for i in range(0, 80, 2)}


def test_licence_notices(spark, odd):
    notices = {
        "Released under the MIT License.": ["MIT"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL"],
        "This work is licensed under the Mozilla Public License, version 2.0.": ["MPL"],
        "Released under the ISC License.": ["ISC"],
        "This work is licensed under the Eclipse Public License, version 2.0.": ["EPL"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Licensed under the Apache License, Version 2.0.": ["Apache"],
        "Distributed under the Boost Software License, Version 1.0.": ["Boost"],
        "Licensed under CC BY-SA 4.0.": ["Creative Commons"],
        "Use of this source code is governed by a BSD-style license.": ["BSD"],
        "This work is licensed under the Zope Public License, version 2.1.": ["unlisted"],
        "She got her driving license under a public bridge.": [],
        "The general public was free to distribute this apple pie.": [],
        "Permission to enter the work site is hereby denied to any person.": [],
    }
    texts = [f"{prose(i, 12)}\n{prose(i + 500, 9)}" for i in range(80)]
    texts[: len(notices)] = [f"{text}\n{notice}" for text, notice in zip(texts, notices)]
    found = {r.doc_id: list(r.families) for r in licences.document_licences(frame(spark, texts, 100).unionByName(odd)).collect()}
    wanted = [*notices.values()] + [[]] * (80 - len(notices))
    assert {i: found[100 + i] for i in range(80) if found[100 + i] != wanted[i]} == {}
    assert not any(families for i, families in found.items() if i is None or i < 100)


def test_sampled_shares_meet_targets(spark):
    # Made-up texts: a third are rude, a third full of signs.
    ends = ["", " vile filth", " $$ ## %%"]
    texts = [prose(i, 30) + ends[i % 3] for i in range(600)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, ("good", "toxic", "poor")[i % 3]) for i in range(0, 600, 2)], "doc_id long, label string")
    out = source_mixing.sample_to_targets(docs, labels, {"good": 0.8, "toxic": 0.1, "poor": 0.1})
    words = Counter()
    for row in out.collect():
        words[row.doc_id % 3] += len(row.text.split())
    total = sum(len(text.split()) for text in texts)
    assert out.columns == docs.columns
    assert [words[k] / total for k in range(3)] == pytest.approx([0.8, 0.1, 0.1], abs=0.03)


def test_small_language_has_its_own_band(spark):
    # The small language has signs that the large one never uses.
    texts = [prose(i, 80) for i in range(400)] + [prose(i, 80).replace("a", "7").replace("o", "#") for i in range(900, 925)]
    docs = frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 400, "aa").otherwise("bb"))
    assert all(r.kept for r in quality_rules.quality_report(docs).where("lang = 'bb'").collect())


def _in_another_script(text: str, *firsts: int) -> str:
    """Made-up text: each letter becomes one of those from code point ``firsts``, chosen at random."""
    draw = random.Random(1)
    return "".join(chr(draw.choice(firsts) + ord(c) - ord("a")) if c.isalpha() else c for c in text)


def test_letters_of_any_script_are_told_apart(spark):
    texts = [_in_another_script(prose(i, 80), 0x400) for i in range(60)] + [_in_another_script(prose(99, 80), 0x400, 0x41B)]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    assert all(found[i].kept for i in range(60))
    assert (found[60].base_failed, found[60].kept) == (False, False)


def test_weighted_examples_stand_for_many(spark):
    counts = {("a", "b"): ("one", 3), ("b", "c"): ("two", 5), ("a", "c"): ("two", 1)}
    once = [(list(terms), label, float(n)) for terms, (label, n) in counts.items()]
    examples = spark.createDataFrame(once, "terms array<string>, label string, n double")
    repeated = spark.createDataFrame([row[:2] for row in once for _ in range(int(row[2]))], "terms array<string>, label string")
    rows = spark.createDataFrame([(["a"],), (["b"],), (["c"],)], "terms array<string>")
    found = [TextClassifier(["one", "two"]).fit(e).probabilities(rows).collect() for e in (examples, repeated)]
    assert [r.p[0] for r in found[0]] == pytest.approx([r.p[0] for r in found[1]], abs=1e-3)
