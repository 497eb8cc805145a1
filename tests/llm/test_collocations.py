"""Collocations against counting every phrase in plain Python. All texts are made up."""

import random
import re
from collections import Counter

from navbook.llm import collocations as c
from tests.llm.conftest import SCHEMA


def plain_collocations(rows, min_uses, top, absorbed_at=80):
    """What ``collocations`` returns for (lang, text) rows, as a set of tuples."""
    uses, n_words = Counter(), Counter()
    small = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(small)):
            words = re.findall("[^ \t]+", piece)
            n_words[lang or "und"] += len(words)
            for size in range(1, 5):
                uses.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    often = {p: a for p, a in uses.items() if a >= min_uses and len(p) > 2}
    absorbed = set()
    for (lang, *words), a in often.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                inner = (lang, *words[i:j])
                if j - i < len(words) and 100 * a >= absorbed_at * uses[inner]:
                    absorbed.add(inner)
    best = {}
    for (lang, *words), a in often.items():
        if (lang, *words) in absorbed:
            continue
        cuts = [(uses[lang, *words[:k]], uses[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        best.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, i, phrase.decode(), -a, left, right, n_words[lang], -score)
        for lang, found in best.items() for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


def documents(spark, rows):
    return spark.createDataFrame([(1, text, lang, "web", 1, "x", "y", "z") for lang, text in rows], SCHEMA)


def test_same_as_counting_every_phrase(spark, monkeypatch):
    draw = random.Random(4)
    words = ["New", "york", "city", "of", "the", "Ünder", "a", "a", "x-ray"]
    rows = [
        (draw.choice(["en", "en", None, "de"]), "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(60)))
        for _ in range(150)
    ]
    rows += [("en", None), ("en", ""), (None, " \n. "), ("fr", "y" * 40_000), ("fr", "tick tock " * 5_000), rows[0], rows[0]]
    docs = documents(spark, rows).repartition(3).cache()
    for size, top in ((1 << 21, 2000), (64, 7)):
        monkeypatch.setattr(c, "SHARD_PHRASES", size)
        found = {tuple(r) for r in c.collocations(docs, 12, top).collect()}
        assert found == plain_collocations(rows, 12, top)


def test_products_beyond_64_bits(spark):
    state = spark.createDataFrame([(9 * 10**15, [9 * 10**15 + 1, 0], [0, 9 * 10**15 + 2])], "uses long, heads array<long>, tails array<long>")
    [row] = state.select(c._weakest_cut().alias("cut")).collect()
    assert row.cut.score == 2_000_000 * 9 * 10**15 // (18 * 10**15 + 3)


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
