"""Word hashing agrees with the definition of a word and of a run of words."""

import re
from collections import defaultdict

import pyarrow as pa

from navbook.llm.words import window_hashes, word_blocks
from tests.llm.conftest import prose

GAP = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_and_windows_of_all_rows(odd_texts):
    texts = [t[1] if isinstance(t, tuple) else t for t in odd_texts] + [prose(i, i) for i in range(40)]
    by_hash, by_words, counts = defaultdict(set), defaultdict(set), []
    rows = iter(texts)
    for block in word_blocks(pa.array(texts)):
        hashes, starts = window_hashes(block, 3)
        words = []
        for n in block.offsets[1:] - block.offsets[:-1]:
            words += GAP.findall(next(rows) or "")
            counts.append(int(n))
        for h, at in zip(hashes, starts):
            run = tuple(words[at : at + 3])
            by_hash[h].add(run)
            by_words[run].add(h)
    assert counts == [len(GAP.findall(t or "")) for t in texts]
    assert all(len(x) == 1 for x in (*by_hash.values(), *by_words.values()))
    expected = {tuple(w[i : i + 3]) for t in texts for w in [GAP.findall(t or "")] for i in range(len(w) - 2)}
    assert set(by_words) == expected
