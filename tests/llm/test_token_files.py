"""Token files against encoding each text on its own, and exact round trips. All texts are made up."""

import os

import numpy as np
import pytest

from navbook.llm import token_files as tf
from tests.llm.conftest import SCHEMA, frame, prose


@pytest.fixture(scope="module")
def vocabulary():
    return tf.word_ids(tf.default_word_vocabulary())


def plain_ids(vocabulary, text):
    return [*vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids, tf.END_ID]


def test_files_hold_all_texts_in_order(spark, odd_texts, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(tf, "BLOCK_TOKENS", 500)
    signs = ["Yes. NO? a.. b! it's I'LL", "a\0b \0 <|endoftext|>c", "é. É́ ̸= ≠ 中文 字", "x y", "Σας ΣΑΣ"]
    docs = frame(spark, [*odd_texts, *signs, *(prose(i, 40) for i in range(60))]).repartition(5)
    path = os.path.join(tmp_path, "files")
    tf.write_token_files(docs, path)
    found = tf.read_token_files(spark, path).collect()
    found.sort(key=lambda r: r.start)
    numbers = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert numbers == sorted(numbers)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert [r.start for r in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    expected = [(-1 if r.doc_id is None else r.doc_id, plain_ids(vocabulary, r.text)) for r in docs.collect()]
    assert sorted(zip(numbers, ids)) == sorted(expected)

    row = max(spark.read.parquet(path).collect(), key=lambda r: r.n_tokens).asDict()
    whole = tf.tokens_between(row, 0, row["n_tokens"])
    assert len(row["symbols"]) < 2 * row["n_tokens"]
    for start in (0, 1, 77, row["n_tokens"] - 5):
        assert (tf.tokens_between(row, start, start + 5) == whole[start : start + 5]).all()


@pytest.mark.parametrize("ids", [[], [7], [7] * 1000, [1, 2, 3] * 400 + [5], list(range(300)) * 9])
def test_compression_is_exact(ids):
    ids = np.array(ids, np.uint16)
    symbols, rules = tf.compress(ids, 1000)
    assert (tf.expand(symbols, rules, 1000) == ids).all()
    lengths = np.concatenate([np.ones(1000, np.int64), tf.rule_lengths(rules, 1000)])
    assert lengths[symbols].sum() == len(ids)
    if len(ids) >= 1000:
        assert len(symbols) < len(ids) / 2


def test_empty_table(spark, tmp_path):
    path = os.path.join(tmp_path, "none")
    tf.write_token_files(spark.createDataFrame([], SCHEMA), path)
    assert tf.read_token_files(spark, path).count() == 0
