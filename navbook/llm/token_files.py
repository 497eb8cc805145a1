"""Token-id files: whole texts as ids, in document order, small and readable from any token on.

Training reads ids, not texts, so a corpus is tokenised once and stored. Each row of a file is a block
of documents, compressed by Re-Pair: the most frequent pairs of neighbouring ids are replaced by new
ids, again and again, until that no longer shortens the block. The block keeps its rules and how many
tokens each new id stands for, so a reader finds token n without expanding what comes before it.

Ids take 16 bits: those the vocabulary leaves free name the rules of a block.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from navbook.llm.words import Block, byte_rows, word_blocks

END_ID = 2
BLOCK_TOKENS = 1 << 20
SLICE_BYTES = 1 << 22
MIN_USES = 8  # A rule takes as much room as four of its uses save.
MIN_GAIN = 0.03  # Another round must shorten the block by this share.
SYMBOLS = 1 << 16
SLOTS = 1 << 20
MOST_IDS = 60_000  # Ids a vocabulary may have, so that at least 5,000 are left for rules.
MARK = "\0"
WORDS_A_CALL = 1_000
SIGNS = ".,;:!?"
SIGN = re.compile(f"[{SIGNS}]")
PLAIN = re.compile(f"[A-Za-z]+[{SIGNS}]?")


def default_word_vocabulary() -> str:
    """The 49k word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds:
    """Ids of texts by a vocabulary that never joins characters across white space.

    Each different word is encoded once and remembered, which gives the same ids as encoding the
    texts, many times faster. ``known`` has the sorted hashes of the remembered words, and the ids of
    word ``i`` are ``ids[first[i] : first[i] + length[i]]``.
    """

    REMEMBERED = 2_000_000

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        if self.size > MOST_IDS:
            raise ValueError(f"{path} has {self.size} ids, which leaves too few of 16 bits for rules")
        [self.mark] = self._ids(MARK)
        # The model alone, for words that need neither normalising nor splitting.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        self.ends_word = np.zeros(SYMBOLS, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint16)
        self.first = self.length = np.empty(0, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each word) of PLAIN words."""
        texts = [" ".join(words[k : k + WORDS_A_CALL]).lower() for k in range(0, len(words), WORDS_A_CALL)]
        spaced = [SIGN.sub(r" \g<0>", text) for text in texts]
        found = self.plain.encode_batch_fast(spaced, add_special_tokens=False)
        ids = np.concatenate([np.array(text.ids, np.uint16) for text in found])
        parts = np.fromiter((1 + (word[-1] in SIGNS) for word in words), np.int64, len(words))
        return ids, np.diff(np.flatnonzero(self.ends_word[ids])[np.cumsum(parts) - 1], prepend=-1)

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each word), many words a call, with a mark after each."""
        # A word that has the mark itself would seem to end early, so it gets its ids on its own.
        marked = {i: self._ids(word) for i, word in enumerate(words) if MARK in word}
        texts = [
            f" {MARK} ".join("" if i in marked else word for i, word in enumerate(words[k : k + WORDS_A_CALL], k))
            for k in range(0, len(words), WORDS_A_CALL)
        ]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array([*text.ids, self.mark], np.uint16) for text in found])
        lengths = np.diff(np.flatnonzero(ids == self.mark), prepend=-1) - 1
        ids = ids[ids != self.mark]
        for i, own in marked.items():
            ids = np.insert(ids, lengths[:i].sum(), own)
            lengths[i] = len(own)
        return ids.astype(np.uint16), lengths

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = np.fromiter((PLAIN.fullmatch(word) is not None for word in words), bool, len(words))
        first, length = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        for group, encode in ((plain, self._encode_plain), (~plain, self._encode_any)):
            if group.any():
                ids, length[group] = encode(list(itertools.compress(words, group)))
                first[group] = np.cumsum(length[group]) - length[group] + len(self.ids)
                self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first, self.length = np.insert(self.first, at, first), np.insert(self.length, at, length)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each followed by END_ID; number of ids of each text)."""
        blocks = list(word_blocks(texts))
        all_hashes = np.concatenate([block.hashes for block in blocks])
        hashes, example, which = np.unique(all_hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.REMEMBERED:
            self._forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any():
            order = np.argsort(example[new])
            self._learn(hashes[new], _words_at(blocks, example[new][order], order))
        at = np.searchsorted(self.known, hashes)
        first, length = self.first[at], self.length[at]
        n_words = np.concatenate([np.diff(block.offsets) for block in blocks])
        # The end mark counts as one more word, after the last of every text.
        after = np.cumsum(n_words)
        taken = np.insert(length[which], after, 1)
        total = np.concatenate([[0], np.cumsum(taken)])
        place = np.insert(first[which], after, len(self.ids)) - total[:-1]
        ids = np.append(self.ids, np.uint16(END_ID))[np.repeat(place, taken) + np.arange(total[-1])]
        return ids, np.diff(total[after + np.arange(1, len(after) + 1)], prepend=0)


def _words_at(blocks: list[Block], wanted: np.ndarray, order: np.ndarray) -> list[str]:
    """The words with these ascending numbers over all blocks; item ``order[i]`` is word ``wanted[i]``."""
    words: list[str] = [""] * len(wanted)
    before = begin = 0
    for block in blocks:
        data = block.data.tobytes()
        end = int(np.searchsorted(wanted, before + len(block.hashes)))
        own = wanted[begin:end] - before
        for i, a, b in zip(order[begin:end].tolist(), block.starts[own].tolist(), block.ends[own].tolist()):
            words[i] = data[a:b].decode()
        before, begin = before + len(block.hashes), end
    return words


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(12)


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, rules): symbol ``first_rule + i`` stands for the pair of symbols ``rules[i]``.

    A round replaces all pairs that occur MIN_USES times or more. Where two of them overlap, the more
    frequent one wins, and of equal ones the first.
    """
    symbols, rules = ids.astype(np.uint16), np.empty((0, 2), np.uint16)
    while len(symbols) > 1:
        pairs = symbols[:-1].astype(np.uint32) << 16 | symbols[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        uses = np.diff(starts, append=len(ordered))
        often = np.flatnonzero(uses >= MIN_USES)
        # A round takes a quarter of the free ids, so that rules of rules get some too.
        free = SYMBOLS - first_rule - len(rules)
        often = np.sort(often[np.argsort(-uses[often], kind="stable")[: max(free // 4, min(free, 256))]])
        if not len(often):
            break
        chosen = ordered[starts[often]]
        order = np.empty(len(often) + 1, np.int32)
        # Pairs with equal uses take turns at random, or a chain of them would wait for its last one.
        order[np.lexsort((_slot(chosen), uses[often]))] = np.arange(1, len(often) + 1)
        order[-1] = 0
        # A table of slots finds a position's pair; where two pairs claim a slot, one waits for the next round.
        table = np.zeros(SLOTS, np.int32)
        table[_slot(chosen)] = np.arange(len(chosen))
        at = table[_slot(pairs)]
        at[chosen[at] != pairs] = len(chosen)
        weight = order[at]
        place = np.arange(len(weight))
        repeat = np.diff(weight, prepend=-1) == 0
        # In a run of one id, every other pair: the distance from the run's start is even.
        even = (place - np.maximum.accumulate(np.where(repeat, 0, place))) % 2 == 0
        before, after = np.roll(weight, 1), np.roll(weight, -1)
        before[0] = after[-1] = 0
        replaced = np.flatnonzero((weight > 0) & even & (weight >= before) & (weight >= after))
        if len(replaced) < MIN_GAIN * len(symbols):
            break
        used, names = np.unique(at[replaced], return_inverse=True)
        symbols[replaced] = first_rule + len(rules) + names
        kept = np.ones(len(symbols), bool)
        kept[replaced + 1] = False
        symbols = symbols[kept]
        rules = np.concatenate([rules, np.stack([chosen[used] >> 16, chosen[used] & 0xFFFF], 1).astype(np.uint16)])
    return symbols, rules


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    while (pair := symbols >= first_rule).any():
        at = np.flatnonzero(pair)
        left, right = rules[symbols[at].astype(np.int64) - first_rule].T
        symbols = np.repeat(symbols, 1 + pair)
        at += np.arange(len(at))
        symbols[at], symbols[at + 1] = left, right
    return symbols


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many tokens each rule stands for."""
    lengths = np.ones(first_rule + len(rules), np.int64)
    done = 0
    while done < len(rules):
        # Rules up to the first that uses one not measured yet.
        ahead = (rules[done:] >= first_rule + done).any(1)
        stop = done + int(ahead.argmax()) if ahead.any() else len(rules)
        lengths[first_rule + done : first_rule + stop] = lengths[rules[done:stop]].sum(1)
        done = stop
    return lengths[first_rule:]


def tokens_between(row: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that hold them."""
    symbols = np.frombuffer(row["symbols"], "<u2")
    first_rule = row["first_rule"]
    lengths = np.concatenate([np.ones(first_rule, np.int64), np.frombuffer(row["lengths"], "<u4")])
    ends = np.cumsum(lengths[symbols])
    first, last = np.searchsorted(ends, [start, stop - 1], "right")
    begins = ends[first] - lengths[symbols[first]]
    ids = expand(symbols[first : last + 1], _rules(row["rules"]), first_rule)
    return ids[start - begins : stop - begins]


def _rules(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, "<u2").reshape(-1, 2)


FILE = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("first_rule", pa.int32()), ("rules", pa.binary()),
    ("lengths", pa.binary()), ("symbols", pa.binary()),
])
FILE_SQL = (
    "part int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, first_rule int, "
    "rules binary, lengths binary, symbols binary"
)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about SLICE_BYTES of text each."""
    _, bounds = byte_rows(batch["text"])
    first = 0
    while first < len(batch):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right"))
        yield batch.slice(first, last - first)
        first = last


def _file_rows(vocabulary: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(vocabulary)
        start, part, waiting, size = 0, 0, [], 0

        def row() -> pa.RecordBatch:
            doc_ids, ids, counts = (np.concatenate(parts) for parts in zip(*waiting))
            symbols, rules = compress(ids, encoder.size)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([start]), pa.array([len(ids)]),
                pa.array([pa.array(doc_ids, pa.int64(), from_pandas=True)], pa.list_(pa.int64())),
                pa.array([counts], pa.list_(pa.int64())), pa.array([encoder.size], pa.int32()),
                pa.array([rules.astype("<u2").tobytes()]),
                pa.array([rule_lengths(rules, encoder.size).astype("<u4").tobytes()]),
                pa.array([symbols.astype("<u2").tobytes()]),
            ], schema=FILE)

        for batch in batches:
            part = batch["part"][0].as_py()
            for texts in _slices(batch):
                ids, counts = encoder.encode(texts["text"])
                waiting.append((np.array(texts["doc_id"].to_pylist(), object), ids, counts))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield row()
                    start, waiting, size = start + size, [], 0
        if waiting:
            yield row()

    return write


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenise whole texts and write them under ``path``, a new folder, in ascending order of ids.

    Every document ends with END_ID. A NULL text is a document of just that mark; documents without an id
    come first; those with equal ids are ordered by their text's hash, and repeated rows are written
    each. An empty table gives a folder without blocks. ``vocabulary`` must split texts at white space.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.asc_nulls_first("doc_id"), F.asc("_tie")]
    rows = (
        texts.withColumn("_tie", F.xxhash64("text")).repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    rows.mapInArrow(_file_rows(vocabulary or default_word_vocabulary()), FILE_SQL).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = expand(np.frombuffer(row["symbols"], "<u2"), _rules(row["rules"]), row["first_rule"])
            ends = np.cumsum(row["doc_tokens"])
            data = pa.py_buffer(ids.astype("<u4"))
            bounds = pa.array(np.concatenate([[0], ends]) * 4, pa.int64())
            stored = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, bounds.buffers()[1], data])
            starts = row["start"] + np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), stored.cast(pa.binary())],
                ["doc_id", "start", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (tokens before it) and ``ids``.

    ``ids`` are unsigned 32-bit integers, least significant byte first.
    """
    blocks = spark.read.schema(FILE_SQL).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per file, so few whatever the size of the corpus.
    placed = blocks.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("_before"))
    stored = placed.select("start", "doc_ids", "doc_tokens", "first_rule", "rules", "symbols")
    return stored.mapInArrow(_documents, "doc_id long, start long, ids binary")
