"""Phrases whose words occur together far more often than apart, counted over whole texts.

The counts live in a weighted automaton: a state is a phrase, its weight is how often the phrase
occurs, one arc leads to it from the phrase without its last word, and a link leads on to the phrase
without its first. The automaton is built one word longer a pass. Each shard of the texts sorts its own
phrases and counts them; Spark then unites the shards' automata, adding the weights of equal states.

A phrase can only be frequent if both phrases one word shorter are, so a pass counts just the
phrases that extend two frequent states. That keeps the shuffle near the size of the pairs of words.
Weights of parts are then composed along arcs and links instead of being looked up in the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navbook.llm.key_filter import key_filter, passes
from navbook.session import written
from navbook.llm.words import STEP, Block, mix, word_blocks

LONGEST = 4
SHARD_PHRASES = 1 << 21
NO_LANGUAGE = "und"

# Letters A to Z become small, and every sign that ends a piece of text becomes a line feed.
CUT = 10
BYTES = np.arange(256, dtype=np.uint8)
BYTES[65:91] += 32
BYTES[[*b".,;:!?\n\v\f\r"]] = CUT


def joined_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of a phrase from those of the phrases without its last and without its first word."""
    return mix(left * np.uint64(STEP) + right)


def _word_names(block: Block, languages: np.ndarray) -> np.ndarray:
    """Names of the words; the same word has another name in another language."""
    return mix(block.hashes + np.repeat(languages, np.diff(block.offsets)))


def _continues(block: Block) -> np.ndarray:
    """Whether each word's next word belongs to the same piece of the same text."""
    breaks = np.cumsum(block.data == CUT)[block.starts]
    same = np.zeros(len(breaks), bool)
    same[:-1] = breaks[1:] == breaks[:-1]
    same[block.offsets[1:][block.offsets[1:] > 0] - 1] = False
    return same


def _language_codes(column: pa.Array) -> np.ndarray:
    """A number for each row's language, the same in every task."""
    found = column.dictionary_encode()
    digests = [blake2b(name.encode(), digest_size=8).digest() for name in found.dictionary.to_pylist()]
    return np.frombuffer(b"".join(digests), np.uint64)[np.asarray(found.indices)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Block, np.ndarray]]:
    """(languages of the rows, block, names of its words) of all texts."""
    for batch in batches:
        codes, first = _language_codes(batch["lang"]), 0
        for block in word_blocks(batch["text"], BYTES):
            last = first + len(block.offsets) - 1
            yield batch["lang"].slice(first, last - first), block, _word_names(block, codes[first:last])
            first = last


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different words of each shard: name, language, the word, and how often it occurs."""
    seen: dict[int, list] = {}
    for languages, block, names in _blocks(batches):
        found, example, uses = np.unique(names, return_index=True, return_counts=True)
        data, rows = block.data.tobytes(), block.row_of_word()[example]
        starts, ends = block.starts[example].tolist(), block.ends[example].tolist()
        for k, (name, n) in enumerate(zip(found.tolist(), uses.tolist())):
            if name in seen:
                seen[name][2] += n
            else:
                seen[name] = [languages[int(rows[k])].as_py(), data[starts[k] : ends[k]].decode(), n]
        if len(seen) > SHARD_PHRASES // 16:
            yield _word_rows(seen)
            seen = {}
    if seen:
        yield _word_rows(seen)


def _word_rows(seen: dict[int, list]) -> pa.RecordBatch:
    languages, words, uses = zip(*seen.values())
    names = np.fromiter(seen, np.uint64, len(seen)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(names), pa.array(languages, pa.string()), pa.array(words, pa.string()), pa.array(uses, pa.int64())],
        ["name", "lang", "phrase", "uses"],
    )


def _count_phrases(size: int, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases of ``size`` words both of whose shorter phrases pass the filter, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, found, n = frequent.value, [], 0
        for _, block, names in _blocks(batches):
            follows = within = _continues(block)
            for k in range(2, size):
                names = joined_names(names[:-1], names[1:])
                within = within[:-1] & follows[k - 1 :]
            if len(names) < 2:
                continue
            known = passes(bits, names)
            at = np.flatnonzero(within[: len(names) - 1] & known[:-1] & known[1:])
            found.append((names[at], names[at + 1]))
            n += len(at)
            if n >= SHARD_PHRASES:
                yield _phrase_rows(found)
                found, n = [], 0
        if n:
            yield _phrase_rows(found)

    return count


def _phrase_rows(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    left, right = map(np.concatenate, zip(*found))
    _, example, uses = np.unique(joined_names(left, right), return_index=True, return_counts=True)
    columns = [left[example].view(np.int64), right[example].view(np.int64), uses]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["head", "tail", "uses"])


def _name() -> Callable[[str, str], Column]:
    def name(heads: pa.Array, tails: pa.Array) -> pa.Array:
        head, tail = (np.asarray(c).view(np.uint64) for c in (heads, tails))
        return pa.array(joined_names(head, tail).view(np.int64))

    name.__annotations__ = {"heads": pa.Array, "tails": pa.Array, "return": pa.Array}
    return F.arrow_udf(name, "long")


def _longer(states: DataFrame, counted: DataFrame) -> DataFrame:
    """States one word longer: text, and the weights of all their first and last parts."""
    head = states.select(F.col("name").alias("head"), "lang", "phrase", "heads")
    tail = states.select(F.col("name").alias("tail"), F.col("phrase").alias("_end"), "tails")
    both = counted.join(head, "head").join(tail, "tail")
    return both.select(
        _name()("head", "tail").alias("name"), "head", "tail", "uses", "lang",
        F.concat_ws(" ", "phrase", F.substring_index("_end", " ", -1)).alias("phrase"),
        F.concat("heads", F.array("uses")).alias("heads"), F.concat(F.array("uses"), "tails").alias("tails"),
    )


def _weakest_cut() -> Column:
    """(score, k, l, r) of the cut into the first k words and the rest that has the lowest score."""
    return F.expr("""
        array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
            'score', 2000000BD * CAST(uses AS DECIMAL(19, 0))
                DIV (CAST(heads[k - 1] AS DECIMAL(19, 0)) + CAST(tails[k] AS DECIMAL(19, 0))),
            'k', k, 'l', heads[k - 1], 'r', tails[k])))
    """)


def collocations(docs: DataFrame, min_uses: int = 30, top: int = 2000, absorbed_at: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language, best first.

    Texts are cut at punctuation and line ends; phrases don't cross a cut, and A to Z count as small
    letters. A phrase that occurs ``a`` times, at least ``min_uses``, is cut in two wherever it has the
    lowest score, 2,000,000 a / (l + r), for parts that occur ``l`` and ``r`` times. A phrase is left out if
    a longer one around it has ``absorbed_at`` percent of its uses. ``n`` is the number of words of the language.

    A NULL language is ``und``, a NULL text is empty, repeated rows count each, equal phrases are
    ordered by their bytes, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = texts.mapInArrow(_count_words, "name long, lang string, phrase string, uses long")
    words = written(words.groupBy("name", "lang", "phrase").agg(F.sum("uses").alias("uses")), "words")
    weight = F.array("uses")
    states = words.where(F.col("uses") >= min_uses).withColumns({"heads": weight, "tails": weight})
    levels = []
    for size in range(2, LONGEST + 1):
        counted = texts.mapInArrow(_count_phrases(size, key_filter(states, "name")), "head long, tail long, uses long")
        counted = counted.groupBy("head", "tail").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= min_uses)
        states = written(_longer(states, counted), f"phrases-{size}")
        levels.append(states)
    # Each phrase in a longer one is also in one that is a single word longer and at least as frequent.
    around = [
        level.select(F.explode(F.array("head", "tail")).alias("name"), "uses").groupBy("name").agg(F.max("uses").alias("_around"))
        for level in levels[1:]
    ]
    kept = [
        level.join(longer, "name", "left").where(F.coalesce(100 * F.col("_around") < absorbed_at * F.col("uses"), F.lit(True)))
        for level, longer in zip(levels, around)
    ]
    found = reduce(DataFrame.unionByName, [level.select("lang", "phrase", "uses", _weakest_cut().alias("_cut")) for level in [*kept, levels[-1]]])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (
        found.select("lang", "phrase", F.col("uses").alias("a"), "_cut.l", "_cut.r", F.col("_cut.score").cast("long").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    )
    total = words.groupBy("lang").agg(F.sum("uses").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
