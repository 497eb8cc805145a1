"""Quality rules for web text: repetition counts and n-gram perplexity bands.

A document is rejected when it is too short, repeats itself, or when a language
model of the corpus finds it far more or far less predictable than other
documents of its language.

The model is an interpolated Kneser-Ney model with three discounts (modified
Kneser-Ney) over runs of four bytes. Every byte is a symbol of its own, so capitals,
signs, digits and the letters of any script are told apart. Spark counts the n-grams
over all documents, and each has its own entry in the model: a sorted array of codes
with their surprise, eight bytes an n-gram, which every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navbook.session import written
from navbook.llm.words import BLOCK_BYTES, IS_SPACE, Block, by_row, byte_rows, covered, window_hashes, word_blocks

ORDER = 4
SYMBOLS = 256
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# A text of n symbols is usual when its mean surprise is within
# BAND_RANGES interquartile ranges (at least MIN_BAND bits) plus
# NOISE / sqrt(n) bits of its language's median: short texts vary more.
BAND_RANGES = 2.0
MIN_BAND = 0.05
NOISE = 4.0
# A language with fewer different texts has no band, and its documents only the base rules.
MIN_TEXTS = 20

IS_SIGN = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
IS_CHARACTER = (np.arange(256) < 128) | (np.arange(256) >= 192)


def gram_codes(data: np.ndarray) -> np.ndarray:
    """Code of the n-gram that starts at each byte: its bytes as one number."""
    codes = np.zeros(max(0, len(data) - ORDER + 1), np.uint32)
    for j in range(ORDER):
        codes = codes * np.uint32(SYMBOLS) + data[j : j + len(codes)]
    return codes


def _inside_rows(bounds: np.ndarray, n: int) -> np.ndarray:
    """Mask of the n-grams that do not run over the end of their row."""
    inside = np.ones(n, bool)
    for j in range(1, ORDER):
        ends = bounds[1:] - j
        inside[ends[(ends >= 0) & (ends < n)]] = False
    return inside


def _united(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes and their counts, from several such pairs that may share codes."""
    codes, n = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(codes)
    codes, n = codes[order], n[order]
    first = np.flatnonzero(np.diff(codes, prepend=codes[:1] + 1))
    return codes[first], np.add.reduceat(n, first) if len(first) else n


def count_grams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each symbol n-gram occurs in all texts: (gram, n).

    Texts are read BLOCK_BYTES at a time, so a very long one takes no more memory.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.empty(0, np.uint32), np.empty(0, np.int64))]
        for batch in batches:
            data, bounds = byte_rows(batch.column(0))
            for at in range(int(bounds[0]), int(bounds[-1]), BLOCK_BYTES):
                codes = gram_codes(data[at : min(at + BLOCK_BYTES + ORDER - 1, int(bounds[-1]))])
                parts.append(np.unique(codes[_inside_rows(bounds - at, len(codes))], return_counts=True))
                # Counts are united when the new ones are as many as the old.
                if sum(len(codes) for codes, _ in parts[1:]) > max(len(parts[0][0]), BLOCK_BYTES):
                    parts = [_united(parts)]
        codes, n = _united(parts)
        yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(n)], ["gram", "n"])

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "gram long, n long")
    return parts.groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """All n-grams of a corpus: sorted codes, and bits of surprise at the last byte."""

    codes: np.ndarray
    bits: np.ndarray


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discount of a count of 0, 1, 2 and 3 or more (Chen and Goodman's estimates)."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    found = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


def _chances(codes: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Chance of the last byte of each n-gram after the bytes before it.

    Shorter n-grams are weighted by how many different bytes precede them.
    """
    if order == 0:
        return np.full(len(codes), 1 / SYMBOLS)
    shorter, place, preceding = np.unique(codes % SYMBOLS ** (order - 1), return_inverse=True, return_counts=True)
    lower = _chances(shorter, preceding, order - 1)[place]
    _, first, context = np.unique(codes // SYMBOLS, return_index=True, return_inverse=True)
    discount = _discounts(counts)[np.minimum(counts, 3)]
    total, left = np.add.reduceat(counts, first), np.add.reduceat(discount, first)
    return (counts - discount + left[context] * lower) / total[context]


def train(counts: DataFrame) -> Model:
    """The model of all n-grams that ``count_grams`` found."""
    rows = counts.toArrow()
    codes, n = (np.asarray(rows.column(name)) for name in ("gram", "n"))
    order = np.argsort(codes)
    codes = codes[order]
    bits = -np.log2(_chances(codes, n[order], ORDER)) if len(codes) else np.empty(0)
    return Model(codes.astype(np.uint32), bits.astype(np.float32))


def surprise(model: Model, codes: np.ndarray) -> np.ndarray:
    """Bits of surprise at the last byte of each n-gram; one that no counted text has could be any byte."""
    if not len(model.codes):
        return np.full(len(codes), np.log2(SYMBOLS))
    wanted, back = np.unique(codes, return_inverse=True)
    place = np.minimum(np.searchsorted(model.codes, wanted), len(model.codes) - 1)
    return np.where(model.codes[place] == wanted, model.bits[place], np.log2(SYMBOLS))[back]


def _repeated_words(block: Block) -> np.ndarray:
    """Per row, the words inside a window of five that occurs twice or more in the row."""
    hashes, starts = window_hashes(block, REPEAT_WINDOW)
    row = block.row_of_word()
    keys = by_row(hashes, row[starts])
    ordered = np.sort(keys)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return np.zeros(len(block.offsets) - 1, np.int64)
    words = covered(starts[np.isin(keys, repeated)], REPEAT_WINDOW, len(row))
    return np.bincount(row[words], minlength=len(block.offsets) - 1)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return np.diff(sums[bounds])


METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_grams long, bits double"


def text_metrics(model: Model):
    """A function of a text column: its counts, number of n-grams and mean surprise in bits."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def measure(texts: pa.Array) -> pa.Array:
        found: list[list[np.ndarray]] = []
        for block in word_blocks(texts):
            data, bounds = block.data, block.bounds
            codes = gram_codes(data)
            inside = _inside_rows(bounds, len(codes))
            bits = np.concatenate([[0.0], np.cumsum(np.where(inside, surprise(shared.value, codes), 0.0))])
            limits = np.minimum(bounds, len(codes))
            grams = np.maximum(np.diff(bounds) - ORDER + 1, 0)
            found.append([
                np.diff(block.offsets),
                _per_row(IS_CHARACTER[data] & ~IS_SPACE[data], bounds),
                _per_row(IS_SIGN[data], bounds),
                _repeated_words(block),
                grams,
                np.diff(bits[limits]) / np.maximum(grams, 1),
            ])
        columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
        if not columns:
            columns = [pa.array([], pa.int64())] * 5 + [pa.array([], pa.float64())]
        lines = pa.array([_repeated_lines(text.as_py()) for text in texts], pa.int64())
        columns.insert(3, lines)
        return pa.StructArray.from_arrays(columns, [part.split()[0] for part in METRICS.split(", ")])

    measure.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Not deterministic, to Spark: otherwise each use of a metric would measure the text again.
    return F.arrow_udf(measure, METRICS).asNondeterministic()


def base_failed(metrics: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (metrics.n_words < MIN_WORDS) | (
        100 * metrics.n_repeat_words > MAX_REPEATED_PERCENT * metrics.n_words
    )


def language_bands(scored: DataFrame) -> DataFrame:
    """Usual surprise per language: (band_lang, middle, reach).

    ``scored`` has columns ``lang`` and ``metrics``. Documents that the base
    rules reject do not count, and copies of a text count once, so a large group
    of copies cannot narrow its language's band. Documents without a language
    count as one language of their own.
    """
    texts = scored.where(~base_failed(F.col("metrics"))).select(
        F.col("lang").alias("band_lang"), F.col("metrics.bits").alias("bits"), F.col("metrics.n_grams").alias("n_grams")
    ).distinct()
    quartiles = F.percentile_approx("bits", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000)
    bands = texts.groupBy("band_lang").agg(quartiles.alias("q"), F.count("*").alias("n")).where(F.col("n") >= MIN_TEXTS)
    reach = F.greatest(F.lit(MIN_BAND), BAND_RANGES * (F.col("q")[2] - F.col("q")[0]))
    # Written, so that Spark knows how large the table is before it joins documents to it.
    return written(bands.select("band_lang", F.col("q")[1].alias("middle"), reach.alias("reach")), "bands")


def judge(scored: DataFrame, bands: DataFrame) -> DataFrame:
    """``scored`` with two more columns, ``base_failed`` and ``kept``.

    ``kept`` is false for documents that the base rules reject or whose surprise
    lies outside their language's band.
    """
    bits, n = F.col("metrics.bits"), F.greatest(F.col("metrics.n_grams"), F.lit(1))
    usual = F.abs(bits - F.col("middle")) <= F.col("reach") + NOISE / F.sqrt(n)
    failed = base_failed(F.col("metrics"))
    judged = scored.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    return judged.select(*scored.columns, failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(True))).alias("kept"))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, lang, metrics, base_failed and kept.

    A NULL text counts as empty and fails the base rules; repeated rows are
    judged alike, and other columns of ``docs`` are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    measure = text_metrics(train(count_grams(texts)))
    scored = written(texts.select("doc_id", "lang", measure("text").alias("metrics")), "quality")
    return judge(scored, language_bands(scored))


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs``, with all their columns, that the quality rules keep.

    Texts are measured twice, once for the bands and once for the verdicts, which
    is cheaper than shuffling them to join the verdicts.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    measure = text_metrics(train(count_grams(rows)))
    bands = language_bands(written(rows.select("lang", measure("text").alias("metrics")), "quality"))
    return judge(rows.withColumn("metrics", measure("text")), bands).where("kept").select("row.*")
