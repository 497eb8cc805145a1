"""Removal of passages that an earlier document already has.

Every run of WINDOW words that also occurs in a document with a smaller id is removed;
the first document keeps it. Comparing all runs of a corpus would shuffle several times
its size, so the work narrows first:

1. Each run is represented by its anchor, the run of ANCHOR words inside it with the
   smallest hash. Equal runs have equal anchors, and neighbouring runs mostly share
   one, so a document has about one anchor for five words.
2. Only runs whose anchor occurs in two or more documents are compared, by hash.

Equal hashes are found by sorting, in ranges that also split a passage which a third of
all documents share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navbook.session import written
from navbook.llm.words import (
    Block, by_row, covered, distinct_by_row, hash_lists, rolling, row_lists, window_starts, word_blocks,
)

WINDOW = 13
ANCHOR = 5


def _windows(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, row, anchor) of every run of WINDOW words within a row."""
    starts = window_starts(block, WINDOW)
    runs = rolling(block.hashes, ANCHOR)
    anchors = runs[starts]
    for j in range(1, WINDOW - ANCHOR + 1):
        anchors = np.minimum(anchors, runs[starts + j])
    return starts, block.row_of_word()[starts], anchors


def text_anchors(texts: pa.Array) -> pa.Array:
    """Distinct anchors of each text."""
    parts = []
    for block in word_blocks(texts):
        _, rows, anchors = _windows(block)
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (anchors[1:] != anchors[:-1])
        parts.append(distinct_by_row(rows[new], anchors[new], len(block.bounds) - 1))
    return hash_lists(parts)


def anchored_windows(texts: pa.Array, anchors: pa.Array) -> pa.Array:
    """Distinct hashes of each text's windows whose anchor is in the row's list."""
    bounds, wanted = row_lists(anchors)
    parts, first = [], 0
    for block in word_blocks(texts):
        n = len(block.bounds) - 1
        starts, rows, own = _windows(block)
        lengths = np.diff(bounds[first : first + n + 1])
        listed = wanted[bounds[first] : bounds[first + n]]
        hit = np.isin(by_row(own, rows), by_row(listed, np.repeat(np.arange(n), lengths)))
        parts.append(distinct_by_row(rows[hit], rolling(block.hashes, WINDOW)[starts[hit]], n))
        first += n
    return hash_lists(parts)


KEPT = "n_words long, n_removed long, kept string"


def remove_windows(texts: pa.Array, windows: pa.Array) -> pa.Array:
    """Each text without the words that the listed windows cover, joined by one space."""
    bounds, listed = row_lists(windows)
    kept, n_words, n_removed, first = [], [], [], 0
    values = texts.fill_null("").cast(pa.binary())
    for block in word_blocks(texts):
        n = len(block.bounds) - 1
        part = listed[bounds[first] : bounds[first + n]]
        gone = np.zeros(len(block.hashes), bool)
        if len(part):
            starts = window_starts(block, WINDOW)
            own = by_row(rolling(block.hashes, WINDOW)[starts], block.row_of_word()[starts])
            rows = np.repeat(np.arange(n), np.diff(bounds[first : first + n + 1]))
            gone = covered(starts[np.isin(own, by_row(part, rows))], WINDOW, len(gone))
        for r in range(n):
            # bytes.split cuts at the same six characters as the word hashes.
            words = values[first + r].as_py().split()
            mask = gone[block.offsets[r] : block.offsets[r + 1]]
            removed = int(mask.sum())
            kept.append(b" ".join(compress(words, ~mask) if removed else words))
            n_words.append(len(words))
            n_removed.append(removed)
        first += n
    columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept"])


def mark_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (hash, doc_id) of hashes that several ids have, from rows sorted by both.

    ``later`` tells all ids but the first. The first and last hash may continue in the
    neighbouring partitions; their rows are marked as ``edge`` and not yet decided.
    """
    opening = current = None
    first_doc, told = 0, False
    for batch in batches:
        hashes, docs = (np.asarray(column) for column in batch.columns)
        if not len(hashes):
            continue
        opening = hashes[0] if opening is None else opening
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))
        firsts, open_runs = docs[starts], np.ones(len(starts), bool)
        if hashes[0] == current:
            firsts[0], open_runs[0] = first_doc, not told
        later = docs > firsts[run]
        repeated = np.bincount(run[later], minlength=len(starts)) > 0
        tell = repeated & open_runs
        edge = hashes == opening
        out = later | edge
        yield _marks(hashes[out], docs[out], later[out], edge[out])
        yield _marks(hashes[starts[tell]], firsts[tell], np.zeros(tell.sum(), bool), hashes[starts[tell]] == opening)
        current, first_doc, told = hashes[-1], firsts[-1], bool(repeated[-1] or not open_runs[-1])
    if current is not None:
        yield _marks(np.array([current]), np.array([first_doc]), np.array([False]), np.array([True]))


def _marks(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "doc_id", "later", "edge"])


def _repeats(found: DataFrame) -> DataFrame:
    """(hash, doc_id, later) of the hashes in rows (hash, doc_id) that two or more ids have.

    One sort by ranges of hash and id brings equal hashes together and still spreads a
    hash that many documents share; only hashes at the ends of a range, two per range
    at most, are counted across ranges.
    """
    parts = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = found.select("hash", "doc_id").repartitionByRange(parts, "hash", "doc_id").sortWithinPartitions("hash", "doc_id")
    marked = ordered.mapInArrow(mark_repeats, "hash long, doc_id long, later boolean, edge boolean")
    edges = marked.where("edge")
    ends = edges.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    decided = edges.join(F.broadcast(ends), "hash").select("hash", "doc_id", (F.col("doc_id") > F.col("first")).alias("later"))
    return marked.where("not edge").select("hash", "doc_id", "later").unionByName(decided)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_words, n_removed, kept).

    ``kept`` has the words that stay, joined by one space. Runs are judged on the
    input: a passage counts as present in a document that loses it too. NULL texts
    are empty; rows without an id, or with the same id, lose nothing to each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    hashes = "array<long>"
    anchors = texts.select("doc_id", F.explode(F.arrow_udf(text_anchors, hashes)("text")).alias("hash"))
    shared = _repeats(anchors.where("doc_id is not null")).groupBy("doc_id").agg(F.collect_set("hash").alias("anchors"))
    shared = written(shared, "anchors")
    # Both joins below read the texts in this partitioning, which Spark shuffles once.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = texts.repartition(parts, "doc_id")
    windows = placed.join(shared, "doc_id").select(
        "doc_id", F.explode(F.arrow_udf(anchored_windows, hashes)("text", "anchors")).alias("hash")
    )
    repeated = _repeats(windows).where("later").groupBy("doc_id").agg(F.collect_set("hash").alias("windows"))
    kept = placed.join(repeated, "doc_id", "left").withColumn("kept", F.arrow_udf(remove_windows, KEPT)("text", "windows"))
    return kept.select("doc_id", "kept.*")
