"""Similarity join of documents by the Jaccard index of their word n-grams.

Finds documents whose sets of five-word shingles have a Jaccard index of 0.8 or more,
by chosen paths (Christiani and Pagh, 2017): all sets start in one bucket, and every
bucket is split by a sampled token, for each set the token of its own that a random
order puts first. Similar sets mostly choose the same token and stay together; others
part. Buckets of up to SMALL sets are compared pair by pair. RUNS independent
repetitions find a pair at the threshold with a probability of over 98 %.

Sets that are still together after DEPTH splits are alike. A large bucket of them is dealt
out in blocks that cover all its pairs; each block is compared within one task, which returns
a row per set, not per pair. Documents with equal sets are joined as one from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navbook.operators.components import components
from navbook.llm.key_filter import key_filter, passes
from navbook.session import written
from navbook.llm.words import Block, distinct_by_row, mix, rolling, window_hashes, word_blocks

SHINGLE = 5
THRESHOLD = 0.8
RUNS = 8
DEPTH = 4
SMALL = 16
# Sets of a large bucket that are compared with as many others at a time.
GROUP = 500
# Columns of the matrices that count common shingles.
COLUMNS = 8_192
ORDERS = np.random.PCG64(8_128).random_raw(RUNS * DEPTH) | np.uint64(1)

SET = "set_id long, size int, paths array<array<long>>"


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles as (row lengths, hashes); a text of one to four words is one shingle."""
    hashes, starts = window_hashes(block, SHINGLE)
    rows = [block.row_of_word()[starts]]
    found = [hashes]
    counts = np.diff(block.offsets)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        rows.append(short)
        found.append(rolling(block.hashes, size)[block.offsets[short]])
    return distinct_by_row(np.concatenate(rows), np.concatenate(found), len(counts))


def choose_paths(texts: pa.Array) -> pa.Array:
    """Per text: a hash of its shingle set, the set's size, and its bucket at each depth of each run."""
    sets, sizes, paths = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty((0, RUNS, DEPTH), np.uint64)]
    for block in word_blocks(texts):
        lengths, hashes = shingles(block)
        filled = np.flatnonzero(lengths)
        first = (np.cumsum(lengths) - lengths)[filled]
        set_id = np.zeros(len(lengths), np.uint64)
        path = np.zeros((len(lengths), RUNS, DEPTH), np.uint64)
        if len(filled):
            set_id[filled] = mix(np.add.reduceat(mix(hashes), first))
            node = np.zeros(len(filled), np.uint64)
            for k, order in enumerate(ORDERS):
                run, depth = divmod(k, DEPTH)
                node = node if depth else np.full(len(filled), run + 1, np.uint64)
                node = mix(node * ORDERS[0] + np.minimum.reduceat(hashes * order, first))
                path[filled, run, depth] = node
        sets.append(set_id)
        sizes.append(lengths)
        paths.append(path)
    nodes = np.concatenate(paths)
    inner = pa.ListArray.from_arrays(
        pa.array(np.arange(0, nodes.size + 1, DEPTH), pa.int32()), pa.array(nodes.ravel().view(np.int64))
    )
    runs = pa.ListArray.from_arrays(pa.array(np.arange(0, len(inner) + 1, RUNS), pa.int32()), inner)
    columns = [pa.array(np.concatenate(sets).view(np.int64)), pa.array(np.concatenate(sizes), pa.int32()), runs]
    return pa.StructArray.from_arrays(columns, ["set_id", "size", "paths"])


def shingle_sets(texts: pa.Array) -> pa.Array:
    """The shingles of each text as 32-bit hashes."""
    parts = [shingles(block) for block in word_blocks(texts)]
    lengths = np.concatenate([np.zeros(1, np.int64), *(n for n, _ in parts)])
    values = np.concatenate([np.empty(0, np.uint64), *(v for _, v in parts)]) >> np.uint64(32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(values.astype(np.uint32).view(np.int32)))


def _shingles_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the wanted documents; only their shingles are shuffled, not all texts."""
    bits = key_filter(wanted, "doc_id")

    def may_be_wanted(ids: pa.Array) -> pa.Array:
        return pa.array(passes(bits.value, np.asarray(ids.fill_null(0)).view(np.uint64)))

    may_be_wanted.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    near = texts.where(F.arrow_udf(may_be_wanted, "boolean")(F.col("doc_id").cast("long")))
    sets = near.select("doc_id", F.arrow_udf(shingle_sets, "array<int>")("text").alias("shingles"))
    return sets.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _candidates(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of sets to compare, a < b, and the members (doc_id, node, n) of large buckets.

    ``sets`` has doc_id, size and paths.
    """
    alike = F.col("y.size").between(THRESHOLD * F.col("x.size"), F.col("x.size") / THRESHOLD)
    active = written(sets.select("doc_id", "size", F.explode("paths").alias("path")), "paths")
    found = None
    for depth in range(DEPTH):
        at = active.drop("n").withColumn("node", F.col("path")[depth])
        buckets = at.groupBy("node").agg(F.count("*").alias("n"))
        at = at.join(buckets.where("n > 1"), "node")
        small = at.where(F.col("n") <= SMALL).select("node", "doc_id", "size")
        pairs = small.alias("x").join(small.alias("y"), "node").where("x.doc_id < y.doc_id").where(alike)
        pairs = pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        found = pairs if found is None else found.unionByName(pairs)
        active = written(at.where(F.col("n") > SMALL).select("doc_id", "size", "path", "node", "n"), "paths")
    return found.distinct(), active.select("doc_id", "node", "n")


def _common(lists: pa.Array) -> np.ndarray:
    """How many values each two of the lists have in common."""
    bounds, values = np.asarray(lists.offsets), np.asarray(lists.flatten())
    rows = np.repeat(np.arange(len(lists)), np.diff(bounds))
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    # Values of one list alone are in common with none.
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total = np.zeros((len(lists), len(lists)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        has = np.zeros((len(lists), COLUMNS), np.float32)
        has[rows[part], column[part] - first] = 1
        total += has @ has.T
    return total.astype(float)


def compare_block(block: pa.Table) -> pa.Table:
    """Per set of a block: the smallest id that links in the block lead to, and its number of links.

    A pair that shares several large buckets is counted in the one with the smallest node.
    """
    block = block.combine_chunks()
    ids, part, copies, node = (np.asarray(block[c]) for c in ("doc_id", "part", "copies", "node"))
    shingles, nodes = (block[c].combine_chunks() for c in ("shingles", "nodes"))
    sizes, common = np.asarray(shingles.value_lengths()), _common(shingles)
    linked = common >= THRESHOLD * (sizes[:, None] + sizes - common)
    if part.min() != part.max():
        linked &= part[:, None] != part
    np.fill_diagonal(linked, False)
    rows, values = np.repeat(np.arange(len(ids)), np.asarray(nodes.value_lengths())), np.asarray(nodes.flatten())
    before = values < node[0]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(rows[before], minlength=len(ids)))])
    counted = linked & (_common(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values[before]))) == 0)
    lowest, last = ids, None
    while last is None or (lowest != last).any():
        last = lowest
        lowest = np.minimum(last, np.where(linked, last, np.iinfo(np.int64).max).min(axis=1))
    return pa.table({"doc_id": ids, "lowest": lowest, "others": counted @ copies})


def _large_buckets(crowded: DataFrame, nodes: DataFrame, copies: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of ``compare_block`` for blocks that cover all pairs of every large bucket."""
    groups = F.ceil(F.col("n") / GROUP)
    rows = crowded.withColumn("part", F.pmod(F.xxhash64("doc_id"), groups))
    rows = rows.join(nodes, "doc_id").join(copies, "doc_id").join(sets, "doc_id")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), groups - 1)))
    rows = rows.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    # A block of two groups has the pairs between them, one of a single group its own.
    return rows.select("node", "low", "high", "part", "doc_id", "copies", "nodes", "shingles").groupBy("node", "low", "high").applyInArrow(
        compare_block, "doc_id long, lowest long, others long"
    )


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (doc_id, class_id, n_links).

    A class holds all documents that links connect; its id is the smallest doc_id in
    it. ``n_links`` counts the other documents that the document was found similar
    to, copies included. Documents without words, and rows without an id, are alone.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    paths = F.arrow_udf(choose_paths, SET)("text")
    members = written(texts.select("doc_id", paths.alias("s")).select("doc_id", "s.*"), "sets")
    usable = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    first = members.where(usable).groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    first = written(first, "copies")
    pairs, crowded = _candidates(members.join(first.select("set_id", "doc_id"), ["set_id", "doc_id"]).dropDuplicates(["doc_id"]))
    nodes = written(crowded.groupBy("doc_id").agg(F.collect_list("node").alias("nodes")), "nodes")
    # Pairs that share a large bucket are compared there.
    pairs = pairs.join(nodes.toDF("a", "of_a"), "a", "left").join(nodes.toDF("b", "of_b"), "b", "left")
    pairs = written(pairs.where(~F.coalesce(F.arrays_overlap("of_a", "of_b"), F.lit(False))).select("a", "b"), "pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(nodes.select("doc_id")).distinct()
    sets = written(_shingles_of(texts, written(wanted, "wanted")), "shingles")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    links = both.where(common >= THRESHOLD * (F.size("left") + F.size("right") - common)).select("a", "b")
    links = written(links, "similar")

    large = written(_large_buckets(crowded, nodes, first.select("doc_id", "copies"), sets), "large-buckets")
    tied = large.where("lowest < doc_id").select(F.col("lowest").alias("a"), F.col("doc_id").alias("b"))
    groups = components(links.unionByName(tied)).withColumnsRenamed({"id": "doc_id", "component": "class_id"})
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = first.select(F.col("doc_id").alias("b"), "copies")
    others = ends.join(copies, "b").select(F.col("a").alias("doc_id"), F.col("copies").alias("others"))
    degrees = others.unionByName(large.select("doc_id", "others")).groupBy("doc_id").agg(F.sum("others").alias("others"))
    known = first.join(groups, "doc_id", "left").join(degrees, "doc_id", "left").select(
        "set_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
    )
    keyed = members.select("doc_id", F.when(usable, F.col("set_id")).alias("set_id"))
    return keyed.join(known, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, less those similar to a document with a smaller id."""
    found = similar_documents(docs, id_col, text_col)
    later = found.where("doc_id > class_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(later, id_col, "left_anti").select(docs.columns)
