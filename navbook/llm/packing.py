"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

Best-fit puts each document into the fullest sequence that still has room, the
longest documents first. Here it runs in bulk. Spark sorts the pieces by length
into ranges, so a piece is known by its length and its rank among the pieces of
that length. Sequences with equal gaps form one class. Lengths are swept from long
to short: all pieces of a length go together to the smallest gap that holds them,
rank by rank, so no two claim one place; the filled sequences move to the class of
their new gap, and pieces left over go on to the next gap, or to new sequences.

Only the number of pieces of each length takes part in the sweep, at most
``capacity`` numbers whatever the size of the corpus; Spark then looks up the place
of every piece by its length and rank.
"""

from __future__ import annotations

import bisect
import math
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from navbook.session import written
from navbook.llm.tokens import default_rank_file, token_ids

CAPACITY = 1024
END_ID = 2
PIECE = "piece int, start long, length long, ids_crc32 long"


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; all but the first are full."""
    first = (n_tokens - 1) % capacity + 1
    starts = [0, *range(first, n_tokens, capacity)]
    return [(start, first if start == 0 else capacity) for start in starts]


def pieces_of(rank_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> Callable[[str], Column]:
    """A function of a text column: the document's pieces, end mark included."""

    def encode(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            ids = np.append(token_ids(text.as_py() or "", rank_file), end_id).astype("<u4")
            rows.append([
                {"piece": k, "start": start, "length": n, "ids_crc32": zlib.crc32(ids[start : start + n])}
                for k, (start, n) in enumerate(cut(len(ids), capacity))
            ])
        kind = pa.struct([("piece", pa.int32()), *((c, pa.int64()) for c in ("start", "length", "ids_crc32"))])
        return pa.array(rows, pa.list_(kind))

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(encode, f"array<struct<{PIECE.replace(' ', ':').replace(',:', ', ')}>>")


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where pieces go: (length, first rank, first sequence, offset), sorted.

    Pieces of a length, from that rank up to the next entry's, take the sequences
    from that one on, each at the offset. ``gaps`` maps a gap to runs of
    consecutive sequences that have it.
    """
    places: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                opened = math.ceil(left / (capacity // length))
                gap, first, free = capacity, sequences, opened
                sequences += opened
            else:
                gap = sizes[at]
                first, free = gaps[gap].pop()
            taken = min(free, left)
            places.append((length, rank, first, capacity - gap))
            if free > taken:
                gaps[gap].append((first + taken, free - taken))
            elif gap < capacity and not gaps[gap]:
                del gaps[gap], sizes[at]
            if gap > length:
                if gap - length not in gaps:
                    bisect.insort(sizes, gap - length)
                gaps.setdefault(gap - length, []).append((first, taken))
            rank, left = rank + taken, left - taken
    return sorted(places)


def _place(places: list[tuple[int, int, int, int]]) -> Callable[..., Column]:
    """A function of the length and rank columns: (sequence_id, offset)."""
    length, rank, sequence, offset = np.array(places, np.int64).reshape(-1, 4).T
    keys = (length << 48) + rank

    def look_up(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        wanted, ranks = np.asarray(lengths).astype(np.int64) << 48, np.asarray(ranks)
        at = np.searchsorted(keys, wanted + ranks, "right") - 1
        found = sequence[at] + ranks - rank[at], offset[at]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["sequence_id", "offset"])

    look_up.__annotations__ = {"lengths": pa.Array, "ranks": pa.Array, "return": pa.Array}
    return F.arrow_udf(look_up, "sequence_id long, offset long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there.

    ``pieces`` has a ``length`` between 1 and ``capacity``; every other column is
    kept. A length that most pieces share is spread over many sort ranges.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*[c for c in pieces.columns if c != "length"])
    ordered = (
        pieces.withColumn("_spread", spread)
        .repartitionByRange(parts, "length", "_spread").sortWithinPartitions("length").drop("_spread")
        .withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    )
    ordered = written(ordered, "pieces")
    runs = ordered.groupBy("_range", "length").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    counts = {row.length: row.n for row in runs.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    rank = F.col("_at") - F.col("_first") + F.col("_before")
    # One run per length and one more per sort range: never large.
    ranked = ordered.join(F.broadcast(runs), ["_range", "length"]).withColumn("_rank", rank)
    placed = ranked.withColumn("_place", _place(sweep(counts, capacity))("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame,
    rank_file: str | None = None,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise whole documents and pack them: one row per piece.

    Every document ends with END_ID. Documents longer than ``capacity`` are cut;
    shorter ones stay whole. A NULL text is a document of just the end mark,
    repeated rows are packed each, and an empty table gives no rows.
    """
    found = pieces_of(rank_file or default_rank_file(), capacity)(F.col("text"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = texts.select("doc_id", found.alias("pieces")).select("doc_id", F.inline("pieces"))
    # Written first, as finding the sort ranges reads the pieces one more time.
    return pack(written(pieces, "tokenised"), capacity)
