"""Token counts that follow edits without encoding the whole text again.

A text is cut into segments at places where no token can span the cut: in front of a
single space between two other characters. A binary tree over the segments holds the
characters and tokens below each node; its root has the document's count.

An edit finds its segments by walking down the tree. Only these, with the neighbours
that its edges might join, are encoded again, and the sums above them corrected. The
cost of an edit depends on its own length, not on the document's.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navbook.llm.tokens import default_rank_file, token_ids

SEGMENT = 256
CUT = re.compile(r"(?<=\S) (?=\S)")
# An edit this close to a cut could change whether tokens can span it.
CONTEXT = 2


class TokenTree:
    """Characters and tokens of a text's segments, and sums of both.

    Node 1 is the root, nodes 2n and 2n + 1 are below n, and the second half of the
    arrays are the segments, in order.
    """

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        cuts = [0]
        while cut := CUT.search(text, cuts[-1] + SEGMENT):
            cuts.append(cut.start())
        cuts.append(len(text))
        leaves = 1 << (len(cuts) - 2).bit_length()
        tree = cls(np.zeros(2 * leaves, np.int64), np.zeros(2 * leaves, np.int64))
        segments = slice(leaves, leaves + len(cuts) - 1)
        tree.chars[segments] = np.diff(cuts)
        tree.tokens[segments] = [count(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        for node in range(leaves - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return int(self.tokens[1])

    def find(self, position: int) -> tuple[int, int]:
        """The segment with the character at ``position``, and where it starts."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``text[start:end]``; the new text, and how many characters were encoded."""
        last = max(0, len(text) - 1)
        first_node, region_start = self.find(min(max(0, start - CONTEXT), last))
        last_node, last_start = self.find(min(end + CONTEXT - 1, last))
        region_end = last_start + int(self.chars[last_node])
        region = text[region_start:start] + new + text[end:region_end]
        self.chars[first_node : last_node + 1] = 0
        self.tokens[first_node : last_node + 1] = 0
        self.chars[first_node], self.tokens[first_node] = len(region), count(region)
        low, high = first_node // 2, last_node // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2
        return text[:region_start] + region + text[region_end:], len(region)


TREE = "struct<chars:array<long>, tokens:array<long>>"


def _counter(rank_file: str) -> Callable[[str], int]:
    return lambda text: len(token_ids(text, rank_file))


def count_tokens(rank_file: str | None = None) -> Callable[[str], Column]:
    """A function of a text column: its token tree, to be kept beside the text."""
    path = rank_file or default_rank_file()

    def build(texts: pa.Array) -> pa.Array:
        trees = [TokenTree.of(text.as_py() or "", _counter(path)) for text in texts]
        kind = pa.list_(pa.int64())
        columns = [pa.array([t.chars for t in trees], kind), pa.array([t.tokens for t in trees], kind)]
        return pa.StructArray.from_arrays(columns, ["chars", "tokens"])

    build.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(build, TREE)


def n_tokens(tree: str) -> Column:
    """The count at the root of a token tree column."""
    return F.col(tree).tokens[1]


EDITED = f"text string, tree {TREE}, encoded_chars long"


def apply_edits(rank_file: str | None = None) -> Callable[..., Column]:
    """A function of text, tree and edits: the new text and tree, and the characters encoded.

    ``edits`` is an array of (start, end, text) in code points of the old text, which
    must not overlap; NULL edits, and positions after the end, change nothing more
    than the text's end.
    """
    path = rank_file or default_rank_file()

    def edit(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        rows = []
        for text, tree, changes in zip(texts, trees, edits):
            text = text.as_py() or ""
            tree = TokenTree(*(np.array(tree[part].values) for part in ("chars", "tokens")))
            encoded = 0
            # From the last to the first, so positions in the old text stay right.
            for change in sorted(changes.as_py() or [], key=lambda c: (c["start"], c["end"]), reverse=True):
                start = min(change["start"], len(text))
                end = min(max(start, change["end"]), len(text))
                text, n = tree.edit(text, start, end, change["text"] or "", _counter(path))
                encoded += n
            rows.append({"text": text, "tree": {"chars": tree.chars, "tokens": tree.tokens}, "encoded_chars": encoded})
        sums = pa.list_(pa.int64())
        kind = pa.struct([
            ("text", pa.string()), ("tree", pa.struct([("chars", sums), ("tokens", sums)])), ("encoded_chars", pa.int64()),
        ])
        return pa.array(rows, kind)

    edit.__annotations__ = {"texts": pa.Array, "trees": pa.Array, "edits": pa.Array, "return": pa.Array}
    return F.arrow_udf(edit, EDITED)


def recount(docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """Token counts before and after edits: (doc_id, n_before, n_after, encoded_chars)."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(edits_col).alias("edits"))
    counted = rows.withColumn("tree", count_tokens(rank_file)("text"))
    edited = counted.withColumn("edited", apply_edits(rank_file)("text", "tree", "edits"))
    return edited.select(
        "doc_id", n_tokens("tree").alias("n_before"), n_tokens("edited.tree").alias("n_after"), "edited.encoded_chars"
    )
