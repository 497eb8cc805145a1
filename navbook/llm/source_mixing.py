"""Mixing a corpus to target weights when no document belongs to just one domain.

A classifier trained on labelled documents gives every document a probability for each
domain. Each document then gets a rate, how often training should see it, such that
the expected tokens of every domain meet their target. The rates solve a least-squares
problem by projected gradient steps: all start at 1, each step moves them against the gap
between the domain totals and their targets, scaled by the curvature, and rates below 0
are projected to 0.

A rate depends on its document's probabilities and one number per domain alone. So a
step is one aggregation of a few sums over all documents, and no rate is ever stored
between steps.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navbook.session import written
from navbook.llm.text_classifier import TextClassifier, sample, words

DOMAINS = ["good", "poor", "toxic"]
# Shares of all tokens that training should see of each domain.
TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
# The classifier learns from at most this many labelled documents, chosen by a hash.
MAX_LABELLED = 20_000
REGULARISATION = 1e-3
MIN_DOCS = 5
MAX_STEPS = 50
TOLERANCE = 1e-5
SLACK = 1e-5


def terms(text: Column) -> Column:
    """Words in lower case without signs, and the words' shapes: letters and digits as "a", signs as they are."""
    shape = F.regexp_replace(text, r"[\p{L}\p{N}]+", "a")
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    return F.concat(words(plain), F.array_distinct(words(shape)))


def domain_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, label) from the columns ``quality`` and ``toxic``, at most MAX_LABELLED rows."""
    label = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return sample(labels.select("doc_id", label.alias("label")).dropna(), MAX_LABELLED, "doc_id", "label")


def train(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> TextClassifier:
    """Domain classifier from the documents that ``labels`` (doc_id, label) names."""
    # MAX_LABELLED bounds what is broadcast, and texts stay where they are read.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    chosen = texts.join(F.broadcast(labels), "doc_id")
    # Expected totals need probabilities that hold as they are, also close to 0.
    return TextClassifier(DOMAINS, regularisation=REGULARISATION, balanced=False, min_docs=MIN_DOCS, sparse=True).fit(chosen.select(terms(F.col("text")).alias("terms"), "label"))


def _rate(p: Column, pull: np.ndarray) -> Column:
    """1 less the domains' pulls weighted by ``p``, projected to 0 where it is negative."""
    moved = sum((p[i] * float(-x) for i, x in enumerate(pull)), F.lit(1.0))
    return F.greatest(F.lit(0.0), moved)


def fit_pull(scored: DataFrame, targets: dict[str, float]) -> np.ndarray:
    """How strongly each domain lowers its documents' rates, from ``scored`` (tokens, p).

    The rates that follow (see ``_rate``) are those nearest to 1 whose domain totals
    meet the targets in least squares, with SLACK as the price of missing them. Warns
    when MAX_STEPS were not enough.
    """
    k = len(DOMAINS)
    p, tokens = F.col("p"), F.col("tokens")
    wanted = np.array([targets[d] for d in DOMAINS])
    pull = np.zeros(k)
    for _ in range(MAX_STEPS):
        rate = _rate(p, pull)
        moving = F.when(rate > 0, tokens).otherwise(0)
        row = scored.agg(
            F.sum("tokens"), *(F.sum(tokens * p[i] * rate) for i in range(k)),
            *(F.sum(moving * p[i] * p[j]) for i in range(k) for j in range(k)),
        ).first()
        if not row[0]:
            break
        sums = np.array(row[1:], float) / row[0]
        # The gradient, and the curvature over the documents that can still move.
        gap = sums[:k] - wanted - SLACK * pull
        curvature = sums[k:].reshape(k, k) + SLACK * np.eye(k)
        if np.abs(gap).max() < TOLERANCE:
            break
        pull = pull + np.linalg.solve(curvature, gap)
    else:
        warnings.warn(f"domain totals still miss their targets by up to {np.abs(gap).max():.2g} of all tokens")
    return pull


def document_rates(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: (doc_id, tokens, p, rate).

    ``p`` has the probabilities of DOMAINS in order and ``tokens`` the number of
    words. NULL texts have no tokens and do not influence the others' rates.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.size(words(text)).alias("tokens"), terms(text).alias("terms"))
    scored = written(train(docs, labels, text_col, id_col).probabilities(rows), "domains")
    return scored.withColumn("rate", _rate(F.col("p"), fit_pull(scored, targets)))


def sample_to_targets(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as its rate says.

    A rate of 2.3 gives two copies and, with a chance of 0.3, a third. The draw is a hash
    of id and text, so a second run gives the same rows. Rows are written once with their
    probabilities, which costs less than classifying every text again to draw it.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.size(words(text)).alias("tokens"), terms(text).alias("terms"))
    scored = written(train(docs, labels, text_col, id_col).probabilities(rows), "domains")
    draw = F.pmod(F.xxhash64(F.col(f"row.{id_col}"), F.col(f"row.{text_col}")), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(_rate(F.col("p"), fit_pull(scored, targets)) + 1 - draw).cast("int")
    again = F.when(copies > 0, F.sequence(F.lit(1), copies)).otherwise(F.array().cast("array<int>"))
    return scored.select("row", F.explode(again)).select("row.*")
