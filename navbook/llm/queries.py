"""Ready-to-run queries over a folder of corpus tables (documents, labels, conversations)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navbook.llm import (
    chat, collocations, conversation_repair, licences, packing, personal_data, quality_rules, repeated_passages,
    similar_documents, source_mixing, token_files,
)
from navbook.session import scratch_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether the quality rules keep it."""
    report = quality_rules.quality_report(table(spark, folder, "documents"))
    return report.select(
        "doc_id", "metrics.n_words", "metrics.word_chars", "metrics.n_symbols", "metrics.n_dup_lines",
        "metrics.n_repeat_words", "base_failed", "kept", F.round("metrics.bits", 4).alias("bits"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the certain spans, and all spans."""

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data.personal_data(table(spark, folder, "documents"))
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(joined("base"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted text."""
    done = chat.format_turns(chat.canonical_turns(conversations))
    turns = chat.read_turns(F.col("formatted"))
    script = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = chat.learned_text(F.col("formatted"), F.col("loss"))
    return done.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(script, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many an earlier document has too, and a digest of the rest."""
    kept = repeated_passages.remove_repeated(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return similar_documents.similar_documents(table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that every document's notices name."""
    return licences.document_licences(table(spark, folder, "documents"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domain probabilities, and how often training should see it."""
    labels = source_mixing.domain_labels(table(spark, folder, "labels"))
    return source_mixing.document_rates(table(spark, folder, "documents"), labels)


def repaired_conversations(turns: DataFrame, listed: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns, for every conv_id of ``listed``.

    A listed conversation that has no turns left is an empty one without faults.
    """
    script = F.array_join(F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    done = conversation_repair.repair(turns).select("*", F.sha2(script, 256).alias("repaired_sha256")).drop("repaired")
    names = listed.select(F.col("conv_id").alias("_listed")).distinct()
    found = names.join(done, F.col("_listed").eqNullSafe(F.col("conv_id")), "left")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return found.select(
        F.col("_listed").alias("conv_id"),
        *(F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in done.columns if c != "conv_id"),
    )


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.collocations(table(spark, folder, "documents"))


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold: place, length and checksum."""
    path = scratch_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
