"""Jobs that run the operators over the `documents`, `pages`, `labels` and `benchmark` tables of a folder.

Each takes the session and the folder and returns one row per document, page or match.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import archive, contamination, fingerprints, identifiers, language, maxent, neighbours, phrases, pieces, quality, repeats, search, suffixes
from strata.llm.batches import fold
from strata.sources.tables import fresh_location, read_table

TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fourth."""
    held_out = fold(F.col("doc_id"), 4) == 2
    documents = read_table(spark, base, "documents")
    model = language.learn(documents.where(~held_out))
    return language.identify(documents.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of its shingles found."""
    return contamination.find_contained(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fourth."""
    held_out = fold(F.col("doc_id"), 4) == 2
    documents = read_table(spark, base, "documents")
    net = quality.fit(documents, read_table(spark, base, "labels").where(~held_out))
    scored = quality.score_quality(documents.select("doc_id", "text", held_out.alias("held_out")), net).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page as a web record, read the archive back and report each record."""
    location = fresh_location(spark, "archive")
    archive.write_archive(read_table(spark, base, "pages"), location)
    return archive.read_archive(spark, location).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    encoded = pieces.encode_documents(read_table(spark, base, "documents").select("doc_id", "text"), tokenizer_path())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("covered_bytes"),
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness."""
    return fingerprints.compare_edited(read_table(spark, base, "documents"))


def documents_without_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that repeat anywhere, as counts and a digest of the words kept."""
    return repeats.remove_passages(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the strings that an earlier one holds, as counts and a digest of the bytes kept."""
    return suffixes.remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles."""
    return neighbours.group_near_duplicates(read_table(spark, base, "documents"), width=4)


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Language-model scores of every document, learned from the documents outside the held-out seventh."""
    scores = maxent.score_texts(read_table(spark, base, "documents"), lambda key: zlib.crc32(str(key).encode()) % 7 == 2)
    return scores.select("doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"), *scores.columns[1:])


def language_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return phrases.mine_phrases(read_table(spark, base, "documents"))


def personal_identifiers(spark: SparkSession, base: str) -> DataFrame:
    """Personal identifiers of every document: how many the rules find, a digest of these, and all spans."""
    found = identifiers.find_identifiers(read_table(spark, base, "documents"))
    kinds = F.transform("seeds", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, order))).cast("bigint").alias(f"n_{kind}")
        for order, kind in enumerate(identifiers.KINDS)
    ]
    return found.select(
        "doc_id", *counts,
        F.sha2(identifiers.written(F.col("seeds")).cast("binary"), 256).alias("base_sha256"),
        identifiers.written(F.concat("seeds", "discovered")).alias("spans"),
    )


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(search.build_index(read_table(spark, base, "documents")), read_table(spark, base, "benchmark"))
