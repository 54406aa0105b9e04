"""From raw documents to encoded training text, stage by stage.

Every stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns their token ids. Rows without a `doc_id` are
cleaned by language only: the other stages leave them as they are. `run` stores each stage's
result as Parquet in the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import contamination, language, neighbours, pieces, suffixes
from strata.llm.batches import one_row_each
from strata.llm.queries import tokenizer_path
from strata.sources.tables import fresh_location, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    Where no document has a `lang` to learn from, every text with a letter stays.
    """
    model = language.learn(docs)
    if not model:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identified = language.identify(docs.select("*", F.struct("*").alias("_document")), model)
    return identified.where(F.col("lang_pred") != language.UNKNOWN).select("_document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of every group of near duplicates, and one row for each id."""
    docs = one_row_each(docs)
    extra = neighbours.group_near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.hint("merge").join(extra, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings that an earlier document holds; drop documents of which only white space is left.

    Of rows that share an id, one is kept.
    """
    docs = one_row_each(docs)
    cut = suffixes.remove_repeats(docs).where("n_removed > 0")
    changed = cut.select("doc_id", suffixes.whole_characters(F.col("kept")).alias("_left"))
    text = F.coalesce("_left", "text")
    new = {"text": text, "n_chars": F.length(text)}
    return (
        docs.join(changed, "doc_id", "left")
        .withColumns({name: value.cast(docs.schema[name].dataType) for name, value in new.items() if name in docs.columns})
        .where(F.col("text").rlike(r"\S"))
        .select(*docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the `benchmark` table."""
    return contamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the byte at which each token starts."""
    encoded = pieces.encode_documents(docs, tokenizer_path())
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "starts")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        location = fresh_location(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
