"""Benchmark decontamination: which documents hold a benchmark item, by containment of word shingles.

Items are short and documents may be long, so the search is by containment,
not by similarity of whole sets. Items are partitioned by size; an item of n
shingles is sketched by its smallest hashes (a bottom-k MinHash), with k one
more than the number of shingles that a match may lack at the partition's
largest size. A document that holds enough of an item thus shares at least one
sketch hash with it, so no match is lost. Candidates are then verified by
counting the item's distinct shingles in the document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.packed import keep

WORD = r"[^\x20\x09-\x0D]+"


def shingle_rows(texts: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """One row (`key`, `shingle`) for each run of `width` lower-cased words of each text.

    A text of fewer words is one run; one without words, or null, gives no row.
    """
    def run(first: Column, i: Column) -> Column:
        mixed = first
        for k in range(1, width):
            mixed = F.xxhash64(mixed, F.get("words", i + k))
        return mixed

    size = F.size("words")
    runs = F.transform(F.slice("words", F.lit(1), F.greatest(size - (width - 1), F.lit(0))), run)
    short = F.when(size > 0, F.array(F.xxhash64("words"))).otherwise(F.array().cast("array<bigint>"))
    return (
        texts.where(F.col(text).isNotNull())
        .select(key, F.transform(F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"), 1), lambda w: F.xxhash64(w)).alias("words"))
        .select(key, F.explode(F.when(size >= width, runs).otherwise(short)).alias("shingle"))
    )


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """The smallest hashes of every item (`item_id`, `shingle`, `n`), as many as its size partition needs.

    Partition p holds the items of 2^p to 2^(p+1)-1 distinct shingles.
    """
    by_hash = Window.partitionBy("item_id").orderBy("shingle")
    largest = F.pow(2, F.floor(F.log2("n")) + 1) - 1
    return (
        items.withColumn("rank", F.row_number().over(by_hash))
        .where(F.col("rank") <= F.floor((1 - F.lit(threshold)) * largest + 1e-9) + 1)
        .select("item_id", "shingle", "n")
    )


def find_contained(
    documents: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8, broadcast_rows: int = 500_000
) -> DataFrame:
    """Pairs (`doc_id`, `item_id`) where the document holds at least `threshold` of the item's distinct shingles.

    `documents` has `doc_id` and `text`, `items` has `item_id` and `text`; other
    columns are ignored. `containment` is the share found. Null texts and texts
    without words match nothing; repeated rows count once. Rows without a `doc_id` are not
    reported, as nothing tells them apart. An item shorter than `width` words is found where its words
    stand in a row. The items' shingles are counted first: up to `broadcast_rows` of them
    are sent to every task, more are joined by shuffling.
    """
    words = F.least(F.size(F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1))), F.lit(width))
    sized = items.select("item_id", "text", words.alias("width")).where("width > 0")
    widths = sorted(r["width"] for r in sized.select("width").distinct().collect()) or [width]
    found = [_find_runs(documents, sized.where(F.col("width") == w), w, threshold, broadcast_rows) for w in widths]
    if len(found) == 1:
        return found[0]
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def _find_runs(documents: DataFrame, items: DataFrame, width: int, threshold: float, broadcast_rows: int) -> DataFrame:
    """`find_contained` for items of at least `width` words."""
    distinct = shingle_rows(items, "item_id", "text", width).distinct()
    sizes = distinct.groupBy("item_id").agg(F.count("*").alias("n"))
    wanted = distinct.join(sizes, "item_id")
    small = distinct.count() <= broadcast_rows

    def sent(side: DataFrame) -> DataFrame:
        return F.broadcast(side) if small else side

    found = shingle_rows(documents, "doc_id", "text", width)
    candidates = found.join(sent(item_sketches(wanted, threshold)), "shingle").select("doc_id", "item_id").distinct()
    candidates = keep(candidates)
    suspects = documents.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    return (
        shingle_rows(suspects, "doc_id", "text", width)
        .join(sent(wanted), "shingle")
        .join(candidates, ["doc_id", "item_id"], "left_semi")
        .groupBy("doc_id", "item_id", "n").agg(F.count_distinct("shingle").alias("found"))
        .where(F.col("found") >= threshold * F.col("n") - 1e-9)
        .select("doc_id", "item_id", (F.col("found") / F.col("n")).alias("containment"))
    )


def decontaminate(documents: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no item; rows with a null `doc_id` or text stay."""
    hit = find_contained(documents, items, width, threshold).select("doc_id").distinct()
    return documents.join(hit, "doc_id", "left_anti").select(*documents.columns)
