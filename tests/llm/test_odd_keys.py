"""Rows without an id and rows that share one, through every operator and stage. All rows are made up for these tests."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from strata.llm import archive, fingerprints, language, maxent, neighbours, quality, repeats, suffixes

ALPHA = " ".join(f"alpha{i}" for i in range(60))
BETA = " ".join(f"beta{i}" for i in range(80))
ROWS = [
    (None, ALPHA), (None, None), (None, "a text that no other row holds"),
    (1, ALPHA), (1, ALPHA), (2, BETA), (2, BETA + " end"), (3, None), (3, "three"), (4, ""), (5, ALPHA + " more"),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(key, text, "en", "site", len(text or "")) for key, text in ROWS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int").repartition(3)


def keys(frame) -> Counter:
    return Counter(r["doc_id"] for r in frame.select("doc_id").collect())


@pytest.mark.parametrize("operator", [
    suffixes.remove_repeats,
    repeats.remove_passages,
    fingerprints.compare_edited,
    lambda docs: maxent.score_texts(docs, lambda key: key == 5),
    lambda docs: language.identify(docs, language.learn(docs)),
    lambda docs: quality.score_quality(docs, quality.Network()),
], ids=["repeats", "passages", "fingerprints", "likelihood", "language", "quality"])
def test_every_row_comes_back_under_its_own_id(documents, operator):
    assert keys(operator(documents)) == Counter(key for key, _ in ROWS)


def test_near_duplicates_count_each_id_once(documents):
    got = neighbours.group_near_duplicates(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"]} == {
        1: (56, 1), 2: (76, 2), 3: (1, 3), 4: (0, 4), 5: (57, 1)
    }
    assert Counter(r["component_id"] for r in got if r["doc_id"] is None) == {1: 1, None: 2}


def test_stages_keep_one_copy_of_a_repeated_row(spark, documents, small_dir):
    stages = dict(corpus_pipeline.STAGES)
    near = stages["near duplicates"](spark, documents, small_dir)
    assert keys(near) == {None: 3, 1: 1, 2: 1, 3: 1, 4: 1}
    cut = {r["doc_id"]: r["text"] for r in stages["repeated text"](spark, documents.where("doc_id IS NOT NULL"), small_dir).collect()}
    assert cut == {1: ALPHA, 2: BETA, 3: "three", 5: " more"}


def test_pages_without_an_id_are_responses(spark, tmp_path):
    page = "<p>made up</p>" * 100
    pages = spark.createDataFrame([(None, None, page), (7, "u", page), (9, "u", page)], "page_id bigint, url string, html string")
    archive.write_archive(pages, f"{tmp_path}/a")
    got = {(r["page_id"], r["record_type"], r["refers_to"]) for r in archive.read_archive(spark, f"{tmp_path}/a").collect()}
    assert got == {(None, "response", None), (7, "revisit", 9), (9, "response", None)}
