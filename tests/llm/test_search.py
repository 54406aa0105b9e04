"""Ranked search against scoring every document, over small texts made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from strata.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def every_score(documents, items, top):
    """(item_id, rank, doc_id, score) with every document scored."""
    held = [(key, Counter(TERM.findall((text or "").translate(LOWER)))) for key, text in documents]
    held = [(key, terms, sum(terms.values())) for key, terms in held if terms]
    count, total = len(held), sum(size for *_, size in held)
    df = Counter(term for _, terms, _ in held for term in terms)
    rows = []
    for item, text in set(items):
        scores = []
        for key, terms, size in held:
            m = 75 + 25 * size * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * m))
                for t in TERM.findall((text or "").translate(LOWER)) if t in terms
            )
            if score > 0:
                scores.append((-score, key is not None, key or 0, key))
        rows += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scores)[:top], 1)]
    return Counter(rows)


def found(spark, documents, items, top=20):
    index = search.build_index(spark.createDataFrame([(k, t, 1, 2) for k, t in documents], "doc_id bigint, text string, score int, rank int").repartition(3))
    return Counter(tuple(r) for r in search.search(index, spark.createDataFrame(items, "item_id string, text string"), top).collect())


def sample():
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(40)] + ["Été", "UPPER", "x1_y"]
    share = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(0, 120), p=share / share.sum())) for _ in range(300)]
    documents = list(enumerate(texts)) + [(7, texts[7]), (8, "w1 w2"), (None, "w30 w31"), (900, None), (901, ""), (902, "... ---")]
    documents += [(1000 + i, "w5 w6 w7") for i in range(60)]  # more ties than places
    items = [("a", "w1 w5, W6 w7"), ("a", "w1 w5, W6 w7"), ("a", "upper été w30"), (None, "w39 w39 w39"), ("none", "zzz"), ("null", None), ("empty", "")]
    return documents, items


def test_search_equals_scoring_every_document(spark):
    documents, items = sample()
    assert found(spark, documents, items) == every_score(documents, items, 20)


def test_small_segments_and_item_blocks_give_the_same_result(spark, monkeypatch):
    documents, items = sample()
    monkeypatch.setattr(search, "SEGMENT_BYTES", 2000)
    monkeypatch.setattr(search, "QUERY_TERMS", 3)
    assert found(spark, documents, items, 7) == every_score(documents, items, 7)


def test_very_long_text_and_empty_tables(spark):
    documents = [(1, "needle " + "hay " * 800_000), (2, "hay needle"), (3, "hay")]
    items = [("i", "needle")]
    assert found(spark, documents, items) == every_score(documents, items, 20)
    assert found(spark, [], items) == found(spark, documents, []) == Counter()
