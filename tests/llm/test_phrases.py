"""Collocations against plain counting over small texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm.phrases import mine_phrases

SCHEMA = "doc_id bigint, lang string, text string, score string, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, least, top):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase in dictionaries."""
    count, total = Counter(), Counter()
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            count.update((lang, words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {key: a for key, a in count.items() if a >= least}
    longer = defaultdict(int)
    for (lang, words), a in often.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner = (lang, words[i : i + k])
                longer[inner] = max(longer[inner], a)
    found = defaultdict(list)
    for (lang, words), a in often.items():
        if len(words) > 1 and (longer[lang, words] == 0 or 100 * longer[lang, words] < 80 * a):
            parts = [(often[lang, words[:k]], often[lang, words[k:]]) for k in range(1, len(words))]
            score, _, (left, right) = min((2_000_000 * a // sum(p), k, p) for k, p in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    }


def sample_rows():
    rng = np.random.default_rng(3)
    words = ["new", "york", "of", "the", "City", "a\x01", "a", "ÄB", "b-c", "x", "ha"]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for _ in range(rng.integers(0, 60)))
        rows.append((i % 140, [None, "und", "en", "de"][i % 4], text, "clash", 1))
    return rows + [rows[7]] * 12 + [(None, "en", None, None, None), (5, None, "", None, None), (6, "en", " ,.\n", "", 0), (7, "fr", "ha " * 50, "", 0)]


@pytest.mark.parametrize("common", [1 << 24, 60, 0], ids=["routed by two words", "some words spread", "all words spread"])
def test_phrases_equal_plain_counting(spark, common):
    rows = sample_rows()
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), least=5, top=40, common=common)
    assert {tuple(r) for r in found.collect()} == plain_phrases(rows, 5, 40)


def test_very_long_text_is_cut_between_phrases_only(spark):
    text = "alpha beta gamma, " * 400_000  # over 7 million bytes, in several blocks
    found = mine_phrases(spark.createDataFrame([(1, "en", text, "", 0)], SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("en", 1, "alpha beta gamma", 400_000, 400_000, 400_000, 1_200_000, 1_000_000)]


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
