"""Personal identifiers against plain regular expressions. All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import re

import numpy as np

from strata.llm.identifiers import KINDS, find_identifiers

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind, value):
    number = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))]
        return 16 <= len(number) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(number) <= 15


def plain_spans(text):
    return [(KINDS.index(k), m.start(), m.end()) for k, rule in RULES.items() for m in re.finditer(rule, text or "") if accepted(k, m.group())]


def found(spark, texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, seeds string")
    return {r.doc_id: ([tuple(s) for s in r.seeds], [tuple(s) for s in r.discovered]) for r in find_identifiers(rows).collect()}


def test_seeds_equal_plain_regular_expressions(spark):
    rng = np.random.default_rng(2)
    parts = ["a@b.c", "_d@e.f", "@", ".", "1", "22", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (212) 555-0100",
             "+", " ", "-", "é😀", "x", "+4", "(", "007.1.02.3", "0000000000000000"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 25))) for _ in range(1500)] + [None, "", "a.1@b", "😀 a@b.co 😀 c@d.co"]
    seeds = found(spark, texts)
    assert {i: s for i, (s, _) in seeds.items()} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_long_texts_with_many_or_no_matches(spark):
    texts = ["write to a@b.co now " * 3000, "x" * 2_500_000, "9" * 300_000, "1." * 200_000]
    addresses = [(KINDS.index("ip"), 8 * i, 8 * i + 7) for i in range(50_000)]
    assert {i: s for i, (s, _) in found(spark, texts).items()} == {0: plain_spans(texts[0]), 1: [], 2: [], 3: addresses}


def test_contexts_of_seeds_lead_to_unseen_identifiers(spark):
    """Numbers without a plus sign are no phone numbers by rule; the words before them tell."""
    known = [f"Please call me at +1 212 555 {n:04} today" for n in range(30)]
    order = [f"The order number is {n}{n:05} as agreed" for n in range(100, 130)]
    unseen = ["You can call me at 2125550199 tonight", "The fax is 2125550199 here", "It weighed 2125550177 grams"]
    result = found(spark, [*known, *order, *unseen])
    phone = KINDS.index("phone")
    assert result[60][1] == [(phone, 19, 29)]
    assert all(result[i][1] == [] for i in [*range(60), 61, 62])


def test_repeated_rows_give_no_trust(spark):
    """A context that one copied text repeats is no evidence, however often it is copied."""
    result = found(spark, ["call me at +1 212 555 0100"] * 40 + ["call me at 2125550199"])
    assert all(not new for _, new in result.values())


def test_no_documents(spark):
    assert found(spark, []) == {}
