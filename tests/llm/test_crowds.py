"""Near duplicates among many texts of one template, against brute force. All texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from strata.llm import neighbours, overlaps


def page(draw: random.Random, template: list[str], fields: int) -> list[str]:
    """The template with a run of `fields` words of its own in the middle."""
    at = len(template) // 2
    return template[:at] + [f"w{draw.getrandbits(40):x}" for _ in range(fields)] + template[at + fields :]


def shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def alike(a: set, b: set) -> bool:
    return 100 * len(a & b) >= 80 * len(a | b)


def test_every_overlapping_pair_is_found_and_few_others(spark):
    draw = np.random.default_rng(5)
    frequent = draw.integers(0, 1 << 63, 160, dtype=np.uint64)
    sets = []
    for i in range(400):
        own = draw.integers(0, 1 << 63, 34, dtype=np.uint64)
        sets.append(np.concatenate([frequent, own]))
        if i % 8 == 0:  # a partner at the very border of 80%, and smaller and larger ones
            sets.append(np.concatenate([frequent, own])[: (i % 3 == 0 and 156) or 190])
            sets.append(np.concatenate([frequent, own, draw.integers(0, 1 << 63, 48, dtype=np.uint64)]))
    sets += [draw.integers(0, 1 << 63, 1, dtype=np.uint64)] * 2 + [frequent[:5], frequent[:4]]
    members = [frozenset(s.tolist()) for s in sets]
    rows = [(i, i, bytearray(np.unique(s).tobytes())) for i, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "id bigint, component bigint, shingles binary").repartition(3)
    found = {(r["a"], r["b"]) for r in overlaps.overlapping(frame, 80).collect()}
    wanted = {(a, b) for b in range(len(sets)) for a in range(b) if alike(members[a], members[b])}
    assert len(wanted) > 50 and wanted <= found
    assert len(found) < 0.2 * len(sets) ** 2 / 2
    assert overlaps.overlapping(frame.where("id < 0"), 80).count() == 0


def test_near_copies_just_below_the_border_make_few_pairs(spark):
    draw = np.random.default_rng(6)
    base = draw.integers(0, 1 << 63, 150, dtype=np.uint64)
    sets = []
    for i in range(500):
        copy = base.copy()
        changed = draw.choice(150, 4 if i % 50 == 0 else 11, replace=False)
        copy[changed] = draw.integers(0, 1 << 63, len(changed), dtype=np.uint64)
        sets.append(copy)
    members = [frozenset(s.tolist()) for s in sets]
    # The first half is one component; pairs inside it are known already.
    rows = [(i, max(0, i - 249), bytearray(np.unique(s).tobytes())) for i, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "id bigint, component bigint, shingles binary").repartition(3)
    found = {(r["a"], r["b"]) for r in overlaps.overlapping(frame, 80).collect()}
    wanted = {(a, b) for b in range(250, len(sets)) for a in range(b) if alike(members[a], members[b])}
    assert len(wanted) > 50 and wanted <= found
    assert len(found) < 1.2 * len(wanted)


def test_rare_elements_are_listed_once_for_partners_of_all_sizes(spark):
    draw = np.random.default_rng(7)
    shared = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    sizes = [100 + 5 * i for i in range(40)]
    rows = [(i, i, bytearray(np.sort(shared[:size]).tobytes())) for i, size in enumerate(sizes)]
    frame = spark.createDataFrame(rows, "id bigint, component bigint, shingles binary").repartition(3)
    listed = overlaps.rare_elements(frame, 80).groupBy("id").agg(F.count("*").alias("n"), F.countDistinct("key").alias("keys")).collect()
    assert len(listed) == len(sizes)
    assert all(r["n"] == r["keys"] <= sizes[r["id"]] // 5 + 1 for r in listed)


def test_groups_among_pages_of_one_template(spark):
    draw = random.Random(8)
    template = [f"t{i}" for i in range(200)]
    texts = [page(draw, template, 30) for _ in range(600)]
    for i in range(0, 600, 20):  # a near copy of every twentieth page
        copy = list(texts[i])
        copy[3 + i % 90] = "changed"
        texts.append(copy)
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and alike(sets[a], sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["component_id"] for r in neighbours.group_near_duplicates(documents.repartition(4)).collect()}
    assert len(set(group)) == 600 and got == dict(enumerate(group))
