"""The stages from documents to encoded text, on small rows made up for the tests."""

from __future__ import annotations

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def invented(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 8))) for _ in range(n))


@pytest.mark.parametrize("known_language", [None, "en"])
def test_all_stages(spark, tmp_path, known_language):
    """A near copy and a leaked item go, a repeated passage is cut, everything else stays; no column name is in the way."""
    item, passage = invented(1, 20), invented(2, 60)
    texts = [f"{invented(i, 150)}" for i in range(10, 16)]
    near = texts[0].split()
    near[40] = "changed"
    texts += [" ".join(near), f"{invented(30, 100)} {item} {invented(31, 100)}", f"{texts[1]} {passage}", f"{passage} {invented(32, 100)}", None, "", "123 ..."]
    rows = [(i, text, known_language, "s", "k", 0.5) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, kept string, score double").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    encoded = {r["doc_id"]: r["n_tokens"] for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert set(encoded) == {0, 1, 2, 3, 4, 5, 8, 9} and min(encoded.values()) > 20


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
