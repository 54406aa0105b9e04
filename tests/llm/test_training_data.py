"""Training-data operators against brute force and round trips, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import archive, contamination, fingerprints, language, maxent, neighbours, pieces, quality, queries, repeats, suffixes

SCHEMA = "doc_id bigint, text string, lang string, block string, range string, ids string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, n: int, letters: str = "abcdefghij") -> str:
    """Words of random letters."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randrange(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain, copied, near-copied, overlapping, odd and empty texts."""
    base, other = invented(1, 120), invented(2, 90)
    near = base.split()
    near[60] = "changed"
    return {
        0: base, 1: base, 2: " ".join(near), 3: other, 4: other[:150] + "é\t漢字 " + base[40:300], 5: None, 6: "", 7: " \n\t ",
        8: "Short one", 9: "short ONE", 10: "ab " * 200, 11: invented(3, 40) + "\n" + other[100:400], 12: "▁ x  ▁y ", 13: "\x00 é",
        14: invented(4, 9000), 15: base.upper(),
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", None, "r", "i") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_removal_matches_brute_force(documents, nothing, texts):
    got = {r["doc_id"]: r for r in suffixes.remove_repeats(documents).collect()}
    seen: set[bytes] = set()
    for key, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, w in enumerate(windows):
            if w in seen:
                gone[i : i + 50] = True
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (bytes(got[key]["kept"]), got[key]["n_removed"]) == (kept, int(gone.sum())), key
    assert suffixes.remove_repeats(nothing).count() == 0


def test_passage_removal_matches_brute_force(documents, nothing, texts, monkeypatch):
    words = {k: WORDS.findall(t or "") for k, t in texts.items()}
    times = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r["doc_id"]: r for r in repeats.remove_passages(documents).collect()}
    for key, own in words.items():
        gone = [False] * len(own)
        for i in range(len(own) - 34):
            if times[tuple(own[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        assert bytes(got[key]["kept"]).decode() == " ".join(w for w, g in zip(own, gone) if not g), key
    # Longer prefixes for every beginning give the same result.
    monkeypatch.setattr(repeats, "GROUP", 0)
    again = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_passages(documents).collect()}
    assert again == {k: bytes(r["kept"]) for k, r in got.items()}
    assert repeats.remove_passages(nothing).count() == 0


def test_near_duplicate_groups(documents, nothing):
    got = {r["doc_id"]: r for r in neighbours.group_near_duplicates(documents).collect()}
    groups = {k: r["component_id"] for k, r in got.items()}
    assert {k for k, g in groups.items() if g == 0} == {0, 1, 2, 15}
    assert groups[9] == 8 and all(groups[k] == k for k in (3, 4, 5, 6, 7, 10, 14))
    assert got[5]["n_shingles"] == got[7]["n_shingles"] == 0 and got[8]["n_shingles"] == 1
    assert neighbours.group_near_duplicates(nothing).count() == 0


def test_contained_items(spark, documents, nothing, texts):
    item = " ".join(texts[0].split()[30:55])
    items = spark.createDataFrame([(1, item.upper()), (1, item.upper()), (2, invented(9, 30)), (3, None), (4, "")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in contamination.find_contained(documents, items).collect()}

    def runs(text: str | None) -> set[tuple[str, ...]]:
        words = WORDS.findall((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    assert got == {(k, 1) for k, t in texts.items() if len(runs(t) & runs(item)) >= 0.8 * len(runs(item))} >= {(0, 1), (15, 1)}
    shuffled = contamination.find_contained(documents, items, broadcast_rows=0)
    assert {(r["doc_id"], r["item_id"]) for r in shuffled.collect()} == got
    assert contamination.decontaminate(documents, items).count() == len(texts) - len(got)
    assert contamination.find_contained(nothing, items).count() == contamination.find_contained(documents, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_encoding_equals_the_library_and_spans_cover_the_text(documents, nothing, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in pieces.encode_documents(documents, path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text) and row["decoded"] == library.decode(row["ids"])
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(row["starts"], row["ends"])) == data
    assert pieces.encode_documents(nothing, path).count() == 0


def test_encoding_tasks_need_no_model_file(documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    copy = tmp_path / "copy.model"
    with open(path, "rb") as file:
        copy.write_bytes(file.read())
    encoded = pieces.encode_documents(documents, str(copy))
    copy.write_bytes(b"")  # as on a machine that doesn't have the model
    assert encoded.exceptAll(pieces.encode_documents(documents, path)).count() == 0


def test_documents_without_text_are_encoded_as_empty(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "two words")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["covered_bytes"]) for r in queries.encoded_documents(spark, str(tmp_path)).collect()}
    assert got[1] == got[2] == (0, hashlib.sha256(b"").hexdigest(), 0) and got[3][0] > 0 and got[3][2] == 9


def test_character_map_equals_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(rules.serialized_model_proto())
    characters = pieces.CharacterMap(spec.normalizer_spec.precompiled_charsmap)
    mapped, first, last = characters.normalize("aﬁ㌀é".encode())
    assert "▁" + mapped.decode() == rules.normalize("aﬁ㌀é") or mapped.decode() == rules.normalize("aﬁ㌀é")
    assert first[0] == 0 and last[-1] == len("aﬁ㌀é".encode()) and (first[1], last[1]) == (1, 4)


def test_fingerprints_of_edited_texts(documents, nothing, texts):
    got = {r["doc_id"]: r for r in fingerprints.compare_edited(documents).collect()}
    order = sorted(texts, reverse=True)
    for key, after in zip(order, order[1:] + order[:1]):
        text, following = texts[key] or "", texts[after] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert got[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest(), key
    assert got[0]["fingerprint"] == got[1]["fingerprint"] and got[1]["near_next"] == 1.0
    # The next text is only three characters long, so the edited one keeps two thirds and adds next to nothing.
    assert abs(got[14]["near_edited"] - 2 / 3) < 0.15 and got[14]["near_next"] < 0.1
    assert fingerprints.compare_edited(nothing).count() == 0


def test_mixed_languages_are_told_apart(spark, nothing):
    rows = [(i, invented(i, 80, "abcdefg" if i % 2 else "nopqrst"), "low" if i % 2 else "high", None, None, None) for i in range(40)]
    model = language.learn(spark.createDataFrame(rows, SCHEMA))
    asked = [(1, invented(90, 50, "abcdefg")), (2, invented(91, 60, "abcdefg") + " " + invented(92, 40, "nopqrst")), (3, None), (4, "12 !")]
    got = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(asked, "doc_id bigint, text string"), model).collect()}
    assert got[1]["languages"] == ["low"] and got[2]["languages"] == ["low", "high"] and 0.4 < got[2]["score"] < 0.8
    assert got[3]["lang_pred"] == got[4]["lang_pred"] == "und"
    assert language.identify(nothing, language.learn(nothing)).count() == 0


def test_quality_network_learns_marks_and_scores_every_text(spark, documents, texts):
    rows = [(i, invented(i, 40) if i % 2 else "### %% ".join(invented(i, 40).split())) for i in range(120)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = labelled.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    net = quality.fit(labelled.where("doc_id < 80"), labels)
    scored = quality.score_quality(labelled.where("doc_id >= 80"), net).collect()
    assert sum((r["score"] > 0.5) == bool(r["doc_id"] % 2) for r in scored) >= 38
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(documents, net).collect())
    assert quality.fit(labelled, labels.where("false")).score(np.zeros(0, np.uint8), quality.Network().tables()) == 0.5


def test_scores_count_whole_texts_and_beat_single_words(spark, nothing):
    # Made-up texts in which each word decides the next.
    chain = " ".join("one two three four five six seven eight".split() * 30)
    rows = [(i, chain if i else None) for i in range(60)]
    got = {r["doc_id"]: r for r in maxent.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), lambda i: i % 5 == 2).collect()}
    assert got[0]["n_tokens"] == 1 and got[2]["n_tokens"] == 241 and got[2]["train_tokens"] == 47 * 241 + 1
    assert got[2]["score"] > got[2]["base_score"]
    assert maxent.score_texts(nothing, lambda i: False).count() == 0


def test_scores_know_as_many_contexts_as_the_corpus_has(spark):
    # Made-up texts of 20,000 pairs of words; the first word of a pair decides the second.
    draw = random.Random(7)
    rows = [(i, " ".join(f"a{k} b{k * 7919 % 20000}" for k in draw.sample(range(20000), 4000))) for i in range(30)]
    scores = maxent.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), lambda i: i % 5 == 2)
    for row in scores.where("doc_id % 5 = 2").collect():
        # A group known for sure is worth log10(1024) = 3 over its corpus share, at every second token.
        assert (row["score"] - row["base_score"]) / row["n_tokens"] > 1


def test_trained_predictions_sum_to_one_and_follow_the_counts():
    # One context that was seen with some groups, asked for all of them.
    groups = np.arange(maxent.CLASSES * maxent.MEMBERS)
    counts = np.where(groups % 37 == 0, 50 * (groups % 5 + 1), 0)
    share = np.random.default_rng(3).dirichlet(np.ones(len(groups))).reshape(maxent.CLASSES, maxent.MEMBERS)
    by_class = share.sum(axis=1)
    answers = maxent.fit(groups.astype(np.uint64), counts, by_class, share / by_class[:, None])
    told = maxent.combine(np.stack([answers] * 3), share.ravel())
    assert abs(told.sum() - 1) < 0.02  # predictions travel rounded
    assert np.abs(told - counts / counts.sum()).max() < 0.02


def test_single_word_scores_equal_plain_counts(spark, documents, texts):
    def tokens(text):
        return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORDS.findall(text or "")] + [None]

    counts = Counter(t for key, text in texts.items() if key % 4 for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    for row in maxent.score_texts(documents, lambda key: key % 4 == 0).collect():
        own = tokens(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(sum(np.log10((counts[t] + 1) / (total + kinds + 1)) for t in own))


def test_short_items_are_found_inside_long_documents(spark):
    # Made-up texts; items of one, three and four words, and one that stands nowhere in a row.
    documents = spark.createDataFrame([(1, "x " * 300 + "Alpha beta gamma delta " + "y " * 300), (2, "alpha gamma beta"), (2, "alpha gamma beta"), (None, "delta")], "doc_id int, text string")
    items = spark.createDataFrame([("a", "alpha beta gamma"), ("b", "DELTA"), ("c", "beta delta"), ("d", "alpha beta gamma delta"), ("e", ""), ("f", None)], "item_id string, text string")
    found = Counter((r["doc_id"], r["item_id"]) for r in contamination.find_contained(documents, items).collect())
    assert found == Counter([(1, "a"), (1, "b"), (1, "d")])


def test_archive_round_trip(spark, tmp_path):
    # Made-up pages: copies above and below the size limit, no html, and a URL with a line break.
    large, small = "<p>é</p>\r\n\r\n" * 200, "<p>x</p>"
    rows = [(1, "u", large), (2, "u\r\nX: y", large), (3, None, small), (4, "u", small), (5, "u", None)]
    archive.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{tmp_path}/a", at=dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc))
    got = {r["page_id"]: r for r in archive.read_archive(spark, f"{tmp_path}/a").withColumn("record", archive.record_bytes()).collect()}
    assert [(got[i]["record_type"], got[i]["refers_to"]) for i in range(1, 6)] == [("revisit", 2)] + [("response", None)] * 4
    headers = {i: row["header"].split("\r\n") for i, row in got.items()}
    assert all("WARC-Date: 2024-05-01T00:00:00Z" in lines for lines in headers.values())
    assert [i for i, lines in headers.items() if any(line.startswith("WARC-Profile: ") for line in lines)] == [1]
    for key, _, html in rows:
        data = (html or "").encode()
        assert bytes(got[key]["payload"]) == data and got[key]["payload_digest"] == hashlib.sha1(data).hexdigest()
    assert bytes(got[2]["record"]).endswith(b"\r\n\r\n" + large.encode() + b"\r\n\r\n")
