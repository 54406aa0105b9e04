"""Language-model scores from a hashed maximum-entropy model.

Every word belongs to one of `CLASSES` classes and within it to one of
`MEMBERS` groups, both taken from its hash. A class-factored softmax predicts
the class from the context, then the group given the class. Within its group a
word has the share of its smoothed corpus count. Words never seen in training
keep the share that smoothing leaves for them.

The features are pairs of a context and an outcome that follows it in training:
contexts are the preceding word, the word before the last (a skip feature) and
the preceding two. There are as many features as the corpus has such pairs.
They are dealt by their hash into ranges. Each range gathers what all blocks
have seen of its contexts and trains its own weights by gradient steps, so no
task and no driver ever has all of them. Blocks get back the predictions for
the features they hold.

The three kinds of context predict on their own, and are trained one after the
other so that only one kind's features are on the way at a time. Their mean, with the corpus
shares as a fourth, counts a context the more, the oftener it was seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import packed
from strata.llm.packed import Block

CLASSES = MEMBERS = 32
_CLASS, _CONTEXT = np.uint64(5), np.uint64(10)  # low bits of a feature key: member, class
_END = np.uint64(0x5851F42D4C957F2D)
_STEPS = 8
_DECAY = 0.1  # pulls weights to 0, so what was seen once counts less than what was seen often
KINDS = ("preceding word", "word before the last", "preceding two")
_TRUST = (2.0, 1.0, 8.0)  # in each of the kinds, against 0.1 for the corpus shares
_SCALE, _LEVELS = 16, 16  # a prediction travels as a whole number: -log2 of it in 1/16, and how often its context was seen
_SPARE = 7  # bits by which contexts have shorter hashes than words: about one in 25 shares its weights


def tokens_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (lower-cased words, then an end for each document) and the first token of each document."""
    words = packed.words_of(block.data, block.offsets, lower=True)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], _END)
    inner = np.ones(len(tokens), bool)
    inner[first[1:] - 1] = False
    tokens[inner] = words.hashes
    return tokens, first


def _group(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (tokens >> np.uint64(20)).astype(np.int64) % CLASSES, (tokens >> np.uint64(40)).astype(np.int64) % MEMBERS


def _context(tokens: np.ndarray, first: np.ndarray, kind: int) -> np.ndarray:
    """Hashes of what stands before every token, for one of `KINDS`; a document starts with nothing before it."""
    one = np.concatenate([[np.uint64(0)], tokens[:-1]])
    one[first[:-1]] = 0
    if KINDS[kind] == "preceding word":
        return packed.mix(one + np.uint64(1))
    two = np.concatenate([[np.uint64(0)], one[:-1]])
    two[first[:-1]] = 0
    return packed.mix(two + np.uint64(2) if KINDS[kind] == "word before the last" else one * np.uint64(3) + two)


def features(tokens: np.ndarray, first: np.ndarray, bits: int, kind: int) -> np.ndarray:
    """The feature key of every token for one kind of context: `bits` bits of the context's hash, then the outcome.

    The key fills the upper bits of its number and leaves the rest 0, so sorted keys have short differences.
    """
    classes, members = _group(tokens)
    context = _context(tokens, first, kind) >> np.uint64(64 - bits)
    return (context << _CONTEXT | ((classes << 5) | members).astype(np.uint64)) << np.uint64(54 - bits)


def ascend(n: np.ndarray, total: np.ndarray, prior: np.ndarray, starts: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Train one weight for each outcome and return the probabilities of the outcomes.

    `n` says how often each was seen; those of one context begin at `starts`, `run` is the
    context of each and `total` how often each context was seen. Outcomes that aren't listed
    keep their prior's share; of those listed, ones never seen keep the weight 0.
    """
    weights = np.zeros(len(n))
    for step in range(_STEPS + 1):
        p = prior * np.exp(weights)
        p /= (1 + np.add.reduceat(p - prior, starts))[run]
        if step < _STEPS:
            expected = total[run] * p
            slope = n - expected - _DECAY * weights
            weights += np.where(n > 0, np.clip(slope / (expected * (1 - p) + _DECAY), -2, 2), 0)
    return p


def fit(keys: np.ndarray, counts: np.ndarray, by_class: np.ndarray, by_member: np.ndarray, bits: int = 54) -> np.ndarray:
    """Predictions for features, from the training tokens that every block counted for its own."""
    order = np.argsort(keys)
    ranked, n = keys[order] >> np.uint64(54 - bits), counts[order].astype(np.float64)

    def runs(bits: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        new = np.ones(len(ranked), bool)
        new[1:] = (ranked[1:] >> bits) != (ranked[:-1] >> bits)
        return np.flatnonzero(new), np.cumsum(new) - 1

    (groups, group), (classes, of_class), (contexts, context) = runs(np.uint64(0)), runs(_CLASS), runs(_CONTEXT)
    n_group, n_class, n_context = (np.add.reduceat(n, starts) for starts in (groups, classes, contexts))
    outcome = (ranked[groups] & np.uint64(1023)).astype(np.int64)
    upper = ascend(n_class, n_context, by_class[outcome[group[classes]] >> 5], of_class[contexts], context[classes])
    lower = ascend(n_group, n_class, by_member.ravel()[outcome], group[classes], of_class[groups])
    cost = np.minimum(-np.log2(np.maximum(upper[of_class] * lower[group], 1e-12)), 40)
    seen = np.minimum(np.ceil(np.log2(n_context + 1)), _LEVELS - 1)
    out = np.empty(len(keys), np.int64)
    out[order] = np.rint(cost * _SCALE).astype(np.int64) * _LEVELS + seen[context].astype(np.int64)
    return out


def combine(answers: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The probability of each token's group from the predictions of its three contexts and its corpus share."""
    told, seen = np.exp2(-(answers // _LEVELS) / _SCALE), np.exp2(answers % _LEVELS) - 1
    trust = np.array(_TRUST)[:, None] * seen / (seen + 2)
    return ((trust * told).sum(axis=0) + 0.1 * share) / (trust.sum(axis=0) + 0.1)


def _used(block: Block, held_out) -> np.ndarray:
    """Which documents of the block are for training."""
    return np.array([not held_out(i) for i in block.ids.tolist()], bool)


def score_texts(documents: DataFrame, held_out) -> DataFrame:
    """Score every `text` by a model learned from the documents whose `doc_id` isn't `held_out` (a function of it).

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (add-one unigram) and `score` (the model), both
    log10 probabilities of the whole text. Words are split at U+0020 and U+0009
    to U+000D with A-Z folded; an end follows each text. A null text is empty.
    """
    store = packed.pack(documents)
    ranges, bits = store.ranges, min(54, int(store.short).bit_count() - _SPARE)

    def ask(block: Block):
        tokens, starts = tokens_of(block)
        used = np.repeat(_used(block, held_out), np.diff(starts))
        first, place, _ = packed.distinct(tokens)
        counts = np.bincount(place[used], minlength=len(first)).astype(np.uint32)
        yield packed.question(block.block, tokens[first], counts, ranges)

    def add(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        order, first, run = packed.groups(keys)
        out = np.zeros(len(keys), np.int64)
        out[order] = np.add.reduceat(counts[order].astype(np.int64), first)[run]
        # One block per key also reports it, in the sign, for the totals.
        out[order[first]] = -out[order[first]] - 1
        return out

    counts = packed.keep(packed.answer(packed.each_block(store, packed.QUESTION, ask), "u4", add))

    def totals(block: Block, values: np.ndarray):
        keys = packed.unique(tokens_of(block)[0])
        own = values < 0
        seen, (classes, members) = -values[own] - 1, _group(keys[own])
        cell = (classes * MEMBERS + members)[seen > 0]
        seen = seen[seen > 0]
        n, distinct = (np.bincount(cell, w, CLASSES * MEMBERS).astype(np.int64) for w in (seen, None))
        full = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"cell": full, "tokens": n[full], "words": distinct[full]})

    cells = packed.with_answers(store, counts, "i8", "cell bigint, tokens bigint, words bigint", totals)
    mass, n_tokens, n_words = np.zeros(CLASSES * MEMBERS), 0, 0
    for row in cells.groupBy("cell").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect():
        mass[row["cell"]] = row["tokens"] + row["words"]
        n_tokens, n_words = n_tokens + row["tokens"], n_words + row["words"]
    mass, places = mass.reshape(CLASSES, MEMBERS), n_tokens + n_words + 1
    share = (mass + 1e-3) / (mass + 1e-3).sum()
    by_class = share.sum(axis=1)
    by_member = share / by_class[:, None]

    def train(kind: int) -> DataFrame:
        def ask_features(block: Block):
            tokens, first = tokens_of(block)
            keys, used = features(tokens, first, bits, kind), np.repeat(_used(block, held_out), np.diff(first))
            at, place, _ = packed.distinct(keys)
            yield packed.question(block.block, keys[at], np.bincount(place[used], minlength=len(at)).astype(np.uint32), 2 * ranges)

        asked = packed.each_block(store, packed.QUESTION, ask_features)
        return packed.keep(packed.answer(asked, "u4", lambda keys, n: fit(keys, n, by_class, by_member, bits)))

    answers = counts
    for kind in range(len(KINDS)):
        answers = answers.unionByName(train(kind).withColumn("range", F.col("range") + (1 + 2 * kind) * ranges))
    packed.free_shuffles(store.spark)

    def score(block: Block, values: np.ndarray):
        tokens, first = tokens_of(block)
        words, place, _ = packed.distinct(tokens)
        count = values[: len(words)]
        count = np.where(count < 0, -count - 1, count)[place]
        base = np.log10((count + 1) / places)
        classes, members = _group(tokens)
        inside = np.log((count + 1) / np.maximum(mass[classes, members], 1))
        about, at = [], len(words)
        for kind in range(len(KINDS)):
            kept, place, _ = packed.distinct(features(tokens, first, bits, kind))
            about.append(values[at : at + len(kept)][place])
            at += len(kept)
        groups = combine(np.stack(about), share[classes, members])
        known = (inside + np.log(groups) + np.log1p(-1 / places)) / np.log(10)
        starts = first[:-1]
        yield pa.RecordBatch.from_pydict({
            "doc_id": block.ids, "n_tokens": np.diff(first), "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(starts), n_tokens), "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.where(count > 0, known, base), starts),
        })

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return packed.with_answers(store, answers, "i8", schema, score)
