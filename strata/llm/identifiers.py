"""Personal identifiers: e-mail addresses, IP addresses, card and phone numbers, also in forms no pattern describes.

Rules find the identifiers whose form gives them away. These are the seeds of a search
for others. The words before a seed are a context ("call me at"), and every other
mention of something like an identifier has contexts as well. Contexts and mentions form
a graph, which is scored in rounds: a context is trusted for a kind if most of what
follows it, over the whole corpus, is known to be of that kind; what follows a trusted
context becomes known, and adds to the trust in its other contexts. In the end the
mentions after trusted contexts are reported beside the seeds.

Everything is built-in functions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.packed import keep

KINDS = ("email", "ip", "card", "phone")
# A match starts where a run of its characters starts or where the match before ends. Possessive
# repeats (`++`) never go back, so long runs take linear time.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
MENTION = rf"{RULES['email']}|\+?[0-9](?:[\x20().-]{{0,3}}[0-9])++|(?<![A-Za-z0-9])[A-Za-z]{{1,4}}[0-9]{{5,}}+"
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?"
SPANS = "array<struct<kind:int,start:bigint,end:bigint>>"
_CHUNK = 500


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    backwards = F.reverse(number)

    def worth(i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1)))
    return F.aggregate(F.transform(places, worth), F.lit(0), lambda total, x: total + x) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's rule is an identifier."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    number = digits(value)
    if kind == "card":
        return F.when(F.length(number).between(16, 19), passes_luhn(number)).otherwise(False)
    return F.length(number).between(8, 15)


def spans_of(order: int, kind: str) -> Column:
    """The valid ones among the matches in the column `kind`, as spans."""
    valid = F.filter(kind, lambda m: is_valid(kind, m["value"]))
    spans = F.transform(valid, lambda m: F.struct(F.lit(order).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.coalesce(spans, F.array().cast(SPANS))


def _sums(numbers: Column, start: Column) -> Column:
    """`start` plus the first 1, 2, ... numbers of a short array."""
    empty = F.array().cast("array<bigint>")
    return F.aggregate(numbers, empty, lambda done, x: F.array_append(done, F.coalesce(F.try_element_at(done, F.lit(-1)), start) + x))


def with_running_totals(frame: DataFrame, lengths: str, into: str) -> DataFrame:
    """Add the sums of the first 1, 2, ... numbers of an array; in chunks, as appending to a long array copies it."""
    zero = F.lit(0).cast("bigint")
    chunks = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _CHUNK).cast("int"))

    def chunk(c: Column) -> Column:
        return F.slice(lengths, c * _CHUNK + 1, F.lit(_CHUNK))

    frame = frame.withColumn("chunk_totals", F.transform(chunks, lambda c: F.aggregate(chunk(c), zero, lambda total, x: total + x)))
    frame = frame.withColumn("chunk_starts", F.concat(F.array(zero), _sums(F.col("chunk_totals"), zero)))
    totals = F.flatten(F.transform(chunks, lambda c: _sums(chunk(c), F.get("chunk_starts", c))))
    return frame.withColumn(into, totals).drop("chunk_totals", "chunk_starts")


def with_matches(frame: DataFrame, text: str, rule: str, into: str, needs: str = "") -> DataFrame:
    """Add the leftmost non-overlapping matches of `rule` as an array of `value`, `start`, `end` and `before`.

    `start` and `end` count characters, the end excluded; `before` ends the text between
    this match and the last. `needs` is a string without which there is no match.
    """
    found, gaps, lengths, ends = (f"{into}_{part}" for part in ("values", "gaps", "lengths", "ends"))
    values = F.when(F.contains(F.col(text), F.lit(needs)), F.regexp_extract_all(text, F.lit(rule), F.lit(0)))
    frame = frame.withColumn(found, values)
    frame = frame.withColumn(gaps, F.when(F.size(found) > 0, F.split(text, rule, -1)))
    both = F.transform(found, lambda v, i: (F.length(v) + F.length(F.get(gaps, i))).cast("bigint"))
    frame = with_running_totals(frame.withColumn(lengths, F.when(F.size(found) > 0, both)), lengths, ends)

    def match(value: Column, i: Column) -> Column:
        end = F.get(ends, i)
        return F.struct(value.alias("value"), (end - F.length(value)).alias("start"), end.alias("end"), F.right(F.get(gaps, i), F.lit(64)).alias("before"))

    matches = F.when(F.size(found) > 0, F.transform(found, match))
    return frame.withColumn(into, matches).drop(found, gaps, lengths, ends)


def contexts(before: Column) -> Column:
    """The last word and the last two words before a mention, in lower case and with every digit as 0."""
    text = F.regexp_replace(F.lower(before), "[0-9]", "0")
    ends = [F.regexp_extract(text, rule, 1) for rule in (r"(\S+)\s*$", r"(\S+\s+\S+)\s*$")]
    return F.filter(F.array(*[F.regexp_replace(e, r"\s+", " ") for e in ends]), lambda c: c != "")


def _scan(documents: DataFrame) -> DataFrame:
    """For every document the identifiers found by rule (`seeds`) and all mentions with their contexts."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    seeds = []
    for order, kind in enumerate(KINDS):
        rows = with_matches(rows, "text", RULES[kind], kind, NEEDS[kind])
        seeds.append(spans_of(order, kind))
    rows = with_matches(rows, "text", MENTION, "mentions")

    def mention(m: Column) -> Column:
        value = m["value"]
        kinds = [value.rlike(f"^(?:{RULES[kind]})$") & is_valid(kind, value) for kind in KINDS]
        return F.struct(value.alias("value"), m["start"].alias("start"), m["end"].alias("end"), contexts(m["before"]).alias("contexts"),
                        *[known.cast("double").alias(kind) for known, kind in zip(kinds, KINDS)])

    long = F.filter("mentions", lambda m: (F.length(digits(m["value"])) >= 6) | F.contains(m["value"], F.lit("@")) | m["value"].rlike(f"^{RULES['ip']}$"))
    return keep(rows.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*seeds).alias("seeds"), F.transform(long, mention).alias("mentions")
    ))


def trusted_contexts(mentions: DataFrame, support: int, trust: float, rounds: int) -> DataFrame:
    """Contexts (`context`) trusted for a kind, with one column of trust for each kind.

    `mentions` has a row for each `value`, `context` and, for each kind, whether the value
    is known to be of it (0 or 1). A value counts once for a context however often it stands there.
    """
    edges = keep(mentions.groupBy("context", "value").agg(*[F.max(kind).alias(kind) for kind in KINDS]))
    for round_ in range(rounds):
        shares = [(F.sum(kind) / (F.count("*") + 1)).alias(kind) for kind in KINDS]
        trusted = edges.groupBy("context").agg(F.count("*").alias("values"), *shares)
        trusted = keep(trusted.where((F.col("values") >= support) & (F.greatest(*KINDS) >= trust)).drop("values"))
        if round_ < rounds - 1:
            told = [F.max(F.when(F.col(f"t.{kind}") >= trust, F.col(f"t.{kind}")).otherwise(0)).alias(f"told_{kind}") for kind in KINDS]
            known = edges.select("context", "value").join(trusted.alias("t"), "context").groupBy("value").agg(*told)
            better = [F.greatest(kind, F.coalesce(f"told_{kind}", F.lit(0.0))).alias(kind) for kind in KINDS]
            edges = keep(edges.join(known, "value", "left").select("context", "value", *better))
    return trusted


def find_identifiers(documents: DataFrame, support: int = 10, trust: float = 0.8, rounds: int = 3) -> DataFrame:
    """Identifiers of every document: `doc_id`, `seeds` and `discovered`, both arrays of `kind`, `start` and `end`.

    `documents` has `doc_id` and `text`; other columns are ignored. `kind` is a place in
    `KINDS`, positions count characters, ends excluded. Every row gives a row, also if it
    repeats another; null and empty texts hold nothing. A context is trusted once at
    least `support` different values follow it and the share of a kind among them, counted
    with one unknown value more, is `trust`. Discovered spans don't overlap seeds.
    """
    scanned = _scan(documents)
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*").withColumn("context", F.explode("contexts"))
    trusted = trusted_contexts(mentions, support, trust, rounds)
    best = F.greatest(*[F.struct(F.col(f"t.{kind}").alias("trust"), F.lit(-order).alias("order")) for order, kind in enumerate(KINDS)])
    new = mentions.where(F.greatest(*KINDS) == 0).select("row", "start", "end", "context").join(trusted.alias("t"), "context")
    new = new.groupBy("row", "start", "end").agg(F.max(best).alias("best"))
    span = F.struct((-F.col("best.order")).alias("kind"), "start", "end")
    new = new.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("new"))

    def apart(a: Column) -> Column:
        return ~F.exists("seeds", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))

    discovered = F.coalesce(F.filter("new", apart), F.array().cast(SPANS))
    return scanned.drop("mentions").join(new, "row", "left").select("doc_id", "seeds", discovered.alias("discovered"))


def written(spans: Column) -> Column:
    """Spans as `kind:start:end`, by kind, then start, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
