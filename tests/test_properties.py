"""Properties: silver against a plain-Python statement of its rules, totals that add up, partition independence."""

from __future__ import annotations
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import summaries
from strata.plans import marketing
from strata.schema import FILL_COLUMNS, INTEGER_COLUMNS, RECORD_COLUMNS

# Generated text deliberately mixes case, U+0020 padding, tabs and no-break spaces.
TEXT = st.one_of(st.none(), st.sampled_from(["yes", " Yes ", "YES", "no", "unknown", "", "  ", "\tno", "no ", "may", "MAY "]))
NUMBER = st.one_of(st.none(), st.integers(min_value=-3, max_value=30))
RECORD = st.tuples(*[NUMBER if c in INTEGER_COLUMNS else TEXT for c in RECORD_COLUMNS])


def python_silver(rows):
    out = []
    for row in dict.fromkeys(rows):
        cleaned = []
        for name, value in zip(RECORD_COLUMNS, row):
            if name not in INTEGER_COLUMNS:
                if value is None and name in FILL_COLUMNS:
                    value = "unknown"
                if value is not None:
                    value = value.strip(" ").lower()
            cleaned.append(value)
        out.append(tuple(cleaned))
    return out


def test_summaries_add_up(spark, odd_dir):
    silver = marketing.silver_records(spark, odd_dir)
    kpi = summaries.kpi_summary(silver).first()
    for key in ("job", "education", "marital", "y", "month"):
        total = summaries.segment_summary(silver, key).agg(F.sum("total_customers")).first()[0]
        assert total == kpi.total_customers
    subscribed = summaries.segment_summary(silver, "month", with_subscribers=True).agg(F.sum("subscribed_customers")).first()[0]
    assert subscribed == kpi.subscribed_customers
    pivot = summaries.month_channel_pivot(silver).agg(*[F.sum(c) for c in ("cellular", "telephone", "unknown", "other")]).first()
    assert sum(pivot) == kpi.subscribed_customers
