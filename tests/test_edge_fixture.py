"""The eight-record edge extract: landing, silver semantics and every gold figure, pinned by hand."""

from __future__ import annotations

import pytest

from strata.operators import cleaning, summaries
from strata.sources import delimited

# Records made up for the test: exact and case/padding duplicates, missing
# fields, strict bounds, a quoted separator and a sum beyond 32 bits.
EDGE_CSV = """\
"age";"job";"marital";"education";"default";"balance";"housing";"loan";"contact";"day";"month";"duration";"campaign";"pdays";"previous";"poutcome";"y"
30;"admin.";"married";"secondary";"no";1000;"yes";"no";"cellular";5;"may";120;1;-1;0;"unknown";"no"
30;"admin.";"married";"secondary";"no";1000;"yes";"no";"cellular";5;"may";120;1;-1;0;"unknown";"no"
30;" ADMIN. ";"Married";"secondary";"no";1000;"yes";"no";"cellular";5;"MAY";120;1;-1;0;"unknown";"no"
45;;"single";;"no";-200;"no";"yes";;12;"jun";300;2;-1;0;;" Yes "
17;"student";"single";"primary";"no";0;"no";"no";"cellular";1;"jan";60;1;-1;0;"unknown";"yes"
;"retired";;"tertiary";"no";5000;"no";"no";"telephone";20;"jun";400;3;90;2;"success";"yes"
18;"  ";"divorced";"secondary";"yes";;"yes";"yes";"cellular";28;"dec";15;5;-1;0;"unknown";
60;"";"married";"tertiary";"no";2147483647;"no";"no";"cellular";9;"may";90;1;10;1;"a;b";"no"
"""


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "extract.csv"
    path.write_text(EDGE_CSV)
    bronze = delimited.read_extract_csv(spark, str(path))
    silver = cleaning.silver_clean(bronze)
    return bronze, silver


def as_dict(df, key, value="total_customers"):
    return {r[key]: r[value] for r in df.collect()}


def test_row_counts(layers):
    bronze, silver = layers
    assert bronze.count() == 8
    assert silver.count() == 7
    assert bronze.columns[4] == "default_status"
    assert dict(bronze.dtypes)["balance"] == "int"


def test_customer_summary(layers):
    row = summaries.kpi_summary(layers[1]).first()
    assert (row.total_customers, row.subscribed_customers) == (7, 3)
    assert row.average_age == pytest.approx(33.333333333333336)
    assert row.average_balance == pytest.approx(357915074.5)
    assert row.total_balance == 2147490447


def test_segment_summaries(layers):
    silver = layers[1]
    assert as_dict(summaries.segment_summary(silver, "y"), "y") == {"no": 3, "yes": 3, None: 1}
    assert as_dict(summaries.segment_summary(silver, "job"), "job") == {"": 1, "admin.": 2, "retired": 1, "student": 1, "unknown": 2}
    assert as_dict(summaries.segment_summary(silver, "education"), "education") == {"primary": 1, "secondary": 3, "tertiary": 2, "unknown": 1}
    assert as_dict(summaries.segment_summary(silver, "marital"), "marital") == {"divorced": 1, "married": 3, "single": 2, None: 1}
    months = {r.month: (r.total_customers, r.subscribed_customers)
              for r in summaries.segment_summary(silver, "month", with_subscribers=True).collect()}
    assert months == {"jan": (1, 1), "may": (3, 0), "jun": (2, 2), "dec": (1, 0)}


def test_malformed_number_fails_landing(spark, tmp_path):
    # A made-up extract with a non-numeric age.
    path = tmp_path / "bad.csv"
    path.write_text(EDGE_CSV.splitlines()[0] + "\nNA;a;b;c;d;1;x;y;z;1;may;2;3;-1;0;p;no\n")
    with pytest.raises(Exception):
        delimited.read_extract_csv(spark, str(path)).collect()


def test_columns_follow_each_file_header(spark, tmp_path):
    header, *rows = [line.split(";") for line in EDGE_CSV.splitlines()[:3]]
    (tmp_path / "plain.csv").write_text("\n".join(";".join(line) for line in [header, *rows]) + "\n")
    turned = [[name.upper() for name in header[::-1]], *[row[::-1] for row in rows]]
    (tmp_path / "turned.csv").write_text("\n".join(";".join(line) for line in turned) + "\n")
    got = delimited.read_extract_files(spark, str(tmp_path))
    plain, other = (sorted(got.where(got["source_file"] == f).drop("source_file").collect()) for f in ("plain.csv", "turned.csv"))
    assert plain == other and len(plain) == 2


def test_unknown_header_fails_landing(spark, tmp_path):
    # A made-up header that names one column twice.
    (tmp_path / "bad.csv").write_text(EDGE_CSV.replace("marital", "job", 1))
    with pytest.raises(Exception, match="header doesn't name"):
        delimited.read_extract_csv(spark, str(tmp_path)).collect()
