"""Column lists and types of the marketing, snapshot and transaction records.

These names are the contract every operator in the package works against.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 columns of a marketing record, in extract (header) order, with
# `default` already renamed to `default_status`.
RECORD_COLUMNS: tuple[str, ...] = (
    "age", "job", "marital", "education", "default_status", "balance",
    "housing", "loan", "contact", "day", "month", "duration", "campaign",
    "pdays", "previous", "poutcome", "y",
)

# The seven integer columns of a marketing record, in header order.
INTEGER_COLUMNS: tuple[str, ...] = (
    "age", "balance", "day", "duration", "campaign", "pdays", "previous",
)

# The ten text columns of a marketing record, in header order.
TEXT_COLUMNS: tuple[str, ...] = tuple(c for c in RECORD_COLUMNS if c not in INTEGER_COLUMNS)

# Categories that silver fills with 'unknown' when missing.
FILL_COLUMNS: tuple[str, ...] = ("job", "education", "contact", "poutcome")
FILL_VALUE = "unknown"

# Name of the subscription flag column and its positive value.
OUTCOME_COLUMN = "y"
OUTCOME_YES = "yes"

# Header names as they appear in the raw extract files.
EXTRACT_HEADER: tuple[str, ...] = tuple("default" if c == "default_status" else c for c in RECORD_COLUMNS)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in INTEGER_COLUMNS else T.StringType(), True)
        for c in RECORD_COLUMNS
    ]
)

# Delivery metadata carried by landed records.
DELIVERY_COLUMNS: tuple[str, ...] = ("source_file", "ingested_at")
LANDED_COLUMNS: tuple[str, ...] = RECORD_COLUMNS + DELIVERY_COLUMNS

# Snapshot attributes compared by the customer dimensions.
SNAPSHOT_ATTRIBUTES: tuple[str, ...] = ("age", "job", "marital", "education", "balance")
SNAPSHOT_TEXT: tuple[str, ...] = ("job", "marital", "education")
SNAPSHOT_FILL: tuple[str, ...] = ("job", "education")

TRANSACTION_COLUMNS: tuple[str, ...] = (
    "transaction_id", "customer_id", "amount", "type", "booked_at", "ingested_at",
)

# Transaction types the source system documents; anything else is an unknown code.
TRANSACTION_TYPES: tuple[str, ...] = ("deposit", "withdrawal", "transfer", "payment", "fee")

# Month abbreviations in calendar order, as the contact month is written.
MONTHS: tuple[str, ...] = (
    "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec",
)
