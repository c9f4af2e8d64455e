"""Schemas, column groups and sentinels of the loan-statement data model.

A raw statement is one flat row per loan per statement period (33 columns, all
nullable).  Cleaning turns it into the 32-column cleaned statement whose column
order is part of the contract, because positional consumers (message payloads,
key-value loaders, CSV exports) read it by position.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The twelve money columns, in source order.
AMOUNT_COLUMNS = [
    "orig_prin_amount",
    "cancelled_amount",
    "undisbursed_amount",
    "disbursed_amount",
    "repaid_to_ibrd",
    "due_to_ibrd",
    "exchange_adjustment",
    "borrowers_obligation",
    "sold_3rd_party",
    "repaid_3rd_party",
    "due_3rd_party",
    "loans_held",
]

RAW_FIELDS = (
    [("end_of_period", T.DateType())]
    + [
        (name, T.StringType())
        for name in [
            "loan_number",
            "region",
            "country_code",
            "country",
            "borrower",
            "gaurantor_countrycode",
            "gaurantor_country",
            "loan_type",
            "loan_status",
        ]
    ]
    + [("interest_rate", T.FloatType())]
    + [(name, T.StringType()) for name in ["curr_of_commitment", "project_id", "project_name"]]
    + [(name, T.DoubleType()) for name in AMOUNT_COLUMNS]
    + [
        (name, T.DateType())
        for name in [
            "first_repayment_date",
            "last_repayment_date",
            "agreement_signing_date",
            "board_approval_date",
            "effective_date",
            "closed_date",
            "last_disbursed_date",
        ]
    ]
)

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

CLEAN_FIELDS = (
    [(name, T.StringType()) for name in ["loan_number", "country_code", "country", "loan_type", "loan_status"]]
    + [("interest_rate", T.FloatType())]
    + [(name, T.StringType()) for name in ["project_id", "project_name"]]
    + [(name, T.DoubleType()) for name in AMOUNT_COLUMNS]
    + [
        (name, T.DateType())
        for name in [
            "first_repayment_date",
            "last_repayment_date",
            "effective_date",
            "closed_date",
            "last_disbursed_date",
            "end_of_period",
        ]
    ]
    + [(name, T.DoubleType()) for name in ["days_to_sign_the_loan", "time_taken_for_repayment"]]
    + [(name, T.StringType()) for name in ["gaurantor_country", "gaurantor_countrycode", "borrower", "region"]]
)

CLEAN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLEAN_FIELDS])
CLEAN_COLUMNS = [n for n, _ in CLEAN_FIELDS]

# Cleaned columns whose key-value attribute is tagged as a number ('N');
# every other attribute is tagged as a string ('S').
NUMERIC_CLEAN_COLUMNS = ["interest_rate"] + AMOUNT_COLUMNS + ["days_to_sign_the_loan", "time_taken_for_repayment"]

# Dates that cleaning fills when missing, and the fill value.
FILLED_DATE_COLUMNS = ["effective_date", "closed_date", "last_disbursed_date", "end_of_period"]
MISSING_DATE = _dt.date(1850, 1, 1)

# Text columns in which exactly '' is replaced by a label.
BLANK_LABEL = "Others"
BLANK_LABEL_COLUMNS = [
    "project_name",
    "project_id",
    "region",
    "country",
    "borrower",
    "gaurantor_country",
    "gaurantor_countrycode",
]

# Country values of rows whose fields slid by one place.
MISALIGNED_COUNTRIES = ["Repaid", "Disbursed"]

# Loan statuses that count as a cancellation.
CANCELLED_STATUSES = ["Fully Cancelled", "Cancelled"]
FULLY_REPAID = "Fully Repaid"

# Label for a borrower name that normalisation empties.
EMPTY_BORROWER = "OTHER"

LOOKUP_SCHEMA = T.StructType(
    [T.StructField("country_code", T.StringType(), True), T.StructField("country", T.StringType(), True)]
)
TRANSLATION_SCHEMA = T.StructType(
    [T.StructField("borrower", T.StringType(), True), T.StructField("translated", T.StringType(), True)]
)

# Raw statement files delivered as text lines.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_number", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

# A message as a topic source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Spark DDL text of a schema, for CREATE TABLE and readers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
