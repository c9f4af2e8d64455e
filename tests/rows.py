"""Small statement rows built by tests.  All names, codes and amounts are made
up for the tests."""

from __future__ import annotations

import datetime as dt

from loanflow.schema import RAW_COLUMNS, RAW_SCHEMA

D = dt.date


def raw_row(**values):
    """One raw statement row: sensible defaults, overridden by ``values``."""
    base = {
        "end_of_period": D(2020, 12, 31),
        "loan_number": "LN0000000001",
        "region": "Northern Reach",
        "country_code": "NV",
        "country": "Norvaland",
        "borrower": "Ministry of Finance",
        "gaurantor_countrycode": "NV",
        "gaurantor_country": "Norvaland",
        "loan_type": "FXL",
        "loan_status": "Repaying",
        "interest_rate": 3.25,
        "curr_of_commitment": "",
        "project_id": "P1",
        "project_name": "Roads",
        "first_repayment_date": D(2021, 1, 1),
        "last_repayment_date": D(2031, 1, 1),
        "agreement_signing_date": D(2019, 1, 6),
        "board_approval_date": D(2019, 1, 1),
        "effective_date": D(2019, 6, 1),
        "closed_date": D(2025, 1, 1),
        "last_disbursed_date": D(2024, 1, 1),
    }
    for c in RAW_COLUMNS:
        base.setdefault(c, 100.0)
    base.update(values)
    return tuple(base[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def lookup_frame(spark, pairs):
    return spark.createDataFrame(pairs, "country_code string, country string")


def translation_frame(spark, pairs):
    return spark.createDataFrame(pairs, "borrower string, translated string")
