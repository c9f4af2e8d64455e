"""Property tests: text encodings invert exactly on generated values."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanflow.functions.codec import number_text
from loanflow.sources.statement_csv import split_fields

finite = st.floats(allow_nan=False, allow_infinity=False)
money = st.integers(min_value=-10**14, max_value=10**14).map(lambda cents: cents / 100)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(finite, money), min_size=20, max_size=60))
def test_number_text_reads_back_without_exponent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for value, text in df.select("x", number_text(F.col("x"))).collect():
        assert "E" not in text and "e" not in text
        assert float(text) == value or (value == 0 and float(text) == 0)
        assert not math.isnan(float(text))


def csv_field(text: str) -> str:
    if any(c in text for c in ',"\n\r') or text.startswith('"'):
        return '"' + text.replace('"', '""') + '"'
    return text


field_text = st.text(alphabet=st.sampled_from(list('ab ,"\n\tçé-1')), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(field_text, min_size=1, max_size=6), min_size=5, max_size=20))
def test_split_fields_inverts_csv_quoting(spark, records):
    lines = [",".join(csv_field(f) for f in fields) for fields in records]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == records


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code, name in pairs:
        parent[find(("c", code))] = find(("n", name))
    groups = {}
    for code, _ in pairs:
        groups.setdefault(find(("c", code)), set()).add(code)
    return {code: (min(members), len(members)) for members in groups.values() for code in members}


codes = st.sampled_from([f"C{i:02d}" for i in range(30)])
names = st.sampled_from([f"name {i}" for i in range(20)])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(codes, names), min_size=1, max_size=60))
def test_alias_groups_match_union_find(spark, pairs):
    from loanflow.operators.graph import country_alias_groups

    df = spark.createDataFrame(pairs, "country_code string, country string")
    got = {r["country_code"]: (r["group_code"], r["group_size"]) for r in country_alias_groups(df).collect()}
    assert got == union_find_groups(pairs)


def test_alias_groups_follow_a_long_chain(spark):
    from loanflow.operators.graph import country_alias_groups

    chain = [(f"C{i:02d}", f"name {i}") for i in range(25)] + [(f"C{i + 1:02d}", f"name {i}") for i in range(24)]
    df = spark.createDataFrame(chain, "country_code string, country string")
    got = {r["country_code"]: (r["group_code"], r["group_size"]) for r in country_alias_groups(df).collect()}
    assert set(got.values()) == {("C00", 25)}
