"""Row-level rules on small hand-made rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carelake import specs
from carelake.functions import casts, codes
from carelake.operators import files, profiling, quality, silver, staging


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def collect(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_lenient_dates(spark):
    df = one_col(spark, ["1950-08-16", "16-Aug-1950", "6-Aug-1950", "31-Feb-1950", "1950-02-30", "19500816",
                         "0000-00-00", " 1950-08-16", None])
    assert collect(df, casts.lenient_date("v")) == [
        dt.date(1950, 8, 16), dt.date(1950, 8, 16), dt.date(1950, 8, 6), None, None, None, None, None, None]


def test_lenient_whole_numbers(spark):
    df = one_col(spark, ["2.5", "-2.5", "2019.0", "12", "1,234", "N/A", "", "1e3", None])
    assert collect(df, casts.lenient_whole("v")) == [3, -3, 2019, 12, None, None, None, None, None]


def test_lenient_amounts(spark):
    df = one_col(spark, ["1.005", "12.345", "-3.2", "123456789.00", "1,234.56", "N/A", "", None])
    assert collect(df, casts.lenient_amount("v")) == [
        Decimal("1.01"), Decimal("12.35"), Decimal("-3.20"), None, None, None, None, None]


def test_text_width_never_truncates(spark):
    df = one_col(spark, ["abc", "ab", " 1", "1", None])
    assert collect(df, casts.bounded_text("v", 2)) == [None, "ab", " 1", "1", None]
    assert collect(df, casts.bounded_text("v", 1)) == [None, None, None, "1", None]


def test_code_normalization(spark):
    df = one_col(spark, ["1", "0", "M", None, "2"])
    assert collect(df, codes.normalize_code("v", ["1", "2"])) == ["1", "U", "U", "U", "2"]
    race = one_col(spark, ["5", "6"])
    assert collect(race, codes.normalize_code("v", ["1", "2", "3", "4", "5"])) == ["5", "U"]


def test_sentinels_and_zip(spark):
    assert collect(one_col(spark, ["99", "09"]), codes.nullify_sentinel("v", "99")) == [None, "09"]
    assert collect(one_col(spark, ["999", "099"]), codes.nullify_sentinel("v", "999")) == [None, "099"]
    assert collect(one_col(spark, [0, 12], "bigint"), codes.nullify_sentinel("v", 0)) == [None, 12]
    z = one_col(spark, ["021391234", " 10001 ", "1234", "ABCDEF", None])
    assert collect(z, codes.normalize_zip("v")) == ["02139", "10001", None, "ABCDE", None]


def _stg_row(**kw):
    base = {c: None for c, _, _, _ in specs.STG_BENEFICIARIES}
    base.update(kw)
    return base


def _stg_frame(spark, rows):
    raw_fields = {c: f for c, f, _, _ in specs.STG_BENEFICIARIES}
    data = [{raw_fields[k]: (None if v is None else str(v)) for k, v in r.items()} for r in rows]
    df = spark.createDataFrame(data, ", ".join(f"{f} string" for f in raw_fields.values()))
    return staging.stg_beneficiaries(df)


def test_silver_age_flags_and_latest(spark):
    rows = [
        _stg_row(beneficiary_id="a", birth_date="1950-12-31", enrollment_year="2023", part_a_status="10",
                 part_b_status="11", part_d_months="1"),
        _stg_row(beneficiary_id="a", birth_date="1950-12-31", enrollment_year="2025", part_a_status="10",
                 part_b_status="12", part_d_months="0"),
        _stg_row(beneficiary_id="b", birth_date="1950-12-31", death_date="2020-01-01", enrollment_year="2020",
                 part_b_status="10", part_d_months="-1"),
        _stg_row(beneficiary_id="c", enrollment_year="2020", part_a_status="11", part_b_status="10"),
        _stg_row(beneficiary_id=None, enrollment_year="2020"),
        _stg_row(beneficiary_id=None, enrollment_year="2021"),
    ]
    out = {r["beneficiary_id"]: r for r in silver.silver_beneficiaries(_stg_frame(spark, rows)).collect()}
    assert len(out) == 4
    assert out["a"]["enrollment_year"] == 2025 and out["a"]["age"] == 75
    assert out["a"]["has_full_coverage"] is False and out["a"]["has_drug_coverage"] is False
    assert out["a"]["part_d_months"] is None
    assert out["b"]["age"] == 70 and out["b"]["is_deceased"] is True and out["b"]["has_full_coverage"] is False
    assert out["c"]["age"] is None and out["c"]["has_full_coverage"] is True
    assert out[None]["enrollment_year"] == 2021 and out[None]["gender"] == "U"


def test_percentage_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (0, 0), (1, 3), (2, 3)], "f bigint, t bigint")
    assert collect(df, quality.percentage("f", "t")) == [Decimal("14.38"), None, Decimal("33.33"), Decimal("66.67")]


def test_unique_accepted_relationships(spark):
    u = one_col(spark, ["a", "a", "a", "b", None, None])
    assert [tuple(r) for r in quality.check_unique(u, "v").collect()] == [("a", 3)]
    acc = one_col(spark, ["10", "81", "81", "1x", None])
    got = sorted(tuple(r) for r in quality.check_accepted_values(acc, "v", ["10", "20"]).collect())
    assert got == [("1x", 1), ("81", 2)]
    child = one_col(spark, ["a", "z", "z", None])
    parent = one_col(spark, ["a", "a"])
    assert sorted(r[0] for r in quality.check_relationships(child, "v", parent, "v").collect()) == ["z", "z"]


def test_delimiter_and_file_types(spark):
    heads = one_col(spark, ["a,b;c", "abc", "a|b|c;d", "x\ty\tz", " a;b;c "])
    got = [(r[0], r[1]) for r in heads.select(files.detect_delimiter(files.trimmed_header(F.col("v"))).alias("d"))
           .select("d.delimiter", "d.occurrences").collect()]
    assert got == [(",", 1), (",", 0), ("|", 2), ("\t", 2), (";", 2)]
    names = one_col(spark, ["beneficiary_2015.csv", "beneficiary.csv", "HHA.csv", "pde.csv", "beneficiary_fix.csv",
                            "Outpatient_2019.CSV"])
    assert collect(names, files.type_of("v")) == [
        "Beneficiary 2015", "Beneficiary unknown", "Home Health Claims", "Other", "Beneficiary fix",
        "Outpatient Claims"]
    assert collect(names, files.category_of("v")) == ["Beneficiary", "Beneficiary", "Claims", "Other",
                                                       "Beneficiary", "Claims"]


def test_column_profile_edges(spark):
    long = "x" * 51
    df = spark.createDataFrame([(None, long, 1), (None, "b", -10), (None, "b", 9)], "e string, s string, n bigint")
    out = {r["column"]: r for r in profiling.profile_columns(df, "t").collect()}
    assert out["e"]["sample_value"] == "NULL" and out["e"]["unique_values"] == 0 and out["e"]["has_nulls"] is True
    assert out["s"]["sample_value"] == "b" and out["s"]["unique_values"] == 2
    assert out["n"]["sample_value"] == "-10" and out["n"]["unique_values"] == 3 and out["n"]["has_nulls"] is False
    cut = profiling.profile_columns(spark.createDataFrame([(long,)], "s string"), "t").first()["sample_value"]
    assert cut == "x" * 47 + "..."
