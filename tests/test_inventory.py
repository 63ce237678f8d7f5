"""Inventory of delivered files, with results worked out by hand (all content made up for the tests)."""

import datetime as dt

import pytest

from carelake.operators import files
from carelake.plans import explore, verify
from tests.test_files import _zip

LONG_LINE = b"x" * (1572864 - len(b"BENE_ID,price\n"))
DELIVERED = [
    ("raw/beneficiary/b2/beneficiary_2020.csv", b"BENE_ID|SEX_IDENT_CD|ST\n1|2|3\n"),
    ("raw/beneficiary/b1/beneficiary_2020.csv", b"BENE_ID|SEX_IDENT_CD|ST\n 5|1|9\n6|1|9\n"),
    ("raw/claims/b1/claims.zip", _zip([("carrier.csv", b"CLM_ID|BENE_ID|SRVC_PRVDR_ID|PROVIDER_ID\n1|5|7|8\n")])),
    ("raw/other/b1/prices.csv", b"BENE_ID,price\n" + LONG_LINE),
    ("raw/other/b1/empty.csv", b""),
]


def listing(spark, rows):
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(path, when, len(content), content) for path, content in rows],
                                 "path string, modification_time timestamp, length bigint, content binary")


@pytest.fixture(scope="module")
def landed(spark):
    return listing(spark, DELIVERED)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_files_by_category(spark, landed):
    assert sorted(rows(files.files_by_category(files.classified(landed)))) == [
        ("Beneficiary", 2, 0.0), ("Claims", 1, 0.0), ("Other", 1, 1.5)]


def test_files_by_type_come_largest_first(spark, landed):
    assert rows(files.files_by_type(files.classified(landed))) == [
        ("Other", 1, 1.5, 2.0), ("Beneficiary 2020", 2, 0.0, 3.0), ("Carrier Claims", 1, 0.0, 4.0)]


def test_representative_file_is_the_first_by_path(spark, landed):
    found = files.representative(files.classified(landed)).select("file_type", "directory", "filename")
    assert sorted(rows(found)) == [
        ("Beneficiary 2020", "raw/beneficiary/b1", "beneficiary_2020.csv"),
        ("Carrier Claims", "raw/claims/b1/claims.zip", "carrier.csv"), ("Other", "raw/other/b1", "prices.csv")]


def test_files_by_size(spark, landed):
    assert rows(files.files_by_size(files.classified(landed))) == [
        ("raw/other/b1", "prices.csv", 2, 1.5), ("raw/beneficiary/b1", "beneficiary_2020.csv", 3, 0.0),
        ("raw/beneficiary/b2", "beneficiary_2020.csv", 3, 0.0), ("raw/claims/b1/claims.zip", "carrier.csv", 4, 0.0)]


def test_table_profile_counts_lines(spark, landed):
    assert sorted(rows(files.table_profile(landed))) == [
        ("Beneficiary 2020", "beneficiary_2020.csv", 3, 2, 3, 0.0), ("Carrier Claims", "carrier.csv", 2, 1, 4, 0.0),
        ("Other", "prices.csv", 2, 1, 2, 1.5)]


def test_sample_rows_keep_their_text(spark, landed):
    assert sorted(rows(files.sample_rows(landed, 1))) == [
        ("Beneficiary 2020", 2, " 5|1|9"), ("Carrier Claims", 2, "1|5|7|8"), ("Other", 2, LONG_LINE.decode())]
    assert len(rows(files.sample_rows(landed))) == 4


def test_id_columns_and_join_keys(spark, landed):
    ids = files.id_columns(landed)
    assert sorted(rows(ids)) == [
        ("Beneficiary 2020", "BENE_ID", 1), ("Beneficiary 2020", "SEX_IDENT_CD", 2), ("Carrier Claims", "BENE_ID", 2),
        ("Carrier Claims", "CLM_ID", 1), ("Carrier Claims", "SRVC_PRVDR_ID", 3), ("Other", "BENE_ID", 1)]
    types = ["Beneficiary 2020", "Carrier Claims", "Other"]
    assert sorted(rows(files.join_key_discovery(ids))) == [(a, b, ["BENE_ID"]) for a in types for b in types if a != b]


def test_exploration_describes_every_file(spark, landed):
    report = {r["file"]: r for r in explore.lake_exploration_report(landed).collect()}
    assert len(report) == 4
    chosen = report["raw/beneficiary/b1/beneficiary_2020.csv"]
    assert (chosen["representative"], chosen["lines"], chosen["delimiter"]) == (True, 3, "|")
    assert chosen["joinable_types"] == ["Carrier Claims", "Other"]
    assert not report["raw/beneficiary/b2/beneficiary_2020.csv"]["representative"]


def test_verification_lists_problems(spark):
    good = b"BENE_ID|BENE_BIRTH_DT|SEX_IDENT_CD\n1|2|3\n"
    claims = _zip([("a.csv", b'"CLM_ID",x\n1,2\n'), ("same.csv", good), ("notes.txt", b"hello")])
    found = rows(verify.delivery_verification(listing(spark, [
        ("raw/beneficiary/b1/good.csv", good), ("raw/beneficiary/b1/empty.csv", b""),
        ("raw/part_d/b1/head.csv", b"PDE_ID|BENE_ID\n"), ("raw/claims/b1/c.zip", claims),
        ("raw/claims/b1/cut.zip", claims[:60]), ("raw/claims/b1/damaged.zip", claims.replace(b"hello", b"hallo")),
        ("raw/other/b1/any.csv", b"a\n1\n")])))
    assert sorted(found) == [
        ("raw/beneficiary/b1/empty.csv", "beneficiary", ["empty"], []),
        ("raw/beneficiary/b1/good.csv", "beneficiary", ["repeated_content"], []),
        ("raw/claims/b1/c.zip/a.csv", "claims", ["missing_field"], ["BENE_ID", "NCH_CLM_TYPE_CD"]),
        ("raw/claims/b1/c.zip/same.csv", "claims", ["missing_field", "repeated_content"], ["CLM_ID", "NCH_CLM_TYPE_CD"]),
        ("raw/claims/b1/cut.zip", "claims", ["unreadable"], []),
        ("raw/claims/b1/damaged.zip", "claims", ["unreadable"], []),
        ("raw/other/b1/any.csv", "other", [], []),
        ("raw/part_d/b1/head.csv", "part_d", ["no_rows"], [])]
