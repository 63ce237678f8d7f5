"""Delivered-file jobs on hand-made archives and CSV files (all content made up for the tests)."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from carelake.operators import files
from carelake.plans import catalog, convert
from carelake.sources import archives, delimited

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


CLAIMS_A = (b"CLM_ID|BENE_ID|CLM_FROM_DT\r\n"
            b"1|-5|2020-01-02\r\n"
            b"2|\"x|y\"|2020-01-03\r\n"
            b"3|-6\r\n"
            b"4|-7|2020-01-04|EXTRA\r\n")
CLAIMS_B = b"CLM_FROM_DT|CLM_ID|BENE_ID\n2021-05-06|9|-8\n"
PDE = b"BENE_ID|PDE_ID|SRVC_DT\n-1|100|2022-02-02\n -2 |0101|\n"


def landed(spark, extra=()):
    inner = _zip([("z.csv", b"a|b\n1|2\n")])
    rows = [
        ("raw/claims/b1/claims.zip", T0, _zip([("d/", b""), ("d/a.csv", CLAIMS_A), ("b.CSV", CLAIMS_B),
                                              ("inner.zip", inner), ("notes.txt", b"hello\n")])),
        ("raw/claims/b1/empty.csv", T0, b""),
        ("raw/claims/b1/head.csv", T0 + dt.timedelta(days=1), b"CLM_ID|BENE_ID|NEW_COL\n"),
        ("raw/claims/b1/README.txt", T0, b"notes\n"),
        ("raw/part_d/b1/pde.csv", T0, PDE),
        *extra,
    ]
    return spark.createDataFrame([(p, t, len(c), c) for p, t, c in rows],
                                 "path string, modification_time timestamp, length bigint, content binary")


def test_archive_extract_flattens_and_skips_nested(spark):
    out = archives.archive_extract(landed(spark)).orderBy("member", "line_no").collect()
    members = sorted({r["member"] for r in out})
    assert members == ["a.csv", "b.CSV", "notes.txt"]
    a = [r for r in out if r["member"] == "a.csv"]
    assert [r["line_no"] for r in a] == [1, 2, 3, 4, 5]
    assert a[2]["line"] == '2|"x|y"|2020-01-03'
    assert all(not r["line"].endswith("\r") for r in out)
    assert [r["line"] for r in out if r["member"] == "notes.txt"] == ["hello"]


def test_archive_member_collision_fails(spark):
    bad = ("raw/claims/b2/claims.zip", T0, _zip([("x/a.csv", b"h\n1\n"), ("y/a.csv", b"h\n2\n")]))
    with pytest.raises(Exception, match="share the name"):
        archives.archive_extract(landed(spark, [bad])).collect()


def test_manifest_and_delimiters(spark):
    man = files.file_manifest(landed(spark)).collect()
    assert sorted(r["filename"] for r in man) == ["empty.csv", "head.csv", "pde.csv"]
    det = {r["file"]: (r["delimiter"], r["occurrences"]) for r in files.delimiter_detection(landed(spark)).collect()}
    assert det["raw/claims/b1/empty.csv"] == (",", 0)
    assert det["raw/claims/b1/claims.zip/a.csv"] == ("|", 2)
    assert "raw/claims/b1/claims.zip/notes.txt" not in det
    assert "raw/claims/b1/claims.zip/inner.zip/z.csv" not in det


def test_file_summary_skips_zero_byte(spark):
    summary = {r["filename"]: r for r in files.file_summary(landed(spark)).collect()}
    assert "empty.csv" not in summary
    assert summary["a.csv"]["columns"] == 3
    assert summary["a.csv"]["column_sample"] == ["CLM_ID", "BENE_ID", "CLM_FROM_DT"]
    assert summary["a.csv"]["directory"] == "raw/claims/b1/claims.zip"


def test_read_by_header_name_pads_and_drops(spark):
    out = delimited.claim_file_read(landed(spark)).orderBy("file", "line_no").collect()
    by = {(r["file"].rsplit("/", 1)[-1], r["line_no"]): r for r in out}
    assert by[("b.CSV", 2)]["CLM_ID"] == "9" and by[("b.CSV", 2)]["CLM_FROM_DT"] == "2021-05-06"
    assert by[("a.csv", 3)]["BENE_ID"] == "x|y"
    assert by[("a.csv", 4)]["CLM_FROM_DT"] is None
    assert by[("a.csv", 5)]["CLM_FROM_DT"] == "2020-01-04"
    assert by[("a.csv", 2)]["PRVDR_NUM"] is None
    pde = delimited.drug_event_file_read(landed(spark)).orderBy("line_no").collect()
    assert [(r["PDE_ID"], r["BENE_ID"], r["SRVC_DT"]) for r in pde] == [("100", "-1", "2022-02-02"),
                                                                          ("0101", " -2 ", None)]


def test_convert_reports_and_reruns_cleanly(spark):
    target = tempfile.mkdtemp(prefix="carelake-convert-")
    status = {r["file"]: r for r in convert.convert_deliveries(landed(spark), target, strict=False).collect()}
    a = status["raw/claims/b1/claims.zip/a.csv"]
    assert (a["rows"], a["corrupt"], a["status"]) == (4, 2, "written")
    assert status["raw/claims/b1/empty.csv"]["status"] == "failed"
    assert status["raw/claims/b1/head.csv"]["status"] == "failed"
    folder = os.path.join(target, "raw/claims/b1/claims.zip/a")
    first = spark.read.parquet(folder)
    assert first.columns == ["CLM_ID", "BENE_ID", "CLM_FROM_DT"] and first.count() == 4
    assert not os.path.exists(os.path.join(target, "raw/claims/b1/head"))
    convert.convert_deliveries(landed(spark), target, strict=False)
    assert spark.read.parquet(folder).count() == 4
    corrupt = spark.read.parquet(os.path.join(target, "_reports/corrupt_lines")).orderBy("line_no").collect()
    assert [(r["line_no"], r["fields"], r["expected"]) for r in corrupt
            if r["file"].endswith("a.csv")] == [(4, 2, 3), (5, 4, 3)]
    with pytest.raises(convert.DeliveryConversionError):
        convert.convert_deliveries(landed(spark), tempfile.mkdtemp(prefix="carelake-convert-"))


def test_convert_fails_at_once_without_input(spark):
    none = landed(spark).where(F.col("path").endswith(".txt"))
    with pytest.raises(convert.DeliveryConversionError, match="no delivered"):
        convert.convert_deliveries(none, tempfile.mkdtemp(prefix="carelake-convert-"))


def test_catalog_and_drift(spark):
    files_df = catalog.dataset_files(landed(spark))
    cols = {(r["dataset"], r["column"]): r for r in catalog.catalog_columns(files_df).collect()}
    assert cols[("claims", "CLM_ID")]["files_with"] == 2 and cols[("claims", "CLM_ID")]["files"] == 2
    assert ("claims", "NEW_COL") not in cols
    drift = catalog.schema_drift(files_df).collect()
    assert drift == [] or all(r["dataset"] == "claims" for r in drift)
    later = ("raw/claims/b3/dme.csv", T0 + dt.timedelta(days=5), b"CLM_ID|DMERC_ID\n5|7\n")
    drift = {(r["file"], r["column"]): r["change"] for r in catalog.schema_drift(
        catalog.dataset_files(landed(spark, [later]))).collect()}
    assert drift[("raw/claims/b3/dme.csv", "DMERC_ID")] == "added"
    assert drift[("raw/claims/b3/dme.csv", "BENE_ID")] == "missing"
    assert drift[("raw/claims/b3/dme.csv", "CLM_FROM_DT")] == "missing"


def test_listing_of_a_header_longer_than_the_inspected_head(spark):
    long_header = "|".join(f"C{i:07d}" for i in range(150_000))
    rows = [("raw/x/b/long.csv", T0, (long_header + "\r\n1|2\n").encode()),
            ("raw/x/b/only.csv", T0, long_header.encode()),
            ("raw/x/b/crlf.csv", T0, b"a|b\r\n"),
            ("raw/x/b/blank.csv", T0, b"a|b\n\n")]
    df = spark.createDataFrame([(p, t, len(c), c) for p, t, c in rows],
                               "path string, modification_time timestamp, length bigint, content binary")
    got = {r["file"]: (r["first_line"], r["has_data"]) for r in archives.delivered_files(df).collect()}
    assert len(long_header) > archives.HEAD_BYTES
    assert got["raw/x/b/long.csv"] == (long_header, True)
    assert got["raw/x/b/only.csv"] == (long_header, False)
    assert got["raw/x/b/crlf.csv"] == ("a|b", False)
    assert got["raw/x/b/blank.csv"] == ("a|b", True)
