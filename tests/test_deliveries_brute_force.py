"""Delivered-file readers against a plain Python parser of the same landed files."""

import csv
import io
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake import specs
from carelake.operators import silver
from carelake.plans import refresh
from carelake.sources import delimited, raw


@pytest.fixture(params=["sf0.01", "odd"])
def lake_files(request):
    import os
    from tests.conftest import data_dir
    return os.path.join(data_dir(), request.param)


def _files(lake, prefix, members=True):
    """(file name, text) of delivered CSV files under ``prefix``, archive members flattened."""
    table = pq.read_table(f"{lake}/landed_files.parquet", columns=["path", "content"]).to_pylist()
    for row in table:
        path, content = row["path"], row["content"]
        if not path.startswith(prefix):
            continue
        if path.lower().endswith(".zip") and members:
            zf = zipfile.ZipFile(io.BytesIO(content))
            for info in zf.infolist():
                base = info.filename.rsplit("/", 1)[-1]
                if info.is_dir() or base.lower().endswith(".zip") or not base.lower().endswith(".csv"):
                    continue
                yield f"{path}/{base}", zf.read(info).decode("utf-8")
        elif path.lower().endswith(".csv"):
            yield path, content.decode("utf-8")


def _delimiter(header):
    header = header.strip()
    counts = [(header.count(d), -i, d) for i, d in enumerate(specs.DELIMITER_CANDIDATES)]
    return max(counts)[2]


def _rows(lake, prefix, fields, members=True, detect=False):
    out = {}
    for name, text in _files(lake, prefix, members):
        lines = text.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
        if len(lines) < 2:
            continue
        sep = _delimiter(lines[0]) if detect else "|"
        header = next(csv.reader([lines[0]], delimiter=sep, quotechar='"'))
        for n, line in enumerate(lines[1:], start=2):
            values = next(csv.reader([line], delimiter=sep, quotechar='"'), [])
            by_name = {h: (values[i] if i < len(values) else None) for i, h in enumerate(header)}
            out[(name, n)] = tuple(by_name.get(f) or None for f in fields)
    return out


def test_claim_file_read_matches_python_parser(spark, lake_files):
    want = _rows(lake_files, "raw/claims/", specs.CLAIM_RAW_FIELDS)
    got = {(r["file"], r["line_no"]): tuple(r[f] for f in specs.CLAIM_RAW_FIELDS)
           for r in delimited.claim_file_read(raw.landed_files(spark, lake_files)).collect()}
    assert got == want


def test_drug_event_file_read_matches_python_parser(spark, lake_files):
    want = _rows(lake_files, "raw/part_d/", specs.DRUG_EVENT_RAW_FIELDS, members=False)
    got = {(r["file"], r["line_no"]): tuple(r[f] for f in specs.DRUG_EVENT_RAW_FIELDS)
           for r in delimited.drug_event_file_read(raw.landed_files(spark, lake_files)).collect()}
    assert got == want


def test_refresh_equals_silver_of_parsed_files(spark, lake_files):
    fields = specs.BENEFICIARY_RAW_FIELDS
    rows = list(_rows(lake_files, "raw/beneficiary/", fields, detect=True).values())
    parsed = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))
    want = silver.silver_from_raw(parsed)
    base = tempfile.mkdtemp(prefix="carelake-refresh-")
    got = refresh.refresh_silver(raw.landed_files(spark, lake_files), f"{base}/converted", f"{base}/silver")
    cols = want.columns
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.where(F.col("beneficiary_id").isNotNull()).count() > 0
