"""The whole refresh: its results, and what a stop after any step leaves (all files are made up for the tests)."""

import os
import tempfile

import pytest

from carelake.operators import quality, staging
from carelake.plans import lake_refresh, refresh
from carelake.sources import delimited, raw
from tests.test_conversion import damaged, landed

BENEFICIARIES = b"BENE_ID|BENE_BIRTH_DT|SEX_IDENT_CD|BENE_ENROLLMT_REF_YR\n-1|1950-01-02|1|2020\n-2||7|2020\n"
CLAIMS = b"CLM_ID|BENE_ID|NCH_CLM_TYPE_CD\n1|-1|60\n2|-9|99\n"
DRUGS = b"PDE_ID|BENE_ID|SRVC_DT\n5|-1|2020-01-01\n5|-1|2020-01-01\n"


@pytest.fixture
def files(spark):
    return landed(spark, {"raw/beneficiary/b/y.csv": BENEFICIARIES, "raw/claims/b/c.csv": CLAIMS, "raw/claims/b/d.zip": damaged(8)[:-9],
                          "raw/part_d/b/pde.csv": DRUGS, "raw/part_d/b/empty.csv": b""})


def failures(rows):
    return {(r["model"], r["column"], r["check"]): r["failures"] for r in rows if r["failures"]}


WANT = {("stg_beneficiaries", "birth_date", "not_null"): 1, ("stg_beneficiaries", "gender", "accepted_values"): 1,
        ("stg_claims", "beneficiary_id", "relationships"): 1, ("stg_claims", "claim_type_cd", "accepted_values"): 1,
        ("stg_part_d_events", "prescription_event_id", "unique"): 1}


def test_stopped_runs_go_on(spark, files, monkeypatch):
    base, write, finished = tempfile.mkdtemp(prefix="carelake-refresh-"), lake_refresh.write_table, []

    def stopping(table, path, **options):
        """Stops at each write once."""
        if path not in finished:
            finished.append(path)
            raise InterruptedError(path)
        return write(table, path, **options)

    monkeypatch.setattr(lake_refresh, "write_table", stopping)
    for _ in range(40):
        try:
            found = lake_refresh.refresh_lake(files, base)
            break
        except InterruptedError:
            continue
    assert len(finished) == 14 and len(found.collect()) == 20
    assert failures(found.collect()) == WANT
    run = os.path.join(base, lake_refresh.run_name(files))
    assert spark.read.parquet(f"{run}/silver_beneficiaries").count() == 2
    status = {r["file"]: r["status"] for r in spark.read.parquet(f"{run}/status_claims").collect()}
    assert status == {"raw/claims/b/c.csv": "written", "raw/claims/b/d.zip": "failed"}
    assert spark.sql("select count(*) from claims").first()[0] == 2


def test_refresh_equals_direct_reads(spark, lake_mid):
    files = raw.landed_files(spark, lake_mid)
    base = tempfile.mkdtemp(prefix="carelake-refresh-")
    beneficiaries = refresh.refresh_silver(files, f"{base}/converted", f"{base}/silver")
    staged = spark.table("stg_beneficiaries")
    models = {"stg_beneficiaries": staged, "silver_beneficiaries": beneficiaries,
              "stg_claims": staging.stg_claims(delimited.claim_file_read(files)),
              "stg_part_d_events": staging.stg_part_d_events(delimited.drug_event_file_read(files))}
    want = sorted(map(tuple, quality.run_model_tests(models).collect()))
    assert sorted(map(tuple, lake_refresh.lake_refresh_with_tests_job(spark, lake_mid).collect())) == want
