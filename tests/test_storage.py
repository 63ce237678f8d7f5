"""Readers for deliveries and tables stored as files (all files made up for the tests)."""

import os
import tempfile

from pyspark.sql import functions as F

from carelake.operators import files, silver, staging
from carelake.plans import catalog, convert
from carelake.sources import raw, storage
from carelake.tables import materialize
from tests.test_files import CLAIMS_A, PDE, _zip


def _folder():
    root = tempfile.mkdtemp(prefix="carelake-landed-")
    os.makedirs(os.path.join(root, "raw/claims/b1"))
    os.makedirs(os.path.join(root, "raw/part_d/b1"))
    with open(os.path.join(root, "raw/claims/b1/claims.zip"), "wb") as f:
        f.write(_zip([("d/a.csv", CLAIMS_A), ("inner.zip", b"x")]))
    with open(os.path.join(root, "raw/part_d/b1/pde.csv"), "wb") as f:
        f.write(PDE)
    open(os.path.join(root, "raw/part_d/b1/empty.csv"), "wb").close()
    return root


def test_folder_listing_feeds_file_jobs(spark):
    root = _folder()
    landed = storage.landed_from_folder(spark, root)
    assert sorted(r["path"] for r in landed.collect()) == [
        "raw/claims/b1/claims.zip", "raw/part_d/b1/empty.csv", "raw/part_d/b1/pde.csv"]
    det = {r["file"]: r["delimiter"] for r in files.delimiter_detection(landed).collect()}
    assert det == {"raw/claims/b1/claims.zip/a.csv": "|", "raw/part_d/b1/pde.csv": "|", "raw/part_d/b1/empty.csv": ","}
    status = {r["file"]: r["status"] for r in
              convert.convert_deliveries(landed, tempfile.mkdtemp(prefix="carelake-out-"), strict=False).collect()}
    assert status["raw/part_d/b1/empty.csv"] == "failed" and status["raw/part_d/b1/pde.csv"] == "written"


def test_delimited_reader_keeps_text_unless_inferring(spark):
    root = tempfile.mkdtemp(prefix="carelake-csv-")
    path = os.path.join(root, "codes.csv")
    with open(path, "w") as f:
        f.write("code|name\n01234|a\n7|b|extra\n9\n")
    text = storage.read_delimited(spark, path).orderBy("name").collect()
    assert [(r["code"], r["name"]) for r in text] == [("9", None), ("01234", "a"), ("7", "b")]
    inferred = storage.read_delimited(spark, path, infer=True)
    assert dict(inferred.dtypes)["code"] == "int"


def test_external_scan_and_merged_read(spark):
    root = tempfile.mkdtemp(prefix="carelake-ext-")
    spark.createDataFrame([("1", "a")], "x string, y string").write.parquet(os.path.join(root, "f1"))
    spark.createDataFrame([("2", "b")], "x string, z string").write.parquet(os.path.join(root, "sub/f2"))
    assert storage.scan_external(spark, root).count() == 2
    merged = storage.read_converted(spark, root)
    assert sorted(merged.columns) == ["x", "y", "z"]
    rows = {r["x"]: (r["y"], r["z"]) for r in merged.collect()}
    assert rows == {"1": ("a", None), "2": (None, "b")}


def test_materialize_by_layer(spark, lake_small):
    stg = staging.stg_beneficiaries(raw.beneficiary_raw(spark, lake_small))
    view = materialize(stg, " staging ", "stg_beneficiaries")
    assert spark.table("staging_stg_beneficiaries").count() == view.count()
    wh = tempfile.mkdtemp(prefix="carelake-wh-")
    table = materialize(silver.silver_beneficiaries(stg), "silver", "silver_beneficiaries", wh)
    assert os.path.isdir(os.path.join(wh, "silver", "silver_beneficiaries"))
    assert table.where(F.col("beneficiary_id").isNotNull()).count() == table.select("beneficiary_id").distinct() \
        .where(F.col("beneficiary_id").isNotNull()).count()


def test_merged_read_widens_conflicting_types(spark):
    root = tempfile.mkdtemp(prefix="carelake-widen-")
    spark.createDataFrame([(1, 10)], "x int, n int").write.parquet(os.path.join(root, "a"))
    spark.createDataFrame([("t", 20)], "x string, n bigint").write.parquet(os.path.join(root, "b"))
    spark.createDataFrame([(None, 30)], "x string, n int").write.parquet(os.path.join(root, "c/d"))
    merged = storage.read_converted(spark, root)
    assert dict(merged.dtypes) == {"x": "string", "n": "bigint"}
    assert sorted((r["x"], r["n"]) for r in merged.collect() if r["x"] is not None) == [("1", 10), ("t", 20)]
    assert merged.count() == 3
    assert storage.widest_type(["int", "double"]) == "double"
    assert storage.widest_type(["int", "decimal(10,2)"]) == "double"
    assert storage.widest_type(["date", "string"]) == "string"


def test_catalog_sees_files_that_land_later(spark):
    root = _folder()
    lake = catalog.DeliveryCatalog(lambda: storage.landed_from_folder(spark, root))
    assert lake.sql("select count(*) from claims").first()[0] == 4
    with open(os.path.join(root, "raw/claims/b1/late.csv"), "w") as f:
        f.write("CLM_ID|NEW_CODE\n77|x\n")
    os.makedirs(os.path.join(root, "raw/other/b1"))
    with open(os.path.join(root, "raw/other/b1/o.csv"), "w") as f:
        f.write("A\n1\n")
    assert lake.sql("select CLM_ID, NEW_CODE, BENE_ID from claims where NEW_CODE is not null").collect() == [("77", "x", None)]
    assert lake.table("claims").count() == 5 and lake.table("other").collect()[0]["A"] == "1"
    tables = lake.tables
    lake.refresh()
    assert lake.tables is tables
