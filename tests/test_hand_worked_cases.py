"""Small cases worked out by hand. All rows and files are made up for the tests."""

import datetime as dt
import tempfile
import time

from pyspark.sql import functions as F

from carelake.functions import casts
from carelake.operators import claims, drugs, profiling
from carelake.plans import convert
from carelake.sources import delimited, raw
from carelake.streaming import drug_event_stream


def test_monitor_counts_rows_of_all_part_files(spark, lake_small):
    root = tempfile.mkdtemp(prefix="carelake-parts-")
    events = raw.drug_event_raw(spark, lake_small)
    events.orderBy(F.xxhash64("PDE_ID", "SRVC_DT")).repartition(4).write.parquet(raw.table_path(root, raw.DRUG_EVENT_RAW))
    got = drug_event_stream.stream_quality_monitor_job(spark, root)
    want = events.groupBy(F.date_trunc("day", "delivered_at").alias("day")).count()
    assert sorted((r["window_start"], r["rows"]) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_ingest_replays_a_stopped_batch(spark, lake_small):
    base = tempfile.mkdtemp(prefix="carelake-replay-")
    events = raw.drug_event_raw(spark, lake_small)
    early = events.where(F.pmod(F.xxhash64("PDE_ID"), F.lit(2)) == 0)
    drug_event_stream.add_events(early, f"{base}/events", 0)
    # A batch that stopped half-way is written again under its number.
    drug_event_stream.add_events(events.limit(20), f"{base}/events", 1)
    drug_event_stream.add_events(events, f"{base}/events", 1)
    got = drug_event_stream.current_events(spark, f"{base}/events")
    drug_event_stream.add_events(events, f"{base}/whole", 0)
    want = drug_event_stream.current_events(spark, f"{base}/whole")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def _landed(spark, files):
    day = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(path, day, len(text), bytearray(text.encode())) for path, text in files.items()],
                                 "path string, modification_time timestamp, length long, content binary")


def test_conversion_goes_on_past_bad_files(spark):
    landed = _landed(spark, {
        "raw/a.csv": "x|y\n1|2\n", "raw/a.CSV": "x|y\n3|4\n", "raw/y.csv": "x\n1\n", "raw/y/b.csv": "x\n2\n",
        "raw/ok.csv": "ID|id\n7|8\n"})
    target = tempfile.mkdtemp(prefix="carelake-convert-")
    status = {r["file"]: r["status"] for r in convert.convert_deliveries(landed, target, strict=False).collect()}
    assert status == {"raw/a.csv": "failed", "raw/a.CSV": "failed", "raw/y.csv": "failed", "raw/y/b.csv": "failed",
                      "raw/ok.csv": "written"}
    assert spark.read.parquet(f"{target}/raw/ok").first().asDict() == {"ID": "7", "id_2": "8"}


def test_a_quote_opens_a_field_only_at_its_start(spark):
    lines = {'5" tube|6" tube|x': 3, '"a|b"|c': 2, '"a ""|"" b"|c|': 3, "": 1, 'x|"y"': 2}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r[0]: r[1] for r in rows.select("line", delimited.field_count("line")).collect()}
    assert got == lines


def test_numbers_and_dates_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("12.50\n", "2020-01-02\n", "12.50")], "a string, d string, b string").select(
        casts.lenient_amount("a"), casts.lenient_date("d"), casts.lenient_amount("b").cast("string")).first()
    assert tuple(row) == (None, None, "12.50")


def test_brand_share_is_zero_in_a_year_of_generics(spark):
    events = spark.createDataFrame([(dt.date(2020, 5, 1), "G", 10.0)], "service_date date, brand_generic_code string, total_cost double")
    row = drugs.brand_generic_share(events.withColumn("total_cost", F.col("total_cost").cast("decimal(10,2)"))).first()
    assert (row["brand_share"], row["brand_cost_share"]) == (0.0, 0.0)


def test_estimates_count_empty_text(spark):
    values = spark.createDataFrame([("",), ("A",), (None,)], "v string")
    assert round(profiling.profile_columns(values, "t", exact=False).first()["unique_values_estimate"]) == 2


def test_readmissions_of_one_person_with_many_stays(spark):
    n = 100_000
    day = F.date_add(F.lit(dt.date(2015, 1, 1)), (F.col("id") % 25).cast("int"))
    stays = spark.range(n).select(F.col("id").cast("string").alias("claim_id"), F.lit("1").alias("beneficiary_id"),
                                  day.alias("claim_start_date"), day.alias("claim_end_date"), F.lit("60").alias("claim_type_cd"))
    codes = spark.createDataFrame([("60", "Inpatient", "INP", "institutional")], "code string, label string, category string, claim_form string")
    began = time.monotonic()
    got = claims.inpatient_readmissions(stays, codes).groupBy("readmitted").count().collect()
    # Every stay but those of the last day is followed by one of the next day.
    assert {r[0]: r[1] for r in got} == {True: n - n // 25, False: n // 25}
    assert time.monotonic() - began < 60
