"""Incremental loads, streams and estimates against exact or brute-force answers."""

import datetime as dt
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from carelake import specs
from carelake.operators import claims, profiling, quality, staging
from carelake.plans import incremental
from carelake.sources import raw
from carelake.streaming import claims_stream, drug_event_stream


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_claims_load_survives_a_stop(spark, lake):
    src = raw.claim_raw(spark, lake)
    root = tempfile.mkdtemp(prefix="carelake-claims-")
    cut = src.select(F.percentile_approx(F.unix_micros("delivered_at"), 0.3)).first()[0]
    incremental.load_claim_deliveries(src, root, until=dt.datetime.fromtimestamp(cut / 1e6, dt.timezone.utc))
    # A run that wrote data but stopped before recording it in the ledger.
    src.limit(50).withColumn("run", F.lit("stopped")).write.mode("append").partitionBy("run").parquet(f"{root}/data")
    incremental.load_claim_deliveries(src, root)
    _same_multiset(incremental.claims_table(spark, root), src)
    assert incremental.load_claim_deliveries(src, root) == 0
    _same_multiset(incremental.claims_table(spark, root), src)


def test_a_partly_written_ledger_hides_and_repeats_nothing(spark, lake_small):
    src = raw.claim_raw(spark, lake_small)
    root = tempfile.mkdtemp(prefix="carelake-claims-")
    recorded = src.select(*incremental.DELIVERY_KEY).distinct().orderBy(*incremental.DELIVERY_KEY).limit(5)
    # A run that wrote all rows but stopped when only some of its deliveries were in the ledger.
    src.withColumn("run", F.lit("stopped")).write.partitionBy("run").parquet(f"{root}/data")
    recorded.withColumn("run", F.lit("stopped")).withColumn("applied_at", F.current_timestamp()).write.parquet(f"{root}/ledger")
    _same_multiset(incremental.claims_table(spark, root), src.join(recorded, incremental.DELIVERY_KEY, "left_semi").select(src.columns))
    incremental.load_claim_deliveries(src, root)
    _same_multiset(incremental.claims_table(spark, root), src)


def test_late_deliveries_are_applied_once(spark, lake_small):
    src = raw.claim_raw(spark, lake_small)
    # Made up: another file that landed at the same moment as the latest delivery.
    newest = src.select(F.max(F.unix_micros("delivered_at"))).first()[0]
    twin = src.where(F.unix_micros("delivered_at") == newest).withColumn("source_file", F.lit("twin.csv"))
    root = tempfile.mkdtemp(prefix="carelake-claims-")
    early = src.where((F.pmod(F.xxhash64("delivered_at"), F.lit(3)) > 0) | (F.unix_micros("delivered_at") == newest))
    everything = src.unionByName(twin)
    first = incremental.load_claim_deliveries(early, root)
    second = incremental.load_claim_deliveries(everything, root)
    assert first + second == everything.select(*incremental.DELIVERY_KEY).distinct().count() and second > 1
    _same_multiset(incremental.claims_table(spark, root), everything)
    assert incremental.load_claim_deliveries(everything, root) == 0


def test_claim_lines_of_new_deliveries_are_not_shuffled(spark, lake_small, capsys):
    src = raw.claim_raw(spark, lake_small)
    root = tempfile.mkdtemp(prefix="carelake-claims-")
    middle = src.select(F.percentile_approx(F.unix_micros("delivered_at"), 0.5)).first()[0]
    incremental.load_claim_deliveries(src, root, until=dt.datetime.fromtimestamp(middle / 1e6, dt.timezone.utc))
    incremental.claims_table(spark, root).explain()
    incremental.pending_lines(src, spark.read.parquet(f"{root}/ledger")).explain()
    plans = capsys.readouterr().out
    assert plans.count("FileScan") == 2 and "Exchange" not in plans and "Join" not in plans


def test_weekly_sums_of_parts_equal_those_of_the_whole(spark, lake_small):
    lines = claims_stream.typed_lines(raw.claim_raw(spark, lake_small))
    odd = F.pmod(F.xxhash64("claim_start_date"), F.lit(2)) == 1
    parts = claims_stream.week_sums(lines.where(odd)).unionByName(claims_stream.week_sums(lines.where(~odd)))
    _same_multiset(claims_stream.weekly_paid(parts), claims_stream.weekly_paid(claims_stream.week_sums(lines)))


def test_weekly_stream_reads_only_new_lines(spark, lake_small):
    lake, base = tempfile.mkdtemp(prefix="carelake-lake-"), tempfile.mkdtemp(prefix="carelake-weekly-")
    src = raw.claim_raw(spark, lake_small)
    early = F.pmod(F.xxhash64("delivered_at"), F.lit(2)) == 0
    src.where(early).write.parquet(f"{lake}/claim_raw.parquet")
    claims_stream.weekly_claims_paid_stream_job(spark, lake, base)
    src.where(~early).write.mode("append").parquet(f"{lake}/claim_raw.parquet")
    got = claims_stream.weekly_claims_paid_stream_job(spark, lake, base)
    _same_multiset(got, claims_stream.weekly_paid(claims_stream.week_sums(claims_stream.typed_lines(src))))
    seen = spark.read.parquet(f"{base}/sums").groupBy("batch").agg(F.sum("lines").alias("lines")).collect()
    typed = claims_stream.typed_lines(src)
    assert sorted(r["lines"] for r in seen) == sorted([typed.where(early).count(), typed.where(~early).count()])


def _bene_rows(spark):
    # Made-up snapshot rows: a correction of the same year, an older year landing late, NULL years and keys.
    fields = [f for _, f, _, _ in specs.STG_BENEFICIARIES if f not in ("VALID_FROM", "VALID_TO")]
    def row(bid, year, zip_code, day):
        r = {f: None for f in fields}
        r.update(BENE_ID=bid, BENE_ENROLLMT_REF_YR=year, BENE_ZIP_CD=zip_code, SEX_IDENT_CD="1")
        r["delivered_at"] = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
        return r
    rows = [row("1", "2023", "11111", 1), row("1", "2023", "22222", 2), row("1", "2022", "33333", 3),
            row("2", None, "44444", 1), row("2", "2020", "55555", 2), row("3", "2021", "99999", 4),
            row("3", None, "66666", 5), row(None, "2020", "77777", 1), row(None, "2019", "88888", 2)]
    schema = ", ".join(f"{f} string" for f in fields) + ", delivered_at timestamp"
    return spark.createDataFrame([tuple(r[f] for f in fields) + (r["delivered_at"],) for r in rows], schema)


def _brute_upsert(rows):
    stored = {}
    for r in sorted(rows, key=lambda r: r["delivered_at"]):
        key, year = r["BENE_ID"], r["BENE_ENROLLMT_REF_YR"]
        old = stored.get(key)
        y_new = -1 if year is None else int(year)
        y_old = None if old is None else (-1 if old["BENE_ENROLLMT_REF_YR"] is None else int(old["BENE_ENROLLMT_REF_YR"]))
        if old is None or y_new >= y_old:
            stored[key] = r
    return {k: v["BENE_ZIP_CD"] for k, v in stored.items()}


def test_silver_upsert_matches_sequential_application(spark):
    df = _bene_rows(spark)
    root = tempfile.mkdtemp(prefix="carelake-upsert-")
    incremental.merge_snapshots(df.where(F.dayofmonth("delivered_at") <= 2), root)
    incremental.merge_snapshots(df.where(F.dayofmonth("delivered_at") > 2), root)
    incremental.merge_snapshots(df.where(F.dayofmonth("delivered_at") <= 2), root)
    got = {r["beneficiary_id"]: r["zip_code"] for r in incremental.silver_view(root, spark).collect()}
    want = _brute_upsert([r.asDict() for r in df.collect()])
    assert got == want


def test_drug_event_ingest_equals_batch_definition(spark, lake):
    base = tempfile.mkdtemp(prefix="carelake-ingest-")
    got = drug_event_stream.drug_event_stream_ingest_job(spark, lake, base=base)
    cols = got.columns
    want = staging.drug_events(raw.drug_event_raw(spark, lake)).select(*cols)
    _same_multiset(got, want)
    again = drug_event_stream.drug_event_stream_ingest_job(spark, lake, base=base)
    _same_multiset(again, want)


def test_quality_monitor_equals_batch_counts(spark, lake_small):
    base = tempfile.mkdtemp(prefix="carelake-monitor-")
    got = {r["window_start"]: (r["rows"], r["missing_rx"], r["missing_beneficiary"])
           for r in drug_event_stream.stream_quality_monitor_job(spark, lake_small, base=base).collect()}
    pdf = raw.drug_event_raw(spark, lake_small).toPandas()
    pdf["day"] = pd.to_datetime(pdf["delivered_at"]).dt.tz_localize(None).dt.floor("D")
    want = {d.to_pydatetime(): (len(g), int(g["PROD_SRVC_ID"].isna().sum()), int(g["BENE_ID"].isna().sum()))
            for d, g in pdf.groupby("day")}
    assert got == want


def test_weekly_paid_matches_brute_force(spark, lake):
    lines = claims_stream.typed_lines(raw.claim_raw(spark, lake)).toPandas()
    lines["delivered_at"] = pd.to_datetime(lines["delivered_at"])
    want = {}
    for r in lines.itertuples():
        earlier = lines[lines["delivered_at"] < r.delivered_at]["claim_start_date"]
        week = r.claim_start_date - dt.timedelta(days=r.claim_start_date.weekday())
        late = len(earlier) > 0 and (earlier.max() - (week + dt.timedelta(days=7))).days > 60
        w = want.setdefault(week, [0, 0, 0])
        if late:
            w[2] += 1
        else:
            w[0] += 1
            w[1] += 0 if r.claim_payment_amount is None else r.claim_payment_amount
    got = {r["week_start"]: [r["lines"], r["payment"], r["dropped"]]
           for r in claims_stream.weekly_claims_paid_stream_job(spark, lake).collect()}
    assert got == want


def test_estimates_within_bounds(spark, lake_mid):
    exact = {r["table_name"]: r["distinct_beneficiaries"] for r in quality.bronze_load_validation(spark, lake_mid).collect()}
    for r in profiling.approx_distinct_beneficiaries_job(spark, lake_mid).collect():
        if r["table_name"] in exact:
            assert abs(r["distinct_estimate"] - exact[r["table_name"]]) <= 0.02 * exact[r["table_name"]]
    prof = {(r["table_name"], r["column"]): r["unique_values"] for r in profiling.column_profile_job(spark, lake_mid).collect()}
    for r in profiling.approx_column_profile_job(spark, lake_mid).collect():
        e = prof[(r["table_name"], r["column"])]
        assert (e == 0 and r["unique_values_estimate"] == 0) or abs(r["unique_values_estimate"] - e) <= 0.05 * e


def test_approx_quantile_ranks(spark, lake_mid):
    stg = staging.stg_claims(raw.claim_raw(spark, lake_mid))
    pdf = stg.where(F.col("claim_payment_amount").isNotNull()
                    & F.col("claim_type_cd").isin(specs.CLAIM_TYPE_CODES)).select(
        "claim_type_cd", "claim_payment_amount").toPandas()
    for r in claims.approx_payment_quantiles(stg).collect():
        values = sorted(pdf[pdf["claim_type_cd"] == r["claim_type_cd"]]["claim_payment_amount"])
        n = len(values)
        assert r["lines"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = -(-int(q * 100) * n // 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_column_profile_matches_brute_force(spark, lake):
    got = {(r["table_name"], r["column"]): (r["type"], r["sample_value"], r["unique_values"], r["has_nulls"])
           for r in profiling.column_profile_job(spark, lake).collect()}
    for table in profiling.RAW_TABLES:
        pdf = raw.read_table(spark, lake, table).toPandas()
        for f in raw.read_table(spark, lake, table).schema.fields:
            s = pdf[f.name]
            kind = f.dataType.simpleString()
            values = s.dropna()
            if kind == "timestamp":
                texts = pd.to_datetime(values, utc=True).dt.strftime("%Y-%m-%d %H:%M:%S")
                distinct = pd.to_datetime(values, utc=True).nunique()
            else:
                texts = values.map(lambda v: str(int(v)) if kind == "bigint" else v)
                distinct = values.nunique()
            sample = min(texts) if len(texts) else "NULL"
            if len(sample) > 50:
                sample = sample[:47] + "..."
            assert got[(table, f.name)] == (kind, sample, distinct, bool(s.isna().any())), (table, f.name)


def test_quality_monitor_restart_changes_nothing(spark, lake_small):
    base = tempfile.mkdtemp(prefix="carelake-monitor-restart-")
    first = sorted(tuple(r) for r in drug_event_stream.stream_quality_monitor_job(spark, lake_small, base=base).collect())
    again = sorted(tuple(r) for r in drug_event_stream.stream_quality_monitor_job(spark, lake_small, base=base).collect())
    assert first == again and len(first) > 0
