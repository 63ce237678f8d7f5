"""Data-quality checks over the raw and staged tables.

Every check returns its findings as a DataFrame; a check passes when it finds nothing.
Counting checks are single aggregates (partial aggregation, one small shuffle).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import specs
from carelake.functions import codes
from carelake.functions.times import utc_date
from carelake.operators import silver, staging, stats
from carelake.session import work_dir
from carelake.sources import raw
from carelake.tables import job_table, write_table

RAW_TABLE_LABELS = [("BENEFICIARY", raw.BENEFICIARY_RAW), ("CLAIMS", raw.CLAIM_RAW),
                    ("PART_D_EVENTS", raw.DRUG_EVENT_RAW)]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def percentage(failed: str, total: str) -> Column:
    """``failed * 100 / total`` rounded half up to 2 places in integer arithmetic; NULL when total is 0."""
    hundredths = F.expr(f"({failed} * 20000 + {total}) div ({total} * 2)")
    return F.when(F.col(total) > 0, (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)"))


def count_failures(df: DataFrame, table_name: str, check_type: str, predicate: Column) -> DataFrame:
    """One row: rows failing ``predicate`` and all rows (an empty table gives 0 and 0)."""
    return df.agg(F.count_if(predicate).alias("failed_count"), F.count(F.lit(1)).alias("total_count")).select(
        F.lit(table_name).alias("table_name"), F.lit(check_type).alias("check_type"),
        "failed_count", "total_count")


def bronze_quality_report(beneficiary_raw_df: DataFrame, claim_raw_df: DataFrame,
                          drug_event_raw_df: DataFrame) -> DataFrame:
    """Missing birth dates, claim dates and drug codes in the raw tables, with percentages."""
    c = F.col
    report = union_all([
        count_failures(beneficiary_raw_df, "BENEFICIARY", "Missing DOB", c("BENE_BIRTH_DT").isNull()),
        count_failures(claim_raw_df, "CLAIMS", "Missing Dates", c("CLM_FROM_DT").isNull() | c("CLM_THRU_DT").isNull()),
        count_failures(drug_event_raw_df, "PART_D_EVENTS", "Missing RX", c("PROD_SRVC_ID").isNull()),
    ])
    return (report.withColumn("failure_percentage", percentage("failed_count", "total_count"))
            .orderBy("table_name", "check_type"))


def bronze_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The bronze quality report over the raw tables read in place, published as a view."""
    df = bronze_quality_report(raw.beneficiary_raw(spark, root), raw.claim_raw(spark, root),
                               raw.drug_event_raw(spark, root))
    return staging.publish_view(df, "bronze_quality_report")


def load_validation(tables: dict[str, DataFrame], key: str = "BENE_ID") -> DataFrame:
    """Per table: all rows and the exact count of distinct non-NULL ``key`` values."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.col(key)).alias("distinct_beneficiaries"))
        .select(F.lit(name).alias("table_name"), "row_count", "distinct_beneficiaries")
        for name, df in tables.items()])


def bronze_load_validation(spark: SparkSession, root: str) -> DataFrame:
    return load_validation({label: raw.read_table(spark, root, t) for label, t in RAW_TABLE_LABELS})


# ---------------------------------------------------------------------------------------
# Declared model tests


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside ``values`` (compared as exact text), with their counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.cast("string").isin(list(values))).groupBy(column).count()


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` is absent from the parent's ``pk``."""
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


def _tagged_values(models: dict[str, DataFrame], tests) -> DataFrame:
    """``test``, ``key``, ``n`` and ``known`` of all values that some test has to count, from one scan per model.

    ``known`` marks the values that a relationship test finds in its parent model.
    """
    entries: dict[str, list[Column]] = {}

    def emit(model: str, test: int, column: str, when: Column, known: bool = False) -> None:
        entry = F.struct(F.lit(test).alias("test"), F.col(column).cast("string").alias("key"),
                         F.lit(int(not known)).cast("bigint").alias("n"), F.lit(known).alias("known"))
        entries.setdefault(model, []).append(F.when(when, entry))

    for i, (model, column, check, arg) in enumerate(tests):
        c = F.col(column)
        if check == "not_null":
            emit(model, i, column, c.isNull())
        elif check == "accepted_values":
            emit(model, i, column, c.isNotNull() & ~c.cast("string").isin(list(arg)))
        elif check == "unique":
            emit(model, i, column, c.isNotNull())
        elif check == "relationships":
            emit(model, i, column, c.isNotNull())
            emit(arg[0], i, arg[1], F.col(arg[1]).isNotNull(), known=True)
        else:
            raise ValueError(f"unknown test {check!r}")
    return union_all([models[model].select(F.explode(F.array_compact(F.array(*made))).alias("e")).select("e.*")
                      for model, made in entries.items()])


def run_model_tests(models: dict[str, DataFrame], tests=specs.MODEL_TESTS) -> DataFrame:
    """Run declared tests over named models: one row per test with its failure count.

    ``not_null`` and ``relationships`` count rows; ``unique`` and ``accepted_values`` count
    distinct offending values. Each model is scanned once: its rows yield the values that tests
    look at, tagged with the test, and one count per tag and value answers all tests together.
    """
    spark = next(iter(models.values())).sparkSession
    counted = _tagged_values(models, tests).groupBy("test", "key").agg(F.sum("n").alias("n"), F.max("known").alias("known"))
    listed = spark.createDataFrame([(i, model, column, check) for i, (model, column, check, _) in enumerate(tests)],
                                   "test int, model string, column string, check string")
    failing = (F.when(F.col("n").isNull(), 0)  # no value to count
               .when(F.col("check") == "unique", (F.col("n") > 1).cast("bigint"))
               .when(F.col("check") == "accepted_values", 1)
               .when(F.col("check") == "relationships", F.when(F.col("known"), 0).otherwise(F.col("n")))
               .otherwise(F.col("n")))
    failures = F.coalesce(F.sum(failing), F.lit(0)).cast("bigint").alias("failures")
    return (listed.join(counted, "test", "left").groupBy("test", "model", "column", "check").agg(failures)
            .select("model", "column", "check", "failures", (F.col("failures") == 0).alias("passed")))


def model_test_suite(spark: SparkSession, root: str) -> DataFrame:
    """All twenty declared tests over the staged and silver models; each raw table is scanned once."""
    # Two models come from the beneficiaries.
    stg_b = write_table(staging.stg_beneficiaries(raw.beneficiary_raw(spark, root)), work_dir(spark, "staged-beneficiaries"))
    models = {
        "stg_beneficiaries": stg_b,
        "stg_claims": staging.stg_claims(raw.claim_raw(spark, root)),
        "stg_part_d_events": staging.stg_part_d_events(raw.drug_event_raw(spark, root)),
        "silver_beneficiaries": silver.silver_beneficiaries(stg_b),
    }
    return run_model_tests(models)


# ---------------------------------------------------------------------------------------
# Integrity reports over the raw tables


def orphans(child: DataFrame, parent: DataFrame, key: str = "BENE_ID") -> DataFrame:
    """Child rows (repeats kept) whose non-NULL key appears in no parent row.

    A left anti join never multiplies child rows, however often a parent key repeats.
    """
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")


def claim_beneficiary_orphans(spark: SparkSession, root: str) -> DataFrame:
    claims = raw.claim_raw(spark, root).select("CLM_ID", "CLM_LINE_NUM", "BENE_ID", "source_file")
    return orphans(claims, raw.beneficiary_raw(spark, root)).select("CLM_ID", "CLM_LINE_NUM", "BENE_ID", "source_file")


def drug_event_beneficiary_orphans(spark: SparkSession, root: str) -> DataFrame:
    events = raw.drug_event_raw(spark, root).select("PDE_ID", "BENE_ID", "SRVC_DT")
    return orphans(events, raw.beneficiary_raw(spark, root)).select("PDE_ID", "BENE_ID", "SRVC_DT")


def claim_type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staged claim type codes outside the accepted list, with the raw rows carrying each."""
    stg = staging.stg_claims(raw.claim_raw(spark, root))
    return check_accepted_values(stg, "claim_type_cd", specs.CLAIM_TYPE_CODES).withColumnRenamed("count", "rows")


def duplicate_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event ids on more than one staged row, with how many distinct raw versions they have."""
    rawdf = raw.drug_event_raw(spark, root)
    fields = [c for c in rawdf.columns if c != "delivered_at"]
    typed_id = staging.stg_part_d_events(rawdf, keep=tuple(fields)).select(
        "prescription_event_id", *[F.col(f).alias(f"raw_{f}") for f in fields])
    return (typed_id.where(F.col("prescription_event_id").isNotNull())
            .groupBy("prescription_event_id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct(F.struct(*[f"raw_{f}" for f in fields])).alias("versions"))
            .where(F.col("occurrences") > 1))


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"stg_beneficiaries": raw.beneficiary_raw(spark, root), "stg_claims": raw.claim_raw(spark, root),
            "stg_part_d_events": raw.drug_event_raw(spark, root)}


def _unpivot_one_row(one: DataFrame, rows: list[tuple[str, ...]], names: list[str], values: list[str]) -> DataFrame:
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row[:len(names)])],
                        *[F.col(col).alias(val) for val, col in zip(values, row[len(names):])])
               for row in rows]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def string_width_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per width-limited staged column: raw values longer than the declared width."""
    frames = []
    for model, df in _raw_tables(spark, root).items():
        limited = [(col, field, width) for col, field, kind, width in specs.STAGING_SPECS[model]
                   if width is not None and field in df.columns]
        aggs = []
        rows = []
        for i, (col, field, width) in enumerate(limited):
            length = F.length(F.col(field).cast("string"))
            aggs += [F.count_if(length > width).alias(f"v{i}"), F.max(length).cast("bigint").alias(f"l{i}")]
            rows.append((model, col, field, f"v{i}", f"l{i}"))
        one = df.agg(*aggs)
        out = _unpivot_one_row(one, rows, ["model", "column", "raw_field"], ["violations", "longest"])
        widths = {col: w for col, _, w in limited}
        frames.append(out.withColumn("width", F.element_at(F.create_map(
            *[x for col, w in widths.items() for x in (F.lit(col), F.lit(w))]), F.col("column"))))
    return union_all(frames).select("model", "column", "raw_field", F.col("width").cast("int"),
                                    F.col("violations").cast("bigint"), "longest")


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per typed staged column: non-NULL raw values that type to NULL, with the smallest example."""
    from carelake.functions.casts import typed
    frames = []
    for model, df in _raw_tables(spark, root).items():
        cols = [(col, field, kind) for col, field, kind, width in specs.STAGING_SPECS[model]
                if kind in ("date", "whole", "amount") and field in df.columns]
        aggs, rows = [], []
        for i, (col, field, kind) in enumerate(cols):
            fails = F.col(field).isNotNull() & typed(F.col(field), kind).isNull()
            aggs += [F.count_if(fails).alias(f"f{i}"), F.min(F.when(fails, F.col(field))).alias(f"e{i}")]
            rows.append((model, col, field, f"f{i}", f"e{i}"))
        frames.append(_unpivot_one_row(df.agg(*aggs), rows, ["model", "column", "raw_field"], ["failures", "example"]))
    return union_all(frames).select("model", "column", "raw_field", F.col("failures").cast("bigint"), "example")


# Claim validity rules, in reporting order.
QUARANTINE_RULES = ["no_claim_id", "no_beneficiary", "bad_claim_type", "bad_from_date", "bad_thru_date",
                    "thru_before_from", "bad_payment"]


def claim_reasons(claim_raw_df: DataFrame) -> DataFrame:
    """Raw claim rows with the array of validity rules each breaks (empty when clean)."""
    t = staging.stg_claims(claim_raw_df, keep=tuple(claim_raw_df.columns))
    c = F.col
    checks = {
        "no_claim_id": c("CLM_ID").isNull(),
        "no_beneficiary": c("BENE_ID").isNull(),
        "bad_claim_type": ~codes.is_accepted_claim_type(c("claim_type_cd")),
        "bad_from_date": c("claim_start_date").isNull(),
        "bad_thru_date": c("claim_end_date").isNull(),
        "thru_before_from": F.coalesce(c("claim_end_date") < c("claim_start_date"), F.lit(False)),
        "bad_payment": c("claim_payment_amount").isNull(),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_RULES]), lambda x: x.isNotNull())
    return t.select(*[c(x) for x in claim_raw_df.columns], reasons.alias("reasons"))


def claim_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split claim rows into a quarantine, with reasons, and the claims that are left, staged.

    Every input row lands in one of the tables ``quarantine`` and ``claims`` under ``target``.
    Returns the quarantined rows.
    """
    target = target or job_table(spark, "claim_quarantine")
    marked = claim_reasons(raw.claim_raw(spark, root))
    write_table(staging.stg_claims(marked.where(F.size("reasons") == 0).drop("reasons")), f"{target}/claims")
    return (write_table(marked.where(F.size("reasons") > 0), f"{target}/quarantine")
            .select("CLM_ID", "CLM_LINE_NUM", "BENE_ID", "source_file", "delivered_at", "reasons"))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows (NULL equal to NULL) and repeated rows."""
    frames = []
    for name in (raw.BENEFICIARY_RAW, raw.CLAIM_RAW, raw.DRUG_EVENT_RAW):
        df = raw.read_table(spark, root, name)
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(counted.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                                  F.count(F.lit(1)).alias("distinct_rows"))
                      .select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                              (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return union_all(frames)


def beneficiary_year_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Person-year snapshots delivered in differing versions, naming the fields that differ."""
    df = raw.beneficiary_raw(spark, root)
    fields = [f for f in df.columns if f not in ("source_file", "delivered_at")]
    from carelake.functions.casts import lenient_whole
    keyed = df.where(F.col("BENE_ID").isNotNull()).withColumn(
        "enrollment_year", lenient_whole("BENE_ENROLLMT_REF_YR")).where(F.col("enrollment_year").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*fields)).alias("versions")]
    for f in fields:
        aggs += [F.min(f).alias(f"mn_{f}"), F.max(f).alias(f"mx_{f}"), F.count(f).alias(f"nn_{f}")]
    grouped = keyed.groupBy("BENE_ID", "enrollment_year").agg(*aggs)
    differs = {f: (F.col(f"mn_{f}") < F.col(f"mx_{f}")) |
              ((F.col(f"nn_{f}") > 0) & (F.col(f"nn_{f}") < F.col("rows"))) for f in fields}
    names = F.filter(F.array(*[F.when(differs[f], F.lit(f)) for f in sorted(fields)]), lambda x: x.isNotNull())
    return grouped.where(F.col("versions") >= 2).select("BENE_ID", "enrollment_year", "rows", "versions",
                                                        names.alias("fields"))


def claim_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows whose typed service period ends before it starts."""
    t = staging.stg_claims(raw.claim_raw(spark, root), keep=("CLM_ID", "CLM_LINE_NUM"))
    return (t.where(F.col("claim_end_date") < F.col("claim_start_date"))
            .select("CLM_ID", "CLM_LINE_NUM", "claim_start_date", "claim_end_date",
                    F.datediff("claim_end_date", "claim_start_date").alias("days")))


def dataset_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, latest landing, latest service date and the median landing lag."""
    from carelake.functions.casts import lenient_date, lenient_whole
    year = lenient_whole("BENE_ENROLLMT_REF_YR").try_cast("int")
    service = {
        raw.BENEFICIARY_RAW: F.when(year.between(1, 9999), F.make_date(year, F.lit(12), F.lit(31))),
        raw.CLAIM_RAW: lenient_date("CLM_FROM_DT"),
        raw.DRUG_EVENT_RAW: lenient_date("SRVC_DT"),
    }
    frames = []
    for name, expr in service.items():
        df = raw.read_table(spark, root, name).select("delivered_at", expr.alias("service_date"))
        lag = df.select(F.lit(name).alias("table_name"),
                        F.datediff(utc_date("delivered_at"), "service_date").alias("lag"))
        median = stats.exact_quantiles(lag, ["table_name"], "lag", {"median_lag_days": "0.5"})
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"),
                             F.max("delivered_at").alias("latest_delivered_at"),
                             F.max("service_date").alias("latest_service_date"))
                      .select(F.lit(name).alias("table_name"), "rows", "latest_delivered_at",
                              "latest_service_date",
                              median.select(F.col("median_lag_days").cast("int")).scalar()
                              .alias("median_lag_days")))
    return union_all(frames)


def claim_type_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each staged claim type value present (NULL as one row) with its code-list entry."""
    stg = staging.stg_claims(raw.claim_raw(spark, root))
    counts = stg.groupBy("claim_type_cd").agg(F.count(F.lit(1)).alias("lines"))
    codes_df = raw.claim_type_codes(spark, root).select(
        F.col("code").alias("claim_type_cd"), "label", "category", "claim_form", F.lit(True).alias("is_known"))
    return (counts.join(codes_df, "claim_type_cd", "left")
            .select("claim_type_cd", "label", "category", "claim_form",
                    F.coalesce("is_known", F.lit(False)).alias("is_known"), "lines"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

BRONZE_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT 'BENEFICIARY' AS table_name, 'Missing DOB' AS check_type,
         count_if(BENE_BIRTH_DT IS NULL) AS failed_count, count(*) AS total_count FROM beneficiary_raw
  UNION ALL
  SELECT 'CLAIMS', 'Missing Dates', count_if(CLM_FROM_DT IS NULL OR CLM_THRU_DT IS NULL), count(*) FROM claim_raw
  UNION ALL
  SELECT 'PART_D_EVENTS', 'Missing RX', count_if(PROD_SRVC_ID IS NULL), count(*) FROM drug_event_raw)
SELECT table_name, check_type, failed_count, total_count,
       CAST(CASE WHEN total_count > 0
                 THEN CAST((failed_count * 20000 + total_count) // (2 * total_count) AS DECIMAL(20,0)) / 100
            END AS DECIMAL(5,2)) AS failure_percentage
FROM r ORDER BY table_name, check_type
"""

BRONZE_LOAD_VALIDATION_SQL = """
SELECT 'BENEFICIARY' AS table_name, count(*) AS row_count, count(DISTINCT BENE_ID) AS distinct_beneficiaries
FROM beneficiary_raw
UNION ALL SELECT 'CLAIMS', count(*), count(DISTINCT BENE_ID) FROM claim_raw
UNION ALL SELECT 'PART_D_EVENTS', count(*), count(DISTINCT BENE_ID) FROM drug_event_raw
"""

MODEL_TEST_SUITE_SQL = f"""
WITH b AS ({staging.STG_BENEFICIARIES_SQL}),
c AS ({staging.STG_CLAIMS_SQL}),
p AS ({staging.STG_PART_D_EVENTS_SQL}),
s AS ({silver.SILVER_BENEFICIARIES_SQL}),
t AS (
  SELECT 'stg_beneficiaries' AS model, 'beneficiary_id' AS "column", 'unique' AS "check",
         (SELECT count(*) FROM (SELECT beneficiary_id FROM b WHERE beneficiary_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_beneficiaries', 'beneficiary_id', 'not_null', (SELECT count_if(beneficiary_id IS NULL) FROM b)
  UNION ALL SELECT 'stg_beneficiaries', 'birth_date', 'not_null', (SELECT count_if(birth_date IS NULL) FROM b)
  UNION ALL SELECT 'stg_beneficiaries', 'gender', 'not_null', (SELECT count_if(gender IS NULL) FROM b)
  UNION ALL SELECT 'stg_beneficiaries', 'gender', 'accepted_values',
    (SELECT count(DISTINCT gender) FROM b WHERE gender NOT IN ('1', '2'))
  UNION ALL SELECT 'stg_claims', 'claim_id', 'not_null', (SELECT count_if(claim_id IS NULL) FROM c)
  UNION ALL SELECT 'stg_claims', 'beneficiary_id', 'not_null', (SELECT count_if(beneficiary_id IS NULL) FROM c)
  UNION ALL SELECT 'stg_claims', 'beneficiary_id', 'relationships',
    (SELECT count(*) FROM c WHERE beneficiary_id IS NOT NULL
       AND beneficiary_id NOT IN (SELECT beneficiary_id FROM b WHERE beneficiary_id IS NOT NULL))
  UNION ALL SELECT 'stg_claims', 'claim_type_cd', 'not_null', (SELECT count_if(claim_type_cd IS NULL) FROM c)
  UNION ALL SELECT 'stg_claims', 'claim_type_cd', 'accepted_values',
    (SELECT count(DISTINCT claim_type_cd) FROM c
      WHERE claim_type_cd NOT IN ('10', '20', '30', '40', '50', '60', '61', '71', '72', '82'))
  UNION ALL SELECT 'stg_part_d_events', 'prescription_event_id', 'unique',
    (SELECT count(*) FROM (SELECT prescription_event_id FROM p WHERE prescription_event_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_part_d_events', 'prescription_event_id', 'not_null',
    (SELECT count_if(prescription_event_id IS NULL) FROM p)
  UNION ALL SELECT 'stg_part_d_events', 'beneficiary_id', 'not_null', (SELECT count_if(beneficiary_id IS NULL) FROM p)
  UNION ALL SELECT 'stg_part_d_events', 'beneficiary_id', 'relationships',
    (SELECT count(*) FROM p WHERE beneficiary_id IS NOT NULL
       AND beneficiary_id NOT IN (SELECT beneficiary_id FROM b WHERE beneficiary_id IS NOT NULL))
  UNION ALL SELECT 'silver_beneficiaries', 'beneficiary_id', 'unique',
    (SELECT count(*) FROM (SELECT beneficiary_id FROM s WHERE beneficiary_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'silver_beneficiaries', 'beneficiary_id', 'not_null', (SELECT count_if(beneficiary_id IS NULL) FROM s)
  UNION ALL SELECT 'silver_beneficiaries', 'gender', 'not_null', (SELECT count_if(gender IS NULL) FROM s)
  UNION ALL SELECT 'silver_beneficiaries', 'gender', 'accepted_values',
    (SELECT count(DISTINCT gender) FROM s WHERE gender NOT IN ('1', '2', 'U'))
  UNION ALL SELECT 'silver_beneficiaries', 'race_code', 'not_null', (SELECT count_if(race_code IS NULL) FROM s)
  UNION ALL SELECT 'silver_beneficiaries', 'race_code', 'accepted_values',
    (SELECT count(DISTINCT race_code) FROM s WHERE race_code NOT IN ('1', '2', '3', '4', '5', 'U')))
SELECT model, "column", "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
"""

CLAIM_BENEFICIARY_ORPHANS_SQL = """
SELECT CLM_ID, CLM_LINE_NUM, BENE_ID, source_file FROM claim_raw c
WHERE BENE_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM beneficiary_raw b WHERE b.BENE_ID = c.BENE_ID)
"""

DRUG_EVENT_BENEFICIARY_ORPHANS_SQL = """
SELECT PDE_ID, BENE_ID, SRVC_DT FROM drug_event_raw d
WHERE BENE_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM beneficiary_raw b WHERE b.BENE_ID = d.BENE_ID)
"""

CLAIM_TYPE_VIOLATIONS_SQL = f"""
SELECT claim_type_cd, count(*) AS rows FROM ({staging.STG_CLAIMS_SQL})
WHERE claim_type_cd IS NOT NULL AND claim_type_cd NOT IN ('10', '20', '30', '40', '50', '60', '61', '71', '72', '82')
GROUP BY claim_type_cd
"""

_PDE_FIELDS = ["PDE_ID", "BENE_ID", "SRVC_DT", "PROD_SRVC_ID", "FILL_NUM", "QTY_DSPNSD_NUM", "DAYS_SUPLY_NUM",
               "TOT_RX_CST_AMT", "PTD_TOT_AMT", "PTNT_PAY_AMT", "PRSCRBR_ID", "SRVC_PRVDR_ID", "BRND_GNRC_CD",
               "FRMLRY_ID", "source_file"]

DUPLICATE_EVENT_IDS_SQL = f"""
WITH t AS ({staging.staging_sql(specs.STG_PART_D_EVENTS, "drug_event_raw",
                                extra=", ".join(f"{f} AS r_{f}" for f in _PDE_FIELDS))})
SELECT prescription_event_id, count(*) AS occurrences,
       count(DISTINCT ({", ".join(f"r_{f}" for f in _PDE_FIELDS)})) AS versions
FROM t WHERE prescription_event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'beneficiary_raw' AS table_name, (SELECT count(*) FROM beneficiary_raw) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM beneficiary_raw)) AS distinct_rows,
       (SELECT count(*) FROM beneficiary_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM beneficiary_raw))
         AS repeated_rows
UNION ALL
SELECT 'claim_raw', (SELECT count(*) FROM claim_raw), (SELECT count(*) FROM (SELECT DISTINCT * FROM claim_raw)),
       (SELECT count(*) FROM claim_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claim_raw))
UNION ALL
SELECT 'drug_event_raw', (SELECT count(*) FROM drug_event_raw),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM drug_event_raw)),
       (SELECT count(*) FROM drug_event_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM drug_event_raw))
"""

CLAIM_DATE_ANOMALIES_SQL = f"""
WITH t AS ({staging.staging_sql(specs.STG_CLAIMS, "claim_raw", extra="CLM_ID AS r_clm_id, CLM_LINE_NUM AS r_line")})
SELECT r_clm_id AS CLM_ID, r_line AS CLM_LINE_NUM, claim_start_date, claim_end_date,
       CAST(claim_end_date - claim_start_date AS INTEGER) AS days
FROM t WHERE claim_end_date < claim_start_date
"""

CLAIM_TYPE_LABELS_SQL = f"""
WITH s AS (SELECT claim_type_cd, count(*) AS lines FROM ({staging.STG_CLAIMS_SQL}) GROUP BY claim_type_cd)
SELECT s.claim_type_cd, k.label, k.category, k.claim_form, k.code IS NOT NULL AS is_known, s.lines
FROM s LEFT JOIN claim_type_codes k ON k.code = s.claim_type_cd
"""


def _width_sql(model: str, table: str) -> str:
    parts = []
    for col, field, kind, width in specs.STAGING_SPECS[model]:
        if width is None or field in ("VALID_FROM", "VALID_TO"):
            continue
        text = f'CAST("{field}" AS VARCHAR)'
        parts.append(f"SELECT '{model}' AS model, '{col}' AS \"column\", '{field}' AS raw_field, "
                     f"CAST({width} AS INTEGER) AS width, count(*) FILTER (WHERE length({text}) > {width}) AS violations, "
                     f"CAST(max(length({text})) AS BIGINT) AS longest FROM {table}")
    return "\nUNION ALL\n".join(parts)


STRING_WIDTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _width_sql(m, t) for m, t in (("stg_beneficiaries", "beneficiary_raw"), ("stg_claims", "claim_raw"),
                                  ("stg_part_d_events", "drug_event_raw")))


def _cast_sql(model: str, table: str) -> str:
    parts = []
    for col, field, kind, width in specs.STAGING_SPECS[model]:
        if kind not in ("date", "whole", "amount") or field in ("VALID_FROM", "VALID_TO"):
            continue
        fail = f'"{field}" IS NOT NULL AND ({staging._sql_typed(field, kind, width)}) IS NULL'
        parts.append(f"SELECT '{model}' AS model, '{col}' AS \"column\", '{field}' AS raw_field, "
                     f"count(*) FILTER (WHERE {fail}) AS failures, min(\"{field}\") FILTER (WHERE {fail}) AS example "
                     f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    _cast_sql(m, t) for m, t in (("stg_beneficiaries", "beneficiary_raw"), ("stg_claims", "claim_raw"),
                                 ("stg_part_d_events", "drug_event_raw")))


def _freshness_sql(table: str, service: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
       (SELECT max(delivered_at) FROM {table}) AS latest_delivered_at,
       (SELECT max(s) FROM (SELECT {service} AS s FROM {table})) AS latest_service_date,
       (SELECT CAST(max(CASE WHEN rn = (n + 1) // 2 THEN lag END) AS INTEGER) FROM (
          SELECT lag, row_number() OVER (ORDER BY lag) AS rn, count(*) OVER () AS n FROM (
            SELECT CAST(CAST(timezone('UTC', delivered_at) AS DATE) - ({service}) AS INTEGER) AS lag
            FROM {table}) WHERE lag IS NOT NULL)) AS median_lag_days"""


DATASET_FRESHNESS_SQL = "\nUNION ALL\n".join([
    _freshness_sql("beneficiary_raw", "make_date(CAST(" + staging._sql_typed("BENE_ENROLLMT_REF_YR", "whole", None)
                   + " AS INTEGER), 12, 31)"),
    _freshness_sql("claim_raw", staging._sql_typed("CLM_FROM_DT", "date", None)),
    _freshness_sql("drug_event_raw", staging._sql_typed("SRVC_DT", "date", None)),
])

_BENE_FIELDS = specs.BENEFICIARY_RAW_FIELDS

BENEFICIARY_YEAR_CONFLICTS_SQL = f"""
WITH t AS (SELECT *, {staging._sql_typed("BENE_ENROLLMT_REF_YR", "whole", None)} AS enrollment_year
           FROM beneficiary_raw WHERE BENE_ID IS NOT NULL),
g AS (SELECT BENE_ID, enrollment_year, count(*) AS rows,
             count(DISTINCT ({", ".join(_BENE_FIELDS)})) AS versions,
             list_filter([{", ".join(
                 f"CASE WHEN count(DISTINCT {f}) + CASE WHEN count(*) FILTER (WHERE {f} IS NULL) > 0 THEN 1 ELSE 0 END"
                 f" > 1 THEN '{f}' END" for f in sorted(_BENE_FIELDS))}], lambda x: x IS NOT NULL) AS fields
      FROM t WHERE enrollment_year IS NOT NULL GROUP BY 1, 2)
SELECT * FROM g WHERE versions >= 2
"""

CLAIM_QUARANTINE_SQL = f"""
WITH t AS ({staging.staging_sql(specs.STG_CLAIMS, "claim_raw",
                                extra="CLM_ID AS r_clm_id, CLM_LINE_NUM AS r_line, BENE_ID AS r_bene, "
                                      "source_file AS r_file, delivered_at AS r_delivered")}),
r AS (SELECT r_clm_id AS CLM_ID, r_line AS CLM_LINE_NUM, r_bene AS BENE_ID, r_file AS source_file,
             r_delivered AS delivered_at,
             list_filter([CASE WHEN r_clm_id IS NULL THEN 'no_claim_id' END,
                          CASE WHEN r_bene IS NULL THEN 'no_beneficiary' END,
                          CASE WHEN claim_type_cd IS NULL OR claim_type_cd NOT IN
                               ('10', '20', '30', '40', '50', '60', '61', '71', '72', '82') THEN 'bad_claim_type' END,
                          CASE WHEN claim_start_date IS NULL THEN 'bad_from_date' END,
                          CASE WHEN claim_end_date IS NULL THEN 'bad_thru_date' END,
                          CASE WHEN claim_end_date < claim_start_date THEN 'thru_before_from' END,
                          CASE WHEN claim_payment_amount IS NULL THEN 'bad_payment' END], lambda x: x IS NOT NULL) AS reasons
      FROM t)
SELECT * FROM r WHERE len(reasons) > 0
"""
