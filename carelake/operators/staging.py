"""Staging: rename and type raw delivery fields into the three staged views.

Typing is lenient (see ``carelake.functions.casts``): a value that does not convert is
NULL. Staging is a single projection, so it adds no shuffle and fuses with the scan;
only the named raw fields are read from Parquet.

The module also builds the deduplicated inputs that the analytics share:

- claim lines: staged claims where exact repeated raw rows count once;
- drug events: staged Part D events, exact repeats once, and for each event id only the
  latest delivered correction;
- person-years: one staged snapshot per beneficiary and enrollment year.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import specs
from carelake.functions.casts import null_of, typed
from carelake.sources import raw

log = logging.getLogger(__name__)


def absent_fields(raw_df: DataFrame, spec) -> list[str]:
    """Raw fields named by ``spec`` that the raw table does not carry."""
    present = set(raw_df.columns)
    return [field for _, field, _, _ in spec if field not in present]


def conform(raw_df: DataFrame, spec, loaded_at: str | None = specs.DEFAULT_LOADED_AT,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Type and rename raw fields by ``spec``; absent fields become typed NULLs.

    ``loaded_at`` adds the load-time column (skipped when ``None``); ``keep`` passes
    further raw columns through unchanged after the staged ones.
    """
    present = set(raw_df.columns)
    cols = []
    for column, field, kind, width in spec:
        expr = typed(F.col(field), kind, width) if field in present else null_of(kind)
        cols.append(expr.alias(column))
    if loaded_at is not None:
        cols.append(F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"))
    cols.extend(F.col(k) for k in keep)
    return raw_df.select(*cols)


def _stage(raw_df: DataFrame, name: str, loaded_at, keep=()) -> DataFrame:
    spec = specs.STAGING_SPECS[name]
    missing = absent_fields(raw_df, spec)
    if missing:
        log.warning("%s: raw fields absent from the delivery, staged as NULL: %s", name, ", ".join(missing))
    return conform(raw_df, spec, loaded_at, keep)


def stg_beneficiaries(raw_df: DataFrame, loaded_at: str = specs.DEFAULT_LOADED_AT, keep=()) -> DataFrame:
    return _stage(raw_df, "stg_beneficiaries", loaded_at, keep)


def stg_claims(raw_df: DataFrame, loaded_at: str = specs.DEFAULT_LOADED_AT, keep=()) -> DataFrame:
    return _stage(raw_df, "stg_claims", loaded_at, keep)


def stg_part_d_events(raw_df: DataFrame, loaded_at: str = specs.DEFAULT_LOADED_AT, keep=()) -> DataFrame:
    return _stage(raw_df, "stg_part_d_events", loaded_at, keep)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view named ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def stg_beneficiaries_view(spark: SparkSession, root: str) -> DataFrame:
    """Staged beneficiary snapshots, published as the view ``stg_beneficiaries``."""
    return publish_view(stg_beneficiaries(raw.beneficiary_raw(spark, root)), "stg_beneficiaries")


def stg_claims_view(spark: SparkSession, root: str) -> DataFrame:
    """Staged claim lines of all seven claim files, published as the view ``stg_claims``."""
    return publish_view(stg_claims(raw.claim_raw(spark, root)), "stg_claims")


def stg_part_d_events_view(spark: SparkSession, root: str) -> DataFrame:
    """Staged Part D events, published as the view ``stg_part_d_events``."""
    return publish_view(stg_part_d_events(raw.drug_event_raw(spark, root)), "stg_part_d_events")


def claim_lines(claim_raw_df: DataFrame, keep=("source_file",)) -> DataFrame:
    """Staged claim lines where exact repeated raw rows count once.

    The dedup is a hash aggregate over the raw row with map-side combining, so a row
    repeated many times collapses before the shuffle.
    """
    return stg_claims(claim_raw_df.dropDuplicates(), keep=keep)


# Columns of the shared claim line table: the staged ones with the line number, without validity.
CLAIM_LINE_TABLE = (specs.STG_CLAIMS[:1] + [("claim_line_number", "CLM_LINE_NUM", "whole", None)]
                    + [row for row in specs.STG_CLAIMS[1:] if row[0] not in ("valid_from", "valid_to")])


def typed_claim_lines(claim_raw_df: DataFrame) -> DataFrame:
    """Typed claim lines, exact repeated raw rows once, with their file and landing time."""
    return conform(claim_raw_df.dropDuplicates(), CLAIM_LINE_TABLE, loaded_at=None, keep=("source_file", "delivered_at"))


def settled_drug_events(drug_raw_df: DataFrame) -> DataFrame:
    """Staged Part D events, repeats once; of each event id the latest delivery.

    Deliveries that tie are settled by the staged columns in order, the greatest row staying.
    """
    staged = ["delivered_at"] + [column for column, _, _, _ in specs.STG_PART_D_EVENTS]
    with_id = stg_part_d_events(drug_raw_df.where(F.col("PDE_ID").isNotNull()), keep=("PDE_ID", "delivered_at"))
    without_id = stg_part_d_events(drug_raw_df.where(F.col("PDE_ID").isNull()).dropDuplicates(), keep=("delivered_at",))
    return latest_per_key(with_id, ["PDE_ID"], staged).drop("PDE_ID").unionByName(without_id)


def latest_raw_events(drug_raw_df: DataFrame) -> DataFrame:
    """Raw drug events, exact repeats once, and only the latest delivery per event id.

    For a non-NULL ``PDE_ID`` the row with the greatest ``delivered_at`` wins (ties go to
    the greatest row, so the choice is deterministic). ``max`` over a struct is a partial
    aggregate, so an id delivered very many times never lands whole in one task.
    """
    cols = drug_raw_df.columns
    others = [c for c in cols if c not in ("PDE_ID", "delivered_at")]
    with_id = (drug_raw_df.where(F.col("PDE_ID").isNotNull())
               .groupBy("PDE_ID")
               .agg(F.max(F.struct("delivered_at", *others)).alias("_latest"))
               .select("PDE_ID", "_latest.*")
               .select(*cols))
    without_id = drug_raw_df.where(F.col("PDE_ID").isNull()).dropDuplicates()
    return with_id.unionByName(without_id)


def drug_events(drug_raw_df: DataFrame, keep=("delivered_at",)) -> DataFrame:
    """Staged Part D events after removing repeats and applying corrections."""
    return stg_part_d_events(latest_raw_events(drug_raw_df), keep=keep)


# Staged snapshot columns in staged order, after the key; the snapshot kept for a key is the
# greatest by enrollment year first, then by these in order, NULL lowest.
SNAPSHOT_COLUMNS = [c for c, _, _, _ in specs.STG_BENEFICIARIES if c != "beneficiary_id"] + ["loaded_at"]
SNAPSHOT_ORDER = ["enrollment_year"] + [c for c in SNAPSHOT_COLUMNS if c != "enrollment_year"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the greatest by the ``order`` columns, compared left to right.

    NULL compares lowest and NULL keys form one group. Implemented as ``max`` over a struct,
    a partial aggregate with map-side combining: no sort, and a hot key is reduced on every
    mapper before the shuffle instead of being gathered whole into one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    kept = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_kept"))
    return kept.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in order + rest]).select(*df.columns)


def person_years(stg: DataFrame) -> DataFrame:
    """One staged snapshot per non-NULL beneficiary and enrollment year, by the silver ordering."""
    base = stg.where(F.col("beneficiary_id").isNotNull() & F.col("enrollment_year").isNotNull())
    order = [c for c in SNAPSHOT_ORDER if c != "enrollment_year"]
    return latest_per_key(base, ["beneficiary_id", "enrollment_year"], order)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the staged views, used by the tests as an independent
# statement of the typing rules. Each is a SELECT over the raw table of the same lake.

_SQL_DECIMAL = "'-?([0-9]+[.]?[0-9]*|[.][0-9]+)'"


def _sql_typed(field: str, kind: str, width) -> str:
    x = f'"{field}"'
    if kind in ("id", "text"):
        text = f"CAST({x} AS VARCHAR)"
        return text if width is None else f"CASE WHEN length({text}) <= {width} THEN {text} END"
    if kind == "date":
        return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) "
                f"WHEN regexp_full_match({x}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
                f"THEN CAST(try_strptime({x}, '%d-%b-%Y') AS DATE) END")
    if kind == "whole":
        return (f"TRY_CAST(CASE WHEN regexp_full_match({x}, {_SQL_DECIMAL}) "
                f"THEN TRY_CAST({x} AS DECIMAL(38,0)) END AS BIGINT)")
    if kind == "amount":
        return f"CASE WHEN regexp_full_match({x}, {_SQL_DECIMAL}) THEN TRY_CAST({x} AS DECIMAL(10,2)) END"
    raise ValueError(kind)


_SQL_NULL = {"id": "VARCHAR", "text": "VARCHAR", "date": "DATE", "whole": "BIGINT",
             "amount": "DECIMAL(10,2)", "timestamp": "TIMESTAMP"}


def staging_sql(spec, source: str, absent=("VALID_FROM", "VALID_TO"), extra: str = "") -> str:
    cols = []
    for column, field, kind, width in spec:
        expr = f"CAST(NULL AS {_SQL_NULL[kind]})" if field in absent else _sql_typed(field, kind, width)
        cols.append(f"{expr} AS {column}")
    cols.append("TIMESTAMP '2025-06-30 00:00:00' AS loaded_at")
    if extra:
        cols.append(extra)
    return "SELECT " + ", ".join(cols) + f" FROM {source}"


STG_BENEFICIARIES_SQL = staging_sql(specs.STG_BENEFICIARIES, "beneficiary_raw")
STG_CLAIMS_SQL = staging_sql(specs.STG_CLAIMS, "claim_raw")
STG_PART_D_EVENTS_SQL = staging_sql(specs.STG_PART_D_EVENTS, "drug_event_raw")

# Claim lines: staged claims over the distinct raw rows.
CLAIM_LINES_SQL = staging_sql(specs.STG_CLAIMS, "(SELECT DISTINCT * FROM claim_raw)", extra="source_file")

# Drug events: distinct raw rows; per non-NULL event id only the latest delivery.
DRUG_EVENTS_SQL = staging_sql(
    specs.STG_PART_D_EVENTS,
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PDE_ID ORDER BY delivered_at DESC, "
    "BENE_ID DESC NULLS LAST, SRVC_DT DESC NULLS LAST, PROD_SRVC_ID DESC NULLS LAST, FILL_NUM DESC NULLS LAST, "
    "QTY_DSPNSD_NUM DESC NULLS LAST, DAYS_SUPLY_NUM DESC NULLS LAST, TOT_RX_CST_AMT DESC NULLS LAST, "
    "PTD_TOT_AMT DESC NULLS LAST, PTNT_PAY_AMT DESC NULLS LAST, PRSCRBR_ID DESC NULLS LAST, "
    "SRVC_PRVDR_ID DESC NULLS LAST, BRND_GNRC_CD DESC NULLS LAST, FRMLRY_ID DESC NULLS LAST, "
    "source_file DESC NULLS LAST) AS _rn "
    "FROM (SELECT DISTINCT * FROM drug_event_raw)) WHERE PDE_ID IS NULL OR _rn = 1)",
    extra="delivered_at")

# Person-years: one staged snapshot per beneficiary and year, by the silver ordering.
PERSON_YEARS_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY beneficiary_id, enrollment_year "
    "ORDER BY birth_date DESC NULLS LAST, death_date DESC NULLS LAST, gender DESC NULLS LAST, "
    "race_code DESC NULLS LAST, county_code DESC NULLS LAST, state_code DESC NULLS LAST, "
    "zip_code DESC NULLS LAST, part_a_status DESC NULLS LAST, part_b_status DESC NULLS LAST, "
    "part_a_months DESC NULLS LAST, part_b_months DESC NULLS LAST, hmo_months DESC NULLS LAST, "
    "part_d_months DESC NULLS LAST, medicare_status DESC NULLS LAST, dual_status DESC NULLS LAST) AS _rn "
    f"FROM ({STG_BENEFICIARIES_SQL}) WHERE beneficiary_id IS NOT NULL AND enrollment_year IS NOT NULL) "
    "WHERE _rn = 1")
