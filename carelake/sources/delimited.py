"""Parse delivered delimited lines into fields, matching fields by header name.

Lines come from ``sources.archives``. Parsing is native Spark: ``from_csv`` splits a line
honouring double quotes, within which a line may break (short lines padded with NULL, extra fields dropped, empty fields
NULL, spaces kept), and a regular expression counts a line's fields for corrupt-line
checks. Each file's header decides which field position feeds which named column, so files
that list their columns in different orders still fill each column correctly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import specs
from carelake.session import work_dir
from carelake.sources import archives, raw
from carelake.tables import write_table

PIPE = "|"

# A quoted field's text; a doubled quote stands for one inside it.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_count(line, delimiter: str = PIPE) -> Column:
    """Number of fields in a line, ignoring delimiters in quoted fields.

    A quote opens a field only as its first character; elsewhere it is plain text.
    """
    bare = F.regexp_replace(_col(line), f"(?<=^|{re.escape(delimiter)}){QUOTED}", "")
    return F.size(F.split(bare, re.escape(delimiter), -1))


def header_names(line, delimiter: str = PIPE) -> Column:
    """Header fields as the line parser splits them: a quote opens a field only as its first character."""
    d = re.escape(delimiter)
    # Every field is matched together with the delimiter ahead of it, so one is put in front.
    fields = F.regexp_extract_all(F.concat(F.lit(delimiter), _col(line)), F.lit(f"{d}({QUOTED}[^{d}]*+|[^{d}]*+)"), 1)
    inner = lambda field: F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda field: F.when(field.rlike(f"^{QUOTED}$"), inner(field)).otherwise(field))


def csv_options(delimiter: str) -> dict:
    return {"sep": delimiter, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def parse_fields(line, width: int, delimiter: str = PIPE) -> Column:
    """The first ``width`` fields of a line as an array (padded with NULL)."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(_col(line), schema, csv_options(delimiter))
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def parse_fields_by(line, width: int, delimiter_col) -> Column:
    """Like ``parse_fields`` with a per-row delimiter chosen from the known candidates."""
    expr = None
    for d in specs.DELIMITER_CANDIDATES:
        branch = parse_fields(line, width, d)
        expr = F.when(_col(delimiter_col) == d, branch) if expr is None else expr.when(_col(delimiter_col) == d, branch)
    return expr


def max_header_width(files: DataFrame, names_col: str = "names") -> int:
    """Widest header among the files (one small aggregate; at least 1)."""
    width = files.agg(F.max(F.size(names_col))).first()[0]
    return max(int(width or 1), 1)


def read_by_header(lines: DataFrame, files: DataFrame, columns: list[str], delimiter: str | None = PIPE,
                   delimiter_col: str = "delimiter") -> DataFrame:
    """Data lines as rows of ``columns`` taken by header name (NULL when a header lacks one).

    ``files`` has one row per file with ``file`` and its header ``names`` (and a
    ``delimiter`` column when ``delimiter`` is None).
    """
    width = max_header_width(files)
    pos = files.select("file", *([F.col(delimiter_col).alias("_delim")] if delimiter is None else []),
                       *[F.array_position("names", c).cast("int").alias(f"_p{i}") for i, c in enumerate(columns)])
    data = lines.where(F.col("line_no") > 1)
    joined = data.join(pos, "file")
    fields = parse_fields(F.col("line"), width, delimiter) if delimiter is not None else \
        parse_fields_by(F.col("line"), width, "_delim")
    parsed = joined.withColumn("_f", fields)
    values = [F.when(F.col(f"_p{i}") > 0, F.element_at("_f", F.col(f"_p{i}"))).alias(c) for i, c in enumerate(columns)]
    return parsed.select("file", "line_no", *values)


def read_delivered(landed: DataFrame, columns: list[str], zip_members: bool = True) -> DataFrame:
    """Data lines of the landed CSV files as rows of ``columns``, matched by header name.

    Files are opened once: their lines are written to a work table, where line 1 is the header.
    """
    lines = write_table(archives.file_lines(landed, zip_members=zip_members, delimiter=PIPE).select("file", "line_no", "line"),
                        work_dir(landed.sparkSession, "delivered-lines"))
    files = lines.where("line_no = 1").select("file", header_names("line").alias("names"))
    return read_by_header(lines, files, columns)


def drug_event_file_read(landed: DataFrame) -> DataFrame:
    """Part D event CSV files landed under ``raw/part_d/`` as text rows named by header."""
    return read_delivered(landed.where(F.col("path").startswith("raw/part_d/")), specs.DRUG_EVENT_RAW_FIELDS,
                          zip_members=False)


def drug_event_file_read_job(spark: SparkSession, root: str) -> DataFrame:
    return drug_event_file_read(raw.landed_files(spark, root))


def claim_file_read(landed: DataFrame) -> DataFrame:
    """Claim CSV files under ``raw/claims/`` (archive members and plain files) as one text table."""
    return read_delivered(landed.where(F.col("path").startswith("raw/claims/")), specs.CLAIM_RAW_FIELDS)


def claim_file_read_job(spark: SparkSession, root: str) -> DataFrame:
    return claim_file_read(raw.landed_files(spark, root))
