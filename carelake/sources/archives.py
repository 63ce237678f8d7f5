"""Delivered files as text lines: landed CSV files and the members of landed ZIP archives.

The lake's ``landed_files`` table is a file listing with contents (``path``,
``modification_time``, ``length``, ``content``), like Spark's ``binaryFile`` source. An archive
on storage may have a ``location`` instead of its content (``sources.storage``); it can then be
larger than a value in a table, and only the parts that are needed are read.

Archives are read in two steps. The first reads only an archive's directory and makes a row of
each member. The second opens the members, which Spark spreads over the tasks, and streams their
lines in bounded batches. Opening a member needs Python's ``zipfile``; all that follows is
plain Spark. Listing plain files (size, first line) needs no Python at all and runs in the JVM.

A file's name in results is its landed path, or for an archive member the archive path,
``/`` and the member's base name. Members are flattened to their base name; nested
archives and directory entries are skipped, and two members of one archive with the same
base name are an error rather than merged.
"""

from __future__ import annotations

import io
import itertools
import json
import logging
import lzma
import re
import zipfile
import zlib
from collections import deque

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import specs
from carelake.sources import raw

log = logging.getLogger(__name__)

LINE_SCHEMA = "file string, archive string, member string, line_no bigint, line string, error string"
FILE_SCHEMA = ("file string, archive string, member string, landed_path string, bytes bigint, "
               "modification_time timestamp, first_line string, has_data boolean")

# A delivered file whose bytes are still packed: in ``packed``, or at ``start`` of ``location``. ``entry``
# holds what the archive's directory says about a member, as JSON.
SOURCE_SCHEMA = ("path string, member string, location string, start bigint, packed binary, "
                 "entry string, error string")

# What zipfile raises for damaged, cut, encrypted or unsupported archives and clashing names.
ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, RuntimeError, ValueError, TypeError)

# In place of a delimiter: the one that a file's first line has most often.
DETECTED = ""

# Rows per Arrow batch emitted by the line splitter.
BATCH_ROWS = 50_000

# Lines that a quoted field spans at most. A quote that is still open then is plain text.
QUOTED_LINES = 10_000

# Fixed part of the header that stands ahead of a member's data, and where its variable parts' sizes are.
MEMBER_HEADER, NAME_SIZE = 30, 26


def _lower_endswith(col: str, suffix: str):
    return F.lower(F.col(col)).endswith(suffix)


def is_zip_path(col: str = "path"):
    return _lower_endswith(col, ".zip")


def is_csv_path(col: str = "path"):
    return _lower_endswith(col, ".csv")


def base_name(name: str) -> str:
    return name.rsplit("/", 1)[-1]


def members(zf: zipfile.ZipFile, archive: str, csv_only: bool):
    """Usable members of an archive: no directories or nested archives; base names unique."""
    seen: dict[str, str] = {}
    out = []
    for info in zf.infolist():
        if info.is_dir():
            continue
        base = base_name(info.filename)
        if base.lower().endswith(".zip") or base == "":
            continue
        if csv_only and not base.lower().endswith(".csv"):
            continue
        if base in seen:
            raise ValueError(f"archive {archive}: members {seen[base]!r} and {info.filename!r} share the name {base!r}")
        seen[base] = info.filename
        out.append((base, info))
    return out


def split_lines(stream):
    """Lines of a byte stream without terminators; a final terminator adds no line."""
    for raw_line in stream:
        if raw_line.endswith(b"\r\n"):
            raw_line = raw_line[:-2]
        elif raw_line.endswith(b"\n"):
            raw_line = raw_line[:-1]
        yield raw_line.decode("utf-8", errors="replace")


def open_location(location: str):
    """A seekable stream of a file on local or mounted folders, S3, GCS or HDFS."""
    system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", location)))
    return system.open_input_file(path)


def archive_stream(content: bytes | None, location: str | None):
    return io.BytesIO(content) if content is not None else open_location(location)


def _list_members(csv_only: bool):
    """Turn archives into one row per member, without unpacking any."""
    def run(batches):
        for pdf in batches:
            for path, content, location in zip(pdf["path"], pdf["content"], pdf["location"]):
                row = {"path": path, "member": None, "location": location, "start": None, "packed": None, "entry": None, "error": None}
                try:
                    with archive_stream(content, location) as stream, zipfile.ZipFile(stream) as archive:
                        for base, info in members(archive, path, csv_only):
                            stream.seek(info.header_offset + NAME_SIZE)
                            sizes = stream.read(4)
                            start = (info.header_offset + MEMBER_HEADER + int.from_bytes(sizes[:2], "little")
                                     + int.from_bytes(sizes[2:], "little"))
                            entry = {"method": info.compress_type, "flags": info.flag_bits, "crc": info.CRC,
                                     "packed_size": info.compress_size, "size": info.file_size}
                            packed = None if content is None else content[start:start + info.compress_size]
                            yield pd.DataFrame([row | {"member": base, "start": start, "packed": packed, "entry": json.dumps(entry)}])
                except ARCHIVE_ERRORS as error:
                    yield pd.DataFrame([row | {"error": f"{type(error).__name__}: {error}"}])
    return run


def _open_source(packed: bytes | None, location: str | None, start, entry):
    """The unpacked bytes of a plain file or an archive member, whose checksum is compared at its end."""
    if entry is None:
        return io.BytesIO(packed or b"")
    info, entry = zipfile.ZipInfo("member"), json.loads(entry)
    info.compress_type, info.flag_bits, info.CRC = entry["method"], entry["flags"], entry["crc"]
    info.compress_size, info.file_size = entry["packed_size"], entry["size"]
    if info.flag_bits & 1:
        raise RuntimeError("the member is encrypted")
    stream = io.BytesIO(packed) if packed is not None else open_location(location)
    if packed is None:
        stream.seek(int(start))
    return zipfile.ZipExtFile(stream, "r", info, close_fileobj=True)


def _ends_in_quotes(delimiter: str) -> re.Pattern:
    """Matches text whose last field is opened by a quote that it does not close."""
    d = re.escape(delimiter)
    field = f'(?:"[^"]*+(?:""[^"]*+)*+"[^{d}]*+|[^"{d}][^{d}]*+|)'
    return re.compile(f'(?:{field}{d})*+"[^"]*+(?:""[^"]*+)*+')


def whole_records(lines, delimiter: str):
    """``(number of its first line, record)``: lines are joined as long as a quoted field goes on.

    The delimiter of ``DETECTED`` is the most frequent candidate in the first line.
    """
    numbered, put_back = enumerate(lines, start=1), deque()
    if delimiter == DETECTED:
        put_back.extend(itertools.islice(numbered, 1))
        header = put_back[0][1].strip() if put_back else ""
        delimiter = max(specs.DELIMITER_CANDIDATES, key=header.count)
    goes_on = _ends_in_quotes(delimiter).fullmatch

    def take() -> tuple[int, str] | None:
        return put_back.popleft() if put_back else next(numbered, None)

    while first := take():
        held, open_ = [first], '"' in first[1] and goes_on(first[1])
        while open_ and len(held) < QUOTED_LINES and (more := take()):
            held.append(more)
            open_ = '"' not in more[1] or goes_on('"' + more[1])
        if open_:
            # The quote never closes, so it is plain text.
            put_back.extendleft(reversed(held[1:]))
            held = held[:1]
        yield first[0], "\n".join(text for _, text in held)


def _split_sources(delimiter: str | None, report: bool):
    """Each file's row with line number 0, which has the error if it cannot be read, and then its lines."""
    def run(batches):
        names = ("file", "archive", "member", "line_no", "line", "error")
        rows = []
        for pdf in batches:
            for path, member, location, start, packed, entry, error in zip(*(pdf[c] for c in (
                    "path", "member", "location", "start", "packed", "entry", "error"))):
                file, archive = (path, None) if member is None else (f"{path}/{member}", path)
                if error is None and entry is not None:
                    # All of a member is read first, so that a damaged one gives no lines.
                    try:
                        with _open_source(packed, location, start, entry) as stream:
                            while stream.read(1 << 20):
                                pass
                    except ARCHIVE_ERRORS as failure:
                        error = f"{type(failure).__name__}: {failure}"
                if error is not None and not report:
                    raise ValueError(f"{file} cannot be read: {error}")
                rows.append((file, archive, member, 0, None, error))
                if error is not None:
                    continue
                with _open_source(packed, location, start, entry) as stream:
                    lines = split_lines(stream)
                    for number, line in enumerate(lines, start=1) if delimiter is None else whole_records(lines, delimiter):
                        rows.append((file, archive, member, number, line, None))
                        if len(rows) >= BATCH_ROWS:
                            yield pd.DataFrame(rows, columns=names)
                            rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)
    return run


def _files_fn(csv_only: bool):
    """The listing of archive members, of which only the first two lines are read."""
    def run(batches):
        for pdf in batches:
            rows = []
            for path, mtime, content, location in zip(*(pdf[c] for c in ("path", "modification_time", "content", "location"))):
                try:
                    with archive_stream(content, location) as stream, zipfile.ZipFile(stream) as archive:
                        for base, info in members(archive, path, csv_only):
                            with archive.open(info) as member:
                                first = next(split_lines(io.BytesIO(member.readline())), None)
                                has_data = first is not None and member.readline() != b""
                            rows.append((f"{path}/{base}", path, base, path, info.file_size, mtime, first, has_data))
                except ARCHIVE_ERRORS as error:
                    log.warning("%s cannot be listed: %s", path, error)
            if rows:
                yield pd.DataFrame(rows, columns=["file", "archive", "member", "landed_path", "bytes",
                                                  "modification_time", "first_line", "has_data"])
    return run


def archive_rows(landed: DataFrame) -> DataFrame:
    location = F.col("location") if "location" in landed.columns else F.lit(None).cast("string")
    return landed.where(is_zip_path()).select("path", "modification_time", "content", location.alias("location"))


def read_files(landed: DataFrame, csv_only: bool = True, zip_members: bool = True, plain_files: bool = True,
               delimiter: str | None = None, report: bool = True) -> DataFrame:
    """Each selected delivered file's row, with line number 0, and its lines, numbered from 1.

    With a ``delimiter`` (or ``DETECTED``), lines are joined while a quoted field goes on; a record has the number of its first
    line. An archive or member that cannot be read has one row with the ``error`` and no lines, or
    fails the job unless ``report`` is set. Members of one archive are read by separate tasks.
    """
    parts = []
    if zip_members:
        parts.append(archive_rows(landed).mapInPandas(_list_members(csv_only), SOURCE_SCHEMA).repartition("path", "member"))
    if plain_files:
        plain = landed.where(~is_zip_path() & (is_csv_path() if csv_only else F.lit(True)))
        empty = {name: F.lit(None).cast(kind).alias(name) for name, kind in (
            ("member", "string"), ("location", "string"), ("start", "bigint"), ("error", "string"),
            ("entry", "string"))}
        parts.append(plain.select("path", empty["member"], empty["location"], empty["start"], F.col("content").alias("packed"),
                                  empty["entry"], empty["error"]))
    sources = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return sources.mapInPandas(_split_sources(delimiter, report), LINE_SCHEMA)


def file_lines(landed: DataFrame, csv_only: bool = True, zip_members: bool = True, plain_files: bool = True,
               delimiter: str | None = None) -> DataFrame:
    """Every text line of the selected delivered files: ``file, archive, member, line_no, line``.

    A file that cannot be read fails the job (``read_files`` reports it instead).
    """
    return read_files(landed, csv_only, zip_members, plain_files, delimiter, report=False).where("line_no > 0").drop("error")


# Bytes of a plain file inspected for its first line before decoding the whole file.
HEAD_BYTES = 1 << 20


def _plain_listing(plain: DataFrame) -> DataFrame:
    """Listing of plain (non-archive) files computed in the JVM, without shipping contents to Python.

    The first line is searched in the first ``HEAD_BYTES`` bytes; only a file whose first
    line is longer than that is decoded whole. ``has_data`` holds when bytes follow the
    first line terminator.
    """
    content, length = F.col("content"), F.col("length")
    # A cast never fails on bytes that are not valid UTF-8 (decode would raise on a cut
    # multi-byte character at the end of the head).
    head = F.substring(content, 1, HEAD_BYTES).cast("string")
    nl = F.instr(head, "\n")
    first_raw = (F.when(length == 0, F.lit(None).cast("string"))
                 .when(nl > 0, F.substring(head, F.lit(1), nl - 1))
                 .otherwise(F.substring_index(content.cast("string"), "\n", 1)))
    first = F.regexp_replace(first_raw, "\r$", "")
    has_data = F.coalesce(length > F.octet_length(F.concat(first_raw, F.lit("\n"))), F.lit(False))
    return plain.select(F.col("path").alias("file"), F.lit(None).cast("string").alias("archive"),
                        F.lit(None).cast("string").alias("member"), F.col("path").alias("landed_path"),
                        length.alias("bytes"), "modification_time", first.alias("first_line"),
                        has_data.alias("has_data"))


def delivered_files(landed: DataFrame, csv_only: bool = True, zip_members: bool = True,
                    plain_files: bool = True) -> DataFrame:
    """One row per selected delivered file with its uncompressed size and first line.

    Plain files are listed in the JVM (``_plain_listing``); archives are opened on the
    executors and only the first two lines of each member are read, so the listing stays
    cheap however large the files are. Zero-byte files are listed with a NULL first line;
    ``has_data`` tells whether a line follows the header. An archive that cannot be read is
    logged and left out.
    """
    parts = []
    if zip_members:
        parts.append(archive_rows(landed).mapInPandas(_files_fn(csv_only), FILE_SCHEMA))
    if plain_files:
        plain = landed.where(~is_zip_path() & (is_csv_path() if csv_only else F.lit(True)))
        parts.append(_plain_listing(plain.select("path", "modification_time", "length", "content")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def archive_extract(landed: DataFrame) -> DataFrame:
    """Text lines of every member of every landed ZIP archive (nested archives skipped)."""
    return (file_lines(landed, csv_only=False, zip_members=True, plain_files=False)
            .select(F.col("archive"), F.col("member"), "line_no", "line"))


def archive_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return archive_extract(raw.landed_files(spark, root))
