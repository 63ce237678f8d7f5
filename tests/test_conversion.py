"""Conversion of deliveries that are damaged, quoted or large (all files are made up for the tests)."""

import os
import random
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from carelake.operators import files
from carelake.plans import convert, verify
from carelake.sources import archives, delimited, storage
from tests.test_files import T0, _zip

LANDED = "path string, modification_time timestamp, length bigint, content binary"


def landed(spark, contents):
    return spark.createDataFrame([(p, T0, len(c), c) for p, c in contents.items()], LANDED)


def converted(spark, contents, **options):
    target = tempfile.mkdtemp(prefix="carelake-conversion-")
    status = convert.convert_deliveries(landed(spark, contents), target, strict=False, **options)
    return target, {r["file"]: (r["rows"], r["corrupt"], r["status"]) for r in status.collect()}


def damaged(method):
    """An archive whose first member has a changed byte in its packed data."""
    text = ("a|b\n" + "".join(f"{i}|{random.Random(i).random()}\n" for i in range(200))).encode()
    path = os.path.join(tempfile.mkdtemp(), "x.zip")
    with zipfile.ZipFile(path, "w", method) as archive:
        archive.writestr("bad.csv", text)
        archive.writestr("good.csv", b"a|b\n1|2\n")
    with open(path, "rb") as file:
        content = bytearray(file.read())
    content[200] ^= 0xFF
    return bytes(content)


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_damaged_members_do_not_stop_the_others(spark, method):
    target, status = converted(spark, {"raw/a/x.zip": damaged(method), "raw/a/y.csv": b"a|b\n3|4\n"})
    assert status == {"raw/a/x.zip/bad.csv": (0, 0, "failed"), "raw/a/x.zip/good.csv": (1, 0, "written"), "raw/a/y.csv": (1, 0, "written")}
    assert not os.path.exists(f"{target}/raw/a/x.zip/bad")
    reasons = {r["file"]: r["error"] for r in spark.read.parquet(f"{target}/_reports/status").collect()}
    assert reasons["raw/a/x.zip/bad.csv"] and reasons["raw/a/y.csv"] is None


def test_cut_archives_are_reported(spark):
    whole = _zip([("a.csv", b"a|b\n1|2\n")])
    contents = {"raw/a/cut.zip": whole[:-30], "raw/a/clash.zip": _zip([("x/a.csv", b"h\n1\n"), ("y/a.csv", b"h\n2\n")]),
                "raw/a/whole.zip": whole}
    _, status = converted(spark, contents)
    assert status == {"raw/a/cut.zip": (0, 0, "failed"), "raw/a/clash.zip": (0, 0, "failed"), "raw/a/whole.zip/a.csv": (1, 0, "written")}
    problems = {r["file"]: r["problems"] for r in verify.delivery_verification(
        landed(spark, contents | {"raw/a/lzma.zip": damaged(zipfile.ZIP_LZMA)})).collect()}
    assert problems["raw/a/cut.zip"] == problems["raw/a/lzma.zip"] == ["unreadable"]
    with pytest.raises(Exception, match="cannot be read"):
        delimited.read_delivered(landed(spark, contents), ["a"]).collect()


def test_quotes_in_headers_and_fields(spark):
    lone = b'id|size 5"|note\n1|2|3\n4|"5|5"|6\n'
    broken = b'id|"a|b"|note\n1|"two\nlines, ""quoted""\n"|x\n2|y|z\n'
    target, status = converted(spark, {"raw/q/lone.csv": lone, "raw/q/broken.csv": broken})
    assert status == {"raw/q/lone.csv": (2, 0, "written"), "raw/q/broken.csv": (2, 0, "written")}
    rows = spark.read.parquet(f"{target}/raw/q/lone").orderBy("id")
    assert rows.columns == ["id", 'size 5"', "note"] and [tuple(r) for r in rows.collect()] == [("1", "2", "3"), ("4", "5|5", "6")]
    rows = spark.read.parquet(f"{target}/raw/q/broken").orderBy("id")
    assert rows.columns == ["id", "a|b", "note"]
    assert [tuple(r) for r in rows.collect()] == [("1", 'two\nlines, "quoted"\n', "x"), ("2", "y", "z")]
    summary = {r["filename"]: r["columns"] for r in files.file_summary(landed(spark, {"q/lone.csv": lone})).collect()}
    assert summary == {"lone.csv": 3}


def brute_records(text, delimiter):
    """Records of a text, character by character; quotes that never close are left out by the caller."""
    records, field_start, quoted, record = [], True, False, ""
    for i, ch in enumerate(text):
        if quoted:
            if ch == '"':
                quoted = text[i + 1:i + 2] == '"' and "skip" or False
        elif quoted is False and ch == '"' and field_start:
            quoted = True
        if quoted == "skip":
            quoted = None
        elif quoted is None:
            quoted = True
        if ch == "\n" and quoted is False:
            records.append(record)
            record, field_start = "", True
            continue
        record += ch
        field_start = ch == delimiter and quoted is False
    return records


def test_records_equal_a_scan_by_character():
    rng = random.Random(3)
    compared = 0
    for _ in range(3000):
        text = "".join(rng.choice('ab|"\n') for _ in range(rng.randrange(25))) + "\n"
        want = brute_records(text, "|")
        if "\n".join(want) + "\n" == text:  # every quote that opens a field closes
            compared += 1
            assert [record for _, record in archives.whole_records(text.split("\n")[:-1], "|")] == want
    assert compared > 1000


def test_a_quote_that_never_closes_is_text(monkeypatch):
    lines = ['1|"open'] + [f"{i}|x" for i in range(2, 50)]
    assert [r for _, r in archives.whole_records(lines, "|")] == lines
    monkeypatch.setattr(archives, "QUOTED_LINES", 10)
    more = lines + ['50|"two', 'lines"']
    assert list(archives.whole_records(more, "|"))[-2:] == [(49, "49|x"), (50, '50|"two\nlines"')]


def test_files_with_one_header_share_a_job(spark, monkeypatch):
    contents = {f"raw/n/{i}.csv": f"{'a|b' if i % 2 else 'b|c'}\n{i}|{i}\n{i}|0\n".encode() for i in range(12)}
    rows = landed(spark, contents)
    target = tempfile.mkdtemp(prefix="carelake-conversion-")
    written, jobs = convert._write_files, []

    def counted(lines, files_, *rest):
        jobs.append(sorted(files_))
        return written(lines, files_, *rest)

    monkeypatch.setattr(convert, "_write_files", counted)
    for _ in range(2):
        status = convert.convert_deliveries(rows, target)
    assert sorted(map(len, jobs)) == [6, 6, 6, 6] and status.where("status = 'written'").count() == 12
    for i in range(12):
        assert sorted(map(tuple, spark.read.parquet(f"{target}/raw/n/{i}").collect())) == [(str(i), "0"), (str(i), str(i))]


def test_members_are_read_in_place_by_separate_tasks(spark):
    root = tempfile.mkdtemp(prefix="carelake-landed-")
    os.makedirs(f"{root}/raw/claims")
    with open(f"{root}/raw/claims/c.ZIP", "wb") as file:
        file.write(_zip([(f"{name}.csv", b"h\n" + name.encode() * 3 + b"\n") for name in "abc"]))
    with open(f"{root}/raw/claims/p.csv", "wb") as file:
        file.write(b"h\nplain\n")
    given = storage.landed_from_folder(spark, root)
    assert given.where("content is null").select("path").collect() == [("raw/claims/c.ZIP",)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines = archives.file_lines(given).withColumn("task", F.spark_partition_id()).where("line_no = 2").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {(r["file"], r["line"]) for r in lines} == {("raw/claims/p.csv", "plain")} | {
        (f"raw/claims/c.ZIP/{name}.csv", name * 3) for name in "abc"}
    assert len({r["task"] for r in lines}) > 2
    assert {r["file"]: r["delimiter"] for r in files.delimiter_detection(given).collect()}["raw/claims/c.ZIP/a.csv"] == ","
