"""Write web pages as WARC archives and read them back.

The same pages always give the same files. Pages are ordered by id and cut into shards at ids
that a hash selects, the likelier the larger their pages are. So shards are of like size in bytes, and
neither the cluster's size nor a retry moves a boundary. A shard's task
writes gzip members, one per record, and starts a new file once the current one has reached its
compressed size. Files get temporary names that no other attempt uses; a manifest, committed by
Spark as a whole, lists the attempts that count, and only their files are renamed into place, by
tasks. Should that stop midway, the next reader of the manifest finishes it.

Pages with the same payload are stored once, as the response record of the smallest id; the
others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import work_dir
from carelake.tables import write_table

# Compressed size at which a file is closed, and bytes (about) of the records in a shard, which one task writes.
FILE_BYTES = 256 << 20
SHARD_BYTES = 64 << 20

# Bytes (about) that a record has besides its payload.
HEADER_BYTES = 800

# Payloads of fewer bytes are always stored.
REVISIT_BYTES = 0

# Date of all records, so that files depend on the pages alone.
DATE = "2000-01-01T00:00:00Z"

NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:page")

MANIFEST = "shard long, number int, temporary string, name string, records long, bytes long, sha256 string"

PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{page_id} {payload_digest}')}>"


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes | None, payload_bytes: int, payload_digest: str,
           refers_to: int | None) -> bytes:
    """One WARC record; without a payload it is a revisit of ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + (payload or b"")
    # A line break in a URL would end its header.
    target = "".join(c for c in url or f"urn:page:{page_id}" if c not in "\r\n")
    own_id = {} if page_id is None else {"Page-ID": page_id}
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, payload_digest),
        "WARC-Date": DATE,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
    } | own_id
    if refers_to is not None:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": record_id(refers_to, payload_digest), "Refers-To-Page-ID": refers_to}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed WARC stream."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while version := lines.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = {}
            while (line := lines.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = lines.read(int(headers["Content-Length"]))
            if f"sha1:{digest(block)}" != headers["WARC-Block-Digest"] or lines.read(4) != b"\r\n\r\n":
                raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
            yield headers, block


def _shards(pages: DataFrame, sizes: DataFrame, shard_bytes: int) -> DataFrame:
    """Add ``shard``, counted by ``page_id`` (no id: 0), and bring each shard together in a task.

    ``sizes`` has the id and ``payload_bytes`` of each page.
    """
    # A hash from 0 to 1 is below a page's share of a shard as often as the page should end one.
    share = (F.col("payload_bytes") + HEADER_BYTES) / F.lit(shard_bytes)
    chance = F.pmod(F.xxhash64("page_id", F.lit("shard")), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = sizes.where(F.col("page_id").isNotNull() & (chance < share))
    bounds = np.unique(np.array([r[0] for r in chosen.select("page_id").distinct().collect()], dtype=float))
    if not len(bounds):
        return pages.withColumn("shard", F.lit(0).cast("long")).repartition(1)
    return (Bucketizer(splits=[-np.inf, *bounds.tolist(), np.inf], inputCol="__key", outputCol="__shard")
            .transform(pages.withColumn("__key", F.coalesce(F.col("page_id").cast("double"), F.lit(float("-inf")))))
            .withColumn("shard", F.col("__shard").cast("long")).drop("__key", "__shard")
            .repartitionById(len(bounds) + 1, F.col("shard").cast("int")))


def _name_file(store, base: str, temporary: str, name: str) -> None:
    """Give a file of the manifest its name, unless it has it already."""
    written = f"{base}/_temporary/{temporary}"
    if store.get_file_info(written).type != fs.FileType.NotFound:
        store.move(written, f"{base}/{name}")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES,
                   revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` to new WARC files in ``folder`` and return the manifest.

    Ids are whole numbers. Every row gets a record: rows that share an id are told apart by
    payload, and one without an id is always stored whole. A null page is an empty payload, and
    a null URL is replaced by a name made from the id. ``folder`` is a URI
    that PyArrow can write to from every worker. The driver receives one id per shard.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    source = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    marked = write_table(source.select("page_id", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("payload_bytes")),
                         work_dir(spark, "page-digests"))
    first = marked.where(F.col("payload_bytes") >= revisit_bytes).groupBy("sha1", "payload_bytes").agg(F.min("page_id").alias("first"))
    repeats = write_table(marked.join(first, ["sha1", "payload_bytes"]).where("first <> page_id")
                          .select("page_id", "sha1", F.col("first").alias("refers_to")).distinct(), work_dir(spark, "page-repeats"))
    # A repeat's target travels as a row of its own that comes right before the pages with its id.
    rows = source.withColumn("sha1", F.lit(None).cast("string")).withColumn("refers_to", F.lit(None).cast("long")).unionByName(repeats, allowMissingColumns=True)
    temporary = f"{folder}/_temporary"

    def write(batches):
        store, base = fs.FileSystem.from_uri(temporary)
        store.create_dir(base)
        out, open_file, made, repeats_of, repeats = None, None, None, None, {}

        def close():
            out.close()
            return [open_file["shard"], open_file["number"], open_file["temporary"],
                    f"pages-{open_file['shard']:08d}-{open_file['number']:05d}.warc.gz",
                    open_file["records"], open_file["bytes"], made.hexdigest()]

        def manifest(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()])],
                names=["shard", "number", "temporary", "name", "records", "bytes", "sha256"])

        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["refers_to"] is not None:
                    if repeats_of != row["page_id"]:
                        repeats_of, repeats = row["page_id"], {}
                    repeats[row["sha1"]] = row["refers_to"]
                    continue
                if open_file and (open_file["shard"] != row["shard"] or open_file["bytes"] >= file_bytes):
                    number = open_file["number"] + 1 if open_file["shard"] == row["shard"] else 0
                    yield manifest([close()])
                    open_file = None
                elif not open_file:
                    number = 0
                if not open_file:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    open_file = {"shard": row["shard"], "number": number, "temporary": name, "records": 0, "bytes": 0}
                    out, made = store.open_output_stream(f"{base}/{name}", compression=None), hashlib.sha256()
                member = zlib.compressobj(6, wbits=31)
                payload = row["payload"]
                sha1 = hashlib.sha1(payload)
                refers_to = repeats.get(sha1.hexdigest()) if repeats_of == row["page_id"] else None
                data = member.compress(record(row["page_id"], row["url"], None if refers_to is not None else payload,
                                              len(payload), base64.b32encode(sha1.digest()).decode(), refers_to)) + member.flush()
                out.write(data)
                made.update(data)
                open_file["records"] += 1
                open_file["bytes"] += len(data)
        if open_file:
            yield manifest([close()])

    sharded = _shards(rows, marked, shard_bytes).sortWithinPartitions(
        "shard", "page_id", F.desc_nulls_last("refers_to"), "url", "payload")
    manifest = write_table(sharded.mapInArrow(write, MANIFEST), f"{folder}/_manifest")

    def name_files(batches):
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, name in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                _name_file(store, base, temporary, name)
            yield batch

    files = manifest.select("temporary", "name")
    (files.repartition(spark.sparkContext.defaultParallelism, "name").mapInArrow(name_files, files.schema)
     .write.format("noop").mode("overwrite").save())
    return manifest


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page of the archives that the manifest in ``folder`` lists, each record checked.

    The payload's size and digest of a revisit are those that its record states.
    """

    def read(batches):
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, name in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                _name_file(store, base, temporary, name)
                rows = []
                with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        sha = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        page_id, refers_to = (headers.get(h) and int(headers[h]) for h in ("Page-ID", "Refers-To-Page-ID"))
                        if refers_to is None and (len(payload) != size or digest(payload) != sha):
                            raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
                        rows.append((page_id, size, sha, headers["WARC-Type"], refers_to))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                        [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()])],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.read.parquet(f"{folder}/_manifest").select("temporary", "name")
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "name").mapInArrow(read, PAGE)


def page_archives(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write all pages to archives in the shared work folder and return what the archives hold."""
    folder = work_dir(spark, "page-archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    write_archives(spark.read.parquet(f"{lake_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
