"""WARC archives with an index: write pages once, then read any selection by byte ranges.

Each writing task fills one archive of separately compressed records and returns
an index row per record: archive, offset, length, URL and digest. Readers select
records in the index alone, sort them by place, and fetch neighbours with one
range read. A page whose payload another page already holds becomes a revisit
record without a payload.

Archives go to a shared folder that executors reach through Arrow's file
systems. Their names are unique to a task attempt and only the index says which
ones count, so a repeated or lost task leaves at most an unused file.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.session import new_run_root
from geoloom.sources.tables import read_table

#: Payloads below this size are always stored, as a revisit would save nothing.
LEAST_SHARED = 1000
#: Ranges less than this many bytes apart are read at once, up to ``MOST_READ`` bytes.
GAP, MOST_READ = 1 << 16, 1 << 23

INDEX = ("archive string, offset long, length long, page_id long, url string, payload_digest string, "
         "payload_bytes long, record_type string, refers_to long")
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a folder, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", folder)))


def with_originals(pages: DataFrame, payload: str = "html") -> DataFrame:
    """Add payload, its digest and size, and ``refers_to``: the page that keeps an equal payload.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, the largest page_id keeps it.
    """
    found = pages.select("page_id", "url", F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    found = found.withColumn("payload_digest", F.sha1("payload")).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long"))
    shared = found.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    return found.join(shared, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))).drop("keeper")


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record; revisits carry the digest and the page they refer to, but no payload."""
    revisit = row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http if revisit else http + row["payload"]
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    url = None if row["url"] is None else re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(row['page_id'])}",
            f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response",
            f"WARC-Payload-Digest: sha1:{row['payload_digest']}", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {url}")
    if revisit:
        head += [f"WARC-Refers-To: {name(row['refers_to'])}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    response = fields["WARC-Type"] == "response"
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": body.partition(b"\r\n\r\n")[2] if response else None}


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write a record for every page into archives under ``folder``; return the stored index."""
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()),
                        ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name, out, at = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        try:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    if out is None:
                        store.create_dir(f"{root}/archives", recursive=True)
                        out = store.open_output_stream(f"{root}/archives/{name}", compression=None)
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    packed = packer.compress(record_bytes(row, stamp)) + packer.flush()
                    out.write(packed)
                    row |= {"archive": name, "offset": at, "length": len(packed),
                            "record_type": "response" if row["refers_to"] is None else "revisit"}
                    at += len(packed)
                    rows.append({k: row[k] for k in schema.names})
                yield pa.RecordBatch.from_pylist(rows, schema)
        finally:
            if out is not None:
                out.close()

    rows = with_originals(pages).withColumn("page_id", F.col("page_id").cast("long"))
    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Groups of index rows, sorted by place, that one read fetches."""
    group: list[dict] = []
    for row in rows:
        if group and (row["archive"] != group[0]["archive"] or row["offset"] - group[-1]["offset"] - group[-1]["length"] > GAP
                      or row["offset"] + row["length"] - group[0]["offset"] > MOST_READ):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` selects, read from the archives under ``folder``.

    Payloads are checked against their digests; revisits have a null payload.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for group in ranges(batch.to_pylist()):
                with store.open_input_file(f"{root}/archives/{group[0]['archive']}") as source:
                    start = group[0]["offset"]
                    data = source.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
                records = []
                for row in group:
                    at = row["offset"] - start
                    record = parse_record(zlib.decompress(data[at:at + row["length"]], 31))
                    payload = record["payload"]
                    if payload is not None and hashlib.sha1(payload).hexdigest() != record["payload_digest"]:
                        raise ValueError(f"{row['archive']}: record at {row['offset']} is damaged")
                    records.append(record | {"payload_bytes": row["payload_bytes"] if payload is None else len(payload)})
                yield pa.RecordBatch.from_pylist(records, schema)

    places = index.select("archive", "offset", "length", "payload_bytes")
    # Index rows are tiny, so the work is dealt out by the bytes that they stand for.
    total = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // (4 * MOST_READ))
    return places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read all records back, and report what each one holds."""
    folder = new_run_root(spark, "warc")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
