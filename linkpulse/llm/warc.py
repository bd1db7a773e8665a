"""Writes web pages as WARC archives with an index, and reads selected records back.

Writing comes with an index: one row per record with its file, offset, length,
URL and payload digest.  Readers choose records from the index alone; the byte
ranges of the chosen ones are sorted, and ranges that nearly touch become one
read.  Of pages with the same payload one is stored in full and the others
refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.shared_files import create, open_file
from linkpulse.llm.text import whole_text
from linkpulse.session import new_work_dir

FILE_BYTES = 1 << 30
#: Reads cover up to this many bytes, gaps of up to GAP_BYTES between records included.
READ_BYTES = 1 << 23
GAP_BYTES = 1 << 16
DATE = "1970-01-01T00:00:00Z"
INDEX = "file string, offset long, length long, url string, digest string, page_id long, refers_to long"


def record_uri(page_id: int | None, url: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>"


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record, compressed on its own so that it can be read on its own."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http + payload if refers_to is None else http
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_uri(page_id, url), "WARC-Date": DATE,
              "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(body), "X-Page-ID": "" if page_id is None else page_id}
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "X-Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def sha1_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes one record per page and returns the index.

    ``pages`` has ``page_id, url, html``; other columns are ignored.  The
    payload is the html in UTF-8; null counts as empty.  Of pages with equal
    payloads of at least ``least_bytes``, the one with the largest id is a
    response and the others revisit it.  Pages without an id, and rows that
    repeat the id of a response, are stored in full.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= FILE_BYTES:
                    if out:
                        out.close()
                    (path, out), at = create(folder, ".warc.gz"), 0
                digest = sha1_digest(payload)
                data = record(page_id, url, payload, digest, refers_to)
                out.write(data)
                rows.append((path, at, len(data), url, digest, page_id, refers_to))
                at += len(data)
            names = [f.split()[0] for f in INDEX.split(", ")]
            types = [pa.string() if f.endswith("string") else pa.int64() for f in INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)
        if out:
            out.close()

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), whole_text("url").alias("url"),
                        whole_text("html").cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.when(F.length("payload") >= least_bytes, F.sha1("payload")))
    copies = rows.groupBy("sha1", F.length("payload").alias("size")).agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
    copies = copies.where((F.col("n") > 1) & F.col("sha1").isNotNull()).select("sha1", "latest")
    records = rows.join(copies, "sha1", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") < F.col("latest"), F.col("latest")).alias("refers_to"))
    index = f"{folder}/index.parquet"
    records.mapInArrow(write, INDEX).write.parquet(index)
    return pages.sparkSession.read.parquet(index)


def read_records(index: DataFrame) -> DataFrame:
    """Reads the records that the rows of ``index`` select.

    Returns ``page_id, url, record_type, refers_to, payload_digest, payload``;
    a revisit has the digest of the payload it refers to and no payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            at = 0
            file, name = None, None
            while at < len(wanted):
                path, first, length = wanted[at]
                end, stop = first + length, at + 1
                while stop < len(wanted) and wanted[stop][0] == path and wanted[stop][1] <= end + GAP_BYTES \
                        and wanted[stop][1] + wanted[stop][2] - first <= READ_BYTES:
                    end, stop = wanted[stop][1] + wanted[stop][2], stop + 1
                if path != name:
                    file, name = open_file(path), path
                file.seek(first)
                data = file.read(end - first)
                rows = []
                for _, offset, size in wanted[at:stop]:
                    fields, payload = parse_record(data[offset - first:offset - first + size])
                    kind, other, own = fields["WARC-Type"], fields.get("X-Refers-To-Page-ID"), fields["X-Page-ID"]
                    rows.append({"page_id": int(own) if own else None, "url": fields["WARC-Target-URI"], "record_type": kind,
                                 "refers_to": int(other) if other else None,
                                 "payload_digest": sha1_digest(payload) if kind == "response" else fields["WARC-Payload-Digest"][5:],
                                 "payload": payload if kind == "response" else None})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_digest", pa.string()), ("payload", pa.binary())]))
                at = stop

    stretch = F.floor(F.col("offset") / READ_BYTES)
    ordered = index.select("file", "offset", "length").repartition("file", stretch).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, "
                                    "payload_digest string, payload binary")


def archive_report(pages: DataFrame) -> DataFrame:
    """Archives the pages in the shared working folder, reads all records back and describes each.

    One row per page: ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``; size and digest are those of the full payload, also for
    revisits, which take the size from the response they refer to.
    """
    index = write_archives(pages, new_work_dir(pages.sparkSession, "warc"))
    found = f"{new_work_dir(pages.sparkSession, 'warc-records')}"
    read_records(index).withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload", "url").write.parquet(found)
    rows = pages.sparkSession.read.parquet(found)
    stored = rows.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(
        F.max("payload_bytes").alias("referred_bytes"))
    return rows.join(stored, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("payload_bytes", "referred_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
