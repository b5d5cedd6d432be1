"""WARC archives in which repeated payloads are stored once.

Each page becomes one record. Pages with the same payload are found by the
SHA-1 digests of their payloads, which travel without the payloads themselves.
One page of each such group keeps the payload in a ``response`` record; the
others get a ``revisit`` record, a header that refers to it.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketframe.llm.batches import filesystem, slices, spread
from marketframe.session import fresh_work_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def resolve_revisits(headers: DataFrame, least: int = 1000) -> DataFrame:
    """Add ``refers_to`` to headers of ``page_id``, ``digest`` and ``payload_bytes``.

    Of the pages with equal payloads of at least ``least`` bytes, the one with
    the largest id is the original and has a null there, and the others hold
    its id. Pages without an id, and shorter payloads, are originals. Groups
    are reduced to one row before they are joined, however many copies they hold.
    """
    originals = headers.where(f"payload_bytes >= {least} and page_id is not null").groupBy("digest").agg({"page_id": "max"}).toDF("digest", "original").where("original is not null")
    return headers.join(originals, "digest", "left").selectExpr(
        *headers.columns, f"case when payload_bytes >= {least} and page_id < original then original end refers_to")


def _record(row: dict, date: str) -> bytes:
    """One record, compressed on its own so that readers can seek to it."""
    revisit, payload = row["refers_to"] is not None, row["payload"] or b""
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or "about:blank")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(row["page_id"]), "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(), "Content-Type": "application/http;msgtype=response",
    }
    if revisit:
        head |= {"WARC-Refers-To": _urn(row["refers_to"]), "WARC-Profile": PROFILE, "X-Payload-Length": str(row["payload_bytes"])}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 3)


def _urn(page_id: int | None) -> str:
    """A record id that holds the page's id in its upper half; pages without one get a random id."""
    made = uuid.uuid4() if page_id is None else uuid.UUID(int=(page_id % (1 << 64)) << 64)
    return f"<urn:uuid:{made}>"


def _page(urn: str | None) -> int | None:
    if urn is None or (value := uuid.UUID(urn.strip("<>")).int) % (1 << 64):
        return None
    return value >> 64 if value < 1 << 127 else (value >> 64) - (1 << 64)


def write_archives(pages: DataFrame, folder: str, least: int = 1000) -> DataFrame:
    """Write a record for each page (``page_id``, ``url``, ``html``) and return the list of files.

    The payload is ``html`` in UTF-8; null gives an empty one. Each task writes
    one archive below ``folder``; the list names only those of tasks that counted.
    """
    read = pages.selectExpr("cast(page_id as bigint) page_id", "url", "encode(coalesce(html, ''), 'UTF-8') payload")
    digests = read.selectExpr("page_id", "sha1(payload) digest", "cast(octet_length(payload) as bigint) payload_bytes")
    # Without an id a page can't be referred to and needs no decision.
    revisits = resolve_revisits(digests, least).where("refers_to is not null").select("page_id", "digest", "refers_to").distinct()
    headed = read.selectExpr("*", "sha1(payload) digest", "cast(octet_length(payload) as bigint) payload_bytes")
    records = headed.join(revisits, ["page_id", "digest"], "left").selectExpr(
        "page_id", "url", "digest", "payload_bytes", "refers_to", "case when refers_to is null then payload else cast('' as binary) end payload")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        files, root = filesystem(folder)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in slices(batches, "payload"):
                for row in batch.to_pylist():
                    out.write(_record(row, date))
                    count += 1
        yield pa.RecordBatch.from_pylist([{"name": name, "n_records": count}])

    files, root = filesystem(folder)
    files.create_dir(root)
    records.mapInArrow(run, "name string, n_records long").write.parquet(f"{folder}/files")  # runs the job once
    return pages.sparkSession.read.parquet(f"{folder}/files")


def _parse(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, in order."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(":")
            head[key.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        payload, revisit = block.partition(b"\r\n\r\n")[2], head["warc-type"] == "revisit"
        yield {
            "page_id": _page(head["warc-record-id"]), "url": head["warc-target-uri"], "record_type": head["warc-type"],
            "payload_digest": base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex(),
            "payload_bytes": int(head["x-payload-length"]) if revisit else len(payload),
            "refers_to": _page(head.get("warc-refers-to")), "payload": None if revisit else payload,
        }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``; revisits have a null payload.

    Without ``payloads`` that column is left out and stays on the executors.
    """
    schema = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    names = [x.split()[0] for x in schema.split(", ")]
    types = pa.schema([(n, pa.int64() if n in ("page_id", "payload_bytes", "refers_to") else pa.binary() if n == "payload" else pa.string()) for n in names])

    def run(batches):
        files, root = filesystem(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as f, gzip.open(f) as stream:
                    for record in _parse(stream):
                        rows.append({n: record[n] for n in names})
                        held += len(record["payload"] or b"") * payloads + 200
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    return spread(spark.read.parquet(f"{folder}/files").select("name")).mapInArrow(run, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and give each page's record."""
    folder = fresh_work_path(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
