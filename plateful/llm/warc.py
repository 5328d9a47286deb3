"""WARC archives of web pages: a writer that stores each payload once, and a
reader that recovers what it can from damaged files.

The writer makes one gzip member for each record, as readers of ``.warc.gz`` files
expect, and Spark's text writer puts them in files, so archives can lie in any
store that Spark can write.  Pages with equal payloads refer to one of them.

The reader checks each record's lengths and digests.  Where a check fails, it
searches for the next gzip member or version line that begins a valid record,
reports the bytes between as a gap, and goes on from there.  It does the same inside
a gzip member that holds several records.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateful.runtime import scratch_path
from plateful.sources.tables import read_table

LEAST_REPEATED_BYTES = 1000
RECORDS_PER_ARCHIVE = 2000
_DEALS = 16
_ID = "urn:x-page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """A record as one gzip member.  Its last byte is zero: members end with the
    high byte of their length, and an empty member follows one of 16 MiB or more."""
    name = lambda key: f"<{_ID}{'' if key is None else key}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else name(page_id)[1:-1],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(), "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": _REVISIT}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    data = head.encode() + block + b"\r\n\r\n"
    pack = lambda raw: (lambda c: c.compress(raw) + c.flush())(zlib.compressobj(3, zlib.DEFLATED, 31))
    member = pack(data)
    return member if member[-1] == 0 else member + pack(b"")


def write_archives(pages: DataFrame, path: str, least_repeated: int = LEAST_REPEATED_BYTES, records_per_archive: int = RECORDS_PER_ARCHIVE) -> None:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to new files in ``path``.

    Of rows with equal payloads of at least ``least_repeated`` bytes, that with the
    largest id holds the payload and the others are revisits of it.  A null
    payload is written as an empty one, a null url as the record's own name, and a
    null id as an empty name; such a row always holds its own payload.  Rows that
    repeat an id are all written.  Other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "sha1": F.sha1("payload")})
    repeated = (
        rows.where((F.col("size") >= least_repeated) & F.col("page_id").isNotNull()).groupBy("sha1")
        .agg(F.min("page_id").alias("least"), F.max("page_id").alias("most")).where("least < most").drop("least")
    )
    # Copies of one payload are dealt over several tasks.
    repeated = repeated.select("*", F.explode(F.sequence(F.lit(0), F.lit(_DEALS - 1))).alias("deal"))
    rows = rows.withColumn("deal", F.pmod(F.xxhash64("page_id"), F.lit(_DEALS)).cast("int"))
    revisit = F.col("page_id") < F.col("most")
    rows = rows.join(repeated, ["sha1", "deal"], "left").select(
        "page_id", "url", F.when(F.coalesce(revisit, F.lit(False)), F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        "size", "sha1", F.when(revisit, F.col("most")).alias("refers_to"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256).to_pylist()
                yield pa.record_batch({"value": pa.array([_record(**r, date=date)[:-1] for r in part], pa.binary())})

    # The final zero byte of every member is written as the separator of rows.
    packed = rows.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    packed.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_archive).text(path)


def _read_member(content: memoryview, start: int) -> tuple[bytes, int]:
    """The decompressed gzip member at ``start``, checked by its CRC, and where it ends."""
    unpack, data, at = zlib.decompressobj(31), [], start
    while not unpack.eof:
        if at >= len(content):
            raise ValueError("the member is cut off")
        chunk = content[at : at + 65536]
        data.append(unpack.decompress(chunk))
        at += len(chunk)
    return b"".join(data), at - len(unpack.unused_data)


def _read_record(whole: bytes, start: int) -> tuple[dict, int]:
    """The record whose version line is at ``start`` of ``whole``, and where it ends."""
    if not whole.startswith(_VERSION, start):
        raise ValueError("no version line")
    head = whole.find(b"\r\n\r\n", start)
    if head < 0:
        raise ValueError("the header is cut off")
    lines = whole[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        raise ValueError("no content length")
    stop = head + 4 + int(size)
    if whole[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("the content length is wrong")
    block = whole[head + 4 : stop]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest != _digest(block):
        raise ValueError("the block digest is wrong")
    return fields | {"block": block}, stop + 4


def _member_records(data: bytes) -> list[dict]:
    """The records of a decompressed member, and a gap with its ``reason`` for what lies between valid ones."""
    found, at, gap, reason = [], 0, None, ""

    def close(stop: int) -> None:
        if gap is not None:
            found.append({"reason": f"{reason}, in bytes {gap} to {stop} of the member"})

    while at < len(data):
        try:
            record, stop = _read_record(data, at)
        except ValueError as error:
            if gap is None:
                gap, reason = at, str(error)
            at = data.find(_VERSION, at + 1)
            if at < 0:
                break
            continue
        close(at)
        gap = None
        found.append(record)
        at = stop
    close(len(data))
    return found


def salvage(content: bytes) -> Iterator[dict]:
    """The records of an archive, each with its ``start`` and ``stop``, and the gaps, with a ``reason``.

    What lies inside a gzip member has the member's ``start`` and ``stop``.
    """
    view, at, gap, reason = memoryview(content), 0, None, ""
    while at < len(content):
        try:
            if content.startswith(_MEMBER, at):
                data, stop = _read_member(view, at)
                found = _member_records(data)
                if found and all("reason" in f for f in found):
                    raise ValueError(found[0]["reason"])
            else:
                record, stop = _read_record(content, at)
                found = [record]
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, reason = at, str(error)
            nexts = [i for i in (content.find(_MEMBER, at + 1), content.find(_VERSION, at + 1)) if i >= 0]
            at = min(nexts, default=len(content))
            continue
        if gap is not None:
            yield {"start": gap, "stop": at, "reason": reason}
            gap = None
        for record in found:
            yield record | {"start": at, "stop": stop}
        at = stop
    if gap is not None:
        yield {"start": gap, "stop": len(content), "reason": reason}


def _row(archive: str, found: dict) -> dict:
    """A found record or gap as a row of ``read_archives``."""
    row = {"archive": archive, "start": found["start"], "stop": found["stop"], "gap_reason": found.get("reason")}
    if "reason" in found:
        return row
    http, _, payload = found["block"].partition(b"\r\n\r\n") if found["block"].startswith(b"HTTP/") else (b"", b"", found["block"])
    sizes = [line.split(b":")[1].strip() for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
    revisit = found.get("warc-type") == "revisit"
    declared = found.get("warc-payload-digest", "").removeprefix("sha1:")
    return row | {
        "record_type": found.get("warc-type"), "record_id": found.get("warc-record-id", "").strip("<>"),
        "target_uri": found.get("warc-target-uri"), "refers_to": found["warc-refers-to"].strip("<>") if "warc-refers-to" in found else None,
        "payload": None if revisit else payload,
        "payload_bytes": int(sizes[0]) if revisit and sizes and sizes[0].isdigit() else len(payload),
        "payload_digest": base64.b32decode(declared).hex() if revisit and len(declared) == 32 else hashlib.sha1(payload).hexdigest(),
    }


_SCHEMA = (
    "archive string, start long, stop long, gap_reason string, record_type string, record_id string, target_uri string, "
    "refers_to string, payload binary, payload_bytes long, payload_digest string"
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the archives in ``path``, plain or gzipped by record, and one for each gap.

    Gaps have a ``gap_reason`` and the byte range ``start`` to ``stop``, records the other
    columns.  A revisit has no payload; its size and digest are those its header
    states for the full payload.  Empty archives have no rows.  A task reads one
    archive at a time as a whole, so archives should be of moderate size.
    """
    names = [part.split()[0] for part in _SCHEMA.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.binary(), pa.int64(), pa.string()]
    schema = pa.schema(list(zip(names, types)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1)):
                rows: list[dict] = []
                for found in salvage(content.as_py()):
                    rows.append(_row(archive.as_py(), found))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, _SCHEMA)


def archive_pages(spark, data_dir: str) -> DataFrame:
    """Archives the ``pages`` table in the shared scratch folder and reports each page as read back."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda name: F.expr(f"try_cast(substring({name}, {len(_ID) + 1}) as bigint)")
    return read_archives(spark, path).where("gap_reason is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"),
    )
