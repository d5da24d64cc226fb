"""Write web pages to WARC archives and read archives back, damaged ones too.

Pages with equal payloads are stored once; the others become revisit records. When
a record fails its checks, the reader looks for the next gzip member or version
line that starts a valid record, goes on from there, and reports the bytes between
as a quarantined gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.files import OutputFile, locate
from ledgerscope.llm.tables import stored

FILE_BYTES = 64 << 20
CHUNK = 1 << 16
MOST_HEADER = 1 << 20
START = re.compile(rb"\x1f\x8b\x08|(?:(?<=\n)|^)WARC/1\.[01]\r\n")
RECORDS = ("path string, offset long, length long, error string, record_type string, page_id long, refers_to long, "
           "url string, payload_bytes long, payload_digest string, payload binary")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Damaged(Exception):
    """The bytes at an offset are not a valid record."""


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | str, url: str, payload: bytes | None, refers_to: int | str | None, payload_bytes: int, payload_digest: str) -> bytes:
    """One response record, or a revisit of page ``refers_to``, which keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + (payload or b"") if refers_to is None else http
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
              "WARC-Payload-Digest": f"sha1:{payload_digest}", "WARC-Block-Digest": f"sha1:{digest(block)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, compress: bool = True) -> DataFrame:
    """Write (page_id, url, payload) to archives under ``folder``; returns their paths and record counts.

    Of equal payloads of at least ``least_bytes`` bytes, the smallest page_id is
    stored and the others refer to it. NULL payloads and URLs count as empty, a NULL
    page_id comes last and is read back as NULL; a page_id given twice is stored twice. Only the files in the returned table count:
    a task that was lost may leave others.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload").cast("long"))
    first = rows.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    marked = rows.join(first, "digest", "left").withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))
    # As text, ids stay exact where others are missing.
    marked = marked.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).drop("first").withColumns(
        {"page_id": F.coalesce(F.col("page_id").cast("string"), F.lit("")), "refers_to": F.col("refers_to").cast("string")})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, count = None, 0
        for batch in batches:
            for r in batch.itertuples():
                if out is None:
                    path = f"{folder}/pages-{uuid.uuid4().hex}.warc{'.gz' * compress}"
                    out, count = OutputFile(path), 0
                data = record(r.page_id, r.url, r.payload, r.refers_to if isinstance(r.refers_to, str) else None, r.bytes, base64.b32encode(bytes.fromhex(r.digest)).decode())
                out.write(gzip.compress(data, 4, mtime=0) if compress else data)
                count += 1
                if out.size >= FILE_BYTES:
                    out.publish()
                    yield pd.DataFrame({"path": [path], "records": [count]})
                    out = None
        if out:
            out.publish()
            yield pd.DataFrame({"path": [path], "records": [count]})

    return stored(marked.mapInPandas(write, "path string, records long"), "archives")


def _member(file, at: int) -> tuple[bytes, int]:
    """The record in the gzip member at an offset, and the member's end."""
    file.seek(at)
    unzip, parts, read = zlib.decompressobj(31), [], 0
    while not unzip.eof:
        data = file.read(CHUNK)
        if not data:
            raise Damaged("truncated member")
        read += len(data)
        try:
            parts.append(unzip.decompress(data))
        except zlib.error as e:
            raise Damaged(f"damaged member: {e}") from e
        if parts[0] and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
            raise Damaged("member without a record")
    return b"".join(parts), at + read - len(unzip.unused_data)


def _plain(file, at: int) -> tuple[bytes, int]:
    """The uncompressed record at an offset, and its end."""
    file.seek(at)
    head = b""
    while b"\r\n\r\n" not in head:
        data = file.read(CHUNK)
        if not data or len(head) > MOST_HEADER:
            raise Damaged("header without an end")
        head += data
    start = head.index(b"\r\n\r\n") + 4
    length = re.search(rb"\r\nContent-Length: *([0-9]{1,18})\r\n", head[:start], re.I)
    if not length:
        raise Damaged("no content length")
    end = start + int(length[1]) + 4
    file.seek(0, 2)
    if at + end > file.tell():
        raise Damaged("truncated record")
    file.seek(at)
    return file.read(end), at + end


def _parse(data: bytes) -> dict:
    """Check a record and take it apart."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        raise Damaged("no version line")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    length = fields.get("content-length", "")
    if not length.isdecimal() or rest[int(length):] != b"\r\n\r\n":
        raise Damaged("wrong content length")
    block, kind = rest[:int(length)], fields.get("warc-type", "")
    for name, part in (("warc-block-digest", block), ("warc-payload-digest", block.partition(b"\r\n\r\n")[2] if kind == "response" else None)):
        if part is not None and fields.get(name, "").startswith("sha1:") and fields[name][5:] != digest(part):
            raise Damaged(f"wrong {name}")
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?[0-9]+)>", fields.get(name, ""))) else None
    size = re.search(rb"\r\nContent-Length: *([0-9]+)", http, re.I) if kind == "revisit" else None
    return {"record_type": kind, "page_id": page("warc-record-id"), "refers_to": page("warc-refers-to"), "url": fields.get("warc-target-uri"),
            "payload_bytes": int(size[1]) if size else len(payload), "payload": payload if kind == "response" else None,
            "payload_digest": digest(payload) if kind == "response" else fields.get("warc-payload-digest", "").removeprefix("sha1:")}


def _next_start(file, at: int) -> int | None:
    """Offset from ``at`` on where a member or a version line begins."""
    overlap = 16
    while True:
        begin = max(0, at - 1)
        file.seek(begin)
        data = file.read(CHUNK + overlap)
        found = START.search(data, at - begin)
        if found:
            return begin + found.start()
        if len(data) < CHUNK + overlap:
            return None
        at = begin + CHUNK


def salvage(file) -> Iterator[dict]:
    """Records of a seekable archive in order, and a row with ``error`` for each gap that had to be skipped."""
    file.seek(0, 2)
    size, at, gap, error = file.tell(), 0, None, ""
    while at is not None and at < size:
        file.seek(at)
        try:
            data, end = (_member if file.read(3) == b"\x1f\x8b\x08" else _plain)(file, at)
            found = _parse(data)
        except Damaged as e:
            gap, error = (at, str(e)) if gap is None else (gap, error)
            at = _next_start(file, at + 1)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "error": error}
            gap = None
        yield {"offset": at, "length": end - at, **found}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": size - gap, "error": error}


def read_archives(paths: DataFrame) -> DataFrame:
    """Records and gaps of the archives named in column ``path``; rows with ``error`` are gaps.

    Each archive is read by a task of its own, a record at a time. Empty archives have no rows.
    """
    columns = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                files, name = locate(path)
                with files.open_input_file(name) as file:
                    held, size = [], 0
                    for row in salvage(file):
                        held.append({"path": path, **row})
                        size += len(row.get("payload") or b"") + 500
                        if size > FILE_BYTES // 4:
                            yield pd.DataFrame(held, columns=columns, dtype=object)
                            held, size = [], 0
                    if held:
                        yield pd.DataFrame(held, columns=columns, dtype=object)

    return paths.select("path").repartition(max(1, paths.count())).mapInPandas(read, RECORDS)
