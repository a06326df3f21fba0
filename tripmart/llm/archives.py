"""Web archives (WARC 1.1): write pages, index every record, and read chosen records by byte range.

Writing gives each task an archive of its own under a name no other attempt uses, and an index row per record:
archive, offset, length, URL and payload digest. Only archives named in the index count, so a task that runs
twice leaves an unused file and never a wrong offset. Records are separate gzip members.

Reading sorts the chosen index rows by place, deals them out in ranges, joins neighbouring byte ranges into one
read each, and parses the records.

Of pages with equal payloads, the one with the smallest id is stored as ``response`` and the others as
``revisit`` records that name it and hold no payload. Null payloads are empty ones, null URLs are left out.
A repeated row of the smallest id is a response as well.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_GAP = 1 << 16  # ranges closer than this are read at once
LONGEST_READ = 8 << 20
INDEX = "archive string, offset long, length long, url string, digest string, page long"
RECORD = "page long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _files(root: str):
    import pyarrow.fs as pafs

    if "://" in root or root.startswith("file:"):
        return pafs.FileSystem.from_uri(root if "://" in root else "file://" + root[5:])
    return pafs.LocalFileSystem(), root


def record(page: int, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One record; ``first`` is the page that a revisit refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Fields of one record as ``read`` returns them; a response's size and digest are those of its stored payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name].removesuffix(">").rpartition(":")[2]) if name in fields else None
    row = {"page": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if row["record_type"] == "response":
        return row | {"payload_bytes": len(payload), "payload_digest": digest_of(payload), "payload": payload}
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    return row | {"payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": None}


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write(pages: DataFrame, root: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", least_revisit: int = 0) -> DataFrame:
    """Write all pages below ``root`` and return the index, itself a table in ``root``.

    Only payloads that occur twice enter the join that finds their first page.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    repeated = rows.where(F.octet_length("payload") >= least_revisit).groupBy("sha1").agg(F.min("page").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("sha1", "first").checkpoint()
    decided = rows.join(repeated, "sha1", "left")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _files(root)
        files.create_dir(base, recursive=True)
        name, place, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                index = []
                for digest, page, url, payload, first in zip(*(batch[column] for column in ("sha1", "page", "url", "payload", "first"))):
                    page, url, first = page.as_py(), url.as_py(), first.as_py()
                    digest = base64.b32encode(digest.as_py()).decode()
                    data = gzip.compress(record(page, url, payload.as_py(), digest, None if first is None or first == page else first), 1, mtime=0)
                    out = out or files.open_output_stream(f"{base}/{name}", compression=None)
                    out.write(data)
                    index.append((name, place, len(data), url, digest, page))
                    place += len(data)
                if index:
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*index), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))], ["archive", "offset", "length", "url", "digest", "page"])
        finally:
            if out:
                out.close()

    decided.select("sha1", "page", "url", "payload", "first").mapInArrow(store, INDEX).write.parquet(f"{root}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{root}/index")


def read(chosen: DataFrame, root: str, payloads: bool = True) -> DataFrame:
    """Records of the chosen index rows; without ``payloads`` their bytes are checked but not returned."""
    columns = [name.split(" ")[0] for name in RECORD.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _files(root)
        opened: tuple[str, object] | None = None
        for batch in batches:
            for run in runs(list(zip(*(batch[column].to_pylist() for column in ("archive", "offset", "length"))))):
                name, start = run[0][:2]
                if opened is None or opened[0] != name:
                    opened = name, files.open_input_file(f"{base}/{name}")
                data = opened[1].read_at(run[-1][1] + run[-1][2] - start, start)
                rows = [parse(gzip.decompress(data[offset - start : offset - start + length])) for _, offset, length in run]
                if not payloads:
                    rows = [row | {"payload": None} for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array([row[column] for row in rows], kind) for column, kind in zip(columns, kinds)], columns)

    places = chosen.select("archive", "offset", "length")
    return places.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(fetch, RECORD)


def runs(places: list[tuple[str, int, int]]) -> list[list[tuple[str, int, int]]]:
    """Sorted byte ranges, grouped so that each group is worth one read."""
    grouped: list[list[tuple[str, int, int]]] = []
    for name, offset, length in places:
        last = grouped[-1] if grouped else None
        if last and last[-1][0] == name and offset - last[-1][1] - last[-1][2] <= JOIN_GAP and offset + length - last[0][1] <= LONGEST_READ:
            last.append((name, offset, length))
        else:
            grouped.append([(name, offset, length)])
    return grouped
