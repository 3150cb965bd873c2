"""Web archives (WARC 1.1): writing pages, and reading them back whole.

Pages are written as HTTP responses in chunked transfer framing.  A record that
is longer than a segment is cut: the first part is the response, the others are
continuation records that name it as their origin.  A page whose payload was
already written is a revisit record, which refers to that response.

On reading, continuation records are grouped by their origin, ordered by segment
number and checked against the total length; then the chunks are decoded.
Records that are not segmented skip the grouping, so only long pages move.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import shared_filesystem
from quarry.operators.common import bounded_broadcast
from quarry.session import new_work_dir
from quarry.session import stored
from quarry.tables import read_table

SEGMENT_BYTES = 8192
CHUNK_BYTES = 4096
#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT = 100
#: A task hands on records in batches of about this many bytes.
BATCH_BYTES = 8 << 20
RECORD = ("file string, record_id string, type string, page_id string, refers_to string, digest string, "
          "segment int, origin string, total long, block binary")


def _record_id(page_id: object, row: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{row}')}>"


def http_message(payload: bytes, chunk: int = CHUNK_BYTES) -> bytes:
    """An HTTP response with ``payload`` in chunked framing."""
    chunks = b"".join(b"%x\r\n%b\r\n" % (len(part), part)
                      for part in (payload[i:i + chunk] for i in range(0, len(payload), chunk)))
    return (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
            + chunks + b"0\r\n\r\n")


def http_payload(message: bytes) -> bytes | None:
    """The payload of an HTTP response, with chunked framing undone; null if the
    message ends early or its framing is broken."""
    head, gap, body = message.partition(b"\r\n\r\n")
    if not gap:
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].partition(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        at = line + 2
        if size == 0:
            return b"".join(parts)
        if size < 0 or body[at + size:at + size + 2] != b"\r\n":
            return None
        parts.append(body[at:at + size])
        at += size + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 4)


def page_records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, each compressed on its own."""
    name = _record_id(page["page_id"], page["row"])
    uri = "".join(c if " " < c != "\x7f" else "%%%02X" % ord(c) for c in page["url"] or "about:blank")
    fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{page['digest']}",
              "Content-Type": "application/http; msgtype=response", "Page-ID": page["page_id"]}
    if page["first_row"] is not None:
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Refers-To": _record_id(page["first_id"], page["first_row"]),
                                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, b"")
        return
    block = http_message(page["payload"])
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    parts = range(0, len(block), segment_bytes)
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(parts[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name + str(number))}>",
                       "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri, "WARC-Segment-Number": number,
                       "WARC-Segment-Origin-ID": name,
                       "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, block[at:at + segment_bytes])


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives below
    ``folder`` in shared storage, one per task, and return their ``file`` names.

    A missing page is empty.  Of equal payloads of at least 100 bytes, the one
    with the smallest id is written, and the others refer to it; where rows
    repeat an id, the first is.  A task that is run again writes a new archive,
    and only those in the result count."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rank = F.struct(F.col("page_id").isNull().alias("none"), F.col("page_id").alias("id"), F.col("row"))
    # Stored with their numbers: a second scan of the input may number rows differently.
    rows = stored(pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                               F.monotonically_increasing_id().alias("row")), "numbered-pages", compression="zstd")
    repeated = rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    other = F.col("first.row") != F.col("row")
    rows = rows.join(bounded_broadcast(repeated), "digest", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "payload", "digest", "row",
        F.when(other, F.col("first.id").cast("string")).alias("first_id"), F.when(other, F.col("first.row")).alias("first_row"))

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa

        fs, path = shared_filesystem(folder)
        fs.create_dir(path, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in batches:
                for at in range(0, batch.num_rows, 100):
                    for page in batch.slice(at, 100).to_pylist():
                        for record in page_records(page, segment_bytes):
                            file.write(record)
        yield pa.RecordBatch.from_pydict({"file": [name]})

    return stored(rows.mapInArrow(write, "file string"), "archives")


def _parsed(file: io.BufferedIOBase, name: str) -> Iterator[tuple]:
    """The records of an archive, in the columns of ``RECORD``."""
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        block = file.read(int(fields.get("content-length", 0)))
        number = lambda key: int(fields[key]) if key in fields else None
        yield (name, fields.get("warc-record-id"), fields.get("warc-type"), fields.get("page-id"),
               fields.get("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
               number("warc-segment-number"), fields.get("warc-segment-origin-id"), number("warc-segment-total-length"), block)


def read_records(files: DataFrame, folder: str) -> DataFrame:
    """All records of the archives that ``files`` (column ``file``) names below ``folder``."""
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = shared_filesystem(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, size = [], 0
                with fs.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for record in _parsed(io.BufferedReader(file), name):
                        rows.append(record)
                        size += len(record[-1]) + 500
                        if size >= BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=columns).astype({"segment": "Int32", "total": "Int64"})
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"segment": "Int32", "total": "Int64"})

    # A given number of partitions keeps one task per archive; adaptive execution would merge these tiny rows.
    return files.select("file").repartition(min(10_000, max(1, files.count()))).mapInPandas(read, RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """One row per page: ``record_id``, ``type``, ``page_id``, ``refers_to``,
    ``digest`` (as recorded), ``payload`` and ``complete``.

    A response is complete if no segment is missing, their lengths add up to the
    recorded total and its chunks can be decoded; else its payload is null.
    Segments may come in any order, from any archive, and more than once."""
    kept = ["record_id", "type", "page_id", "refers_to", "digest"]
    single = records.where("segment is null").select(*kept, F.array("block").alias("blocks"), F.lit(True).alias("whole"))
    last = F.element_at("parts", -1)
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + F.octet_length(p["block"]))
    grouped = (
        records.where("segment is not null").withColumn("origin", F.coalesce("origin", "record_id"))
        .groupBy("origin").agg(
            F.sort_array(F.collect_set(F.struct("segment", "block", "total"))).alias("parts"),
            *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in kept])
        .where("record_id is not null")
        .select(*kept, F.transform("parts", lambda p: p["block"]).alias("blocks"),
                F.coalesce((last["segment"] == F.size("parts")) & (last["total"] == length), F.lit(False)).alias("whole"))
    )

    @F.pandas_udf("binary")
    def decode(blocks: pd.Series) -> pd.Series:
        return pd.Series([None if b is None else http_payload(b"".join(b)) for b in blocks], dtype=object)

    response = F.col("type") == "response"
    found = single.unionByName(grouped).withColumn("payload", decode(F.when(response & F.col("whole"), F.col("blocks"))))
    return found.select(*kept, "payload", (~response | F.col("payload").isNotNull()).alias("complete"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and read them back: size and digest of every
    payload, and the page that a revisit refers to."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    folder = new_work_dir(spark, "web-archives")
    records = read_records(write_archives(pages, folder), folder)
    found = stored(reassemble(records).select(
        "record_id", "type", F.col("page_id").cast("long").alias("page_id"), "refers_to", "complete",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")), "payloads")
    origin = found.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("origin_id"), F.col("payload_bytes").alias("origin_bytes"),
        F.col("payload_digest").alias("origin_digest"))
    columns = ["page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type")]
    # Only revisits refer to a record; without one, all responses would meet in one task of the join.
    own = found.where("refers_to is null").select(*columns, F.lit(None).cast("long").alias("refers_to"), "complete")
    again = found.where("refers_to is not null").join(origin, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "origin_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "origin_digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("origin_id").alias("refers_to"), "complete")
    return own.unionByName(again)
