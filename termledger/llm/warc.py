"""WARC archives without repeated payloads, and their resolution on reading.

Writing looks at headers first: pages are grouped by payload digest, one page of
each group keeps its payload in a response record, and the others become
revisit records that name it. Reading does the reverse: revisits are joined to
the responses with their digest.

Archives are plain text to Spark's writer, since a record is a header, a payload
in UTF-8 and two line ends; so they are written and read wherever Spark can
write and read, by all executors. Each file is compressed as a whole.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termledger.sources.store import work_folder

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 20_000
ARCHIVE_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:page:"
_RECORD_TYPE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload string"


def plan_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Which record each page gets, from payload digests alone.

    `pages`: `page_id`, `html`. Columns: `page_id`, `payload_digest`,
    `payload_bytes`, `refers_to` (null for a response). Only digests are
    shuffled here, and a payload shared by very many pages is one row per task.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    headers = pages.select("page_id", F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    first = headers.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    return headers.join(first, "payload_digest", "left").select(
        "page_id", "payload_digest", "payload_bytes", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to")
    )


def write_archives(
    pages: DataFrame, path: str, written_at: str = "1970-01-01T00:00:00Z", records_per_file: int = RECORDS_PER_FILE, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write every page of `pages` (`page_id`, `url`, `html`) to gzipped WARC files in the new folder `path`.

    Pages are dealt to as many files as make about `archive_bytes` of payload
    each, so that a reader can hold a file, however large the pages are. No file
    has more than `records_per_file` records.

    A null html is an empty payload. A null url is recorded as `about:blank`,
    and white space in urls is escaped, since a header is one line. Rows that
    repeat a page are written as often. A record is named by its page's id, so
    rows without a `page_id` can't be archived and are left out.
    """
    # Merged by page, since a broadcast of either side would undo how the pages are dealt.
    plan = plan_records(pages).distinct().hint("merge").alias("r")
    total = pages.agg(F.sum(F.octet_length("html").cast("long"))).first()[0] or 0
    dealt = pages.where("page_id IS NOT NULL").repartition(total // archive_bytes + 1, "page_id")
    rows = dealt.alias("p").join(plan, F.col("p.page_id") == F.col("r.page_id")).where(
        F.sha2(F.coalesce("p.html", F.lit("")).cast("binary"), 256) == F.col("r.payload_digest")
    )
    revisit = F.col("r.refers_to").isNotNull()
    url = F.coalesce(F.regexp_replace("p.url", r"[\x00-\x20]", "%20"), F.lit("about:blank"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("r.payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.coalesce("p.html", F.lit(""))))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    number = lambda column: F.concat(F.lit(f"<{_RECORD_ID}"), F.col(column).cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", number("r.page_id")),
        field("WARC-Date", F.lit(written_at)),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("r.payload_digest"))),
        F.when(revisit, F.concat(field("WARC-Refers-To", number("r.refers_to")), field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    rows.select(F.concat(header, block).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def _records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = archive.read(size)
        if len(block) != size:
            raise ValueError(f"record {fields.get('warc-record-id')} ends early")
        yield fields, block


def _number(record_id: str | None) -> int | None:
    return int(record_id.strip("<>").removeprefix(_RECORD_ID)) if record_id else None


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in `path`, as they were written.

    A revisit has no payload and its `payload_bytes` is null. Digests are
    computed anew from the payloads read and must equal the recorded ones.
    """
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.string())])
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                with io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))) as archive:
                    for fields, block in _records(archive):
                        kind = fields["warc-type"]
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                        payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                        if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
                        rows.append(
                            {
                                "page_id": _number(fields["warc-record-id"]),
                                "payload_bytes": None if payload is None else len(payload),
                                "payload_digest": digest,
                                "record_type": kind,
                                "refers_to": _number(fields.get("warc-refers-to")),
                                "url": fields["warc-target-uri"],
                                "payload": payload.decode() if with_payload and payload is not None else None,
                            }
                        )
                        held += len(block)
                        if held > 8 << 20 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _RECORD_TYPE)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """`records` with each revisit's size and original taken from the response with its digest.

    Where several responses share a digest, the smallest `page_id` is the original.
    """
    headers = records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    originals = headers.where("record_type = 'response'").groupBy("payload_digest").agg(F.min(F.struct("page_id", "payload_bytes")).alias("original"))
    revisits = headers.where("record_type = 'revisit'").join(originals, "payload_digest").select(
        "page_id", F.col("original.payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("original.page_id").alias("refers_to")
    )
    return headers.where("record_type = 'response'").unionByName(revisits)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page of `pages` without repeated payloads, read the archives back and resolve the revisits."""
    path = work_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return resolve_revisits(read_archives(spark, path, with_payload=False))
