"""Write pages as WARC archives, make whole-file gzip archives seekable, and read them by offset."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from io import BytesIO
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snapfold.llm.findings import join_findings
from snapfold.llm.lookups import ROW_BYTES, SkewHint, join_lookup
from snapfold.llm.rows import quoted_col, text_or_empty
from snapfold.llm.warc_files import (
    INDEX_SUFFIX,
    RECORD_END,
    resolve_filesystem,
    normalise_file,
    read_records,
)
from snapfold.sources.filesystem import qualify_path
from snapfold.sources.workspace import ScratchSpace, materialize

PAGE_ID_FIELD = "X-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BATCH_BYTES = 8 << 20

_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, uri string"
_REPORT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per page to a new directory, with each file as a single gzip stream.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and the others as revisit records without the payload.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL becomes
    ``about:blank``, and line breaks in URLs are percent-encoded. Pages with a null id or tied for
    the smallest id are always responses. Duplicate rows produce duplicate records. Other columns
    are ignored, and empty input produces an archive with no records.
    """
    payload = text_or_empty(html_col)
    hashed_pages = pages.select(
        quoted_col(id_col).alias("id"),
        F.coalesce(quoted_col(url_col), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    payload_bytes = F.octet_length("payload")
    original_id = F.min(F.when(payload_bytes >= min_revisit_bytes, F.col("id"))).alias(
        "original"
    )
    with ScratchSpace(pages.sparkSession, "warc") as scratch:
        duplicates = scratch.table(
            hashed_pages.groupBy("digest")
            .agg(
                original_id,
                F.count("*").alias("pages"),
                F.sum(payload_bytes + ROW_BYTES).alias("bytes"),
            )
            .where(F.col("pages") > 1)
        )
        records = join_findings(
            hashed_pages,
            duplicates,
            "digest",
            "left",
            SkewHint(duplicates, F.col("bytes")),
        )
        writer = records.select(_format_record(captured_at)).write
        writer.option("zlib.compress.level", "BEST_SPEED").text(
            folder, "gzip", RECORD_END.decode()
        )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite the ``.gz`` archives in ``source`` to allow random access to their records.

    A single-stream gzip archive can only be read sequentially. Each is decompressed once, by one
    task that holds one record in memory at a time. It is written to ``target`` under the same name
    with one gzip member per record, plus a JSON Lines ``.idx`` sidecar of member offsets. Headers
    and blocks are preserved byte for byte. Files are written atomically, so tasks are safe to retry.

    Returns one row per file: ``file``, ``records``, ``bytes`` and ``damage``. A corrupt file keeps
    the records read before the error, and a directory without archives gives no rows.
    """
    target_dir = qualify_path(spark, target)
    if target_dir == qualify_path(spark, source):
        raise ValueError("Archives cannot be normalised in place.")

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                normalise_file(path, target_dir, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    )
    reports = files.select("path").mapInArrow(
        normalise_partition, from_arrow_schema(_REPORT_SCHEMA)
    )
    return materialize(reports, "warc-reports")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of normalised archives, which can be filtered before opening an archive."""
    return (
        spark.read.option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .schema(_INDEX_SCHEMA)
        .json(folder)
    )


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the record for each index entry as ``file``, ``offset``, ``fields`` and ``payload``."""
    fetch = partial(
        _fetch_record_batches, folder=qualify_path(entries.sparkSession, folder)
    )
    return entries.select("file", "offset", "length").mapInArrow(
        fetch, from_arrow_schema(_RECORD_SCHEMA)
    )


def compute_page_digests(records: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each page's payload, resolving revisits to their response.

    Both are computed from the stored bytes, and are null for a revisit whose response is missing.
    """
    fields = F.col("fields")
    digests = records.select(
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias("holder"),
    )
    digests = materialize(digests, "warc-digests")
    responses = digests.where(F.col("record_type") == "response")
    revisits = digests.where(F.col("record_type") == "revisit")
    referenced = responses.join(
        revisits.select("holder").distinct(), "holder", "left_semi"
    )
    originals = (
        referenced.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisit_refs = revisits.select("page_id", "record_type", "holder")
    resolved = join_lookup(
        revisit_refs, materialize(originals, "warc-originals"), ["holder"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("holder")


def _format_record(captured_at: datetime) -> Column:
    """Format a page as a WARC record, without the trailing record separator."""
    is_revisit = F.coalesce(F.col("id") > F.col("original"), F.lit(False))
    http_header = F.concat(
        F.lit(_HTTP_HEAD), F.octet_length("payload"), F.lit("\r\n\r\n")
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    uri = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        PAGE_ID_FIELD: F.col("id"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines),
        F.lit("\r\n\r\n"),
        http_header,
        body,
    )


def _record_id(id_col: str) -> Column:
    """Hash the page id and payload digest into a record id, so a revisit can derive its response's id."""
    id_hash = F.md5(F.concat_ws(" ", F.col(id_col).cast("string"), "digest"))
    return F.concat(F.lit("<urn:md5:"), id_hash, F.lit(">"))


def _fetch_record_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        fs, path = resolve_filesystem(f"{folder}/{file_name}")
        rows, buffered_bytes = [], 0
        with fs.open_input_file(path) as archive:
            for entry in file_entries:
                decompressed = gzip.decompress(
                    archive.read_at(entry["length"], entry["offset"])
                )
                record = next(read_records(BytesIO(decompressed)))
                rows.append(
                    entry | {"fields": record.fields, "payload": record.payload}
                )
                buffered_bytes += len(decompressed)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
