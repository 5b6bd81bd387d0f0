"""Write pages to WARC archives with payload deduplication, and read the archives back."""

import base64
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logstrata.llm import warc_format
from logstrata.llm.arrays import text_slices
from logstrata.llm.capture_index import escape_url, build_capture_index
from logstrata.llm.corpus import null_to_empty, read_pages
from logstrata.llm.runtime import ship_library, materialize_table, task_file_system
from logstrata.llm.warc_format import Record, build_compressed_record, sha1_base32
from logstrata.operators.joins import salt
from logstrata.sources.files import Location
from logstrata.sources.scratch import scratch_folder

ARCHIVE_BYTES = 2**30
UNDATED = datetime(1970, 1, 1)
_MANIFEST = "manifest"
_MANIFEST_COLUMNS = "file string, records long, bytes long"
_BYTES_PER_BATCH = 8_000_000
_CAPTURES = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    least_revisit_bytes: int = 0,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder on shared storage.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and its duplicates as revisit records. ``fetched_at`` is the fetch
    time in UTC, as a timestamp without time zone.

    Each task attempt writes its own files and Spark commits a manifest of the successful attempts,
    so executor loss cannot drop or duplicate records. Fails if the folder already has a manifest.

    Null HTML defaults to an empty payload, a null URL to ``about:blank`` and a null time to the
    Unix epoch. Null ids sort last, and ties on id are broken by URL and time; identical rows
    produce identical records. Pages are never split across records. Other columns are ignored, and
    empty input produces no archive.
    """
    spark = pages.sparkSession
    ship_library(spark)
    location = Location(spark, folder)
    location.make_folder()
    fetch_time = F.coalesce(
        F.lit(fetched_at).cast("timestamp_ntz"),
        F.lit(UNDATED.isoformat()).cast("timestamp_ntz"),
    )
    payload = null_to_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        escape_url(F.col("url")).alias("uri"),
        F.concat(F.translate(fetch_time.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
        F.length(payload).alias("bytes"),
    )
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("last"), "page_id", "uri", "date")
    )
    originals = materialize_table(
        records.where(F.col("bytes") >= least_revisit_bytes)
        .groupBy("sha1", "bytes")
        .agg(first_page.alias("first"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("sha1", "bytes", "first.page_id", "first.uri", "first.date")
    ).renamed("sha1", "bytes", "first_page_id", "first_uri", "first_date")
    with_originals = originals.join_to(
        records, ["sha1", "bytes"], salt("page_id", "uri"), "left"
    )
    write_partition = partial(_write_files, location.absolute, ARCHIVE_BYTES)
    manifest = with_originals.mapInArrow(write_partition, _MANIFEST_COLUMNS)
    manifest.write.parquet(str(location / _MANIFEST))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``records`` and ``bytes`` for each archive from :func:`write_archives`."""
    location = Location(spark, folder)
    manifest = spark.read.schema(_MANIFEST_COLUMNS).parquet(str(location / _MANIFEST))
    path = F.concat(F.lit(f"{location.absolute}/"), "file")
    return manifest.select(path.alias("path"), "records", "bytes")


def read_captures(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read one row per response or revisit from each ``.warc.gz`` ``path``, one task per file.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit,
    ``payload`` is null and ``refers_to`` is the id of the page that stores it. ``file``, ``offset``
    and ``length`` locate the record. Fails on a corrupt file or a digest mismatch.
    """
    ship_library(archives.sparkSession)
    paths = archives.select("path")
    by_file = paths.repartitionByRange(max(paths.count(), 1), "path")
    captures = by_file.mapInArrow(
        partial(_read_files, with_payload), from_arrow_schema(_CAPTURES)
    )
    return captures if with_payload else captures.drop("payload")


def archived_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the archives back, and index their captures by URL and time."""
    folder = out_dir or scratch_folder(spark)
    write_archives(read_pages(spark, data_dir), folder)
    return build_capture_index(
        read_captures(list_archives(spark, folder), with_payload=False)
    )


def _write_files(
    folder: str, most_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in text_slices(batch["payload"], _BYTES_PER_BATCH)
        for page in batch[row_slice].to_pylist()
    )
    for first_page in pages:
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        count = 0
        fs, path = task_file_system(f"{folder}/{name}")
        with fs.open_output_stream(path, compression=None, buffer_size=2**20) as stream:
            size = stream.write(_build_warcinfo_record(name, first_page["date"]))
            for page in chain([first_page], pages):
                size, count = size + stream.write(_build_page_record(page)), count + 1
                if size >= most_bytes:
                    break
        yield pa.record_batch({"file": [name], "records": [count], "bytes": [size]})


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return build_compressed_record(
        fields, b"software: logstrata\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict) -> bytes:
    page_key = (page["page_id"], page["uri"], page["date"])
    original_key = (page["first_page_id"], page["first_uri"], page["first_date"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(*page_key, page["sha1"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": page["uri"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = warc_format.build_http_header(page["bytes"])
    if page["first_uri"] is None or original_key == page_key:
        return build_compressed_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(*original_key, page["sha1"]),
        "WARC-Refers-To-Target-URI": page["first_uri"],
        "WARC-Refers-To-Date": page["first_date"],
        "Refers-To-Page-ID": page["first_page_id"],
    }
    return build_compressed_record(fields | revisit_fields, http_header)


def _read_files(
    with_payload: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for url in (url for batch in batches for url in batch["path"].to_pylist()):
        fs, path = task_file_system(url)
        with fs.open_input_stream(path, compression=None, buffer_size=2**22) as stream:
            for offset, length, content in warc_format.iter_gzip_members(stream):
                record = Record.parse(content)
                if record.fields["warc-type"] in ("response", "revisit"):
                    location = {
                        "file": url.rpartition("/")[2],
                        "offset": offset,
                        "length": length,
                    }
                    rows.append(_parse_capture(record, with_payload) | location)
                    batch_bytes += len(content)
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _CAPTURES)
                    rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _CAPTURES)


def _parse_capture(record: Record, with_payload: bool) -> dict:
    def get_int(fields: dict[str, str], name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    fields = record.fields
    http_headers, payload = warc_format.split_message(record.block)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if is_response := fields["warc-type"] == "response":
        expected_digest = digest
        digest = sha1_base32(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} has another digest"
            )
    return {
        "page_id": get_int(fields, "page-id"),
        "payload_bytes": (
            len(payload) if is_response else get_int(http_headers, "content-length")
        ),
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": get_int(fields, "refers-to-page-id"),
        "url": fields["warc-target-uri"],
        "timestamp": "".join(filter(str.isdigit, fields["warc-date"]))[:14],
        "payload": payload if is_response and with_payload else None,
    }
