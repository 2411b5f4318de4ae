"""Write pages to WARC archives, make monolithic gzip archives seekable, and read records by index.

An archive stored as a single gzip stream can only be read sequentially. ``normalise_archives`` decompresses each file
once, rewrites every record as a separate gzip member, and writes a sidecar offset index. This allows random access to
records and lets multiple tasks read one archive. The same pass can replace duplicate payloads with revisit records.

Payloads are never shuffled or collected: tasks stream their files and hold one record at a time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.llm.batches import Batches, map_batches
from tallyweir.llm.warc_format import (
    to_revisit_record,
    create_file,
    open_file,
    parse_records,
    build_response_record,
)
from tallyweir.operators.skew import skew_join, compute_task_count
from tallyweir.sources import files
from tallyweir.sources.scratch import materialize, new_scratch_path, scratch_scope

ARCHIVE_BYTES = 1 << 28
MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".index.jsonl.gz"

_CATALOGUE_SCHEMA = "archive string, record_id string, page_id long, payload_bytes long, payload_digest string"
_REPORT_SCHEMA = "source string, archive string, records long, bytes long, error string"
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
_RECORDS_SCHEMA = "record_id string, record_type string, page_id long, url string, date string, refers_to string, payload binary"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_STREAM_COMPRESSION_LEVEL = 1
_MEMBER_COMPRESSION_LEVEL = 4
_BYTES_PER_BATCH = 4 << 20
_ROWS_PER_BATCH = 2048
_RUN_BITS = 20
_BYTES_PER_READER = 128 << 20


def _rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` and emit the output in batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for row in func(_rows(batches)):
            buffer.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or len(buffer) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(df, process_partition, schema)


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    return files.qualify_path(spark, folder)


def write_monolithic(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one response record per (``page_id``, ``url``, ``html``) row to a new folder, one gzip stream per file.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Returns the record catalogue, with
    columns ``archive``, ``record_id``, ``page_id``, ``payload_bytes`` and ``payload_digest``. Each task attempt uses
    unique file names, and the catalogue lists only files from successful attempts.
    """
    folder = _prepare_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            with (
                create_file(archive) as file,
                gzip.GzipFile("", "wb", _STREAM_COMPRESSION_LEVEL, file, 0) as stream,
            ):
                for page in chain([first_row], rows):
                    record = build_response_record(
                        f"<{uuid.uuid4().urn}>", date, **page
                    )
                    stream.write(record.to_bytes())
                    yield {
                        "archive": archive,
                        "record_id": record.field("WARC-Record-ID"),
                        "page_id": page["page_id"],
                        "payload_bytes": len(page["payload"]),
                        "payload_digest": record.field("WARC-Payload-Digest"),
                    }
                    if stream.tell() >= archive_bytes:
                        break

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    input_df = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url").alias("url"), payload
    )
    return materialize(
        _map_partition_rows(input_df, write_partition, _CATALOGUE_SCHEMA),
        "warc-catalogue",
    )


def plan_revisits(
    catalogue: DataFrame, min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Return records with a duplicate payload of at least ``min_bytes``.

    ``refers_to`` identifies the original: the record with the same payload and the lowest page ID.
    """
    eligible = catalogue.where(F.col("payload_bytes") >= min_bytes)
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    originals = eligible.groupBy("payload_digest").agg(
        F.min(sort_key)["record_id"].alias("refers_to"), F.count("*").alias("n")
    )
    duplicates = skew_join(
        eligible, originals.where("n > 1"), ["payload_digest"], "inner"
    ).where("record_id != refers_to")
    return duplicates.select("archive", "record_id", "refers_to")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the paths of all compressed and uncompressed WARC files in a folder, in an ``archive`` column."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files_df.select(
        F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("archive")
    )


def _rewrite_archive(source: str, folder: str, revisits: Mapping[str, str]) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}.warc.gz"
    report = {"source": source, "archive": f"{folder}/{name}", "records": 0, "bytes": 0}
    with (
        open_file(source) as raw,
        create_file(f"{folder}/{name}{INDEX_SUFFIX}") as index_file,
        gzip.GzipFile("", "wb", _STREAM_COMPRESSION_LEVEL, index_file, 0) as index,
        create_file(f"{folder}/{name}") as archive,
    ):
        stream = io.BufferedReader(raw, 1 << 20)
        try:
            for record in parse_records(
                gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
            ):
                record_id = record.field("WARC-Record-ID")
                output_record = (
                    to_revisit_record(record, revisits[record_id])
                    if record_id in revisits
                    else record
                )
                member = zlib.compress(
                    output_record.to_bytes(), _MEMBER_COMPRESSION_LEVEL, _GZIP_WBITS
                )
                entry = {
                    "archive": name,
                    "offset": report["bytes"],
                    "length": len(member),
                    "record_id": record_id,
                    "record_type": output_record.field("WARC-Type"),
                    "url": _sanitize_utf8(output_record.field("WARC-Target-URI")),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                report["records"] += 1
                report["bytes"] += len(member)
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
            report["error"] = str(exc)
    return report


def _sanitize_utf8(value: str | None) -> str | None:
    return value and value.encode(errors="surrogateescape").decode(errors="replace")


def normalise_archives(
    archives: DataFrame, folder: str, revisits: DataFrame | None = None
) -> DataFrame:
    """Rewrite each distinct ``archive`` into a new folder, one gzip member per record, with a sidecar index.

    Records listed in ``revisits`` are written without their payload. For a corrupt archive, the records before the
    corruption are kept. Returns one row per archive with ``source``, ``archive``, ``records``, ``bytes`` and ``error``
    (null on success). Output file names and contents are deterministic for a given source, so tasks are idempotent.
    """
    spark = archives.sparkSession
    folder = _prepare_output_folder(spark, folder)
    jobs = archives.select("archive").dropna().distinct()
    if revisits is not None:
        references = F.collect_list(F.array("record_id", "refers_to"))
        revisits_by_archive = revisits.groupBy("archive").agg(
            references.alias("revisits")
        )
        jobs = jobs.join(revisits_by_archive, "archive", "left")
    jobs = materialize(jobs, "warc-jobs")
    archive_count = jobs.count()

    def rewrite_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            _rewrite_archive(job["archive"], folder, dict(job.get("revisits") or []))
            for job in rows
        )

    partitioned_jobs = jobs.repartitionByRange(max(archive_count, 1), "archive")
    report = materialize(
        _map_partition_rows(partitioned_jobs, rewrite_partition, _REPORT_SCHEMA),
        "warc-report",
    )
    files.write_json(spark, f"{folder}/_SUCCESS", {"archives": archive_count})
    return report


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: each record's ``archive``, ``offset``, ``length``, ID, type and URL."""
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder)
    )


def read_records(
    spark: SparkSession, folder: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read records and their ``payload`` from a normalised folder, optionally limited to the index ``entries``."""
    folder = files.qualify_path(spark, folder)
    entries = (read_index(spark, folder) if entries is None else entries).select(
        "archive", "offset", "length"
    )
    num_tasks = compute_task_count(
        spark, files.get_size_in_bytes(spark, folder), 1 << _RUN_BITS, _BYTES_PER_READER
    )
    partitioned = entries.repartition(
        num_tasks, "archive", F.shiftright("offset", _RUN_BITS)
    )

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for name, members in groupby(rows, itemgetter("archive")):
            with open_file(f"{folder}/{name}") as raw:
                archive = io.BufferedReader(raw, 1 << 16)
                for member in members:
                    archive.seek(member["offset"])
                    content = zlib.decompress(
                        archive.read(member["length"]), _GZIP_WBITS
                    )
                    record = next(parse_records(io.BytesIO(content)))
                    page_id = record.field("Page-ID") or ""
                    yield {
                        "record_id": record.field("WARC-Record-ID"),
                        "record_type": record.field("WARC-Type"),
                        "page_id": (
                            int(page_id)
                            if page_id.removeprefix("-").isdecimal()
                            else None
                        ),
                        "url": _sanitize_utf8(record.field("WARC-Target-URI")),
                        "date": record.field("WARC-Date"),
                        "refers_to": record.field("WARC-Refers-To"),
                        "payload": record.block[record.payload_start() :],
                    }

    return _map_partition_rows(
        partitioned.sortWithinPartitions("archive", "offset"),
        read_partition,
        _RECORDS_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each record.

    Size and SHA-256 are computed from the bytes actually read. A revisit inherits them from the response it
    references, and its ``refers_to`` is that response's page ID.
    """
    payload_info = F.struct(
        "page_id",
        F.length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("sha"),
    )
    metadata = materialize(
        records.select(
            "record_id", "record_type", "refers_to", payload_info.alias("own")
        ),
        "warc-records",
    )
    lookup = metadata.select(
        F.col("record_id").alias("holder_id"), F.col("own").alias("holder")
    )
    resolved = skew_join(
        metadata.withColumn("holder_id", F.coalesce("refers_to", "record_id")),
        lookup,
        ["holder_id"],
    )
    return resolved.select(
        "own.page_id",
        F.col("holder.bytes").alias("payload_bytes"),
        F.col("holder.sha").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("holder.page_id")).alias(
            "refers_to"
        ),
    )


def archive_pages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write pages to a new folder as indexed archives, deduplicating payloads of at least ``min_revisit_bytes``.

    Each partition is first spooled to monolithic archives, so only deduplication metadata is shuffled.
    Among duplicate rows, one is stored as the response record.
    """
    spark = pages.sparkSession
    with scratch_scope(spark):
        catalogue = write_monolithic(pages, new_scratch_path(spark, "warc-spool"))
        failure = (
            normalise_archives(
                catalogue, folder, plan_revisits(catalogue, min_revisit_bytes)
            )
            .dropna()
            .first()
        )
    if failure:
        raise OSError(f"{failure.source} could not be read back: {failure.error}")
