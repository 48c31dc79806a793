"""Read ARC and WARC files, and convert legacy ARC crawls to WARC while deduplicating larger payloads.

Files are processed whole, so each task needs memory for one compressed file; crawlers rotate ARC files at about 100 MB.
All I/O goes through Spark, so it works on any file system and uses Spark's commit protocol.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, isnotnull, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom.llm import archive_formats as formats
from edgeloom.llm.archive_formats import ArcRecord, CorruptRegion
from edgeloom.operators.ordering import first_per_group
from edgeloom.operators.skew import skew_join
from edgeloom.session import eager_shuffle_cleanup
from edgeloom.storage import files
from edgeloom.storage.publish import StagedCommit
from edgeloom.storage.scratch import snapshot

MIN_REVISIT_BYTES = 100
BATCH_BYTES = 4 << 20

# The WARC 1.1 revisit profile for a capture whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

Fields = dict[str, Any]

_RECORD_SCHEMA = (
    "file string, offset bigint, problem string, record_id string, record_type string, url string, "
    "captured_at timestamp_ntz, content_type string, http_head string, payload_bytes bigint, payload_digest string"
)
_ROW_BYTES = 512


def _to_record_batches(
    rows: Iterable[Fields], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += _ROW_BYTES + len(
            row.get("payload") or row.get("member") or b""
        )
        if estimated_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _flat_map_files(
    archives: DataFrame, process_file: Callable[..., Iterator[Fields]], schema_ddl: str
) -> DataFrame:
    """Stream the rows ``process_file`` yields per file. Fields not in ``schema_ddl`` are dropped in the worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return _to_record_batches(
            (row for file_row in file_rows for row in process_file(**file_row)), schema
        )

    return archives.mapInArrow(process_partition, schema_ddl)


def _read_archive_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{extension}{{,.gz}}")
        .load(folder)
    )
    return files_df.select(col("path").alias("file"), "content")


def _extract_payload_fields(content: bytes) -> Fields:
    http_head, payload = formats.split_http(content)
    return {
        "http_head": http_head.decode("latin-1") or None,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": sha256(payload).hexdigest(),
    }


def _arc_record_to_row(file: str, record: ArcRecord) -> Fields:
    """Convert an ARC record to a row with a WARC type and a deterministic record id that is stable across reruns."""
    row = {"file": file, **record._asdict(), **_extract_payload_fields(record.content)}
    uuid_name = f"arc:{file.rpartition('/')[2]}:{record.offset}:{record.captured_at}:{row['payload_digest']}:{record.url}"
    is_response = row["http_head"] or record.url.startswith("dns:")
    record_type = (
        "warcinfo"
        if record.url.startswith("filedesc:")
        else "response" if is_response else "resource"
    )
    return row | {
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
        "record_type": record_type,
    }


def _parse_arc_file(file: str, content: bytes) -> Iterator[Fields]:
    for record in formats.read_arc_records(content):
        yield (
            {"file": file, **record._asdict()}
            if isinstance(record, CorruptRegion)
            else _arc_record_to_row(file, record)
        )


def read_arc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the folder's ``.arc`` and ``.arc.gz`` files into one row per record, with its WARC id and type.

    A corrupt region yields a row with only ``file``, ``offset`` and ``problem`` set.
    """
    schema_ddl = (
        f"{_RECORD_SCHEMA}, version int, ip string" + ", payload binary" * payloads
    )
    return _flat_map_files(
        _read_archive_files(spark, folder, "arc"), _parse_arc_file, schema_ddl
    )


def _parse_warc_file(file: str, content: bytes) -> Iterator[Fields]:
    for record in formats.read_warc_records(content):
        if isinstance(record, CorruptRegion):
            yield {"file": file, **record._asdict()}
            continue
        get_header = record.fields.get
        row = _extract_payload_fields(record.block) | {
            "file": file,
            "offset": record.offset,
            "record_id": get_header("warc-record-id"),
            "record_type": get_header("warc-type"),
            "url": get_header("warc-target-uri"),
            "content_type": get_header("content-type"),
            "refers_to": get_header("warc-refers-to"),
        }
        with suppress(ValueError):
            row["captured_at"] = datetime.fromisoformat(
                get_header("warc-date", "")
            ).replace(tzinfo=None)
        declared_digest = get_header("warc-block-digest", "")
        if re.fullmatch(
            "sha256:[0-9a-f]{64}", declared_digest
        ) and declared_digest != formats.labelled_digest(record.block):
            row["problem"] = "wrong_digest"
        yield row


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the folder's ``.warc`` and ``.warc.gz`` files into one row per record, without resolving revisits.

    Sizes and SHA-256 digests are computed from the bytes read. ``problem`` is set for blocks that don't match their
    declared hexadecimal SHA-256 digest and for rows that represent a corrupt region.
    """
    schema_ddl = f"{_RECORD_SCHEMA}, refers_to string" + ", payload binary" * payloads
    return _flat_map_files(
        _read_archive_files(spark, folder, "warc"), _parse_warc_file, schema_ddl
    )


def resolve_revisits(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Fill each revisit's payload columns from the record it refers to, or with nulls if that record is missing.

    ``extra_columns`` are also copied from the referenced record, as ``original_NAME``.
    """
    snapshot_df = snapshot(records).df
    payload_columns = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in records.columns
    ]
    original_columns = [
        col(name).alias(f"original_{name}")
        for name in (*payload_columns, *extra_columns)
    ]
    originals = snapshot_df.select(
        col("record_id").alias("refers_to"), *original_columns
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = skew_join(
        snapshot_df.where(is_revisit).drop(*payload_columns),
        originals,
        ["refers_to"],
        "left",
    )
    resolved_df = revisits.withColumnsRenamed(
        {f"original_{name}": name for name in payload_columns}
    )
    return snapshot_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp.isoformat()}Z"


def _serialize_warc_record(
    row: Fields, original: Fields | None, warcinfo_id: str | None
) -> bytes:
    record_type, block = "revisit" if original else row["record_type"], row["content"]
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": _format_timestamp(row["captured_at"]),
    }
    if record_type == "warcinfo":
        lines = [
            b"software: edgeloom",
            b"format: WARC File Format 1.1",
            b"converted-from: " + row["url"].encode(),
        ]
        lines += [b"arc-version-block: " + line for line in block.splitlines() if line]
        return formats.serialize_warc_record(
            headers | {"Content-Type": "application/warc-fields"},
            b"\r\n".join([*lines, b""]),
        )
    media_type = (
        " ".join(row["content_type"].split())
        if "/" in row["content_type"]
        else "application/octet-stream"
    )
    headers |= {
        "WARC-Target-URI": formats.escape_url(row["url"]),
        "WARC-IP-Address": None if row["ip"] in ("-", "0", "0.0.0.0") else row["ip"],
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "Content-Type": (
            "application/http; msgtype=response" if row["http_head"] else media_type
        ),
    }
    if original:
        block = block[: len(block) - row["payload_bytes"]]
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": formats.escape_url(original["url"]),
            "WARC-Refers-To-Date": _format_timestamp(original["captured_at"]),
            "WARC-Truncated": "length",
        }
    return formats.serialize_warc_record(headers, block)


def _convert_file(
    file: str, content: bytes, revisits: list[Fields] | None
) -> Iterator[Fields]:
    originals = {revisit["offset"]: revisit["original"] for revisit in revisits or []}
    warcinfo_id = None
    for record in formats.read_arc_records(content):
        if isinstance(record, ArcRecord):
            row = _arc_record_to_row(file, record)
            warcinfo_id = (
                row["record_id"] if row["record_type"] == "warcinfo" else warcinfo_id
            )
            yield {
                "member": formats.truncated_gzip_member(
                    _serialize_warc_record(
                        row, originals.get(record.offset), warcinfo_id
                    )
                )
            }


def _write_members(members: DataFrame, extension: str, folder: str) -> None:
    spark = members.sparkSession
    members.select(col("member").cast("string")).write.text(folder, lineSep="\0")
    for index, part_file in enumerate(files.list_dir(spark, folder)):
        files.move(
            spark,
            part_file.path,
            files.join(folder, f"{files.base_name(folder)}-{index:06d}.{extension}"),
        )


def write_archives(members: DataFrame, folder: str, extension: str) -> None:
    """Write one file per partition from the output of :func:`~edgeloom.llm.archive_formats.truncated_gzip_member`."""
    parent, name = files.split(members.sparkSession, folder)
    staged_commit = StagedCommit(members.sparkSession, parent, name)
    staged_commit.stage(name, partial(_write_members, members, extension))
    staged_commit.commit()


def convert_arc(
    spark: SparkSession,
    source: str,
    output: str,
    precedence: Sequence[Column | str] = ("captured_at",),
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert the ARC files in ``source`` to WARC files in ``output``, with per-record compression.

    Version blocks become ``warcinfo`` records, HTTP and DNS captures become ``response`` records, and the rest become
    ``resource`` records. Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    first by ``precedence``, file and offset keeps the payload, and the others become ``revisit`` records for it.

    Returns the rows of :func:`read_arc` without payloads, with their final type and ``refers_to``. Rows with a
    ``problem`` were not converted.
    """
    with eager_shuffle_cleanup(spark):
        records = snapshot(read_arc(spark, source, payloads=False)).df
        candidates = records.where(
            (col("record_type") == "response")
            & (col("payload_bytes") >= min_revisit_bytes)
        )
        first_records = first_per_group(
            candidates, ["payload_digest"], [*precedence, "file", "offset"]
        )
        originals = first_records.select(
            "payload_digest",
            struct("record_id", "url", "captured_at").alias("original"),
        )
        matched_df = skew_join(
            candidates.select("offset", "file", "record_id", "payload_digest"),
            originals,
            ["payload_digest"],
        )
        revisits = snapshot(
            matched_df.where("record_id != original.record_id").select(
                "file", "offset", "original"
            )
        ).df
        revisits_by_file = revisits.groupBy("file").agg(
            collect_list(struct("offset", "original")).alias("revisits")
        )
        archives = _read_archive_files(spark, source, "arc").join(
            revisits_by_file, "file", "left"
        )
        write_archives(
            _flat_map_files(archives, _convert_file, "member binary"), output, "warc.gz"
        )
    record_type = when(isnotnull("original"), "revisit").otherwise(col("record_type"))
    converted_df = records.join(revisits, ["file", "offset"], "left")
    return converted_df.withColumns(
        {"record_type": record_type, "refers_to": col("original.record_id")}
    ).drop("original")
