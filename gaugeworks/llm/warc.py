"""Write web pages to indexed WARC archives and read records back through the index.

Archives follow WARC 1.1, with one gzip member per record. The index stores each record's location,
so callers filter the index and only the matching byte ranges are read. Tasks open the files with
pyarrow, so the folder must be accessible to pyarrow on every executor.
"""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.arrays import bounded_slices
from gaugeworks.llm.frames import text_or_empty
from gaugeworks.operators.joins import join_lookup
from gaugeworks.sources import files
from gaugeworks.sources.scratch import materialize_to_parquet

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_MAX_BATCH_PAYLOAD_BYTES = 16 * 1024 * 1024

_WRITTEN_SCHEMA = (
    "page_id long, url string, payload_digest string, payload_bytes long, "
    "record_type string, file string, offset long, length long"
)
_INDEX_SCHEMA = (
    f"{_WRITTEN_SCHEMA}, payload_file string, payload_offset long, payload_length long"
)
_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload binary"
)


class RecordLocation(NamedTuple):
    """The file and byte range of one record."""

    file: str
    offset: int
    length: int


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id gets a
    response record and the others get revisit records. Each index row holds the page id, URL,
    payload digest and size, the record's type, `file`, `offset` and `length`, and the location of
    the record that stores the payload. Only output from completed tasks is indexed, so orphaned
    files from a lost executor are never read.

    Null `html` is written as an empty payload. A null URL stays null in the index and becomes a URN
    in the record. Rows with a null id, and exact duplicates of a response row, are written as
    responses. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds archives.")
    files.make_folder(spark, f"{folder}/records")
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _ArchiveWriter(folder, file_bytes, date) as writer:
            for batch in batches:
                record_columns = zip(*map(writer.append, batch.to_pylist()))
                entries = batch.select(
                    ["page_id", "url", "payload_digest", "payload_bytes"]
                )
                for name, values in zip(
                    ["record_type", *RecordLocation._fields], record_columns
                ):
                    entries = entries.append_column(name, pa.array(values))
                yield entries

    index_entries = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, _WRITTEN_SCHEMA
    )
    _add_payload_locations(
        materialize_to_parquet(index_entries, "warc-entries")
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archives in `folder`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    selection: DataFrame,
    folder: str,
    max_gap: int = 64 * 1024,
    max_read: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Read one record for each index row in `selection`.

    Returns `page_id`, `url`, `record_type`, `refers_to` (the original page id of a revisit), the
    full `payload` and its verified `payload_digest`. Byte ranges are sorted, and those at most
    `max_gap` bytes apart are coalesced into reads of up to `max_read` bytes. A revisit's payload is
    read from its response record, even if that is not selected, so payloads are never shuffled.
    """
    spark = selection.sparkSession
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["payload_bytes"])
            for row_slice in bounded_slices(sizes, _MAX_BATCH_PAYLOAD_BYTES):
                yield _read_entries(batch[row_slice], folder, max_gap, max_read)

    # Set the partition count explicitly: the index is far smaller than the data it points to.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = selection.repartition(
        n_partitions, "file", F.floor(F.col("offset") / max_read)
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def coalesce_reads(
    locations: list[RecordLocation], max_gap: int, max_read: int
) -> Iterator[list[RecordLocation]]:
    """Group one file's sorted locations so that each group can be fetched in one range read."""
    group = locations[:1]
    for previous, location in zip(locations, locations[1:]):
        gap = location.offset - previous.offset - previous.length
        if (
            gap > max_gap
            or location.offset + location.length - group[0].offset > max_read
        ):
            yield group
            group = []
        group.append(location)
    yield group


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with payloads, replacing duplicates with the `original` page's id and URL."""
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.length(payload).cast("long").alias("payload_bytes"),
    )
    is_dedup_candidate = F.col("page_id").isNotNull() & (
        F.col("payload_bytes") >= min_revisit_bytes
    )
    originals = (
        records.filter(is_dedup_candidate)
        .groupBy("payload_digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
        )
        .filter(F.col("n") > 1)
        .drop("n")
    )
    is_revisit = F.col("page_id") > F.col("original.page_id")
    return join_lookup(records, originals, ["payload_digest"], "left").withColumn(
        "payload", F.when(is_revisit, None).otherwise(F.col("payload"))
    )


def _add_payload_locations(entries: DataFrame) -> DataFrame:
    """Add payload location columns: responses point to themselves, revisits to their original."""
    is_response = F.col("record_type") == "response"
    location = F.struct("page_id", *RecordLocation._fields).alias("place")
    responses = entries.filter(is_response)
    revisits = entries.filter(~is_response)
    locations = responses.filter(F.col("page_id").isNotNull()).select(
        "payload_digest", location
    )
    revisited = locations.join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    originals = revisited.groupBy("payload_digest").agg(F.min("place").alias("place"))
    with_locations = responses.select("*", location).unionByName(
        join_lookup(revisits, originals, ["payload_digest"])
    )
    columns = {
        f"payload_{name}": F.col("place")[name] for name in RecordLocation._fields
    }
    return with_locations.withColumns(columns).drop("place")


def _resolve_records_folder(folder: str) -> tuple[fs.FileSystem, str]:
    uri = quote(f"{folder}/records", safe="/:@")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize one record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0
    )


class _ArchiveWriter:
    """Appends one task's records to files with unique names, so task attempts never collide."""

    def __init__(self, folder: str, file_bytes: int, date: str):
        self.file_system, self.path = _resolve_records_folder(folder)
        self.file_bytes, self.date = file_bytes, date
        self.namespace = uuid.uuid5(uuid.NAMESPACE_URL, f"{folder} {date}")
        self.name = self.stream = None

    def __enter__(self):
        return self

    def __exit__(self, *_):
        if self.stream is not None:
            self.stream.close()

    def _start_file(self):
        self.__exit__()
        file_id = uuid.uuid4()
        self.name = f"{file_id.hex}.warc.gz"
        path = f"{self.path}/{self.name}"
        self.stream = self.file_system.open_output_stream(
            path, None, buffer_size=1 << 20
        )
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{file_id.urn}>",
            "WARC-Date": self.date,
            "WARC-Filename": self.name,
            "Content-Type": "application/warc-fields",
        }
        self.stream.write(
            _serialize_record(headers, b"format: WARC File Format 1.1\r\n")
        )

    def _identity(self, page: dict, digest: str) -> tuple[str, str]:
        """Return a deterministic record id and target URI, so any task can refer to the page."""
        urn = uuid.uuid5(
            self.namespace, f"{page['page_id']} {digest} {page['url']!r}"
        ).urn
        return f"<{urn}>", quote(page["url"] or urn, safe=_URL_CHARACTERS)

    def append(self, page: dict) -> tuple[str, str, int, int]:
        """Write a page's record, and return its type and location."""
        if self.stream is None or self.stream.tell() >= self.file_bytes:
            self._start_file()
        record_id, target_uri = self._identity(page, page["payload_digest"])
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
            "WARC-Target-URI": target_uri,
            "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if page["payload"] is None:
            record_id, target_uri = self._identity(
                page["original"], page["payload_digest"]
            )
            headers |= {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": record_id,
                "WARC-Refers-To-Target-URI": target_uri,
                "WARC-Refers-To-Date": self.date,
            }
        http_headers = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['payload_bytes']}\r\n\r\n"
        )
        offset = self.stream.tell()
        length = self.stream.write(
            _serialize_record(headers, http_headers.encode() + (page["payload"] or b""))
        )
        return headers["WARC-Type"], self.name, offset, length


def _parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its WARC headers and HTTP payload."""
    header_bytes, _, body = zlib.decompress(gzip_member, _GZIP_WINDOW).partition(
        b"\r\n\r\n"
    )
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _fetch_records(
    locations: set[RecordLocation], folder: str, max_gap: int, max_read: int
) -> dict:
    """Fetch and parse the requested records, and return them keyed by location."""
    file_system, path = _resolve_records_folder(folder)
    records = {}
    for file_name, file_locations in groupby(
        sorted(locations), lambda location: location.file
    ):
        with file_system.open_input_file(f"{path}/{file_name}") as archive:
            for group in coalesce_reads(list(file_locations), max_gap, max_read):
                start, end = group[0].offset, group[-1].offset + group[-1].length
                data = memoryview(archive.read_at(end - start, start))
                for location in group:
                    gzip_member = data[location.offset - start :][: location.length]
                    try:
                        records[location] = _parse_record(gzip_member)
                    except zlib.error as error:
                        raise ValueError(
                            f"The record at {location} is damaged."
                        ) from error
    return records


def _read_entries(
    entries: pa.RecordBatch, folder: str, *read_limits: int
) -> pa.RecordBatch:
    def get_locations(prefix: str) -> list[RecordLocation]:
        return list(
            map(
                RecordLocation,
                *(entries[prefix + f].to_pylist() for f in RecordLocation._fields),
            )
        )

    record_locations = get_locations("")
    payload_locations = get_locations("payload_")
    records = _fetch_records(
        {*record_locations, *payload_locations}, folder, *read_limits
    )
    digests = {
        loc: hashlib.sha256(records[loc][1]).hexdigest()
        for loc in set(payload_locations)
    }
    rows = []
    for location, payload_location in zip(record_locations, payload_locations):
        headers, (original_headers, payload) = (
            records[location][0],
            records[payload_location],
        )
        if headers["WARC-Payload-Digest"] != f"sha256:{digests[payload_location]}":
            raise ValueError(
                f"The payload of the record at {location} does not match its digest."
            )
        refers_to = (
            original_headers["Page-ID"] if headers["WARC-Type"] == "revisit" else None
        )
        rows.append((headers.get("Page-ID"), headers["WARC-Type"], refers_to, payload))
    page_ids, record_types, refers_to, payloads = zip(*rows)
    return pa.record_batch(
        {
            "page_id": pa.array(page_ids, pa.string()).cast(pa.int64()),
            "url": entries["url"],
            "record_type": pa.array(record_types),
            "refers_to": pa.array(refers_to, pa.string()).cast(pa.int64()),
            "payload_digest": pa.array([digests[loc] for loc in payload_locations]),
            "payload": pa.array(payloads, pa.binary()),
        }
    )
