"""Write indexed WARC 1.1 archives and read them with coalesced byte-range requests.

Each record is a separate gzip member, and the writer indexes its file, offset, length, URL and
digest. Readers filter the index, sort the remaining entries by offset, and fetch adjacent records
in a single read.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import make_directory, qualify_path
from meterbook.llm.files import creating, open_input_file
from meterbook.llm.tasks import (
    Batches,
    batch_by_weight,
    rows_to_columns,
    map_batches,
    iter_records,
    store,
    task_count,
)

INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 * 1024**2
# Records that start in the same file split are read by the same task.
_READ_SPLIT_BYTES = 16 * 1024**2


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    file_bytes: int = 1024**3,
) -> DataFrame:
    """Write each row's ``html`` to WARC files under a new ``folder`` and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` becomes a response record and the others become revisit records. Rows tied for that
    ID are all responses, and null IDs sort last. Null HTML is written as an empty payload and a
    null URL as ``about:blank``. Spaces and control characters in URLs are percent-encoded. Other
    columns are ignored. Pages are never split across records, and empty input gives an empty index.

    Only files listed in the index belong to the archive; failed tasks may leave orphaned files.
    """
    spark = pages.sparkSession
    make_directory(spark, folder)
    payloads_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(ifnull(html, '')) AS payload"
    ).withColumn("clue", F.xxhash64("payload"))
    # Find candidate duplicates with a cheap hash, so only those need a SHA-256 digest up front.
    eligible_df = payloads_df.filter(F.octet_length("payload") >= min_revisit_bytes)
    duplicate_hashes_df = store(
        eligible_df.groupBy("clue").count().filter("count > 1").select("clue")
    )
    originals_df = store(
        eligible_df.join(duplicate_hashes_df, "clue", "left_semi")
        .groupBy("clue", F.sha2("payload", 256).alias("digest"))
        .agg(F.min("page_id").alias("original"))
        .groupBy("clue")
        .agg(F.expr("map_from_entries(collect_list((digest, original))) AS originals"))
    )
    with_originals_df = payloads_df.join(originals_df, "clue", "left").drop("clue")
    write_partition = partial(
        _write_warc_files, qualify_path(spark, folder), captured_at, file_bytes
    )
    map_batches(with_originals_df, write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index, which has one row per record."""
    return spark.read.parquet(f"{folder}/index")


def read_records(
    index_df: DataFrame, max_gap: int = 64 * 1024, max_read: int = 8 * 1024**2
) -> DataFrame:
    """Read and parse the records for the given index rows, verifying their payload digests.

    Records at most ``max_gap`` bytes apart are fetched together, up to ``max_read`` bytes per read.
    A revisit record has no payload, but reports the size and digest of the original payload.
    A corrupt record fails the job.
    """
    split_id = F.floor(F.col("offset") / _READ_SPLIT_BYTES)
    ranges_df = index_df.select("file", "offset", "length")
    num_partitions = task_count(index_df.sparkSession)
    sorted_df = ranges_df.repartition(
        num_partitions, "file", split_id
    ).sortWithinPartitions("file", "offset")
    return map_batches(
        sorted_df, partial(_read_record_batches, max_gap, max_read), RECORD_SCHEMA
    )


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's sorted index entries so that each group can be fetched in a single read."""
    group, group_end = [], 0
    for entry in entries:
        start = entry["offset"]
        stop = entry["offset"] + entry["length"]
        if group and (
            start - group_end > max_gap or stop - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
        group_end = stop
    if group:
        yield group


def _record_id(page_id: int | None, digest: str, *extra_keys: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, repr((page_id, digest, *extra_keys)))}>"


def _encode_record(page: dict, captured_at: str, record_id: str) -> bytes:
    url = _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or _PLACEHOLDER_URL
    )
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_header}Content-Length: {len(page['payload'])}\r\n\r\n".encode()
    block += page["payload"] if page["refers_to"] is None else b""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": captured_at,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["refers_to"] is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], page["digest"]),
            "Refers-To-Page-ID": page["refers_to"],
        }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n", 3, _GZIP_WBITS
    )


def _with_revisit_fields(page: dict) -> dict:
    digest = hashlib.sha256(page["payload"]).hexdigest()
    original_id = dict(page["originals"] or ()).get(digest)
    return page | {
        "digest": digest,
        "refers_to": None if original_id == page["page_id"] else original_id,
    }


def _write_warc_files(
    folder: str, captured_at: str, file_bytes: int, batches: Batches
) -> Iterator[dict]:
    pages = map(_with_revisit_fields, iter_records(batches))
    page = next(pages, None)
    while page:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        entries = []
        with creating(path) as sink:
            while page and sink.tell() < file_bytes:
                page_id, digest, offset = page["page_id"], page["digest"], sink.tell()
                record_type = "response" if page["refers_to"] is None else "revisit"
                # Revisits must be able to derive their response's record ID, but not vice versa.
                extra_keys = (
                    (path, offset)
                    if record_type == "revisit" or page_id is None
                    else ()
                )
                sink.write(
                    _encode_record(
                        page, captured_at, _record_id(page_id, digest, *extra_keys)
                    )
                )
                length = sink.tell() - offset
                entries.append(
                    (path, offset, length, page["url"], digest, page_id, record_type)
                )
                if len(entries) == 10_000:
                    yield rows_to_columns(entries, INDEX_SCHEMA)
                    entries = []
                page = next(pages, None)
        yield rows_to_columns(entries, INDEX_SCHEMA)


def _parse_headers(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _decode_record(gzip_member: bytes) -> tuple:
    warc_header, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
        b"\r\n\r\n"
    )
    fields = _parse_headers(warc_header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        b"\r\n\r\n"
    )
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if record_type == "revisit":
        payload_size = int(_parse_headers(http_header)["Content-Length"])
        payload = None
    elif hashlib.sha256(payload).hexdigest() == digest:
        payload_size = len(payload)
    else:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        fields["WARC-Target-URI"],
        record_type,
        refers_to,
        digest,
        payload_size,
        payload,
    )


def _fetch_records(
    max_gap: int, max_read: int, entries: Iterator[dict]
) -> Iterator[tuple]:
    for path, file_entries in groupby(entries, itemgetter("file")):
        with open_input_file(path) as source:
            for group in coalesce_ranges(file_entries, max_gap, max_read):
                base_offset = group[0]["offset"]
                data = source.read_at(
                    group[-1]["offset"] + group[-1]["length"] - base_offset, base_offset
                )
                for entry in group:
                    start = entry["offset"] - base_offset
                    yield _decode_record(data[start : start + entry["length"]])


def _read_record_batches(
    max_gap: int, max_read: int, batches: Batches
) -> Iterator[dict]:
    records = _fetch_records(max_gap, max_read, iter_records(batches))
    for batch in batch_by_weight(
        records, lambda record: 256 + len(record[-1] or b""), _BATCH_BYTES
    ):
        yield rows_to_columns(batch, RECORD_SCHEMA)
