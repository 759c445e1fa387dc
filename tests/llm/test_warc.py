import gzip
import hashlib
import re
from collections import Counter

import pytest

from meterbook.llm import warc
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

LARGE = "é" * 50
SMALL = "x" * 99
TRICKY = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 9


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "1 AS payload", "2 AS clue", "3 AS originals")


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, LARGE, SMALL, TRICKY, generate_text(0, 300_000)] * 2
    rows = [(n, f"http://a.net/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (None, None, LARGE),
        (None, "http://b.net/ \r\nx", TRICKY + "!"),
        rows[11],
        rows[26],
    ]
    index_df = warc.write_archives(pages(spark, rows), str(tmp_path), file_bytes=2000)

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = (
            htmls.index(html) if html in htmls and len(payload) >= 100 else page_id
        )
        metadata = (page_id, hashlib.sha256(payload).hexdigest(), len(payload))
        expected[
            metadata
            + (
                ("response", None, payload)
                if original_id == page_id
                else ("revisit", original_id, None)
            )
        ] += 1
    columns = [
        "page_id",
        "payload_digest",
        "payload_bytes",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert (
        Counter(map(tuple, warc.read_records(index_df).select(columns).collect()))
        == expected
    )
    null_id_rows = warc.read_records(index_df.filter("page_id IS NULL")).collect()
    assert {row.url for row in null_id_rows} == {
        "about:blank",
        "http://b.net/%20%0D%0Ax",
    }


def test_archives_are_standard_gzip_and_revisits_reference_their_response(
    spark, tmp_path
):
    warc.write_archives(
        pages(spark, [(n, "http://a.net/", LARGE) for n in (3, 1, 2)]), str(tmp_path)
    )
    text = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    ).decode()
    response_ids = re.findall(r"WARC-Type: response\r\nWARC-Record-ID: (\S+)", text)
    assert re.findall(r"WARC-Refers-To: (\S+)", text) == response_ids * 2
    assert (
        len(set(re.findall(r"WARC-Record-ID: (\S+)", text))) == 3
        and text.count(LARGE) == 1
    )


def test_reads_only_selected_byte_ranges(spark, tmp_path):
    rows = [(n, "http://a.net/", generate_text(n, 50)) for n in range(30)]
    index_df = warc.write_archives(pages(spark, rows).coalesce(1), str(tmp_path))
    corrupt_entry = index_df.filter("page_id = 7").first()
    with open(next(tmp_path.glob("*.warc.gz")), "r+b") as file:
        # Deliberately corrupt this record so that reading it fails.
        file.seek(corrupt_entry.offset + 20)
        file.write(bytes(40))
    actual = warc.read_records(index_df.filter("page_id % 2 = 0")).collect()
    assert {row.page_id: row.payload.decode() for row in actual} == {
        n: html for n, _, html in rows[::2]
    }
    with pytest.raises(Exception, match="decompressing"):
        warc.read_records(index_df).collect()


def test_coalesces_ranges_across_small_gaps_up_to_max_read_size():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 50, 60, 70, 80, 90)
    ]
    groups = warc.coalesce_ranges(entries, max_gap=5, max_read=40)
    assert [[e["offset"] for e in group] for group in groups] == [
        [0, 10, 25],
        [50, 60, 70, 80],
        [90],
    ]


def test_handles_empty_input(spark, tmp_path):
    assert (
        warc.read_records(
            warc.write_archives(pages(spark, []), str(tmp_path))
        ).collect()
        == []
    )
