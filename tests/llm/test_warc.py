"""Tests for writing WARC archives and recovering records from corrupt ones. Pages and corruption are synthetic."""

import gzip
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm.queries import archived_pages
from tallyhouse.llm.shards import read_manifest
from tallyhouse.llm.warc import (
    build_page_index,
    select_quarantined_gaps,
    read_warc,
    write_warc,
)
from tallyhouse.llm.warc_records import (
    CorruptRange,
    WarcRecord,
    encode_record,
    recover_records,
)
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, generate_text, read_sample_rows, table
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def encode_resource_record(block, compression):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x>"}, block, compression
    )


def read_blocks_and_gaps(content, **options):
    entries = list(recover_records(pa.BufferReader(content), **options))
    byte_ranges = sorted({(entry.start, entry.end) for entry in entries})
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(content),
    ]
    return [entry.block for entry in entries if isinstance(entry, WarcRecord)], [
        entry for entry in entries if isinstance(entry, CorruptRange)
    ]


@pytest.mark.parametrize("compressions", [[None], [6], [None, 6]])
def test_recovers_all_intact_records_and_excludes_corrupt_blocks(compressions):
    rng = Random(1)
    texts = [
        generate_text(rng, word_count).encode() for word_count in (3, 3, 40, 40, 6000)
    ]
    for _ in range(600):
        blocks = [rng.choice(texts) + bytes([n]) for n in range(5)]
        records = [
            encode_resource_record(block, rng.choice(compressions)) for block in blocks
        ]
        corrupt_indices = rng.sample(range(5), 2)
        for index in corrupt_indices:
            record = records[index]
            offset = rng.randrange(1, len(records[index]))
            flipped = (
                record[:offset] + bytes([record[offset] ^ 0x55]) + record[offset + 1 :]
            )
            records[index] = rng.choice(
                [record[:offset], record[offset:], flipped, b"\x1f\x8b\x08WARC/1.1\r\n"]
            )
        recovered, _ = read_blocks_and_gaps(b"".join(records))
        assert (
            {block for n, block in enumerate(blocks) if n not in corrupt_indices}
            <= set(recovered)
            <= set(blocks)
        )


def test_gaps_report_byte_range_and_failure_reason():
    valid_record = encode_resource_record(b"good", None)
    corrupt_by_reason = {
        "no version line": b"junk" * 10_000,
        "wrong block digest": valid_record.replace(b"good", b"evil"),
        "wrong content length": valid_record.replace(b"Length: 4", b"Length: 9"),
        "corrupt gzip member": encode_resource_record(b"good", 6)[:-8] + bytes(8),
        "oversized record": encode_resource_record(bytes(5000), 6),
        "truncated gzip member": encode_resource_record(b"good", 6)[:-9],
    }
    parts = [
        part
        for corrupt_record in corrupt_by_reason.values()
        for part in (valid_record, corrupt_record)
    ]
    end_offsets = list(accumulate(map(len, parts)))
    blocks, gaps = read_blocks_and_gaps(b"".join(parts), max_record_bytes=4000)
    assert blocks == [b"good"] * len(corrupt_by_reason) and gaps == list(
        zip(end_offsets[::2], end_offsets[1::2], corrupt_by_reason)
    )


def test_treats_nested_records_as_content_and_reads_multi_record_gzip_members():
    nested_records = encode_resource_record(b"inner", None) + encode_resource_record(
        b"inner", 6
    )
    assert read_blocks_and_gaps(encode_resource_record(nested_records, None)) == (
        [nested_records],
        [],
    )
    assert read_blocks_and_gaps(
        gzip.compress(
            encode_resource_record(b"a", None) + encode_resource_record(b"", None)
        )
    ) == ([b"a", b""], [])
    assert read_blocks_and_gaps(b"") == ([], [])


@pytest.mark.parametrize("compression", [None, 6])
def test_edge_case_pages_round_trip(spark, as_if_large, compression):
    rows = [(page_id, None, html) for page_id, html in edge_case_rows(800_000)]
    rows += [
        (1, "http://a.example/é x\r\nWARC-Type: no", "\r\n\r\nWARC/1.1\r\n"),
        (2, "", rows[3][2]),
    ]
    records_df = read_warc(
        write_warc(table(spark, rows, PAGES_SCHEMA), compression=compression)
    )
    index_df = build_page_index(records_df)
    expected_sizes = [
        (page_id, len(brute_force.utf8(html))) for page_id, _, html in rows
    ]
    assert_same_rows(index_df.select("page_id", "payload_bytes"), expected_sizes)
    revisits_df = index_df.filter("record_type = 'revisit'").select(
        "page_id", "refers_to"
    )
    assert_same_rows(revisits_df, [(-2, -1), (None, -1), (-4, 2)])
    assert {row.url for row in index_df.collect()} == {
        "about:blank",
        "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20no",
    }
    payloads = {
        bytes(row.payload)
        for row in records_df.filter("record_type = 'response'").collect()
    }
    assert (
        payloads == {brute_force.utf8(html) for _, _, html in rows}
        and select_quarantined_gaps(records_df).isEmpty()
    )


def test_respects_min_revisit_bytes_and_rolls_over_archives(spark):
    pages_df = table(
        spark,
        [(n, "http://a.example/", "x" * (n % 2 + 9)) for n in range(20)],
        PAGES_SCHEMA,
    )
    manifest_df = write_warc(pages_df, min_revisit_bytes=10, archive_bytes=1000)
    assert manifest_df.count() >= 10
    assert_same_rows(
        build_page_index(read_warc(manifest_df)).groupBy("refers_to").count(),
        [(None, 11), (19, 9)],
    )


def test_quarantines_corrupt_record_and_ignores_orphan_files(spark, tmp_path):
    output_dir = tmp_path / "with space"
    pages_df = table(
        spark,
        [(n, "http://a.example/", f"page {n // 2}") for n in range(6)],
        PAGES_SCHEMA,
    ).coalesce(1)
    archive = (
        output_dir
        / write_warc(pages_df, str(output_dir), compression=None).first().file
    )
    (output_dir / "part-00000-lost.warc").write_bytes(archive.read_bytes())
    archive.write_bytes(archive.read_bytes().replace(b"page 1", b"page ?"))
    records_df = read_warc(read_manifest(spark, str(output_dir)))
    assert [row.damage for row in select_quarantined_gaps(records_df).collect()] == [
        "wrong block digest"
    ]
    assert_same_rows(
        build_page_index(records_df).select("page_id", "payload_bytes"),
        [(0, 6), (1, 6), (2, None), (4, 6), (5, 6)],
    )


def test_empty_table_round_trips(spark):
    assert (
        build_page_index(
            read_warc(write_warc(table(spark, [], PAGES_SCHEMA)))
        ).collect()
        == []
    )


def test_archived_pages_on_sample_data(spark, small_dir):
    pages = read_sample_rows(small_dir, "pages", "page_id", "html")
    assert_same_rows(
        archived_pages(spark, small_dir), brute_force.expected_warc_records(pages)
    )
