"""Tests for WARC archives and their capture index, using synthetic pages."""

import base64
import gzip
import hashlib
import io
import itertools
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from logstrata.llm import capture_index, warc, warc_format
from logstrata.llm.capture_index import (
    escape_url,
    build_capture_index,
    merge_runs,
    url_key,
)
from logstrata.sources.tables import summary_frame
from tests.llm.samples import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    time_at,
    collect_dicts,
    evaluate,
    read_table_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"
METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def parse_captures_naively(pages: list[tuple], least_bytes: int = 0) -> list[tuple]:
    rows, first_ids = [], {}
    for id_, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        original_id = (
            first_ids.setdefault(payload, id_) if len(payload) >= least_bytes else id_
        )
        record_fields = (
            ("response", None) if original_id == id_ else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((id_, len(payload), digest, *record_fields))
    return rows


def read_warc_captures(spark, archive_dir):
    return warc.read_captures(warc.list_archives(spark, str(archive_dir)))


@given(st.lists(st.lists(st.text("ab", max_size=3)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(itertools.chain(*runs))


def test_edge_case_pages_round_trip_and_are_readable_by_offset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        prose(0, 100_000),
    ] * 2
    urls = itertools.cycle(
        [None, "http://a.example/ü b\r\nWARC-Type: x", "http://b.example/"]
    )
    pages = [
        *zip(itertools.count(), urls, htmls),
        (None, None, "one"),
        *[(50, "u", "twice")] * 2,
    ]
    archive_dir = tmp_path / "my archives"
    pages_df = with_conflicting_columns(
        summary_frame(spark, pages, PAGES_SCHEMA), "payload", "sha1"
    )
    warc.write_archives(pages_df, str(archive_dir))
    captures = read_warc_captures(spark, archive_dir).toArrow()

    assert_rows_equal(captures.select(METADATA_COLUMNS), parse_captures_naively(pages))
    record_ids = {}
    payloads = {id_: (html or "").encode() for id_, _, html in pages}
    for row in captures.sort_by("record_type").to_pylist():
        compressed = (archive_dir / row["file"]).read_bytes()[row["offset"] :][
            : row["length"]
        ]
        fields = warc_format.Record.parse(gzip.decompress(compressed)).fields
        if row["record_type"] == "response":
            record_ids[row["page_id"]] = fields["warc-record-id"]
            assert row["payload"] == payloads[row["page_id"]]
        else:
            assert (
                row["payload"] is None
                and fields["warc-refers-to"] == record_ids[row["refers_to"]]
            )
    assert "http://a.example/ü%20b%0D%0AWARC-Type:%20x" in captures["url"].to_pylist()


def test_task_retries_are_idempotent_and_small_payloads_are_not_deduplicated(
    spark, tmp_path, as_if_huge
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    pages = [(id_, "http://a.example/", "x" * (id_ % 4)) for id_ in range(60)]
    flaky_df = (
        summary_frame(spark, pages, PAGES_SCHEMA)
        .coalesce(2)
        .mapInArrow(fail_first_attempt, PAGES_SCHEMA)
    )
    warc.write_archives(
        flaky_df, str(tmp_path), F.lit(time_at(5).isoformat()), least_revisit_bytes=2
    )
    captures = read_warc_captures(spark, tmp_path).toArrow()
    assert_rows_equal(
        captures.select(METADATA_COLUMNS), parse_captures_naively(pages, least_bytes=2)
    )
    assert set(captures["timestamp"].to_pylist()) == {"20240304000005"}


def test_truncated_archive_raises_eof_error():
    archive = (
        warc_format.build_compressed_record({"WARC-Type": "resource"}, b"block") * 2
    )
    with pytest.raises(EOFError, match=f"offset {len(archive) // 2}"):
        list(warc_format.iter_gzip_members(io.BytesIO(archive[:-3])))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://WWW.Shop.example:443/A?b=1#top": "example,shop)/A?b=1",
        "http://user@shop.example": "example,shop)/",
        "http://m.shop.example:8080/": "example,shop,m:8080)/",
        "no url": "no%20url",
        None: "about:blank",
    }
    assert (
        evaluate(spark, lambda url: url_key(escape_url(url)), expected_keys)
        == expected_keys
    )


def test_capture_index_is_globally_sorted_when_url_spans_shards(spark, monkeypatch):
    monkeypatch.setattr(capture_index, "LINES_PER_RUN", 70)
    monkeypatch.setattr(capture_index, "LINES_PER_SHARD", 60)
    rng = random.Random(0)
    paths = ["hot"] * 600 + [
        rng.choice("aé😀ｚ") + "/" * rng.randrange(40) for _ in range(900)
    ]
    rows = [
        (f"http://a.example/{path}", f"202403{rng.randrange(10, 30)}") for path in paths
    ]
    captures_df = summary_frame(
        spark, [*rows, (None, None)], "url string, timestamp string"
    )
    indexed = build_capture_index(
        with_conflicting_columns(captures_df, "line", "shard", "ordinal")
    )
    indexed = indexed.toArrow().sort_by("ordinal").to_pylist()

    assert [row["ordinal"] for row in indexed] == list(range(1501))
    assert [(row["url"], row["timestamp"]) for row in indexed] == [
        (None, None),
        *sorted(rows),
    ]
    capture_counts = Counter()
    for row in indexed:
        assert (
            row["capture_no"] == capture_counts[row["url_key"]]
            and row["shard"] == "mine"
        )
        capture_counts[row["url_key"]] += 1


def test_indexes_all_sample_pages(spark, shop_dir):
    pages = [tuple(row.values()) for row in read_table_rows(shop_dir, "pages")]
    assert_rows_equal(
        warc.archived_captures(spark, shop_dir).select(METADATA_COLUMNS),
        parse_captures_naively(pages),
    )


def test_empty_input_yields_empty_index_and_existing_path_is_rejected(spark, tmp_path):
    warc.write_archives(summary_frame(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert collect_dicts(build_capture_index(read_warc_captures(spark, tmp_path))) == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        warc.write_archives(summary_frame(spark, [], PAGES_SCHEMA), str(tmp_path))
