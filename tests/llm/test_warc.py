"""Tests for WARC archive round trips and the bundle file format."""

from __future__ import annotations

import base64
import hashlib
import io
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from feedlake.llm.queries import archived_pages
from feedlake.llm.seekable import SeekableReader
from feedlake.llm.warc import WarcArchive
from tests.helpers import to_multiset
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


def pages(spark, rows: list[tuple]):
    pages_df = corpus.documents(spark, rows, "url").toDF("page_id", "html", "url")
    return corpus.with_conflicting_columns(pages_df)


def compute_expected_contents(rows: list[tuple], min_dedup_bytes: int = 0) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, html, *_ in rows]
    sorted_payloads = sorted(
        payloads, key=lambda page: (page[0] is not None, page[0] or 0)
    )
    response_ids = {payload: page_id for page_id, payload in sorted_payloads}
    contents = Counter()
    for page_id, payload in payloads:
        is_revisit = (
            len(payload) >= min_dedup_bytes and response_ids[payload] != page_id
        )
        type_and_ref = (
            ("revisit", response_ids[payload]) if is_revisit else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        contents[page_id, len(payload), digest, *type_and_ref] += 1
    return contents


@pytest.fixture
def small_archive(spark, tmp_path):
    rows = [(n, generate_text(n, 200), f"https://example.org/{n}") for n in range(60)]
    archive = WarcArchive(spark, str(tmp_path / "an archive"))
    archive.write(pages(spark, rows), frame_bytes=4000, bundle_bytes=6000)
    return archive, tmp_path / "an archive" / "bundles"


@pytest.mark.parametrize("from_bytes", [0, 5])
def test_round_trip_handles_duplicates_and_edge_cases(
    spark, tmp_path, as_if_huge, from_bytes
):
    # Synthetic payload that mimics WARC record framing.
    adversarial_row = (
        70,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        "http://example.org/a b\r\nX: é",
    )
    rows = [(n, f"<p>{n % 2}</p>") for n in range(40)] + [
        adversarial_row,
        (71, "x" * 3_000_000),
        *EDGE_CASE_ROWS,
    ]
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(pages(spark, rows), from_bytes)
    actual = Counter(row[:5] for row in archive.contents().collect())
    assert actual == compute_expected_contents(rows, from_bytes)
    records_by_id = {row.page_id: row for row in archive.records().collect()}
    assert (records_by_id[70].payload.decode(), records_by_id[71].url) == (
        adversarial_row[1],
        "about:blank",
    )
    assert records_by_id[70].url == "http://example.org/a%20b%0D%0AX:%20%C3%A9"


def test_bundles_are_valid_zstd_and_index_locates_records(small_archive):
    archive, bundle_dir = small_archive
    index = archive.index().collect()
    assert (
        len({row.bundle for row in index}) > 3 and max(row.frame for row in index) > 1
    )
    for row in index:
        content = (bundle_dir / row.bundle).read_bytes()
        record = SeekableReader(io.BytesIO(content)).frame(row.frame)[row.offset :][
            : row.length
        ]
        assert record.startswith(b"WARC/1.1\r\n") and row.record_id.encode() in record
        stream = zstandard.ZstdDecompressor().stream_reader(
            content, read_across_frames=True
        )
        assert record in stream.readall()


def test_lookup_reads_only_requested_frames_and_detects_corruption(small_archive):
    archive, bundle_dir = small_archive
    # Corrupt the first frame of each bundle and add a partial file to simulate executor loss.
    for bundle in bundle_dir.iterdir():
        bundle.write_bytes(
            bundle.read_bytes()[:40] + bytes(20) + bundle.read_bytes()[60:]
        )
    (bundle_dir / "unfinished.warc.zst").write_bytes(b"half")
    intact_index_df = archive.index().filter("frame > 0")
    records = archive.records(intact_index_df).collect()
    assert len(records) == intact_index_df.count()
    assert all(
        row.payload.decode() == generate_text(row.page_id, 200) for row in records
    )
    with pytest.raises(PythonException):
        archive.records().collect()


def test_archived_pages_query_on_sample_data(spark, sample_dir):
    rows = [
        (page["page_id"], page["html"])
        for page in corpus.read_sample_table(sample_dir, "pages")
    ]
    assert to_multiset(archived_pages(spark, sample_dir)) == compute_expected_contents(
        rows
    )


def test_empty_archive_is_readable_and_rejects_overwrite(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(pages(spark, []))
    assert archive.contents().collect() == []
    with pytest.raises(FileExistsError):
        archive.write(pages(spark, []))
