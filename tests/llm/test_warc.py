import gzip
import hashlib
import io
import tracemalloc

import pytest

from pagetrawl.llm import warc
from pagetrawl.llm.queries import archived_pages
from pagetrawl.llm.warc_format import Chunk, WarcError, read_chunks, write_record
from pagetrawl.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic WARC record that mimics third-party crawler output.
HTTP_BLOCK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hello</p>"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n"
    b"WARC-Target-URI:\r\n http://example.org/\r\n"
    b"WARC-Payload-Digest: sha1:%s\r\n"
    b"Content-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
) % (hashlib.sha1(b"<p>Hello</p>").hexdigest().encode(), len(HTTP_BLOCK), HTTP_BLOCK)


def build_expected_records(pages):
    payloads = [
        (page_id, (html or "").encode())
        for page_id, _, html in pages
        if page_id is not None
    ]
    for page_id, payload in payloads:
        duplicate_ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and len(payload) >= 1000
        ]
        type_and_ref = (
            ("revisit", max(duplicate_ids))
            if max(duplicate_ids, default=page_id) > page_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


def record(n_chunks, data, **overrides):
    digest = hashlib.sha1()
    for _ in range(n_chunks):
        digest.update(data)
    header = "urn:a", "resource", None, None, None, b"", None
    header += n_chunks * len(data), digest.hexdigest()
    for chunk_no in range(n_chunks):
        yield Chunk(*header, chunk_no, data, chunk_no == n_chunks - 1)._replace(
            **overrides
        )


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        "x" * 999,
        "é" * 500,
        random_text(1, 100_000),
    ] * 3
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: forged",
        "http://example.org/é",
    ]
    pages = [(n - 5, urls[n % 4], html) for n, html in enumerate(bodies)]
    pages += [pages[9], pages[-1], (None, None, "no id")]
    # Recrawled pages with changed content: one for a revisit record, one for a response record.
    pages += [(pages[9][0], None, "changed"), (pages[-2][0], None, "changed " * 200)]
    add_conflicting_columns(
        create_local_table(spark, pages, PAGES_SCHEMA)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    actual = archived_pages(spark, str(tmp_path)).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        build_expected_records(pages)
    )
    assert all(row.intact for row in actual) and max(row.n_chunks for row in actual) > 5


def test_shuffled_chunks_are_written_in_order_and_read_with_running_digests(
    spark, tmp_path
):
    pages = [(n, f"http://example.org/{n}", random_text(n, 40 * n)) for n in range(12)]
    chunks_df = warc.page_chunks(
        create_local_table(spark, pages, PAGES_SCHEMA), chunk_bytes=100
    ).repartition(5)
    output_dir = f"{tmp_path}/new archives"
    archives_df = warc.write_archives(
        warc.restore_record_order(chunks_df), output_dir, archive_bytes=1000
    )
    assert archives_df.count() > 3
    # Simulate a partial file from a lost executor; it is not listed in the manifest.
    (tmp_path / "new archives" / "part-00000-lost.warc.gz").write_bytes(
        b"\x1f\x8b cut off"
    )

    payloads = {}
    for row in sorted(
        warc.read_archives(warc.list_archives(spark, output_dir), 77).collect()
    ):
        payload_prefix = payloads[row.target_uri] = (
            payloads.get(row.target_uri, b"") + row.data
        )
        assert (
            len(row.data) <= 77
            and row.running_digest == hashlib.sha1(payload_prefix).hexdigest()
        )
    assert payloads == {url: html.encode() for _, url, html in pages}
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, output_dir)


def test_third_party_archives_round_trip(spark, tmp_path):
    (tmp_path / "plain one.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC) * 2)
    chunks_df = warc.read_archives(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=5
    )
    archives_df = warc.write_archives(chunks_df, f"{tmp_path}/copy")
    assert all(
        HTTP_BLOCK in gzip.decompress(p.read_bytes())
        for p in tmp_path.glob("copy/*.gz")
    )
    records_df = warc.summarise_records(warc.read_archives(archives_df))
    actual = records_df.select("target_uri", "payload_bytes", "intact").collect()
    assert actual == [("http://example.org/", 12, True)] * 3


def test_empty_input_produces_no_records(spark, tmp_path):
    create_local_table(spark, [], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert archived_pages(spark, str(tmp_path)).count() == 0


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "data",
    [
        THIRD_PARTY_WARC[:-9],
        THIRD_PARTY_WARC[:30],
        b"junk",
        gzip.compress(THIRD_PARTY_WARC)[:-9],
    ],
)
def test_rejects_corrupt_archives(data):
    with pytest.raises(WarcError):
        list(read_chunks(io.BytesIO(data), 8))


@pytest.mark.parametrize(
    "change",
    [
        {"payload_digest": "00" * 20},
        {"chunk_no": 0},
        {"is_last": False},
        {"target_uri": "a\nb"},
    ],
)
def test_rejects_inconsistent_chunks(change):
    with pytest.raises(WarcError):
        write_record(record(2, b"abc", **change), io.BytesIO(), 1)


def test_large_record_streams_with_bounded_memory():
    archive = io.BytesIO()
    tracemalloc.start()
    write_record(record(1024, bytes(2**16)), archive, 1)
    archive.seek(0)
    n_bytes = sum(len(chunk.data) for chunk in read_chunks(archive, 2**16))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_bytes == 2**26 and peak_bytes < 2**23
