import base64
import gzip
import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from sigatlas.llm.warc import (
    describe_records,
    list_archives,
    pages_to_chunks,
    read_chunks,
    write_archives,
)
from tests.llm.corpus import row_counts, pages, prose, with_clashes

LARGE_TEXT = prose(0, 200_000)
ROWS = [
    (1, "http://a/", "<p>é😀</p>"),
    (7, "http://b/", "<p>é😀</p>"),
    (3, None, "<p>é😀</p>"),
    (None, "http://c/", "<p>é😀</p>"),
    (4, "http://d/", None),
    (5, "http://e/ x\r\nContent-Length: 1\r\n\r\n", ""),
    (6, "http://f/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://g/", "x" * 2000),
    (8, "http://g/", "x" * 2000),
    (2, "http://h/", "x" * 2000),
    (9, "http://i/", LARGE_TEXT),
]
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "is_intact",
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_summaries(least=0):
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        canonical_id = max(
            i or 0 for i, _, other_html in ROWS if (other_html or "") == (html or "")
        )
        is_revisit = page_id != canonical_id and len(payload) >= least
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest(payload), *type_and_ref, True


def read_warc_records(folder):
    """Yield each record's header and block, parsed independently of the library's reader."""
    for file in folder.glob("*.warc.gz"):
        content = gzip.decompress(file.read_bytes())
        while content:
            header, _, rest = content.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            yield header, rest[:length]
            content = rest[length + 4 :]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "a crawl"
    write_archives(
        pages_to_chunks(with_clashes(pages(spark, ROWS)), chunk_bytes=1000), str(folder)
    )
    return folder


def test_round_trip_with_revisits(spark, written):
    records = describe_records(read_chunks(list_archives(spark, str(written))))
    assert row_counts(records, *SUMMARY_COLUMNS) == Counter(expected_summaries())
    payloads = {
        block.partition(b"\r\n\r\n")[2] for _, block in read_warc_records(written)
    }
    assert payloads == {(html or "").encode() for _, _, html in ROWS}


def test_small_payloads_can_be_exempt_from_revisits(
    spark, tmp_path, without_broadcasts
):
    archives = write_archives(
        pages_to_chunks(pages(spark, ROWS), min_revisit_bytes=14), str(tmp_path)
    )
    records = describe_records(read_chunks(archives))
    assert row_counts(records, *SUMMARY_COLUMNS) == Counter(
        expected_summaries(least=14)
    )


def test_chunks_have_bounded_size_and_cumulative_digest(spark, written):
    chunks = read_chunks(list_archives(spark, str(written)), chunk_bytes=50_000).drop(
        "archive"
    )
    payloads = defaultdict(bytes)
    for chunk in chunks.distinct().orderBy("chunk_number").collect():
        payloads[chunk.record_id] += chunk.data
        prefix = payloads[chunk.record_id]
        assert len(chunk.data) <= 50_000
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(prefix),
            digest(prefix),
        )
    assert LARGE_TEXT.encode() in payloads.values()


def test_chunked_copy_is_exact_after_task_retries(spark, written, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")

    chunks = read_chunks(list_archives(spark, str(written)), chunk_bytes=777)
    write_archives(chunks.mapInArrow(fail_first_attempt, chunks.schema), str(tmp_path))
    assert Counter(read_warc_records(tmp_path)) == Counter(read_warc_records(written))


def test_reads_third_party_records_and_rejects_truncated_records(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    chunks = read_chunks(list_archives(spark, str(tmp_path)))
    assert row_counts(chunks, "data") == {(b"a\r\n\r\nb",): 2}
    # Deliberately corrupted for the test.
    (tmp_path / "plain.warc").write_bytes(record[:-7])
    with pytest.raises(PythonException, match="ends inside"):
        read_chunks(list_archives(spark, str(tmp_path))).collect()


def make_resource_record(record_id, declared_digest):
    fields = f"WARC-Record-ID: {record_id}\r\nWARC-Payload-Digest: {declared_digest}\r\nContent-Length: 1"
    return f"WARC/1.1\r\n{fields}\r\n\r\nx\r\n\r\n".encode()


def test_lists_archives_with_hidden_or_special_character_paths(spark, tmp_path):
    paths = ["_private/a.warc", ".old/_b.warc", "größe 100%25+/a b+#?.warc"]
    for path in (*paths, "notes/c.warc.txt"):
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_bytes(make_resource_record(path, ""))
    chunks = read_chunks(list_archives(spark, str(tmp_path)))
    assert row_counts(chunks, "record_id") == Counter(zip(paths))


def test_flags_corruption_only_for_supported_digest_algorithms(spark, tmp_path):
    # The second digest is deliberately wrong.
    declared_digests = {
        ("right", True): f"sha1:{digest(b'x')}",
        ("wrong", False): f"sha1:{digest(b'y')}",
        ("other", None): f"sha256:{hashlib.sha256(b'x').hexdigest()}",
    }
    records = (
        make_resource_record(name, value)
        for (name, _), value in declared_digests.items()
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    summaries = describe_records(read_chunks(list_archives(spark, str(tmp_path))))
    assert set(row_counts(summaries, "record_id", "is_intact")) == set(declared_digests)


def test_empty_input_writes_no_records_and_overwrite_is_rejected(
    spark, written, tmp_path
):
    chunks = pages_to_chunks(pages(spark, []))
    assert describe_records(
        read_chunks(write_archives(chunks, str(tmp_path)))
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(chunks, str(written))


def test_round_trip_with_large_header(spark, tmp_path):
    url = "http://a/" + "x" * (5 << 20)
    archives = write_archives(
        pages_to_chunks(pages(spark, [(1, url, "<p>")])), str(tmp_path)
    )
    [record] = describe_records(read_chunks(archives)).collect()
    assert (record.url == url, record.payload_digest) == (True, digest(b"<p>"))
