"""Check that WARC archives round-trip losslessly and that the ZIP reader agrees with `zipfile`."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pytest
from pyspark.sql.functions import col

from farelake.llm import warc, warc_records, zip_directory
from farelake.operators.frames import create_local_df
from tests.llm.support import generate_text, add_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def read_warc_records(packages_df):
    return warc.read_records(warc.locate_records(warc.list_members(packages_df)))


def make_warc_record(page_id: int) -> bytes:
    return warc_records.format_record(
        page_id, "https://example.org/", "2024-01-01T00:00:00Z", b"x" * page_id, None
    )


@pytest.mark.parametrize("zip64_from", [2**31, 10], ids=["classic", "zip64"])
def test_reads_members_written_by_zipfile(monkeypatch, rng, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "empty": b"",
        "dossier/é.warc": rng.randbytes(70_000),
        "text": b"abc" * 50_000,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = b"PK\x05\x06 looks like the end, and is only a comment"
        for name, content in contents.items():
            zip_file.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "text" else zipfile.ZIP_STORED,
            )
    assert (zip_directory.ZIP64_END_OF_DIRECTORY.signature in buffer.getvalue()) == (
        zip64_from == 10
    )
    actual = {
        member.name: zip_directory.open_range(
            buffer, member.position, member.length, member.method
        ).read()
        for member in zip_directory.iter_members(buffer)
    }
    assert actual == contents


def test_corrupt_archives_and_records_raise_value_error():
    # The files and records below are deliberately corrupted.
    for data in (b"", b"PK\x05\x06", b"not a package" * 9):
        with pytest.raises(ValueError, match="missing"):
            list(zip_directory.iter_members(io.BytesIO(data)))
    corrupt_records = {
        "cut off": make_warc_record(9)[:-8],
        "digest": make_warc_record(9).replace(b"xxx", b"xyx"),
        "No WARC": b"?",
    }
    for error_pattern, data in corrupt_records.items():
        with pytest.raises(ValueError, match=error_pattern):
            list(warc_records.parse_records(io.BytesIO(data)))


def test_round_trips_edge_case_pages(spark, rng, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    rows = [
        (9, "https://example.org/a b\r\nX: {y}", warc_like_html),
        (3, None, warc_like_html),
        (None, "u", warc_like_html),
        (None, "u", "1"),
    ]
    rows += [
        (5, "u", None),
        (4, "u", ""),
        (6, "u", "twice"),
        (6, "u", "twice"),
        (6, "u", generate_text(rng, 100_000)),
    ]
    rows += [
        (
            page_id,
            f"https://example.org/{page_id}",
            "hot" if page_id % 3 else generate_text(rng, 30),
        )
        for page_id in range(100, 400)
    ]
    archive_dir = str(tmp_path / "web archive 100%")
    packages_df = warc.write_packages(
        add_conflicting_columns(create_local_df(spark, rows, PAGE_SCHEMA)),
        archive_dir,
        archive_bytes=700,
    )
    records_df = warc.resolve_revisits(read_warc_records(packages_df))

    expected = Counter()
    for page_id, _, html in rows:
        canonical_id = min(
            (
                row[0]
                for row in rows
                if (row[2] or "") == (html or "") and row[0] is not None
            ),
            default=None,
        )
        payload = (html or "").encode()
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected[
            page_id,
            payload,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        ] += 1
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert Counter(map(tuple, records_df.select(*columns).collect())) == expected
    assert packages_df.count() > 3
    assert all(
        zipfile.ZipFile(path).testzip() is None for path in tmp_path.glob("*/*.wacz")
    )


def test_reads_third_party_packages_with_or_without_index(spark, tmp_path):
    first_record = gzip.compress(make_warc_record(1))
    second_record = gzip.compress(make_warc_record(2))
    index_entry = {
        "url": "wanted",
        "filename": "a.warc.gz",
        "offset": str(len(first_record)),
        "length": str(len(second_record)),
    }

    def write_package(name: str, index_entry: dict):
        with zipfile.ZipFile(tmp_path / name, "w") as zip_file:
            zip_file.writestr("archive/a.warc.gz", first_record + second_record)
            zip_file.writestr(
                "archive/plain.warc", make_warc_record(3) + make_warc_record(4)
            )
            zip_file.writestr(
                "indexes/index.cdx.gz",
                gzip.compress(
                    f"org,example)/ 2024 {json.dumps(index_entry)}\n".encode()
                ),
            )
        return create_local_df(
            spark, [(str(tmp_path / name),), (None,)], "package string"
        )

    locations_df = warc.locate_records(
        warc.list_members(write_package("good.wacz", index_entry))
    )
    assert sorted(row.page_id for row in warc.read_records(locations_df).collect()) == [
        2,
        3,
        4,
    ]
    assert [
        row.payload
        for row in warc.read_records(
            locations_df.filter(col("url") == "wanted")
        ).collect()
    ] == [b"xx"]
    with pytest.raises(Exception, match="no stored archive"):
        read_warc_records(
            write_package("bad.wacz", index_entry | {"length": "99999"})
        ).collect()


def test_empty_input_produces_no_records(spark, output_dir):
    packages_df = warc.write_packages(
        create_local_df(spark, [], PAGE_SCHEMA), output_dir
    )
    assert warc.resolve_revisits(read_warc_records(packages_df)).collect() == []
