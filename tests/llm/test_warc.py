import base64
import gzip
import hashlib
from io import BytesIO

import pytest

from fitledger.llm import warc
from fitledger.session import create_local_df
from tests.llm.corpora import collect_sorted, generate_text, with_clashing_columns

PAGES = [
    *((n, f"https://example.org/{n}", "<p>größe</p>") for n in range(30)),
    *((n, f"https://example.org/{n}", generate_text(n, 300)) for n in range(30, 60)),
    (
        60,
        "https://example.org/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    *[
        (61, None, None),
        (62, "", ""),
        (63, "u", generate_text(1, 200_000)),
        (None, "u", "<p>größe</p>"),
        (None, "u", "alone"),
    ],
    *[(64, "u", "twice")] * 2,
]


def make_pages_df(spark, rows):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return with_clashing_columns(
        create_local_df(
            spark, records, "page_id long, url string, html string"
        ).coalesce(2)
    )


def record(page_id, payload=b"payload"):
    return warc.format_record(
        page_id,
        hashlib.sha1(payload).digest(),
        "u",
        payload,
        None,
        "2025-03-01T00:00:00Z",
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, min_revisit_bytes
):
    warc.write_archives(
        make_pages_df(spark, PAGES),
        output_dir := f"{tmp_path}/the archives",
        min_revisit_bytes,
        5000,
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        response_id = max(
            (
                n
                for n, _, other in PAGES
                if (other or "") == (html or "") and n is not None
            ),
            default=None,
        )
        is_revisit = page_id != response_id and len(payload) >= min_revisit_bytes
        record_fields = (
            ("revisit", response_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    records_df = warc.read_archives(spark, output_dir)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted(records_df.select(*columns).collect()) == collect_sorted(
        expected
    )

    archives = list(tmp_path.glob("*/*.warc.gz"))
    assert len(archives) == spark.read.parquet(f"{output_dir}/index").count() > 3
    injection_row = records_df.filter("page_id = 60").first()
    member = next(
        path for path in archives if injection_row.archive.endswith(path.name)
    ).read_bytes()[injection_row.offset :]
    assert gzip.decompress(member).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:60:"
    )
    assert injection_row.url == "https://example.org/a%20b%0D%0AWARC-Type:%20x"


@pytest.mark.parametrize("read_bytes", [1, 7, 2**16])
def test_finds_gzip_members_across_read_boundaries_and_after_corruption(read_bytes):
    valid_members = [gzip.compress(record(n)) for n in range(3)]
    # Include deliberately corrupted bytes and a truncated member.
    parts = [
        valid_members[0],
        valid_members[1][:40] + b"\xff" * 9 + valid_members[1][49:],
        valid_members[2],
        b"junk",
        valid_members[1],
        valid_members[0][:-3],
    ]
    offsets = [len(b"".join(parts[:n])) for n in range(len(parts))]
    contents = [record(0), None, record(2), None, record(1), None]
    assert list(warc.iter_gzip_members(BytesIO(b"".join(parts)), read_bytes)) == list(
        zip(offsets, contents)
    )


def test_reports_invalid_records_and_reads_third_party_records(spark, tmp_path):
    digest = hashlib.sha256(b"a: b").hexdigest()
    third_party_header = f"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Block-Digest:\r\n sha256:{digest}\r\nContent-Length: 4"
    # All but the last member are deliberately corrupted.
    members = [
        record(1).replace(b"payload\r", b"paylord\r"),
        record(2).replace(b"payload\r", b"payloads\r"),
        warc.format_record(3, bytes(20), "u", b"payload", None, "2025-03-01T00:00:00Z"),
        b"HTTP/1.1 200 OK",
        f"{third_party_header}\r\n\r\na: b\r\n\r\n".encode(),
    ]
    (tmp_path / "mixed.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (tmp_path / "empty.warc.gz").touch()
    assert warc.read_archives(spark, str(tmp_path)).sort("offset").select(
        "error", "payload"
    ).collect() == [
        ("wrong block digest", None),
        ("the block does not end at its Content-Length", None),
        ("wrong payload digest", None),
        ("no WARC version line", None),
        (None, b"a: b"),
    ]


def test_write_accepts_empty_input_and_rejects_existing_directory(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), f"{tmp_path}/out")
    assert warc.read_archives(spark, f"{tmp_path}/out").isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, PAGES), f"{tmp_path}/out")
