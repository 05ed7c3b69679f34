"""Archives come back as they were written, and ZIP directories are read in every form."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from markbook.llm import web_archives
from markbook.llm.web_archives import archive_members, read_archives, write_archives

SCHEMA = "page_id bigint, url string, html string, archive string, digest int"


@pytest.fixture
def folder(tmp_path):
    return f"file://{tmp_path}/archives"


def made_pages(spark, rows):
    return spark.createDataFrame([(*r, "other", 0) for r in rows], SCHEMA)


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, folder):
    long = "<p>é👍</p>\r\n\r\n" * 300_000
    rows = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/x y\r\nWARC-Type: none", "same"), (4, "http://c/é", long),
            (5, "", None), (6, "u", ""), (None, "no id", "once"), (None, "no id", "same"), (7, "twice", "twice"), (7, "twice", "twice")]
    found = read_archives(write_archives(made_pages(spark, rows), folder, most=200)).collect()
    assert len(found) == len(rows)
    whole = {"same": 3, "": 6, long: 4, "once": None, "twice": 7}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first = whole[html or ""]
        expected.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         *(("response", None, html or "") if page_id == first else ("revisit", first, None))))
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["html"]) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    urls = {r["page_id"]: r["url"] for r in found}
    assert urls[2] is None and urls[3] == "http://b/x%20y%0D%0AWARC-Type:%20none" and urls[4] == "http://c/é"


def test_no_pages_give_no_archives(spark, folder):
    assert read_archives(write_archives(made_pages(spark, []), folder)).count() == 0


def packed(files, comment=b"", **options):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", **options) as archive:
        for name, data in files.items():
            archive.writestr(name, data)
        archive.comment = comment
    return pa.BufferReader(out.getvalue()), out.getvalue()


@pytest.mark.parametrize("limits", [{}, {"ZIP64_LIMIT": 10}, {"ZIP_FILECOUNT_LIMIT": 1}, {"ZIP64_LIMIT": 10, "ZIP_FILECOUNT_LIMIT": 1}])
def test_directories_of_both_kinds_are_read(monkeypatch, limits):
    # With lower limits, zipfile writes the ZIP64 records that only huge archives need.
    for name, value in limits.items():
        monkeypatch.setattr(zipfile, name, value)
    files = {"a.txt": b"short", "dir/é.bin": bytes(range(256)) * 9, "empty": b""}
    file, data = packed(files, comment=b"a comment with PK\5\6 inside, long enough to hold an end record")
    members = archive_members(file)
    assert {m.name: data[m.start:m.start + m.length] for m in members} == files
    assert all(m.stored for m in members)


def test_packed_members_are_told_apart_and_damage_is_reported(spark, tmp_path):
    file, data = packed({web_archives.RECORDS: b"x" * 99, web_archives.INDEX: b""}, compression=zipfile.ZIP_DEFLATED)
    assert not archive_members(file)[0].stored
    with pytest.raises(ValueError, match="no end of central directory"):
        archive_members(pa.BufferReader(data[:-1]))
    (tmp_path / "packed.wacz").write_bytes(data)
    with pytest.raises(Exception, match="no stored file"):
        read_archives(spark.createDataFrame([(f"file://{tmp_path}/packed.wacz",)], "archive string")).collect()
