"""Pages written to an archive and read back."""

import gzip
import hashlib
import pathlib

import pytest
from pyspark.sql import functions as F

from custodian.llm.warc_archive import page_of, read_archive, record_id, write_archive

DATE = "2025-01-31T00:00:00Z"
PAGES = "page_id long, url string, html string, size string"


def archive(spark, rows, folder, **limits):
    manifest = write_archive(spark.createDataFrame([(*r, "clash") for r in rows], PAGES), str(folder), DATE, **limits)
    return manifest.orderBy("name").collect()


def test_record_ids_hold_the_page_id():
    ids = [0, 1, -1, -7, 2 ** 52, 2 ** 63 - 1, -2 ** 63]
    assert [page_of(record_id(i)) for i in ids] == ids


def test_pages_come_back_whole(spark, tmp_path):
    same, long = "<p>é</p>\r\n\r\n" * 200, "x" * 3_000_000
    rows = [(3, "http://a/", same), (9, "http://b/\r\nX: y", same), (5, None, same), (7, "http://c/", None), (8, "", ""),
            (-4, "http://d/", "short"), (6, "http://e/", "short"), (1, "http://f/", long), (1, "http://f/", long), (2 ** 62, "g", "\x00\n")]
    archive(spark, rows, tmp_path / "a", shard_bytes=10_000, file_bytes=200)
    got = read_archive(spark, str(tmp_path / "a")).collect()
    expected = []
    for page_id, url, html in rows:
        body = (html or "").encode()
        revisits = 9 if html == same and page_id != 9 else None
        expected.append((page_id, (url or "urn:none").replace("\r\n", "%0D%0A"), "revisit" if revisits else "response", revisits,
                         len(body), hashlib.sha1(body).hexdigest(), None if revisits else html or ""))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_files_are_cut_by_size_and_equal_in_every_run(spark, tmp_path):
    rows = [(i, f"http://x/{i}", hashlib.sha256(str(i).encode()).hexdigest() * 10) for i in range(300)]
    first = archive(spark, rows, tmp_path / "a", shard_bytes=50_000, file_bytes=5_000)
    again = archive(spark, rows[::-1], tmp_path / "b", shard_bytes=50_000, file_bytes=5_000)
    assert first == again and len({f.shard for f in first}) == 4
    for file in first:
        content = (tmp_path / "a" / file.name).read_bytes()
        assert hashlib.sha256(content).hexdigest() == file.sha256
        assert gzip.decompress(content).count(b"WARC/1.1\r\n") == file.records
        assert len(content) < 6_000
    assert {p.name for p in pathlib.Path(tmp_path / "a").iterdir()} == {"manifest", *(f.name for f in first)}


def test_damage_and_missing_ids_are_errors(spark, tmp_path):
    file, = archive(spark, [(1, "u", "text" * 500)], tmp_path / "a")
    path = tmp_path / "a" / file.name
    path.write_bytes(path.read_bytes()[:-20])
    with pytest.raises(Exception, match="cut off"):
        read_archive(spark, str(tmp_path / "a")).collect()
    with pytest.raises(Exception, match="page_id is NULL"):
        archive(spark, [(None, "u", "x")], tmp_path / "b")


def test_an_archive_of_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], PAGES)
    assert write_archive(none, str(tmp_path / "a"), DATE).count() == 0
    assert read_archive(spark, str(tmp_path / "a")).agg(F.count("*")).first()[0] == 0
