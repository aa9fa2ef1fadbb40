"""Archives read back against reference SQL, their layout, and odd pages."""

import struct
from importlib.resources import files

import zstandard
from pyspark.sql import functions as F

from croplog.llm import warc
from croplog.llm.warc import archived_pages, arrow_address, read_archive, read_archives, write_archives
from tests.helpers import diff, duck_rows, rows


def test_matches_reference_sql(spark, sf01):
    got = rows(archived_pages(spark, sf01))
    want = duck_rows(sf01, files("croplog.llm").joinpath("archived_pages.sql").read_text())
    assert sorted(map(str, got)) == sorted(map(str, want)), diff(got, want)


def test_each_record_is_a_frame_behind_the_dictionary(spark, sf01, scratch):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    manifest = write_archives(pages, scratch + "/run").collect()
    assert sum(m.records for m in manifest) == pages.count()
    data = open(manifest[0].path, "rb").read()
    magic, size = struct.unpack("<II", data[:8])
    assert magic == 0x184D2A5D
    frame = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size])).decompressobj()
    first = frame.decompress(data[8 + size:])
    assert first.startswith(b"WARC/1.1\r\n") and first.count(b"WARC/1.1\r\n") == 1 and frame.unused_data
    contents = {r.page_id: r.html for r in pages.collect()}
    for m in manifest:
        for headers, block in read_archive(m.path):
            if headers["WARC-Type"] == "response":
                page = int(headers["WARC-Record-ID"].strip("<>").rpartition(":")[2])
                assert block.partition(b"\r\n\r\n")[2].decode() == contents[page]


def test_odd_pages(spark, scratch):
    long = "é\r\n\r\nWARC/1.1\r\n" * 40_000
    pages = [(5, None, long), (3, "http://a/ b\r\nX: y", long), (4, "", "short"), (4, "", "short"), (6, "u", None),
             (None, "u", long), (7, "u", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    got = {(r.page_id, r.refers_to, r.record_type, r.payload_bytes) for r in
           read_archives(write_archives(frame, scratch + "/odd")).collect()}
    size = len(long.encode())
    assert got == {(5, 3, "revisit", size), (None, 3, "revisit", size), (3, None, "response", size),
                   (4, None, "response", 5), (6, None, "response", 0), (7, None, "response", 0)}
    assert read_archives(write_archives(frame.limit(0), scratch + "/none")).collect() == []


def test_archives_that_open_with_long_pages_have_a_dictionary(tmp_path, rng):
    records = [" ".join(str(rng.randrange(5000)) for _ in range(40_000)).encode() for _ in range(25)]
    path, count, _ = warc._write_archive(str(tmp_path), iter(records))
    with open(path, "rb") as archive:
        assert count == 25 and int.from_bytes(archive.read(4), "little") == warc.DICTIONARY_FRAME


def test_addresses_of_archives():
    assert arrow_address("s3a://bucket/run/archives") == arrow_address("s3n://bucket/run/archives") == "s3://bucket/run/archives"
    for same in ("/data/s3a", "file:///data/run", "hdfs://name:8020/run", "s3://bucket/run"):
        assert arrow_address(same) == same
