"""Web archives compressed with a dictionary, one record at a time.

Each task writes its pages into archives of its own. It trains a Zstandard dictionary on the archive's first records and
puts it in a skippable frame at the front, so the file needs nothing else to be read. Every record is then compressed as
one frame: a reader can start at any record, and short pages compress nearly as well as in one stream.

A page whose content another page already has is written as a `revisit` record that refers to it, without the content.
Finding them takes only the digests of the contents; the page with the smallest id keeps the content.

An archive gets a new random name at each attempt, and only archives of finished tasks are listed in the manifest. What a
lost executor leaves behind is never read.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.llm.words import read
from croplog.session import work_dir

# The skippable frame that holds a dictionary, as web archive readers expect it.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
TRAINING_BYTES = 2 * 2**20
FEWEST_SAMPLES = 20
ARCHIVE_BYTES = 2**30
SMALLEST_REVISIT = 100
RECORD_ID = "urn:page:"

MANIFEST = "path string, records long, bytes long"
RECORDS = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string"


def arrow_address(path: str) -> str:
    """A path as Arrow names it: Spark reaches S3 as `s3a` or `s3n`, Arrow as `s3`."""
    scheme, separator, rest = path.partition("://")
    return f"s3{separator}{rest}" if scheme in ("s3a", "s3n") else path


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def _record(page: dict, date: str) -> bytes:
    """One archive record; a revisit has the HTTP headers of the page but not its content."""
    revisit = page["refers_to"] is not None
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(page["payload"])})
    block = http if revisit else http + page["payload"]
    url = page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    return _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url or None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<{RECORD_ID}{page['refers_to']}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block)}) + block + b"\r\n\r\n"


def _write_archive(folder: str, records: Iterator[bytes]) -> tuple[str, int, int]:
    """Write records until the archive is full; the first ones wait until the dictionary is trained on them."""
    first, size = [], 0
    while (size < TRAINING_BYTES or len(first) < FEWEST_SAMPLES) and (record := next(records, None)) is not None:
        first.append(record)
        size += len(record)
    path, count, written = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0, 0
    store, local_path = fs.FileSystem.from_uri(arrow_address(path))
    compressor = zstandard.ZstdCompressor(level=3)
    with store.open_output_stream(local_path, compression=None) as out:
        if len(first) >= FEWEST_SAMPLES:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:32_768] for r in first], k=200, d=8)
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary.as_bytes())) + dictionary.as_bytes())
            compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        for record in chain(first, records):
            frame = compressor.compress(record)
            out.write(frame)
            count, written = count + 1, written + len(frame)
            if written >= ARCHIVE_BYTES:
                break
    return path, count, written


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   content_col: str = "html") -> DataFrame:
    """Archive each page in `folder` and return the manifest: path, records and bytes of each archive.

    A null content is empty. Pages with equal contents of at least 100 bytes refer to the one with the smallest id;
    smaller contents are always written. Archives of too few records for a dictionary have none.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(content_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    (pages.where(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("digest")
     .agg(F.min("page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1").select("digest", "original")
     .write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    linked = pages.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    archive_folder = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(page, date) for batch in batches for start in range(0, len(batch), 200)
                   for page in batch.slice(start, 200).to_pylist())
        store, local_path = fs.FileSystem.from_uri(arrow_address(archive_folder))
        store.create_dir(local_path, recursive=True)
        while (record := next(records, None)) is not None:
            path, count, size = _write_archive(archive_folder, chain([record], records))
            yield pa.record_batch({"path": [path], "records": [count], "bytes": [size]})

    linked.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of one archive, read as a stream."""
    store, local_path = fs.FileSystem.from_uri(arrow_address(path))
    with store.open_input_file(local_path) as data:
        dictionary = None
        start = data.read(8)
        if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
            dictionary = zstandard.ZstdCompressionDict(data.read(struct.unpack("<II", start)[1]))
        else:
            data.seek(0)
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        with io.BufferedReader(decompressor.stream_reader(data, read_across_frames=True), 2**20) as records:
            while records.readline():
                headers = {}
                while (line := records.readline().decode().rstrip("\r\n")):
                    name, _, value = line.partition(": ")
                    headers[name] = value
                yield headers, records.read(int(headers["Content-Length"]))
                records.read(4)


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def _described(headers: dict[str, str], block: bytes) -> tuple:
    """The fields of RECORDS. The content of a response must have the digest that its headers give."""
    http, _, payload = block.partition(b"\r\n\r\n")
    size, digest = int(http.rpartition(b"Content-Length: ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if headers["WARC-Type"] == "response" and (len(payload), sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return (_page_id(headers["WARC-Record-ID"]), headers["WARC-Type"], _page_id(headers.get("WARC-Refers-To")),
            headers.get("WARC-Target-URI"), size, digest)


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row for each record of the archives in the manifest, checked against its digest."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows = []
            for record in chain(read_archive(path), [None]):
                if record:
                    rows.append(_described(*record))
                if rows and (record is None or len(rows) == 5000):
                    yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()))],
                        ["page_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest"])
                    rows = []

    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(described, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and reads the archives back: what each page's record holds or refers to."""
    manifest = write_archives(read(spark, folder, "pages"), work_dir(spark, "warc"))
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
