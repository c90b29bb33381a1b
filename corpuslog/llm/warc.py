"""Web archives (WARC 1.1) compressed with Zstandard and a shared dictionary.

An archive begins with the dictionary in a skippable frame; each record is a frame of its own, so records
can be read one by one.  Spark writes and reads the files, so they may lie in any storage that it
reaches.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.session import table_path, work_path

#: Payloads of at least so many bytes are stored once; later copies become revisit records.
REVISIT_BYTES = 1000
#: Pages, and characters of each, that the compression dictionary is trained on.
DICTIONARY_PAGES, DICTIONARY_PAGE_CHARACTERS, DICTIONARY_BYTES = 400, 20_000, 65_536
#: A new archive begins once this one holds so many compressed bytes.
ARCHIVE_BYTES = 16_000_000
#: Pages carry no capture time, so a caller that knows it gives it.
DATE = "1970-01-01T00:00:00Z"

_FRAME, _DICTIONARY, _SKIPPED = 0xFD2FB528, 0x184D2A5D, range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame; Spark's text writer ends each archive with it.
_ARCHIVE_END = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "<urn:x-page:%d>"


def train_dictionary(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> bytes:
    """A compression dictionary from a bounded sample of pages; empty if they are too few or too short for one."""
    html = F.substring(html_column, 1, DICTIONARY_PAGE_CHARACTERS).alias("html")
    place = F.xxhash64(id_column, html_column).alias("place")
    placed = pages.where(F.length(html_column) > 0).select(place, html)
    # First the places alone, so that no more than the sample's texts ever leave the executors.
    chosen = [row.place for row in placed.select("place").orderBy("place").limit(DICTIONARY_PAGES).collect()]
    sample = placed.where(F.col("place") <= chosen[-1]).groupBy("place").agg(F.min("html").alias("html")) if chosen else placed
    texts = [row.html.encode() for row in sample.orderBy("place").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _record(page: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the response's HTTP header alone."""
    name = _PAGE % page if page is not None else f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {digest}')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", name),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="%:/?#[]@!$&'()*+,;=~") if url else name[1:-1]),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _PAGE % refers_to)]
    head = "WARC/1.1\r\n" + "".join(f"{field}: {value}\r\n" for field, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, path: str, date: str = DATE, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> None:
    """Write a record for every page to new archives under ``path``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest id is
    stored, and the others are revisits that refer to it.  Null html is an empty payload; pages without
    an id are always stored.  Rows that repeat an id are records of their own.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    large = rows.where(F.col("size") >= REVISIT_BYTES).select("page", "digest")
    stored = large.groupBy("digest").agg(F.max("page").alias("refers_to"), F.count("*").alias("rows")).where("rows > 1")
    revisits = large.join(stored.drop("rows"), "digest").where("page < refers_to").distinct()
    rows = rows.join(revisits, ["page", "digest"], "left").select("page", "url", "payload", "digest", "size", "refers_to")
    dictionary = train_dictionary(pages, id_column, html_column)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        lead = [struct.pack("<II", _DICTIONARY, len(dictionary)) + dictionary] if dictionary else []
        frames, held = [*lead], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                frames.append(compressor.compress(_record(*row, date)))
                held += len(frames[-1])
                if held >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["value"])
                    frames, held = [*lead], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["value"])

    archives = rows.mapInArrow(archive, "value binary").select(F.col("value").cast("string"))
    archives.write.option("lineSep", _ARCHIVE_END).option("maxRecordsPerFile", 1).text(path)


def _frame_end(raw: memoryview, start: int) -> int:
    """Where the Zstandard frame that begins at ``start`` ends: after its last block and its checksum."""
    at = start + zstandard.frame_header_size(raw[start : start + 18])
    last = False
    while not last:
        header = int.from_bytes(raw[at : at + 3], "little")
        last, kind, size = header & 1, header >> 1 & 3, header >> 3
        at += 3 + (1 if kind == 1 else size)  # a run is stored as one byte
    return at + (4 if raw[start + 4] & 4 else 0)


def records(raw: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of every record of an archive; raises ValueError where it is not well-formed."""
    shared, at = None, 0
    while at < len(raw):
        magic, size = struct.unpack_from("<II", raw, at)
        if magic in _SKIPPED:
            if at == 0 and magic == _DICTIONARY:
                content = bytes(raw[8 : 8 + size])
                if content[:4] == struct.pack("<I", _FRAME):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                shared = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        if magic != _FRAME:
            raise ValueError(f"no frame begins at byte {at}")
        end = _frame_end(raw, at)
        if end > len(raw):
            raise ValueError(f"the frame at byte {at} is cut short")
        reader = zstandard.ZstdDecompressor(dict_data=shared) if shared else zstandard.ZstdDecompressor()
        record = reader.decompressobj().decompress(raw[at:end])
        head, blank, rest = record.partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        if not blank or version not in ("WARC/1.0", "WARC/1.1"):
            raise ValueError(f"the frame at byte {at} holds no WARC record")
        length = int(fields["Content-Length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} has another length than it says")
        yield fields, rest[:length]
        at = end


def _page_of(name: str | None) -> int | None:
    return int(name[12:-1]) if name and name.startswith("<urn:x-page:") else None


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record under ``path``, its lengths and digest checked.

    Output: page_id, url, payload_bytes and payload_digest (SHA-1 in hex) of the full payload,
    record_type, refers_to, and, if asked for, ``payload``, which a revisit doesn't have.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())][: 6 + with_payload])
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in records(memoryview(content.as_buffer())):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    stored = fields["WARC-Type"] == "response"
                    if stored and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
                    row = (_page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], length, digest,
                           fields["WARC-Type"], _page_of(fields.get("WARC-Refers-To")), payload if stored else None)
                    rows.append(row[: len(schema)])
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, columns + ", payload binary" * with_payload)


def archive_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    path = work_path(spark, "archives")
    write_archives(spark.read.parquet(table_path(folder, "pages")), path)
    return read_archives(spark, path, with_payload=False).drop("url")
