"""Token ids of a corpus in files that give any token without decoding its neighbours.

Ids are stored as directly addressable codes (Brisaboa, Ladra and Navarro, "DACs: Bringing Direct
Access to Variable-Length Codes", IPM 2013): level by level, one byte of every id that reaches the
level, and a bitmap that tells which ids go on to the next one.  The rank directory beside a bitmap
counts the set bits before each block, which leads from an id to its next byte.

A file holds one segment: a header with big-endian numbers, the documents' ids and token offsets, then
the codes.  Spark writes and reads the files, so they may lie in any storage that it reaches.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslog.llm.word_tokens import tokenizer_text, worker_tokenizer
from corpuslog.llm.worker_cache import release_memory
from corpuslog.session import materialize, table_path, work_path

END_ID = 1
#: A segment is closed once it holds so many ids.
SEGMENT_IDS = 4_000_000

_MAGIC = b"TOKENS01"
#: Magic, partition, number within the partition, documents, ids.
_HEADER = ">8sQQQQ"
#: Spark's text writer ends a row, and so each file, with this.
_FILE_END = "END\n"
_RANK_BYTES = 64


class AddressableCodes:
    """Random access to a sequence of unsigned 32-bit ids stored as directly addressable codes."""

    def __init__(self, raw: bytes | memoryview):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        at, (count, depth) = 9, struct.unpack_from("<QB", raw)
        self.count = count
        for level in range(depth):
            chunks = np.frombuffer(raw, np.uint8, count, at)
            at += count
            bits = ranks = np.empty(0, np.uint8)
            if level + 1 < depth:
                bits = np.frombuffer(raw, np.uint8, -(-count // 8), at)
                at += len(bits)
                ranks = np.frombuffer(raw, "<u8", len(bits) // _RANK_BYTES + 1, at)
                at += ranks.nbytes
                count = int(ranks[-1]) + int(np.bitwise_count(bits[(len(ranks) - 1) * _RANK_BYTES :]).sum())
            self.levels.append((chunks, bits, ranks))

    @staticmethod
    def encode(ids: np.ndarray) -> bytes:
        """The stored form of ``ids``."""
        rest, parts, depth = ids.astype(np.uint32), [], 0
        while depth == 0 or len(rest):
            parts.append(rest.astype(np.uint8).tobytes())
            rest, depth = rest >> np.uint32(8), depth + 1
            more = rest > 0
            if not more.any():
                break
            bits = np.packbits(more, bitorder="little")
            blocks = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), _RANK_BYTES), dtype=np.uint64)
            ranks = np.zeros(len(bits) // _RANK_BYTES + 1, "<u8")
            ranks[1:] = np.cumsum(blocks)[: len(ranks) - 1]
            parts += [bits.tobytes(), ranks.tobytes()]
            rest = rest[more]
        return struct.pack("<QB", len(ids), depth) + b"".join(parts)

    def _rank(self, level: int, place: int) -> int:
        """Set bits before ``place`` in the level's bitmap."""
        _, bits, ranks = self.levels[level]
        block, byte = place // (8 * _RANK_BYTES), place // 8
        before = int(ranks[block]) + int(np.bitwise_count(bits[block * _RANK_BYTES : byte]).sum())
        return before + (int(bits[byte]) & ((1 << place % 8) - 1)).bit_count() if place % 8 else before

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.count:
            raise IndexError(place)
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[place]) << 8 * level
            if not len(bits) or not bits[place // 8] >> place % 8 & 1:
                break
            place = self._rank(level, place)
        return value

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``."""
        values, places = np.zeros(stop - start, "<u4"), slice(None)
        for level, (chunks, bits, _) in enumerate(self.levels):
            values[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            if not len(bits) or start == stop:
                break
            first = start // 8
            more = np.unpackbits(bits[first : -(-stop // 8)], bitorder="little")[start - 8 * first : stop - 8 * first] > 0
            places = np.flatnonzero(more) if level == 0 else places[more]
            start = self._rank(level, start)
            stop = start + len(places)
        return values


def _segment(number: int, docs: list[int | None], lengths: list[int], ids: list[np.ndarray]) -> bytes:
    codes = np.concatenate(ids)
    known = np.array([d is not None for d in docs], np.uint8)
    return b"".join(
        [
            struct.pack(_HEADER, _MAGIC, TaskContext.get().partitionId(), number, len(docs), len(codes)),
            np.array([d or 0 for d in docs], "<i8").tobytes(), known.tobytes(),
            np.array(lengths, "<i8").tobytes(), AddressableCodes.encode(codes),
        ]
    )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the token ids of all texts, each followed by ``end_id``, to new files under ``path``.

    Documents are in ascending order of their id, null ids first and equal ids by text.  A null text
    counts as empty.  ``tokenizer`` is the path of a tokenizer file (see ``word_tokens``).
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = worker_tokenizer(definition.value), np.array([end_id], np.uint32)
        number, held, docs, lengths, parts = 0, 0, [], [], []

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([_segment(number, docs, lengths, parts)], pa.binary())], ["value"])

        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                piece = batch.slice(first, 1000)
                lists = words.encode(piece.column(1))
                values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
                for doc, a, b in zip(piece.column(0).to_pylist(), offsets, offsets[1:]):
                    docs.append(doc)
                    lengths.append(b - a + 1)
                    parts += [values[a:b], end]
                    held += b - a + 1
                    if held >= SEGMENT_IDS:
                        yield flush()
                        number, held, docs, lengths, parts = number + 1, 0, [], [], []
        if docs:
            yield flush()
        release_memory()

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    rows = ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    rows.write.option("lineSep", _FILE_END).option("maxRecordsPerFile", 1).text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``part`` and ``number``, which order the files, ``doc_id``, ``place`` of its first id
    in the file, ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit numbers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                raw = memoryview(content.as_buffer())
                if not len(raw):
                    continue
                magic, order, number, count, total = struct.unpack_from(_HEADER, raw)
                if magic != _MAGIC or bytes(raw[-len(_FILE_END) :]) != _FILE_END.encode():
                    raise ValueError(f"{file.as_py()} is not a whole token file")
                at = struct.calcsize(_HEADER)
                docs, known = np.frombuffer(raw, "<i8", count, at), np.frombuffer(raw, np.uint8, count, at + 8 * count)
                lengths = np.frombuffer(raw, "<i8", count, at + 9 * count)
                codes = AddressableCodes(raw[at + 17 * count :])
                if len(codes) != total or lengths.sum() != total:
                    raise ValueError(f"{file.as_py()} holds another number of ids than its header says")
                stops = np.cumsum(lengths)
                for a in range(0, count, 1000):
                    own, start = slice(a, a + 1000), int(stops[a] - lengths[a])
                    some = stops[own]
                    raw_ids = codes.slice(start, int(some[-1])).tobytes()
                    bounds = np.concatenate([[0], (some - start) * 4]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([order] * len(some)), pa.array([number] * len(some)), pa.array(docs[own], mask=known[own] == 0),
                            pa.array(some - lengths[own]), pa.array(lengths[own]),
                            pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(bounds), pa.py_buffer(raw_ids)]),
                        ],
                        ["part", "number", "doc_id", "place", "n_tokens", "ids"],
                    )

    schema = "part long, number long, doc_id long, place long, n_tokens long, ids binary"
    return _files(spark, path).mapInArrow(decode, schema)


def with_starts(documents: DataFrame) -> DataFrame:
    """Adds ``start``, the number of ids before each document in all files, to what ``read_token_files`` gives.

    ``documents`` is read twice, so pass a stored table without the ids.
    """
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    sizes = documents.groupBy("part", "number").agg(F.max(F.col("place") + F.col("n_tokens")).alias("size"))
    firsts = sizes.select("part", "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return documents.join(firsts, ["part", "number"]).withColumn("start", F.col("first") + F.col("place")).drop("first")


def token_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back.

    Output: doc_id, ``start`` (ids of all documents before it), ``n_tokens`` with the end id, and the
    CRC-32 of its ids.
    """
    path = work_path(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(folder, "documents")), path)
    documents = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(materialize(documents)).select("doc_id", "start", "n_tokens", "ids_crc32")
