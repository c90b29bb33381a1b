"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are dealt to groups of bounded size, and each group is packed by best-fit decreasing.  A lower
bound from dual-feasible functions tells how many sequences a group needs at least: a group that
meets its bound is certified and hands on only its emptiest sequence; one with a gap hands on all
sequences that are not full.  What is handed on is dealt anew among fewer groups and packed again,
until one group is left.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpuslog.llm.word_tokens import REMEMBERED_WORDS, tokenizer_text, worker_tokenizer
from corpuslog.llm.worker_cache import release_memory
from corpuslog.session import materialize, table_path

END_ID = 1
LENGTH = 4096
#: Pieces packed by one task at a time.
GROUP_PIECES = 50_000
#: Pieces go on being repacked while a round settles at least this share of them.
WORTHWHILE = 0.01


def token_pieces(
    documents: DataFrame,
    length: int = LENGTH,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
    remembered_words: int = REMEMBERED_WORDS,
    texts_at_once: int = 1000,
) -> DataFrame:
    """Each text's token ids and the end id, cut into pieces of ``length`` where it is longer.

    Output, a row per piece: doc_id, ``piece`` from 0, ``start`` within the document, ``length`` and the
    CRC-32 of the ids as little-endian unsigned 32-bit numbers.  A null text counts as empty.
    Fewer ``remembered_words`` and ``texts_at_once`` save a worker's memory and cost time.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = worker_tokenizer(definition.value, remembered_words), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, texts_at_once):
                part = batch.slice(first, texts_at_once)
                lists = words.encode(part.column(1))
                raw, offsets = lists.values.to_numpy().tobytes(), (lists.offsets.to_numpy().astype(np.int64) * 4).tolist()
                rows = []
                for doc, a, b in zip(part.column(0).to_pylist(), offsets, offsets[1:]):
                    ids = raw[a:b] + end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[start : start + 4 * length]
                        rows.append((doc, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            release_memory()

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fewest_sequences(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces of these sizes need, by dual-feasible functions.

    A dual-feasible function maps the pieces of any full sequence to values of at most 1 in all, so
    the values of all pieces add up to no more than the number of sequences.  Two families are
    tried: pieces below a threshold count nothing and those that leave less than it count 1; and
    sizes rounded down to multiples of 1/k after a stretch by (k + 1).
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    tokens = counts * np.arange(capacity + 1)
    threshold = np.arange(capacity // 2 + 1)
    rows_to, tokens_to = np.cumsum(counts), np.cumsum(tokens)
    large = rows_to[capacity] - rows_to[capacity - threshold]
    middle = tokens_to[capacity - threshold] - np.where(threshold > 0, tokens_to[threshold - 1], 0)
    best = int((large - (-middle // capacity)).max())
    every = np.arange(capacity + 1)
    for k in range(1, 21):
        stretched, exact = np.divmod((k + 1) * every, capacity)
        values = np.where(exact == 0, k * every, stretched * capacity)  # in units of 1 / (k * capacity)
        best = max(best, int(-(-(counts * values).sum() // (k * capacity))))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece: the largest first, each into the fullest sequence it fits."""
    places, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some sequence has room for r tokens
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, place, opened = capacity, opened, opened + 1
        places[item], offsets[item] = place, capacity - room
        if left := room - size:
            with_room[left].append(place)
            rooms |= 1 << left
    return places, offsets


def _pack_group(capacity: int, last: bool):
    def pack(table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_numpy()
        places, offsets = best_fit_decreasing(sizes, capacity)
        filled = np.bincount(places, weights=sizes).astype(np.int64)
        if last:
            settled = np.ones(len(filled), bool)
        elif len(filled) == fewest_sequences(sizes, capacity):
            settled = np.arange(len(filled)) != filled.argmin()
        else:
            settled = filled == capacity
        return (
            table.append_column("place", pa.array(places)).append_column("offset", pa.array(offsets))
            .append_column("settled", pa.array(settled[places]))
        )

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack rows with a ``length`` of 1 to ``capacity`` into as few sequences as best-fit decreasing finds.

    Adds ``sequence_id`` (unique numbers) and ``offset`` (where the piece begins; no gaps), in place of
    columns that already have these names.  Repeated rows are separate pieces.
    """
    pieces = pieces.drop("sequence_id", "offset")
    waiting, packed, columns, before = materialize(pieces), [], pieces.columns, None
    for number in itertools.count():
        count = waiting.count()
        groups = max(1, -(-count // group_pieces))
        last = groups == 1 or (before is not None and before - count < WORTHWHILE * before)
        before = count
        dealt = waiting.withColumn("dealt", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(number)), F.lit(groups)))
        schema = StructType([*dealt.schema.fields]).add("place", "long").add("offset", "long").add("settled", "boolean")
        done = materialize(dealt.groupBy("dealt").applyInArrow(_pack_group(capacity, last), schema))
        sequence = F.lit(number << 48) + F.shiftleft(F.col("dealt").cast("long"), 20) + F.col("place")
        packed.append(done.where("settled").select(*columns, sequence.alias("sequence_id"), "offset"))
        if last:
            break
        waiting = done.where("not settled").select(*columns)
    result = packed[0]
    for more in packed[1:]:
        result = result.unionByName(more)
    return result


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_pieces(token_pieces(spark.read.parquet(table_path(folder, "documents"))))
