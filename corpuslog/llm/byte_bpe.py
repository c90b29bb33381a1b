"""Byte-level BPE: whole texts to token ids and back.

A text is cut into pieces by the usual split pattern of these vocabularies

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and the bytes of each piece are merged pair by pair.  The cuts are found for many texts at once: every
code point becomes a symbol, every symbol stands for a function between the few states that the
pattern can be in, and a scan composes these functions, which may be grouped in any way.  Each distinct
piece is merged once per worker.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from corpuslog.llm.worker_cache import worker_cache
from corpuslog.session import table_path

#: Pieces whose ids a worker remembers before it starts afresh.
REMEMBERED_PIECES = 600_000

# Classes of code points, and what follows one: the same classes or the end of the text.
_OTHER, _LETTER, _NUMBER, _SPACE, _BLANK, _END = range(6)
# Symbols: a blank is inner if only blanks or the end follow it; a contraction has one or two letters.
_SYMBOLS = ("other", "letter", "number", "inner blank", "last space", "last blank", "contraction of 1", "contraction of 2")
# States after a symbol: what it belongs to, and so what may follow without a cut.
_STATES = ("free", "letters", "numbers", "others", "blanks", "one space", "1 letter left", "2 letters left")


def _step(symbol: str, state: str) -> tuple[str, bool]:
    """The state after ``symbol``, and whether a piece begins with it."""
    if symbol == "letter" and state in ("1 letter left", "2 letters left"):
        return {"1 letter left": "free", "2 letters left": "1 letter left"}[state], False
    if symbol in ("last space", "last blank"):
        return {"last space": "one space", "last blank": "free"}[symbol], True
    if symbol == "inner blank":
        return "blanks", state != "blanks"
    if symbol.startswith("contraction"):
        if state in ("others", "one space"):
            return "others", False
        return {"contraction of 1": "1 letter left", "contraction of 2": "2 letters left"}[symbol], True
    run = symbol + "s"
    return run, state not in (run, "one space")


class _Scan:
    """The functions that symbols and their sequences stand for, numbered, with their compositions."""

    def __init__(self):
        of = lambda symbol: tuple(_STATES.index(_step(symbol, state)[0]) for state in _STATES)
        self.cuts = np.array([[_step(symbol, state)[1] for state in _STATES] for symbol in _SYMBOLS])
        functions = list(dict.fromkeys([*((k,) * len(_STATES) for k in range(len(_STATES))), *map(of, _SYMBOLS)]))
        for second in functions:  # the list grows until it is closed under composition
            for first in list(functions):
                for made in (tuple(second[k] for k in first), tuple(first[k] for k in second)):
                    if made not in functions:
                        functions.append(made)
        number = {f: k for k, f in enumerate(functions)}
        self.of_symbol = np.array([number[of(symbol)] for symbol in _SYMBOLS], np.uint8)
        self.then = np.array([[number[tuple(b[k] for k in a)] for b in functions] for a in functions], np.uint8)
        self.settled = np.array([len(set(f)) == 1 for f in functions])
        self.result = np.array([f[0] for f in functions], np.uint8)

    def states_before(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The state before each symbol; a text begins at each of ``starts``, in the free state."""
        functions = self.of_symbol[symbols]
        functions[starts] = self.then[_STATES.index("free"), functions[starts]]
        reach, open_places = 1, np.flatnonzero(~self.settled[functions])
        while len(open_places):  # a function that leads to one state from all others needs no more of the past
            before = functions[open_places - reach]
            functions[open_places] = self.then[before, functions[open_places]]
            reach, open_places = 2 * reach, open_places[~self.settled[functions[open_places]]]
        states = np.zeros(len(symbols), np.uint8)
        states[1:] = self.result[functions[:-1]]
        states[starts] = _STATES.index("free")
        return states


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks from a ``.tiktoken`` file; by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR."""
    lines = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        encoder = lambda pattern: tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.merge = encoder(r"(?s:.+)").encode_ordinary  # takes its whole argument as one piece
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        self.classes = np.full(0x110000, _OTHER, np.uint8)
        for pattern, kind in ((r"\p{L}", _LETTER), (r"\p{N}", _NUMBER), (r"\s", _BLANK)):
            one = encoder(pattern)  # skips what its pattern doesn't match
            self.classes[_code_points(one.decode(one.encode_ordinary(every)))] = kind
        self.classes[ord(" ")] = _SPACE
        self.symbols = np.zeros((5, 6), np.uint8)
        for kind in (_OTHER, _LETTER, _NUMBER):
            self.symbols[kind] = kind
        self.symbols[[_SPACE, _BLANK]] = _SYMBOLS.index("inner blank")
        self.symbols[_SPACE, :_SPACE] = _SYMBOLS.index("last space")
        self.symbols[_BLANK, :_SPACE] = _SYMBOLS.index("last blank")
        self.scan = _Scan()
        self.tokens = pa.array([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.binary())
        self.known: dict[bytes, np.ndarray] = {}

    def cuts(self, text: str, starts: np.ndarray) -> np.ndarray:
        """Places in ``text``, several texts in a row that begin at ``starts``, where a piece begins."""
        points = _code_points(text)
        kinds = self.classes[points]
        following = np.append(kinds[1:], np.uint8(_END))
        following[starts[starts > 0] - 1] = _END
        symbols = self.symbols[kinds, following]
        marks = np.flatnonzero(points == ord("'"))
        if len(marks):
            ends = np.append(starts, len(points))
            room = ends[np.searchsorted(ends, marks, "right")] - marks
            padded = np.append(points, np.zeros(2, np.uint32))
            first, second = padded[marks + 1], padded[marks + 2]
            pair = first.astype(np.uint64) << np.uint64(32) | second
            symbols[marks[(room > 1) & np.isin(first, _code_points("stmd"))]] = _SYMBOLS.index("contraction of 1")
            pairs = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
            symbols[marks[(room > 2) & np.isin(pair, np.array(pairs, np.uint64))]] = _SYMBOLS.index("contraction of 2")
        begins = self.scan.cuts[symbols, self.scan.states_before(symbols, starts)]
        return np.flatnonzero(begins)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        raw = [(text or "").encode() for text in texts.to_pylist()]
        data, sizes = b"".join(raw), np.fromiter(map(len, raw), np.int64, len(raw))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        if not data:
            return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array([], pa.int32()))
        places = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)  # where code points begin
        starts = np.searchsorted(places, np.unique(bounds[:-1][sizes > 0]))
        cuts = np.append(places[self.cuts(data.decode(), starts)], len(data))
        buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers).dictionary_encode()
        ids = self._merged(pieces.dictionary.to_pylist()).take(pieces.indices)
        first = pa.array(np.searchsorted(cuts, bounds))
        return pa.ListArray.from_arrays(ids.offsets.take(first), ids.flatten())

    def _merged(self, pieces: list[bytes]) -> pa.ListArray:
        if len(self.known) + len(pieces) > REMEMBERED_PIECES:
            self.known.clear()
        known, merge = self.known, self.merge
        for piece in pieces:
            if piece not in known:
                known[piece] = np.array(merge(piece.decode()), np.int32).tobytes()
        found = [known[piece] for piece in pieces]
        offsets = np.zeros(len(found) + 1, np.int32)
        np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4, out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for; a null list gives none."""
        tokens = self.tokens.take(ids.flatten())
        counts = np.diff(ids.offsets.to_numpy()) if not ids.null_count else np.array([len(x or ()) for x in ids.to_pylist()])
        ends = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1, 4 * tokens.offset) if len(tokens) else np.zeros(1, np.int32)
        bounds = ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        data = tokens.buffers()[2] if len(tokens) else pa.py_buffer(b"")
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(bounds)), data])


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _worker_bpe(ranks: tuple[bytes, ...]) -> ByteBpe:
    return worker_cache(("byte BPE", hash(ranks)), lambda: ByteBpe({token: rank for rank, token in enumerate(ranks)}))


def _ordered_tokens(ranks: dict[bytes, int]) -> tuple[bytes, ...]:
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must be 0 to n - 1 without gaps")
    return tuple(sorted(ranks, key=ranks.__getitem__))


def encode_documents(
    documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every whole text: the id column and ``ids``, empty for a null or empty text.

    Names of special tokens are ordinary text.  Repeated rows stay; other columns are not read.
    """
    tokens = documents.sparkSession.sparkContext.broadcast(_ordered_tokens(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                yield pa.RecordBatch.from_arrays([part.column(0), _worker_bpe(tokens.value).encode(part.column(1))], [id_column, "ids"])

    texts = documents.select(id_column, F.col(text_column).alias("_text"))
    return texts.mapInArrow(run, StructType([texts.schema[0]]).add("ids", ArrayType(IntegerType())))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that the column ``ids`` stands for."""
    tokens = encoded.sparkSession.sparkContext.broadcast(_ordered_tokens(ranks))
    place = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", _worker_bpe(tokens.value).decode(batch.column(place)))

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields]).add("decoded", "binary"))


def byte_bpe_query(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; the ids and the decoded bytes are given as SHA-256 digests."""
    ranks = read_ranks()
    encoded = encode_documents(spark.read.parquet(table_path(folder, "documents")), ranks)
    return decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
