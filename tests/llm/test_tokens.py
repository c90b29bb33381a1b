"""Token ids, token files and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from corpuslog.llm import byte_bpe, packing, token_files
from corpuslog.llm.word_tokens import WordTokenizer, tokenizer_text

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", None, "'", "'S's it's'll 'll\n'll", "a" * 20_000, " " * 3000 + "x", "<|endoftext|>", "a<|ENDOFTEXT|>b", "ΟΔΟΣ. İı ǅ"]


def random_texts(count):
    """Random strings over characters that split patterns treat differently."""
    rng = random.Random(1)
    letters = "aAlvetsmdr''''sS  \t\n\r\x0b\x1c\x85 éÉßİΣ١३½.,;:!\"#$-_<|>́​中😀ﬁ"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(50))) for _ in range(count)] + ODD


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def word_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_tokens_equal_the_library(word_tokenizer):
    texts = random_texts(5000)
    found = WordTokenizer(tokenizer_text()).encode(pa.array(texts, pa.string())).to_pylist()
    assert found == [word_ids(word_tokenizer, text) for text in texts]


def test_byte_bpe_equals_the_library_and_decodes():
    ranks = byte_bpe.read_ranks()
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts, bpe = random_texts(10_000), byte_bpe.ByteBpe(ranks)
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text or "") for text in texts]
    assert bpe.decode(ids).to_pylist() == [(text or "").encode() for text in texts]


def test_byte_bpe_round_trip_of_a_table(spark):
    table = spark.createDataFrame([(k, text, 0) for k, text in enumerate(ODD)], "doc_id long, text string, ids int")
    ranks = byte_bpe.read_ranks()
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(table, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded) for r in rows} == {k: (text or "").encode() for k, text in enumerate(ODD)}


@pytest.mark.parametrize("highest", [3, 255, 256, 70_000, 2**32 - 1])
def test_addressable_codes_give_any_id(highest):
    rng = np.random.default_rng(highest)
    for count in (0, 1, 511, 5000):
        ids = (rng.integers(0, highest, count, endpoint=True) >> rng.integers(0, 24, count)).astype(np.uint32)
        codes = token_files.AddressableCodes(token_files.AddressableCodes.encode(ids))
        assert [codes[k] for k in range(count)] == ids.tolist()
        a, b = sorted(rng.integers(0, count + 1, 2))
        assert (codes.slice(a, b) == ids[a:b]).all()


def test_token_files_hold_all_ids_in_order(spark, word_tokenizer, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 500)
    texts = random_texts(300)
    table = spark.createDataFrame([(1000 - k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, path string")
    token_files.write_token_files(table.repartition(5), str(tmp_path / "ids"))
    documents = token_files.with_starts(token_files.read_token_files(spark, str(tmp_path / "ids")))
    rows = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in documents.collect()}
    start = 0
    for doc in sorted(rows):
        ids = [*word_ids(word_tokenizer, texts[1000 - doc]), token_files.END_ID]
        assert rows[doc] == (start, ids)
        start += len(ids)
    assert len(rows) == len(texts)


@pytest.mark.parametrize("group", [50_000, 40])
def test_packing_keeps_every_token_and_wastes_little(spark, word_tokenizer, group):
    texts = [text for text in random_texts(600)] + ["word " * 1000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_pieces(packing.token_pieces(table, length=64), 64, group).collect()
    ids = {k: np.array([*word_ids(word_tokenizer, text), packing.END_ID], "<u4") for k, text in enumerate(texts)}
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.length == 64 or r.start + r.length == len(ids[r.doc_id])
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert len(filled) <= 1.05 * packing.fewest_sequences(np.array([r.length for r in rows]), 64) + 1


def test_lower_bound_of_known_cases():
    assert packing.fewest_sequences(np.array([6, 6, 6]), 10) == 3
    assert packing.fewest_sequences(np.array([5, 5, 5]), 10) == 2
    assert packing.fewest_sequences(np.array([4, 4, 4, 4, 4]), 10) == 3


def test_packing_replaces_columns_of_its_names_and_takes_no_rows(spark):
    pieces = spark.range(900).selectExpr("id % 7 + 1 AS length", "'x' AS offset", "id AS sequence_id", "id AS doc_id")
    rows = packing.pack_pieces(pieces, 16, group_pieces=100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(900))
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 16
    assert packing.pack_pieces(pieces.limit(0), 16).collect() == []
