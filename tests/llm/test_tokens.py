"""Byte-level BPE, token tables and packing against the public tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from larkspur.llm.arrays import text_buffer
from larkspur.llm.bpe import default_vocabulary, encode_and_decode, encode_documents
from larkspur.llm.packing import RoundRobin, pack_documents, packing_plan
from larkspur.llm.token_files import pack, token_table_digest, unpack

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts: empty, null, white space only, contractions, other scripts, a very long word.
TEXTS = [None, "", " ", " \n\t ", "I'll say it's x'sy 's", "<|endoftext|>", "naïve  café\n\n12½ 東京 🙂!", "a" * 70000, "the cat sat " * 900]


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


@pytest.fixture
def base_dir(spark, scratch):
    rows = [(k, text, ["a", "b", None][k % 3], "clash") for k, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_ids_equal_tiktoken_on_random_texts(vocabulary):
    random.seed(3)
    signs = "ab's tre vml d'  \n\t1²é!?ß一 <|>  𝟙🙂"
    texts = TEXTS[1:] + ["".join(random.choices(signs, k=random.randint(0, 40))) for _ in range(3000)]
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    found = vocabulary.encoder.encode_texts(*text_buffer(pa.array(texts)))
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [expected.encode_ordinary(t) for t in texts]


def test_decoding_returns_the_text(spark, base_dir):
    import hashlib

    rows = {r.doc_id: r for r in encode_and_decode(spark, base_dir).collect()}
    assert all(rows[k].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for k, t in enumerate(TEXTS))


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_bits_round_trip(bits):
    ids = np.random.default_rng(0).integers(0, 2**bits, 1000, dtype=np.uint64).astype("<u4")
    packed = pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (unpack(packed, bits, 333, 777) == ids[333:777]).all()


def test_token_table_keeps_order_and_ids(spark, base_dir, tokenizer):
    rows = sorted(token_table_digest(spark, base_dir).collect())
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in TEXTS]
    starts = np.cumsum([0, *map(len, ids)])
    assert [tuple(r) for r in rows] == [(k, starts[k], len(x), zlib.crc32(x.tobytes())) for k, x in enumerate(ids)]


def test_packing_places_every_token_once(spark, base_dir, tokenizer):
    rows = packing_plan(spark, base_dir).collect()
    for k, text in enumerate(TEXTS):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(ends[s] == 2048 for s in range(max(ends)))


def test_windows_keep_the_mixture():
    tokens = np.array([300_000, 100_000, 100_000])
    robin = RoundRobin(tokens)
    places = [robin.places(np.full(n // robin.turn, q), np.arange(n // robin.turn)) // 2048 for q, n in enumerate(tokens)]
    held = np.stack([np.bincount(p, minlength=240)[:240] for p in places]) * robin.turn
    assert (held.sum(axis=0) == 2048).all()
    owed = np.cumsum(held - 2048 * tokens[:, None] / tokens.sum(), axis=1)
    assert abs(owed).max() <= 2 * robin.turn


def test_shares_go_by_source_name(spark, scratch):
    ids = np.arange(2048, dtype="<u4").tobytes()
    rows = [(k, ("a", "b", None)[k % 3], ids) for k in range(90)]
    encoded = spark.createDataFrame(rows, "doc_id long, source string, ids binary")
    pieces = pack_documents(encoded, f"{scratch}/q", 1, shares={"b": 3, "a": 1}).collect()
    assert sum(r.length for r in pieces) == 90 * 2049
    early = [r for r in pieces if r.sequence_id < 30]
    held = [sum(r.length for r in early if r.doc_id % 3 == s) / (30 * 2048) for s in range(3)]
    assert held == pytest.approx([0.25, 0.75, 0], abs=0.01)


def test_empty_table(spark, scratch, vocabulary):
    none = spark.createDataFrame([], "doc_id long, source string, text string")
    assert pack_documents(encode_documents(none, vocabulary), f"{scratch}/q", 1).count() == 0
    none.write.parquet(f"{scratch}/documents.parquet")
    assert token_table_digest(spark, scratch).count() == 0
