"""Encoding, token files and packing against the tokenizers library and exact round trips."""

import hashlib
import io
import os
import resource
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicflow.llm import byte_pairs, packing, token_store
from civicflow.llm.chunked_tokenizer import ChunkedTokenizer


def library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)], tokenizer


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_byte_pairs_match_the_library(odd_docs, odd_texts, no_docs, repeated_docs, vocabulary_dir):
    path = os.path.join(vocabulary_dir, "byte_bpe_50k.json")
    ids, tokenizer = library_ids(path, odd_texts)
    found = {r["doc_id"]: r for r in byte_pairs.code_digests(odd_docs, path).collect()}
    for i, own in enumerate(ids):
        assert found[i]["n_tokens"] == len(own)
        assert found[i]["ids_sha256"] == hashlib.sha256(packed(own)).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256(tokenizer.decode(own, skip_special_tokens=False).encode()).hexdigest()
    assert byte_pairs.code_digests(no_docs, path).count() == 0
    assert byte_pairs.code_digests(repeated_docs, path).count() == 4


def test_byte_pairs_on_random_white_space(vocabulary_dir):
    path = os.path.join(vocabulary_dir, "byte_bpe_50k.json")
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list(" \n\tab'sT1é　\x1c😀"), 30)) for _ in range(300)]
    with open(path, encoding="utf-8") as file:
        coder = byte_pairs.BytePairCoder(file.read())
    assert list(coder.encode(texts)) == [packed(i) for i in library_ids(path, texts)[0]]


@pytest.mark.parametrize("unit", ["a", " ", "\n", "xy", "é"])
def test_very_long_words(vocabulary_dir, unit):
    path, text = os.path.join(vocabulary_dir, "byte_bpe_50k.json"), "so " + unit * (1_000_000 // len(unit)) + "<|endoftext|> end"
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    ids = packed(library_ids(path, [text])[0][0])
    assert byte_pairs.RankedCoder(spec).encode(text).astype("<u4").tobytes() == ids
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert list(byte_pairs.BytePairCoder(spec).encode([text])) == [ids]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1 << 20  # kB


def test_word_codes_match_the_library(vocabulary_dir, medium_dir, spark):
    path = os.path.join(vocabulary_dir, "word_bpe_49k.json")
    rng = np.random.default_rng(6)
    texts = ["".join(rng.choice(list(" \n\tab'sT1éÀß\0\x85 .;İſ😀"), 30)) for _ in range(500)]
    texts += [r["text"] for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()]
    with open(path, encoding="utf-8") as file:
        tokenizer = ChunkedTokenizer(file.read())
    assert [tokenizer.encode(t) for t in texts] == [packed(i) for i in library_ids(path, texts)[0]]


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(1).integers(0, 2 ** np.random.default_rng(2).integers(1, 32, 5000), dtype=np.uint32)
    offsets = np.array([0, 7, 7, 3000, 5000], "<u8")
    file = token_store.TokenFile(io.BytesIO(token_store.MAGIC + np.uint64(4).tobytes() + offsets.tobytes() + token_store.pack(ids)))
    for start, stop in [(0, 5000), (511, 513), (1024, 1024), (4999, 5000), (700, 2900)]:
        assert (file.ids(start, stop) == ids[start:stop]).all()
    assert [len(file.document(k)) for k in range(4)] == [7, 0, 2993, 2000]


@pytest.mark.parametrize("file_ids", [2_000_000, 50])
def test_token_files(odd_docs, odd_texts, no_docs, repeated_docs, vocabulary_dir, monkeypatch, file_ids):
    monkeypatch.setattr(token_store, "FILE_IDS", file_ids)
    path = os.path.join(vocabulary_dir, "word_bpe_49k.json")
    found, start = {r["doc_id"]: r for r in token_store.store_tokens(odd_docs, path).collect()}, 0
    for i, own in enumerate(library_ids(path, odd_texts)[0]):
        own = [*own, 1]
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(own), zlib.crc32(packed(own)))
        start += len(own)
    assert token_store.store_tokens(no_docs, path).count() == 0
    assert token_store.store_tokens(repeated_docs, path).count() == 4


def check_packing(rows, texts, path, length):
    ids = [[*i, 2] for i in library_ids(path, texts)[0]]
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append(r)
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= length
    for i, own in enumerate(ids):
        at = 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (k, at)
            assert r["ids_crc32"] == zlib.crc32(packed(own[at:at + r["length"]]))
            assert r["length"] == length or k == 0
            at += r["length"]
        assert at == len(own)
    return len(sequences), -(-sum(map(len, ids)) // length)


def test_packing(odd_docs, odd_texts, no_docs, repeated_docs, vocabulary_dir):
    path = os.path.join(vocabulary_dir, "byte_bpe_50k.json")
    used, least = check_packing(packing.pack_documents(odd_docs, path, length=64).collect(), odd_texts, path, 64)
    assert used <= least + 1
    assert packing.pack_documents(no_docs, path).count() == 0
    assert packing.pack_documents(repeated_docs, path).count() == 4


def test_packing_of_many_empty_texts(spark, vocabulary_dir):
    path = os.path.join(vocabulary_dir, "byte_bpe_50k.json")
    docs = spark.range(2000).selectExpr("id AS doc_id", "if(id % 2 = 0, '', null) AS text")
    used, least = check_packing(packing.pack_documents(docs, path).collect(), [""] * 2000, path, 1024)
    assert used == least == 2


def test_plans_are_close_to_the_bound():
    rng = np.random.default_rng(4)
    for high in (1024, 400, 1025):
        counts = np.bincount(rng.integers(1, high, 20_000), minlength=1025)
        plan = packing.plan_sequences(counts)
        used = np.zeros(1025, int)
        for filling, times in plan:
            assert sum(filling) <= 1024
            np.add.at(used, filling, times)
        assert (used == counts).all()
        bound = max((counts * np.arange(1025)).sum() / 1024, counts[513:].sum())  # larger halves can't share
        assert sum(t for _, t in plan) <= 1.005 * bound
