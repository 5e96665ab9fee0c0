"""Token alignment against a plain walk over the ends of the libraries' tokens.  All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from civicflow.llm import token_alignment
from civicflow.llm.chunked_tokenizer import byte_symbols


@pytest.fixture(scope="module")
def paths(vocabulary_dir):
    return [os.path.join(vocabulary_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, paths):
    """Per text the ids of both sides and its groups, from sets of token ends."""
    tokenizer, pieces, symbols = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1]), byte_symbols()
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def piece_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        whole = (" " + (text or "")).encode()
        sides = [[(i, bytes(symbols[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(whole.decode(), add_special_tokens=False).ids],
                 [(i, piece_bytes(i)) for i in pieces.encode(text or "")]]
        if not text or any(b"".join(b for _, b in side) != whole for side in sides):
            yield [], [], []
            continue
        ends = [dict(zip(np.cumsum([len(b) for _, b in side]).tolist(), side)) for side in sides]
        groups, at = [], 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append([[i for e, (i, _) in side.items() if at < e <= end] for side in ends])
            at = end
        yield *[[i for i, _ in side] for side in sides], groups


def check(rows, texts, paths):
    expected = list(plain_alignment(texts, paths))
    counts = Counter((a[-1], b[-1]) for *_, groups in expected for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts) == len(found)
    for k, (a, b, groups) in enumerate(expected):
        links = [(x[-1], y[-1]) for x, y in groups]
        told = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(found[k]) == (
            k, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(told.encode()).hexdigest() if told else "")


def test_alignment_matches_a_plain_walk(spark, odd_docs, odd_texts, no_docs, repeated_docs, paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "RUN_BYTES", 3000)
    rng = np.random.default_rng(5)
    texts = [*odd_texts[:-1], "▁ has the mark of a blank", "<s> <0x41> </s>", "tab\tand\r\nlines", "\x00 nul",
             *["".join(rng.choice(list(" \n\tab'sT1é　😀th"), 40)) for _ in range(60)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    check(token_alignment.score_alignments(docs, *paths).collect(), texts, paths)
    assert token_alignment.score_alignments(odd_docs, *paths).count() == len(odd_texts)
    assert token_alignment.score_alignments(no_docs, *paths).count() == 0
    repeated = sorted(token_alignment.score_alignments(repeated_docs, *paths).collect(), key=lambda r: (r["doc_id"] or 0, r["n_a"]))
    assert [(r["doc_id"], r["n_a"] > 0) for r in repeated] == [(None, False), (None, True), (7, True), (7, True)]


@pytest.mark.parametrize("unit", ["a", " ", "\n", "word "])
def test_very_long_runs_of_one_kind(spark, paths, unit):
    text = unit * (1_000_000 // len(unit))
    row = token_alignment.score_alignments(spark.createDataFrame([(0, text)], "doc_id long, text string"), *paths).first()
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.no_truncation()
    assert row["n_a"] == len(tokenizer.encode(" " + text, add_special_tokens=False).ids)
    assert row["n_links"] >= 1
