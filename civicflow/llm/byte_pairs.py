"""Byte-pair encoding by a prefix-sharing walk over distinct words.

In byte-pair encoding the tokens of a prefix are settled by its last token
alone: dropping that token leaves a shorter prefix with its own last token.
Distinct words are therefore walked in sorted order, which is the depth-first
order of their trie, and every prefix that words share gets its last token
once.  A token may end a prefix when merging it with the last token before it
gives back just those two.

Words repeat, so a worker keeps the codes of words and of text between blanks;
a store is emptied when full, which costs time but never changes a result.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from civicflow.llm.chunked_tokenizer import byte_symbols, slices, vocabulary

#: Splits text into words before merging, as byte-level vocabularies of this family do.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A blank before white space belongs with what follows it.
JOINED_BLANK = regex.compile(r" (?:\p{White_Space}|$)")
#: White space too long for the pattern of the library that merges by rank, which would run out of stack.
LONG_SPACE = regex.compile(r"\s{5000}")
STORE_LIMIT = 300_000
WORD_LIMIT = 600_000


class BytePairCoder:
    """Encodes and decodes texts with the vocabulary file's contents."""

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        model, symbols = loaded["model"], byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in special}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in special.items()}
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.specials = regex.compile("|".join(f"({regex.escape(t)})" for t in special)) if special else None
        self.packed = {i: np.uint32(i).tobytes() for i in self.tokens}
        self.sizes = {i: len(t) for i, t in self.tokens.items()}
        ends: dict[bytes, set[int]] = {}
        for token in self.ids:
            ends.setdefault(token[-2:], {1}).add(len(token))
        #: By a word's last two bytes: how long the tokens are that can end there, longest first.
        self.lengths = {end: sorted(sizes, reverse=True) for end, sizes in ends.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, word: bytes) -> list[bytes]:
        """The tokens of ``word``, by applying the earliest merge again and again."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, 1 << 30), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, pair: tuple[int, int]) -> bool:
        """Whether the second token can stand right after the first (-1: at the start)."""
        if len(self.pairs) >= 4 * STORE_LIMIT:
            self.pairs.clear()
        tokens = [self.tokens[t] for t in pair if t >= 0]
        self.pairs[pair] = self.merged(b"".join(tokens)) == tokens
        return self.pairs[pair]

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Codes of distinct words as little-endian 32-bit ids."""
        ids, packed, pairs, sizes, lengths = self.ids, self.packed, self.pairs, self.sizes, self.lengths
        out, path = {}, b""
        last = [-1]  # the last token of the first 0, 1, 2 ... bytes of the path
        for word in sorted(words):
            shared = len(commonprefix((path, word)))
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in lengths.get(word[end - 2 if end > 2 else 0:end], (1,)):
                    start = end - size
                    token = ids.get(word[start:end]) if start >= 0 else None
                    if token is None:
                        continue
                    pair = last[start], token
                    if pairs[pair] if pair in pairs else self._follows(pair):
                        last.append(token)
                        break
            codes, end = [], len(word)
            while end:
                codes.append(packed[last[end]])
                end -= sizes[last[end]]
            out[word], path = b"".join(reversed(codes)), word
        return out

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Codes of texts that may hold special tokens and any white space."""
        split = []
        for piece in pieces:
            if any(t in piece for t in self.special):
                parts = [p for p in self.specials.split(piece) if p]
                split.append([w for p in parts for w in ([p] if p in self.special else WORDS.findall(p))])
            else:
                split.append(WORDS.findall(piece))
        if len(self.words) > WORD_LIMIT:
            self.words.clear()
        self.words |= self.special
        unknown = {w.encode(): w for words in split for w in words if w not in self.words}
        for word, codes in self.encode_words(unknown).items():
            self.words[unknown[word]] = codes
        return [b"".join([self.words[w] for w in words]) for words in split]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Codes of each text, as little-endian 32-bit ids."""
        for text in texts:
            if JOINED_BLANK.search(text):
                yield self._encode_pieces([text])[0]
                continue
            first, *rest = text.split(" ")
            codes = list(map(self.chunks.get, rest))
            if None in codes:
                unknown = list({c for c, known in zip(rest, codes) if known is None})
                new = dict(zip(unknown, self._encode_pieces([" " + c for c in unknown])))
                codes = [new[c] if known is None else known for c, known in zip(rest, codes)]
                if len(self.chunks) + len(new) > STORE_LIMIT:
                    self.chunks.clear()
                self.chunks |= new
            yield self._encode_pieces([first])[0] + b"".join(codes)

    def decode(self, codes: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(codes, "<u4").tolist())).decode(errors="replace")


_coders: dict[tuple, object] = {}


def _once(make, spec):
    """What ``make`` builds from a broadcast vocabulary, once per worker process."""
    key = make, hash(spec.value)
    if key not in _coders:
        _coders.clear()
        _coders[key] = make(spec.value)
    return _coders[key]


def coder(spec) -> BytePairCoder:
    return _once(BytePairCoder, spec)


class RankedCoder:
    """The same vocabulary for a library that merges by token rank; its ids are ranks."""

    def __init__(self, spec: str):
        own = BytePairCoder(spec)
        self.special = {t: int.from_bytes(code, "little") for t, code in own.special.items()}
        self.specials = own.specials
        pattern = WORDS.pattern.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
        self.texts = tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=own.ids, special_tokens=self.special)
        self.words = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=own.ids, special_tokens={})

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of ``text``; special tokens written out in it count as such only if ``special``."""
        if not LONG_SPACE.search(text):
            return self.texts.encode_to_numpy(
                text, allowed_special="all" if special else set(), disallowed_special=())
        parts = filter(None, self.specials.split(text)) if special and self.specials else [text]
        return np.concatenate([
            np.array([self.special[part]], np.uint32) if special and part in self.special
            else np.concatenate([self.words.encode_to_numpy(w) for w in WORDS.findall(part)]) for part in parts])


def ranked_coder(spec) -> RankedCoder:
    return _once(RankedCoder, spec)


def code_digests(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_tokens``, and SHA-256 of the ids and the decoded text.

    Ids are hashed as little-endian unsigned 32-bit integers, the decoded text
    as UTF-8.  A missing text is empty and has no tokens.  Special tokens
    written out in a text get their own ids.
    """
    spec = vocabulary(docs.sparkSession, vocabulary_path)
    rows = docs.selectExpr(f"`{id_col}` AS doc_id", f"coalesce(`{text_col}`, '') AS body")

    def run(batches):
        own = coder(spec)
        for batch in batches:
            for part in slices(batch):
                codes = list(own.encode(part.column("body").to_pylist()))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([len(c) // 4 for c in codes], pa.int64()),
                    pa.array([hashlib.sha256(c).hexdigest() for c in codes], pa.string()),
                    pa.array([hashlib.sha256(own.decode(c).encode()).hexdigest() for c in codes], pa.string()),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
