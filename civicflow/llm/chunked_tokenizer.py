"""A lower-casing word tokenizer that encodes each distinct word once.

Words repeat, so a worker keeps the codes of words and of the text between
blanks.  A store is emptied when full, which costs time but never changes a
result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

STORE_LIMIT = 800_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for code
    points from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


#: Words of the vocabulary; everything else is white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Text that may fold or compose in ways of its own, or name a special token.
UNUSUAL = regex.compile(r"[^\x01-\xff]|<\|")
#: Stands for the vocabulary's mark of a word's end; texts with this character count as unusual.
END = "\0"


class ChunkedTokenizer:
    """Encodes texts with the contents of a vocabulary file that folds case and drops white space.

    No word crosses a blank, so the codes of the parts join to those of the text.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        symbols = byte_symbols() | {"</w>": 0}
        ends = regex.compile("</w>|.", regex.DOTALL)
        # Ids follow the order of merges, so they serve as ranks.
        ranks = {bytes(symbols[c] for c in ends.findall(t)): i for t, i in self.tokenizer.get_vocab(False).items()}
        self.encode_word = tiktoken.Encoding(
            "words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Codes of parts; one with unusual characters is given to the library as it is."""
        if len(self.words) > STORE_LIMIT:
            self.words.clear()
        out = []
        for part in parts:
            if part.isascii() and part.isalpha():
                words = [part.lower()]
            elif UNUSUAL.search(part):
                out.append(np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes())
                continue
            else:
                words = WORDS.findall(part.lower())
            for word in words:
                if word not in self.words:
                    self.words[word] = self.encode_word(word + END).astype("<u4").tobytes()
            out.append(b"".join([self.words[w] for w in words]))
        return out

    def encode(self, text: str) -> bytes:
        """The text's ids, little-endian unsigned 32-bit."""
        parts = text.split(" ")
        codes = list(map(self.parts.get, parts))
        if None in codes:
            unknown = list({p for p, c in zip(parts, codes) if c is None})
            new = dict(zip(unknown, self._encode_parts(unknown)))
            codes = [new[p] if c is None else c for p, c in zip(parts, codes)]
            if len(self.parts) + len(new) > STORE_LIMIT:
                self.parts.clear()
            self.parts |= new
        return b"".join(codes)


_tokenizers: dict[int, ChunkedTokenizer] = {}


def tokenizer(spec) -> ChunkedTokenizer:
    """The worker's tokenizer for a broadcast vocabulary, built once per process."""
    key = hash(spec.value)
    if key not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        _tokenizers.clear()
        _tokenizers[key] = ChunkedTokenizer(spec.value)
    return _tokenizers[key]


def vocabulary(spark, path: str):
    """The vocabulary file, read once and broadcast; such a file holds a few MB whatever the data."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in short runs of rows, so that what is made of them stays small."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
