"""Language identification by a small bidirectional recurrent network over bytes.

Two gated recurrent layers of numpy read each window of a text forwards and
backwards; their states label every byte, and a document's probabilities are
the mean of its bytes'.  The network learns by backpropagation through time
from a bounded sample: ``PER_LANGUAGE`` excerpts of each language, picked by a
hash of the id over all labelled rows.  Prediction reads every byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.chunked_tokenizer import slices

UNKNOWN = "und"
PER_LANGUAGE = 800
PARTS = 8  # into which the texts of a language are dealt before those are chosen
EXCERPT = 240
WINDOW = 48
HIDDEN = 8
STEPS = 300
BATCH = 192
#: Windows run through the network at once.
LANES = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows(raw: np.ndarray) -> np.ndarray:
    """Bytes cut into columns of ``WINDOW``; the last is filled with zeros, which count for nothing."""
    filled = np.zeros(-(-len(raw) // WINDOW) * WINDOW, np.uint8)
    filled[:len(raw)] = raw
    return filled.reshape(-1, WINDOW).T


class Network:
    """Weights of both directions, stacked on the first axis; states are columns."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.languages = languages
        self.weights = {
            "input": scale(2, 3 * HIDDEN, 256),     # update, reset and candidate of each byte
            "gates": scale(2, 2 * HIDDEN, HIDDEN),
            "candidate": scale(2, HIDDEN, HIDDEN),
            "out": scale(len(languages), 2 * HIDDEN),
            "bias": np.zeros((len(languages), 1), np.float32),
        }

    def _states(self, text: np.ndarray, keep: bool = False):
        """States after each byte, (direction, time, unit, lane), and what the backward pass needs."""
        w, (steps, lanes) = self.weights, text.shape
        states, kept = np.empty((2, steps, HIDDEN, lanes), np.float32), []
        for side, order in enumerate((range(steps), range(steps - 1, -1, -1))):
            table, gates, candidate = w["input"][side], w["gates"][side], w["candidate"][side]
            h = np.zeros((HIDDEN, lanes), np.float32)
            for t in order:
                x = np.take(table, text[t], axis=1)
                g = x[:2 * HIDDEN]
                g += gates @ h
                g = _sigmoid(g)
                update, reset = g[:HIDDEN], g[HIDDEN:]
                inner = candidate @ h
                new = np.tanh(x[2 * HIDDEN:] + reset * inner)
                if keep:
                    kept.append((side, t, h, update, reset, inner, new))
                h = new + update * (h - new)
                states[side, t] = h
        return states, kept

    def _labels(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte: (time, language, lane)."""
        out = self.weights["out"]
        logits = out[:, :HIDDEN] @ states[0] + out[:, HIDDEN:] @ states[1] + self.weights["bias"]
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        return logits / logits.sum(1, keepdims=True)

    def label_bytes(self, text: np.ndarray) -> np.ndarray:
        return self._labels(self._states(text)[0])

    def gradients(self, text: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over bytes, by backpropagation through time."""
        w, grads = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        states, kept = self._states(text, keep=True)
        error = self._labels(states)
        error[:, target, np.arange(len(target))] -= 1
        error *= (text > 0)[:, None, :] / np.float32((text > 0).sum())
        grads["bias"] = error.sum((0, 2))[:, None]
        for side in range(2):
            half = slice(side * HIDDEN, (side + 1) * HIDDEN)
            grads["out"][:, half] = np.einsum("tlb,thb->lh", error, states[side], optimize=True)
        back = np.zeros((2, HIDDEN, text.shape[1]), np.float32)
        for side, t, before, update, reset, inner, new in reversed(kept):
            half = slice(side * HIDDEN, (side + 1) * HIDDEN)
            d = back[side] + w["out"][:, half].T @ error[t]
            d_new = d * (1 - update) * (1 - new * new)
            d_inner = d_new * reset
            d_gates = np.concatenate([d * (before - new) * update * (1 - update), d_new * inner * reset * (1 - reset)])
            back[side] = d * update + w["gates"][side].T @ d_gates + w["candidate"][side].T @ d_inner
            grads["gates"][side] += d_gates @ before.T
            grads["candidate"][side] += d_inner @ before.T
            d_input = np.concatenate([d_gates, d_new])
            order = np.argsort(text[t], kind="stable")
            values, firsts = np.unique(text[t][order], return_index=True)
            grads["input"][side][:, values] += np.add.reduceat(d_input[:, order], firsts, axis=1)
        return grads

    def fit(self, text: np.ndarray, target: np.ndarray, seed: int = 0) -> "Network":
        """Train by Adam on windows (columns of ``text``) and their language numbers."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            lanes = rng.integers(0, text.shape[1], BATCH)
            rate = 0.03 * min(1.0, 2 * (1 - step / (STEPS + 1)))
            for k, g in self.gradients(text[:, lanes], target[lanes]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] -= (rate * first[k] / (1 - 0.9**step)
                                    / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each (non-empty) text."""
        sums = np.zeros((len(texts), len(self.languages)))
        columns = [windows(np.frombuffer(t, np.uint8)) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [c.shape[1] for c in columns])
        text = np.concatenate(columns, axis=1) if columns else np.zeros((WINDOW, 0), np.uint8)
        for start in range(0, text.shape[1], LANES):
            part = np.ascontiguousarray(text[:, start:start + LANES])
            found = np.einsum("tlb,tb->lb", self.label_bytes(part), (part > 0).astype(np.float32))
            for k in range(len(self.languages)):
                sums[:, k] += np.bincount(owner[start:start + LANES], found[k], len(texts))
        return sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> Network:
    """A network trained on excerpts of labelled texts; without any it knows no language."""
    text = F.col(f"`{text_col}`")
    pick = F.xxhash64(F.col(f"`{id_col}`"), F.length(text))
    excerpts = docs.where(F.col(f"`{lang_col}`").isNotNull() & text.rlike(r"\p{L}")).select(
        F.col(f"`{lang_col}`").alias("lang"), pick.alias("pick"),
        text.substr((F.pmod(pick, F.greatest(F.length(text) - EXCERPT, F.lit(1))) + 1).cast("int"), F.lit(EXCERPT)).alias("piece"))
    def first(rows: DataFrame, *groups) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy("pick", "piece")
        return rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= PER_LANGUAGE)

    # First within parts of a language, so that no task sorts all of a common one.
    rows = (first(first(excerpts, "lang", F.pmod(F.xxhash64("pick", "piece"), F.lit(PARTS))), "lang")
            .select("lang", "piece").orderBy("lang", "piece").collect())
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return Network([])
    columns = [windows(np.frombuffer(r["piece"].encode(), np.uint8)) for r in rows]
    target = np.repeat([languages.index(r["lang"]) for r in rows], [c.shape[1] for c in columns])
    return Network(languages).fit(np.concatenate(columns, axis=1), target)


def identify(docs: DataFrame, network: Network, text_col: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``row`` (struct of the carried columns), ``lang_pred`` and ``score`` (its probability) of every row.

    A missing text, one without a letter, and any text when the network knows
    no language are ``und`` with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)  # a few thousand weights
    text = F.col(f"`{text_col}`")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
        F.when(text.rlike(r"\p{L}"), text).alias("body"))

    def run(batches):
        own = model.value
        for batch in batches:
            for part in slices(batch, 200):
                texts = part.column("body").to_pylist()
                known = [i for i, t in enumerate(texts) if t and own.languages]
                langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                for i, p in zip(known, own.document_probabilities([texts[i].encode() for i in known]) if known else []):
                    langs[i], scores[i] = own.languages[int(p.argmax())], float(p.max())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    ["row", "lang_pred", "score"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def fold(id_column: Column) -> Column:
    """The fold (0 to 3) of an id: CRC-32 of its text, modulo 4."""
    return F.pmod(F.crc32(id_column.cast("string")), F.lit(4))
