"""Text scores against a plain context tree kept in dictionaries.  All texts are made up for the tests."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import context_tree


def decisions(byte):
    return [(1 << k | byte >> (8 - k), byte >> (7 - k) & 1) for k in range(8)]


class PlainTree:
    """Counts per (context, decision); weights by recursion over all longer contexts seen."""

    def __init__(self, bodies, depth):
        self.depth, self.counts, self.longer, self.known = depth, defaultdict(lambda: [0, 0]), defaultdict(set), {}
        for body in bodies:
            raw = b"\xff" * depth + body + b"\xff"
            for at in range(depth, len(raw)):
                for node, bit in decisions(raw[at]):
                    for d in range(depth + 1):
                        self.counts[raw[at - d:at], node][bit] += 1
                        if d:
                            self.longer[raw[at - d + 1:at], node].add(raw[at - d:at])

    def own(self, context, node):
        no, yes = self.counts[context, node]
        return math.lgamma(no + .5) + math.lgamma(yes + .5) - math.lgamma(no + yes + 1) - math.log(math.pi)

    def total(self, context, node):
        if (context, node) not in self.known:
            own = self.own(context, node)
            below = sum(self.total(longer, node) for longer in self.longer[context, node])
            self.known[context, node] = own if len(context) == self.depth else np.logaddexp(own, below) - math.log(2)
        return self.known[context, node]

    def chance(self, before, node, d=0):
        """Probability of a yes; ``before`` holds the last ``depth`` bytes."""
        context = before[len(before) - d:]
        no, yes = self.counts.get((context, node), (0, 0))
        if not no + yes:
            return 0.5
        estimate = (yes + .5) / (no + yes + 1)
        longer = before[len(before) - d - 1:]
        if d == self.depth or longer not in self.longer.get((context, node), ()):
            return estimate
        share = math.exp(self.own(context, node) - math.log(2) - self.total(context, node))
        return share * estimate + (1 - share) * self.chance(before, node, d + 1)

    def score(self, body):
        raw, out = b"\xff" * self.depth + body + b"\xff", 0
        for at in range(self.depth, len(raw)):
            for node, bit in decisions(raw[at]):
                yes = self.chance(raw[at - self.depth:at], node)
                out += math.log10(yes if bit else 1 - yes)
        return out


@pytest.mark.parametrize("run_bytes", [1 << 20, 100])
def test_scores_match_a_plain_tree(spark, monkeypatch, run_bytes):
    monkeypatch.setattr(context_tree, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(context_tree, "SLICE_BYTES", run_bytes)
    texts = ["the cat sat on the mat", "The hat\tof that  cat", None, "", "été 😀", "the cat", "a hat on the cat", " ", "zq zq"]
    learned = [k % 3 != 1 for k in range(len(texts))]
    docs = spark.createDataFrame([(k, t, y) for k, (t, y) in enumerate(zip(texts, learned))], "doc_id long, text string, key boolean")
    found = {r["doc_id"]: r for r in context_tree.score_texts(docs.repartition(2), F.col("key"), depth=2).collect()}

    bodies = [(t or "").encode().lower() for t in texts]
    tokens = [[*b.split(), None] for b in bodies]
    counts = Counter(t for own, y in zip(tokens, learned) if y for t in own)
    tree = PlainTree([b for b, y in zip(bodies, learned) if y], 2)
    for k, own in enumerate(tokens):
        r, n = found[k], sum(counts.values())
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["learned"]) == (len(own), sum(t in counts for t in own), n, learned[k])
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in own))
        assert r["score"] == pytest.approx(tree.score(bodies[k]))


def test_next_bytes_have_a_total_of_one(spark):
    seen = [(x, 3) for x in (0x616263, 0x616264, 0x626263, 0x20FF41)]
    asked = [(before << 8 | last, 0) for before in (0x6162, 0x7A62, 0x7A7A) for last in range(256)]
    rows = spark.createDataFrame([*seen, *[a for a in asked if a[0] not in dict(seen)]], "key long, n long")
    found = {r["key"]: 10 ** r["value"] for r in context_tree.sequence_scores(rows, 2).collect()}
    for before in (0x6162, 0x7A62, 0x7A7A):
        assert sum(found[before << 8 | last] for last in range(256)) == pytest.approx(1)
    assert found[0x616263] > found[0x616265]


def test_odd_rows(spark, odd_docs, odd_texts, no_docs, repeated_docs):
    assert context_tree.score_texts(odd_docs, F.lit(True)).where("score < 0").count() == len(odd_texts)
    assert context_tree.score_texts(no_docs, F.lit(True)).count() == 0
    assert context_tree.score_texts(repeated_docs, F.col("doc_id") == 7).count() == 4
    none = context_tree.score_texts(repeated_docs, F.lit(False)).first()
    assert (none["n_known"], none["train_tokens"], none["base_score"]) == (0, 0, 0)


def test_unseen_texts_are_more_probable_than_by_single_bytes(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    learned = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    total = context_tree.score_texts(docs, learned).where("NOT learned").agg(F.sum("score")).first()[0]
    split = {y: b"".join((r["text"] or "").encode().lower() + b"\xff" for r in docs.where(learned == y).collect()) for y in (True, False)}
    counts = Counter(split[True])
    by_bytes = sum(math.log10((counts[b] + 1) / (len(split[True]) + 256)) for b in split[False])
    assert total > 0.6 * by_bytes  # both are negative
