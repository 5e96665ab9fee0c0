"""Recurring phrases against a count of every phrase of every text."""

import random
from collections import Counter

from civicflow.operators.phrases import recurring_phrases, words_of


def test_recurring_phrases_match_a_full_count(spark):
    rng = random.Random(2)
    # Resolution texts, made up for this test.
    long = " ".join(f"w{n % 17}" for n in range(40))
    pick = lambda: rng.choice([
        long, long.upper() + "!", "The crew went there; the crew went home.", "Élan vital, 3 times a day", "a a a a a a", "", "x",
        " ".join(rng.choice("abc") for _ in range(rng.randrange(1, 14)))])
    texts = [pick() for _ in range(300)]
    counts = Counter()
    for text in texts:
        words = "".join(c if c.isalnum() else " " for c in text).lower().split()
        counts.update({tuple(words[i:j]) for i in range(len(words)) for j in range(i + 3, len(words) + 1)})
    often = {p: n for p, n in counts.items() if n / len(texts) >= 0.02}
    inner = {(q, n) for p, n in often.items() for q in (p[1:], p[:-1])}
    expected = {(" ".join(p), len(p), n, n / len(texts)) for p, n in often.items() if (p, n) not in inner}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(words_of("text").alias("words"))
    found = recurring_phrases(rows, 0.02).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert max(r["words"] for r in found) == 40


def test_no_rows(spark):
    assert recurring_phrases(spark.createDataFrame([], "words array<string>"), 0.01).collect() == []
