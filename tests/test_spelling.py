"""Closest texts against a comparison of all pairs."""

import random

from civicflow.operators.spelling import closest_texts


def _errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_closest_texts_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abÉ 12") for _ in range(rng.randrange(0, 9)))
    # Misspelt addresses, made up for this test.
    stored = [word() for _ in range(250)] + ["12 Elm Street", "12 elm street", "12 Oak Street", "1 " + "x" * 3000 + " Road", "", None]
    typed = [word() for _ in range(250)] + ["12 Em Stret", "12 lm Street", "21 Elm Street", "12 Elm Street", "1 " + "x" * 2999 + " Rod", "", None, "12 Em Stret"]
    digits = lambda t: [c for c in t if c.isdigit()]
    expected = {}
    for t in {t for t in typed if t is not None}:
        near = [(_errors(t.lower(), s.lower()), s) for s in set(stored) - {None} if digits(t) == digits(s) and abs(len(t) - len(s)) < 3]
        if near and min(near)[0] <= 2:
            expected[t] = min(near)
    found = closest_texts(spark.createDataFrame([(t,) for t in typed], "typed string"),
                          spark.createDataFrame([(s,) for s in stored], "stored string")).collect()
    assert {r["typed"]: (r["errors"], r["stored"]) for r in found} == expected and len(found) == len(expected)
