"""Exact copies, shared lines and near copies against brute-force versions."""

import hashlib
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from civicflow.llm import exact_dedup, jaccard_join, line_dedup
from civicflow.llm.components import connected
from civicflow.llm.shingles import shingle_sets
from civicflow.session import checkpoint_root


def expected_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {d: (min(ids), len(ids), d == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for d in ids}


@pytest.mark.parametrize("shares", [4, 1000])  # 1000: every group of copies is dealt over slots
def test_exact_copies(odd_docs, odd_texts, monkeypatch, shares):
    monkeypatch.setattr(exact_dedup, "SHARES", shares)
    found = {r["row"]["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
             for r in exact_dedup.mark_copies(odd_docs).collect()}
    assert found == expected_copies(enumerate(odd_texts))


def test_exact_copies_of_small_and_large_groups(spark):
    texts = [f"text {k % 400}" for k in range(1600)] + ["very common"] * 400  # groups of 4 stay whole, that of 400 is dealt
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r["row"]["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
             for r in exact_dedup.mark_copies(docs).collect()}
    assert found == expected_copies(enumerate(texts))


def test_exact_copies_of_repeated_and_missing_rows(repeated_docs, no_docs):
    rows = exact_dedup.mark_copies(repeated_docs, carry=repeated_docs.columns).collect()
    same = [r for r in rows if r["row"]["text"]]
    assert [(r["keep_id"], r["group_size"]) for r in same] == [(7, 3)] * 3 and sum(r["kept"] for r in same) == 1
    assert exact_dedup.mark_copies(no_docs).count() == 0


def test_shared_lines(spark, odd_docs, no_docs):
    rows = [(i, f"own line {i}\nshared by all\n\nby {i % 3}", f"s{i % 12}") for i in range(60)] + [(99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in line_dedup.remove_spread_lines(docs, min_sites=5).collect()}
    assert found[4]["text"] == "own line 4\n\nby 1" and found[4]["n_removed"] == 1 and found[4]["n_lines"] == 4
    assert (found[99]["text"], found[99]["n_lines"]) == ("", 0)
    fewer = line_dedup.remove_spread_lines(docs, min_sites=4).where("doc_id = 4").first()
    assert fewer["text"] == "own line 4\n"  # "by 1" is on exactly four sites
    assert line_dedup.remove_spread_lines(odd_docs).count() == odd_docs.count()
    assert line_dedup.remove_spread_lines(no_docs).count() == 0


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def plain_set(text):
    w = words(text)
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def expected_components(texts):
    sets, root = [plain_set(t) for t in texts], list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_shingle_sets_match_plain_ones(odd_texts):
    found = shingle_sets([t or "" for t in odd_texts])
    plain = [plain_set(t) for t in odd_texts]
    assert [len(s) for s in found] == [len(s) for s in plain]
    for i, a in enumerate(found):
        for j in range(i):
            assert len(np.intersect1d(a, found[j])) == len(plain[i] & plain[j])


@pytest.mark.parametrize("frequent", [50, 2])  # 2: shared shingles move to the end of the order
def test_near_copies(spark, odd_docs, odd_texts, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.linked_components(odd_docs).collect()}
    assert found == expected_components(odd_texts)


@pytest.mark.parametrize("frequent", [50, 3])
def test_near_copies_with_shared_passages(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    rng = np.random.default_rng(5)
    word = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    passage, texts = word(40), []
    for _ in range(25):
        own = word(int(rng.integers(10, 80)))
        for _ in range(int(rng.integers(1, 6))):
            edited = list(own)
            for _ in range(int(rng.integers(0, 4))):
                edited[int(rng.integers(0, len(own)))] = word(1)[0]
            texts.append(" ".join(edited + passage * int(rng.integers(0, 2))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.linked_components(docs).collect()}
    assert found == expected_components(texts)


def test_bitmaps_of_groups_are_not_stored(odd_docs, monkeypatch):
    kept = []
    for name in ("cut_lineage", "stored"):
        keep = getattr(jaccard_join, name)
        monkeypatch.setattr(jaccard_join, name, lambda df, *a, keep=keep: kept.append(dict(df.dtypes)) or keep(df, *a))
    jaccard_join.linked_components(odd_docs)
    assert any("marks" in kinds for kinds in kept)
    assert not any("array" in kind for kinds in kept for kind in kinds.values())


def test_near_copies_leave_no_tables_behind(odd_docs):
    folder = Path(checkpoint_root(odd_docs.sparkSession).removeprefix("file:")) / "civicflow-work"
    before = set(folder.glob("*"))
    assert jaccard_join.one_of_each(odd_docs).count() > 0
    assert set(folder.glob("*")) == before


def test_near_copies_in_groups_of_one_and_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "HEADS", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK", 6)
    rng, texts = np.random.default_rng(5), []
    for group, size in enumerate([4, 6, 7, 30]):
        shared = [f"g{group}w{k}" for k in range(30)]
        texts += [" ".join(shared + [f"t{rng.integers(0, 4)}x{k}" for k in range(int(rng.integers(4, 14)))]) for _ in range(size)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.linked_components(docs).collect()}
    assert found == expected_components(texts)


def test_near_copies_of_repeated_and_missing_rows(repeated_docs, no_docs):
    rows = {(r["doc_id"], r["component_id"]) for r in jaccard_join.linked_components(repeated_docs).collect()}
    assert rows == {(None, 7), (None, None), (7, 7)}
    assert jaccard_join.linked_components(no_docs).count() == 0


def test_one_near_copy_stays_whatever_the_ids(spark):
    passage = "the quick brown fox jumps over the lazy dog and runs through the wide green field until the sun goes down"
    a, b, c, d, e = (f"{passage} {last}" for last in ("today", "again", "slowly", "early", "there"))
    clean = "a text of its own that shares its id with a near copy of another one"
    lone = "these words stand in two rows that are near copies of each other and of nothing else " * 2
    rows = [(1, a), (2, b), (2, clean), (None, c), (1, d), (1, a), (None, e),
            (None, lone), (None, lone + "indeed"), (5, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in jaccard_join.one_of_each(docs).collect()]
    assert (2, clean) in kept and (5, "") in kept and (5, None) in kept
    assert len([r for r in kept if r in [(1, a), (1, d)]]) == 1
    assert len([r for r in kept if r[0] is None and r[1].startswith(lone)]) == 1
    assert len(kept) == 5


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}
