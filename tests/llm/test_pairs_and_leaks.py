"""Near-duplicates, components, evaluation-set passages and nearest neighbours against brute force."""

from __future__ import annotations

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from slotwise.llm import decontaminate, nearest, simhash
from slotwise.llm.components import connected_components

DOCUMENT = "doc_id long, text string, seed long, v string"


def _words(n, seed):
    return random.Random(seed).choices([f"w{i}" for i in range(500)], k=n)


def _documents(spark, rows):
    """Rows with two more columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], DOCUMENT)


def _roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_fingerprints_are_connected_and_others_are_not(spark, distance):
    rng = random.Random(distance)
    values = {0}
    for _ in range(40):
        value = rng.getrandbits(64)
        values.add(value)
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
            values.add(value)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    found = {r.node: r.root for r in connected_components(simhash.near_fingerprints(frame, distance)).collect()}
    near = [(signed(a), signed(b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= distance]
    assert near
    expected = _roots(map(signed, values), near)
    assert {n: found.get(n, n) for n in expected} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_near_duplicates_of_odd_documents(spark):
    text = " ".join(_words(300, 1))
    rows = [(5, text), (3, text.upper().replace("W", "w") + "\n"), (9, None), (8, ""), (7, " \t "), (6, "one"), (4, "ONE"),
            (11, " ".join(_words(300, 2))), (None, text), (11, " ".join(_words(300, 2)))]
    found = simhash.near_duplicate_components(_documents(spark, rows)).collect()
    assert len(found) == len(rows)
    group = {r.doc_id: r.component_id for r in found}
    assert group == {5: 3, 3: 3, 9: 7, 8: 7, 7: 7, 6: 4, 4: 4, 11: 11, None: 3}
    assert {r.fingerprint for r in found if r.doc_id in (7, 8, 9)} == {0}
    kept = simhash.keep_one_of_each(_documents(spark, rows))
    assert kept.columns == ["doc_id", "text", "seed", "v"]
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [3, 4, 7, 11]
    assert simhash.near_duplicate_components(_documents(spark, [])).count() == 0


def test_passages_are_found_with_replaced_words_and_clean_texts_are_not(spark):
    items = {1: _words(30, 10), 2: _words(13, 11), 3: ["too", "short"], 4: None}
    changed = [w if i % 7 != 3 else "other" for i, w in enumerate(items[1])]
    rows = [(1, " ".join(_words(80, 1) + changed + _words(50, 2))), (2, " ".join(_words(200, 3))),
            (3, "! ".join(items[2]).upper()), (4, None), (5, ""), (6, "too short"), (7, " ".join(items[1][:12])),
            (8, " ".join(_words(30_000, 4) + items[2])), (None, " ".join(items[1]))]
    benchmark = spark.createDataFrame([(i, None if t is None else " ".join(t)) for i, t in items.items()], "item_id long, text string")
    documents = _documents(spark, rows)
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {(1, 1), (3, 2), (8, 2), (7, 1), (6, 3)}
    clean = decontaminate.drop_leaks(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {2, 4, 5, 6, None}
    assert decontaminate.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_short_items_are_found_wherever_a_fifth_of_their_words_was_replaced(spark):
    items = {n: _words(n, n) for n in range(8, 13)}
    texts = [(n, [w if i not in gone else "other" for i, w in enumerate(words)])
             for n, words in items.items() for gone in combinations(range(n), n // 5)]
    documents = _documents(spark, [(i, " ".join(["before", *t, "behind"])) for i, (_, t) in enumerate(texts)])
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {(i, n) for i, (n, _) in enumerate(texts)}


def test_items_of_few_words_are_found_whole_only(spark):
    items = {n: _words(n, 20 + n) for n in range(1, 8)}
    texts = {n: ["before", *words, "behind"] for n, words in items.items()}
    texts |= {10 + n: ["before", *words[:-1], "other", "behind"] for n, words in items.items()}
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string")
    documents = _documents(spark, [(i, "-".join(t).upper()) for i, t in texts.items()])
    found = {(r.doc_id, r.item_id, r.matched_words, r.item_words) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {(n, n, n, n) for n in items}
    assert decontaminate.drop_leaks(documents, benchmark).count() == 14
    assert decontaminate.drop_leaks(documents, benchmark, least_words=5).count() == 11


def test_seeds_hit_every_window_with_two_replaced_words():
    for a in range(decontaminate.WINDOW):
        for b in range(a):
            assert any(not {a - at, b - at} & set(mask) for mask in decontaminate.MASKS
                       for at in range(decontaminate.WINDOW - mask[-1]))


def test_nearest_neighbours_recall_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0] * 7 + [None]), (904, [float("inf")] * 8), (905, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.neighbours(frame, frame.where("vec_id % 20 = 0"), k=10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(600) if i != query), key=lambda i: (-round(scores[i], 9), i))[:10]
        assert len(got[query]) == 10 and query not in got[query]
        hits += len(set(best) & set(got[query]))
    assert hits >= 0.9 * 10 * len(got)
    assert got[120] == list(range(100, 110)) or vectors[100] @ vectors[100] < (vectors @ vectors[100]).max()
    assert set(got) == set(range(0, 600, 20))
    assert nearest.neighbours(frame.limit(0), frame).count() == 0


def test_nearest_neighbours_of_few_and_of_very_uneven_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    directions = rng.normal(size=(3000, 8))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    one_long, uneven = np.ones(3000), np.exp(rng.normal(size=3000))
    one_long[7] = 50.0
    for lengths, n in ((np.ones(3000), 15), (one_long, 3000), (uneven, 3000)):
        if n > 15:  # large groups are split over several tasks
            monkeypatch.setattr(nearest, "ROWS_PER_PART", 300)
        vectors = (directions * lengths[:, None])[:n]
        frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        step = 1 if n == 15 else 50
        got = {}
        for r in nearest.neighbours(frame, frame.where(f"vec_id % {step} = 0"), k=20).collect():
            got.setdefault(r.query_id, set()).add(r.vec_id)
        hits = 0
        for query in range(0, n, step):
            scores = vectors @ vectors[query]
            scores[query] = -np.inf
            assert len(got[query]) == min(20, n - 1)
            hits += len(got[query] & set(np.argsort(-scores)[:min(20, n - 1)].tolist()))
        assert hits >= (1.0 if n == 15 else 0.9) * min(20, n - 1) * len(range(0, n, step))


def test_a_full_bucket_is_searched_in_bounded_memory():
    rng = np.random.default_rng(5)
    vectors, queries = rng.integers(-9, 10, (20_000, 8)).astype(float), rng.integers(-9, 10, (1_500, 8)).astype(float)
    ids = rng.permutation(len(vectors))
    best, names = np.full((len(queries), 6), -np.inf), np.full((len(queries), 6), -1)
    tracemalloc.start()
    nearest._search(best, names, np.arange(len(queries)), queries, vectors, ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # all inner products at once take 240 MB
    for query, scores, found in list(zip(queries, best, names))[::50]:
        right = np.lexsort((ids, -(vectors @ query)))[:6]  # whole numbers: many scores are equal
        assert scores.tolist() == (vectors @ query)[right].tolist() and found.tolist() == ids[right].tolist()
