"""Ranked search, sequence packing and conversation repair against brute force, on rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.llm import lexical_search, sequence_packing, turn_repair
from slotwise.llm.packed_tokens import read_definition
from tests.llm.test_texts import tokenizer_file

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _ranked(documents, items, k):
    """The search by its definition, document by document."""
    terms = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in documents if i is not None]
    held = [(i, Counter(t), len(t)) for i, t in terms]
    n_docs, total = sum(n > 0 for *_, n in held), sum(n for *_, n in held)
    df = Counter(word for _, t, _ in held for word in t)
    out, wanted = [], {}
    for item, text in items:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    for item, words in wanted.items():
        scores = []
        for doc, tf, n in held:
            m = 50 + 50 * n * n_docs // max(1, total)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 20 * m))
                    for w in words if w in tf)
            if s > 0:
                scores.append((-s, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_brute_force(spark, monkeypatch, small):
    if small:  # several passes, tiles of items and words, and a cut after each tile of documents
        for name, value in (("PASS_TERMS", 40), ("ITEM_TILE", 2), ("DOCUMENT_TILE", 7), ("WORD_TILE", 3)):
            monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(11)
    words = ["Été", "ÉTÉ", "the", "THE", "x1", "ß", "漢字", *(f"w{i}" for i in range(40))]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_", "\x00"]) for _ in range(n))
    documents = [(i, text(rng.randint(0, 60))) for i in range(60)] + [(100 + i, "the same old w1") for i in range(30)]
    documents += [(200, None), (201, ""), (202, "?!"), (203, "w2 " * 30_000), (None, "the w1")]
    items = [(i, text(12)) for i in range(9)] + [(20, "the w1"), (20, "w2"), (21, None), (22, "absent"), (None, "w1")]
    rows = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int").repartition(5)
    found = lexical_search.search(rows, spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, found.collect())) == _ranked(documents, [i for i in items if i[0] is not None], 10)


def test_search_of_nothing(spark):
    documents, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(documents, items).count() == 0
    assert lexical_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_packed_pieces_give_back_every_id(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(12)
    words = ["the", "Ünïcode", " ", "  \n", "don't", "12345", "<|endoftext|>", "漢字", "...", "\t"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 80, 900]))) for _ in range(60)] + [None, "", "same", "same", "a b" * 400_000]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    pieces = sequence_packing.pack(documents, read_definition(spark, path), end_id=0, capacity=256).cache()
    rows = pieces.orderBy("doc_id", "start").collect()
    for doc, own in itertools.groupby(rows, lambda r: r.doc_id):
        own, expected = list(own), [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == expected
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
        assert {r.doc_tokens for r in own} == {len(expected)}
    assert len({r.doc_id for r in rows}) == len(texts)
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        own = list(own)
        size = sum(r.length for r in own)
        assert [r.offset for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
        assert size <= 256 and size & size - 1 == 0
    whole = sequence_packing.sequences(pieces).agg(F.sum(F.octet_length("ids")).alias("bytes"), F.sum(F.size("lengths")).alias("n")).first()
    assert (whole.bytes, whole.n) == (4 * sum(r.length for r in rows), len(rows))
    assert sequence_packing.pack(documents.limit(0), read_definition(spark, path), 0).count() == 0
    with pytest.raises(ValueError):
        sequence_packing.HarmonicPacker(1000)


def _cheapest(turns):
    """Cost, initials and repaired turns of the best edits, found from the last turn back."""
    follow = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}

    @lru_cache(None)
    def best(at, last, inserted):
        options = [(0, "", ())] if at == len(turns) and last in ("start", "assistant") else []
        new = "assistant" if last == "user" else "user"
        if inserted < 2:
            cost, audit, rows = best(at, new, inserted + 1)
            options.append((cost + 2, "I" + audit, ((new, ""), *rows)))
        if at < len(turns):
            role, text, fault = turns[at]
            cost, audit, rows = best(at + 1, last, 0)
            options.append((cost + 3, "D" + audit, rows))
            if fault not in ("blank", "duplicate"):
                for edit, to, more in (("K", role, 0), ("R", new, 2)):
                    if to[0] in follow[last]:
                        cost, audit, rows = best(at + 1, follow[last][to[0]], 0)
                        options.append((cost + more + (fault == "truncated"), edit + audit, ((to, text), *rows)))
        return min(options, default=(math.inf, "", ()))

    cost, audit, rows = best(0, "start", 0)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in rows))
    return cost, audit, rows


def _summary(rows):
    """Expected summary of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, repaired = _cheapest(turns)
    faults = Counter(f for *_, f in turns)
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit,
            sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


@pytest.mark.parametrize("held", [turn_repair.HELD_BYTES, 250])
def test_repairs_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(turn_repair, "HELD_BYTES", held)
    monkeypatch.setattr(turn_repair, "BLOCK", 2)
    rng = random.Random(13)
    roles, texts = ["system", "user", "assistant", "tool", None, "user", "assistant"], ["Yes.", "No!\n", "cut off", "", None, " \t", "Why?", "More."]
    talks = {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for i in range(150)}
    talks[None] = [(3_000_000_000_000_000_001, "user", "Hi."), (3_000_000_000_000_000_003, "assistant", "Hello.")]
    rows = [(c, t, r, x, "extra") for c, turns in talks.items() for t, r, x in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_summary(frame).collect()}
    assert found == {c: _summary(turns) for c, turns in talks.items()}
    edits = turn_repair.repair(frame)
    assert edits.where("edit <> 'I'").count() == len(rows)
    assert edits.agg(F.sum("cost")).first()[0] == sum(x[5] for x in found.values())


def test_a_long_conversation_is_shuffled_once_and_alternates(spark):
    n = 20_000
    turns = spark.range(n).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                  F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                  F.concat(F.lit("Turn "), F.col("id"), F.lit(".")).alias("text"))
    summary = turn_repair.repair_summary(turns)
    assert summary._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert summary.first().audit == "K" * n
    assert turn_repair.repair_summary(turns.limit(0)).count() == 0
