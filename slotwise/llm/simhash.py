"""SimHash near-duplicates found by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most three bits meet in a value that is no
more than half of that away from each: flip one differing bit of one of them
and the other one or two of the other. So every fingerprint stands for all such
variants of itself, the variants are shuffled, and fingerprints that share a
variant are near-duplicates; no pairs are compared that aren't.

Fingerprints three bits apart differ in parity, so only those of even parity
need variants with two flipped bits, and as two of three differing bits lie in
the same half of the fingerprint, only pairs within a half: 65 variants for odd
and 1,057 for even fingerprints. The number of variants, and of fingerprints
that can meet in one, depends on the distance alone, so that a large group of
copies makes no task larger.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import parts, slices, small_batches
from slotwise.llm.components import connected_components
from slotwise.session import work_dir

BITS = 64
HASH_SEED = 42
#: Variants that one task compares at a time, about.
VARIANTS_PER_BUCKET = 1 << 21


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each range of ``hashes``, the bits set in over half of them."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        votes = np.add.reduceat(bits, bounds[filled], axis=0, dtype=np.int64)
        packed = np.packbits(votes * 2 > np.diff(bounds)[filled, None], axis=1, bitorder="little")
        out[filled] = packed.view(np.uint64)[:, 0]
    return out


def _shingle_hashes(text: bytes, size: int) -> list[int]:
    words = text.lower().split()
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return [digest(b" ".join(words), HASH_SEED)] if words else []
    return [digest(s, HASH_SEED) for s in map(b" ".join, zip(*(words[i:] for i in range(size))))]


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The 64-bit SimHash of each row's text: (doc_id, fingerprint as a signed long).

    A to Z are lower-cased, words are separated by ASCII white space, and every
    shingle counts as often as it occurs. A text of fewer words is one shingle;
    a null text or one without words has fingerprint 0.
    """

    def compute(batches):
        for batch in parts(batches):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            found = []
            for a, b in slices(texts):
                hashes = [_shingle_hashes(t, shingle_words) for t in texts[a:b]]
                bounds = np.concatenate([[0], np.cumsum([len(h) for h in hashes])])
                flat = np.fromiter((x for h in hashes for x in h), np.uint64, bounds[-1])
                found.append(_majority_bits(flat, bounds))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "fingerprint": np.concatenate(found or [np.empty(0, np.uint64)]).view(np.int64)})

    return small_batches(documents).select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _flips(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks that all fingerprints flip, and those that even ones flip besides.

    Fingerprints that reach a variant by the first kind are near each other and
    near all that reach it by the second; two of the second kind needn't be.
    """
    one = [1 << i for i in range(BITS)]
    halves = (range(BITS // 2), range(BITS // 2, BITS))
    two = [1 << i | 1 << j for half in halves for i, j in combinations(half, 2)]
    near, far = {0: ([0], []), 1: ([0], one), 2: ([0, *one], []), 3: ([0, *one], two)}[max_distance]
    return np.array(near, np.uint64), np.array(far, np.uint64)


def _bucket(values: np.ndarray, bits: int) -> np.ndarray:
    """A bucket number that is linear in the bits of a value: flipping bits flips fixed bits of it."""
    codes = np.random.default_rng(3).integers(1, 1 << 24, BITS) & ((1 << bits) - 1)
    out = np.zeros(len(values), np.int64)
    for i in range(BITS):
        out ^= np.where(values >> np.uint64(i) & np.uint64(1), codes[i], 0)
    return out


def _odd(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values) % 2 == 1


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value linked by the pairs (a, b), and the smallest value that it is linked to within them."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = at[:len(a)], at[len(a):]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[one], root[two])
        new = root.copy()
        np.minimum.at(new, one, low)
        np.minimum.at(new, two, low)
        new = new[new]
        if (new == root).all():
            return values, values[root]
        root = new


def _links(values: np.ndarray, bucket: int, bits: int, near: np.ndarray, far: np.ndarray):
    """Links between fingerprints whose variants meet in one bucket, each verified by its distance."""
    home, odd = _bucket(values, bits), _odd(values)
    variants, owners, strong = [], [], []
    for masks, own, is_near in ((near, np.ones(len(values), bool), True), (far, ~odd, False)):
        steps = _bucket(masks, bits)
        for step in np.unique(steps):
            who = values[own & (home ^ step == bucket)]
            made = who[:, None] ^ masks[steps == step]
            variants.append(made.ravel())
            owners.append(np.repeat(who, made.shape[1]))
            strong.append(np.full(made.size, is_near))
    variant, owner, strong = map(np.concatenate, (variants, owners, strong))
    order = np.lexsort((~strong, variant)) if len(far) else np.argsort(variant, kind="stable")
    variant, owner, strong = variant[order], owner[order], strong[order]
    first = np.ones(len(variant), bool)
    first[1:] = variant[1:] != variant[:-1]
    hub = np.maximum.accumulate(np.where(first, np.arange(len(variant)), 0))
    linked = ~first & strong[hub] & (np.bitwise_count(owner ^ owner[hub]) > 0)
    return owner[linked], owner[hub[linked]]


def near_fingerprints(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (u, v) that connect all fingerprints at most ``max_distance`` (0 to 3) bits apart.

    ``distinct`` has one column, ``fingerprint``, without repeats. The result
    needn't hold every near pair, but any two near fingerprints are connected.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    near, far = _flips(max_distance)
    variants = distinct.count() * (len(near) + len(far) / 2)
    bits = max(3, int(np.ceil(np.log2(max(variants, 1) / VARIANTS_PER_BUCKET))))

    def send(batches):
        """Each fingerprint to the buckets of its variants; they are written out only there."""
        steps = np.unique(_bucket(near, bits)), np.unique(_bucket(np.concatenate([near, far]), bits))
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            home, odd = _bucket(values, bits), _odd(values)
            to, what = [], []
            for own, reached in ((odd, steps[0]), (~odd, steps[1])):
                to.append((home[own, None] ^ reached).ravel())
                what.append(np.repeat(values[own], len(reached)))
            to, what = np.concatenate(to), np.concatenate(what)
            order = np.argsort(to, kind="stable")
            buckets, start = np.unique(to[order], return_index=True)
            parts = np.split(what[order], start[1:]) if len(buckets) else []
            yield pa.RecordBatch.from_pydict({"bucket": buckets.astype(np.int64),
                                              "members": pa.array([p.tobytes() for p in parts], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(table.column("members").to_pylist()), np.uint64)
        a, b = _links(values, table.column("bucket")[0].as_py(), bits, near, far)
        node, root = _roots(a, b) if len(a) else (a, b)
        moved = node != root
        return pa.table({"u": node[moved].view(np.int64), "v": root[moved].view(np.int64)})

    return (distinct.select("fingerprint").mapInArrow(send, "bucket long, members binary")
            .groupBy("bucket").applyInArrow(meet, "u long, v long"))


def near_duplicate_components(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Per row of ``documents``: doc_id, fingerprint (long), component_id.

    component_id is the smallest doc_id that can be reached over texts whose
    fingerprints differ in at most ``max_distance`` bits, itself included. Texts
    without words have fingerprint 0 and are linked like any other. A row with
    a null doc_id keeps it and never names a component that has another id;
    rows that share a doc_id get one row each.
    """
    work_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).checkpoint()
    roots = connected_components(near_fingerprints(smallest.select("fingerprint"), max_distance))
    linked = smallest.join(roots, smallest.fingerprint == roots.node).select("fingerprint", "low", "root")
    lowest = linked.groupBy("root").agg(F.min("low").alias("component_id"))
    renamed = linked.join(lowest, "root").select("fingerprint", "component_id")
    groups = (smallest.join(renamed, "fingerprint", "left")
              .select("fingerprint", F.coalesce("component_id", "low").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: of each component the one with the smallest doc_id.

    Rows that share a doc_id count as copies of one document, of which one
    stays. Rows without a doc_id can't be told apart and stay.
    """
    kept = (near_duplicate_components(documents, shingle_words, max_distance)
            .where("doc_id = component_id").select("doc_id").distinct())
    named = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*documents.columns).union(documents.where("doc_id is null"))
