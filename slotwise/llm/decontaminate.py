"""Find passages of evaluation sets in training documents by spaced-seed hashing.

A seed hashes the words at fixed positions of a short window and ignores the
others, so it still matches when an ignored word was replaced. The two masks
used here together hit every window of 13 words of which two were replaced; for
shorter items two more masks make up for the fewer places where a seed fits, and
items of fewer than eight words are found by a seed of all their words.
Seeds of documents that don't occur in the evaluation set are dropped at the
scan by a bit table of fixed size; the others are joined by hash, each with the
words around it, and kept if at least four fifths of 13 neighbouring words agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import ALPHANUMERIC, joined, parts, slices, small_batches, words

WINDOW = 13
AGREEMENT = 0.8
#: Word positions that a seed looks at.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: Shorter seeds, only for items of so many words.
SHORT_MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
SHORT_ITEMS = (8, WINDOW - 1)
#: Seeds of all words, each only for items of exactly that length.
WHOLE_MASKS = tuple(tuple(range(n)) for n in range(1, SHORT_ITEMS[0]))
ALL_MASKS = tuple(dict.fromkeys(MASKS + SHORT_MASKS + WHOLE_MASKS))
TABLE_BITS = 23


def _seeds(texts: list[bytes], masks: tuple):
    """For each mask: the hashes of its seeds, and where their windows start; and the words' hashes and bounds."""
    data, offsets = joined(texts)
    starts, _, hashes = words(data, ALPHANUMERIC)
    bounds = np.searchsorted(starts, offsets)
    found = []
    for mask in masks:
        factor = np.random.default_rng(mask).integers(1, 2**62, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        n = max(0, len(hashes) - mask[-1])
        seeds = np.zeros(n, np.uint64)
        for place in mask:
            seeds += hashes[place:place + n] * factor[place]
        seeds ^= seeds >> np.uint64(31)
        found.append(seeds)
    return found, hashes, bounds


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << TABLE_BITS) - 1)
    return seeds & low, seeds >> np.uint64(TABLE_BITS) & low


def _hits(texts: list[bytes], table: np.ndarray | None, masks: tuple):
    """Per seed in the table (or any of an item, without one): text, seed, words in the text, and the words around it."""
    found, hashes, bounds = _seeds(texts, masks)
    around = np.arange(1 - WINDOW, WINDOW)
    short = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    for mask, seeds in zip(masks, found):
        at = np.arange(len(seeds))
        if table is not None:
            for part, slot in zip(table, _slots(seeds)):
                slot = slot[at]
                at = at[part[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1]
        text = np.searchsorted(bounds, at, side="right") - 1
        whole = at + mask[-1] < bounds[text + 1]
        if table is None and mask not in MASKS:
            n_words = np.diff(bounds)[text]
            short_item = (mask in SHORT_MASKS) & (n_words >= SHORT_ITEMS[0]) & (n_words <= SHORT_ITEMS[1])
            whole &= short_item | (mask in WHOLE_MASKS) & (n_words == len(mask))
        at, text = at[whole], text[whole]
        place = at[:, None] + around
        inside = (place >= bounds[text][:, None]) & (place < bounds[text + 1][:, None])
        context = np.where(inside, short[np.clip(place, 0, max(len(short) - 1, 0))], 0).astype(np.uint32) if len(at) else np.empty((0, len(around)), np.uint32)
        yield text, seeds[at], np.diff(bounds)[text], context


def _seed_rows(table: np.ndarray | None, key: str, masks: tuple):
    def emit(batches):
        for batch in parts(batches):
            texts = [(t or "").lower().encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            ids = batch.column(key)
            for a, b in slices(texts):
                for text, seeds, length, context in _hits(texts[a:b], table, masks):
                    yield pa.RecordBatch.from_pydict({
                        key: ids.take(pa.array(text + a)), "seed": seeds.view(np.int64), "n_words": length.astype(np.int32),
                        "around": pa.ListArray.from_arrays(np.arange(0, context.size + 1, context.shape[1], dtype=np.int32),
                                                           context.ravel().view(np.int32))})
    return emit


def _most_agreeing() -> Column:
    """The most words that agree within one window around a joined seed."""
    same = F.zip_with("around", "item_around", lambda a, b: F.when((a == b) & (a != 0), 1).otherwise(0))
    bits = F.aggregate(same, F.lit(0), lambda before, bit: before * 2 + bit)
    window = (1 << WINDOW) - 1
    # as a lambda's variable the bits are worked out once, not for each window
    return F.transform(F.array(bits), lambda x: F.greatest(
        *(F.bit_count(x.bitwiseAND(window << i)) for i in range(WINDOW))))[0]


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold a passage of ``benchmark`` (item_id, text).

    One row for each document and item: doc_id, item_id, matched_words (the most
    words that agree within 13, or within the item if it is shorter) and
    item_words. Words are runs of letters and digits, compared without regard to
    case and punctuation. Items of fewer than eight words are found only whole
    and unchanged; many such findings are chance, so look at item_words. Null and
    empty texts match nothing. Rows without an id are left out.
    """
    seeds = (benchmark.select("item_id", "text").where("item_id is not null")
             .mapInArrow(_seed_rows(None, "item_id", ALL_MASKS), "item_id long, seed long, n_words int, around array<int>")
             .withColumnsRenamed({"n_words": "item_words", "around": "item_around"}).distinct())
    low = (1 << TABLE_BITS) - 1
    first = F.col("seed").bitwiseAND(low)
    # slots behind the table tell which lengths short items have
    slots = (seeds.select(F.explode(F.array(first, F.shiftrightunsigned("seed", TABLE_BITS).bitwiseAND(low) + (low + 1),
                                            F.when(F.col("item_words") < WINDOW, F.col("item_words") + (2 << TABLE_BITS)).otherwise(first)))
                          .alias("slot"))
             .distinct().toPandas()["slot"].to_numpy(np.int64))
    bits = np.zeros((2 << TABLE_BITS) + WINDOW, bool)
    bits[slots] = True
    bits, lengths = np.split(bits, [2 << TABLE_BITS])
    table = np.packbits(bits, bitorder="little").reshape(2, -1)
    masks = [m for m in ALL_MASKS if m in MASKS or m in SHORT_MASKS and lengths[SHORT_ITEMS[0]:].any()
             or m in WHOLE_MASKS and lengths[len(m)]]
    hits = small_batches(documents).select("doc_id", "text").where("doc_id is not null").mapInArrow(
        _seed_rows(table, "doc_id", masks), "doc_id long, seed long, n_words int, around array<int>")
    return (hits.drop("n_words").join(seeds, "seed")
            .select("doc_id", "item_id", "item_words", _most_agreeing().alias("matched_words"))
            .where(F.col("matched_words") >= F.ceil(F.least("item_words", F.lit(WINDOW)) * F.lit(AGREEMENT)))
            .groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words")))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, least_words: int = SHORT_ITEMS[0]) -> DataFrame:
    """The rows of ``documents`` that hold no passage of ``benchmark``; rows without an id stay.

    Items of fewer than ``least_words`` words are no reason to drop a document:
    ordinary phrases of that length occur everywhere.
    """
    leaks = find_leaks(documents, benchmark).where(F.col("item_words") >= least_words).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
