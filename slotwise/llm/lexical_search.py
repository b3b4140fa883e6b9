"""Ranked search by words: a set of query items against every document.

Scores are products of two dense matrices. Items are taken in tiles, each with
its own compact vocabulary; one matrix holds the weights of a tile's words and
the other how strongly a tile of documents is marked by them. All factors are
whole numbers, and a product covers so few words that its sums stay below
2**53, where float64 is exact; sums of products are 64-bit integers.

Words are maximal runs of ASCII letters and digits and of all characters beyond
ASCII; only A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.arrays import ALPHANUMERIC, joined, lookup, parts, slices, small_batches, words
from slotwise.session import new_run_dir

#: Words of items, with repeats between items, that are searched in one pass over the documents.
PASS_TERMS = 1_000_000
ITEM_TILE, DOCUMENT_TILE, WORD_TILE = 64, 1024, 4096
#: A document's mark for one word is below this.
MARK_LIMIT = 1_000_000
#: Groups in which an item's candidates are ranked before the last ranking.
SPREAD = 64


def _text_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word."""
    data, offsets = joined(texts)
    starts, _, hashes = words(data, ALPHANUMERIC)
    return np.searchsorted(offsets, starts, "right") - 1, hashes


def _lowered(column: pa.Array) -> list[bytes]:
    return [(t or "").encode().lower() for t in column.to_pylist()]


def _item_words(batches):
    """Every word of every item once."""
    for batch in parts(batches):
        texts = _lowered(batch.column("text"))
        for a, b in slices(texts):
            rows, hashes = _text_words(texts[a:b])
            pairs = np.unique(np.stack([rows.astype(np.uint64), hashes]), axis=1)
            yield pa.RecordBatch.from_pydict({"item_id": batch.column("item_id").take(pa.array(pairs[0].astype(np.int64) + a)),
                                              "word": pairs[1].view(np.int64)})


def _occurrences(vocabulary: np.ndarray):
    """For each document its number of words, and which words of the vocabulary it holds how often."""

    def count(batches):
        for batch in parts(batches):
            texts = _lowered(batch.column("text"))
            for a, b in slices(texts):
                rows, hashes = _text_words(texts[a:b])
                at, found = lookup(vocabulary, hashes)
                size = max(1, len(vocabulary))
                held, times = np.unique(rows[found] * size + at[found], return_counts=True)
                bounds = np.searchsorted(held, np.arange(b - a + 1) * size).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (held % size, times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(np.bincount(rows, minlength=b - a)), *lists],
                    ["doc_id", "n", "words", "times"])
    return count


class _Best:
    """The k best documents of each item seen so far; equal scores go to the smaller doc_id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.items = self.scores = self.ids = np.empty(0, np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of documents (rows) for the items from ``first`` on (columns)."""
        least = self.least[first:first + scores.shape[1]]
        if len(scores) > self.k:  # a tie with the k-th best stays, as its doc_id may be smaller
            least = np.maximum(least, np.partition(scores, -self.k, axis=0)[-self.k])
        rows, columns = np.nonzero(scores >= least)
        if not len(rows):
            return
        self.items = np.concatenate([self.items, columns + first])
        self.scores = np.concatenate([self.scores, scores[rows, columns]])
        self.ids = np.concatenate([self.ids, ids[rows]])
        if len(self.items) > 4 * self.k * len(self.least):
            self.cut()

    def cut(self) -> None:
        order = np.lexsort([self.ids, -self.scores, self.items])
        items = self.items[order]
        place = np.arange(len(items)) - np.searchsorted(items, items)
        order, place = order[place < self.k], place[place < self.k]
        self.items, self.scores, self.ids = self.items[order], self.scores[order], self.ids[order]
        last = place == self.k - 1
        self.least[self.items[last]] = np.maximum(self.scores[last], 1)


def _tiles(item: np.ndarray, word: np.ndarray, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First item, compact vocabulary and weight matrix (words by items) of each tile of items."""
    width = max(1, min(WORD_TILE, 2**53 // (MARK_LIMIT * max(1, int(weights.max(initial=0))))))
    for first in range(0, int(item.max(initial=-1)) + 1, ITEM_TILE):
        own = (item >= first) & (item < first + ITEM_TILE)
        vocabulary, rows = np.unique(word[own], return_inverse=True)
        for start in range(0, len(vocabulary), width):
            part = (rows >= start) & (rows < start + width)
            matrix = np.zeros((min(width, len(vocabulary) - start), min(ITEM_TILE, int(item.max()) + 1 - first)))
            matrix[rows[part] - start, item[own][part] - first] = weights[word[own][part]]
            yield first, vocabulary[start:start + width], matrix


def _score(names: np.ndarray, item: np.ndarray, word: np.ndarray, weights: np.ndarray, documents: int, total: int, k: int):
    """Best documents of each item within one task. ``item`` and ``word`` pair items' numbers with words' numbers."""

    def score(batches):
        best, column = _Best(len(names), k), np.full(len(weights), -1, np.int32)
        for batch in parts(batches):
            for a in range(0, batch.num_rows, DOCUMENT_TILE):
                tile = batch.slice(a, DOCUMENT_TILE)
                ids, n = (tile.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
                held, times = (tile.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("words", "times"))
                rows = np.repeat(np.arange(len(ids)), pa.compute.list_value_length(tile.column("words")).to_numpy(zero_copy_only=False))
                length = 50 + 50 * n * documents // total
                marks = 1_000_000_000 * times // (1000 * times + 20 * length[rows])
                sums, current = None, 0
                for first, vocabulary, matrix in _tiles(item, word, weights):
                    if sums is not None and first != current:
                        best.add(current, sums, ids)
                        sums = None
                    column[vocabulary] = np.arange(len(vocabulary))
                    inside = column[held] >= 0
                    dense = np.zeros((len(ids), len(vocabulary)))
                    dense[rows[inside], column[held[inside]]] = marks[inside]
                    column[vocabulary] = -1
                    product = (dense @ matrix).astype(np.int64)
                    sums, current = product if sums is None else sums + product, first
                if sums is not None:
                    best.add(current, sums, ids)
        best.cut()
        yield pa.RecordBatch.from_pydict({"item_id": names[best.items], "doc_id": best.ids, "score": best.scores})
    return score


def _search_pass(documents: DataFrame, pairs: pa.Table, folder: str, k: int) -> DataFrame:
    """Candidates of the items in ``pairs`` (item_id, word): the k best of each task."""
    names, item = np.unique(pairs.column("item_id").to_numpy(), return_inverse=True)
    vocabulary, word = np.unique(pairs.column("word").to_numpy().view(np.uint64), return_inverse=True)
    (small_batches(documents).mapInArrow(_occurrences(vocabulary), "doc_id long, n long, words array<int>, times array<int>")
     .write.parquet(folder))
    found = documents.sparkSession.read.parquet(folder)
    size = found.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    held = found.select(F.explode("words").alias("word")).groupBy("word").count().toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[held.column("word").to_numpy()] = held.column("count").to_numpy()
    weights = np.floor(1000 * np.log((2 * size.documents + 2) / (2 * frequency + 1))).astype(np.int64)
    return (found.where("size(words) > 0")
            .mapInArrow(_score(names, item, word, weights, size.documents, max(1, size.total), k), "item_id long, doc_id long, score long"))


def search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank (from 1), doc_id, score (above 0).

    A word's weight falls with the number of documents that hold it. Repeats of
    a word in a document count less and less, and longer documents less than
    short ones. Equal scores are ranked by doc_id. Items are compared with all
    documents in passes of about ``PASS_TERMS`` words; what a pass sends to the
    tasks is bounded by that number, not by the number of items.

    Rows without an id are left out. Items that share an id are one item with
    the words of all; documents that share an id are ranked one by one. Null and
    empty texts hold no words, so they find nothing and are never found.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "search")
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    (items.select("item_id", "text").where("item_id is not null").mapInArrow(_item_words, "item_id long, word long")
     .distinct().write.parquet(f"{folder}/items"))
    pairs = spark.read.parquet(f"{folder}/items")
    passes = -(-max(1, pairs.count()) // PASS_TERMS)
    found = None
    for number in range(passes):
        own = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        candidates = _search_pass(documents, own, f"{folder}/{number}", k)
        found = candidates if found is None else found.union(candidates)
    best_first = [F.desc("score"), F.asc("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))
    in_group, in_all = Window.partitionBy("item_id", group).orderBy(*best_first), Window.partitionBy("item_id").orderBy(*best_first)
    return (found.withColumn("rank", F.row_number().over(in_group)).where(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(in_all)).where(F.col("rank") <= k)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
