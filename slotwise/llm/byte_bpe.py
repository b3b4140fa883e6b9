"""Byte-level BPE encoding and decoding with published merge ranks.

Long texts don't wait in one task: they are cut into overlapping chunks that
are pre-tokenised side by side. How a text splits into pre-tokens depends only
on what follows a position, so once two neighbouring chunks share a boundary in
their overlap they agree from there on. The text is cut at these boundaries and
the pieces are encoded on their own, with the same ids as the whole text.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.arrays import parts, small_batches

#: How texts are split before merging, for the rank files of this vocabulary family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 16, 1 << 10


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """Contents of a rank file, from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path if "://" in path else f"file://{path}").first()["content"])


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if rank}


@lru_cache(maxsize=2)
def _encoding(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(content), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(content: bytes) -> list[bytes]:
    """The bytes of each id."""
    ranks = _ranks(content)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _encode_with(content: bytes, keep: list[str]):
    def encode(batches):
        encoding = _encoding(content)
        for batch in parts(batches):
            ids = [encoding.encode_ordinary(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in keep}, "ids": pa.array(ids, pa.list_(pa.int32()))})
    return encode


def _boundaries(batches):
    """Pre-token boundaries of each chunk, as positions in its text, within its first and last overlap.

    A boundary after white space is left out: how a run of spaces splits can
    depend on what follows, and a piece must encode alike without it.
    """
    for batch in batches:
        heads, tails = [], []
        for text, start in zip(batch.column("chunk").to_pylist(), batch.column("start").to_pylist()):
            cuts = [m.start() for m in regex.finditer(SPLIT_PATTERN, text) if m.start() and not text[m.start() - 1].isspace()]
            heads.append([start + c for c in cuts if c < OVERLAP])
            tails.append([start + c for c in cuts if c >= CHUNK])
        positions = pa.list_(pa.int64())
        yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in ("row", "doc_id", "start", "chunk")},
                                          "head": pa.array(heads, positions), "tail": pa.array(tails, positions)})


def _encode_long(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Ids of texts longer than a chunk."""
    rows = documents.withColumn("row", F.monotonically_increasing_id())
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.length("text").cast("long") - 1, F.lit(CHUNK).cast("long")))
    chunks = (rows.select("row", "doc_id", "text", start.alias("start"))
              .select("row", "doc_id", "start", F.substr("text", (F.col("start") + 1).cast("int"), F.lit(CHUNK + OVERLAP)).alias("chunk"))
              .repartition("row", "start")
              .mapInArrow(_boundaries, "row long, doc_id long, start long, chunk string, head array<long>, tail array<long>"))
    order = Window.partitionBy("row").orderBy("start")
    cuts = (chunks.withColumn("cut", F.when(F.col("start") == 0, F.lit(0).cast("long")).otherwise(
                F.array_min(F.array_intersect("head", F.lag("tail").over(order)))))
            .withColumn("stuck", F.max(F.col("cut").isNull()).over(Window.partitionBy("row")))
            .withColumn("next", F.lead("cut").over(order)))
    first = F.col("cut") - F.col("start")
    piece = F.substr("chunk", (first + 1).cast("int"),
                     F.coalesce(F.col("next") - F.col("cut"), F.length("chunk").cast("long")).cast("int"))
    pieces = (cuts.where("not stuck").select("row", "doc_id", "start", piece.alias("text"))
              .mapInArrow(_encode_with(ranks, ["row", "doc_id", "start"]), "row long, doc_id long, start long, ids array<int>"))
    together = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("start", "ids"))), lambda x: x["ids"]))
    stitched = pieces.groupBy("row", "doc_id").agg(together.alias("ids")).select("doc_id", "ids")
    # a run without any boundary in an overlap, such as a long number, is encoded whole
    stuck = cuts.where("stuck and start = 0").select("row")
    whole = rows.join(stuck, "row", "left_semi").select("doc_id", "text")
    return stitched.union(whole.mapInArrow(_encode_with(ranks, ["doc_id"]), "doc_id long, ids array<int>"))


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of each row's text: (doc_id, ids). A null or empty text has none; every row gives one row."""
    rows = small_batches(documents).select("doc_id", "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > CHUNK
    short = rows.where(~long).mapInArrow(_encode_with(ranks, ["doc_id"]), "doc_id long, ids array<int>")
    return short.union(_encode_long(rows.where(long), ranks))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The bytes that the ids stand for: (doc_id, ids, data). They are UTF-8 if the ids came from ``encode``."""

    def join(batches):
        table = np.array(token_bytes(ranks), object)
        for batch in parts(batches):
            ids = batch.column("ids")
            data = [b"".join(table[x].tolist()) if len(x) else b"" for x in
                    (ids[i].values.to_numpy(zero_copy_only=False) for i in range(len(ids)))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": ids, "data": pa.array(data, pa.binary())})

    return encoded.select("doc_id", "ids").mapInArrow(join, "doc_id long, ids array<int>, data binary")
