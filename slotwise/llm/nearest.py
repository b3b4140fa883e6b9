"""Approximate nearest neighbours by multiprobe p-stable hashing.

A vector's bucket in a table is its position on a few random lines, cut into
cells. A query visits its own bucket and then neighbouring ones, in the order
in which they are estimated to hold a near vector: by how far it is from the
cells' borders. Candidates of all tables are ranked by their exact inner product.

The largest inner product is turned into the smallest distance by one more
dimension that fills every indexed vector up to the greatest length. Vectors are
indexed in bands of similar length, each filled up to its own greatest length;
otherwise a single very long vector would press all others into a few buckets.
Equal vectors are indexed once with their smallest ids, so that copies neither
fill a bucket nor crowd out each other. Groups of buckets that hold many vectors
or are visited by many queries are split over several tasks, and queries whose
buckets hold too few vectors are compared with all. Inner products are taken a
block at a time, so that a task's memory doesn't grow with its fullest bucket.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.arrays import parts as small_parts
from slotwise.session import new_run_dir

#: Lengths within a band differ by up to this factor; the last band also takes all shorter vectors.
BAND, BANDS = 1.5, 32
#: Queries that are compared with all vectors at a time.
EXACT_QUERIES = 4_096
#: Cells away from a query's own, per line, that a probe may lie.
REACH = 2
#: Vectors and queries in a group of buckets. Every query goes to most groups, so a
#: large index has larger groups, not more; a small one is dealt to ``FEW_PARTS`` for the sake of more tasks.
ROWS_PER_PART, QUERIES_PER_PART = 80_000, 50_000
FEW_PARTS, ROWS_PER_FEW = 16, 20_000
#: Inner products that a task holds at a time, and vectors that a query is compared with at a time.
BLOCK, BLOCK_VECTORS = 1 << 20, 4_096


def _places(vectors: np.ndarray, extra: np.ndarray, table: int, lines: int, width: float) -> np.ndarray:
    """Positions on the table's lines, in cells."""
    random = np.random.default_rng([table, vectors.shape[1]])
    directions, shift = random.normal(size=(vectors.shape[1] + 1, lines)), random.uniform(0, 1, lines)
    return (vectors @ directions[:-1] + extra[:, None] * directions[-1]) / width + shift


def _codes(cells: np.ndarray) -> np.ndarray:
    """One number for the cell on each line."""
    return ((cells.astype(np.int64) & 0xFFF) << (12 * np.arange(cells.shape[-1]))).sum(-1)


def _part(codes: np.ndarray, table: int, parts: int) -> np.ndarray:
    mixed = (codes.astype(np.uint64) + np.uint64(table + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def _probes(places: np.ndarray, count: int) -> np.ndarray:
    """Codes of the ``count`` buckets most likely to hold a near vector, likeliest first."""
    cells = np.floor(places)
    within = places - cells
    steps = np.array(list(product(range(-REACH, REACH + 1), repeat=places.shape[1])))
    cost = np.zeros((len(places), len(steps)))
    for line in range(places.shape[1]):
        step, at = steps[:, line], within[:, line, None]
        cost += np.where(step > 0, step - at, np.where(step < 0, at - step - 1, 0)) ** 2
    order = np.argsort(cost, axis=1, kind="stable")[:, :count]
    return _codes(cells[:, None, :] + steps[order])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks]).astype(np.float64).reshape(len(column), -1)


def _band(lengths: np.ndarray, longest: float) -> np.ndarray:
    return np.clip(np.floor(np.log(longest / lengths) / np.log(BAND)), 0, BANDS - 1).astype(np.int64)


def _keep_best(best: np.ndarray, names: np.ndarray, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Enter new ``scores`` (a row for each of ``who``, a column for each of ``ids``) into the highest so far.

    Equal scores go to the smaller id.
    """
    count = best.shape[1]
    close = scores >= best[who, -1:]
    many = np.flatnonzero(close.sum(1) > 2 * count)
    if len(many):
        close[many] = scores[many] >= np.partition(scores[many], -count, axis=1)[:, -count, None]
    row, column = np.nonzero(close)
    changed, row = np.unique(row, return_inverse=True)
    old = who[changed]
    rows = np.concatenate([np.repeat(np.arange(len(old)), count), row])
    values = np.concatenate([best[old].ravel(), scores[changed[row], column]])
    labels = np.concatenate([names[old].ravel(), ids[column]])
    order = np.lexsort((labels, -values, rows))
    first = order[np.searchsorted(rows[order], np.arange(len(old)))[:, None] + np.arange(count)]
    best[old], names[old] = values[first], labels[first]


def _search(best: np.ndarray, names: np.ndarray, who: np.ndarray, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
    """Compare the ``queries`` numbered ``who`` with all ``vectors``, block by block."""
    for start in range(0, len(vectors), BLOCK_VECTORS):
        own, own_ids = vectors[start:start + BLOCK_VECTORS], ids[start:start + BLOCK_VECTORS]
        step = max(1, BLOCK // len(own))
        for some in (who[at:at + step] for at in range(0, len(who), step)):
            _keep_best(best, names, some, queries[some] @ own.T, own_ids)


def _compare_with_all(vectors: DataFrame, asked: DataFrame, k: int, folder: str) -> DataFrame:
    """The k + 1 nearest ``vectors`` of each query in every task, by comparing all, some queries at a time."""
    asked.write.parquet(folder)
    saved, found = asked.sparkSession.read.parquet(folder), None
    blocks = -(-saved.count() // EXACT_QUERIES)
    for number in range(blocks):
        block = saved.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        ids, wanted = block.column("vec_id").to_numpy(), [np.array(v, np.float64) for v in block.column("embedding").to_pylist()]

        def compare(batches, ids=ids, wanted=wanted):
            best = {}
            for batch in batches:
                sizes = pa.compute.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
                for size in np.unique(sizes):
                    who = [i for i, v in enumerate(wanted) if len(v) == size]
                    if who:
                        own = batch.filter(pa.array(sizes == size))
                        if size not in best:
                            best[size] = (who, np.array([wanted[i] for i in who]), np.full((len(who), k + 1), -np.inf),
                                          np.full((len(who), k + 1), -1))
                        _, queries, scores, names = best[size]
                        _search(scores, names, np.arange(len(who)), queries, _matrix(own.column("embedding")), own.column("vec_id").to_numpy())
            for who, _, scores, names in best.values():
                found = scores > -np.inf
                yield pa.RecordBatch.from_pydict({"query_id": np.repeat(ids[who], found.sum(1)), "vec_id": names[found],
                                                  "score": scores[found]})

        near = vectors.select("vec_id", "embedding").mapInArrow(compare, "query_id long, vec_id long, score double")
        found = near if found is None else found.union(near)
    return found


def neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 20, tables: int = 2, lines: int = 4,
               width: float = 1.0, probes: int = 300) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``embeddings``, both (vec_id, embedding).

    Nearness is the inner product; the row with the query's own id is no
    candidate. Returns query_id, rank (from 1), vec_id, score, ties to the
    smaller vec_id. Vectors that are null, zero or hold null or non-finite
    components take no part, and only vectors of the same length are compared.
    ``width`` is measured in the greatest length of a band. More ``probes`` find
    more of the true neighbours and compare more candidates. Of rows that share
    an id, each is a candidate.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("embedding").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.where(usable & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>"))
    asked = queries.where(usable & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>"))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (rows.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
                .groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.array_sort(F.collect_list("vec_id")).alias("ids")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = rows.agg(F.count("*"), F.max(norm)).first()
    if not count:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    band = F.least(F.greatest(F.floor(F.log(F.lit(longest) / norm) / float(np.log(BAND))), F.lit(0)), F.lit(BANDS - 1))
    bands = [b for b, in rows.select(band).distinct().collect()]
    bands = sorted({min(max(b + near, 0), BANDS - 1) for b in bands for near in (-1, 0, 1)})  # logarithms may round apart
    parts = max(1, min(FEW_PARTS, count * tables // ROWS_PER_FEW), count * tables // ROWS_PER_PART)

    def index(batches):
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                vectors = _matrix(own.column("embedding"))
                lengths = np.linalg.norm(vectors, axis=1)
                own_band = _band(lengths, longest)
                vectors *= (BAND ** own_band / longest)[:, None]
                extra = np.sqrt(np.maximum(1 - (vectors ** 2).sum(1), 0))
                for table in range(tables):
                    codes = _codes(np.floor(_places(vectors, extra, table, lines, width)))
                    yield pa.RecordBatch.from_pydict({
                        "part": _part(codes, table, parts), "size": np.full(len(codes), size, np.int32),
                        "place": (table + tables * own_band).astype(np.int32), "code": codes,
                        "vec_id": own.column("vec_id"), "embedding": own.column("embedding")})

    def probe(batches):
        for batch in small_parts(batches):
            sizes = pa.compute.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                vectors = _matrix(own.column("embedding"))
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                for table in range(tables):
                    codes = _probes(_places(vectors, np.zeros(len(vectors)), table, lines, width), probes)
                    where = _part(codes, table, parts)
                    for part in np.unique(where):
                        here = where == part
                        who = np.flatnonzero(here.any(1))
                        yield pa.RecordBatch.from_pydict({
                            "part": np.full(len(who), part), "size": np.full(len(who), size, np.int32),
                            "table": np.full(len(who), table, np.int32), "codes": pa.array([codes[i][here[i]] for i in who], pa.list_(pa.int64())),
                            "query_id": own.column("vec_id").take(pa.array(who)), "query": own.column("embedding").take(pa.array(who))})

    def rank(indexed: pa.Table, asked: pa.Table) -> pa.Table:
        """The k + 1 nearest indexed vectors of each query in one part, bucket by bucket."""
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(indexed) or not len(asked):
            return empty
        codes, ids = indexed.column("code").to_numpy(), indexed.column("vec_id").to_numpy()
        vectors, wanted = _matrix(indexed.column("embedding")), _matrix(asked.column("query"))
        order = np.argsort(codes, kind="stable")
        buckets, start = np.unique(codes[order], return_index=True)
        visits = asked.column("codes").combine_chunks()
        seen = visits.flatten().to_numpy()
        who = np.repeat(np.arange(len(asked)), np.diff(visits.offsets.to_numpy()))
        by_code = np.argsort(seen, kind="stable")
        seen, who = seen[by_code], who[by_code]
        best, best_ids = np.full((len(asked), k + 1), -np.inf), np.full((len(asked), k + 1), -1)
        for code, members in zip(buckets, np.split(order, start[1:])):
            visitors = who[slice(*np.searchsorted(seen, [code, code + 1]))]
            if len(visitors):
                _search(best, best_ids, visitors, wanted, vectors[members], ids[members])
        found = best > -np.inf
        return pa.table({"query_id": np.repeat(asked.column("query_id").to_numpy(), found.sum(1)),
                         "vec_id": best_ids[found], "score": best[found]})

    keys, folder = ["part", "size", "place"], new_run_dir(queries.sparkSession, "nearest")
    shares = max(1, -(-asked.count() // QUERIES_PER_PART))
    indexed = distinct.select("vec_id", "embedding").mapInArrow(
        index, "part long, size int, place int, code long, vec_id long, embedding array<double>")
    # large groups are dealt to several tasks, and their queries go to each of them; so do many queries, and the vectors
    groups = indexed.groupBy(*keys).count().select(*keys, F.ceil(F.col("count") / (2 * ROWS_PER_PART)).cast("int").alias("slices"))
    groups.write.parquet(f"{folder}/groups")
    groups = queries.sparkSession.read.parquet(f"{folder}/groups")
    visits = (asked.mapInArrow(probe, "part long, size int, table int, codes array<long>, query_id long, query array<double>")
              .withColumn("place", F.explode(F.array(*[F.col("table") + int(tables * b) for b in bands]))).drop("table")
              .join(groups, keys).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
              .withColumn("share", F.pmod(F.xxhash64("query_id"), F.lit(shares)).cast("int")))
    dealt = (indexed.join(groups, keys).withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices").cast("int")).drop("slices")
             .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))
    near = (dealt.groupBy(*keys, "slice", "share").cogroup(visits.groupBy(*keys, "slice", "share"))
            .applyInArrow(rank, "query_id long, vec_id long, score double"))

    def ranked(near: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        merged = (near.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1).drop("rank"))
        return (merged.join(distinct.select("vec_id", "ids"), "vec_id")
                .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    ranked(near).write.parquet(f"{folder}/found")
    found = queries.sparkSession.read.parquet(f"{folder}/found")
    there = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("there"))
    short = (asked.withColumn("size", F.size("embedding")).join(there, "size")
             .join(found.groupBy("query_id").agg(F.count("*").alias("n")), F.col("vec_id") == F.col("query_id"), "left")
             .where(F.coalesce("n", F.lit(0)) < F.least(F.lit(k), "there")).select("vec_id", "embedding").dropDuplicates(["vec_id"]))
    exact = _compare_with_all(distinct, short, k, f"{folder}/short")
    if exact is None:
        return found
    searched = queries.sparkSession.read.parquet(f"{folder}/short").select(F.col("vec_id").alias("query_id"))
    return found.join(searched, "query_id", "left_anti").select("query_id", "rank", "vec_id", "score").union(ranked(exact))
