"""Text probabilities from a hierarchical Pitman-Yor language model.

Each word is a customer in the restaurant of its context, the word before it.
The first customer at a table orders its dish from the parent restaurant, which
all contexts share and which gets its own new dishes from a uniform choice of
the known words and one unknown. So a word is likely if it is common after this
context, and otherwise as likely as it is anywhere.

Seatings are sampled by Gibbs: all customers of one dish in a restaurant are
seated anew, given the others' seats. They sit down in batches that grow with
their number, and all dishes of a level move at once, so that a sweep costs
array operations over dishes, not steps over customers. Predictive
probabilities are averaged over the seatings of several chains.

Contexts are hashed to 16,384 restaurants, so rare words may share
one. Everything that grows with the corpus stays in Spark: blocks of documents
send their distinct pairs of context and word to buckets by word, and get back
what was counted and sampled there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import NOT_SPACE, joined, slices, sums_between, words
from slotwise.session import new_run_dir

CONTEXT_BITS = 14
STRENGTH = 1.0
#: Discounts of the shared parent and of the contexts' restaurants.
PARENT_DISCOUNT, DISCOUNT = 0.7, 0.85
CHAINS, SWEEPS = 4, 5
#: Bytes of text whose distinct pairs are counted together, and documents for each bucket of words.
BLOCK_BYTES = 1 << 24
DOCUMENTS_PER_BUCKET = 4_000
#: Stands for the end of a text, which is a token too, and is the context of the next text's first word.
END = np.uint64(0x51D7_1E5A_93C2_0B64)


def _context(hashes: np.ndarray) -> np.ndarray:
    """Restaurant of the words that follow each word."""
    return (hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - CONTEXT_BITS)).astype(np.uint16)


def _planes(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all second ones and so on, which compresses far better."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _numbers(data: bytes, kind: str) -> np.ndarray:
    """Numbers that ``_planes`` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _seat(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take when they are seated anew.

    ``opening`` is the weight of a new table with the dish. The first customers
    choose one after another, later ones in batches of a quarter of those
    seated, for which the chance of a new table is held at its middle.
    """
    tables, seated = np.minimum(customers, 1).astype(np.int64), 1
    while (active := np.flatnonzero(customers > seated)).size:
        size = max(1, seated // 4)
        batch = np.minimum(size, customers[active] - seated)
        taken = np.maximum(seated + (batch - 1) / 2 - discount * tables[active], 1e-9)
        tables[active] += random.binomial(batch, opening[active] / (taken + opening[active]))
        seated += size
    return tables


def _blocks(buckets: int):
    """Texts as numbers of (context, word) pairs, with each block's distinct pairs and their uses in training texts.

    A pair is packed as 51 bits of the word's hash and 13 of its context; pairs
    are numbered in the order of their bucket and packed value.
    """

    def make(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [(t or b"").lower() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            held_out = np.array(batch.column("held_out").to_pylist(), bool)
            for a, b in slices(texts, BLOCK_BYTES):
                data, offsets = joined(texts[a:b])
                starts, _, hashes = words(data, NOT_SPACE)
                bounds = np.searchsorted(starts, offsets)
                hashes = np.insert(hashes, bounds[1:], END)
                bounds = bounds + np.arange(len(bounds))
                before = _context(np.concatenate([[END], hashes[:-1]]))
                pairs = (hashes >> np.uint64(CONTEXT_BITS) << np.uint64(CONTEXT_BITS)) | before
                bucket = ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((pairs, bucket))
                new = np.ones(len(order), bool)
                new[1:] = pairs[order[1:]] != pairs[order[:-1]]
                which = np.empty(len(order), np.int32)
                which[order] = np.cumsum(new) - 1
                distinct, at = pairs[order][new], bucket[order][new]
                uses = np.bincount(which[np.repeat(~held_out[a:b], np.diff(bounds))], minlength=len(distinct)).astype("<u4")
                cuts = np.searchsorted(at, np.arange(buckets + 1))
                parts = [(k, slice(cuts[k], cuts[k + 1])) for k in np.flatnonzero(np.diff(cuts))]
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "doc_ids": pa.array([batch.column("doc_id").slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                    "held_out": pa.array([held_out[a:b]], pa.list_(pa.bool_())), "bounds": pa.array([bounds], pa.list_(pa.int64())),
                    "tokens": pa.array([_planes(which)], pa.binary()),
                    "contexts": pa.array([_planes((distinct & np.uint64((1 << CONTEXT_BITS) - 1)).astype("<u2"))], pa.binary()),
                    "sent": pa.array([[{"bucket": int(k), "pairs": _planes(np.diff(distinct[s], prepend=np.uint64(0))), "uses": _planes(uses[s])} for k, s in parts]],
                                     pa.list_(pa.struct({"bucket": pa.int64(), "pairs": pa.binary(), "uses": pa.binary()})))})
                number += 1

    return make


def _count_and_seat(buckets: int):
    """Count the pairs that all blocks sent to one bucket, sample their seating, and answer each block.

    Restaurants' totals over all buckets are taken as this bucket's times the
    number of buckets: words are dealt to buckets by a hash. The exact totals
    are added up from the answers, for the probabilities.
    """

    def work(sent: pa.Table) -> pa.Table:
        received = [np.cumsum(_numbers(p, "<u8"), dtype=np.uint64) for p in sent.column("pairs").to_pylist()]
        uses = np.concatenate([_numbers(u, "<u4") for u in sent.column("uses").to_pylist()])
        pairs, which = np.unique(np.concatenate(received), return_inverse=True)
        count = np.bincount(which, uses, len(pairs)).astype(np.int64)
        names, word = np.unique(pairs >> np.uint64(CONTEXT_BITS), return_inverse=True)
        context = (pairs & np.uint64((1 << CONTEXT_BITS) - 1)).astype(np.int64)
        total = np.bincount(word, count, len(names)).astype(np.int64)
        known = max((total > 0).sum() * buckets, 1)
        own, common = np.zeros(len(pairs)), np.zeros(len(names))
        context_tables, common_customers, common_tables = np.zeros(1 << CONTEXT_BITS), 0.0, 0.0
        for chain in range(CHAINS):
            random = np.random.default_rng([chain, len(pairs)])
            tables = np.minimum(count, 1)
            customers = np.bincount(word, tables, len(names)).astype(np.int64)
            shared = np.minimum(customers, 1)
            for _ in range(SWEEPS):
                free = STRENGTH + PARENT_DISCOUNT * shared.sum() * buckets
                chance = (customers - PARENT_DISCOUNT * shared + free / known) / (STRENGTH + customers.sum() * buckets)
                opened = STRENGTH + DISCOUNT * np.bincount(context, tables, 1 << CONTEXT_BITS) * buckets
                tables = _seat(count, opened[context] * chance[word], DISCOUNT, random)
                customers = np.bincount(word, tables, len(names)).astype(np.int64)
                shared = _seat(customers, np.full(len(names), free / known), PARENT_DISCOUNT, random)
            own += (count - DISCOUNT * tables) / CHAINS
            common += (customers - PARENT_DISCOUNT * shared) / CHAINS
            context_tables += np.bincount(context, tables, 1 << CONTEXT_BITS) / CHAINS
            common_customers += customers.sum() / CHAINS
            common_tables += shared.sum() / CHAINS
        answers, at = [], 0
        for block, mine in zip(sent.column("block").to_pylist(), received):
            here = which[at:at + len(mine)]
            at += len(mine)
            first = np.ones(len(here), bool)
            first[1:] = word[here[1:]] != word[here[:-1]]
            asked = word[here[first]]
            answers.append({"block": block, "own": _planes(own[here].astype("<f4")), "first": first.tobytes(),
                            "uses": _planes(total[asked]), "common": _planes(common[asked].astype("<f4"))})
        customers = np.bincount(context, count, 1 << CONTEXT_BITS)
        answers[0]["totals"] = {"known": int((total > 0).sum()), "customers": float(common_customers), "tables": float(common_tables),
                                "contexts": [{"seated": a, "opened": b} for a, b in zip(customers.tolist(), context_tables.tolist())]}
        columns = {c: [a.get(c) for a in answers] for c in ("block", "own", "first", "uses", "common", "totals")}
        return pa.table({"bucket": pa.array([sent.column("bucket")[0].as_py()] * len(answers), pa.int64()),
                         **{c: pa.array(v, ANSWER.field(c).type) for c, v in columns.items()}})

    return work


ANSWER = pa.schema({
    "block": pa.int64(), "own": pa.binary(), "first": pa.binary(), "uses": pa.binary(), "common": pa.binary(),
    "totals": pa.struct({"known": pa.int64(), "customers": pa.float64(), "tables": pa.float64(),
                         "contexts": pa.list_(pa.struct({"seated": pa.float64(), "opened": pa.float64()}))})})


def score(documents: DataFrame) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text, held_out) by a model of the texts not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by word frequency with one added
    to each count), score (log10 probability by the model) and perplexity (per
    token). A to Z are lower-cased; tokens are separated by ASCII white space,
    and the end of a text is one more. A null text is empty, and a null held_out
    counts as false. Without training texts all words are unknown.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "language-model")
    buckets = 16 + documents.count() // DOCUMENTS_PER_BUCKET
    (documents.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
     .mapInArrow(_blocks(buckets), """block long, doc_ids array<long>, held_out array<boolean>, bounds array<long>, tokens binary,
                 contexts binary, sent array<struct<bucket: long, pairs: binary, uses: binary>>""")
     .write.option("compression", "zstd").parquet(f"{folder}/blocks"))
    (spark.read.parquet(f"{folder}/blocks").select("block", F.inline("sent")).groupBy("bucket")
     .applyInArrow(_count_and_seat(buckets), """bucket long, block long, own binary, first binary, uses binary, common binary,
                   totals struct<known: long, customers: double, tables: double, contexts: array<struct<seated: double, opened: double>>>""")
     .write.option("compression", "zstd").parquet(f"{folder}/answers"))
    answers = spark.read.parquet(f"{folder}/answers")
    totals = answers.where("totals is not null").select("totals.*")
    kinds, customers, tables = totals.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("known", "customers", "tables"))).first()
    contexts = (totals.select(F.posexplode("contexts").alias("context", "n")).groupBy("context")
                .agg(F.sum("n.seated").alias("seated"), F.sum("n.opened").alias("opened")).orderBy("context").toPandas())
    seated, opened = contexts["seated"].to_numpy(float), contexts["opened"].to_numpy(float)
    total = int(seated.sum())

    def add_up(block: pa.Table, answered: pa.Table) -> pa.Table:
        """Sums over the tokens of each document of one block."""
        answered = answered.sort_by("bucket")
        own, first, uses, common = (np.concatenate([_numbers(x, kind) for x in answered.column(c).to_pylist()])
                                    for c, kind in (("own", "<f4"), ("first", "?"), ("uses", "<i8"), ("common", "<f4")))
        pair, context = (_numbers(block.column(c)[0].as_py(), kind) for c, kind in (("tokens", "<i4"), ("contexts", "<u2")))
        word = np.cumsum(first) - 1
        anywhere = (common + (STRENGTH + PARENT_DISCOUNT * tables) / (kinds + 1)) / (STRENGTH + customers)
        chance = (own + (STRENGTH + DISCOUNT * opened[context]) * anywhere[word]) / (STRENGTH + seated[context])
        bounds, n = np.array(block.column("bounds")[0].as_py()), uses[word[pair]]
        n_tokens, score = np.diff(bounds), sums_between(np.log10(chance)[pair], bounds)
        return pa.table({
            "doc_id": pa.array(block.column("doc_ids")[0].as_py(), pa.int64()), "held_out": pa.array(block.column("held_out")[0].as_py(), pa.bool_()),
            "n_tokens": n_tokens, "n_known": sums_between((n > 0).astype(np.int64), bounds), "train_tokens": np.full(len(n_tokens), total),
            "base_score": sums_between(np.log10((n + 1) / (total + kinds + 1)), bounds), "score": score,
            "perplexity": 10 ** np.minimum(-score / n_tokens, 300)})

    blocks = spark.read.parquet(f"{folder}/blocks").select("block", "doc_ids", "held_out", "bounds", "tokens", "contexts")
    return (blocks.groupBy("block").cogroup(answers.drop("totals").groupBy("block"))
            .applyInArrow(add_up, """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
                          base_score double, score double, perplexity double"""))
