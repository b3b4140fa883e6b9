"""Find leaked secrets: long random-looking strings, told from look-alikes by a random forest.

Every string that could be a key or a token is a candidate, and so is whatever
is assigned to a name such as ``password``, however short. Its length, how
usual its character transitions are, how much of it dictionary words cover, the
path around and behind it and the neighbouring words are the features by which
a forest, trained on labelled findings, removes false positives.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import joined, parts, slices, small_batches, words
from slotwise.session import new_run_dir

#: An equals sign belongs to a value only as padding at its end; before that it ends a name.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+(?:={1,2}(?![A-Za-z0-9_+/=-]))?")
#: Words that name a secret, and parts of a path that hold examples.
SECRET_WORDS = frozenset("token key apikey secret password passwd pwd credential credentials auth bearer private access".split())
EXAMPLE_WORDS = frozenset("test tests example examples sample samples doc docs fixture fixtures mock demo".split())
ASSIGNED = re.compile(r"[\w.-]*(?:token|key|secret|password|passwd|pwd)[\w.-]*[\"']?\s*(?::|=>?|:=)\s*[\"']?$", re.IGNORECASE)
ASSIGNMENT = re.compile(r"(?::=|=>?|:)[^\S\r\n]*")
#: What is assigned: all between quotes, or up to a space or a mark that ends a value.
VALUE = re.compile(r"""\"([^\"\r\n]+)\"|'([^'\r\n]+)'|([^\s\"'`,;&<>(){}\[\]=:][^\s\"'`,;&<>(){}\[\]]*(?<!\.))""")
#: Characters before and behind a value that are looked at.
NEAR = 40
FEATURES = ("length", "transitions", "entropy", "digits", "upper", "dictionary", "path", "example_path", "assigned", "secret_words")
LABELLED = 20_000
#: The most frequent words of the corpus that count as its dictionary.
DICTIONARY = 5_000
LOWER_CASE = np.zeros(256, bool)
LOWER_CASE[0x61:0x7B] = True
#: Least share of a letter's transitions that any transition has, so that rare ones stay comparable in a corpus of any size.
RARE = 1e-5


def _word_counts(batches):
    """Words of 3 to 15 letters in the texts, with their numbers in each slice of them."""
    for batch in parts(batches):
        texts = [t.lower().encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
        for a, b in slices(texts):
            data, _ = joined(texts[a:b])
            starts, ends, hashes = words(data, LOWER_CASE)
            usual = (ends - starts >= 3) & (ends - starts <= 15)
            _, first, counts = np.unique(hashes[usual], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": pa.array([data[s:e].decode() for s, e in zip(starts[usual][first], ends[usual][first])],
                                                               pa.string()), "n": counts.astype(np.int64)})


def usual_words(documents: DataFrame) -> tuple[frozenset[str], np.ndarray]:
    """The most frequent words of all texts, and log shares of each letter's transitions to the next in all their words.

    Words are counted by Spark. Only the dictionary, of a fixed size, and the
    pairs of letters come to the driver.
    """
    folder = new_run_dir(documents.sparkSession, "words")
    (small_batches(documents).select("text").where("text is not null").mapInArrow(_word_counts, "word string, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(folder))
    counts = documents.sparkSession.read.parquet(folder)
    top = counts.orderBy(F.desc("n"), "word").limit(DICTIONARY).collect()
    at = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    shares = np.zeros((128, 128))
    for pair, n in (counts.select("word", "n", at.alias("at")).groupBy(F.substr("word", F.col("at"), F.lit(2)).alias("pair"))
                    .agg(F.sum("n")).collect()):
        shares[ord(pair[0]), ord(pair[1])] = n
    totals = shares.sum(1, keepdims=True)
    shares = np.where(totals > 0, shares / np.maximum(totals, 1), 1 / 128)
    return frozenset(word for word, _ in top), np.log(np.maximum(shares, RARE))


def _covered(text: str, dictionary: frozenset[str]) -> float:
    """Share of the characters that dictionary words cover, longest first from the left."""
    at = covered = 0
    while at < len(text):
        size = next((n for n in range(min(15, len(text) - at), 2, -1) if text[at:at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / len(text)


def _spans(text: str) -> list[tuple[int, int]]:
    """Where candidates start and end, in their order."""
    spans = {m.span() for m in CANDIDATE.finditer(text)}
    starts = {a for a, _ in spans}
    for sign in ASSIGNMENT.finditer(text):
        if ASSIGNED.search(text[max(0, sign.end() - NEAR):sign.end()]) and (value := VALUE.match(text, sign.end())):
            span = value.span(value.lastindex)
            if span[0] not in starts:
                spans.add(span)
    return sorted(spans)


def _features(value: str, before: str, after: str, source: str, dictionary: frozenset[str], pairs: np.ndarray) -> list[float]:
    low = value.lower()
    codes = np.minimum(np.frombuffer(low.encode("utf-8", "replace"), np.uint8), 127)
    share = np.array(list(Counter(value).values())) / len(value)
    near = re.findall(r"[a-z]+", f"{before} {after}".lower())
    return [float(len(value)), float(pairs[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0, float(-(share * np.log2(share)).sum()),
            sum(map(str.isdigit, value)) / len(value), sum(map(str.isupper, value)) / len(value), _covered(low, dictionary),
            float(value.count("/") + before.endswith((".", "/", "\\")) + after.startswith((".", "/", "\\"))),
            float(not EXAMPLE_WORDS.isdisjoint(re.findall(r"[a-z]+", source.lower()))),
            float(bool(ASSIGNED.search(before))), float(len(SECRET_WORDS.intersection(near)))]


def candidates(documents: DataFrame) -> DataFrame:
    """Every possible secret in ``documents``: doc_id, start, value, features.

    Null and empty texts have none. ``source``, the path a text came from, is
    used if there is such a column. The candidates are saved in the shared work
    folder, so that labelling, learning and judging don't search the texts again.
    """
    dictionary, pairs = usual_words(documents)

    def find(batches):
        for batch in batches:
            rows = []
            for doc_id, text, source in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "source"))):
                for start, end in _spans(text or ""):
                    value, before, after = text[start:end], text[max(0, start - NEAR):start], text[end:end + NEAR]
                    rows.append((doc_id, start, value, _features(value, before, after, source or "", dictionary, pairs)))
            ids, starts, values, features = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                                              "value": pa.array(values, pa.string()), "features": pa.array(features, pa.list_(pa.float64()))})

    source = F.col("source").cast("string") if "source" in documents.columns else F.lit(None).cast("string")
    folder = new_run_dir(documents.sparkSession, "candidates")
    (small_batches(documents).select("doc_id", "text", source.alias("source"))
     .mapInArrow(find, "doc_id long, start long, value string, features array<double>").write.parquet(folder))
    return documents.sparkSession.read.parquet(folder)


def rule_labelled(found: DataFrame) -> DataFrame:
    """Candidates labelled by rule, for want of reviewed ones: doc_id, start, label.

    A value of letters and digits that is assigned to a name such as ``token``
    is a secret; one of letters or digits only that isn't assigned is none, and
    neither are dictionary words. What lies between isn't labelled.
    """
    digits, assigned, words = (F.col("features")[FEATURES.index(name)] for name in ("digits", "assigned", "dictionary"))
    label = F.when((assigned == 1) & (digits > 0) & (digits < 1), 1.0).when((assigned == 0) & digits.isin(0.0, 1.0) | (words == 1), 0.0)
    return found.select("doc_id", "start", label.alias("label")).where("label is not null")


def judge(found: DataFrame, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Secrets among the ``candidates`` of some documents, judged by ``labelled`` ones (doc_id, start, label 0 or 1).

    Returns doc_id, start, length, preview (the first four characters, but at most
    a quarter of them), value_sha256 and probability, so that the secrets aren't
    copied into the report. The
    forest learns from at most ``LABELLED`` findings of each label, chosen by a
    hash. If there are none of one label, nothing can be told apart: every
    candidate is returned, with a null probability. Documents that share an id
    are reported under it; a label for one of them counts for all with a
    candidate at its place.
    """
    known = found.join(labelled.select("doc_id", "start", "label"), ["doc_id", "start"]).select("features", "label", "doc_id", "start")
    sample = None
    for label in (0.0, 1.0):
        own = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(LABELLED)
        sample = own if sample is None else sample.union(own)
    sample = sample.select(array_to_vector("features").alias("features"), "label").cache()
    if sample.select("label").distinct().count() == 2:
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=1).fit(sample)
        judged = forest.transform(found.withColumn("features", array_to_vector("features")))
        judged = judged.withColumn("probability", vector_to_array("probability")[1]).where(F.col("probability") >= threshold)
    else:
        judged = found.withColumn("probability", F.lit(None).cast("double"))
    sample.unpersist()
    return judged.select("doc_id", "start", F.length("value").alias("length"), F.left("value", F.least(F.lit(4), F.floor(F.length("value") / 4).cast("int"))).alias("preview"),
                         F.sha2("value", 256).alias("value_sha256"), "probability")
