"""Language identification with interpolated Kneser-Ney character models.

One character model per language is learned from labelled texts. A text gets
the language whose model gives it the lowest cross-entropy per character. The
models of all languages share sorted arrays of packed 4-, 3-, 2- and 1-grams
with one column of log probabilities per language, so a lookup is a binary
search. Texts unlike every learned language are marked as rejected, by a limit
calibrated on labelled texts that the models did not learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.arrays import LETTERS, joined, lookup, parts, slices, small_batches, sums_between, words

ORDER = 4
UNDETERMINED = "und"
#: How far above the limit a text may be, times the root of its characters: a single odd word fills a short text.
SLACK = 12
#: Text judged at a time; each distinct character of it takes a probability for every language.
EVIDENCE_BYTES = 1 << 19
_CHAR = np.uint64(0xFFFF)


def _keep(n: int) -> np.uint64:
    """Mask of the last n characters of a packed gram."""
    return np.uint64((1 << 16 * n) - 1)


@dataclass
class LanguageModel:
    """Learned tables: per order the sorted grams and their probabilities, the
    sorted contexts and their interpolation weights, one column per language."""

    languages: list[str]
    grams: dict[int, np.ndarray]
    probabilities: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]
    weights: dict[int, np.ndarray]
    floor: float
    scale: float = 10.0
    limit: float = np.inf

    def gram_probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each gram's last character after the others, per language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), self.floor)
        at, known = lookup(self.grams[order], grams)
        out = self.probabilities[order][at]
        if not known.all():
            rest = grams[~known]
            lower = self.gram_probability(rest & _keep(order - 1), order - 1)
            at, seen = lookup(self.contexts[order], rest >> np.uint64(16))
            out[~known] = np.where(seen[:, None], self.weights[order][at], 1.0) * lower
        return out


def _distinct_words(texts: list[bytes]):
    """Letter runs of lower-cased texts: the distinct words, each run's word, and each text's runs."""
    data, offsets = joined(texts)
    starts, ends, hashes = words(data, LETTERS)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    distinct = [data[s:e].decode("utf-8", "replace") for s, e in zip(starts[first].tolist(), ends[first].tolist())]
    return distinct, which, np.searchsorted(starts, offsets)


def _word_grams(distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed 4-grams that end at each letter and at the end of each word, and how many each word has.

    Characters are packed as 16 bits each; 0 stands before and after a word.
    """
    text = "\0\0\0" + "\0\0\0".join([*distinct, ""])
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) & _CHAR
    grams = codes[3:].copy()
    for back in (1, 2, 3):
        grams |= codes[3 - back:-back] << np.uint64(16 * back)
    counted = (grams & _keep(2)) != 0
    return grams[counted], np.fromiter((len(w) + 1 for w in distinct), np.int64, len(distinct))


def _lowered(column: pa.Array) -> list[bytes]:
    return [(t or "").lower().encode("utf-8", "replace") for t in column.to_pylist()]


def _count_grams(batches):
    for batch in batches:
        texts, languages = _lowered(batch.column("text")), np.array(batch.column("lang").to_pylist(), object)
        for language in set(languages.tolist()):
            own = [texts[i] for i in np.flatnonzero(languages == language)]
            for a, b in slices(own):
                distinct, which, _ = _distinct_words(own[a:b])
                if distinct:
                    grams, lengths = _word_grams(distinct)
                    uses = np.repeat(np.bincount(which, minlength=len(distinct)), lengths)
                    keys, at = np.unique(grams, return_inverse=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([language] * len(keys), pa.string()), "gram": keys.view(np.int64),
                        "n": np.bincount(at, uses).astype(np.int64)})


def _interpolate(counts: dict[int, tuple[np.ndarray, np.ndarray]], languages: list[str]) -> LanguageModel:
    """Interpolated Kneser-Ney tables from counts by order: (sorted grams, counts per language)."""
    floor = 1.0 / (len(counts[1][0]) + 1)
    grams, probabilities, contexts, weights = {}, {}, {}, {}
    for order in range(1, ORDER + 1):
        keys, n = counts[order]
        once, twice = (n == 1).sum(0), (n == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        context, at = np.unique(keys >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((2, len(context), len(languages)))
        np.add.at(total, at, n)
        np.add.at(kinds, at, n > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        lower = floor
        if order > 1:
            lower = probabilities[order - 1][lookup(grams[order - 1], keys & _keep(order - 1))[0]]
        grams[order], contexts[order], weights[order] = keys, context, weight
        probabilities[order] = np.maximum(n - discount, 0) / np.maximum(total[at], 1) + weight[at] * lower
    return LanguageModel(languages, grams, probabilities, contexts, weights, floor)


def _evidence(texts: list[bytes], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Mean log probability per character for each text and language, and the characters used."""
    total, chars = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for a, b in slices(texts, EVIDENCE_BYTES):
        distinct, which, bounds = _distinct_words(texts[a:b])
        if not distinct:
            continue
        grams, lengths = _word_grams(distinct)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        by_word = sums_between(np.log(model.gram_probability(grams)), ends)
        real = np.fromiter((w.isalpha() or any(map(str.isalpha, w)) for w in distinct), bool, len(distinct))
        total[a:b] = sums_between((by_word * real[:, None])[which], bounds)
        chars[a:b] = sums_between((lengths * real)[which], bounds)
    return total / np.maximum(chars, 1)[:, None], chars


def _confidence(evidence: np.ndarray, scale: float) -> np.ndarray:
    odds = np.exp(scale * (evidence - evidence.max(1, keepdims=True)))
    return odds / odds.sum(1, keepdims=True)


def fit(labelled: DataFrame, documents_per_language: int = 600) -> LanguageModel | None:
    """Learn the languages of ``labelled`` (doc_id, text, lang); None if it has no labelled text.

    At most ``documents_per_language`` whole texts of each language are used,
    chosen by a hash of their id: a bounded sample, so the size of the model
    doesn't grow with the corpus. A fifth of them is held back to calibrate the
    confidence and the limit for rejection.
    """
    known = small_batches(labelled).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # only ids with hashes low enough to be chosen are ranked, so a frequent language fills no task
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    likely = (known.select("doc_id", "lang", place.alias("hash"))
              .join(F.broadcast(known.groupBy("lang").count()), "lang")
              .where(F.col("hash") * F.col("count") <= 2 * documents_per_language))
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    chosen = (likely.withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= documents_per_language).select("doc_id", "place"))
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    held_back = (F.col("place") % 5 == 0) & (F.col("place") > 0)
    counted = (sample.where(~held_back).select("text", "lang")
               .mapInArrow(_count_grams, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return None
    languages = sorted(counted["lang"].unique())
    column = np.searchsorted(languages, counted["lang"].to_numpy(str))
    keys, at = np.unique(counted["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    n = np.zeros((len(keys), len(languages)))
    n[at, column] = counted["n"]
    counts = {ORDER: (keys, n)}
    for order in range(ORDER - 1, 0, -1):
        # a lower order counts the kinds of characters before a gram; none stand before a word's start
        lower, at = np.unique(keys & _keep(order), return_inverse=True)
        kinds = np.zeros((len(lower), len(languages)))
        at_start = (keys & _keep(order)) >> np.uint64(16 * (order - 1)) == 0
        np.add.at(kinds, at, np.where(at_start[:, None], n, n > 0))
        keys, n = lower, kinds
        counts[order] = (keys, n)
    model = _interpolate(counts, languages)
    calibration = sample.where(held_back).select("text", "lang").toPandas()
    if len(calibration):
        evidence, chars = _evidence([t.lower().encode("utf-8", "replace") for t in calibration["text"]], model)
        true = np.minimum(np.searchsorted(languages, calibration["lang"].to_numpy(str)), len(languages) - 1)
        used = np.flatnonzero(chars > 0)
        if len(used):
            loss = {s: -np.log(_confidence(evidence[used], s)[np.arange(len(used)), true[used]] + 1e-9).mean()
                    for s in (1, 2, 5, 10, 20, 50)}
            model.scale = min(loss, key=loss.get)
            model.limit = float((-evidence[used].max(1) - SLACK / np.sqrt(chars[used])).max() + 0.5)
    return model


def _judge(batch: pa.RecordBatch, model: LanguageModel | None) -> dict:
    texts = _lowered(batch.column("text"))
    if model is None:
        evidence, chars, languages = np.zeros((len(texts), 1)), np.zeros(len(texts)), [UNDETERMINED]
        scale = limit = 1.0
    else:
        evidence, chars = _evidence(texts, model)
        languages, scale, limit = model.languages, model.scale, model.limit
    best, some, entropy = evidence.argmax(1), chars > 0, -evidence.max(1)
    return {
        "lang_pred": pa.array([languages[i] if ok else UNDETERMINED for i, ok in zip(best, some)], pa.string()),
        "score": np.where(some, _confidence(evidence, scale).max(1), 0.0),
        "cross_entropy": np.where(some, entropy, np.nan),
        "rejected": ~some | (entropy - SLACK / np.sqrt(np.maximum(chars, 1)) > limit)}


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The doc_id of each row with lang_pred, score (0 to 1), cross_entropy and rejected.

    A text that is null or has no letters gets ``und``, score 0 and is rejected,
    as does every text if there is no model. Ties go to the language that is
    first in alphabetical order. Rows are neither dropped nor merged.
    """

    def predict(batches):
        for batch in parts(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **_judge(batch, model)})

    return small_batches(documents).select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean")


def keep_identified(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``documents``, with all their columns, that ``identify`` doesn't reject."""

    def keep(batches):
        for batch in parts(batches):
            yield batch.filter(pa.array(~_judge(batch, model)["rejected"]))

    return small_batches(documents).mapInArrow(keep, documents.schema)
