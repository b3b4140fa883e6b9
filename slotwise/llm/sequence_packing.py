"""Pack tokenised documents into training sequences of a fixed length without padding.

Harmonic packing: sequences are divided among classes, and a class takes only
pieces of one reciprocal part of the capacity (all of it, a half, a quarter and
so on), so that a fixed number of pieces fills each of its sequences. A
document is cut into the largest parts that it fills; what is left is shorter
than the smallest part and goes to a last class, whose sequences are filled end
to end. Each task packs its own documents, so nothing is shuffled.

A task ends with a few sequences that are not full. They are split at powers of
two, lengths that need no padding either.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotwise.llm.arrays import parts, small_batches
from slotwise.llm.byte_bpe import SPLIT_PATTERN

#: Parts of the capacity with a class of their own: 1, 1/2, 1/4, 1/8 and 1/16.
PARTS = 5
#: Characters of a text that are encoded at a time.
STRETCH = 1 << 20
#: Pieces handed back to Spark at a time.
ROWS = 20_000
#: Where a text can be cut without changing its ids: before a space or line feed that follows no white space.
WORD_END = re.compile(r"\S(?=[ \n])")

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Encoder:
    """Encodes like the tokenizer with this definition, several times faster if it is a plain byte-level one.

    The vocabulary then gives the merge ranks for a faster library. Texts that
    hold one of the tokenizer's special tokens are left to the tokenizer.
    """

    def __init__(self, definition: str):
        info = json.loads(definition)
        split, model = info.get("pre_tokenizer") or {}, info["model"]
        self.special = [token["content"] for token in info.get("added_tokens", [])]
        self.tokenizer, self.merges = Tokenizer.from_str(definition), None
        if (split.get("type"), model.get("type"), info.get("normalizer")) == ("ByteLevel", "BPE", None) \
                and not split.get("add_prefix_space") and split.get("use_regex", True) and not model.get("ignore_merges"):
            letters = _byte_letters()
            ranks = {bytes(letters[c] for c in token): rank for token, rank in model["vocab"].items() if token not in self.special}
            joined = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
            if joined == sorted(joined):
                self.merges = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _stretch(self, text: str) -> array:
        if self.merges is None or any(token in text for token in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)
        return array("I", self.merges.encode_ordinary(text))

    def encode(self, text: str) -> array:
        if self.merges is None or len(text) <= STRETCH:
            return self._stretch(text)
        ids, start = array("I"), 0
        while start < len(text):
            cut = WORD_END.search(text, start + STRETCH)
            end = cut.end() if cut else len(text)
            ids.extend(self._stretch(text[start:end]))
            start = end
        return ids


@lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


class HarmonicPacker:
    """Assigns pieces of documents to sequences, numbered from ``first_sequence`` on.

    ``add`` takes a document; ``packed`` lists the pieces whose sequences are
    complete as (doc_id, start, length, ids, doc_tokens, sequence_id, offset).
    No more than one open sequence of each class is held.
    """

    def __init__(self, capacity: int, first_sequence: int = 0):
        if capacity < 1 << PARTS - 1 or capacity & capacity - 1:
            raise ValueError(f"capacity must be a power of two from {1 << PARTS - 1} up, not {capacity}")
        self.capacity, self.sequence, self.packed = capacity, first_sequence, []
        self.sizes = [capacity >> i for i in range(PARTS)]
        self.open = [[] for _ in self.sizes]
        self.rest, self.rest_length = [], 0

    def _close(self, pieces: list[tuple]) -> None:
        """Lay pieces end to end as the next sequence."""
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.packed.append((doc_id, start, length, ids, total, self.sequence, offset))
            offset += length
        self.sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Pack the ids (32-bit integers) of one document."""
        total, at = len(ids) // 4, 0
        for size, waiting in zip(self.sizes, self.open):
            while total - at >= size:
                waiting.append((doc_id, at, ids[4 * at:4 * (at + size)], total))
                at += size
                if len(waiting) * size == self.capacity:
                    self._close(waiting)
                    waiting.clear()
        while at < total:
            length = min(total - at, self.capacity - self.rest_length)
            self.rest.append((doc_id, at, ids[4 * at:4 * (at + length)], total))
            self.rest_length += length
            at += length
            if self.rest_length == self.capacity:
                self._close(self.rest)
                self.rest, self.rest_length = [], 0

    def finish(self) -> None:
        """Complete the open sequences as shorter ones, each a power of two long."""
        for waiting in self.open:
            while waiting:
                count = 1 << len(waiting).bit_length() - 1
                self._close(waiting[:count])
                del waiting[:count]
        while self.rest_length:
            length = 1 << self.rest_length.bit_length() - 1
            self.rest_length -= length
            sequence = []
            while length:
                doc_id, start, ids, total = self.rest.pop(0)
                taken = min(length, len(ids) // 4)
                sequence.append((doc_id, start, ids[:4 * taken], total))
                if 4 * taken < len(ids):
                    self.rest.insert(0, (doc_id, start + taken, ids[4 * taken:], total))
                length -= taken
            self._close(sequence)


def pack(documents: DataFrame, definition: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Encode every text, add ``end_id`` to it, and pack all ids into sequences of ``capacity`` ids.

    ``definition`` is the JSON text of a tokenizer. Returns one row for each
    piece of a document: doc_id, start (the document's ids before the piece),
    length, ids (32-bit integers, little-endian), doc_tokens (the document's
    ids), sequence_id and offset (place in the sequence). Each id lies in one
    piece, and a sequence has no gaps; it is ``capacity`` ids long or, for a few
    in each task, a smaller power of two.

    A null or empty text has only its end id. Rows without a doc_id, or with the
    same one, are documents of their own.
    """

    def run(batches):
        encoder, end = _encoder(definition), end_id.to_bytes(4, "little")
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 33)

        def ready():
            columns = zip(*packer.packed) if packer.packed else [[]] * 7
            packer.packed = []
            types = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                              [field.split(" ")[0] for field in PIECES.split(", ")])

        for batch in parts(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                packer.add(doc_id, encoder.encode(text or "").tobytes() + end)
                if len(packer.packed) >= ROWS:
                    yield ready()
        packer.finish()
        yield ready()

    return small_batches(documents).select("doc_id", "text").mapInArrow(run, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """Training sequences from packed pieces: sequence_id, ids (32-bit integers, little-endian) and the pieces' lengths."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("pieces"))
            .select("sequence_id", F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
                    F.col("pieces.length").alias("lengths")))
