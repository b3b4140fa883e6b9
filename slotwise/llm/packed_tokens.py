"""Token ids in binary files with a fixed number of bits for each id.

Ids take the fewest bits that hold the vocabulary's largest id. They are packed
in blocks of equal length; a file's footer lists where each block starts, and
where each document starts among the file's ids. So any range of ids is read by
unpacking only its blocks with a few numpy operations.

File layout: the packed blocks, the footer, and the footer's length as 8 bytes.
The footer is a JSON line (bits, block, tokens, documents), then as 64-bit
little-endian integers the blocks' offsets, the documents' ids and their starts.
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK = 1 << 13
CACHED_WORDS = 1_000_000
#: Letters below this code have one form only: no accents to compose, and lower case letter by letter.
LATIN_END = 0x100
NO_ID = -(1 << 63)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive fields of ``bits`` bits, lowest bit first."""
    fields = np.unpackbits(np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(fields[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    fields = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    out = np.zeros((count, 32), np.uint8)
    out[:, :bits] = fields
    return np.packbits(out, axis=1, bitorder="little").view("<u4")[:, 0]


class TokenFileWriter:
    """Writes documents' ids one after another; only one unfinished block is held."""

    def __init__(self, stream, vocabulary: int):
        self.stream, self.bits = stream, max(1, (vocabulary - 1).bit_length())
        self.pending, self.held, self.tokens = [], 0, 0
        self.offsets, self.documents, self.starts, self.at = [], [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append(NO_ID if doc_id is None else doc_id)
        self.starts.append(self.tokens)
        self.tokens += len(ids)
        self.held += len(ids)
        self.pending.append(ids)
        if self.held >= BLOCK:
            self._flush(self.held - self.held % BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.pending) if self.pending else np.empty(0, np.uint32)
        for start in range(0, count, BLOCK):
            self.offsets.append(self.at)
            self.at += self.stream.write(pack(ids[start:min(start + BLOCK, count)], self.bits))
        self.pending, self.held = [ids[count:]], len(ids) - count

    def finish(self) -> None:
        self._flush(self.held)
        head = {"bits": self.bits, "block": BLOCK, "tokens": self.tokens, "documents": len(self.documents)}
        footer = json.dumps(head).encode() + b"\n" + np.array(
            [*self.offsets, *self.documents, *self.starts], "<i8").tobytes()
        self.stream.write(footer + len(footer).to_bytes(8, "little"))


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, stream, size: int):
        self.stream = stream
        length = int.from_bytes(self._read(size - 8, 8), "little")
        head, _, numbers = self._read(size - 8 - length, length).partition(b"\n")
        info = json.loads(head)
        self.bits, self.block, self.tokens = info["bits"], info["block"], info["tokens"]
        values, blocks = np.frombuffer(numbers, "<i8"), -(-self.tokens // self.block)
        self.offsets, self.documents, starts = np.split(values, [blocks, blocks + info["documents"]])
        self.bounds = np.append(starts, self.tokens)

    def _read(self, at: int, length: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(length)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids from position ``start`` up to ``end``."""
        if end <= start:
            return np.empty(0, np.uint32)
        first, last = start // self.block, -(-end // self.block)
        found = []
        for b in range(first, last):
            count = min(self.block, self.tokens - b * self.block)
            found.append(unpack(self._read(int(self.offsets[b]), -(-count * self.bits // 8)), self.bits, count))
        return np.concatenate(found)[start - first * self.block:end - first * self.block]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, dict[int, str], dict[str, bytes]]:
    """The tokenizer, how it writes each Latin letter for its merges, and the words encoded so far."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel ones
    tokenizer = Tokenizer.from_str(definition)
    written = {ord(c): "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(c))
               for c in map(chr, range(LATIN_END)) if c.isalpha()}
    return tokenizer, written, {}


def _encode(texts: list[str], definition: str) -> list[bytes]:
    """Ids of each text as 32-bit integers.

    The tokenizer drops white space, so the words between it are encoded once
    and kept. It also separates letters from a full stop or comma behind them
    and ignores case, so such forms of a word are put together from its own
    ids; and plain Latin letters go straight to its merges.
    """
    tokenizer, written, known = _tokenizer(definition)
    if len(known) > CACHED_WORDS:
        known.clear()
    split = [text.replace("\n", " ").split(" ") for text in texts]
    merges, others = tokenizer.model.tokenize, []
    for word in set().union(*split).difference(known):
        end = word[-1:] if word[-1:] in (".", ",") and word[:-1].isalpha() else ""
        stem = word[:-1] if end else word
        if stem.isalpha() and (stem.isascii() or ord(max(stem)) < LATIN_END):
            stem = stem.lower()
            if stem not in known:
                letters = stem if stem.isascii() else stem.translate(written)
                known[stem] = array("I", [token.id for token in merges(letters)]).tobytes()
            known[word] = known[stem] + (array("I", [token.id for token in merges(end)]).tobytes() if end else b"")
        else:
            others.append(word)
    for word, encoded in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
        known[word] = array("I", encoded.ids).tobytes()
    return [b"".join(map(known.__getitem__, parts)) for parts in split]


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))


def write_token_files(documents: DataFrame, folder: str, definition: str, end_id: int) -> DataFrame:
    """Encode every text and write its ids and ``end_id``, in ascending doc_id order, to files in ``folder``.

    ``definition`` is the JSON text of a tokenizer that drops white space between
    words, and ``folder`` lies in a store that all executors share. Returns one
    row for each file: file, position (ids in the files before it). A null or
    empty text has only the end id; documents without an id come first. A task
    that runs again replaces its own file by the same content.
    """

    def write(batches):
        store, path = _open_folder(folder)
        store.create_dir(path, recursive=True)
        number = TaskContext.get().partitionId()
        name, draft = f"part-{number:06d}.ids", f"{path}/.{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as stream:
            writer = TokenFileWriter(stream, Tokenizer.from_str(definition).get_vocab_size())
            for batch in batches:
                names, texts = (batch.column(c).to_pylist() for c in ("doc_id", "text"))
                for a in range(0, len(texts), 1000):
                    encoded = _encode([t or "" for t in texts[a:a + 1000]], definition)
                    for doc_id, ids in zip(names[a:a + 1000], encoded):
                        writer.add(doc_id, np.frombuffer(ids + end_id.to_bytes(4, "little"), "<u4"))
            writer.finish()
        store.move(draft, f"{path}/{name}")
        yield pa.RecordBatch.from_pydict({"number": [number], "file": [name], "tokens": [writer.tokens]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "number long, file string, tokens long").collect()
    position, rows = 0, []
    for number, file, tokens in sorted(files):
        rows.append((file, position))
        position += tokens
    return documents.sparkSession.createDataFrame(rows, "file string, position long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document in the listed files: doc_id, start (ids before it in all files), ids (32-bit integers, little-endian)."""

    def read(batches):
        store, path = _open_folder(folder)
        for batch in batches:
            for name, position in zip(batch.column("file").to_pylist(), batch.column("position").to_pylist()):
                with store.open_input_file(f"{path}/{name}") as stream:
                    file = TokenFile(stream, stream.size())
                    for a in range(0, len(file.documents), 500):
                        bounds = file.bounds[a:a + 501]
                        ids = file.ids(int(bounds[0]), int(bounds[-1]))
                        own = [ids[s:e].tobytes() for s, e in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0])]
                        names = [None if d == NO_ID else d for d in file.documents[a:a + 500].tolist()]
                        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(names, pa.int64()),
                                                          "start": bounds[:-1] + position, "ids": pa.array(own, pa.binary())})

    return (files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary"))


def read_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON definition, from any store that Spark reads."""
    content = spark.read.format("binaryFile").load(path if "://" in path else f"file://{path}").select(F.col("content")).first()
    return bytes(content[0]).decode()
