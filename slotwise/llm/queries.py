"""Corpus queries over a folder of tables: each takes (spark, base_dir) and covers its whole table."""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import (byte_bpe, decontaminate, language_id, language_model, lexical_search, nearest, packed_tokens,
                          page_text, pseudonyms, secret_scan, sequence_packing, simhash)
from slotwise.session import new_run_dir, prepare

#: Tokenizer files, below the folder that TOKENIZER_DIR names.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Id written after each document in token files, and in packed sequences.
END_ID = 1
SEQUENCE_END_ID = 0


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on; set it in production, the default is for trials."""
    return spark.conf.get("spark.slotwise.pseudonymKey", "trial key")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: one of ``parts`` by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(table(spark, base, "pages"))


def text_probability(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a model that learned from six of seven documents."""
    return language_model.score(table(spark, base, "documents").withColumn("held_out", held_out(7, 2)))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its group of near-duplicates."""
    found = simhash.near_duplicate_components(table(spark, base, "documents"), shingle_words=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def leaked_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in documents, after a classifier has removed strings that only look like them."""
    found = secret_scan.candidates(table(spark, base, "documents"))
    return secret_scan.judge(found, secret_scan.rule_labelled(found))


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as packed token ids and list what the files hold."""
    folder = new_run_dir(spark, "token-files")
    files = packed_tokens.write_token_files(
        table(spark, base, "documents"), folder,
        packed_tokens.read_definition(spark, tokenizer_file(WORD_TOKENIZER)), END_ID)
    return packed_tokens.read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold passages of the evaluation set, with the items."""
    return decontaminate.find_leaks(table(spark, base, "documents"), table(spark, base, "benchmark"))


def _digests(batches):
    for batch in batches:
        ids = batch.column("ids")
        digests = [sha256(" ".join(map(str, x)).encode()).hexdigest() for x in
                   (ids[i].values.to_numpy(zero_copy_only=False).tolist() for i in range(len(ids)))]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_tokens": pa.compute.list_value_length(ids).cast(pa.int64()),
            "ids_sha256": pa.array(digests, pa.string()),
            "decoded_sha256": pa.array([sha256(d).hexdigest() for d in batch.column("data").to_pylist()], pa.string())})


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS))
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, base, "documents"), ranks), ranks)
    return decoded.mapInArrow(_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    embeddings = table(spark, base, "embeddings")
    return nearest.neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from four of five labelled documents."""
    documents = table(spark, base, "documents").withColumn("held_out", held_out(5, 0))
    model = language_id.fit(documents.where("not held_out"))
    return (language_id.identify(documents, model)
            .withColumn("held_out", held_out(5, 0)).select("doc_id", "held_out", "lang_pred", "score", "rejected"))


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonyms.pseudonymise(table(spark, base, "documents"), pseudonym_key(spark))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each evaluation item best by its words."""
    return lexical_search.search(table(spark, base, "documents"), table(spark, base, "benchmark"), k=50)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 ids."""
    pieces = sequence_packing.pack(table(spark, base, "documents"),
                                   packed_tokens.read_definition(spark, tokenizer_file(BYTE_TOKENIZER)), SEQUENCE_END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
