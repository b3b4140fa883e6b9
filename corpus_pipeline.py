"""Prepare a raw corpus for language-model training in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; its result is
saved as Parquet, and the next stage reads it. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.llm import byte_bpe, decontaminate, language_id, pseudonyms, simhash
from slotwise.llm.queries import BYTE_RANKS, pseudonym_key, table, tokenizer_file
from slotwise.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the corpus is labelled with."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 3-word SimHash fingerprints are linked by three bits or fewer."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the evaluation set."""
    return decontaminate.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id and ids."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS)))


STAGES = [
    ("known languages", known_languages),
    ("near-duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark),
    ("personal data", without_personal_data),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is saved in the shared work folder."""
    folder, docs = new_run_dir(spark, "corpus"), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
