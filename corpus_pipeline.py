"""Prepare raw documents for training: filter by language, deduplicate, decontaminate, mask secrets and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input schema, and empty input produces empty output. Texts are never truncated, ids and other columns
may be null, and extra columns pass through regardless of their names.

Run it as ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cellarbook.llm import bpe
from cellarbook.llm.decontamination import drop_contaminated
from cellarbook.llm.language import drop_unidentified, fit_language_model
from cellarbook.llm.queries import RANK_FILE, read_corpus_table
from cellarbook.llm.secret_scan import mask_secrets
from cellarbook.llm.simhash import drop_near_duplicates
from cellarbook.llm.tokenizer_files import resolve_tokenizer_path
from cellarbook.session import build_session, create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop texts that match none of those languages.

    Null texts and texts with no letters are dropped. Unlabeled documents are classified too. Duplicate rows are kept.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows are reduced to one. Null, empty and blank texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, preserving other text and all rows, including nulls and duplicates."""
    return mask_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting any existing columns with those names.

    Null and empty texts produce no tokens. Duplicate rows are kept.
    """
    encoded = bpe.encode(
        docs, bpe.Vocabulary.from_file(resolve_tokenizer_path(RANK_FILE))
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to ``<output_dir>/<stage>``, which must not exist, and the next stage reads it back.
    Without ``output_dir``, results are stored in the shared checkpoint directory until the application ends.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids for training."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder that receives the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
