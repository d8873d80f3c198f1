"""Queries that run each operator on the full tables of a corpus folder, reducing large outputs to audit digests."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from cellarbook.llm import bpe, kneser_ney
from cellarbook.llm.batches import text_bytes
from cellarbook.llm.decontamination import find_contamination
from cellarbook.llm.language import fit_language_model, identify_language
from cellarbook.llm.quality import classify_quality
from cellarbook.llm.search import top_k_inner_products
from cellarbook.llm.secret_scan import BASE_RULES, find_secrets
from cellarbook.llm.selection import semi_join_documents
from cellarbook.llm.sharding import assign_shards
from cellarbook.llm.simhash import find_near_duplicate_groups
from cellarbook.llm.token_counts import Tokenizer, count_tokens
from cellarbook.llm.tokenizer_files import resolve_tokenizer_path
from cellarbook.llm.toxicity import fit_toxicity_model, score_toxicity

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
NUM_NEIGHBOURS = 20
QUERY_ID_DIVISOR = 20
QUANTISATION_STEPS = 64
NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""

    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.values.to_numpy().view("u4").astype("<u4", copy=False)
        digests = [
            hashlib.sha256(flat_ids[start:end]).hexdigest()
            for start, end in pairwise(token_ids.offsets.to_pylist())
        ]
        return pa.array(digests, pa.string())

    vocabulary = bpe.Vocabulary.from_file(
        resolve_tokenizer_path(RANK_FILE, tokenizer_folder)
    )
    return bpe.decode(
        bpe.encode(read_corpus_table(spark, folder, "documents"), vocabulary),
        vocabulary,
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_folder: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context window."""
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_folder)
    )
    counts = count_tokens(
        read_corpus_table(spark, folder, "documents"), tokenizer, cache
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by quantised inner product for each embedding whose id is divisible by 20."""

    def quantise(value: Column) -> Column:
        return when(
            F.abs(value) < float("inf"),
            floor(QUANTISATION_STEPS * value.cast("double")),
        )

    vectors = read_corpus_table(spark, folder, "embeddings").withColumn(
        "embedding", transform("embedding", quantise)
    )
    return top_k_inner_products(
        vectors.where(col("vec_id") % QUERY_ID_DIVISOR == 0), vectors, NUM_NEIGHBOURS
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a fifth of the documents out of training to measure accuracy."""
    documents = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", _fold_index(5) == 0
    )
    model = fit_language_model(documents.where(~col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each document by perplexity under a language model trained on all documents labelled high quality.

    The training documents are scored too, so they get a lower perplexity than unseen text of the same quality.
    """
    documents = read_corpus_table(spark, folder, "documents")
    high_quality_ids = (
        read_corpus_table(spark, folder, "labels")
        .where(col("quality") == 1)
        .select("doc_id")
    )
    return classify_quality(
        documents, kneser_ney.train(semi_join_documents(documents, high_quality_ids))
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards of nearly equal size."""
    documents = read_corpus_table(spark, folder, "documents").withColumn(
        "text_crc32", crc32(text_bytes())
    )
    return assign_shards(documents, NUM_SHARDS, carry=["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, with a count and digest of the matched items."""
    overlaps = find_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding a third of the labels out of training to measure accuracy."""
    documents = read_corpus_table(spark, folder, "documents")
    is_held_out = _fold_index(3) == 1
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, folder, "labels").where(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _fold_index(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
