"""Score document quality by perplexity under a language model of trusted text (Wenzek et al., "CCNet", 2020).

The model grows with the corpus, so it stays sharded. Document n-grams are hash-partitioned, joined with their
weights in each shard, and summed by document. The most frequent n-grams would skew their shards, so a bounded
number of them are broadcast and looked up map-side. This does not affect the results.
"""

from __future__ import annotations

from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    expr,
    lit,
    octet_length,
    when,
    xxhash64,
)

from cellarbook.llm.batches import text_bytes
from cellarbook.llm.kneser_ney import WEIGHT_UNIT, WEIGHTS_LAYOUT, NgramModel
from cellarbook.llm.ngrams import (
    Ngrams,
    hash_ngrams,
    iter_ngram_blocks,
    hash_integers,
    start_context,
)
from cellarbook.llm.parcels import (
    RECORD_BLOCK_SCHEMA,
    Batches,
    RecordLayout,
    RecordBlocks,
    repartition_by_shard,
    find,
    map_record_blocks,
    get_shard_ids,
    sum_by_key,
    workspace,
)
from cellarbook.operators.joins import broadcast_if_small, splittable_join
from cellarbook.session import materialize, materialize_with_metrics

KEEP_FRACTION = 0.9
MAX_BROADCAST_NGRAMS = 2**20
NUM_PASSES = 4
# Maximum text volume per task. A model that is small relative to the corpus is split into more shards to meet it.
TEXT_BYTES_PER_SHARD = 2**28
# Threshold resolution in log-perplexity, equivalent to 0.1% of the perplexity.
THRESHOLD_STEP = 0.001

_LOOKUPS_LAYOUT = RecordLayout(4, np.dtype([("key", "u8"), ("document", "i8")]))
_SUMS_LAYOUT = RecordLayout(
    5,
    np.dtype([("document", "i8"), ("weight", "i8"), ("tokens", "i8"), ("texts", "i8")]),
)
_SUMS_SCHEMA = ", ".join(f"{name} long" for name in _SUMS_LAYOUT.dtype.names)
_RECORDS_PER_BATCH = 2**19
# Fraction of documents sampled to detect hot n-grams. Affects only where they are looked up, not the results.
_HOT_KEY_SAMPLE_FRACTION = 0.01


def classify_quality(
    documents: DataFrame, model: NgramModel, kept_share: float = KEEP_FRACTION
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``keep`` for each row.

    The threshold is the ``kept_share`` quantile of perplexity per ``lang``, with null treated as a separate language.
    Documents at or below the threshold are kept, including all ties.
    Texts are never truncated. A text that is null or has no words gets a null perplexity and is not kept.
    Rows with the same id are scored together, and all are returned. Ids may be null. Other columns are ignored.
    """
    if not 0 < kept_share <= 1:
        raise ValueError("The kept share must be above 0 and at most 1")
    keyed_df = documents.select(
        "doc_id", "lang", _document_key(), octet_length(text_bytes()).alias("size")
    )
    keyed_df, metrics = materialize_with_metrics(keyed_df, size=F.sum("size"))
    scores = compute_log_perplexities(
        documents, model.with_shards((metrics["size"] or 0) // TEXT_BYTES_PER_SHARD)
    )
    log_perplexity = when(col("n_words") > 0, col("log_perplexity"))
    scored_df = materialize(
        splittable_join(keyed_df, scores, ["document"], "left").withColumns(
            {
                "perplexity": exp(log_perplexity),
                "step": ceil(log_perplexity / THRESHOLD_STEP),
            }
        )
    )

    # Each task keeps one count per distinct step: a few thousand, however many documents the language has.
    quantile = expr(
        f"percentile_disc({float(kept_share)}) WITHIN GROUP (ORDER BY step)"
    )
    thresholds = scored_df.groupBy("lang").agg(quantile.alias("limit"))
    return splittable_join(
        scored_df, broadcast_if_small(thresholds), ["lang"], "left"
    ).select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        exp(col("limit") * THRESHOLD_STEP).alias("threshold"),
        coalesce(col("step") <= col("limit"), lit(False)).alias("keep"),
    )


def compute_log_perplexities(
    documents: DataFrame,
    model: NgramModel,
    num_passes: int = NUM_PASSES,
    broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Return ``document``, ``n_words`` and ``log_perplexity`` per id, scoring every word and the end token.

    ``document`` is the id, or the text's hash if the id is null. For rows with the same key, ``n_words`` is the mean.

    Shards are joined in ``num_passes`` sequential groups. Each pass rescans the whole corpus but writes only its own
    n-grams to disk. A single pass is fastest if shuffle space is not a constraint.
    """
    spark = documents.sparkSession
    order = model.order
    shards = model.shards
    texts = documents.select(_document_key(), text_bytes().alias("text"))
    sum_exprs = [F.sum(name).alias(name) for name in _SUMS_LAYOUT.dtype.names[1:]]
    paths = []
    with workspace(spark) as folder:
        broadcast_weights = spark.sparkContext.broadcast(
            _collect_frequent_ngrams(model, texts, broadcast_ngrams)
        )
        for start, end in pairwise(
            sorted({shards * i // num_passes for i in range(num_passes + 1)})
        ):

            def generate_lookups(
                batches: Batches, shard_range: range = range(start, end)
            ) -> Batches:
                index = _WeightIndex(broadcast_weights.value)
                for block in iter_ngram_blocks(batches, order):
                    yield from _emit_lookups(block, shards, shard_range, index)

            weights = model.weights.where(col("shard").between(start, end - 1))
            join_input = repartition_by_shard(
                end - start,
                weights,
                texts.mapInArrow(generate_lookups, RECORD_BLOCK_SCHEMA),
            )
            partial_sums = map_record_blocks(
                join_input, partial(_join_weights, shards=end - start)
            )
            paths.append(f"{folder}/{start}")
            map_record_blocks(
                repartition_by_shard(end - start, partial_sums),
                _aggregate_document_sums,
                _SUMS_SCHEMA,
            ).write.parquet(paths[-1])
        broadcast_weights.unpersist()

        sums = (
            spark.read.schema(_SUMS_SCHEMA)
            .parquet(*paths)
            .groupBy("document")
            .agg(*sum_exprs)
        )
        return materialize(
            sums.select(
                "document",
                (ceil(col("tokens") / col("texts")) - 1).alias("n_words"),
                (
                    -col("weight") * WEIGHT_UNIT / col("tokens") - model.unknown_word
                ).alias("log_perplexity"),
            )
        )


class _WeightIndex:
    """A lookup table of n-gram weights, sorted by key."""

    def __init__(self, records: np.ndarray):
        aggregated = sum_by_key(records, records["key"], "weight")
        self._keys = aggregated["key"].copy()
        self._weights = aggregated["weight"].copy()

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys present in the index, and their weights."""
        found, indices = find(self._keys, keys)
        return found, self._weights[indices]


def _document_key() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("document")


def _collect_frequent_ngrams(
    model: NgramModel, texts: DataFrame, max_ngrams: int
) -> np.ndarray:
    """Collect the most frequent n-grams of each shard, dividing ``max_ngrams`` evenly among the shards.

    Boilerplate and duplicates can dominate a corpus without appearing in the trusted text, so repeated n-grams from
    a sample of ``texts`` are also added, with zero weight.
    """
    max_per_shard = max_ngrams // model.shards
    order = model.order
    shards = model.shards

    def emit_repeated_ngrams(batches: Batches) -> Batches:
        for block in iter_ngram_blocks(batches, order):
            for length in range(1, order + 1):
                keys, counts = np.unique(
                    hash_ngrams(block.words[:, -length:]), return_counts=True
                )
                records = WEIGHTS_LAYOUT.table(
                    keys, 0, counts / _HOT_KEY_SAMPLE_FRACTION
                )[counts > 2]
                yield WEIGHTS_LAYOUT.send(records, records["key"], shards)

    def select_most_frequent(parcels: RecordBlocks) -> Batches:
        records = WEIGHTS_LAYOUT.gathered(parcels)
        aggregated = sum_by_key(records, records["key"], "weight", "frequency")
        yield WEIGHTS_LAYOUT.keep(
            aggregated.take(np.argsort(-aggregated["frequency"])[:max_per_shard])
        )

    sampled_ngrams = texts.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).mapInArrow(
        emit_repeated_ngrams, RECORD_BLOCK_SCHEMA
    )
    rows = (
        map_record_blocks(
            repartition_by_shard(shards, model.weights, sampled_ngrams),
            select_most_frequent,
        )
        .select("kind", "records")
        .collect()
    )
    return WEIGHTS_LAYOUT.gathered(iter(rows))


def _emit_lookups(
    block: Ngrams, shards: int, shard_range: range, broadcast_index: _WeightIndex
) -> Batches:
    """Emit lookups for a block's n-grams in ``shard_range``. Broadcast n-grams are summed per document instead."""
    doc_ids = block.rows["document"].to_numpy()
    order = block.words.shape[1]
    text_indices = np.arange(len(doc_ids))
    sums = np.zeros(len(doc_ids), np.int64)
    all_source_rows = np.concatenate([text_indices.repeat(block.lengths), text_indices])
    for length in range(1, order + 1):
        keys = np.concatenate(
            [
                hash_ngrams(block.words[:, -length:]),
                hash_ngrams(start_context(length)).repeat(len(text_indices)),
            ]
        )
        shard_ids = get_shard_ids(keys, shards)
        selected = np.flatnonzero(
            (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
        )
        selected = selected[keys[selected].argsort()]
        keys = keys[selected]
        source_rows = all_source_rows[selected]
        found, weights = broadcast_index.look_up(keys)
        np.add.at(sums, source_rows[found], weights.astype(np.int64))
        yield _LOOKUPS_LAYOUT.send(
            _LOOKUPS_LAYOUT.table(keys[~found], doc_ids[source_rows[~found]]),
            keys[~found],
            shards,
        )

    is_first_pass = int(shard_range.start == 0)
    local_sums = _SUMS_LAYOUT.table(
        doc_ids, sums, block.lengths * is_first_pass, is_first_pass
    )
    yield _SUMS_LAYOUT.send(
        local_sums, hash_integers(doc_ids), len(shard_range), shard_range.start
    )


def _join_weights(parcels: RecordBlocks, shards: int) -> Batches:
    """Join streamed lookups with one shard's in-memory weights. Partition the sums by document into ``shards``."""

    def partition_by_document(sums: np.ndarray) -> pa.RecordBatch:
        return _SUMS_LAYOUT.send(sums, hash_integers(sums["document"]), shards)

    index = _WeightIndex(np.empty(0, WEIGHTS_LAYOUT.dtype))
    for kind, group in groupby(parcels, itemgetter(0)):
        if kind == WEIGHTS_LAYOUT.kind:
            index = _WeightIndex(WEIGHTS_LAYOUT.gathered(group))
        elif kind == _LOOKUPS_LAYOUT.kind:
            while len(lookups := _LOOKUPS_LAYOUT.gathered(group, _RECORDS_PER_BATCH)):
                found, weights = index.look_up(lookups["key"])
                doc_ids = lookups["document"][found]
                yield partition_by_document(
                    sum_by_key(
                        _SUMS_LAYOUT.table(doc_ids, weights, 0, 0), doc_ids, "weight"
                    )
                )
        else:
            while len(sums := _SUMS_LAYOUT.gathered(group, _RECORDS_PER_BATCH)):
                yield partition_by_document(sums)


def _aggregate_document_sums(parcels: RecordBlocks) -> Batches:
    """Aggregate a shard's sums by document. The buffer is flushed when full, so a document may get several rows."""
    buffer = np.empty(0, _SUMS_LAYOUT.dtype)
    while len(batch := _SUMS_LAYOUT.gathered(parcels, _RECORDS_PER_BATCH)):
        if len(buffer) > _RECORDS_PER_BATCH:
            yield _to_record_batch(buffer)
            buffer = buffer[:0]
        buffer = np.concatenate([buffer, batch])
        buffer = sum_by_key(buffer, buffer["document"], *_SUMS_LAYOUT.dtype.names[1:])
    yield _to_record_batch(buffer)


def _to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: records[name] for name in records.dtype.names})
