"""Train an interpolated modified Kneser-Ney language model using sharded counts and joins.

Following Chen and Goodman (1998), where c is the raw count at the highest order and the continuation count below it::

    p(w | h) = (c(hw) - D(c(hw))) / c(h.) + gamma(h) * p(w | h without its first word)

D is one of three discounts per order, and gamma(h) is the probability mass discounted from all words after h.
Unigrams back off to the uniform distribution over the vocabulary plus one unknown word. No pruning is applied.

In log space this unrolls into a sum: each known context adds log gamma, and each known n-gram adds its gain over
the lower-order estimate. The model is therefore a table of weights keyed by n-gram, and a text's log-probability is
the sum over its n-grams of all orders, each of which can be looked up independently.

Counts are sharded by context, so gamma is a shard-local sum. To avoid skew, the n-grams of hot (very frequent)
contexts are distributed across all shards, and only their totals are collected.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cellarbook.llm.batches import text_bytes
from cellarbook.llm.ngrams import hash_ngrams, iter_ngram_blocks
from cellarbook.llm.parcels import (
    RECORD_BLOCK_SCHEMA,
    Batches,
    RecordLayout,
    RecordBlocks,
    repartition_by_shard,
    find,
    map_record_blocks,
    saved,
    sum_by_key,
    workspace,
)
from cellarbook.session import create_scratch_folder
from cellarbook.sources.location import Location

ORDER = 2
WORDS_PER_SHARD = 1_000_000
MAX_HOT_CONTEXTS = 1024

# Weights are natural logs stored as fixed-point integers in this unit, so sums are order-independent.
WEIGHT_UNIT = 2**-20
# An n-gram may have two records, one for itself and one as a context. Their weights are summed.
WEIGHTS_LAYOUT = RecordLayout(
    0, np.dtype([("key", "u8"), ("weight", "i4"), ("frequency", "f4")])
)

_PROBABILITIES_LAYOUT = RecordLayout(
    1, np.dtype([("key", "u8"), ("probability", "f4")])
)
_RECORDS_PER_BATCH = 2**19


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram language model.

    ``weights`` holds :data:`WEIGHTS_LAYOUT` record blocks for ``shards`` shards. Every word also adds
    ``unknown_word`` to a text's log-probability.
    """

    order: int
    shards: int
    weights: DataFrame
    unknown_word: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load a model written by :meth:`save`."""
        metadata = json.loads(Location(spark, f"{path}/model.json").read_text())
        return cls(
            **metadata,
            weights=spark.read.schema(RECORD_BLOCK_SCHEMA).parquet(f"{path}/weights"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory at ``path``."""
        saved(self.weights, f"{path}/weights")
        metadata = {
            "order": self.order,
            "shards": self.shards,
            "unknown_word": self.unknown_word,
        }
        Location(spark, f"{path}/model.json").write_text(json.dumps(metadata))

    def with_shards(self, min_shards: int) -> NgramModel:
        """Return the model with at least ``min_shards`` shards, resharding if necessary."""
        if min_shards <= self.shards:
            return self

        def reshard(blocks: RecordBlocks) -> Batches:
            while len(records := WEIGHTS_LAYOUT.gathered(blocks, _RECORDS_PER_BATCH)):
                yield WEIGHTS_LAYOUT.send(records, records["key"], min_shards)

        folder = create_scratch_folder(self.weights.sparkSession, "ngrams")
        weights = saved(
            map_record_blocks(repartition_by_shard(self.shards, self.weights), reshard),
            f"{folder}/divided",
        )
        return replace(self, shards=min_shards, weights=weights)


def train(
    corpus: DataFrame,
    order: int = ORDER,
    words_per_shard: int = WORDS_PER_SHARD,
    spread_contexts: int = MAX_HOT_CONTEXTS,
) -> NgramModel:
    """Train a model on all n-grams in ``text``. ``words_per_shard`` and ``spread_contexts`` affect only partitioning.

    Each text is one sequence, nulls are treated as empty, and duplicates count each time. With an empty corpus, the
    model assigns probability 1 to the unknown word. Unless saved, the model lasts only until the application exits.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    texts = corpus.select(text_bytes().alias("text"))
    model_folder = create_scratch_folder(corpus.sparkSession, "ngrams")
    with workspace(corpus.sparkSession) as folder:
        num_words, hot_contexts = _profile_corpus(texts, order, spread_contexts)
        shards = max(1, math.ceil(num_words / words_per_shard))
        estimators = [
            _OrderEstimator(length, order, shards, hot_contexts)
            for length in range(1, order + 1)
        ]

        counts = {order: saved(estimators[-1].text_counts(texts), f"{folder}/{order}")}
        for higher_order, estimator in pairwise(reversed(estimators)):
            continuations = estimator.continuation_counts(
                counts[higher_order.length], higher_order.counts
            )
            counts[estimator.length] = saved(
                continuations, f"{folder}/{estimator.length}"
            )

        statistics = {
            estimator.length: estimator.statistics(counts[estimator.length])
            for estimator in estimators
        }
        uniform_prob = 1 / (statistics[1].distinct + 1)
        tables = []
        for estimator in estimators:
            lower_order = [
                table.where(col("kind") == _PROBABILITIES_LAYOUT.kind)
                for table in tables[-1:]
            ]
            entries = repartition_by_shard(
                shards,
                estimator.discounted(
                    counts[estimator.length], statistics[estimator.length]
                ),
                *lower_order,
            )
            tables.append(
                saved(
                    estimator.interpolated(entries, uniform_prob),
                    f"{model_folder}/{estimator.length}",
                )
            )

    weights = reduce(DataFrame.union, tables).where(col("kind") == WEIGHTS_LAYOUT.kind)
    return NgramModel(
        order, shards, weights, math.log(uniform_prob * statistics[1].backoffs().prod())
    )


def estimate_discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Estimate D(0) to D(3) from the numbers of n-grams that occur one to four times.

    Falls back to half the count if the data is too sparse or irregular to give positive discounts.
    """
    num_ngrams = np.array(counts_of_counts, float)
    counts = np.arange(1, 4)
    if num_ngrams.all():
        discounts = (
            counts
            - (counts + 1)
            * num_ngrams[0]
            / (num_ngrams[0] + 2 * num_ngrams[1])
            * num_ngrams[1:]
            / num_ngrams[:-1]
        )
        if discounts.min() > 0:
            return np.array([0, *discounts])
    return np.arange(4) / 2


def _profile_corpus(
    texts: DataFrame, order: int, max_hot_contexts: int
) -> tuple[int, np.ndarray]:
    """Return the word count and the sorted keys of the empty context and up to ``max_hot_contexts`` hot contexts."""

    def count_top_contexts(batches: Batches) -> Batches:
        for block in iter_ngram_blocks(batches, order):
            for length in range(order):
                keys, counts = np.unique(
                    hash_ngrams(block.words[:, :length]), return_counts=True
                )
                top_indices = np.argsort(-counts)[: max_hot_contexts + 1]
                yield pa.record_batch(
                    {
                        "key": keys[top_indices].view(np.int64),
                        "count": counts[top_indices],
                    }
                )

    totals = (
        texts.mapInArrow(count_top_contexts, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("n"))
    )
    top_counts = dict(
        totals.orderBy(col("key") != 0, desc("n"), "key")
        .limit(max_hot_contexts + 1)
        .collect()
    )
    return top_counts.get(0, 0), np.sort(
        np.array(list(top_counts), np.int64).view(np.uint64)
    )


@dataclass(frozen=True)
class _OrderStatistics:
    """Global statistics for one order, needed by every shard: its discounts and its totals per hot context key."""

    distinct: int
    discounts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    taken: np.ndarray

    def backoffs(self) -> np.ndarray:
        return self.taken / self.totals


class _OrderEstimator:
    """Counting, discounting and interpolation steps for a single n-gram order."""

    def __init__(self, length: int, order: int, shards: int, hot_contexts: np.ndarray):
        self.length = length
        self._is_highest = length == order
        self._shards = shards
        self._spread = hot_contexts
        words_field = ("words", "u8", (length,))
        self.counts = RecordLayout(2, np.dtype([words_field, ("count", "i8")]))
        # The probability of an entry is backoff * (gain + the probability of its suffix).
        self._entries = RecordLayout(
            3,
            np.dtype(
                [words_field, ("gain", "f4"), ("backoff", "f4"), ("frequency", "f4")]
            ),
        )

    def text_counts(self, texts: DataFrame) -> DataFrame:
        """Count the occurrences of each n-gram."""

        def count_ngrams(batches: Batches) -> Batches:
            return (
                self._partial_counts(block.words)
                for block in iter_ngram_blocks(batches, self.length)
            )

        return self._merged(texts.mapInArrow(count_ngrams, RECORD_BLOCK_SCHEMA))

    def continuation_counts(
        self, higher_order_counts: DataFrame, layout: RecordLayout
    ) -> DataFrame:
        """Count the distinct words that precede each n-gram."""

        def count_continuations(blocks: RecordBlocks) -> Batches:
            return (
                self._partial_counts(layout.unpack(packed)["words"][:, 1:])
                for _, packed in blocks
            )

        return self._merged(map_record_blocks(higher_order_counts, count_continuations))

    def statistics(self, counts: DataFrame) -> _OrderStatistics:
        """Compute global statistics, collecting at most five rows per hot context and five for all others combined."""

        def aggregate_counts(blocks: RecordBlocks) -> Batches:
            for _, packed in blocks:
                records = self.counts.unpack(packed)
                contexts = hash_ngrams(records["words"][:, :-1])
                hot_contexts = pa.array(
                    contexts.view(np.int64), mask=~find(self._spread, contexts)[0]
                )
                table = pa.table(
                    {
                        "context": hot_contexts,
                        "times": records["count"].clip(max=5),
                        "count": records["count"],
                    }
                )
                grouped = table.group_by(["context", "times"], use_threads=False)
                yield from grouped.aggregate(
                    [([], "count_all"), ("count", "sum")]
                ).to_batches()

        partial_stats = map_record_blocks(
            counts,
            aggregate_counts,
            "context long, times long, count_all long, count_sum long",
        )
        rows = (
            partial_stats.groupBy("context", "times")
            .agg(F.sum("count_all").alias("n"), F.sum("count_sum"))
            .collect()
        )
        discounts = estimate_discounts(
            [
                sum(row["n"] for row in rows if row["times"] == count)
                for count in (1, 2, 3, 4)
            ]
        )
        hot_stats = np.array(
            sorted(tuple(row) for row in rows if row["context"] is not None), np.int64
        ).reshape(-1, 4)
        keys, count_buckets, num_ngrams, totals = hot_stats.T
        contexts, context_indices = np.unique(
            keys.astype(np.uint64), return_inverse=True
        )
        discount_sums = np.bincount(
            context_indices, num_ngrams * discounts[count_buckets.clip(max=3)]
        )
        return _OrderStatistics(
            sum(row["n"] for row in rows),
            discounts,
            contexts,
            np.bincount(context_indices, totals),
            discount_sums,
        )

    def discounted(self, counts: DataFrame, statistics: _OrderStatistics) -> DataFrame:
        """Return the context backoff weights and the discounted n-grams, with the n-grams sharded by suffix."""

        def apply_discounts(blocks: RecordBlocks) -> Batches:
            for _, packed in blocks:
                records = self.counts.unpack(packed)
                words = records["words"]
                ngram_counts = records["count"]
                discounts = statistics.discounts[ngram_counts.clip(max=3)]
                contexts, context_indices = np.unique(
                    hash_ngrams(words[:, :-1]), return_inverse=True
                )
                totals = np.bincount(context_indices, ngram_counts)
                discount_sums = np.bincount(context_indices, discounts)
                is_hot, hot_indices = find(statistics.contexts, contexts)
                totals[is_hot], discount_sums[is_hot] = (
                    statistics.totals[hot_indices],
                    statistics.taken[hot_indices],
                )
                backoffs = discount_sums / totals
                yield self._weights(contexts[~is_hot], backoffs[~is_hot], 0)

                gains = (ngram_counts - discounts) / discount_sums[context_indices]
                entries = self._entries.table(
                    words,
                    gains,
                    0 if self._is_highest else backoffs[context_indices],
                    ngram_counts,
                )
                yield self._entries.send(
                    entries,
                    hash_ngrams(words[:, 1:] if self.length > 1 else words),
                    self._shards,
                )

        hot_weights = pa.Table.from_batches(
            [self._weights(statistics.contexts, statistics.backoffs(), 0)]
        )
        return map_record_blocks(counts, apply_discounts).union(
            counts.sparkSession.createDataFrame(hot_weights)
        )

    def interpolated(self, entries: DataFrame, uniform_prob: float) -> DataFrame:
        """Join n-grams with their suffix probabilities, returning weights and the probabilities for the next order."""

        def interpolate(records: np.ndarray, lower_order: np.ndarray) -> Batches:
            keys = hash_ngrams(records["words"])
            suffix_probs = uniform_prob
            if self.length > 1:
                suffix_probs = lower_order["probability"][
                    np.searchsorted(
                        lower_order["key"], hash_ngrams(records["words"][:, 1:])
                    )
                ]
            unscaled_probs = records["gain"].astype(np.float64) + suffix_probs
            yield self._weights(
                keys, unscaled_probs / suffix_probs, records["frequency"]
            )
            if not self._is_highest:
                yield _PROBABILITIES_LAYOUT.send(
                    _PROBABILITIES_LAYOUT.table(
                        keys, records["backoff"] * unscaled_probs
                    ),
                    keys,
                    self._shards,
                )

        def join_suffixes(blocks: RecordBlocks) -> Batches:
            lower_order = np.empty(0, _PROBABILITIES_LAYOUT.dtype)
            for kind, group in groupby(blocks, itemgetter(0)):
                if kind == WEIGHTS_LAYOUT.kind:
                    records = WEIGHTS_LAYOUT.gathered(group)
                    yield WEIGHTS_LAYOUT.send(records, records["key"], self._shards)
                elif kind == _PROBABILITIES_LAYOUT.kind:
                    records = _PROBABILITIES_LAYOUT.gathered(group)
                    lower_order = records.take(records["key"].argsort())
                else:
                    while len(
                        records := self._entries.gathered(group, _RECORDS_PER_BATCH)
                    ):
                        yield from interpolate(records, lower_order)

        return map_record_blocks(entries, join_suffixes)

    def _partial_counts(self, words: np.ndarray) -> pa.RecordBatch:
        records = _sum_ngram_counts(self.counts.table(words, 1))
        contexts = hash_ngrams(records["words"][:, :-1])
        shard_keys = np.where(
            find(self._spread, contexts)[0], hash_ngrams(records["words"]), contexts
        )
        return self.counts.send(records, shard_keys, self._shards)

    def _merged(self, partial_counts: DataFrame) -> DataFrame:
        """Merge partial counts into one record block per shard, summing duplicate n-grams incrementally."""

        def merge_counts(blocks: RecordBlocks) -> Batches:
            records = np.empty(0, self.counts.dtype)
            while len(batch := self.counts.gathered(blocks, _RECORDS_PER_BATCH)):
                records = _sum_ngram_counts(np.concatenate([records, batch]))
            if len(records):
                yield self.counts.keep(
                    records.take(hash_ngrams(records["words"][:, :-1]).argsort())
                )

        return map_record_blocks(
            repartition_by_shard(self._shards, partial_counts), merge_counts
        )

    def _weights(
        self, keys: np.ndarray, factors: np.ndarray, frequencies: np.ndarray | int
    ) -> pa.RecordBatch:
        weights = np.rint(np.log(factors) / WEIGHT_UNIT)
        return WEIGHTS_LAYOUT.send(
            WEIGHTS_LAYOUT.table(keys, weights, frequencies), keys, self._shards
        )


def _sum_ngram_counts(counts: np.ndarray) -> np.ndarray:
    return sum_by_key(counts, hash_ngrams(counts["words"]), "count")
