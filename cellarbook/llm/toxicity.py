"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

A lexicon overfits the documents it was learned from. To avoid target leakage, the labelled sample is split into
folds, and each row's features come from a lexicon learned on the other folds. One booster is trained per held-out
fold. The calibration is fitted on their out-of-fold predictions and applied to the mean score of all boosters.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    first,
    lit,
    pmod,
    xxhash64,
)

from cellarbook.llm.selection import text_hash, unpack_row, pack_row
from cellarbook.llm.toxicity_features import Lexicon, learn_lexicons, with_features
from cellarbook.session import materialize, materialize_with_metrics, run_concurrently
from cellarbook.sources.location import Location

MAX_TRAINING_ROWS = 20_000
NUM_FOLDS = 4
NUM_TREES = 10
TREE_DEPTH = 3
LEARNING_RATE = 0.3
MIN_LEAF_ROWS = 5

# Weight of the raw score in the final score. It preserves the ranking where the calibration curve is flat.
_TIE_BREAK = 0.01
# Training runs hundreds of small jobs, so partition counts scale with the sample size rather than the cluster size.
_TEXTS_PER_TASK = 2_000
_FEATURE_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier. Without boosters, it predicts ``prior`` for every text."""

    prior: float
    lexicon: Lexicon | None = None
    boosters: tuple[GBTClassificationModel, ...] = ()
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        metadata = json.loads(Location(spark, f"{path}/model.json").read_text())
        if metadata["lexicon"] is None:
            return cls(**metadata)
        *boosters, calibration = PipelineModel.load(f"{path}/trees").stages
        return cls(**metadata, boosters=tuple(boosters), calibration=calibration)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the new directory ``path``."""
        if self.boosters:
            PipelineModel([*self.boosters, self.calibration]).save(f"{path}/trees")
        Location(spark, f"{path}/model.json").write_text(
            json.dumps({"prior": self.prior, "lexicon": self.lexicon})
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    trees: int = NUM_TREES,
) -> ToxicityModel:
    """Train on the full text of at most ``max_training_rows`` documents with ``toxic`` set to 0 or 1 in ``labels``.

    Null labels and ids are ignored. Duplicate labels and texts count once, as toxic if any of their labels is toxic.
    If the sample lacks a class or has under two folds, the model predicts the smoothed toxic rate (0.5 if empty).
    """
    sample, metrics = materialize_with_metrics(
        _sample_training_rows(documents, labels, max_training_rows),
        toxic=count_if(col("label") == 1),
        folds=collect_set("fold"),
    )
    num_rows = metrics["count"]
    num_toxic = metrics["toxic"]
    prior = (num_toxic + 1) / (num_rows + 2)
    if num_toxic in (0, num_rows) or len(metrics["folds"]) < 2:
        return ToxicityModel(prior)

    sample = sample.repartition(1 + num_rows // _TEXTS_PER_TASK)
    *fold_lexicons, full_lexicon = learn_lexicons(
        sample, num_toxic / num_rows, NUM_FOLDS
    )
    folds = [
        with_features(sample.where(col("fold") == fold), lexicon)
        for fold, lexicon in enumerate(fold_lexicons)
    ]
    rows = materialize(
        reduce(DataFrame.union, folds)
        .select(
            array_to_vector("features").alias("features"), "label", "fold", "text_hash"
        )
        .repartition(1 + num_rows // _FEATURE_ROWS_PER_TASK)
        .sortWithinPartitions("text_hash")
    )

    def fit_fold(fold: int) -> tuple[GBTClassificationModel, DataFrame]:
        params = {
            "maxDepth": TREE_DEPTH,
            "stepSize": LEARNING_RATE,
            "minInstancesPerNode": MIN_LEAF_ROWS,
        }
        booster = GBTClassifier(maxIter=trees, maxBins=128, seed=0, **params).fit(
            rows.where(col("fold") != fold)
        )
        return booster, _with_raw_score(
            rows.where(col("fold") == fold), [booster]
        ).select("raw", "label")

    spark = documents.sparkSession
    boosters, holdout_scores = zip(
        *run_concurrently(
            spark, *(partial(fit_fold, fold) for fold in sorted(metrics["folds"]))
        )
    )
    # Anchor the curve at (0, 0) and (1, 1) so that it keeps increasing outside the observed score range.
    anchors = spark.range(2, numPartitions=1).select(col("id").cast("double"), "id")
    calibration = IsotonicRegression(featuresCol="raw").fit(
        reduce(DataFrame.union, [*holdout_scores, anchors])
    )
    return ToxicityModel(prior, full_lexicon, boosters, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``: the probability that a document is toxic, based only on its full text.

    Null text is scored as empty, and identical texts get the same score. Duplicate rows are preserved, and nothing is
    shuffled. Other columns pass through, nulls included; an existing ``score`` is replaced.
    """
    if not model.boosters:
        return documents.withColumn("score", lit(model.prior))
    features = with_features(pack_row(documents, "text"), model.lexicon)
    raw_scores = _with_raw_score(
        features.withColumn("features", array_to_vector("features")), model.boosters
    )
    score = (1 - _TIE_BREAK) * col("prediction") + _TIE_BREAK * col("raw")
    return unpack_row(
        model.calibration.transform(raw_scores).withColumn("score", score), "score"
    )


def _sample_training_rows(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text``, ``label`` and ``fold`` for the ``max_rows`` labelled ids with the lowest hashes."""
    label = col("toxic").cast("int")
    labels_by_id = labels.where(col("doc_id").isNotNull() & label.isin(0, 1)).groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_id.agg(F.max(label).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(text_hash())
        .agg(first("text").alias("text"), F.max("label").alias("label"))
        .withColumn("fold", pmod("text_hash", lit(NUM_FOLDS)))
    )


def _with_raw_score(
    rows: DataFrame, boosters: Sequence[GBTClassificationModel]
) -> DataFrame:
    """Add ``raw``, the boosters' mean probability."""
    rows = rows.withColumn("raw", lit(0.0))
    for booster in boosters:
        contribution = vector_to_array("probability")[1] / len(boosters)
        rows = (
            booster.transform(rows)
            .withColumn("raw", col("raw") + contribution)
            .select(*rows.columns)
        )
    return rows
