"""Learn bottle prices from product attributes, to value SKUs that have no quotes.

Log price is modelled as a ridge regression on the attributes plus a premium per brand. Brand cardinality grows
with the catalog, so premiums are stored as a table of smoothed mean residuals rather than as model coefficients.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    lit,
    log,
    log1p,
    percentile_approx,
    right,
    signum,
    sqrt,
    when,
)

from cellarbook.catalog.products import ATTRIBUTES, get_latest_products
from cellarbook.operators.joins import splittable_join
from cellarbook.operators.ranking import exact_medians

logger = logging.getLogger(__name__)

CATEGORICAL_FEATURES = (
    "product_category_id",
    "region_id",
    "sub_varietal_id",
    "grape_variety",
    "grain_variety",
    "blend",
    "barrel_type",
)
NUMERIC_FEATURES = ("abv", "bottle_ml", "age", "year")
# SKUs that end in these characters are held out for testing.
TEST_SPLIT_SUFFIXES = ("0", "5")

_RIDGE_PENALTY = 0.001
# Shrink each brand's premium towards 0 as if it had this many extra products with a zero residual.
_BRAND_PRIOR_PRODUCTS = 1.0


def compute_median_prices(clean_quotes: DataFrame) -> DataFrame:
    """Return the exact median price of each SKU as ``actual_price``."""
    return exact_medians(clean_quotes, ["sku"], "price").withColumnRenamed(
        "price", "actual_price"
    )


def get_product_attributes(catalog: DataFrame) -> DataFrame:
    """Return each SKU's latest values for the attributes used by the model."""
    return get_latest_products(
        catalog, *dict.fromkeys(["brand_id", *CATEGORICAL_FEATURES, *ATTRIBUTES])
    )


def build_labelled_products(catalog: DataFrame, clean_quotes: DataFrame) -> DataFrame:
    """Return each SKU's attributes, ``actual_price`` and ``split`` (train, test or unquoted)."""
    is_held_out = right("sku", lit(1)).isin(*TEST_SPLIT_SUFFIXES)
    split = (
        when(col("actual_price").isNull(), "unquoted")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return (
        get_product_attributes(catalog)
        .join(compute_median_prices(clean_quotes), "sku", "left")
        .withColumn("split", split)
    )


@dataclass(frozen=True)
class PriceModel:
    """A regression on product attributes, combined with a ``brand_id, premium`` lookup table."""

    regression: PipelineModel
    premiums: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        """Load a model saved by :func:`train_price_model`."""
        return cls(
            PipelineModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/premiums"),
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``predicted_price``. Missing and unseen attributes and brands are allowed."""
        scored = splittable_join(
            self.regression.transform(_with_features(products)),
            self.premiums,
            ["brand_id"],
            "left",
        )
        price = exp(col("prediction") + coalesce("premium", lit(0.0)))
        return scored.select(*products.columns, price.alias("predicted_price"))


def train_price_model(products: DataFrame, path: str) -> None:
    """Fit a model on the train split of :func:`build_labelled_products` and save it to the new folder ``path``.

    If the train split is empty, the model predicts one dollar for every product.
    """
    train_df = _with_features(products.where(col("split") == "train")).withColumn(
        "label", log("actual_price")
    )
    quantile_exprs = [
        percentile_approx(f"{name}_known", [0.02, 0.5, 0.98])
        for name in NUMERIC_FEATURES
    ]
    row_count, *quantiles = train_df.agg(count("*"), *quantile_exprs).first()
    text_cols, index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_FEATURES]
        for suffix in ("text", "index", "vector")
    )
    numeric_cols = [
        f"{name}_{suffix}"
        for name in NUMERIC_FEATURES
        for suffix in ("value", "missing")
    ]
    stages = [
        _build_scaler(quantiles),
        StringIndexer(inputCols=text_cols, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=[*vector_cols, *numeric_cols], outputCol="features"),
        LinearRegression(regParam=_RIDGE_PENALTY),
    ]
    if not row_count:
        logger.warning(
            "No quoted SKU is left to learn prices from, so all predicted prices are 1"
        )
        stages = [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
    Pipeline(stages=stages).fit(train_df).save(f"{path}/regression")

    predictions = (
        PipelineModel.load(f"{path}/regression")
        .transform(train_df)
        .where(col("brand_id").isNotNull())
    )
    premium = F.sum(col("label") - col("prediction")) / (
        count("*") + _BRAND_PRIOR_PRODUCTS
    )
    predictions.groupBy("brand_id").agg(premium.alias("premium")).write.parquet(
        f"{path}/premiums"
    )


def compute_test_rmse(predictions: DataFrame) -> Row:
    """Return the log-price RMSE on the test split for the ``model`` and the ``baseline`` (the training mean)."""
    actual = log("actual_price")
    train_mean = predictions.where(col("split") == "train").agg(avg(actual)).scalar()
    errors = predictions.where(col("split") == "test").select(
        (log("predicted_price") - actual).alias("model"),
        (train_mean - actual).alias("baseline"),
    )
    return errors.agg(
        *(sqrt(avg(col(name) ** 2)).alias(name) for name in errors.columns)
    ).first()


def _with_features(products: DataFrame) -> DataFrame:
    features = {
        f"{name}_text": concat_ws("=", lit(name), col(name).cast("string"))
        for name in CATEGORICAL_FEATURES
    }
    for name in NUMERIC_FEATURES:
        value = when(
            F.abs(col(name).cast("double")) < math.inf, col(name).cast("double")
        )
        features[f"{name}_known"] = (
            signum(value) * log1p(F.abs(value)) if name == "bottle_ml" else value
        )
        features[f"{name}_missing"] = value.isNull().cast("double")
    return products.withColumns(features)


def _build_scaler(quantiles: list[list[float] | None]) -> SQLTransformer:
    """Build a scaler that centres numeric features on the training median and imputes it for null or non-finite values.

    The arctangent is nearly linear over the typical range. It preserves the order of outliers while limiting
    the effect of a mistyped value on the fit or a prediction.
    """
    columns = []
    for name, feature_quantiles in zip(NUMERIC_FEATURES, quantiles):
        low, median, high = feature_quantiles or (0.0, 0.0, 0.0)
        scaled = f"({name}_known - double('{median}')) / double('{high - low or 1.0}')"
        columns.append(f"coalesce(atan({scaled}), 0D) AS {name}_value")
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")
