"""Fitting, scoring and evaluating the rent models with Spark ML.

Every stage (indexers, encoders, scaler, regression) is fitted on training
rows only, inside one ``Pipeline``; test rows whose labels were not seen in
training are skipped by the indexers and reported as unscored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.models.features import CATEGORICAL, FULL_FEATURES, LABEL, REDUCED_FEATURES, feature_stages, usable_categoricals

# Elastic-net linear regression settings of the rent model.
LINEAR_PARAMS = {"maxIter": 100, "regParam": 0.3, "elasticNetParam": 0.8}
# Boosted-trees settings of the rent model.
GBT_PARAMS = {"maxIter": 10, "maxBins": 1000, "seed": 42}


@dataclass(frozen=True)
class Variant:
    """One rent model: its features, whether they are scaled, its regressor, and what it learns to predict."""

    name: str
    features: list[str]
    scale: bool
    estimator: str
    label: str = LABEL

    def regressor(self, features_col: str):
        if self.estimator == "linear":
            return LinearRegression(featuresCol=features_col, labelCol=self.label, **LINEAR_PARAMS)
        return GBTRegressor(featuresCol=features_col, labelCol=self.label, **GBT_PARAMS)


FULL_LINEAR = Variant("full_linear", FULL_FEATURES, True, "linear")
REDUCED_LINEAR = Variant("reduced_linear", REDUCED_FEATURES, True, "linear")
REDUCED_GBT = Variant("reduced_gbt", REDUCED_FEATURES, False, "gbt")


def fit_price_model(train: DataFrame, variant: Variant, index_vector: int | None = None) -> PipelineModel:
    """Fit the variant's whole pipeline on training rows; an empty training side is an error."""
    if train.isEmpty():
        raise ValueError("no training rows: the rent model cannot be fitted")
    features = usable_categoricals(train, variant.features)
    stages, out = feature_stages(features, scale=variant.scale, index_vector=index_vector)
    return Pipeline(stages=stages + [variant.regressor(out)]).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predictions for rows whose labels the model has seen; ``residual`` = prediction - price."""
    scored = model.transform(rows)
    return scored.select(
        "list_id", "price", "prediction", (F.col("prediction") - F.col("price")).alias("residual")
    )


def with_known_labels(rows: DataFrame, train: DataFrame, features: list[str], within: list[str] = []) -> DataFrame:
    """Rows whose categorical ``features`` all have a label that training rows have too.

    This also covers a column that the model leaves out. Training rows count
    only if they agree in the ``within`` columns.
    """
    for feature in features:
        if feature in CATEGORICAL:
            keys = [*within, feature]
            rows = rows.join(train.select(*keys).distinct(), keys, "left_semi")
    return rows


def rent_scores(model: PipelineModel, rows: DataFrame, label: str, keep: list[str] = []) -> DataFrame:
    """Each row's price beside its predicted rent, which is prediction times area for a price per square metre."""
    rent = F.col("prediction") * F.col("square") if label == "price_per_square" else F.col("prediction")
    return model.transform(rows).select("list_id", *keep, "price", rent.alias("rent"))


def rmse_report(scored: DataFrame, test: DataFrame) -> DataFrame:
    """One row: test rows, scored rows and the RMSE over scored rows."""
    n_test = test.agg(F.count(F.lit(1))).scalar()
    return scored.agg(
        F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse")
    ).select(n_test.alias("n_test"), "n_scored", "rmse")


def evaluate(train: DataFrame, test: DataFrame, scored: DataFrame) -> DataFrame:
    """One row: training, test and scored counts, RMSE, and the RMSE of predicting the training mean.

    The training mean and counts are scalar subqueries, so the report is one
    small aggregate per input and nothing is joined.
    """
    mean_price = train.agg(F.avg(LABEL)).scalar()
    n_train = train.agg(F.count(F.lit(1))).scalar()
    baseline = test.select((F.col(LABEL) - mean_price).alias("_err")).agg(
        F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("baseline_rmse")
    ).scalar()
    return rmse_report(scored, test).select(
        n_train.alias("n_train"), "n_test", "n_scored", "rmse", baseline.alias("baseline_rmse")
    )


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Overwrite the saved model at ``path`` and return it as reloaded from there."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """The model saved at ``path``; an error that names the path when there is none."""
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as missing:
        raise FileNotFoundError(f"no saved rent model at {path}") from missing
    return PipelineModel.load(path)
