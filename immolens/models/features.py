"""Features of the rent models, built from the training set.

Categorical columns are indexed by falling frequency over training rows (ties
by label text) and one-hot encoded with the last level dropped; numeric
columns are used as they are. All statistics come from training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Multiplier and bounds of the id hash that decides the side: about 70% of ids train.
SPLIT_MULTIPLIER = 2654435761
SPLIT_MODULUS = 4294967296
SPLIT_TRAIN_BELOW = 3006477107

# Features in vector order; categorical ones are one-hot encoded.
FULL_FEATURES = ["city_label", "square", "real_estate_type", "rooms", "furnished", "charges_included"]
REDUCED_FEATURES = ["city_label", "square", "real_estate_type"]
CATEGORICAL = {"city_label", "real_estate_type", "furnished", "charges_included"}
INDEXED_CATEGORIES = ["real_estate_type", "city_label", "furnished", "charges_included"]
LABEL = "price"


def split_side(list_id: str = "list_id"):
    """``'train'`` or ``'test'`` from an arithmetic hash of the id alone."""
    reduced = F.pmod(F.col(list_id), F.lit(2147483648))
    hashed = F.pmod(reduced * F.lit(SPLIT_MULTIPLIER), F.lit(SPLIT_MODULUS))
    return F.when(hashed < F.lit(SPLIT_TRAIN_BELOW), F.lit("train")).otherwise(F.lit("test"))


def split_train_test(rows: DataFrame, method: str = "hash", seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Training and test rows.

    ``method="hash"`` (the default) decides by an arithmetic hash of ``list_id``,
    so the split never depends on partitioning and no id is on both sides.
    ``method="random"`` is Spark's seeded ``randomSplit`` (70/30) by row, which
    can change with partitioning and put copies of an id on both sides.
    """
    if method == "random":
        train, test = rows.randomSplit([0.7, 0.3], seed=seed)
        return train, test
    if method != "hash":
        raise ValueError(f"method must be 'hash' or 'random', not {method!r}")
    sided = rows.withColumn("side", split_side())
    return (
        sided.filter(F.col("side") == "train").drop("side"),
        sided.filter(F.col("side") == "test").drop("side"),
    )


def category_index(train: DataFrame, columns: list[str] = INDEXED_CATEGORIES) -> DataFrame:
    """``(feature, label, idx, n)``: each label's frequency rank among training rows, from 0."""
    long = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("label")) for c in columns])
        ).alias("e")
    ).select("e.*")
    counts = long.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("label"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int")).select("feature", "label", "idx", "n")


def one_hot_positions(train: DataFrame, index: DataFrame) -> DataFrame:
    """``(list_id, feature, size, hot)``: one-hot width (levels - 1) and the hot position, NULL for the last level."""
    levels = index.groupBy("feature").agg(F.count(F.lit(1)).alias("levels"))
    features = INDEXED_CATEGORIES
    long = train.select(
        "list_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("label")) for c in features])).alias("e"),
    ).select("list_id", "e.*")
    joined = long.join(index.select("feature", "label", "idx"), ["feature", "label"]).join(levels, "feature")
    return joined.select(
        "list_id",
        "feature",
        (F.col("levels") - 1).cast("int").alias("size"),
        F.when(F.col("idx") < F.col("levels") - 1, F.col("idx")).cast("int").alias("hot"),
    )


def usable_categoricals(train: DataFrame, features: list[str]) -> list[str]:
    """Features to keep: numeric ones, and categorical ones with two or more training levels.

    One-hot encoding a single level gives no position (and Spark's encoder
    rejects it), so such a column is left out of the model.
    """
    cats = [c for c in features if c in CATEGORICAL]
    if not cats:
        return list(features)
    counts = train.agg(*[F.countDistinct(c).alias(c) for c in cats]).first()
    return [c for c in features if c not in CATEGORICAL or counts[c] >= 2]


def feature_stages(features: list[str], scale: bool = False, index_vector: int | None = None) -> tuple[list, str]:
    """Indexer, encoder and assembler stages (plus scaler or vector indexer); returns stages and output column."""
    cats = [c for c in features if c in CATEGORICAL]
    stages: list = []
    if cats:
        stages.append(
            StringIndexer(
                inputCols=cats,
                outputCols=[f"{c}_idx" for c in cats],
                handleInvalid="skip",
                stringOrderType="frequencyDesc",
            )
        )
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}_idx" for c in cats],
                outputCols=[f"{c}_vec" for c in cats],
                dropLast=True,
                handleInvalid="error",
            )
        )
    inputs = [f"{c}_vec" if c in CATEGORICAL else c for c in features]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="assembled", handleInvalid="skip"))
    out = "assembled"
    if scale:
        stages.append(MinMaxScaler(inputCol="assembled", outputCol="scaled"))
        out = "scaled"
    if index_vector is not None:
        stages.append(
            VectorIndexer(inputCol=out, outputCol="indexed", maxCategories=index_vector, handleInvalid="skip")
        )
        out = "indexed"
    return stages, out


def fit_features(train: DataFrame, features: list[str], scale: bool = False, index_vector: int | None = None):
    stages, out = feature_stages(usable_categoricals(train, features), scale=scale, index_vector=index_vector)
    return Pipeline(stages=stages).fit(train), out


def as_array(df: DataFrame, vector_col: str, keep: list[str]) -> DataFrame:
    return df.select(*keep, vector_to_array(F.col(vector_col)).alias("features"))


def transform_features(model: PipelineModel, rows: DataFrame, out: str, keep: list[str]) -> DataFrame:
    return as_array(model.transform(rows), out, keep)
