"""Jobs that split the training set, build features, and fit and evaluate the rent models."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.models import features as MF
from immolens.models import price as MP
from immolens.operators import attributes as A
from immolens.operators import history as H
from immolens.plans.attributes import latest_for_training, training_set
from immolens.plans.snapshots import new_run_rows
from immolens.plans.sqlparts import TRAINING_CTE
from immolens.session import new_output_dir, shared_root

# Parameter of the vector indexer: positions with at most this many values are categories.
MAX_CATEGORIES = 1500

# Models that are fitted at the same time.
FITS_AT_ONCE = 4

# The models that compete to price rents, and in how many parts the listings are held out in turn.
RENT_MODELS = (MP.FULL_LINEAR, MP.REDUCED_LINEAR, MP.REDUCED_GBT)
FOLDS = 5


def model_path(spark: SparkSession, name: str = "rent-full-linear") -> str:
    """Where the refitted rent model is saved (overwritten by each refit)."""
    return f"{shared_root(spark)}/immolens/models/{name}"


def staged_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training set written once and read back, so each fitting pass rescans a small table."""
    path = new_output_dir(spark, "training-rows")
    training_set(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return MF.split_train_test(staged_training_set(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side of each training-set listing, from a repeatable hash of its id."""
    return training_set(spark, tables_dir).select("list_id", MF.split_side().alias("side"))


SPLIT_SIDE_SQL = "CASE WHEN ((list_id % 2147483648 + 2147483648) % 2147483648) * 2654435761 % 4294967296 < 3006477107 THEN 'train' ELSE 'test' END"

SPLIT_TRAIN_TEST_SQL = f"WITH {TRAINING_CTE} SELECT list_id, {SPLIT_SIDE_SQL} AS side FROM training"

TRAIN_ROWS_CTE = f"{TRAINING_CTE}, train_rows AS (SELECT * FROM training WHERE {SPLIT_SIDE_SQL} = 'train')"

CATEGORY_INDEX_CTE = f"""{TRAIN_ROWS_CTE},
long AS (
  SELECT 'real_estate_type' AS feature, real_estate_type AS label FROM train_rows
  UNION ALL SELECT 'city_label', city_label FROM train_rows
  UNION ALL SELECT 'furnished', furnished FROM train_rows
  UNION ALL SELECT 'charges_included', charges_included FROM train_rows),
counts AS (SELECT feature, label, count(*) AS n FROM long GROUP BY ALL),
cat_index AS (
  SELECT feature, label,
    (row_number() OVER (PARTITION BY feature ORDER BY n DESC, label) - 1)::INTEGER AS idx, n
  FROM counts)
"""


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency rank of each categorical label among training rows."""
    train, _ = MF.split_train_test(training_set(spark, tables_dir))
    return MF.category_index(train)


INDEX_CATEGORIES_SQL = f"WITH {CATEGORY_INDEX_CTE} SELECT * FROM cat_index"


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot width and hot position of each training row's categorical labels."""
    train, _ = MF.split_train_test(training_set(spark, tables_dir))
    return MF.one_hot_positions(train, MF.category_index(train))


ONE_HOT_CATEGORIES_SQL = f"""
WITH {CATEGORY_INDEX_CTE},
levels AS (SELECT feature, count(*) AS levels FROM cat_index GROUP BY feature),
long_rows AS (
  SELECT list_id, 'real_estate_type' AS feature, real_estate_type AS label FROM train_rows
  UNION ALL SELECT list_id, 'city_label', city_label FROM train_rows
  UNION ALL SELECT list_id, 'furnished', furnished FROM train_rows
  UNION ALL SELECT list_id, 'charges_included', charges_included FROM train_rows)
SELECT list_id, l.feature, (levels - 1)::INTEGER AS size, CASE WHEN idx < levels - 1 THEN idx END AS hot
FROM long_rows l JOIN cat_index c ON l.feature = c.feature AND l.label = c.label JOIN levels v ON l.feature = v.feature
"""


def _one_hot_sql(feature: str) -> str:
    return f"""(SELECT list_transform(range(0, (SELECT count(*) FROM cat_index WHERE feature = '{feature}') - 1),
        lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END)
      FROM cat_index c WHERE c.feature = '{feature}' AND c.label = t.{feature})"""


def _assembled(name: str, rows: str) -> str:
    """Full feature vectors of ``rows`` (rows with a label unseen in training are left out)."""
    seen = " AND ".join(
        f"EXISTS (SELECT 1 FROM cat_index c WHERE c.feature = '{f}' AND c.label = t.{f})"
        for f in ["city_label", "real_estate_type", "furnished", "charges_included"]
    )
    return f"""{name} AS (
  SELECT t.*, list_concat({_one_hot_sql('city_label')}, [square::DOUBLE], {_one_hot_sql('real_estate_type')},
    [rooms::DOUBLE], {_one_hot_sql('furnished')}, {_one_hot_sql('charges_included')}) AS features
  FROM {rows} t WHERE {seen})"""


ASSEMBLED_CTE = f"""{CATEGORY_INDEX_CTE},
{_assembled("assembled", "train_rows")}
"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full feature vector of each training row, as an array of doubles."""
    train, _ = sides(spark, tables_dir)
    model, out = MF.fit_features(train, MF.FULL_FEATURES)
    return MF.transform_features(model, train, out, ["list_id"])


ASSEMBLE_FEATURES_SQL = f"WITH {ASSEMBLED_CTE} SELECT list_id, features FROM assembled"


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full feature vectors rescaled to [0, 1] by the training range of each position."""
    train, _ = sides(spark, tables_dir)
    model, out = MF.fit_features(train, MF.FULL_FEATURES, scale=True)
    return MF.transform_features(model, train, out, ["list_id"])


SCALE_FEATURES_SQL = f"""
WITH {ASSEMBLED_CTE},
pos AS (SELECT list_id, unnest(features) AS x, unnest(range(0, len(features))) AS i FROM assembled),
rng AS (SELECT i, min(x) AS lo, max(x) AS hi FROM pos GROUP BY i),
scaled AS (SELECT list_id, pos.i, CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END AS v
           FROM pos JOIN rng USING (i))
SELECT list_id, list(v ORDER BY i) AS features FROM scaled GROUP BY list_id
"""


def index_feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full feature vectors with low-cardinality positions replaced by their value ranks."""
    train, test = sides(spark, tables_dir)
    model, out = MF.fit_features(train, MF.FULL_FEATURES, index_vector=MAX_CATEGORIES)
    tagged = [
        MF.transform_features(model, rows.withColumn("side", F.lit(side)), out, ["list_id", "side"])
        for rows, side in [(train, "train"), (test, "test")]
    ]
    return tagged[0].unionByName(tagged[1])


INDEX_FEATURE_VECTOR_SQL = f"""
WITH {CATEGORY_INDEX_CTE},
sided AS (SELECT *, {SPLIT_SIDE_SQL} AS side FROM training),
{_assembled("asm", "sided")},
pos AS (SELECT list_id, side, unnest(features) AS x, unnest(range(0, len(features))) AS i FROM asm),
seen AS (SELECT DISTINCT i, x FROM pos WHERE side = 'train'),
ranks AS (SELECT i, x, (row_number() OVER (PARTITION BY i ORDER BY x) - 1)::DOUBLE AS r,
            count(*) OVER (PARTITION BY i) AS nd FROM seen),
nd AS (SELECT DISTINCT i, nd FROM ranks),
valued AS (
  SELECT p.list_id, p.side, p.i,
    CASE WHEN nd.nd <= {MAX_CATEGORIES} THEN r.r ELSE p.x END AS v,
    nd.nd <= {MAX_CATEGORIES} AND r.r IS NULL AS unseen
  FROM pos p JOIN nd USING (i) LEFT JOIN ranks r ON p.i = r.i AND p.x = r.x)
SELECT list_id, side, list(v ORDER BY i) AS features FROM valued
GROUP BY list_id, side HAVING NOT bool_or(unseen)
"""


def _fit(spark: SparkSession, tables_dir: str, variant: MP.Variant) -> tuple[DataFrame, DataFrame, PipelineModel]:
    train, test = sides(spark, tables_dir)
    train = train.cache()
    return train, test, MP.fit_price_model(train, variant)


def fit_linear_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the elastic-net rent model on scaled full features."""
    _, test, model = _fit(spark, tables_dir, MP.FULL_LINEAR)
    return MP.score(model, test).select("list_id", "prediction")


def fit_gbt_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the boosted-trees rent model on reduced features."""
    _, test, model = _fit(spark, tables_dir, MP.REDUCED_GBT)
    return MP.score(model, test).select("list_id", "prediction")


def score_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rents predicted by the full linear model, with residuals."""
    _, test, model = _fit(spark, tables_dir, MP.FULL_LINEAR)
    return MP.score(model, test)


def evaluate_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the full linear model on held-out rows, with test and scored counts."""
    _, test, model = _fit(spark, tables_dir, MP.FULL_LINEAR)
    return MP.rmse_report(MP.score(model, test), test)


def _train_and_evaluate(spark: SparkSession, tables_dir: str, variant: MP.Variant) -> DataFrame:
    train, test, model = _fit(spark, tables_dir, variant)
    return MP.evaluate(train, test, MP.score(model, test))


def refit_and_save(spark: SparkSession, rows: DataFrame) -> tuple[PipelineModel, PipelineModel]:
    """Refit the full linear model on every row, overwrite the saved model; return it and its reload."""
    model = MP.fit_price_model(rows, MP.FULL_LINEAR)
    return model, MP.save_model(model, model_path(spark))


def train_price_model_full_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the full linear rent model on held-out rows, then refit on all rows and save it.

    The training set is written once and serves both the evaluation and the refit.
    """
    rows = staged_training_set(spark, tables_dir).cache()
    train, test = MF.split_train_test(rows)
    model = MP.fit_price_model(train, MP.FULL_LINEAR)
    report = MP.evaluate(train, test, MP.score(model, test)).cache()
    report.count()
    refit_and_save(spark, rows)
    return report


def train_price_model_reduced_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the reduced-feature linear rent model on held-out rows."""
    return _train_and_evaluate(spark, tables_dir, MP.REDUCED_LINEAR)


def train_price_model_reduced_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the reduced-feature boosted-trees rent model on held-out rows."""
    return _train_and_evaluate(spark, tables_dir, MP.REDUCED_GBT)


def compare_price_models(
    spark: SparkSession, rows: DataFrame, variants: tuple[MP.Variant, ...] = RENT_MODELS, folds: int = FOLDS
) -> DataFrame:
    """Cross-validated error of each variant, beside that of predicting the mean rent.

    A listing's fold is its id modulo ``folds``; models fitted on the other folds
    predict it. Only rows whose labels all occur in the other folds are scored, for
    every variant alike. It is an error if there are none.
    """
    rows = rows.withColumn("fold", F.pmod("list_id", F.lit(folds))).cache()
    sums = {r.fold: (r.total, r.n) for r in rows.groupBy("fold").agg(F.sum("price").alias("total"), F.count("*").alias("n")).collect()}
    total, n_rows = (sum(values) for values in zip(*sums.values())) if sums else (0, 0)
    tests = {}
    for fold in sums:
        others = rows.where(F.col("fold") != fold)
        known = MP.with_known_labels(rows.where(F.col("fold") == fold), others, MF.FULL_FEATURES).cache()
        if not known.isEmpty():
            tests[fold] = others, known
    if not tests:
        raise ValueError("no listing can be scored: none shares its labels with another fold")

    @inheritable_thread_target(spark)
    def scored(task: tuple[MP.Variant, int]) -> DataFrame:
        variant, fold = task
        others, known = tests[fold]
        mean = (total - sums[fold][0]) / (n_rows - sums[fold][1])
        return MP.score(MP.fit_price_model(others, variant), known).select(
            F.lit(variant.name).alias("model"), "residual", (F.col("price") - mean).alias("from_mean")
        )

    with ThreadPool(FITS_AT_ONCE) as pool:
        results = reduce(DataFrame.unionByName, pool.map(scored, [(v, fold) for v in variants for fold in tests]))
    return results.groupBy("model").agg(
        F.lit(n_rows).cast("long").alias("n_rows"),
        F.count("*").alias("n_scored"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
        F.sqrt(F.avg(F.col("from_mean") * F.col("from_mean"))).alias("baseline_rmse"),
    )


def choose_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rent models compared on the same held-out listings; the best is refitted on all rows and saved.

    Of equal errors the first name wins. The saved model is ``rent-chosen``, see :func:`model_path`.
    """
    rows = staged_training_set(spark, tables_dir).cache()
    report = compare_price_models(spark, rows).cache()
    best = report.orderBy("rmse", "model").first().model
    variant = next(variant for variant in RENT_MODELS if variant.name == best)
    MP.save_model(MP.fit_price_model(rows, variant), model_path(spark, "rent-chosen"))
    return report.withColumn("chosen", F.col("model") == best)


def refit_and_save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the refitted, saved and reloaded full linear model on every training row."""
    rows = staged_training_set(spark, tables_dir).cache()
    _, reloaded = refit_and_save(spark, rows)
    return reloaded.transform(rows).select("list_id", "prediction")


def score_with_saved_model(spark: SparkSession, tables_dir: str, saved: str) -> DataFrame:
    """The rent model saved at ``saved``, applied to every current Paris house or flat rental.

    Segment rows keep a NULL price (they are scored, not trained on); rows with
    a NULL feature or a label unseen when fitting are skipped. Nothing is fitted.
    """
    return _apply_saved(spark, latest_for_training(spark, tables_dir), saved)


def _apply_saved(spark: SparkSession, latest: DataFrame, saved: str) -> DataFrame:
    rows = A.fill_defaults(A.segment_rows(latest))
    complete = rows.na.drop(subset=MF.FULL_FEATURES)
    return MP.load_model(spark, saved).transform(complete).select("list_id", "price", "prediction")


def score_incoming_listings(spark: SparkSession, tables_dir: str, saved: str | None = None) -> DataFrame:
    """The Paris house and flat rentals of the newest runs, priced by the saved rent model.

    Nothing is fitted; without a saved model the job fails. ``residual`` is NULL
    for a listing without a price. Only the incoming rows decide which version
    of a listing is its latest.
    """
    incoming = new_run_rows(spark, tables_dir, new_output_dir(spark, "incoming"))
    scored = _apply_saved(spark, H.latest_versions(incoming), saved or model_path(spark))
    return scored.withColumn("residual", F.col("prediction") - F.col("price"))


def score_latest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current Paris house and flat rentals scored by a rent model fitted on the same tables and saved."""
    refit_and_save(spark, staged_training_set(spark, tables_dir))
    return score_with_saved_model(spark, tables_dir, model_path(spark))


def _staged_country(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of every department, written once and read back."""
    path = new_output_dir(spark, "country-training-rows")
    # Inside a struct, an unknown department does not make the row incomplete.
    place = F.struct("location.department_id").alias("place")
    A.build_training_set(latest_for_training(spark, tables_dir), place, department=None).write.parquet(path)
    return MF.split_train_test(spark.read.parquet(path).select("*", "place.department_id").drop("place"))


def _errors(scored: DataFrame, by: str) -> DataFrame:
    error = F.col("rent") - F.col("price")
    return scored.groupBy(by).agg(F.count("*").alias("n_scored"), F.sqrt(F.avg(error * error)).alias("rmse"))


def rent_model_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduced linear rent model fitted and evaluated for every department on its own rows.

    The few departments are fitted side by side; their test rows are then scored
    and summed up in one job. A department without training rows keeps its row.
    """
    train, test = (rows.where("department_id IS NOT NULL") for rows in _staged_country(spark, tables_dir))
    variant = MP.REDUCED_LINEAR
    known = MP.with_known_labels(test, train, variant.features, within=["department_id"])

    @inheritable_thread_target(spark)
    def scored(department: str) -> DataFrame:
        own = F.col("department_id") == department
        model = MP.fit_price_model(train.where(own), variant)
        return MP.rent_scores(model, known.where(own), variant.label, ["department_id"])

    means = train.groupBy("department_id").agg(F.count("*").alias("n_train"), F.avg("price").alias("mean_price"))
    departments = [row.department_id for row in means.select("department_id").collect()]
    results = spark.createDataFrame([], "list_id long, department_id string, price long, rent double")
    with ThreadPool(FITS_AT_ONCE) as pool:
        for result in pool.map(scored, departments):
            results = results.unionByName(result)

    error = F.col("price") - F.col("mean_price")
    baselines = (
        test.select("department_id", "price")
        .join(means.select("department_id", "mean_price"), "department_id", "left")
        .groupBy("department_id")
        .agg(F.count("*").alias("n_test"), F.sqrt(F.avg(error * error)).alias("baseline_rmse"))
    )
    report = means.join(baselines, "department_id", "full").join(_errors(results, "department_id"), "department_id", "left")
    counts = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_train", "n_test", "n_scored")]
    return report.select("department_id", *counts, "rmse", "baseline_rmse")


def rent_model_whole_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reduced linear model over all departments, learned on rent and on rent per square metre.

    Both errors are in euros of rent, so the two labels can be compared.
    """
    train, test = _staged_country(spark, tables_dir)
    train = train.cache()
    results = None
    for label in ("price", "price_per_square"):
        variant = replace(MP.REDUCED_LINEAR, label=label)
        known = MP.with_known_labels(test, train, variant.features)
        scored = MP.rent_scores(MP.fit_price_model(train, variant), known, label).withColumn("label", F.lit(label))
        results = scored if results is None else results.unionByName(scored)

    error = F.col("price") - train.agg(F.avg("price")).scalar()
    tested = test.agg(F.count("*").alias("n_test"), F.sqrt(F.avg(error * error)).alias("baseline_rmse"))
    labels = spark.createDataFrame([("price",), ("price_per_square",)], "label string")
    return labels.join(_errors(results, "label"), "label", "left").select(
        "label",
        train.agg(F.count("*")).scalar().alias("n_train"),
        tested.select("n_test").scalar().alias("n_test"),
        F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"),
        "rmse",
        tested.select("baseline_rmse").scalar().alias("baseline_rmse"),
    )
