"""The rent models on the sf0.01 tables: repeatable split, bars on the error, saved-model reload."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from immolens.models import features as MF
from immolens.models import price as MP
from immolens.plans import attributes, models
from tests.conftest import tables_dir


def test_split_does_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7919 + 1300000000).alias("list_id"))
    a = {r.list_id: r.side for r in rows.repartition(2).select("list_id", MF.split_side().alias("side")).collect()}
    b = {r.list_id: r.side for r in rows.repartition(8).select("list_id", MF.split_side().alias("side")).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.65 < share < 0.75


def test_each_model_beats_the_mean_price(spark):
    d = tables_dir("sf0.01")
    for job in (models.train_price_model_reduced_linear, models.train_price_model_reduced_gbt):
        r = job(spark, d).first()
        assert r.n_scored <= r.n_test and r.n_train > 0
        assert r.rmse < r.baseline_rmse


def test_reloaded_model_predicts_the_same(spark):
    rows = attributes.training_set(spark, tables_dir("sf0.01")).cache()
    model, reloaded = models.refit_and_save(spark, rows)
    a = {r.list_id: r.prediction for r in model.transform(rows).collect()}
    b = {r.list_id: r.prediction for r in reloaded.transform(rows).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
    assert isinstance(PipelineModel.load(models.model_path(spark)), PipelineModel)


def test_unseen_labels_are_skipped_and_counted(spark):
    rows = attributes.training_set(spark, tables_dir("sf0.01"))
    train, test = MF.split_train_test(rows)
    test = test.withColumn("city_label", F.when(F.col("square") > 40, F.lit("Nowhere 00000")).otherwise(F.col("city_label")))
    model = MP.fit_price_model(train, MP.FULL_LINEAR)
    report = MP.rmse_report(MP.score(model, test), test).first()
    assert report.n_scored < report.n_test


def test_empty_training_side_is_an_error(spark):
    rows = attributes.training_set(spark, tables_dir("sf0.01")).filter(F.lit(False))
    try:
        MP.fit_price_model(rows, MP.FULL_LINEAR)
    except ValueError as exc:
        assert "no training rows" in str(exc)
    else:
        raise AssertionError("fitting on no rows must fail")


def _rows(spark, rows):
    # Training rows made up for the test.
    return spark.createDataFrame(rows, "list_id long, city_label string, square int, real_estate_type string, "
                                       "rooms int, furnished string, charges_included string, price long")


def test_a_single_level_column_is_left_out(spark):
    rows = _rows(spark, [(i, f"Zone {i % 3}", 20 + i, "Appartement", 1 + i % 2, "Meublé", "Oui", 500 + 10 * i)
                         for i in range(30)])
    assert MF.usable_categoricals(rows, MF.FULL_FEATURES) == ["city_label", "square", "rooms"]
    model = MP.fit_price_model(rows, MP.FULL_LINEAR)
    assert MP.score(model, rows).count() == 30


def test_vector_indexing_skips_unseen_values_only_when_asked(spark):
    train = _rows(spark, [(i, f"Zone {i % 2}", 20 + i % 5, "Appartement" if i % 3 else "Maison", 1, "Meublé",
                           "Oui" if i % 2 else "Non", 400 + 30 * (i % 5)) for i in range(40)])
    test = _rows(spark, [(100, "Zone 0", 21, "Maison", 1, "Meublé", "Oui", 430),
                         (101, "Zone 1", 99, "Maison", 1, "Meublé", "Oui", 900)])
    plain = MP.fit_price_model(train, MP.REDUCED_LINEAR)
    indexed = MP.fit_price_model(train, MP.REDUCED_LINEAR, index_vector=1500)
    assert sorted(r.list_id for r in MP.score(plain, test).collect()) == [100, 101]
    assert [r.list_id for r in MP.score(indexed, test).collect()] == [100]


def test_department_models_use_their_own_rows_and_agree_with_the_paris_model(spark):
    d = tables_dir("sf0.01")
    rows = {r.department_id: r for r in models.rent_model_by_department(spark, d).collect()}
    paris = models.train_price_model_reduced_linear(spark, d).first()
    assert len(rows) > 1 and None not in rows
    assert (rows["75"].n_train, rows["75"].n_test, rows["75"].n_scored) == (paris.n_train, paris.n_test, paris.n_scored)
    assert abs(rows["75"].baseline_rmse - paris.baseline_rmse) < 1e-6 and abs(rows["75"].rmse - paris.rmse) < 1e-3
    for r in rows.values():
        assert r.n_scored <= r.n_test and (r.rmse is None) == (r.n_train == 0 or r.n_scored == 0)
        assert r.n_train < 50 or r.n_scored < 20 or r.rmse < r.baseline_rmse


def test_country_model_beats_the_mean_rent_with_either_label(spark):
    rows = models.rent_model_whole_country(spark, tables_dir("sf0.01")).collect()
    assert sorted(r.label for r in rows) == ["price", "price_per_square"]
    assert len({(r.n_train, r.n_test, r.n_scored, r.baseline_rmse) for r in rows}) == 1
    assert all(0 < r.rmse < r.baseline_rmse for r in rows)


def test_incoming_listings_are_scored_by_the_saved_model_alone(spark, tmp_path):
    d = tables_dir("sf0.01")
    with pytest.raises(FileNotFoundError, match="no saved rent model"):
        models.score_incoming_listings(spark, d, str(tmp_path / "none"))
    saved = str(tmp_path / "model")
    MP.save_model(MP.fit_price_model(attributes.training_set(spark, d), MP.FULL_LINEAR), saved)
    rows = models.score_incoming_listings(spark, d, saved).collect()
    assert rows and len({r.list_id for r in rows}) == len(rows)
    assert all((r.residual is None) == (r.price is None) for r in rows)
    assert all(r.price is None or abs(r.prediction - r.price - r.residual) < 1e-9 for r in rows)


def test_the_model_with_the_least_error_is_chosen_and_saved(spark):
    d = tables_dir("sf0.01")
    report = {r.model: r for r in models.choose_price_model(spark, d).collect()}
    rows = attributes.training_set(spark, d).collect()
    labels = ("city_label", "real_estate_type", "furnished", "charges_included")
    errors = []
    for fold in range(5):
        others = [r for r in rows if r.list_id % 5 != fold]
        seen = {label: {r[label] for r in others} for label in labels}
        known = [r for r in rows if r.list_id % 5 == fold and all(r[label] in seen[label] for label in labels)]
        errors += [r.price - sum(o.price for o in others) / len(others) for r in known]
    baseline = (sum(e * e for e in errors) / len(errors)) ** 0.5
    assert set(report) == {"full_linear", "reduced_linear", "reduced_gbt"}
    for r in report.values():
        assert (r.n_rows, r.n_scored) == (len(rows), len(errors)) and abs(r.baseline_rmse - baseline) < 1e-6
    (chosen,) = (r for r in report.values() if r.chosen)
    assert chosen.rmse == min(r.rmse for r in report.values()) < baseline
    assert PipelineModel.load(models.model_path(spark, "rent-chosen")).transform(attributes.training_set(spark, d)).count() == len(rows)


def test_models_cannot_be_compared_without_common_labels(spark):
    rows = _rows(spark, [(i, f"Zone {i}", 20, "Appartement", 1, "Meublé", "Oui", 500) for i in range(6)])
    for few in (rows, rows.limit(0)):
        with pytest.raises(ValueError, match="no listing can be scored"):
            models.compare_price_models(spark, few)
