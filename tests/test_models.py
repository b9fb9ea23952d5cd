"""Model fits against exact numpy solutions of the same objectives, on planted data
built here, plus storage round trips and the selection rule."""

from __future__ import annotations

import numpy as np
import pytest

from turnstile.operators import models as md

FEATURES = ["a", "b", "flag"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 400
    a = rng.normal(10, 3, n)
    b = rng.uniform(0, 50, n)
    flag = (rng.uniform(0, 1, n) < 0.3).astype(float)
    y = 5 + 2 * a - 0.5 * b + 7 * flag + rng.normal(0, 1, n)
    rows = [(i, float(a[i]), float(b[i]), float(flag[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, flag double, y double")
    return df, np.column_stack([a, b, flag]), y


def _z(x):
    return (x - x.mean(axis=0)) / x.std(axis=0)


def _predictions(model, df):
    return np.array([r["prediction"] for r in model.predict(df).orderBy("id").collect()])


def test_least_squares_recovers_planted_coefficients(planted):
    df, x, y = planted
    model = md.fit_linear_model(df, FEATURES, "y", "linear")
    design = np.column_stack([np.ones(len(y)), x])
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(_predictions(model, df), want, rtol=1e-9, atol=1e-9)
    coef_raw = np.array(model.coefficients) / np.array(model.scaler.scales)
    assert coef_raw == pytest.approx([2, -0.5, 7], abs=0.1)


def test_ridge_minimises_its_objective(planted):
    df, x, y = planted
    model = md.fit_linear_model(df, FEATURES, "y", "ridge")
    z = _z(x)
    zc, yc = z - z.mean(axis=0), y - y.mean()
    b = np.linalg.solve(zc.T @ zc + 1.0 * np.eye(3), zc.T @ yc)
    want = y.mean() + z @ b - z.mean(axis=0) @ b
    assert np.allclose(_predictions(model, df), want, rtol=1e-9, atol=1e-8)


def test_lasso_meets_optimality_conditions(planted):
    df, x, y = planted
    model = md.fit_linear_model(df, FEATURES, "y", "lasso")
    z = _z(x)
    b, c = np.array(model.coefficients), model.intercept
    resid = y - (c + z @ b)
    grad = z.T @ resid / len(y)
    assert abs(resid.mean()) < 1e-9
    for j in range(3):
        if b[j] != 0:
            assert grad[j] == pytest.approx(0.1 * np.sign(b[j]), abs=1e-8)
        else:
            assert abs(grad[j]) <= 0.1 + 1e-8

    def objective(bb, cc):
        r = y - (cc + z @ bb)
        return r @ r / (2 * len(y)) + 0.1 * np.abs(bb).sum()

    best = objective(b, c)
    rng = np.random.default_rng(1)
    for _ in range(50):
        assert objective(b + rng.normal(0, 1e-3, 3), c + rng.normal(0, 1e-3)) >= best - 1e-12


def test_polynomial_fitted_values_are_the_least_squares_fit(planted):
    df, x, y = planted
    model = md.fit_linear_model(df, FEATURES, "y", "polynomial")
    z = _z(x)
    cols = [np.ones(len(y))] + [z[:, i] for i in range(3)]
    cols += [z[:, i] * z[:, j] for i in range(3) for j in range(i, 3)]
    design = np.column_stack(cols)  # rank-deficient: the flag's square is affine in the flag
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(_predictions(model, df), want, rtol=1e-8, atol=1e-7)


def test_metrics_match_numpy(spark):
    rows = [(1, 3.0, 2.5), (2, -0.5, 0.0), (3, 2.0, 2.0), (4, 7.0, 8.0)]
    df = spark.createDataFrame(rows, "id bigint, y double, prediction double")
    got = md.metrics(df, "y").first()
    y, p = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    mse = np.mean((y - p) ** 2)
    assert got["rows"] == 4
    assert (got["mse"], got["rmse"], got["mae"]) == pytest.approx((mse, np.sqrt(mse), np.mean(np.abs(y - p))))
    assert got["r2"] == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))
    const = spark.createDataFrame([(1, 2.0, 1.0), (2, 2.0, 3.0)], "id bigint, y double, prediction double")
    assert md.metrics(const, "y").first()["r2"] is None


def test_models_survive_a_save_and_load(spark, planted, scratch):
    df, _, _ = planted
    for kind in ("polynomial", "random_forest"):
        model = md.fit_model(df, FEATURES, "y", kind)
        model.extras = {"lower": 1.5, "upper": 99.0, "elasticity": -1.0}
        path = f"{scratch}/model-{kind}"
        model.save(spark, path)
        again = md.FittedModel.load(spark, path)
        assert again.extras == model.extras
        assert np.array_equal(_predictions(model, df), _predictions(again, df))


def test_forest_predictions_stay_within_training_labels(spark, planted):
    df, _, y = planted
    model = md.fit_tree_model(df, FEATURES, "y", "random_forest")
    p = _predictions(model, df)
    assert p.min() >= y.min() - 1e-9 and p.max() <= y.max() + 1e-9
    importances = md.feature_importance(model)
    assert sum(v for _, v in importances) == pytest.approx(1.0)
    assert all(v >= 0 for _, v in importances)


def test_missing_features_score_null(spark, planted):
    df, _, _ = planted
    model = md.fit_linear_model(df, FEATURES, "y", "linear")
    holes = spark.createDataFrame([(1, None, 1.0, 0.0), (2, 1.0, 2.0, 1.0)], "id bigint, a double, b double, flag double")
    got = [r["prediction"] for r in model.predict(holes).orderBy("id").collect()]
    assert got[0] is None and got[1] is not None


def test_trees_do_not_depend_on_how_the_rows_are_split(planted):
    df, _, _ = planted
    few = md.fit_tree_model(df.repartition(2), FEATURES, "y", "random_forest")
    many = md.fit_tree_model(df.repartition(8), FEATURES, "y", "random_forest")
    assert np.allclose(_predictions(few, df), _predictions(many, df), rtol=1e-9)


def test_forests_remember_the_nodes_of_their_rows(planted):
    df, _, _ = planted
    assert md.fit_tree_model(df, FEATURES, "y", "random_forest").pipeline.stages[-1].getCacheNodeIds()
