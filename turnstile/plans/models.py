"""Jobs that train, select, store and apply the demand and price models, and the
end-to-end scenario simulation built on them."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import calendar as cal
from turnstile.functions import pricing as pr
from turnstile.operators import crawls
from turnstile.operators import features as feat
from turnstile.operators import models as md
from turnstile.operators import quotes as q
from turnstile.operators import scenarios as sc
from turnstile.operators import stats
from turnstile.operators import strategies as st
from turnstile.operators import trends as tr
from turnstile.operators.quantiles import exact_quantiles
from turnstile.session import folder_key, materialize, output_dir, run_dir
from turnstile.sources.reports import store, write_report_json, write_table
from turnstile.sources.tables import read_table

AS_OF = feat.DEFAULT_AS_OF
DEMAND_CANDIDATES = ("linear", "random_forest", "gradient_boosting")
PRICE_CANDIDATES = ("linear", "ridge", "lasso", "polynomial", "random_forest")


# ------------------------------------------------------------------ tables


def _scores(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    return tr.trend_scores(read_table(spark, tables, "interest_series"), as_of)


def demand_table(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Demand features with the split flag and a ``usable`` flag (features and label),
    written once so every candidate fit and metric reads the same rows."""
    events = read_table(spark, tables, "attended_events")
    df = sc.split_flag(feat.demand_features(events, _scores(spark, tables, as_of), as_of))
    return _model_rows(df, feat.DEMAND_FEATURES, "attendance")


def price_table(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    events = read_table(spark, tables, "attended_events")
    df = sc.split_flag(feat.pricing_features(events, _scores(spark, tables, as_of), as_of))
    return _model_rows(df, feat.PRICE_FEATURES, "price_value")


def demand_sources(as_of: str) -> dict[str, Column]:
    """The demand model's inputs, computed from the columns of an event."""
    return {"price_value": F.coalesce(F.col("price_value"), F.lit(0.0)), **feat.model_calendar(F.col("event_date"), as_of)}


def upcoming_price_table(spark: SparkSession, tables: str, demand: md.FittedModel) -> DataFrame:
    """The price table with the demand that ``demand`` predicts in place of the attendance."""
    events = read_table(spark, tables, "attended_events")
    df = sc.split_flag(feat.pricing_features(events, _scores(spark, tables), attendance_fill=0.0))
    return _model_rows(demand.predict(df, "predicted_demand", demand_sources(AS_OF)), feat.UPCOMING_PRICE_FEATURES, "price_value")


def _model_rows(df: DataFrame, features, label: str, *more: str) -> DataFrame:
    """The columns that fits and metrics read, stored once; titles and texts stay behind."""
    columns = dict.fromkeys(["event_id", *features, label, "is_test", *more])
    return materialize(df.select(*columns, md.complete(features, label).alias("usable")))


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("usable") & ~F.col("is_test"))


def _test(df: DataFrame) -> DataFrame:
    return df.where(F.col("usable") & F.col("is_test"))


def _held_out_predictions(df: DataFrame, features, label: str, kind: str) -> DataFrame:
    model = md.fit_model(_train(df), features, label, kind)
    return model.predict(_test(df)).select("event_id", "prediction")


# ------------------------------------------------------------------ single fits


def standardize(spark: SparkSession, tables: str) -> DataFrame:
    """Z-scores of every event's demand features with the training rows' scaling."""
    df = demand_table(spark, tables)
    scaler = md.fit_scaler(_train(df), feat.DEMAND_FEATURES)
    return df.select("event_id", *[scaler.column(f).alias(f"z_{f}") for f in feat.DEMAND_FEATURES])


def fit_linear(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares demand model; predictions for held-out events."""
    return _held_out_predictions(demand_table(spark, tables), feat.DEMAND_FEATURES, "attendance", "linear")


def fit_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    return _held_out_predictions(demand_table(spark, tables), feat.DEMAND_FEATURES, "attendance", "random_forest")


def fit_gradient_boosting(spark: SparkSession, tables: str) -> DataFrame:
    return _held_out_predictions(demand_table(spark, tables), feat.DEMAND_FEATURES, "attendance", "gradient_boosting")


def fit_ridge(spark: SparkSession, tables: str) -> DataFrame:
    return _held_out_predictions(price_table(spark, tables), feat.PRICE_FEATURES, "price_value", "ridge")


def fit_lasso(spark: SparkSession, tables: str) -> DataFrame:
    return _held_out_predictions(price_table(spark, tables), feat.PRICE_FEATURES, "price_value", "lasso")


def fit_polynomial(spark: SparkSession, tables: str) -> DataFrame:
    return _held_out_predictions(price_table(spark, tables), feat.PRICE_FEATURES, "price_value", "polynomial")


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out error of the least-squares demand model."""
    df = demand_table(spark, tables)
    model = md.fit_model(_train(df), feat.DEMAND_FEATURES, "attendance", "linear")
    return md.metrics(model.predict(_test(df)), "attendance")


# ------------------------------------------------------------------ selection and storage


def model_dir(spark: SparkSession, tables: str, name: str) -> str:
    """Where the model trained on a table folder is stored."""
    return f"{output_dir(spark)}/models/{folder_key(tables)}/{name}"


def _select(df: DataFrame, features, label: str, candidates) -> tuple[md.FittedModel, DataFrame]:
    """Fit each candidate on the training rows and score the held-out rows; the best
    held-out R squared wins (the earlier candidate on ties; null never wins).

    The candidates share the scaling, the linear ones their Gram passes, and all of
    them are scored in one pass over the held-out rows.
    """
    spark = df.sparkSession
    train, test = _train(df), _test(df)
    scaler = md.fit_scaler(train, features)
    linear = md.fit_linear_models(train, features, label, [k for k in candidates if k in md.LINEAR_KINDS], scaler)
    fitted = [
        linear[kind] if kind in linear else md.fit_tree_model(train, features, label, kind, scaler=scaler)
        for kind in candidates
    ]
    scored = test
    for i, model in enumerate(fitted):
        scored = model.predict(scored, f"_p{i}")
    m = scored.agg(*[c for i in range(len(fitted)) for c in md.metric_columns(label, f"_p{i}", f"m{i}_")]).first()
    rows = [(kind, m[f"m{i}_r2"], m[f"m{i}_mse"], m[f"m{i}_rmse"], m[f"m{i}_mae"]) for i, kind in enumerate(candidates)]
    best = None
    for i, r in enumerate(rows):
        if r[1] is not None and (best is None or r[1] > rows[best][1]):
            best = i
    board = spark.createDataFrame(
        [(*r, i == best) for i, r in enumerate(rows)],
        "model string, r2 double, mse double, rmse double, mae double, is_best boolean",
    )
    # Without any held-out R squared (too few held-out rows) no candidate is marked
    # best; the first candidate is still returned so scoring jobs have a model.
    return fitted[best if best is not None else 0], board


def train_demand(spark: SparkSession, tables: str) -> tuple[md.FittedModel, DataFrame]:
    df = demand_table(spark, tables)
    return _select(df, feat.DEMAND_FEATURES, "attendance", DEMAND_CANDIDATES)


def train_price(spark: SparkSession, tables: str, demand: md.FittedModel | None = None) -> tuple[md.FittedModel, DataFrame]:
    """Best price model, carrying the price bounds, the elasticity (fallback -1) and
    the attendance median used to fill missing attendance. With a ``demand`` model it
    learns from predicted demand instead of attendance."""
    df = price_table(spark, tables) if demand is None else upcoming_price_table(spark, tables, demand)
    features = feat.PRICE_FEATURES if demand is None else feat.UPCOMING_PRICE_FEATURES
    model, board = _select(df, features, "price_value", PRICE_CANDIDATES)
    events = read_table(spark, tables, "attended_events")
    bounds = stats.price_bounds(events).first()
    elasticity = stats.price_elasticity(events, fallback=-1.0).first()["elasticity"]
    median = spark.range(1).select(feat.median_of(events, "attendance")).first()[0]
    model.extras = {
        "lower": bounds["lower"],
        "upper": bounds["upper"],
        "elasticity": elasticity,
        "attendance_median": median,
    }
    return model, board


def train_demand_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train the demand candidates, save the winner and the leaderboard."""
    model, board = train_demand(spark, tables)
    path = model_dir(spark, tables, "demand")
    model.save(spark, path)
    return store(board, f"{path}_leaderboard")


def train_price_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train the price candidates, save the winner with bounds, elasticity and medians."""
    model, board = train_price(spark, tables)
    path = model_dir(spark, tables, "price")
    model.save(spark, path)
    return store(board, f"{path}_leaderboard")


def price_intervals(spark: SparkSession, tables: str, level: float = 0.9) -> DataFrame:
    """Every event's predicted price with limits that hold the real price in a ``level`` share
    of new events. The model is saved with the width, so they get limits too.

    The model is fitted and chosen on three fifths of the events. The errors on a further
    fifth, which it has never seen, give the width; the last fifth is left to check it.
    """
    events = read_table(spark, tables, "attended_events")
    df = feat.pricing_features(events, _scores(spark, tables))
    draw = sc.split_draw()
    part = F.when(draw < 0.2, "test").when(draw < 0.4, "calibration").otherwise("fit")
    # A fifth of the fitting rows chooses between the candidates.
    df = _model_rows(df.withColumns({"part": part, "is_test": draw < 0.52}), feat.PRICE_FEATURES, "price_value", "part").where("usable")
    model, _ = _select(df.where("part = 'fit'"), feat.PRICE_FEATURES, "price_value", md.LINEAR_KINDS)
    priced = materialize(model.predict(df, "base_price").select("event_id", "part", "price_value", "base_price"))
    errors = priced.where("part = 'calibration'").select(F.lit(0).alias("all"), F.abs(F.col("price_value") - F.col("base_price")).alias("value"))
    n = errors.count()
    place = math.ceil(Fraction(str(level)) * (n + 1))
    width = None
    if place <= n:
        width = exact_quantiles(errors, ["all"], [(place - 1) / max(1, n - 1)], ["width"]).first()["width"]
    model.extras = {"interval_level": level, "interval_width": width}
    model.save(spark, model_dir(spark, tables, "price_interval"))
    return with_interval(priced, width)


def with_interval(priced: DataFrame, width: float | None) -> DataFrame:
    """``priced`` with ``lower_price`` and ``upper_price`` around its ``base_price``."""
    w = F.lit(width).cast("double")
    lower = F.when(w.isNotNull(), F.greatest(F.col("base_price") - w, F.lit(0.0)))
    return priced.withColumns({"lower_price": lower, "upper_price": F.col("base_price") + w})


def train_upcoming_price_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train the price candidates on predicted demand and save the winner."""
    model, board = train_price(spark, tables, saved_model(spark, tables, "demand"))
    path = model_dir(spark, tables, "upcoming_price")
    model.save(spark, path)
    return store(board, f"{path}_leaderboard")


TRAINERS = {"demand": train_demand_model, "price": train_price_model, "upcoming_price": train_upcoming_price_model}


def saved_model(spark: SparkSession, tables: str, name: str) -> md.FittedModel:
    """The stored model of a table folder, training and storing it first if absent. A
    model that exists but cannot be read stops the job."""
    path = model_dir(spark, tables, name)
    if md.FittedModel.newest(spark, path) is None:
        TRAINERS[name](spark, tables)
    return md.FittedModel.load(spark, path)


def score_demand(model: md.FittedModel, events: DataFrame, scores: DataFrame, as_of: str = AS_OF) -> DataFrame:
    return model.predict(feat.demand_features(events, scores, as_of), "predicted_demand")


def score_price(model: md.FittedModel, events: DataFrame, scores: DataFrame, as_of: str = AS_OF) -> DataFrame:
    fill = model.extras.get("attendance_median")
    rows = feat.pricing_features(events, scores, as_of, attendance_fill=F.lit(fill).cast("double"))
    return model.predict(rows, "base_price")


def predict_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Every past event scored with the stored demand model."""
    model = saved_model(spark, tables, "demand")
    events = read_table(spark, tables, "attended_events")
    return score_demand(model, events, _scores(spark, tables)).select("event_id", "predicted_demand")


def predict_base_price(spark: SparkSession, tables: str) -> DataFrame:
    """Every past event scored with the stored price model and its training median."""
    model = saved_model(spark, tables, "price")
    events = read_table(spark, tables, "attended_events")
    return score_price(model, events, _scores(spark, tables)).select("event_id", "base_price")


def model_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Train both models, save them, reload them and score every event with both the
    trained and the reloaded models; the reloaded extras must equal the saved ones."""
    root = run_dir(spark, "model_roundtrip")
    demand, _ = train_demand(spark, tables)
    price, _ = train_price(spark, tables)
    demand.save(spark, f"{root}/demand")
    price.save(spark, f"{root}/price")
    demand2 = md.FittedModel.load(spark, f"{root}/demand")
    price2 = md.FittedModel.load(spark, f"{root}/price")
    if price2.extras != price.extras:
        raise AssertionError("reloaded price bounds or elasticity differ from the saved ones")
    fill = F.lit(price.extras["attendance_median"]).cast("double")
    scored = feat.pricing_features(read_table(spark, tables, "attended_events"), _scores(spark, tables), attendance_fill=fill)
    for name, model in (("predicted_demand", demand), ("reloaded_demand", demand2)):
        scored = model.predict(scored, name, demand_sources(AS_OF))
    for name, model in (("base_price", price), ("reloaded_price", price2)):
        scored = model.predict(scored, name)
    return scored.select("event_id", "predicted_demand", "reloaded_demand", "base_price", "reloaded_price")


def feature_importance_table(spark: SparkSession, tables: str) -> DataFrame:
    df = demand_table(spark, tables).where(F.col("usable"))
    model = md.fit_tree_model(df, feat.DEMAND_FEATURES, "attendance", "random_forest", scaled=False)
    ranked = md.feature_importance(model)
    return spark.createDataFrame(
        [(f, v, i) for i, (f, v) in enumerate(ranked, start=1)], "feature string, importance double, rank int"
    )


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Demand features ranked by importance in a 100-tree forest on all usable events."""
    return feature_importance_table(spark, tables)


def demand_factor_report(spark: SparkSession, tables: str) -> DataFrame:
    """One report of what drives attendance, written as JSON."""
    events = read_table(spark, tables, "attended_events")
    imp = feature_importance_table(spark, tables)
    elasticity = stats.price_elasticity(events).select("elasticity").scalar()
    effect = stats.weekday_effect(events).select(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("day_of_week", "mean_attendance"))))
    ).scalar()
    corr = stats.trend_correlation(tr.join_trend_score(events, _scores(spark, tables))).select("correlation").scalar()
    ranked = imp.select(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "feature", "importance"))),
            lambda e: F.struct(e["feature"].alias("feature"), e["importance"].alias("importance")),
        )
    ).scalar()
    # Each part is a one-row aggregate, read as a scalar subquery: no join is planned.
    report = spark.range(1).select(
        elasticity.alias("price_elasticity"),
        effect.alias("weekday_effect"),
        corr.alias("trend_correlation"),
        ranked.alias("feature_importance"),
    )
    report = materialize(report)
    write_table(report, f"{run_dir(spark, 'demand_factor_report')}/report", "json")
    return report


# ------------------------------------------------------------------ simulation


def simulate_strategies(spark: SparkSession, tables: str, n: int = 5, as_of: str = AS_OF) -> DataFrame:
    """Train and store both models, reload them, expand the held-out events into
    scenarios, price each under every strategy and store results, summary and report."""
    root = run_dir(spark, "simulate_strategies")
    demand, _ = train_demand(spark, tables)
    price, _ = train_price(spark, tables)
    demand.save(spark, f"{root}/models/demand")
    price.save(spark, f"{root}/models/price")
    demand = md.FittedModel.load(spark, f"{root}/models/demand")
    price = md.FittedModel.load(spark, f"{root}/models/price")

    events = read_table(spark, tables, "attended_events")
    held_out = sc.split_flag(events).where("is_test").drop("is_test")
    scenarios = tr.join_trend_score(sc.expand_scenarios(held_out, n=n, as_of=as_of), _scores(spark, tables, as_of))
    # Score the scenarios in place: the demand model reads its own calendar features
    # (elapsed days, missing price as 0); the price model reads the scenario's calendar
    # columns and fills missing attendance with the training median.
    fill = price.extras.get("attendance_median")
    price_sources = {"attendance": F.coalesce(F.col("attendance"), F.lit(fill).cast("double"))}
    scored = price.predict(demand.predict(scenarios, "predicted_demand", demand_sources(as_of)), "base_price", price_sources)
    scored = store(scored, f"{root}/scenarios")

    elasticity = price.extras.get("elasticity")
    catalogue = read_table(spark, tables, "pricing_strategies")
    results = st.apply_strategies(
        scored,
        catalogue,
        elasticity if elasticity is not None else pr.DEFAULT_ELASTICITY,
        as_of,
        base_price=F.col("base_price"),
        lower=price.extras.get("lower", pr.DEFAULT_LOWER),
        upper=price.extras.get("upper", pr.DEFAULT_UPPER),
        days_col="days_until_event",
        demand_col="predicted_demand",
    )
    stored = store(results, f"{root}/results")
    summary = store(st.with_uplift(st.strategy_summary(stored)), f"{root}/summary")
    write_report_json(st.strategy_report(summary), f"{root}/report")
    return stored


def price_upcoming_events(
    spark: SparkSession,
    tables: str,
    as_of: str = "2026-07-01",
    objective: str = "revenue",
    min_price: float | None = None,
    max_price: float | None = None,
) -> DataFrame:
    """Price list of the ticketing site's events from ``as_of`` on, replacing the last list.

    Each event's newest listing is scored with the stored demand model, then with the price
    model that reads predicted demand. Limits default to the bounds saved with the model.
    """
    demand, price = saved_model(spark, tables, "demand"), saved_model(spark, tables, "upcoming_price")
    listed = crawls.latest_listing(read_table(spark, tables, "ticket_cards"))
    coming = listed.where(F.col("event_date") >= F.lit(as_of).cast("timestamp_ntz")).withColumn("price_value", F.col("listed_price"))
    rows = feat.demand_features(coming, _scores(spark, tables, as_of), as_of)
    scored = price.predict(demand.predict(rows, "predicted_demand"), "base_price")
    recommended = pr.optimize_price(
        F.col("base_price"),
        F.lit(price.extras["elasticity"]),
        F.lit(objective),
        cal.calendar_days_until(F.col("event_date"), cal.as_timestamp(as_of)),
        F.col("is_weekend"),
        price.extras["lower"] if min_price is None else min_price,
        price.extras["upper"] if max_price is None else max_price,
    )
    columns = ("url", "title", "event_date", "listed_price", "predicted_demand", "base_price")
    prices = scored.select(*columns, recommended.alias("recommended_price"))
    return store(prices, f"{output_dir(spark)}/upcoming_prices/{folder_key(tables)}")


def model_quote_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Quote answers whose base price comes from the stored price model, as the quote
    form gives when a model is loaded.

    Each request becomes a price-model feature row (its days, the month and weekday of
    its event date, its weekend flag, attendance and the trend score of its title). The
    recommended price starts from the model's base price, within the model's price
    bounds, and from the list price when the model cannot score the request. Demand
    stays anchored at the list price.
    """
    model = saved_model(spark, tables, "price")
    requests = q.normalise_quotes(read_table(spark, tables, "quote_requests"))
    rows = requests.withColumns(
        {
            "month": F.month(F.col("event_date")),
            "day_of_week": cal.day_of_week(F.col("event_date")),
            "attendance": F.col("attendance").cast("double"),
        }
    )
    rows = tr.join_trend_score(rows, _scores(spark, tables))
    scored = model.predict(rows, "base_price").withColumn("attendance", F.col("attendance").cast("bigint"))
    base = F.coalesce(F.col("base_price"), F.col("list_price"))
    priced = q.priced_quotes(
        scored,
        base=base,
        lower=model.extras.get("lower", pr.DEFAULT_LOWER),
        upper=model.extras.get("upper", pr.DEFAULT_UPPER),
    )
    return q.quote_answers(priced, "base_price")
