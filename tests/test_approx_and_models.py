"""Approximate and learned queries, checked against exact answers and held-out data."""

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from startide.functions.time import floor_day, to_utc
from startide.operators import approx, models, trends
from startide.plans import ingest_jobs, model_jobs
from startide.plans.defaults import AS_OF
from startide.sources.tables import read_table


def test_approx_trending_within_bounds(spark, sf001):
    exact = ingest_jobs.trending_window(spark, sf001).select("repo_name", F.col("star_count").alias("c"))
    total = ingest_jobs.merge_hourly(spark, sf001).agg(F.sum("count")).collect()[0][0]
    got = model_jobs.approx_trending(spark, sf001)
    j = got.join(exact, "repo_name", "left")
    assert j.where(F.col("c").isNull() | (F.col("star_count") < F.col("c"))
                   | (F.col("star_count") > F.col("c") + 0.001 * total)).count() == 0
    c1000 = exact.agg(F.min("c")).collect()[0][0] if exact.count() >= 1000 else 0
    must = exact.where(F.col("c") >= c1000 + 0.001 * total)
    assert must.join(got, "repo_name", "left_anti").count() == 0


def test_count_min_never_underestimates_under_collisions(spark):
    # A tiny sketch forces collisions; estimates must stay at or above the true totals.
    rows = spark.createDataFrame([(f"o{i % 37}/r{i}", i % 5 + 1) for i in range(500)], "repo_name string, count long")
    sketch = approx.count_min_sketch(rows, "repo_name", "count", 16, 3)
    est = approx.with_estimates(rows, "repo_name", sketch, 16, 3)
    truth = rows.groupBy("repo_name").agg(F.sum("count").alias("c"))
    bad = est.groupBy("repo_name").agg(F.max("est").alias("e")).join(truth, "repo_name").where("e < c")
    assert bad.count() == 0


def test_quantiles_rank_error_and_exact_below(spark, sf001):
    days = trends.hot_days(read_table(spark, sf001, "hour_store"), AS_OF, 50, 14)
    values = sorted(r.daily_stars for r in days.collect())
    m = len(values)
    for r in model_jobs.star_quantiles(spark, sf001).collect():
        below = sum(1 for v in values if v < r.daily_stars)
        upto = sum(1 for v in values if v <= r.daily_stars)
        assert r.below == below
        assert below - 0.01 * m <= r.q * m <= upto + 0.01 * m


def test_forecast_tracks_held_out_days(spark, sf001):
    """Fitted on the days before each held-out day: close in squared error and in order."""
    hourly = read_table(spark, sf001, "hour_store")
    for back in (1, 2, 3):
        target = floor_day(AS_OF) - timedelta(days=back)
        fc = models.star_forecast(hourly, target - timedelta(hours=1))
        actual = trends.top_n_on_day(hourly, target, 100000).select("repo_name", F.col("stars").alias("y"))
        j = fc.join(actual, "repo_name", "full").fillna(0, ["y"]).fillna(0.0, ["forecast_stars"])
        r = j.agg(F.avg((F.col("forecast_stars") - F.col("y")) ** 2).alias("mse"),
                  F.avg(F.col("y") ** 2).alias("mse_zero"),
                  F.corr("forecast_stars", "y").alias("corr")).collect()[0]
        assert r.mse < r.mse_zero
        assert r.corr >= 0.8


def test_ghost_model_is_calibrated_on_held_out_names(spark, sf001):
    """Star patterns carry little signal here, so the check is calibration, not ranking."""
    hourly, lookups = read_table(spark, sf001, "hour_store"), read_table(spark, sf001, "repo_lookups")
    data = models.repo_features(hourly, AS_OF).join(models.ghost_labels(lookups, AS_OF), "repo_name")
    held = F.abs(F.xxhash64("repo_name")) % 5 == 0
    train, test = data.where(~held), data.where(held)
    model = models.Pipeline(stages=models.fit_ghost_model(hourly, lookups, AS_OF).stages).fit(train)
    scored = model.transform(test).select(
        "label", F.element_at(models.vector_to_array("probability"), 2).alias("p"))
    r = scored.agg(F.avg("label").alias("rate"), F.avg("p").alias("mean_p")).collect()[0]
    assert abs(r.rate - r.mean_p) <= 0.1


def test_ghost_model_learns_from_stars_before_the_lookup(spark):
    """Made-up names: those whose stars came in one burst were gone later; stars after a lookup say nothing."""
    rows, looked = [], []
    for i in range(60):
        gone, at = i % 2 == 0, datetime(2025, 3, 5)
        hours = [at - timedelta(hours=30)] if gone else [at - timedelta(hours=9 * k) for k in range(1, 21)]
        rows += [(h, f"o/{i}", 40 // len(hours)) for h in hours]
        rows += [(at + timedelta(hours=k), f"o/{i}", 1) for k in range(1, 40 if gone else 2)]
        looked.append((i, f"o/{i}", at, "not_found" if gone else "found", None, None))
    hourly = spark.createDataFrame(rows, "hour timestamp, repo_name string, count long")
    lookups = spark.createDataFrame(looked, "lookup_id long, repo_name string, looked_up_at timestamp, status string, "
                                            "created_at string, stargazer_count long")
    model = models.fit_ghost_model(hourly, lookups, "2025-03-10 21:30")
    names = hourly.select("repo_name").distinct()
    risk = {r.repo_name: r.ghost_risk for r in models.ghost_risk(model, hourly, names, "2025-03-05 00:00").collect()}
    assert min(risk[f"o/{i}"] for i in range(0, 60, 2)) > 0.5 > max(risk[f"o/{i}"] for i in range(1, 60, 2))


def test_local_top_holds_one_batch_and_the_best(monkeypatch):
    sizes, concat = [], approx.pd.concat
    monkeypatch.setattr(approx.pd, "concat", lambda frames, **k: sizes.append(sum(map(len, frames))) or concat(frames, **k))
    batches = (pd.DataFrame({"repo_name": [f"r{i * 10 + j}" for j in range(10)], "est": range(i * 10, i * 10 + 10)}) for i in range(50))
    best, = approx._local_top(3)(batches)
    assert best["est"].tolist() == [499, 498, 497] and max(sizes) <= 13


def test_ghost_risk_keeps_every_trending_row(spark, sf001):
    got = model_jobs.ghost_risk_model(spark, sf001)
    exact = ingest_jobs.trending_window(spark, sf001)
    assert got.count() == exact.count()
    assert got.where((F.col("ghost_risk") < 0) | (F.col("ghost_risk") > 1)).count() == 0
    assert to_utc(AS_OF)
