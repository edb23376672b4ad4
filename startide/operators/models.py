"""Learned and fitted scores: next-day star forecasts and the risk that a repository vanishes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startide.functions.time import bucket, floor_hour, in_range, to_utc
from startide.operators import enrich
from startide.operators.trends import ranked_top


def star_forecast(hourly: DataFrame, as_of, history_days: int = 14, n: int | None = None) -> DataFrame:
    """Forecast each repository's stars for the day after ``as_of``'s.

    The history is cut into days of 24 hours that end with the last complete hour before
    ``as_of``, so today's stars count.

    A least-squares line through the daily totals of the last ``history_days`` days
    (missing days count as zero), evaluated one day ahead, averaged with the mean of the
    last seven days and floored at zero. Only sums per repository are needed: the line's
    coefficients come from ``sum(y)`` and ``sum(x*y)`` with fixed ``x`` moments.
    """
    end, k = floor_hour(as_of), history_days
    start = end - timedelta(days=k)
    day = F.floor((F.unix_timestamp("hour") - F.lit(int(start.timestamp()))) / 86400)
    daily = in_range(hourly, start, end).groupBy("repo_name", day.alias("day")).agg(F.sum("count").alias("y"))
    x = F.col("day").cast("double")
    sx, sxx = k * (k - 1) / 2.0, (k - 1) * k * (2 * k - 1) / 6.0
    per = (daily.groupBy("repo_name")
           .agg(F.sum("y").cast("double").alias("sy"), F.sum(x * F.col("y")).alias("sxy"),
                F.sum(F.when(x >= k - 7, F.col("y")).otherwise(0)).cast("double").alias("s7"),
                F.max(F.when(x == k - 1, F.col("y"))).alias("last_day_stars")))
    slope = (F.lit(float(k)) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(k * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(float(k))
    line = intercept + slope * F.lit(float(k))
    forecast = F.greatest(F.lit(0.0), (line + F.col("s7") / F.lit(7.0)) / F.lit(2.0))
    out = per.select("repo_name", forecast.alias("forecast_stars"), slope.alias("trend_per_day"),
                     F.coalesce("last_day_stars", F.lit(0)).cast("bigint").alias("last_day_stars"))
    if n is not None:
        return ranked_top(out, "forecast_stars", n)
    return out


def repo_features(hourly: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Star-pattern features per repository over the ``days`` before ``as_of``."""
    t = to_utc(as_of)
    return star_patterns(in_range(hourly, t - timedelta(days=days), t), days)


def star_patterns(rows: DataFrame, days: int) -> DataFrame:
    """Features of each repository from its hourly rows of a period of ``days``."""
    daily = rows.groupBy("repo_name", bucket("hour", "day").alias("day")).agg(F.sum("count").alias("ds"))
    by_day = daily.groupBy("repo_name").agg(F.count("*").alias("active_days"), F.max("ds").alias("max_day"))
    by_hour = rows.groupBy("repo_name").agg(F.sum("count").alias("stars"), F.count("*").alias("active_hours"),
                                            F.max("count").alias("max_hour"))
    f = by_hour.join(by_day, "repo_name")
    return f.select("repo_name", "stars",
                    F.log1p("stars").alias("log_stars"),
                    (F.col("active_days") / F.lit(float(days))).alias("day_share"),
                    (F.col("active_hours") / F.col("stars")).alias("hours_per_star"),
                    (F.col("max_hour") / F.col("stars")).alias("peak_hour_share"),
                    (F.col("max_day") / F.col("stars")).alias("peak_day_share"),
                    F.when(F.instr("repo_name", "/") > 0, 0.0).otherwise(1.0).alias("no_slash"))


FEATURES = ["log_stars", "day_share", "hours_per_star", "peak_hour_share", "peak_day_share", "no_slash"]


def ghost_labels(lookups: DataFrame, as_of) -> DataFrame:
    """1.0 where the latest lookup found nothing, 0.0 where it found the repository."""
    latest = enrich.latest_lookups(lookups, as_of)
    return (latest.where(F.col("status").isin("found", "not_found"))
            .select("repo_name", "looked_up_at", (F.col("status") == "not_found").cast("double").alias("label")))


def fit_ghost_model(hourly: DataFrame, lookups: DataFrame, as_of, days: int = 14):
    """Logistic regression from the star pattern before a name's last lookup to that lookup's outcome."""
    labels = ghost_labels(lookups, as_of)
    before = hourly.join(labels.select("repo_name", "looked_up_at"), "repo_name").where(
        (F.col("hour") < F.col("looked_up_at")) & (F.col("hour") >= F.col("looked_up_at") - F.make_interval(days=F.lit(days))))
    train = star_patterns(before, days).join(labels, "repo_name")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    return pipe.fit(train)


def ghost_risk(model, hourly: DataFrame, ranked: DataFrame, as_of, days: int = 14) -> DataFrame:
    """The fitted chance that each ranked repository vanishes."""
    feats = repo_features(hourly.join(ranked.select("repo_name"), "repo_name", "left_semi"), as_of, days)
    scored = model.transform(feats)
    return (scored.select("repo_name", F.element_at(vector_to_array("probability"), 2).alias("ghost_risk"))
            .join(ranked, "repo_name", "inner"))
