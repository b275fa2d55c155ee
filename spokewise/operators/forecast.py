"""Learning from past trips: a duration model and an hourly demand forecast.

Both are fitted with aggregations only. Medians are exact lower medians
(``percentile_disc``), whose partial states are value counts merged map-side;
durations are whole minutes, so those states stay small.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.schema import PARTITION_DATE, PARTITION_HOUR

LOWER_MEDIAN = "percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_minutes)"
# A group's median counts as much as the overall one when it comes from this many trips.
PRIOR_TRIPS = 10
# Groupings of trips whose medians may predict durations; the best on late training days is used.
GROUPINGS = {
    "route": ("start_station_id", "end_station_id"),
    "start": ("start_station_id", "_weekend", PARTITION_HOUR),
    "bike": ("bike_type", "_weekend", PARTITION_HOUR),
}
# A grouping must lower the error on late training days by this share to replace the overall median.
LEAST_GAIN = 0.01


def _overall(trips: DataFrame):
    return trips.agg(F.expr(LOWER_MEDIAN).cast("double").alias("m"), F.count(F.lit(1)).alias("n")).first()


def _predicted(train: DataFrame, test: DataFrame, middle: float, names) -> DataFrame:
    """Test rows with a prediction by each named grouping, drawn towards the overall median by small groups."""
    for name in names:
        keys = GROUPINGS[name]
        own = train.groupBy(*keys).agg(F.expr(LOWER_MEDIAN).alias("_m"), F.count(F.lit(1)).alias("_n"))
        drawn = (F.col("_m") * F.col("_n") + F.lit(middle * PRIOR_TRIPS)) / (F.col("_n") + PRIOR_TRIPS)
        own = own.select(*(F.col(k).alias(f"_{i}") for i, k in enumerate(keys)), drawn.alias(name))
        same = [test[k].eqNullSafe(own[f"_{i}"]) for i, k in enumerate(keys)]
        test = test.join(own, same, "left").drop(*(f"_{i}" for i in range(len(keys))))
        test = test.withColumn(name, F.coalesce(name, F.lit(middle)))
    return test


def _errors(scored: DataFrame, middle: float, names):
    miss = lambda guess: F.avg(F.abs(F.col("duration_minutes") - guess))
    return scored.agg(
        F.count(F.lit(1)).alias("n"), miss(F.lit(middle)).alias("median"), *(miss(F.col(g)).alias(g) for g in names)
    ).first()


def duration_model(trips: DataFrame, cutoff: dt.date = dt.date(2024, 5, 1), held_days: int = 28) -> DataFrame:
    """Fit on days before ``cutoff``, predict durations on and after it, report the errors.

    The model predicts the median duration of similar trips: of the same route, or of the
    same start station or bike type at that hour on a working day or weekend. Which of
    these is used, if any, is decided on the last ``held_days`` training days by medians of
    the days before them. Where none clearly beats the overall lower median, as when
    durations have nothing to do with the features, the model is that median.
    Output: one row with train_rows, test_rows, mae and baseline_mae.
    """
    labelled = trips.where(F.col("duration_minutes").isNotNull())
    labelled = labelled.withColumn("_weekend", F.dayofweek(PARTITION_DATE).isin(1, 7))
    before = lambda day: F.col(PARTITION_DATE) < F.lit(day)
    held_from = cutoff - dt.timedelta(days=held_days)
    train, test = labelled.where(before(cutoff)), labelled.where(~before(cutoff))
    early, late = train.where(before(held_from)), train.where(~before(held_from))

    overall, first = _overall(train), _overall(early)
    middle = overall["m"] or 0.0
    guess = first["m"] or 0.0
    tried = _errors(_predicted(early, late, guess, GROUPINGS), guess, GROUPINGS)
    best = min(GROUPINGS, key=lambda g: tried[g] if tried[g] is not None else float("inf"))
    clear = tried["median"] is not None and tried[best] < tried["median"] * (1 - LEAST_GAIN)
    # Only the choice is scored on the test days, so nothing joins if the median is it.
    chosen = [best] if clear else []
    found = _errors(_predicted(train, test, middle, chosen), middle, chosen)
    return trips.sparkSession.createDataFrame(
        [(overall["n"], found["n"], found[best] if clear else found["median"], found["median"])],
        "train_rows bigint, test_rows bigint, mae double, baseline_mae double",
    )


def hourly_demand_forecast(
    trips: DataFrame, start: dt.date = dt.date(2024, 6, 1), horizon_days: int = 7, half_life_days: int = 28
) -> DataFrame:
    """Expected trip starts per start station and hour for ``horizon_days`` days from ``start`` on.

    The weighted mean of the station's starts in the same hour of the same weekday over all
    days before ``start``, days without trips counting as zero. A day's weight halves every
    ``half_life_days``, so the whole history counts and the recent weeks count most.
    Output: station_id, forecast_date, hour_of_the_day, expected_trips.
    """
    history = trips.where((F.col(PARTITION_DATE) < F.lit(start)) & F.col("start_station_id").isNotNull())
    weight = lambda day: F.pow(F.lit(0.5), F.datediff(F.lit(start), day) / F.lit(half_life_days))
    sums = history.groupBy(
        F.col("start_station_id").alias("station_id"),
        F.dayofweek(PARTITION_DATE).alias("_dow"),
        F.col(PARTITION_HOUR).alias("hour_of_the_day"),
    ).agg(F.sum(weight(F.col(PARTITION_DATE))).alias("_starts"))
    days = history.agg(F.min(PARTITION_DATE).alias("first")).where("first IS NOT NULL")
    days = days.select(F.explode(F.sequence(F.col("first"), F.lit(start - dt.timedelta(days=1)))).alias("day"))
    calendar = days.groupBy(F.dayofweek("day").alias("_dow")).agg(F.sum(weight(F.col("day"))).alias("_days"))
    ahead = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=horizon_days - 1)))
    cells = (
        history.select(F.col("start_station_id").alias("station_id"))
        .distinct()
        .select("station_id", F.explode(ahead).alias("forecast_date"))
        .select("station_id", "forecast_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_the_day"))
        .withColumn("_dow", F.dayofweek("forecast_date"))
        .join(calendar, "_dow")
    )
    return cells.join(sums, ["station_id", "_dow", "hour_of_the_day"], "left").select(
        "station_id",
        "forecast_date",
        "hour_of_the_day",
        F.coalesce(F.col("_starts") / F.col("_days"), F.lit(0.0)).alias("expected_trips"),
    )
