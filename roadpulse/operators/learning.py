"""Learning on jam sightings: a slow-sighting classifier, a speed forecast and a clearance forecast.

Features are where and when a sighting happens: commune, country, street,
street end and the UTC hour of the week. The models train with Spark (MLlib
for the classifier, grouped aggregates for the forecast), so training data is
never gathered on the driver; they are saved so later runs score without
retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.feeds import SLOW_SPEED_KMH

CATEGORIES = ["commune", "country", "streetname", "streetend"]
HASHED_FEATURES = 2**16
_MISSING = "\u0000"  # stands for a null category, so nulls form their own level


def hour_of_week(ts: Column | str) -> Column:
    """UTC hour of the week, 0 = Monday 00:00 (the epoch began on a Thursday)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hours = F.floor(F.unix_micros(c) / 3_600_000_000)
    return (F.pmod(F.floor(hours / 24) + 3, F.lit(7)) * 24 + F.pmod(hours, F.lit(24))).cast("int")


def features(rows: DataFrame) -> DataFrame:
    cats = [F.coalesce(F.col(c), F.lit(_MISSING)).alias(f"{c}_cat") for c in CATEGORIES]
    return rows.select("*", *cats, hour_of_week("timestamp").cast("string").alias("how_cat"))


def slow_classifier(reg_param: float = 0.01, max_iter: int = 20) -> Pipeline:
    """Hashed street, place and hour-of-week into a logistic regression for P(slow)."""
    cols = [f"{c}_cat" for c in CATEGORIES] + ["how_cat"]
    # Hashing needs no vocabulary, so nothing about the streets is gathered on the driver.
    hasher = FeatureHasher(inputCols=cols, outputCol="features", numFeatures=HASHED_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[hasher, lr])


def labelled(rows: DataFrame, max_speed: float = SLOW_SPEED_KMH) -> DataFrame:
    speed = F.col("speedkmh")
    return features(rows.where(speed.isNotNull() & ~F.isnan(speed))).withColumn(
        "label", (speed < F.lit(max_speed)).cast("double")
    )


def train_slow_classifier(train_rows: DataFrame, path: str) -> PipelineModel:
    """Fit the classifier on labelled rows and save it to `path`."""
    model = slow_classifier().fit(labelled(train_rows))
    model.write().overwrite().save(path)
    return model


def score_slow(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(idjam, timestamp, p_slow) for every row."""
    scored = model.transform(features(rows))
    return scored.select("idjam", "timestamp", vector_to_array("probability")[1].alias("p_slow"))


def street_share_baseline(train_rows: DataFrame, rows: DataFrame, max_speed: float = SLOW_SPEED_KMH) -> DataFrame:
    """Each street's slow share among training rows (overall share for unseen streets)."""
    t = labelled(train_rows, max_speed)
    overall = t.agg(F.avg("label").alias("overall")).collect()[0]["overall"]
    per_street = t.groupBy("commune_cat", "country_cat", "streetname_cat").agg(F.avg("label").alias("share"))
    return (
        features(rows)
        .join(per_street, ["commune_cat", "country_cat", "streetname_cat"], "left")
        .select("idjam", "timestamp", F.coalesce("share", F.lit(overall)).alias("p_slow"))
    )


# ---- speed forecast ------------------------------------------------------------------------

FORECAST_LEVELS = [
    ["commune_cat", "country_cat", "streetname_cat", "how"],
    ["commune_cat", "country_cat", "streetname_cat"],
    ["commune_cat", "country_cat"],
]


def fit_speed_forecast(rows: DataFrame, prior_weight: float = 5.0) -> DataFrame:
    """Speed forecast per (commune, country, street, hour of week), shrunk toward coarser levels.

    Each level's mean is pulled toward the next coarser level with weight
    `prior_weight` (empirical-Bayes shrinkage): a street-hour with few
    sightings leans on the street, a rarely seen street on its commune, and
    the commune on the overall mean. Every level is one grouped aggregate.
    """
    speed = F.col("speedkmh")
    t = features(rows.where(speed.isNotNull() & ~F.isnan(speed))).withColumn("how", hour_of_week("timestamp"))
    overall = t.agg(F.avg("speedkmh").alias("prior")).collect()[0]["prior"]
    levels = [t.groupBy(*keys).agg(F.sum("speedkmh").alias("s"), F.count(F.lit(1)).alias("n")) for keys in FORECAST_LEVELS]
    k = F.lit(prior_weight)
    fitted = levels[2].select(
        *FORECAST_LEVELS[2], ((F.col("s") + k * F.lit(overall)) / (F.col("n") + k)).alias("prior")
    )
    fitted = levels[1].join(fitted, FORECAST_LEVELS[2]).select(
        *FORECAST_LEVELS[1], ((F.col("s") + k * F.col("prior")) / (F.col("n") + k)).alias("prior")
    )
    return levels[0].join(fitted, FORECAST_LEVELS[1]).select(
        *[_restore(f"{c}_cat").alias(c) for c in ("commune", "country", "streetname")],
        F.col("how").alias("hour_of_week"),
        F.col("n").alias("observations"),
        ((F.col("s") + k * F.col("prior")) / (F.col("n") + k)).alias("forecast_speedkmh"),
        F.col("prior").alias("street_speedkmh"),
    )


def _restore(c: str) -> Column:
    return F.when(F.col(c) != F.lit(_MISSING), F.col(c))


def forecast_for(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Forecast speed for rows: street-hour cell, else the street, else the overall mean.

    Model keys compare null-safely, so a street with no commune still finds its cell.
    """
    street = model.groupBy("commune", "country", "streetname").agg(F.first("street_speedkmh").alias("street_speed"))
    overall = model.agg(
        (F.sum(F.col("forecast_speedkmh") * F.col("observations")) / F.sum("observations")).alias("o")
    ).collect()[0]["o"]
    f = rows.withColumn("hour_of_week", hour_of_week("timestamp")).alias("f")
    cell = model.select("commune", "country", "streetname", "hour_of_week", "forecast_speedkmh").alias("m")
    on_cell = [F.col(f"f.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("commune", "country", "streetname", "hour_of_week")]
    with_cell = f.join(cell, on_cell, "left").select("f.*", "m.forecast_speedkmh").alias("g")
    st = street.alias("s")
    on_street = [F.col(f"g.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("commune", "country", "streetname")]
    return with_cell.join(st, on_street, "left").select(
        "g.*", F.coalesce("g.forecast_speedkmh", "s.street_speed", F.lit(overall)).alias("predicted")
    )


# ---- clearance forecast --------------------------------------------------------------------

PLACE = ["country_cat", "commune_cat", "streetname_cat"]


def jam_courses(rows: DataFrame) -> DataFrame:
    """One row per jam: idjam, where its first sighting was, first_seen and the minutes until its last sighting."""
    place = F.struct("commune", "country", "streetname", "streetend")
    seen = rows.groupBy("idjam").agg(
        F.min_by(place, "timestamp").alias("place"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    minutes = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / 60_000_000
    return seen.select("idjam", "place.*", "first_seen", minutes.alias("minutes"))


def fit_clearance(courses: DataFrame) -> DataFrame:
    """Median minutes and number of jams overall, per country, commune and street.

    A null in a column of `PLACE` stands for all its values. Medians, unlike means, keep the absolute error
    small although a few jams last for days; they are sketches, so a busy street needs no more memory than a quiet one.
    """
    placed = features(courses.withColumnRenamed("first_seen", "timestamp"))
    return placed.rollup(*PLACE).agg(
        F.count(F.lit(1)).alias("jams"), F.percentile_approx("minutes", 0.5).alias("median"))


def forecast_clearance(model: DataFrame, courses: DataFrame, prior_jams: float = 100.0) -> DataFrame:
    """(idjam, first_seen, minutes) for every jam, from the place of its first sighting alone.

    From the overall median on, each finer level pulls the forecast toward its own median, the more the more jams it
    has: with `prior_jams` of them half way. Places never seen before keep the forecast of the level above. With
    nothing learned the forecast is 0.
    """
    overall = model.where(F.col(PLACE[0]).isNull()).first()
    minutes = F.lit(float(overall["median"] or 0) if overall else 0.0)
    jams = features(courses.select("idjam", "first_seen", *CATEGORIES, F.col("first_seen").alias("timestamp")))
    for depth in range(1, len(PLACE) + 1):
        keys = PLACE[:depth]
        exact = F.col(keys[-1]).isNotNull()
        if depth < len(PLACE):
            exact &= F.col(PLACE[depth]).isNull()
        level = model.where(exact).select(*keys, F.col("jams").alias(f"n{depth}"), F.col("median").alias(f"m{depth}"))
        jams = jams.join(level, keys, "left")
        pulled = (F.col(f"n{depth}") * F.col(f"m{depth}") + prior_jams * minutes) / (F.col(f"n{depth}") + prior_jams)
        minutes = F.coalesce(pulled, minutes)
    return jams.select("idjam", "first_seen", minutes.alias("minutes"))
