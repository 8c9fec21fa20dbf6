"""Models learned with Spark ML from pre-departure attributes of accepted lines.

Features use only what is known before departure: airline, airports, the
departure datetime's hour, weekday and month, aircraft, cabin, channel, payment
and currency. Each value has its own weight in a linear model, so an attribute
may have any number of values. Lines are split by record id (``record_id % 5 ==
0`` is held out), so a record and its corrections fall on the same side.
Training and scoring are distributed Spark ML pipelines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.plans.star import Star

ATTRIBUTES = ["airline_code", "origin_airport", "destination_airport", "aircraft_type", "cabin_class",
              "sales_channel", "payment_method", "currency"]
DEPARTURE = ["dep_hour", "dep_weekday", "dep_month"]
#: Line fields that the models read.
FIELDS = ["record_id", "departure_datetime", "status", "delay_min", *ATTRIBUTES]


def pre_departure_features(accepted: DataFrame) -> DataFrame:
    """Accepted lines with a departure, their split flag and model inputs (no outcome columns)."""
    lines = accepted.where(F.col("departure_datetime").isNotNull())
    attributes = [F.coalesce(F.upper(F.col(c)), F.lit("?")).alias(c) for c in ATTRIBUTES]
    dep = F.col("departure_datetime")
    departure = [part(dep).cast("string").alias(c) for part, c in zip((F.hour, F.dayofweek, F.month), DEPARTURE)]
    return lines.select(
        "batch_id", "line_no", "record_id", F.upper("status").alias("status_upper"), "delay_min",
        (F.pmod(F.col("record_id"), F.lit(5)) == 0).alias("held_out"), *attributes, *departure,
    )


def _one_hot(columns: list[str]) -> list:
    """Stages that give every value of ``columns`` its own place in the feature vector; unseen values share one."""
    indexed, encoded = [f"{c}_ix" for c in columns], [f"{c}_hot" for c in columns]
    return [
        StringIndexer(inputCols=columns, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
    ]


def predict_cancellation(accepted: DataFrame) -> DataFrame:
    """Chance of cancellation for each held-out line with a status, from a logistic regression."""
    data = pre_departure_features(accepted).where(F.col("status_upper").isNotNull()).withColumn(
        "label", (F.col("status_upper") == "CANCELLED").cast("double"))
    regression = LogisticRegression(maxIter=50, regParam=0.01)
    model = Pipeline(stages=[*_one_hot(ATTRIBUTES + DEPARTURE), regression]).fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select("batch_id", "line_no", vector_to_array("probability")[1].alias("p_cancel"))


def predict_delay_minutes(accepted: DataFrame) -> DataFrame:
    """Delay minutes for held-out delayed lines, from their departure hour and origin.

    Delays are right-skewed, so the regression is fitted to ``log1p(delay)``;
    the inverse of the fitted log-delay estimates the conditional median, which
    is what minimises absolute error.
    """
    data = pre_departure_features(accepted).where(
        (F.col("status_upper") == "DELAYED") & F.col("delay_min").isNotNull()
    ).withColumn("label", F.log1p(F.greatest(F.col("delay_min"), F.lit(0.0))))
    regression = LinearRegression(solver="l-bfgs", maxIter=50, regParam=0.1)
    model = Pipeline(stages=[*_one_hot(["dep_hour", "origin_airport"]), regression]).fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select("batch_id", "line_no", F.expm1("prediction").alias("predicted_delay_min"))


def passenger_segments(star: Star, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster passengers by tickets, USD spend, booking lead time and cabin mix (k-means)."""
    f = star.join_dim(star.fact, "dim_cabin", "cabin_key", {"cabin_class": "_cabin"}, "left")
    f = star.join_dim(f, "dim_date", "booking_date_key", {"calendar_date": "_booked"}, "left")
    f = star.join_dim(f, "dim_date", "departure_date_key", {"calendar_date": "_departs"}, "left")
    cabin = F.upper("_cabin")
    per = f.where(F.col("passenger_key").isNotNull()).groupBy("passenger_key").agg(
        F.count(F.lit(1)).cast("double").alias("tickets"),
        F.coalesce(F.sum("price_usd"), F.lit(0.0)).alias("spend_usd"),
        F.coalesce(F.avg(F.datediff("_departs", "_booked")), F.lit(0.0)).alias("avg_lead_days"),
        F.avg((cabin.isin("BUSINESS", "FIRST")).cast("double")).alias("premium_share"),
        F.avg((cabin == "PREMIUM_ECONOMY").cast("double")).alias("premium_economy_share"),
    ).fillna(0.0)
    cols = ["tickets", "spend_usd", "avg_lead_days", "premium_share", "premium_economy_share"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(per)
    out = model.transform(per)
    out = star.join_dim(out, "dim_passenger", "passenger_key", {"passenger_id": "passenger_id"})
    return out.select("passenger_id", F.col("segment").cast("int"), *cols)
