import os
from datetime import datetime, timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from aerostar.plans import models
from aerostar.plans.lines import prepare_lines


@pytest.fixture(scope="module")
def accepted(spark, data_dir):
    return prepare_lines(spark, os.path.join(data_dir, "sf0.1")).accepted


def test_cancellations_are_ranked_better_than_by_chance(accepted):
    scored = models.predict_cancellation(accepted).join(accepted, ["batch_id", "line_no"]).select(
        "p_cancel", (F.upper("status") == "CANCELLED").cast("double").alias("label"))
    assert BinaryClassificationEvaluator(rawPredictionCol="p_cancel").evaluate(scored) >= 0.6


def test_delays_are_predicted_better_than_by_their_median(accepted):
    delayed = accepted.where("upper(status) = 'DELAYED' and delay_min is not null and departure_datetime is not null")
    median = delayed.where("pmod(record_id, 5) != 0").agg(F.median("delay_min")).first()[0]
    errors = models.predict_delay_minutes(accepted).join(delayed, ["batch_id", "line_no"]).agg(
        F.avg(F.abs(F.col("predicted_delay_min") - F.col("delay_min"))), F.avg(F.abs(F.col("delay_min") - median))).first()
    assert errors[0] <= 0.95 * errors[1], errors


def test_an_attribute_may_have_many_values(spark):
    """Made-up lines from 1,000 airports, of which every tenth cancels all flights."""
    start = datetime(2024, 1, 1)
    rows = [(1, k, k // 1000, "CANCELLED" if k % 1000 % 10 == 0 else "ON_TIME", f"A{k % 1000}", start + timedelta(hours=k)) for k in range(6000)]
    lines = spark.createDataFrame(rows, "batch_id long, line_no long, record_id long, status string, origin_airport string, departure_datetime timestamp_ntz")
    for name in models.ATTRIBUTES:
        if name not in lines.columns:
            lines = lines.withColumn(name, F.lit(None).cast("string"))
    scored = models.predict_cancellation(lines.withColumn("delay_min", F.lit(None).cast("double")))
    cancelled = scored.groupBy((F.col("line_no") % 10 == 0).alias("cancelled")).agg(F.count("*").alias("n"), F.min("p_cancel"), F.max("p_cancel"))
    got = {r["cancelled"]: r for r in cancelled.collect()}
    assert got[True]["n"] == 200 and got[False]["n"] == 1800
    assert got[True]["min(p_cancel)"] > got[False]["max(p_cancel)"]
