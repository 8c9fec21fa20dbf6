"""Take a wrongly sent delivery out of a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.operators.dimensions import MATCH
from aerostar.plans.load import stored_facts
from aerostar.plans.star import KEYS, PASSENGER, SIMPLE_DIMS, first_places, member_frame, read_star, with_first_values
from aerostar.session import written


def most_rejected_delivery(validated: DataFrame) -> int | None:
    """The delivery with the most rejected lines, the smallest batch_id of several; None without rejected lines."""
    rejected = validated.where("reason is not null").groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    first = rejected.orderBy(F.desc("n"), "batch_id").first()
    return first and first["batch_id"]


def withdraw_delivery(accepted: DataFrame, warehouse_dir: str, corrected_dir: str, batch_id: int) -> DataFrame:
    """Write the warehouse without a delivery to ``corrected_dir``; returns the passengers deleted or changed.

    Facts of the delivery go. A member stays, with its key, if a remaining accepted line names it,
    and takes its values from the first such line. All tables are written anew, so the old
    warehouse stays whole until the caller switches over.
    """
    spark = accepted.sparkSession
    remaining = accepted.where(F.col("batch_id") != batch_id)
    star = read_star(spark, warehouse_dir)
    values = written(with_first_values(first_places(remaining, SIMPLE_DIMS), remaining, SIMPLE_DIMS), "remaining-members")
    for spec in SIMPLE_DIMS:
        keys = star.dims[spec.table].df.select(MATCH, F.col(KEYS[spec.table]).alias("_key"))
        kept = values.where(F.col("dim") == spec.table).join(keys, MATCH)
        member_frame(spec, kept).select(*spec.stored_columns).write.parquet(f"{corrected_dir}/{spec.table}")
    stored_facts(spark, warehouse_dir).where(F.col("batch_id") != batch_id).write.parquet(f"{corrected_dir}/fact_flight")

    old = star.dim(PASSENGER.table)
    now = spark.read.parquet(f"{corrected_dir}/{PASSENGER.table}")
    attributes = PASSENGER.stored_columns[1:]
    deleted = old.join(now, PASSENGER.key, "left_anti").withColumn("change", F.lit("deleted"))
    same = old.select(F.col(PASSENGER.key).alias("_old"), F.struct(*attributes).alias("_was"))
    changed = now.join(same, F.col(PASSENGER.key) == F.col("_old")).where(~F.struct(*attributes).eqNullSafe(F.col("_was"))).withColumn("change", F.lit("changed"))
    return changed.select(*deleted.columns).unionByName(deleted).select(PASSENGER.key, "passenger_id", "change", *attributes[1:])
