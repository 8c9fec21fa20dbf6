"""Where jobs keep intermediate and output tables.

The library never creates a session; callers pass theirs. Lineage is cut with
reliable checkpoints or with tables written to the shared folder that the
cluster names in ``spark.checkpoint.dir``. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"
#: Bytes of code up to which the JVM compiles a method.
COMPILED_BYTES = 8000


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also registers it as the checkpoint directory of the SparkContext when the
    context has none yet. When the session names no such folder, a local session
    uses one under ``spark.sql.warehouse.dir``, and any other raises an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    # One machine: the session's table warehouse serves, and is registered for checkpoints.
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_aerostar_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/aerostar/{label}-{uuid.uuid4().hex[:12]}"


def split_large_stages(spark: SparkSession) -> None:
    """Have Spark split stages whose generated method is too large for the JVM to compile.

    Such a method, as from cleaning many columns at once, would be interpreted for every row. A
    lower limit set by the caller is kept.
    """
    if int(spark.conf.get(METHOD_CONF)) > COMPILED_BYTES:
        spark.conf.set(METHOD_CONF, COMPILED_BYTES)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint and cut its lineage.

    The checkpoint keeps the partitioning the plan produced, so the partition
    layout seen by later steps is fixed even if executors are lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffle_files_deleted(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that runs inside, as soon as it has ended.

    Otherwise they stay until the driver collects garbage, and those of all steps of a job add up on disk.
    """
    before = spark.conf.get(SHUFFLE_CONF, "false")
    spark.conf.set(SHUFFLE_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CONF, before)


def written(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of the shared root and read it back.

    Later steps read only the columns they need, know the table's size, and start
    from the stored rows if an executor is lost.
    """
    folder = new_run_folder(df.sparkSession, label)
    with shuffle_files_deleted(df.sparkSession):
        df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job made itself and no longer reads."""
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
