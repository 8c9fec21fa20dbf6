"""Intermediate tables of the corpus jobs, written where every executor reaches them."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.session import delete_folder, new_run_folder, shuffle_files_deleted

#: Folders written by the innermost job of ``stored_alone``.
_written: ContextVar[list | None] = ContextVar("written", default=None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of the shared root and read it back.

    Later steps start from the written table, so a lost executor costs no
    recomputation of what lies before it, and each step reads only its columns.
    """
    folder = f"{new_run_folder(df.sparkSession, label)}/table"
    if (written := _written.get()) is not None:
        written.append((df.sparkSession, folder))
    with shuffle_files_deleted(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_alone(job: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store what ``job`` returns, then delete the tables that it stored on its way."""
    outer, made = _written.get(), []
    _written.set(made)
    try:
        result = job()
        _written.set(outer)
        return stored(result, label)
    finally:
        _written.set(outer)
        for spark, folder in made:
            delete_folder(spark, folder)


def sent_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has at most ``most_rows``.

    A larger one is joined by a shuffle, with the same result.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
