"""Stream the groups of sorted partitions through a Python function."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_groups(df: DataFrame, key: str, function: Callable[[pd.DataFrame], pd.DataFrame | None], schema: str) -> DataFrame:
    """Apply ``function`` to all rows of each value of ``key``, one group in memory at a time.

    Suits very many small groups: one Python call serves a whole partition
    instead of one exchange with the worker for each group.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            starts = [0, *(batch.index[batch[key].ne(batch[key].shift())][1:]), len(batch)]
            for first, last in zip(starts, starts[1:]):
                part = batch.iloc[first:last]
                if parts and parts[0][key].iloc[0] != part[key].iloc[0]:
                    yield from _result(function, parts)
                    parts = []
                parts.append(part)
        if parts:
            yield from _result(function, parts)

    return df.repartition(key).sortWithinPartitions(key).mapInPandas(run, schema)


def _result(function, parts):
    out = function(pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0].reset_index(drop=True))
    if out is not None and len(out):
        yield out
