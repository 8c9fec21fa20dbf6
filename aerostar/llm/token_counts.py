"""Token counts of a corpus from an exact histogram of document lengths.

Documents are encoded once and grouped by their number of tokens. Everything a
planner asks about a context limit follows from sums over the histogram's tail: how
many documents are longer, how many tokens remain when texts are cut at the limit,
and which length a given share of documents does not exceed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.storage import stored
from aerostar.llm.tokens import encoder

#: Lengths that share one partial sum.
SPAN = 1024


def token_lengths(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """One row (``length``) per document: its tokens; 0 for NULL and empty texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks).encode_ordinary
        for batch in batches:
            yield pd.DataFrame({"length": [len(encode(text)) if text else 0 for text in batch["text"]]})

    return docs.select(F.col(text_col).alias("text")).mapInPandas(run, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Answers for each length that occurs, taken as a context limit.

    Columns: ``length``; ``documents`` of that length; ``documents_from`` and
    ``tokens_from``, documents and tokens of this length or longer; ``tokens_cut``,
    tokens that remain if every document is cut at this length; ``share_within``, the
    share of documents that fit. An empty table gives no rows.

    The running sums are taken within spans of lengths and then over the spans, so that
    no task has to see the whole histogram.
    """
    # Used twice below; stored, so that the documents are encoded once.
    bars = stored(lengths.groupBy("length").agg(F.count("*").alias("documents")).withColumn(
        "span", F.floor(F.col("length") / SPAN)), "length-histogram")
    tokens = F.col("length") * F.col("documents")
    spans = bars.groupBy("span").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    spans = spans.select(
        "span", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(whole).alias("all_d"), F.sum("t").over(whole).alias("all_t"))
    tail = Window.partitionBy("span").orderBy(F.desc("length"))
    return (
        bars.join(spans, "span")
        .withColumn("documents_from", F.col("d_above") + F.sum("documents").over(tail))
        .withColumn("tokens_from", F.col("t_above") + F.sum(tokens).over(tail))
        .select(
            "length", "documents", "documents_from", "tokens_from",
            (F.col("all_t") - F.col("tokens_from") + F.col("length") * F.col("documents_from")).alias("tokens_cut"),
            ((F.col("all_d") - F.col("documents_from") + F.col("documents")) / F.col("all_d")).alias("share_within")))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``tokens_cut`` and ``documents_over`` for the given context limits, also those that no document's length equals."""
    answers = [
        F.struct(
            F.lit(limit).alias("limit"),
            F.coalesce(F.sum(F.least(F.lit(limit), "length") * F.col("documents")), F.lit(0)).alias("tokens_cut"),
            F.coalesce(F.sum(F.when(F.col("length") > limit, F.col("documents"))), F.lit(0)).alias("documents_over"))
        for limit in limits]
    return histogram.agg(F.array(*answers).alias("answers")).selectExpr("inline(answers)")
