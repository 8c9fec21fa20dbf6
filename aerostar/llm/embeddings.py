"""Near-duplicate vectors by spherical-cap filters.

Filters are directions on the sphere, and a vector passes those whose cap it lies in.
Two close vectors are likely to share a cap; two others are not. The directions form a
random product code: each is put together from one codeword for each half of the
coordinates, after a random rotation. So the inner products with all ``CODEWORDS ** 2``
directions are sums of two short lists, and the list of filters that a vector passes can be
read off the largest entries without visiting the others. Vectors meet in the filters that
they share, and each pair found is verified by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.components import connected_components
from aerostar.llm.grouped import map_groups
from aerostar.llm.storage import stored

#: Codewords for each half of the coordinates.
CODEWORDS = 256
#: Independent codes, and filters of each that a random vector passes on average. How many one
#: vector passes varies much within a code; several codes make it rare that a pair shares none.
CODES, FILTERS = 6, 6
#: Vectors of a filter that one task compares with each other; fuller filters are split in blocks.
BLOCK = 1024


def _unit(vector) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it has no direction or odd components."""
    if vector is None or not len(vector):
        return None
    values = np.array([np.nan if v is None else v for v in vector], dtype=np.float64)
    top = np.abs(values).max()
    if not np.isfinite(values).all() or not top:
        return None
    values = values / top
    return values / np.linalg.norm(values)


def _code(size: int, seed: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Codewords for both halves of the rotated coordinates, the rotation, and the caps' height."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
    half = -(-size // 2)
    words = random.normal(size=(2, CODEWORDS, half))
    words /= np.linalg.norm(words, axis=2, keepdims=True) * np.sqrt(2)
    if size % 2:
        words[1, :, -1] = 0.0
    probes = random.normal(size=(100, size))
    probes /= np.linalg.norm(probes, axis=1, keepdims=True)
    first, second = _products(probes, words, rotation)
    sums = (first[:, :, None] + second[:, None, :]).reshape(len(probes), -1)
    height = float(np.quantile(sums, 1 - FILTERS / CODEWORDS**2))
    return words, rotation, height


def _products(units: np.ndarray, words: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    turned = units @ rotation
    half = words.shape[2]
    second = np.zeros((len(units), half))
    second[:, : turned.shape[1] - half] = turned[:, half:]
    return turned[:, :half] @ words[0].T, second @ words[1].T


def passed_filters(first: np.ndarray, second: np.ndarray, height: float) -> np.ndarray:
    """Numbers of all directions whose inner product reaches ``height``, from one vector's two lists."""
    order = np.argsort(-second)
    ranked = -second[order]
    able = np.flatnonzero(first + second[order[0]] >= height)
    counts = np.searchsorted(ranked, first[able] - height, side="right")
    return np.sort(np.concatenate([a * len(second) + order[:n] for a, n in zip(able, counts)] or [np.empty(0, dtype=np.int64)]))


def _compare(rows: pd.DataFrame, least: float) -> pd.DataFrame | None:
    """Links within a block pair of one filter: counts per vector, and edges that connect what is linked."""
    if len(rows) < 2:
        return None
    units = np.stack([np.frombuffer(u) for u in rows["unit"]])
    ids, blocks, own = rows["node"].to_numpy(), rows["block"].to_numpy(), int(rows["filter"].iloc[0])
    # The filters before this one: a pair counts in the first filter that both pass, and nowhere else.
    before = [f[: np.searchsorted(f, own)] for f in (np.frombuffer(f, dtype=np.int64) for f in rows["filters"])]
    ends = np.cumsum([len(f) for f in before])
    every, owner = np.concatenate(before), np.repeat(np.arange(len(rows)), [len(f) for f in before])
    across = rows["low"].iloc[0] != rows["high"].iloc[0]
    counts, label = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    weight = rows["copies"].to_numpy()
    for k in range(len(rows)):
        near = units @ units[k] >= least
        near[: k + 1] = False
        if across:
            near &= blocks != blocks[k]
        if not near.any():
            continue
        near[owner[ends[k] :][np.isin(every[ends[k] :], before[k])]] = False
        near = np.flatnonzero(near)
        if len(near):
            counts[k] += weight[near].sum()
            counts[near] += weight[k]
            labels = np.unique(np.append(label[near], label[k]))
            label[np.isin(label, labels)] = labels[0]
    out = pd.DataFrame({"node": ids, "links": counts, "other": ids[label]})
    return out[(out["links"] > 0) | (out["node"] != out["other"])]


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links between vectors with at least the given cosine.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    id reachable by links, itself included) and ``kept`` (it is that id). NULL, zero and empty
    vectors and those with NULL or non-finite components have no links; vectors of different
    lengths are not compared. Equal vectors are compared once and count as often as they occur.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, tuple] = {}
        for batch in batches:
            units = [_unit(v) for v in batch["vector"]]
            filters: list[bytes | None] = [None] * len(units)
            for size in {len(u) for u in units if u is not None}:
                if size not in codes:
                    codes[size] = [_code(size, seed) for seed in range(CODES)]
                own = [k for k, u in enumerate(units) if u is not None and len(u) == size]
                lists: list[list[np.ndarray]] = [[] for _ in own]
                for number, (words, rotation, height) in enumerate(codes[size]):
                    products = _products(np.stack([units[k] for k in own]), words, rotation)
                    for found, first, second in zip(lists, *products):
                        found.append(passed_filters(first, second, height) + (size * CODES + number) * CODEWORDS**2)
                for k, found in zip(own, lists):
                    filters[k] = np.concatenate(found).tobytes()
            yield pd.DataFrame({"node": batch["node"], "unit": [None if u is None else u.tobytes() for u in units], "filters": filters})

    rows = stored(
        vectors.select(F.col(id_col).cast("long").alias("node"), F.col(vector_col).cast("array<double>").alias("vector"))
        .mapInPandas(decode, "node long, unit binary, filters binary"), "filters")
    usable = rows.where("unit is not null and node is not null")
    classes = stored(usable.groupBy(F.sha2("unit", 256).alias("print")).agg(
        F.min("node").alias("first"), F.count("*").alias("copies")), "equal-vectors")
    members = rows.withColumn("print", F.sha2("unit", 256)).join(classes, "print").where("node = first").dropDuplicates(["print"])
    members = stored(members.select("node", "unit", "filters", "copies"), "distinct-vectors")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "list": [np.frombuffer(f, dtype=np.int64) for f in batch["filters"]]})

    placed = members.select("node", "filters").mapInPandas(spread, "node long, list array<long>").select(
        "node", F.explode("list").alias("filter"))
    sizes = placed.groupBy("filter").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    met = placed.join(sizes.drop("n"), "filter").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    met = met.select("node", "filter", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    pairs = met.join(members, "node").withColumn("key", F.xxhash64("filter", "low", "high"))
    found = stored(map_groups(pairs, "key", lambda group: _compare(group, cosine), "node long, links long, other long"), "vector-links")
    component = connected_components(found.select("node", "other")).withColumnRenamed("node", "first")
    links = found.groupBy(F.col("node").alias("first")).agg(F.sum("links").alias("links"))
    classes = classes.join(links, "first", "left").join(component, "first", "left").select(
        "print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return (
        rows.select("node", F.sha2("unit", 256).alias("print")).join(classes, "print", "left")
        .select(F.col("node").alias("vec_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                F.coalesce("component_id", "node").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id")))
