"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, three times;
the axis it then lies closest to, with its sign, is its hash. Two hashes make
a bucket of one table. A vector also goes to the buckets it would have with
its second-closest axis in either place, so close vectors that fall on two
sides of a border still meet. All pairs in a bucket are checked by their
cosine. Groups of linked vectors are then compared in full, so the number of
links is exact within them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import stored, table
from martlet.llm.components import connected, count_within, in_blocks, links_within
from martlet.llm.words import mix

TABLES = 12
HASHES = 2
TURNS = 3
LEAST_COSINE = 0.93


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = vectors.shape
    half = 1
    while half < width:
        pairs = vectors.reshape(rows, -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        vectors = np.stack([left + right, left - right], 2).reshape(rows, width)
        half *= 2
    return vectors / np.sqrt(width)


def closest_axes(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The closest and second-closest signed axis of each vector after a random turn."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    for turn in range(TURNS):
        bits = mix(np.arange(width, dtype=np.uint64) + np.uint64((seed * TURNS + turn + 1) << 32))
        turned = hadamard(turned * np.where(bits >> np.uint64(63), 1.0, -1.0))
    axes = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
    sizes = np.take_along_axis(turned, axes, 1)
    axes = np.where(np.abs(sizes[:, :1]) >= np.abs(sizes[:, 1:]), axes, axes[:, ::-1])
    return 2 * axes + (np.take_along_axis(turned, axes, 1) > 0)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Buckets of each vector over all tables, the probed ones included."""
    found = []
    for number in range(TABLES):
        axes = [closest_axes(vectors, number * HASHES + k).astype(np.uint64) for k in range(HASHES)]
        for probed in range(-1, HASHES):
            bucket = np.full(len(vectors), number + 1, np.uint64)
            for k, own in enumerate(axes):
                bucket = mix(bucket * np.uint64(1 << 20) + own[:, int(k == probed)])
            found.append(bucket)
    return np.stack(found, 1).view(np.int64)


def unit_vectors(column: pa.Array) -> list[np.ndarray]:
    """Vectors of length one in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    found = []
    for vector in np.split(flat, np.cumsum(lengths)[:-1]):
        vector = vector / np.abs(vector).max()
        found.append(vector / np.sqrt(vector @ vector))
    return found


def close_vectors(values: list[bytes], least_cosine: float) -> np.ndarray:
    sizes = np.array([len(v) for v in values])
    close = np.zeros((len(values), len(values)), bool)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        vectors = np.frombuffer(b"".join(values[i] for i in own), np.float64).reshape(len(own), -1)
        close[np.ix_(own, own)] = vectors @ vectors.T >= least_cosine
    return close


def group_vectors(rows: DataFrame, vector: str = "embedding", label: str = "label", key: str = "vec_id",
                  least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``key``, ``n_links`` and ``component`` of every row.

    Two rows are linked when they have the same label and number of components
    and a cosine of at least ``least_cosine``. A row links with nothing when its
    label is null, or its vector is null, empty or zero or has a null or
    non-finite component. ``component`` is the smallest key reachable by links,
    the row's own included. ``key`` must be unique and not null.
    """
    value = F.col(f"`{vector}`")
    usable = (F.col(f"`{label}`").isNotNull() & F.exists(value, lambda x: x != 0)
              & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    # Equal vectors of a label are one node with their number as its weight.
    named = rows.select(F.col(f"`{key}`").alias("key"), value.alias("vector"),
                        *[F.when(usable, F.xxhash64(F.lit(k), f"`{label}`", value)).alias(f"name{k}") for k in (1, 2)],
                        F.xxhash64(f"`{label}`", F.size(value)).alias("kind"))
    nodes = (named.where("name1 is not null").groupBy("name1", "name2", "kind")
             .agg(F.min("key").alias("node"), F.count("*").alias("weight"), F.first("vector").alias("vector")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_vectors(batch.column(5)) if batch.num_rows else []
            sizes = np.array([len(u) for u in units])
            keys = np.empty((batch.num_rows, TABLES * (HASHES + 1)), np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                keys[own] = buckets(np.stack([units[i] for i in own]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array([u.tobytes() for u in units], pa.binary()),
                 pa.array(list(keys), pa.list_(pa.int64()))],
                names=["name1", "name2", "kind", "node", "weight", "unit", "buckets"])

    node = named.schema["key"].dataType.simpleString()
    nodes = stored(nodes.mapInArrow(run, f"name1 bigint, name2 bigint, kind bigint, node {node}, weight bigint, "
                                         "unit binary, buckets array<bigint>"), "vectors")
    keys = nodes.select("node", F.explode(F.array_distinct("buckets")).alias("bucket"), "kind").select(
        "node", F.xxhash64("kind", "bucket").alias("bucket"))
    units = nodes.select("node", "unit", "weight")

    def close(values: list[bytes]) -> np.ndarray:
        return close_vectors(values, least_cosine)

    groups = stored(connected(links_within(in_blocks(keys, "bucket").join(units, "node"), "unit", close)), "groups")
    counts = count_within(in_blocks(groups, "component").join(units, "node"), "unit", "weight", close)
    found = stored(nodes.select("name1", "name2", "node", "weight").join(groups, "node", "left")
                   .join(counts, "node", "left").select(
                       "name1", "name2", F.coalesce("component", "node").alias("component"),
                       (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links")), "vector-links")
    return named.select("key", "name1", "name2").join(found, ["name1", "name2"], "left").select(
        "key", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        F.coalesce("component", "key").alias("component"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; one of each group is kept."""
    groups = group_vectors(table(spark, data_dir, "embeddings"))
    return groups.select(F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         (F.col("key") == F.col("component")).alias("kept"))
