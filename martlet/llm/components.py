"""Connected components of links, and links found within large groups.

Both work on tables of any size: components by rounds of joins that pull each
node towards the smallest one it can reach, and groups by comparing them in
pairs of blocks, so that no task ever holds a whole large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import stored

BLOCK = 512
PACK = 64


def connected(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it reaches, from links ``a``, ``b``.

    Nodes without a link to another one are left out. Each round joins every
    node's larger neighbours to its smallest one, then does the same with the
    smaller neighbours; the number of rounds grows with the logarithm of a
    component's size.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(
            links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before:
            # Every node is now linked to its component's smallest and to nothing else.
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())


def in_blocks(members: DataFrame, group: str, size: int = BLOCK) -> DataFrame:
    """Deal each group's members to ``part``s so that any two of them meet in one.

    A group is cut into blocks of about ``size`` members, and has a part for
    each block and for each two of its blocks. Members carry their ``block``.
    Groups of one member are left out.
    """
    counts = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / size).cast("int")
    parts = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(
        group, F.least("block", other), F.greatest("block", other)))
    return (members.join(counts, group).withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("part", F.explode(parts)).drop("_n"))


def _each_part(parts: DataFrame, columns: list[str]) -> DataFrame:
    return parts.select("part", "node", *columns).repartition("part").sortWithinPartitions("part", "node")


def links_within(parts: DataFrame, value: str, alike: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Links ``a``, ``b`` that join all alike members of each part.

    ``alike`` gets the binary ``value`` of some members and returns which of
    them are alike as a square matrix. Only as many links are returned as are
    needed to connect the members that it connects.
    """
    kind = parts.schema["node"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches):
            first = connect(alike(part.column(2).to_pylist()) & same_part(part))
            linked = np.flatnonzero(first != np.arange(len(first)))
            if len(linked):
                nodes = part.column(1)
                yield pa.RecordBatch.from_arrays(
                    [nodes.take(pa.array(linked)), nodes.take(pa.array(first[linked]))], names=["a", "b"])

    return _each_part(parts, [value]).mapInArrow(run, f"a {kind}, b {kind}")


def count_within(parts: DataFrame, value: str, weight: str,
                 alike: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """``node`` and ``n``, the summed weight of the other members alike to it."""
    kind = parts.schema["node"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches):
            near = alike(part.column(2).to_pylist()) & same_part(part)
            np.fill_diagonal(near, False)
            # A part of two blocks compares one with the other; each has a part of its own.
            number, block = (part.column(k).to_numpy(zero_copy_only=False) for k in (0, 4))
            mixed = np.isin(number, number[1:][(block[1:] != block[:-1]) & (number[1:] == number[:-1])])
            near &= ~mixed[:, None] | (block[:, None] != block)
            yield pa.RecordBatch.from_arrays(
                [part.column(1), pa.array(near @ part.column(3).to_numpy(zero_copy_only=False))], names=["node", "n"])

    return (_each_part(parts, [value, weight, "block"]).mapInArrow(run, f"node {kind}, n bigint")
            .groupBy("node").agg(F.sum("n").alias("n")))


def whole_groups(batches: Iterator[pa.RecordBatch], least: int = PACK) -> Iterator[pa.RecordBatch]:
    """Rows with the same first column, which come together, in one batch.

    Small groups share a batch until it has ``least`` rows, as a comparison of
    a few dozen rows costs no more than one of two.
    """
    held: list[pa.RecordBatch] = []
    rows, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and keys[0] != last:
            starts = np.append(0, starts)
        taken, last = 0, keys[-1]
        for start in starts.tolist():
            if rows + start - taken >= least:
                yield pa.concat_batches([*held, batch.slice(taken, start - taken)])
                held, rows, taken = [], 0, start
        held.append(batch.slice(taken))
        rows += batch.num_rows - taken
    if held:
        yield pa.concat_batches(held)


def same_part(part: pa.RecordBatch) -> np.ndarray:
    number = part.column(0).to_numpy(zero_copy_only=False)
    return number[:, None] == number


def connect(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row it is connected to."""
    size = len(near)
    near = near | np.eye(size, dtype=bool)
    first = near.argmax(1)
    while True:
        # The smallest label among neighbours, then that label's own label.
        least = np.where(near, first, size).min(1)
        least = least[least]
        if (least == first).all():
            return first
        first = least
