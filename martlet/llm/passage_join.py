"""Find the windows of a benchmark of any size in documents, by joins in Spark.

The steps are those of ``decontamination``, with tables in place of arrays that
every task holds: documents are read once to count the benchmark's shingles and
once for the places of the prefix tokens, whatever the size of the benchmark.
A place carries the words around it, so a window is compared within the join.
Texts are known by a 128-bit name, as equal texts hold the same passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import slices, stored
from martlet.llm.bit_table import PLACE_BITS, bit_table, passes
from martlet.llm.words import ALPHANUMERIC, hash_words, shingles

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
TEXT_NAME = ["text1", "text2"]


def split_items(items: DataFrame, shingle: int) -> DataFrame:
    """Word hashes of each item, and the shingle that starts at each place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column(1), ALPHANUMERIC)
            own = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
            tokens = [shingles(w, max(min(len(w), shingle), 1)).view(np.int64) for w in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([w.tobytes() for w in own], pa.binary()),
                 pa.array(tokens, pa.list_(pa.int64()))], names=["id", "words", "tokens"])

    return (items.select("id", "text").mapInArrow(run, "id string, words binary, tokens array<bigint>")
            .where("size(tokens) > 0").withColumn("item", F.monotonically_increasing_id()))


def known_tokens(words, table: np.ndarray, shingle: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and values of shingles within a row that may be in the benchmark, for each length."""
    for size in range(1, shingle + 1):
        values = shingles(words.hashes, size)
        at = np.flatnonzero(passes(table, (values >> np.uint64(64 - PLACE_BITS)).astype(np.int64)))
        inside = at + size <= words.first[np.searchsorted(words.first, at, "right")]
        yield at[inside], values[at[inside]].view(np.int64)


def count_tokens(docs: DataFrame, tokens: DataFrame, shingle: int) -> DataFrame:
    """``token`` and ``n``, how often it occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(bit_table(tokens, F.col("token")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for _, values in known_tokens(hash_words(batch.column(0), ALPHANUMERIC), shared.value, shingle):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(values, return_counts=True))),
                                                 names=["token", "n"])

    return docs.select("text").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def choose_prefixes(items: DataFrame, counts: DataFrame, window: int, shingle: int) -> DataFrame:
    """Every window of every item with its rarest shingle and the words before that."""
    often = (items.select("item", F.posexplode("tokens").alias("at", "token")).join(counts, "token", "left")
             .groupBy("item").agg(F.array_sort(F.collect_list(
                 F.struct("at", F.coalesce("n", F.lit(0)).alias("n")))).alias("often")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens = np.frombuffer(row["words"], np.uint64), np.array(row["tokens"])
                length = min(len(words), window)
                inside = length - min(len(words), shingle) + 1
                before = np.lib.stride_tricks.sliding_window_view(np.array(row["often"]), inside).argmin(1)
                parts = np.lib.stride_tricks.sliding_window_view(words, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["id"]] * len(parts)), pa.array(tokens[np.arange(len(parts)) + before]),
                     pa.array(before.astype(np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())],
                    names=["id", "token", "before", "words"])

    return (items.join(often, "item").select("id", "words", "tokens", F.col("often.n").alias("often"))
            .mapInArrow(run, "id string, token bigint, before int, words binary"))


def token_places(docs: DataFrame, windows: DataFrame, window: int, shingle: int) -> DataFrame:
    """Places of prefix tokens in texts, with the ``window - 1`` words on either side."""
    shared = docs.sparkSession.sparkContext.broadcast(bit_table(windows, F.col("token")))
    reach = np.arange(1 - window, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column(0), ALPHANUMERIC)
            for at, values in known_tokens(words, shared.value, shingle):
                row = np.searchsorted(words.first, at, "right") - 1
                near = at[:, None] + reach
                outside = (near < words.first[row][:, None]) | (near >= words.first[row + 1][:, None])
                near[outside] = 0
                # No word has the hash 0, so a window never reaches outside its text.
                around = np.where(outside, np.uint64(0), words.hashes[near]) if len(at) else near
                around = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(8 * len(reach)), len(at), [None, pa.py_buffer(np.ascontiguousarray(around))])
                names = [batch.column(k).take(pa.array(row)) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [*names, pa.array(values), pa.array((at - words.first[row]).astype(np.int32)),
                     around.cast(pa.binary())], names=[*TEXT_NAME, "token", "at", "around"])

    return docs.select("text", *TEXT_NAME).mapInArrow(
        run, "text1 bigint, text2 bigint, token bigint, at int, around binary")


def join_passages(docs: DataFrame, items: DataFrame, text: str, window: int, shingle: int) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``found_items`` to ``docs``, which has none of them.

    ``items`` has ``id`` and ``text``, without nulls.
    """
    value = F.col(f"`{text}`")
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), value.alias("text"),
                        *[F.xxhash64(F.lit(k), value).alias(name) for k, name in enumerate(TEXT_NAME)])
    items = stored(split_items(items, shingle), "benchmark-words")
    counts = count_tokens(named, items.select(F.explode("tokens").alias("token")), shingle)
    windows = stored(choose_prefixes(items, counts, window, shingle), "benchmark-windows")

    begin = (8 * (window - 1 - F.col("before")) + 1).cast("int")
    hits = stored(
        token_places(named, windows, window, shingle)
        .join(windows.select("token", "before", "words").distinct(), "token")
        .where(F.substring("around", begin, F.octet_length("words")) == F.col("words"))
        .select(*TEXT_NAME, (F.col("at") - F.col("before")).alias("start"), "words").distinct(), "passages")
    last = F.col("start") + (F.octet_length("words") / 8).cast("int") - 1
    places = (hits.select(*TEXT_NAME, F.explode(F.sequence("start", last)).alias("at"))
              .groupBy(*TEXT_NAME).agg(F.array_sort(F.collect_set("at")).alias("hit_words")))
    found = (hits.select(*TEXT_NAME, "words").distinct().join(windows.select("words", "id").distinct(), "words")
             .groupBy(*TEXT_NAME).agg(F.array_sort(F.collect_set("id")).alias("found_items")))
    return named.join(places.join(found, TEXT_NAME), TEXT_NAME, "left").select(
        "document.*", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("found_items", F.array().cast("array<string>")).alias("found_items"))
