"""Find passages of benchmark items in documents.

A window is 13 consecutive words of an item, or the whole of a shorter item.
A document word is hit when it lies in an occurrence of a window.

The join is filtered by prefixes. A window occurs only where all its shingles
(three consecutive words) do, so its rarest shingle is enough to find it:

1. count the benchmark's shingles in all documents;
2. give each window its rarest shingle as the prefix token;
3. join document positions with windows on that token;
4. drop a pair whose window would reach outside the document, counted from the
   token's place in the window, and compare all words of the others.

A benchmark of a few megabytes is shipped to the tasks that read the documents.
A larger one stays in Spark tables and is joined with them (``passage_join``).
Either way the documents are read once to count and once to match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import slices, table
from martlet.llm.passage_join import join_passages
from martlet.llm.words import ALPHANUMERIC, HashIndex, hash_words, shingles

WINDOW = 13
SHINGLE = 3
SHIPPED_BYTES = 4_000_000


class Windows:
    """The windows of some items, each with its words and its item."""

    def __init__(self, texts: list[str | None], window: int, shingle: int):
        words = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        lengths = np.diff(words.first)
        counts = np.where(lengths >= window, lengths - window + 1, np.minimum(lengths, 1))
        self.item = np.repeat(np.arange(len(texts)), counts)
        first = np.repeat(np.cumsum(counts) - counts, counts)
        self.start = words.first[self.item] + np.arange(len(self.item)) - first
        self.length = np.minimum(lengths[self.item], window)
        self.size = np.minimum(self.length, shingle)
        self.words = np.append(words.hashes, np.zeros(window, np.uint64))
        self.sizes = {int(k): shingles(words.hashes, int(k)) for k in np.unique(self.size)}
        self.token = np.zeros(len(self.item), np.uint64)
        self.offset = np.zeros(len(self.item), np.int64)

    def tokens(self) -> dict[int, HashIndex]:
        """All shingles of the windows by their length."""
        found = {}
        for size, values in self.sizes.items():
            own = np.flatnonzero(self.size == size)
            places = [self.start[own] + k for k in range(int(self.length[own].max()) - size + 1)]
            inside = [p[k <= self.length[own] - size] for k, p in enumerate(places)]
            found[size] = HashIndex(values[np.concatenate(inside)])
        return found

    def choose(self, counts: dict[int, int]) -> None:
        """Make each window's rarest shingle its prefix token."""
        least = np.full(len(self.item), np.iinfo(np.int64).max)
        for size, values in self.sizes.items():
            often = np.array([counts.get(v, 0) for v in values.view(np.int64).tolist()])
            own = np.flatnonzero(self.size == size)
            for k in range(int(self.length[own].max()) - size + 1):
                fits = own[k <= self.length[own] - size]
                rarer = fits[often[self.start[fits] + k] < least[fits]]
                least[rarer] = often[self.start[rarer] + k]
                self.token[rarer] = values[self.start[rarer] + k]
                self.offset[rarer] = k
        order = np.lexsort((self.token, self.size))
        for name in ("item", "start", "length", "size", "token", "offset"):
            setattr(self, name, getattr(self, name)[order])

    def occurrences(self, hashes: np.ndarray, first: np.ndarray,
                    prefixes: dict[int, HashIndex]) -> tuple[np.ndarray, np.ndarray]:
        """Starts in ``hashes`` and windows of all occurrences within one row."""
        starts, windows = [], []
        for size, tokens in prefixes.items():
            low, high = np.searchsorted(self.size, [size, size + 1])
            found = shingles(hashes, size)
            places, _ = tokens.find(found)
            left = np.searchsorted(self.token[low:high], found[places], "left") + low
            right = np.searchsorted(self.token[low:high], found[places], "right") + low
            many = right - left
            pair = np.repeat(left - np.cumsum(many) + many, many) + np.arange(many.sum())
            place = np.repeat(places, many)
            start = place - self.offset[pair]
            row = np.searchsorted(first, place, "right") - 1
            fits = (start >= first[row]) & (start + self.length[pair] <= first[row + 1])
            start, pair = start[fits], pair[fits]
            for k in range(int(self.length.max(initial=0))):
                step = np.minimum(start + k, len(hashes) - 1)
                same = (k >= self.length[pair]) | (hashes[step] == self.words[self.start[pair] + k])
                start, pair = start[same], pair[same]
            starts.append(start)
            windows.append(pair)
        return np.concatenate(starts), np.concatenate(windows)


def count_shingles(docs: DataFrame, text: str, wanted: dict[int, HashIndex]) -> dict[int, int]:
    """How often each wanted shingle occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            hashes = hash_words(batch.column(0), ALPHANUMERIC).hashes
            for size, tokens in shared.value.items():
                found = shingles(hashes, size)
                values, counts = np.unique(found[tokens.find(found)[0]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    counted = (docs.select(F.col(f"`{text}`").alias(text)).mapInArrow(run, "shingle bigint, n bigint")
               .groupBy("shingle").agg(F.sum("n").alias("n")).toArrow())
    return dict(zip(counted["shingle"].to_pylist(), counted["n"].to_pylist(), strict=True))


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text",
               item_id: str = "item_id", window: int = WINDOW, shingle: int = SHINGLE,
               shipped_bytes: int = SHIPPED_BYTES) -> DataFrame:
    """Add to each document its words, hit words and found items.

    New columns, in place of others of these names: ``n_words``, ``hit_words`` (their places, ascending) and
    ``found_items`` (distinct ids as strings, sorted). Texts that are null or
    without words have none of them, and such items are in no document. An
    item id that is null counts as an empty string. Repeated documents are
    judged one by one. Items of more than ``shipped_bytes`` of text are joined
    with the documents instead of being shipped to every task.
    """
    items = items.select(F.coalesce(F.col(f"`{item_id}`").cast("string"), F.lit("")).alias("id"),
                         F.col(f"`{item_text}`").alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.drop("n_words", "hit_words", "found_items")
    if total > shipped_bytes:
        return join_passages(docs, items, text, window, shingle)
    rows = items.toArrow()
    windows = Windows(rows["text"].to_pylist(), window, shingle)
    windows.choose(count_shingles(docs, text, windows.tokens()) if len(windows.item) else {})
    found = docs.withColumns({"n_words": F.lit(0).cast("bigint"),
                              "hit_words": F.array().cast("array<int>"),
                              "found_items": F.array().cast("array<string>")})
    return _match(found, text, docs.sparkSession.sparkContext.broadcast((rows["id"].to_pylist(), windows)))


def _match(docs: DataFrame, text: str, shipped) -> DataFrame:
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, windows = shipped.value
        prefixes = {size: HashIndex(windows.token[windows.size == size]) for size in windows.sizes}
        for batch in slices(batches, text):
            hashes, first, *_ = hash_words(batch.column(at), ALPHANUMERIC)
            hits, items = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            if prefixes and len(hashes):
                start, window = windows.occurrences(hashes, first, prefixes)
                if len(start):
                    hits, items = _merge(first, start, windows.length[window],
                                         windows.item[window], ids, hits, items)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], pa.array(np.diff(first)), hits, items], names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def _merge(first, start, length, item, ids, hits, items) -> tuple[pa.Array, pa.Array]:
    """Put the hit words and found items of each row into its lists."""
    edges = np.zeros(first[-1] + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + length, -1)
    hit = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
    rows = np.searchsorted(first, start, "right") - 1
    hits, items = hits.to_pylist(), items.to_pylist()
    for row in np.unique(rows).tolist():
        own = hit[np.searchsorted(hit, first[row]):np.searchsorted(hit, first[row + 1])] - first[row]
        hits[row] = own.astype(np.int32)
        items[row] = sorted({ids[i] for i in np.unique(item[rows == row]).tolist()})
    return pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))


def is_contaminated() -> F.Column:
    """The rule for a document: at least a twentieth of its words are hit."""
    hit = F.size("hit_words")
    return (hit > 0) & (20 * hit >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make it unfit for training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("found_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
