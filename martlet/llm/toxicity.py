"""Toxicity classifier that does not react to which group a text mentions.

A logistic model over the distinct words of a text, fitted on labelled
documents. For every labelled text that names a group, the group's name is
swapped for each other name of its kind, and the fit is penalised by the
squared change of the score. So a group's name cannot carry toxicity, also
where toxic texts of the sample mention that group more often than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import held_out, slices, table
from martlet.llm.words import ALPHANUMERIC, HashIndex, hash_words

# Neutral names of groups; within a line, one can stand for another.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("woman", "man"), ("women", "men"), ("female", "male"), ("girls", "boys"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs"),
    ("frauen", "männer"), ("christen", "muslime", "juden"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"),
)
SAMPLE_ROWS = 20_000
LEAST_TEXTS = 3
LEAST_DEVIATION = 4.0


def word_ids(words: list[str]) -> np.ndarray:
    return hash_words(pa.array(words, pa.string()), ALPHANUMERIC).hashes


def present(hashes: np.ndarray, rows: np.ndarray, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
    """Row and word number of every distinct indexed word in each row."""
    places, member = index.find(hashes)
    cells = np.unique(rows[places] * len(index.values) + member)
    return np.divmod(cells, max(len(index.values), 1))


class ToxicityModel:
    """Weights of words, fitted with the counterfactual penalty."""

    def __init__(self, hashes: np.ndarray, rows: np.ndarray, toxic: np.ndarray,
                 groups=IDENTITY_TERMS, swap_penalty: float = 10.0, shrinkage: float = 0.1,
                 steps: int = 600):
        """``hashes`` holds the words of all sample texts and ``rows`` the text of each."""
        named = [word_ids(list(g)) for g in groups]
        self.index = HashIndex(np.concatenate([telling_words(hashes, rows, toxic), *named]))
        self.weights = np.zeros(len(self.index.values))
        share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3) if len(toxic) else 0.5
        self.bias = float(np.log(share / (1 - share)))
        if len(toxic):
            self._fit(*present(hashes, rows, self.index), toxic, named, swap_penalty, shrinkage, steps)

    def _fit(self, row, word, toxic, named, swap_penalty, shrinkage, steps) -> None:
        said, other, times = self._swaps(word, named)
        n, size = len(toxic), len(self.weights)
        # Accelerated gradient descent; the step is safe for the longest text.
        steepest = (np.bincount(row, minlength=1).max() + 1) / 4 * np.bincount(word, minlength=1).max()
        pace = 1 / (min(steepest, n * size) + shrinkage + 4 * swap_penalty * times.sum())
        ahead, bias_ahead = self.weights.copy(), self.bias
        for step in range(steps):
            logits = np.bincount(row, ahead[word], n) + bias_ahead
            error = 1 / (1 + np.exp(-logits)) - toxic
            change = 2 * swap_penalty * times * (ahead[said] - ahead[other])
            slope = (np.bincount(word, error[row], size) + shrinkage * ahead
                     + np.bincount(said, change, size) - np.bincount(other, change, size))
            before, bias_before = self.weights, self.bias
            self.weights = ahead - pace * slope
            self.bias = bias_ahead - 4 / n * error.sum()
            ahead = self.weights + step / (step + 3) * (self.weights - before)
            bias_ahead = self.bias

    def _swaps(self, word, named) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of words swapped in the sample's texts, and in how many texts."""
        texts = np.bincount(word, minlength=len(self.weights))
        places = [np.searchsorted(self.index.values, group) for group in named]
        pairs = [(a, b, texts[a]) for group in places for a in group for b in group if a != b and texts[a]]
        said, other, times = np.array(pairs, np.int64).reshape(-1, 3).T
        return said, other, times

    def scores(self, hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        row, word = present(hashes, rows, self.index)
        return 1 / (1 + np.exp(-(np.bincount(row, self.weights[word], count) + self.bias)))


def telling_words(hashes: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words whose texts are toxic much more or less often than the sample's."""
    if not len(hashes):
        return hashes
    values, texts = np.unique(hashes, return_counts=True)
    share = toxic.mean()
    toxic_values, counts = np.unique(hashes[toxic[rows] == 1], return_counts=True)
    hits = np.zeros(len(values))
    hits[np.searchsorted(values, toxic_values)] = counts
    deviation = np.abs(hits - texts * share) / np.sqrt(texts * share * (1 - share) + 1e-9)
    return values[(texts >= LEAST_TEXTS) & (deviation >= LEAST_DEVIATION)]


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
        label: str = "toxic", sample_rows: int = SAMPLE_ROWS, **settings) -> ToxicityModel:
    """Fit on ``sample_rows`` labelled documents at most, chosen by a hash of their key.

    Labels that are null are left out. Without any labelled document every
    text gets the score 0.5.
    """
    sample = (labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("_toxic"))
              .orderBy(F.xxhash64(key), key).limit(sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, first, *_ = hash_words(batch.column(0), ALPHANUMERIC)
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets, pa.list_(pa.int64())), batch.column(1)], names=["words", "toxic"])

    found = (docs.select(key, F.col(f"`{text}`").alias("text")).join(F.broadcast(sample), key)
             .select("text", F.col("_toxic").cast("int").alias("toxic"))
             .mapInArrow(run, "words array<bigint>, toxic int").toArrow().combine_chunks())
    words = found["words"].combine_chunks() if found.num_rows else pa.array([], pa.list_(pa.int64()))
    hashes = words.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    rows = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy(zero_copy_only=False))
    return ToxicityModel(hashes, rows, found["toxic"].to_numpy(), **settings)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to each row, in place of a column of that name.

    Null and empty texts get the base rate. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = hash_words(batch.column(at), ALPHANUMERIC)
            scores = shared.value.scores(words.hashes, words.rows(), batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=batch.schema.names)

    scored = docs.withColumn("toxicity", F.lit(0.0))
    return scored.mapInArrow(run, scored.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", held_out(0, 5).alias("held_out"), "text")
    model = fit(docs, table(spark, data_dir, "labels").where(~held_out(0, 5)))
    return score(docs, model).select("doc_id", "held_out", F.col("toxicity").alias("score"),
                                     (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
