"""How likely texts are under a language model learned from the corpus.

Gives the byte-wise mixing model's probability of each text and, as a base to
compare it with, the smoothed probability of its words by how often they
occur. Every different word is scored once. What is known of common words is
sent to the tasks that read the texts. Their number is bounded; all other
words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import held_out, slices, stored, table, text_bytes
from martlet.llm.context_mixing import count_words, find_kinds, in_kind, learn, score_words
from martlet.llm.language_id import ROWS
from martlet.llm.words import HashIndex, hash_words

COMMON_WORDS = 500_000


def common_words(scored: DataFrame) -> dict[str, np.ndarray]:
    """Names, numbers and scores of common words, by name.

    Their least number is the smallest power of two that at most
    ``COMMON_WORDS`` words reach.
    """
    sizes = (scored.where("n > 0").groupBy(F.floor(F.log2("n")).alias("power")).count()
             .orderBy(F.desc("power")).collect())
    least, words = 1 << (sizes[0]["power"] + 1 if sizes else 0), 0
    for power, count in sizes:
        words += count
        if words > COMMON_WORDS:
            break
        least = 1 << power
    found = scored.where(F.col("n") >= least).select("name", "times", "score").toArrow()
    names = found["name"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    return {"names": names[order], "times": found["times"].to_numpy()[order], "scores": found["score"].to_numpy()[order]}


def score_texts(docs: DataFrame, is_training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Likelihood of every text after learning from those that ``is_training`` holds for.

    Returns ``key``, ``n_tokens`` (words and the end), ``n_known`` (those in the
    training texts), ``train_tokens``, ``base_score`` and ``score`` (log10
    probabilities by word counts and by the model) and ``bits_per_byte``. A
    null text is an empty one and has just the end. ``key`` must be unique.
    """
    training = docs.where(is_training)
    kinds = find_kinds(training, text)
    words = stored(count_words(docs, kinds, is_training, text), "word-counts")
    counts = stored(words.groupBy("hash").agg(F.sum("n").alias("times")), "token-counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("times"), F.count_if(F.col("times") > 0)).first())
    model = learn(words.where("n > 0"), total)
    scored = stored(score_words(words, model).join(counts, "hash").drop("hash"), "word-scores")
    common = common_words(scored)
    every = np.arange(len(kinds.log10))
    end = model.log10(pa.array([b""] * len(every), pa.binary()), every) + kinds.log10
    shared = docs.sparkSession.sparkContext.broadcast((kinds, end, HashIndex(common["names"]), common))
    ends = training.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, end, index, common = shared.value
        for batch in slices(batches, "text", rows=ROWS):
            words, own = hash_words(batch.column(1)), kinds.of(batch.column(1))
            rows = words.rows()
            names = in_kind(words.hashes, own[rows])
            places, member = index.find(names)
            rare = np.ones(len(rows), bool)
            rare[places] = False
            left = np.concatenate([[0], np.cumsum(np.bincount(rows[rare], minlength=batch.num_rows))])
            logs, score = (np.bincount(rows[places], values, batch.num_rows).astype(float)
                           for values in (np.log10(common["times"][member] + 1), common["scores"][member]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first) + 1),
                 pa.array(np.bincount(rows[places], minlength=batch.num_rows)), pa.array(logs),
                 pa.array(score + end[own]), pa.array(np.diff(text_bytes(batch.column(1))[1])),
                 pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(names[rare].view(np.int64)))],
                names=["key", "n_tokens", "known", "logs", "score", "bytes", "rare"])

    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    found = stored(source.mapInArrow(
        run, f"key {kind}, n_tokens bigint, known bigint, logs double, score double, "
             "bytes bigint, rare array<bigint>"), "text-scores")
    n = F.col("count")
    rare = (found.select("key", F.explode("rare").alias("name")).groupBy("key", "name").count()
            .join(scored.select("name", "times", F.col("score").alias("own")), "name").groupBy("key")
            .agg(F.sum(F.when(F.col("times") > 0, n).otherwise(0)).alias("rare_known"),
                 F.sum(n * F.log10(F.col("times") + 1)).alias("rare_logs"), F.sum(n * F.col("own")).alias("rare_score")))
    # The end is one more token of each text, known unless nothing was learned.
    known = F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + float(np.log10(ends + 1))
    score = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    return found.drop("rare").join(rare, "key", "left").select(
        F.col("key").alias(key), "n_tokens", known.alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), score.alias("score"),
        F.when(F.col("bytes") > 0, -score / float(np.log10(2)) / F.col("bytes")).alias("bits_per_byte"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document, learned from six sevenths of them."""
    docs = table(spark, data_dir, "documents")
    return score_texts(docs, ~held_out(2, 7)).withColumn("held_out", held_out(2, 7))
