"""From raw documents to token ids for training.

Five stages, each on all that the one before kept: toxic documents go, one
document of each group of near copies stays, documents with benchmark
passages go, personal data is replaced by its kind, and the texts are encoded.
Every stage's result is written to the shared folder and read again, so a
failed run can be looked at and a lost executor costs one stage at most.

All stages but the last return the columns they got. A null or empty text
passes all of them. ``doc_id`` names a document: rows that share one stay or
go together, and a row without one is compared with no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import decontamination, near_duplicates, personal_data, sentencepiece_codec, toxicity
from martlet.llm.batches import held_out, stored, table

TOXIC_SCORE = 0.5
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def packed(docs: DataFrame) -> DataFrame:
    """A text with its document's other columns as one value, so that none clashes with a result."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("document"), "text")


def unpacked(found: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    return found.where(keep).select("document.*", "text").select(*[F.col(f"`{c}`") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not take for toxic."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels").where(~held_out(0, 5)))
    return unpacked(toxicity.score(packed(docs), model), F.col("toxicity") < TOXIC_SCORE, docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_duplicates.group_texts(docs, size=SHINGLE_WORDS, percent=SIMILAR_PERCENT)
    copies = groups.where("doc != component").select(F.col("doc").alias("doc_id"))
    # Copies can be any share of the corpus, so they are never broadcast.
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = decontamination.find_items(packed(docs), table(spark, sf_dir, "benchmark"))
    return unpacked(found, ~decontamination.is_contaminated(), docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data replaced, and ``n_chars`` as it is then."""
    hidden = personal_data.redact(docs)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and its text as they decode."""
    encoded = sentencepiece_codec.encode_texts(docs, sentencepiece_codec.read_model(), keep=("doc_id",))
    return encoded.withColumnRenamed("decoded", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents that are fit for training."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
