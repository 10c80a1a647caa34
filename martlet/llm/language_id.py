"""Language identification with error-correcting output codes.

Each language gets a codeword, a row of a Hadamard matrix, so that any two
differ in at least half of their bits. For each bit, a naive Bayes classifier
over hashed byte trigrams says on which side of the code a text lies; its
weights come from trigram counts over all training texts. A text's language
is the one whose codeword loses least, where each bit's loss is weighted by
how well its classifier tells the two sides apart. Several languages with
nearly the same loss make the answer ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import held_out, slices, table, text_bytes
from martlet.llm.words import LOWER

GRAMS = 1 << 13
ROWS = 500
UNDETERMINED = "und"


def gram_counts(column: pa.Array, size: int = GRAMS) -> np.ndarray:
    """Hashed byte trigrams of each text, counted: one row per text."""
    data, ends = text_bytes(column)
    rows = len(ends) - 1
    if len(data) < 3:
        return np.zeros((rows, size), np.int64)
    data = LOWER[data].astype(np.uint32)
    grams = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - (size - 1).bit_length())
    row = np.repeat(np.arange(rows), np.diff(ends))
    within = row[:-2] == row[2:]
    cells = row[:-2][within] * size + grams[within]
    return np.bincount(cells, minlength=rows * size).reshape(rows, size)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 for each language; the rows differ in half of the columns.

    The first row and column of a Hadamard matrix, all ones, tell nothing apart.
    """
    matrix = np.ones((1, 1))
    while len(matrix) <= languages:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[1:languages + 1, 1:]


class LanguageModel:
    """Bit classifiers made from each language's trigram counts."""

    def __init__(self, languages: list[str], counts: np.ndarray, smoothing: float = 0.5):
        self.languages = languages
        self.code = codewords(len(languages))
        shares = (counts + smoothing) / (counts.sum(1, keepdims=True) + smoothing * counts.shape[1])
        sides = []
        for side in (1, -1):
            member = (self.code == side).T.astype(float)
            # A side that no language is on is a text of every trigram alike.
            empty = member.sum(1, keepdims=True) == 0
            sides.append(np.where(empty, 1 / counts.shape[1],
                                  member @ shares / np.maximum(member.sum(1, keepdims=True), 1)))
        self.weights = np.log(sides[0] / sides[1]).T
        # Mean margin between texts of the two sides, per trigram.
        apart = ((sides[0] - sides[1]) * self.weights.T).sum(1)
        self.trust = apart / max(apart.sum(), 1e-12)

    def losses(self, counts: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of each text (row) against each codeword (column)."""
        margins = counts @ self.weights
        return np.stack([np.logaddexp(0, -margins * word) @ self.trust for word in self.code], 1)


def count_by_language(docs: DataFrame, text: str, language: str) -> tuple[list[str], np.ndarray]:
    """Trigram counts of each language over all rows that have a text and a language."""
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("language")
                       ).where("text is not null and language is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text", rows=ROWS):
            counts = gram_counts(batch.column(0))
            own = np.array(batch.column(1).to_pylist(), object)
            for name in set(own):
                totals[name] = totals.get(name, 0) + counts[own == name].sum(0)
        for name, total in totals.items():
            gram = np.flatnonzero(total)
            # A language whose texts are all too short still counts as one.
            gram = gram if len(gram) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(gram), pa.string()), pa.array(gram), pa.array(total[gram])],
                names=["language", "gram", "n"])

    found = (rows.mapInArrow(run, "language string, gram bigint, n bigint")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(found["language"].to_pylist()))
    counts = np.zeros((len(names), GRAMS))
    at = np.searchsorted(np.array(names, object), np.array(found["language"].to_pylist(), object))
    counts[at.astype(np.int64), found["gram"].to_numpy()] = found["n"].to_numpy()
    return names, counts


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             ambiguous_below: float = 0.9) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to each row.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text when the model has learned no language. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    source = docs.select(*[F.col(f"`{c}`") for c in columns])
    at = columns.index(text)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields if f.name != text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, text, rows=ROWS):
            texts = batch.column(at).to_pylist()
            lettered = np.array([bool(known.languages) and t is not None and has_letter(t) for t in texts])
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            if known.languages:
                losses = known.losses(gram_counts(batch.column(at)))
                best = losses.argmin(1)
                score = 1 / np.exp(losses.min(1, keepdims=True) - losses).sum(1)
            names = [known.languages[b] if l else UNDETERMINED for b, l in zip(best.tolist(), lettered)]
            score = np.where(lettered, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(c for i, c in enumerate(batch.columns) if i != at), pa.array(names, pa.string()),
                 pa.array(score), pa.array(score < ambiguous_below)],
                names=[*(c for c in columns if c != text), "lang_pred", "score", "ambiguous"])

    return source.mapInArrow(run, f"{fields}, lang_pred string, score double, ambiguous boolean")


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out(2, 4))
    model = LanguageModel(*count_by_language(docs.where("not held_out"), "text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), model)
