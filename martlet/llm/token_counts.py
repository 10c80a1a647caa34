"""Token counts under a unigram vocabulary, without making the tokens.

The tokens of a text are the split into pieces with the highest sum of scores.
An Aho-Corasick automaton lists the pieces that end at each character, longest
first; for each place the best score so far and its number of pieces are kept,
and nothing else. Of equal sums, the one whose last piece is longer wins, as
in the tokenizer libraries. A character without a piece costs more than any
piece and counts as its UTF-8 bytes.

As no piece has a ``▁`` after another character, words can be counted one by
one, and each Python worker counts a word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from math import inf
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import slices, table
from martlet.llm.sentencepiece_codec import BLANK, MODEL_FILE, words

NO_MATCH = (-1, None)
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 1_000_000


def read_vocabulary(path: str | None = None) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without its special pieces.

    The default is the model in the folder TOKENIZER_DIR.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}


class PieceCounter(dict):
    """Maps a word, without the ``▁`` before it, to its number of pieces."""

    def __init__(self, vocabulary: dict[str, float]):
        super().__init__()
        import ahocorasick

        if any(re.search("[^▁]▁", piece) for piece in vocabulary):
            raise ValueError("a piece spans words; word-wise counting would be wrong")
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {piece for piece in vocabulary if len(piece) == 1}
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        text = BLANK + word
        matches = self.matches.iter(text)
        last, piece = next(matches, NO_MATCH)
        best, count = [0.0], [0]
        for end, char in enumerate(text):
            top, pieces = -inf, 0
            while last == end:
                length, score = piece
                total = best[end + 1 - length] + score
                if total > top:
                    top, pieces = total, count[end + 1 - length] + 1
                last, piece = next(matches, NO_MATCH)
            if char not in self.single and best[end] + self.unknown > top:
                top, pieces = best[end] + self.unknown, count[end] + len(char.encode())
            best.append(top)
            count.append(pieces)
        self[word] = count[-1]
        return count[-1]

    def count(self, text: str | None) -> int:
        """Number of tokens of a text; a null or empty one has none."""
        if len(self) > KEPT_WORDS:
            self.clear()
        return sum(map(self.__getitem__, words(text))) if text else 0


_counters: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], text: str = "text") -> DataFrame:
    """Replace the text column of each row with ``n_tokens``.

    Null and empty texts have no tokens. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    own = uuid4().hex
    kept = [c for c in docs.columns if c not in (text, "n_tokens")]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counted words last as long as the Python worker, over all its tasks.
        if own not in _counters:
            _counters.clear()
            _counters[own] = PieceCounter(shared.value)
        counter = _counters[own]
        for batch in slices(batches, "_text"):
            counts = [counter.count(t) for t in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(counts, pa.int64())], names=[*kept, "n_tokens"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1]]
    return source.mapInArrow(run, "".join(fields) + "n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary())
