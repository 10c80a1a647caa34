"""SentencePiece encoding and decoding with a merge-type (BPE) vocabulary.

A text becomes symbols, one per character, with a blank written as ``▁`` and
one ``▁`` put before the text. An agenda holds every adjacent pair of symbols
whose concatenation is a piece, ordered by score and then by position; the
best pair is merged until no pair is left. Characters without a piece become
their UTF-8 bytes.

No piece has a ``▁`` after another character, so no merge crosses such a
place and the text can be encoded word by word. Each Python worker encodes a
word once and keeps the result; every batch's new words are also encoded by
the sentencepiece library, and a difference stops the job. Decoding is the
library's.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import slices, table

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
WORD = re.compile("▁+[^▁]*")
KEPT_WORDS = 600_000
SHORT_WORD = 100


def agenda_merge(word: str, ranks: dict[str, int]) -> list[str]:
    """Pieces of one word: merge the best-ranked adjacent pair until none is left.

    Rank 0 is the best score; equal ranks merge from the left.
    """
    if len(word) > SHORT_WORD:
        return _merge_by_heap(word, ranks)
    # A short agenda is a list beside the symbols; its minimum is found faster
    # than a heap is kept in order.
    none = len(ranks)
    rank = ranks.get
    symbols = list(word)
    agenda = [rank(word[i:i + 2], none) for i in range(len(word) - 1)]
    while agenda and (best := min(agenda)) < none:
        i = agenda.index(best)
        merged = symbols[i] = symbols[i] + symbols.pop(i + 1)
        del agenda[i]
        if i < len(agenda):
            agenda[i] = rank(merged + symbols[i + 1], none)
        if i:
            agenda[i - 1] = rank(symbols[i - 1] + merged, none)
    return symbols


def _merge_by_heap(word: str, ranks: dict[str, int]) -> list[str]:
    symbols: list[str | None] = list(word)
    end = len(symbols)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    agenda = [(ranks[pair], i, pair) for i in range(end - 1)
              if (pair := word[i:i + 2]) in ranks]
    heapq.heapify(agenda)
    while agenda:
        _, left, pair = heapq.heappop(agenda)
        right = after[left]
        # An entry is stale when one of its two symbols has been merged since.
        if symbols[left] is None or right >= end or symbols[left] + symbols[right] != pair:
            continue
        symbols[left], symbols[right] = pair, None
        follower = after[left] = after[right]
        if follower < end:
            before[follower] = left
            if (wider := pair + symbols[follower]) in ranks:
                heapq.heappush(agenda, (ranks[wider], left, wider))
        if (leader := before[left]) >= 0 and (wider := symbols[leader] + pair) in ranks:
            heapq.heappush(agenda, (ranks[wider], leader, wider))
    return [s for s in symbols if s is not None]


class PieceCodec(dict):
    """Encoder over the vocabulary of one SentencePiece BPE model.

    As a dict it maps a word, without the ``▁`` before it, to its ids, and
    fills itself on the first look-up of a word.
    """

    def __init__(self, model: bytes):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (
            self.library.is_byte(i) or self.library.is_control(i)
            or self.library.is_unknown(i) or self.library.is_unused(i))]
        places = {score: n for n, score in enumerate(
            sorted({self.library.get_score(i) for i in plain}, reverse=True))}
        self.ids = {pieces[i]: i for i in plain}
        self.ranks = {pieces[i]: places[self.library.get_score(i)] for i in plain}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unchecked: list[str] = []
        if any(re.search("[^▁]▁", piece) for piece in self.ids):
            raise ValueError("a piece spans words; word-wise encoding would be wrong")

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in agenda_merge(BLANK + word, self.ranks):
            if (known := self.ids.get(piece)) is None:
                ids.extend(self.bytes[b] for b in piece.encode())
            else:
                ids.append(known)
        self[word] = tuple(ids)
        self.unchecked.append(word)
        return self[word]

    def check(self) -> None:
        """Hold the words encoded since the last check against the library."""
        expected = self.library.encode(self.unchecked, num_threads=1) if self.unchecked else []
        for word, ids in zip(self.unchecked, expected, strict=True):
            # The library gives an empty text no ids; inside a text it is a lone ▁.
            if word and list(self[word]) != ids:
                raise ValueError(f"agenda and library disagree on {word!r}: {self[word]} and {ids}")
        self.unchecked.clear()

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of each text; null and empty texts have none."""
        if len(self) > KEPT_WORDS:
            self.clear()
        known = self.__getitem__
        ids = [list(chain.from_iterable(map(known, words(t)))) if t else [] for t in texts]
        self.check()
        return ids

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1) if ids else []


def words(text: str) -> list[str]:
    """A text's words without the one blank before each; more blanks stay as ``▁``."""
    if text[0] != " " and "  " not in text and BLANK not in text:
        return text.split(" ")
    return [w[1:] for w in WORD.findall(BLANK + text.replace(" ", BLANK))]


_codecs: dict[bytes, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The worker's codec for a model, made once per Python process."""
    key = sha256(model).digest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, or the BPE model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _digests(texts: Iterable[str]) -> pa.Array:
    return pa.array([sha256(t.encode()).hexdigest() for t in texts], pa.string())


def encode_texts(docs: DataFrame, model: bytes, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",), digests: bool = False) -> DataFrame:
    """Encode a text column and decode the ids again.

    Returns the ``keep`` columns with ``n_tokens``, ``ids`` and ``decoded``,
    or with ``digests=True`` the SHA-256 of the comma-joined decimal ids and
    of the decoded text in their place. Null and empty texts give no ids and
    an empty decoded text. Repeated rows stay; other columns are left out.
    """
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    tail = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in slices(batches, "_text"):
            ids = own.encode(batch.column(batch.num_columns - 1).to_pylist())
            decoded = own.decode(ids)
            counts = pa.array([len(x) for x in ids], pa.int64())
            if digests:
                made = [_digests(",".join(map(str, x)) for x in ids), _digests(decoded)]
                names = ["ids_sha256", "decoded_sha256"]
            else:
                made = [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                names = ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], counts, *made], names=[*keep, "n_tokens", *names])

    return source.mapInArrow(run, f"{kept + ', ' if kept else ''}n_tokens bigint, {tail}")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return encode_texts(table(spark, data_dir, "documents"), read_model(), digests=True)
