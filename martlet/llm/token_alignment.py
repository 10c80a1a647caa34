"""Alignment of two tokenizers over the same texts.

A byte-level and a SentencePiece vocabulary cut a text at different places.
Where tokens of both end at the same byte, the text falls into groups: the
shortest stretches that both spell out with whole tokens. To find those
places, the shorter list of token ends is searched for in the longer one,
with steps that double until they pass the wanted end and a binary search
within the last step. The last tokens of a group on both sides are linked, and
links are counted over all texts, which shows what usually stands for what.

Both tokenizers start a token at a blank after a visible character. The search
therefore begins at the same word in the longer list and takes few steps. All
texts of a batch are searched side by side.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import slices, stored, table
from martlet.llm.sentencepiece_codec import BLANK, read_model

BYTE_FILE = "byte_bpe_50k.json"
# How the byte-level vocabulary cuts a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def gallop(ends: np.ndarray, within: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The first place in ascending ``within`` that reaches each of ``ends``, known not to lie before ``low``.

    All searches run side by side: steps double until they reach the end, then
    the last step is halved.
    """
    low, high, step = low.copy(), low.copy(), 1
    searching = np.arange(len(ends))
    while len(searching := searching[within[np.minimum(high[searching], len(within) - 1)] < ends[searching]]):
        low[searching] = high[searching] + 1
        high[searching] += step
        step *= 2
    searching = np.flatnonzero(low < high)
    while len(searching):
        middle = (low[searching] + high[searching]) // 2
        behind = within[np.minimum(middle, len(within) - 1)] < ends[searching]
        low[searching[behind]] = middle[behind] + 1
        high[searching[~behind]] = middle[~behind]
        searching = searching[low[searching] < high[searching]]
    return low


def common_ends(left: np.ndarray, right: np.ndarray, left_starts: np.ndarray,
                right_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending arrays that hold the same value.

    Both arrays consist of as many parts, which begin at the given places and
    end together. The shorter array is searched for in the longer one.
    """
    if len(left) > len(right):
        return common_ends(right, left, right_starts, left_starts)[::-1]
    places = gallop(left, right, np.repeat(right_starts, np.diff(np.append(left_starts, len(left)))))
    common = np.flatnonzero(right[places] == left)
    return common, places[common]


def byte_letters() -> dict[str, int]:
    """The bytes that the letters of a byte-level vocabulary stand for.

    Visible Latin-1 characters stand for themselves; all other bytes, in
    order, are written with the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Vocabulary:
    """What the tokens of one vocabulary spell, by id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.after_blank = np.array([t[:1] == b" " for t in tokens])
        self.visible = np.array([t[-1:] > b" " and t[-1:] < b"\x7f" for t in tokens])
        self.numbers = [str(i) for i in range(len(tokens))]

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.arange(sizes.sum()) + np.repeat(self.starts[ids] - ends + sizes, sizes)]

    def word_starts(self, ids: np.ndarray) -> np.ndarray:
        """Where a token starts with a blank right after a visible ASCII character."""
        return np.append(0, np.flatnonzero(self.visible[ids[:-1]] & self.after_blank[ids[1:]]) + 1)


class Aligner:
    """Two tokenizers and what their tokens spell."""

    def __init__(self, byte_vocabulary: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters = byte_letters()
        vocabulary = json.loads(byte_vocabulary)
        special = {t["id"] for t in vocabulary["added_tokens"] if t["special"]}
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in vocabulary["model"]["vocab"].items() if i not in special}
        spelled = dict(zip(ranks.values(), ranks))
        self.vocabulary = byte_vocabulary
        # Ids follow the order of merges, so they serve as ranks.
        self.left = Encoding("bytes", pat_str=WORDS, special_tokens={}, mergeable_ranks=ranks)
        self.a = Vocabulary([spelled.get(i, b"") for i in range(max(spelled) + 1)])
        self.right = SentencePieceProcessor(model_proto=model)
        pieces = [self.right.id_to_piece(i) for i in range(self.right.vocab_size())]
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace(BLANK, " ").encode()
                             for i, p in enumerate(pieces)])
        # A token is written after another one of its group, as the first of a
        # group, or as the first of a text.
        self.written = [sign + n for sign in ",;\n" for n in self.a.numbers]
        self.written += [sign + n for sign in ",|" for n in self.b.numbers]

    def encode_bytes(self, text: str) -> np.ndarray:
        """Ids of a text in the byte-level vocabulary."""
        try:
            return self.left.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The fast library gives up on very long white space.
            from tokenizers import Tokenizer

            slow = Tokenizer.from_str(self.vocabulary)
            slow.encode_special_tokens = True
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.int64)

    def encode(self, texts: list[str]) -> tuple[list[int], tuple, tuple]:
        """The places of texts that have tokens; for both sides, all ids and how many each such text has.

        A text has none if it is empty or one side does not spell it out.
        """
        places = [i for i, t in enumerate(texts) if t]
        texts = [texts[i] for i in places]
        left = _flat([self.encode_bytes(" " + t) for t in texts])
        right = _flat(self.right.encode(texts, num_threads=1) if texts else [])
        if not self.spells(left[0], right[0], texts):
            parts = [np.split(ids, np.cumsum(sizes)[:-1]) for ids, sizes in (left, right)]
            kept = [i for i, t in enumerate(texts) if self.spells(parts[0][i], parts[1][i], [t])]
            places = [places[i] for i in kept]
            left, right = (_flat([side[i] for i in kept]) for side in parts)
        return places, left, right

    def spells(self, left: np.ndarray, right: np.ndarray, texts: list[str]) -> bool:
        expected = np.frombuffer("".join([" " + t for t in texts]).encode(), np.uint8)
        return np.array_equal(self.a.spell(left), expected) and np.array_equal(self.b.spell(right), expected)

    def align(self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The groups of texts with these ids, written as text; their links, and how many each text has."""
        a_last, b_last = common_ends(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]),
                                     self.a.word_starts(a), self.b.word_starts(b))
        a_first, b_first = (np.append(0, last[:-1] + 1) for last in (a_last, b_last))
        text_ends = np.cumsum(a_sizes)

        # Each group writes its tokens of the left side, then those of the right.
        order = np.empty(len(a) + len(b), np.int64)
        sign = np.zeros(len(a), np.int64)
        sign[a_first] = 1
        sign[np.append(0, text_ends[:-1])] = 2
        order[np.arange(len(a)) + np.repeat(b_first, a_last - a_first + 1)] = a + sign * len(self.a.sizes)
        sign = np.zeros(len(b), np.int64)
        sign[b_first] = 1
        order[np.arange(len(b)) + np.repeat(a_last + 1, b_last - b_first + 1)] = (
            b + sign * len(self.b.sizes) + 3 * len(self.a.sizes))
        groups = "".join(map(self.written.__getitem__, order.tolist()))[1:].split("\n")
        return (groups, a[a_last] * len(self.b.sizes) + b[b_last],
                np.diff(np.append(0, np.searchsorted(a_last, text_ends))))


def _flat(ids: list) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    if ids and isinstance(ids[0], np.ndarray):
        return np.concatenate(ids).astype(np.int64), sizes
    return np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()), sizes


_aligners: dict[bytes, Aligner] = {}


def aligner(byte_vocabulary: str, model: bytes) -> Aligner:
    """The worker's aligner for two vocabularies, made once per Python process."""
    key = sha256(byte_vocabulary.encode() + model).digest()
    if key not in _aligners:
        _aligners[key] = Aligner(byte_vocabulary, model)
    return _aligners[key]


def read_byte_vocabulary(path: str | None = None) -> str:
    """The vocabulary file at ``path``, or the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE), encoding="utf-8") as file:
        return file.read()


def link_counts(links: DataFrame) -> DataFrame:
    """How often each value of the ``links`` arrays occurs."""
    return links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))


def align_texts(docs: DataFrame, byte_vocabulary: str, model: bytes, text: str = "text",
                keep: tuple[str, ...] = ("doc_id",), digests: bool = False) -> DataFrame:
    """Align the tokens of a byte-level and a SentencePiece vocabulary in each text.

    Returns the ``keep`` columns with ``n_a`` and ``n_b``, the numbers of
    tokens; ``n_groups`` and ``groups``, written like ``a1,a2|b1;a3|b2,b3``;
    ``n_links``; ``n_best``, the links that no other one of their
    SentencePiece token outnumbers in all texts; and ``count_sum``, how often
    its links occur in all texts, added up. With ``digests=True``,
    ``groups_sha256`` takes the place of ``groups``.

    A text without tokens has zeros and an empty string: it is null or empty,
    or one side does not spell it out, as with a ``▁`` in it. Special tokens'
    names are plain text. Repeated rows stay and count each time; other
    columns are left out; an empty table gives no rows.
    """
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("_text"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])
    groups = "groups_sha256" if digests else "groups"
    names = [*keep, "n_a", "n_b", groups, "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_vocabulary, model)
        for batch in slices(batches, "_text"):
            places, left, right = own.encode(batch.column(batch.num_columns - 1).to_pylist())
            written, (n_a, n_b, n_links) = [""] * batch.num_rows, np.zeros((3, batch.num_rows), np.int64)
            links = np.empty(0, np.int64)
            if places:
                (a, n_a[places]), (b, n_b[places]) = left, right
                found, links, n_links[places] = own.align(a, b, left[1])
                for place, text in zip(places, found, strict=True):
                    written[place] = sha256(text.encode()).hexdigest() if digests else text
            ends = np.append(0, np.cumsum(n_links)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(n_a), pa.array(n_b), pa.array(written, pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(links))], names=names)

    aligned = stored(source.mapInArrow(align, f"{kept}n_a bigint, n_b bigint, {groups} string, links array<bigint>"),
                     "aligned")
    # Of two linked tokens one ends with the other, so there are no more
    # different links than the vocabularies have bytes, whatever the corpus.
    counts = link_counts(aligned).toArrow().sort_by("link")
    links, numbers = (counts[c].to_numpy() for c in ("link", "n"))
    piece = links % len(aligner(byte_vocabulary, model).b.sizes)
    highest = np.zeros(piece.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, piece, numbers)
    is_best = numbers == highest[piece]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(batch.num_columns - 1)
            sizes = own.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            places = np.searchsorted(links, own.flatten().to_numpy(zero_copy_only=False))
            ends = np.append(0, np.cumsum(sizes))
            best, total = (np.diff(np.append(0, np.cumsum(v[places]))[ends]) for v in (is_best, numbers))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], *[pa.array(v, pa.int64()) for v in (sizes, sizes, best, total)],
                 batch.column(batch.num_columns - 2)],
                names=[*keep, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups])

    return aligned.mapInArrow(count, f"{kept}n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                     f"count_sum bigint, {groups} string")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token groups and links of every document, with a digest of its groups."""
    return align_texts(table(spark, data_dir, "documents"), read_byte_vocabulary(), read_model(), digests=True)
