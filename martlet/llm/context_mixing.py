"""Byte-wise language model that mixes the predictions of several contexts.

A word is coded as its bytes and a closing blank, each byte as eight binary
decisions. For each decision, several contexts (the last one, two, three and
five bytes, and the whole word so far) each predict the next bit from how
often it was 0 or 1 after them in all training texts; the counts are kept in
one hashed table. A logistic mixer adds the predictions with weights that are
chosen by how much has been seen of the longest contexts, and a last table
corrects the mixed prediction by how often such predictions came true. Both
are fitted to all training words: a start is learned online, bit after bit,
from some of them, and a Newton step over all of them leads from there to
what makes the whole training text likeliest.

Texts are of different kinds (languages, tables, noise), found by clustering
trigram profiles. Some contexts hold the text's kind too. A text's probability
is that of its kind, of its words and of the end after them.

Contexts do not reach over a word's start, so a word has one probability in
each kind and is predicted once for all its occurrences in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import slices
from martlet.llm.language_id import ROWS, gram_counts
from martlet.llm.words import hash_words, mix

ORDERS = (1, 2, 3, 5)
INPUTS = len(ORDERS) + 3
KINDS = 24
KIND_TASKS = 8
KIND_ROUNDS = 20
PROFILE = 1 << 10
TABLE_BITS = 23
CHUNK = 1 << 14
CLOSE = 0x20
PRIOR = 0.4
LEVELS = 8
MIXER_WORDS = 200_000
MIXER_BATCH = 2_000
MIXER_PACE = 0.02
CORRECTION_STEPS = 33
CORRECTION_PACE = 0.5
STEP_SIZE = 1 << 14
STEP_PRIOR = 5.0


def decisions(words: pa.Array, kinds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All binary decisions of some words in texts of some kinds.

    Yields word numbers, table slots by context, bits and byte parts. Each step yields one bit of the bytes at one place of all words that long.
    """
    lengths = np.diff(np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1])
    starts = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words)].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    own = np.argsort(-lengths, kind="stable")
    last = np.zeros(len(own), np.uint64)
    whole = np.full(len(own), 1, np.uint64)
    for place in range(int(lengths.max(initial=0)) + 1):
        own = own[:np.searchsorted(-lengths[own], -place, "right")]
        last, whole = last[:len(own)], whole[:len(own)]
        inside = lengths[own] > place
        byte = np.full(len(own), CLOSE, np.uint64)
        byte[inside] = data[starts[own[inside]] + place]
        contexts = [(last & np.uint64((1 << 8 * order) - 1)) * np.uint64(2 * order + 1) + np.uint64(order)
                    for order in ORDERS]
        kind = kinds[own].astype(np.uint64) + np.uint64(1) << np.uint64(56)
        contexts = mix(np.stack([*contexts, contexts[1] ^ kind, whole, whole ^ kind]))
        part = np.ones(len(own), np.uint64)
        for shift in range(7, -1, -1):
            slots = (contexts + part * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
            bit = byte >> np.uint64(shift) & np.uint64(1)
            yield own, (slots >> np.uint64(64 - TABLE_BITS)).astype(np.int64), bit.astype(np.int64), part
            part = part << np.uint64(1) | bit
        last = last << np.uint64(8) | byte
        whole = mix(whole + byte)


def add_bits(counts: np.ndarray, slots: np.ndarray, bit: np.ndarray, times: np.ndarray) -> None:
    """Count one step of decisions in all contexts."""
    for row in slots:
        np.add.at(counts, 2 * row + bit, times)


def count_bits(words: DataFrame) -> np.ndarray:
    """How often each slot saw a 0 and a 1, over all rows of ``word``, its number ``n`` and the ``kind``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << TABLE_BITS, np.uint32)
        for batch in slices(batches, "word"):
            times = batch.column(1).to_numpy().astype(np.uint32)
            for own, slots, bit, _ in decisions(batch.column(0), batch.column(2).to_numpy()):
                add_bits(counts, slots, bit, times[own])
        chunks = counts.reshape(-1, CHUNK)
        used = np.flatnonzero(chunks.any(1))
        for number in used.tolist():
            # Low bytes first, then all higher ones: most of these are 0 and compress to nothing.
            planes = chunks[number].view(np.uint8).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([planes.tobytes()], pa.binary())], names=["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                planes = np.frombuffer(counts.as_buffer(), np.uint8).reshape(4, -1)
                totals[number] = totals.get(number, 0) + np.ascontiguousarray(planes.T).view(np.uint32)[:, 0].astype(np.int64)
        for number, counts in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([counts.astype(np.float32).tobytes()], pa.binary())],
                names=["chunk", "counts"])

    schema = "chunk bigint, counts binary"
    found = words.select("word", "n", "kind").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).toArrow()
    counts = np.zeros((2 << TABLE_BITS) // CHUNK * CHUNK, np.float32).reshape(-1, CHUNK)
    for number, chunk in zip(found["chunk"].to_pylist(), found["counts"]):
        counts[number] = np.frombuffer(chunk.as_buffer(), np.float32)
    return counts.reshape(-1, 2)


def stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + PRIOR) / (zeros + PRIOR))


def level(seen: np.ndarray) -> np.ndarray:
    """How much a context has been seen, in powers of four."""
    return np.minimum(np.log2(seen + 1) / 2 + (seen > 0), LEVELS - 1).astype(np.uint8)


def joined(steps: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """The same decisions in fewer and larger steps."""
    held, size = [], 0
    for step in steps:
        held.append(step)
        size += len(step[0])
        if size >= STEP_SIZE:
            yield [np.concatenate(parts, -1) for parts in zip(*held)]
            held, size = [], 0
    if size:
        yield [np.concatenate(parts, -1) for parts in zip(*held)]


class Mixer:
    """Weights that mix the predictions of the contexts, and the correction of the result."""

    def __init__(self, weights: np.ndarray, correction: np.ndarray):
        self.weights = weights
        self.correction = correction

    def _learn(self, counts: np.ndarray, words: pa.Array, kinds: np.ndarray, times: np.ndarray) -> None:
        for own, slots, bit, part in decisions(words, kinds):
            seen = counts[slots].astype(float)
            # A word must not predict itself: its own occurrence is taken back out.
            np.put_along_axis(seen, bit[None, :, None], np.maximum(np.take_along_axis(
                seen, bit[None, :, None], 2) - 1, 0), 2)
            inputs = stretch(seen[:, :, 0], seen[:, :, 1])
            gate = self.gate(level(seen.sum(2)))
            mixed, low, share = self.mixed(inputs, gate, part)
            weight = times[own]
            size = np.bincount(gate, weight, len(self.weights)) + 1
            error = (bit - 1 / (1 + np.exp(-mixed))) * weight
            for k, values in enumerate(inputs):
                self.weights[:, k] += MIXER_PACE * np.bincount(gate, error * values, len(size)) / size
            corrected = self.corrected(part, low, share)
            error = (bit - 1 / (1 + np.exp(-corrected))) * weight
            cell = part.astype(np.int64) * CORRECTION_STEPS + low
            cells = self.correction.reshape(-1)
            for place, near in ((cell, 1 - share), (cell + 1, share)):
                size = np.bincount(place, weight * near, len(cells)) + 1
                cells += CORRECTION_PACE * np.bincount(place, error * near, len(cells)) / size

    @staticmethod
    def gate(levels: np.ndarray) -> np.ndarray:
        return levels[-1].astype(np.int64) * LEVELS + levels[-2]

    def mixed(self, inputs, gate, part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mixed prediction in the logistic domain, and its place in the correction."""
        return self.placed(np.einsum("km,mk->m", inputs, self.weights[gate]))

    @staticmethod
    def placed(mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = np.clip(mixed, -11.9, 11.9)
        place = np.clip((mixed + 8) * (CORRECTION_STEPS - 1) / 16, 0, CORRECTION_STEPS - 1.001)
        low = place.astype(np.int64)
        return mixed, low, place - low

    def corrected(self, part, low, share) -> np.ndarray:
        part = part.astype(np.int64)
        return self.correction[part, low] * (1 - share) + self.correction[part, low + 1] * share

    def slopes(self, counts: np.ndarray, words: pa.Array, kinds: np.ndarray, times: np.ndarray) -> np.ndarray:
        """First and second derivatives of the log-likelihood of counted words, as one row that can be summed up."""
        first, second = np.zeros(self.weights.shape), np.zeros((*self.weights.shape, INPUTS))
        cells = np.zeros((2, self.correction.size))
        pairs, weights = counts.view(np.complex64)[:, 0], self.weights.astype(np.float32)
        for own, slots, bit, part in joined(decisions(words, kinds)):
            seen = pairs[slots]
            # A word must not predict itself here, either.
            one = bit.astype(np.float32)
            zeros, ones = seen.real - (1 - one), seen.imag - one
            gate = self.gate(level(zeros[-2:] + ones[-2:]))
            order = np.argsort(gate.astype(np.uint8), kind="stable")
            inputs, bit, part, weight = stretch(zeros, ones)[:, order], bit[order], part[order], times[own[order]]
            ends = np.cumsum(np.bincount(gate, minlength=len(first))).tolist()
            gates = [(k, slice(start, end)) for k, (start, end) in enumerate(zip([0, *ends], ends)) if start < end]
            mixed, low, share = self.placed(np.concatenate([weights[k] @ inputs[:, at] for k, at in gates]))
            chance = 1 / (1 + np.exp(-mixed))
            error, spread = (bit - chance) * weight, chance * (1 - chance) * weight
            for k, at in gates:
                values = inputs[:, at]
                first[k] += values @ error[at].astype(np.float32)
                second[k] += values * spread[at].astype(np.float32) @ values.T
            chance = 1 / (1 + np.exp(-self.corrected(part, low, share)))
            error, spread = (bit - chance) * weight, chance * (1 - chance) * weight
            cell = part.astype(np.int64) * CORRECTION_STEPS + low
            for place, near in ((cell, 1 - share), (cell + 1, share)):
                cells[0] += np.bincount(place, error * near, cells.shape[1])
                cells[1] += np.bincount(place, spread * near, cells.shape[1])
        return np.concatenate([first.ravel(), second.ravel(), cells.ravel()])

    def step(self, slopes: np.ndarray) -> None:
        """One Newton step by the summed ``slopes`` of all words; what they say little of stays near its place."""
        first, second, cells = np.split(slopes, np.cumsum([self.weights.size, self.weights.size * INPUTS]))
        second = second.reshape(-1, INPUTS, INPUTS) + STEP_PRIOR * np.eye(INPUTS)
        self.weights = self.weights + np.linalg.solve(second, first.reshape(-1, INPUTS, 1))[:, :, 0]
        error, spread = cells.reshape(2, *self.correction.shape)
        self.correction = self.correction + np.clip(error / (spread + STEP_PRIOR), -1, 1)


class MixingModel(Mixer):
    """Predictions of all slots with the mixer and the correction learned over them."""

    def __init__(self, counts: np.ndarray, words: pa.Array, kinds: np.ndarray, times: np.ndarray):
        """Learn a start online from some training words, each drawn ``times`` times."""
        super().__init__(np.full((LEVELS * LEVELS, INPUTS), 1.0 / INPUTS),
                         np.tile(np.linspace(-8, 8, CORRECTION_STEPS), (256, 1)))
        order = np.argsort(mix(np.arange(len(words), dtype=np.uint64)))
        for start in range(0, len(order), MIXER_BATCH):
            batch = order[start:start + MIXER_BATCH]
            self._learn(counts, words.take(pa.array(batch)), kinds[batch], times[batch].astype(float))
        self.stretched = stretch(counts[:, 0], counts[:, 1]).astype(np.float32)
        self.levels = level(counts.sum(1))

    def log10(self, words: pa.Array, kinds: np.ndarray) -> np.ndarray:
        """Log10 probability of each word with its closing blank, in a text of its kind."""
        total = np.zeros(len(words))
        for own, slots, bit, part in decisions(words, kinds):
            mixed, low, share = self.mixed(self.stretched[slots], self.gate(self.levels[slots[-2:]]), part)
            final = (mixed + self.corrected(part, low, share)) / 2
            total[own] -= np.logaddexp(0, np.where(bit == 1, -final, final))
        return total / np.log(10)


def cluster(profiles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``KINDS`` centres of weighted profiles by cosine, and the weight around each."""
    centres, own = profiles[:KINDS], np.full(len(profiles), -1)
    for _ in range(KIND_ROUNDS if len(profiles) else 0):
        before, own = own, (profiles @ centres.T).argmax(1)
        if (own == before).all():
            break
        sums = (np.arange(len(centres))[:, None] == own) * sizes @ profiles
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-9), centres)
    return centres, np.bincount(own, sizes, len(centres))


class TextKinds:
    """Kinds of text by trigram profile, and how common each is."""

    def __init__(self, centres: np.ndarray, sizes: np.ndarray):
        """Without any centre there is one kind."""
        self.centres = centres if len(centres) else np.zeros((1, PROFILE))
        shares = (sizes if len(sizes) else np.zeros(1)) + 1.0
        self.log10 = np.log10(shares / shares.sum())

    def of(self, column: pa.Array) -> np.ndarray:
        return (profile(column) @ self.centres.T).argmax(1)


def profile(column: pa.Array) -> np.ndarray:
    """Square roots of each text's trigram counts, scaled to length one."""
    roots = np.sqrt(gram_counts(column, PROFILE))
    return roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1e-9)


def in_kind(hashes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Keys of words that differ by the kind of text they stand in."""
    return mix(hashes + kinds.astype(np.uint64))


def find_kinds(docs: DataFrame, text: str = "text") -> TextKinds:
    """Kinds of all given texts.

    Every task clusters its texts batch by batch and keeps only the centres;
    these are clustered again, in a few tasks and at last together.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge(((p := profile(batch.column(0)))[p.any(1)], np.ones(int(p.any(1).sum())))
                     for batch in slices(batches, "text", rows=ROWS))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge(_centres(batch) for batch in batches)

    def merge(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        centres, sizes = np.zeros((0, PROFILE)), np.zeros(0)
        for more, own in parts:
            centres, sizes = cluster(np.concatenate([centres, more]), np.append(sizes, own))
        rows = centres.astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(sizes, pa.float64())],
                                         names=["centre", "size"])

    schema = "centre binary, size double"
    found = (docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(first, schema)
             .repartition(KIND_TASKS, "centre").sortWithinPartitions("size", "centre").mapInArrow(again, schema)
             .orderBy(F.desc("size"), "centre").toArrow())
    return TextKinds(*cluster(*_centres(found)))


def _centres(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(rows.column(0).to_pylist()), np.float32).reshape(-1, PROFILE).astype(float),
            rows.column(1).to_numpy())


def count_words(docs: DataFrame, kinds: TextKinds, is_training: Column, text: str = "text") -> DataFrame:
    """Every word of each kind of text, with its ``hash``, bytes, and number ``n`` in training texts.

    The end of a text is the empty word with the hash 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", rows=ROWS):
            words, kind = hash_words(batch.column(0)), shared.value.of(batch.column(0))
            learned = batch.column(1).to_numpy(zero_copy_only=False)
            rows = words.rows()
            own = kind[rows]
            _, at, number = np.unique(in_kind(words.hashes, own), return_index=True, return_inverse=True)
            n = np.bincount(number, learned[rows], len(at)).astype(np.int64)
            ends, number = np.unique(kind, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(words.hashes[at], np.zeros(len(ends), np.uint64)).view(np.int64)),
                 pa.concat_arrays([words.bytes_of(at), pa.array([b""] * len(ends), pa.binary())]),
                 pa.array(np.append(own[at], ends)),
                 pa.array(np.append(n, np.bincount(number, learned, len(ends)).astype(np.int64)))],
                names=["hash", "word", "kind", "n"])

    return (docs.select(F.col(f"`{text}`").alias("text"), F.coalesce(is_training, F.lit(False)).alias("learned"))
            .mapInArrow(run, "hash bigint, word binary, kind bigint, n bigint")
            .groupBy("hash", "word", "kind").agg(F.sum("n").alias("n")))


def score_words(words: DataFrame, model: MixingModel) -> DataFrame:
    """``name``, ``hash``, ``n`` and ``score`` (log10) of every word in each kind of text."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            hashes, kinds = (batch.column(k).to_numpy() for k in (1, 2))
            yield pa.RecordBatch.from_arrays(
                [pa.array(in_kind(hashes.view(np.uint64), kinds).view(np.int64)), batch.column(1), batch.column(3),
                 pa.array(shared.value.log10(batch.column(0), kinds))], names=["name", "hash", "n", "score"])

    return words.select("word", "hash", "kind", "n").mapInArrow(run, "name bigint, hash bigint, n bigint, score double")


def sum_slopes(words: DataFrame, counts: np.ndarray, mixer: Mixer) -> np.ndarray:
    """The mixer's ``slopes`` over all rows of ``word``, its number ``n`` and the ``kind``."""
    shared = words.sparkSession.sparkContext.broadcast((counts, mixer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, mixer = shared.value
        total = np.zeros(size)
        for batch in slices(batches, "word"):
            total += mixer.slopes(counts, batch.column(0), batch.column(2).to_numpy(), batch.column(1).to_numpy().astype(float))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "slope"])

    size = mixer.weights.size * (1 + INPUTS) + 2 * mixer.correction.size
    found = (words.select("word", "n", "kind").mapInArrow(run, "place bigint, slope double")
             .groupBy("place").agg(F.sum("slope").alias("slope")).toArrow())
    shared.destroy()
    slopes = np.zeros(size)
    slopes[found["place"].to_numpy()] = found["slope"].to_numpy()
    return slopes


def learn(words: DataFrame, total: int) -> MixingModel:
    """Fit the model to all counted words.

    The mixer starts from about ``MIXER_WORDS`` of them. A word is among these
    as often as its share of all ``total`` words says, rounded up or down by
    its hash.
    """
    chance = F.pmod(F.xxhash64("hash", "kind"), F.lit(1_000_000)) / 1_000_000
    times = F.floor(F.col("n") * (MIXER_WORDS / max(total, 1)) + chance)
    sample = (words.select("word", "kind", times.alias("times")).where("times > 0").orderBy("word", "kind")
              .toArrow().combine_chunks())
    drawn = sample["word"].combine_chunks() if sample.num_rows else pa.array([], pa.binary())
    counts = count_bits(words)
    model = MixingModel(counts, drawn, sample["kind"].to_numpy(), sample["times"].to_numpy())
    model.step(sum_slopes(words, counts, Mixer(model.weights, model.correction)))
    return model
