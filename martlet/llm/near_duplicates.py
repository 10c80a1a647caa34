"""Groups of near-duplicate texts by a Hamming join of MinHash signatures.

Two texts are linked when their sets of word shingles have a Jaccard
similarity of at least 0.8.

1. A signature has 40 places; each holds 12 bits of the smallest value of one
   hash function over the set. Similar sets agree in most places.
2. The signature is cut into 8 chunks of 5 places. Two signatures that differ
   in at most 15 places have a chunk with at most one difference, so each
   chunk is a key five times, with another place left out each time. All such
   pairs share a key, and so do nearly all others that matter.
3. Within a key, signatures are compared whole. Those that differ in at most
   20 places join a family.
4. Within a family, all shingle sets are compared exactly. Links and only
   links make the groups.

Texts with the same set are one node throughout, so exact copies cost
nothing. Large keys and families are compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import slices, stored, table
from martlet.llm.components import connected, in_blocks, links_within
from martlet.llm.words import hash_words, mix, shingle_sets

CHUNKS = 8
PLACES = 5
PLACE_BITS = 12
MOST_DIFFERENCES = 20
CHUNK_NAMES = [f"chunk{i}" for i in range(CHUNKS)]
FACTORS = mix(np.arange(1001, 1001 + CHUNKS * PLACES, dtype=np.uint64)) | np.uint64(1)
OFFSETS = mix(np.arange(2001, 2001 + CHUNKS * PLACES, dtype=np.uint64))
MATRIX_CELLS = 1 << 24
MEMBER_BITS = 27


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Chunks of each set's signature as 64-bit numbers; no set may be empty."""
    values = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    chunks = np.zeros((len(sets), CHUNKS), np.uint64)
    for place, (factor, offset) in enumerate(zip(FACTORS, OFFSETS)):
        least = np.minimum.reduceat((values ^ offset) * factor, first)
        bits = mix(least) >> np.uint64(64 - PLACE_BITS)
        chunks[:, place // PLACES] |= bits << np.uint64(PLACE_BITS * (place % PLACES))
    return chunks


def describe(docs: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """Per document its number of shingles, a 128-bit name of its set, and its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(hash_words(batch.column(1)), size)
            lengths = np.array([len(s) for s in sets])
            filled = np.flatnonzero(lengths)
            numbers = np.zeros((batch.num_rows, 2 + CHUNKS), np.uint64)
            if len(filled):
                own = [sets[i] for i in filled]
                first = np.cumsum([0, *map(len, own[:-1])])
                values = np.concatenate(own)
                numbers[filled, 0] = np.add.reduceat(values, first)
                numbers[filled, 1] = np.add.reduceat(mix(values), first)
                numbers[filled, 2:] = signatures(own)
            columns = [pa.array(c, mask=lengths == 0) for c in np.ascontiguousarray(numbers.view(np.int64).T)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths), *columns], names=names)

    source = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    names = ["doc", "n_shingles", "set1", "set2", *CHUNK_NAMES]
    kind = source.schema["doc"].dataType.simpleString()
    return source.mapInArrow(run, f"doc {kind}, " + ", ".join(f"{n} bigint" for n in names[1:]))


def chunk_keys() -> F.Column:
    """Every chunk with each of its places left out in turn."""
    whole = (1 << PLACE_BITS * PLACES) - 1
    keys = []
    for number, chunk in enumerate(CHUNK_NAMES):
        for place in range(PLACES):
            rest = whole ^ (((1 << PLACE_BITS) - 1) << PLACE_BITS * place)
            keys.append(F.xxhash64(F.lit(number * PLACES + place), F.col(chunk).bitwiseAND(F.lit(rest))))
    return F.array(*keys)


def near_signatures(values: list[bytes]) -> np.ndarray:
    chunks = np.frombuffer(b"".join(values), ">u8").reshape(len(values), CHUNKS).astype(np.uint64)
    shifts = np.arange(PLACES, dtype=np.uint64) * np.uint64(PLACE_BITS)
    places = (chunks[:, :, None] >> shifts & np.uint64((1 << PLACE_BITS) - 1)).astype(np.uint16)
    places = places.reshape(len(values), -1)
    differences = np.zeros((len(values), len(values)), np.uint8)
    for column in places.T:
        differences += column[:, None] != column
    return differences <= MOST_DIFFERENCES


def similar_sets(values: list[bytes], percent: int) -> np.ndarray:
    """Which sets have ``100 * intersection >= percent * union``, for all pairs at once."""
    sets = [np.frombuffer(v, np.uint64) for v in values]
    count = len(sets)
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), lengths)
    shingle, number, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of one set alone cannot be in an intersection.
    shared = np.cumsum(often > 1) - 1
    keep = often[number] > 1
    owner, number = owner[keep], shared[number[keep]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.zeros((count, count))
    step = max(MATRIX_CELLS // count, 1)
    for start in range(0, int(shared[-1]) + 1, step):
        low, high = np.searchsorted(number, [start, start + step])
        has = np.zeros((count, min(step, int(shared[-1]) + 1 - start)), np.float32)
        has[owner[low:high], number[low:high] - start] = 1
        common += has @ has.T
    union = lengths[:, None] + lengths - common
    return 100 * common >= percent * union


def family_sets(docs: DataFrame, text: str, key: str, size: int, families: DataFrame) -> DataFrame:
    """``node``, ``family`` and the whole shingle set of every member of a family.

    Texts are many and members few, so a bit table of the members' hashed keys
    is sent to the texts first, and only what passes is joined. The table has
    a fixed size; more members than it can tell apart let more texts through
    to the join, which then drops them.
    """
    bit = F.shiftrightunsigned(F.xxhash64("node"), 64 - MEMBER_BITS)
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))
    cells = families.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
    table_bits = np.zeros(1 << MEMBER_BITS - 6, np.int64)
    table_bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(2).to_numpy()
            passed = shared.value[bits >> 6] >> (bits & 63) & 1
            for found in slices([batch.filter(pa.array(passed == 1))], "text"):
                sets = [s.tobytes() for s in shingle_sets(hash_words(found.column(1)), size)]
                yield pa.RecordBatch.from_arrays([found.column(0), pa.array(sets, pa.binary())],
                                                 names=["node", "shingles"])

    source = docs.select(F.col(f"`{key}`").alias("node"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["node"].dataType.simpleString()
    return (source.withColumn("bit", bit).mapInArrow(run, f"node {kind}, shingles binary")
            .join(families.select("node", F.col("component").alias("family")), "node"))


def group_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 4,
                percent: int = 80) -> DataFrame:
    """``doc``, ``n_shingles`` and ``component`` of every document.

    ``component`` is the smallest key reachable by links, the document's own
    included. Words are parted by white space and compared without the case
    of A-Z; a text with fewer than ``size`` words has all of them as its one
    shingle. Null texts and texts without words have no shingle and no link.
    ``key`` must be unique and not null.
    """
    described = stored(describe(docs, text, key, size), "signatures")
    sets = stored(described.where("n_shingles > 0").groupBy("set1", "set2")
                  .agg(F.min("doc").alias("node"), *[F.first(c).alias(c) for c in CHUNK_NAMES]), "sets")
    signature = F.concat(*[F.to_binary(F.lpad(F.hex(c), 16, "0"), F.lit("hex")) for c in CHUNK_NAMES])

    keys = sets.select("node", F.explode(chunk_keys()).alias("key"))
    shared = stored(in_blocks(keys, "key"), "shared-keys")
    families = connected(links_within(
        shared.join(sets.select("node", signature.alias("signature")), "node"), "signature",
        near_signatures))

    full = stored(family_sets(docs, text, key, size, stored(families, "families")), "family-sets")
    groups = connected(links_within(in_blocks(full, "family"), "shingles",
                                    lambda values: similar_sets(values, percent)))

    named = sets.select("set1", "set2", "node").join(groups, "node", "left").select(
        "set1", "set2", F.coalesce("component", "node").alias("component"))
    return described.select("doc", "n_shingles", "set1", "set2").join(
        stored(named, "groups"), ["set1", "set2"], "left").select(
        "doc", "n_shingles", F.coalesce("component", "doc").alias("component"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; one document of each is kept."""
    groups = group_texts(table(spark, data_dir, "documents"))
    return groups.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         (F.col("doc") == F.col("component")).alias("kept"))
