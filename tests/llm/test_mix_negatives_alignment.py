"""Source mixing, hard-negative mining and token alignment against plain versions."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.llm import hard_negatives, source_mix, token_alignment
from martlet.llm.sentencepiece_codec import read_model


def made_documents(spark, count=400, seed=3):
    """Made-up texts of a hot source, a few small ones and a null one, some long, null or empty."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        source = draw.choice(["hot"] * 6 + ["b", "Z", "é", None])
        words = draw.choice([0, 1, 3, 40, 200, 2000 if i % 50 == 0 else 90])
        rows.append((i, draw.choice([None, ""]) if not words else "\t".join(["w"] * words), source, i, "x"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int, key string")


def plain_targets(sizes, weights, most):
    """Share all sizes by weight; what a full source can't give goes to the others."""
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        more = {s for s in sizes if s not in full and weights[s] * rest / weight > most * sizes[s]}
        if not more:
            return {s: most * sizes[s] if s in full else weights[s] * rest / weight for s in sizes}
        full |= more


def test_mix_meets_the_targets(spark):
    docs = made_documents(spark)
    rows = source_mix.mix_sources(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r["size"] == len(texts[r.doc_id].split()) for r in rows)
    sizes, taken, copies = Counter(), Counter(), defaultdict(set)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        copies[r.source].add(r.copies)
    order = sorted(sizes, key=lambda s: (s is None, s))
    targets = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        gap = target - taken[source]
        left = [r["size"] for r in rows if r.source == source and r["size"] and r.copies == min(copies[source])]
        assert 0 <= gap <= max(1, target / 1000) or gap < min(left)
        assert max(copies[source]) <= 3 and max(copies[source]) - min(copies[source]) <= 1
    again = source_mix.mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in rows}


def test_mix_prefers_likelier_documents(spark):
    """Half of the words of equal numbers of short and long texts hold more than half of the long ones."""
    docs = spark.createDataFrame([(i, "w " * (100 if i % 2 else 2), "a") for i in range(2000)],
                                 "doc_id bigint, text string, source string")
    taken = source_mix.mix_sources(docs, share=0.5).where("copies = 1").groupBy("size").count().collect()
    taken = {r["size"]: r["count"] for r in taken}
    assert taken[100] == pytest.approx(500, abs=10) and 80 < taken[2] < 200


def test_mix_of_nothing(spark):
    docs = made_documents(spark, 20)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
    rows = source_mix.mix_sources(docs.withColumn("text", F.lit(None).cast("string"))).collect()
    assert {(r["size"], r.target, r.copies) for r in rows} == {(0, 0.0, 0)}
    with pytest.raises(ValueError):
        source_mix.with_targets(docs, share=4)


def test_products_are_exact():
    draw = np.random.default_rng(5)
    for rows, inner, cols, size in ((1, 1, 1, 9), (33, 64, 70, 2 ** 7), (77, 91, 129, 2 ** 40), (64, 0, 64, 2)):
        left = draw.integers(-size, size, (rows, inner))
        right = draw.integers(-size, size, (inner, cols))
        assert (hard_negatives.strassen(left, right) == left @ right).all()


def plain_negatives(rows, anchors):
    """All scores of each anchor, sorted."""
    known = {}
    for key, label, vector in rows:
        if key is not None and label is not None and vector is not None and all(
                x is not None and np.isfinite(x) for x in vector):
            known[key] = (label, [int(np.floor(x * 256)) for x in vector])
    found = set()
    for anchor in anchors & known.keys():
        label, own = known[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, vector)), key, other)
                        for key, (other, vector) in known.items())
        for score, positive, _ in [s for s in scores if s[2] == label and s[1] != anchor][:5]:
            near = [(s, k) for s, k, other in scores if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            found |= {(anchor, positive, n, k, -score, -s) for n, (s, k) in enumerate(near[:5], 1)}
    return found


def test_hard_negatives_equal_a_plain_search(spark):
    draw = random.Random(8)
    rows = [(i, draw.randrange(3), [draw.choice([0.5, 1.0, draw.random()]) for _ in range(3)]) for i in range(1500)]
    # Nulls, values that are not finite, shorter vectors, and many equal scores.
    rows += [(2000, None, [1.0]), (2001, 1, None), (2002, 1, [1.0, None]), (2003, 1, [float("nan")]),
             (2004, 1, [float("inf")]), (2005, 1, []), (2006, 2, [2.0]), (None, 1, [1.0])]
    rows += [(3000 + i, i % 2, [1.0, 1.0, 1.0]) for i in range(40)]
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "vec_id bigint, label int, embedding array<float>, score string")
    docs = docs.union(docs)  # repeated rows count once
    anchors = {i for i, *_ in rows if i is not None and i % 100 == 0}
    found = hard_negatives.mine(docs.repartition(5), F.col("vec_id") % 100 == 0).collect()
    rows = [(k, v, None if e is None else [None if x is None else float(np.float32(x)) for x in e]) for k, v, e in rows]
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_negatives(rows, anchors)
    assert hard_negatives.mine(docs.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(docs, F.lit(False)).count() == 0


def test_anchors_in_several_groups(spark, monkeypatch):
    rows = [(i, i % 4, [float((i * 7) % 11) / 8, float((i * 5) % 13) / 8]) for i in range(300)]
    docs = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>")
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 500)
    found = hard_negatives.mine(docs, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows, set(range(0, 300, 10)))


ODD_TEXTS = [None, "", " ", "   ", "a", "a ", " a  b ", "x\ty\r\nz", "a \n  b", "▁ ▁▁a", "日本 é́ \U0001F600 \xa0 x",
             "\x00", "<s> </s> <0x41> <|endoftext|>", "-" * 300, "same words", "same words", "word " * 20_000,
             "x" + " " * 200_000 + "y", "it's 1234,5 o'clock"]


def plain_alignments(texts):
    """Ids of both libraries, and the groups from the sets of their token ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_FILE))
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_proto=read_model())
    letters = token_alignment.byte_letters()
    rows, counts = [], Counter()
    for text in texts:
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in left.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
                   else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append((0, 0, "", []))
            continue
        places = []
        for tokens in (a_bytes, b_bytes):
            ends, total = {}, 0
            for i, token in enumerate(tokens):
                total += len(token)
                ends[total] = i + 1
            places.append(ends)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(places[0].keys() & places[1].keys()):
            i, first, j, second = places[0][end], i, places[1][end], j
            groups.append(",".join(map(str, a[first:i])) + "|" + ",".join(map(str, b[second:j])))
            links.append((a[i - 1], b[j - 1]))
        counts.update(links)
        rows.append((len(a), len(b), ";".join(groups), links))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(a, b, len(links), groups, len(links), sum(counts[k] == highest[k[1]] for k in links),
             sum(counts[k] for k in links)) for a, b, groups, links in rows]


def test_alignment_equals_a_plain_version(spark):
    draw = random.Random(4)
    texts = ODD_TEXTS + ["".join(draw.choice(" \n ab.'s1é日the") for _ in range(draw.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_a string")
    vocabularies = token_alignment.read_byte_vocabulary(), read_model()
    rows = {r.doc_id: r for r in token_alignment.align_texts(docs.repartition(3), *vocabularies).collect()}
    digests = {r.doc_id: r.groups_sha256
               for r in token_alignment.align_texts(docs, *vocabularies, digests=True).collect()}
    for i, expected in enumerate(plain_alignments(texts)):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) == expected
        assert digests[i] == (sha256(r.groups.encode()).hexdigest() if r.groups else "")
    assert token_alignment.align_texts(docs.limit(0), *vocabularies).count() == 0
