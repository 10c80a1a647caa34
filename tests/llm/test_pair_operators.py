"""Operators that compare rows with each other, against brute force; and the pipeline."""

import itertools
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from martlet.llm import components, decontamination, near_duplicates, near_vectors


def words_of(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def smallest_reachable(nodes, linked):
    """Component of each node by repeated spreading of the smallest one."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 180)]
    links += [(200, 201), (201, 202), (202, 200), (300, 300), (201, 200)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in components.connected(spark.createDataFrame(links, "a int, b int")).collect()}
    expected = smallest_reachable({n for link in links for n in link} - {300}, [x for x in links if x[0] != x[1]])
    assert got == expected
    assert components.connected(spark.createDataFrame([], "a int, b int")).count() == 0


def near_copies(count, seed):
    """Made-up texts in families with a few words changed, and rows of every odd kind."""
    draw = random.Random(seed)

    def word():
        return "".join(draw.choices("abcdefgh", k=4))

    rows = []
    for _ in range(count):
        text = [word() for _ in range(draw.randint(30, 90))]
        for _ in range(draw.choice([1, 1, 2, 6])):
            copy = [word() if draw.random() < draw.choice([0, 0.01, 0.03, 0.06]) else w for w in text]
            rows.append(" ".join(copy))
    rows += [None, "", "  ", "one two", "One  TWO", "one two three", "x", "x", "long " * 30_000, "long " * 20_000]
    draw.shuffle(rows)
    return list(enumerate(rows))


def expected_groups(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = words_of(text, r"[^\x20\x09-\x0D]+")
        sets[key] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {k: len(s) for k, s in sets.items()}, smallest_reachable(sets, links)


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicate_groups(spark, size, monkeypatch):
    monkeypatch.setattr(components, "BLOCK", 3)
    rows = near_copies(120, seed=size)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc: (r.n_shingles, r.component) for r in near_duplicates.group_texts(docs, size=size).collect()}
    sizes, groups = expected_groups(rows, size, 80)
    assert got == {k: (sizes[k], groups[k]) for k in sizes}
    assert near_duplicates.group_texts(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark):
    members = spark.range(40).selectExpr("id AS node", "id % 2 AS team")
    parts = components.in_blocks(members, "team", size=4).collect()
    met = {}
    for row in parts:
        met.setdefault(row.part, []).append(row)
    pairs = {(a.node, b.node) for rows in met.values() for a in rows for b in rows if a.node < b.node}
    assert pairs == {(a, b) for a in range(40) for b in range(a + 1, 40) if a % 2 == b % 2}
    assert max(map(len, met.values())) < 20


def test_vector_links_and_groups(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 32))
    rows = []
    for number, centre in enumerate(centres):
        for spread in (0, 0, 0.05, 0.2, 0.3, 0.4, 0.5):
            rows.append((number % 3, (centre + spread * draw.normal(size=32)).tolist()))
    rows += [(None, centres[0].tolist()), (0, None), (0, []), (0, [0.0] * 32), (0, [float("nan")] * 32),
             (0, [1.0, None]), (0, [float("inf"), 1.0]), (0, [1e-200, 0.0]), (0, [2e-200, 0.0]), (0, [3.0])]
    rows = [(i, label, vector) for i, (label, vector) in enumerate(rows)]
    got = near_vectors.group_vectors(spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>"))
    units = {}
    for i, label, vector in rows:
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            scaled = np.array(vector) / np.abs(vector).max()
            units[i] = (label, scaled / np.linalg.norm(scaled))
    links = [(a, b) for a, b in itertools.combinations(units, 2)
             if units[a][0] == units[b][0] and len(units[a][1]) == len(units[b][1]) and units[a][1] @ units[b][1] >= 0.93]
    groups = smallest_reachable([r[0] for r in rows], links)
    expected = {i: (sum(i in link for link in links), groups[i]) for i, _, _ in rows}
    assert {r.key: (r.n_links, r.component) for r in got.collect()} == expected
    assert sum(n > 0 for n, _ in expected.values()) > 40


def test_recall_of_hashing_at_the_threshold():
    """Pairs with a cosine just above 0.93 share a bucket nearly always."""
    draw = np.random.default_rng(5)
    a = draw.normal(size=(2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = draw.normal(size=a.shape)
    side -= (side * a).sum(1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    b = 0.931 * a + np.sqrt(1 - 0.931**2) * side
    found = [bool(set(x) & set(y)) for x, y in zip(near_vectors.buckets(a).tolist(), near_vectors.buckets(b).tolist())]
    assert np.mean(found) > 0.99


@pytest.mark.parametrize("shipped_bytes", [4_000_000, 100])
def test_benchmark_passages(spark, shipped_bytes):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [(str(i), " ".join(draw.choices(vocabulary, k=k))) for i, k in enumerate([30, 13, 14, 5, 2, 1, 20, 20])]
    items += [("9", items[0][1]), ("10", None), ("11", "..."), (None, "é8 ÉÀ x")]
    docs = [None, "", "- -", items[0][1].upper(), "w1, " + items[1][1].replace(" ", "; ") + " w2 w3", items[3][1],
            " ".join(items[6][1].split()[:12]), "É8 ÉÀ x é8 ÉÀ X"]
    docs += [" ".join(draw.choices(vocabulary, k=60)) + " " + draw.choice(items[:8])[1] for _ in range(30)]
    rows = [(i, t, "kept") for i, t in enumerate(docs)]
    got = decontamination.find_items(
        spark.createDataFrame(rows, "doc_id int, text string, n_words string"),
        spark.createDataFrame(items, "item_id string, text string"), shipped_bytes=shipped_bytes)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for row in got.collect():
        words, hit, found = words_of(docs[row.doc_id], pattern), set(), set()
        for name, text in items:
            own = words_of(text, pattern)
            for i in range(max(len(own) - 12, 1) if own else 0):
                window = own[i:i + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(name or "")
        assert (row.n_words, row.hit_words, row.found_items) == (len(words), sorted(hit), sorted(found))


def test_pipeline_keeps_what_is_fit(spark, tmp_path):
    # Made-up documents: insults, copies, a benchmark passage and an address.
    draw = random.Random(9)

    def prose(count=40):
        return " ".join("".join(draw.choices(["ka", "lo", "mi", "tu"], k=4)) for _ in range(count))

    passage, copied = prose(20), prose(60)
    texts = [f"{prose()} idiot" if i % 4 == 0 else prose() for i in range(200)]
    special = {900: copied, 901: copied, 902: copied + " end", 903: f"{prose()} {passage}", 904: "idiot you",
               905: f"{prose()} me@mail.example.com", 906: None, 907: ""}
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in [*enumerate(texts), *special.items()]]
    rows.append((None, prose(), None, None, None))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {i for i in range(200) if i % 4} | {900, 905, 906, 907, None}
    assert kept[905].endswith(" [EMAIL]") and kept[906] == kept[907] == "" and kept[1] == texts[1]
