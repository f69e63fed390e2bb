from collections import Counter

import numpy as np

from aeriform.llm import embeddings, minhash
from aeriform.llm.components import components


def groups(ids, linked):
    """The smallest id that each id reaches, by following links one by one."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(3, 260), (5, 5), (160, 90)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {x for pair in links for x in pair} - {5}
    assert found == groups(ids, [p for p in links if p[0] != p[1]])


def bag(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def near(a, b):
    return bool(a and b) and sum((a & b).values()) / sum((a | b).values()) >= 0.8


def test_near_duplicates_match_comparing_all_pairs(spark, docs):
    rng = np.random.default_rng(2)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, number = [], 1000
    for size in (3, 4, 30, 90, 150):
        for copies in (1, 2, 14):
            base = rng.choice(vocabulary, size).tolist()
            for _ in range(copies):
                text = list(base)
                for at in rng.integers(0, size, int(rng.integers(0, 3))):
                    text[at] = str(rng.choice(vocabulary))
                rows.append((number, " ".join(text)))
                number += 1
    rows.append((999, "so " * 300))
    rows.append((998, "so " * 260))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] or "" for r in table.collect()}
    bags = {i: bag(t) for i, t in texts.items()}
    linked = [(a, b) for a in texts for b in texts if a < b and (near(bags[a], bags[b]) or not bags[a] and not bags[b])]
    found = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(table).collect()}
    assert found == groups(texts, linked)
    assert found[999] == 998


def test_texts_that_share_one_frequent_shingle_are_compared_in_blocks(spark, monkeypatch):
    """Texts of which half is the same repeated words share many bands; only those alike in the rest are near copies."""
    monkeypatch.setattr(minhash, "BLOCK", 16)
    own = lambda k: " ".join(f"t{k}w{i}" for i in range(40))
    rows = [(k, "so it goes on " * 20 + own(k // 2) + (" end" if k % 2 else "")) for k in range(120)]
    found = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    bags = {k: bag(t) for k, t in rows}
    assert found == groups(range(120), [(a, b) for a in bags for b in bags if a < b and near(bags[a], bags[b])])
    assert len(set(found.values())) == 60


def test_signatures_estimate_weighted_overlap():
    left = " ".join(["a b c d e f"] * 40 + [f"x{i}" for i in range(200)])
    right = " ".join(["a b c d e f"] * 25 + [f"x{i}" for i in range(260)])
    owner, shingle, count = minhash.shingle_bags([left, right])
    signature = minhash.signatures(owner, shingle, count, 2, registers=4096)
    assert abs((signature[0] == signature[1]).mean() - minhash.overlap([left], [right])[0]) < 0.03


def test_near_duplicates_of_nothing(docs):
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    vectors = [centres[rng.integers(60)] + rng.normal(size=16) * rng.choice([0.05, 0.12, 0.3]) for _ in range(500)]
    vectors += [vectors[0]] * 80 + [vectors[1] * 1e-200]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0], []]
    table = spark.createDataFrame(rows + [(10_000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = np.array([v / np.linalg.norm(v / np.abs(v).max()) / np.abs(v).max() for v in vectors])
    linked = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
    degree = Counter(linked.ravel().tolist())
    root = groups(range(len(vectors)), linked.tolist())
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_vectors(table).collect()}
    assert all(found[10_000 + i] == (0, 10_000 + i) for i in range(len(odd)))
    assert all(found[i][0] <= degree[i] for i in range(len(vectors)))
    assert sum(found[i][0] for i in range(len(vectors))) >= 0.97 * sum(degree.values())
    assert np.mean([found[i][1] == root[i] for i in range(len(vectors))]) > 0.97


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.0]), (6, [1.0, 0.2, 0.0]), (7, [1.0])]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 2, 4), (5, 2, 4), (6, 2, 4), (7, 0, 7)]


def test_near_vectors_of_nothing(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
