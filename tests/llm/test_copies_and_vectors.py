"""Near-copy components, vector codes and whitening against brute-force versions, on small rows built here."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest

from squall.llm import bidiagonal, copy_components, fast_sketch, jobs, vector_codes, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VECTORS = "vec_id long, embedding array<float>, label int, part string, error string, vector int"


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def brute_components(rows):
    """Least id reachable from each document, by comparing all pairs."""
    sets, least = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


def drifting_texts(seed, n, length=70):
    """Made-up texts that each change a word of the one before, so that links form chains."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(900)}" for _ in range(length)]
    for i in range(n):
        words[rng.randrange(length)] = f"new{i}"
        yield " ".join(words)


@pytest.fixture(scope="module")
def rows():
    odd = [None, "", " \t\n", "one", "ONE", "one two", "One  two", "two one", "Ünï x.y", "ünï x.y", "a\x0bb c", "a b\x0cc", "a\x1cb c", "x " * 4000]
    texts = [*drifting_texts(1, 60), *drifting_texts(2, 25, 12), *odd, *drifting_texts(1, 3)]
    order = list(range(len(texts)))
    random.Random(4).shuffle(order)
    return [(order[i] * 3 + 1, t) for i, t in enumerate(texts)]


def test_components_match_all_pairs(spark, rows, monkeypatch):
    want = brute_components(rows)
    for blocks in ((128, 512), (3, 5)):
        monkeypatch.setattr(copy_components, "PROBE_BLOCK", blocks[0])
        monkeypatch.setattr(copy_components, "MEMBER_BLOCK", blocks[1])
        found = copy_components.near_copy_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want and len(found) == len(rows)


def test_components_of_odd_rows(spark):
    made = [(7, "a b c", "x"), (7, "a b c", "x"), (7, "d e f", "x"), (None, "d e f", "x"), (None, "only here", "x"), (3, "A b c", "x"), (None, None, "x")]
    found = copy_components.near_copy_components(spark.createDataFrame(made, "doc_id long, text string, row_key string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == sorted(
        [(7, 2, 3), (7, 2, 3), (7, 2, 7), (None, 2, 7), (None, 1, None), (3, 2, 3), (None, 0, None)], key=str)
    assert copy_components.near_copy_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_fill_and_estimate_similarity():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    sets = [values[:1], values[:3], values[:1000], values[200:1200], np.zeros(0, np.uint64)]
    filled = fast_sketch.fill(sets)
    assert (filled[:4] != fast_sketch.EMPTY).all() and (filled[4] == fast_sketch.EMPTY).all()
    assert abs((filled[2] == filled[3]).mean() - 800 / 1200) < 0.12
    assert 0.6 * fast_sketch.SIZE < fast_sketch.least_agreement(0.8) < 0.7 * fast_sketch.SIZE


def made_vectors(n, width=32, seed=3):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, width)) * np.linspace(0.3, 0.05, width)).astype(np.float32)


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors with labels, copies and rows that cannot be used."""
    points = made_vectors(300)
    points[50:90] = points[7]
    good = [(1000 - i, v.tolist(), None if i % 7 == 0 else i % 3, "p", "e", i) for i, v in enumerate(points)]
    bad = [(5, None), (6, []), (7, [1.0] * 31 + [float("nan")]), (8, [float("inf")] * 32), (9, [None] * 32), (10, [0.5])]
    return spark.createDataFrame([*good, *[(i, v, 1, "p", "e", 0) for i, v in bad]], VECTORS).repartition(5), good


def brute_codes(rows, parts=16, entries=64, rounds=2):
    rows = sorted(rows)
    whole = [[math.floor(256 * float(c)) for c in r[1]] for r in rows]
    size, codes = len(whole[0]) // parts, []
    books = [[w[p * size:(p + 1) * size] for w in whole[:entries]] for p in range(parts)]
    for step in range(rounds + 1):
        codes = []
        for w in whole:
            own = []
            for p, book in enumerate(books):
                part = w[p * size:(p + 1) * size]
                own.append(min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book)))
            codes.append(own)
        if step < rounds:
            for p, book in enumerate(books):
                for k in range(len(book)):
                    mine = [w[p * size:(p + 1) * size] for w, own in zip(whole, codes) if own[p][1] == k]
                    if mine:
                        book[k] = [sum(c) // len(mine) for c in zip(*mine)]
    text = ",".join(str(c) for book in books for e in book for c in e)
    labels = {}
    for r, own in zip(rows, codes):
        labels[r[2]] = labels.get(r[2], 0) + sum(e for e, _ in own)
    return {r[0]: ("".join(f"{k:02x}" for _, k in own), sum(e for e, _ in own), labels[r[2]], hashlib.sha256(text.encode()).hexdigest())
            for r, own in zip(rows, codes)}


def test_vector_codes_match_plain_loops(spark, vectors, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_codes, "NODES", 7)
    vectors[0].write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.vector_code_table(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == brute_codes(vectors[1])
    assert len(found) == 300


def test_codes_stand_for_nearby_vectors(vectors):
    codes, books = vector_codes.compress_vectors(vectors[0])
    points = {r[0]: np.array(r[1]) for r in vectors[1]}
    for r in codes.limit(20).collect():
        away = np.floor(points[r.vec_id] * 256) - vector_codes.decoded(r.code, books) * 256
        assert (away**2).sum() == r.error


def test_few_or_no_vectors_are_coded(spark, vectors):
    three = [(3, [0.5, 1.0], 1), (1, [0.0, 0.0], None), (2, [0.5, 1.0], 1)]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(three, "vec_id long, embedding array<float>, label int"), parts=2)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == {1: (b"\0\0", 0), 2: (b"\1\1", 0), 3: (b"\1\1", 0)}
    assert vector_codes.compress_vectors(vectors[0].where("vec_id < 11"), parts=1)[0].count() > 0
    assert vector_codes.compress_vectors(vectors[0].where("vec_id < 7"))[0].count() == 0


def test_whitening_matches_eigenvectors(vectors):
    found = whitening.whiten_vectors(vectors[0]).collect()
    rows = sorted(vectors[1])
    x = np.floor(np.array([r[1] for r in rows], np.float64) * 1024) + 100_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.zeros((len(x), 8))
    place = {r[0]: i for i, r in enumerate(rows)}
    sums = [int(s) for s in x.sum(0)]
    for r in found:
        got[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == len(x) and r.identity_error < 1e-9
        assert abs(r.explained / (values[::-1][r.component - 1] / values.sum()) - 1) < 1e-9
        if r.component == 1:
            assert r.deviation == sum((len(x) * int(c) - s) ** 2 for c, s in zip(x[place[r.vec_id]], sums))
    assert len(found) == 8 * len(x)
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-7


def test_whitening_of_flat_or_missing_data(spark, vectors):
    assert whitening.whiten_vectors(vectors[0].where("vec_id < 5")).count() == 0
    flat = [(i, [float(i % 2), 2.0, float(i % 2)]) for i in range(6)]
    found = whitening.whiten_vectors(spark.createDataFrame(flat, "vec_id long, embedding array<double>")).collect()
    assert {r.component for r in found} == {1} and all(abs(abs(r.whitened) - 1) < 1e-12 and abs(r.explained - 1) < 1e-12 for r in found)
    assert whitening.whiten_vectors(spark.createDataFrame(flat[:1] * 3, "vec_id long, embedding array<double>")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 9, 40])
def test_singular_values_and_directions(n):
    rng = np.random.default_rng(n)
    for a in (np.triu(rng.normal(size=(n, n))), np.diag(np.repeat([2.0, 1.0], n)[:n]), np.linalg.qr(np.diag(np.logspace(0, -9, n)) @ rng.normal(size=(n, n)))[1]):
        squares, axes = bidiagonal.leading_directions(a, 8)
        assert np.allclose(np.sqrt(squares), np.linalg.svd(a)[1][:8], rtol=1e-9)
        assert np.abs(a.T @ a @ axes - axes * squares).max() < 1e-12 * squares[0]
        assert np.abs(axes.T @ axes - np.eye(len(squares))).max() < 1e-12
