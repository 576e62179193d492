"""Vector codes against comparing every part with every entry in every round."""

import math

import numpy as np
import pytest

from marketlens.llm import vector_codes


def brute_force(rows):
    """Codes, errors and codebooks; ``rows`` are (id, label, vector) with usable vectors."""
    whole = np.array([[math.floor(4096 * x) for x in v] for *_, v in rows], dtype=np.int64).reshape(len(rows), 8, -1)
    ids = sorted({i for i, *_ in rows}, key=lambda i: (i is None, i or 0))[:16]
    books = np.array([min((whole[k] for k, r in enumerate(rows) if r[0] == i), key=lambda v: v.astype(np.int32).tobytes()) for i in ids]).transpose(1, 0, 2)
    for step in range(7):
        apart = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        code = apart.argmin(2)
        if step == 6:
            return code, apart.min(2).sum(1), books
        for p in range(8):
            for e in range(books.shape[1]):
                own = whole[code[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)


@pytest.mark.parametrize("n", [5, 600])
def test_codes_equal_brute_force(spark, n):
    rng = np.random.default_rng(n)
    centres = rng.standard_normal((12, 32))
    vectors = centres[rng.integers(0, 12, n)] + 0.3 * rng.standard_normal((n, 32))
    vectors[n // 2:n // 2 + 2] = vectors[0]
    rows = [(i + 3, int(i % 4) or None, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[1], rows[1], (None, 1, vectors[2].tolist()), (4, 2, vectors[3].tolist())]
    odd = [(0, 1, None), (1, 1, [float("nan")] * 32), (2, 1, [None] + [0.0] * 31), (2, 1, [float("inf")] * 32)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, code string")
    codes, books = vector_codes.learn_codes(table.repartition(5))
    code, error, expected_books = brute_force(rows)
    assert (books == expected_books).all()
    by_label = {}
    for (_, label, _), e in zip(rows, error.tolist()):
        by_label[label] = by_label.get(label, 0) + e
    key = lambda r: tuple((x is None, x or 0) for x in r[:2]) + (r[2],)
    assert (sorted(((r.vec_id, r.label, bytes(r.code), r.error, r.label_error) for r in codes.collect()), key=key)
            == sorted(((i, label, bytes(c), e, by_label[label]) for (i, label, _), c, e in zip(rows, code.tolist(), error.tolist())), key=key))


def test_bounds_spare_most_comparisons():
    """After small moves only parts between two entries are compared again, and none gets a wrong entry."""
    rng = np.random.default_rng(1)
    books = rng.integers(-4000, 4000, (4, 16, 8))
    vectors = (books[np.arange(4), rng.integers(0, 16, (5000, 4))] + rng.integers(-300, 300, (5000, 4, 8)))
    shape = (5000, 4)
    state = np.zeros(shape, np.uint8), np.zeros(shape), np.zeros(shape), np.zeros(shape, np.uint8)
    history = books[None]
    assert vector_codes.Codebooks(history).assign(vectors, state) == 20_000
    for _ in range(4):
        # Entries wander forth and back, so that the sum of their steps says little.
        history = np.concatenate([history, (books + rng.integers(-400, 400, books.shape))[None]])
        current = vector_codes.Codebooks(history)
        assert current.assign(vectors, state) < 4000
        assert all((state[0][:, p] == current.nearest(vectors[:, p], p)[0]).all() for p in range(4))


def test_uneven_lengths_and_empty_tables(spark):
    table = spark.createDataFrame([(1, 0, [1.0] * 10), (2, 0, [1.0] * 3), (3, 0, []), (4, 0, [1e300] * 10)], "vec_id long, label int, embedding array<double>")
    codes, books = vector_codes.learn_codes(table)
    assert books.shape == (8, 4, 2) and {r.vec_id: r.error for r in codes.collect()} == {i: 0 for i in range(1, 5)}
    codes, books = vector_codes.learn_codes(table.limit(0))
    assert codes.count() == 0 and books.size == 0
