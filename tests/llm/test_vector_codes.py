"""Vector codes against plain rounds over all parts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from storeprep.llm import vector_codes


def brute_force(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    keys = sorted(vectors)
    grid = np.array([[math.floor(4096 * x) for x in vectors[k]] for k in keys])
    codes, error, books = [], 0, []
    cuts = vector_codes.cut_points(grid.shape[1], parts)
    for start, end in zip(cuts, cuts[1:]):
        part = grid[:, start:end]
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distance = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            for e in range(len(book) if turn < rounds else 0):
                if (nearest == e).any():
                    book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        error = error + distance.min(axis=1)
        books.append(book)
    return {k: ("".join(f"{c[i]:02x}" for c in codes), int(error[i])) for i, k in enumerate(keys)}, books


@pytest.mark.parametrize("width,spread", [(16, 0.01), (16, 1.0), (13, 0.1)])
def test_codes_equal_plain_rounds(spark, width, spread):
    rng = np.random.default_rng(width)
    centres = rng.normal(0, 1, (9, width))
    vectors = {i: (centres[rng.integers(9)] + rng.normal(0, spread, width)).tolist() for i in range(700)}
    vectors |= {1000 + i: vectors[3] for i in range(300)}  # a third of all are copies
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(3)
    coded, books = vector_codes.compress_vectors(df, parts=4, entries=6, rounds=3, block=128)
    want, want_books = brute_force(vectors, 4, 6, 3)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert all((a == b).all() for a, b in zip(books, want_books))


def test_subtrees_are_balls_and_go_to_entries_whole():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(-20, 20, (500, 3)) + c for c in (0, 1000, 5000)])
    order, nodes = vector_codes.cover_tree(points)
    assert sorted(order) == list(range(len(points)))
    stored = points[order]
    for _, first, end, radius in nodes:
        assert vector_codes.squared(stored[first:end], stored[first]).max() == radius
    whole, _, rest = vector_codes.assign(stored, nodes, np.array([[0, 0, 0], [1000, 1000, 1000], [5000, 5000, 5000]]))
    assert (whole[:, 1] - whole[:, 0]).sum() == len(points) and not len(rest)


def test_odd_vectors(spark):
    good = [0.5, -0.25]
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, good), (6, good), (None, good), (7, [1.0]), (8, [1e300, 0.0])]
    df = spark.createDataFrame([(k, v, k, "x") for k, v in rows], "vec_id long, embedding array<double>, label long, code string")
    coded, books = vector_codes.compress_vectors(df, carried=("label",), parts=2)
    found = vector_codes.add_group_total(coded, "label", "error", "label_error").collect()
    assert sorted((r.vec_id or 0, r.error, r.label_error) for r in found) == [(0, 0, 0), (6, 0, 0), (6, 0, 0), (8, 0, 0)]
    assert [len(b) for b in books] == [4, 4]
    nothing, _ = vector_codes.compress_vectors(df.where("vec_id = 1"))
    assert nothing.count() == 0
