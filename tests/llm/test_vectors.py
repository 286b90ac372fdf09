"""Vector codes and hard negatives against brute force, on vectors made for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import codes, negatives
from larder.llm.vectors import PEAK, usable, whole

SCHEMA = "vec_id long, label int, whole array<int>"


def _vectors(n, width, spread, seed=3):
    draw = np.random.default_rng(seed)
    made = draw.integers(-spread, spread, (n, width))
    made[n // 2:n // 2 + n // 5] = made[0]
    return made


def test_whole_numbers_of_usable_vectors(spark):
    rows = [(1, [0.5, -0.26]), (2, None), (3, [1.0, None]), (4, [float("nan"), 0.0]), (5, [float("-inf"), 0.0]), (6, []), (7, [1e30, -1e30])]
    frame = spark.createDataFrame(rows, "vec_id long, v array<double>").where(usable(F.col("v")))
    found = {r.vec_id: r.w for r in frame.select("vec_id", whole(F.col("v"), 10).alias("w")).collect()}
    assert found == {1: [5, -3], 6: [], 7: [PEAK, -PEAK]}


@pytest.mark.parametrize("spread", [2, 600, 1 << 26])
def test_the_trie_finds_the_nearest_entries(spread):
    parts, book = _vectors(900, 5, spread), _vectors(40, 5, spread, seed=4)
    each, which, times = codes.distinct(parts)
    assert (each[which] == parts).all() and times.sum() == len(parts) and each.tolist() == sorted(each.tolist())
    entry, distance = codes.nearest(each, book)
    apart = ((each[:, None].astype(object) - book[None]) ** 2).sum(2)
    assert distance.tolist() == apart.min(1).tolist()
    assert entry.tolist() == [row.index(min(row)) for row in apart.tolist()]


def test_codes_equal_plain_rounds(spark):
    made = _vectors(300, 8, 50)
    rows = [(i, i % 3 or None, v.tolist()) for i, v in enumerate(made)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books = codes.train(frame, parts=2, entries=16, rounds=3)
    want = [made[:16, :4].copy(), made[:16, 4:].copy()]

    def apart(i):
        return ((made[:, None, i * 4:i * 4 + 4] - want[i][None]) ** 2).sum(2)

    for _ in range(3):
        for i, book in enumerate(want):
            entry = apart(i).argmin(1)
            for k in set(entry.tolist()):
                members = made[entry == k, i * 4:i * 4 + 4]
                book[k] = members.sum(0) // len(members)
    assert all((a == b).all() for a, b in zip(books, want))
    found = {r.vec_id: (list(r.code), r.error) for r in codes.coded(frame, books).collect()}
    assert found == {i: ([int(apart(0)[i].argmin()), int(apart(1)[i].argmin())], int(apart(0)[i].min() + apart(1)[i].min()))
                     for i in range(300)}


def test_codes_of_odd_rows(spark):
    rows = [(None, None, [1, 2, 3]), (1, 1, [4]), (1, 1, [4]), (2, 1, [])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("code", F.lit("other"))
    found = codes.coded(frame, codes.train(frame)).collect()
    assert len(found) == 4 and all(r.error == 0 for r in found)
    assert codes.train(frame.limit(0)) == [] and codes.coded(frame.limit(0), []).count() == 0
    assert codes.coded(frame.where("vec_id = 2"), codes.train(frame.where("vec_id = 2"))).first().error == 0


def _negatives(rows, anchors, positives, count, least):
    rows = {i: (label, v) for i, label, v in sorted(rows, reverse=True)}
    out = set()
    for a in anchors:
        label, vector = rows[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != a)
        for score, p, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [r for r in ranked if r[2] != label and least * -score <= 100 * -r[0] <= 100 * -score]
            out |= {(a, p, n + 1, r[1], -score, -r[0]) for n, r in enumerate(near[:count])}
    return out


@pytest.mark.parametrize("spread,block", [(3, 1 << 17), (300, 50), (1 << 26, 1 << 17)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    draw = random.Random(7)
    middles = _vectors(6, 6, spread, seed=9)
    rows = [(i, draw.randrange(4), (middles[draw.randrange(6)] + draw.randrange(-2, 2)).tolist()) for i in range(400)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0, positives=3, negatives=4, least=70)
    want = _negatives(rows, range(0, 400, 20), 3, 4, 70)
    assert want and {tuple(r) for r in found.collect()} == want and found.count() == len(want)


def test_hard_negatives_of_odd_rows(spark):
    rows = [(0, 1, [5, 5]), (0, 1, [5, 5]), (1, 1, [5, 5]), (2, 2, [5, 5]), (3, 2, [5]), (4, None, [5, 5]), (None, 2, [5, 5]), (5, 2, None), (6, 2, [])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({"score": F.lit("x"), "block": F.lit("y")})
    everyone = F.col("vec_id") >= 0
    assert [tuple(r) for r in negatives.hard_negatives(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 50, 50)]
    assert negatives.hard_negatives(frame.limit(0), everyone).count() == 0
    assert negatives.hard_negatives(frame.where("label = 1"), everyone).count() == 0


def test_cells_come_by_falling_bounds_that_hold():
    import pyarrow as pa
    made = _vectors(200, 6, 40)
    books = negatives.half_books(made, entries=8)
    cells = [codes.nearest(each, book)[0][which] for half, book in zip(np.array_split(made, 2, axis=1), books)
             for each, which, _ in [codes.distinct(half)]]
    table = pa.table({"left": cells[0], "right": cells[1], "vec_id": range(200), "label": [0] * 200, "whole": made.tolist()})
    shelf = negatives.Shelf(table, 6)
    bounds = []
    for bound, cell in shelf.visit(made[7]):
        assert shelf.scorer(made[7])(cell).max() <= bound
        bounds.append((bound, cell.stop - cell.start))
    assert [b for b, _ in bounds] == sorted((b for b, _ in bounds), reverse=True) and sum(n for _, n in bounds) == 200
