"""Vector codes against whole-number arithmetic on Python's own integers. All
vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from deskpulse.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def codes_by_loops(rows, entries=16, rounds=6):
    """``{vec_id: (code, error)}`` and the digest of the codebooks."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    cut = {i: [v[p * width:(p + 1) * width] for p in range(8)] for i, v in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(8)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n)
                   for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [assign(parts[p], book)[1] for parts in cut.values()]
            for n in set(near):
                own = [parts[p] for parts, m in zip(cut.values(), near) if m == n]
                book[n] = [sum(c) // len(own) for c in zip(*own)]
    out = {}
    for i, parts in cut.items():
        found = [assign(part, book) for part, book in zip(parts, books)]
        out[i] = ("".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found))
    numbers = ",".join(str(c) for book in books for entry in book for c in entry)
    return out, hashlib.sha256(numbers.encode()).hexdigest()


@pytest.mark.parametrize("dims, count", [(24, 150), (64, 60), (8, 9)])
def test_codes_equal_plain_integer_arithmetic(spark, dims, count):
    random.seed(dims)

    def near(centre):
        return [float(np.float32(random.gauss(centre, 0.2))) for _ in range(dims)]

    rows = [(i * 3, near(i % 4), random.choice([1, 2, None]), 7) for i in range(count)]
    rows += [(1000 + i, rows[0][1], None, 7) for i in range(5)]
    rows += [(1, None, 1, 7), (2, near(1)[1:] + [None], 1, 7), (4, near(1)[1:] + [math.nan], 1, 7),
             (5, [math.inf] + near(1)[1:], None, 7)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = vector_codes.compress(spark, df).collect()
    codes, digest = codes_by_loops(rows)
    assert {r.vec_id: (r.code, r.error) for r in got} == codes and len(got) == len(codes)
    assert {r.codebooks_sha256 for r in got} == {digest}
    label = {r[0]: r[2] for r in rows}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in codes.items() if label[i] == label[r.vec_id])


def test_repeated_ids_and_empty_tables(spark):
    assert vector_codes.compress(spark, spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, [0.5] * 8, None, 0)] * 40 + [(2, [0.25] * 8, None, 0)] + [(None, [0.5] * 8, 1, 0)]
    got = vector_codes.compress(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 42 and {r.error for r in got} == {0}


def test_decoded_vectors_are_as_far_away_as_their_error(spark):
    random.seed(1)
    rows = [(i, [random.uniform(-1, 1) for _ in range(16)], 1, 0) for i in range(80)]
    df = spark.createDataFrame(rows, SCHEMA)
    books = vector_codes.fit(df)
    for r in vector_codes.decode(vector_codes.encode(df, books), books).collect():
        whole = np.floor(4096 * np.array(r.embedding))
        assert ((whole - 4096 * np.array(r.approximation)) ** 2).sum() == pytest.approx(r.error)


def test_early_elimination_never_changes_the_nearest_entry():
    random_numbers = np.random.default_rng(5)
    for width in (1, 3, 8, 12):
        parts = random_numbers.integers(-9, 9, (500, width))
        entries = random_numbers.integers(-9, 9, (16, width))
        number, distance = vector_codes.nearest(vector_codes.walsh(parts), vector_codes.walsh(entries))
        whole = ((parts[:, None] - entries) ** 2).sum(2)
        assert number.tolist() == whole.argmin(1).tolist()
        assert distance.tolist() == whole.min(1).tolist()
