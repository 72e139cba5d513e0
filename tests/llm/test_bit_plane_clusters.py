"""Bit-plane k-means against plain integer arithmetic, on vectors made up here."""

import hashlib
import math
import random

import numpy as np
import pytest

from stackpulse.llm import bit_plane_clusters as planes

SCHEMA = "vec_id long, embedding array<float>, cluster string, plane_0 int"


def made_up_rows():
    rng = random.Random(11)
    rows = [(i, [float(np.float32(rng.gauss(i % 5 / 3, 0.3))) for _ in range(64)], "x", 1) for i in range(200)]
    rows += [rows[7], rows[7], (500, rows[8][1], None, None), (501, [0.0] * 64, None, None), (None, [1.5] * 64, None, None)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [0.5] * 63 + [float("-inf")]]
    return rows, [(600 + i, vector, None, None) for i, vector in enumerate(odd)]


def plain_clusters(rows, k, rounds):
    vectors = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows]
    draw = sorted(vectors, key=lambda v: (v[0] is None, hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [v for _, v in draw[:k]]
    for step in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in vectors]
        members = [[v for (_, v), (_, j) in zip(vectors, found) if j == c] for c in range(len(centroids))]
        if step < rounds:
            centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    inertia = [sum(d for d, j in found if j == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, j, d, inertia[j], sum(inertia), digests[j]) for (i, _), (d, j) in zip(vectors, found)]


@pytest.mark.parametrize("k, rounds", [(40, 5), (3, 2), (1000, 1)])
def test_clusters_equal_plain_arithmetic(spark, k, rounds):
    rows, left_out = made_up_rows()
    vectors = spark.createDataFrame(rows + left_out, SCHEMA).repartition(3)
    found = planes.cluster(vectors, k, rounds).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_clusters(rows, k, rounds)))


def test_no_vectors(spark):
    _, left_out = made_up_rows()
    assert planes.cluster(spark.createDataFrame(left_out, SCHEMA)).count() == 0


@pytest.mark.parametrize("bits", [1, 9, 27])
def test_planes_hold_exact_integers(bits):
    rng = np.random.default_rng(bits)
    a, b = rng.integers(-(1 << bits), 1 << bits, size=(2, 50, 64))
    words, others = planes.pack(a, bits + 1), planes.pack(b, bits + 1)
    assert (planes.unpack(words) == a).all() and (planes.dot(words, others) == (a * b).sum(1)).all()


def test_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="bits"):
        planes.cluster(spark.createDataFrame([(1, [1e9] * 64, "", 0)], SCHEMA))
