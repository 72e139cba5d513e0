"""Exact k-means over vectors of 64 integer components, stored as bit planes.

Plane *b* of a vector packs bit *b* of all 64 components into one 64-bit word. The dot
product of two vectors is then a sum over pairs of planes: the number of ones in the AND of
the two words, weighted by both places. Components are two's complement, so the top plane
weighs negative. Everything is integer arithmetic, so results don't depend on how the rows
are spread or in which order they are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

DIMENSIONS = 64
#: Vectors compared at a time, so that a block's planes stay in the processor's cache.
BLOCK = 4096
#: Components need fewer bits than this, or squared distances would not fit a long.
MOST_PLANES = 28


def pack(components: np.ndarray, planes: int) -> np.ndarray:
    """Planes by rows, as unsigned words, from rows of 64 integers."""
    bits = components[None, :, :] >> np.arange(planes)[:, None, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack(words: np.ndarray) -> np.ndarray:
    """Rows of 64 integers from planes by rows."""
    bits = np.unpackbits(np.ascontiguousarray(words)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.tensordot(weights(len(words)), bits, 1)


def weights(planes: int) -> np.ndarray:
    """What a one in each plane adds to a component."""
    values = np.int64(1) << np.arange(planes, dtype=np.int64)
    values[-1:] *= -1
    return values


def dot(words: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact dot products of all rows of ``words`` with the matching row of ``other``, or
    with its only row."""
    total = np.zeros(words.shape[1], dtype=np.int64)
    for theirs, weight in zip(other, weights(len(other))):
        # Weighted by our planes first: doubling the sum so far moves up one place.
        partial = -np.bitwise_count(words[-1] & theirs).astype(np.int64)
        for ours in words[-2::-1]:
            partial += partial
            partial += np.bitwise_count(ours & theirs)
        total += weight * partial
    return total


@dataclass
class Centroids:
    """Centroids as rows of integers, numbered from 0."""

    components: np.ndarray
    planes: int

    def __post_init__(self) -> None:
        words = pack(self.components, self.planes)
        self.words = [words[:, i : i + 1] for i in range(len(self.components))]
        self.squares = (self.components**2).sum(1)

    def nearest(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each row (the smaller one of equals) and its
        squared distance."""
        best = np.zeros(words.shape[1], dtype=np.int64)
        least = np.full(words.shape[1], np.iinfo(np.int64).max)
        for number, (centroid, square) in enumerate(zip(self.words, self.squares)):
            distance = square - 2 * dot(words, centroid)  # the row's own square is added last
            nearer = distance < least
            best[nearer], least[nearer] = number, distance[nearer]
        return best, least + dot(words, words)

    def digests(self) -> list[str]:
        """SHA-256 of each centroid's components, written as integers joined by commas."""
        return [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in self.components.tolist()]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and planes of the packed vectors, block by block."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            ids, *planes = batch.slice(at, BLOCK).columns
            yield ids, np.stack([p.to_numpy() for p in planes]).view(np.uint64)


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, components``: each component times ``scale``, rounded down. Vectors that
    are null, of another length than 64, or with a null or non-finite component are left out."""
    rows = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where((F.size("embedding") == DIMENSIONS) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * float(scale))).alias("components")
    )


def packed_vectors(integers: DataFrame, planes: int) -> DataFrame:
    """``vec_id`` and one long column for each bit plane."""
    schema = pa.schema([("vec_id", pa.int64()), *((f"plane_{b}", pa.int64()) for b in range(planes))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                ids, lists = batch.slice(at, BLOCK).columns
                words = pack(lists.flatten().to_numpy().reshape(-1, DIMENSIONS), planes).view(np.int64)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, words)], schema=schema)

    return integers.mapInArrow(run, from_arrow_schema(schema))


def _cluster_sums(packed: DataFrame, centroids: Centroids) -> dict[int, tuple[int, int, np.ndarray]]:
    """Members, summed distance and summed components of every non-empty cluster. Each task
    adds up its own rows, so one row per task and cluster is shuffled."""
    names = ["cluster", "members", "inertia", *(f"sum_{i}" for i in range(DIMENSIONS))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids.components), len(names) - 1), dtype=np.int64)
        for _, words in _blocks(batches):
            best, distance = centroids.nearest(words)
            order = np.argsort(best, kind="stable")
            found, starts = np.unique(best[order], return_index=True)
            rows = np.column_stack([np.ones_like(distance), distance, unpack(words)])
            sums[found] += np.add.reduceat(rows[order], starts)
        held = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, sums[held].T)], names)

    partial = packed.mapInArrow(run, ", ".join(f"{name} long" for name in names))
    # A sum over all vectors can outgrow a long where a task's own can't.
    totals = partial.groupBy("cluster").agg(*[F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in names[1:]])
    return {row.cluster: (int(row.members), int(row.inertia), np.array([int(v) for v in row[3:]], dtype=object)) for row in totals.collect()}


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign every vector to the nearest of ``k`` centroids after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are multiplied by ``scale``
    and rounded down. The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id`` (fewer vectors than ``k``: all of them). A round moves each centroid to
    its members' mean, rounded down; one without members stays.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256``. Vectors that
    are null, of another length than 64, or with a null or non-finite component are left out.
    Repeated rows each keep their row, and no vectors give no rows. A component of 2^27 or
    more after scaling raises an error, as distances would not fit a long.
    """
    integers = integer_vectors(vectors, scale)
    largest = F.max(F.greatest(F.array_max("components"), -F.array_min("components")))
    planes = int(integers.agg(largest).first()[0] or 0).bit_length() + 1
    if planes > MOST_PLANES:
        raise ValueError(f"components need {planes} bits; at most {MOST_PLANES} give exact distances")
    # Read again in each round: the planes are a fraction of the vectors' size.
    packed = packed_vectors(integers, planes).checkpoint()
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = integers.orderBy(draw.asc_nulls_last(), "components").limit(k).collect()
    centroids = Centroids(np.array([row.components for row in first], dtype=np.int64).reshape(-1, DIMENSIONS), planes)
    for _ in range(rounds):
        moved = centroids.components.copy()
        for number, (members, _, total) in _cluster_sums(packed, centroids).items():
            moved[number] = total // members
        centroids = Centroids(moved, planes)
    inertia = {number: total for number, (_, total, _) in _cluster_sums(packed, centroids).items()}
    by_cluster = np.array([inertia.get(i, 0) for i in range(len(first))], dtype=np.int64)
    overall, digests = sum(inertia.values()), np.array(centroids.digests(), dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _blocks(batches):
            best, distance = centroids.nearest(words)
            columns = [best.astype(np.int32), distance, by_cluster[best], np.full(len(best), overall), digests[best]]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names)

    names = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return packed.mapInArrow(run, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
