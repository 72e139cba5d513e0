"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: its source's target over
its source's size. Laid end to end, these expected copies form a ruler; after one random
offset per source, a document is taken once for every whole number that falls on its
stretch. Counts are thus whole, off by less than one from what is expected, and the same on
every run. Documents are laid out by size, so short and long ones are each taken at the same
rate. Few long documents can still tip a small source, so several random offsets are tried,
half of them on rulers in other orders, and the one whose words come closest to the target
is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.llm.corpus import words_of

#: A source's documents are ranked in bins: this many size classes per doubling of the
#: size, each split by a hash. No bin holds more than a fraction of a large source.
CLASSES_PER_DOUBLING = 8
HASH_BINS = 16
#: Offsets tried for each source: a random one and others evenly spaced from it.
OFFSETS = 64
#: Every second offset is tried on a ruler that goes through the source's documents in steps
#: of one of these. As they are primes, each document comes up once. On all rulers but the
#: first, one document moves to another place, which shifts those between by one: at rates
#: such as a half, offsets alone would give only a few different mixes.
STRIDES = [n for n in range(101, 300) if all(n % d for d in range(2, 18))]


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size of every source.

    ``sizes`` has one row per source: ``source, source_size``. Sources in code-point
    order, null last, get ``weights`` in turn and split ``share`` times the total size
    by weight. No target exceeds ``most`` times the source's size; what is cut off goes
    to the others by weight until all fit. Returns ``source, source_size, target``.
    """
    every = Window.partitionBy()
    listed = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (listed % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    rows = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
    # Sources fill up in the order of cap / weight. The level at which the rest share what
    # is left is the first one that the next source in that order can still take.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(share)) * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(order), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    rows = rows.withColumn("level", left / open_weight)
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", (-F.col("level")).alias("minus")))).over(every)
    level = -first["minus"]
    target = F.coalesce(F.least("cap", F.col("weight") * level), "cap")
    return rows.select("source", "source_size", target.alias("target"))


def copies(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id, text, source``; further keywords go to `source_targets`.
    A document's size is its number of words, 0 for a null text. Returns one row per row
    of ``docs``: ``doc_id, row_key`` (a hash of the whole row), ``size, source_size,
    target`` (both of its source), ``copies`` and ``taken`` (``copies * size``). No
    document is taken more often than ``most``, rounded up. Rows without a source form a
    source of their own; a source without words takes nothing.
    """
    row_key = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(docs.columns)])
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key.alias("row_key"),
        F.col("source").cast("string").alias("source"),
        F.expr(f"size({words_of("coalesce(text, '')")})").cast("long").alias("size"),
    ).checkpoint()
    rows = rows.withColumn("class", F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING).cast("int"))
    rows = rows.withColumn("tie", F.xxhash64("doc_id", "row_key", F.lit(seed)))
    rows = rows.withColumn("bin", F.pmod("tie", F.lit(HASH_BINS)).cast("int"))

    bins = rows.groupBy("source", "class", "bin").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    wanted = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    own = Window.partitionBy("source")
    before = own.orderBy("class", "bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        bins.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("docs", F.sum("n").over(own))
        .withColumnRenamed("source", "s")
        .join(wanted, F.col("s").eqNullSafe(F.col("source")))
        .select(
            *("s", F.col("class").alias("c"), F.col("bin").alias("b"), "before", "docs", "source_size", "target"),
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        )
        .checkpoint()
    )
    rank = F.row_number().over(Window.partitionBy("source", "class", "bin").orderBy("size", "tie"))
    same_bin = F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c")) & (F.col("bin") == F.col("b"))
    ranked = rows.withColumn("rank", rank)

    placed = ranked.join(bins, same_bin)

    def taken_on(rows: DataFrame) -> DataFrame:
        """``copies`` that the source's ruler number ``i`` gives each row."""
        i, docs = F.col("i"), F.col("docs")
        # Offsets have 16 bits, so that twice a rank plus the offset is exact.
        first = F.pmod(F.xxhash64("s", F.lit(seed)), F.lit(1 << 16))
        offset = F.pmod(first + i * ((1 << 16) // OFFSETS), F.lit(1 << 16)) / F.lit(1 << 16)
        stride = F.element_at(F.array(*[F.lit(n) for n in STRIDES]), (F.shiftright(i, 1) % len(STRIDES) + 1).cast("int"))
        stride = F.when((i % 2 == 1) & (docs % stride != 0), stride).otherwise(1)
        # Multiples of an odd number go through all 64ths.
        part = i * 39 % OFFSETS
        moved = F.floor(docs * (F.when(part == 0, OFFSETS).otherwise(part) / OFFSETS))
        rows = rows.withColumns({"offset": offset, "moved": moved, "place": (F.col("before") + F.col("rank") - 1) * stride % docs})
        place, moved = F.col("place"), F.col("moved")
        rows = rows.withColumn("place", F.when(place < moved, place).when(place + 1 < docs, place + 1).otherwise(moved))
        return rows.withColumn("copies", F.floor((place + 1) * F.col("rate") + F.col("offset")) - F.floor(place * F.col("rate") + F.col("offset")))

    # One row per document and ruler, summed where it is made: with a column for each ruler,
    # the plan itself would fill the driver's memory.
    every = placed.select("s", "docs", "target", "rate", "before", "rank", "size", F.explode(F.sequence(F.lit(0), F.lit(OFFSETS - 1))).alias("i"))
    totals = taken_on(every).groupBy("s", "target", "i").agg(F.sum(F.col("copies") * F.col("size")).alias("words"))
    nearest = F.min(F.struct(F.abs(F.col("words") - F.col("target")), "i"))["i"]
    chosen = totals.groupBy(F.col("s").alias("t")).agg(nearest.alias("i"))
    return taken_on(placed.join(chosen, F.col("s").eqNullSafe(F.col("t")))).select(
        "doc_id", "row_key", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as `copies` says, columns unchanged."""
    keys = ("_mix_id", "_mix_key")
    counted = copies(docs, seed, **targets).groupBy(F.col("doc_id").alias(keys[0]), F.col("row_key").alias(keys[1]))
    counted = counted.agg(F.sum("copies").cast("int").alias("_mix_copies")).where("_mix_copies > 0")
    own = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(docs.columns)])
    own_id = F.col("doc_id").cast("long").alias("own_id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), own.alias("own"), own_id)
    # Equal rows were counted together, so one of them stands for all.
    same_row = (F.col("own") == F.col(keys[1])) & F.col("own_id").eqNullSafe(F.col(keys[0]))
    rows = rows.dropDuplicates(["own", "own_id"]).join(counted, same_row)
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))).select("row.*")
