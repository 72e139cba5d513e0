"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is 64 bits: bit *i* is set when more than half of the text's word
shingles have bit *i* set in their hash. Texts that share most shingles differ in few
bits. Two texts are linked when their fingerprints differ in at most ``radius`` bits,
and linked texts form groups.

Finding the links takes no pairwise join. The 64 bits are cut into ``cuts`` blocks. Two
fingerprints within the radius agree on at least ``cuts - radius`` whole blocks, so
bucketing by every such choice of blocks brings each close pair together at least once.
Inside a bucket the fingerprints are stored as bit planes (plane *i* holds bit *i* of 64
fingerprints in one machine word), and a fingerprint is compared with 64 others at a
time: the differing bits of each plane are added into carry-save counters, and a word is
abandoned as soon as all its 64 counters have passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.llm.components import connected_components
from stackpulse.llm.corpus import id_and_text, slices, text_key

BITS = 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Fingerprints that one comparison task takes from a bucket at most, on each side.
BLOCK_ROWS = 8192


def simhash(text: str, shingle: int = 4, seed: int = 42) -> int:
    """Fingerprint of one text as an unsigned integer.

    A-Z are lower-cased and words are separated by ASCII white space. A text with
    fewer words than a shingle is hashed as one shingle; one without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    count, ones = 0, np.zeros(BITS, dtype=np.int64)
    last = max(1, len(words) - shingle + 1)
    for start in range(0, last, 1 << 15):
        part = words[start : min(last, start + (1 << 15)) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([digest(b" ".join(run), seed) for run in runs], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        count += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id, text_key, simhash`` (a signed bigint) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, keys, texts in slices(batches):
            prints = np.array([simhash(t, shingle, seed) for t in texts], dtype=np.uint64)
            columns = [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "simhash"])

    rows = id_and_text(docs).select("doc_id", text_key("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, simhash long")


def bucket_masks(radius: int, cuts: int) -> list[int]:
    """Bit masks of every choice of ``cuts - radius`` among ``cuts`` blocks of the 64 bits."""
    if not radius < cuts <= BITS:
        raise ValueError("cuts must be above radius and at most 64")
    edges = [round(i * BITS / cuts) for i in range(cuts + 1)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, cuts - radius)]


def _planes(prints: np.ndarray) -> np.ndarray:
    """Turn rows of 64 fingerprints into 64 planes: ``[bit, row]``, one lane per fingerprint."""
    planes = np.empty((BITS, len(prints)), dtype=np.uint64)
    for at in range(0, len(prints), 2048):
        part = np.ascontiguousarray(prints[at : at + 2048])
        bits = np.unpackbits(part.view(np.uint8).reshape(len(part), BITS, 8), axis=2, bitorder="little")
        packed = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
        planes[:, at : at + 2048] = np.ascontiguousarray(packed).view(np.uint64)[:, :, 0]
    return planes


def _close_lanes(prints: np.ndarray, word: np.ndarray, planes: np.ndarray, order: list[int], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprint ``prints[k]`` with the 64 lanes of ``planes[:, word[k]]``, for all k.

    Returns the k with any lane within the radius, and a bit for each such lane.
    """
    alive = np.arange(len(prints))
    width = (radius + 1).bit_length()
    counters = [np.zeros(len(prints), dtype=np.uint64) for _ in range(width)]
    over = np.zeros(len(prints), dtype=np.uint64)
    for step, bit in enumerate(order, 1):
        own = np.uint64(0) - ((prints >> np.uint64(bit)) & np.uint64(1))
        carry = planes[bit][word] ^ own
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if step % 8 == 0 or step == len(order):
            over |= _above(counters, radius)
            keep = np.flatnonzero(over != ALL)
            if len(keep) < len(over):
                alive, prints, word, over = alive[keep], prints[keep], word[keep], over[keep]
                counters = [c[keep] for c in counters]
            if not len(alive):
                break
    return alive, ~over


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter (low bit first) holds more than ``radius``."""
    more = np.zeros_like(counters[0])
    same = np.full_like(counters[0], ALL)
    for i in reversed(range(len(counters))):
        if radius >> i & 1:
            same = same & counters[i]
        else:
            more |= same & counters[i]
            same = same & ~counters[i]
    return more


class _Forest:
    """Union of positions; keeps a link only where it joins two trees."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := root[root], root):
                root[:] = up


def close_links(prints: np.ndarray, group: np.ndarray, mask: int, radius: int) -> np.ndarray:
    """For fingerprints sorted by ``group``, the position of a fingerprint that each one
    is linked to, directly or through others of its group (its own where it has none)."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(prints)])
    words = -(-sizes // BITS)
    first_word = np.r_[0, np.cumsum(words)]
    lane_of = np.arange(len(prints)) - np.repeat(starts, sizes) + np.repeat(first_word[:-1] * BITS, sizes)
    member = np.full(first_word[-1] * BITS, -1)
    member[lane_of] = np.arange(len(prints))
    padded = np.where(member >= 0, prints[member], 0).astype(np.uint64).reshape(-1, BITS)
    planes = _planes(padded)
    order = [b for b in range(BITS) if not mask >> b & 1] or [0]
    forest = _Forest(len(prints))
    # One comparison for each fingerprint and each word of its group.
    counts = np.repeat(words, sizes)
    asked = np.repeat(np.arange(len(prints)), counts)
    at_word = np.arange(len(asked)) + np.repeat(np.repeat(first_word[:-1], sizes) - np.cumsum(counts) + counts, counts)
    # Each pair is met from both of its ends; a word wholly after the asker is left to them.
    earlier = at_word * BITS <= lane_of[asked]
    asked, at_word = asked[earlier], at_word[earlier]
    for lo in range(0, len(asked), 1 << 18):
        a, w = asked[lo : lo + (1 << 18)], at_word[lo : lo + (1 << 18)]
        hit, lanes = _close_lanes(prints[a], w, planes, order, radius)
        for part in range(0, len(hit), 1 << 14):
            h = hit[part : part + (1 << 14)]
            bits = np.unpackbits(lanes[part : part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, lane = np.nonzero(bits)
            other = member[w[h[row]] * BITS + lane]
            real = other >= 0
            forest.join(a[h[row]][real], other[real])
    return forest.root


def links(prints: DataFrame, radius: int = 4, cuts: int | None = None) -> DataFrame:
    """Links ``u, v`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one bigint column ``simhash`` of distinct values. Within a bucket a
    set of close fingerprints comes back as a tree, not as all its pairs, so a large
    group of near copies gives as many links as it has members. Buckets above
    ``BLOCK_ROWS`` are split into blocks, and every two blocks meet in a task of their
    own. ``cuts`` (``radius + 1`` by default) changes only the cost: more blocks mean
    longer bucket keys and more copies of each fingerprint, which pays off from some
    hundred million fingerprints on.
    """
    masks = bucket_masks(radius, cuts or radius + 1)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    rows = prints.select(
        "simhash", F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "key")
    )
    large = rows.groupBy("mask", "key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
    large = large.select("mask", "key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int")
    rows = (
        rows.join(large, ["mask", "key"], "left")
        .withColumn("own", F.coalesce(own, F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks") - 1, F.lit(0)))))
        .select("mask", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "simhash")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([np.asarray(c).astype(np.int64) for c in batch.columns]))
            if sum(h.shape[1] for h in held) < 200_000:
                continue
            rows = np.concatenate(held, axis=1)
            change = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(axis=0))
            if not len(change):
                held = [rows]
                continue
            cut = change[-1] + 1
            yield from found(rows[:, :cut])
            held = [rows[:, cut:]]
        if held:
            yield from found(np.concatenate(held, axis=1))

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for mask in np.unique(rows[0]):
            part = rows[:, rows[0] == mask]
            group = np.r_[0, np.cumsum((part[1:4, 1:] != part[1:4, :-1]).any(axis=0))]
            alone = np.bincount(group) == 1
            part, group = part[:, ~alone[group]], group[~alone[group]]
            if not part.shape[1]:
                continue
            root = close_links(part[4].view(np.uint64), group, masks[mask], radius)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(part[4][linked]), pa.array(part[4][root[linked]])], ["u", "v"])

    keys = ["mask", "key", "a", "b"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, seed: int = 42, cuts: int | None = None) -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 lowercase hex
    digits), ``component_id`` (the smallest ``doc_id`` reachable over links of at most
    ``radius`` differing bits), ``text_key`` and ``group_key``. Empty and null texts have fingerprint
    zero and are linked like any other. Rows without a ``doc_id`` are linked too but
    never name a group; a group of only such rows has a null ``component_id``. Repeated
    rows and ids each keep their row. An empty table gives an empty result. ``group_key``
    tells groups apart even where they have no ``component_id``.
    """
    rows = fingerprints(docs, shingle, seed).checkpoint()
    classes = rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labels = connected_components(links(classes.select("simhash"), radius, cuts))
    classes = classes.join(labels, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    named = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(named, "component").select("simhash", "component_id", F.col("component").alias("group_key"))
    return rows.join(classes, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id", "text_key", "group_key"
    )


def keep_one(docs: DataFrame, shingle: int = 4, radius: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest
    ``doc_id`` (rows without one come last), and of repeated rows one. Columns are unchanged."""
    groups = near_duplicates(docs, shingle, radius, seed)
    best = groups.groupBy("group_key").agg(F.expr("min(struct(doc_id is null as unnamed, doc_id, text_key)) as best"))
    best = best.selectExpr("best.doc_id as best_id", "best.text_key as best_key")
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].cast("long").alias("own_id"))
    rows = rows.withColumn("own_key", text_key(F.expr("coalesce(row.text, '')")))
    rows = rows.join(best, F.expr("own_id <=> best_id and own_key = best_key"), "left_semi")
    return rows.dropDuplicates(["own_id", "own_key"]).select("row.*")
