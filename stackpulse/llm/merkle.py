"""Document fingerprints as Merkle trees over sections, paragraphs and pieces.

A text's lines are its paragraphs, and a run of paragraphs is a section. A section ends
at an empty line or after a paragraph whose hash says so (one in eight), which depends on
that paragraph alone: inserting text elsewhere moves no later section border. Each node's
hash covers what is below it. Equal roots mean equal texts. For different texts, only
branches whose hashes differ are followed down, and the paragraphs reached are the edits.

Pieces are the lowest level: a paragraph is cut wherever the bytes around say so (one place
in two), and a piece's hash covers the ``WINDOW`` bytes up to its end. An edit thus changes
the pieces it touches and those right behind it, wherever in the paragraph it is. Two trees
are compared by hashes and sizes alone, without the texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from stackpulse.llm.corpus import id_and_text, slices, text_key

#: Bytes that a piece's hash covers.
WINDOW = 12
#: One paragraph hash in so many ends a section.
SECTION_ODDS = 8


@dataclass
class Tree:
    """Hashes of one text and the sizes of its parts in bytes. ``sections`` holds (hash,
    first paragraph, end); paragraph *i* has the pieces from ``first_piece[i]`` on."""

    text: str
    root: str
    sections: list[tuple[bytes, int, int]]
    hashes: list[bytes]
    sizes: np.ndarray
    first_piece: np.ndarray
    piece_hashes: np.ndarray
    piece_sizes: np.ndarray

    def pieces(self, paragraphs: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes of the pieces of some paragraphs, and the bytes under each."""
        if not paragraphs:
            return self.piece_hashes[:0], self.piece_sizes[:0]
        chosen = np.concatenate([np.arange(self.first_piece[i], self.first_piece[i + 1]) for i in paragraphs])
        hashes, places = np.unique(self.piece_hashes[chosen], return_inverse=True)
        return hashes, np.bincount(places, self.piece_sizes[chosen], len(hashes))


def _hash(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _pieces(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each piece of a text, and where it ends."""
    # Odd multipliers spread each byte over the whole word; sums then depend on the order.
    padded = np.frombuffer(bytes(WINDOW) + data, np.uint8).astype(np.uint64)
    n = len(data)
    spread = np.zeros(n + WINDOW - 3, np.uint64)
    for i, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)):
        spread += padded[3 - i : n + WINDOW - i] * np.uint64(factor)
    spread ^= spread >> np.uint64(29)
    last = spread[WINDOW - 3 :]  # covers the four bytes up to each place
    hashes = last.copy()
    for back in range(4, WINDOW, 4):
        hashes += spread[WINDOW - 3 - back : n + WINDOW - 3 - back] * np.uint64(0x9FB21C651E98DF25 + 2 * back)
    cut = (last * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(63) == 0
    cut |= padded[WINDOW:] == ord("\n")
    cut[-1:] = True
    ends = np.flatnonzero(cut)
    return hashes[ends], ends + 1


def tree(text: str) -> Tree:
    """Build the tree of one text."""
    data = text.encode("utf-8", "surrogatepass")
    *lines, last = data.split(b"\n")
    paragraphs = [*(line + b"\n" for line in lines), last]
    hashes = [xxh3_128_digest(p) for p in paragraphs]
    sections, start = [], 0
    for i, (paragraph, own) in enumerate(zip(paragraphs, hashes), 1):
        if i == len(paragraphs) or len(paragraph) < 2 or own[0] % SECTION_ODDS == 0:
            sections.append((_hash(b"".join(hashes[start:i])), start, i))
            start = i
    borders = np.cumsum([0, *map(len, paragraphs)])
    piece_hashes, ends = _pieces(data)
    # Of a longer piece, only what its hash covers can be in common with another text.
    piece_sizes = np.minimum(np.diff(ends, prepend=0), WINDOW)
    root = _hash(b"".join(s[0] for s in sections)).hex()
    return Tree(text, root, sections, hashes, np.diff(borders), np.searchsorted(ends, borders, "right"), piece_hashes, piece_sizes)


def _unmatched(a: list, b: list, key) -> tuple[list, list]:
    """Nodes of each side whose hash has no partner on the other."""
    spare_a, spare_b = (Counter(map(key, side)) for side in (a, b))
    spare_a, spare_b = spare_a - spare_b, spare_b - spare_a

    def take(nodes: list, spare: Counter) -> list:
        left = []
        for node in reversed(nodes) if spare else []:
            if spare[key(node)] > 0:
                spare[key(node)] -= 1
                left.append(node)
        return left[::-1]

    return take(a, spare_a), take(b, spare_b)


def edited_paragraphs(a: Tree, b: Tree) -> tuple[list[int], list[int]]:
    """Numbers of the paragraphs of each text that the other one lacks."""
    if a.root == b.root:
        return [], []
    ours, theirs = _unmatched(a.sections, b.sections, lambda s: s[0])
    ours = [(a.hashes[i], i) for s in ours for i in range(s[1], s[2])]
    theirs = [(b.hashes[i], i) for s in theirs for i in range(s[1], s[2])]
    ours, theirs = _unmatched(ours, theirs, lambda p: p[0])
    return [i for _, i in ours], [i for _, i in theirs]


def likeness(a: Tree, b: Tree) -> float:
    """Share of the two texts' bytes that they have in common, from 0 to 1.

    Branches with equal hashes count in full; inside edited paragraphs equal pieces do.
    """
    if a.root == b.root:
        return 1.0
    total = int(a.sizes.sum() + b.sizes.sum())
    ours, theirs = edited_paragraphs(a, b)
    apart = int(a.sizes[ours].sum() + b.sizes[theirs].sum())
    (hashes, sizes), (others, other_sizes) = a.pieces(ours), b.pieces(theirs)
    _, i, j = np.intersect1d(hashes, others, assume_unique=True, return_indices=True)
    return float(total - apart + 2 * np.minimum(sizes[i], other_sizes[j]).sum()) / total


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (the root in hex), ``n_chars`` and ``n_sections`` of every
    text. A null text counts as empty; repeated rows each keep their row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            rows = [(t.root, len(t.text), len(t.sections)) for t in map(tree, texts)]
            columns = [pa.array(ids, pa.int64()), *(pa.array(c) for c in zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", "n_chars", "n_sections"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fingerprint string, n_chars long, n_sections long")


def spliced(text: str, follower: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``follower``."""
    third = len(text) // 3
    return text[: len(text) - third] + follower[:third]


def _compared(doc_id: int | None, own: Tree, follower: Tree) -> tuple:
    edited = tree(spliced(own.text, follower.text))
    digest = hashlib.sha256(edited.text.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(own.text), digest, own.root, edited.root, likeness(own, edited), likeness(own, follower)


_COMPARED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)
# A task's first and last text, by the task's number.
_EDGE = pa.schema([("part", pa.int64()), ("first", pa.bool_()), ("text", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How far a fingerprint moves when a third of its text changes.

    Documents stand in descending ``doc_id`` order (rows without an id last, equal ids
    by a hash of their text), and the last is followed by the first. Each text is
    compared with itself after its last third has been replaced by the start of the
    next document, and with that next document. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``; the last two
    are likenesses. A null text counts as empty; a single document is followed by itself.

    Texts are range-partitioned once. A task compares neighbours as they stream by and
    hands on only its first and last document, which a second step joins with those of
    the neighbouring tasks.
    """

    schema = pa.schema([*_COMPARED, *_EDGE])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), None
        blank, unmarked = (None,) * (len(_COMPARED) - 1), (None,) * len(_EDGE)
        for ids, texts in slices(batches):
            rows = []
            for doc_id, own in zip(ids, map(tree, texts)):
                if before:
                    rows.append(_compared(*before, own) + unmarked)
                else:
                    rows.append((doc_id, *blank, part, True, own.text))
                before = doc_id, own
            yield _batch(rows, schema)
        if before:
            yield _batch([(before[0], *blank, part, False, before[1].text)], schema)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, followers, texts in slices(batches):
            yield _batch([_compared(i, tree(t), tree(f)) for i, f, t in zip(doc_ids, followers, texts)], _COMPARED)

    order = F.desc_nulls_last("doc_id")
    rows = id_and_text(docs).repartitionByRange(order).sortWithinPartitions(order, text_key("text"))
    done = rows.mapInArrow(run, from_arrow_schema(schema)).checkpoint()
    heads = done.where("first").select("part", F.col("text").alias("follower"))
    # One row per task: whose first document follows each task's last one.
    after = F.lead("part").over(Window.orderBy("part"))
    ring = heads.select("part", F.coalesce(after, F.min("part").over(Window.partitionBy())).alias("next"))
    tails = done.where("not first").select("doc_id", "part", "text").join(ring, "part")
    pairs = tails.join(heads.withColumnRenamed("part", "next"), "next").select("doc_id", "follower", "text")
    compared = done.where("first is null").select(*_COMPARED.names)
    return compared.unionByName(pairs.mapInArrow(close, from_arrow_schema(_COMPARED)))
