"""Encode texts chunk by chunk, so that a repeated word is tokenized once per task.

A subword tokenizer never merges across a single space between two words. The ids of a
text are then the ids of its space-separated chunks in order, and a chunk seen before
costs one dictionary lookup. Texts where a cut isn't safe are encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate, chain

import numpy as np


class Known(dict):
    """Ids by chunk. Chunks asked for in vain are noted in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> None:
        self.new.append(chunk)


class ChunkEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers.

    encode_many: the ids (as bytes) of each of a list of texts.
    lead: what stands before a chunk that isn't the first of its text when it is
    encoded on its own.
    safe: whether a chunk may be cut from its neighbours.
    keep: chunks remembered at most. Beyond that the half seen last is forgotten, as
    common words come early; this costs time but never changes a result.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], lead: str, safe: Callable[[str], bool], keep: int = 1_000_000):
        self.encode_many, self.lead, self.safe, self.keep = encode_many, lead, safe, keep
        self.rest = Known()
        self.first = Known() if lead else self.rest

    def _look_up(self, known: Known, chunks: list[list[str]], lead: str) -> list[list[bytes | None]]:
        """The ids of each chunk of each list; None where a chunk can't stand alone."""
        if len(known) > self.keep:
            for chunk in list(known)[self.keep // 2 :]:
                del known[chunk]
        found = [list(map(known.__getitem__, words)) for words in chunks]
        if known.new:
            new, known.new = list(dict.fromkeys(known.new)), []
            good = [c for c in new if self.safe(c)]
            known.update(dict.fromkeys(new))
            known.update(zip(good, self.encode_many([lead + c for c in good])))
            found = [list(map(known.__getitem__, w)) if None in ids else ids for w, ids in zip(chunks, found)]
        return found

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [text.partition(" ") for text in texts]
        tails = self._look_up(self.rest, [tail.split(" ") if space else [] for _, space, tail in cut], self.lead)
        heads = self._look_up(self.first, [[head] for head, _, _ in cut], "")
        out = [None if None in tail or head[0] is None else b"".join([head[0], *tail]) for head, tail in zip(heads, tails)]
        whole = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(whole, self.encode_many([texts[i] for i in whole])):
            out[i] = ids
        return out


def joined_ids(ids: list[list[int]]) -> list[bytes]:
    """Each list of ids as little-endian unsigned 32-bit integers."""
    flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
    ends = list(accumulate(map(len, ids), initial=0))
    return [flat[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]
