"""Language-model scores by cross-entropy difference.

Two bigram models are counted: one on target documents, one on
all documents. They share their vocabulary and their smoothing, so
the difference of their losses on a token says only how typical it is of the target. A
document's score is the mean over its tokens: below zero it is closer to the target.

A document is scored by the other documents: its own words and bigrams are first taken off
both models' counts. Otherwise the target's own documents would look closer to it than
others of their kind.

Every word and bigram of the corpus counts, however rare. Those that make up at least
``1 / most`` of all tokens can't be more than ``most``, so their counts are sent to every
task. Tokens with a rarer word or bigram are dealt out by its hash: the task that gets all
tokens of an n-gram counts it, scores them, and hands back a sum for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from stackpulse.llm.corpus import slices, words_of

#: Characters whose n-grams a task counts together before they are shuffled.
TALLY_CHARS = 1 << 23
#: Tokens for each part of the n-grams. One call adds up a part, so this bounds its memory.
PART_TOKENS = 1 << 22


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z in lower case), and the number of words of each text.
    The lowest bit of a word's hash is 0."""
    split = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
    counts = np.array([len(s) for s in split], dtype=np.int64)
    keys = np.fromiter((xxh3_64_intdigest(w) for words in split for w in words), np.uint64, int(counts.sum()))
    return keys & ~np.uint64(1), counts


def pair_keys(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word with the one before it, whose lowest bit is 1, and whether there
    is one: the first word of a text has none."""
    before = np.r_[np.uint64(0), words[:-1]] if len(words) else words
    inner = np.ones(len(words), dtype=bool)
    inner[(np.cumsum(counts) - counts)[counts > 0]] = False
    mixed = (before ^ before >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + words
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31) | np.uint64(1), inner


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in the sorted ``table``; its length where they aren't there."""
    if not len(table):
        return np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, len(table))


def _own(docs: np.ndarray, keys: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """How often each ``chosen`` token's key occurs among its document's chosen tokens, and
    0 for the others. ``docs`` are numbers from 0 on."""
    at = np.flatnonzero(chosen)
    mixed = keys[at].astype(np.uint64) + docs[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, place, n = np.unique(mixed, return_inverse=True, return_counts=True)
    counts = np.zeros(len(keys), dtype=np.int64)
    counts[at] = n[place]
    return counts


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash; parts are ranges of hashes."""
    return (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _cuts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, dtype=np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers from 0 on, compressed: most need a few bits."""
    return zlib.compress(numbers.astype(np.min_scalar_type(int(numbers.max()))).tobytes(), 1)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    data = zlib.decompress(data)
    return np.frombuffer(data, f"u{len(data) // n}").astype(np.int64)


def _planes(keys: np.ndarray) -> bytes:
    """Sorted hashes by place of their bytes, as the high bytes repeat and compress well."""
    return keys.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


@dataclass
class Corpus:
    """Size and smoothing of one model, and its counts of the common n-grams. The last
    entry of ``words`` and ``pairs`` is 0."""

    words: np.ndarray
    pairs: np.ndarray
    total: int
    vocabulary: int
    prior: float

    def before(self, words: np.ndarray) -> np.ndarray:
        """What a word, by its count, adds to the loss of the word after it."""
        return np.log(words + self.prior)

    def after(self, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The rest of a token's loss, by the counts of its pair and its word: both make
        minus the log of the pair's share, smoothed by the word's."""
        return -np.log(pairs + self.prior * (words + 1) / (self.total + self.vocabulary))


@dataclass
class DifferenceModel:
    """Two models of the documents ``docs``, with the common n-grams as sorted hashes."""

    docs: DataFrame
    words: np.ndarray
    pairs: np.ndarray
    target: Corpus
    background: Corpus
    parts: int


def fit(docs: DataFrame, most: int = 500_000, prior: float = 50.0) -> DifferenceModel:
    """Measure ``docs`` (``text`` and a boolean ``target``) and count their common n-grams.

    A null ``target`` counts as false. ``prior`` is the weight, in tokens, of a word's own
    share in the share of its pair; the background's is larger by as much as its corpus,
    so that both models are smoothed alike. ``most`` bounds what is sent to every task and
    doesn't change any score.
    """
    rows = docs.selectExpr("coalesce(target, false) as target", "coalesce(text, '') as text")
    every, target = _sizes(rows)
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), every // PART_TOKENS + 1)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flags, texts in slices(batches, TALLY_CHARS):
            words, counts = word_keys(texts)
            pairs, inner = pair_keys(words, counts)
            marked = np.repeat(np.array(flags, dtype=bool), counts)
            found, own, total = np.unique(np.r_[words, pairs[inner]], return_inverse=True, return_counts=True)
            wanted = np.bincount(own, np.r_[marked, marked[inner]], len(found))
            part = _part(found, parts)
            cuts = _cuts(part)
            for a, b in zip(cuts, np.r_[cuts[1:], len(found)]):
                counted = _planes(found[a:b]), _packed(total[a:b]), _packed(wanted[a:b])
                columns = [pa.array([int(part[a])]), *(pa.array([c]) for c in counted)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "keys", "total", "target"])

    def add_up(table: pa.Table) -> pa.Table:
        keys = [_from_planes(k.as_py()) for k in table.column("keys")]
        found, own = np.unique(np.concatenate(keys), return_inverse=True)
        sums = []
        for name in ("total", "target"):
            counts = [_unpacked(c.as_py(), len(k)) for c, k in zip(table.column(name), keys)]
            sums.append(np.bincount(own, np.concatenate(counts), len(found)).astype(np.int64))
        common = sums[0] * most >= every
        # The last row holds the number of different words.
        columns = [np.r_[found[common].view(np.int64), 0], np.r_[sums[0][common], (found & np.uint64(1) == 0).sum()]]
        return pa.table([*columns, np.r_[sums[1][common], -1]], ["key", "total", "target"])

    counted = rows.mapInArrow(tally, "part long, keys binary, total binary, target binary")
    # No more than ``most`` words and ``most`` pairs are this common.
    common = counted.groupBy("part").applyInArrow(add_up, "key long, total long, target long").toArrow()
    key, total, wanted = (np.asarray(c).astype(np.int64) for c in common.columns)
    vocabulary = int(total[wanted < 0].sum()) + 1  # one more for all words that no text has
    key, total, wanted = (c[wanted >= 0] for c in (key.view(np.uint64), total, wanted))
    order = np.argsort(key)
    key, total, wanted = key[order], total[order], wanted[order]
    pair = (key & np.uint64(1)).astype(bool)

    def corpus(counts: np.ndarray, size: int) -> Corpus:
        weight = prior * max(size, 1) / max(target, 1)
        return Corpus(np.r_[counts[~pair], 0], np.r_[counts[pair], 0], size, vocabulary, weight)

    background = corpus(total, every)
    return DifferenceModel(docs, key[~pair], key[pair], corpus(wanted, target) if target else background, background, parts)


def _sizes(rows: DataFrame) -> tuple[int, int]:
    """Words of all texts, and of the target's."""
    sizes = rows.selectExpr("target", f"size({words_of('text')}) as n")
    return tuple(sizes.selectExpr("coalesce(sum(n), 0)", "coalesce(sum(if(target, n, 0)), 0)").first())


# What is known of a token that is dealt out.
COUNTED, TARGET, INNER, FOLLOWED = 1, 2, 4, 8
#: Tokens of one slice of texts for one part; ``docs`` has the steps from each token's
#: document to the next one's. With ``words``, ``keys`` are halves of pair
#: hashes; without, they are pair hashes whose low bits give the place of a common word,
#: and ``own`` says how often each token's document has that word.
#: A slice's own row has ``ids`` and ``sizes`` of its documents, and ``sums`` of the tokens
#: that needn't be dealt out.
_DEALT = "part long, slice long, keys binary, words binary, flags binary, own binary, docs binary, ids array<long>, sizes array<long>, sums binary"
_SUMMED = "slice long, place long, docs binary, ids array<long>, sizes array<long>, sums binary"


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in columns.split(", "))])


def score(docs: DataFrame, model: DifferenceModel) -> DataFrame:
    """Score every text by its mean loss difference.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` and ``difference``
    (target minus background, in nats per token). Null and empty texts have 0 for both;
    without any target document all differences are 0.

    If ``docs`` is the frame that the model was made of, each document's own n-grams are
    left out when it is scored; the sizes of both corpora stay as they are. Any other frame
    is taken to hold new documents, and the model's are read again for their rare n-grams.
    A task that is repeated must get the rows of ``docs`` in the same order, so checkpoint a
    frame that was shuffled.
    """
    fitted, parts = model.docs, model.parts
    known = docs is fitted
    if not known:
        parts += _sizes(docs.selectExpr("false as target", "coalesce(text, '') as text"))[0] // PART_TOKENS
    lists = model.words, model.pairs, model.target, model.background
    spread = docs.sparkSession.sparkContext.broadcast(lists)
    low = np.uint64((1 << len(model.words).bit_length()) - 1)
    dealt, summed = _schema(_DEALT), _schema(_SUMMED)

    def deal(batches: Iterator[pa.RecordBatch], counted: bool, scored: bool) -> Iterator[pa.RecordBatch]:
        common_words, common_pairs, target, background = spread.value
        first = target.before(0) - background.before(0)
        for number, (ids, marks, texts) in enumerate(slices(batches, TALLY_CHARS)):
            at = TaskContext.get().partitionId() << 32 | number if scored else -1
            words, counts = word_keys(texts)
            pairs, inner = pair_keys(words, counts)
            owner = np.repeat(np.arange(len(texts)), counts)
            word = _find(common_words, words)
            pair = np.where(inner, _find(common_pairs, pairs), len(common_pairs))
            followed = np.r_[inner[1:], False][: len(words)]
            rare = word == len(common_words)
            apart = ~rare & inner & (pair == len(common_pairs))
            own = _own(owner, words, ~rare) if known else np.zeros(len(words), np.int64)
            if scored:
                here = ~rare & ~apart
                own_pairs = _own(owner, pairs, here & inner) if known else own
                marked = np.repeat(np.array(marks, dtype=bool), counts) | (target is background)
                w = target.words[word] - own * marked, background.words[word] - own
                p = target.pairs[pair] - own_pairs * marked, background.pairs[pair] - own_pairs
                each = np.where(followed & ~rare, target.before(w[0]) - background.before(w[1]), 0) + np.where(inner, 0, first)
                each[here] += target.after(p[0][here], w[0][here]) - background.after(p[1][here], w[1][here])
                sums = np.bincount(owner, each, len(texts)).tobytes()
                yield _row(dealt, part=(TaskContext.get().partitionId() + number) % parts, slice=at, ids=ids, sizes=counts.tolist(), sums=sums)
            flags = np.repeat(np.array(marks, dtype=np.uint8) * TARGET, counts) + COUNTED if counted else np.zeros(len(words), np.uint8)
            flags = flags.astype(np.uint8) | inner * np.uint8(INNER) | followed * np.uint8(FOLLOWED)
            for chosen, by in ((apart, pairs), (rare, words)):
                tokens = np.flatnonzero(chosen)
                part = _part(by[tokens], parts).astype(np.min_scalar_type(parts))
                order = np.argsort(part, kind="stable")
                tokens, part = tokens[order], part[order]
                cuts = _cuts(part)
                for a, b in zip(cuts, np.r_[cuts[1:], len(part)]):
                    t = tokens[a:b]
                    if by is words:
                        keys = {"words": words[t].tobytes(), "keys": (pairs[t] >> np.uint64(32)).astype(np.uint32).tobytes()}
                        keys["flags"] = flags[t].tobytes()
                    else:
                        keys = {"keys": (pairs[t] & ~low | word[t].astype(np.uint64)).tobytes()}
                        keys["flags"] = (flags[t] & np.uint8(COUNTED | TARGET)).tobytes()
                        keys["own"] = _packed(own[t])
                    yield _row(dealt, part=int(part[a]), slice=at, docs=_packed(np.diff(owner[t], prepend=0)), **keys)

    def add_up(table: pa.Table) -> pa.Table:
        _, _, target, background = spread.value
        rows = table.to_pylist()
        done = [_row(summed, place=-1, **{k: r[k] for k in ("slice", "ids", "sizes", "sums")}) for r in rows if r["ids"] is not None]
        for kind in (0, 1):
            own = [r for r in rows if r["ids"] is None and (r["words"] is not None) == kind]
            if not own:
                continue
            flags = np.frombuffer(b"".join(r["flags"] for r in own), np.uint8)
            counted, marked = flags & COUNTED > 0, flags & TARGET > 0
            keys = np.frombuffer(b"".join(r["keys"] for r in own), np.uint32 if kind else np.uint64)
            if kind:
                found, word = np.unique(np.frombuffer(b"".join(r["words"] for r in own), np.uint64), return_inverse=True)
                words = [np.bincount(word, c, len(found))[word] for c in (marked, counted)]
                keys = word.astype(np.uint64) << np.uint64(32) | keys
            else:
                words = [c.words[(keys & low).astype(np.int64)] for c in (target, background)]
            found, pair = np.unique(keys, return_inverse=True)
            inner = flags & INNER > 0 if kind else True
            # A text's first word has no pair.
            pairs = [np.bincount(pair, c & inner, len(found))[pair] * inner for c in (marked, counted)]
            owners = [np.cumsum(_unpacked(r["docs"], len(r["flags"]))) for r in own]
            if known:
                before = np.cumsum([0] + [o[-1] + 1 for o in owners])
                docs_of = np.concatenate([o + b for o, b in zip(owners, before)])
                all_tokens = np.ones(len(flags), dtype=bool)
                if kind:
                    own_words = _own(docs_of, word, all_tokens)
                else:
                    own_words = np.concatenate([_unpacked(r["own"], len(r["flags"])) for r in own])
                own_pairs = _own(docs_of, pair, all_tokens & inner)
                words = [words[0] - own_words * marked, words[1] - own_words]
                pairs = [pairs[0] - own_pairs * marked, pairs[1] - own_pairs]
            if target is background:
                words[0], pairs[0] = words[1], pairs[1]
            each = target.after(pairs[0], words[0]) - background.after(pairs[1], words[1])
            if kind:
                each += np.where(flags & FOLLOWED > 0, target.before(words[0]) - background.before(words[1]), 0)
            start = 0
            for r, owner in zip(own, owners):
                n = len(r["flags"])
                if r["slice"] >= 0:
                    cuts = _cuts(owner)
                    sums = np.add.reduceat(each[start : start + n], cuts).tobytes()
                    done.append(_row(summed, slice=r["slice"], place=2 * r["part"] + kind, docs=_packed(np.diff(owner[cuts], prepend=0)), sums=sums))
                start += n
        return pa.Table.from_batches(done, summed).combine_chunks()

    def finish(table: pa.Table) -> pa.Table:
        # In a fixed order, so that the sums are the same each time.
        own, *rest = table.sort_by("place").to_pylist()
        sums, sizes = np.frombuffer(own["sums"]).copy(), np.array(own["sizes"], dtype=np.int64)
        for r in rest:
            more = np.frombuffer(r["sums"])
            sums[np.cumsum(_unpacked(r["docs"], len(more)))] += more
        return pa.table([pa.array(own["ids"], pa.int64()), sizes, sums / np.maximum(sizes, 1)], ["doc_id", "n_tokens", "difference"])

    def tokens(frame: DataFrame, counted: bool, scored: bool) -> DataFrame:
        mark = "coalesce(target, false)" if counted else "false"
        rows = frame.selectExpr("cast(doc_id as long)" if scored else "cast(null as long)", mark, "coalesce(text, '')")
        return rows.mapInArrow(lambda batches: deal(batches, counted, scored), _DEALT)

    if known:
        every = tokens(docs, True, True)
    else:
        every = tokens(fitted, True, False).unionByName(tokens(docs, False, True))
    sums = every.groupBy("part").applyInArrow(add_up, _SUMMED)
    return sums.groupBy("slice").applyInArrow(finish, "doc_id long, n_tokens long, difference double")


def _row(schema: pa.Schema, **values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([values.get(f.name)], f.type) for f in schema], schema=schema)
