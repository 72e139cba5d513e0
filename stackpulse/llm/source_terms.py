"""How the sources of a language differ in their words.

Every source gives every term a smoothed relative frequency. A source is compared with its
whole language (which terms does it overuse?) and with each other source (how far apart are
they over all terms?).

Terms with the same count in a source and in its language differ by the same amount. So the
overused terms are ranked by *cells*: one row per pair of counts, with the number of terms
in it. Cells are ordered by their value, running totals of their sizes say which of them
reach the report, and only those are expanded into terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.llm.corpus import slices

#: Frequencies are whole numbers of this part of one.
UNIT = 1_000_000_000
#: Added to every count.
SMOOTHING = 5
#: Distinct terms that a task holds before it hands their counts on.
HELD_TERMS = 200_000
#: Bytes of a long text that are split into terms at a time.
TEXT_BYTES = 1 << 20
#: Numbers that a block of the comparison between sources may hold.
BLOCK_CELLS = 1 << 20

#: Terms consist of ASCII letters, made lower-case, and all non-ASCII characters. In UTF-8
#: these are the bytes from 128 on, so texts are split as bytes.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, a list for each stretch of it."""
    data = text.encode().translate(_TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + TEXT_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs``: occurrences, and documents with the term. Each
    language and source also has a row with the empty term and zeros. Null language,
    source or text read as empty."""
    names = ["lang", "source", "term", "n", "n_docs"]

    def rows(counts: dict, n_docs: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            keys = [""] + [term.decode() for term in found]
            columns = [[lang] * len(keys), [source] * len(keys), keys, [0, *found.values()], [0, *map(n_docs[lang, source].__getitem__, found)]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n_docs = defaultdict(Counter), defaultdict(Counter)
        for langs, sources, texts in slices(batches):
            for lang, source, text in zip(langs, sources, texts):
                own = set()
                for stretch in terms(text):
                    counts[lang, source].update(stretch)
                    own.update(stretch)
                n_docs[lang, source].update(own)
                counts[lang, source]  # a source without terms is listed too
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from rows(counts, n_docs)
                counts.clear(), n_docs.clear()
        yield from rows(counts, n_docs)

    texts = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = texts.mapInArrow(run, "lang string, source string, term string, n long, n_docs long")
    # Spread by term: the sums below by language and term then need no second shuffle.
    spread = partial.repartition("lang", "term")
    return spread.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def kept_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """Terms that at least ``least_docs`` documents of their language have, with their count
    in the source (``n``) and in the language (``lang_n``); and every empty term."""
    across = Window.partitionBy("lang", "term")
    totals = counts.select(
        "lang", "source", "term", "n", F.sum("n").over(across).alias("lang_n"), F.sum("n_docs").over(across).alias("lang_docs")
    )
    return totals.where((F.col("lang_docs") >= least_docs) | (F.col("term") == "")).drop("lang_docs")


def frequency(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(UNIT * (count + SMOOTHING) / (total + SMOOTHING * n_terms)), exactly."""
    above = F.lit(UNIT).cast("decimal(10,0)") * (count + F.lit(SMOOTHING)).cast("decimal(20,0)")
    return F.call_function("div", above, (total + SMOOTHING * n_terms).cast("decimal(20,0)")) + 1


def source_totals(kept: DataFrame) -> DataFrame:
    """One row per language and source: ``total`` and ``lang_total`` occurrences of kept
    terms, and the language's number of terms, ``n_terms``."""
    by_term = kept.groupBy("lang", "term").agg(F.max("lang_n").alias("lang_n"))
    by_lang = by_term.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count_if(F.col("term") != "").alias("n_terms"))
    return kept.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(by_lang, "lang")


def overused_terms(kept: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """``lang, source, item, value, rank``: the ``most`` terms that each source uses most
    above its language; equal values in UTF-8 order of the terms."""
    cells = kept.where("term != '' and n > 0").groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("size"))
    above = frequency(F.col("n"), F.col("total"), F.col("n_terms")) - frequency(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    valued = cells.join(totals, ["lang", "source"]).select("lang", "source", "n", "lang_n", "size", above.alias("value")).where("value > 0")
    merged = valued.groupBy("lang", "source", "value").agg(F.sum("size").alias("size"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Each value has a term at least, so values beyond the first ``most`` can't be reached.
    first = merged.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = first.withColumn("before", before).where(F.col("before") < most).select("lang", "source", "value", "before")
    found = kept.where("term != ''").join(valued.join(reached, ["lang", "source", "value"]).drop("size"), ["lang", "source", "n", "lang_n"])
    within = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    ranked = found.withColumn("within", within).where(F.col("within") <= most)
    return ranked.select("lang", "source", F.col("term").alias("item"), "value", (F.col("before") + F.col("within")).cast("int").alias("rank")).where(F.col("rank") <= most)


def source_distances(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, source, item, value, rank``: for every source, each other source of its
    language, farthest first.

    ``value`` adds up the difference of both frequencies over all kept terms. A task
    compares all sources over its own terms, block by block, and hands on one sum per pair of
    sources, however many terms and documents there are.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    absent = F.when(F.col("n_terms") > 0, frequency(F.lit(0), F.col("total"), F.col("n_terms")))
    numbered = totals.select("lang", "source", "total", "n_terms", place.alias("place"), absent.alias("absent"))
    # One row per language and source; the result has one per pair of them.
    listed = numbered.orderBy("lang", "place").collect()
    frequencies = {}
    for row in listed:
        frequencies.setdefault(row.lang, []).append(row.absent or 0)
    frequencies = {lang: np.array(values, dtype=np.int64) for lang, values in frequencies.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in set(langs):
                absent = frequencies[lang]
                found = batch.column(1).filter(pa.array(langs == lang))
                step = max(1, BLOCK_CELLS // len(absent))
                total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), dtype=np.int64))
                for at in range(0, len(found), step):
                    lists = found.slice(at, step)
                    places, values = lists.flatten().flatten()
                    block = np.tile(absent[:, None], len(lists))
                    block[places.to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths())] = values.to_numpy()
                    for a in range(len(absent) - 1):
                        total[a, a + 1 :] += np.abs(block[a + 1 :] - block[a]).sum(1)
        for lang, total in sums.items():
            for a in range(len(total) - 1):
                others = np.arange(a + 1, len(total))
                columns = [[lang] * len(others), np.full(len(others), a), others, total[a, a + 1 :]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["lang", "a", "b", "value"])

    shares = kept.where("term != ''").join(numbered, ["lang", "source"]).select(
        "lang", "term", F.struct(F.col("place").cast("long"), frequency(F.col("n"), F.col("total"), F.col("n_terms")).alias("share")).alias("entry")
    )
    by_term = shares.groupBy("lang", "term").agg(F.collect_list("entry").alias("entries")).select("lang", "entries")
    apart = by_term.mapInArrow(run, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    apart = apart.select("lang", both.alias("pair"), "value").select("lang", F.col("pair.a").alias("place"), F.col("pair.b").alias("other"), "value")
    names = numbered.select("lang", "source", "place")
    others = names.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = names.join(others, "lang").where("place != other").join(apart, ["lang", "place", "other"], "left")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    valued = pairs.select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))
    return valued.withColumn("rank", F.row_number().over(order))


def divergence(docs: DataFrame, least_docs: int = 30, most: int = 50) -> DataFrame:
    """Compare every source with its language and with the language's other sources.

    Returns ``lang, source, part, item, value, rank``. In part ``pair``, items are the
    other sources and values sums of differences over all terms (0 without any); in part
    ``term``, items are the ``most`` terms that the source overuses. ``value`` counts
    billionths. Only terms in at least ``least_docs`` documents of the language count.

    A null text, language or source reads as empty. Repeated rows count each time. No
    documents give no rows. Other columns of ``docs`` are not read.
    """
    kept = kept_terms(term_counts(docs), least_docs).checkpoint()
    totals = source_totals(kept)
    parts = {"pair": source_distances(kept, totals), "term": overused_terms(kept, totals, most)}
    pairs, overused = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pairs.unionByName(overused)
