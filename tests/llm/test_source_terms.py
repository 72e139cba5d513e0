"""Source divergence against a plain computation of every term, on texts made up here."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from stackpulse.llm import source_terms

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, value string"


def made_up_rows():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdeÉ東x" for b in "klmnopé"]
    rows = []
    for i in range(300):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "Z", None])
        text = " ".join(rng.choices(words[: 20 if source == "s1" else None], k=rng.randint(1, 40)))
        rows.append((i, text.upper() if i % 9 == 0 and "é" not in text.lower() else text, lang, source, "x", 1, "y"))
    rows += [rows[3], rows[3], (900, None, "en", "s1", None, None, None), (None, "ak-al_am\x7f1é", "en", "s2", None, None, None)]
    rows += [(901, "", "xx", "alone", None, None, None), (902, "once", "yy", "s1", None, None, None), (903, "twice", "yy", "s2", None, None, None)]
    return rows + [(904, "ak " * 200_000, "en", "s2", None, None, None)]


def plain_divergence(rows, least_docs, most):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups, n_docs = {}, {}
    for _, text, lang, source, *_ in rows:
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))
        groups.setdefault((lang or "", source or ""), Counter()).update(found)
        n_docs.setdefault(lang or "", Counter()).update(set(found))
    out = []
    for lang, docs in n_docs.items():
        kept = [t for t, n in docs.items() if n >= least_docs]
        sources = {s: counts for (l, s), counts in groups.items() if l == lang}

        def frequencies(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, own = frequencies(sum(sources.values(), Counter())), {s: frequencies(c) for s, c in sources.items()}
        for source, p in own.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), s) for s, q in own.items() if s != source]
            over = [(p[t] - whole[t], t) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", over)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, source, part, item, value, r) for r, (value, item) in enumerate(found, 1) if part == "pair" or r <= most]
    return out


@pytest.mark.parametrize("least_docs, most, cells", [(30, 50, 1 << 20), (25, 4, 7), (2, 1, 100)])
def test_divergence_equals_plain_computation(spark, monkeypatch, least_docs, most, cells):
    monkeypatch.setattr(source_terms, "BLOCK_CELLS", cells)
    monkeypatch.setattr(source_terms, "HELD_TERMS", 50)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = source_terms.divergence(docs, least_docs, most).collect()
    assert sorted(map(tuple, found)) == sorted(plain_divergence(rows, least_docs, most))


def test_no_documents(spark):
    assert source_terms.divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_frequencies_of_huge_counts_are_exact(spark):
    counts = [(4 * 10**12 + i, 9 * 10**15 + 7, 10**9 + i) for i in range(5)]
    rows = spark.createDataFrame(counts, "count long, total long, n_terms long")
    found = rows.select(source_terms.frequency(*map(rows.__getitem__, rows.columns))).collect()
    assert [r[0] for r in found] == [1 + 10**9 * (c + 5) // (n + 5 * v) for c, n, v in counts]
