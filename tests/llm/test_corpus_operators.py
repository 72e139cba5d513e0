"""Corpus operators against brute force on small rows made up for these tests: nulls,
empty texts, ties, repeated rows and columns whose names clash with results."""

import gzip
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from difflib import SequenceMatcher

import numpy as np
import pytest
import xxhash

from stackpulse.llm import domain_scores, host_rules, merkle, mixing, secrets, simhash, token_files, warc
from stackpulse.llm import line_quality, sentencepiece_tokens
from stackpulse.llm.components import connected_components
from stackpulse.llm.elias_fano import EliasFano
from stackpulse.llm.trigrams import query

WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(random.Random(1).choices(WORDS, k=300))
SCHEMA = "doc_id long, text string, source string, n_chars int, fingerprint string, spans string, text_key string"


def made_up_rows():
    """Texts with near and exact copies; the credentials are invented."""
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 200))) for _ in range(30)]
    texts += [BASE, BASE, BASE + " end", BASE.replace("w1 ", "w2 ", 1), None, "", " \n\t ", "one", "a b c\na b c\n\nx"]
    texts += ['my "password": "hunter22x" and token=ab token=token:abcdefg', "AKIA" + "B7" * 9 + " " + "deadbeef" * 4 + " é secret = " + "f" * 30]
    texts += [" ".join(["again and again we say"] * 40), "# $ % & " * 30, "long " * 60_000]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, BASE, "s1", None, None, None, None), (5, "other text for an id met before", "s2", 1, "", "", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    words = [w.lower() for w in words]
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicate_groups_equal_all_pairs(docs):
    rows = made_up_rows()
    prints = [plain_simhash(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    ids = defaultdict(list)
    for g, r in zip(group, rows):
        ids[g] += [r[0]] if r[0] is not None else []
    expected = Counter((r[0], f"{p:016x}", min(ids[g], default=None)) for r, p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert Counter(map(tuple, found)) == expected
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


@pytest.mark.parametrize("cuts", [5, 7])
def test_links_join_everything_within_the_radius(spark, monkeypatch, cuts):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 50)  # so that buckets are split
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(150)}
    for value in list(values)[:60]:
        values |= {value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(8)}
    values |= {(123 << 40) | rng.getrandbits(12) for _ in range(400)}
    values = sorted(values)
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "simhash long")
    found = {r.node % (1 << 64): r.component for r in connected_components(simhash.links(prints, 4, cuts)).collect()}
    array, root = np.array(values, dtype=np.uint64), np.arange(len(values))
    for i, v in enumerate(array):
        near = root[np.flatnonzero(np.bitwise_count(array ^ v) <= 4)]
        root[np.isin(root, near)] = near.min()
    names = [found.get(v, v - (1 << 64) if v >> 63 else v) for v in values]
    assert len(set(zip(names, root))) == len(set(names)) == len(set(root))


def test_merkle_trees_tell_edits_apart(docs):
    paragraphs = [f"paragraph {i} says something of its own" for i in range(60)]
    a, b = merkle.tree("\n".join(paragraphs)), merkle.tree("\n".join(paragraphs[:30] + ["new text here"] + paragraphs[31:]))
    assert merkle.edited_paragraphs(a, b) == ([30], [30])
    assert a.root != b.root and a.root == merkle.tree(a.text).root and 0.9 < merkle.likeness(a, b) < 1
    rows = sorted(((r[0], r[1] or "") for r in made_up_rows() if r[0] not in (3, 5, None)), key=lambda r: -r[0])
    some = docs.where("doc_id not in (3, 5)")
    found = {r.doc_id: r for r in merkle.edit_sensitivity(some).collect()}
    for i, (doc_id, text) in enumerate(rows):
        edited = merkle.spliced(text, rows[(i + 1) % len(rows)][1])
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id].edited_fingerprint == merkle.tree(edited).root
    assert merkle.edit_sensitivity(docs).count() == len(made_up_rows())


def test_likeness_is_the_share_in_common():
    long, rng = " ".join(random.Random(2).choices(WORDS, k=200)), random.Random(8)
    for place in (0, 400, len(long)):
        assert merkle.likeness(merkle.tree(long), merkle.tree(long[:place] + " inserted " + long[place:])) > 0.95
    assert merkle.likeness(merkle.tree("a text of forty-three characters or thereby"), merkle.tree("a text of forty-three characters or the")) > 0.8
    for _ in range(40):  # against the longest matching blocks of both texts
        a = [" ".join(rng.choices(WORDS, k=rng.randint(5, 60))) for _ in range(rng.randint(1, 6))]
        b = [p if rng.random() < 0.5 else p[rng.randint(0, len(p)) :] + " new words " * rng.randint(0, 3) for p in a]
        a, b = "\n".join(a), "\n".join(b)
        blocks = [m.size for m in SequenceMatcher(None, a, b, False).get_matching_blocks()]
        # Up to a window is lost at the start of each block, and short blocks are chance.
        least, most = (2 * sum(max(0, n - lost) for n in blocks) / (len(a) + len(b)) for lost in (merkle.WINDOW + 4, 0))
        assert least - 0.02 <= merkle.likeness(merkle.tree(a), merkle.tree(b)) <= most + 0.02
    odd = ["", "\n", "\n\n", "a", "a\n", "aaaa" * 99, "aaaa" * 50, "é", "東京" * 9]
    trees = [merkle.tree(t) for t in odd]
    assert all((merkle.likeness(a, b) == 1) == (s == t) and 0 <= merkle.likeness(a, b) <= 1 for s, a in zip(odd, trees) for t, b in zip(odd, trees))


def test_mix_meets_targets(docs):
    rows = mixing.copies(docs).collect()
    assert len(rows) == len(made_up_rows()) and all(0 <= r.copies <= 2 for r in rows)
    totals = {(r.source_size, r.target) for r in rows}
    assert sum(t for _, t in totals) == pytest.approx(1.5 * sum(s for s, _ in totals))
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.copies(docs.repartition(5)).collect()))
    assert mixing.mix(docs).count() == sum(r.copies for r in rows) and mixing.mix(docs).columns == docs.columns


def test_mix_plan_stays_small(spark, docs):
    spark.conf.set("spark.sql.debug.maxToStringFields", "9999")
    try:  # with a column for each of 64 rulers it had over 110,000 characters
        assert len(mixing.copies(docs)._jdf.queryExecution().optimizedPlan().toString()) < 60_000
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * int(rng.lognormvariate(5, 1)), f"s{i % 8}") for i in range(400)]  # 50 documents each
    found = mixing.copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [r.size for r in sorted(found)] == [len(t) // 2 for _, t, _ in rows]
    # Targets by hand: sources that are full leave their rest to the others.
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text) // 2
    weight, full, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}, {}, 1.5 * sum(sizes.values())
    while over := [s for s in sizes if s not in full and left * weight[s] / sum(w for t, w in weight.items() if t not in full) > 2 * sizes[s]]:
        full |= {s: 2 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(full.values())
    level = left / sum(w for s, w in weight.items() if s not in full)
    taken, source_of = Counter(), {i: s for i, _, s in rows}
    for r in found:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(full.get(source, level * weight[source]))
        assert 0 <= r.taken <= 2 * r.size
    for source in sizes:
        assert taken[source] == pytest.approx(full.get(source, level * weight[source]), rel=0.03)


def secret_spans(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_are_found_and_masked(docs):
    expected = Counter((r[0], str(secret_spans(r[1] or ""))) for r in made_up_rows())
    found = secrets.find_secrets(docs, secrets.BASE_RULES).collect()
    assert Counter((r.doc_id, str([(s.start, s.place, s.end) for s in r.spans])) for r in found) == expected
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("text like '%hunter22x%' or text like '%deadbeef%'").count() == 0


def test_many_secrets_take_time_in_proportion(spark):
    # Invented credentials: 1.3 MB of them, with characters beyond the basic plane between.
    text = "".join(f"token=abc{i:06d} \U0001f600 {'ab' * (12 + i % 2)} x" for i in range(25_000))
    docs = spark.createDataFrame([(1, text), (2, "secret: " + "0f" * 12 + " end")], "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: r for r in secrets.find_secrets(docs, secrets.BASE_RULES).collect()}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert time.monotonic() - start < 40
    assert [(s.start, s.place, s.end) for s in found[1].spans] == secret_spans(text)
    assert masked == {1: "[SECRET] \U0001f600 [SECRET] x" * 25_000, 2: "[SECRET] end"}


def test_trigram_queries():
    assert query("AKIA[A-Z]+") == {frozenset(["aki", "kia"])}
    assert query("(abcd|xyz)?[0-9]+") == {frozenset()}
    assert query("(abcd|xyz)[0-9]+") == {frozenset(["abc", "bcd"]), frozenset(["xyz"])}


def test_host_rules_count_as_stated(docs):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    found = host_rules.judge(docs).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((r[0], *counts(r[1] or "")) for r in made_up_rows())
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)


def test_a_bad_host_loses_its_documents(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, "# $ % " * 20 if i % 10 else good, "bad") for i in range(200)]
    rows += [(1000 + i, good, f"host{i % 20}") for i in range(2000)] + [(9000, "# $ % " * 20, "tiny"), (9001, good, "tiny")]
    verdicts = {r.doc_id: r for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not verdicts[0].kept and verdicts[0].host_failed
    assert all(verdicts[1000 + i].kept for i in range(2000))


def test_hosts_decide_on_soft_rules(spark):
    good = " ".join(f"word{i}" for i in range(40))
    noisy = good + "".join(f" {i}###" for i in range(20))  # breaks the rule on symbols only
    share = {"calm": 2, "usual": 10, "noisy": 40, "few": 50}  # percent of noisy documents
    size = {"calm": 400, "usual": 300, "noisy": 200, "few": 2}
    rows = [(i, noisy if 100 * i < share[host] * n else good, host) for host, n in size.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Shrunk rates by the method of moments, written out.
    n = np.array([size[h] for h in share], float)
    x = np.array([sum(t == noisy for _, t, host in rows if host == h) for h in share], float)
    mean = x.sum() / n.sum()
    noise = mean * (1 - mean)
    between = ((n * (x / n - mean) ** 2).sum() - (len(n) - 1) * noise) / (n.sum() - (n**2).sum() / n.sum())
    weight = max(noise / between - 1, 0)
    failures = docs.selectExpr("source as host", "text like '%#%' as symbols")
    found = {r.host: r for r in host_rules.host_rates(failures, ["symbols"]).collect()}
    assert [found[h].symbols_rate for h in share] == pytest.approx((x + weight * mean) / (n + weight))
    kept = {(r.host, r.n_symbols > 0): r.kept for r in host_rules.judge(docs).collect()}
    strict = {h for h in share if found[h].symbols_rate > mean}
    assert "noisy" in strict and not strict & {"calm", "usual"}
    assert kept == {(h, symbols): not (symbols and h in strict) for h in share for symbols in (True, False)}


def test_elias_fano_selects_every_value():
    for values in ([], [0], [0, 0, 5], np.cumsum(np.random.default_rng(1).integers(0, 900, 3000))):
        coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, dtype=np.int64)).to_bytes())
        assert coded.values().tolist() == list(values) == [coded[i] for i in range(len(values))]


def tokenizer(name, mode="rb"):
    return open(os.path.join(os.environ["TOKENIZER_DIR"], name), mode).read()


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    data = tokenizer("byte_bpe_50k.json", "r")
    token_files.write_tokens(docs, str(tmp_path / "ids"), data, end_id=0, shard_ids=500)
    found = token_files.read_tokens(spark, str(tmp_path / "ids")).collect()
    encode = Tokenizer.from_str(data).encode
    expected = [(r[0], np.array(encode(r[1] or "", add_special_tokens=False).ids + [0], "<u4")) for r in made_up_rows()]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((i, len(x), zlib.crc32(x)) for i, x in expected)
    found.sort(key=lambda r: r.start)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)


def test_words_and_texts_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    data = tokenizer("byte_bpe_50k.json", "r")
    letters = "".join(chr(c) for c in range(0x250) if chr(c).isalpha())
    texts = [letters, *letters, "Hello, world. Été; naïve?! \u0250x don't we're x's. a.b ,c 1,2 ½a aª", "éa" * 40, " a  b\n c ", "<|endoftext|> a", ""]
    texts += [" ".join(f" {c}a{c}, ł{c}." for c in letters)]
    texts += ["a\n\nb c\n d", "x\ny. 5\n6, (7)\n", "it's 'tis ''s (a's) [b]{c}~`^_|\\ \x7f \r\n a\tb", "one  two", "<|endoftext|>", "x a<|endoftext|>b", " lead", "trail "]
    ids = [np.array(Tokenizer.from_str(data).encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    encode = token_files.text_encoder(data)
    assert encode(texts) == ids == encode(texts[::-1])[::-1]
    forgetful = token_files.WordEncoder(Tokenizer.from_str(data), ["<|endoftext|>"], keep=5)
    assert [forgetful([t])[0] for t in texts] == ids


def test_shards_keep_any_document_ids():
    for doc_ids, without_id in (([0, 0, -(2**63), -5, 3, 3, 2**63 - 1], 2), ([0], 1), ([10**12, 10**12 + 1], 0)):
        ends = EliasFano.encode(np.arange(1, len(doc_ids) + 1))
        shard = token_files.Shard((3, 4), np.array(doc_ids), without_id, ends, np.arange(len(doc_ids), dtype="<u2"))
        back = token_files.Shard.from_bytes(shard.to_bytes() + b"\n")
        assert back.doc_ids[without_id:].tolist() == doc_ids[without_id:] and len(back.doc_ids) == len(doc_ids)
        assert back.without_id == without_id and back.document(0).tolist() == [0] and back.place == (3, 4)


def test_pieces_equal_sentencepiece(docs):
    from sentencepiece import SentencePieceProcessor

    data = tokenizer("piece_bpe_32k.model")
    rows = sentencepiece_tokens.encode(docs, data).cache()
    encode = SentencePieceProcessor(model_proto=data).encode
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows.collect()) == Counter((r[0], tuple(encode(r[1] or ""))) for r in made_up_rows())
    assert rows.where("not parity or not round_trip").count() == 0
    texts = Counter(map(tuple, sentencepiece_tokens.decode(rows, data).collect()))
    assert texts == Counter((r[0], r[1] or "") for r in made_up_rows())


def test_a_faulty_tokenizer_shows_in_ids_and_parity(monkeypatch):
    data = tokenizer("piece_bpe_32k.model")
    model = sentencepiece_tokens.parse_model(data)
    model.dummy_prefix = False  # a fault made up for this test
    faulty = sentencepiece_tokens.build_tokenizer(model)
    monkeypatch.setattr(sentencepiece_tokens, "build_tokenizer", lambda _: faulty)
    ids, parity, _ = sentencepiece_tokens.CheckedEncoder(data, 1)(["hello"])
    assert np.frombuffer(ids[0], np.int32).tolist() == faulty.encode("hello", add_special_tokens=False).ids
    assert parity == [False]


def test_unigram_models_are_rebuilt():
    pieces = [("<unk>", 0.0, 2), ("▁a", -1.0, 1), ("b", -2.0, 1), ("▁ab", -2.5, 1), ("▁", -3.0, 1), ("a", -3.0, 1)]
    model = sentencepiece_tokens.Model(pieces)
    assert sentencepiece_tokens.build_tokenizer(model).encode("  ab  b ", add_special_tokens=False).ids == [3, 4, 2]


def test_line_model_learns_held_out_labels(spark, docs, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    texts, labels = read("documents"), read("labels").dropna()
    model = line_quality.fit(texts, labels.where("doc_id % 2 = 0"))
    rows = line_quality.score(texts, model).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.98
    assert all(0 <= r.score <= 1 for r in line_quality.score(docs, model).collect())
    unlabelled = line_quality.fit(docs, labels.where("false"))
    assert {r.score for r in line_quality.score(docs, unlabelled).collect()} == {0.5}


def test_domain_scores_equal_plain_bigram_models(spark):
    rows = [(1, "a b a c b", True), (2, "a b a b D e", False), (3, "", False), (4, None, None), (5, "a b q", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    found = {r.doc_id: r.difference for r in domain_scores.score(docs, domain_scores.fit(docs, prior=2.0)).collect()}
    texts, wanted = [(t or "").lower().split() for _, t, _ in rows], [bool(w) for *_, w in rows]
    shared = len({w for t in texts for w in t}) + 1

    def loss(text, chosen, prior, own):
        """By the counts of the chosen texts without those of ``own``."""
        words = Counter(w for t, c in zip(texts, chosen) if c for w in t)
        pairs = Counter(p for t, c in zip(texts, chosen) if c for p in zip(t, t[1:]))
        size, total = sum(words.values()), 0.0
        words.subtract(own)
        pairs.subtract(zip(own, own[1:]))
        for before, word in zip([None, *text], text):
            chance = (words[word] + 1) / (size + shared)
            total -= np.log(chance if before is None else (pairs[before, word] + prior * chance) / (words[before] + prior))
        return total

    size = sum(map(len, texts)) / sum(len(t) for t, w in zip(texts, wanted) if w)
    for (doc_id, *_), text, own in zip(rows, texts, wanted):
        target, background = loss(text, wanted, 2.0, text if own else []), loss(text, [True] * 5, 2.0 * size, text)
        assert found[doc_id] == pytest.approx((target - background) / max(len(text), 1))
    # Documents of another frame are new to the model, so nothing is left out for them.
    new = spark.createDataFrame([(7, "a b c zz")], "doc_id long, text string")
    text = "a b c zz".split()
    expected = (loss(text, wanted, 2.0, []) - loss(text, [True] * 5, 2.0 * size, [])) / 4
    assert domain_scores.score(new, domain_scores.fit(docs, prior=2.0)).first().difference == pytest.approx(expected)


def test_domain_scores_do_not_depend_on_membership(spark, data_root):
    """Good documents score alike whether the target has them or not."""
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    good = {r.doc_id for r in read("labels").where("quality = 1").collect()}
    inside = {i for i in good if zlib.crc32(str(i).encode()) % 2}
    marked = read("documents").selectExpr("doc_id", "text", f"doc_id in ({', '.join(map(str, inside))}) as target")
    for most in (500_000, 2_000):  # with all n-grams sent to the tasks, and few
        rows = domain_scores.score(marked, domain_scores.fit(marked, most)).where("n_tokens > 0").collect()
        known, new = (np.array([r.difference for r in rows if r.doc_id in ids]) for ids in (inside, good - inside))
        # The chance that one inside scores below one outside; its standard error is 0.03.
        assert abs(np.mean(known[:, None] < new) - 0.5) < 0.09


def test_rare_ngrams_count_in_domain_scores(spark, docs):
    marked = docs.selectExpr("doc_id", "text", "doc_id % 3 = 0 as target").cache()

    def scores(scored, most):
        found = domain_scores.score(scored, domain_scores.fit(marked, most))
        return sorted(map(repr, found.selectExpr("doc_id", "n_tokens", "round(difference, 9) + 0.0").collect()))

    # However few n-grams are common enough to be sent to every task, and for a frame of its own.
    for scored, fewer in ((marked, (300, 1)), (docs, (300,))):
        expected = scores(scored, 500_000)
        assert len(expected) == len(made_up_rows())
        for most in fewer:
            assert scores(scored, most) == expected


def test_web_archive_round_trip(spark, tmp_path):
    page = "<html><title>A &amp; B</title><script>x<y</script><p>Hé<b>llo</b></p><a href='/c'>C</a>"
    pages = spark.createDataFrame([("http://a.example/x", page), (None, None), ("http://b.example", "")], "url string, html string")
    sources = warc.responses(pages, "2026-01-01T00:00:00Z")
    records = sources.unionByName(warc.derivatives(sources))
    warc.write_warc(records, str(tmp_path / "warc"))
    back = warc.read_warc(spark, str(tmp_path / "warc")).collect()
    assert sorted(map(repr, back)) == sorted(map(repr, records.collect())) and len(back) == 9
    named = [(r.type, dict(map(tuple, r.headers)), bytes(r.block).decode()) for r in back]
    source = next(h for kind, h, _ in named if kind == "response" and h.get("WARC-Target-URI") == "http://a.example/x")
    linked = {kind: text for kind, h, text in named if h.get("WARC-Refers-To") == source["WARC-Record-ID"]}
    assert linked["conversion"] == "A & B\nHéllo\nC"
    assert f"source-digest: {source['WARC-Payload-Digest']}" in linked["metadata"] and "outlink: http://a.example/c" in linked["metadata"]


def test_pages_are_read_as_browsers_show_them():
    page = """<title>One
    &amp; two</title><A class=x HREF='/a?b>c'>first</A><a data-href="no" href = /d>x<br/>y</a>
    <a name=z>1 < 2</a><!-- <a href=hidden> --><title>late</title><p title="a>b">end<b"""
    seen = warc.read_page(page)
    assert (seen.title, seen.links) == ("One & two", ["/a?b>c", "/d"])
    assert seen.text == "One & two\nfirstx\ny 1 < 2\nlate\nend<b"
    assert warc.read_page("") == warc.Page(None, [], "") and warc.read_page("<title>x").title is None


@pytest.mark.parametrize("part", ["<a ", "<title>", "<a href=", "<a href='", '<p x="', "<!-", "<!--", "</", "<script", "</title", "<a href = ", "&lt"])
def test_broken_pages_take_no_longer(part):
    start = time.monotonic()
    for end in ("", ">"):
        warc.read_page(part * (1_000_000 // len(part)) + end)
    assert time.monotonic() - start < 10


def test_packed_bodies_are_read():
    page = "<p>Hé</p>".encode()
    gzipped, raw = gzip.compress(page), zlib.compress(page)[2:-4]
    chunked = b"".join(b"%x;n=1\r\n%b\r\n" % (len(c), c) for c in (gzipped[:7], gzipped[7:])) + b"0\r\n\r\n"
    cases = [("Content-Encoding: gzip", gzipped), ("content-encoding: deflate", zlib.compress(page)), ("Content-Encoding: deflate", raw)]
    cases += [("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked), ("Content-Encoding: gzip", page), ("Transfer-Encoding: chunked", page)]
    cases += [("Content-Encoding: gzip", gzip.compress(b"<p>H") + gzip.compress("é".encode()))]
    cases += [("Content-Encoding: gzip", b"\n\n" + page)]
    for head, body in cases:
        made = warc.derive([("WARC-Payload-Digest", "sha1:X")], f"HTTP/1.1 200 OK\r\n{head}\r\n\r\n".encode() + body)
        assert made[1][2].decode() == "Hé", head
        assert all(("WARC-Refers-To-Payload-Digest", "sha1:X") in headers for _, headers, _ in made)
    assert warc.derive([], b"HTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\n\x00\x01")[1][2] == b""


def test_record_headers_need_no_space():
    data = b"WARC/1.1\r\nWARC-Type:response\r\nContent-Length:3\r\n\r\nabc\r\n\r\n"
    assert list(warc.from_warc(data)) == [("response", [("WARC-Type", "response"), ("Content-Length", "3")], b"abc")]


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.where("false")
    for result in (simhash.near_duplicates, merkle.edit_sensitivity, mixing.copies, mixing.mix, secrets.find_secrets, host_rules.judge):
        assert result(none).count() == 0
