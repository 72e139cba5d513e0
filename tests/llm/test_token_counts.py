"""Token counts against the library itself, on texts made up for these tests."""

import os

import pyarrow as pa
import pytest

from stackpulse.llm import token_counts

TEXTS = [
    None, "", " ", "  ", "\n \t", "a", " a  b ", "one two  three", "naïve café 東京 🙂 \x00 x", "</s> <s> <unk> a", "▁a ▁ b▁ c",
    "word " * 30_000, "x" * 50_000, "tail " + " " * 5_000 + "end ", "pi 3.14159 " * 9_000 + " ",
]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.mark.parametrize("size", [1, 7, 1000, token_counts.BATCH_BYTES])
def test_parts_add_up_to_the_whole_text(model, size):
    counter = token_counts.TokenCounter(model)
    texts = [(t or "")[: 3000 if size < 1000 else None] for t in TEXTS]
    assert counter(pa.array(texts), size).tolist() == [len(counter.processor.encode(t)) for t in texts]


def test_batches_hold_about_equal_bytes(model):
    counter = token_counts.TokenCounter(model)
    sizes = [sum(len(p.encode()) for p in batch) for _, batch in counter.batches(pa.array(["some words here"] * 999 + ["long text " * 9_000]), 1000)]
    assert max(sizes) < 2100 and min(sizes[:-1]) > 900


def test_counts_of_a_table(spark, model):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(None, "a b", "", 0), (3, "other text", "", 0), (3, "other text", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, n_bytes int")
    processor = token_counts.token_counter(model).processor
    expected = [(i, len((t or "").encode()), len(processor.encode(t or ""))) for i, t, *_ in rows]
    found = token_counts.count_tokens(docs, model, 2).collect()
    assert sorted(map(str, found)) == sorted(str(type(found[0])(doc_id=i, n_bytes=b, n_tokens=n, over_limit=n > 2)) for i, b, n in expected)
    assert token_counts.count_tokens(docs.limit(0), model, 2).count() == 0
