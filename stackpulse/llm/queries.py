"""Corpus reports: each takes a session and the folder that holds the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackpulse.llm import bit_plane_clusters, domain_scores, host_rules, line_quality, merkle, mixing, secrets
from stackpulse.llm import sentencepiece_tokens, simhash, source_terms, token_counts, token_files, warc
from stackpulse.llm.corpus import table
from stackpulse.session import fresh_dir


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, fingerprint, component_id``."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, checked for parity and round trip."""
    return sentencepiece_tokens.encode(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprint of every document, of an edited version, and how alike they are."""
    return merkle.edit_sensitivity(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, with sources
    weighted 5, 2, 1 in turn and no source taken more than twice."""
    taken = mixing.copies(table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return taken.select("doc_id", "size", "source_size", "target", "taken", "copies")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans, ``kind:start:end``."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    return found.selectExpr(
        "doc_id",
        *[f"cast(size({secrets.of_kinds([kind])}) as bigint) as n_{kind}" for kind in kinds],
        f"sha2({secrets.span_list(secrets.of_kinds(kinds))}, 256) as base_sha256",
        f"{secrets.span_list('spans')} as spans",
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary files and read their index back:
    ``doc_id, start, n_tokens, ids_crc32``."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json").decode(), end_id=0)
    return token_files.read_tokens(spark, path)


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether rules on it and its source keep it."""
    return host_rules.judge(table(spark, folder, "documents"))


#: Labelled documents whose id has this CRC-32 remainder are held out of training.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
#: Documents that score at least this are good.
LEAST_QUALITY = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = line_quality.fit(docs, labels.where(f"not ({HELD_OUT})"))
    scored = line_quality.score(docs, model)
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def domain_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer every document is to the other documents labelled good than to all."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    good = labels.where("quality = 1").selectExpr("doc_id as good_id").distinct()
    # Sent to every task up to 16 MB of ids, else joined by shuffling.
    few = good.count() <= 2_000_000
    good = F.broadcast(good) if few else good
    marked = docs.join(good, docs["doc_id"] == good["good_id"], "left").selectExpr("doc_id", "text", "good_id is not null as target")
    # Shuffled rows could come in another order when a lost task is repeated.
    marked = marked if few else marked.checkpoint()
    return domain_scores.score(marked, domain_scores.fit(marked))


#: The pages table doesn't say when a page was fetched.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def archive_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain text of every fetched page, as records linked to its response."""
    records = warc.derivatives(warc.responses(table(spark, folder, "pages"), UNKNOWN_DATE))
    named = "map_from_entries(transform(headers, h -> struct(h.name, h.value)))"
    return records.selectExpr("type", f"{named} as header", "cast(block as string) as content").selectExpr(
        "header['WARC-Record-ID'] as record_id",
        "header['WARC-Refers-To'] as refers_to",
        "header['WARC-Target-URI'] as url",
        "type",
        "header['WARC-Block-Digest'] as digest",
        "content",
    )


#: Tokens that a training sequence has room for.
SEQUENCE_TOKENS = 4096


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one sequence."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), SEQUENCE_TOKENS)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and which terms each one overuses."""
    return source_terms.divergence(table(spark, folder, "documents"), least_docs=30, most=50)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of 40 centroids of every embedding, after five rounds of exact k-means."""
    return bit_plane_clusters.cluster(table(spark, folder, "embeddings"), k=40, rounds=5, scale=256, seed=2)
