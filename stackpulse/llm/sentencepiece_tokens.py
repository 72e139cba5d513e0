"""SentencePiece models run by the ``tokenizers`` library.

The model file (a protobuf) is parsed here and rebuilt piece by piece: the character map
and white-space rules become a normaliser, the word marker U+2581 replaces spaces, and the
pieces with their scores become a unigram model, or ranked merges for a BPE model, with
byte fallback for unknown characters. Texts are encoded in multithreaded batches, and
every distinct chunk is checked against the ``sentencepiece`` library itself.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stackpulse.llm.chunks import ChunkEncoder, joined_ids
from stackpulse.llm.corpus import id_and_text, slices

MARK = "▁"
# Model types and piece types as numbered in the model file.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@dataclass
class Model:
    """What a SentencePiece model file says about encoding."""

    pieces: list[tuple[str, float, int]]  # text, score, type; the place is the id
    kind: int = UNIGRAM
    byte_fallback: bool = False
    char_map: bytes = b""
    dummy_prefix: bool = True
    remove_extra_spaces: bool = True
    escape_spaces: bool = True

    @property
    def unknown_id(self) -> int:
        return next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)

    @property
    def words_part(self) -> bool:
        """Whether no piece reaches over the start of a word, so words can be encoded apart."""
        return not any(re.search(f"[^{MARK}]{MARK}", p) for p, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED))


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbered fields of a protobuf message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value, shift, at = value | (byte & 127) << shift, shift + 7, at + 1
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        tag, at = number(at)
        if tag & 7 == 0:
            value, at = number(at)
        else:
            size = {1: 8, 5: 4}.get(tag & 7)
            if size is None:
                size, at = number(at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


def parse_model(data: bytes) -> Model:
    """Read a SentencePiece model file's content."""
    model = Model([])
    for field, value in _fields(data):
        if field == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif field == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif field == 3:
            rules = dict(_fields(value))
            model.char_map = rules.get(2, b"")
            model.dummy_prefix, model.remove_extra_spaces, model.escape_spaces = (bool(rules.get(i, 1)) for i in (3, 4, 5))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models can be rebuilt")
    return model


def merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score of the result first."""
    known = {text for text, _, kind in pieces if kind in (NORMAL, USER_DEFINED)}
    ranked = sorted((p for p in pieces if p[2] == NORMAL and len(p[0]) > 1), key=lambda p: -p[1])
    return [
        (text[:i], text[i:]) for text, _, _ in ranked for i in range(1, len(text)) if text[:i] in known and text[i:] in known
    ]


def build_tokenizer(model: Model):
    """A ``tokenizers.Tokenizer`` that encodes and decodes as the model does."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    unknown = model.pieces[model.unknown_id][0]
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], model.unknown_id, model.byte_fallback)
    else:
        vocab = {p: i for i, (p, _, _) in enumerate(model.pieces)}
        core = models.BPE(vocab, merges(model.pieces), unk_token=unknown, fuse_unk=True, byte_fallback=model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.char_map)] if model.char_map else []
    if model.remove_extra_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    space = MARK if model.escape_spaces else " "
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(space))
    steps.append(normalizers.Replace(" ", space))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if model.words_part and model.escape_spaces:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    tokenizer.add_tokens([AddedToken(p, normalized=True) for p, _, kind in model.pieces if kind == USER_DEFINED])
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(space, " "), decoders.ByteFallback(), decoders.Fuse()]
        + [decoders.Strip(" ", 1, 0)] * model.dummy_prefix
    )
    return tokenizer


class CheckedEncoder:
    """Encode texts with the rebuilt tokenizer and hold each new chunk against the
    ``sentencepiece`` library. Differences are reported; the ids stay the tokenizer's."""

    def __init__(self, model_data: bytes, threads: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        from sentencepiece import SentencePieceProcessor

        model = parse_model(model_data)
        self.threads = threads
        self.tokenizer = build_tokenizer(model)
        self.reference = SentencePieceProcessor(model_proto=model_data)
        self.differing: set[str] = set()
        self.lossy: set[str] = set()
        apart = model.words_part and model.dummy_prefix and model.escape_spaces and not model.remove_extra_spaces
        self.encode = ChunkEncoder(self._encode, "", bool) if apart and not model.char_map else self._encode

    def _encode(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        expected = self.reference.encode(texts, num_threads=self.threads)
        self.differing.update(t for t, own, other in zip(texts, ids, expected) if own != other)
        self.lossy.update(t for t, back in zip(texts, self.tokenizer.decode_batch(ids, skip_special_tokens=False)) if t != back)
        return joined_ids(ids)

    def __call__(self, texts: list[str]) -> tuple[list[bytes], list[bool], list[bool]]:
        """Ids of each text, whether both libraries agree, and whether decoding gives it back."""
        ids = self.encode(texts)
        return ids, [self._free_of(self.differing, t) for t in texts], [self._free_of(self.lossy, t) for t in texts]

    @staticmethod
    def _free_of(chunks: set[str], text: str) -> bool:
        return not chunks or text not in chunks and chunks.isdisjoint(text.split(" "))


@lru_cache(maxsize=1)
def checked_encoder(model_data: bytes, threads: int) -> CheckedEncoder:
    """The encoder that a Python worker keeps between tasks, with the words it has learned."""
    return CheckedEncoder(model_data, threads)


def encode(docs: DataFrame, model_data: bytes, threads: int = 2) -> DataFrame:
    """Piece ids of every document's whole text.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (array of int), ``parity`` (``sentencepiece``
    gives the same ids as the rebuilt tokenizer, whose ids these are) and ``round_trip`` (decoding the ids gives the text back). A null text
    counts as empty and has no ids. Repeated rows each keep their row.
    ``threads`` is the number of threads a task encodes with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = checked_encoder(model_data, threads)
        for doc_ids, texts in slices(batches):
            ids, parity, round_trip = encoder(texts)
            sizes = np.array([len(i) // 4 for i in ids], dtype=np.int32)
            values = np.frombuffer(b"".join(ids), dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(values))
            columns = [pa.array(doc_ids, pa.int64()), pa.array(sizes), lists, pa.array(parity), pa.array(round_trip)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "parity", "round_trip"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens int, ids array<int>, parity boolean, round_trip boolean")


def decode(tokens: DataFrame, model_data: bytes) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_tokenizer(parse_model(model_data))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [i or [] for i in part.column(1).to_pylist()]
                texts = tokenizer.decode_batch(ids, skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select(tokens["doc_id"].cast("long"), tokens["ids"].cast("array<int>")).mapInArrow(run, "doc_id long, text string")
