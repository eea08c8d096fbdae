"""Ids and texts against the SentencePiece library, for a byte-pair and a unigram model."""

from __future__ import annotations

import os

import pytest
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from permitflow.llm import sentence_pieces as sp
from permitflow.sources.tables import table_path
from tests.llm.conftest import ODD_TEXTS

TRICKY = ["▁a ▁ b", "x▁y  z", "<s> hi </s>", " lead and trail  ", "tab\tnew\nline"]


def unigram_model(collapse: bool) -> bytes:
    """A small model written by hand for this test."""
    proto = ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.remove_extra_whitespaces = collapse
    kinds = proto.SentencePiece
    for piece, kind in [("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)]:
        proto.pieces.add(piece=piece, score=0, type=kind)
    for byte in range(256):
        proto.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=kinds.BYTE)
    for piece, score in [("▁", -2.5), ("▁lo", -3), ("▁long", -4.1), ("ng", -3.3), ("n", -4), ("g", -4.2), ("w", -4),
                         ("o", -3.6), ("two", -6), ("t", -4.4), ("▁t", -3.9), ("e", -3.5), ("one", -5.5), ("l", -5)]:
        proto.pieces.add(piece=piece, score=score, type=kinds.NORMAL)
    return proto.SerializeToString()


def models() -> list:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return [file.read(), unigram_model(False), unigram_model(True)]


@pytest.mark.parametrize("number", range(3))
def test_ids_and_texts_match_the_library(number):
    pieces = sp.SentencePieces(models()[number])
    for text in TRICKY + [text or "" for text in ODD_TEXTS if len(text or "") < 50_000]:
        (ids,), agrees = pieces.encode([text])
        assert ids.tolist() == pieces.reference.encode(text), text
        assert pieces.decode(ids) == pieces.reference.decode(ids.tolist()), text
        assert agrees == [True]


def test_differences_show_however_late():
    pieces = sp.SentencePieces(models()[0])
    pieces.encode([" ".join(f"w{i}" for i in range(60_000))])
    right = pieces.encoder.tokenizer

    class WrongOnPurpose:
        def encode_batch_fast(self, texts, **options):
            return right.encode_batch_fast([text.replace("late", "soon") for text in texts], **options)

    pieces.encoder.tokenizer = WrongOnPurpose()
    assert pieces.encode(["early", "too late"])[1] == pieces.encode(["early", "too late"])[1] == [True, False]
    pieces.normalise = lambda text: "▁" + text.replace(" ", "▁▁")
    assert pieces.encode(["early", "too early"])[1] == [True, False]


def test_all_documents(spark, corpus):
    texts = {r.doc_id: r.text for r in spark.read.parquet(table_path(corpus, "documents")).collect()}
    reference = sp.SentencePieces(models()[0]).reference
    rows = sp.document_pieces(spark, corpus).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == reference.encode(texts[row.doc_id]) and row.n_ids == len(row.ids)
        assert row.agrees and row.round_trip
