"""Token stores, compressed offsets and SentencePiece models: exact round trips."""

import os
import random
import struct
import tempfile
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlake.llm import piece_model, token_store
from ledgerlake.llm.elias_fano import EliasFano

TEXTS = ["Hello  world", None, "", " a\n b", "it's 5 o'clock é 中 😀", "word " * 3000, "tab\tand\n\nlines", "▁ mark", "<s> </s> <|endoftext|>", "x<|endoftext|>y <|endoftext|> z"]


def file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("n,top", [(1, 0), (1, 9), (50, 50), (300, 10**9), (200, 3)])
def test_elias_fano_round_trip(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top + 1, n))
    coded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert coded.values().tolist() == values.tolist() == [coded.select(i) for i in range(n)]


def test_elias_fano_is_small_and_rejects_unsorted_values():
    assert len(EliasFano.encode(np.arange(0, 10**6, 1000)).to_bytes()) < 1000 * 12 / 8 + 40
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))


def test_token_store_holds_what_the_tokenizer_gives(spark):
    tokenizer = Tokenizer.from_file(str(file("byte_bpe_50k.json")))
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(4)
    path = tempfile.mkdtemp() + "/store"
    token_store.write_store(docs, path, file("byte_bpe_50k.json").read_text(), end_id=2)
    found = {r["doc_id"]: r for r in token_store.read_store(spark, path).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i * 3]["start"], np.frombuffer(found[i * 3]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = {r["doc_id"]: r for r in token_store.read_documents(spark, path, [0, 15, 18, 999]).collect()}
    assert some == {i: found[i] for i in (0, 15, 18)}


def test_encoder_goes_on_with_its_most_used_words(monkeypatch):
    """Made-up words: when too many are remembered, those in use are not encoded again."""
    monkeypatch.setattr(token_store, "REMEMBERED_WORDS", 40)
    tokenizer = Tokenizer.from_file(str(file("byte_bpe_50k.json")))
    encoder, learnt = token_store.WordwiseEncoder(tokenizer), []
    new_words = encoder._new_words
    monkeypatch.setattr(encoder, "_new_words", lambda words: learnt.extend(words) or new_words(words))
    for i in range(20):
        texts = [f"the common Größe, of\nlines. x{i}{k} it's {'ab' * k}q{i}. common" for k in range(9)]
        assert [ids.tolist() for ids in encoder.encode(texts)] == [tokenizer.encode(t).ids for t in texts]
    assert learnt.count("common") == learnt.count("Größe,") == learnt.count("of\nlines.") == 1
    assert len(encoder._words) < 80


def test_pieces_equal_sentencepiece_and_decode_to_the_text(spark):
    data = file("piece_bpe_32k.model").read_bytes()
    reference = sentencepiece.SentencePieceProcessor(model_proto=data)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = piece_model.encode_pieces(docs, data)
    texts = {r["doc_id"]: r["text"] for r in piece_model.decode_pieces(encoded, data).collect()}
    for row in encoded.collect():
        text = TEXTS[row["doc_id"]]
        assert row["ids"] == reference.encode(text or "")
        assert row["lossless"] == (texts[row["doc_id"]] == text)
    assert texts[4] == TEXTS[4]


def test_unigram_model_is_rebuilt_from_its_file():
    """A small unigram model, written field by field, encodes as sentencepiece does."""
    pieces = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("a", -2.0, 1), ("b", -2.5, 1), ("ab", -2.8, 1), ("▁ab", -3.1, 1), ("ba", -3.3, 1)]
    part = lambda number, data: bytes([number << 3 | 2, len(data)]) + data
    coded = b"".join(part(1, part(1, p.encode()) + b"\x15" + struct.pack("<f", s) + bytes([24, k])) for p, s, k in pieces)
    data = coded + part(2, bytes([24, 1])) + part(3, bytes([24, 1, 32, 1, 40, 1]))
    model, reference = piece_model.PieceModel.parse(data).tokenizer(), sentencepiece.SentencePieceProcessor(model_proto=data)
    draw = random.Random(3)
    for _ in range(200):
        text = "".join(draw.choice("ab ") for _ in range(draw.randint(0, 12)))
        assert model.encode(text, add_special_tokens=False).ids == reference.encode(text)
