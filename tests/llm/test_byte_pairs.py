"""Forced-boundary BPE against the tokenizers library, on texts that the tests make up."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import byte_pairs


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


PIECES = [*"ab'stmredlv  \n\t.,!#01é　\xa0漢字🙂\x1c\x85\x00\x0b́​", "<|endoftext|>", "'re", "'ll", "  ", "<|endof"]


def test_ids_and_texts_equal_the_library(tokenizer):
    draw = random.Random(5)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 30))) for _ in range(20_000)]
    library, own = Tokenizer.from_str(tokenizer), byte_pairs.PairEncoder(tokenizer)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    found = own.encode([t.encode() for t in texts])
    assert [x.tolist() for x in found] == expected
    assert [own.decode(x) for x in found] == texts


def test_no_token_goes_over_a_cut(tokenizer):
    own = byte_pairs.PairEncoder(tokenizer)
    text = b"The quick brown fox, it's said, jumps over 12 lazy dogs"
    ends = np.cumsum([len(own.decode(np.array([i]))) for i in own.encode([text])[0]])
    cuts = own.cuts(text)
    assert len(cuts) >= 10 and set(cuts) <= set(ends)


def test_decoding_broken_characters_equals_the_library(tokenizer):
    library, own = Tokenizer.from_str(tokenizer), byte_pairs.PairEncoder(tokenizer)
    draw = random.Random(6)
    whole = library.encode("漢字🙂é" * 20, add_special_tokens=False).ids
    for _ in range(200):
        ids = draw.sample(whole, 5)
        assert own.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_rows_with_nulls_repeats_and_a_very_long_text(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_FRAGMENTS", 3)
    long = "a longer text, " * 200_000
    rows = [(1, "same", "x"), (1, "same", "x"), (None, None, "x"), (2, "", "x"), (3, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, tokenizer), tokenizer).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found) == [(0, ""), (1, "same"), (1, "same"), (2, ""), (3, long)]
    assert byte_pairs.encode_texts(docs.limit(0), tokenizer).count() == 0


def test_other_tokenizers_are_refused():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError):
        byte_pairs.PairEncoder(path.read_text())
