import os
import random

import pytest

from meridian.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


@pytest.fixture(scope="module")
def library(model):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=model)


PARTS = ["a", "b", "e", " ", "  ", "the", "ing", "\n", "é", "日本", "😀", "0", "=", "-", "aaaa", "     ", "xX", "\t", "Ω", "ll", "oo"]


def test_words_equal_the_models_own_encoding(model, library):
    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(14))) for _ in range(3000)]
    vocabulary = pieces.Vocabulary(model)
    offsets, ids = vocabulary.encode(texts)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == library.encode(text), text
        assert vocabulary.decode(ids[a:b].tolist()) == text


def test_remembered_pairs_stay_few(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_PAIRS", 50)
    rng = random.Random(2)
    vocabulary = pieces.Vocabulary(model)
    for _ in range(3):
        texts = ["".join(rng.choices("aeinorst ", k=40)) for _ in range(100)]
        offsets, ids = vocabulary.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == library.encode(texts)
        assert len(vocabulary._apart) <= 50


def test_transfer_matrices_combine_in_any_order(model):
    vocabulary = pieces.Vocabulary(model)
    text = "▁" + "thereintheinterestingnothingness" * 3
    cuts = [0, 20, 45, 70, len(text)]
    parts = [pieces.transfer(vocabulary, text, a, b) for a, b in zip(cuts, cuts[1:])]
    left = pieces.combine(pieces.combine(pieces.combine(parts[0], parts[1]), parts[2]), parts[3])
    right = pieces.combine(parts[0], pieces.combine(parts[1], pieces.combine(parts[2], parts[3])))
    assert left == right and left[0, -1]


@pytest.mark.parametrize("fan_in", [2, 16])
def test_long_texts_are_encoded_in_chunks(spark, model, library, monkeypatch, fan_in):
    monkeypatch.setattr(pieces, "FAN_IN", fan_in)
    rng = random.Random(2)
    texts = ["".join(rng.choice(PARTS) for _ in range(n)) for n in (0, 3, 30, 90, 300)] + ["thein" * 60, None, "x", "the▁mark " * 20, "▁"]
    found = pieces.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, chunk=37).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id]
        assert r.round_trip == ("▁" not in (text or ""))
        assert r.token_ids == (None if text is None else library.encode(text)), text


def test_decoding_gives_the_odd_table_back(spark, model, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    back = pieces.decode_texts(pieces.encode_texts(docs, model), model)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, docs.select("doc_id", "text").collect()), key=str)
