import glob
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meridian.llm import token_files

TOKENIZERS = [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False)]
# Made-up texts with odd white space, marks without a letter before them and a special token's name.
TEXTS = ["Hello, World!", None, "", "  two\t\tgaps \n", "don't it's 12345", "naïve é ́x", "a b c\u0085d",
         "x <|endoftext|> Y<|ENDOFTEXT|>", "漢字 ひらがな ΑΣ Σ", "long " * 30_000, "nobreak" * 3_000, "🎉 \x1c \x00 z",
         "a1b22c³ (x)y's !'t I'M it''s x'1's ½a é! e\u0301? 3\u0301 ,\u0301b CO2e4:[a]`b`"]


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 31, 32])
def test_pack_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1003, dtype=np.uint64).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1003 * bits // 8)
    assert (token_files.unpack(packed, bits, 1003) == ids).all()


def test_bits():
    assert [token_files.bits_for(n) for n in (1, 2, 3, 256, 257, 49_408, 65_536, 65_537)] == [1, 1, 2, 8, 9, 16, 16, 17]


@pytest.mark.parametrize("name, by_word", TOKENIZERS)
def test_files_give_back_the_library_ids(spark, tmp_dir, monkeypatch, name, by_word):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 4096)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        model = file.read()
    tokenizer = Tokenizer.from_str(model)
    rows = [(k * 7 - 20, t) for k, t in enumerate(TEXTS * 3)] + [(None, "no number"), (1, "first"), (1, "second")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    token_files.write_files(docs, f"{tmp_dir}/packed", model, 1, by_word, text_bytes=90_000)
    wanted = {}
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        wanted.setdefault(doc_id, []).append(np.array(ids, "<u4"))

    paths = sorted(glob.glob(f"{tmp_dir}/packed/part-*"))
    files = [token_files.PackedFile(np.memmap(p, np.uint8)) for p in paths if os.path.getsize(p)]
    assert len(files) > 1
    numbers = [int(n) for f in files for n in f.numbers]
    assert numbers == sorted(numbers)
    for file in files:
        whole = file.ids(0, file.size)
        for a, b in ((0, 0), (3, 4), (4090, 4100), (5, file.size)):
            assert (file.ids(a, min(b, file.size)) == whole[a:b]).all()
        for k, number in enumerate(file.numbers):
            key = None if number == token_files.NO_NUMBER else int(number)
            assert any(np.array_equal(file.document(k), ids) for ids in wanted[key])

    start = 0
    found = token_files.read_documents(spark, f"{tmp_dir}/packed").orderBy("start").collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.start == start
        start += r.n_tokens
        assert (r.n_tokens, r.ids_crc32) in [(len(ids), zlib.crc32(ids.tobytes())) for ids in wanted[r.doc_id]]


def test_word_ids_equal_the_library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    find, rng = token_files.WordIds(tokenizer, 1), np.random.default_rng(3)
    # Made-up noise of letters, marks, digits, combining characters and white space.
    signs = list("abstmreld''.,!?<|>`_-[]{}0129 \t\n ́̈éßñÉΣς½²漢АA ZŁªºŉǆÅ")
    texts = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(5000)]
    for k in range(0, 5000, 500):
        ids, counts = find(pa.array(texts[k:k + 500]))
        for text, got in zip(texts[k:k + 500], np.split(ids, np.cumsum(counts)[:-1])):
            assert got.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1], text


def test_empty_table(spark, tmp_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    assert token_files.token_files_query(spark, tmp_dir).count() == 0
