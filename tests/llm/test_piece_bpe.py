"""Piece encoding against the tokenizer library, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from souk.llm.piece_bpe import MODEL_FILE, PieceVocabulary, PrefixTable, encode_pieces, piece_digests

ODD = [None, "", " ", "\x00", "▁", "a▁b  c", "<s> </s> <unk> <0x0A>", "\n\n\t x", " " * 47 + "x" + " " * 33, "中文 กข é 😀́", "th" * 5000, "ab " * 20_000]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def test_equals_the_library_on_random_texts(model_file, library):
    rng = random.Random(12)
    table = PrefixTable(PieceVocabulary(model_file))
    pieces = [piece.replace("▁", " ") for piece in table.vocabulary.pieces]
    alphabets = ["a b▁cde \n\t.,'th", "  ", "éß中文😀́กขa \x00", "0012 ,.;"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 8))) for _ in range(3000)]
    texts += ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 50))) for _ in range(3000)]
    for text, ids in zip(texts, table.encode(texts), strict=True):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert table.decode(ids) == library.decode(expected)


def test_rows_of_a_table(spark, model_file, library):
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate([*ODD, *ODD])], "doc_id long, text string, token_ids string")
    rows = {r.doc_id: r for r in encode_pieces(docs.repartition(3), model_file).collect()}
    assert len(rows) == 2 * len(ODD)
    for k, text in enumerate([*ODD, *ODD]):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(rows[k].token_ids, "<u4").tolist() == expected
        assert (rows[k].n_tokens, rows[k].decoded) == (len(expected), library.decode(expected))
    assert encode_pieces(docs.limit(0), model_file).count() == 0


def test_digests_of_stored_documents(spark, scratch, library):
    spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in piece_digests(spark, scratch).collect()}
    for k, text in enumerate(ODD):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(rows[k]) == (k, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest())
