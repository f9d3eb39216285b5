import hashlib
import random

import numpy as np
import pytest

from sluice.llm.pieces import decode_pieces, encode_pieces, piece_table, piece_texts
from sluice.llm.queries import document_pieces, tokenizer_path

PATH = tokenizer_path("piece_bpe_32k.model")
ODD_TEXTS = ["", None, " ", "   ", " a", "a ", "▁a ▁", "a\r\n\tb", "\x00", "<s>a</s><0x41><unk>", "漢字 😀 é", "12,345.60",
             "a" * 20_000, "ab" * 9_000, " " * 9_001 + "x", "漢" * 5_000, "word, " * 20_000]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=PATH)


def ids_of(text):
    return np.frombuffer(piece_table(PATH).encode(text), "<i4").tolist()


def test_ids_equal_the_library(library):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("aaabe  \n▁éß漢😀́.,'\"12<s>/\x00thing") for _ in range(50)) for _ in range(5_000)]
    for text in texts:
        assert ids_of(text) == library.encode(text or ""), repr(text)


def test_any_ids_decode_as_in_the_library(library):
    rng = random.Random(2)
    for _ in range(5_000):
        ids = [rng.choice([0, 1, 2, 229, 153, 132, 258, 259, 264, rng.randrange(260), rng.randrange(32_000)])
               for _ in range(rng.randrange(9))]
        assert piece_texts(PATH).decode(ids) == library.decode(ids), ids


def test_documents(spark, tables_dir, documents, library):
    rows = {r.doc_id: tuple(r)[1:] for r in document_pieces(spark, tables_dir).collect()}
    assert len(rows) == len(documents)
    for doc_id, text, _ in documents:
        ids = library.encode(text or "")
        assert rows[doc_id] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                hashlib.sha256(library.decode(ids).encode()).hexdigest())


def test_odd_rows(spark, odd_docs, no_docs, library):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)) + [(None, "a b"), (None, "a b")], "doc_id long, text string")
    coded = docs.withColumn("ids", encode_pieces(PATH)("text")).withColumn("shown", decode_pieces(PATH)("ids"))
    for row in coded.collect():
        assert row.ids == library.encode(row.text or "") and row.shown == (row.text or "").replace("▁", " ")
    assert odd_docs.select(encode_pieces(PATH)("text")).count() == 9
    assert no_docs.select(encode_pieces(PATH)("text")).collect() == []
    assert spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids").select(decode_pieces(PATH)("ids")).first()[0] == ""
