import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from sluice.llm.packing import pack_documents, place_pieces
from sluice.llm.queries import document_tokens, packed_pieces, tokenizer_path
from sluice.llm.token_counts import count_tokens
from sluice.llm.words import WordTable

ODD_TEXTS = ["", None, " ", "It's, they'LL... (really)!", "a\tb\r\nc\x0bd\x1ce\u2028f\u00a0g", "<|endoftext|> x<|startoftext|>,",
             "<|ENDOFTEXT|>", "ÉCOLE, Straße. İstanbul, ŉ Ǆ.", "e\u0301te\u0301, n\u0303.", "٣٤٥ 12,5. a1,", "ﬁn 漢字, 한국어. 😀👍🏽,",
             ", . ,. .,", "word " * 50_000, "x" * 3_000, "\x00 \x01,", "'s 's. don't, 'S"]


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_lookup_equals_the_tokenizer(encode):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice("aB,.!$_ \n'sé1<|>\u0301") for _ in range(40)) for _ in range(2_000)]
    table = WordTable(tokenizer_path(), list)
    for text, ids in zip(texts, table.look_up(texts)):
        assert sum(ids, []) == encode(text), repr(text)


def test_counts(spark, tables_dir, documents, encode):
    rows = {r.doc_id: tuple(r)[1:] for r in document_tokens(spark, tables_dir).collect()}
    for doc_id, text, _ in documents:
        n = len(encode(text))
        assert rows.pop(doc_id) == (len((text or "").encode()), n, n > 2048)
    assert not rows


def test_counts_of_odd_rows(spark, no_docs, encode):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)) + [(None, "a"), (0, "")], "doc_id long, text string")
    rows = [(r.doc_id, r.n_tokens) for r in count_tokens(docs.selectExpr("*", "'x' AS n_tokens"), tokenizer_path()).collect()]
    assert sorted(rows, key=str) == sorted([(i, len(encode(t))) for i, t in enumerate(ODD_TEXTS)] + [(None, 1), (0, 0)], key=str)
    assert count_tokens(no_docs, tokenizer_path()).count() == 0


def test_pieces_hold_every_token_once(spark, tables_dir, documents, encode):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packed_pieces(spark, tables_dir).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    total = 0
    for doc_id, text, _ in documents:
        ids, at = np.array(encode(text) + [1], "<u4"), 0
        for row in sorted(pieces.pop(doc_id), key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start:at].tobytes())
        assert at == len(ids)
        total += at
    assert not pieces
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 2048
    assert len(sequences) * 2048 < 1.01 * total + 2048


def test_placing_balances_cost():
    rng = random.Random(2)
    lengths = [rng.randrange(1, 900) for _ in range(4_000)]
    cost = defaultdict(float)
    for _, _, length, sequence, _ in place_pieces(lengths, 2048):
        cost[sequence] += length + length * length / 1024
    assert len(cost) == -(-sum(lengths) // 2048)
    assert np.std(list(cost.values())) < 0.15 * np.mean(list(cost.values()))


def test_packing_odd_rows(odd_docs, no_docs):
    rows = pack_documents(odd_docs, tokenizer_path(), capacity=16).collect()
    assert sum(r.length for r in rows) == 3 * 3 + 3 * 1 + 30_001 + 2 * 7 + 3
    assert pack_documents(no_docs, tokenizer_path()).count() == 0
    assert "TOKENIZER_DIR" in os.environ
