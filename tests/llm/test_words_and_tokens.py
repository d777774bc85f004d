"""Words, word-piece counts and packed token files against direct versions."""

import os
import random

import numpy as np
import pytest

from barwise.llm import token_counts, token_files, words

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BYTE_BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(BYTE_BPE), reason="no tokenizer files")

DOCS = "doc_id long, text string, n_tokens string, source string"


def odd_documents(spark):
    rows = [(3, "one two  three\n\n\nfour", "x", "a"), (1, None, None, None), (2, "", "x", "a"), (2, "", "x", "a"),
            (None, "no id here", "x", "b"), (7, "word " * 30_000, "x", "b"), (5, "ünï 中文 don't <|endoftext|>", "x", "a")]
    return spark.createDataFrame(rows, DOCS)


def greedy_count(word, pieces):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        count += 1 if size else len(word[0].encode())
        word = word[max(1, size):]
    return count


def test_equal_word_windows_have_equal_hashes_wherever_they_stand():
    a, b = words.word_hashes(b"x a b c y"), words.word_hashes(b"  longer start a b\tc", block=4)
    assert len(a) == 5 and len(b) == 5
    assert words.window_hashes(a, 3)[1] == words.window_hashes(b, 3)[2]
    assert len(np.unique(np.concatenate([a, b]))) == 7
    assert len(words.word_hashes(b" \n ")) == 0 and len(words.window_hashes(a, 6)) == 0


def test_linear_piece_counts_equal_greedy_matching():
    random.seed(1)
    for _ in range(200):
        pieces = {"".join(random.choices("abcd", k=random.randint(1, 5))) for _ in range(12)} | set("abc")
        counter = token_counts.PieceCounter(pieces)
        known = pieces | {char for piece in pieces for char in piece}
        for _ in range(40):
            word = "".join(random.choices("abcdé", k=random.randint(0, 12)))
            assert counter.count(word) == greedy_count(word, known), (word, pieces)


def test_token_counts_of_odd_rows(spark):
    got = token_counts.count_tokens(odd_documents(spark), ["▁", "▁one", "▁two", "t", "h", "r", "e", "▁w", "ord"]).collect()
    by_id = {(row.doc_id, row.n_words): row.n_tokens for row in got}
    assert len(got) == 7
    assert by_id[1, 0] == 0 and by_id[2, 0] == 0
    assert by_id[3, 4] == 1 + 1 + 6 + (1 + 3 + 1)
    assert by_id[7, 30_000] == 60_000
    assert token_counts.count_tokens(odd_documents(spark).limit(0), ["a"]).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 25])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert (token_files.unpack(packed, bits, 0, len(ids)) == ids).all()
    assert (token_files.unpack(packed, bits, 501, 640) == ids[501:640]).all()
    assert len(token_files.unpack(token_files.pack(ids[:0], bits), bits, 0, 0)) == 0


def test_bits_for_vocabulary():
    assert [token_files.bits_for(n) for n in (1, 2, 3, 256, 257, 50_257)] == [1, 1, 2, 8, 9, 16]


@needs_tokenizers
def test_pieces_encode_like_the_whole_text():
    with open(BYTE_BPE, encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read(), None)
    random.seed(2)
    parts = ["a", "Wé", "word", "ß", "中文", "'s", "don't", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", ".", ",", "..",
             "3.5", "<|endoftext|>", "\0", "\x1c", "\x85", "—"]
    for _ in range(5_000):
        text = "".join(random.choices(parts, k=random.randint(0, 9)))
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@needs_tokenizers
def test_token_files_hold_every_document_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTE_BPE)
    docs = odd_documents(spark)
    token_files.write_tokens(docs.repartition(3), str(tmp_path / "tokens"), BYTE_BPE, end_id=2, block_tokens=50)
    got = sorted(token_files.read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in got] == [None, 1, 2, 2, 3, 5, 7]
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    start = 0
    for row in got:
        expected = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.tokens) == (start, len(expected), expected)
        start += len(expected)


@needs_tokenizers
def test_empty_table_gives_an_empty_token_table(spark, tmp_path):
    token_files.write_tokens(odd_documents(spark).limit(0), str(tmp_path / "none"), BYTE_BPE)
    assert token_files.token_digests(spark, str(tmp_path / "none")).count() == 0
