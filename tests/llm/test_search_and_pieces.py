"""SentencePiece ids against the library, ranked search and spelling variants against plain versions."""

import hashlib
import os
import random
import re

import pytest

from barwise.llm import ranked_search, sentence_pieces, spelling

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")

DOCS = "doc_id long, text string, ids string, source string"


def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


@needs_model
def test_chunks_give_the_ids_and_texts_of_the_library():
    random.seed(5)
    model = library()
    with open(MODEL, "rb") as file:
        table = sentence_pieces.ChunkTable(file.read())
    texts = ["".join(random.choices(" " * 6 + "▁thein\n\t\0é中ﬁ<s>́", k=random.randint(0, 14))) for _ in range(5000)]
    texts += ["x" * 100_000, "word " * 50_000, " " * 3_000]
    for text, ids in zip(texts, table.encode(texts)):
        assert ids.tolist() == model.encode(text)
        assert table.decode(ids) == model.decode(model.encode(text))


@needs_model
def test_the_table_of_chunks_stays_bounded(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "TABLE_CHUNKS", 50)
    monkeypatch.setattr(sentence_pieces, "GROUP_CHARS", 200)
    with open(MODEL, "rb") as file:
        table = sentence_pieces.ChunkTable(file.read())
    texts = [f"new{i} words{i} {'long' * 40}{i}" for i in range(300)]
    assert [ids.tolist() for ids in table.encode(texts)] == library().encode(texts)
    assert len(table.table) < 100 and max(map(len, table.table)) <= sentence_pieces.LONGEST_KEPT


@needs_model
def test_odd_documents_are_encoded_row_by_row(spark):
    rows = [(1, "a  b ", "x", "s"), (1, "a  b ", "x", "s"), (2, None, None, None), (3, "", "x", "s"), (None, "▁c", "x", "s")]
    docs = spark.createDataFrame(rows, DOCS)
    model = library()
    found = sorted(map(tuple, sentence_pieces.encode_documents(docs, MODEL).collect()), key=repr)
    assert found == sorted(((i, model.encode(text or ""), model.decode(model.encode(text or ""))) for i, text, *_ in rows), key=repr)
    assert sentence_pieces.encode_documents(docs.limit(0), MODEL).count() == 0
    again = spark.createDataFrame([([1, 2, 3000],), (None,)], "ids array<int>").select(sentence_pieces.decoded_text(spark, "ids", MODEL))
    assert [row[0] for row in again.collect()] == [model.decode([1, 2, 3000]), ""]


@needs_model
def test_digests_of_pieces(spark, tiny):
    model = library()
    texts = {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    for row in sentence_pieces.document_pieces(spark, tiny, MODEL).collect():
        ids = model.encode(texts.pop(row["doc_id"]))
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(model.decode(ids).encode()).hexdigest()
    assert not texts


def ranked(docs, items, k):
    """Every document scored for every item."""
    import math

    def terms(text):
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    held = [(doc_id, found) for doc_id, text in docs if doc_id is not None and (found := terms(text))]
    documents, all_terms = len(held), sum(len(found) for _, found in held)
    results = []
    for item_id, text in items:
        scores = []
        for doc_id, found in held:
            norm = 100 - 25 + 25 * len(found) * documents // all_terms
            score = 0
            for term in terms(text):
                tf, df = found.count(term), sum(term in other for _, other in held)
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * norm))
            if score:
                scores.append((-score, doc_id))
        results += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(results)


@pytest.mark.parametrize("shard_postings, block_terms", [(4_000_000, 1_000_000), (40, 10)])
def test_search_finds_the_best_documents(spark, monkeypatch, shard_postings, block_terms):
    random.seed(shard_postings)
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard_postings)
    words = ["the", "The", "of", "é", "Éa", "x1", "rare", "odd-one", *(f"w{i}" for i in range(30))]
    weights = [40, 9, 20, 9, 3, 3, 1, 2, *[2] * 30]

    def text(longest):
        return " ".join(random.choices(words, weights, k=random.randint(0, longest)))

    docs = [(i, text(30)) for i in range(150)] + [(900 + i, "the w1 w2 rare") for i in range(12)] + [(None, "rare"), (7000, None)]
    items = [(i, text(12)) for i in range(12)] + [(50, None), (51, "unseen"), (52, "rare rare the of of of")]
    found = ranked_search.search_documents(
        spark.createDataFrame([(i, t, "x", "s") for i, t in docs], DOCS).repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), k=5, block_terms=block_terms)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 5)


def test_search_without_items_or_documents(spark):
    docs, items = spark.createDataFrame([(1, "a b", "x", "s")], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0


def variants(counts):
    """Forms and roots from all pairs of words."""
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms, rows = {}, []
    for word, n in counts.items():
        found = [other for other in counts if near(word, other)]
        best = min(found, key=lambda other: (-counts[other], other), default=None)
        forms[word] = (best if best and counts[best] >= 10 * n else None, len(found))
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows.append((word, form, root, counts[word], n_near, counts.get(form)))
    return sorted(rows)


@pytest.mark.parametrize("min_list, alphabet", [(16, "ab"), (2, "abé"), (1, "abcdeÿ")])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, min_list, alphabet):
    random.seed(min_list)
    monkeypatch.setattr(spelling, "MIN_LIST", min_list)
    counts = {"".join(random.choices(alphabet, k=random.randint(7, 10))): random.choice([2, 3, 25, 400, 90_000]) for _ in range(250)}
    for word in random.sample(sorted(counts), 120):
        at = random.randrange(len(word) + 1)
        for other in (word[:at] + random.choice(alphabet) + word[at:], word[:at] + random.choice(alphabet) + word[at + 1:]):
            counts.setdefault(other, random.choice([2, 30, 500]))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling.group_variants(words).collect()), key=lambda row: row[0]) == variants(counts)


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Spelling spelling SPELLING2spelling, Ärzte-Ärztinnen short", "x", "a"), (1, "ärztinnen " * 20_000 + "Ärztinnen", "x", "a"),
            (None, None, "x", "a"), (3, "", "x", "b")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {row["word"]: row["n"] for row in spelling.count_words(docs).collect()}
    assert found == {"spelling": 4, "ärztinnen": 20_000, "Ärztinnen": 2}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
