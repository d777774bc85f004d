"""Near-duplicate, repeat and leak operators against brute-force versions on small made-up rows."""

import random

import numpy as np
import pytest
import xxhash

from barwise.llm import components, decontamination, embedding_dedup, repeats, simhash

DOCS = "doc_id long, text string, component string, print string"


def prose(seed, n):
    random.seed(seed)
    return ["".join(random.choices("abcdefgh", k=random.randint(2, 6))) for _ in range(n)]


def lowest_reachable(ids, linked):
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_connected_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (3, 7), (20, 21), (21, 20), (30, 30)] + [(100 + i, 101 + i) for i in range(40)]
    got = {row.node: row.component for row in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {i for link in links if link[0] != link[1] for i in link}
    lowest = lowest_reachable(ids, [link for link in links if link[0] != link[1]])
    assert got == {node: low for node, low in lowest.items() if node != low}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def direct_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_copies():
    texts = [(None, "no id"), (1, None), (2, ""), (3, "short"), (4, "SHORT"), (4, "SHORT")]
    for family in range(12):
        words = prose(family, 400)
        for copy in range(6):
            changed = list(words)
            for place in range(copy * 2):
                changed[place * 60 % 400] = "edit"
            texts.append((10 + family * 10 + copy, " ".join(changed)))
    return texts


def test_fingerprint_groups_equal_all_pairs(spark):
    rows = near_copies()
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in rows], DOCS)
    prints = {i: direct_fingerprint(text) for i, text in rows if i is not None}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    lowest = lowest_reachable(prints, linked)
    assert sum(i != low for i, low in lowest.items()) > 10
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", lowest[row.doc_id])
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {None, *lowest.values()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_go_everywhere_but_where_they_first_stand(spark):
    shared, edge = prose(1, 64), prose(2, 50)
    texts = {5: prose(3, 80) + shared + prose(4, 20), 2: shared[:55] + prose(5, 30), 9: shared, 7: edge + prose(6, 3),
             11: ["start", *edge], 12: edge[:49], 13: prose(3, 80) * 2, 20: [], 21: ["word"] * 3_000, 22: ["word"] * 60}
    first, expected = {}, {}
    for i in sorted(texts):
        words, gone = texts[i], set()
        for start in range(len(words) - 49):
            window = tuple(words[start:start + 50])
            if first.setdefault(window, i) < i:
                gone |= set(range(start, start + 50))
        expected[i] = " ".join(word for place, word in enumerate(words) if place not in gone)
    rows = [(i, "\n ".join(words), "x", "y") for i, words in texts.items()] + [(None, " ".join(shared), "x", "y"), (30, None, "x", "y")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    by_id = {row.doc_id: row for row in got}
    assert {i: by_id[i].kept_text for i in texts} == expected
    assert all(by_id[i].n_words - by_id[i].n_removed == len(expected[i].split()) for i in texts)
    assert by_id[None].n_removed == 0 and by_id[30].n_words == 0
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_leaks_are_found_whole_edited_and_inside_long_texts(spark):
    items = {1: prose(1, 45), 2: prose(2, 150), 3: ["too", "short"], 4: prose(4, 30), 5: []}
    edited = [word if place % 7 else "changed" for place, word in enumerate(items[1])]
    docs = [(1, " ".join(prose(11, 3_000) + items[1] + prose(12, 500)).upper(), "x", "y"), (2, ", ".join(edited), "x", "y"),
            (3, " ".join(items[2][60:]), "x", "y"), (4, " ".join(items[4][:10] + prose(13, 100)), "x", "y"),
            (5, None, "x", "y"), (6, "too short", "x", "y"), (None, " ".join(items[4]), "x", "y"), (1, "", "x", "y")]
    docs = spark.createDataFrame(docs, DOCS)
    items = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()] + [(None, "x"), (6, None)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.score for row in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 1), (3, 2), (None, 4)}
    assert found[1, 1] == 1 and 0.6 < found[2, 1] < 1
    kept = decontamination.drop_leaks(docs, items)
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == [4, 5, 6]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_edited_item_is_found_in_every_document_that_holds_it(spark):
    # Made up for the test: one edited copy of an item, each fifth word replaced, in many documents.
    item = prose(70, 40)
    edited = [f"{word}x" if i % 5 == 4 else word for i, word in enumerate(item)]
    docs = [(i, " ".join(prose(100 + i, 90) + edited + prose(200 + i, 30)), None, None) for i in range(30)]
    docs += [(50 + i, " ".join(prose(300 + i, 90) + item[:4] + prose(400 + i, 60)), None, None) for i in range(30)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), items).collect()
    assert sorted(row.doc_id for row in found) == list(range(30))


def test_clean_documents_without_id_stay_beside_a_leaking_one(spark):
    item = prose(80, 30)
    texts = [" ".join(item), " ".join(prose(81, 50)), None, ""]
    docs = spark.createDataFrame([(None, text, "x", str(i)) for i, text in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert sorted(row.print for row in decontamination.drop_leaks(docs, items).collect()) == ["1", "2", "3"]


def test_alignment_score():
    item = list("abcdefghij")
    assert decontamination.alignment_score(item, ["x", *item, "y"]) == 1
    assert decontamination.alignment_score(item, list("abcdeXfghij")) == pytest.approx(0.95)
    assert decontamination.alignment_score(item, list("abcdXfghij")) == pytest.approx(0.85)
    assert decontamination.alignment_score(item, []) == 0


@pytest.mark.parametrize("least", [0.97, 1.0])
def test_embedding_links_equal_brute_force(spark, monkeypatch, least):
    if least == 1.0:  # no overlap is good enough, so that all vectors in range are compared
        monkeypatch.setattr(embedding_dedup, "audit_recall", lambda *_: 0.0)
    monkeypatch.setattr(embedding_dedup, "CLUSTER_VECTORS", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 50)
    random_rows = np.random.default_rng(5)
    base = random_rows.normal(size=(150, 16))
    rows = [base[i % 150] + 0.03 * (i >= 150) * random_rows.normal(size=16) for i in range(330)]
    rows += [base[0] + 0.03 * random_rows.normal(size=16) for _ in range(90)] + [rows[3]] * 4
    rows = [np.float32(row).tolist() for row in rows]
    table = [(i, row, i % 2) for i, row in enumerate(rows)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] + [1.0] * 15, 1), (1004, rows[0], None)]
    unit = np.array(rows, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    np.fill_diagonal(near, False)
    lowest = lowest_reachable(range(len(unit)), [(int(a), int(b)) for a, b in np.argwhere(near)])
    got = embedding_dedup.near_duplicates(spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, label int")).collect()
    assert len(got) == len(table) + len(odd)
    by_id = {row.vec_id: row for row in got}
    assert all((by_id[i].n_links, by_id[i].component_id, by_id[i].kept) == (0, i, True) for i, _, _ in odd)
    found = sum(by_id[i].n_links for i in range(len(unit)))
    assert all(by_id[i].n_links <= near[i].sum() for i in range(len(unit)))
    assert found >= least * near.sum()
    assert np.mean([by_id[i].component_id == lowest[i] for i in range(len(unit))]) >= least
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicates(empty).count() == 0


def test_recall_is_averaged_over_vectors(spark):
    # A group of 40 whose links are all known, and two pairs of which nothing was found.
    rows = [(1, [1.0, 0.001 * i, 0.0], i, 1) for i in range(40)] + [(1, [0.0, side, 1.0], 100 + i, 1) for i, side in enumerate((9.0, 9.01, -9.0, -9.01))]
    vectors = spark.createDataFrame(rows, "label int, vector array<float>, node long, copies long")
    links = spark.createDataFrame([(node, 39 if node < 40 else 0) for _, _, node, _ in rows], "node long, links long")
    assert embedding_dedup.audit_recall(vectors, links) == pytest.approx(40 / 44)
