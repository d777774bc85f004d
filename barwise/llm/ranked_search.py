"""The best documents for each query text, by a BM25-like score in whole numbers.

One pass over the texts keeps, per document, its length and how often it holds each query term. Shards of these rows
become posting lists with the greatest impact of every term and, for terms that are neighbours in some query, the
greatest joint impact from the intersection of their lists. Sums of those bounds tell which terms alone can't lift a
document into the results (MaxScore); a bound on a pair is mostly lower than the sum of its terms' bounds, so more lists
are skipped. Shards pass on only documents that can still be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barwise.llm.words import encoded
from barwise.session import scratch_path

SHARD_POSTINGS = 4_000_000
BLOCK_TERMS = 1_000_000

# ASCII letters and digits stay, lower-cased; other ASCII characters end a term. All bytes of other characters stay.
_TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()

Query = tuple[int, Counter]


def terms(data: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in their order."""
    return data.translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Shard:
    """Posting lists of some documents, with bounds per term and per pair of terms.

    ``lengths`` are the documents' term counts; ``term_ids`` and ``counts`` hold what each document has, one after another.
    """

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, term_ids: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray, documents: int, all_terms: int, pairs: np.ndarray, k: int):
        self.doc_ids, self.k = doc_ids, k
        order = np.argsort(term_ids, kind="stable")
        self.docs = np.repeat(np.arange(len(doc_ids)), sizes)[order]
        counts = counts[order].astype(np.int64)
        norms = 75 + 25 * lengths.astype(np.int64) * documents // all_terms
        self.impacts = weights[term_ids[order]] * (1_000_000_000 * counts // (1000 * counts + 12 * norms[self.docs]))
        self.ends = np.cumsum(np.bincount(term_ids, minlength=len(weights)))
        self.highest = np.zeros(len(weights), np.int64)
        self.kth = np.zeros(len(weights), np.int64)
        for term in np.unique(term_ids).tolist():
            self.highest[term], self.kth[term] = self._bounds(self.postings(term)[1])
        self.joint = {}
        reached = np.zeros(len(doc_ids), np.int64)
        first = None
        for a, b in pairs.tolist():
            docs, impacts = self.postings(a)
            if a != first:
                reached[:] = 0
                reached[docs] = impacts
                first = a
            others, more = self.postings(b)
            if len(docs) and len(others):
                both, kth = self._bounds(reached[others] + more)
                self.joint[a, b] = max(both, int(self.highest[a])), kth

    def _bounds(self, scores: np.ndarray) -> tuple[int, int]:
        """The greatest score and the k-th greatest, or 0 if there are fewer."""
        kth = np.partition(scores, -self.k)[-self.k] if len(scores) >= self.k else 0
        return int(scores.max()), int(kth)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        start = self.ends[term - 1] if term else 0
        return self.docs[start:self.ends[term]], self.impacts[start:self.ends[term]]

    def best(self, query: list[tuple[int, int]], floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of every document that can be among the k best, given that only scores from ``floor`` up matter.

        ``query`` lists terms and how often the query has them, in ascending order of weight.
        """
        query = [(term, times) for term, times in query if self.highest[term]]
        bounds = [0]
        for i, (term, times) in enumerate(query):
            floor = max(floor, times * int(self.kth[term]))
            bound = bounds[i] + times * int(self.highest[term])
            joint = self.joint.get((query[i - 1][0], term)) if i else None
            if joint:
                before, times_before = query[i - 1]
                floor = max(floor, joint[1])
                repeats = (times - 1) * int(self.highest[term]) + (times_before - 1) * int(self.highest[before])
                bound = min(bound, bounds[i - 1] + joint[0] + repeats)
            bounds.append(bound)
        optional = int(np.searchsorted(np.maximum.accumulate(bounds[1:]), floor)) if query else 0
        scores = np.zeros(len(self.doc_ids), np.int64)
        for term, times in query[optional:]:
            docs, impacts = self.postings(term)
            scores[docs] += times * impacts
        docs = np.flatnonzero(scores)
        for i in range(optional, 0, -1):
            docs = docs[scores[docs] + bounds[i] >= floor]
            held, impacts = self.postings(query[i - 1][0])
            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            scores[docs] += np.where(held[at] == docs, query[i - 1][1] * impacts[at], 0)
        docs = docs[scores[docs] >= max(floor, 1)]
        return self.doc_ids[docs], scores[docs]


def _k_best(doc_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc_ids, -scores))[:k]
    return doc_ids[order], scores[order]


def _query_blocks(items: DataFrame, block_terms: int) -> Iterator[list[Query]]:
    """Items as counted terms, in blocks of about ``block_terms`` terms. Rows that share an item_id are one query."""
    texts = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text").distinct().groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    block, held = [], 0
    for row in texts.toLocalIterator():
        block.append((row["item_id"], Counter(terms(next(encoded([row["text"]]))))))
        held += len(block[-1][1])
        if held >= block_terms:
            yield block
            block, held = [], 0
    if block:
        yield block


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` and the numbers and counts of the query terms of each document with at least one term."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch["doc_id"], encoded(batch["text"])):
                found = terms(data)
                if found:
                    held = Counter(map(known.value.get, found))
                    held.pop(None, None)
                    rows.append((doc_id, len(found), list(held), list(held.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "counts"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(
        count, "doc_id long, length long, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, block: list[Query], k: int) -> DataFrame:
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted({term for _, query in block for term in query}))}
    path = scratch_path(spark, "search-terms")
    _term_counts(docs, numbers).write.parquet(path)
    counted = spark.read.parquet(path)
    documents, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    weights = np.full(len(numbers), term_weight(documents, 0), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = term_weight(documents, holding)
    queries = [(item_id, sorted(((numbers[term], times) for term, times in query.items()), key=lambda t: (weights[t[0]], t[0])))
               for item_id, query in block]
    pairs = {(a[0], b[0]) for _, query in queries for a, b in zip(query, query[1:])}
    sent = spark.sparkContext.broadcast((weights, queries, np.array(sorted(pairs), np.int64).reshape(-1, 2)))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[Shard]:
        weights, _, pairs = sent.value
        held, size = [], 0

        def shard() -> Shard:
            rows = pd.concat(held)
            return Shard(rows["doc_id"].to_numpy(), rows["length"].to_numpy(), rows["terms"].map(len).to_numpy(),
                         np.concatenate(rows["terms"].to_numpy()), np.concatenate(rows["counts"].to_numpy()), weights,
                         documents, all_terms, pairs, k)

        for batch in batches:
            if len(batch):
                held.append(batch)
                size += int(batch["terms"].map(len).sum())
            if size >= SHARD_POSTINGS:
                yield shard()
                held, size = [], 0
        if size:
            yield shard()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {item_id: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item_id, _ in sent.value[1]}
        for shard in shards(batches):
            for item_id, query in sent.value[1]:
                doc_ids, scores = best[item_id]
                more_ids, more_scores = shard.best(query, int(scores[-1]) if len(scores) == k else 0)
                best[item_id] = _k_best(np.concatenate([doc_ids, more_ids]), np.concatenate([scores, more_scores]), k)
        yield pd.concat([pd.DataFrame({"item_id": item_id, "doc_id": doc_ids, "score": scores})
                         for item_id, (doc_ids, scores) in best.items()])

    return counted.where("size(terms) > 0").mapInPandas(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents of each item, equal scores by doc_id.

    Only scores above 0 count, so an item may have fewer, and one without terms has none. Null texts have no terms, rows
    without an id take no part, and repeated rows are ranked one by one. Items are searched in blocks, so that what is
    sent to the tasks has a bounded size; each block reads the documents once.
    """
    found = None
    for block in _query_blocks(items, block_terms):
        results = _search_block(docs, block, k)
        found = results if found is None else found.unionByName(results)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
