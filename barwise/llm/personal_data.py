"""Personal data in texts: patterns with checks, and a conditional random field for what they miss.

The patterns fix the plain forms of e-mail addresses, IP addresses, card and phone numbers. Where a pattern runs on
into a neighbouring number and fails its check, or a form is written otherwise, the random field reads the words
by shape and context and adds the spans that pass the same checks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

KINDS = ("email", "ip", "card", "phone")
LEARNED_DOCUMENTS = 5_000
CONTEXT_WORDS = 2
BATCH_WORDS = 1 << 14

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]+")
_WORD = re.compile(r"\S+")

Span = tuple[int, int, int]  # place in KINDS, start, end


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _small_parts(text: str) -> bool:
    return all(len(part := number.lstrip("0")) <= 3 and int(part or 0) <= 255 for number in re.findall("[0-9]+", text))


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Leftmost non-overlapping matches of each kind: those that pass their check and those that don't."""
    good, failed, end = [], [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            good.append((0, start, end))
        at = text.find("@", at + 1)
    for kind, pattern, check in (
            (1, _IP, _small_parts),
            (2, _CARD, lambda found: 16 <= len(digits := _digits(found)) <= 19 and luhn(digits)),
            (3, _PHONE, lambda found: 8 <= len(_digits(found)) <= 15)):
        for match in pattern.finditer(text):
            (good if check(match.group()) else failed).append((kind, match.start(), match.end()))
    return good, failed


def word_features(words: list[str]) -> list[list[str]]:
    """Shape, edges and length of each word, and the shapes of its neighbours."""
    shapes = [re.sub("[^0-9aA@.+() -]", "#", re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", word)))[:24] for word in words]
    around = ["", *shapes, ""]
    return [[f"shape {shape}", f"digits {min(sum(map(str.isdigit, word)), 20)}", f"first {shape[:1]}", f"last {shape[-1:]}",
             f"kinds {''.join(sorted(set(shape)))}", f"before {around[i]}", f"after {around[i + 2]}"]
            for i, (word, shape) in enumerate(zip(words, shapes))]


class WordLabeller:
    """Linear-chain conditional random field over word features; label 0 is none, then KINDS in order."""

    def __init__(self, features: dict[str, int], emission: np.ndarray, transition: np.ndarray):
        self.features, self.emission, self.transition = features, emission, transition

    @staticmethod
    def _padded(sequences: list[list[list[str]]], features: dict[str, int]) -> np.ndarray:
        """Feature numbers by sequence, word and place; 0 stands for unknown features and missing words."""
        width = max(len(s) for s in sequences)
        out = np.zeros((len(sequences), width, 7), np.int64)
        for i, sequence in enumerate(sequences):
            for j, names in enumerate(sequence):
                out[i, j] = [features.get(name, 0) for name in names]
        return out

    @classmethod
    def train(cls, sequences: list[list[str]], labels: list[list[int]], steps: int = 150) -> WordLabeller:
        """Maximise the likelihood of the labels by gradient steps, all sequences at once."""
        named = [word_features(words) for words in sequences]
        names = sorted({name for sequence in named for word in sequence for name in word})
        features = {name: i + 1 for i, name in enumerate(names)}
        x = cls._padded(named, features)
        n, width, count = len(x), x.shape[1], len(KINDS) + 1
        there = np.arange(width) < np.array([len(s) for s in sequences])[:, None]
        truth = np.zeros((n, width), np.int64)
        for i, kinds in enumerate(labels):
            truth[i, :len(kinds)] = kinds
        gold = np.eye(count)[truth] * there[..., None]
        gold_pairs = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
        weights = [np.zeros((len(names) + 1, count)), np.zeros((count, count))]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
        for step in range(1, steps + 1):
            scores = weights[0][x].sum(axis=2)
            forward, backward = np.zeros((n, width, count)), np.zeros((n, width, count))
            forward[:, 0] = scores[:, 0]
            for t in range(1, width):
                moved = np.logaddexp.reduce(forward[:, t - 1, :, None] + weights[1], axis=1) + scores[:, t]
                forward[:, t] = np.where(there[:, t, None], moved, forward[:, t - 1])
            for t in range(width - 2, -1, -1):
                moved = np.logaddexp.reduce(weights[1] + (scores[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
                backward[:, t] = np.where(there[:, t + 1, None], moved, 0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)
            single = np.exp(forward + backward - total[:, None, None]) * there[..., None]
            pairs = np.exp(forward[:, :-1, :, None] + weights[1] + (scores + backward)[:, 1:, None]
                           - total[:, None, None, None]) * there[:, 1:, None, None]
            slope = [np.zeros_like(weights[0]), gold_pairs - pairs.sum(axis=(0, 1))]
            for place in range(x.shape[2]):
                np.add.at(slope[0], x[..., place], gold - single)
            for weight, (mean, square), change in zip(weights, moments, slope):
                change -= 0.1 * weight
                mean += 0.1 * (change - mean)
                square += 0.01 * (change ** 2 - square)
                weight += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            weights[0][0] = 0
        return cls(features, *weights)

    def label(self, sequences: list[list[str]]) -> list[list[int]]:
        """Likeliest labels of each sequence by Viterbi search.

        Sequences of like length are searched together, about ``BATCH_WORDS`` words at a time; of longer ones the scores are
        carried on from slice to slice, so only the labels to go back by take memory in proportion.
        """
        labels: list[list[int]] = [[] for _ in sequences]
        batch: list[int] = []
        for i in sorted(range(len(sequences)), key=lambda i: len(sequences[i])):
            if batch and (len(batch) + 1) * len(sequences[i]) > BATCH_WORDS:
                self._label_together(sequences, batch, labels)
                batch = []
            if sequences[i]:
                batch.append(i)
        if batch:
            self._label_together(sequences, batch, labels)
        return labels

    def _label_together(self, sequences: list[list[str]], batch: list[int], labels: list[list[int]]) -> None:
        lengths = np.array([len(sequences[i]) for i in batch])
        count, width = self.transition.shape[0], int(lengths.max())
        back = np.zeros((width, len(batch), count), np.int8)
        best, step = np.zeros((len(batch), count)), max(1, BATCH_WORDS // len(batch))
        for start in range(0, width, step):
            # Words at the edges of a slice need the shapes of their neighbours outside it.
            before = min(start, 1)
            parts = [word_features(sequences[i][start - before:start + step + 1])[before:before + step] for i in batch]
            scores = self.emission[self._padded(parts, self.features)].sum(axis=2)
            for t in range(start, start + scores.shape[1]):
                paths = best[:, :, None] + (self.transition if t else np.where(np.eye(count, dtype=bool), 0.0, -np.inf))
                there = (t < lengths)[:, None]
                back[t] = np.where(there, paths.argmax(axis=1), np.arange(count))
                best = np.where(there, paths.max(axis=1) + scores[:, t - start], best)
        at = best.argmax(axis=1)
        found = np.zeros((len(batch), width), np.int8)
        for t in range(width - 1, -1, -1):
            found[:, t] = at
            at = back[t][np.arange(len(batch)), at]
        for i, row, length in zip(batch, found, lengths):
            labels[i] = row[:length].tolist()


def telling_passages(text: str) -> list[list[tuple[int, int]]]:
    """Word positions around digits and @ signs, in passages that end where ``CONTEXT_WORDS`` words have neither."""
    marks = [match.start() for match in _TELLING.finditer(text)]
    if not marks:
        return []
    words = [match.span() for match in _WORD.finditer(text)]
    hits = np.unique(np.searchsorted([start for start, _ in words], marks, "right") - 1)
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > 2 * CONTEXT_WORDS) + 1)
    return [words[max(0, run[0] - CONTEXT_WORDS):run[-1] + CONTEXT_WORDS + 1] for run in runs]


def labelled_passages(texts) -> tuple[list[list[str]], list[list[int]]]:
    """Passages whose words carry the kind that the patterns found there; those with a failed match are left out."""
    sequences, labels = [], []
    for text in texts:
        good, failed = pattern_spans(text)
        unclear = [span for span in failed if span[0] != 2 or len(_digits(text[span[1]:span[2]])) > 12]
        for passage in telling_passages(text):
            if any(start < passage[-1][1] and end > passage[0][0] for _, start, end in unclear):
                continue
            sequences.append([text[a:b] for a, b in passage])
            labels.append([next((kind + 1 for kind, start, end in good if start < b and end > a), 0) for a, b in passage])
    return sequences, labels


def _accepted(kind: int, found: str) -> bool:
    digits = _digits(found)
    return ((kind == 0 and bool(re.fullmatch(r"[^\s@]+\s?@\s?[^\s@]+\.[^\s@]+", found)))
            or (kind == 1 and len(re.findall("[0-9]+", found)) == 4 and _small_parts(found))
            or (kind == 2 and 16 <= len(digits) <= 19 and luhn(digits)) or (kind == 3 and 8 <= len(digits) <= 15))


def added_spans(texts: list[str], base: list[list[Span]], labeller: WordLabeller) -> list[list[Span]]:
    """Spans the random field finds beside the pattern spans of each text, if they pass the check of their kind."""
    passages = [(i, passage) for i, text in enumerate(texts) for passage in telling_passages(text)]
    passages.sort(key=lambda item: len(item[1]))
    added: list[list[Span]] = [[] for _ in texts]
    for first in range(0, len(passages), 256):
        part = passages[first:first + 256]
        labels = labeller.label([[texts[i][a:b] for a, b in passage] for i, passage in part])
        for (i, passage), kinds in zip(part, labels):
            cuts = [0, *(k for k in range(1, len(kinds)) if kinds[k] != kinds[k - 1]), len(kinds)]
            for a, b in zip(cuts, cuts[1:]):
                if not kinds[a]:
                    continue
                kind, start, end = kinds[a] - 1, passage[a][0], passage[b - 1][1]
                found = texts[i][start:end]
                start += len(found) - len(found.lstrip(".,;:\"'[]<>!?"))
                end -= len(found) - len(found.rstrip(".,;:\"'[]<>!?"))
                if _accepted(kind, texts[i][start:end]) and not any(s < end and e > start for _, s, e in base[i]):
                    added[i].append((kind, start, end))
    return added


def train(docs: DataFrame, limit: int = LEARNED_DOCUMENTS) -> WordLabeller | None:
    """Learn from passages of at most ``limit`` documents, those with the smallest hashes of doc_id.

    Only the passages around digits and @ signs reach the driver. None if no personal data are among them.
    """

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequences, labels = labelled_passages(batch["text"])
            yield pd.DataFrame({"words": sequences, "kinds": labels})

    chosen = docs.where("doc_id is not null").select(F.col("doc_id").alias("_chosen")).distinct().orderBy(
        F.xxhash64("_chosen")).limit(limit)
    table = docs.where("text is not null").join(F.broadcast(chosen), F.col("doc_id") == F.col("_chosen")).select(
        "text").mapInPandas(passages, "words array<string>, kinds array<int>").where(
        f"size(words) <= 40").orderBy(F.xxhash64("words")).limit(limit).toPandas()
    if not any(any(kinds) for kinds in table["kinds"]):
        return None
    return WordLabeller.train([list(words) for words in table["words"]], [list(kinds) for kinds in table["kinds"]])


def _named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, labeller: WordLabeller | None) -> DataFrame:
    """Personal data of every row: ``doc_id``, the number of spans of each kind, a digest of the pattern spans, all
    ``spans`` as kind:start:end, in characters, the end exclusive, and how many of each kind the patterns alone found.
    Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(labeller)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text if isinstance(text, str) else "" for text in batch["text"]]
            base = [pattern_spans(text)[0] if _TELLING.search(text) else [] for text in texts]
            added = added_spans(texts, base, shared.value) if shared.value else [[]] * len(texts)
            spans = [a + b for a, b in zip(base, added)]
            out = pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64")})
            for kind, name in enumerate(KINDS):
                out[f"n_{name}"] = [sum(span[0] == kind for span in found) for found in spans]
            out["base_sha256"] = [hashlib.sha256(_named(found).encode()).hexdigest() for found in base]
            out["spans"] = list(map(_named, spans))
            for kind, name in enumerate(KINDS):
                out[f"base_{name}"] = [sum(span[0] == kind for span in found) for found in base]
            yield out

    counts, base_counts = (", ".join(f"{prefix}_{kind} long" for kind in KINDS) for prefix in ("n", "base"))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        find, f"doc_id long, {counts}, base_sha256 string, spans string, {base_counts}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents; the counts are those of the patterns, ``spans`` also has what the random field adds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counts = [F.col(f"base_{kind}").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs, train(docs)).select("doc_id", *counts, "base_sha256", "spans")
