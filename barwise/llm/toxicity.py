"""Toxicity of texts, read through common disguises.

A disguised word is taken as a noisy copy of a plain one: letters swapped for look-alike signs, spread out with
separators, or repeated. A Viterbi search over all readings of the word picks the one that a character model of
the corpus finds likeliest. The restored words are then compared with those that mark toxic texts in the labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from barwise.llm.labelled import held_out, labelled_texts
from barwise.llm.words import Memo, encoded, window_hashes, word_hashes

LABELLED = 10_000
MARKERS = 5_000
MIN_TEXTS = 4
SURE = 3.0
MIN_CHANCE = 0.7
CLOSE = 2
SETTLED = 512

# Signs that stand for letters in disguised words.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}

_LETTERS = 28  # boundary, a to z, any other letter
_CODES = np.zeros(256, np.int64)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = 27
_OUTSIDE = ".,;:?\"'()[]{}<>#%&=~`/\\"
_SPREAD = re.compile(r"(?<!\S)\S(?:[ \t]\S){3,}(?!\S)")
_DOUBLE = re.compile(r"(.)\1")
_TRIPLE = re.compile(r"(.)\1\1")
_SWAP, _DROP = -1.0, -0.5


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a letter after the two before it, ``[first, second, next]``, counted over all texts."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_LETTERS ** 3, np.int64)
        for batch in batches:
            for data in encoded(batch["text"]):
                for start in range(0, len(data), 1 << 20):
                    codes = _CODES[np.frombuffer(data, np.uint8)[max(0, start - 2):start + (1 << 20)]]
                    total += np.bincount((codes[:-2] * _LETTERS + codes[1:-1]) * _LETTERS + codes[2:],
                                         minlength=_LETTERS ** 3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    table = docs.select("text").mapInPandas(counts, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    model = np.full(_LETTERS ** 3, 0.1)
    model[table["gram"].to_numpy(dtype=np.int64)] += table["n"].to_numpy(dtype=np.float64)
    model = model.reshape(_LETTERS, _LETTERS, _LETTERS)
    return np.log(model / model.sum(axis=2, keepdims=True))


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def restore(word: str, model: np.ndarray | list, spaced: bool = False) -> str:
    """Likeliest plain reading of a lower-case word.

    Every character may stay a letter, stand for a look-alike letter, or be left out if it is a separator or
    repeats the one before; a state is the last two letters read. With ``spaced``, words may end and start between
    any two characters, and the reading has spaces there. In very long words the likeliest reading so far is settled every
    ``SETTLED`` characters, so that time and memory stay in proportion.
    """
    paths = {(0, 0): (0.0, "")}
    before, settled = "", []
    for place, char in enumerate(word, 1):
        readings = [(char, 0.0)] if char.isalpha() else [(letter, _SWAP) for letter in LOOK_ALIKES.get(char, "")]
        following: dict[tuple[int, int], tuple[float, str]] = {}
        if spaced:
            ended: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in paths.items():
                if b:
                    ended[b, 0] = max(ended.get((b, 0), (-np.inf, "")), (score + model[a][b][0], text + " "))
            paths = {**paths, **ended}
        for (a, b), (score, text) in paths.items():
            options = [((b, _code(letter)), score + cost + model[a][b][_code(letter)], text + letter) for letter, cost in readings]
            if char == before or not readings:
                options.append(((a, b), score + _DROP, text))
            for state, reached, read in options:
                if state not in following or following[state][0] < reached:
                    following[state] = (reached, read)
        paths, before = following, char
        if place % SETTLED == 0:
            state, (score, text) = max(paths.items(), key=lambda path: path[1])
            settled.append(text)
            paths = {state: (score, "")}
    return "".join(settled) + max((score + model[a][b][0], text) for (a, b), (score, text) in paths.items())[1]


def _marks(reading: str) -> list[str]:
    return [reading + ".", *(reading[:n] for n in (4, 5, 6) if len(reading) >= n)]


def word_marks(word: str, model: np.ndarray | list) -> tuple[str, ...]:
    """What a word can be known by: its plain reading, whole and by its first 4 to 6 letters, which endings share.

    The likeliest reading stands apart behind ``~``, as it may leave out a letter that belongs there: so doubled letters
    are seen through, and "ass" is still told from "as". Of a word without letters, often a number, only the whole
    reading counts. A run of single characters is known by the words it may hold.
    """
    if " " in word or "\t" in word:
        run = "".join(word.split())
        parts = {run, run[1:], run[:-1], run[1:-1], *restore(run.lower(), model, spaced=True).split()}
        return tuple({mark for part in parts if len(part) > 1 for mark in word_marks(part, model)})
    core = word.lower().strip(_OUTSIDE).rstrip("!")
    plain = core.isalpha()
    likeliest = restore(core, model) if not plain or _DOUBLE.search(core) else core
    if not likeliest:
        return ()
    if not any(map(str.isalpha, core)):
        return (f"~{likeliest}.",)
    reading = core if plain and not _TRIPLE.search(core) else likeliest
    return (*_marks(reading), *("~" + mark for mark in _marks(likeliest)))


def _words(text: str) -> list[str]:
    """Words of a text, and its runs of at least four single characters."""
    return [*text.split(), *_SPREAD.findall(text)]


def with_likeliest(kept: dict[str, float], chances: dict[str, float], model: np.ndarray | list) -> dict[str, float]:
    """Kept marks and, where ``chances`` has them too, the marks of their likeliest readings."""
    read = ["~" + restore(mark.rstrip("."), model) + "." * mark.endswith(".") for mark in kept]
    return kept | {mark: chances[mark] for mark in read if mark in chances}


def fewest_texts(toxic: int, clean: int, share: float) -> int:
    """Toxic texts that a mark without a clean one needs as evidence, in a sample of ``toxic`` and ``clean`` texts.

    Depends on how the two compare and on the ``share`` of toxic texts, not on how many labels there are.
    """
    likely = MIN_CHANCE / (1 - MIN_CHANCE) * (1 - share) / share * toxic / clean - 1
    return max(MIN_TEXTS, math.ceil(likely), math.ceil(SURE ** 2 * toxic / clean))


def learn_markers(docs: DataFrame, labels: DataFrame, model: np.ndarray, limit: int = LABELLED,
                  markers: int = MARKERS) -> dict[str, float]:
    """Up to ``markers`` word marks, and as many of likeliest readings, that set labelled toxic texts apart, with the chance that a text with one is toxic.

    Learns from at most ``limit`` labelled texts of each kind. Copies and most near copies count once, as they share
    the smallest hash of their phrases; else every word of a much copied text would look like a marker. A mark must
    occur in ``fewest_texts`` toxic texts, and in more than chance would give by ``SURE`` standard deviations;
    ``explaining_marks`` chooses among them. The chance assumes the share of toxic texts that the labels show.
    """
    table = model.tolist()

    @pandas_udf("long")
    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series([int(window_hashes(hashes, min(4, len(hashes))).min() >> np.uint64(1)) if len(hashes) else 0
                          for hashes in map(word_hashes, encoded(texts))], dtype="int64")

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        marks = Memo(lambda word: word_marks(word, table))
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                found[int(label)].update({mark for word in set(_words(text)) for mark in marks[word]})
        names = list(found[0].keys() | found[1].keys())
        yield pd.DataFrame({"mark": names, "clean": [found[0][m] for m in names], "toxic": [found[1][m] for m in names]})

    sample = labelled_texts(docs, labels, "toxic", limit).where("text is not null").withColumn(
        "sketch", sketch("text")).dropDuplicates(["label", "sketch"])
    sizes = dict(sample.groupBy("label").count().toPandas().itertuples(index=False))
    share = labels.where(~held_out()).agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not sizes.get(0) or not sizes.get(1):
        return {}
    toxic, clean = ((F.sum(kind) + 1) / size for kind, size in (("toxic", sizes[1]), ("clean", sizes[0])))
    chance = toxic * share / (toxic * share + clean * (1 - share))
    least = fewest_texts(sizes[1], sizes[0], share)
    even, both = sizes[1] / (sizes[0] + sizes[1]), F.col("texts") + F.col("clean_texts")
    sure = F.col("texts") - both * even >= SURE * F.sqrt(both * even * (1 - even))
    best = sample.select("text", "label").mapInPandas(counts, "mark string, clean long, toxic long").groupBy("mark").agg(
        F.sum("toxic").alias("texts"), F.sum("clean").alias("clean_texts"), chance.alias("chance")).where(
        (F.col("texts") >= least) & sure & (F.col("chance") >= MIN_CHANCE)).orderBy(
        F.desc("chance"), F.desc("texts"), "mark").limit(2 * markers)
    chances = dict(best.select("mark", "chance").toPandas().itertuples(index=False))

    @pandas_udf("array<string>")
    def marks_in(texts: pd.Series) -> pd.Series:
        marks = Memo(lambda word: [mark for mark in word_marks(word, table) if mark in chances and mark[0] != "~"])
        return pd.Series([sorted({mark for word in _words(text) for mark in marks[word]}) for text in texts], dtype=object)

    explained = sample.where("label = 1").select(marks_in("text").alias("marks")).toPandas()["marks"]
    return with_likeliest(explaining_marks([set(marks) for marks in explained], chances, least), chances, table)


def explaining_marks(texts: list[set[str]], chances: dict[str, float], least: float) -> dict[str, float]:
    """Marks that occur in ``texts``, the toxic ones, for their own sake and not by way of other words beside them.

    Marks within a factor ``CLOSE`` of the most frequent and the surest are kept outright, even if they mostly occur
    together; a stem only if ``least`` texts have it without a longer kept mark. Of the others, each next one is that
    which explains the most texts left, as long as it explains ``least``.
    """
    kept: dict[str, float] = {}
    found = Counter(mark for marks in texts for mark in marks)
    often = max(found.values(), default=0) / CLOSE
    doubt = (1 - max(map(chances.get, found), default=0.0)) * CLOSE
    strong = [mark for mark in found if found[mark] >= often and 1 - chances[mark] <= doubt]
    for mark in sorted(strong, key=lambda mark: (-len(mark), mark)):
        longer = {other for other in kept if other.startswith(mark)}
        if sum(mark in marks and marks.isdisjoint(longer) for marks in texts) >= least:
            kept[mark] = chances[mark]
    texts = [marks for marks in texts if marks.isdisjoint(kept)]
    while texts:
        found = Counter(mark for marks in texts for mark in marks)
        mark = max(found, key=lambda mark: (found[mark] * chances[mark], mark), default=None)
        if mark is None or found[mark] < least:
            break
        kept[mark] = chances[mark]
        texts = [marks for marks in texts if mark not in marks]
    return kept


def toxicity_score(spark: SparkSession, text: Column | str, model: np.ndarray, markers: dict[str, float]) -> Column:
    """Chance from 0 to 1 that a whole text is toxic: that of its strongest marker, 0 without one."""
    known = spark.sparkContext.broadcast((model.tolist(), markers))

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, chances = known.value
        memo = Memo(lambda word: max((chances.get(mark, 0.0) for mark in word_marks(word, table)), default=0.0))
        for texts in batches:
            yield pd.Series([max(map(memo.__getitem__, _words(text)), default=0.0) if isinstance(text, str) else 0.0
                             for text in texts], dtype="float64")

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = letter_model(docs)
    markers = learn_markers(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), model)
    return docs.select("doc_id", held_out().alias("held_out"),
                       toxicity_score(spark, F.col("text"), model, markers).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
