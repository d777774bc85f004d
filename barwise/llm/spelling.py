"""Spelling variants: words that differ by one letter, and the common form that a rare one stands for.

Words are indexed by grams of variable length. A gram starts at every letter and grows until few words hold it, so that
lists stay short. One edit only changes the grams across its place. A word therefore looks into the lists of just so many
of its rarest grams that no place lies within all of them: any near word still has one of them, at nearly the same place.
Pairs found there are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from barwise.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
SHORTEST_GRAM = 3
MAX_FREQUENT = 1 << 15
MIN_LIST = 64
FORM_RATIO = 10

_START, _END = "^", "$"


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of runs of letters with A-Z lower-cased. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    lowered = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.explode(runs).alias("run")).groupBy(lowered.alias("word")).agg(F.count("*").alias("n")).where(
        F.col("n") >= min_count)


def frequent_grams(words: DataFrame, longest: int, most: int = MAX_FREQUENT) -> dict[str, int]:
    """Grams of up to ``longest`` letters that many words hold, with their numbers of words.

    What counts as many grows with the words, so that there can't be more than ``most`` such grams.
    """
    marked = F.concat(F.lit(_START), "word", F.lit(_END))
    places = words.select(marked.alias("marked"), F.explode(F.sequence(F.lit(1), F.length(marked))).alias("at"))
    sizes = places.select("marked", "at", F.explode(F.sequence(F.lit(SHORTEST_GRAM), F.lit(longest))).alias("size"))
    grams = sizes.where(F.col("at") + F.col("size") <= F.length("marked") + 1).select(
        F.substring("marked", F.col("at"), F.col("size")).alias("gram"))
    total = words.agg(F.coalesce(F.sum(F.length("word") * (longest - SHORTEST_GRAM + 1)), F.lit(0))).first()[0]
    limit = max(MIN_LIST, -(-total // most))
    return dict(map(tuple, grams.groupBy("gram").count().where(F.col("count") > limit).toLocalIterator()))


def word_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int]]:
    """The gram at each place of a word that has one, with marks for the word's start and end."""
    marked = _START + word + _END
    grams = []
    for at in range(len(marked) - SHORTEST_GRAM + 1):
        end, last = at + SHORTEST_GRAM, min(at + longest, len(marked))
        while end < last and marked[at:end] in frequent:
            end += 1
        grams.append((marked[at:end], at))
    return grams


def rarest_apart(grams: list[tuple[str, int]], frequent: dict[str, int]) -> list[int]:
    """Places of the two grams without a common letter that the fewest words hold: one edit can't change both."""
    costs = [(frequent.get(gram, 0), -len(gram)) for gram, _ in grams]
    pairs = ((costs[i][0] + costs[j][0], costs[i][1] + costs[j][1], i, j)
             for i, (gram, at) in enumerate(grams) for j in range(at + len(gram), len(grams)))
    return list(min(pairs)[2:])


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words one inserted, deleted or replaced letter apart, in both directions.

    ``words`` has distinct ``word`` of ``min_length`` letters or more (at least 4), and ``n``.
    """
    if min_length <= SHORTEST_GRAM:
        raise ValueError(f"words of {SHORTEST_GRAM} letters or fewer can't be told apart by grams")
    longest = max(SHORTEST_GRAM, min_length - 2)  # leaves room for a second gram behind the first
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [word_grams(word, frequent.value, longest) for word in batch["word"]]
            yield pd.DataFrame({"word": batch["word"], "n": batch["n"], "size": batch["word"].map(len),
                                "grams": [[gram for gram, _ in held] for held in grams],
                                "rare": [rarest_apart(held, frequent.value) for held in grams]})

    indexed = materialize(words.select("word", "n").mapInPandas(
        index, "word string, n long, size int, grams array<string>, rare array<int>"))
    lists = indexed.select("word", "n", "size", F.posexplode("grams").alias("at", "gram"))
    # A gram stands at the same place in a word of equal length, and there or one further on in a longer one.
    keys = F.array(*[F.struct((F.col("at") + moved).alias("at"), (F.col("a_size") + longer).alias("size"))
                     for moved, longer in ((0, 0), (0, 1), (1, 1))])
    probes = indexed.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("size").alias("a_size"), "grams",
                            F.explode("rare").alias("at"))
    probes = probes.select("a", "a_n", "a_size", F.element_at("grams", F.col("at") + 1).alias("gram"), F.explode(keys).alias("key"))
    probes = probes.select("a", "a_n", "a_size", "gram", "key.at", "key.size")
    pairs = probes.join(lists, ["gram", "at", "size"]).where(
        ((F.col("a_size") < F.col("size")) | (F.col("a") < F.col("word"))) & (F.levenshtein("a", "word", 1) == 1)).select(
        "a", "a_n", F.col("word").alias("b"), F.col("n").alias("b_n")).distinct()
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def group_variants(words: DataFrame, min_length: int = MIN_LENGTH, ratio: int = FORM_RATIO) -> DataFrame:
    """Each word with its common form: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    The form is the most frequent near word (of equal ones the first), if it occurs ``ratio`` times as often or more; the
    root is reached by following forms to the last. Frequencies grow along the way, so 64 steps reach any root.
    """
    best = near_words(words, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    known = words.select("word", "n").join(best, "word", "left")
    common = -F.col("best.n") >= ratio * F.col("n")
    known = materialize(known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.n")).alias("form_n")))
    steps = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(6):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return known.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
