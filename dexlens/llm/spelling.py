"""Groups spelling variants: rare words that are one letter away from a much more frequent one.

Comparing all words with each other would grow with the square of the vocabulary, so words meet only
through rare letter pairs (bigrams).  With all bigrams ordered by rarity:

* a word's *pivots* are two disjoint bigrams among its three rarest, chosen by dynamic programming to be as
  rare as possible.  One edit breaks at most one of them;
* a word's *prefix* is its three rarest bigrams, with every further place of the last of them.

Of two words one edit apart, the one whose prefix ends earlier has a pivot that survives in the other's
prefix.  The edit then lies wholly to the right or to the left of that bigram, and in the inner or the outer
half of that side.  So pivots and prefixes are joined on the bigram, its position, and the three quarters
or so of the word that the edit leaves alone; the edit distance of what meets is then checked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.llm.storage import stored

_PREFIX = 3


def bigram_counts(words: DataFrame, word: str = "word") -> dict[str, int]:
    """How often each bigram stands in the distinct words.  There are at most as many as pairs of letters."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("word").to_pylist():
                found.update(map(add, text, text[1:]))
        yield pa.RecordBatch.from_pydict({"gram": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    rows = words.select(F.col(word).alias("word")).mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row.gram: row.n for row in rows.collect()}


def choose_pivots(places: list[int], costs: list[int]) -> list[int]:
    """The two places at least two apart whose bigrams cost least together; ``places`` must ascend.

    Goes through the places once, keeping the cheapest single bigram that ends before the current one.
    """
    best = ended = None
    passed = 0
    for place, cost in zip(places, costs):
        while places[passed] <= place - 2:
            if ended is None or costs[passed] < costs[ended]:
                ended = passed
            passed += 1
        if ended is not None and (best is None or costs[ended] + cost < best[0]):
            best = costs[ended] + cost, places[ended], place
    return list(best[1:]) if best else []


def rare_bigrams(words: DataFrame, counts: dict[str, int]) -> DataFrame:
    """``words`` with the places of each word's ``pivots`` and ``prefix``, and how rare the prefix's ``last`` bigram is.

    Words of fewer than four letters have fewer than three bigrams and take no part.
    """
    order = sorted(counts, key=lambda gram: (counts[gram], gram))
    rank, cost = {gram: i for i, gram in enumerate(order)}, [counts[gram] for gram in order]

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pivots, prefixes, lasts = [], [], [], []
            for i, word in enumerate(batch.column("word").to_pylist()):
                ranks = list(map(rank.__getitem__, map(add, word, word[1:])))
                if len(ranks) < _PREFIX:
                    continue
                rarest = sorted(range(len(ranks)), key=ranks.__getitem__)[:_PREFIX]
                last = ranks[rarest[-1]]
                rarest.sort()
                rows.append(i)
                pivots.append(choose_pivots(rarest, [cost[ranks[place]] for place in rarest]))
                prefixes.append([place for place, r in enumerate(ranks) if r <= last])
                lasts.append(last)
            places = pa.list_(pa.int32())
            kept = batch.take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(pivots, places), pa.array(prefixes, places), pa.array(lasts, pa.int32())],
                names=["word", "n", "pivots", "prefix", "last"],
            )

    return words.select("word", "n").mapInArrow(choose, "word string, n long, pivots array<int>, prefix array<int>, last int")


def _untouched(places: str) -> str:
    """SQL for the keys of a word: for each bigram in ``places``, the parts of the word that one edit elsewhere leaves
    alone, as a hash.  The other word may be a letter shorter, so halves of both possible lengths are keys."""
    right, left = "(length(word) - p - 2)", "p"
    keys = []
    for side, size in (("right", right), ("left", left)):
        for shorter in (0, 1):
            half = f"(({size} - {shorter}) div 2)"
            if side == "right":
                found = f"xxhash64(0, p, left(word, cast(p + 2 + {half} AS int))), xxhash64(1, p, {half}, left(word, p + 2), right(word, cast({half} AS int)))"
            else:
                found = (
                    f"xxhash64(2, {half}, right(word, cast(length(word) - p + {half} AS int))), "
                    f"xxhash64(3, {half}, left(word, cast({half} AS int)), right(word, length(word) - p))"
                )
            keys.append(f"if({size} >= {shorter}, array({found}), array())")
    return f"array_distinct(flatten(transform({places}, p -> concat({', '.join(keys)}))))"


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words one inserted, deleted or replaced letter apart: ``word``, ``near`` and ``near_n``.

    ``words`` has distinct words of four letters or more in ``word`` and their counts in ``n``.
    """
    rare = stored(rare_bigrams(words, bigram_counts(words)), "bigrams")
    pivots = rare.selectExpr("word", "n", "last", f"explode({_untouched('pivots')}) AS key")
    prefixes = rare.selectExpr("word AS other", "n AS other_n", "last AS other_last", f"explode({_untouched('prefix')}) AS key")
    meets = "last <= other_last AND word <> other AND abs(length(word) - length(other)) <= 1 AND levenshtein(word, other, 1) = 1"
    found = pivots.join(prefixes, "key").where(meets)
    both = F.explode(F.expr("array(struct(word, other AS near, other_n AS near_n), struct(other AS word, word AS near, n AS near_n))"))
    return found.select(both.alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form``.

    Every step doubles how far a word looks ahead.  Counts grow with each form, so there are no circles and
    few steps.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = reached.join(ahead, "root", "left")
        step = stored(step.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        reached = step.select("word", "root")
        if step.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Per word: its ``form`` and ``root``, ``n``, the number of near words ``n_near``, and the form's count ``form_n``.

    ``words`` has distinct words in ``word`` and how often they occur in ``n``; rows without either are left out.
    A word's form is its most frequent near word (ties: the first in code-point order) if that is at least
    ``ratio`` times as frequent, else null.  Following forms to the end gives the root; a word without a form is its own.
    Words of fewer than four letters have no near words.
    """
    words = words.where("word IS NOT NULL AND n IS NOT NULL").select("word", F.col("n").cast("long").alias("n"))
    near = near_words(words)
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = F.col("best").isNotNull() & (-F.col("best.less") >= ratio * F.col("n"))
    found = words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
