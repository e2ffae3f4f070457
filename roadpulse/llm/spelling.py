"""Group words with their spelling variants: words that differ by one letter, led by the most frequent one.

Near words come from finite-state composition: an acceptor of the vocabulary, a transducer that makes exactly one edit,
and the acceptor again accept just the pairs of near words. The vocabulary is never in one place. Words of which all
begin and end alike share an initial state, and each such group has its own minimal acceptor. Groups are told apart by
where the edit may lie, and the range of places is halved until every group is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import land, lower_ascii, small_if_proven

LETTERS = r"[A-Za-zÀ-ÿ]"

LEAST_LENGTH = 6
LEAST_TIMES = 5
FORM_RATIO = 5
"""A word is a variant of a near word that occurs at least this many times as often."""

GROUP_WORDS = 20_000
"""Groups with more words are split, unless only one place is left for the edit: two letters vary then at most."""

GROUP = ["shorter", "low", "high", "head", "tail"]
NEAR = "word string, n_near long, form_n long, form string"


class Acceptor:
    """The minimal automaton of sorted, distinct words: equal rests of words share their states.

    An arc leads to a state and knows how many words of its origin come before those that take it, so every path
    gives the place of its word in the list.
    """

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.size: list[int] = []
        known: dict[tuple, int] = {}
        open_states: list[list] = [[False, []]]  # those of the last word, still without a number

        def close(depth: int) -> None:
            while len(open_states) > depth + 1:
                state = self._state(*open_states.pop(), known)
                open_states[-1][1][-1][1] = state

        last = ""
        for word in words:
            depth = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(last, word)))
            close(depth)
            for letter in word[depth:]:
                open_states[-1][1].append([letter, None])
                open_states.append([False, []])
            open_states[-1][0] = True
            last = word
        close(0)
        self.start = self._state(*open_states.pop(), known)

    def _state(self, final: bool, arcs: list[list], known: dict[tuple, int]) -> int:
        """The number of the state with this meaning, a new one if there is none."""
        key = (final, *map(tuple, arcs))
        if key not in known:
            known[key] = len(self.final)
            before, out = int(final), {}
            for letter, to in arcs:
                out[letter] = (to, before)
                before += self.size[to]
            self.final.append(final)
            self.arcs.append(out)
            self.size.append(before)
        return known[key]

    def common(self, a: int, i: int, b: int, j: int, but: str | None = None) -> Iterator[tuple[int, int]]:
        """Places of the words that go on alike from states a and b, whose first words are i and j.

        The first letter must not be `but`.
        """
        todo = [(a, i, b, j)]
        while todo:
            a, i, b, j = todo.pop()
            if a == b:
                yield from zip(range(i, i + self.size[a]), range(j, j + self.size[a]))
                continue
            if self.final[a] and self.final[b]:
                yield i, j
            others = self.arcs[b]
            for letter, (to, before) in self.arcs[a].items():
                if letter in others and letter != but:
                    other, gap = others[letter]
                    todo.append((to, i + before, other, j + gap))
            but = None

    def one_edit_apart(self, places: int) -> Iterator[tuple[int, int]]:
        """Places of all pairs of words that first differ before letter `places`, each pair once.

        This walks the composition: both words copy the same letters, one edit parts them, and they go on alike.
        """
        todo = [(self.start, 0, 0)]
        while todo:
            state, first, depth = todo.pop()
            arcs = list(self.arcs[state].items())
            for k, (letter, (to, before)) in enumerate(arcs):
                for _, (other, gap) in arcs[k + 1 :]:  # a letter replaced
                    yield from self.common(to, first + before, other, first + gap)
                if len(arcs) > 1 or self.final[state]:  # a letter that only one word has
                    yield from self.common(state, first, to, first + before, but=letter)
                if depth + 1 < places and self.size[to] > 1:
                    todo.append((to, first + before, depth + 1))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each group; its rows follow one another, sorted by what varies."""
    columns = [*GROUP, "middle", "n"]
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    found = []
    for (shorter, low, high, head, tail), group in groupby(rows, key=lambda row: row[:5]):
        members = [(middle, n) for *_, middle, n in group]
        if len(members) == 1:
            continue
        near, best = [0] * len(members), [(0, "")] * len(members)
        longer = [len(head) + len(middle) + len(tail) > shorter for middle, _ in members]
        for pair in Acceptor([middle for middle, _ in members]).one_edit_apart(high - low):
            if longer[pair[0]] and longer[pair[1]]:
                continue  # two words of the longer length meet in the group of that length
            for own, other in (pair, pair[::-1]):
                near[own] += 1
                middle, n = members[other]
                best[own] = min(best[own], (-n, middle))
        found += [(head + members[i][0] + tail, count, -best[i][0], head + best[i][1] + tail) for i, count in enumerate(near) if count]
        if len(found) >= 10_000:
            yield _table(found)
            found = []
    yield _table(found)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice, for an edit in the lower and in the upper half of its places."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
    return rows.withColumn("half", F.explode(halves)).select("word", "n", "shorter", "half.low", "half.high")


def _grouped(rows: DataFrame) -> DataFrame:
    """The rows with head and tail, the letters that both words must share if their edit lies from `low` to `high`."""
    tail = F.greatest(F.lit(0), F.col("shorter") - F.col("high"))
    return rows.select(
        "word", "n", "shorter", "low", "high", F.expr("left(word, low)").alias("head"), F.right("word", tail).alias("tail"))


def groups(words: DataFrame, least_length: int = LEAST_LENGTH, limit: int = GROUP_WORDS) -> DataFrame:
    """The groups in which near words meet, each pair in exactly one: the columns of GROUP, word and n.

    A pair belongs to the length of its shorter word and to the place where its words first differ.
    """
    length = F.char_length("word")
    shorter = F.explode(F.filter(F.array(length, length - 1), lambda n: n >= least_length))
    rows = _grouped(_halved(
        words.select("word", "n", shorter.alias("shorter")).withColumn("low", F.lit(0)).withColumn("high", F.col("shorter") + 1)))
    while True:
        sizes = rows.where("high - low > 1").groupBy(*GROUP).count().where(F.col("count") > limit)
        crowded = land(sizes.select(*GROUP), "spelling")
        if crowded.isEmpty():
            return rows
        crowded = small_if_proven(crowded)
        rows = land(_grouped(_halved(rows.join(crowded, GROUP, "left_semi"))).unionByName(
            rows.join(crowded, GROUP, "left_anti")), "spelling")


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH, limit: int = GROUP_WORDS) -> DataFrame:
    """word, n, n_near, and the near word of largest n (form, form_n; of equal ones the least) of distinct words with n.

    Words without near words have n_near 0 and no form.
    """
    rows = groups(words, least_length, limit)
    middle = F.expr("substring(word, low + 1, char_length(word) - low - char_length(tail))")
    sorted_groups = rows.withColumn("middle", middle).repartition(*GROUP).sortWithinPartitions(*GROUP, "middle")
    found = sorted_groups.select(*GROUP, "middle", "n").mapInArrow(_near, NEAR)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("order"), "form")))
    return (
        words.select("word", "n").unionByName(found, allowMissingColumns=True).groupBy("word")
        .agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best.alias("best"))
        .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))
    )


def roots(forms: DataFrame) -> DataFrame:
    """word and root, where the forms (word, form) of each word end. Forms must not lead in a circle.

    Each pass doubles the steps taken, so a chain of n forms needs about log2(n) passes.
    """
    reached = land(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = land(reached.join(onward, "root", "left").select("word", "root", "next"), "spelling")
        if further.where("next is not null").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("next", "root").alias("root"))


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_times: int = LEAST_TIMES) -> DataFrame:
    """word and n of the runs of Latin letters, A-Z in lower case, that are long and frequent enough."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_times)


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_times: int = LEAST_TIMES,
                      limit: int = GROUP_WORDS) -> DataFrame:
    """Every word of the documents' texts with its form and root: word, form, root, n, n_near, form_n.

    The form is the word's most frequent near word if that occurs FORM_RATIO times as often, else null. The root
    is where forms of forms end, the word itself without any. Null texts have no words, repeated rows count each, texts
    of any length count whole, only the column text is read, and an empty table has no words.
    """
    words = land(count_words(docs, least_length, least_times), "spelling")
    leads = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = land(near_words(words, least_length, limit).withColumns(
        {"form": F.when(leads, F.col("form")), "form_n": F.when(leads, F.col("form_n"))}), "spelling")
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
