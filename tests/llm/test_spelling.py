"""Near words against comparing all pairs, at any split of the vocabulary."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from roadpulse.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(words: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: [v for v in words if v != w and one_edit(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


@pytest.mark.parametrize("alphabet, length", [("ab", 6), ("abcé", 5)])
def test_acceptor_finds_each_pair_once(alphabet, length):
    rng = random.Random(1)
    words = sorted({"".join(rng.choices(alphabet, k=rng.randrange(length + 1))) for _ in range(150)})
    acceptor = spelling.Acceptor(words)
    assert acceptor.size[acceptor.start] == len(words)
    found = Counter(tuple(sorted(p)) for p in acceptor.one_edit_apart(length + 1))
    assert found == Counter(p for p in itertools.combinations(range(len(words)), 2) if one_edit(words[p[0]], words[p[1]]))


def test_acceptor_shares_the_rests_of_words():
    words = sorted("".join(w) for w in itertools.product("abcd", repeat=6))
    assert len(spelling.Acceptor(words).final) == 7


@pytest.mark.parametrize("limit", [2, 30, 20_000])
def test_variants_equal_comparing_all_pairs(spark, limit):
    rng = random.Random(2)
    frequent = ["".join(rng.choices("abcdé", k=rng.randrange(3, 9))) for _ in range(40)]
    texts = []
    for word in frequent:
        for times in (400, 60, 9, 3):
            texts += [" ".join([word.upper()] * times)]
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice("abcdé") + word[at + rng.randrange(2) :]
    counts = Counter(w for t in texts for w in t.lower().replace("É", "é").split())
    docs = spark.createDataFrame([(t.replace("É", "é"), "x", 1) for t in texts] + [(None, None, None), ("", "", 0), ("12 - ,", "", 0)],
                                 "text string, word string, n int")
    found = spelling.spelling_variants(docs, least_length=4, limit=limit)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == brute({w: n for w, n in counts.items() if n >= 5 and len(w) >= 4})
    assert any(r.form and r.root != r.form for r in rows)


def test_very_long_words_and_no_rows(spark):
    long = "ab" * 40_000
    docs = spark.createDataFrame([(f"{long} " * 50 + f"x{long} " * 6,)], "text string")
    found = {len(r.word): (len(r.root), r.n_near) for r in spelling.spelling_variants(docs).collect()}
    assert found == {80_000: (80_000, 1), 80_001: (80_000, 1)}
    assert spelling.spelling_variants(docs.where("false")).count() == 0
