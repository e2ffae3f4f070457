"""Token counts against the tokenizer on whole texts, and fill-in-the-middle examples against a plain rebuild."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from sentencepiece import SentencePieceProcessor

from roadpulse.llm import infill, tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
ODD = [
    None, "", " ", "\n", "a\n\n b", "one two  three   four", "<s> not special </s>", "tabs\tand odd　spaces ", "▁a▁ b",
    "é é ﬁ ① ​", "\U0001f600" * 40, "\0 x", "x" * 3000, "no spaces," * 500, "7" * 1000 + " " * 1000, "中文" * 700,
]
SCHEMA = "doc_id long, text string, n_bytes string, n int, form array<int>, sha256 int"
"""The columns after text are there to clash with those of the results."""


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, [2], 3) for i, t in enumerate(texts)], SCHEMA)


def texts_of(seed, n=60):
    rng = random.Random(seed)
    letters = "abcdeeeiou  \n\n.,7<>éß中\U0001f600"
    return ["".join(rng.choices(letters, k=rng.randrange(400))) for _ in range(n)]


@pytest.mark.parametrize("size", [1, 7, 100])
def test_cut_texts_have_as_many_tokens_as_whole_ones(size, monkeypatch):
    monkeypatch.setattr(tokens, "BATCH_BYTES", 500)
    encoder, model = tokens.Encoder(MODEL), SentencePieceProcessor(model_file=MODEL)
    pieces = encoder.pieces
    monkeypatch.setattr(encoder, "pieces", lambda text: pieces(text, size))
    texts = [t or "" for t in ODD + texts_of(1)]
    assert encoder.lengths(texts) == [len(model.encode(t)) for t in texts]
    assert "".join(p[k > 0:] for k, p in enumerate(pieces(texts[5], size))) == texts[5]


def test_token_counts_of_documents(spark):
    model = SentencePieceProcessor(model_file=MODEL)
    long = "A long text, with many words and no end. " * 25_000
    texts = [*ODD, long, long]
    found = {r.doc_id: tuple(r)[1:] for r in tokens.count_tokens(documents(spark, texts), limit=300).collect()}
    assert found == {
        i: (len((t or "").encode()), n := len(model.encode(t or "")), n > 300) for i, t in enumerate(texts)}
    assert tokens.count_tokens(documents(spark, texts).where("false")).count() == 0


def plainly(doc_id, text, seed, percent, spm_percent):
    """The example built by joining strings."""
    h = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < spm_percent:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("settings", [(7, 100, 50), (1, 40, 90)])
def test_examples_equal_joined_strings_and_restore_their_documents(spark, monkeypatch, settings):
    monkeypatch.setattr(infill, "FLUSH_BYTES", 2000)
    texts = [*ODD, "has <M> inside\nalready", "line\r\n" * 20_000, *texts_of(2)]
    made = infill.examples(documents(spark, texts), *settings)
    found = {r.doc_id: r for r in made.collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for i, t in enumerate(texts):
        want = plainly(i, t or "", *settings)
        assert tuple(found[i])[1:] == (*want, sha(want[-1]))
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}
    back = {r.doc_id: r for r in infill.restore(made).collect()}
    assert all((back[i].restored, back[i].restored_sha256) == (t or "", sha(t or "")) for i, t in enumerate(texts))


def test_examples_of_rows_without_id_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a\nb\nc"), (None, "a\nb\nc"), (1, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text) for r in infill.examples(rows).collect())
    assert found[0] == found[1] and found[2] == (1, "")
    assert infill.restore(infill.examples(rows.where("false"))).count() == 0
