"""Personal data in text: sure spans by pattern, and doubtful ones by weak supervision.

Emails, IP addresses, payment cards and phone numbers in full form are taken by their patterns. Looser forms
(a card that fails its check digit, a phone number without country code, social security numbers, IBANs, emails
with words for their signs) are candidates. Three labelers vote on each: its exact form, a gazetteer of known
prefixes and endings, and words nearby. No labels are needed: expectation-maximisation finds how reliable each
labeler is from where they agree, over all candidates of the corpus. A logistic span classifier is then
trained on the resulting probabilities and decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import land, span_text, table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "local_phone", "card_like", "spoken_email")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE = {
    "national_id": re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", re.A),
    "iban": re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b", re.A),
    "local_phone": re.compile(r"(?<![\d+(.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])", re.A),
    "spoken_email": re.compile(r"\b[\w.+-]{1,64} ?[\[(] ?at ?[\])] ?[\w-]{1,64} ?[\[(] ?dot ?[\])] ?[a-z]{2,12}\b", re.A | re.I),
}

# Gazetteer: how known cards begin, country codes of IBANs, endings of mail domains.
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
IBAN_COUNTRIES = ("AT", "BE", "CH", "DE", "DK", "ES", "FI", "FR", "GB", "IE", "IT", "NL", "NO", "PL", "PT", "SE")
MAIL_ENDINGS = ("com", "org", "net", "edu", "de", "fr", "es", "uk", "io")
CONTEXT = re.compile(
    r"\b(?:call|phone|tel|mobile|fax|mail|contact|card|visa|credit|account|iban|bank|ssn|social|passport|id|"
    r"telefon|konto|karte|appel|compte|carte|correo|cuenta|tarjeta)\b", re.I)
NEAR = 40


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost email addresses, found from their @ so that long runs of letters cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        begin = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = _DOMAIN.match(text, at) if begin < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield begin, free
        at = text.find("@", free)


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", a, b) for a, b in emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()


def loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in _LOOSE.items():
        yield from ((kind, m.start(), m.end()) for m in pattern.finditer(text))
    for m in _CARD.finditer(text):
        if 14 <= len(d := _digits(m[0])) <= 19 and not passes_luhn(d):
            yield "card_like", m.start(), m.end()


def votes(kind: str, value: str, before: str) -> tuple[int, int, int]:
    """What form, gazetteer and context say: 1 personal, 0 not, -1 nothing."""
    digits = _digits(value)
    if kind == "card_like":
        form = int(len(digits) == 16)
        known = int(digits.startswith(CARD_STARTS))
    elif kind == "national_id":
        form = int(digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000")
        known = -1
    elif kind == "iban":
        moved = value.replace(" ", "")[4:] + value[:4]
        form = int(int("".join(str(int(c, 36)) for c in moved)) % 97 == 1)
        known = int(value[:2] in IBAN_COUNTRIES)
    elif kind == "local_phone":
        form, known = int(digits[0] not in "01" and digits[3] not in "01"), -1
    else:
        form, known = 1, int(value.rsplit(None, 1)[-1].lower().strip("])").endswith(MAIL_ENDINGS))
    return form, known, 1 if CONTEXT.search(before) else -1


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind_type = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32()),
                           ("signature", pa.string())])
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            sure = [(a, KINDS.index(k), k, b, None) for k, a, b in base_spans(text)]
            begins = sorted(s[0] for s in sure)
            reach = [0, *accumulate((end for _, end in sorted((s[0], s[3]) for s in sure)), max)]
            for k, a, b in loose_spans(text):
                # Of the sure spans that begin before b, none may reach beyond a.
                if reach[bisect_left(begins, b)] <= a:
                    v = votes(k, text[a:b], text[max(0, a - NEAR) : a])
                    sure.append((a, KINDS.index(k), k, b, ":".join(map(str, (k, *v)))))
            found.append([dict(zip(("start", "rank", "kind", "end", "signature"), s)) for s in sorted(sure, key=lambda s: s[:4])])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind_type))], ["doc_id", "found"])


def reliabilities(seen: np.ndarray, times: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that candidates are personal, from votes (rows of 1, 0, -1) seen so many times.

    Expectation-maximisation over the share of personal candidates and each labeler's two hit rates. It starts
    from labelers that are right four times in five, and each keeps the weight of ten such votes.
    """
    right = np.full((2, seen.shape[1]), [[0.2], [0.8]])
    share = 0.5
    for _ in range(rounds):
        odds = np.full(len(seen), np.log(share / (1 - share)))
        for j in range(seen.shape[1]):
            yes, no = seen[:, j] == 1, seen[:, j] == 0
            odds += yes * np.log(right[1, j] / right[0, j]) + no * np.log((1 - right[1, j]) / (1 - right[0, j]))
        p = 1 / (1 + np.exp(-odds))
        share = float(np.clip((p @ times + 5) / (times.sum() + 10), 0.01, 0.99))
        for c, weight in ((0, 1 - p), (1, p)):
            for j in range(seen.shape[1]):
                cast = (seen[:, j] >= 0) * times * weight
                right[c, j] = (cast @ (seen[:, j] == 1) + (8 if c else 2)) / (cast.sum() + 10)
    return p


def train_spans(signatures: list[str], times: list[int], rounds: int = 500) -> dict[str, float]:
    """Probability of each signature (kind and votes) under a logistic model of the labelers' joint opinion."""
    if not signatures:
        return {}
    parts = [s.split(":") for s in signatures]
    seen, n = np.array([[int(v) for v in p[1:]] for p in parts]), np.array(times, float)
    soft = reliabilities(seen, n)
    x = np.array([[1.0, *((v == 1) - (v == 0) for v in row), *(p[0] == k for k in KINDS)] for row, p in zip(seen.tolist(), parts)], float)
    w, weight = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        w += 2 * (x.T @ (weight * (soft - p)) - 1e-3 * w)
    return dict(zip(signatures, 1 / (1 + np.exp(-x @ w))))


def personal_spans(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id and the personal spans (start, rank, kind, end, signature) of every text, by start and kind.

    Null and empty texts have none. Repeated rows keep their own result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = land(rows.mapInArrow(_scan, (
        "doc_id long, found array<struct<start:int,rank:int,kind:string,end:int,signature:string>>")), "pii")
    # The number of signatures is bounded: kinds times three votes of three values.
    counts = found.select(F.explode("found.signature").alias("s")).where("s is not null").groupBy("s").count().orderBy("s").collect()
    chance = train_spans([r["s"] for r in counts], [r["count"] for r in counts])
    personal = [s for s, p in chance.items() if p >= threshold]
    return found.select("doc_id", F.filter(
        "found", lambda s: s["signature"].isNull() | s["signature"].isin(personal)).alias("found"))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def document_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of the corpus: counts, a digest of the sure spans, and all spans."""
    sure = F.filter("found", lambda s: s["signature"].isNull())
    return personal_spans(table(spark, folder, "documents")).select(
        "doc_id", *[_count(k) for k in BASE_KINDS], F.sha2(span_text(sure), 256).alias("base_sha256"),
        span_text(F.col("found")).alias("spans"))
