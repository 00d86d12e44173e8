"""Personal data against the plain patterns, and telling words against plain counts; all people and numbers are made up."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import disclosure_control

SCHEMA = "doc_id long, text string, spans string, personal int"  # the last two clash with names used inside
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    tests = [
        ("email", EMAIL, lambda m: True),
        ("ip", IP, lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        ("card", CARD, lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", PHONE, lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, pattern, fits in tests for m in pattern.finditer(text) if fits(m)]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    pieces = ["a.b@c.de", "@", "x@y", "é@q.fr", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-567", "+1 ((", "5", "-", ".", "ü", "0001.2.3.4", "a@b.c_d@e.f"]
    dirt = ["".join(rng.choice([*pieces, " ", " ", ""], 40)) for _ in range(150)]
    filler = ["red", "oak", "sand", "mill", "lake", "pine", "über", "fog", "hill", "moss"]
    words = lambda n: " ".join(rng.choice(filler, n))
    told = [f"{words(9)} Zorblatt {words(2)} z.b@mail.test {words(12)}" for _ in range(12)]
    copied = [f"{words(9)} Quibbel q@mail.test {words(9)}"] * 12
    return [*dirt, *told, *copied, *[words(60) for _ in range(30)], "Only Zorblatt here", "", None, "z" * 300_000, "1" * 100_000, "@" * 1000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], SCHEMA)


def test_fixed_forms_equal_the_plain_patterns(docs, texts):
    for r in disclosure_control.personal_data_report(docs).collect():
        text = texts[r.doc_id] or ""
        plain = plain_spans(text) if len(text) < 10_000 else []
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in plain).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in plain) for kind in ("email", "ip", "card", "phone")]
        assert r.spans.split(",")[: len(plain)] == ([f"{k}:{a}:{b}" for k, a, b in plain] or r.spans.split(",")[:0])


def test_telling_words_equal_plain_counts(docs, texts):
    near, settings, mentions, count = defaultdict(int), defaultdict(set), defaultdict(int), defaultdict(int)
    for text in texts:
        text = text or ""
        spans = plain_spans(text) if len(text) < 10_000 else []
        free = text
        for _, a, b in spans:
            free = free[:a] + " " * (b - a) + free[b:]
        term = re.compile(r"[A-Za-z0-9\x80-\U0010ffff]+")
        for w in term.findall(free):
            count[w.lower()] += 1
        for kind, a, b in spans:
            name = text[a:b].lower() if kind in ("email", "ip") else re.sub("[^0-9]", "", text[a:b])
            around = [*term.findall(free[:a])[-8:], *term.findall(free[b:])[:8]]
            mentions[name] += 1
            for w in {w.lower() for w in around}:
                near[name, w] += 1
                settings[name, w].add(" ".join(around).lower())
    total, expected = sum(count.values()), {}
    for (name, w), n in near.items():
        information = math.log2(total / mentions[name])
        share = 1 + math.log2(min(1, n / count[w])) / information
        if len(settings[name, w]) >= 5 and share >= 0.9:
            expected[w] = max(share, expected.get(w, 0))
    found = {r.term.decode(): r.share for r in disclosure_control.telling_terms(docs, 8, 5, 0.9).collect()}
    assert found == pytest.approx(expected) and "zorblatt" in found and "quibbel" not in found


def test_sanitised_texts(docs, texts):
    clean = disclosure_control.sanitised(docs)
    assert clean.columns == docs.columns
    rows = {r.doc_id: r.text for r in clean.collect()}
    assert rows.keys() == set(range(len(texts)))
    at = texts.index("Only Zorblatt here")
    assert rows[at] == "Only  here" and rows[at + 1] == "" and rows[at + 2] is None and rows[at + 3] == texts[at + 3]
    assert not any(EMAIL.search(t) for t in rows.values() if t and len(t) < 10_000)
    named = disclosure_control.sanitised(docs.where("text LIKE '%orblatt%'"), generalise=0.5, remove=1.1)
    assert {r.text for r in named.collect()} >= {"Only [name] here"}


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert disclosure_control.personal_data_report(nothing).count() == 0
    assert disclosure_control.sanitised(nothing).count() == 0
    assert disclosure_control.sanitised(spark.createDataFrame([(None, None, None, None)] * 2, SCHEMA)).where(F.col("text").isNull()).count() == 2
