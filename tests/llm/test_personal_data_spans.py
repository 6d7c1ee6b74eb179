"""Spans of personal data against plain searches, and on a page full of them.  All data are made up."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from epipanel.llm import personal_data

DOCS = "doc_id long, text string"


def luhn(digits):
    places = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(places)) % 10 == 0


def plainly(text):
    """(start, kind, end) of what has the form of personal data."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    forms = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (form, valid) in enumerate(forms)
                  for m in re.finditer(form, text) if valid(m))


def test_spans_equal_plain_searches_on_random_texts(spark):
    draw = random.Random(7)
    pieces = ["a.b", "@", "x-1.org", "10.0.0.7", "256", ".", " ", "4111 1111 1111 1111", "+49 (30) 12345",
              "12", "é", "💥", "+", "-", "9999999999999"]
    rows = [(i, "".join(draw.choice(pieces) for _ in range(draw.randrange(14)))) for i in range(2000)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS)).collect()
    base = {r.doc_id: [(s.start, s.kind, s.end) for s in r.base] for r in found}
    assert base == {i: plainly(text) for i, text in rows}


def test_a_page_of_addresses_takes_seconds(spark):
    count = 100_000
    page = " é\n".join(f"10.{n >> 16}.{n >> 8 & 255}.{n & 255}" for n in range(count))
    docs = spark.createDataFrame([(1, page), (2, None), (3, "")], DOCS)
    began = time.monotonic()
    found = personal_data.find_personal_data(docs)
    text = docs.join(found, "doc_id").select("doc_id", F.size("spans").alias("n"), personal_data.redacted(
        F.coalesce("text", F.lit("")), F.col("spans")).alias("text"))
    got = {r.doc_id: r for r in text.collect()}
    assert time.monotonic() - began < 60
    assert (got[1].n, got[2].n, got[3].text) == (count, 0, "")
    assert got[1].text == " é\n".join(["[IP]"] * count)
