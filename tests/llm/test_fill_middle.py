"""Filling in the middle: cuts against a plain split, and the exact way back, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from epipanel.llm.boundaries import (ArrayContainer, BitmapContainer, BoundarySet, CHUNK, RunContainer)
from epipanel.llm.fill_middle import fill_in_middle, restored


def plainly(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted(x % (len(units) + 1) for x in draw[:2])
    if not text or re.search("<[PSM]>", text) or draw[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    p, m, s = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    if draw[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_every_container_selects_its_members():
    draw = np.random.default_rng(3)
    runs = np.zeros(CHUNK, bool)
    runs[100:60000] = True
    chunks = [draw.random(CHUNK) < 0.01, draw.random(CHUNK) < 0.4, np.zeros(CHUNK, bool), runs,
              draw.random(77) < 0.5]
    found = BoundarySet(chunks)
    kinds = [type(c) for c in found.containers]
    assert kinds[0] is ArrayContainer and kinds[1] is BitmapContainer and kinds[3] is RunContainer
    members = np.flatnonzero(np.concatenate(chunks))
    assert len(found) == len(members)
    assert (found.select(np.arange(len(members))) == members).all()


def test_outputs_and_the_way_back(spark):
    draw = random.Random(2)
    pieces = ["a", "Bc", " ", "é", "<P", "<S>", "<", "P>", "💥", "\n", "0"]
    rows = [(i, "".join(draw.choice(pieces) for _ in range(draw.randrange(20)))) for i in range(1500)]
    rows += [(2000, "a" * 200_000 + " é" * 90_000), (2001, "7" * 300_000), (2002, "é" * 99_999 + "ab c" * 9999),
             (2003, None), (None, "no id here"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, form string")
    made = fill_in_middle(docs)
    got = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = lambda row: tuple((x is not None, x) for x in row)
    expected = [(i, *plainly(i, text), text or "") for i, text in rows]
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    assert fill_in_middle(docs.limit(0)).collect() == []
