"""The secret scan against plain searches, and what its ledger saves.  All secrets are made up."""

from __future__ import annotations

import collections
import random
import re

from pyspark.sql import functions as F

from epipanel.llm.secret_scan import LEDGER, RULES, Rule, listed, scan_versions

VERSIONS = "path long, text string"
FORMS = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                               r"([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
         ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]


def plainly(text):
    found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, form, group, least) in enumerate(FORMS)
             for m in form.finditer(text or "") if len(m[group]) >= least]
    return ",".join(name for _, _, name in sorted(found))


def test_spans_equal_a_plain_search(spark, tmp_path):
    draw = random.Random(3)
    pieces = ["token", "=", ":", " ", '"', "Secret", "AKIA", "ABCDEFGH01", "abc", "0f3", "api_key", "é",
              "PASSWORD", "ſecret"]
    rows = [(i, "".join(draw.choice(pieces) for _ in range(draw.randrange(40)))) for i in range(2000)]
    rows += [(None, None), (7, None), (7, "token=abcdef"), (7, "token=abcdef"), (8, "0f" * 200_000)]
    versions = spark.createDataFrame([(*row, "x") for row in rows], VERSIONS + ", blob string")
    got = scan_versions(versions, f"{tmp_path}/ledger").select("path", listed(F.col("secrets"))).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter((i, plainly(text)) for i, text in rows)


def test_only_unseen_contents_and_rules_are_searched(spark, tmp_path):
    ledger = f"{tmp_path}/ledger"
    pairs = lambda: spark.read.schema(LEDGER).parquet(ledger).count()
    first = spark.createDataFrame([(1, "token=abcdef"), (2, "token=abcdef"), (3, "clean")], VERSIONS)
    scan_versions(first, ledger)
    assert pairs() == 2 * len(RULES)
    later = first.union(spark.createDataFrame([(1, "token = changed1"), (4, "clean")], VERSIONS))
    found = {(r.path, len(r.secrets)) for r in scan_versions(later, ledger).collect()}
    assert pairs() == 3 * len(RULES)
    assert found == {(1, 1), (2, 1), (3, 0), (4, 0)}
    changed = (*RULES[:2], Rule("hex", 2, "[0-9a-f]{5,}"))
    again = {r.path: [s.rule for s in r.secrets] for r in scan_versions(first, ledger, changed).collect()}
    assert pairs() == 3 * len(RULES) + 2
    assert again == {1: [0, 2], 2: [0, 2], 3: []}


def test_without_rows(spark, tmp_path):
    assert scan_versions(spark.createDataFrame([], VERSIONS), f"{tmp_path}/ledger").collect() == []
