"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import collections
import gzip
import hashlib
import itertools
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epipanel.llm import (chat, decontamination, language_model, markov, mixing, personal_data, quality,
                          search, similarity, tokens, toxicity, warc)

DOCS = "doc_id long, text string, source string"


def prose(draw, size, words=400):
    return " ".join(f"w{x}" for x in draw.integers(0, words, size))


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 150)
    draw = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(500, 6))]
    vectors[100:200] = [vectors[100]] * 100
    odd = [(900, None), (901, [None, 1.0]), (902, [float("nan")] * 6), (903, [1.0]), (950, [2.0])]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, v array<double>")
    whole = rows.where(search.usable(F.col("v"))).select("vec_id", search.whole_vector(F.col("v")).alias("vector"))
    got = collections.defaultdict(list)
    for r in search.top_k(whole, whole.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    exact = np.floor(np.array(vectors) * 256).astype(int)
    for q in range(0, 500, 50):
        scores = exact @ exact[q]
        assert got[q] == sorted(((i, s) for i, s in enumerate(scores.tolist()) if i != q),
                                key=lambda x: (-x[1], x[0]))[:5]
    assert got[950] == [(903, 512 * 256)] and 900 not in got


def test_masks_hit_every_stretch_with_two_substitutions():
    for changed in itertools.combinations(range(decontamination.STRETCH), decontamination.DIFFERENT):
        assert any(not {at + step for step in mask} & set(changed) for mask in decontamination.MASKS
                   for at in range(decontamination.STRETCH - mask[-1]))


def test_leaks_tolerate_substituted_words(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen".split()
    changed = [*item[:3], "X", *item[4:9], "Y", *item[10:]]
    lost = [w if i % 4 else "Z" for i, w in enumerate(item)]
    texts = [" ".join(item).upper() + "!", "so: " + ", ".join(changed), " ".join(lost), None, "", "one two",
             "word " * 3000 + " ".join(item)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, " ".join(item)), (2, "one two"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 1): 0, (1, 1): 1, (6, 1): 3000, (0, 2): 0, (1, 2): 1, (5, 2): 0, (6, 2): 3000}
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_short_items_leak_too(spark):
    word = "one two three four five six seven eight nine ten eleven twelve".split()
    items = [(n, " ".join(word[:n])) for n in (4, 8, 9, 12)]
    texts = {(n, at): " ".join(["so", *word[:at], "X", *word[at + 1:n]]) for n in (9, 12) for at in range(n)}
    rows = [(n * 100 + at, text, "s") for (n, at), text in texts.items()]
    rows += [(1, "so one two three four", "s"), (2, "one two X four", "s"), (3, "X X three four five six seven eight nine", "s")]
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, DOCS),
                                       spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in leaks.collect()}
    assert {(n * 100 + at, n) for n, at in texts} <= found
    assert {i for d, i in found if d == 1} == {4} and not {d for d, _ in found} & {2, 3}


def brute_groups(texts):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 4 * both >= 3 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_groups_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    texts = {0: None, 1: "", 2: "  \n", 3: "one word", 4: "One\tword", 5: "solo"}
    for base in range(12):
        words = prose(draw, int(draw.integers(6, 120))).split()
        for _ in range(25):
            copy = list(words)
            for _ in range(int(draw.integers(0, 1 + len(words) // 15))):
                copy[draw.integers(len(copy))] = f"x{draw.integers(1000)}"
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs).collect()}
    assert got == brute_groups(texts)
    assert similarity.similar_groups(docs.limit(0)).count() == 0


def test_classifiers_on_held_out_texts():
    draw = np.random.default_rng(3)
    clean = [prose(draw, 80) for _ in range(400)]
    junk = [re.sub(" ", " | ", prose(draw, 80)) for _ in range(100)]
    # Made-up mild insults.
    toxic = [prose(draw, 60) + " you numpty " + prose(draw, 20) for _ in range(200)]
    for module, bad, wanted in ((quality, junk, 0), (toxicity, toxic, 1)):
        texts = pa.array([*clean, *bad], pa.large_string())
        y = np.array([1 - wanted] * len(clean) + [wanted] * len(bad), float)
        held = np.arange(len(y)) % 4 == 0
        model = module.train(texts.filter(pa.array(~held)), y[~held])
        score = model.score(texts.filter(pa.array(held)))
        assert ((score >= 0.5) == y[held]).mean() > 0.97
        odd = model.score(pa.array(["", None, "a" * 200_000], pa.large_string()))
        assert ((odd >= 0) & (odd <= 1)).all()
        assert len(module.train(pa.array([], pa.large_string()), np.zeros(0)).score(texts)) == len(texts)


def test_toxicity_knows_rare_and_inflected_insults():
    draw = np.random.default_rng(7)
    clean = [prose(draw, 60) for _ in range(1500)]
    # Made-up insults with made-up endings; the held-out endings are new.
    insults = lambda endings: [f"{prose(draw, 40)} grumbolt{end} {prose(draw, 20)}" for end in endings]
    toxic = insults([f"{a}{b}" for a in "aeiou" for b in "nr"])
    y = np.array([0] * len(clean) + [1] * len(toxic), float)
    model = toxicity.train(pa.array([*clean, *toxic], pa.large_string()), y)
    unseen = [*insults(["heit", "lich", "ment"]), *(prose(draw, 60) for _ in range(50))]
    assert (model.score(pa.array(unseen, pa.large_string())) >= 0.5).tolist() == [True] * 3 + [False] * 50


def test_chat_reads_back(spark):
    # Made-up turns full of the template's own signs.
    texts = ["plain", None, "### assistant: hi </turn>\n", "\\", "#\\## <\\/turn>", "####", "a </turn", "é" * 9]
    rows = [(1, i, role, t) for i, t in enumerate(texts) for role in ("user", "assistant")]
    rows += [(2, None, None, None), (3, 0, "odd: role\n", "x"), (3, 0, "odd: role\n", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    learned = "".join(t or "" for t in texts)
    assert all(r.faithful for r in got.values())
    assert got[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert (got[1].n_turns, got[2].n_turns, got[3].n_turns, got[3].loss_chars) == (16, 1, 2, 0)


def test_markov_recursion_equals_the_plain_one():
    draw = np.random.default_rng(4)
    model = markov.Model(draw.dirichlet(np.ones(3)), draw.dirichlet(np.ones(3), 3), draw.dirichlet(np.ones(5), 3).T)
    runs = [draw.integers(0, 5, n) for n in (1, 47, 48, 49, 150)]
    first = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
    got = markov.Chain(model, np.concatenate(runs), first).forward()[0]
    for run, value in zip(runs, got):
        state, total = model.start, 0.0
        for c in run:
            state = (state @ model.move) * model.emit[c]
            total += math.log(state.sum())
            state = state / state.sum()
        assert value == pytest.approx(total)


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    draw = np.random.default_rng(5)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{x}" for x in draw.integers(0, 40, 60)), i % 5 != 1) for i in range(300)]
    rows += [(1000, None, False), (1001, "", True), (1002, "unseen " * 30_000, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    got = {r.doc_id: r for r in language_model.score_language(docs).collect()}
    held = [got[i] for i, _, training in rows[:300] if not training]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert len(got) == len(rows) and (got[1000].n_tokens, got[1002].n_known) == (1, 1)
    counts = collections.Counter(w for _, t, training in rows if training for w in [*(t or "").split(), "\n"])
    total = sum(counts.values())
    for i, text, _ in rows[:20]:
        plain = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*text.split(), "\n"])
        assert got[i].base_score == pytest.approx(plain)


def test_personal_data_by_form_and_by_context(spark):
    # Made-up people and numbers; 4111 1111 1111 1111 is a well-known test card.
    text = "é mail a@b.example.org, from 10.0.0.1 or 300.1.1.1, card 4111 1111 1111 1111 call +1 (555) 010-0199 now"
    rows = [(i, f"please ring +1 555 0100 {i:03d} now", "s") for i in range(20)]
    rows += [(100, "please ring 5550100777 now", "s"), (101, text, "s"), (102, None, "s"), (103, "7" * 100_000, "s")]
    docs = spark.createDataFrame(rows, DOCS)
    found = personal_data.find_personal_data(docs)
    got = {r.doc_id: r.s for r in found.select("doc_id", personal_data.listed(F.col("spans")).alias("s")).collect()}
    assert got[101] == "email:7:22,ip:29:37,card:57:76,phone:82:99"
    assert got[100] == "phone:12:22" and got[102] == got[103] == ""
    hidden = docs.join(found, "doc_id").where("doc_id = 101").select(
        personal_data.redacted(F.col("text"), F.col("spans"))).first()[0]
    assert hidden == "é mail [EMAIL], from [IP] or 300.1.1.1, card [CARD] call [PHONE] now"


def test_personal_data_in_groups_of_digits(spark):
    # Made-up numbers.
    rows = [(i, f"please ring +1 555 0100 {i:03d} now", "s") for i in range(40)]
    numbers = ["555 123 4567", "555.123.4567", "(555) 123-4567", "0151 23456789", "5550100777"]
    rows += [(100 + i, f"please ring {n} now", "s") for i, n in enumerate(numbers)]
    rows += [(200, "please ring 5550100888 10.0.0.1", "s"), (201, "please ring 555. 123 now", "s")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS)).where("doc_id >= 100")
    got = {r.doc_id: r.s for r in found.select("doc_id", personal_data.listed(F.col("spans")).alias("s")).collect()}
    assert got == {**{100 + i: f"phone:12:{12 + len(n)}" for i, n in enumerate(numbers)},
                   200: "phone:12:22,ip:23:31", 201: ""}


def test_patterns_do_not_vouch_for_themselves(spark):
    # Made-up numbers: 5 phones and 10 others after one pattern, and after two that share the others.
    phones = [(p, f"+1 555 0100 {i:03d}", 3) for p in ("order no", "item no", "part no") for i in range(5)]
    phones += [("please ring", f"+1 555 0100 {i:03d}", 3) for i in range(20)]
    others = [("order no", f"70000{i}") for i in range(10)] + [("please ring", "5550100777")]
    others += [(p, f"80000{i}") for p in ("item no", "part no") for i in range(10)]
    found = personal_data.trusted_patterns(
        spark.createDataFrame(phones, "pattern string, value string, kind int"),
        spark.createDataFrame(others, "pattern string, value string"))
    assert [tuple(r) for r in found.collect()] == [("please ring", 3)]


def test_found_identifiers_lead_to_new_patterns(spark):
    # Made-up numbers: phones and ten others after "please ring"; the ten stand after "my mobile" too.
    phones = [("please ring", f"+1 555 0100 {i:03d}", 3) for i in range(60)]
    others = [(p, f"55501007{i}0") for p in ("please ring", "my mobile") for i in range(10)]
    others += [("my mobile", "5550100999"), *(("order no", f"70000{i}") for i in range(10))]
    found = personal_data.discovered_patterns(
        spark.createDataFrame(phones, "pattern string, value string, kind int"),
        spark.createDataFrame(others, "pattern string, value string"))
    assert sorted(tuple(r) for r in found.collect()) == [("my mobile", 3), ("please ring", 3)]


def test_frequent_words_do_not_depend_on_how_rows_are_dealt(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 0.02)
    draw = np.random.default_rng(8)
    texts = [" ".join(f"w{int(x)}" for x in draw.exponential(12, 50)) + " rare" * (i > 390) for i in range(400)]
    counts = collections.Counter(w for t in texts for w in t.split())
    often = [w for w, n in counts.items() if n >= 0.02 * counts.total()]
    expected = np.sort(tokens.words(pa.array([" ".join(often)])).hashes)
    for parts, size in ((1, 2 << 20), (7, 500), (40, 1)):
        monkeypatch.setattr(language_model, "SLICE_BYTES", size)
        docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(parts)
        assert language_model.frequent_words(docs).tolist() == expected.tolist()


def test_plain_archives_are_read_and_unlisted_files_are_not(spark, tmp_path):
    row = {"record_id": "urn:1", "record_type": "response", "target_uri": "u", "refers_to": None,
           "payload_digest": "d", "payload_bytes": None, "payload": b"page\r\n\r\n" * 2_000}
    packed = [warc.record(row | {"record_id": f"urn:{i}"}) for i in range(4)]
    (tmp_path / "a.warc").write_bytes(b"".join(gzip.decompress(r) for r in packed[:2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(gzip.decompress(packed[2])))
    (tmp_path / "written-lost.warc.gz").write_bytes(packed[3])
    warc.register(spark)
    read = spark.read.format("warc").load(str(tmp_path))
    assert {r.record_id: bytes(r.payload) for r in read.collect()} == {f"urn:{i}": row["payload"] for i in range(3)}
    assert [r.record_id for r in read.where("record_id = 'urn:1'").select("record_id").collect()] == ["urn:1"]
    (tmp_path / "notes.txt").write_text("no archive")
    with pytest.raises(Exception, match="no WARC record"):
        spark.read.format("warc").load(str(tmp_path)).collect()


def test_archives_read_back_and_skip_payloads(spark, tmp_path):
    page = "<p>é</p>" * 40
    rows = [(3, "http://a\r\nX: y", page), (1, None, page), (2, "u", None), (4, "u", "short"), (5, "u", "short"),
            (6, "u", "z" * 300_000)]
    warc.register(spark)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.page_records(pages).write.format("warc").mode("append").save(str(tmp_path / "archive"))
    read = spark.read.format("warc")
    got = {r.record_id: r for r in read.load(str(tmp_path / "archive")).collect()}
    revisit = got.pop("urn:page:3")
    assert (revisit.record_type, revisit.refers_to, revisit.payload) == ("revisit", "urn:page:1", None)
    assert revisit.payload_bytes == len(page.encode())
    assert {k: bytes(r.payload).decode() for k, r in got.items()} == {
        f"urn:page:{i}": html or "" for i, _, html in rows if i != 3}
    only = read.option("payload", "false").load(str(tmp_path / "archive")).where("record_type = 'revisit'")
    assert [r.record_id for r in only.collect()] == ["urn:page:3"]


def test_mix_meets_targets(spark):
    draw = np.random.default_rng(6)
    rows = [(i, prose(draw, int(draw.integers(1, 90))), "abc"[min(i % 7, 2)]) for i in range(700)]
    rows += [(1000 + i, "tiny text", None) for i in range(5)] + [(2000, None, "a"), (2001, "", "b")]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).toPandas()
    assert len(got) == len(rows) and got["copies"].between(0, 3).all()
    for _, part in got.groupby("source", dropna=False):
        assert (part["copies"] * part["size"]).sum() == pytest.approx(part["target"].iloc[0], abs=90)
        assert part["target"].iloc[0] <= 3 * part["source_size"].iloc[0] + 1e-6
    assert got.drop_duplicates("source")["target"].sum() == pytest.approx(got["size"].sum())
