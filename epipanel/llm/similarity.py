"""Exact Jaccard join of documents on word shingles, and the groups it links.

A document's set is its distinct five-word shingles.  Two sets link when they
share at least 3/4 of their union.  The steps:

1. Equal sets are one class, represented by the smallest doc_id.
2. Shingles are dealt by hash.  Only those in two or more classes can ever be
   shared; a class with fewer than 3/4 of its set among them links to nothing
   and goes.  Near copies are what remains.
3. The size-aware join looks for candidates.  Small sets enumerate pairs of
   shingles (subsets of size two), large sets scan the inverted lists of single
   shingles; the size where one gives way to the other has the least estimated
   cost.  By the prefix principle the first s - c + k of a set's s shared
   shingles suffice to find k common ones, c being the least possible overlap.
4. In a few rounds every class is compared with one central member of its
   lists, which joins most of a group of near copies without comparing all
   pairs.  Then all candidates still in different components are compared.

No candidate is capped or sampled.  Shingles are 64-bit hashes.  A text of one
to four words is one shingle; a null text or one without words has an empty
set, which links with nothing.  doc_id identifies a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from epipanel.llm.graphs import components
from epipanel.llm.tables import stored, table, text_buckets
from epipanel.llm.tokens import mixed, text_slices, words

SHINGLE = 5
CENTRAL_ROUNDS = 2
SLICE_BYTES = 2 << 20
#: Classes that hold the same shingle are told apart by this many tags.
TAGS = 1 << 48
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

LONGS = pa.list_(pa.int64())
DEALT = pa.schema([("bucket", pa.int32()), ("kind", pa.string()), ("docs", LONGS),
                   ("a", LONGS), ("b", LONGS), ("keys", LONGS)])
DEALT_SQL = ("bucket int, kind string, docs array<bigint>, a array<bigint>, b array<bigint>, "
             "keys array<bigint>")
FOUND = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set_a", pa.int64()),
                   ("set_b", pa.int64()), ("keys", LONGS)])
FOUND_SQL = "doc_id bigint, n bigint, set_a bigint, set_b bigint, keys array<bigint>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in order, and where each text's begin."""
    hashes, first, _ = words(texts)
    lengths = np.diff(first)
    text = np.repeat(np.arange(len(lengths)), lengths)
    left = first[1:][text] - np.arange(len(hashes))
    begins = (left >= SHINGLE) | ((lengths[text] < SHINGLE) & (left == lengths[text]))
    at = np.flatnonzero(begins)
    size = np.minimum(left[at], SHINGLE)
    total = size.astype(np.uint64)
    padded = np.append(hashes, np.zeros(SHINGLE, np.uint64))
    for k in range(SHINGLE):
        total = total * _FACTOR + np.where(k < size, padded[at + k], np.uint64(0))
    keys, text = mixed(total), text[at]
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], np.searchsorted(text[new], np.arange(len(lengths) + 1))


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))


def _deal(buckets: int):
    """Shingles of each slice of texts, dealt by hash.

    Of a shingle that several classes of one slice hold, two are sent on; that
    is enough to prove it shared, and the rest are known to share it.  So a
    common shingle cannot flood its bucket.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                ids = part.column("doc_id").to_numpy()
                keys, first = shingle_sets(part.column("text"))
                n = np.diff(first)
                set_a, set_b = (np.diff(np.append(np.uint64(0), np.cumsum(x))[first]).view(np.int64)
                                for x in (keys, mixed(keys ^ _FACTOR)))
                order = np.argsort(ids % buckets, kind="stable")
                to, starts = np.unique(ids[order] % buckets, return_index=True)
                yield _rows(to, "document", np.append(starts, len(ids)), ids[order], n[order],
                            set_a[order], set_b[order])
                order = np.lexsort((ids, set_b, set_a, n))
                fresh = np.ones(len(order), bool)
                fresh[1:] = np.any([np.diff(x[order]) != 0 for x in (n, set_a, set_b)], axis=0)
                own = np.zeros(len(ids), bool)
                own[order[fresh]] = True
                text = np.repeat(np.arange(len(ids)), n)
                key, text = keys[own[text]], text[own[text]]
                order = np.argsort(key, kind="stable")
                key, text = key[order], text[order]
                edge = np.ones(len(key) + 1, bool)
                edge[1:-1] = key[1:] != key[:-1]
                inner = ~(edge[:-1] | edge[1:])
                for kind, some in (("asked", ~inner), ("shared", inner)):
                    k, t = key[some], text[some]
                    to = (k % np.uint64(buckets) if kind == "asked"
                          else ids[t] % buckets).astype(np.int64)
                    order = np.lexsort((t, to))
                    k, t, to = k[order], t[order], to[order]
                    used, starts = np.unique(to, return_index=True)
                    yield _rows(used, kind, np.append(starts, len(k)), ids[t], set_a[t] % TAGS,
                                np.full(len(k), buckets), k)

    return deal


def _rows(buckets, kind: str, starts, docs, a, b, keys) -> pa.RecordBatch:
    starts = np.asarray(starts)
    none = np.zeros(len(starts), np.int64)
    part = lambda values: _lists(values, starts if len(values) else none)
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets, pa.int32()), pa.array([kind] * len(buckets), pa.string()),
         part(docs), part(a), part(b), part(keys)], schema=DEALT)


def _flat(rows: pa.Table, name: str) -> np.ndarray:
    column = rows.column(name).combine_chunks()
    return (column.flatten().to_numpy(zero_copy_only=False) if len(rows) else np.zeros(0, np.int64))


def _find_shared(rows: pa.Table) -> pa.Table:
    """The shingles of a bucket that two or more classes hold, dealt on by document."""
    kind = rows.column("kind").combine_chunks()
    asked = rows.filter(pc.equal(kind, "asked"))
    if not len(asked):
        return rows
    key, doc, tag = (_flat(asked, name) for name in ("keys", "docs", "a"))
    order = np.lexsort((tag, key))
    key, doc, tag = key[order], doc[order], tag[order]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    size = np.diff(start, append=len(key))
    several = np.repeat(tag[start] != tag[start + size - 1], size)
    buckets = asked.column("b")[0].as_py()[0]
    key, doc = key[several], doc[several]
    order = np.lexsort((doc, doc % buckets))
    key, doc = key[order], doc[order]
    to, starts = np.unique(doc % buckets, return_index=True)
    found = _rows(to, "shared", np.append(starts, len(key)), doc, np.zeros(0, np.int64),
                  np.zeros(0, np.int64), key)
    return pa.concat_tables([rows.filter(pc.not_equal(kind, "asked")), pa.Table.from_batches([found])])


def _gather(rows: pa.Table) -> pa.Table:
    """Each document of a bucket, with its shared shingles if they could make a link."""
    kind = rows.column("kind").combine_chunks()
    about, shared = (rows.filter(pc.equal(kind, name)) for name in ("document", "shared"))
    ids, n, set_a, set_b = (_flat(about, c) for c in ("docs", "a", "b", "keys"))
    key, doc = _flat(shared, "keys"), _flat(shared, "docs")
    order = np.argsort(doc, kind="stable")
    key, doc = key[order], doc[order]
    first, last = np.searchsorted(doc, ids, "left"), np.searchsorted(doc, ids, "right")
    near = (4 * (last - first) >= 3 * n) & (n > 0)
    size = np.where(near, last - first, 0)
    starts = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(starts[-1]) - np.repeat(starts[:-1], size) + np.repeat(first, size)
    return pa.table([pa.array(ids), pa.array(n), pa.array(set_a), pa.array(set_b),
                     _lists(key[at], starts)], schema=FOUND)


def _fits(one: str, other: str) -> Column:
    """Whether two sets could overlap enough if what they have in common begins here.

    ``rest`` counts a set's shared shingles from the signature on.  The first
    one in common bounds the overlap by the smaller rest.
    """
    return F.expr(f"7 * least({one}.rest, {other}.rest) >= 3 * ({one}.n + {other}.n)")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets share 3/4 of their union."""
    side = lambda name: sets.select(F.col("rep").alias(name), F.col("n").alias(f"n_{name}"),
                                    F.col("keys").alias(f"keys_{name}"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where("7 * size(array_intersect(keys_a, keys_b)) >= 3 * (n_a + n_b)").select("a", "b"))


def signatures(sets: DataFrame) -> DataFrame:
    """What candidates must have in common: (sig, rep, n, s, rest).

    ``sets`` has rep, n, s and keys, the shared shingles, rarest first.
    """
    least = F.ceil(F.col("n") * 0.75)
    prefix = lambda k: F.slice("keys", F.lit(1), F.greatest(F.lit(0), (F.col("s") - least + k).cast("int")))
    sized = sets.select("rep", "n", "s", prefix(1).alias("one"), prefix(2).alias("two"),
                        F.floor(F.log2("n") * 4).cast("int").alias("class"))
    lists = sized.select("class", F.explode("one").alias("key")).groupBy("key", "class").agg(
        F.count("*").alias("rows"))
    lengths = lists.groupBy("key").agg(F.sum("rows").alias("length"))
    scan = {r["class"]: r["cost"] for r in lists.join(lengths, "key").groupBy("class").agg(
        F.sum(F.col("rows") * F.log2(F.col("length") + 1)).alias("cost")).collect()}
    subsets = {r["class"]: r["cost"] for r in sized.groupBy("class").agg(
        F.sum(F.expr("size(two) * (size(two) - 1) / 2")).alias("cost")).collect()}
    classes = sorted(scan.keys() | subsets.keys())
    cost = lambda limit: (sum(v for c, v in subsets.items() if c < limit)
                          + sum(v for c, v in scan.items() if c >= limit))
    limit = min([*classes, classes[-1] + 1], key=cost) if classes else 0
    # Two classes to a factor of 4/3 at most: small sets that may link with a
    # large one take part in the lists as well.
    small = F.col("class") < limit
    sig = lambda value, place: F.struct(value.alias("sig"), (F.col("s") - place).alias("rest"))
    none = F.array().cast("array<struct<sig:bigint,rest:int>>")
    subsets = F.flatten(F.transform("two", lambda x, i: F.transform(
        F.slice(F.col("two"), i + 2, F.size("two")), lambda y: sig(F.xxhash64(x, y), i))))
    return sized.select("rep", "n", "s", F.inline(F.concat(
        F.when(small, subsets).otherwise(none),
        F.when(F.col("class") >= limit - 2, F.transform("one", sig)).otherwise(none))))


def link_sets(sets: DataFrame) -> DataFrame:
    """Components (node, component) of all sets that link with another one."""
    sigs = stored(signatures(sets), "signatures")
    links = None
    for step in range(CENTRAL_ROUNDS + 1):
        if links is None:
            placed = sigs.withColumn("component", F.col("rep"))
        else:
            found = components(links)
            placed = sigs.join(found, sigs["rep"] == found["node"], "left").select(
                *sigs.columns, F.coalesce("component", "rep").alias("component"))
        central = F.max(F.struct((F.col("s") / F.col("n")).alias("share"), (-F.col("rep")).alias("back"),
                                 "component", "n", "rest"))
        open_lists = (placed.groupBy("sig").agg(F.min("component").alias("low"),
                                                F.max("component").alias("high"), central.alias("c"))
                      .where("low < high").select("sig", "c.*", (-F.col("c.back")).alias("rep")))
        left = placed.alias("x")
        if step < CENTRAL_ROUNDS:
            pairs = (left.join(open_lists.alias("y"), "sig")
                     .where((F.col("x.component") != F.col("y.component")) & _fits("x", "y"))
                     .groupBy(F.col("x.rep").alias("b"), F.col("y.rep").alias("a")).count()
                     .groupBy("b").agg(F.max(F.struct("count", (-F.col("a")).alias("back"))).alias("m"))
                     .select((-F.col("m.back")).alias("a"), "b"))
        else:
            rest = stored(placed.join(open_lists.select("sig"), "sig", "left_semi"), "open-lists")
            pairs = (rest.alias("x").join(rest.alias("y"), "sig")
                     .where((F.col("x.rep") < F.col("y.rep")) & _fits("x", "y")
                            & (F.col("x.component") != F.col("y.component")))
                     .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct())
        new = _linked(pairs, sets)
        links = stored(new if links is None else links.union(new), "links")
    return components(links)


def similar_groups(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that links reach.
    """
    found = stored(docs.select("doc_id", "text")
                   .mapInArrow(_deal(text_buckets(docs)), DEALT_SQL)
                   .groupBy("bucket").applyInArrow(_find_shared, DEALT_SQL)
                   .groupBy("bucket").applyInArrow(_gather, FOUND_SQL), "shared-shingles")
    about = found.drop("keys")
    classes = ["n", "set_a", "set_b"]
    firsts = about.where("n > 0").groupBy(*classes).agg(F.min("doc_id").alias("rep"))
    members = stored(about.join(firsts, classes, "left")
                     .select("doc_id", "n", F.coalesce("rep", "doc_id").alias("rep")), "classes")
    near = (found.where(F.size("keys") > 0).select("doc_id", F.explode("keys").alias("key"))
            .join(members.where("doc_id = rep").select("doc_id", "n"), "doc_id"))
    often = near.groupBy("key").agg(F.count("*").alias("held")).where("held > 1")
    sets = stored(near.join(often, "key").groupBy(F.col("doc_id").alias("rep"), "n")
                  .agg(F.sort_array(F.collect_list(F.struct("held", "key")))["key"].alias("keys"))
                  .select("rep", "n", F.size("keys").alias("s"), "keys")
                  .where("4 * s >= 3 * n"), "near-sets")
    reached = link_sets(sets)
    return members.join(reached, members["rep"] == reached["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "rep").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents of the corpus."""
    return similar_groups(table(spark, data_dir, "documents"))
