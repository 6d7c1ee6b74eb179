"""Find documents that hold benchmark passages, tolerating substituted words.

Spaced seeds hash the words at fixed places of a stretch and ignore those in
between, so a substituted word spoils only the seeds that read it.  The two
``MASKS`` hit every stretch of 13 words of which at most 2 differ; with
``SHORT_MASK`` they hit all of 9 to 12 of which 1 differs.  Seeds of
documents and benchmark items are joined; around each hit the item is laid
over the document and compared word by word.

An item leaks into a document if, in some stretch of 13 aligned words, at most
2 differ.  Items of 9 to 12 words are compared as a whole and may differ in 1
word.  Shorter items must occur as they are; empty and null items match nothing.
Words are runs of letters and digits in lower case.  Only DataFrame functions are
used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from epipanel.llm.tables import stored, table

MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 7, 8))
SHORT_MASK = (0, 1, 3, 4, 5, 6)
#: Items of fewer words must occur as they are.
LEAST_WORDS = 9
STRETCH, DIFFERENT = 13, 2
#: Seeds of all benchmark items that are sent to every executor, 16 bytes each.
MOST_SENT = 1_000_000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with value computed once, even where ``use`` reads it inside a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def normal_words(text: Column) -> Column:
    """Lower-case words; an empty array for null."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def masks_for(sizes: set[int]) -> dict[tuple[int, ...], tuple[int, int]]:
    """The masks that find items of these sizes, each with the least and most words of its items.

    Sizes of ``STRETCH`` or more count as ``STRETCH``.
    """
    masks = {mask: (LEAST_WORDS, STRETCH) for mask in MASKS} | {SHORT_MASK: (LEAST_WORDS, STRETCH - 1)}
    masks |= {tuple(range(n)): (n, n) for n in range(1, LEAST_WORDS)}
    return {mask: (least, most) for mask, (least, most) in masks.items()
            if any(least <= n <= most for n in sizes)}


def seeds(words: Column, masks: dict[tuple[int, ...], tuple[int, int]], of_item: bool = False) -> Column:
    """The seeds of all places, those of one place together; an item has those of its own masks only."""
    length = F.least(F.size(words), F.lit(STRETCH))

    def at(place: Column) -> Column:
        return F.array(*[F.when(
            (place + mask[-1] < F.size(words)) & (length.between(*sizes) if of_item else F.lit(True)),
            F.xxhash64(F.lit(k), *[F.get(words, place + step) for step in mask]))
            for k, (mask, sizes) in enumerate(masks.items())])

    last = F.size(words) - min(mask[-1] for mask in masks) - 1
    return F.when(last >= 0, F.flatten(F.transform(F.sequence(F.lit(0), last), at)))


def _placed(rows: DataFrame, key: str, place: str, masks: int) -> DataFrame:
    return (rows.select(key, F.posexplode("seeds").alias("index", "seed"))
            .where(F.col("seed").isNotNull()).select(key, "seed", F.expr(f"index div {masks}").cast("int").alias(place)))


def equal_words(words: Column, item: Column, offset: Column) -> Column:
    """The most equal words in any stretch of the item when laid over the document."""
    same = F.transform(item, lambda w, i: F.when(i + offset >= 0, F.coalesce(
        F.get(words, i + offset) == w, F.lit(False))).otherwise(F.lit(False)).cast("int"))
    length = F.least(F.size(item), F.lit(STRETCH))
    return bound(same, lambda same: F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(item) - length + 1),
        lambda start: F.aggregate(F.slice(same, start, length), F.lit(0), lambda a, b: a + b))))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns
    doc_id, item_id, equal_words, stretch_words and first_word, the place in
    the document where the item begins (negative if its start is missing).
    """
    items = stored(benchmark.select("item_id", normal_words(F.col("text")).alias("item"))
                   .dropDuplicates().where(F.size("item") > 0), "benchmark-items")
    length = F.least(F.size("item"), F.lit(STRETCH))
    # Without items there is nothing to find, by whatever masks.
    masks = masks_for({r.size for r in items.select(length.alias("size")).distinct().collect()} or {STRETCH})
    wanted = stored(_placed(items.withColumn("seeds", seeds(F.col("item"), masks, of_item=True)),
                            "item_id", "item_place", len(masks)), "benchmark-seeds")
    if wanted.count() <= MOST_SENT:
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", "text")
    own = texts.select("doc_id", bound(
        normal_words(F.col("text")), lambda words: seeds(words, masks)).alias("seeds"))
    hits = stored(_placed(own, "doc_id", "place", len(masks)).join(wanted, "seed")
                  .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("offset"))
                  .distinct(), "seed-hits")
    allowed = F.when(length == STRETCH, DIFFERENT).when(length >= LEAST_WORDS, 1).otherwise(0)
    return (texts.join(hits, "doc_id").join(items.select("item_id", "item"), "item_id")
            .select("doc_id", "item_id", "offset", length.alias("stretch_words"),
                    allowed.alias("allowed"),
                    bound(normal_words(F.col("text")), lambda words: equal_words(
                        words, F.col("item"), F.col("offset"))).alias("equal_words"))
            .where(F.col("stretch_words") - F.col("equal_words") <= F.col("allowed"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("equal_words", "stretch_words", (-F.col("offset")).alias("back")))
                 .alias("best"))
            .select("doc_id", "item_id", "best.equal_words", "best.stretch_words",
                    (-F.col("best.back")).alias("first_word")))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents of the corpus."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
