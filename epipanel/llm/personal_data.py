"""Find personal data by patterns, and unseen identifiers by the contexts they share.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  They are the seeds of a bootstrap: the two words before a seed
are a lexical pattern, and everything that looks like an identifier after such
a pattern is an instance of it.  Patterns and instances form a graph.  In each
round a pattern of a kind is worth the mean of its distinct instances, and an
instance that is no seed counts there with the mean of its other patterns, so
that no pattern vouches for itself.  What follows a pattern worth ``TRUSTED`` or
more is personal data of that kind too, if the pattern has at least
``LEAST_SEEDS`` different seeds and they are ``LEAST_SHARE`` of its instances;
else patterns that share their unseen instances could vouch for each other.

What is found this way is a seed in turn, wherever else it stands, and may lead to
further patterns.  The search ends when it finds no new identifier, or after
``GENERATIONS`` of patterns.

What looks like an identifier has five digits or more.  Its groups of digits may
stand apart, as in (555) 123-4567.  Identifiers without digits look like any other
word and are found by form only.

Positions are code points, ends exclusive.  Null texts count as empty.
doc_id identifies a document.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from epipanel.llm.tables import stored, table

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and the conditions on what comes before keep the search
# linear in long runs; they match the same spans as the plain forms.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Between two groups of digits: a space or dot, with or without brackets.
BETWEEN = r"(?<=[0-9])(?=[ .()])\)?[ .]?\(?(?=[0-9])"
IDENTIFIER = (r"(?<![A-Za-z0-9_/-])(?:\((?=[0-9]++\)[ .]?[0-9]))?"
              rf"(?:(?:[A-Za-z_/-]*+|{BETWEEN})[0-9]){{5}}(?:[A-Za-z0-9_/-]++|{BETWEEN})*+")
MARK, INSTEAD = "\ue000", "\ue001"
CONTEXT_CHARS, CONTEXT_WORDS = 80, 2
ROUNDS, TRUSTED, LEAST_SEEDS, LEAST_SHARE = 3, 0.8, 5, 0.5
GENERATIONS = 4

FOUND = "array<struct<start:bigint,end:bigint,value:string,before:string>>"
BLOCK_BITS, PIECE_CHARS = 6, 1024


def let(value: Column, body: Callable) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, join: Callable, body: Callable) -> Column:
    """``body(before)``, where ``before(i)`` joins all values ahead of place i, from 0 on.

    Values are joined in blocks first.  An aggregate that collected results as it
    went along would copy all of them at every step.
    """
    total = lambda part: F.aggregate(part, F.lit(0).cast("bigint"), join)
    block = lambda i: F.shiftright(i, BLOCK_BITS)
    size = 1 << BLOCK_BITS

    def by_block(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), block(F.size(values)))
        blocks = F.transform(numbers, lambda b: total(F.slice(values, b * size + 1, F.lit(size))))
        ahead = let(blocks, lambda found: F.transform(numbers, lambda b: total(F.slice(found, F.lit(1), b))))
        return let(ahead, lambda until: body(lambda i: join(F.get(until, block(i)), total(
            F.slice(values, block(i) * size + 1, i - block(i) * size)))))

    return let(values, by_block)


def matches(text: Column, form: str) -> Column:
    """All matches in order, with their place and the characters before each."""
    marked = F.regexp_replace(F.translate(text, MARK, INSTEAD), form, f"{MARK}$0{MARK}")

    def inside(parts: Column) -> Column:
        """Parts outside and inside the marks take turns."""
        def match(start: Callable) -> Column:
            return F.filter(F.transform(parts, lambda part, i: F.when(i % 2 == 1, F.struct(
                start(i).alias("start"), (start(i) + F.length(part)).alias("end"), part.alias("value"),
                F.right(F.get(parts, i - 1), F.lit(CONTEXT_CHARS)).alias("before")))),
                lambda found: found.isNotNull())

        return running(F.transform(parts, lambda part: F.length(part).cast("bigint")),
                       lambda x, y: x + y, match)

    sign = {FORMS["email"]: "@", FORMS["phone"]: "+"}.get(form)
    possible = F.contains(text, F.lit(sign)) if sign else text.rlike("[0-9]")
    return F.when(possible, let(F.split(marked, MARK), inside)).otherwise(F.array().cast(FOUND))


def luhn(digits: Column) -> Column:
    """Whether a digit string passes the check of payment card numbers."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(
            0, 3) & (F.right(part, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(digits).between(12, 19) & luhn(digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def context(before: Column) -> Column:
    """The last words before a match, lower-cased, with digits as 0."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(before), r"\s+", " "), "[0-9]", "0")
    return F.substring_index(F.trim(plain), " ", -CONTEXT_WORDS)


def _with_base(docs: DataFrame) -> DataFrame:
    """doc_id, base spans, and everything that looks like an identifier."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def seeds(number: int, kind: str) -> Column:
        sound = F.filter(matches(text, FORMS[kind]), lambda m: valid(kind, m["value"]))
        return F.transform(sound, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"),
            m["value"].alias("value"), context(m["before"]).alias("pattern")))

    kinds = [seeds(number, kind) for number, kind in enumerate(KINDS)]
    return docs.select("doc_id", F.array_sort(F.concat(*kinds)).alias("base"),
                       F.transform(matches(text, IDENTIFIER), lambda m: F.struct(
                           m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
                           context(m["before"]).alias("pattern"))).alias("other"))


def trusted_patterns(seeds: DataFrame, others: DataFrame) -> DataFrame:
    """Patterns (pattern, kind) whose instances are personal data.

    ``seeds`` has pattern, value and kind, ``others`` pattern and value.
    """
    seeds = seeds.where("pattern != ''").distinct()
    support = (seeds.groupBy("pattern", "kind").agg(F.count("*").alias("seeds"))
               .where(F.col("seeds") >= LEAST_SEEDS))
    # Only contexts of enough seeds can ever be trusted; the graph is built on those.
    edges = stored(
        others.where("pattern != ''").distinct().join(support.select("pattern", "kind"), "pattern")
        .join(seeds.select("pattern", "value").distinct(), ["pattern", "value"], "left_anti")
        .select("pattern", "kind", "value", F.lit(0.0).alias("worth"), F.lit(False).alias("seed"))
        .unionByName(seeds.join(support.select("pattern", F.col("kind").alias("wanted")), "pattern")
                     .select("pattern", F.col("wanted").alias("kind"), "value",
                             (F.col("kind") == F.col("wanted")).cast("double").alias("worth"),
                             F.lit(True).alias("seed"))), "pattern-graph")
    for _ in range(ROUNDS):
        patterns = edges.groupBy("pattern", "kind").agg(F.avg("worth").alias("trust"))
        trusts = edges.join(patterns, ["pattern", "kind"])
        reached = (trusts.where("not seed").groupBy("value", "kind")
                   .agg(F.sum("trust").alias("total"), F.count("*").alias("n")))
        others_say = F.when(F.col("n") > 1, (F.col("total") - F.col("trust")) / (F.col("n") - 1))
        edges = stored(trusts.join(reached, ["value", "kind"], "left").select(
            "pattern", "kind", "value", "seed",
            F.when(F.col("seed"), F.col("worth")).otherwise(F.coalesce(others_say, F.lit(0.0)))
            .alias("worth")), "pattern-graph")
    own_seeds = F.avg((F.col("seed") & (F.col("worth") == 1)).cast("double"))
    return (edges.groupBy("pattern", "kind").agg(F.avg("worth").alias("trust"), own_seeds.alias("share"))
            .where((F.col("trust") >= TRUSTED) & (F.col("share") >= LEAST_SHARE)).groupBy("pattern")
            .agg(F.max(F.struct("trust", (-F.col("kind")).alias("kind"))).alias("best"))
            .select("pattern", (-F.col("best.kind")).alias("kind")))


def discovered_patterns(seeds: DataFrame, others: DataFrame) -> DataFrame:
    """Trusted patterns (pattern, kind) of ``seeds``, and of what such patterns find among ``others``.

    An identifier found as several kinds counts as the first of them.
    """
    patterns = stored(trusted_patterns(seeds, others), "patterns")
    found = None
    for _ in range(GENERATIONS - 1):
        new = others.join(patterns, "pattern").groupBy("value").agg(F.min("kind").alias("kind"))
        if found is not None:
            new = new.join(found, "value", "left_anti")
        new = stored(new, "identifiers")
        if new.isEmpty():
            break
        found = new if found is None else found.unionByName(new)
        more = trusted_patterns(seeds.unionByName(others.join(found, "value").select(*seeds.columns)), others)
        patterns = stored(patterns.unionByName(more.join(patterns, "pattern", "left_anti")), "patterns")
    return patterns


def _outside_base(known: DataFrame) -> DataFrame:
    """What looks like an identifier, without what was found by form.

    A run of digit groups may go on into something found by form; it ends before that.
    """
    form = known.select("doc_id", F.explode("base").alias("b")).select("doc_id", "b.start", "b.end")
    other = known.select("doc_id", F.explode("other").alias("o")).select("doc_id", "o.*")
    spans = form.withColumns({"value": F.lit(None).cast("string"), "pattern": F.lit(None).cast("string")}
                             ).unionByName(other)
    of_form = F.col("value").isNull()
    here = Window.partitionBy("doc_id")
    found = spans.withColumns({
        "taken": F.max(F.when(of_form, F.col("end"))).over(here.orderBy("start")),
        "next": F.min(F.when(of_form, F.col("start"))).over(here.orderBy(F.desc("start")))})
    kept = F.rtrim(F.substr("value", F.lit(1), F.greatest(F.col("next") - F.col("start"), F.lit(0)).cast("int")))
    return (found.where(~of_form & (F.col("taken").isNull() | (F.col("taken") <= F.col("start"))))
            .withColumn("value", F.when(F.col("next") < F.col("end"), kept).otherwise(F.col("value")))
            .withColumn("end", F.col("start") + F.length("value"))
            .where(F.regexp_count("value", F.lit("[0-9]")) >= 5)
            .select("doc_id", "start", "end", "value", "pattern"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each document: doc_id, base, spans.

    ``base`` holds what was found by form, ``spans`` also what was found by
    context: arrays of (start, kind, end) in order, kind an index of ``KINDS``.
    """
    known = stored(_with_base(docs), "personal-data")
    seeds = known.select(F.explode("base").alias("s")).select("s.pattern", "s.value", "s.kind")
    others = stored(_outside_base(known), "identifiers")
    added = (others.join(discovered_patterns(seeds, others.select("pattern", "value")), "pattern")
             .groupBy("doc_id").agg(F.collect_set(F.struct(
                 "start", F.col("kind").cast("int").alias("kind"), "end")).alias("added")))
    plain = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["kind"].alias("kind"),
                                                   b["end"].alias("end")))
    return (known.select("doc_id", plain.alias("base")).join(added, "doc_id", "left")
            .select("doc_id", "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(
                F.array_sort(F.concat("base", "added"))).alias("spans")))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by its kind in brackets."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def cut(pieces: Column, start: Column, end: Column) -> Column:
        """Cutting a long text means reading it up to the cut, so it is cut from short pieces."""
        first = F.floor(start / PIECE_CHARS).cast("int")
        count = F.greatest(F.ceil(end / PIECE_CHARS).cast("int") - first, F.lit(0))
        near = F.array_join(F.slice(pieces, first + 1, count), "")
        return F.substr(near, (start % PIECE_CHARS + 1).cast("int"), (end - start).cast("int"))

    def rewritten(pieces: Column) -> Column:
        def parts(upto: Callable) -> Column:
            return F.transform(spans, lambda s, i: F.when(s["start"] >= upto(i), F.concat(
                cut(pieces, upto(i), s["start"]), F.get(names, s["kind"]))))

        rest = F.substr(text, (F.array_max(F.transform(spans, lambda s: s["end"])) + 1).cast("int"))
        return F.concat(F.array_join(running(F.transform(spans, lambda s: s["end"]),
                                             lambda x, y: F.greatest(x, y), parts), ""), rest)

    short = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, let(short, rewritten)).otherwise(text)


def listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the corpus, as counts, a digest and spans."""
    count = lambda n: F.size(F.filter("base", lambda b: b["kind"] == n)).cast("long")
    return find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *[count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)],
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
