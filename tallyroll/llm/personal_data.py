"""Find personal data by form, then learn from it where more is to be found.

Addresses, card and phone numbers are found by their form. These entities, and
credentials of a well-known form, are the seeds of a bootstrap: the words in
front of them are patterns, and patterns and the identifiers that follow them
make a graph. A pattern is as good as its instances and an instance as good as
its best pattern, scored in turns over the whole corpus. Reliable patterns
then give away identifiers whose form says nothing. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.llm.frames import let, read, stored

# \G and the look-behind let a match start only where the class begins or the last match ended;
# other starts could not match either, and trying them would take quadratic time in long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")

#: Runs of at least eight characters, a digit among them: what could be an identifier.
INSTANCE = r"(?<![A-Za-z0-9._%+@/=-])(?=[A-Za-z._%+@/=-]*+[0-9])[A-Za-z0-9._%+@/=-]{8,}+"
#: In front of a known entity: what an identifier there would take in, or what ends with the identifier before it.
JOINED = r"[A-Za-z0-9._%+@/=-]++$"
PASSED = rf"(?s)^.*{INSTANCE}"
#: Seeds beside the four kinds: digests and keys in hexadecimal.
CREDENTIAL = r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"
#: The last three pieces of text in front of an instance.
CONTEXT = r"(?:[^\x20\t-\r]+[\x20\t]+){0,2}[^\x20\t-\r]*[\x20\t]*$"
#: Longest pattern: three words of usual length, and a bound on what is kept of a text without spaces.
CONTEXT_CHARS = 60


#: Numbers that :func:`sums_before` adds up in one piece; appending to a longer array costs more than a new piece.
PIECE = 128


def _short_sums(numbers: Column) -> Column:
    empty = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))
    return F.aggregate(numbers, empty, lambda done, x: F.struct(
        (done["total"] + x).alias("total"), F.array_append(done["before"], done["total"]).alias("before")))


def sums_before(numbers: Column) -> Column:
    """For each of the whole numbers, the sum of those in front of it."""
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / PIECE)), lambda i: _short_sums(F.slice(numbers, (i * PIECE + 1).cast("int"), PIECE)))
    long = let(pieces, lambda p: let(_short_sums(F.transform(p, lambda x: x["total"]))["before"], lambda before: F.flatten(
        F.transform(p, lambda x, i: F.transform(x["before"], lambda b: b + F.get(before, i))))))
    return F.when(F.size(numbers) > PIECE, long).otherwise(_short_sums(numbers)["before"])


def spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with start and end in code points, and the last ``CONTEXT_CHARS`` characters ``before`` each."""
    def place(gaps: Column, found: Column) -> Column:
        steps = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
        starts = let(let(steps, sums_before), lambda before: F.transform(before, lambda b, i: b + F.length(F.get(gaps, i))))
        return let(starts, lambda s: F.transform(found, lambda m, i: F.struct(
            F.get(s, i).alias("start"), (F.get(s, i) + F.length(m)).alias("end"), m.alias("value"), F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)).alias("before"))))
    return let(F.split(text, pattern, -1), lambda gaps: let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: place(gaps, found)))


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less nine if above nine; the sum must end in 0."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, -1 - i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def known_entities(text: Column) -> dict[str, Column]:
    """Spans of the four kinds that are known by their form."""
    digits = lambda x: F.regexp_replace(x["value"], "[^0-9]", "")
    number = F.length(F.translate(text, "0123456789", "")) < F.length(text)
    keep = {
        "email": (F.contains(text, F.lit("@")), EMAIL, lambda x: F.lit(True)),
        "ip": (number, IP, lambda x: x["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": (number, CARD, lambda x: F.when(F.length(digits(x)).between(13, 19), passes_luhn(digits(x))).otherwise(False)),
        "phone": (F.contains(text, F.lit("+")), PHONE, lambda x: F.length(digits(x)).between(9, 15)),
    }
    return {kind: F.when(possible, F.filter(spans(text, pattern), valid)) for kind, (possible, pattern, valid) in keep.items()}


def listed(kind: str, found: Column) -> Column:
    return F.transform(found, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))


def apart(found: DataFrame) -> DataFrame:
    """The ``open`` spans of each ``key`` that overlap none of its other spans.

    In the order of their starts, such a span begins after all earlier ones
    have ended, and ends before the next one begins.
    """
    known = lambda column: F.when(~F.col("open"), F.col(column))
    earlier = F.max(known("end")).over(Window.partitionBy("key").orderBy("start", "open").rowsBetween(Window.unboundedPreceding, 0))
    later = F.min(known("start")).over(Window.partitionBy("key").orderBy(F.desc("start"), F.desc("open")).rowsBetween(Window.unboundedPreceding, 0))
    found = found.withColumns({"earlier": F.coalesce(earlier, F.lit(0)), "later": F.coalesce(later, F.lit(2 ** 31 - 1))})
    return found.where("open and earlier <= start and end <= later")


def reliable_patterns(uses: DataFrame, turns: int, support: int, confidence: float) -> DataFrame:
    """Patterns whose instances are nearly all personal data.

    ``uses`` has ``pattern``, ``value`` and ``seed``. Seeds score 1. In each
    turn a pattern scores the mean of its distinct instances, with one
    worthless instance added so that rare patterns stay doubtful, and an
    instance scores as its best pattern with at least ``support`` instances.
    """
    graph = stored(uses.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")), "pattern-graph")
    scores = graph.select("pattern", "value", "seed", F.col("seed").alias("score"))
    for turn in range(turns):
        patterns = scores.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("instances"))
        patterns = stored(patterns.where(F.col("instances") >= support), "patterns")
        if turn < turns - 1:
            best = graph.join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("trust"))
            scores = graph.join(best, "value", "left").select("pattern", "value", "seed", F.greatest("seed", F.coalesce("trust", F.lit(0.0))).alias("score"))
    return patterns.where(F.col("trust") >= confidence).select("pattern")


def find_personal_data(docs: DataFrame, turns: int = 3, support: int = 5, confidence: float = 0.8) -> DataFrame:
    """Spans of personal data in every text, in code points with the end exclusive.

    Returns ``doc_id``, an array of (start, end, value, before) for each of
    ``email``, ``ip``, ``card`` and ``phone``, and ``learned`` with the
    (start, end) of identifiers that only their context gives away and that
    overlap none of the former.

    A pattern is at most the last ``CONTEXT_CHARS`` characters in front of an
    identifier. A null or empty text has no spans: all arrays are empty. Repeated rows,
    rows that share an id and null ids are each handled by their own text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    number = F.length(F.translate("text", "0123456789", "")) < F.length("text")
    nothing = "array<struct<start:int,end:int,value:string,before:string>>"
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select(F.struct("doc_id", F.xxhash64("text").alias("text"), F.length("text").alias("size")).alias("key"), "doc_id",
                       *[F.coalesce(found, F.array().cast(nothing)).alias(kind) for kind, found in known_entities(F.col("text")).items()],
                       F.coalesce(F.when(number, spans(F.col("text"), INSTANCE)), F.array().cast(nothing)).alias("instances"))
    rows = stored(rows, "entities")
    bases = F.concat(*KINDS)
    context = lambda before: F.lower(F.regexp_extract(before, CONTEXT, 0)).alias("pattern")
    seeds = rows.select(F.explode(bases).alias("x")).select(
        context(F.regexp_replace(F.regexp_replace("x.before", JOINED, ""), PASSED, "")), "x.value", F.lit(True).alias("seed"))
    each = rows.where(F.size("instances") > 0).select("key", F.explode(F.concat(
        F.transform(bases, lambda x: F.struct(F.lit(False).alias("open"), x.alias("x"))),
        F.transform("instances", lambda x: F.struct(F.lit(True).alias("open"), x.alias("x"))))).alias("each"))
    unknown = stored(apart(each.select("key", "each.open", "each.x.*").distinct())
                     .select("key", "start", "end", "value", context(F.col("before")), F.col("value").rlike(CREDENTIAL).alias("seed")), "unknown-identifiers")
    uses = seeds.union(unknown.select("pattern", "value", "seed"))
    patterns = reliable_patterns(uses.where(F.col("pattern") != ""), turns, support, confidence)
    learned = unknown.join(patterns, "pattern").groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("learned"))
    return rows.join(learned, "key", "left").select(
        "doc_id", *KINDS, F.coalesce("learned", F.array().cast("array<struct<start:int,end:int>>")).alias("learned"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: numbers by kind, a digest of the known spans, and all spans."""
    found = find_personal_data(read(spark, folder, "documents"))
    base = F.concat(*[listed(kind, F.col(kind)) for kind in KINDS])
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, listed("identifier", F.col("learned"))), ",").alias("spans"))
