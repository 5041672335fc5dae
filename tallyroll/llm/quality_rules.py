"""Filter documents by thresholds that adapt to each language and source.

Fixed rules reject documents that are too short or mostly repeat themselves.
Other signs of junk (symbols, repeated lines, odd word lengths) have no cutoff
that suits every language and site, so their cutoffs come from the corpus:
each language and source gets a quantile sketch per measure, a count of
documents per logarithmic bin as in DDSketch. Sketches merge by adding counts,
which also gives those of a whole language and of the corpus, used where a
group is small. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.llm.frames import WHITESPACE, free_name, let, read, stored

SYMBOLS = "#*$%&|<>"
SPACE = "[ \\t-\\r]"


@dataclass(frozen=True)
class Rule:
    """Reject above median + ``spreads`` x interquartile range, but never within ``slack`` of the median."""

    measure: str
    spreads: float
    slack: float


RULES = (Rule("symbol_share", 4, 0.08), Rule("repeated_line_share", 4, 0.35),
         Rule("repeated_word_share", 4, 0.3), Rule("word_length", 6, 6.0))
GROWTH = 1.02


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that the text has twice or more.

    The windows' hashes are sorted with their positions, so that equal windows
    are neighbours; each repeated window then covers up to three new words.
    """
    def windows(hashes: Column) -> Column:
        return F.sort_array(F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i"))))

    def positions(sorted_windows: Column) -> Column:
        def twin(i: Column) -> Column:
            return F.get(sorted_windows, i)["h"]
        return F.sort_array(F.filter(F.transform(
            sorted_windows, lambda w, i: F.when((w["h"] == twin(i + 1)) | (w["h"] == twin(i - 1)), w["i"])),
            lambda p: p.isNotNull()))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
                           F.lit(0), lambda total, n: total + n)

    return let(let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), positions), covered)


def measures(text: Column) -> Column:
    """The counts behind all rules, as a struct; a null text counts as empty."""
    def of(t: Column) -> Column:
        trimmed = F.btrim(t, F.lit(WHITESPACE))
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+"))
        lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(WHITESPACE)) != "")
        counts = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
        repeats = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
        return F.struct(
            counts.alias("words"), repeats.alias("lines"),
            F.length(F.translate(t, WHITESPACE, "")).cast("long").alias("word_chars"),
            (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    return let(F.coalesce(text, F.lit("")), of)


def shares(m: Column) -> Column:
    """The measures that have adaptive thresholds."""
    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
    return F.struct(
        share(m["n_symbols"], m["word_chars"]).alias("symbol_share"),
        share(m["lines"]["n_dup_lines"], m["lines"]["n_lines"]).alias("repeated_line_share"),
        share(m["words"]["n_repeat_words"], m["words"]["n_words"]).alias("repeated_word_share"),
        share(m["word_chars"], m["words"]["n_words"]).alias("word_length"))


def fails_base_rules(m: Column) -> Column:
    words = m["words"]
    return (words["n_words"] < 50) | (100 * words["n_repeat_words"] > 50 * words["n_words"])


def thresholds(measured: DataFrame, lang: str, source: str, value: str, rules: tuple[Rule, ...], min_docs: int) -> DataFrame:
    """Per language and source, the highest value that each rule accepts.

    ``measured`` has a struct of measures in column ``value``. Groups of fewer
    than ``min_docs`` documents take the sketch of their language, and small
    languages that of the corpus.
    """
    cells = measured.select(F.col(lang).alias("lang"), F.col(source).alias("source"), F.explode(F.array(*[
        F.struct(F.lit(r.measure).alias("measure"),
                 F.round(F.log1p(F.greatest(F.col(value)[r.measure], F.lit(0.0)) * 1000) / F.log(F.lit(GROWTH))).cast("int").alias("bin"))
        for r in rules])).alias("cell"))
    own = cells.groupBy("lang", "source", "cell.measure", "cell.bin").agg(F.count("*").alias("docs"))
    own = stored(own, "quality-sketches")

    def middle(sketch: DataFrame, keys: list[str]) -> DataFrame:
        group = Window.partitionBy(*keys, "measure")
        upto = F.sum("docs").over(group.orderBy("bin"))
        all_docs = F.sum("docs").over(group)
        value_of = F.expm1(F.col("bin") * F.log(F.lit(GROWTH))) / 1000
        at = [F.min(F.when(F.col("upto") >= q * F.col("all"), value_of)).alias(n) for q, n in ((0.25, "low"), (0.5, "mid"), (0.75, "high"))]
        limit = F.lit(None).cast("double")
        for r in rules:
            limit = F.when(F.col("measure") == r.measure, F.col("mid") + F.greatest(
                r.spreads * (F.col("high") - F.col("low")), F.lit(float(r.slack)))).otherwise(limit)
        return (sketch.withColumn("upto", upto).withColumn("all", all_docs).groupBy(*keys, "measure", "all").agg(*at)
                .withColumn("limit", limit).groupBy(*keys)
                .agg(F.max("all").alias("docs"), F.map_from_entries(F.collect_list(F.struct("measure", "limit"))).alias("limits")))

    merged = own.groupBy("lang", "measure", "bin").agg(F.sum("docs").alias("docs"))
    corpus = merged.groupBy("measure", "bin").agg(F.sum("docs").alias("docs"))
    by_group = middle(own, ["lang", "source"])
    by_lang = middle(merged, ["lang"]).select(F.col("lang").alias("l"), F.when(F.col("docs") >= min_docs, F.col("limits")).alias("of_lang"))
    of_all = middle(corpus.withColumn("one", F.lit(1)), ["one"]).select(F.col("limits").alias("of_all"))
    return (by_group.join(by_lang, F.col("lang").eqNullSafe(F.col("l")), "left").join(F.broadcast(of_all))
            .select("lang", "source", F.coalesce(F.when(F.col("docs") >= min_docs, F.col("limits")), "of_lang", "of_all").alias("limits")))


def judge(docs: DataFrame, carry: list[str], rules: tuple[Rule, ...] = RULES, min_docs: int = 100) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns the columns ``carry`` and a struct ``quality`` (underscores in
    front if that name is taken) with the measures, ``base_failed`` and
    ``kept``. Needs ``text``, ``lang`` and ``source``; nulls in the latter two
    form groups of their own, a null text counts as empty and fails. Repeated
    rows are judged alike.
    """
    rows = docs.select(*carry)
    quality, value, lang, source = (free_name(rows, n) for n in ("quality", "quality_shares", "quality_lang", "quality_source"))
    measured = stored(docs.select(*carry, F.col("lang").alias(lang), F.col("source").alias(source), measures(F.col("text")).alias(quality)),
                      "quality-measures")
    measured = measured.withColumn(value, shares(F.col(quality)))
    limits = thresholds(measured.where(~fails_base_rules(F.col(quality))), lang, source, value, rules, min_docs)
    l, s, limit = (free_name(measured, n) for n in ("limit_lang", "limit_source", "limits"))
    limits = limits.toDF(l, s, limit)
    within = F.lit(True)
    for r in rules:
        within &= F.col(value)[r.measure] <= F.col(limit)[r.measure]
    failed = fails_base_rules(F.col(quality))
    return (measured.join(limits, F.col(lang).eqNullSafe(F.col(l)) & F.col(source).eqNullSafe(F.col(s)), "left")
            .select(*carry, F.struct(F.col(f"{quality}.*"), failed.alias("base_failed"),
                                     (~failed & F.coalesce(within, F.lit(True))).alias("kept")).alias(quality)))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document and whether it is kept."""
    q = judge(read(spark, folder, "documents").select("doc_id", "text", "lang", "source"), ["doc_id"])
    return q.select("doc_id", "quality.words.n_words", "quality.word_chars", "quality.n_symbols", "quality.lines.n_dup_lines",
                    "quality.words.n_repeat_words", "quality.base_failed", "quality.kept")
