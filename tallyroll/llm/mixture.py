"""Mix sources to target weights along a training curriculum.

Every source has a weight that changes over the course of training. Its
integral says how many words the source gives in all; inverting the demand
that has built up by a point in training says when each document is due.
Sorting by that position puts the corpus in training order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.llm.frames import free_name, read, stored

WORD = "[^ \\t-\\r]+"
ROWS_PER_WINDOW = 20_000


@dataclass(frozen=True)
class Schedule:
    """A source's weight at the start and at the end of training, linear in between."""

    start: float
    end: float

    @property
    def weight(self) -> float:
        """The schedule's integral over the whole training."""
        return (self.start + self.end) / 2


#: Given to the sources in turn: the heaviest fade out while the lightest come in.
CURRICULUM = (Schedule(6, 4), Schedule(2, 2), Schedule(0.5, 1.5))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _pick(turn: Column, values: list[float]) -> Column:
    return F.get(F.array(*[F.lit(float(v)) for v in values]), turn)


def source_targets(sizes: DataFrame, schedules: tuple[Schedule, ...], share: float, most: float) -> DataFrame:
    """How many words each source gives. ``sizes`` has one row per source: ``source``, ``source_size``.

    Sources take the schedules in turn, ordered by code point with null last,
    and share ``share`` times all words by weight. None gives more than
    ``most`` times its size; what it can't give goes to the others by weight.
    Sources reach their cap in the order of cap / weight, so the final share
    per unit of weight is found from running sums in that order.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    rows = (sizes.withColumn("turn", turn).withColumn("weight", _pick(F.col("turn"), [s.weight for s in schedules]))
            .withColumn("cap", most * F.col("source_size")))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rows = rows.withColumn("level", level).withColumn("nth", F.row_number().over(fill))
    first_open = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct("nth", "level")))
    final = first_open.over(everything)["level"]
    return (rows.withColumn("target", F.least(F.col("cap"), F.coalesce(final * F.col("weight"), F.col("cap"))))
            .select("source", "turn", "source_size", "target"))


def due(given: Column, turn: Column, schedules: tuple[Schedule, ...]) -> Column:
    """The point in training, 0 to 1, at which a source has given this share of its words.

    With weight a at the start and b at the end, demand is (a t + (b - a) t^2 / 2) / mean.
    """
    a = _pick(turn, [s.start / s.weight for s in schedules])
    bend = _pick(turn, [(s.end - s.start) / s.weight for s in schedules])
    return 2 * given / (a + F.sqrt(a * a + 2 * bend * given))


def mix(docs: DataFrame, size: Column, schedules: tuple[Schedule, ...] = CURRICULUM, share: float = 1.5,
        most: int = 2, seed: int = 17) -> DataFrame:
    """Decide how many words of every document the mix takes, and when.

    All columns of ``docs`` stay; a struct ``mix`` (underscores in front if
    taken) gets ``size``, ``source_size``, ``target``, ``taken`` and ``passes``,
    an array of (position, taken) with one entry for each time that the
    document is due. Documents come in an order fixed by the hash of
    ``doc_id``; a source that owes more than it has starts again. The document
    at a source's target is taken in part.

    A null text has size 0; such documents stay with nothing taken, and a
    source without words has the target 0. Null sources form one source,
    ordered last. Repeated rows are separate documents.
    """
    mix_, size_, order, bucket = (free_name(docs, n) for n in ("mix", "mix_size", "mix_order", "mix_bucket"))
    rows = docs.withColumn(size_, size).withColumn(order, F.xxhash64("doc_id", F.lit(seed)))
    buckets = docs.count() // ROWS_PER_WINDOW + 1
    rows = rows.withColumn(bucket, F.floor((F.col(order) / F.lit(2.0 ** 64) + 0.5) * buckets))
    sums = stored(rows.groupBy(F.col("source"), F.col(bucket).alias("bucket")).agg(F.sum(size_).alias("words")), "mix-sums")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), schedules, share, most)
    plan = (sums.withColumn("offset", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .select(F.struct("source", "bucket").alias("group"), F.struct("offset", "turn", "source_size", "target").alias("plan")))
    group, plan_ = free_name(docs, "mix_group"), free_name(docs, "mix_plan")
    plan = plan.toDF(group, plan_)
    rows = rows.withColumn(group, F.struct(F.col("source").alias("source"), F.col(bucket).alias("bucket"))).join(plan, group)
    p, n = F.col(plan_), F.col(size_)
    within = Window.partitionBy(group).orderBy(order, size_).rowsBetween(Window.unboundedPreceding, -1)
    start = p["offset"] + F.coalesce(F.sum(size_).over(within), F.lit(0))
    owed = F.round(p["target"]).cast("long")

    def passes(start: Column) -> Column:
        each = [F.struct(due(F.try_divide(start + k * p["source_size"], p["target"]), p["turn"], schedules).alias("position"),
                         F.greatest(F.lit(0), F.least(n, owed - k * p["source_size"] - start)).alias("taken")) for k in range(most)]
        return F.filter(F.array(*each), lambda x: x["taken"] > 0)

    rows = rows.withColumn(order, start).withColumn(bucket, passes(F.col(order)))
    taken = F.aggregate(F.col(bucket), F.lit(0).cast("long"), lambda total, x: total + x["taken"])
    return rows.select(*docs.columns, F.struct(
        n.alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"), taken.alias("taken"),
        F.col(bucket).alias("passes")).alias(mix_))


def mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size and the words that the mix takes of it, in training order."""
    sizes = stored(read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return (mix(sizes, F.col("size")).select("doc_id", "size", "mix.source_size", "mix.target", "mix.taken",
                                              F.get("mix.passes", F.lit(0))["position"].alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
