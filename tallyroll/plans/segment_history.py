"""Every customer's RFM segment as of each month's end, and the moves between segments.

Lines are reduced to one row per customer and month with purchases. Running
totals over those rows give each customer's state at a month's end; it holds
until the next purchase, while the scores, which compare all customers known
by then, are made anew for every month. Each month has a few edges between its
scores, so a customer's scores of this month and the one before follow from
their own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions import calendar as cal
from tallyroll.operators.materialize import checkpointed
from tallyroll.operators.numbering import asc, global_number
from tallyroll.plans.rfm import QUINTILES, segment_of
from tallyroll.session import output_root
from tallyroll.sources import tables
from tallyroll.sources.files import write_table

STATE = ["last_order", "frequency", "monetary"]
HISTORY_SCHEMA = "month string, customer_id string, rfm_score int, segment string, previous_segment string"


def monthly_states(lines: DataFrame) -> DataFrame:
    """Last order, orders and spending so far, per month and customer known by its end.

    ``month`` is the month's first day. The columns named ``previous_`` have
    the state of the month before, null in the customer's first month. Lines
    without a date don't count.
    """
    lines = lines.where(F.col("order_date").isNotNull())
    orders = lines.groupBy("customer_id", "order_id", cal.month_start().alias("month")).agg(
        F.sum("sales").alias("sales"), F.max("order_date").alias("last_date"))
    nth = F.row_number().over(Window.partitionBy("customer_id", "order_id").orderBy("month"))
    active = orders.withColumn("nth", nth).groupBy("customer_id", "month").agg(
        F.sum("sales").alias("sales"), F.max("last_date").alias("last_date"), F.count_if(F.col("nth") == 1).alias("orders"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    last_month = lines.select(F.max(cal.month_start())).scalar()
    states = active.select(
        "customer_id", F.max("last_date").over(so_far).alias("last_order"), F.sum("orders").over(so_far).alias("frequency"),
        F.sum("sales").over(so_far).cast("decimal(28,2)").alias("monetary"), "month",
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month).alias("until"))
    # Stored with one row per purchase month; the months without purchases are filled in at each reading.
    stored = checkpointed(states.withColumns({f"previous_{c}": F.lag(c).over(by_month) for c in STATE}))
    filled = stored.withColumn("at", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    return filled.select("customer_id", *STATE, F.col("at").alias("month"), *[
        F.when(F.col("at") > F.col("month"), F.col(c)).otherwise(F.col(f"previous_{c}")).alias(f"previous_{c}") for c in STATE])


def place_in_month(df: DataFrame, value: str) -> DataFrame:
    """Add ``place``, a customer's position from 0 by ``value`` within the month, and ``n``, the month's customers.

    All months are numbered in one order, so no task has to hold a whole month.
    """
    sizes = df.groupBy("month").agg(F.count("*").alias("n"))
    starts = sizes.withColumn("start", F.sum("n").over(Window.orderBy("month")) - F.col("n"))
    numbered = global_number(df, [asc("month"), asc(value), asc("customer_id")], "place")
    return numbered.join(F.broadcast(starts), "month").withColumn("place", F.col("place") - F.col("start") - 1).drop("start")


def beside_edges(placed: DataFrame, edges: list[Column]) -> DataFrame:
    """The customers at the places either side of each edge; ``at`` is the edge's place."""
    ends = [end(edge) for edge in edges for end in (F.floor, F.ceil)]
    return placed.where(F.col("place").isin(*ends)).withColumn("at", F.explode(F.array(*edges))).where(
        F.col("place").isin(F.floor("at"), F.ceil("at")))


def frequency_edges(states: DataFrame) -> DataFrame:
    """Per month the last customer of each of the first four fifths, by frequency and then id."""
    placed = place_in_month(states.select("month", "customer_id", "frequency"), "frequency")
    last = beside_edges(placed, [F.floor(F.lit(i) * (F.col("n") - 1) / 5) for i in range(1, 5)])
    return last.groupBy("month").agg(F.collect_list(F.struct("frequency", "customer_id")).alias("frequency_edges"))


def monetary_edges(states: DataFrame) -> DataFrame:
    """Exact, linearly interpolated quintile edges of the monetary value per month."""
    placed = place_in_month(states.where(F.col("monetary").isNotNull()).select("month", "customer_id", "monetary"), "monetary")
    near = beside_edges(placed, [F.lit(q) * (F.col("n") - 1) for q in QUINTILES]).withColumn("value", F.col("monetary").cast("double"))
    low, high = F.min("value"), F.max("value")
    edges = near.groupBy("month", "at").agg(F.when(low == high, low).otherwise(
        (F.ceil("at") - F.col("at")) * low + (F.col("at") - F.floor("at")) * high).alias("edge"))
    return edges.groupBy("month").agg(F.collect_list("edge").alias("monetary_edges"))


def edges_below(value: Column, edges: Column) -> Column:
    return sum((F.coalesce((value > F.get(edges, F.lit(i))).cast("int"), F.lit(0)) for i in range(len(QUINTILES))), F.lit(0))


def score_in_month(which: str = "") -> Column:
    """The RFM score by a month's edges; ``which`` is the prefix of the state's and the edges' columns."""
    state = {c: F.col(f"{which}{c}") for c in STATE}
    recency = F.datediff(F.col(f"{which}snapshot"), state["last_order"]).cast("double")
    customer = F.struct(state["frequency"].alias("frequency"), "customer_id")
    r_score = 5 - edges_below(recency, F.col(f"{which}recency_edges"))
    f_score = 1 + edges_below(customer, F.col(f"{which}frequency_edges"))
    m_score = 1 + edges_below(state["monetary"].cast("double"), F.col(f"{which}monetary_edges"))
    return (r_score + f_score + m_score).cast("int")


def segment_history(lines: DataFrame) -> DataFrame:
    """RFM score and segment per month and customer, with the segment of the month before.

    Each month's rows are what ``rfm_segments`` gives over the lines up to its
    last day. Months without lines are included; later lines change nothing.
    """
    if lines.where(F.col("order_date").isNotNull()).isEmpty():
        return lines.sparkSession.createDataFrame([], HISTORY_SCHEMA)
    states = monthly_states(lines)
    latest = states.groupBy("month").agg(F.date_add(F.max("last_order"), 1).alias("snapshot"))
    recent = states.join(F.broadcast(latest), "month").withColumn("recency", F.datediff("snapshot", "last_order"))
    recency_edges = recent.groupBy("month", "snapshot").agg(F.percentile("recency", QUINTILES).alias("recency_edges"))
    edges = recency_edges.join(frequency_edges(states), "month").join(monetary_edges(states), "month", "left")
    # One row per calendar month, however many lines there are.
    edges = edges.withColumns({f"previous_{c}": F.lag(c).over(Window.orderBy("month")) for c in edges.columns if c != "month"})
    scored = states.join(F.broadcast(edges), "month").select(
        cal.year_month_label(F.col("month")).alias("month"), "customer_id", score_in_month().alias("rfm_score"),
        F.when(F.col("previous_frequency").isNotNull(), score_in_month("previous_")).alias("previous_score"))
    previous = F.when(F.col("previous_score").isNotNull(), segment_of(F.col("previous_score")))
    return scored.select("month", "customer_id", "rfm_score", segment_of(F.col("rfm_score")).alias("segment"),
                         previous.alias("previous_segment"))


SEGMENT_HISTORY_SQL = """
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)),
                                INTERVAL 1 MONTH)) AS month FROM order_lines),
m AS (
  SELECT month, customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS frequency,
         sum(sales)::DOUBLE AS monetary
  FROM months JOIN order_lines ON order_date < month + INTERVAL 1 MONTH GROUP BY ALL),
r AS (SELECT *, date_diff('day', last_order, max(last_order) OVER (PARTITION BY month)) + 1 AS recency FROM m),
e AS (SELECT month, quantile_cont(recency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS re,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n FROM r GROUP BY month),
s AS (
  SELECT month, customer_id, CAST(
           5 - len(list_filter(re, lambda x: recency > x)) + 1 + len(list_filter(me, lambda x: monetary > x))
           + greatest(1, ceil(5.0 * (row_number() OVER (PARTITION BY month ORDER BY frequency, customer_id) - 1)
                              / greatest(n - 1, 1))) AS INTEGER) AS rfm_score
  FROM r JOIN e USING (month)),
g AS (SELECT *, CASE WHEN rfm_score >= 13 THEN 'Champions' WHEN rfm_score >= 10 THEN 'Loyal Customers'
                     WHEN rfm_score >= 7 THEN 'Potential Loyalists' WHEN rfm_score >= 5 THEN 'At Risk'
                     ELSE 'Lost / Hibernating' END AS segment FROM s)
SELECT strftime(month, '%Y-%m') AS month, customer_id, rfm_score, segment,
       lag(segment) OVER (PARTITION BY customer_id ORDER BY g.month) AS previous_segment
FROM g
"""


def segment_moves(history: DataFrame) -> DataFrame:
    """Customers who changed from one segment to another, per month and pair of segments."""
    return history.where("previous_segment <> segment").groupBy("month", "previous_segment", "segment").agg(
        F.count("*").alias("customers"))


def export_segment_history(lines: DataFrame, path: str) -> DataFrame:
    """Write the history and the monthly moves, replacing earlier output; returns the history."""
    root, spark = path.rstrip("/"), lines.sparkSession
    write_table(segment_history(lines), f"{root}/history")
    history = spark.read.parquet(f"{root}/history")
    write_table(segment_moves(history).coalesce(1), f"{root}/moves")
    return history


def segment_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_segment_history(tables.order_lines(spark, folder), f"{output_root(spark)}/segment_history")
