"""Gap-free daily sales series with calendar and trailing-mean features.

The calendar spine is generated from the first and last order dates, so it
grows with the date span (a few thousand days), never with the lines. Daily
sums are one partial aggregate; the trailing windows run over the spine.
The trailing means include the day itself, so a forecaster must shift them
by one day before using them as leak-free inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.sources import tables
from tallyroll.sources.files import write_table


def date_spine(lines: DataFrame, name: str = "ds") -> DataFrame:
    """Every calendar day from the earliest to the latest order date."""
    bounds = lines.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(name))


def daily_sales(lines: DataFrame) -> DataFrame:
    """ds, y: daily sales with zero on days without lines."""
    daily = lines.groupBy(F.col("order_date").alias("ds")).agg(F.sum("sales").alias("y"))
    spine = date_spine(lines)
    return spine.join(daily, "ds", "left").select(
        "ds", F.coalesce(F.col("y"), F.lit(0)).cast("decimal(28,2)").alias("y"))


def add_calendar_and_rolling(series: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Monday=0 weekday, month, month-end flag and trailing means of y."""
    out = series.withColumns({
        "day_of_week": ((F.dayofweek("ds") + 5) % 7).cast("int"),
        "month": F.month("ds").cast("int"),
        "is_month_end": (F.col("ds") == F.last_day("ds")).cast("int"),
    })
    for n in windows:
        w = Window.orderBy("ds").rowsBetween(-(n - 1), 0)
        out = out.withColumn(f"rolling_{n}d_avg",
                             F.try_divide(F.sum("y").over(w).cast("double"), F.count("y").over(w).cast("double")))
    return out


def daily_sales_series(lines: DataFrame) -> DataFrame:
    return add_calendar_and_rolling(daily_sales(lines)).orderBy("ds")


DAILY_SALES_SERIES_SQL = """
WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_lines),
s AS (SELECT CAST(d AS DATE) AS ds FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)),
d AS (SELECT order_date AS ds, sum(sales) AS y FROM order_lines GROUP BY 1),
j AS (SELECT s.ds, CAST(coalesce(d.y, 0) AS DECIMAL(28,2)) AS y FROM s LEFT JOIN d USING (ds))
SELECT ds, y, CAST(isodow(ds) - 1 AS INTEGER) AS day_of_week, CAST(month(ds) AS INTEGER) AS month,
       CAST(ds = last_day(ds) AS INTEGER) AS is_month_end,
       sum(y) OVER (ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::DOUBLE
         / count(y) OVER (ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg,
       sum(y) OVER (ORDER BY ds ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)::DOUBLE
         / count(y) OVER (ORDER BY ds ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30d_avg
FROM j ORDER BY ds
"""


def export_daily_sales_series(lines: DataFrame, path: str) -> DataFrame:
    """Write the series (replacing earlier output) and return it as read back."""
    write_table(daily_sales_series(lines).coalesce(1), path)
    return lines.sparkSession.read.parquet(path).orderBy("ds")


def daily_sales_series_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyroll.session import output_root
    return export_daily_sales_series(tables.order_lines(spark, folder), f"{output_root(spark)}/daily_sales_series")
