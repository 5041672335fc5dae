"""Data-quality views over the extract and the clean lines.

* ``extract_blank_profile``: per raw column, real nulls and disguised blanks
  (empty or white-space text, the text 'nan') that a plain null count misses.
* ``customer_attribute_drift``: customers whose clean lines disagree on a
  customer attribute (an imputed 'Unknown Customer' next to a real name, an
  imputed age), which is why the customer dimension needs a survivor rule.
* ``product_price_drift``: products sold at more than one unit price on the
  clean lines (capped or inflated prices), with the price range.
* ``raw_extract_null_profile``: nulls per extract column before and after the
  cleaning job fills gaps.
* ``csv_round_trip``: write the extract as CSV and read it back with the
  declared schema, keeping padding, to prove the text sink and source lose
  nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyroll.functions.text import strip_space
from tallyroll.operators.materialize import checkpointed
from tallyroll.plans import cleaning
from tallyroll.sources import tables
from tallyroll.sources.files import read_raw_csv, write_csv
from tallyroll.sources.schemas import RAW_COLUMNS

CUSTOMER_ATTRIBUTES = ["customer_name", "customer_segment", "gender", "age", "city", "state", "region"]


def extract_blank_profile(raw: DataFrame) -> DataFrame:
    """column_name, nulls, disguised_blanks, rows for every extract column."""
    text = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(raw.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if c in text:
            stripped = strip_space(c)
            aggs.append(F.count_if((stripped == "") | (stripped == "nan")).alias(f"_b{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_b{i}"))
    a = raw.agg(*aggs)
    return a.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("nulls"),
                 F.col(f"_b{i}").cast("long").alias("disguised_blanks"), F.col("_rows").cast("long").alias("rows"))
        for i, c in enumerate(raw.columns)])))


EXTRACT_BLANK_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE trim({c}, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)) "
       f"IN ('', 'nan')) AS disguised_blanks, "
       if c not in ("age", "quantity", "unit_price", "discount", "cost_price", "delivery_days", "sales", "profit")
       else "0::BIGINT AS disguised_blanks, ")
    + "count(*) AS rows FROM raw_order_lines" for c in RAW_COLUMNS)


def customer_attribute_drift(lines: DataFrame) -> DataFrame:
    """Customers with more than one value of any customer attribute, and how many.

    Lines are first reduced to distinct (customer, attributes) tuples, a
    handful per customer, so the seven distinct counts expand that small
    set rather than every line.
    """
    tuples = lines.groupBy("customer_id", *CUSTOMER_ATTRIBUTES).agg(F.count(F.lit(1)).alias("_n"))
    counts = tuples.groupBy("customer_id").agg(
        F.sum("_n").alias("lines"),
        *[F.count_distinct(c).alias(f"{c}_values") for c in CUSTOMER_ATTRIBUTES])
    drift = None
    for c in CUSTOMER_ATTRIBUTES:
        cond = F.col(f"{c}_values") > 1
        drift = cond if drift is None else drift | cond
    return counts.where(drift).select(
        "customer_id", *[F.col(f"{c}_values").cast("long") for c in CUSTOMER_ATTRIBUTES],
        F.col("lines").cast("long")).orderBy("customer_id")


CUSTOMER_ATTRIBUTE_DRIFT_SQL = (
    "SELECT customer_id, " + ", ".join(f"count(DISTINCT {c}) AS {c}_values" for c in CUSTOMER_ATTRIBUTES)
    + ", count(*) AS lines FROM order_lines GROUP BY customer_id HAVING "
    + " OR ".join(f"count(DISTINCT {c}) > 1" for c in CUSTOMER_ATTRIBUTES) + " ORDER BY customer_id")


def product_price_drift(lines: DataFrame) -> DataFrame:
    """Products with more than one unit price: how many, their range, the usual one, lines.

    The usual price is the most frequent one (the lowest on a tie). Lines
    are first reduced to (product, price) counts, so a best-selling product
    never gathers its lines in one task.
    """
    per_price = lines.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    g = per_price.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("prices"), F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"), F.sum("n").alias("lines"),
        F.max_by("unit_price", F.struct("n", F.col("unit_price") * -1)).alias("usual_price"))
    return (g.where(F.col("prices") > 1).orderBy("product_id").select(
        "product_id", F.col("prices").cast("long"), "min_price", "max_price", "usual_price",
        F.col("lines").cast("long")))


PRODUCT_PRICE_DRIFT_SQL = """
WITH p AS (SELECT product_id, unit_price, count(*) AS n FROM order_lines GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, unit_price) AS rn FROM p)
SELECT product_id, count(*) AS prices, min(unit_price) AS min_price, max(unit_price) AS max_price,
       max(unit_price) FILTER (WHERE rn = 1) AS usual_price, sum(n)::BIGINT AS lines
FROM r GROUP BY product_id HAVING count(*) > 1 ORDER BY product_id
"""


def csv_round_trip(raw: DataFrame, path: str) -> DataFrame:
    """Write the extract to CSV (replacing ``path``) and read it back with the declared schema."""
    write_csv(raw.select(*RAW_COLUMNS), path)
    return read_raw_csv(raw.sparkSession, path, line_breaks=True).select(*RAW_COLUMNS)


def extract_blank_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract_blank_profile(tables.raw_order_lines(spark, folder))


def customer_attribute_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_attribute_drift(tables.order_lines(spark, folder))


def product_price_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_price_drift(tables.order_lines(spark, folder))


def csv_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyroll.session import scratch_path
    return csv_round_trip(tables.raw_order_lines(spark, folder), scratch_path(spark, "csv_round_trip"))


def raw_extract_null_profile(raw: DataFrame) -> DataFrame:
    """Nulls per extract column over the standardised rows and again after imputation."""
    std = checkpointed(cleaning.standardise_extract_text(cleaning.parse_and_dedupe(raw)))

    def nulls(df: DataFrame) -> DataFrame:
        counts = df.agg(F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS])
        return counts.unpivot("rows", RAW_COLUMNS, "column_name", "nulls")

    before = nulls(std).withColumnRenamed("nulls", "nulls_before")
    after = nulls(cleaning.impute_extract_gaps(std)).select("column_name", F.col("nulls").alias("nulls_after"))
    return before.join(after, "column_name").select("column_name", "nulls_before", "nulls_after", "rows")


def _null_counts_sql(source: str) -> str:
    return "SELECT " + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RAW_COLUMNS) + f" FROM ({source})"


RAW_EXTRACT_NULL_PROFILE_SQL = f"""
WITH b AS ({_null_counts_sql(cleaning.STANDARDISE_EXTRACT_TEXT_SQL)}),
a AS ({_null_counts_sql(cleaning.IMPUTE_EXTRACT_GAPS_PUBLIC_SQL)}),
n AS (SELECT count(*) AS rows FROM ({cleaning.DEDUPE_EXTRACT_LINES_SQL}))
SELECT column_name, nulls_before, nulls_after, rows
FROM (UNPIVOT b ON COLUMNS(*) INTO NAME column_name VALUE nulls_before)
JOIN (UNPIVOT a ON COLUMNS(*) INTO NAME column_name VALUE nulls_after) USING (column_name), n
"""


def raw_extract_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_extract_null_profile(tables.raw_order_lines_ordered(spark, folder))
