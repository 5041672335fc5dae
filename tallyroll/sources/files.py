"""File readers and writers with declared schemas.

Readers never infer types. CSV writers keep leading and trailing white space
so that a dirty extract round-trips unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.sources.schemas import CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

ORDER_COLUMNS = ["_src", "_pos"]

# Quotes inside text are doubled, as most tools write them.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# A file whose values may hold line breaks is read by one task, so files stay small.
CSV_ROWS_PER_FILE = 500_000


class UnsafeOverwriteError(RuntimeError):
    """The output path holds something other than an earlier completed output."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def guard_overwrite(spark: SparkSession, path: str) -> None:
    """Allow replacing ``path`` only if it is absent, empty, or a completed Spark output.

    Reruns replace their own earlier output (which carries Spark's
    ``_SUCCESS`` marker); any other non-empty folder or file is left alone
    and the write is refused.
    """
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return
    if fs.isFile(p):
        raise UnsafeOverwriteError(f"{path} is a file, not an earlier output folder")
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    if all(n.startswith(("_", ".")) for n in names):
        # empty, or only the temporary files of an interrupted Spark write
        return
    success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")
    if not fs.exists(success):
        raise UnsafeOverwriteError(f"{path} is not an earlier completed output; refusing to replace it")


def read_raw_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """The extract as CSV with a header; dates stay text.

    A blank field is null, a quoted blank is empty text. Set ``line_breaks`` if
    values may hold some; each file is then read by a single task.

    Adds the hidden ``_src``/``_pos`` columns that record file order: the
    file name and block, then the position within the block.
    """
    df = spark.read.schema(RAW_SCHEMA).options(**CSV_TEXT, nullValue="\\N", multiLine=line_breaks, mode="PERMISSIVE").csv(path)
    return df.select(
        *RAW_COLUMNS,
        F.concat(F.col("_metadata.file_path"), F.lit("#"),
                 F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")).alias("_src"),
        F.monotonically_increasing_id().alias("_pos"))


def read_raw_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The extract as Parquet, with its file order as ``_src``/``_pos``."""
    df = spark.read.schema(RAW_SCHEMA).parquet(path)
    return df.select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("_src"),
                     F.col("_metadata.row_index").alias("_pos"))


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """The clean table as CSV with a header; both dates parsed as yyyy-MM-dd."""
    return (spark.read.schema(CLEAN_SCHEMA).option("header", True).option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd").csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header, no index column, keeping white space; replaces earlier output."""
    guard_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").options(**CSV_TEXT, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing an earlier output at ``path``."""
    guard_overwrite(df.sparkSession, path)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def register_sales(df: DataFrame, name: str = "sales", path: str | None = None) -> DataFrame:
    """Expose a clean table to SQL as a temporary view.

    With ``path`` the table is first written there as Parquet partitioned by
    order year (replacing earlier output) and the view reads the written
    copy, so year filters prune whole folders.
    """
    if path is not None:
        spark = df.sparkSession
        write_table(df.withColumn("order_year", F.year("order_date")), path, partition_by=["order_year"])
        df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df
