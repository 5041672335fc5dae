import os

from tallyroll.__main__ import main


def test_cli_runs_series_and_star(spark, sf_dir, scratch):
    series = os.path.join(scratch, "cli-series")
    main(["series", "--input", sf_dir, "--output", series])
    assert spark.read.parquet(series).count() > 1000
    star = os.path.join(scratch, "cli-star")
    main(["star", "--input", sf_dir, "--output", star])
    assert set(os.listdir(star)) >= {"fact_sales", "dim_customer", "dim_product", "dim_date"}


def test_register_sales_partitions_by_year(spark, sf_dir, scratch):
    from tallyroll.sources.files import register_sales
    from tallyroll.sources import tables
    path = os.path.join(scratch, "sales-by-year")
    register_sales(tables.order_lines(spark, sf_dir), "sales_view", path)
    years = sorted(n for n in os.listdir(path) if n.startswith("order_year="))
    assert years == ["order_year=2023", "order_year=2024", "order_year=2025"]
    total = spark.sql("SELECT count(*) FROM sales_view WHERE order_year = 2024").first()[0]
    assert total == tables.order_lines(spark, sf_dir).where("year(order_date) = 2024").count()


def test_writers_refuse_foreign_folders(spark, scratch):
    import pytest
    from tallyroll.sources.files import UnsafeOverwriteError, write_table
    foreign = os.path.join(scratch, "someone-elses-folder")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "notes.txt"), "w") as f:
        f.write("kept")
    with pytest.raises(UnsafeOverwriteError):
        write_table(spark.range(3), foreign)
    assert open(os.path.join(foreign, "notes.txt")).read() == "kept"
    own = os.path.join(scratch, "own-output")
    write_table(spark.range(3), own)
    write_table(spark.range(5), own)
    assert spark.read.parquet(own).count() == 5


def test_clean_table_csv_round_trip(spark, sf_dir, scratch):
    from tallyroll.sources import tables
    from tallyroll.sources.files import read_clean_csv, write_csv
    lines = tables.order_lines(spark, sf_dir)
    path = os.path.join(scratch, "clean-csv")
    write_csv(lines, path)
    back = read_clean_csv(spark, path)
    assert back.schema == lines.schema
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_raw_csv_keeps_any_text(spark, odd_dir, scratch):
    from pyspark.sql import functions as F
    from tallyroll.sources import tables
    from tallyroll.sources.files import read_raw_csv, write_csv
    values = ["", None, " padded\t", "two\nlines", "cr\r\nlf", 'a "quote", comma', '"', "back\\", '\\"', "nan"]
    text = F.array(*[F.lit(v) for v in values])
    raw = tables.raw_order_lines(spark, odd_dir).limit(len(values)).coalesce(1)
    raw = raw.withColumn("customer_name", F.get(text, F.monotonically_increasing_id().cast("int")))
    path = os.path.join(scratch, "any-text-csv")
    write_csv(raw, path)
    back = [r["customer_name"] for r in read_raw_csv(spark, path, line_breaks=True).orderBy("_src", "_pos").collect()]
    assert back == values
