"""Command line for the batch jobs.

    python -m tallyroll clean   --input EXTRACT.parquet --output OUT
    python -m tallyroll reports --input CLEAN_FOLDER --output OUT
    python -m tallyroll star    --input CLEAN_FOLDER --output OUT
    python -m tallyroll segments --input CLEAN_FOLDER --output OUT
    python -m tallyroll series  --input CLEAN_FOLDER --output OUT
    python -m tallyroll dashboard --input CLEAN_FOLDER --output OUT
    python -m tallyroll forecast --input CLEAN_FOLDER --output OUT
    python -m tallyroll refresh --input EXTRACT.parquet --output OUT

``CLEAN_FOLDER`` holds ``order_lines.parquet``. Run it with ``spark-submit``
or plain Python; cluster settings (master, memory, ``spark.checkpoint.dir``)
come from the submitting environment.
"""

from __future__ import annotations

import argparse

from tallyroll.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyroll", description="Retail order analytics jobs on Spark.")
    parser.add_argument("job", choices=["clean", "reports", "star", "segments", "series", "dashboard", "forecast", "refresh"])
    parser.add_argument("--input", required=True, help="extract file (clean, refresh) or folder of clean tables")
    parser.add_argument("--output", required=True, help="output folder; earlier output is replaced")
    parser.add_argument("--month-first", action="store_true", help="read slash dates month first")
    parser.add_argument("--csv", action="store_true", help="the extract is CSV with a header row")
    parser.add_argument("--timestamp-keys", action="store_true",
                        help="deduplicate on the full order timestamp instead of the order day")
    args = parser.parse_args(argv)
    spark = build_session(f"tallyroll-{args.job}")
    out = args.output.rstrip("/")
    if args.job == "clean":
        from tallyroll.plans.cleaning import run_cleaning_job
        result = run_cleaning_job(spark, args.input, out, day_first=not args.month_first,
                                  grain="timestamp" if args.timestamp_keys else "day",
                                  fmt="csv" if args.csv else "parquet")
        result.audit.show(100, truncate=False)
        return
    if args.job == "refresh":
        from tallyroll.plans.refresh import refresh_all_outputs
        refresh_all_outputs(spark, args.input, out).show(truncate=False)
        return
    from tallyroll.sources import tables
    lines = tables.order_lines(spark, args.input)
    if args.job == "reports":
        from tallyroll.plans.report_suite import run_report_suite
        run_report_suite(lines, out).show(40, truncate=False)
    elif args.job == "star":
        from tallyroll.plans.star import build_star, write_star
        write_star(build_star(lines), out)
    elif args.job == "segments":
        from tallyroll.plans.clustering import export_customer_segments
        export_customer_segments(lines, out)
    elif args.job == "series":
        from tallyroll.plans.timeseries import export_daily_sales_series
        export_daily_sales_series(lines, out)
    elif args.job == "dashboard":
        from tallyroll.plans.dashboard import export_dashboard_datasets
        export_dashboard_datasets(lines, out)
    elif args.job == "forecast":
        from tallyroll.plans.forecast import export_sales_forecast
        export_sales_forecast(lines, out)


if __name__ == "__main__":
    main()
