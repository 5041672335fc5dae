import os

from tallyroll.plans.report_suite import REPORTS, run_report_suite
from tallyroll.sources import tables


def test_suite_writes_every_report(spark, sf_dir, scratch):
    lines = tables.order_lines(spark, sf_dir)
    summary = {r["report"]: r for r in run_report_suite(lines, os.path.join(scratch, "suite")).collect()}
    assert len(summary) == len(REPORTS) == 40
    for name, fn in REPORTS[:5]:
        assert summary[name]["rows"] == fn(lines).count()
    assert summary["overall_kpis"]["rows"] == 1
