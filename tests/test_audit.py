import pytest

from skyledger.plans import audit


def test_audit_report_agrees_with_the_separate_reports(spark, tables_root):
    folder = f"{tables_root}/odd"
    report = {(r.report, r.station_name, r.item): r.value for r in audit.audit_report(spark, folder).collect()}
    for r in audit.missing_rates(spark, folder).collect():
        assert report[("missing_pct", None, r.column_name)] == pytest.approx(r.missing_pct)
    for r in audit.range_report(spark, folder).collect():
        assert report[("range", None, f"{r.column_name}.violations")] == r.violations
        if r.min_value is not None:
            assert report[("range", None, f"{r.column_name}.min_value")] == r.min_value
    dup = audit.duplicate_count(spark, folder).first()
    assert report[("duplicates", None, "n_rows")] == dup.n_rows
    assert report[("duplicates", None, "duplicate_rows")] == dup.duplicate_rows
    for r in audit.gap_summary(spark, folder).collect():
        assert report[("date_gaps", r.station_name, "gap_events")] == r.gap_events
        assert report[("date_gaps", r.station_name, "missing_total_days")] == r.missing_total_days
