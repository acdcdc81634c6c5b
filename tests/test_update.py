import pytest

from skyledger.operators.daily import daily_from_archive
from skyledger.plans import downloads, update
from skyledger.plans.ingest import archive
from skyledger.sources.payloads import new_archive_entries


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fetched_years_reach_every_table(spark, tables_root, scale):
    folder = f"{tables_root}/{scale}"
    rows = update.monthly_update(spark, folder).collect()
    stored, fetched = archive(spark, folder), downloads.payloads(spark, folder)
    added = {(r.station.strip(), r.year) for r in new_archive_entries(fetched, stored).collect()}
    grown = {(r.station_name, r.year) for r in rows if r.n_days_after > r.n_days_before}
    assert grown and grown <= added
    assert len({(r.station_name, r.year, r.month) for r in rows}) == len(rows)
    for r in rows:
        assert r.n_days_after >= r.n_days_before
        if r.station_name not in {s for s, _ in added}:
            assert (r.n_days_before, r.score_before, r.flagged_before) == (r.n_days_after, r.score_after, r.flagged_after)


def test_stored_entries_are_typed_once(spark, tables_root, monkeypatch):
    """The second daily build gets only added entries; its table equals one of the whole archive."""
    calls, build = [], update.daily_job

    def daily_job(spark, entries, path, **options):
        calls.append((entries.count(), build(spark, entries, path, **options)))
        return calls[-1][1]

    monkeypatch.setattr(update, "daily_job", daily_job)
    folder = f"{tables_root}/sf0.01"
    update.monthly_update(spark, folder)
    stored = archive(spark, folder)
    merged = update.updated_archive(spark, stored, downloads.payloads(spark, folder))
    (first, _), (second, daily) = calls
    assert first == stored.count() and second == merged.count() - first > 0
    expected = daily_from_archive(merged)
    assert daily.exceptAll(expected).count() == expected.exceptAll(daily).count() == 0


def test_second_update_adds_nothing(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    stored, fetched = archive(spark, folder), downloads.payloads(spark, folder)
    merged = update.updated_archive(spark, stored, fetched)
    assert merged.count() > stored.count()
    assert merged.select("entry_id").distinct().count() == merged.count()
    assert new_archive_entries(fetched, merged).count() == 0
