"""The layered refresh: repeatable, strictly ordered, and stored counts equal the queries'."""

from __future__ import annotations

import datetime as dt

from ledgerlake.plans import refresh
from ledgerlake.plans.models import MODEL_TABLES, build_models
from ledgerlake.plans.storage import Lake
from ledgerlake.settings import RAW_TABLES
from ledgerlake.sources.raw import RawTables
from tests.conftest import rows


def test_second_refresh_changes_only_insert_date(spark, sf_small):
    raw = RawTables.load(spark, sf_small)
    lake = Lake.fresh(spark, "repeat")
    first_stamp = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    report = refresh.lakehouse_refresh(lake, raw, as_of=first_stamp)
    before = {n: rows(lake.table(n).drop("insert_date") if "insert_date" in lake.table(n).columns else lake.table(n))
              for n in RAW_TABLES + MODEL_TABLES}
    counts = {r.table_name: r.row_count for r in report.collect()}
    built = build_models(raw, as_of=first_stamp)
    assert counts == {**{n: raw.as_dict()[n].count() for n in RAW_TABLES},
                      **{n: built[n].count() for n in MODEL_TABLES}}
    refresh.lakehouse_refresh(lake, raw, as_of=first_stamp + dt.timedelta(days=1))
    for name, old in before.items():
        table = lake.table(name)
        now = rows(table.drop("insert_date") if "insert_date" in table.columns else table)
        assert now == old, name
    stamps = {r[0] for r in lake.table("row_count_check").select("insert_date").collect()}
    assert stamps == {dt.datetime(2025, 1, 2)}
    results = lake.table(refresh.CHECK_RESULTS)
    assert results.count() == 20
