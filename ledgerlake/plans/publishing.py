"""Publishing the marts only when every data test passes on them.

Everything is built and tested beside the published tables. Readers see the
marts and their quality tables change at one moment, or not at all. Each step
replaces what an earlier run left of it, so a stopped run is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ledgerlake.operators import acceptance
from ledgerlake.operators.checks import check_suite
from ledgerlake.plans.dictionary import data_dictionary
from ledgerlake.plans.models import INTERMEDIATE_TABLES, MODEL_TABLES, STAGING_TABLES, mart_layer, quality_layer, staging_layer
from ledgerlake.plans.refresh import CHECK_RESULTS, DATA_DICTIONARY, LAYOUTS, build_layer, stored
from ledgerlake.plans.storage import UNPARTITIONED, Lake
from ledgerlake.settings import VERDICT_NO_DATA, VERDICT_NULL_DATES
from ledgerlake.sources.raw import RawTables


class NotPublished(RuntimeError):
    """Data tests or quality checks failed, so the marts that were published before stay as they are."""


def accept_rows(lake: Lake, raw: RawTables) -> RawTables:
    """Store each raw table's distinct rows with the reason for rejecting them, the rejected ones also apart."""
    def check(name: str, checked: DataFrame) -> DataFrame:
        kept = lake.store(checked, f"{name}_checked")
        lake.store(acceptance.rejected(kept), f"{name}_rejected")
        return acceptance.accepted(kept)

    customers = check("raw_customers", acceptance.check_customers(raw.customers))
    orders = check("raw_orders", acceptance.check_orders(raw.orders, customers))
    return RawTables(customers, orders, check("raw_payments", acceptance.check_payments(raw.payments, orders)))


def publish_tested_marts(lake: Lake, raw: RawTables, as_of: dt.datetime | None = None) -> None:
    """Build both marts from the accepted raw rows, test them, and publish them with their quality tables.

    Raises ``NotPublished`` if one of the declared tests fails, the order fact has null dates, or an empty
    one would replace a published one. The data dictionary is written last.
    """
    for name, rows in staging_layer(accept_rows(lake, raw)).items():
        lake.store(rows, name, LAYOUTS[name])
    for name, rows in build_layer("intermediate", lake).items():
        lake.store(rows, name, LAYOUTS[name])
    built = stored(lake, STAGING_TABLES + INTERMEDIATE_TABLES)
    versions = {name: lake.write_version(rows, name, LAYOUTS.get(name, UNPARTITIONED))
                for name, rows in mart_layer(built).items()}
    marts = {name: lake.table(version.table).select(*version.columns) for name, version in versions.items()}
    versions |= {name: lake.write_version(rows, name, LAYOUTS[name])
                 for name, rows in quality_layer(marts, as_of or dt.datetime.now(dt.timezone.utc)).items()}
    results = lake.store(check_suite(built | marts), CHECK_RESULTS)
    failed = [f"{r.check_name} of {r.table_name}.{r.column_name}" for r in results.where("status = 'fail'").collect()]
    verdict = lake.table(versions["row_count_check"].table).first()["validation_status"]
    if verdict == VERDICT_NULL_DATES or verdict == VERDICT_NO_DATA and lake.exists("fct_orders") and not lake.table("fct_orders").isEmpty():
        failed.append(verdict)
    if failed:
        lake.drop_versions([version.table for version in versions.values()])
        raise NotPublished(", ".join(failed))
    lake.publish(versions)
    lake.store(data_dictionary(stored(lake, MODEL_TABLES)), DATA_DICTIONARY)
