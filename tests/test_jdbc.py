"""Range reads and whole replacements of database tables, in an in-memory database of the Spark process."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from tests.conftest import rows

PROPERTIES = jobs.DERBY_PROPERTIES


@pytest.fixture()
def url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex[:10]};create=true"


def test_the_published_order_fact_is_exact(spark, sf_small):
    assert rows(jobs.lake_to_jdbc(spark, sf_small)) == rows(jobs.fct_orders(spark, sf_small))
