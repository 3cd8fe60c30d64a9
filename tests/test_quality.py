"""Data-quality reports: counting on delivery keys equals comparing whole rows."""

from __future__ import annotations

import os

import pytest

from conftest import rows_of_spark
from fundflow.plans.quality import duplicate_delivery_report
from fundflow.sources import load_sources
from fundflow.sources.schemas import DATED_TABLES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_keys_identify_copies(spark, folder):
    tables = load_sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), tables=DATED_TABLES)
    assert rows_of_spark(duplicate_delivery_report(tables)) == \
        rows_of_spark(duplicate_delivery_report(tables, keys=None))
