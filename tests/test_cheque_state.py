"""The incremental cheque state equals the one-pass state; re-merges and restarts are safe."""

from __future__ import annotations

import os

import pytest

from conftest import rows_of_spark
from fundflow.plans.cheque_status import cheque_status_report, merge_cheque_days, read_state


def test_merge_resume_and_remerge(spark, sf001, scratch_dir):
    state_dir = os.path.join(scratch_dir, "cheque_state")
    days = sorted(r[0] for r in spark.read.parquet(f"{sf001}/cheques.parquet").select("business_date")
                  .distinct().collect())
    merge_cheque_days(spark, sf001, state_dir, days[:10], days_per_merge=3)  # stopped after ten days
    before = rows_of_spark(read_state(spark, state_dir))
    merge_cheque_days(spark, sf001, state_dir, days[:10])                    # re-merging changes nothing
    assert rows_of_spark(read_state(spark, state_dir)) == before
    final = merge_cheque_days(spark, sf001, state_dir, days_per_merge=7)     # resume with the rest
    assert rows_of_spark(final) == rows_of_spark(cheque_status_report(spark, sf001))


def test_a_late_earlier_day_is_merged(spark, sf001, scratch_dir):
    days = sorted(r[0] for r in spark.read.parquet(f"{sf001}/cheques.parquet").select("business_date")
                  .distinct().collect())[:3]
    in_order, late = os.path.join(scratch_dir, "in_order"), os.path.join(scratch_dir, "late")
    want = rows_of_spark(merge_cheque_days(spark, sf001, in_order, days))
    merge_cheque_days(spark, sf001, late, [days[0], days[2]])
    assert rows_of_spark(merge_cheque_days(spark, sf001, late, days)) == want


def test_a_storage_error_is_not_taken_for_an_empty_state(spark, sf001, scratch_dir):
    state_dir = os.path.join(scratch_dir, "broken")
    merge_cheque_days(spark, sf001, state_dir, ["260301"])
    with open(os.path.join(state_dir, "log", "part-broken.parquet"), "w") as f:
        f.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        merge_cheque_days(spark, sf001, state_dir, ["260302"])
