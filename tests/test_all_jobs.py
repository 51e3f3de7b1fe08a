"""Every runnable job completes on the smallest tables and returns rows."""

import os

import pytest

from cardlens.__main__ import available_jobs

# Jobs whose result may legitimately be empty on a small clean feed.
MAY_BE_EMPTY = {"date_gaps", "card_owner_orphans", "orphan_labels", "duplicate_label_ids",
                "duplicate_transaction_ids", "card_client_mismatch"}


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_runs(spark, data_root, name):
    df = available_jobs()[name](spark, os.path.join(data_root, "sf0.001"))
    rows = df.collect()
    assert df.columns
    if name not in MAY_BE_EMPTY:
        assert rows, name
