"""Totals that follow changes equal totals counted anew."""

import os
from datetime import datetime, timezone

import pytest

from oracle import assert_same
from slabstat.operators import reports as R
from slabstat.plans import totals as J
from slabstat.sources.parts import read_parts
from slabstat.sources.tables import read_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_followed_totals_match_a_full_count(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(J.totals_follow_job(spark, root), R.TOTALS_ROLLUP_SQL, root)


def test_first_run_over_empty_tables(spark, small_root, scratch):
    core = [t.limit(0) for t in read_tables(spark, small_root, *J.CORE)]
    for _ in range(2):
        J.follow_totals(spark, scratch, core)
        assert read_parts(spark, scratch, "sets").count() == 0
