"""Comparing the stored layers, and rewriting Silver's files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from maltflow.plans import upkeep
from maltflow.session import fresh_folder
from maltflow.sources.tables import silver_breweries
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_jobs_match_their_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(upkeep.layer_reconciliation(spark, root), duck(root), upkeep.LAYER_RECONCILIATION_SQL)
    assert_same(upkeep.silver_compaction_by_state(spark, root), duck(root), upkeep.SILVER_COMPACTION_BY_STATE_SQL)


def test_small_states_get_one_file_and_large_ones_several(spark, sf001):
    found = upkeep.compact_by_state(silver_breweries(spark, sf001), fresh_folder(spark, "compacted"), 20)
    rows = {r.state: r["count"] for r in found.groupBy("state").count().collect()}
    per_file = found.groupBy("state", F.input_file_name().alias("file")).count().collect()
    files = Counter(r.state for r in per_file)
    assert max(r["count"] for r in per_file) <= 20 < max(rows.values())
    assert all(files[s] == 1 for s, n in rows.items() if n <= 20)
    assert all(files[s] >= n / 20 for s, n in rows.items())
