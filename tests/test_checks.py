"""Data-quality reports against their reference SQL, and on planted bad rows."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir
from tierkit.plans import checks

CASES = [
    ("check_required_values", checks.CHECK_REQUIRED_VALUES_SQL),
    ("check_text_lengths", checks.CHECK_TEXT_LENGTHS_SQL),
    ("check_duplicate_keys", checks.CHECK_DUPLICATE_KEYS_SQL),
    ("check_orphans", checks.CHECK_ORPHANS_SQL),
    ("check_single_gender", checks.CHECK_SINGLE_GENDER_SQL),
    ("check_reclass_targets", checks.CHECK_RECLASS_TARGETS_SQL),
    ("check_adult_only_stats", checks.CHECK_ADULT_ONLY_STATS_SQL),
    ("check_promotion_edges", checks.CHECK_PROMOTION_EDGES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same(getattr(checks, name)(spark, d), d, sql)
