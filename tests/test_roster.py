"""Roster and catalogue summaries against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir
from tierkit.plans import roster

CASES = [
    ("roster_route_counts", roster.ROSTER_ROUTE_COUNTS_SQL),
    ("birthday_calendar", roster.BIRTHDAY_CALENDAR_SQL),
    ("class_weapon_matrix", roster.CLASS_WEAPON_MATRIX_SQL),
    ("class_growth_leaders", roster.CLASS_GROWTH_LEADERS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same(getattr(roster, name)(spark, d), d, sql)
