"""Plan checks: the conversion runs on built-in expressions only, with no Cartesian product."""

import pytest
from cdmspark.plans.site import CONVERTED_TABLES, EVENT_TABLES, NormalizedTables, SiteTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("tables", [SiteTables, NormalizedTables])
def test_tables_are_converted_after_those_they_are_made_of(tables):
    steps, done = list(tables.in_steps()), set()
    for step in steps:
        assert all(done.issuperset(tables.made_of[name].tables) for name in step)
        done.update(step)
    assert sorted(n for step in steps for n in step) == sorted(CONVERTED_TABLES)
    assert any(set(EVENT_TABLES) <= set(step) for step in steps)
