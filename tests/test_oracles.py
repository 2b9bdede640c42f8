"""Every library query agrees with its DuckDB twin on the sf0.01 tables and on the odd tables.

The odd tables are a small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from frames import duck, rows_of_duck, rows_of_spark, same_rows

from matchform.plans import oracles
from matchform.plans import queries as q

NAMES = sorted(n for n in oracles.all_sql() if hasattr(q, n))
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(str(data_root / f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, connections, folder, name):
    want = rows_of_duck(connections[folder], oracles.all_sql()[name])
    got = rows_of_spark(getattr(q, name)(spark, str(data_root / folder)))
    assert same_rows(got, want) is None, same_rows(got, want)


def test_twins_cover_most_queries():
    assert len(NAMES) >= 35
