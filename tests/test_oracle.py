"""Every query with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from tests.compare import diff, duck_rows, spark_rows
from trendlens.plans import jobs, oracle

STATEMENTS = oracle.statements()
LOCATED = {"build_dashboard", "pages_to_dashboard", "daily_refresh", "streaming_dashboard"}


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, data_root, name, snapshot):
    data_dir = os.path.join(data_root, snapshot)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {snapshot} tables")
    d_cols, d_rows = duck_rows(data_dir, STATEMENTS[name])
    if name in LOCATED:
        unlocated = [r[0] for r in d_rows if r[1] is None or r[2] is None]
        if unlocated:
            # A country without coordinates must stop the job, naming the country.
            with pytest.raises(Exception) as err:
                spark_rows(getattr(jobs, name)(spark, data_dir))
            assert any(c in str(err.value) for c in unlocated)
            return
    if name == "dashboard_csv_export" and any(r[1] is None for r in d_rows):
        # The statement gives no text for a line without coordinates; the job must stop.
        with pytest.raises(Exception, match="without coordinates"):
            spark_rows(getattr(jobs, name)(spark, data_dir))
        return
    s_cols, s_rows = spark_rows(getattr(jobs, name)(spark, data_dir))
    problem = diff(s_cols, s_rows, d_cols, d_rows)
    assert problem is None, problem
