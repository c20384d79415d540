"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from wxspark.plans import audits, reports
from wxspark.plans.oracles import ORACLE_SQL

JOBS = {
    "recent_observations": reports.recent_observations,
    "latest_per_location": reports.latest_per_location,
    "filter_location": reports.filter_location,
    "location_freshness": audits.location_freshness,
}
TABLES = ["observations", "locations"]


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.dt.strftime("%Y-%m-%d %H:%M:%S.%f")
        elif pd.api.types.is_numeric_dtype(out[c]) and not pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("Float64")
    out = out.astype(object).where(out.notna(), None).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_check_sql(spark, data_root, name, sf):
    data = os.path.join(data_root, sf)
    got = JOBS[name](spark, data).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    want = con.execute(ORACLE_SQL[name]).df()
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(_normal(got), _normal(want))
