"""Check SQL by query name, for comparing queries with DuckDB over the same tables."""

from wxspark.plans.audits import LOCATION_FRESHNESS_SQL
from wxspark.plans.reports import FILTER_LOCATION_SQL, LATEST_PER_LOCATION_SQL, RECENT_OBSERVATIONS_SQL

ORACLE_SQL = {
    "recent_observations": RECENT_OBSERVATIONS_SQL,
    "latest_per_location": LATEST_PER_LOCATION_SQL,
    "filter_location": FILTER_LOCATION_SQL,
    "location_freshness": LOCATION_FRESHNESS_SQL,
}
