"""Report requests: each asks for one day of readings of one location (or all), in a zone.

A request's input frame is the stored rows of its location (all rows when the
location is empty), optionally capped to its newest ``row_limit`` rows, with
repeated fetches merged. Its day defaults to the latest local day of that
frame. Its window rows are the frame rows of the chosen locations fetched
inside the day window.

Rows and requests meet by location and, for windows, by hour. Each row counts
for its own location and for the empty one, so both kinds of request take the
same joins, and what many requests need of a location is worked out once. Only
the frame and the window rows hold a row once per request. The requests are few,
so they are sent to the rows: a row is never shuffled once per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxspark.functions import time as tm
from wxspark.operators import report as rp
from wxspark.sources.staging import settle

KEYS = ["request_id"]
#: Rows that a task makes when rows meet the requests that ask for them.
ROWS_A_TASK = 1_000_000


def prepare_requests(requests: DataFrame, zones: list[str]) -> DataFrame:
    """Requests with ``zone``: their zone when it names an IANA zone, else UTC."""
    return requests.select(
        "request_id",
        "location",
        F.coalesce(F.col("selected"), F.array().cast("array<string>")).alias("selected"),
        tm.resolve_zone(F.col("tz"), zones).alias("zone"),
        "day",
        "now",
        "row_limit",
    )


def by_location(rows: DataFrame) -> DataFrame:
    """Each row under the ``location`` values that requests ask for it by: its name, and the empty one."""
    return rows.withColumn("location", F.explode(F.array_distinct(F.array("location_name", F.lit("")))))


def tasks_for(rows: DataFrame, requests: DataFrame, on: list[str], times: int = 1) -> int | None:
    """The tasks needed to make ``times`` rows of each row and request that meet; None if they are few.

    A row becomes as many rows as there are requests for it, so the size of the
    rows themselves does not tell how many tasks they need.
    """
    return _tasks(rows, times * (times_asked(rows, requests, on).agg(F.sum("_times")).first()[0] or 0))


def times_asked(rows: DataFrame, requests: DataFrame, on: list[str]) -> DataFrame:
    """Each row under its ``location`` values, with the number of requests that it meets there (``_times``)."""
    wanted = requests.groupBy(*on).agg(F.count(F.lit(1)).alias("_times"))
    return by_location(rows).join(F.broadcast(wanted), on)


def _tasks(rows: DataFrame, made: int) -> int | None:
    if made <= ROWS_A_TASK:
        return None
    return max(-(-made // ROWS_A_TASK), rows.sparkSession.sparkContext.defaultParallelism)


def spread(rows: DataFrame, requests: DataFrame, on: list[str], *by: str) -> DataFrame:
    """``rows`` dealt by the columns ``by`` to as many tasks as their join with ``requests`` needs."""
    tasks = tasks_for(rows, requests, on)
    return rows.repartition(tasks, *by) if tasks else rows


def spread_by_day(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` dealt to as many tasks as their join with ``requests`` by location and ``hour`` needs, day by day.

    A request asks for one day, so it finds its rows in few tasks, however many
    there are, and few of them have newest rows or hours of it to pass on. A day
    of which more rows are made than a task should make is dealt to several.
    """
    day = F.floor(F.col("hour") / 24).alias("_day")
    days = settle(times_asked(rows, requests, ["location", "hour"]).groupBy(day).agg(F.sum("_times").alias("_made")))
    tasks = _tasks(rows, days.agg(F.sum("_made")).first()[0] or 0)
    if not tasks:
        return rows
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("_made") / ROWS_A_TASK))
    dealt = rows.withColumn("_day", day).join(F.broadcast(days), "_day").withColumn("_part", part)
    return dealt.repartition(tasks, "_day", "_part").select(*rows.columns)


def capped_rows(scan: DataFrame, requests: DataFrame) -> DataFrame:
    """For requests with a row cap, their newest ``row_limit`` rows.

    Rows are counted per location and minute of the fetch first. A row's rank is
    the number of rows in newer minutes plus its place within its own minute, so
    however large a cap is, no task sorts more than the rows of one minute.
    """
    limits = requests.filter(F.col("row_limit").isNotNull()).select("request_id", "location", "row_limit")
    caps = limits.groupBy("location").agg(F.max("row_limit").alias("_cap"))
    # Rows without a fetch time are the oldest.
    minute = F.coalesce(F.date_trunc("minute", "fetched_at"), F.to_timestamp(F.lit("0001-01-01 00:00:00")))
    asked = by_location(scan).withColumn("_minute", minute)
    counts = asked.join(caps, "location").groupBy("location", "_cap", "_minute").count()
    before = Window.partitionBy("location").orderBy(F.col("_minute").desc()).rowsBetween(Window.unboundedPreceding, -1)
    newer = counts.withColumn("_newer", F.coalesce(F.sum("count").over(before), F.lit(0))).filter(F.col("_newer") < F.col("_cap"))
    place = F.row_number().over(Window.partitionBy("location", "_minute").orderBy(*rp.latest_first()))
    ranked = asked.join(newer.select("location", "_minute", "_newer"), ["location", "_minute"]).withColumn("_rn", F.col("_newer") + place)
    return ranked.join(limits, "location").filter(F.col("_rn") <= F.col("row_limit")).select("request_id", *scan.columns)


def request_frame(scan: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's input rows: location match, optional cap, repeated fetches merged, local fetch time."""
    zones = requests.select("request_id", "zone")
    uncapped = requests.filter(F.col("row_limit").isNull()).select("request_id", "location").join(zones, KEYS)
    merged = spread(rp.dedupe_fetches(scan), uncapped, ["location"], "id")
    whole = by_location(merged).join(F.broadcast(uncapped), "location").select("request_id", *scan.columns, "zone")
    capped = rp.dedupe_fetches(capped_rows(scan, requests), KEYS).join(F.broadcast(zones), KEYS)
    return whole.unionByName(capped).withColumn("fetched_at_local", tm.local_time(F.col("fetched_at"), F.col("zone")))


def available_days(scan: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct local dates of each request's frame, with the first and last; the last is the default day.

    Fetch times are cut to minutes, which local dates never split, and made
    distinct per location before they meet the zones asked for there.
    """
    uncapped = requests.filter(F.col("row_limit").isNull()).select("request_id", "location", "zone")
    date = F.to_date(tm.local_time(F.col("minute"), F.col("zone"))).alias("local_date")
    minute = F.date_trunc("minute", "fetched_at").alias("minute")
    minutes = by_location(scan).select("location", minute).distinct()
    dates = minutes.join(uncapped.select("location", "zone").distinct(), "location").select("location", "zone", date).distinct()
    whole = dates.join(uncapped, ["location", "zone"]).select("request_id", "local_date")
    capped = capped_rows(scan, requests).join(requests.select("request_id", "zone"), KEYS)
    found = whole.unionByName(capped.select("request_id", "zone", minute).select("request_id", date).distinct())
    ends = Window.partitionBy("request_id")
    return found.select(
        "request_id", "local_date", F.min("local_date").over(ends).alias("first_day"), F.max("local_date").over(ends).alias("last_day")
    )


def available_locations(scan: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct non-blank names of each request's frame, ranked in code-point order.

    The names of all locations are ranked once, for all requests that ask for every location.
    """

    def ranked(rows: DataFrame, key: str) -> DataFrame:
        names = rows.filter(rp.not_blank(F.col("location_name"))).select(key, "location_name").distinct()
        place = F.row_number().over(Window.partitionBy(key).orderBy("location_name"))
        return names.withColumn("position", place.cast("int"))

    uncapped = requests.filter(F.col("row_limit").isNull()).select("request_id", "location")
    whole = ranked(by_location(scan), "location").join(uncapped, "location").select("request_id", "location_name", "position")
    return whole.unionByName(ranked(capped_rows(scan, requests), "request_id"))


def selection_filter(has_names: Column, selected: Column, name: Column) -> Column:
    """Keep a row unless the request chose locations (among named input) and this is not one of them."""
    chosen = F.filter(selected, lambda s: rp.not_blank(s))
    apply = has_names & (F.size(selected) > 0)
    return ~apply | F.array_contains(chosen, name)


def request_facts(scan: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with the latest fetch of their location (``last_fetch``), and of their input rows
    whether one has a non-blank name (``has_names``) and, under a cap, the ``oldest``."""
    named = F.max(rp.not_blank(F.col("location_name")))
    overall = by_location(scan).groupBy("location").agg(F.max("fetched_at").alias("last_fetch"), named.alias("_named"))
    capped = capped_rows(scan, requests).groupBy("request_id").agg(
        named.alias("_named_in_cap"), F.min(F.struct("fetched_at", "id")).alias("oldest")
    )
    facts = requests.join(overall, "location", "left").join(capped, KEYS, "left")
    has_names = F.when(F.col("row_limit").isNull(), F.col("_named")).otherwise(F.col("_named_in_cap"))
    return facts.withColumn("has_names", F.coalesce(has_names, F.lit(False))).drop("_named", "_named_in_cap")


def filter_selected(frame: DataFrame, facts: DataFrame) -> DataFrame:
    """Apply each request's choice of locations to its frame; ``facts`` come from ``request_facts``."""
    chosen = selection_filter(F.col("has_names"), F.col("selected"), F.col("location_name"))
    choices = facts.select("request_id", "has_names", "selected")
    return frame.join(F.broadcast(choices), KEYS).filter(chosen).drop("has_names", "selected")


def plan_requests(scan: DataFrame, requests: DataFrame) -> DataFrame:
    """The requests that have a day, with its window and what their rows are chosen by.

    The default day needs only the latest fetch of the location, which the cap does not change.
    """
    day = F.coalesce(F.col("day"), F.to_date(tm.local_time(F.col("last_fetch"), F.col("zone"))))
    facts = request_facts(scan, requests).withColumn("day", day).filter(F.col("day").isNotNull())
    bounds = rp.day_window(F.col("day"), F.col("zone"), F.col("now"))
    return facts.select(
        "request_id", "location", "selected", "row_limit", "day", "zone", "has_names", "oldest", *[b.alias(n) for n, b in bounds.items()]
    )


def day_windows(plan: DataFrame) -> DataFrame:
    return plan.select("request_id", "day", "day_start", "day_end", "window_start", "window_end")


def _hour(instant: Column) -> Column:
    return F.floor(F.unix_seconds(instant) / 3600)


def merged_readings(scan: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows fetched inside any window, repeated fetches merged.

    A cap or a choice of locations keeps or drops the newest of repeated fetches
    like the others, so they are merged once for all requests. The range of all
    windows is applied to the scan as literals, which lets the Parquet reader
    skip row groups outside it.
    """
    first, last = plan.agg(F.min("window_start"), F.max("window_end")).first()
    return rp.dedupe_fetches(scan.filter((F.col("fetched_at") >= F.lit(first)) & (F.col("fetched_at") < F.lit(last))))


def _kept() -> Column:
    """Whether a row that meets a request lies in its window, under its cap and in a chosen location."""
    fetched = F.col("fetched_at")
    inside = (fetched >= F.col("window_start")) & (fetched < F.col("window_end"))
    under_cap = F.col("row_limit").isNull() | F.coalesce(F.struct("fetched_at", "id") >= F.col("oldest"), F.lit(False))
    return inside & under_cap & selection_filter(F.col("has_names"), F.col("selected"), F.col("location_name"))


def window_rows(readings: DataFrame, plan: DataFrame) -> DataFrame:
    """Each request's rows fetched inside its window, after its cap and choice of locations.

    ``readings`` come from ``merged_readings``. Windows are split into their
    hours, 25 at most, so a row meets only the windows around it.
    """
    fetched = F.col("fetched_at")
    hours = plan.distinct().withColumn("hour", F.explode(F.sequence(_hour(F.col("window_start")), _hour(F.col("window_end")))))
    near = by_location(spread_by_day(readings.withColumn("hour", _hour(fetched)), hours))
    kept = near.join(F.broadcast(hours), ["location", "hour"]).filter(_kept()).select("request_id", "zone", *readings.columns)
    return kept.withColumn("fetched_at_local", tm.local_time(fetched, F.col("zone")))


def local_hours(plan: DataFrame) -> DataFrame:
    """The local clock hours (``hour_ts``) that each request's window touches.

    ``only`` is NULL for an hour of which the request takes all rows, and the
    request's id where its window, its cap or a change of the clock cuts the hour.
    """
    start, end, hour, zone = F.col("window_start"), F.col("window_end"), F.col("hour_ts"), F.col("zone")
    marks = F.explode(F.concat(F.sequence(start, end, F.expr("interval 15 minutes")), F.array(end)))
    hours = plan.withColumn("hour_ts", marks).withColumn("hour_ts", tm.floor_local_hour(hour, zone)).distinct().filter(hour < end)
    last = hour + F.expr("interval 3599.999999 seconds")
    one_clock = (tm.floor_local_hour(hour, zone) == hour) & (tm.floor_local_hour(last, zone) == hour)
    uncapped = F.col("row_limit").isNull() | F.coalesce(F.col("oldest.fetched_at") < hour, F.lit(False))
    return hours.withColumn("only", F.when(~((hour >= start) & (last < end) & one_clock & uncapped), F.col("request_id")))


def hourly_values(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Means and last condition per location and local hour, worked out once for all requests that take the whole hour.

    Local hours begin at few different minutes, so a row counts for few of them.
    Hours that a request takes in part are worked out for it alone (``only``).
    """
    phase = F.pmod(F.unix_micros("hour_ts"), F.lit(tm.HOUR_MICROS))
    phases = hours.filter("only is null").select(phase.alias("phase")).distinct()
    fetched = F.unix_micros("fetched_at")
    begin = F.timestamp_micros(fetched - F.pmod(fetched - F.col("phase"), F.lit(tm.HOUR_MICROS)))
    whole = rp.hourly_rollup(readings.crossJoin(F.broadcast(phases)).withColumn("hour_ts", begin), [], "phase")
    last = F.col("hour_ts") + F.expr("interval 3599 seconds")
    cut = hours.filter("only is not null").withColumn("hour", F.explode(F.array_distinct(F.array(_hour(F.col("hour_ts")), _hour(last)))))
    near = by_location(readings).withColumn("hour", _hour(F.col("fetched_at"))).join(F.broadcast(cut), ["location", "hour"])
    near = near.filter(_kept() & (tm.floor_local_hour(F.col("fetched_at"), F.col("zone")) == F.col("hour_ts")))
    parts = rp.hourly_rollup(near, ["only"]).drop("zone")
    return whole.drop("phase").unionByName(parts, allowMissingColumns=True)


def request_rollup(values: DataFrame, hours: DataFrame) -> DataFrame:
    """The hourly means and last condition of each request's window, from ``hourly_values``.

    All hours of a location lie in one task, so that grouping them by request moves no rows.
    """
    keys = ["location", "hour_ts"]
    wanted = hours.select("request_id", "zone", *[F.col(k).alias(f"_{k}") for k in [*keys, "only"]], "selected", "has_names")
    match = (F.col("location") == F.col("_location")) & (F.col("hour_ts") == F.col("_hour_ts")) & F.col("only").eqNullSafe(F.col("_only"))
    chosen = selection_filter(F.col("has_names"), F.col("selected"), F.col("location_name"))
    met = by_location(spread(values, hours, keys, "location_name")).join(F.broadcast(wanted), match).filter(chosen)
    return met.select("request_id", "zone", *[c for c in values.columns if c != "only"])
