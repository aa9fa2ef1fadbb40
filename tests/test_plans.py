"""Plan shape: no Python evaluation anywhere, no whole table funnelled into one task, filters reach the scan."""

import re

import pytest

from croplog.plans import changes, loads, reports

JOBS = [n for n, f in vars(reports).items() if not n.startswith("_") and callable(f)
        and getattr(f, "__module__", None) == reports.__name__]


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", JOBS + ["check_foreign_key", "check_primary_key"])
def test_no_python_and_no_single_partition_exchange(spark, sf001, name):
    job = getattr(reports, name, None) or getattr(loads, name)
    df = job(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    # These steps gather a set that the data bounds, not the table: both weather reports run one window over hourly
    # rows (the fixed time span bounds them), and the cross-name lookup merges per-task sets of distinct catalogue
    # names into one array.
    assert "SinglePartition" not in plan or name in {"weather_at_visit", "growing_season_report",
                                                     "locations_cross_names"}, plan


def test_ranges_reach_the_scan(spark, sf001):
    for df, column in ((reports.weather_between(spark, sf001), "recorded_date"),
                       (reports.conditions_between(spark, sf001), "recorded_date"),
                       (reports.soil_by_ph(spark, sf001), "ph"),
                       (reports.harvests_due(spark, sf001), "recorded_date")):
        plan = _plan(df)
        assert f"GreaterThanOrEqual({column}" in plan and f"LessThanOrEqual({column}" in plan, plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.conditions_between(spark, sf001))
    assert "ReadSchema: struct<plant_id:bigint,recorded_date:timestamp_ntz,plant_condition:string>" in plan


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["condition_timeline", "care_outcomes", "field_work_sessions"])
def test_visits_are_never_brought_together_by_plant(spark, sf001, large_tables, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert not re.search(r"Exchange hashpartitioning\(plant_id#\d+L?, \d+\).*\n.*keys=\[[^]]*tended_id", plan), plan


def _shuffles_after(plan: str, step: str) -> int:
    """How many shuffles the rows of the one `step` of a plan go through on their way to the result."""
    lines = plan.splitlines()
    found = next(i for i, line in enumerate(lines) if step in line)
    depth, shuffles = len(lines[found]), 0
    for line in reversed(lines[:found + 1]):
        if (at := re.search(r"\w", line).start()) < depth:
            depth, shuffles = at, shuffles + ("Exchange hashpartitioning" in line)
    return shuffles


@pytest.mark.parametrize("name, shuffles", [("condition_timeline", 1)])
def test_visits_of_most_plants_are_seldom_shuffled(spark, sf001, large_tables, name, shuffles):
    """Only the busiest plants' visits, kept apart by a semi join, take further steps."""
    assert _shuffles_after(_plan(getattr(reports, name)(spark, sf001)), "LeftAnti") == shuffles


def test_care_history_shuffles_visits_once_for_each_join(spark, sf001, large_tables):
    plan = _plan(reports.care_history(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 6, plan


@pytest.fixture
def large_partitions(spark):
    """The session merges partitions up to Spark's default size."""
    option = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(option)
    spark.conf.set(option, "64MB")
    yield lambda: spark.conf.get(option) == "64MB"
    spark.conf.set(option, before)


@pytest.mark.parametrize("job", [reports.frost_in_growing_seasons, reports.growing_season_report,
                                 changes.apply_plant_changes])
def test_tasks_stay_small_in_any_session(spark, sf001, large_partitions, job):
    job(spark, sf001)
    assert not large_partitions()
