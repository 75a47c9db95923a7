"""Physical plans: no Python in batch queries, no single-task work on growing data, pruned scans."""

import re

import pytest
from conftest import data_dir
from helpers import assert_same, spark_rows

from vitrine.plans import jobs

BATCH_JOBS = sorted(n for n in dir(jobs) if n.endswith("_job") and not n.startswith("_"))
AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")
PASS_THROUGH = ("Project", "Filter", "Sort", "ColumnarToRow", "InputAdapter", "WholeStageCodegen")


def executed_plan(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = getattr(jobs, name)(spark, data_dir("sf0.001"))
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _operator(line: str) -> str:
    text = re.sub(r"^[\s:+\-|]*", "", line)
    text = re.sub(r"^\*\(\d+\)\s*", "", text)
    return text.split(" ")[0].split("(")[0]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm(spark, name):
    plan = executed_plan(spark, name)
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in plan, f"{name} runs Python: {python_node}"
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_single_task_exchanges_only_carry_aggregates(spark, name):
    """A SinglePartition exchange must receive aggregated rows, never raw table rows."""
    lines = executed_plan(spark, name).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        below = [_operator(x) for x in lines[i + 1 :]]
        below = [op for op in below if op and op not in PASS_THROUGH]
        assert below and below[0] in AGGREGATES, f"{name}: single-task exchange over {below[:1]}"


@pytest.mark.parametrize(
    "name,columns",
    [
        ("brand_views_job", {"event_time", "event_type", "brand"}),
        ("hourly_users_job", {"event_time", "user_id"}),
        ("user_total_spend_job", {"event_type", "user_id", "price"}),
        ("ingest_json_events_job", {"log_offset", "msg_value"}),
        ("chart_compaction_job", {"log_offset", "topic", "record_key", "record_value"}),
    ],
)
def test_scans_read_only_the_needed_columns(spark, name, columns):
    plan = executed_plan(spark, name)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read == columns, f"{name} reads {read}"


def test_filters_reach_the_scan(spark):
    plan = executed_plan(spark, "brand_views_job")
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(event_type,view\)", plan)
    assert "IsNotNull(brand)" in plan


@pytest.mark.parametrize("name", ["brand_window_counts_job", "user_spend_rank_job", "late_event_status_job", "trailing_top_views_job"])
def test_results_do_not_depend_on_partitioning(spark, name):
    path = data_dir("sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = spark_rows(getattr(jobs, name)(spark, path))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    many = spark_rows(getattr(jobs, name)(spark, path))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same(one, many, name)


@pytest.mark.parametrize("name", ["chart_record_validation_job", "chart_series_rows_job"])
def test_chart_records_are_parsed_once(spark, name):
    assert executed_plan(spark, name).count("parseJson") == 1
