"""Check the physical plan properties that keep queries fast on large logs."""

import inspect
import re
from pathlib import Path

import pytest

from topupwatch.catalog import discover_queries
from topupwatch.jobs.counter_store import CounterStore
from topupwatch.jobs.recovery import resolve_province_codes
from topupwatch.operators.records import extract_facts, validate_records
from topupwatch.session import setting
from topupwatch.settings import CATCH_UP
from topupwatch.sources.replay import stored_log
from topupwatch.sources.tables import read_table
from topupwatch.streaming.intake import QuarantineSplitter

# Methods above this bytecode size are not JIT-compiled and run several times slower.
JIT_METHOD_SIZE_LIMIT = 8000
REPORT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if inspect.getmodule(query).__package__ == "topupwatch.plans"
}


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name):
        REPORT_QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {column for schema in schemas for column in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize("name", sorted(REPORT_QUERIES))
def test_reports_avoid_cross_joins_and_python_udfs(plan_of, name):
    slow_operators = {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    }
    assert not slow_operators.intersection(operators(plan_of(name)))


@pytest.mark.parametrize("name", ["kpi_daily_overview", "kpi_hourly", "kpi_minute"])
def test_kpi_scans_one_column_and_shuffles_only_partial_aggregates(plan_of, name):
    plan = plan_of(name)
    plan_nodes = operators(plan)
    assert get_scanned_columns(plan) == {"payload"}
    assert plan_nodes.count("Scan") == plan_nodes.count("Exchange") == 1
    assert plan_nodes[plan_nodes.index("Exchange") - 1] == "HashAggregate"


def test_kpi_shuffles_once_on_larger_input(spark, sample_dir, capsys):
    REPORT_QUERIES["kpi_hourly"](
        spark, str(Path(sample_dir).with_name("sf0.1"))
    ).explain("formatted")
    assert operators(capsys.readouterr().out).count("Exchange") == 1


def test_increment_deduplication_shuffles_each_side_once_and_pushes_down_hour_filter(
    spark, awkward_dir, output_dir, capsys
):
    store = CounterStore(spark, output_dir)
    writes_df = read_table(spark, awkward_dir, "counter_writes")
    store.merge(writes_df)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        store.unapplied(writes_df).explain("formatted")
    plan = capsys.readouterr().out
    assert operators(plan).count("Scan") == operators(plan).count("Exchange") == 2
    assert "GreaterThanOrEqual(hour," in plan


def test_province_resolution_filters_candidates_before_shuffle_without_reparsing(
    spark, awkward_dir, output_dir, capsys
):
    splitter = QuarantineSplitter(spark, output_dir, CATCH_UP).run(
        stored_log(spark, awkward_dir)
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        resolve_province_codes(splitter.facts.read(), splitter.codes.read()).explain()
    plan = capsys.readouterr().out
    probe_side_plan = plan.partition("BroadcastHashJoin")[2].partition(
        "BroadcastExchange"
    )[0]
    assert "province_code" in probe_side_plan and "Exchange" not in probe_side_plan
    assert "from_json" not in plan


def test_province_names_are_broadcast_joined_after_aggregation(plan_of):
    plan_nodes = operators(plan_of("kpi_province_success"))
    assert plan_nodes.index("HashAggregate") < plan_nodes.index("BroadcastHashJoin")


@pytest.mark.parametrize(
    "name", ["commit_delay", "consumer_lag", "log_offset_gaps", "rate_capped_batches"]
)
def test_offset_reports_prune_payload_column(plan_of, name):
    assert "payload" not in get_scanned_columns(plan_of(name))


def test_consumer_group_filter_is_pushed_down(plan_of):
    assert "EqualTo(group_id,monitor)" in plan_of("commit_delay")


def test_payload_is_parsed_once_with_multiple_filters(spark, awkward_dir, capsys):
    facts_df = extract_facts(read_table(spark, awkward_dir, "recharge_log"))
    facts_df.filter("success = 1 AND day > '2024' AND money > 0").explain("formatted")
    assert capsys.readouterr().out.count("from_json(StructField(serviceName") == 1


def test_generated_methods_stay_below_jit_size_limit(spark, awkward_dir, capsys):
    validate_records(read_table(spark, awkward_dir, "recharge_log")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
