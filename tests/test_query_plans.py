"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from claimsieve.history import read_claims
from claimsieve.investigations import queries as investigations
from claimsieve.operators.scratch import snapshot
from claimsieve.operators.sizes import SMALL_BYTES_SETTING
from claimsieve.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    TASK_ROWS_SETTING,
    CachedGroups,
    Groups,
)
from claimsieve.plans.screening_job import run_screening
from claimsieve.reports import explanations, headline, populations, workload
from claimsieve.reports.queries import report_kpis
from claimsieve.screening.providers import profile_providers
from claimsieve.screening.rules import RULE_INPUTS, flag_claims
from claimsieve.screening.run import Screening
from claimsieve.session import session_settings
from claimsieve.sources.keyed import KeyedTable
from claimsieve.sources.tables import read_raw
from tests.support import (
    assert_same_rows,
    claim,
    run_reference_query,
    get_physical_plan,
    write_data_folder,
)

UNSCALABLE_OPERATOR_PATTERN = re.compile(r"CartesianProduct|NestedLoopJoin|EvalPython")


@pytest.fixture(scope="module")
def screened(spark, small_dir):
    return Screening(read_raw(spark, small_dir)).claims


@pytest.fixture
def executed(spark):
    """Return a function that lists the final plans of SQL executions since the test began."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(100)
        return [recent.apply(i) for i in range(recent.size())]

    baseline_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    return lambda: [
        execution.physicalPlanDescription().partition("== Initial Plan ==")[0]
        for execution in list_executions()
        if execution.executionId() > baseline_id
    ]


def test_large_screening_samples_each_key_once(spark, medium_dir, executed):
    with session_settings(
        spark, {SMALL_BYTES_SETTING: "0", MIN_HOT_ROWS_SETTING: "500"}
    ):
        assert_same_rows(
            report_kpis(spark, medium_dir),
            run_reference_query("report_kpis", medium_dir),
        )
    plans = executed()
    assert sum("Sample" in plan for plan in plans) == len(
        ["case", "procedure", "provider"]
    )
    assert len(plans) <= 14 and not any(map(UNSCALABLE_OPERATOR_PATTERN.search, plans))


@pytest.mark.parametrize("is_resumed", [False, True])
def test_screening_joins_claims_to_flags_only_when_resumed(
    spark, small_dir, warehouse, executed, is_resumed
):
    paths = f"{small_dir}/claims_raw.parquet", warehouse.location.path
    if is_resumed:
        run_screening(spark, *paths, last_stage="rule_flags")
    run_screening(spark, *paths)
    joins = [
        plan for plan in executed() if re.search(r"Join \[clm_id#.*LeftOuter", plan)
    ]
    assert bool(joins) == is_resumed
    assert_same_rows(
        warehouse["claims_scored"].read(),
        run_reference_query("priority_calibrated", small_dir),
    )


def test_bucket_filter_is_pushed_down_to_every_keyed_table_scan(spark, warehouse):
    table = KeyedTable(warehouse["t"], ["bucket", "id"], ["version"], bucket="bucket")
    for version, n_rows in enumerate([100, 5]):
        table.upsert(
            spark.range(n_rows).selectExpr("id % 9 bucket", "id", f"{version} version")
        )
    scans = re.findall(
        r"PushedFilters: .*", get_physical_plan(table.read().filter("bucket IN (1, 2)"))
    )
    assert scans and all("In(bucket" in scan for scan in scans)


def test_query_prunes_columns_and_pushes_down_filters(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            investigations.provider_peer_comparison(spark, small_dir)
        )
    scanned_columns = set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {
        "clm_id",
        "prf_physn_npi_1",
        "hcpcs_cd_1",
        "line_nch_pmt_amt_1",
    }
    assert "GreaterThan(line_nch_pmt_amt_1,0.00)" in plan


def test_claims_are_shuffled_by_case_only_once(spark, small_dir):
    for df in (
        flag_claims(read_claims(spark, small_dir, *RULE_INPUTS)),
        investigations.hidden_overlaps(spark, small_dir),
        investigations.care_episodes(spark, small_dir),
    ):
        assert get_physical_plan(df).count("Exchange hashpartitioning(bene_id") == 1
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(df))


@pytest.mark.parametrize("n_claims", [2000, 6000])
def test_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, at_scale, n_claims
):
    common_fields = {"diagnosis": "401", "start": "20240101", "end": "20240102"}
    rows = [
        claim(n, patient=f"P{n // 2}", provider=n % 3, **common_fields)
        for n in range(n_claims)
    ]
    data_dir = write_data_folder(tmp_path, claims_raw=rows)
    with session_settings(spark, {TASK_ROWS_SETTING: "200"}):
        episodes = investigations.care_episodes(spark, data_dir)
    claims_per_partition = dict(
        episodes.groupBy(spark_partition_id()).sum("claims").collect()
    )
    assert max(claims_per_partition.values()) <= 300
    assert get_physical_plan(episodes).count("Exchange hashpartitioning(bene_id") == 1
    assert_same_rows(episodes, run_reference_query("care_episodes", data_dir))


def test_key_above_task_row_limit_is_hot_regardless_of_share(spark, at_scale):
    df = snapshot(spark.range(4000).selectExpr("IF(id < 300, 0, id) AS key"))
    with session_settings(spark, {TASK_ROWS_SETTING: "200"}):
        assert Groups(df, ["key"]).hot.split(df)[1].count() == 300


@pytest.mark.parametrize(
    "report", [explanations.top_claims_per_provider, workload.draw_audit_sample]
)
def test_window_group_limit_is_applied_before_shuffle(
    screened, report, either_route, executed
):
    plans = [get_physical_plan(report(screened)), *executed()]
    assert re.search(r"WindowGroupLimit .* Partial", "".join(plans))


@pytest.mark.parametrize(
    "report",
    [
        headline.priority_queue,
        headline.state_trends,
        workload.state_queues,
        populations.roll_up_geography,
    ],
)
def test_reports_avoid_single_partition_shuffles(screened, report, either_route):
    plan = get_physical_plan(report(screened))
    assert "SinglePartition" not in plan and not UNSCALABLE_OPERATOR_PATTERN.search(
        plan
    )


def test_cached_groups_are_not_reshuffled_for_each_lookup(spark, at_scale):
    df = snapshot(spark.range(1000).selectExpr("id", "id % 100 AS key"))
    lookup = snapshot(spark.range(100).toDF("key"))
    with CachedGroups(df, ["key"]) as groups:
        joined = groups.attach(lookup, "inner")
        assert get_physical_plan(joined).count("ENSURE_REQUIREMENTS") == 1
        assert joined.count() == 1000
    assert "InMemoryRelation" not in get_physical_plan(joined.select("id"))


def test_provider_profiles_and_percentiles_share_one_shuffle(screened):
    assert (
        get_physical_plan(profile_providers(screened.drop("provider_p95"))).count(
            "Exchange hash"
        )
        == 1
    )
