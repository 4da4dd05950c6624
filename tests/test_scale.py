"""Scalability tests covering query plans and data skew handling."""

from __future__ import annotations

import re
from itertools import product

import pytest

from musterbook.history.point_in_time import concurrent_jobs
from musterbook.history.timelines import status_spells
from musterbook.metrics.definitions import WORKFORCE
from musterbook.plans.published import employee_roster_literal, training_compliance
from musterbook.plans.roster import build_roster
from musterbook.plans.views import ROSTER_VIEW, TRAINING_VIEW, roster_projection_sql
from musterbook.registry import JOBS
from musterbook.rules import DEFAULT_RULES, REPORT_DATE
from musterbook.session import (
    cached,
    checkpoint,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)
from musterbook.sources.mapping import discover_tables
from musterbook.workforce.composition import headcount_by_department
from tests.awkward import generate_edge_case_tables
from tests.plans import (
    LARGE_DATA_CONF,
    LOW_SKEW_THRESHOLD_CONF,
    max_partition_fraction,
    get_query_plan,
    count_shuffled_rows,
    session_settings,
)
from tests.tables import HrTables, write_rows


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF | LOW_SKEW_THRESHOLD_CONF):
        yield


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Write the edge-case tables plus 80,000 copies of one employee's row per large table, in eight extra files."""
    folder = tmp_path_factory.mktemp("skewed")
    hot_key_tables = HrTables()
    generate_edge_case_tables(seed=3).write(folder)
    hot_key_tables.hire("hot", deptid="110", jobcode="J1", annual_rt=1, action="HIR")
    hot_key_tables.add(
        "ps_training", emplid="hot", course="K1", training_reason="REQ", attendance="C"
    )
    hot_key_tables.add(
        "ps_health_benefit", emplid="hot", plan_type="10", coverage_elect="E", ded_cur=1
    )
    hot_key_tables.add(
        "ps_leave_accrual",
        emplid="hot",
        benefit_plan="PTO",
        accrual_proc_dt="2025-12-31",
    )
    hot_key_tables.write(folder, "hot")
    for table in ("ps_job", "ps_training", "ps_health_benefit", "ps_leave_accrual"):
        for part in range(8):
            write_rows(
                folder, table, hot_key_tables.rows[table] * 10_000, f"copies-{part}"
            )
    return str(folder)


def test_view_splits_key_that_becomes_skewed_after_publishing(
    spark, hr, tmp_path, target
):
    hr.hire("agency")
    hr.add("ps_training", emplid="agency", course="K1")
    assert training_compliance(spark, hr.write(tmp_path), target=target).count() == 1
    for part in range(8):
        write_rows(
            tmp_path, "ps_training", hr.rows["ps_training"] * 10_000, f"copies-{part}"
        )

    new_session = spark.newSession()
    with session_settings(new_session, LARGE_DATA_CONF | LOW_SKEW_THRESHOLD_CONF):
        assert (
            max_partition_fraction(new_session.table(target.qualified(TRAINING_VIEW)))
            < 0.3
        )


@pytest.mark.parametrize(
    "name", ["benefits_summary", "leave_balances", "training_compliance"]
)
def test_record_view_scans_each_table_once_without_hardcoding_hot_keys(
    spark, skewed, target, name
):
    scans = re.findall(
        r"\) Scan parquet \S+\.(\w+)",
        get_query_plan(JOBS[name](spark, skewed, target=target)),
    )

    assert len(scans) == len(set(scans)) == 8
    for view in (ROSTER_VIEW, f"vw_{name}"):
        assert (
            "'hot'"
            not in spark.sql(f"SHOW CREATE TABLE {target.qualified(view)}").first()[0]
        )


@pytest.mark.parametrize(
    "name", ["training_metrics", "benefits_metrics", "required_training_status"]
)
def test_metrics_scan_records_once_and_shuffle_only_partial_aggregates(
    spark, skewed, name
):
    result_df = JOBS[name](spark, skewed)

    assert (
        len(
            re.findall(
                r"Location: .*ps_(?:training|health_benefit)", get_query_plan(result_df)
            )
        )
        == 1
    )
    assert count_shuffled_rows(spark, result_df.collect) < 10_000


def test_history_is_deduplicated_by_day_before_shuffling_by_job(spark, skewed):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), 16\)",
        re.sub(r"#\d+", "", get_query_plan(status_spells(spark, skewed))),
    )

    assert shuffle_keys == ["emplid, empl_rcd, effdt", "emplid, empl_rcd"]


def test_record_views_reuse_cached_roster_projection(spark, folders, target):
    training_compliance(spark, folders["awkward"], target=target)

    with cached(
        spark.sql(roster_projection_sql(target.qualified(ROSTER_VIEW), DEFAULT_RULES))
    ):
        assert "InMemoryRelation" in get_query_plan(target.read(TRAINING_VIEW))


def test_hot_key_training_records_are_split_across_partitions(spark, skewed):
    assert max_partition_fraction(training_compliance(spark, skewed)) < 0.6


def test_literal_roster_splits_hot_key_across_partitions(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "4k"}
    ):
        assert (
            max_partition_fraction(
                employee_roster_literal(spark, skewed).where("emplid = 'hot'")
            )
            < 0.6
        )


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write the edge-case tables plus 80,000 concurrent jobs for one shared account, in eight extra files."""
    folder = tmp_path_factory.mktemp("crowded")
    hot_key_tables = HrTables()
    generate_edge_case_tables(seed=4).write(folder)
    hot_key_tables.hire("hot", deptid="110", annual_rt=1)
    hot_key_tables.write(folder, "hot")
    for table, part in product(("ps_job", "ps_employment"), range(8)):
        empl_rcds = range(part * 10_000 + 1, (part + 1) * 10_000 + 1)
        write_rows(
            folder,
            table,
            (
                hot_key_tables.rows[table][0] | {"empl_rcd": empl_rcd}
                for empl_rcd in empl_rcds
            ),
            f"jobs-{part}",
        )
    return str(folder)


@pytest.mark.parametrize("name", ["employee_roster", "records_as_of"])
def test_hot_key_concurrent_jobs_are_split_across_partitions(spark, crowded, name):
    assert (
        max_partition_fraction(JOBS[name](spark, crowded).where("full_name IS NULL"))
        < 0.2
    )


def test_report_prunes_unused_tables_and_columns(spark, folders):
    plan = get_query_plan(headcount_by_department(spark, folders["sf0.001"]))

    assert sorted(
        re.findall(
            r"ReadSchema: struct<(.*)>", re.sub(r"(?<=\w):\w+(?=[,>])", "", plan)
        )
    ) == [
        "deptid,effdt,eff_status,descr",
        "emplid",
        "emplid,effdt",
        "emplid,empl_rcd",
        "emplid,empl_rcd,effdt,effseq,empl_status,deptid",
        "emplid,name_type,effdt",
    ]
    assert plan.count("LessThanOrEqual(effdt,2025-12-31)") == 4


def test_history_uses_partial_window_group_limit_before_shuffle(spark, folders):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(concurrent_jobs(spark, folders["sf0.001"])),
    )


def test_roster_avoids_shuffling_on_low_cardinality_lookup_keys(spark, folders):
    plan = get_query_plan(
        build_roster(discover_tables(spark, folders["sf0.001"]), REPORT_DATE)
    )

    assert set(re.findall(r"SortMergeJoin\nLeft keys \[\d\]: \[(\w+)#", plan)) == {
        "emplid"
    }
    assert plan.count("BroadcastHashJoin LeftOuter") == 3


def test_training_records_are_not_broadcast_even_below_threshold(spark, folders):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        assert "SortMergeJoin" in get_query_plan(
            training_compliance(spark, folders["sf0.1"])
        )


def test_distinct_counts_across_dimensions_shuffle_partial_aggregates_once(
    spark, folders
):
    plan = get_query_plan(
        WORKFORCE.on(
            discover_tables(spark, folders["sf0.001"]), REPORT_DATE
        ).by_each_dimension()
    )

    assert "Expand" not in plan
    assert (
        len(
            re.findall(
                r"hashpartitioning\(dimension#\d+, dimension_value#\d+, 16\)", plan
            )
        )
        == 1
    )
    assert plan.count("hashpartitioning(dimension#") == 1


def test_table_cached_by_caller_is_not_unpersisted(spark, folders):
    tables = dict(discover_tables(spark, folders["sf0.001"]))

    with cached(tables["ps_job"]) as job_df:
        with cached(job_df):
            build_roster(tables, REPORT_DATE)

        assert job_df.storageLevel.useMemory


def test_jobs_reuse_roster_cached_by_caller(spark, folders):
    with cached(build_roster(discover_tables(spark, folders["sf0.001"]), REPORT_DATE)):
        assert "InMemoryRelation" in get_query_plan(
            headcount_by_department(spark, folders["sf0.001"])
        )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))

    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert new_scratch_path(spark, "rows") != new_scratch_path(spark, "rows")


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
