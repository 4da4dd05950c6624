"""Validate reporting hierarchies against a brute-force traversal of every reporting chain."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from musterbook.workforce.organization import manager_org_rollup, reporting_chains
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.plans import LARGE_DATA_CONF, max_partition_fraction, session_settings
from tests.side_by_side import run_checks_concurrently
from tests.tables import HrTables


def make_cycle(start_id: int, size: int) -> dict[int, int]:
    return {start_id + offset: start_id + (offset + 1) % size for offset in range(size)}


def make_random_hierarchy(seed: int) -> dict[int, int]:
    rng = Random(seed)
    return {emplid: rng.randrange(305) for emplid in range(300)}


def make_shuffled_cycle_with_branches() -> dict[int, int]:
    rng = Random(0)
    cycle_ids = rng.sample(range(45), 45)
    branches = {emplid: rng.randrange(emplid) for emplid in range(45, 150)}
    return dict(zip(cycle_ids, cycle_ids[1:] + cycle_ids[:1])) | branches


SUPERVISORS = {
    "nobody has a boss": {1: None, 2: 2, 3: 99},
    "one long line": {emplid: emplid + 1 for emplid in range(70)},
    "only loops": make_cycle(0, 2)
    | make_cycle(10, 3)
    | make_cycle(20, 16)
    | make_cycle(40, 17),
    "a long line under a short loop": make_cycle(0, 2)
    | {emplid: emplid - 1 for emplid in range(2, 40)},
    "branches on a long loop": make_shuffled_cycle_with_branches(),
    "random": make_random_hierarchy(1),
    "random again": make_random_hierarchy(2),
}


def get_ancestors(bosses: dict[str, str], emplid: str) -> list[str]:
    ancestors = []
    while (
        (manager := bosses.get(ancestors[-1] if ancestors else emplid))
        and manager != emplid
        and manager not in ancestors
    ):
        ancestors.append(manager)
    return ancestors


def expected_chains(people, bosses):
    chains = {}
    for emplid in people:
        chain = [emplid, *get_ancestors(bosses, emplid)]
        cycle_entry = bosses.get(chain[-1])
        cycle_result = (
            "in_loop" if cycle_entry == emplid else "under_loop",
            None,
            None,
        )
        chains[emplid] = (
            bosses.get(emplid),
            *(cycle_result if cycle_entry else ("ok", chain[-1], len(chain) - 1)),
        )
    return chains


def expected_rollup(people, bosses):
    descendant_depths = defaultdict(dict)
    for emplid in people:
        for depth, manager in enumerate(get_ancestors(bosses, emplid), start=1):
            descendant_depths[manager][emplid] = depth
    rollup = {}
    for manager, depth in descendant_depths.items():
        active_jobs = [
            people[descendant]
            for descendant in depth
            if people[descendant]["empl_status"] == "A"
        ]
        salaries = [
            job["annual_rt"] for job in active_jobs if job["annual_rt"] is not None
        ]
        direct_reports = sum(level == 1 for level in depth.values())
        rollup[manager] = (
            direct_reports,
            len(depth),
            len(active_jobs),
            sum(salaries) if salaries else None,
            max(depth.values()),
        )
    return rollup


@pytest.fixture(scope="module")
def outcomes(request, spark):
    def check(shape, job, expected):
        hr = HrTables()
        for emplid, supervisor in SUPERVISORS[shape].items():
            status = "AAT"[emplid % 3]
            pay = None if emplid % 5 == 0 else emplid
            hr.job(
                str(emplid),
                "2020-01-01",
                supervisor_id=supervisor,
                empl_status=status,
                annual_rt=pay,
            )
        people = {row["emplid"]: row for row in hr.rows["ps_job"]}
        raw_managers = {emplid: row["supervisor_id"] for emplid, row in people.items()}
        valid_managers = {
            emplid: manager
            for emplid, manager in raw_managers.items()
            if manager in people and manager != emplid
        }
        result_df = job(spark, hr.frames(spark))
        assert collect_by_key(result_df, *result_df.columns) == expected(
            people, valid_managers
        )

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("shape", SUPERVISORS)
@pytest.mark.parametrize(
    ("job", "expected"),
    [(reporting_chains, expected_chains), (manager_org_rollup, expected_rollup)],
)
def test_matches_brute_force_traversal(request, outcomes, shape, job, expected):
    outcomes[request.node.name].result()


def test_reporting_chains_avoids_partition_skew_for_large_team(spark):
    job_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "string(id) AS emplid",
        "0 AS empl_rcd",
        "DATE '2020-01-01' AS effdt",
        "0 AS effseq",
        "string(CASE WHEN id < 500 THEN 0 WHEN id % 2 = 0 THEN 1 ELSE id % 500 END) AS supervisor_id",
    )
    with session_settings(spark, LARGE_DATA_CONF):
        chains_df = reporting_chains(spark, {"ps_job": job_df})

        assert collect_sorted_rows(
            chains_df.groupBy("top_emplid", "depth").count()
        ) == [("0", 0, 1), ("0", 1, 499), ("0", 2, 199_500)]
        assert max_partition_fraction(chains_df) < 0.3
