"""Generate a small, random synthetic HR dataset with a high rate of edge cases.

Values are drawn from small pools, so ties, duplicates, nulls, unknown codes and month or year boundary dates
occur together. Only the keys are reliable: they are never null, and rows with the same key are exact duplicates.
"""

from __future__ import annotations

from random import Random

from musterbook.sources.standard import TABLE_SCHEMAS
from tests.tables import SITE_TABLES, HrTables

EDGE_CASE_DATES = [
    *(
        "2020-12-31",
        "2021-01-01",
        "2022-03-15",
        "2022-03-31",
        "2022-04-14",
        "2022-04-15",
        "2023-03-15",
        "2023-06-30",
    ),
    *(
        "2023-07-01",
        "2024-02-29",
        "2024-12-31",
        "2025-01-01",
        "2025-01-31",
        "2025-06-10",
        "2025-06-20",
        "2025-11-30",
    ),
    *("2025-12-01", "2025-12-31", "2026-01-01", "2026-05-01"),
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Care",
    "care",
    "Care ",
    "#",
    'a,"b"\nc\\',
    "x\r\ny",
    "É",
    "E\N{COMBINING ACUTE ACCENT}",
]
# These two sort one way by code point and the other way in UTF-16.
EDGE_CASE_STRINGS += [
    "\N{MATHEMATICAL DOUBLE-STRUCK CAPITAL A}",
    "\N{HALFWIDTH WHITE CIRCLE}",
]
EDGE_CASE_AMOUNTS = [
    None,
    "0",
    "-12.50",
    "0.01",
    "41000",
    "41000",
    "41000.01",
    "52000.50",
    "52100",
    "5200050",
]
EDGE_CASE_HOURS = [None, "0", "-8", "20", "37.50", "40", "40"]

VALUES_BY_COLUMN = {
    "empl_rcd": [0, 0, 0, 0, 1, 2],
    "effseq": [0, 0, 0, 1, 2, 5000],
    "empl_status": [*"AAAAAAAAATTTLRSPWD", "a", "A ", None],
    "action": ["HIR", "HIR", "PRO", "TER", "PAY", "XFR", "LOA", "REH", "hir", None],
    "action_reason": ["RES", "RET", " ", None],
    "full_part_time": [*"FFP", "f", None],
    "reg_temp": [*"RT", None],
    "empl_type": [*"SHE", None],
    "flsa_status": [*"ENX", "Exempt", None],
    "deptid": ["110", "110", "110", "15", "199", "1995", "200", "399", "HQ", " ", None],
    "jobcode": ["J1", "J1", "J2", "J2", "J3", "J4", "J5", "j1", None],
    "location": ["L1", "L2", "L3", "L4", "L5", None],
    "comp_frequency": [*"AMH", None],
    "grade": ["G1", "G2", None],
    "business_unit": ["EAST", "RURAL", "", None],
    "position_nbr": [*map(str, range(60)), " ", None],
    "lastupddttm": [
        None,
        None,
        *(f"{day} 23:59:59" for day in EDGE_CASE_DATES),
        "2025-07-01 00:00:00",
    ],
    "birthdate": [
        None,
        "1900-01-01",
        "1970-12-31",
        "1971-01-01",
        "2000-12-31",
        "2001-01-01",
        "2087-01-01",
    ],
    "name_type": ["PRI", "PRI", "PRI", "PRI", "PRF", "pri"],
    "sex": [*"FFFMMMUO", "f", "Female", None],
    "mar_status": [*"SMDWX", None],
    "ethnic_grp_cd": [*"012345678", "10"],
    "primary_indicator": [*"YYNy", None],
    "eff_status": [*"AAAAAAIa", None],
    "job_family": ["NRS", "NRS", "NURSING", "AID", "THERAPY", "ADM", "nrs", None],
    "state": ["OH", "oh", "TX", None],
    "plan_type": ["10", "11", "20", "30", "40", "41", "60", "70", " 10", "A0", ""],
    "benefit_plan": ["PTO", "pto", "SICK", None],
    "coverage_elect": [*"EEEETWe", None],
    "covrg_cd": [*"12345", "Family", None],
    "course": ["K1", "K2", "K3", "k1", None],
    "attendance": [*"CCCCEWNXc", "Completed", None],
    "training_reason": [*["REQ"] * 6, "OPT", "CER", "req", "Required", None],
    "std_hours": EDGE_CASE_HOURS,
    "comp_ratecd": ["BASE", "BASE", "SHIFT", "base"],
    "seq_nbr": [1, 2, 2**40],
    "trc": ["REG", "REG", "OVT", "VAC", "ovt", None],
    "payable_status": ["AP", "PD", "PD", "NA", "pd", None],
}
ROWS_PER_PERSON = {
    "ps_job": 7,
    "ps_person": 3,
    "ps_names": 4,
    "ps_pers_data_effdt": 3,
    "ps_employment": 7,
    "ps_divers_ethnic": 2,
    "ps_health_benefit": 9,
    "ps_leave_accrual": 5,
    "ps_training": 14,
    "ps_compensation": 30,
    "tl_rptd_time": 20,
    "tl_payable_time": 20,
}
TABLES_WITH_DUPLICATES = (
    "ps_job",
    "ps_health_benefit",
    "ps_leave_accrual",
    "ps_training",
    *SITE_TABLES[:3],
)


def generate_edge_case_tables(seed: int, num_people: int = 200) -> HrTables:
    """Generate all standard tables, with supervisor cycles and a third of training rows on one shared account."""
    rng, tables = Random(seed), HrTables()
    ids = [f"{i:03}" for i in range(num_people - 2)] + ["7", "it's"]
    pools = {
        **VALUES_BY_COLUMN,
        "emplid": ids,
        "supervisor_id": [*ids[:25], "nobody", None],
    }
    for name in tables.rows:
        schema, rows_by_key = TABLE_SCHEMAS[name], {}
        for i in range(
            num_people * ROWS_PER_PERSON[name] if name in ROWS_PER_PERSON else 25
        ):
            row = {
                column: rng.choice(pools.get(column) or _get_values_for_type(dtype))
                for column, dtype in schema.columns.items()
            }
            if name == "ps_training" and i % 3 == 0:
                row["emplid"] = ids[3]
            if all(row[column] is not None for column in schema.key):
                rows_by_key[tuple(row[column] for column in schema.key) or i] = row
        rows = list(rows_by_key.values())
        for row in rows + (
            rng.choices(rows, k=len(rows) // 10)
            if name in TABLES_WITH_DUPLICATES
            else []
        ):
            tables.add(name, **row)
    return tables


def _get_values_for_type(dtype: str) -> list:
    return {
        "STRING": EDGE_CASE_STRINGS,
        "DATE": [*EDGE_CASE_DATES, *[None] * 4],
        "DECIMAL(10,2)": EDGE_CASE_HOURS,
    }.get(dtype, EDGE_CASE_AMOUNTS)
