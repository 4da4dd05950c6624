"""Standard HR table definitions: candidate source names and the schemas that jobs expect."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Names that HR systems use for each standard table, in order of precedence.
CANDIDATE_NAMES = {
    "ps_job": ("ps_job", "psjob", "ps_job_data", "job_data"),
    "ps_person": ("ps_person", "ps_personal_data", "personal_data"),
    "ps_names": ("ps_names", "ps_person_name", "person_name", "ps_name"),
    "ps_pers_data_effdt": ("ps_pers_data_effdt", "pers_data_effdt", "ps_personal_data"),
    "ps_employment": ("ps_employment", "employment", "ps_per_org_inst"),
    "ps_dept_tbl": ("ps_dept_tbl", "dept_tbl", "department"),
    "ps_location_tbl": ("ps_location_tbl", "location_tbl", "location"),
    "ps_jobcode_tbl": ("ps_jobcode_tbl", "jobcode_tbl", "job_code"),
    "ps_divers_ethnic": ("ps_divers_ethnic", "divers_ethnic", "diversity"),
    "ps_compensation": ("ps_compensation", "compensation"),
    "ps_health_benefit": ("ps_health_benefit", "health_benefit"),
    "ps_savings_plan": ("ps_savings_plan", "savings_plan"),
    "ps_leave_accrual": ("ps_leave_accrual", "leave_accrual"),
    "ps_training": ("ps_training", "training", "ps_lm_ci_lrnhist"),
    "ps_email_addresses": ("ps_email_addresses", "email_addresses"),
    "ps_actn_reason_tbl": ("ps_actn_reason_tbl", "actn_reason_tbl"),
    "tl_rptd_time": ("tl_rptd_time", "rptd_time", "time_reporting"),
    "tl_payable_time": ("tl_payable_time", "payable_time"),
}

TEXT = "STRING"
INT = "INT"
DATE = "DATE"
MONEY = "DECIMAL(18,2)"
HOURS = "DECIMAL(10,2)"


@dataclass(frozen=True, kw_only=True)
class TableSchema:
    """A table's ``key`` columns and non-key ``values`` columns, with their types. Rows sharing a key are duplicates."""

    key: Mapping[str, str]
    values: Mapping[str, str]
    required: bool = False

    @property
    def columns(self) -> dict[str, str]:
        return {**self.key, **self.values}

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())


TABLE_SCHEMAS = {
    "ps_job": TableSchema(
        required=True,
        key=dict(emplid=TEXT, empl_rcd=INT, effdt=DATE, effseq=INT),
        values=dict(
            empl_status=TEXT,
            action=TEXT,
            action_reason=TEXT,
            full_part_time=TEXT,
            reg_temp=TEXT,  # regular or temporary
            empl_type=TEXT,  # salaried or hourly
            flsa_status=TEXT,  # overtime exemption status
            deptid=TEXT,
            jobcode=TEXT,
            location=TEXT,
            comp_frequency=TEXT,
            annual_rt=MONEY,
            hourly_rt=MONEY,
            comprate=MONEY,  # pay rate per comp_frequency
            std_hours="DECIMAL(6,2)",  # per week
            grade=TEXT,
            sal_admin_plan=TEXT,
            supervisor_id=TEXT,
            company=TEXT,
            business_unit=TEXT,
            position_nbr=TEXT,
            lastupddttm="TIMESTAMP_NTZ",  # when the row was entered
        ),
    ),
    "ps_person": TableSchema(
        required=True, key=dict(emplid=TEXT), values=dict(birthdate=DATE)
    ),
    "ps_names": TableSchema(
        required=True,
        key=dict(emplid=TEXT, name_type=TEXT, effdt=DATE),
        values=dict(first_name=TEXT, last_name=TEXT, name=TEXT),
    ),
    "ps_pers_data_effdt": TableSchema(
        required=True,
        key=dict(emplid=TEXT, effdt=DATE),
        values=dict(sex=TEXT, mar_status=TEXT),
    ),
    "ps_employment": TableSchema(
        required=True,
        key=dict(emplid=TEXT, empl_rcd=INT),
        values=dict(
            hire_dt=DATE, rehire_dt=DATE, termination_dt=DATE, cmpny_seniority_dt=DATE
        ),
    ),
    "ps_dept_tbl": TableSchema(
        required=True,
        key=dict(deptid=TEXT, effdt=DATE),
        values=dict(eff_status=TEXT, descr=TEXT, manager_id=TEXT),
    ),
    "ps_location_tbl": TableSchema(
        required=True,
        key=dict(location=TEXT, effdt=DATE),
        values=dict(eff_status=TEXT, descr=TEXT, city=TEXT, state=TEXT, country=TEXT),
    ),
    "ps_jobcode_tbl": TableSchema(
        required=True,
        key=dict(jobcode=TEXT, effdt=DATE),
        values=dict(eff_status=TEXT, descr=TEXT, job_family=TEXT),
    ),
    "ps_divers_ethnic": TableSchema(
        key=dict(emplid=TEXT, ethnic_grp_cd=TEXT), values=dict(primary_indicator=TEXT)
    ),
    "ps_compensation": TableSchema(
        key=dict(emplid=TEXT, empl_rcd=INT, effdt=DATE, effseq=INT, comp_ratecd=TEXT),
        values=dict(comp_frequency=TEXT, comprate=MONEY),
    ),
    "ps_health_benefit": TableSchema(
        key=dict(emplid=TEXT, plan_type=TEXT, effdt=DATE),
        values=dict(
            benefit_plan=TEXT,
            coverage_elect=TEXT,
            covrg_cd=TEXT,
            ded_cur=MONEY,
            coverage_begin_dt=DATE,
        ),
    ),
    "ps_savings_plan": TableSchema(
        key=dict(emplid=TEXT, plan_type=TEXT, effdt=DATE),
        values=dict(coverage_elect=TEXT, flat_ded_amt=MONEY, pct_gross="DECIMAL(22,6)"),
    ),
    "ps_leave_accrual": TableSchema(
        key=dict(emplid=TEXT, benefit_plan=TEXT, accrual_proc_dt=DATE),
        values=dict(
            hrs_carried_over=HOURS,
            hrs_earned_ytd=HOURS,
            hrs_taken_ytd=HOURS,
            hrs_adjusted_ytd=HOURS,
        ),
    ),
    "ps_training": TableSchema(
        key={},
        values=dict(
            emplid=TEXT,
            course=TEXT,
            course_title=TEXT,
            attendance=TEXT,
            training_reason=TEXT,
            course_start_dt=DATE,
            course_end_dt=DATE,
            course_grade=TEXT,
            training_type=TEXT,
        ),
    ),
    "ps_email_addresses": TableSchema(
        key={}, values=dict(emplid=TEXT, e_addr_type=TEXT, email_addr=TEXT)
    ),
    "ps_actn_reason_tbl": TableSchema(
        key=dict(action=TEXT, action_reason=TEXT, effdt=DATE),
        values=dict(eff_status=TEXT, descr=TEXT),
    ),
    # In the time tables, dur is the work date, seq_nbr identifies an entry within that date, and trc is the time code.
    "tl_rptd_time": TableSchema(
        key=dict(emplid=TEXT, empl_rcd=INT, dur=DATE, seq_nbr="BIGINT"),
        values=dict(trc=TEXT, tl_quantity=HOURS),
    ),
    "tl_payable_time": TableSchema(
        key=dict(emplid=TEXT, empl_rcd=INT, dur=DATE, seq_nbr="BIGINT"),
        values=dict(trc=TEXT, tl_quantity=HOURS, payable_status=TEXT),
    ),
}

REQUIRED_TABLES = tuple(
    name for name, table_schema in TABLE_SCHEMAS.items() if table_schema.required
)

# These tables are joined without deduplication, so their keys must be unique. All others may contain duplicates.
UNIQUE_TABLES = ("ps_person", "ps_employment")

# No view reads these columns, so source tables may omit them.
OPTIONAL_COLUMNS = ("lastupddttm", "manager_id")
