"""The jobs that the command line offers. Each takes a session and a source, and returns a DataFrame."""

from __future__ import annotations

from musterbook.audits import codes, dating, readiness, roster
from musterbook.benefits import enrollment, leave, savings
from musterbook.history import movements, point_in_time, timelines
from musterbook.metrics import breakdowns, catalog, sql_questions
from musterbook.pay import changes, components, gap, hours, labor_cost, salaries
from musterbook.plans import deliveries, published
from musterbook.streaming import jobs, training
from musterbook.training import compliance, gaps, reach
from musterbook.turnover import (
    attrition,
    forecast,
    headcount,
    rates,
    retention,
    snapshot,
)
from musterbook.workforce import composition, organization, profiles

JOBS_BY_TOPIC = {
    "Views": (
        published.employee_roster,
        published.employee_roster_literal,
        published.benefits_summary,
        published.leave_balances,
        published.training_compliance,
    ),
    "Metric views": (
        breakdowns.headcount_metrics,
        breakdowns.compensation_metrics,
        breakdowns.training_metrics,
        breakdowns.benefits_metrics,
        breakdowns.extend_metric_view,
        sql_questions.metric_views_from_sql,
        labor_cost.labor_cost_metrics,
        catalog.semantic_catalog,
        catalog.synonym_collisions,
    ),
    "Workforce": (
        composition.headcount_by_department,
        composition.headcount_by_geography,
        composition.headcount_cube,
        composition.age_tenure_distribution,
        composition.ethnicity_by_department,
        composition.gender_split_clinical,
        composition.custom_org_rules,
        profiles.department_scorecard,
        profiles.employee_profile,
        organization.reporting_chains,
        organization.manager_org_rollup,
    ),
    "History": (
        point_in_time.records_as_of,
        point_in_time.concurrent_jobs,
        point_in_time.roster_changes,
        point_in_time.vacated_positions_by_state,
        timelines.job_intervals,
        timelines.assignment_timeline,
        timelines.status_spells,
        movements.actions_monthly,
        movements.transfer_flows,
    ),
    "Turnover": (
        snapshot.headcount_snapshot_monthly,
        headcount.headcount_bridge,
        headcount.headcount_restatement,
        rates.turnover_monthly,
        rates.turnover_trend,
        rates.top_turnover_departments,
        rates.termination_reasons,
        retention.hire_cohort_retention,
        forecast.turnover_forecast,
        attrition.attrition_risk,
    ),
    "Pay": (
        salaries.payroll_cost_rollup,
        salaries.nurse_median_salary,
        salaries.exempt_pay_comparison,
        salaries.pay_equity_by_job_family,
        salaries.pay_position_in_grade,
        salaries.approx_salary_percentiles,
        gap.adjusted_pay_gap,
        changes.pay_change_history,
        components.pay_components,
        hours.time_and_labor_hours,
        hours.timesheet_reconciliation,
        hours.weekly_overtime_audit,
    ),
    "Benefits": (
        enrollment.medical_enrollment_rate,
        enrollment.coverage_level_split,
        enrollment.benefit_election_changes,
        savings.savings_plan_participation,
        savings.savings_contributions,
        enrollment.coverage_after_termination,
        leave.leave_liability,
    ),
    "Training": (
        compliance.required_training_status,
        compliance.lowest_completion_courses,
        compliance.clinical_overdue_training,
        compliance.training_by_department_at_the_time,
        gaps.required_training_gaps,
        reach.approx_people_trained,
    ),
    "Audits": (
        roster.roster_dropouts,
        roster.roster_fanout_audit,
        roster.employment_status_conflicts,
        codes.orphan_key_audit,
        codes.code_label_audit,
        dating.effective_dating_impact,
    ),
    "Streams": (
        jobs.stream_job_extracts,
        jobs.stream_current_jobs,
        jobs.stream_department_headcount,
        training.stream_training_compliance,
        training.stream_onboarding_training,
    ),
}

JOBS = {job.__name__: job for topic in JOBS_BY_TOPIC.values() for job in topic}
