SELECT metric_view, key AS measure, value FROM roster_totals WHERE dated
UNION ALL
SELECT 'mv_training_compliance', unnest(map_entries(MAP {
    'total_assigned': count(*)::DOUBLE,
    'completed': count(*) FILTER (done),
    'not_completed': count(*) FILTER (NOT done),
    'compliance_rate': 100 * avg((done IS TRUE)::INT),
    'employees_compliant': count(DISTINCT emplid) FILTER (done)
}), recursive := true)
FROM required_record
UNION ALL
SELECT 'mv_benefits', unnest(map_entries(MAP {
    'enrolled_count': count(DISTINCT emplid)::DOUBLE,
    'avg_ee_deduction': avg(ded_cur),
    'avg_annual_ee_cost': avg(annual_ee_cost),
    'total_annual_ee_cost': sum(annual_ee_cost)
}), recursive := true)
FROM enrollment
