SELECT * RENAME (key AS measure) FROM (
    SELECT 'mv_headcount_workforce' AS metric_view, dept_name AS dimension_1, gender_desc AS dimension_2,
        unnest(map_entries(MAP {
            'headcount': count(DISTINCT active)::DOUBLE,
            'clinical_pct': 100 * count(DISTINCT if(clinical_flag = 'Clinical', active, NULL))
                / nullif(count(DISTINCT active), 0)
        }), recursive := true)
    FROM (SELECT *, if(empl_status = 'A', emplid, NULL) AS active FROM counted_job WHERE full_part_time = 'F')
    GROUP BY 2, 3
    UNION ALL
    SELECT 'mv_compensation', grade, ethnicity_desc, unnest(map_entries(MAP {
        'median_annual_salary': median(annual_rt::DOUBLE), 'employee_count': count(DISTINCT emplid)
    }), recursive := true)
    FROM paid_job WHERE flsa_desc = 'Non-Exempt' GROUP BY 2, 3
    UNION ALL
    SELECT 'mv_training_compliance', dept_name, course_title, unnest(map_entries(MAP {
        'compliance_rate': 100 * count(if(done, 1, NULL)) / count(*),
        'employees_compliant': count(DISTINCT if(done, emplid, NULL))
    }), recursive := true)
    FROM required_record WHERE service_line = 'Hospice' GROUP BY 2, 3
    UNION ALL
    SELECT 'mv_benefits', dept_name, benefit_category, unnest(map_entries(MAP {
        'enrolled_count': count(DISTINCT emplid)::DOUBLE, 'total_annual_ee_cost': sum(annual_ee_cost)
    }), recursive := true)
    FROM enrollment WHERE coverage_level = 'Family' GROUP BY 2, 3
)
