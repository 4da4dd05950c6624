-- Common table expressions that every plain SQL statement may use. "Now" is 2025-12-31.
job_day AS (
    SELECT *, lead(effdt) OVER along AS next_effdt,
        lag(empl_status) OVER along AS status_before, lag(deptid) OVER along AS deptid_before
    FROM (SELECT DISTINCT ON (emplid, empl_rcd, effdt) * FROM ps_job ORDER BY effseq DESC)
    WINDOW along AS (PARTITION BY emplid, empl_rcd ORDER BY effdt)
),
job_now AS (
    SELECT DISTINCT ON (emplid, empl_rcd) * FROM ps_job WHERE effdt <= '2025-12-31' ORDER BY effdt DESC, effseq DESC
),
name_now AS (
    SELECT DISTINCT ON (emplid) * EXCLUDE (effdt) FROM ps_names
    WHERE name_type = 'PRI' AND effdt <= '2025-12-31' ORDER BY effdt DESC
),
personal_now AS (
    SELECT DISTINCT ON (emplid) * EXCLUDE (effdt) FROM ps_pers_data_effdt
    WHERE effdt <= '2025-12-31' ORDER BY effdt DESC
),
department_now AS (
    SELECT deptid, descr AS dept_name
    FROM (SELECT DISTINCT ON (deptid) * FROM ps_dept_tbl WHERE effdt <= '2025-12-31' ORDER BY effdt DESC)
    WHERE eff_status = 'A'
),
jobcode_now AS (
    SELECT jobcode, descr AS job_title, job_family
    FROM (SELECT DISTINCT ON (jobcode) * FROM ps_jobcode_tbl WHERE effdt <= '2025-12-31' ORDER BY effdt DESC)
    WHERE eff_status = 'A'
),
location_now AS (
    SELECT location, descr AS location_name, city, state, country
    FROM (SELECT DISTINCT ON (location) * FROM ps_location_tbl WHERE effdt <= '2025-12-31' ORDER BY effdt DESC)
    WHERE eff_status <> 'I'
),
election_now AS (
    SELECT DISTINCT ON (emplid, plan_type) * FROM ps_health_benefit WHERE effdt <= '2025-12-31' ORDER BY effdt DESC
),
accrual AS (
    SELECT *, list_sum([0, hrs_carried_over, hrs_earned_ytd, -hrs_taken_ytd, hrs_adjusted_ytd]) AS balance
    FROM ps_leave_accrual
),
account_now AS (
    SELECT DISTINCT ON (emplid, benefit_plan) * FROM accrual
    WHERE accrual_proc_dt <= '2025-12-31' ORDER BY accrual_proc_dt DESC
),
line_of AS (
    SELECT deptid AS line_deptid, coalesce(name, 'Corporate') AS service_line
    FROM (SELECT DISTINCT deptid FROM ps_job)
    LEFT JOIN (
        VALUES ('100', '199', 'Home Health'), ('200', '299', 'Hospice'), ('300', '399', 'Pharmacy')
    ) AS ranges (low, high, name) ON deptid BETWEEN low AND high
),
combined AS NOT MATERIALIZED (
    SELECT true AS dated, *
    FROM job_now
    JOIN line_of ON deptid IS NOT DISTINCT FROM line_deptid
    JOIN ps_employment USING (emplid, empl_rcd)
    JOIN ps_person USING (emplid)
    JOIN name_now USING (emplid)
    JOIN personal_now USING (emplid)
    LEFT JOIN (
        SELECT emplid, min(ethnic_grp_cd) AS ethnic_grp_cd FROM ps_divers_ethnic
        WHERE primary_indicator = 'Y' GROUP BY emplid
    ) USING (emplid)
    LEFT JOIN department_now USING (deptid)
    LEFT JOIN jobcode_now USING (jobcode)
    LEFT JOIN location_now USING (location)
    UNION ALL BY NAME
    SELECT false AS dated, 'Unassigned' AS service_line, *
    FROM (SELECT * FROM ps_job WHERE effseq = 0)
    JOIN ps_employment USING (emplid, empl_rcd)
    JOIN ps_person USING (emplid)
    JOIN (SELECT * EXCLUDE (effdt) FROM ps_names WHERE name_type = 'PRI') USING (emplid)
    JOIN (SELECT * EXCLUDE (effdt) FROM ps_pers_data_effdt) USING (emplid)
    LEFT JOIN (SELECT emplid, ethnic_grp_cd FROM ps_divers_ethnic WHERE primary_indicator = 'Y') USING (emplid)
    LEFT JOIN (SELECT deptid, descr AS dept_name FROM ps_dept_tbl WHERE eff_status = 'A') USING (deptid)
    LEFT JOIN (
        SELECT jobcode, descr AS job_title, job_family FROM ps_jobcode_tbl WHERE eff_status = 'A'
    ) USING (jobcode)
    LEFT JOIN (
        SELECT location, descr AS location_name, city, state, country FROM ps_location_tbl WHERE eff_status <> 'I'
    ) USING (location)
),
labelled AS NOT MATERIALIZED (
    SELECT
        dated, emplid, empl_rcd, first_name, last_name, name AS full_name, sex AS gender,
        coalesce(MAP {'M': 'Male', 'F': 'Female', 'U': 'Unknown', 'O': 'Other'}[sex], sex) AS gender_desc,
        mar_status,
        coalesce(MAP {'S': 'Single', 'M': 'Married', 'D': 'Divorced', 'W': 'Widowed'}[mar_status], mar_status)
            AS mar_status_desc,
        birthdate,
        floor((DATE '2025-12-31' - birthdate) * 4 / 1461)::INT AS age,
        ['Under 25', '25-34', '35-44', '45-54', '55+'][5 - len([x FOR x IN [25, 35, 45, 55] IF age < x])] AS age_band,
        ethnic_grp_cd,
        coalesce(MAP {
            '1': 'White', '2': 'Black/African American', '3': 'Hispanic/Latino', '4': 'Asian',
            '5': 'American Indian/Alaska Native', '6': 'Native Hawaiian/Pacific Islander', '7': 'Two or More Races'
        }[ethnic_grp_cd], 'Not Specified') AS ethnicity_desc,
        hire_dt, rehire_dt, termination_dt, cmpny_seniority_dt,
        coalesce(termination_dt, DATE '2025-12-31') - hire_dt AS tenure_days,
        (tenure_days * 4 / 1461)::DECIMAL(6, 1) AS tenure_years,
        ['Under 1 Year', '1-2 Years', '2-5 Years', '5-10 Years', '10+ Years'][
            5 - len([x FOR x IN [365, 730, 1825, 3650] IF tenure_days < x])
        ] AS tenure_band,
        empl_status,
        coalesce(MAP {
            'A': 'Active', 'T': 'Terminated', 'L': 'Leave of Absence', 'R': 'Retired', 'S': 'Suspended',
            'P': 'Leave with Pay', 'W': 'Short Work Break', 'D': 'Deceased'
        }[empl_status], empl_status) AS empl_status_desc,
        full_part_time,
        coalesce(MAP {'F': 'Full-Time', 'P': 'Part-Time'}[full_part_time], 'Per Diem') AS full_part_time_desc,
        reg_temp, empl_type,
        coalesce(MAP {'S': 'Salaried', 'H': 'Hourly'}[empl_type], empl_type) AS empl_type_desc,
        deptid, dept_name, jobcode, job_title, job_family, location, location_name, city, state, country,
        flsa_status,
        coalesce(MAP {'E': 'Exempt', 'N': 'Non-Exempt'}[flsa_status], flsa_status) AS flsa_desc,
        comp_frequency, comprate, annual_rt, hourly_rt, std_hours, grade, sal_admin_plan, supervisor_id, company,
        business_unit, position_nbr, action AS last_action, action_reason AS last_action_reason,
        NULL::VARCHAR AS email_addr,
        if(
            job_family IN ['NRS', 'NURS', 'NURSING', 'THR', 'THER', 'THERAPY', 'AID', 'AIDE', 'CLIN', 'CLINICAL'],
            'Clinical', 'Non-Clinical'
        ) AS clinical_flag,
        service_line
    FROM combined
),
roster AS (SELECT * EXCLUDE (dated) FROM labelled WHERE dated),
literal_roster AS (SELECT * EXCLUDE (dated, empl_rcd, tenure_days) FROM labelled WHERE NOT dated),
active_job AS (SELECT * FROM roster WHERE empl_status = 'A'),
paid_job AS (SELECT * FROM active_job WHERE annual_rt IS NOT NULL),
counted_job AS (SELECT * FROM roster WHERE empl_status IN ('A', 'T', 'L')),
employee AS (SELECT * FROM roster WHERE empl_rcd = 0),
enrollment AS (
    SELECT *, (26 * ded_cur::DECIMAL(28, 2))::DECIMAL(28, 2) AS annual_ee_cost,
        coalesce(MAP {
            '1': 'Medical', '2': 'Dental', '3': 'Vision', '6': 'Life Insurance', '7': 'Disability'
        }[plan_type[1]], 'Other') AS benefit_category,
        coalesce(MAP {
            '1': 'Employee Only', '2': 'EE + Spouse', '3': 'EE + Children', '4': 'Family'
        }[covrg_cd], covrg_cd) AS coverage_level
    FROM ps_health_benefit JOIN employee USING (emplid)
    WHERE coverage_elect = 'E'
),
course_record AS (
    SELECT *, coalesce(MAP {
        'C': 'Completed', 'E': 'Enrolled', 'W': 'Waitlisted', 'N': 'No Show', 'X': 'Cancelled'
    }[attendance], attendance) AS completion_status, coalesce(MAP {
        'REQ': 'Required', 'OPT': 'Optional', 'CER': 'Certification'
    }[training_reason], training_reason) AS requirement_type
    FROM ps_training JOIN employee USING (emplid)
),
required_record AS (
    SELECT *, completion_status = 'Completed' AS done FROM course_record WHERE requirement_type = 'Required'
),
calendar AS (
    SELECT day::DATE AS month, last_day(day) AS month_end
    FROM (
        SELECT unnest(generate_series(date_trunc('month', min(effdt)), DATE '2025-12-01', INTERVAL 1 MONTH)) AS day
        FROM ps_job
    )
),
active_at_month_end AS (
    SELECT month, month_end, emplid, empl_rcd, deptid
    FROM calendar JOIN job_day ON effdt <= month_end AND coalesce(next_effdt, 'infinity') > month_end
    WHERE empl_status = 'A'
),
termination AS (
    SELECT *, date_trunc('month', effdt)::DATE AS month
    FROM job_day JOIN line_of ON deptid IS NOT DISTINCT FROM line_deptid
    WHERE empl_status = 'T' AND status_before IS DISTINCT FROM 'T' AND effdt <= '2025-12-31'
),
roster_totals AS (
    SELECT dated, 'mv_headcount_workforce' AS metric_view, unnest(map_entries(MAP {
        'headcount': count(DISTINCT active)::DOUBLE,
        'total_employees': count(DISTINCT emplid),
        'terminated_count': count(DISTINCT if(empl_status = 'T', emplid, NULL)),
        'on_leave_count': count(DISTINCT if(empl_status = 'L', emplid, NULL)),
        'avg_tenure_years': avg(if(empl_status = 'A', tenure_years, NULL)),
        'avg_age': avg(if(empl_status = 'A', age, NULL)),
        'clinical_headcount': count(DISTINCT clinical),
        'clinical_pct': 100 * count(DISTINCT clinical) / nullif(count(DISTINCT active), 0),
        'full_time_pct': 100 * count(DISTINCT full_time) / nullif(count(DISTINCT active), 0)
    }), recursive := true)
    FROM (VALUES (true), (false)) AS ways (dated)
    LEFT JOIN (
        SELECT *, if(empl_status = 'A', emplid, NULL) AS active,
            if(clinical_flag = 'Clinical', active, NULL) AS clinical,
            if(full_part_time = 'F', active, NULL) AS full_time
        FROM labelled WHERE empl_status IN ('A', 'T', 'L')
    ) USING (dated)
    GROUP BY dated
    UNION ALL
    SELECT dated, 'mv_compensation', unnest(map_entries(MAP {
        'avg_annual_salary': avg(annual_rt), 'median_annual_salary': median(annual_rt::DOUBLE),
        'min_salary': min(annual_rt), 'max_salary': max(annual_rt), 'total_salary_cost': sum(annual_rt),
        'avg_hourly_rate': avg(hourly_rt), 'employee_count': count(DISTINCT emplid)
    }), recursive := true)
    FROM (VALUES (true), (false)) AS ways (dated)
    LEFT JOIN (SELECT * FROM labelled WHERE empl_status = 'A' AND annual_rt IS NOT NULL) USING (dated)
    GROUP BY dated
),
person_with_boss AS (
    SELECT person.*, boss.emplid AS boss_id
    FROM (SELECT * FROM job_now WHERE empl_rcd = 0) AS person
    LEFT JOIN job_now AS boss
        ON boss.empl_rcd = 0 AND boss.emplid = person.supervisor_id AND boss.emplid <> person.emplid
),
superior AS (
    WITH RECURSIVE climb AS (
        SELECT emplid, emplid AS above, boss_id AS next, [emplid] AS seen FROM person_with_boss
        UNION ALL
        SELECT climb.emplid, boss.emplid, boss.boss_id, list_append(seen, boss.emplid)
        FROM climb JOIN person_with_boss AS boss ON boss.emplid = next
        WHERE NOT list_contains(seen, next)
    )
    SELECT emplid, above, next, len(seen) - 1 AS steps FROM climb
)
