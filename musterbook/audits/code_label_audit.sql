WITH found AS (
    SELECT column_name, code FROM ps_job
    UNPIVOT INCLUDE NULLS (code FOR column_name IN (empl_status, full_part_time, empl_type, flsa_status))
    UNION ALL SELECT column_name, code FROM ps_pers_data_effdt
    UNPIVOT INCLUDE NULLS (code FOR column_name IN (sex, mar_status))
    UNION ALL SELECT 'ethnic_grp_cd', ethnic_grp_cd FROM ps_divers_ethnic
    UNION ALL SELECT column_name, code FROM ps_health_benefit
    UNPIVOT INCLUDE NULLS (code FOR column_name IN (plan_type, coverage_elect, covrg_cd))
    UNION ALL SELECT column_name, code FROM ps_training
    UNPIVOT INCLUDE NULLS (code FOR column_name IN (attendance, training_reason))
),
code_list (column_name, fallback, labels) AS (
    VALUES
        ('empl_status', NULL, MAP {
            'A': 'Active', 'T': 'Terminated', 'L': 'Leave of Absence', 'R': 'Retired', 'S': 'Suspended',
            'P': 'Leave with Pay', 'W': 'Short Work Break', 'D': 'Deceased'
        }),
        ('full_part_time', 'Per Diem', MAP {'F': 'Full-Time', 'P': 'Part-Time'}),
        ('empl_type', NULL, MAP {'S': 'Salaried', 'H': 'Hourly'}),
        ('flsa_status', NULL, MAP {'E': 'Exempt', 'N': 'Non-Exempt'}),
        ('sex', NULL, MAP {'M': 'Male', 'F': 'Female', 'U': 'Unknown', 'O': 'Other'}),
        ('mar_status', NULL, MAP {'S': 'Single', 'M': 'Married', 'D': 'Divorced', 'W': 'Widowed'}),
        ('ethnic_grp_cd', 'Not Specified', MAP {
            '1': 'White', '2': 'Black/African American', '3': 'Hispanic/Latino', '4': 'Asian',
            '5': 'American Indian/Alaska Native', '6': 'Native Hawaiian/Pacific Islander', '7': 'Two or More Races'
        }),
        ('plan_type', 'Other', MAP {
            '1': 'Medical', '2': 'Dental', '3': 'Vision', '6': 'Life Insurance', '7': 'Disability'
        }),
        ('coverage_elect', NULL, MAP {'E': 'Enrolled', 'T': 'Terminated', 'W': 'Waived'}),
        ('covrg_cd', NULL, MAP {'1': 'Employee Only', '2': 'EE + Spouse', '3': 'EE + Children', '4': 'Family'}),
        ('attendance', NULL, MAP {
            'C': 'Completed', 'E': 'Enrolled', 'W': 'Waitlisted', 'N': 'No Show', 'X': 'Cancelled'
        }),
        ('training_reason', NULL, MAP {'REQ': 'Required', 'OPT': 'Optional', 'CER': 'Certification'})
)
SELECT column_name, code, coalesce(own, fallback, code) AS label, own IS NOT NULL AS listed, count(*) AS row_count
FROM (
    SELECT *, labels[if(column_name = 'plan_type', code[1], code)] AS own FROM found JOIN code_list USING (column_name)
)
GROUP BY ALL
