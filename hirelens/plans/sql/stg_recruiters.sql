SELECT recruiter_id, recruiter_name, team, country AS recruiter_country, hire_date AS recruiter_hire_date FROM recruiters
