SELECT v.vacancy_id, v.recruiter_id FROM vacancies v
WHERE v.recruiter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM recruiters r WHERE r.recruiter_id = v.recruiter_id)
