SELECT v.vacancy_id, v.recruiter_id
FROM vacancies v LEFT JOIN recruiters r ON v.recruiter_id = r.recruiter_id
WHERE r.recruiter_id IS NULL
