SELECT vacancy_id, opened_date, filled_date FROM vacancies WHERE filled_date IS NOT NULL AND filled_date < opened_date
