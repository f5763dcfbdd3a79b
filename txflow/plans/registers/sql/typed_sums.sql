SELECT coalesce(sum(age), 0)::BIGINT AS dog_age_sum,
    coalesce(bool_or(has_current_shots), false) AS any_current_shots,
    (SELECT coalesce(sum(salary), 0)::BIGINT FROM employees) AS salary_sum
FROM dogs
