SELECT student_name, email, count(*) AS results,
    regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') IS TRUE AS is_valid
FROM student_scores
GROUP BY student_name, email
