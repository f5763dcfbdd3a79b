SELECT subject_name,
    row_number() OVER (
        PARTITION BY subject_name
        ORDER BY sum(score)::DOUBLE / count(*) DESC, count(*) DESC,
            student_name NULLS LAST, email NULLS LAST
    )::INT AS place,
    student_name, email, count(*) AS scored, avg(score) AS avg_score
FROM student_scores
WHERE subject_name IS NOT NULL AND score IS NOT NULL
GROUP BY subject_name, student_name, email
QUALIFY place <= 5
