SELECT subjects.subject_name,
    count(DISTINCT (student_name, email)) FILTER (results.subject_name IS NOT NULL) AS students,
    avg(score) AS avg_score, median(score::DOUBLE) AS median_score
FROM subjects LEFT JOIN student_scores AS results ON results.subject_name = subjects.subject_name
WHERE is_stem
GROUP BY subjects.subject_name
