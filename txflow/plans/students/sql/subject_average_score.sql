SELECT subject_name, count(*) AS results, count(score) AS scored, avg(score) AS avg_score
FROM student_scores
GROUP BY subject_name
