SELECT student_name, email, subject_name, count(score) AS scored, sum(score) / count(score) AS avg_score,
    sum(sum(score)) OVER student / sum(count(score)) OVER student AS student_avg,
    sum(sum(score)) OVER subject / sum(count(score)) OVER subject AS subject_avg,
    CASE WHEN scored > 0 THEN rank() OVER (subject ORDER BY avg_score DESC NULLS LAST) END AS place
FROM student_scores
GROUP BY student_name, email, subject_name
WINDOW student AS (PARTITION BY student_name, email), subject AS (PARTITION BY subject_name)
