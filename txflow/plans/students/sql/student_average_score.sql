SELECT student_name, email, count(score) AS scored, avg(score) AS avg_score
FROM student_scores
GROUP BY student_name, email
