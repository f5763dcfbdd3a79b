SELECT country, count(DISTINCT (student_name, email)) AS students
FROM student_scores
GROUP BY country
