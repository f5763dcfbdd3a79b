SELECT student_name
FROM student_scores
WHERE country = 'Veldrania'
GROUP BY student_name, email
