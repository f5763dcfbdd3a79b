SELECT 'name: ' || coalesce(student_name, 'null') || ', email: ' || coalesce(email, 'null')
    || ', subject: ' || coalesce(subject_name, 'null')
    || ', score: ' || coalesce(score::VARCHAR, 'null') AS description
FROM student_scores
