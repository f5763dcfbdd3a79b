SELECT request_id, count(*) AS entries, count(score) AS scored, avg(score) AS avg_score
FROM credit_requests LEFT JOIN credit_scores USING (applicant_id)
GROUP BY request_id
