SELECT DISTINCT requests.applicant_id, score,
    CASE
        WHEN score >= 600 THEN 'passed'
        WHEN score < 600 THEN 'failed'
        WHEN scores.applicant_id IS NOT NULL THEN 'no_score'
        ELSE 'unknown'
    END AS outcome
FROM credit_requests AS requests
LEFT JOIN credit_scores AS scores ON scores.applicant_id = requests.applicant_id
WHERE requests.applicant_id IS NOT NULL
