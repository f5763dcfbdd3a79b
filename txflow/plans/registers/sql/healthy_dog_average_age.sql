WITH healthy AS (
    SELECT age, row_number() OVER (ORDER BY seq_no) AS place FROM dogs WHERE has_current_shots
)
SELECT sample_size, count(place) AS dogs_taken, avg(age) AS avg_age,
    (SELECT count(*) FROM healthy) AS healthy_dogs
FROM (VALUES (10), (1000), (100000)) AS sizes (sample_size)
LEFT JOIN healthy ON place <= sample_size
GROUP BY sample_size
