SELECT event_type AS status, count(*) AS messages, 'status-events' AS topic
FROM events
WHERE event_type IS NOT NULL
GROUP BY event_type
