SELECT topic, MIN(request_id) AS first_request_id, COUNT(*) AS copies,
       timezone('UTC', MIN(sent_at)) AS first_sent_at, timezone('UTC', MAX(sent_at)) AS last_sent_at
FROM topic_messages
GROUP BY topic, body
HAVING COUNT(*) >= 2
