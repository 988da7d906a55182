WITH r AS (
  SELECT stream_name, date_trunc('hour', timezone('UTC', approximate_arrival_timestamp)) AS arrival_hour,
         CASE WHEN sequence_number = MIN(sequence_number) OVER (PARTITION BY stream_name, data) THEN 1 ELSE 0 END AS is_new
  FROM stream_records)
SELECT stream_name, arrival_hour, COUNT(*) AS rows, SUM(is_new)::BIGINT AS new_payloads,
       (COUNT(*) - SUM(is_new))::BIGINT AS repeat_rows
FROM r GROUP BY 1, 2
