SELECT stream_name, MIN(sequence_number) AS first_sequence_number, COUNT(*) AS copies,
       timezone('UTC', MIN(approximate_arrival_timestamp)) AS first_arrival,
       timezone('UTC', MAX(approximate_arrival_timestamp)) AS last_arrival,
       CAST(floor((epoch_us(MAX(approximate_arrival_timestamp)) - epoch_us(MIN(approximate_arrival_timestamp))) / 1000000) AS BIGINT) AS max_delay_seconds
FROM stream_records
GROUP BY stream_name, data
HAVING COUNT(*) >= 2
