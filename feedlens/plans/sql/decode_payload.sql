SELECT sequence_number, stream_name, decode(data) AS payload FROM stream_records
