SELECT ind, "timestamp", country, topic_partition, [latitude, longitude] AS coordinates FROM geo_records
