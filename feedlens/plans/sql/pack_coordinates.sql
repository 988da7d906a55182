SELECT latitude, longitude, [latitude, longitude] AS coordinates FROM geo_records
