SELECT $utc(ts) AS ts, sid, value, flag FROM sensor_readings
