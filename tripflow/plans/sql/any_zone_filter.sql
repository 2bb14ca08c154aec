SELECT trip_id, taxi_type, dropoff_datetime, dropoff_longitude, dropoff_latitude
FROM fleet_trips SEMI JOIN office_points USING (x, y)
