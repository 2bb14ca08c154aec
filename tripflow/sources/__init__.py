"""Trip and geofence data sources: the raw CSV feed, Parquet tables and monitored sites."""
