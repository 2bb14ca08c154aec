"""The trip record schema and each fleet's CSV field order."""

# Column names and data types of a trip record.
RECORD_TYPES = {
    "taxi_type": "string",
    "vendor_id": "string",
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "rate_code_id": "int",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "trip_type": "int",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)

# CSV field order for each fleet, keyed by the taxi type in a line's first field.
LAYOUTS = {
    "yellow": (
        "taxi_type",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "pickup_longitude",
        "pickup_latitude",
        "rate_code_id",
        "store_and_fwd_flag",
        "dropoff_longitude",
        "dropoff_latitude",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
    ),
    "green": (
        "taxi_type",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "store_and_fwd_flag",
        "rate_code_id",
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
    ),
}
FLEETS = tuple(LAYOUTS)

# Prefix of the two timestamp column names in each fleet's typed feed.
TIME_PREFIXES = {"yellow": "tpep_", "green": "lpep_"}


def get_fleet_column_name(fleet: str, column: str) -> str:
    """Return the name of a trip record column in the given fleet's typed feed."""
    return (
        TIME_PREFIXES[fleet] + column if RECORD_TYPES[column] == "timestamp" else column
    )
