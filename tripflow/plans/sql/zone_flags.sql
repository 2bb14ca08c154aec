SELECT trip_id, at_goldman, at_citigroup FROM office_flags
