"""Geographic bounds, two-week study period and zone kinds used by the built-in queries."""

from datetime import UTC, datetime

from tripflow.functions.clock import Period
from tripflow.functions.geometry import Box, Point

CITY_BOUNDS = Box(west=-74.06, south=40.60, east=-73.74, north=40.88)
OFFICE_ENTRANCE = Point(-74.0141, 40.7146)

STUDY_PERIOD = Period(
    datetime(2021, 11, 1, tzinfo=UTC), datetime(2021, 11, 15, tzinfo=UTC)
)
SECOND_WEEK = Period(datetime(2021, 11, 8, tzinfo=UTC), STUDY_PERIOD.end)

# Models are trained on the first eleven days and evaluated on the last three.
TRAINING_PERIOD = Period(STUDY_PERIOD.start, datetime(2021, 11, 12, tzinfo=UTC))
HOLDOUT_PERIOD = Period(TRAINING_PERIOD.end, STUDY_PERIOD.end)

# Zone kinds that are trip destinations, as opposed to the areas that tile the map.
DESTINATION_KINDS = ("building", "venue", "terminal")
