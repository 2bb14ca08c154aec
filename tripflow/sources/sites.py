"""Named sites monitored by the feed jobs, each defined by a fixed polygon with few vertices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Site:
    """``name`` is used in column names and ``label`` in alerts. Vertices are (x, y) in degrees."""

    name: str
    label: str
    outline: tuple[tuple[float, float], ...]


# The two office buildings monitored by default, with vertices as (longitude, latitude).
OFFICES = (
    Site(
        name="goldman",
        label="Goldman Sachs",
        outline=(
            (-74.0141012, 40.7152191),
            (-74.013777, 40.7152275),
            (-74.0141027, 40.7138745),
            (-74.0144185, 40.7140753),
        ),
    ),
    Site(
        name="citigroup",
        label="Citigroup",
        outline=(
            (-74.011869, 40.7217236),
            (-74.009867, 40.721493),
            (-74.010140, 40.720053),
            (-74.012083, 40.720267),
        ),
    ),
)
