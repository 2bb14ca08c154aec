"""Arrivals at a small set of named sites, in batch or streaming queries.

Site polygons are compiled into the query, so no join is needed. For a table of zones, use
:mod:`tripflow.operators.zones`.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geometry import polygon_contains
from tripflow.functions.trips import dropoff_point
from tripflow.operators.spikes import PAIR_COLUMNS, SpikeRule, alert_message
from tripflow.operators.windows import flatten_window, window_conditional_counts
from tripflow.sources.sites import Site


def site_flags(sites: Sequence[Site], name: str = "{}") -> dict[str, Column]:
    """Return a Boolean drop-off flag for each site, keyed by ``name.format(site.name)``."""
    point = dropoff_point()
    return {
        name.format(site.name): polygon_contains(site.outline, point) for site in sites
    }


def with_site_flags(trips: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Add one Boolean column ``at_<site>`` per site."""
    return trips.withColumns(site_flags(sites, "at_{}"))


def ends_at_any_site(sites: Sequence[Site]) -> Column:
    """Return whether a trip ends at any of the sites."""
    return reduce(operator.or_, site_flags(sites).values())


def site_arrivals(trips: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Return one row per trip and matching drop-off site, with the site name as ``zone``.

    Unlike a filter, this is not pushed below a watermark, so unmatched trips still advance it.
    """
    matches = (
        F.when(flag, F.array(F.lit(name))).otherwise(F.array())
        for name, flag in site_flags(sites).items()
    )
    return trips.withColumn("zone", F.explode(F.concat(*matches)))


def site_trend(trips: DataFrame, sites: Sequence[Site], width: int) -> DataFrame:
    """Return a ``<site>_count`` column per site for every window with a drop-off anywhere."""
    return flatten_window(
        window_conditional_counts(trips, width, site_flags(sites, "{}_count"))
    )


def site_alerts(
    window_pairs: DataFrame, sites: Sequence[Site], rule: SpikeRule
) -> DataFrame:
    """Filter the sites' paired window counts to spikes and add an alert ``message``."""
    labels = F.create_map(
        *(F.lit(text) for site in sites for text in (site.name, site.label))
    )
    message = alert_message(labels[F.col("zone")])
    return window_pairs.filter(rule.fires()).select("zone", *PAIR_COLUMNS, message)
