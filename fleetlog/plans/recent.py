"""Query the latest events without scanning older partitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlog.functions.clock import hour_start
from fleetlog.functions.scoring import BASELINE_HOURS
from fleetlog.operators import noise, overview
from fleetlog.sources.event_table import EventTable

# An EventTable is pruned by date partition. A plain DataFrame is scanned in full.
Events = EventTable | DataFrame


def get_latest_events(events: Events, spec: overview.EventListSpec) -> DataFrame:
    """Return the latest events matching an ``overview`` event list spec."""
    return spec(
        filter_to_latest_dates(
            events, lambda df: df.where(spec.condition()), spec.limit
        )
    )


def hourly_volume(events: Events, hours: int = 48) -> DataFrame:
    """Return event counts for the latest hours that have events."""
    return overview.hourly_volume(filter_to_latest_dates(events, _hours, hours), hours)


def noise_score(events: Events) -> DataFrame:
    """Return the fleet's noise score for the latest hour."""
    return noise.noise_score(filter_to_latest_dates(events, _hours, BASELINE_HOURS + 1))


def filter_to_latest_dates(
    events: Events, query: Callable[[DataFrame], DataFrame], rows_needed: int
) -> DataFrame:
    """Read enough of the latest date partitions for ``query`` to return ``rows_needed`` rows.

    ``query`` must not aggregate across dates. Partitions are scanned in batches of 1, 2, 4 and so on,
    which takes few jobs even for rare matches and reads at most twice the required partitions. With
    too few matches, all partitions are scanned, so results never depend on a fixed lookback window.
    """
    if isinstance(events, DataFrame):
        return events
    dates = sorted(events.dates(), reverse=True)
    num_scanned = 0
    while rows_needed > 0 and num_scanned < len(dates):
        batch_dates = dates[num_scanned : 2 * num_scanned + 1]
        rows_needed -= query(events.read(batch_dates)).limit(rows_needed).count()
        num_scanned += len(batch_dates)
    return events.read(dates[:num_scanned])


def _hours(events: DataFrame) -> DataFrame:
    return events.select(hour_start()).distinct()
