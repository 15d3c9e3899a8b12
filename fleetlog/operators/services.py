"""Detection of service flapping, outages and out-of-memory (OOM) kills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import DAY, MINUTE, period_index, seconds_between
from fleetlog.functions.messages import (
    is_failed_start,
    is_service_change,
    is_service_down,
    extract_service_unit,
    is_service_state_event,
)
from fleetlog.functions.scoring import to_wide_decimal
from fleetlog.functions.tags import has_severity, has_type
from fleetlog.operators.overview import time_range_aggregates
from fleetlog.operators.salting import join_salted, collect_salts
from fleetlog.operators.sequences import (
    join_as_of,
    with_lag_lead,
    with_sliding_aggregates,
)
from fleetlog.sources import scratch

_OOM_KILL_PATTERN = (
    r"(?i:killed process )[0-9]+ \(([^)]+)\)(?: holding ([0-9]{1,12}) kB)?"
)

_SERVICE_KEYS = ["host", "unit"]


def service_signals(events: DataFrame) -> DataFrame:
    """Return service up/down events as ``host``, ``unit``, ``ts`` and ``is_up``."""
    return events.where(is_service_state_event()).select(
        "host", extract_service_unit(), "ts", (~is_service_down()).alias("is_up")
    )


def memory_kills(events: DataFrame) -> DataFrame:
    """Return OOM kills with the process name (``victim``) and, if logged, memory size (``kb``)."""
    return events.where(
        has_type("memory") & F.col("message").rlike(_OOM_KILL_PATTERN)
    ).select(
        "host",
        "ts",
        "message",
        F.regexp_extract("message", _OOM_KILL_PATTERN, 1).alias("victim"),
        F.nullif(F.regexp_extract("message", _OOM_KILL_PATTERN, 2), F.lit(""))
        .cast("long")
        .alias("kb"),
    )


def service_states(events: DataFrame) -> DataFrame:
    """Return each service's latest start, latest stop and current ``state``. Ties resolve to up."""
    ts, is_up = F.col("ts"), F.col("is_up")
    latest = (
        service_signals(events)
        .groupBy(_SERVICE_KEYS)
        .agg(
            F.max(F.when(is_up, ts)).alias("last_up"),
            F.max(F.when(~is_up, ts)).alias("last_down"),
        )
    )
    ends_up = F.col("last_up") == F.greatest("last_up", "last_down")
    state = F.when(ends_up, "up").otherwise("down").alias("state")
    return latest.select(*_SERVICE_KEYS, state, "last_up", "last_down")


def flapping_services(
    events: DataFrame, window_seconds: int = 10 * MINUTE, min_changes: int = 5
) -> DataFrame:
    """Return services that changed state at least ``min_changes`` times within ``window_seconds``.

    Duplicate lines count as one change.
    """
    changes = (
        events.where(is_service_change())
        .select("host", "ts", "process", "message", is_failed_start().alias("failed"))
        .distinct()
    )
    per_second = changes.groupBy("host", extract_service_unit(), "ts").agg(
        F.count("*").alias("changes"), F.count_if("failed").alias("failed_starts")
    )
    return (
        with_sliding_aggregates(
            per_second, _SERVICE_KEYS, (-window_seconds, 0), {"load": F.sum("changes")}
        )
        .groupBy(_SERVICE_KEYS)
        .agg(
            F.sum("changes").alias("changes"),
            F.sum("failed_starts").alias("failed_starts"),
            F.max("load").alias("peak_changes"),
            F.min_by("ts", F.struct(-F.col("load"), "ts")).alias("peak_at"),
        )
        .where(F.col("peak_changes") >= min_changes)
    )


def service_downtime(events: DataFrame) -> DataFrame:
    """Return outages, each from a stop or failed start to the next start.

    Within the same second, down events are ordered before up events.
    """
    day = period_index("ts", DAY)
    per_second = (
        service_signals(events)
        .groupBy(*_SERVICE_KEYS, "ts")
        .agg(
            F.bool_or(~F.col("is_up")).alias("goes_down"),
            F.bool_or("is_up").alias("ends_up"),
        )
    )
    goes_down = F.col("goes_down")
    ends_up = F.col("ends_up")
    was_up = F.coalesce("was_up", F.lit(True))
    # Keep only rows that start or end an outage, so the row after an open outage is its recovery.
    transitions = (
        with_lag_lead(per_second, _SERVICE_KEYS, ["ts"], day, {"was_up": (ends_up, -1)})
        .withColumn("begins", was_up & goes_down)
        .where(F.col("begins") | (~was_up & ends_up))
    )
    up_at = F.when(ends_up, F.col("ts")).otherwise(F.col("next_turn"))
    return (
        with_lag_lead(
            transitions, _SERVICE_KEYS, ["ts"], day, {"next_turn": (F.col("ts"), 1)}
        )
        .where("begins")
        .select(*_SERVICE_KEYS, F.col("ts").alias("down_at"), up_at.alias("up_at"))
        .withColumn("seconds", seconds_between("down_at", "up_at"))
    )


def service_failure_context(
    events: DataFrame, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Count the host's error and memory events in the ``window_seconds`` before each failed start.

    ``last_memory_at`` is the time of the host's latest prior memory event, with no lookback limit.
    """
    failures = scratch.materialize(
        events.where(is_failed_start()).select("id", "ts", "host", "message")
    )
    is_error = has_severity("ERROR")
    is_memory = has_type("memory")
    signals = events.where(is_error | is_memory).select(
        "host", "ts", is_error.alias("is_error"), is_memory.alias("is_memory")
    )
    per_second = (
        signals.unionByName(failures, allowMissingColumns=True)
        .groupBy("host", "ts")
        .agg(
            F.count_if("is_error").alias("errors"),
            F.count_if("is_memory").alias("memory"),
            collect_salts("id", among=F.col("id").isNotNull()),
        )
    )
    sums = {"errors_before": F.sum("errors"), "memory_before": F.sum("memory")}
    last_memory = join_as_of(
        failures, events.where(is_memory), ["host"], "last_memory_at"
    )
    contexts = (
        with_sliding_aggregates(per_second, ["host"], (-window_seconds, -1), sums)
        .where(F.col("salts").isNotNull())
        .join(last_memory, ["host", "ts"])
    )
    return join_salted(failures, contexts, ["host", "ts"], "id").select(
        *failures.columns,
        *(F.zeroifnull(name).alias(name) for name in sums),
        "last_memory_at",
    )


def memory_kill_victims(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated OOM kills per process: kill count, host count and memory size."""
    return (
        memory_kills(events)
        .distinct()
        .groupBy("victim")
        .agg(
            F.count("*").alias("kills"),
            F.count_distinct("host").alias("hosts"),
            F.max("kb").alias("max_kb"),
            F.try_divide(
                F.sum(to_wide_decimal(F.col("kb"))).cast("double"), F.count("kb")
            ).alias("mean_kb"),
            *time_range_aggregates(),
        )
    )


def extract_kill_and_start_signals(events: DataFrame) -> DataFrame:
    """Return OOM kills (``killed``) and service starts (``started``) by process (``victim``)."""
    kills = memory_kills(events).select(
        "host", "victim", "ts", F.lit(True).alias("killed")
    )
    process_name = F.regexp_replace("unit", r"\.service\z", "").alias("victim")
    starts = (
        service_signals(events)
        .where(F.col("is_up") & F.col("unit").endswith(".service"))
        .select("host", process_name, "ts", F.lit(False).alias("killed"))
    )
    return kills.unionByName(starts).withColumn("started", ~F.col("killed"))


def match_kills_to_restarts(
    per_second: DataFrame, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Match each kill to the first start within the following ``window_seconds``.

    The input must have one row per host, process and second.
    """
    first_restart = {"restarted_at": F.min(F.when(F.col("started"), F.col("ts")))}
    return (
        with_sliding_aggregates(
            per_second, ["host", "victim"], (0, window_seconds), first_restart
        )
        .where("killed")
        .select("host", "victim", F.col("ts").alias("killed_at"), "restarted_at")
        .withColumn("seconds", seconds_between("killed_at", "restarted_at"))
    )
