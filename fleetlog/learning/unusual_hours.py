"""Detect hours in which a host's event distribution is anomalous, regardless of volume.

For each of process, severity and message template, the hour's distribution is compared with the
host's baseline from all its other hours using Kullback-Leibler (KL) divergence. The comparison uses
proportions rather than counts, so high volume alone does not make an hour anomalous.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.clock import hour_start
from fleetlog.functions.scoring import STRONG_Z
from fleetlog.learning.templates import assign_templates
from fleetlog.operators.salting import join_salted, collect_salts
from fleetlog.sources import scratch

_FACETS = ("process", "severity", "template")

# Pseudo-count that smooths a host's baseline toward the fleet's, to avoid zero probabilities.
_FLEET_PRIOR = 20

# Pseudo-count that smooths an hour toward the baseline, to reduce noise from small samples.
_HOUR_PRIOR = 20


def rank_anomalous_hours(
    events: DataFrame, templates: DataFrame, min_history_hours: int = 24
) -> DataFrame:
    """Rank each host's active hours, with the most anomalous at ``position`` 1.

    ``score`` is the sum of the three KL divergences in bits. ``odd_process`` and ``odd_template``
    are its top contributors. ``normal_volume`` flags hours whose ``events`` count is within three
    standard deviations of the host's mean, which a volume check would miss. ``short_history`` flags
    hosts with fewer than ``min_history_hours`` hours, whose baseline is largely the fleet prior.
    """
    scored = score_hours(events, templates)
    # Each window partition has one row per hour, so its size is bounded by the time range.
    position = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("score"), "hour")
    )
    short_history = (F.col("hours") < min_history_hours).alias("short_history")
    ranked = scored.select(
        "host", position.alias("position"), *scored.columns[1:], short_history
    )
    return ranked.drop("hours")


def score_hours(events: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute the hourly metrics for ``rank_anomalous_hours`` and each host's ``hours`` count."""
    facet_map = F.create_map(
        *(expr for name in _FACETS for expr in (F.lit(name), F.col(name)))
    )
    counts = scratch.materialize(
        assign_templates(events, templates)
        .select("host", "ts", F.explode(facet_map).alias("facet", "value"))
        .groupBy("host", hour_start(), "facet", "value")
        .count()
    )
    baseline = F.col("usual")
    hour_events = F.col("events")
    prior_weight = _HOUR_PRIOR / (hour_events + _HOUR_PRIOR)
    observed = (1 - prior_weight) * F.col(
        "count"
    ) / hour_events + prior_weight * baseline
    kl_term = observed * F.log2(observed / baseline)

    def kl_divergence(facet: str) -> Column:
        is_facet = F.col("facet") == facet
        absent_share = 1 - F.sum(F.when(is_facet, baseline))
        return F.sum(F.when(is_facet, kl_term)) + absent_share * prior_weight * F.log2(
            prior_weight
        )

    def top_contributor(facet: str) -> Column:
        sort_key = F.struct(-kl_term, "value")
        return F.min(F.when(F.col("facet") == facet, sort_key))["value"].alias(
            f"odd_{facet}"
        )

    return (
        _with_baseline_shares(counts)
        .groupBy("host", "hour", "events", "normal_volume", "hours")
        .agg(
            F.round(sum(map(kl_divergence, _FACETS)), 6).alias("score"),
            *(
                F.round(kl_divergence(facet), 6).alias(f"{facet}_bits")
                for facet in _FACETS
            ),
            top_contributor("process"),
            top_contributor("template"),
        )
    )


def _with_baseline_shares(counts: DataFrame) -> DataFrame:
    """Add the hourly ``events`` count and ``usual``, a value's share in the host's other hours."""
    severity_counts = counts.where(F.col("facet") == "severity")
    by_host = Window.partitionBy("host")
    deviation = F.abs(F.col("events") - F.avg("events").over(by_host))
    volumes = (
        severity_counts.groupBy("host", "hour")
        .agg(F.sum("count").alias("events"))
        .withColumns(
            {
                "host_events": F.sum("events").over(by_host),
                "normal_volume": deviation
                <= STRONG_Z * F.stddev_pop("events").over(by_host),
                "hours": F.count("*").over(by_host),
            }
        )
    )
    fleet_events = severity_counts.agg(F.sum("count")).scalar()
    fleet_shares = scratch.materialize(
        counts.groupBy("facet", "value")
        .agg(F.sum("count").alias("fleet_count"), collect_salts("host"))
        .withColumn("fleet_share", F.col("fleet_count") / fleet_events)
    )
    other_hours_count = F.sum("count").over(
        Window.partitionBy("host", "facet", "value")
    ) - F.col("count")
    baseline = (F.col("elsewhere") + _FLEET_PRIOR * F.col("fleet_share")) / (
        F.col("host_events") - F.col("events") + _FLEET_PRIOR
    )
    return (
        join_salted(counts, fleet_shares, ["facet", "value"], "host")
        .withColumn("elsewhere", other_hours_count)
        .join(volumes, ["host", "hour"])
        .withColumn("usual", baseline)
    )
