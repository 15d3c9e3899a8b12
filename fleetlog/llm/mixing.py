"""Resample a corpus to match target token proportions per domain and per source.

A document with ``n`` tokens, posteriors ``p`` and sampling rate ``rate`` contributes
``rate * n * p`` expected tokens to the domains, and ``rate * n`` to its source. The rates minimise
the squared error between these totals and their targets, using projected gradient descent
initialised with uniform rates.

Each step updates a rate by the dot product of the document's posteriors and a shared vector, plus a
per-source scalar, then clips it. The per-source values stay in a DataFrame that is joined to the
documents, so the number of sources is unbounded. Only per-domain sums are collected to the driver.

The step size grows when the previous step had low curvature (Birgin, Martínez and Raydan,
"Nonmonotone spectral projected gradient methods on convex sets", 2000), so overlapping domains also
converge in few steps.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import tasks
from fleetlog.llm.domains import DomainModel, with_posteriors
from fleetlog.operators.salting import join_salted, collect_salts
from fleetlog.sources import scratch

logger = logging.getLogger(__name__)

# Relative weights by name. The ``None`` key is the fallback for unlisted names and defaults to 0.
Weights = Mapping[str | None, float]

# Maximum sources per task or broadcast. Above this, a salted join gives the same result.
_SOURCES_AT_ONCE = 10_000
# Copy numbers are generated in batches of this size to avoid large arrays at high rates.
_COPIES_PER_BATCH = 10_000
_DAMPING = 0.03
# Each pass recomputes the rates by replaying steps; they are materialized after this many steps.
_STEPS_REPLAYED = 16
# A step size above 1 is accepted if its loss is below the maximum of this many previous losses.
_LOSS_HISTORY_SIZE = 5
_MAX_STEP_SIZE = 1e6


class Mixture(NamedTuple):
    """Fitted sampling rates, stored as domain steps and a DataFrame of per-source ``steps``.

    ``wanted`` and ``reached`` are the target and achieved token counts per domain. Each source has
    a ``target`` token count and a ``gap``, its shortfall from that target.
    """

    first_rate: float
    max_rate: float
    domain_steps: list[list[float]]
    sources: DataFrame
    source_count: int
    wanted: list[float]
    reached: list[float]

    def with_rates(self, scored_df: DataFrame) -> DataFrame:
        """Add ``rate``, ``target`` and ``gap`` to the rows used for fitting."""
        return self.moved(scored_df.withColumn("rate", F.lit(self.first_rate)), 0).drop(
            "shift"
        )

    def moved(self, rated_df: DataFrame, start_step: int) -> DataFrame:
        """Replay steps from index ``start_step`` on ``rate``; ``shift`` is its last change."""

        def update_rate(state: Column, step: Column) -> Column:
            terms = F.zip_with(
                "posteriors", step["domains"], lambda prob, delta: prob * delta
            )
            unclipped = F.aggregate(
                terms, state[0] + step["source"], lambda total, x: total + x
            )
            rate = F.least(F.greatest(unclipped, F.lit(0.0)), F.lit(self.max_rate))
            return F.array(rate, state[0])

        pending_steps = self.domain_steps[start_step:]
        source_steps = F.slice("steps", start_step + 1, len(pending_steps)).alias(
            "steps"
        )
        sources_df = self.sources.select(
            "source", "salts", "target", "gap", source_steps
        )
        if self.source_count <= _SOURCES_AT_ONCE:
            joined_df = rated_df.join(F.broadcast(sources_df.drop("salts")), "source")
        else:
            joined_df = join_salted(
                rated_df, tasks.never_broadcast(sources_df), ["source"], "row_hash"
            )
        domain_steps = F.from_json(F.lit(str(pending_steps)), "ARRAY<ARRAY<DOUBLE>>")
        steps = F.arrays_zip(
            domain_steps.alias("domains"), F.col("steps").alias("source")
        )
        final_state = F.aggregate(
            steps, F.array("rate", "rate"), update_rate, _rate_and_shift
        )
        other_cols = [name for name in rated_df.columns if name != "rate"]
        return joined_df.select(
            *other_cols, "target", "gap", F.inline(F.array(final_state))
        )


def _rate_and_shift(last_two: Column) -> Column:
    return F.struct(
        last_two[0].alias("rate"), (last_two[0] - last_two[1]).alias("shift")
    )


class _Progress(NamedTuple):
    """Aggregates over all sources, which are the only statistics the optimiser needs from a fit."""

    expected: np.ndarray
    by_sources: np.ndarray
    source_gaps: float
    source_loss: float
    source_curvature: float
    squared_shift: float

    @classmethod
    def of(cls, mixture: Mixture) -> "_Progress":
        sums_df = mixture.sources.agg(
            _vector_sum("1", "shared", len(mixture.wanted)),
            _vector_sum("gap / diagonal", "across", len(mixture.wanted)),
            F.sum(F.abs("gap")),
            F.expr("sum(gap * gap / diagonal)"),
            F.expr("sum(change * change / diagonal)"),
            F.sum("squared_shift"),
        )
        return cls(*map(np.array, sums_df.first()))


def fit_mixture(
    scored_df: DataFrame,
    domain_weights: Sequence[float],
    source_weights: DataFrame,
    total_tokens: float | None = None,
    max_rate: float = np.inf,
    tolerance: float = 1e-5,
    flatness: float = 1e-3,
) -> Mixture:
    """Fit sampling rates for rows of ``(n_tokens, posteriors, source, row_hash)``.

    The input is scanned repeatedly. ``source`` must be non-null, and ``row_hash`` salts large
    sources across tasks. ``source_weights`` has at most one ``(source, weight)`` row per source;
    sources with no weight or no tokens get a target of zero. ``total_tokens`` defaults to the
    input's token count.

    The fit converges when at most ``tolerance`` of the total is misallocated, for both domains and
    sources. If the targets are infeasible with rates up to ``max_rate``, it stops with a warning
    once the squared projected gradient is below ``flatness`` times the loss. Further iterations
    would mostly assign extreme rates to the few documents with an ambiguous domain.
    """
    num_domains = len(domain_weights)
    with scratch.Workspace() as workspace:
        sizes_df = scored_df.groupBy("source").agg(
            F.sum("n_tokens").alias("size"),
            _vector_sum("n_tokens", "posteriors", num_domains).alias("across"),
            collect_salts("row_hash"),
        )
        weighted_df = sizes_df.join(
            tasks.never_broadcast(source_weights), "source", "left"
        )
        weight = F.zeroifnull(F.when(F.col("size") > 0, F.col("weight").cast("double")))
        empty_steps = F.array().cast("ARRAY<DOUBLE>")
        stats_df = workspace.save(
            weighted_df.withColumns({"weight": weight, "steps": empty_steps})
        )
        num_sources, input_tokens, min_weight, total_weight, domain_tokens = (
            stats_df.agg(
                F.count("*"),
                F.sum("size"),
                F.min("weight"),
                F.sum("weight"),
                _vector_sum("1", "across", num_domains),
            ).first()
        )
        if not input_tokens:
            zero_targets_df = scratch.checkpoint(
                stats_df.withColumns({"target": F.lit(0.0), "gap": F.lit(0.0)})
            )
            return Mixture(
                1.0,
                float(max_rate),
                [],
                zero_targets_df,
                num_sources,
                [0.0] * num_domains,
                [0.0] * num_domains,
            )
        _check_weights(min_weight, total_weight)
        total = input_tokens if total_tokens is None else total_tokens
        targets = total * _normalize_weights(np.array(domain_weights))
        initial_rate = float(min(total / input_tokens, max_rate))

        # Precondition the residuals with the inverse of the token overlap matrix of all domains and
        # sources. With diagonal damping, that matrix bounds the curvature of the loss, so a unit
        # step never overshoots, even for indistinguishable domains. Sources are disjoint, so they
        # are eliminated row by row, and only the domains' Schur complement is inverted.
        source_target = F.col("weight") / total_weight * total
        sources_df = stats_df.withColumns(
            {
                "target": source_target,
                "diagonal": F.col("size") + _DAMPING * F.greatest("size", F.lit(1)),
                "gap": source_target - initial_rate * F.col("size"),
                "shared": F.transform("across", lambda tokens: tokens * initial_rate),
                **dict.fromkeys(["change", "squared_shift"], F.lit(np.inf)),
            }
        )
        overlap = _outer_product_sum(scored_df, "n_tokens", "posteriors", num_domains)
        # Scale a distant target's damping by ambiguity, so well-separated domains converge quickly.
        ambiguity = 1 - overlap.diagonal() / np.maximum(
            domain_tokens, np.finfo(float).tiny
        )
        overlap += _DAMPING * np.diag(np.maximum(domain_tokens, ambiguity * targets))
        preconditioner = np.linalg.pinv(
            overlap
            - _outer_product_sum(sources_df, "1 / diagonal", "across", num_domains)
        )

        initial_mixture = Mixture(
            initial_rate,
            float(max_rate),
            [],
            sources_df,
            num_sources,
            targets.tolist(),
            [],
        )
        rated_df = scored_df.withColumn("rate", F.lit(initial_rate))
        mixture = _run_descent(
            initial_mixture,
            rated_df,
            preconditioner,
            tolerance * total,
            flatness,
            workspace,
        )
        fitted_sources_df = mixture.sources.select(
            "source", "salts", "steps", "target", "gap"
        )
        return mixture._replace(sources=scratch.checkpoint(fitted_sources_df))


def _run_descent(
    mixture: Mixture,
    rated_df: DataFrame,
    preconditioner: np.ndarray,
    token_tolerance: float,
    flatness: float,
    workspace: scratch.Workspace,
) -> Mixture:
    """Iterate until at most ``token_tolerance`` tokens are misallocated or the loss plateaus."""
    targets = np.array(mixture.wanted)

    def residual(progress: _Progress) -> np.ndarray:
        return targets - progress.expected - progress.by_sources

    def loss(progress: _Progress) -> float:
        return (
            residual(progress) @ preconditioner @ residual(progress)
            + progress.source_loss
        )

    stats = _Progress.of(mixture)
    losses = [loss(stats)]
    step_size = 1.0
    saved_steps = 0
    has_plateaued = False
    # Each misallocated token is counted twice: once as a surplus and once as a shortfall.
    while (
        max(np.abs(targets - stats.expected).sum(), stats.source_gaps) / 2
        > token_tolerance
    ):
        if has_plateaued:
            message = (
                "wanted %s tokens per domain, got %s; the sources are off by %s in all"
            )
            logger.warning(message, targets, stats.expected, stats.source_gaps)
            break
        trial = _apply_step(mixture, preconditioner @ residual(stats), step_size)
        gaps_df = _with_gaps(trial, trial.moved(rated_df, saved_steps))
        trial = trial._replace(sources=workspace.save(gaps_df))
        trial_stats = _Progress.of(trial)
        if step_size > 1 and loss(trial_stats) >= max(losses[-_LOSS_HISTORY_SIZE:]):
            workspace.release(trial.sources)
            step_size = max(step_size / 8, 1.0)
            continue
        has_plateaued = trial_stats.squared_shift / step_size**2 <= flatness * max(
            loss(stats), 0
        )
        residual_delta = residual(trial_stats) - residual(stats)
        curvature = (
            residual_delta @ preconditioner @ residual_delta
            + trial_stats.source_curvature
        )
        step_size = float(
            np.clip(
                trial_stats.squared_shift / max(curvature, 1e-200), 1, _MAX_STEP_SIZE
            )
        )
        workspace.release(mixture.sources)
        mixture = trial
        stats = trial_stats
        losses = [*losses, loss(trial_stats)]
        if len(mixture.domain_steps) == saved_steps + _STEPS_REPLAYED:
            previous_df = rated_df
            rated_df = workspace.save(
                mixture.moved(rated_df, saved_steps).select(rated_df.columns)
            )
            workspace.release(previous_df)
            saved_steps = len(mixture.domain_steps)
    return mixture._replace(reached=stats.expected.tolist())


def with_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    domain_weights: Weights,
    source_weights: DataFrame | Weights | None = None,
    total_tokens: float | None = None,
    max_rate: float = np.inf,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, ``domain``, ``rate``, ``copies`` and ``totals``.

    ``docs`` must have ``(doc_id, text)``. Texts are classified twice to avoid materializing or
    shuffling them. With ``keep_text=False``, the column is dropped and classified only once.

    Tokens are allocated to the model's domains in proportion to their weights, and likewise to
    ``source`` values if ``source_weights`` is given. A ``(source, weight)`` DataFrame has one row
    per value, including null, and missing values get weight 0. With a mapping, null and all
    unlisted values are grouped into one source.

    ``posteriors`` maps each domain to its probability. ``domain`` is the most likely one, with ties
    broken by name, or null if the model has no domains. ``copies`` is the rate stochastically
    rounded using a hash of id and text, so its expected value is the rate and duplicate rows get
    the same count. Rates are unbounded unless ``max_rate`` is set. ``totals`` holds the target and
    achieved token counts for the row's domain and source, which exposes infeasible targets.

    Null text is treated as empty, long text is not truncated, and empty input returns no rows.
    Other columns are preserved, unless an added column of the same name overwrites them. If the
    input has no tokens, every rate is 1.
    """
    ordered_weights = [
        domain_weights.get(name, domain_weights.get(None, 0)) for name in model.domains
    ]
    source_key, source_weights_df = _build_source_keys(docs, source_weights)
    scored_df = with_posteriors(docs, model).select(
        F.struct("*").alias("row"),
        "n_tokens",
        "posteriors",
        source_key.alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("row_hash"),
    )
    if not keep_text:
        scored_df = scratch.materialize(
            scored_df.withColumn("row", F.col("row").dropFields("text"))
        )
    with scratch.Workspace() as workspace:
        features_df = (
            workspace.save(scored_df.drop("row"))
            if keep_text
            else scored_df.drop("row")
        )
        mixture = fit_mixture(
            features_df, ordered_weights, source_weights_df, total_tokens, max_rate
        )

    top_domain_pos = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    uniform_sample = F.shiftrightunsigned("row_hash", 11) / 2**53
    new_cols = {
        "rate": F.col("rate"),
        "domain": F.get(_string_array_literal(model.domains), top_domain_pos - 1),
        "posteriors": F.map_from_arrays(
            _string_array_literal(model.domains), "posteriors"
        ),
        "copies": F.floor(F.col("rate") + uniform_sample).cast("int"),
        "totals": F.struct(
            F.get(_double_array_literal(mixture.wanted), top_domain_pos - 1).alias(
                "domain_wanted"
            ),
            F.get(_double_array_literal(mixture.reached), top_domain_pos - 1).alias(
                "domain_reached"
            ),
            F.col("target").alias("source_wanted"),
            (F.col("target") - F.col("gap")).alias("source_reached"),
        ),
    }
    temp_col = tasks.unique_column_name(docs, "result")
    result_struct = F.struct(
        *(value.alias(name) for name, value in new_cols.items())
    ).alias(temp_col)
    rated_df = mixture.with_rates(scored_df).select("row.*", result_struct)
    return rated_df.withColumns(
        {name: F.col(temp_col)[name] for name in new_cols}
    ).drop(temp_col)


def smooth_source_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Weight each ``source`` by a power of its document count, so large sources don't dominate.

    Returns one ``(source, weight)`` row per distinct source, including null.
    """
    by_source = docs.groupBy(F.col("source").cast("string").alias("source"))
    return by_source.agg(F.pow(F.count("*"), power).alias("weight"))


def replicate_rows(rated_df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, adding a 1-based ``copy`` index."""
    batch_starts = F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_BATCH))
    batch_end = F.col("copy") + F.least(
        F.col("copies") - F.col("copy"), F.lit(_COPIES_PER_BATCH - 1)
    )
    batches_df = rated_df.where("copies > 0").withColumn(
        "copy", F.explode(batch_starts)
    )
    return batches_df.withColumn("copy", F.explode(F.sequence("copy", batch_end)))


def _string_array_literal(names: Sequence[str]) -> Column:
    return F.lit(list(names)).cast("ARRAY<STRING>")


def _double_array_literal(values: list[float]) -> Column:
    return F.from_json(F.lit(str(values)), "ARRAY<DOUBLE>")


def _build_source_keys(
    docs: DataFrame, weights: DataFrame | Weights | None
) -> tuple[Column, DataFrame]:
    """Return a non-null join key for each document's source, and the weights keyed the same way."""

    def to_join_key(name: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), name), F.lit(""))

    doc_source = source_col = F.col("source").cast("string")
    if not isinstance(weights, DataFrame):
        rows = [
            (source, float(weight)) for source, weight in (weights or {None: 1}).items()
        ]
        source_names = [source for source, _ in rows if source is not None]
        doc_source = (
            F.when(
                F.array_contains(_string_array_literal(source_names), source_col),
                source_col,
            )
            if source_names
            else F.lit(None)
        )
        weights = docs.sparkSession.createDataFrame(
            rows, "source STRING, weight DOUBLE"
        )
    return to_join_key(doc_source), weights.select(
        to_join_key(source_col).alias("source"), "weight"
    )


def _check_weights(least: float, total: float) -> None:
    if not (least >= 0 and 0 < total < np.inf):
        raise ValueError(
            f"the weights that apply are negative or all zero: {least=}, {total=}"
        )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    if len(weights):
        _check_weights(float(weights.min()), float(weights.sum()))
    return weights / weights.sum()


def _apply_step(mixture: Mixture, step: np.ndarray, length: float) -> Mixture:
    """Append a domain step, plus a per-source step that corrects each source's remaining gap."""
    contributions = F.zip_with(
        "across",
        _double_array_literal(step.tolist()),
        lambda tokens, delta: tokens * delta,
    )
    source_step = F.aggregate(contributions, "gap", lambda acc, x: acc - x) / F.col(
        "diagonal"
    )
    sources_df = mixture.sources.withColumn(
        "steps", F.array_append("steps", source_step * length)
    )
    return mixture._replace(
        domain_steps=[*mixture.domain_steps, (step * length).tolist()],
        sources=sources_df,
    )


def _with_gaps(mixture: Mixture, rated_df: DataFrame) -> DataFrame:
    """Return the sources with updated ``gap``, its ``change``, and the sums for ``_Progress``."""
    aggregates = {
        "shared": _vector_sum("rate * n_tokens", "posteriors", len(mixture.wanted)),
        "squared_shift": F.expr("sum(shift * shift * n_tokens)"),
        "tokens": F.expr("sum(rate * n_tokens)"),
    }
    totals_df = rated_df.groupBy("source").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    join_hint = (
        F.broadcast
        if mixture.source_count <= _SOURCES_AT_ONCE
        else tasks.never_broadcast
    )
    joined_df = totals_df.join(join_hint(mixture.sources.drop(*aggregates)), "source")
    gap = F.col("target") - F.col("tokens")
    updated_df = joined_df.withColumns({"gap": gap, "change": gap - F.col("gap")}).drop(
        "tokens"
    )
    return updated_df.coalesce(mixture.source_count // _SOURCES_AT_ONCE + 1)


def _vector_sum(weight: str, vector_col: str, length: int) -> Column:
    """Sum an array column element-wise, weighting each row by the SQL expression ``weight``."""
    sums = ", ".join(f"sum({weight} * {vector_col}[{i}])" for i in range(length))
    return F.expr(f"array({sums})").cast("ARRAY<DOUBLE>")


def _outer_product_sum(
    rows: DataFrame, weight: str, vector_col: str, length: int
) -> np.ndarray:
    """Return the weighted sum of each vector's outer product with itself."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        sums = np.zeros((length, length))
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), length)
            sums += (vectors.T * batch["weight"].to_numpy()) @ vectors
        yield {"cell": np.flatnonzero(sums), "value": sums[sums != 0]}

    terms_df = rows.selectExpr(f"{weight} AS weight", f"{vector_col} AS vector")
    partial_sums_df = tasks.map_slices(
        terms_df, sum_partition, "cell BIGINT, value DOUBLE"
    )
    flat_indices, values = (
        partial_sums_df.groupBy("cell").agg(F.sum("value")).toArrow().columns
    )
    matrix = np.zeros((length, length))
    matrix.flat[flat_indices.to_numpy()] = values.to_numpy()
    return matrix
