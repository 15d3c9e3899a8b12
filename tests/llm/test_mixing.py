"""Tests for domain posteriors and the sampling rates that mix a corpus to target weights."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlog.llm import mixing, queries, recipes
from fleetlog.llm.domains import fit_domain_model, with_posteriors
from fleetlog.llm.mixing import replicate_rows, fit_mixture, with_mixing_rates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text STRING, domain STRING").coalesce(1)


def fit_sampling_rates(
    spark, rows, domain_weights, source_weights, **options
) -> np.ndarray:
    schema = "row_hash BIGINT, n_tokens BIGINT, posteriors ARRAY<DOUBLE>, source INT"
    scored_df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], schema)
    scored_df = scored_df.coalesce(1).cache()
    source_weights_df = spark.createDataFrame(
        enumerate(source_weights), "source INT, weight INT"
    )
    rates_df = fit_mixture(
        scored_df, domain_weights, source_weights_df, **options
    ).with_rates(scored_df)
    return np.array([row.rate for row in sorted(rates_df.collect())])


def run_production_mix(spark, data_dir, rows, **options) -> list:
    """Run the production mixing recipe on ``(text, lang, source)`` rows, all labelled high quality.

    Results are returned in input order.
    """
    labels = pa.table({"doc_id": range(len(rows)), "quality": [1] * len(rows)})
    pq.write_table(labels, data_dir / "labels.parquet")
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING"
    docs_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    return sorted(
        recipes.with_balanced_rates(
            docs_df.coalesce(2), str(data_dir), **options
        ).collect()
    )


def test_soft_assignments_meet_all_targets_with_some_rates_clipped_to_zero(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 500, 300)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 300)
    sources = (rng.random(300) < 0.3).astype(int)
    rows = list(
        zip(tokens.tolist(), posteriors.tolist(), sources.tolist(), strict=True)
    )
    rates = fit_sampling_rates(spark, rows, [2, 3, 5], [1, 1, 9], total_tokens=50_000)
    assert (rates * tokens) @ posteriors == pytest.approx(
        [10_000, 15_000, 25_000], abs=1
    )
    assert np.bincount(sources, rates * tokens) == pytest.approx(
        [25_000, 25_000], abs=1
    )
    assert rates.min() == 0


def test_infeasible_targets_return_closest_rates_and_log_warning(spark, caplog):
    rows = [(90, [1.0, 0.0], 0), (10, [0.0, 1.0], 1)]
    rates = fit_sampling_rates(spark, rows, [45, 55], [45, 55], max_rate=2)
    assert rates == pytest.approx([0.5, 2.0], abs=1e-4)
    assert "wanted" in caplog.text


def nonnegative_least_squares(matrix: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the feasible totals closest to the targets by enumerating subsets of free rates."""
    candidates = []
    for size in range(1, len(matrix) + 1):
        for free_indices in combinations(range(matrix.shape[1]), size):
            rates = np.linalg.lstsq(matrix[:, free_indices], targets)[0]
            candidates += [matrix[:, free_indices] @ rates] * bool(rates.min() >= 0)
    return min(candidates, key=lambda totals: np.linalg.norm(totals - targets))


def test_solution_for_conflicting_targets_matches_dense_solver(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_STEPS_REPLAYED", 3)
    rng = np.random.default_rng(1)
    tokens = rng.integers(50, 500, 8)
    posteriors = rng.dirichlet([6, 3, 1], 8)
    rows = list(zip(tokens.tolist(), posteriors.tolist(), [0, 1] * 4, strict=True))
    rates = fit_sampling_rates(spark, rows, [1, 1, 2], [1, 1], flatness=1e-9)

    memberships = np.column_stack([posteriors, np.tile(np.eye(2), (4, 1))])
    matrix = memberships.T * tokens
    targets = tokens.sum() * np.array([0.25, 0.25, 0.5, 0.5, 0.5])
    gram = matrix @ memberships
    input_totals = matrix.sum(axis=1)
    damping = 0.03 * np.maximum(
        input_totals, (1 - gram.diagonal() / input_totals) * targets
    )
    weighting = np.linalg.inv(np.linalg.cholesky(gram + np.diag(damping)))
    weighted_totals = nonnegative_least_squares(weighting @ matrix, weighting @ targets)
    assert matrix @ rates == pytest.approx(
        np.linalg.solve(weighting, weighted_totals), rel=2e-3
    )
    assert matrix @ rates != pytest.approx(targets, rel=0.05)


def test_monolingual_sources_trade_off_domain_and_source_targets(spark, caplog):
    error_probs = np.exp(-np.random.default_rng(2).uniform(4, 40, 200)).tolist()
    rows = [
        (100, [1 - p, p] if n % 2 else [p, 1 - p], n % 2)
        for n, p in enumerate(error_probs)
    ]
    rates = fit_sampling_rates(spark, rows, [3, 1], [1, 1])
    assert np.median(rates.reshape(-1, 2), axis=0) == pytest.approx(
        [0.75, 1.25], abs=0.05
    )
    assert rates.max() < 2 and "wanted" in caplog.text


def test_posteriors_match_naive_bayes_reference(spark):
    model = fit_domain_model(
        make_labelled_df(spark, [("a a b", "x"), ("b c", "y"), ("c", "y")])
    )
    likelihoods = np.array([2.5 * 1.5 * 1.5 * 0.5, 0.5 * 1.5 * 1.5 * 0.5])
    odds = np.array([1, 2]) * likelihoods ** (1 / 4**0.5)
    row = with_posteriors(documents(spark, [(1, "A, b b; new")]), model).first()
    assert (row.n_tokens, row.posteriors) == (4, pytest.approx(odds / odds.sum()))


def test_reports_totals_and_ignores_unknown_language_tag_in_targets(spark, tmp_path):
    rows = [
        (f"word{tag} " * 200, tag, site) for tag in ("en", "de") for site in "aaaab"
    ]
    results = run_production_mix(
        spark, tmp_path, [(rows[0][0], "EN", "a"), *rows[1:]], keep_text=False
    )
    assert results[0].domain == "en" and sum(
        row.rate for row in results
    ) == pytest.approx(10, abs=1e-3)
    for row in results:
        domain_total, source_total = (
            2000 / 3 * (1 + is_doubled)
            for is_doubled in (row.domain == "en", row.source == "a")
        )
        assert row.totals == pytest.approx(
            (domain_total, domain_total, source_total, source_total), abs=0.1
        )


def test_computes_posteriors_rates_and_copies_for_edge_cases(spark):
    model = fit_domain_model(
        make_labelled_df(
            spark,
            [("cat dog " * 50, "pets"), ("oak elm " * 50, "trees"), ("cat", None)],
        )
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "cat " * 300_000),
        *[(None, "oak " * 50_000)] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (11, "CAT elm")]), "rate", "domain", "copy"
    )
    rates_df = with_mixing_rates(docs_df, model, {"pets": 1, "trees": 3, "unknown": 9})
    by_id = {row.doc_id: row for row in rates_df.drop("text").collect()}
    assert (
        by_id[0].posteriors
        == by_id[11].posteriors
        == pytest.approx({"pets": 0.5, "trees": 0.5})
    )
    assert (by_id[0].n_tokens, by_id[0].domain, by_id[None].domain) == (
        0,
        "pets",
        "trees",
    )
    assert [by_id[10].rate, by_id[None].rate] == pytest.approx([1 / 3, 3], abs=1e-3)
    replicated_df = (
        replicate_rows(rates_df).where("doc_id IS NULL").select("copy", "result")
    )
    assert sorted(replicated_df.collect()) == [
        (copy, "mine") for copy in (1, 1, 2, 2, 3, 3)
    ]
    assert with_mixing_rates(documents(spark, []), model, {"pets": 1}).collect() == []
    with pytest.raises(ValueError, match="weights"):
        with_mixing_rates(docs_df, model, {"unknown": 1})


def test_rare_domains_are_separate_classes_and_reach_target_share(spark):
    rare_rows = [(f"rare{i} " * 50, f"tongue{i:03}") for i in range(200)]
    model = fit_domain_model(
        make_labelled_df(spark, [*[("oak " * 50, "trees")] * 50, *rare_rows])
    )
    assert model.domains == (*(name for _, name in rare_rows), "trees")
    assert np.exp(model.log_priors) * 250 == pytest.approx([1] * 200 + [50])
    docs_df = documents(spark, [(1, "oak " * 3000), (2, "rare77 " * 1000)])
    results = (
        with_mixing_rates(docs_df, model, {"trees": 1, "tongue077": 1})
        .orderBy("doc_id")
        .collect()
    )
    assert [row.domain for row in results] == ["trees", "tongue077"]
    assert [row.rate for row in results] == pytest.approx([2 / 3, 2], abs=1e-3)


def test_all_languages_reach_target_share_when_training_sample_omits_some(
    spark, tmp_path
):
    languages = ["en", *(f"tongue{i}" for i in range(99))]
    rows = [(f"{language} " * 200, language, "site") for language in languages]
    weights = dict.fromkeys(languages, 1) | {"en": 2}
    results = run_production_mix(
        spark, tmp_path, rows, languages=weights, max_labelled=90
    )
    assert [row.domain for row in results] == languages
    assert [row.rate for row in results] == pytest.approx(
        [200 / 101] + [100 / 101] * 99, abs=2e-3
    )


def test_upsamples_low_resource_language_to_target(spark, tmp_path):
    sizes = Counter(en=50, de=25, es=24, fr=1)
    rows = [
        (f"word{language} " * 200, language, "site") for language in sizes.elements()
    ]
    rates = {row.lang: row.rate for row in run_production_mix(spark, tmp_path, rows)}
    assert rates == pytest.approx(
        {"en": 0.8, "de": 0.8, "es": 20 / 24, "fr": 20}, abs=2e-3
    )


def test_replicate_rows_numbers_copies_sequentially(spark):
    counts = [0, 1, 10_000, 20_001]
    replicated_df = replicate_rows(
        spark.createDataFrame([(count,) for count in counts], "copies INT")
    )
    assert sorted(replicated_df.collect()) == [
        (count, n + 1) for count in counts for n in range(count)
    ]


def test_many_sources_are_weighted_by_square_root_of_size(spark, tmp_path):
    sizes = {f"site{i}": 1 + i % 3 for i in range(998)} | {None: 4, "": 9}
    rows = [("oak elm", "en", source) for source in Counter(sizes).elements()]
    scale = len(rows) / sum(size**0.5 for size in sizes.values())
    rates = [row.rate for row in run_production_mix(spark, tmp_path, rows)]
    assert rates == pytest.approx(
        [scale / sizes[source] ** 0.5 for *_, source in rows], abs=1e-3
    )


@pytest.mark.parametrize("at_once", [1, 10])
def test_explicit_source_weights_apply_with_salting_or_broadcast(
    spark, monkeypatch, at_once
):
    monkeypatch.setattr(mixing, "_SOURCES_AT_ONCE", at_once)
    rows = [
        (n, "oak", source)
        for n, source in enumerate(["big"] * 80 + ["small", None] * 10)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, source STRING"
    ).coalesce(2)
    extra_columns = ("salt", "salts", "steps", "row", "row_hash", "result")
    model = fit_domain_model(make_labelled_df(spark, [("oak", "trees")]))
    rates_df = with_mixing_rates(
        with_conflicting_columns(docs_df, *extra_columns),
        model,
        {None: 1},
        {"big": 1, None: 1},
    )
    results = sorted(rates_df.collect())
    assert [row.rate for row in results] == pytest.approx(
        [0.625] * 80 + [2.5] * 20, abs=1e-3
    )
    assert {row[name] for row in results for name in extra_columns} == {"mine"}


def test_samples_every_document_once_without_labels(spark):
    model = fit_domain_model(make_labelled_df(spark, []))
    rates_df = with_mixing_rates(documents(spark, [(1, "a b")]), model, {"en": 1})
    assert rates_df.select("domain", "rate", "copies").collect() == [(None, 1.0, 1)]


def test_query_meets_target_shares_by_true_language_and_source(spark, large_sample):
    language_by_id = dict(read_table_rows(large_sample, "documents", "doc_id", "lang"))
    labelled_ids = {
        doc_id for (doc_id,) in read_table_rows(large_sample, "labels", "doc_id")
    }
    rows = queries.mixing_rates(spark, large_sample).collect()
    held_out = [row for row in rows if row.doc_id not in labelled_ids]
    assert (
        np.mean([row.domain == language_by_id[row.doc_id] for row in held_out]) > 0.95
    )
    total_tokens = sum(row.n_tokens for row in rows)
    language_shares = Counter()
    source_shares = Counter()
    for row in rows:
        language_shares[language_by_id[row.doc_id]] += (
            row.copies * row.n_tokens / total_tokens
        )
        source_shares[row.source] += row.rate * row.n_tokens / total_tokens
    assert language_shares == pytest.approx(
        {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}, abs=0.02
    )
    weights = {
        source: size**0.5
        for source, size in Counter(row.source for row in rows).items()
    }
    target_shares = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    assert source_shares == pytest.approx(target_shares, abs=1e-4)
