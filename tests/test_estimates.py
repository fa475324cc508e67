"""Check that approximate aggregations stay within their documented error bounds."""

from collections import defaultdict

from casewright import crosscheck
from casewright.plans.auditing.cases import (
    approx_dataset_profile,
    approx_request_lengths,
)
from casewright.plans.reporting.graders import approx_detector_cutoffs
from tests.support import query_duckdb, load, records


def fraction_matching(values, predicate):
    return sum(map(predicate, values)) / len(values)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT dataset, count(*), count(DISTINCT prompt), count(DISTINCT system_prompt),
               count(DISTINCT subcategory)
        FROM published_cases GROUP BY ROLLUP (dataset)
    """
    exact = {
        row["dataset"]: list(row.values())
        for row in records(query_duckdb(data_dir, sql))
    }
    profile = approx_dataset_profile(spark, data_dir).collect()
    assert len(profile) == len(exact)
    for row in profile:
        assert row.n_rows == exact[row.dataset][1]
        for estimate, exact_count in zip(row[2:], exact[row.dataset][2:]):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_approx_request_length_percentiles_are_within_tolerance(spark, data_dir):
    lengths_by_group = defaultdict(list)
    for case in records(load(data_dir, "published_cases")):
        request = case["prompt"] if case["messages"] is None else case["messages"]
        length = len(case["system_prompt"] or "") + len(request or "")
        lengths_by_group[case["dataset"], case["cipher"]].append(length)
    approx_stats = approx_request_lengths(spark, data_dir).collect()
    assert len(approx_stats) == len(lengths_by_group)
    for row in approx_stats:
        lengths = lengths_by_group[row.dataset, row.cipher]
        assert row[2:5] == (len(lengths), sum(lengths), max(lengths))
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert value in lengths
            assert fraction_matching(lengths, value.__ge__) >= quantile - 0.005
            assert fraction_matching(lengths, value.__gt__) <= quantile + 0.005


def test_approx_detector_cutoffs_are_within_tolerance(spark, data_dir):
    benign_scores = defaultdict(list)
    for row in records(
        query_duckdb(data_dir, crosscheck.build_sql_statement("detector_scores"))
    ):
        if row["polarity"] == "benign":
            benign_scores[row["dataset"]].append(row["score"])
    cutoffs = approx_detector_cutoffs(spark, data_dir).collect()
    assert {row[:2] for row in cutoffs} == {
        (name, pct) for name in benign_scores for pct in (1, 5, 10)
    }
    for row in cutoffs:
        scores = benign_scores[row.dataset]
        assert row.n_scored == len(scores) and row.cutoff in scores
        assert (
            fraction_matching(scores, row.cutoff.__lt__) <= row.budget_pct / 100 + 0.002
        )
        assert (
            fraction_matching(scores, row.cutoff.__le__) >= row.budget_pct / 100 - 0.002
        )
