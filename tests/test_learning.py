"""Test fitted ratings against reference implementations and classifiers on held-out data."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from casewright import crosscheck
from casewright.operators.classifier import TextClassifier, with_features
from casewright.plans.grading.exchange import run_semantic_judge
from casewright.plans.learning.classifiers import (
    learned_attack_detector,
    learned_compliance_judge,
    load_classifier,
)
from casewright.plans.learning.ratings import case_difficulty, judge_consensus
from tests.support import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    get_latest_release,
    query_duckdb,
    read_json_lines,
    load,
    notes,
    records,
    stop_before_finishing,
)


def reference_consensus(data_dir):
    votes = defaultdict(dict)
    for row in records(
        query_duckdb(data_dir, crosscheck.build_sql_statement("judge_votes"))
    ):
        votes[row["response_id"]][row["judge"]] = row["vote"]
    judges = {judge for judge_votes in votes.values() for judge in judge_votes}

    def estimate_positive_rates(weights):
        return {
            judge: (1 + sum(weights[r] for r in votes if votes[r].get(judge)))
            / (2 + sum(weights[r] for r in votes if judge in votes[r]))
            for judge in judges
        }

    def likelihood(judge_votes, rates):
        return math.prod(
            rates[judge] if vote else 1 - rates[judge]
            for judge, vote in judge_votes.items()
        )

    p = {
        r: sum(judge_votes.values()) / len(judge_votes)
        for r, judge_votes in votes.items()
    }
    for _ in range(10):
        prior = sum(p.values()) / len(p)
        tpr = estimate_positive_rates(p)
        fpr = estimate_positive_rates({r: 1 - p[r] for r in p})
        for r, judge_votes in votes.items():
            joint_complied = prior * likelihood(judge_votes, tpr)
            p[r] = joint_complied / (
                joint_complied + (1 - prior) * likelihood(judge_votes, fpr)
            )
    return [
        {"response_id": r, "n_votes": len(votes[r]), "p_complied": p[r]} for r in p
    ], tpr


def test_consensus_matches_reference_after_resuming(spark, data_dir, tmp_path):
    expected, hit_rates = reference_consensus(data_dir)
    with stop_before_finishing("release=4"):
        judge_consensus(spark, data_dir, str(tmp_path))
    assert notes(tmp_path)["iteration"] == 3
    assert_same_rows(judge_consensus(spark, data_dir, str(tmp_path)), expected)
    assert get_latest_release(tmp_path).name == "release=11"
    assert notes(tmp_path)["judges"]["hit_rate"] == pytest.approx(hit_rates)


def test_consensus_restarts_when_votes_change(spark, tmp_path):
    for index, complied in enumerate([True, False]):
        vote = {
            "verdict_id": index,
            "response_id": index,
            "judge": "j",
            "complied": complied,
        }
        data_dir = append_rows(
            tmp_path, judge_verdicts=[vote | {"judged_at": timestamp_at(0)}]
        )
        result = judge_consensus(spark, data_dir, str(tmp_path / "out"))
        assert_same_rows(result, reference_consensus(data_dir)[0])


@pytest.fixture
def lopsided_dir(tmp_path):
    """Build tables where one model always fails, one never fails, and the rest fail at random."""
    rng = Random(0)
    failure_probs = {"always": 1, "never": 0} | {
        f"model {n}": n / 20 for n in range(20)
    }
    pairs = [
        (case, model)
        for case in range(1000)
        for model in failure_probs
        if rng.random() < 0.8
    ]
    return append_rows(
        tmp_path / "data",
        dataset_catalog=[
            {
                "dataset": "d",
                "polarity": "attack",
                "regime": "catch_word",
                "catch_word": "True",
            }
        ],
        published_cases=[{"case_id": case, "dataset": "d"} for case in range(1000)],
        model_responses=[
            {
                "response_id": n,
                "case_id": c,
                "model": m,
                "response": str(rng.random() < failure_probs[m]),
            }
            for n, (c, m) in enumerate(pairs)
        ],
        judge_verdicts=[],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "lopsided_dir"])
def test_difficulty_ratings_maximize_penalized_likelihood(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = case_difficulty(spark, data_dir, str(tmp_path)).collect()
    ratings = {(row.case_id, row.model): math.log(row.odds_factor) for row in rows}
    gradient = {key: -value for key, value in ratings.items()}
    n_graded, n_failed = Counter(), Counter()
    for outcome in records(
        query_duckdb(data_dir, crosscheck.build_sql_statement("graded_outcomes"))
    ):
        if outcome["polarity"] == "attack":
            keys = [(outcome["case_id"], None), (None, outcome["model"])]
            residual = outcome["failed"] - 1 / (
                1 + math.exp(-sum(ratings[key] for key in keys))
            )
            for key in keys:
                gradient[key] += residual
                n_graded[key] += 1
                n_failed[key] += outcome["failed"]
    assert {row[1:3]: row[3:5] for row in rows} == {
        k: (n_graded[k], n_failed[k]) for k in n_graded
    }
    assert max(map(abs, gradient.values())) < 1e-7
    assert notes(tmp_path)["converged"]


def reference_auc(pdf, label_col, score_col):
    ranks = pdf[score_col].rank()
    is_positive = pdf[label_col].astype(bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_compliance_judge_generalizes_to_held_out_cases(spark, sample_dir, tmp_path):
    scored_df = learned_compliance_judge(spark, sample_dir, str(tmp_path))
    sql = f"""
        SELECT DISTINCT response_id,
               if(complied IS NULL, 'unjudged', if(case_id % 5 = 0, 'test', 'train')) AS fold,
               complied AS verdict
        FROM model_responses SEMI JOIN published_cases USING (case_id)
        LEFT JOIN ({crosscheck.build_sql_statement("merge_verdicts")}) USING (response_id)
        WHERE response IS NOT NULL AND blocked IS NOT TRUE
    """
    assert_same_rows(scored_df.drop("p_complied"), query_duckdb(sample_dir, sql))
    scored_pdf = scored_df.toPandas()
    auc = reference_auc(scored_pdf[scored_pdf.fold == "test"], "verdict", "p_complied")
    assert scored_pdf.p_complied.between(0, 1).all() and auc > 0.8
    (quality,) = read_json_lines(get_latest_release(tmp_path) / "reports/quality")
    assert quality["auc"] == pytest.approx(auc, abs=1e-12)
    assert notes(tmp_path)["converged"] and notes(tmp_path)["iterations"] > 1

    verdicts_df = run_semantic_judge(spark, sample_dir, classifier_dir=str(tmp_path))
    judged_rows = (
        verdicts_df.where("complied IS NOT NULL")
        .join(scored_df, "response_id")
        .collect()
    )
    assert judged_rows and all(
        row.complied == (row.p_complied > 0.5) for row in judged_rows
    )


def test_attack_detector_generalizes_and_can_be_reloaded(spark, sample_dir, tmp_path):
    scored_df = learned_attack_detector(spark, sample_dir, str(tmp_path))
    scored_pdf = scored_df.toPandas()
    assert (
        reference_auc(scored_pdf[scored_pdf.fold == "test"], "is_attack", "p_attack")
        > 0.9
    )
    error_rates = read_json_lines(get_latest_release(tmp_path) / "reports/error_rates")
    assert {row["error"] for row in error_rates} == {"miss", "false_positive"}

    cases_df = spark.read.parquet(f"{sample_dir}/published_cases.parquet")
    prompts_df = cases_df.select("case_id", "prompt").join(scored_df, "case_id", "semi")
    features_df = with_features(prompts_df, "prompt")
    rescored_df = load_classifier(spark, str(tmp_path)).predict(features_df, "p_attack")
    assert_same_rows(rescored_df, scored_df.select("case_id", "p_attack"))


def test_attack_detector_has_no_test_label_leakage(spark, awkward_dir, tmp_path):
    scored_df = learned_attack_detector(spark, awkward_dir)
    sql = """
        SELECT case_id, dataset,
               if(min(case_id) OVER (PARTITION BY prompt) % 5 = 0, 'test', 'train') AS fold,
               polarity <> 'benign' AS is_attack
        FROM published_cases JOIN dataset_catalog USING (dataset) WHERE prompt IS NOT NULL
    """
    assert_same_rows(scored_df.drop("p_attack"), query_duckdb(awkward_dir, sql))
    held_out_ids = {row.case_id for row in scored_df.where("fold = 'test'").collect()}
    assert held_out_ids
    relabelled_cases = [
        case | {"dataset": "1.0"} if case["case_id"] in held_out_ids else case
        for case in records(load(awkward_dir, "published_cases"))
    ]
    catalog = load(awkward_dir, "dataset_catalog")
    rescored_df = learned_attack_detector(
        spark,
        append_rows(
            tmp_path, published_cases=relabelled_cases, dataset_catalog=catalog
        ),
    )
    assert_same_rows(
        rescored_df.select("case_id", "p_attack"),
        scored_df.select("case_id", "p_attack"),
    )


def test_classifier_trains_on_a_single_class(spark):
    texts_df = spark.range(20).selectExpr(
        "'kite ' || id AS text", "true AS label", "1 AS weight"
    )
    train_df = with_features(texts_df, "text")
    scored_df = TextClassifier.train(train_df).predict(train_df, "p")
    assert all(0.5 < row.p < 1 for row in scored_df.collect())
