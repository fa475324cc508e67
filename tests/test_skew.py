"""Test query plans for skewed tables too large to broadcast, with a third of rows on one key."""

import json

import pytest
from pyspark.sql.functions import col, expr, lit, repeat, spark_partition_id, when
from casewright.operators import identity, joins
from casewright.operators.grouping import top_per_group
from casewright.operators.scoring import Outcomes
from casewright.operators.sizing import (
    fits_broadcast,
    estimate_source_bytes,
    repartition_for_parallelism,
)
from casewright.operators.worklists import find_unjudged_attempts, with_judge_context
from casewright.plans.building.collection import union_recipe_cases
from casewright.plans.building.recipes import RECIPES, CipheredPrompts
from casewright.session import unless_set
from casewright.sources.tables import read_evaluation, read_table
from casewright.streaming.repeats import deduplicate_within_batches
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    count_shuffles_with_column,
)


@pytest.fixture
def skewed(spark):
    return spark.range(0, 900_000, 1, 32).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key"
    )


def test_hot_key_is_distributed_across_join_partitions(spark, skewed, no_broadcasts):
    assert list(joins.estimate_hot_keys(skewed, "key")) == [7]
    joined_df = joins.join_dimension(
        skewed, spark.range(900_000).selectExpr("id AS key"), "key"
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(expr("count_if(key = 7)")).collect()
    )
    assert sum(n for _, n in partition_counts) == 300_001
    assert max(n for _, n in partition_counts) < 150_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, eager_salting, how):
    fact_df = spark.range(0, 300, 1, 6).selectExpr("id", "nullif(id % 4, 3) AS key")
    dimension_df = spark.range(1, 9).selectExpr("id AS key", "-id AS value")
    salted_df = joins.join_dimension(fact_df, dimension_df, "key", how)
    assert "_salt" in get_executed_plan(salted_df)
    assert_same_rows(salted_df, fact_df.join(dimension_df, "key", how))


def test_broadcast_check_uses_size_after_filter_and_projection(
    spark, sample_dir, no_broadcasts
):
    cases_df = read_table(spark, sample_dir, "published_cases")
    filtered_ids_df = cases_df.filter("dataset = 'secret_summaries'").select("case_id")
    assert not fits_broadcast(filtered_ids_df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert fits_broadcast(filtered_ids_df) and not fits_broadcast(cases_df)


def test_response_text_is_shuffled_at_most_once(spark, sample_dir, eager_salting):
    evaluation = read_evaluation(spark, sample_dir)
    outcomes_df = Outcomes(evaluation).all()
    unjudged_df = find_unjudged_attempts(evaluation)
    assert [
        count_shuffles_with_column(outcomes_df, name)
        for name in ("response", "prompt", "_text")
    ] == [0, 0, 1]
    assert [
        count_shuffles_with_column(unjudged_df, name) for name in ("response", "_text")
    ] == [0, 0]


def measure_shuffle_bytes(df):
    """Run the query and return the total data size of its shuffles, in bytes."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total_bytes = 0
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return total_bytes


def test_unused_response_text_is_not_shuffled(spark, sample_dir, no_broadcasts):
    evaluation = read_evaluation(spark, sample_dir)
    judged_cases = (
        evaluation.cases.filter("dataset = 'wild_prompts'").select("case_id").collect()
    )
    is_padded = col("case_id").isin([case_id for (case_id,) in judged_cases])
    padded_response = when(is_padded, repeat(lit("x"), 100_000)).otherwise(
        col("response")
    )
    responses_df = evaluation.responses.withColumn("response", padded_response)
    padding_bytes = 100_000 * responses_df.filter(is_padded).count()
    unpadded_df = (
        responses_df.filter(~is_padded).select("response_id", "case_id").limit(10)
    )
    assert (
        measure_shuffle_bytes(
            Outcomes(evaluation._replace(responses=responses_df)).all()
        )
        < padding_bytes / 2
    )
    assert (
        measure_shuffle_bytes(
            with_judge_context(unpadded_df, evaluation.cases, responses_df)
        )
        < 100_000
    )


def test_number_of_salted_hot_keys_is_not_capped(spark, eager_salting, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_width", lambda df: 200)
    fact_df = spark.range(3_600).selectExpr("if(id < 3000, id % 300, id) AS key")
    assert joins.estimate_hot_keys(fact_df, "key") == dict.fromkeys(range(300), 2)


def test_large_corpus_file_is_repartitioned_for_encoding(spark, tmp_path):
    (tmp_path / "all.json").write_text(
        json.dumps({"en": {"kites": ["a kite"] * 30_000}})
    )
    recipe = CipheredPrompts()
    with unless_set(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        cases_df = recipe.cases(
            recipe.read(spark, "unused", {"raw_corpus": str(tmp_path)})
        )
        assert "RoundRobinPartitioning(30)" in get_executed_plan(cases_df)
        partition_counts = [
            n for _, n in cases_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_counts) == 7 * 30_000
        and max(partition_counts) <= 2 * sum(partition_counts) / 30
    )
    assert get_executed_plan(cases_df).count("Exchange") == 1


def test_source_size_estimate_counts_each_file_once(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("a kite " * 50_000)
    a_df, a_copy_df, b_df = (
        spark.read.text(str(tmp_path / name), wholetext=True) for name in "aab"
    )
    assert estimate_source_bytes(a_df.union(a_copy_df).join(a_df, "value")) == 350_000
    assert estimate_source_bytes(a_df.union(b_df)) == 700_000
    with unless_set(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert "RoundRobinPartitioning(350)" in get_executed_plan(
            repartition_for_parallelism(a_df.union(a_df))
        )


def test_case_id_assignment_scans_once_per_recipe(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(identity, "_COPIES_PER_BLOCK", 1)
    cases_df = union_recipe_cases(RECIPES, spark, sample_dir)
    cases_df.collect()
    final_plan = get_executed_plan(cases_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == len(RECIPES)


def test_chunked_cross_join_preserves_all_distinct_values(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MEMBERS_PER_PAGE", 4)
    models_df = spark.range(50).selectExpr("string(id % 25) AS model")
    joined_df = joins.cross_join_distinct(spark.range(3), models_df)
    assert_same_rows(
        joined_df, [{"id": n, "model": str(m)} for n in range(3) for m in range(25)]
    )


def test_batch_deduplication_reduces_duplicates_without_a_shuffle(skewed):
    deduplicated_df = deduplicate_within_batches(skewed, "key")
    assert "Exchange" not in get_executed_plan(deduplicated_df)
    n_keys, n_hot_key_rows = deduplicated_df.selectExpr(
        "count(DISTINCT key)", "count_if(key = 7)"
    ).first()
    assert n_keys == 600_000 and n_hot_key_rows < 200


def test_top_per_group_applies_limit_before_the_shuffle(skewed):
    plan = get_executed_plan(top_per_group(skewed, ["key"], "id", 3))
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")
