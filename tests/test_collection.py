"""Tests for case pooling, ID assignment, the case store and file export."""

import pytest
from pyspark.sql.functions import spark_partition_id

from casewright.operators import identity
from casewright.plans.building import collection
from casewright.plans.building.recipes import RECIPES
from casewright.schema import DataError
from tests.support import (
    append_rows,
    assert_same_rows,
    get_latest_release,
    read_json_lines,
    load,
    records,
    stop_before_finishing,
)


def test_pool_contains_all_cases_with_unique_ids(spark, data_dir):
    pooled_cases = collection.pool_cases(spark, data_dir).toArrow()
    actual = pooled_cases.drop_columns("case_id")
    expected = [
        {name: case.get(name) for name in actual.column_names}
        for recipe in RECIPES
        for case in records(recipe.cases(recipe.read(spark, data_dir)))
    ]
    assert_same_rows(actual, expected)
    assert len(set(pooled_cases["case_id"].to_pylist()) - {None}) == len(expected)


def test_ids_are_stable_across_appends_reordering_and_file_splits(
    spark, awkward_dir, tmp_path
):
    for table in {recipe.source.table for recipe in RECIPES}:
        rows = load(awkward_dir, table)
        append_rows(tmp_path, **{table: rows[::-1]})
        append_rows(tmp_path, **{table: rows[::2]})
    before = collection.pool_cases(spark, awkward_dir).collect()
    after = collection.pool_cases(spark, str(tmp_path)).collect()
    assert set(before) < set(after)


def test_published_case_ids_are_stable_when_sources_grow(spark, awkward_dir, tmp_path):
    append_rows(tmp_path, published_cases=[{"case_id": 99}])
    releases = []
    for offset in (0, 1):
        for table in {recipe.source.table for recipe in RECIPES}:
            append_rows(tmp_path, **{table: load(awkward_dir, table)[offset::2]})
        published_df = collection.publish_cases(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        releases.append(published_df.collect())
    first_release, second_release = releases
    assert set(first_release) < set(second_release)
    assert sorted(case.case_id for case in second_release) == list(
        range(100, 100 + len(second_release))
    )
    expected_df = collection.union_recipe_cases(RECIPES, spark, awkward_dir)
    assert_same_rows(published_df.drop("case_id"), expected_df.drop("case_id"))


def test_skewed_duplicates_are_numbered_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(identity, "_COPIES_PER_BLOCK", 10)
    cases_df = spark.range(1005).selectExpr("if(id < 10, 'rare', 'common') AS prompt")
    rows = (
        identity.with_case_id(cases_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    hot_key_rows = [row for row in rows if row.prompt == "common"]
    assert len(rows) == 1005
    assert sorted(int(row.case_id.split("-")[1]) for row in hot_key_rows) == list(
        range(1, 996)
    )
    assert len({row.task for row in hot_key_rows}) > 4


def test_duplicate_id_raises_error(spark):
    with pytest.raises(DataError, match="case_id 0 comes 2 times"):
        identity.require_unique(
            spark.range(3).selectExpr("id % 2 AS case_id"), "case_id"
        )


def test_refresh_recovers_from_interruption_and_preserves_unchanged_files(
    spark, awkward_dir, tmp_path
):
    out_dir = str(tmp_path)
    store = collection.open_case_store(spark, out_dir)
    with stop_before_finishing("release=2"):
        collection.refresh_case_store(spark, awkward_dir, out_dir)
    assert store.read().count() == load(awkward_dir, "published_cases").num_rows
    unchanged_files = {
        file for file in store.read().inputFiles() if "_by_language" not in file
    }

    first_summary = records(collection.refresh_case_store(spark, awkward_dir, out_dir))
    first_snapshot = records(store.read())
    assert {row["status"] for row in first_summary} == {"kept", "replaced", "added"}
    assert_same_rows(
        collection.refresh_case_store(spark, awkward_dir, out_dir), first_summary
    )
    assert_same_rows(store.read(), first_snapshot)
    assert unchanged_files <= set(store.read().inputFiles())


def test_export_reports_excluded_cases(spark, awkward_dir, tmp_path):
    collection.export_case_files(spark, awkward_dir, str(tmp_path))
    excluded_counts = read_json_lines(get_latest_release(tmp_path) / "reports/left_out")
    assert excluded_counts == [{"dataset": "unlisted", "n_cases": 40}]
