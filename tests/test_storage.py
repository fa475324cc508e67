"""Tests for releases, keyed stores, scratch directories and log tables."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from casewright.schema import DataError
from casewright.sources import stores
from casewright.sources.folders import ScratchDir
from casewright.sources.key_ranges import compute_covering_intervals
from casewright.sources.logs import LogTable
from casewright.sources.releases import ReleaseManager
from casewright.sources.stores import KeyedStore
from tests.support import get_executed_plan, count_scanned_rows


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_only_committed_release_becomes_current(spark, tmp_path):
    releases = ReleaseManager(spark, str(tmp_path / "odd [name] {x}"))
    with pytest.raises(DataError):
        releases.require_current()
    with releases.publish(label="first") as release:
        release.write_table("rows", spark.range(1))
    with pytest.raises(InterruptedError), releases.publish(label="stopped") as release:
        release.write_table("rows", spark.range(2))
        raise InterruptedError
    assert releases.current_table("rows", {"id": "bigint"}).count() == 1

    with releases.publish(label="rerun") as release:
        release.write_table("rows", spark.range(4))
    assert [committed.notes["label"] for committed in releases.finished()] == [
        "rerun",
        "first",
    ]
    assert releases.current_table("rows", {"id": "bigint"}).count() == 4
    assert releases.appended_table("rows", {"id": "bigint"}).count() == 5
    assert [to_local_path(path).name for path in releases.obsolete()] == [
        "release=1",
        "release=2",
    ]


def test_appended_releases_never_become_obsolete(spark, tmp_path):
    releases = ReleaseManager(spark, str(tmp_path))
    for _ in range(2):
        with releases.publish(appended=True):
            pass
    assert releases.obsolete() == []


def test_upserts_add_layers_and_compact_only_small_layers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "_MAX_LAYERS", 3)
    store = KeyedStore(spark, str(tmp_path), {"id": "bigint", "value": "int"}, ["id"])
    upserts = [
        (0, 50_000, "false"),
        (0, 9, "id < 3"),
        (2, 5, "false"),
        (49_999, 50_002, "false"),
    ]
    expected = {}
    for value, (start, end, delete_condition) in enumerate(upserts):
        updates_df = spark.range(start, end, numPartitions=1).withColumn(
            "value", lit(value)
        )
        with store.publish() as release:
            store.upsert(release, updates_df, deleted=delete_condition)
        expected |= dict.fromkeys(range(start, end), value)
    assert release.notes["folders"] == {"layer=1": 1, "layer=4": 4}
    assert sorted(store.read().collect()) == sorted(expected.items())[2:]
    assert store.releases.obsolete() == [store.releases.path_of(n) for n in (2, 3)]


@pytest.fixture
def many_files(spark, tmp_path, monkeypatch) -> KeyedStore:
    """Build a store of the even ids below 200,000 in 100 files, plus a layer with two updates and one delete."""
    monkeypatch.setattr(stores, "_ROWS_PER_FILE", 1_000)
    store = KeyedStore(
        spark, str(tmp_path / "a [b] %"), {"id": "bigint", "value": "int"}, ["id"]
    )
    shuffled_df = spark.range(100_000).selectExpr(
        "id * 7919 % 100000 * 2 AS id", "0 AS value"
    )
    updates_df = spark.sql("SELECT explode(array(0L, 4L, 199998L)) AS id, 1 AS value")
    for df, delete_condition in ((shuffled_df, "false"), (updates_df, "id = 4")):
        with store.publish() as release:
            store.upsert(release, df, deleted=delete_condition)
    return store


def test_lookup_prunes_files_by_key_range(spark, many_files):
    assert len(many_files.read().inputFiles()) > 100
    keys_df = spark.sql(
        "SELECT explode(array(NULL, -1L, 0, 4, 1998, 1999, 2000, 200000)) AS id"
    )
    pruned_df = many_files.read_near(keys_df)
    assert sorted(pruned_df.collect()) == [(0, 1), (1998, 0), (2000, 0)]
    assert len(
        pruned_df.inputFiles()
    ) == 3 and "PushedFilters: [In(id" in get_executed_plan(pruned_df)

    pruned_df = many_files.read_near(spark.range(190_000, 300_000))
    assert dict(pruned_df.collect()) == dict.fromkeys(range(190_000, 200_000, 2), 0) | {
        199_998: 1
    }
    assert len(pruned_df.inputFiles()) == 6
    assert many_files.read_near(keys_df.filter("id IS NULL")).collect() == []


@pytest.mark.parametrize("rows_per_file", [1_000_000, 50_000])
def test_sparse_lookup_scans_one_parquet_page_per_key(
    spark, tmp_path, monkeypatch, rows_per_file
):
    monkeypatch.setattr(stores, "_ROWS_PER_FILE", rows_per_file)
    store = KeyedStore(spark, str(tmp_path), {"id": "bigint", "value": "int"}, ["id"])
    with store.publish() as release:
        store.upsert(
            release, spark.range(0, 1_000_000, 1, 1).withColumn("value", lit(7))
        )
    assert len(store.read().inputFiles()) == 1_000_000 // rows_per_file
    lookup_ids = list(range(123, 1_000_000, 50_000))
    keys_df = spark.range(1).select(
        explode(lit([-(2**63), *lookup_ids * 2, 2**63 - 1])).alias("id")
    )
    pruned_df = store.read_near(keys_df)
    assert sorted(pruned_df.collect()) == [(key, 7) for key in lookup_ids]
    assert len(lookup_ids) <= count_scanned_rows(pruned_df) <= 45_000


@given(st.sets(st.integers(-(2**63), 2**63 - 1)).map(sorted), st.integers(1, 6))
def test_intervals_cover_all_values_and_skip_widest_gaps(values, limit):
    intervals = compute_covering_intervals(values, limit)
    assert len(intervals) == min(limit, len(values))
    assert all(
        sum(low <= value <= high for low, high in intervals) == 1 for value in values
    )
    gaps = sorted((b - a for a, b in zip(values, values[1:])), reverse=True)
    assert sum(high - low for low, high in intervals) == sum(gaps[limit - 1 :])


def test_scratch_dir_is_under_checkpoint_dir_and_cleanup_keeps_siblings(spark):
    sibling = ScratchDir(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with ScratchDir(spark) as scratch:
        assert scratch.hold(spark.range(3)).count() == 3
        assert to_local_path(scratch.path).parent == to_local_path(checkpoint_dir)
    assert not scratch.exists() and sibling.exists()


def test_log_append_ignores_uncommitted_files_from_killed_write(spark, tmp_path):
    existing_df = spark.sql(
        "SELECT 7L AS id, 'old' AS text, current_timestamp() AS received_at"
    )
    existing_df.write.parquet(str(tmp_path / "_temporary/0/task_0_m_0"))
    log = LogTable(existing_df, "id", str(tmp_path))
    log.append(spark.sql("SELECT 'new' AS text"))
    assert log.added().select("id", "text").collect() == [(8, "new")]
