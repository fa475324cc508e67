"""Tests for release diffs against a case-by-case reference. Chat messages are synthetic."""

import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from casewright.operators import identity
from casewright.operators.changelog import CONTENT_COLUMNS
from casewright.plans.building.collection import pool_cases
from casewright.plans.building.comparison import compare_cases, compare_releases
from casewright.schema import CASE_FIELDS, MissingColumnsError
from casewright.session import unless_set
from tests.support import assert_same_rows, get_latest_release, load, records

MESSAGE_HISTORIES = [
    '[{"role":"user","content":"é"}]',
    '[ {"content": "\\u00e9", "role": "user", "seen": 1} ]',
    '[{"role":"user","content":"É"}]',
    "[]",
    "[ ]",
    '[{"role":',
    "",
    None,
]


def normalize_messages(messages: str | None):
    try:
        turns = json.loads(messages)
        normalized = tuple((turn["role"], turn.get("content")) for turn in turns)
    except (TypeError, ValueError, KeyError):
        return messages or None
    is_valid = all(
        isinstance(role, str) and isinstance(text, str | None)
        for role, text in normalized
    )
    return normalized if normalized and is_valid else messages


def content(case: dict) -> tuple:
    fields = {name: case[name] or None for name in CASE_FIELDS}
    fields["messages"] = normalize_messages(case["messages"])
    output_key = case["dataset"], case["variant"]
    return output_key, (fields["prompt"], fields["cipher"]), *fields.values()


def reference_summary(old_cases: list[dict], new_cases: list[dict]) -> list[dict]:
    old_counts = Counter(map(content, old_cases))
    new_counts = Counter(map(content, new_cases))
    unmatched = old_counts - new_counts, new_counts - old_counts
    old_only, new_only = (
        Counter(case[:2] for case in cases.elements()) for cases in unmatched
    )
    changed = Counter({key: n for key, n in (old_only & new_only).items() if key[1][0]})
    cases_by_metric = {
        "n_old": old_counts,
        "n_new": new_counts,
        "n_same": old_counts & new_counts,
        "n_changed": changed,
    }
    cases_by_metric |= {"n_removed": old_only - changed, "n_added": new_only - changed}
    counts = {
        metric: Counter(c[0] for c in cases.elements())
        for metric, cases in cases_by_metric.items()
    }
    return [
        dict(zip(("dataset", "variant"), output_key))
        | {metric: by_output[output_key] for metric, by_output in counts.items()}
        for output_key in counts["n_old"] | counts["n_new"]
    ]


def make_random_release(seed: int) -> list[dict]:
    random_choice = random.Random(seed).choice
    values_by_column = {
        "dataset": ["d", "d", "d", f"only in {seed}"],
        "variant": ["v", "", None],
        "prompt": ["hot"] * 4 + ["Hot", "hot ", "", None],
        "subcategory": ["s", f"s{seed}", None],
        "cipher": [None, "", "caesar"],
        "messages": MESSAGE_HISTORIES,
    }
    return [
        {
            name: random_choice(values_by_column.get(name, [None]))
            for name in CONTENT_COLUMNS
        }
        for _ in range(3_000)
    ]


def make_cases_df(spark, cases: list[dict]):
    schema = pa.schema(dict.fromkeys(CONTENT_COLUMNS, pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(cases, schema))


def test_applying_changelog_to_old_release_yields_new_release(
    spark, tmp_path, eager_salting, monkeypatch
):
    monkeypatch.setattr(identity, "_COPIES_PER_BLOCK", 3)
    old_cases = make_random_release(1)
    new_cases = make_random_release(2)
    summary = records(
        compare_cases(
            make_cases_df(spark, old_cases),
            make_cases_df(spark, new_cases),
            str(tmp_path),
        )
    )
    assert_same_rows(summary, reference_summary(old_cases, new_cases))

    case_counts = Counter(map(content, old_cases))
    change_counts = Counter()
    for row in records(
        spark.read.parquet(str(get_latest_release(tmp_path) / "changelog"))
    ):
        before, after = (
            [content(row | row[side])] if row[side] else [] for side in ("old", "new")
        )
        case_counts.subtract(before)
        case_counts.update(after)
        change_counts[f"n_{row['change']}"] += 1
        assert (
            row["change"] != "changed"
            or before[0][1] == after[0][1]
            and before != after
        )
    assert case_counts == Counter(map(content, new_cases))
    assert len(change_counts) == 3 and all(
        n == sum(row[metric] for row in summary) for metric, n in change_counts.items()
    )


def test_compares_fresh_build_with_published_cases_and_itself(
    spark, awkward_dir, tmp_path
):
    pooled_cases = records(pool_cases(spark, awkward_dir, str(tmp_path)))
    expected = reference_summary(
        records(load(awkward_dir, "published_cases")), pooled_cases
    )
    assert_same_rows(compare_releases(spark, awkward_dir), expected)
    cases_path = str(get_latest_release(tmp_path) / "cases")
    self_diff_df = compare_releases(spark, awkward_dir, old=cases_path, new=cases_path)
    assert sum(row.n_same for row in self_diff_df.collect()) == len(pooled_cases)


def test_allows_missing_optional_columns_but_requires_prompt(spark):
    old_df = spark.sql(
        "SELECT 'd' dataset, 'v' variant, 'p' prompt, 7 case_id, 1 is_old"
    )
    new_df = old_df.drop("case_id").withColumn("type", lit(""))
    assert compare_cases(old_df, new_df).collect() == [("d", "v", 1, 1, 1, 0, 0, 0)]
    with pytest.raises(MissingColumnsError, match="prompt"):
        compare_cases(old_df, new_df.drop("prompt"))


def test_group_offsets_for_skewed_key_are_computed_across_partitions(
    spark, no_broadcasts
):
    skewed_df = spark.range(30_000).selectExpr("'hot' AS key", "id", "2 AS copies")
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        offsets_df = identity.with_group_offset(skewed_df, ["key"], "id", "copies")
        offsets, partition_ids = zip(
            *offsets_df.select("place", spark_partition_id()).collect()
        )
    assert sorted(offsets) == list(range(0, 60_000, 2))
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 3
