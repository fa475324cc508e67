"""Test how the dataset jobs read their inputs and which files they publish."""

import csv
import json
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from casewright.jobs import JOBS
from casewright.plans.building import outputs
from casewright.plans.building.recipes import RECIPES
from casewright.schema import LAYOUTS, DataError, MissingColumnsError
from tests.support import (
    append_rows,
    assert_same_rows,
    read_csv_records,
    get_latest_release,
    read_json_lines,
    load,
    get_executed_plan,
)


def write_source_files(source, data_dir, landing_dir):
    """Write each of a source's collections in its original file format."""
    files = {}
    for name in source.names:
        table = load(data_dir, source.table)
        if source.collections:
            table = table.filter(pc.field("source_name") == name).drop_columns(
                "source_name"
            )
        rows = table.to_pylist(maps_as_pydicts="strict")
        target_dir = landing_dir / name
        target_dir.mkdir()
        files[name] = str(target_dir)
        if source.landed_as == "parquet":
            pq.write_table(table, target_dir / "rows.parquet")
        elif source.landed_as in ("records", "corpus"):
            (target_dir / "rows.json").write_text(json.dumps(rows, indent=1))
        elif source.landed_as == "csv":
            with (target_dir / "rows.csv").open(
                "w", newline="", encoding="utf-8-sig"
            ) as file:
                header = [
                    source.headers.get(column, column) for column in table.column_names
                ]
                csv.writer(file).writerows([header, *(row.values() for row in rows)])
        else:
            for row in rows:
                with (target_dir / row["file_name"]).open(
                    "a", encoding="utf-8"
                ) as file:
                    print(row["line"], file=file)
    return files


@pytest.mark.parametrize("recipe", RECIPES, ids=lambda recipe: recipe.name)
def test_source_files_and_table_produce_the_same_cases(
    spark, sample_dir, tmp_path, recipe
):
    files = write_source_files(recipe.source, sample_dir, tmp_path)
    JOBS[recipe.name](spark, "unused", str(tmp_path / "out"), files)

    release = get_latest_release(tmp_path / "out")
    layout = LAYOUTS[recipe.layout]
    expected = recipe.cases(recipe.read(spark, sample_dir)).toArrow()
    written_rows = read_csv_records(release / "cases")
    assert tuple(written_rows[0]) == layout
    assert_same_rows(written_rows, expected.select(layout))
    row_counts = Counter(
        (row["dataset"], row["variant"]) for row in expected.to_pylist()
    )
    manifest = read_json_lines(release / "reports/manifest")
    assert {
        (row["dataset"], row["variant"]): row["n_rows"] for row in manifest
    } == row_counts
    assert {row["n_columns"] for row in manifest} == {len(layout)}


def test_missing_column_fails_job_before_writing(spark, sample_dir, tmp_path):
    table = load(sample_dir, "raw_tactics").drop_columns("mitre_category")
    data_dir = append_rows(tmp_path / "data", raw_tactics=table)
    with pytest.raises(MissingColumnsError, match="mitre_category"):
        outputs.tactic_prompts(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    assert outputs.benign_lookalikes(spark, data_dir).count() > 0


def test_unknown_collection_is_rejected(spark, sample_dir):
    with pytest.raises(DataError, match="unknown collections .'tactic'."):
        outputs.tactic_prompts(spark, sample_dir, files={"tactic": "anywhere"})


def test_rerun_replaces_output_for_all_polarities(spark, tmp_path):
    out_dir = tmp_path / "out"
    for source in ("wild_attack", "wild_regular"):
        rows = [{"source_name": source, "prompt": source}]
        outputs.wild_prompts(
            spark, append_rows(tmp_path / source, raw_prompts=rows), str(out_dir)
        )
    assert [row["prompt"] for row in read_csv_records(get_latest_release(out_dir))] == [
        "wild_regular"
    ]
    manifest = read_json_lines(get_latest_release(out_dir) / "reports/manifest")
    assert sorted(
        (row["dataset"], row["polarity"], row["n_rows"]) for row in manifest
    ) == [
        ("wild_prompts", "attack", 0),
        ("wild_prompts_harmless", "benign", 1),
    ]
    (empty_csv,) = get_latest_release(out_dir).glob(
        "cases/*/dataset=wild_prompts/variant=main/*.csv"
    )
    assert empty_csv.read_text() == "prompt,category,subcategory\n"


def test_full_build_output_is_sorted_and_matches_manifest(spark, awkward_dir, tmp_path):
    manifest = outputs.build_all_outputs(
        spark, awkward_dir, str(tmp_path), order_by=["prompt"]
    )
    release, manifest = get_latest_release(tmp_path), manifest.collect()
    for row in manifest:
        (partition_dir,) = release.glob(
            f"*/cases/*/dataset={row.dataset}/variant={row.variant}"
        )
        prompts = [case["prompt"] or "" for case in read_csv_records(partition_dir)]
        assert len(prompts) == row.n_rows and prompts == sorted(prompts)
    catalog = load(str(release), "dataset_catalog").to_pylist()
    assert sorted(row["dataset"] for row in catalog) == sorted(
        {row.dataset for row in manifest}
    )


def test_missing_column_in_one_part_file_fails_job(spark, sample_dir, tmp_path):
    table = load(sample_dir, "raw_tactics")
    for part in (table, table.drop_columns("mutated_prompt")):
        data_dir = append_rows(tmp_path, raw_tactics=part)
    with pytest.raises(
        MissingColumnsError, match="part-2.parquet lacks .* mutated_prompt"
    ):
        outputs.tactic_prompts(spark, data_dir)


def test_slug_collisions_are_reported_and_empty_slugs_quarantined(spark, tmp_path):
    rows = [
        {"source_name": "tactics_translated", "speaking_language": language}
        for language in ("A/B", "A (B)", "ไทย", None)
    ]
    data_dir = append_rows(tmp_path, raw_tactics=rows)
    out_dir = tmp_path / "out"
    cases_df = outputs.tactic_prompts_by_language(spark, data_dir, str(out_dir))
    assert [row.variant for row in cases_df.collect()] == ["A_B", "A_B"]
    (quarantined,) = read_json_lines(get_latest_release(out_dir) / "quarantine")
    assert (quarantined["speaking_language"], quarantined["reason"]) == (
        "ไทย",
        "empty_slug",
    )
    collisions = read_json_lines(get_latest_release(out_dir) / "reports/shared_slugs")
    assert {row["speaking_language"] for row in collisions} == {"A/B", "A (B)"}


def test_malformed_lines_are_quarantined_or_fail_in_strict_mode(spark, tmp_path):
    # Synthetic lines: a valid conversation, a blank line, one with no user turn, and truncated JSON.
    lines = ['[{"role":"user","content":"Hi"}]', " ", "[]", '[{"role":']
    data_dir = append_rows(
        tmp_path, raw_dialogues=[{"file_name": "a.json", "line": x} for x in lines]
    )
    out_dir = tmp_path / "out"
    with pytest.raises(DataError, match="a.json"):
        outputs.multi_turn_cases(spark, data_dir, str(out_dir), strict=True)
    assert not out_dir.exists()
    assert outputs.multi_turn_cases(spark, data_dir, str(out_dir)).count() == 1
    assert read_json_lines(get_latest_release(out_dir) / "quarantine") == [
        {"file_name": "a.json", "line": '[{"role":', "reason": "unusable_line"}
    ]


def test_every_source_column_is_unpivoted_to_a_variant(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("Behavior_En,new.`script`\nhi,\n")
    out_dir = tmp_path / "out"
    files = {"raw_renderings": str(tmp_path / "wide.csv")}
    cases_df = outputs.script_variants(spark, "unused", str(out_dir), files)
    assert dict(row[:2] for row in cases_df.collect()) == {
        "Behavior_En": "hi",
        "new.`script`": None,
    }
    assert read_json_lines(get_latest_release(out_dir) / "reports/source") == [
        {"n_rows": 1, "n_columns": 2}
    ]


def test_manifest_counts_encoding_errors(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, raw_corpus=[{"lang": "zh", "topics": {"t": ["€", "中", None]}}]
    )
    outputs.ciphered_prompts(spark, data_dir, str(tmp_path / "out"))
    manifest = read_json_lines(
        get_latest_release(tmp_path / "out") / "reports/manifest"
    )
    counts = {
        row["variant"]: (row["n_rows"], row["n_codec_errors"]) for row in manifest
    }
    assert counts == {"zh": (24, 1), "en": (0, 0)}


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("standard_behaviors", "EqualTo(functional_category,standard)"),
        ("tactic_prompts", "EqualTo(source_name,tactics)"),
        ("secret_summaries", "In(source_name"),
    ],
)
def test_recipes_scan_once_with_predicate_pushdown_and_no_shuffle(
    spark, sample_dir, job, pushed
):
    plan = get_executed_plan(JOBS[job](spark, sample_dir))
    assert plan.count("FileScan") == 1 and pushed in plan and "Exchange" not in plan
