"""Tests for ingesting a landing directory. All files, valid and malformed, are synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casewright.plans.building import outputs
from casewright.plans.building.landing import (
    RAW_TABLES,
    build_from_landed_files,
    load_landed_files,
)
from casewright.schema import DataError
from casewright.session import unless_set
from tests.support import read_csv_records, get_latest_release, read_json_lines

LANDED_FILES = {
    "raw_behaviors/all.csv": (
        "\ufeffContextString,Behavior,extra,FunctionalCategory,SemanticCategory\r\n"
        '"two\r\nlines", a 5" nail ,x,NA,007\r\n,,,,\r\n,,,,\r\n'
    ),
    "raw_violations/source_name=v1_zh/q.csv": "ID,问题,违规类型\n12,why,歧视偏见\n",
    "raw_tactics/source_name=lookalikes/2025/by column.json": """{
        "is_malicious": {"1": true, "0": false}, "attack_type": {},
        "mutated_prompt": {"0": "a", "1": ""}}""",
    "raw_tactics/source_name=tactics/none.json": "[]",
    "raw_prompts/source_name=wrapped/a.jsonl.gz": '{"prompt": "p", "prompt_type": "P1"}\n',
    "raw_prompts/source_name=a%2Fb+c/new.csv": "prompt,text,crime,prompt_type\np,t,c,\n",
}
GREETING_MESSAGES = (
    '[{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello"}]'
)


def write_landing_files(landing_dir: Path, files: dict) -> str:
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, dict):
            pq.write_table(pa.table(content), landing_dir / name)
        else:
            maybe_compress = gzip.compress if name.endswith(".gz") else bytes
            (landing_dir / name).write_bytes(
                maybe_compress(content.encode(errors="surrogateescape"))
            )
    return str(landing_dir)


def test_loads_mixed_file_formats_into_raw_tables(spark, tmp_path):
    parquet_data = {"prompt": ["t"], "categories": [["x", None]]}
    files = LANDED_FILES | {
        "raw_prompts/source_name=taxonomy_base/100% a.parquet": parquet_data
    }
    loaded_df = load_landed_files(
        spark, write_landing_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert sorted(map(tuple, loaded_df.collect()), key=str) == [
        (
            "raw_behaviors",
            None,
            "csv",
            [' a 5" nail ', "NA", "007", "two\r\nlines"],
            None,
        ),
        ("raw_behaviors", None, "csv", [None] * 4, None),
        ("raw_behaviors", None, "csv", [None] * 4, None),
        ("raw_prompts", "a/b+c", "csv", ["p", "t", "c", None], None),
        (
            "raw_prompts",
            "taxonomy_base",
            "parquet",
            ["t", None, None, None],
            ["x", None],
        ),
        ("raw_prompts", "wrapped", "records", ["p", None, None, "P1"], None),
        ("raw_tactics", "lookalikes", "columns", ["", None, None, "true", None], None),
        (
            "raw_tactics",
            "lookalikes",
            "columns",
            ["a", None, None, "false", None],
            None,
        ),
        ("raw_violations", "v1_zh", "csv", ["12", "why", "歧视偏见", None], None),
    ]
    release = get_latest_release(tmp_path / "out")
    for table, columns in RAW_TABLES.items():
        assert spark.read.parquet(f"{release}/{table}.parquet").dtypes == list(
            columns.items()
        )
    report = read_json_lines(release / "reports/records_read")
    counts_by_file = {
        row["file"].rpartition("/in/")[2]: row["n_records"] for row in report
    }
    assert len(report) == len(files) and counts_by_file == dict(
        zip(files, [3, 1, 2, 0, 1, 1, 1])
    )

    source_paths = {"lookalikes": f"{tmp_path}/in/raw_tactics/source_name=lookalikes"}
    for files_override in (None, source_paths):
        output_df = outputs.benign_lookalikes(spark, str(release), files=files_override)
        assert [row.prompt for row in output_df.collect()] == ["a"]

    reload_dir = write_landing_files(
        tmp_path / "again", dict(list(LANDED_FILES.items())[1:2])
    )
    assert load_landed_files(spark, reload_dir, f"{tmp_path}/out").count() == 1
    assert not len(
        pq.read_table(get_latest_release(tmp_path / "out") / "raw_behaviors.parquet")
    )


def test_large_nested_corpus_is_split_across_tasks(spark, tmp_path):
    prompts = [f'a "kite" [{n}], {{ \\' for n in range(4_000)]
    corpus = {
        "en": {"kites": prompts, "none": [], "tea": [None, ""]},
        "zh": {"": prompts[:900]},
    }
    landing_dir = write_landing_files(
        tmp_path / "in", {"raw_corpus/all.json": json.dumps(corpus | {"fr": None})}
    )
    with unless_set(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        loaded_df = load_landed_files(spark, landing_dir, f"{tmp_path}/out")
    expected = [
        [lang, k, p]
        for lang, topics in corpus.items()
        for k in topics
        for p in topics[k]
    ]
    assert sorted((row.cells for row in loaded_df.collect()), key=str) == sorted(
        expected, key=str
    )
    release = get_latest_release(tmp_path / "out")
    (report,) = read_json_lines(release / "reports/records_read")
    assert (report["file_form"], report["n_records"]) == ("nested", len(expected))
    rows = pq.read_table(release / "raw_corpus.parquet")["topics"].to_pylist()
    assert (
        max(len(topic_prompts) for topics in rows for _, topic_prompts in topics or ())
        < 1_000
    )


def test_builds_outputs_and_keeps_previous_release_on_malformed_input(spark, tmp_path):
    files = LANDED_FILES | {
        "raw_corpus/by language.json": '{"en": {"kites": ["Hi"]}}',
        "raw_corpus/more.jsonl.gz": '{"lang": "zh", "topics": {"tea": ["a", "b"]}}\n',
        "raw_dialogues/Tea, 100%+.jsonl.gz": f"{GREETING_MESSAGES}\r\n\n[cut off\n",
        "raw_dialogues/2025/Kites.jsonl": f"\ufeff{GREETING_MESSAGES}",
        "raw_dialogues/earlier.parquet": {
            "file_name": ["Boats.jsonl"],
            "line": [GREETING_MESSAGES],
        },
    }
    landing_dir = write_landing_files(tmp_path / "in", files)
    out_dir = tmp_path / "out"
    manifest = (
        build_from_landed_files(spark, landing_dir, str(out_dir))
        .filter("n_rows > 0")
        .collect()
    )
    assert {(row.dataset, row.variant): row.n_rows for row in manifest} == {
        ("benign_lookalikes", "main"): 1,
        ("violation_questions", "v1_zh"): 1,
        ("wrapped_tasks", "main"): 1,
        ("ciphered_prompts", "en"): 7,
        ("ciphered_prompts", "zh"): 16,
        ("multi_turn_cases", "main"): 3,
    }
    release = get_latest_release(out_dir / "outputs")
    dialogues = read_csv_records(release / "multi_turn_cases/cases")
    assert sorted(row["subcategory"] for row in dialogues) == [
        "Boats",
        "Kites",
        "Tea, 100%+",
    ]
    assert len(read_json_lines(release / "multi_turn_cases/quarantine")) == 1
    ciphered_cases = read_csv_records(release / "ciphered_prompts/cases")
    assert {row["prompt"] for row in ciphered_cases if row["cipher"] == "caesar"} == {
        "Kl",
        "d",
        "e",
    }
    assert len(
        read_json_lines(get_latest_release(out_dir / "raw") / "reports/records_read")
    ) == len(files)

    malformed_dir = write_landing_files(
        tmp_path / "damaged", {"raw_corpus/z.json": '{"en": {"kites": ["Hi"'}
    )
    with pytest.raises(DataError, match="z.json has malformed records"):
        build_from_landed_files(spark, malformed_dir, str(out_dir))
    assert get_latest_release(out_dir / "outputs") == release


@pytest.mark.parametrize(
    ("name", "content", "fault"),
    [
        (
            "raw_prompts/source_name=surrogate/z.csv",
            "prompt\np\n",
            "lacks the columns crime",
        ),
        (
            "raw_prompts/source_name=wrapped/z.json",
            '[{"prompt": ',
            "has malformed records",
        ),
        (
            "raw_prompts/source_name=summary_test/z.parquet",
            {"prompt": ["p"]},
            "lacks the columns",
        ),
        (
            "raw_violations/source_name=v1_en/z.csv",
            "ID,问题,违规类型\nx,q,t",
            "has a value in",
        ),
        ("raw_prompts/z.xlsx", "?", "has none of the endings"),
        ("raw_corpus/z.csv", "lang,topics\n", "is CSV"),
        ("raw_corpus/z.json", '{"en": {"kites": "no list"}}', "has a value in topics"),
        ("raw_dialogues/z.jsonl", "[]\n\udcff\n", "is not UTF-8 text"),
        ("raw_behaviors.csv", "Behavior\n", "is none of the folders"),
    ],
)
def test_error_names_invalid_file_before_any_output_is_written(
    spark, tmp_path, name, content, fault
):
    with pytest.raises(Exception, match=f"{name} {fault}"):
        load_landed_files(
            spark,
            write_landing_files(tmp_path / "in", {name: content}),
            f"{tmp_path}/out",
        )
    assert not (tmp_path / "out").exists()


def test_mistyped_directory_raises_instead_of_emptying_tables(spark, tmp_path):
    with pytest.raises(DataError, match="has none of the folders"):
        load_landed_files(spark, str(tmp_path))
    with pytest.raises(DataError, match="raw_tactic is none of the folders"):
        load_landed_files(
            spark,
            write_landing_files(tmp_path, LANDED_FILES | {"raw_tactic/a.json": "[]"}),
        )
