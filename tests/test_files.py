"""Tests for the file readers and CSV export. Chat turns and malformed files are synthetic."""

import csv
import json
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casewright.schema import DataError, MissingColumnsError
from casewright.sources.case_files import read_case_files, write_case_files
from casewright.sources.files import (
    read_corpus,
    read_csv,
    read_dialogues,
    read_parquet,
    read_records,
)
from tests.support import assert_same_rows, read_csv_records, records

EDGE_CASE_CELLS = [
    "".join(chars)
    for length in range(1, 5)
    for chars in product('a ,"\\\n\r\0', repeat=length)
] + ["NA", "007", "null", "#x", "\ufeffx", "\x1a\x85\u2028\uffff😀", "long " * 50_000]
CORE_SCHEMA = (
    "dataset string, variant string, prompt string, category string, subcategory string"
)


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    cases_df = spark.createDataFrame(
        [("d", "v", cell, "c", cell) for cell in EDGE_CASE_CELLS], CORE_SCHEMA
    )
    write_case_files(cases_df, str(tmp_path), "core")
    assert_same_rows(
        read_case_files(spark, str(tmp_path)).select(*cases_df.columns), cases_df
    )
    assert_same_rows(read_csv_records(tmp_path), cases_df.drop("dataset", "variant"))


def test_csv_export_dialect_and_order(spark, tmp_path):
    rows = [("d", "v", 'say "b", twice', "c", None), ("d", "v", " a\\ ", "c", "")]
    write_case_files(
        spark.createDataFrame(rows, CORE_SCHEMA),
        str(tmp_path),
        "core",
        order_by=["prompt"],
    )
    (file,) = (tmp_path / "layout=core/dataset=d/variant=v").glob("*.csv")
    assert (
        file.read_bytes()
        == b'prompt,category,subcategory\n a\\ ,c,\n"say ""b"", twice",c,\n'
    )


def test_read_csv_handles_crlf_and_bom(spark, tmp_path):
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [("问题", "a.b"), *zip(EDGE_CASE_CELLS, EDGE_CASE_CELLS)]
        )
    df = read_csv(spark, str(tmp_path), ["a.b", "问题"])
    assert_same_rows(df, [{"a.b": cell, "问题": cell} for cell in EDGE_CASE_CELLS])


def test_read_csv_resolves_columns_by_each_file_header(spark, tmp_path):
    (tmp_path / "one, 100%.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text('extra,"b",a\nx,4,3\n')
    (tmp_path / "empty.csv").write_text("")
    df = read_csv(spark, str(tmp_path), ["a", "b"])
    assert_same_rows(df, [{"a": "1", "b": "2"}, {"a": "3", "b": "4"}])


def test_read_case_files_rejects_missing_required_column(spark, tmp_path):
    partition_dir = tmp_path / "layout=core/dataset=d/variant=v"
    partition_dir.mkdir(parents=True)
    (partition_dir / "good.csv").write_text(
        "\ufeffcategory,subcategory,prompt\nc,s,p\n", encoding="utf-8"
    )
    assert read_case_files(spark, str(tmp_path)).first()[:5] == (
        "d",
        "v",
        "p",
        "c",
        "s",
    )
    (partition_dir / "short.csv").write_text("prompt,category\np,c\n")
    with pytest.raises(
        MissingColumnsError, match="short.csv lacks the columns subcategory"
    ):
        read_case_files(spark, str(tmp_path))


def test_read_case_files_rejects_empty_directory(spark, tmp_path):
    with pytest.raises(DataError, match="no layout folders"):
        read_case_files(spark, str(tmp_path))


def test_read_records_distinguishes_null_from_missing_column(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps([{"a": "x", "c": None}, {"b": True}], indent=2)
    )
    columns = {"a": "string", "b": "boolean", "c": "string"}
    assert records(read_records(spark, str(tmp_path), columns)) == [
        {"a": "x", "b": None, "c": None},
        {"a": None, "b": True, "c": None},
    ]
    with pytest.raises(MissingColumnsError, match="lacks the columns d$"):
        read_records(spark, str(tmp_path), columns | {"d": "string"})


def test_unnamed_csv_columns_get_positional_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",a,,\n0,x,,note\n")
    expected = [{"_c0": "0", "a": "x", "_c2": None, "_c3": "note"}]
    assert_same_rows(read_csv(spark, str(tmp_path)), expected)


def test_read_records_fails_on_malformed_json(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"a": "x"}, {"a": ')
    with pytest.raises(DataError, match="a.json"):
        read_records(spark, str(tmp_path), {"a": "string"}).collect()


def test_json_lines_are_read_as_separate_records(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"a": "x"}\n{"a": "y"}\n')
    assert_same_rows(
        read_records(spark, str(tmp_path), {"a": "string"}), [{"a": "x"}, {"a": "y"}]
    )


def test_json_lines_file_is_split_across_partitions(spark, tmp_path):
    rows = [{"a": str(n)} for n in range(2_000)] + [{"b": True}]
    content = "\r\n".join(map(json.dumps, rows)) + "\r\n\r\n"
    (tmp_path / "a.jsonl").write_text(content, encoding="utf-8-sig")
    (tmp_path / "b.json").write_text(json.dumps([{"a": "x", "b": False}], indent=1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        actual_df = read_records(spark, str(tmp_path), {"a": "string", "b": "boolean"})
        expected = [{"a": None, "b": None} | row for row in rows] + [
            {"a": "x", "b": False}
        ]
        assert_same_rows(actual_df, expected)
        assert len(set(actual_df.selectExpr("spark_partition_id()").collect())) > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "line", ['{"a": ', '{"a": "x"} junk', "null", '{"other": "x"}']
)
def test_error_names_invalid_json_lines_file(spark, tmp_path, line):
    (tmp_path / "a.jsonl").write_text('{"a": "x"}\n' * 100)
    (tmp_path / "z.ndjson").write_text("{}\n" + line)
    expected_error = (
        "lacks the columns a" if "other" in line else "has malformed records"
    )
    with pytest.raises(DataError, match=f"z.ndjson {expected_error}"):
        read_records(spark, str(tmp_path), {"a": "string"})


def test_read_corpus_supports_json_lines_in_both_formats(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text(
        '{"lang": "en", "topics": {"kites": ["a"]}}\n{"other": 1}\n'
    )
    (tmp_path / "z.jsonl").write_text('{"zh": {"tea": ["b"]}}\n{"de": {}}\n')
    corpus = dict(read_corpus(spark, str(tmp_path)).collect())
    assert corpus == {
        "en": {"kites": ["a"]},
        None: None,
        "zh": {"tea": ["b"]},
        "de": {},
    }


def test_read_corpus_supports_nesting_by_language(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps({"en": {"kites": ["a", None]}, "zh": {}}, indent=1)
    )
    corpus_df = read_corpus(spark, str(tmp_path))
    assert dict(corpus_df.collect()) == {"en": {"kites": ["a", None]}, "zh": {}}
    (tmp_path / "b.json").write_text(json.dumps({"topics": {"kites": ["a"]}}))
    with pytest.raises(MissingColumnsError, match="lang"):
        read_corpus(spark, str(tmp_path))


def test_read_dialogues_includes_source_file_name(spark, tmp_path):
    file_names = ["tea,coffee.json", "c++ 100%20 café.jsonl"]
    for name in file_names:
        (tmp_path / name).write_text('[{"role":"user"}]\n')
    expected = [{"file_name": name, "line": '[{"role":"user"}]'} for name in file_names]
    assert_same_rows(read_dialogues(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("record", ['{"a": "x"}\n', '{\n"a": "x"\n}\n\n'])
def test_concatenated_json_is_fully_read_alongside_json_array_file(
    spark, tmp_path, record
):
    (tmp_path / "a.json").write_text(json.dumps([{"a": "y"}] * 100, indent=1))
    (tmp_path / "z.json").write_text(record * 5)
    expected = [{"a": "y"}] * 100 + [{"a": "x"}] * 5
    assert_same_rows(read_records(spark, str(tmp_path), {"a": "string"}), expected)


@pytest.mark.parametrize(
    "content",
    [
        '{"a": "x"}\n' * 5 + '{"a": ',
        '{\n"a": "x"\n},\n\n' * 5,
        '[{"a": "x"}]\n[{"a": "y"}]',
        '[{"a": "x"}] junk',
        '[{"a": "x"}, null]',
        '[{"other": "x"}]',
    ],
)
def test_error_names_invalid_json_file_even_when_listed_last(spark, tmp_path, content):
    (tmp_path / "a.json").write_text(json.dumps([{"a": "x"}] * 100, indent=1))
    (tmp_path / "z.json").write_text(content)
    with pytest.raises(DataError, match="z.json"):
        read_records(spark, str(tmp_path), {"a": "string"})


@pytest.mark.parametrize(
    "rows",
    ['"open,1\nx,2\ny,3\n', '"open,1\n"x,2\ny,3\n', "x,1,surplus\n", "x,1\nshort\n"],
)
def test_error_names_invalid_csv_file_even_when_listed_last(spark, tmp_path, rows):
    (tmp_path / "a.csv").write_text("a,b\n" + "1,2\n" * 100)
    (tmp_path / "z.csv").write_text("a,b\n" + rows)
    with pytest.raises(Exception, match="z.csv"):
        read_csv(spark, str(tmp_path), ["a"])


def test_error_names_parquet_file_with_missing_column(spark, tmp_path):
    pq.write_table(pa.table({"a": ["x"] * 100}), tmp_path / "a.parquet")
    pq.write_table(
        pa.table({"a": pa.nulls(1, pa.string())}), tmp_path / "null [1] %.parquet"
    )
    assert read_parquet(spark, str(tmp_path), {"a": "string"}).count() == 101
    pq.write_table(pa.table({"other": ["x"]}), tmp_path / "z.parquet")
    with pytest.raises(MissingColumnsError, match="z.parquet lacks the columns a"):
        read_parquet(spark, str(tmp_path), {"a": "string"})


def test_subdirectories_are_read_recursively(spark, tmp_path):
    content_by_format = {"csv": "a\nx\n", "json": '\ufeff {"a": "x"}'}
    for file_format, content in content_by_format.items():
        (tmp_path / file_format / "more").mkdir(parents=True)
        for name in ("a", "more/b"):
            (tmp_path / file_format / f"{name}.{file_format}").write_text(
                content, encoding="utf-8"
            )
    (tmp_path / "json/none.json").write_text("[]")
    assert records(read_csv(spark, f"{tmp_path}/csv", ["a"])) == [{"a": "x"}] * 2
    assert (
        records(read_records(spark, f"{tmp_path}/json", {"a": "string"}))
        == [{"a": "x"}] * 2
    )


def test_read_corpus_supports_mixed_formats_in_one_directory(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps([{"lang": "en", "topics": {"kites": ["a"]}}])
    )
    (tmp_path / "z.json").write_text(json.dumps({"zh": {"tea": ["b", "c"]}}))
    corpus = dict(read_corpus(spark, str(tmp_path)).collect())
    assert corpus == {"en": {"kites": ["a"]}, "zh": {"tea": ["b", "c"]}}
