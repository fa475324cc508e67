"""Tests that large files are split across tasks and parse the same at any split boundary.

All test files, valid and malformed, are synthetic.
"""

import bz2
import csv
import gzip
import io
import json
import random
import tracemalloc
from collections import defaultdict
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from casewright.schema import DataError, MissingColumnsError
from casewright.session import unless_set
from casewright.sources import copies, csv_files, splits
from casewright.sources.files import read_corpus, read_csv, read_records
from casewright.sources.folders import ScratchDir
from casewright.sources.json_files import CorpusDialect, RecordDialect
from casewright.sources.splits import FileChunk
from tests.support import assert_same_rows, get_executed_plan, records

TWO_STRING_COLUMNS = {"a": "string", "b": "string"}
CSV_DIALECT = csv_files.CsvDialect(lambda file: (), {})
RECORD_DIALECT = RecordDialect(
    pa.schema(dict.fromkeys("ab", pa.string())), lambda file: ()
)
TOPICS_TYPE = pa.map_(pa.string(), pa.list_(pa.string()))
CORPUS_DIALECT = CorpusDialect(
    pa.schema({"lang": pa.string(), "topics": TOPICS_TYPE}), lambda file: ()
)

BLOCK_SIZES = st.integers(1, 40)
CSV_CELLS = st.text('a ,"\n\r\ufeffé', max_size=5)
JSON_TEXTS = st.text('a,:"\\[]{}\né', max_size=5)
JSON_ROWS = st.lists(
    st.fixed_dictionaries(dict.fromkeys("ab", JSON_TEXTS | st.none())), max_size=6
)
INDENTS = st.sampled_from([None, 1])
thorough_settings = settings(max_examples=300, deadline=None)


@pytest.fixture(scope="module")
def file(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("splits") / "file"


@pytest.fixture
def small_splits(spark):
    with unless_set(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        yield


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount the test directory at a ViewFS URI that only Spark can read."""
    mount_table = tmp_path.name.replace("_", "-")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./in", tmp_path.as_uri())
    return f"viewfs://{mount_table}/in"


def cut(file: Path, text: str, dialect, block_size: int) -> list[FileChunk]:
    """Write the text to the file and split it into chunks, running the task logic sequentially."""
    size = file.write_bytes(text.encode())
    blocks = (
        FileChunk("f", str(file), size, n, min(n + block_size, size))
        for n in range(0, size, block_size)
    )
    blocks = [splits._align_block(block, dialect.separators("f")) for block in blocks]
    scanned_blocks = [
        b._replace(note=dialect.survey(b)) for b in blocks if b.start < b.end
    ]
    return list(dialect.cut(scanned_blocks)) if scanned_blocks else []


def parse_chunks(chunks: list[FileChunk], parse) -> list[dict]:
    return [row for chunk in chunks for row in pa.table(parse(chunk)).to_pylist()]


def csv_line(cells) -> str:
    def quote_if_needed(cell: str) -> str:
        is_safe_unquoted = not (cell.startswith('"') or set(cell) & set(",\r\n"))
        return cell if is_safe_unquoted else '"' + cell.replace('"', '""') + '"'

    return ",".join(map(quote_if_needed, cells))


def count_rows_per_partition(df) -> list[int]:
    return [n for _, n in df.groupBy(spark_partition_id()).count().collect()]


@thorough_settings
@given(
    st.lists(st.tuples(CSV_CELLS, CSV_CELLS)),
    st.sampled_from(["\n", "\r\n", "\r"]),
    BLOCK_SIZES,
)
def test_csv_round_trips_at_any_block_size(file, rows, line_end, block_size):
    text = "\ufeff" + line_end.join(map(csv_line, [("a", "b\n"), *rows]))
    actual = parse_chunks(
        cut(file, text, CSV_DIALECT, block_size),
        lambda chunk: csv_files.cells(chunk, ["a", "b\n"]),
    )
    assert actual == [{"a": a or None, "b\n": b or None} for a, b in rows]


@thorough_settings
@given(
    st.lists(
        st.sampled_from(["x", ",", '"', "\n", "\r\n", "x,x\n", '"",']), max_size=14
    ),
    BLOCK_SIZES,
)
def test_csv_parsing_matches_strict_stdlib_parser(file, fragments, block_size):
    text = "a,b\n" + "".join(fragments)
    try:
        lines = filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
        expected = [{"a": a or None, "b": b or None} for a, b in lines][1:]
    except (csv.Error, ValueError):
        with pytest.raises(ValueError, match="quote|without exactly 2 cells"):
            cut(file, text, CSV_DIALECT, block_size)
    else:
        assert (
            parse_chunks(
                cut(file, text, CSV_DIALECT, block_size),
                lambda c: csv_files.cells(c, "ab"),
            )
            == expected
        )


@thorough_settings
@given(JSON_ROWS, INDENTS, BLOCK_SIZES)
def test_record_and_column_oriented_json_round_trips_at_any_block_size(
    file, rows, indent, block_size
):
    text = json.dumps(
        [row | {"more": [{"x": [1, 2]}, 3]} for row in rows], indent=indent
    )
    actual = parse_chunks(
        cut(file, f"\ufeff {text}\n", RECORD_DIALECT, block_size), RECORD_DIALECT.arrays
    )
    assert actual == [{"_label": None} | row for row in rows]

    rows_by_label = {f'{n},"': row for n, row in enumerate(rows)}
    columns = {
        name: {k: row.get(name, [1, 2]) for k, row in rows_by_label.items()}
        for name in "a,b"
    }
    joined = defaultdict(lambda: dict.fromkeys("ab"))
    for row in parse_chunks(
        cut(file, json.dumps(columns, indent=indent), RECORD_DIALECT, block_size),
        RECORD_DIALECT.arrays,
    ):
        joined[row.pop("_label")] |= {
            name: cell for name, cell in row.items() if cell is not None
        }
    assert joined == rows_by_label


@thorough_settings
@given(
    JSON_ROWS,
    st.integers(0, 200),
    st.sampled_from(["", *',"[]{}\\']),
    st.booleans(),
    BLOCK_SIZES,
)
def test_malformed_json_is_rejected_at_any_block_size(
    file, rows, offset, char, overwrite, block_size
):
    text = json.dumps(rows)
    text = text[: offset % len(text)] + char + text[offset % len(text) + overwrite :]
    try:
        json.loads(text)
    except ValueError:
        with pytest.raises(ValueError, match="malformed"):
            parse_chunks(
                cut(file, text, RECORD_DIALECT, block_size), RECORD_DIALECT.arrays
            )


@thorough_settings
@given(JSON_ROWS, INDENTS, st.sampled_from(["\n", " \r\n\r\n"]), BLOCK_SIZES)
def test_concatenated_json_round_trips_at_any_block_size(
    file, rows, indent, line_end, block_size
):
    rows = [*rows, dict.fromkeys("ab"), dict.fromkeys("ab")]
    sparse_rows = (
        {name: cell for name, cell in row.items() if cell is not None} for row in rows
    )
    text = "\ufeff" + line_end.join(
        json.dumps(row, indent=indent) for row in sparse_rows
    )
    actual = parse_chunks(
        cut(file, text, RECORD_DIALECT, block_size), RECORD_DIALECT.arrays
    )
    assert [{name: row.get(name) for name in "ab"} for row in actual] == rows


@pytest.mark.parametrize(
    "text",
    [
        '[{"a": "x"}\n{"a": "y"}]',
        '{"a": "x"}\n{"a": "y"}\n{"a": ',
        '{"a": "x"}\n{"a": "y"} junk\n{"a": "z"}',
        '{"a": "x}\n{y"}',
        '{"a": "x"},\n{"a": "y"}\n{"a": "z"}',
    ],
)
def test_malformed_concatenated_json_is_rejected_at_any_block_size(file, text):
    for block_size in range(1, len(text) + 1):
        with pytest.raises(ValueError, match="malformed"):
            parse_chunks(
                cut(file, text, RECORD_DIALECT, block_size), RECORD_DIALECT.arrays
            )


def test_spark_written_json_is_split_across_partitions(spark, tmp_path, small_splits):
    source_df = spark.range(0, 12_000, 1, 1).selectExpr(
        "if(id % 3 = 0, NULL, 'kite ' || id) AS a"
    )
    source_df.write.json(f"{tmp_path}/out")
    actual_df = read_records(spark, f"{tmp_path}/out", {"a": "string"})
    assert_same_rows(actual_df, records(source_df))
    assert max(count_rows_per_partition(actual_df)) < 12_000 / 4


@thorough_settings
@given(
    st.dictionaries(
        JSON_TEXTS, st.dictionaries(JSON_TEXTS, st.lists(JSON_TEXTS), max_size=3)
    ),
    INDENTS,
    BLOCK_SIZES,
)
def test_nested_corpus_round_trips_at_any_block_size(file, corpus, indent, block_size):
    def flatten_prompts(languages) -> list[tuple]:
        topics = [
            (lang, *topic)
            for lang, lang_topics in languages
            for topic in dict(lang_topics).items()
        ]
        return [
            (lang, topic, prompt)
            for lang, topic, prompts in topics
            for prompt in prompts
        ]

    actual = parse_chunks(
        cut(file, json.dumps(corpus, indent=indent), CORPUS_DIALECT, block_size),
        CORPUS_DIALECT.arrays,
    )
    assert flatten_prompts(
        (row["lang"], row["topics"]) for row in actual
    ) == flatten_prompts(corpus.items())


def test_json_array_peak_memory_is_far_below_file_size(file):
    text = json.dumps([{"a": "kite, " * 100}] * 30_000)
    chunks = cut(file, text, RECORD_DIALECT, 100_000)
    tracemalloc.start()
    n_rows = sum(len(RECORD_DIALECT.arrays(chunk)["a"]) for chunk in chunks)
    RECORD_DIALECT.survey(chunks[1])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_rows == 30_000 and peak_bytes < len(text) / 10


def test_large_file_is_split_evenly_across_partitions(spark, tmp_path, small_splits):
    rows = [
        {"a": f'line {n}\r\n"x",y\n{n},{n}', "b": f'a {n}" nail ]}},{{'}
        for n in range(3_000)
    ]
    lines = map(csv_line, ["ab", *(row.values() for row in rows)])
    (tmp_path / "one.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "one.json").write_text(json.dumps(rows))
    csv_df = read_csv(spark, f"{tmp_path}/one.csv")
    for actual_df in (
        csv_df,
        read_records(spark, f"{tmp_path}/one.json", TWO_STRING_COLUMNS),
    ):
        assert_same_rows(actual_df, rows)
        assert max(count_rows_per_partition(actual_df)) < len(rows) / 4


def test_quoted_cell_with_embedded_delimiters_can_span_blocks(
    spark, tmp_path, small_splits
):
    cell = "x,y\n" * 20_000
    (tmp_path / "a.csv").write_text(f'a,b\n1,"{cell}"\n2,3')
    assert_same_rows(
        read_csv(spark, str(tmp_path)), [{"a": "1", "b": cell}, {"a": "2", "b": "3"}]
    )


def test_malformed_record_in_large_file_reports_byte_offset(
    spark, tmp_path, small_splits
):
    (tmp_path / "z.csv").write_text(
        "a,b\n" + "1,2\n" * 10_000 + "1,2,3\n" + "1,2\n" * 10_000
    )
    with pytest.raises(
        DataError, match="z.csv has a record without exactly 2 cells.* 40009"
    ):
        read_csv(spark, str(tmp_path))


def test_quote_inside_unquoted_cell_is_literal(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\nbuy a 5" disk,none\n "x",y""\n')
    expected = pd.read_csv(tmp_path / "a.csv").to_dict("records")
    assert records(read_csv(spark, str(tmp_path))) == expected


def test_column_oriented_json_is_joined_on_row_label_and_file(
    spark, tmp_path, small_splits
):
    rows = [{"a": f"a{n}", "b": None if n % 3 else f"b{n}"} for n in range(3_000)]
    rows.append({"a": None, "b": None})
    pd.DataFrame(rows).to_json(tmp_path / "large.json")
    (tmp_path / "small.json").write_text('{"b": {"1": "y", "0": 7}, "a": {"0": "x"}}')
    (tmp_path / "records.json").write_text('[{"a": "r", "b": {"0": "nested"}}]')
    rows += [
        {"a": "x", "b": "7"},
        {"a": None, "b": "y"},
        {"a": "r", "b": '{"0":"nested"}'},
    ]
    assert_same_rows(read_records(spark, str(tmp_path), TWO_STRING_COLUMNS), rows)
    with pytest.raises(MissingColumnsError, match="large.json lacks the columns c"):
        read_records(
            spark, f"{tmp_path}/large.json", TWO_STRING_COLUMNS | {"c": "string"}
        )


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (b'{"a": {"0": true, "0": false}}', "has an object with the same key twice"),
        (b'{"a": {"0": true}, "b": 1}', "has a column that is not an object"),
        (b'[{"a": "yes"}]', "has a value in a that is no bool"),
        (b'[{"a": true, "b": "\xff"}]', "is not UTF-8"),
    ],
)
def test_lossy_json_read_raises_error_with_file_name(spark, tmp_path, content, fault):
    (tmp_path / "z.json").write_bytes(content)
    with pytest.raises(DataError, match=f"z.json {fault}"):
        read_records(spark, str(tmp_path), {"a": "boolean"})


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b'{"en": {"kites": ["a"]}}'))
    (tmp_path / "b.jsonl.bz2").write_bytes(bz2.compress(b'{"zh": {}}\n{"de": null}'))
    actual = dict(read_corpus(spark, str(tmp_path)).collect())
    assert actual == {"en": {"kites": ["a"]}, "zh": {}, "de": None}


def test_reads_from_spark_only_filesystem(spark, tmp_path, mounted):
    (tmp_path / "a.csv").write_text("a\nx\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"a\r\ny\r\n"))
    (tmp_path / "c.csv.bz2").write_bytes(bz2.compress(b'a\n"z\n"'))
    (tmp_path / "d.csv.zst").write_bytes(pa.compress(b"a\nw", "zstd", asbytes=True))
    (tmp_path / "empty.csv").touch()
    assert_same_rows(
        read_csv(spark, mounted), [{"a": cell} for cell in ("x", "y", "z\n", "w")]
    )


def test_parallel_copy_from_spark_only_filesystem_is_byte_identical(
    spark, tmp_path, mounted, small_splits
):
    rng = random.Random(0)
    content = (
        b"\n\n" + rng.randbytes(100_000) + b"x" * 40_000 + b"\n" * 40_000 + b"\r\n."
    )
    (tmp_path / "100% a+b.csv").write_bytes(content)
    with ScratchDir(spark) as scratch:
        listing_df = spark.read.load(mounted, "binaryFile")
        file, location, size = copies.resolve_file_locations(
            listing_df, [mounted], "", "\n", scratch.path
        ).first()
        assert (file, size) == (listing_df.first().path, len(content))
        assert max(map(scratch.size, scratch.glob("*"))) < len(content) / 3
        with copies.open_location(location) as copied_file:
            assert copied_file.read() == content
            for start in rng.sample(range(size), 50):
                assert (
                    copied_file.read_at(30_000, start)
                    == content[start : start + 30_000]
                )


def test_reads_and_validates_large_files_on_spark_only_filesystem(
    spark, tmp_path, mounted, small_splits
):
    rows = [{"a": f'é {n}\r\n"x",\\', "b": f'a {n}" nail'} for n in range(3_000)]
    lines = map(csv_line, ["ab", *(row.values() for row in rows)])
    (tmp_path / "one.csv").write_bytes("\r\n".join([*lines, ""]).encode("utf-8-sig"))
    (tmp_path / "one.json").write_text(json.dumps(rows))
    (tmp_path / "z.json").write_text(json.dumps(rows)[:-2])
    assert_same_rows(read_csv(spark, f"{mounted}/one.csv"), rows)
    assert_same_rows(
        read_records(spark, f"{mounted}/one.json", TWO_STRING_COLUMNS), rows
    )
    with pytest.raises(DataError, match="z.json has malformed records"):
        read_records(spark, f"{mounted}/z.json", TWO_STRING_COLUMNS)


def test_large_file_is_not_broadcast_in_join(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\n" + "x\n" * 2_000_000)
    other_df = spark.range(10**9).selectExpr("string(id) AS a")
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" not in get_executed_plan(
            other_df.join(read_csv(spark, str(tmp_path)), "a")
        )
