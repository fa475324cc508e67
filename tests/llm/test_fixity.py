"""Test WARC scanning and fixity audits on synthetic, deliberately corrupted archives."""

import gzip
import hashlib
import io
import random
import shutil
from itertools import accumulate

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from casewright.llm import fixity, warc
from casewright.schema import DataError
from tests.llm.support import prose, table

PAGES = "url string, html string"
DATE = "2025-03-01T00:00:00Z"
SHAPE = fixity.TreeShape(range_bytes=1_000, fanout=4, levels=2)


def record(n, text=None):
    return warc.serialize_record(
        str(n), f"http://a.org/{n}", DATE, (text or prose(n, 30)).encode()
    )


@settings(max_examples=200, deadline=None)
@given(
    st.booleans(), st.integers(0, 1_500), st.integers(0, 600), st.binary(max_size=20)
)
def test_segments_cover_corrupt_file_and_recover_intact_records(
    compressed, at, cut, inserted
):
    records = [
        record(n) if compressed else gzip.decompress(record(n)) for n in range(8)
    ]
    content = b"".join(records)
    content = content[:at] + inserted + content[at + cut :]
    segments = list(warc.iter_segments(io.BytesIO(content), len(content), compressed))
    chunks = [content[segment.offset :][: segment.length] for segment in segments]
    assert b"".join(chunks) == content and chunks[-1] == records[-1]
    assert [segment.digest for segment in segments] == [
        hashlib.sha256(c).digest() for c in chunks
    ]
    assert (segments[-1].url, segments[-1].readable) == ("http://a.org/7", True)


@settings(max_examples=300, deadline=None)
@given(st.booleans(), st.integers(0, 3_000), st.integers(0, 900), st.integers(1, 1_200))
@example(compressed=False, at=664, cut=900, step=1)
def test_split_scan_matches_full_scan_for_any_split_size(compressed, at, cut, step):
    content = b"".join(
        record(n) if compressed else gzip.decompress(record(n)) for n in range(8)
    )
    content = content[:at] + content[at + cut :]
    stream, size, merged_segments = io.BytesIO(content), len(content), []
    for start in range(0, size, step):
        # A truncated record can extend over the next one, which a later split then finds again.
        covered_bytes = sum(segment.length for segment in merged_segments)
        segments = warc.iter_segments(
            stream, size, compressed, range(start, start + step)
        )
        merged_segments += [
            segment
            for segment in segments
            if segment.offset + segment.length > covered_bytes
        ]
    assert merged_segments == list(warc.iter_segments(stream, size, compressed))


def test_split_inside_nested_archive_adds_no_records(spark, tmp_path):
    uncompressed = [gzip.decompress(record(n)) for n in range(12)]
    outer_record = gzip.decompress(record(99, b"".join(uncompressed).decode()))
    content = b"".join(
        [*uncompressed[:3], outer_record, b"damage", *uncompressed[3:], outer_record]
    )
    (tmp_path / "nested.warc").write_bytes(content)
    scanned = (
        warc.scan_archives(spark, str(tmp_path), split_bytes=700).drop("file").collect()
    )
    assert len(scanned) == len(uncompressed) + 3
    assert sorted(scanned) == list(
        warc.iter_segments(io.BytesIO(content), len(content), False)
    )


def test_written_archives_contain_every_row(spark, tmp_path):
    rows = [
        (None, None),
        ("http://a.org/x y\r\n", ""),
        ("u", "\r\n\r\nWARC/1.1\r\né"),
    ] * 2
    rows += [
        ("long", prose(0, 200_000)),
        *((f"http://a.org/{n}", prose(n, 50)) for n in range(60)),
    ]
    pages_df = table(spark, rows, PAGES).selectExpr("*", "1 payload")
    output_dir = tmp_path / "a b%20[c]"
    index = warc.write_archives(
        pages_df.repartition(2), str(output_dir), DATE, file_bytes=5_000
    ).collect()
    raw_records = [
        (output_dir / e.file).read_bytes()[e.offset :][: e.length] for e in index
    ]
    payloads = [
        gzip.decompress(raw).partition(b"\r\n\r\n")[2][:-4].decode()
        for raw in raw_records
    ]
    assert sorted(payloads) == sorted(text or "" for _, text in rows)
    assert len({entry.file for entry in index}) > 2
    scanned = warc.scan_archives(spark, str(output_dir)).filter("readable").collect()
    assert sorted(row[:3] for row in scanned) == sorted(entry[:3] for entry in index)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(output_dir), DATE)


def test_locates_each_corruption_type_and_traverses_only_differing_branches(
    spark, tmp_path
):
    gzipped = [record(n) for n in range(100)]
    uncompressed = [gzip.decompress(record(n, "one text")) for n in range(5)]
    files = {
        "sound.warc.gz": gzipped,
        "sub/rot.warc.gz": gzipped,
        "lost.warc.gz": gzipped[:1],
    }
    files |= {"edited.warc": uncompressed, "cut.warc": uncompressed}
    trusted_dir = tmp_path / "trusted"
    replica_dir = tmp_path / "replica"
    (trusted_dir / "sub").mkdir(parents=True)
    for name, records in files.items():
        (trusted_dir / name).write_bytes(b"".join(records))
    shutil.copytree(trusted_dir, replica_dir, ignore=shutil.ignore_patterns("lost*"))
    corrupt_files = {
        "sub/rot.warc.gz": [
            *gzipped[:70],
            gzipped[70][:99] + b"??" + gzipped[70][101:],
            *gzipped[71:],
        ],
        "edited.warc": [
            *uncompressed[:2],
            uncompressed[2].replace(b"one text", b"two text"),
            *uncompressed[3:],
        ],
        "cut.warc": [*uncompressed[:3], uncompressed[3][:-9]],
        "new.warc": uncompressed[:1],
    }
    for name, records in corrupt_files.items():
        (replica_dir / name).write_bytes(b"".join(records))

    scans = (
        warc.scan_archives(spark, str(directory))
        for directory in (trusted_dir, replica_dir)
    )
    trees = [fixity.build_tree(scan, SHAPE) for scan in scans]
    expected = [("sub/rot.warc.gz", 70, "unreadable"), ("edited.warc", 2, "altered")]
    expected += [("cut.warc", 3, "unreadable"), ("cut.warc", 4, "missing")]
    expected += [("lost.warc.gz", 0, "missing"), ("new.warc", 0, "unexpected")]
    expected = {
        (name, sum(map(len, files.get(name, [])[:n])), f"http://a.org/{n}", finding)
        for name, n, finding in expected
    }
    findings = fixity.compare_trees(*trees).collect()
    assert {
        (row.file, row.offset, row.url, row.finding) for row in findings
    } == expected
    differing_ranges = set(map(tuple, fixity.find_differing_ranges(*trees).collect()))
    assert differing_ranges == {
        (name, offset // SHAPE.range_bytes) for name, offset, *_ in expected
    }


def test_saved_trees_locate_later_corruption_without_replica(spark, tmp_path):
    records = [record(n) for n in range(20)]
    crawl_dir = tmp_path / "crawl"
    trees_dir = tmp_path / "t[1]"
    crawl_dir.mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(b"".join(records))
    with pytest.raises(DataError, match="no finished release"):
        fixity.audit_against_record(spark, str(trees_dir), str(crawl_dir))
    (root,) = fixity.record_fixity(
        spark, str(crawl_dir), str(trees_dir), SHAPE
    ).collect()
    assert root.file == "a.warc.gz" and len(root.root_sha256) == 64

    records[11] = records[11][:99] + b"??" + records[11][101:]
    (crawl_dir / "a.warc.gz").write_bytes(b"".join(records))
    findings = fixity.audit_against_record(
        spark, str(trees_dir), str(crawl_dir)
    ).collect()
    assert [(row.url, row.finding) for row in findings] == [
        ("http://a.org/11", "unreadable")
    ]


def test_audit_matches_brute_force_under_random_corruption(spark, tmp_path):
    rng, expected = random.Random(0), set()
    for name in (
        "a.warc.gz",
        "_b.warc.gz",
        "_2024/d.warc.gz",
        "C.WARC.GZ",
        ".e/f.warc",
    ):
        to_file_format = bytes if name.lower().endswith(".gz") else gzip.decompress
        originals = [to_file_format(record(n)) for n in range(150)]
        copies = list(map(bytearray, originals))
        # Never corrupt adjacent records, since they would merge into one unreadable segment.
        for n in rng.sample(range(0, 150, 2), 12):
            copies[n][rng.randrange(len(copies[n]))] ^= rng.randrange(1, 256)
        for offset, original, copy in zip(
            accumulate(map(len, originals), initial=0), originals, copies
        ):
            digests = [hashlib.sha256(raw).hexdigest() for raw in (original, copy)]
            expected |= (
                {(name, offset, len(original), *digests)} if original != copy else set()
            )
        for dir_name, records in {"trusted": originals, "replica": copies}.items():
            (tmp_path / dir_name / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / dir_name / name).write_bytes(b"".join(records))
    findings_df = fixity.audit_replica(
        spark, f"{tmp_path}/trusted", f"{tmp_path}/replica", SHAPE
    )
    assert sorted(map(tuple, findings_df.drop("url", "finding").collect())) == sorted(
        expected
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_parses_very_long_header(compressed):
    url = "http://a.org/" + "x" * (2 << 20)
    content = warc.serialize_record("1", url, DATE, b"text")
    content = content if compressed else gzip.decompress(content)
    (segment,) = warc.iter_segments(io.BytesIO(content), len(content), compressed)
    assert segment.readable and segment.url == url


def test_audit_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="trustd"):
        fixity.audit_replica(spark, f"{tmp_path}/trustd", f"{tmp_path}/replca")


def test_empty_replicas_have_no_findings(spark, tmp_path):
    assert (
        warc.write_archives(table(spark, [], PAGES), str(tmp_path / "a"), DATE).count()
        == 0
    )
    assert (
        fixity.audit_replica(spark, str(tmp_path / "a"), str(tmp_path)).collect() == []
    )
