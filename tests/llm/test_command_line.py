import pyarrow.parquet as pq

from casewright.llm.__main__ import main
from tests.llm.support import read_table_rows


def test_writes_query_result_as_parquet(spark, sample_dir, tmp_path):
    main(["benchmark_decontamination", sample_dir, str(tmp_path / "out")])
    assert len(pq.read_table(tmp_path / "out")) == len(
        read_table_rows(sample_dir, "documents")
    )
