"""Run a corpus query on a data folder, or audit a WARC replica, and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from casewright.llm import fixity, queries
from casewright.session import build_session

_COMMANDS = (
    queries.substring_dedup,
    queries.benchmark_decontamination,
    queries.language_identification,
    queries.html_extraction,
    fixity.audit_replica,
    fixity.record_fixity,
    fixity.audit_against_record,
    queries.personal_data,
    queries.sentencepiece_encoding,
    queries.url_filtering,
    queries.quality_rules,
    queries.simhash_near_dedup,
    queries.source_mixing,
    queries.phrase_collocations,
    queries.filter_interactions,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m casewright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=inspect.getdoc(command)
        )
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark" and parameter.default is parameter.empty:
                subparser.add_argument(name)
        subparser.add_argument("out_dir", help="a folder that does not exist yet")
        subparser.set_defaults(run=command)
    options = vars(parser.parse_args(argv))
    command = options.pop("run")
    out_dir = options.pop("out_dir")
    spark = SparkSession.getActiveSession() or build_session(
        f"casewright {command.__name__}"
    )
    command(spark, **options).write.parquet(out_dir)


if __name__ == "__main__":
    main()
