"""Append-only writes to the response and verdict logs."""

import secrets
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from casewright.operators.identity import assign_row_numbers
from casewright.operators.sizing import is_parquet_scan
from casewright.session import run_concurrently
from casewright.sources.folders import Folder, ScratchDir, escape_glob
from casewright.sources.journal import Journal


class LogTable:
    """A log table, plus the Parquet files that jobs append to it in ``append_dir``.

    ``append_dir`` may be the table's own directory: a row that is read twice is just a duplicate
    delivery. A log supports only one writer at a time.
    """

    def __init__(self, table: DataFrame, id_col: str, append_dir: str | None):
        self._spark = table.sparkSession
        self._table = table
        self._record_id = id_col
        self._last_id: int | None = None
        self._folder = (
            Folder(self._spark, append_dir) if append_dir else ScratchDir(self._spark)
        )

    def journal(self) -> Journal:
        """Return the journal for results that are complete but not yet appended."""
        return Journal(self._spark, f"{self._folder.path}/_journal")

    def added(self) -> DataFrame:
        if not self._folder.exists():
            return self._table.limit(0)
        return self._spark.read.schema(self._table.schema).parquet(
            escape_glob(self._folder.path)
        )

    def read(self) -> DataFrame:
        return self._table.unionByName(self.added())

    def append(self, df: DataFrame) -> None:
        """Materialize ``df``, assign sequential IDs and a ``received_at`` timestamp, and append it."""
        if self._last_id is None:
            self._last_id = self.read().agg(F.max(self._record_id)).first()[0] or 0
        with ScratchDir(self._spark) as scratch:
            stored_df = df if is_parquet_scan(df) else scratch.hold(df)
            numbered_df, n_rows = assign_row_numbers(
                stored_df, self._record_id, self._last_id + 1
            )
            self._last_id += n_rows
            if n_rows:
                timestamped_df = numbered_df.withColumn(
                    "received_at", current_timestamp()
                )
                self._write(timestamped_df.select(*self._table.columns))

    def append_in_waves(
        self,
        pending_df: DataFrame,
        batch_size: int,
        process_batch: Callable[[DataFrame, Journal], DataFrame],
    ) -> None:
        """Process ``pending_df`` in batches of at most ``batch_size`` rows and append the results.

        ``process_batch`` turns one batch at a time into log rows while the previous batch is being
        appended. The journal holds only those two, so the cost per batch does not grow over a run.
        """

        def stage_batch(batch_df: DataFrame, journal: Journal) -> Callable[[], None]:
            first_section = journal.n_sections
            batch_scratch = ScratchDir(self._spark)
            results_df = batch_scratch.hold(process_batch(batch_df, journal))
            sections = range(first_section, journal.n_sections)

            def commit() -> None:
                with batch_scratch:
                    self.append(results_df)
                journal.discard(sections)

            return commit

        with ScratchDir(self._spark) as scratch, self.journal() as journal:
            pending_commits = []
            for batch_df in scratch.hold_in_parts(pending_df, batch_size):
                commit, *_ = run_concurrently(
                    self._spark,
                    partial(stage_batch, batch_df, journal),
                    *pending_commits,
                )
                pending_commits = [commit]
            run_concurrently(self._spark, *pending_commits)

    def _write(self, df: DataFrame) -> None:
        # A unique attempt ID keeps this write from committing files left behind by a killed write.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        df.write.mode("append").options(**write_options).parquet(self._folder.path)
