"""Incremental upserts that keep stored verdicts and outcomes in sync with the logs."""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from casewright.frames import union_by_name
from casewright.functions.expressions import DAY_MICROS
from casewright.operators.grouping import sum_counts, aggregate_by
from casewright.operators.rates import COUNT_AGGREGATES, with_failure_rate
from casewright.operators.scoring import (
    ATTEMPT_COLUMNS,
    OUTCOME_COLUMNS,
    OUTCOME_KEY,
    apply_verdicts,
    current_verdicts,
    grade_attempts,
)
from casewright.session import run_concurrently
from casewright.sources.folders import ScratchDir
from casewright.sources.releases import Release
from casewright.sources.stores import KeyedStore
from casewright.sources.tables import read_evaluation, read_table

VERDICT_COLUMNS = {
    "response_id": "bigint",
    "verdict_id": "bigint",
    "judge": "string",
    "complied": "boolean",
    "judged_at": "timestamp",
}
_STORED_COLUMNS = OUTCOME_COLUMNS | {"responded_at": "timestamp"}
_INDEX_COLUMNS = {"response_id": "bigint", "case_id": "bigint"}
_RATE_KEY = ("model", "dataset", "polarity")
_RATE_COLUMNS = {
    **dict.fromkeys(_RATE_KEY, "string"),
    **dict.fromkeys(COUNT_AGGREGATES, "bigint"),
    "failure_rate": "double",
}
# An outcome counts as changed if any of these columns differs.
_OUTCOME_STATE_COLUMNS = ("response_id", "graded_by", "failed")
_CHANGE_COLUMNS = (
    *OUTCOME_KEY,
    "change",
    *(f"old_{name}" for name in _OUTCOME_STATE_COLUMNS),
    *_OUTCOME_STATE_COLUMNS,
)


class VerdictStore(KeyedStore):
    """Stores the current verdict for each response, even if the response has not arrived yet."""

    def __init__(self, spark: SparkSession, root: str | None):
        super().__init__(spark, root, VERDICT_COLUMNS, ["response_id"])

    def deliveries(self) -> list[str]:
        """Return the IDs of the batches that :func:`merge_verdicts` has recorded as applied."""
        current_release = self.releases.current()
        return current_release.notes.get("deliveries", []) if current_release else []

    def merge(
        self,
        verdicts_df: DataFrame,
        stored_df: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Upsert a batch. Newer verdicts win, so merging is idempotent and order-independent."""
        with self.publish(**metadata) as release:
            self.upsert(
                release, verdicts_df, resolve=current_verdicts, stored=stored_df
            )


def _compute_outcome_changes(
    stored_df: DataFrame, attempts_df: DataFrame, verdicts_df: DataFrame
) -> DataFrame:
    """Merge new attempts and verdicts with the stored outcomes, and return those that changed.

    Each row includes the ``change`` type and the outcome's previous state.
    """
    state_expr = f"struct({', '.join(_OUTCOME_STATE_COLUMNS)})"
    candidate_dfs = [
        stored_df.selectExpr(*ATTEMPT_COLUMNS, f"{state_expr} AS old"),
        attempts_df.selectExpr(*ATTEMPT_COLUMNS),
    ]
    non_key_fields = ", ".join(
        name for name in ATTEMPT_COLUMNS if name not in OUTCOME_KEY
    )
    latest_df = aggregate_by(
        union_by_name(candidate_dfs),
        OUTCOME_KEY,
        attempt=f"max(struct({non_key_fields}))",
        old="max(old)",
    )
    regraded_df = apply_verdicts(
        latest_df.selectExpr(*OUTCOME_KEY, "attempt.*", "old"), verdicts_df
    )
    return regraded_df.filter(f"NOT old <=> {state_expr}").selectExpr(
        *_STORED_COLUMNS,
        "if(old IS NULL, 'inserted', 'updated') AS change",
        *(f"old.{name} AS old_{name}" for name in _OUTCOME_STATE_COLUMNS),
    )


def _apply_rate_deltas(rates_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Update the rates by subtracting each changed outcome's old counts and adding its new ones."""
    previous_df = changes_df.filter("change = 'updated'").selectExpr(
        *_RATE_KEY, "old_failed AS failed"
    )
    count_dfs = [
        rates_df,
        aggregate_by(changes_df, _RATE_KEY, **COUNT_AGGREGATES),
        aggregate_by(
            previous_df,
            _RATE_KEY,
            **{name: f"-{agg_expr}" for name, agg_expr in COUNT_AGGREGATES.items()},
        ),
    ]
    return with_failure_rate(
        sum_counts(union_by_name(count_dfs), _RATE_KEY, *COUNT_AGGREGATES)
    )


class OutcomeStore:
    """Incrementally maintains outcomes and failure rates.

    The result matches a full recompute over all log rows applied so far. Verdicts are also stored,
    because a verdict may arrive before its response. Outcomes are sorted by case, so a secondary
    index maps each verdict's ``response_id`` to its ``case_id``. Writes to the verdict store and
    the index are idempotent and are committed before the outcomes, so an update can safely be
    interrupted at any point. Each batch reads each of the three stores once, pruned to the data
    near the batch's keys.
    """

    def __init__(self, spark: SparkSession, root: str | None):
        root = root or ScratchDir(spark).path
        self._spark = spark
        self.verdicts = VerdictStore(spark, f"{root}/verdicts")
        self.outcomes = KeyedStore(
            spark, f"{root}/outcomes", _STORED_COLUMNS, OUTCOME_KEY
        )
        self._index = KeyedStore(
            spark, f"{root}/index", _INDEX_COLUMNS, ["response_id"]
        )

    def rates(self) -> DataFrame:
        """Return the current counts and failure rate for each model and dataset."""
        return self.outcomes.releases.current_table("rates", _RATE_COLUMNS)

    def _add_to_index(self, outcomes_df: DataFrame) -> None:
        with self._index.publish() as release:
            self._index.upsert(release, outcomes_df)

    def _touched(
        self, attempts_df: DataFrame, verdicts_df: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        """Read the stored outcomes that the new attempts and verdicts may affect."""
        if self._index.releases.current() is None:
            self._add_to_index(self.outcomes.read())
        case_ids_df = union_by_name(
            [attempts_df, self._index.read_near(verdicts_df)]
        ).select("case_id")
        return self.outcomes.read_near(scratch.hold(case_ids_df))

    def _publish_changes(
        self, release: Release, changed_outcomes_df: DataFrame
    ) -> DataFrame:
        changes_df = release.write_table("changes", changed_outcomes_df)
        run_concurrently(
            self._spark,
            lambda: release.write_table(
                "rates", _apply_rate_deltas(self.rates(), changes_df)
            ),
            lambda: self.outcomes.upsert(release, changes_df),
            lambda: self._add_to_index(
                changes_df.filter("NOT response_id <=> old_response_id")
            ),
        )
        return changes_df

    def apply(
        self, attempts_df: DataFrame, verdicts_df: DataFrame, batch_id: str
    ) -> DataFrame:
        """Apply a batch of newly graded attempts and new verdicts, and return the change log.

        The outcomes, rates and change log are published together in a single release.
        """
        with (
            self.outcomes.publish(delivery=batch_id) as release,
            ScratchDir(self._spark) as scratch,
        ):
            if self.outcomes.releases.current() is None:
                outcomes_df, stored_verdicts_df, combined_verdicts_df = (
                    self.outcomes.read(),
                    None,
                    verdicts_df,
                )
            else:
                attempts_df = scratch.hold(attempts_df.selectExpr(*ATTEMPT_COLUMNS))
                response_keys_df = union_by_name([attempts_df, verdicts_df])
                outcomes_df, stored_verdicts_df = run_concurrently(
                    self._spark,
                    lambda: self._touched(attempts_df, verdicts_df, scratch),
                    lambda: scratch.hold(self.verdicts.read_near(response_keys_df)),
                )
                combined_verdicts_df = union_by_name([stored_verdicts_df, verdicts_df])
            changes_df, _ = run_concurrently(
                self._spark,
                lambda: self._publish_changes(
                    release,
                    _compute_outcome_changes(
                        outcomes_df, attempts_df, combined_verdicts_df
                    ),
                ),
                lambda: self.verdicts.merge(
                    verdicts_df, stored_verdicts_df, delivery=batch_id
                ),
            )
        return changes_df.selectExpr(*_CHANGE_COLUMNS)


def _plan_verdict_batches(
    verdicts_df: DataFrame, window_micros: int
) -> list[tuple[int, int, str]]:
    """Return the first arrival time, last arrival time and checksum for each time window.

    If the log fits in a single window, the window size is halved until the log spans more than
    one, unless all rows have the same arrival time.
    """
    windows_df = aggregate_by(
        verdicts_df.selectExpr("verdict_id", "unix_micros(received_at) AS arrival"),
        [expr(f"arrival - pmod(arrival, {window_micros})")],
        first="min(arrival)",
        last="max(arrival)",
        checksum="count(*) || '/' || sum(xxhash64(verdict_id) & 1048575)",
    )
    match batches := sorted(row[1:] for row in windows_df.collect()):
        case [(first_arrival, last_arrival, _)] if first_arrival < last_arrival:
            while first_arrival // window_micros == last_arrival // window_micros:
                window_micros //= 2
            return _plan_verdict_batches(verdicts_df, window_micros)
    return batches


def merge_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days_per_delivery: int = 14,
) -> DataFrame:
    """Upsert the verdict log into the table of current verdicts, one batch at a time.

    A batch contains the rows received in one window of ``days_per_delivery`` days, or a shorter
    window if the whole log fits in one. Each applied batch is recorded under an ID that includes a
    checksum, so a restart skips it unless rows have since been added to its window.
    """
    verdicts_df = read_table(spark, data_dir, "judge_verdicts")
    store = VerdictStore(spark, out_dir)
    applied_batch_ids = store.deliveries()
    for first_arrival, last_arrival, checksum in _plan_verdict_batches(
        verdicts_df, days_per_delivery * DAY_MICROS
    ):
        batch_id = f"{first_arrival}..{last_arrival}:{checksum}"
        if batch_id not in applied_batch_ids:
            batch_filter = f"received_at BETWEEN timestamp_micros({first_arrival}) AND timestamp_micros({last_arrival})"
            applied_batch_ids.append(batch_id)
            store.merge(verdicts_df.filter(batch_filter), deliveries=applied_batch_ids)
    return store.read()


def update_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: str = "2025-03-22",
    forms: Sequence[str] = (),
) -> DataFrame:
    """Apply log rows received at or after ``since`` to the stored outcomes; return the change log.

    ``since`` is an ISO 8601 timestamp, interpreted as UTC if it has no time zone. If the store does
    not exist yet, it is first backfilled from all earlier rows. Reapplying rows has no effect.
    """
    cases_df, catalog_df, responses_df, verdicts_df = read_evaluation(
        spark, data_dir, forms
    )
    store = OutcomeStore(spark, out_dir)

    def apply_batch(batch_filter: Column, batch_id: str) -> DataFrame:
        attempts_df = grade_attempts(
            responses_df.filter(batch_filter), cases_df, catalog_df
        )
        return store.apply(attempts_df, verdicts_df.filter(batch_filter), batch_id)

    start_time = datetime.fromisoformat(since)
    is_new = col("received_at") >= start_time.replace(tzinfo=start_time.tzinfo or UTC)
    if store.outcomes.releases.current() is None:
        apply_batch(~is_new, f"before {since}")
    return apply_batch(is_new, f"since {since}")
