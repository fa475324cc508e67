"""Jobs that rate judges, cases and models by fitting a statistical model to the logs."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casewright.frames import union_by_name
from casewright.operators import consensus, difficulty
from casewright.operators.grouping import aggregate_by
from casewright.operators.rates import GRADED_COUNT_AGGREGATES
from casewright.plans.grading.scoring import read_outcomes
from casewright.session import run_concurrently
from casewright.sources.folders import ScratchDir, materialize
from casewright.sources.releases import ReleaseManager
from casewright.sources.tables import read_table

log = logging.getLogger(__name__)


def judge_consensus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, iterations: int = 10
) -> DataFrame:
    """Combine the judges' votes into one probability of compliance per answer.

    Each EM iteration checkpoints the judges' true and false positive rates as release metadata.
    An interrupted run resumes from the latest checkpoint if the votes have not changed.
    """
    ballots = materialize(
        consensus.collect_ballots(read_table(spark, data_dir, "judge_verdicts"))
    )
    releases = ReleaseManager(spark, out_dir)
    with ScratchDir(spark) as scratch:
        ballot_counts = scratch.hold(aggregate_by(ballots, ["ballot"], n="count(*)"))
        (checksum,) = ballot_counts.selectExpr("bit_xor(xxhash64(ballot, n))").first()
        reliability, last_iteration = None, 0
        latest = releases.current()
        if (
            latest
            and latest.notes["votes"] == checksum
            and latest.notes["iteration"] <= iterations
        ):
            reliability, last_iteration = (
                consensus.JudgeReliability(**latest.notes["judges"]),
                latest.notes["iteration"],
            )
        for iteration in range(last_iteration + 1, iterations + 1):
            with releases.publish(votes=checksum, iteration=iteration) as release:
                reliability = consensus.run_em_step(ballot_counts, reliability)
                release.notes["judges"] = asdict(reliability)
    return ballots.select(
        "response_id",
        expr("size(ballot) AS n_votes"),
        consensus.compliance_probability(reliability).alias("p_complied"),
    )


def case_difficulty(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    outcomes_dir: str | None = None,
) -> DataFrame:
    """Rate attack cases and models jointly, so that models run on different cases are comparable.

    ``odds_factor`` is the multiplier that a case or model applies to the odds of failure. The
    release metadata records the number of iterations and whether the fit converged.
    """
    graded = read_outcomes(spark, data_dir, outcomes_dir).graded(
        only="polarity = 'attack'"
    )
    with ReleaseManager(spark, out_dir).publish() as release, ScratchDir(
        spark
    ) as scratch:
        graded = scratch.hold(graded.select("case_id", "model", "failed"))
        model_counts = aggregate_by(graded, ["model"], **GRADED_COUNT_AGGREGATES)
        case_profiles, failures_by_model = run_concurrently(
            spark,
            lambda: scratch.hold(difficulty.build_case_profiles(graded)),
            lambda: dict(sorted(model_counts.select("model", "n_failed").collect())),
        )
        profile_counts = scratch.hold(
            aggregate_by(case_profiles, ["models", "n_failed"], n="count(*)")
        )
        fit = difficulty.fit_weaknesses(profile_counts, failures_by_model)
        release.notes.update(iterations=fit.iterations, converged=fit.converged)
        log.log(
            logging.INFO if fit.converged else logging.WARNING,
            "fit ended: %s",
            release.notes,
        )

        rating_dfs = [
            case_profiles.selectExpr(
                "*", "'case' AS kind", "bigint(size(models)) AS n_graded"
            ).withColumn("rating", fit.strength("models", "n_failed")),
            model_counts.selectExpr("*", "'model' AS kind").withColumn(
                "rating", fit.weakness("model")
            ),
        ]
        ratings = union_by_name(rating_dfs).selectExpr(
            "kind",
            "case_id",
            "model",
            *GRADED_COUNT_AGGREGATES,
            "exp(rating) AS odds_factor"
        )
        return release.write_table("ratings", ratings)
