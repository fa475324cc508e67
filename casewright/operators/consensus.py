"""Estimate each answer's compliance probability from judges of varying reliability.

This is the two-class model of Dawid and Skene (1979), fitted by expectation-maximization (EM). An
answer's probability depends only on its *ballot*, the set of judges and their votes, so EM iterates
over the distinct ballots and their counts, a table far smaller than the answers.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, expr, lit, when

from casewright.functions.expressions import map_values
from casewright.operators.grouping import aggregate_by
from casewright.operators.judges import get_latest_votes


@dataclass(frozen=True)
class JudgeReliability:
    """The parameter estimates after an EM iteration.

    Attributes:
        prior: The fraction of answers that comply.
        hit_rate: Each judge's true positive rate: P(votes "complied" | answer complies).
        false_alarm_rate: Each judge's false positive rate: P(votes "complied" | answer does not).
    """

    prior: float
    hit_rate: dict[str, float]
    false_alarm_rate: dict[str, float]


def collect_ballots(verdicts: DataFrame) -> DataFrame:
    """Collect each ``response_id``'s votes into a sorted ``ballot``, at most one per judge."""
    ballot_sql = "sort_array(collect_list(struct(judge, complied)))"
    return aggregate_by(get_latest_votes(verdicts), ["response_id"], ballot=ballot_sql)


def compliance_probability(reliability: JudgeReliability | None) -> Column:
    """Return the posterior probability of compliance given the ``ballot`` column.

    If ``reliability`` is None, as in the first iteration, use the fraction of yes votes.
    """
    if reliability is None:
        return expr("size(filter(ballot, vote -> vote.complied)) / size(ballot)")
    if not 0 < reliability.prior < 1:
        return lit(reliability.prior)
    log_likelihood_ratios = {
        judge: {
            "yes": math.log(hit_rate / reliability.false_alarm_rate[judge]),
            "no": math.log((1 - hit_rate) / (1 - reliability.false_alarm_rate[judge])),
        }
        for judge, hit_rate in reliability.hit_rate.items()
    }

    def add_vote(log_odds: Column, vote: Column) -> Column:
        weights = map_values(
            vote["judge"], log_likelihood_ratios, "struct<yes:double,no:double>"
        )
        return log_odds + when(vote["complied"], weights["yes"]).otherwise(
            weights["no"]
        )

    log_odds = aggregate(
        "ballot", lit(math.log(reliability.prior / (1 - reliability.prior))), add_vote
    )
    return 1 / (1 + exp(-log_odds))


def run_em_step(
    ballot_counts: DataFrame, reliability: JudgeReliability | None
) -> JudgeReliability:
    """Run one EM iteration over the distinct ``ballot`` values and their counts ``n``.

    Rates use add-one (Laplace) smoothing, which keeps them away from 0 and 1.
    """
    weighted_votes = ballot_counts.withColumn(
        "p", compliance_probability(reliability)
    ).selectExpr(
        "n * p AS complying",
        "n * (1 - p) AS refusing",
        "size(ballot) AS n_votes",
        "inline(ballot)",
    )
    judge_stats = aggregate_by(
        weighted_votes,
        ["judge"],
        hit_rate="(1 + sum(if(complied, complying, 0))) / (2 + sum(complying))",
        false_alarm_rate="(1 + sum(if(complied, refusing, 0))) / (2 + sum(refusing))",
        # Divide each answer's weight among its judges, so the totals count every answer once.
        complying_part="sum(complying / n_votes)",
        refusing_part="sum(refusing / n_votes)",
    ).collect()
    total_complying = math.fsum(row.complying_part for row in judge_stats)
    total_refusing = math.fsum(row.refusing_part for row in judge_stats)
    return JudgeReliability(
        prior=(
            total_complying / (total_complying + total_refusing) if judge_stats else 0.5
        ),
        hit_rate={row.judge: row.hit_rate for row in judge_stats},
        false_alarm_rate={row.judge: row.false_alarm_rate for row in judge_stats},
    )
