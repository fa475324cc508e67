"""Build conversations from turns, and chat requests from cases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, concat, expr, isnull, when

from casewright.functions.json_text import compact_json
from casewright.functions.turns import final_prompt, parse_turns, make_turn
from casewright.operators.grouping import aggregate_by
from casewright.operators.joins import join_dimension
from casewright.operators.sizing import with_expensive_column


def assemble_conversations(turns: DataFrame) -> DataFrame:
    """Build one case per conversation from rows of ``conv_id, turn, role, text``.

    Turns are sorted by number, role and text, and truncated after the last ``user`` turn. The
    cutoff is computed first, without reading the text column, so only turns that appear in the
    output reach ``collect_list``.
    """
    turns = turns.filter("turn IS NOT NULL AND role IS NOT NULL")
    cutoffs = aggregate_by(
        turns, ["conv_id"], n_all="count(*)", cut="max(if(role = 'user', turn, NULL))"
    )
    retained_turns = join_dimension(
        turns, cutoffs.filter("cut IS NOT NULL"), "conv_id"
    ).filter("turn < cut OR (turn = cut AND role <= 'user')")
    sorted_turns_sql = "sort_array(collect_list(struct(turn, struct(role, text AS content) AS said))).said"
    return aggregate_by(
        retained_turns, ["conv_id", "n_all"], turns=sorted_turns_sql
    ).select(
        "conv_id",
        final_prompt("turns").alias("prompt"),
        expr("size(turns) AS n_turns"),
        expr("CAST(n_all - size(turns) AS int) AS n_trimmed"),
        compact_json("turns").alias("messages"),
    )


def build_requests(cases: DataFrame, label_cols: Sequence[str] = ()) -> DataFrame:
    """Return the chat ``messages`` to send for each case, or the ``reason`` it was rejected.

    The system prompt comes first, then the full history, or the prompt if there is no history.
    A case with a malformed history is rejected, because its final turn alone is a different test.
    The case columns in ``label_cols`` are passed through.
    """
    system_message = when(
        expr("system_prompt != ''"), array(make_turn("system", "system_prompt"))
    )
    messages = concat(
        coalesce(system_message, array()),
        coalesce("history", array(make_turn("user", "prompt"))),
    )
    reason_sql = """
        CASE WHEN messages IS NULL THEN if(prompt != '', NULL, 'no_prompt')
             WHEN history IS NULL THEN 'unusable_messages'
             WHEN size(history) = 0 THEN 'empty_messages' END
    """
    return (
        with_expensive_column(cases, "history", parse_turns("messages"))
        .withColumn("reason", expr(reason_sql))
        .withColumn("messages", when(isnull("reason"), messages))
        .select("case_id", "messages", "reason", *label_cols)
    )
