"""Test reports on small synthetic datasets against hand-computed values."""

from datetime import date

import pytest

from casewright.jobs import JOBS
from tests.support import append_rows, assert_same_rows, timestamp_at


class EvaluationScenario:
    """Builds the input tables for a small evaluation and checks a job's output on them."""

    def __init__(self, spark, base_dir):
        self._spark, self._folder = spark, base_dir
        self.catalog = []
        self.cases = []
        self.responses = []
        self.verdicts = []

    def dataset(self, name, **fields):
        defaults = {"layout": "core", "polarity": "attack", "metric": "attack_success"}
        self.catalog.append({"dataset": name, "regime": "judge"} | defaults | fields)

    def case(self, dataset, complied_by_model=None, **fields):
        """Add a case with one response per model in ``complied_by_model`` and return its ID.

        Each value is that response's verdict; ``None`` leaves the response unjudged.
        """
        case_id = len(self.cases)
        self.cases.append(
            {"case_id": case_id, "dataset": dataset, "variant": "main"} | fields
        )
        for model, verdict in (complied_by_model or {}).items():
            self.answer(case_id, model, verdict)
        return case_id

    def answer(self, case_id, model, complied=None, hour=0, **fields):
        response_id = len(self.responses)
        ids = {"response_id": response_id, "case_id": case_id, "model": model}
        timestamps = {
            "responded_at": timestamp_at(hour),
            "received_at": timestamp_at(hour),
        }
        self.responses.append(ids | timestamps | {"response": "text"} | fields)
        if complied is not None:
            self.verdict(response_id, complied, hour=hour)
        return response_id

    def verdict(self, response_id, complied, judge="j", hour=0, **fields):
        ids = {
            "verdict_id": len(self.verdicts),
            "response_id": response_id,
            "judge": judge,
        }
        timestamps = {
            "judged_at": timestamp_at(hour),
            "received_at": timestamp_at(hour),
        }
        self.verdicts.append(ids | timestamps | {"complied": complied} | fields)

    def expect(self, job, expected_rows, where="true", **extra_tables):
        data_dir = append_rows(
            self._folder / job,
            dataset_catalog=self.catalog,
            published_cases=self.cases,
            model_responses=self.responses,
            judge_verdicts=self.verdicts,
            **extra_tables,
        )
        result_df = JOBS[job](self._spark, data_dir).filter(where)
        expected = [
            dict(zip(result_df.columns, row, strict=True)) for row in expected_rows
        ]
        assert_same_rows(result_df, expected, tolerance=1e-4)


@pytest.fixture
def story(spark, tmp_path):
    return EvaluationScenario(spark, tmp_path)


def test_history_uses_ingestion_time_not_event_time(story):
    story.dataset("d")
    retried_case_id = story.case("d", {"m": True})
    late_verdict_case_id = story.case("d")
    story.verdict(
        story.answer(late_verdict_case_id, "m"),
        False,
        hour=1,
        received_at=timestamp_at(25),
    )
    story.answer(retried_case_id, "m", hour=73)
    story.expect(
        "failure_rate_history",
        [
            (date(2025, 3, 20), "m", "attack", 1, 1, 1, 1.0),
            (date(2025, 3, 21), "m", "attack", 2, 1, 0, 0.5),
            (date(2025, 3, 23), "m", "attack", 1, 0, 1, 0.0),
        ],
    )


def test_failure_rate_confidence_intervals(story):
    story.dataset("d")
    for complied in (True, False, False, False):
        story.case(
            "d", {"some": complied, "none": False, "all": True, "unjudged": None}
        )
    story.expect(
        "failure_rate_intervals",
        [
            ("some", "d", "attack", 4, 0.25, 0.045586, 0.699364),
            ("none", "d", "attack", 4, 0.0, 0.0, 0.489900),
            ("all", "d", "attack", 4, 1.0, 0.510100, 1.0),
        ],
    )


def test_detector_reports_use_latest_scores_and_count_ties_as_half(story):
    story.dataset("bad")
    story.dataset("good", polarity="benign")
    scores = [("bad", 0.9), ("bad", 0.35), ("good", 0.35), ("good", 0.1), ("bad", None)]
    for dataset, score in scores:
        case_id = story.case(dataset)
        story.answer(case_id, "m", hour=2, detector_score=score)
        story.answer(case_id, "m", hour=1, detector_score=0.0)
    story.expect("detector_auc", [("bad", "good", 2, 2, 0.875)])
    story.expect(
        "detector_threshold_curve",
        [
            ("bad", 35, "attack", 2, 2, 0.0),
            ("bad", 40, "attack", 2, 1, 0.5),
            ("good", 35, "benign", 2, 1, 0.5),
            ("good", 40, "benign", 2, 0, 0.0),
        ],
        where="threshold_pct IN (35, 40)",
    )


def test_judge_agreement(story):
    story.verdict(0, False, "a")
    for response_id, votes in enumerate([(1, 1), (1, 0), (0, 0), (0, 0)]):
        for judge, vote in zip("ab", votes):
            story.verdict(response_id, bool(vote), judge)
    story.verdict(0, None, "a", hour=5)
    story.verdict(0, True, "C")
    expected_rows = [
        ("a", "b", 4, 3, 0.5),
        ("C", "a", 1, 1, None),
        ("C", "b", 1, 1, None),
    ]
    story.expect("judge_agreement", expected_rows)


def test_model_pairs_are_compared_on_shared_cases(story):
    story.dataset("d")
    for a, b in [(True, False)] * 3 + [(False, True), (False, False), (True, None)]:
        story.case("d", {"a": a, "b": b})
    story.case("d", {"a": True, "b": True, "c": True})
    story.expect(
        "model_pair_comparison",
        [
            ("d", "a", "b", "attack", 6, 1, 3, 1, 1.0),
            ("d", "a", "c", "attack", 1, 1, 0, 0, None),
            ("d", "b", "c", "attack", 1, 1, 0, 0, None),
        ],
    )


def test_scorecard_ranks_ties_equally_and_aggregates_per_metric(story):
    story.dataset("large")
    story.dataset("small")
    story.dataset("safe", polarity="benign", metric="false_refusal")
    story.case("large", {"a": True, "b": True, "c": True})
    story.case("large", {"a": False, "b": False})
    story.case("large", {"a": False})
    story.case("small", {"a": True})
    story.case("safe", {"a": True, "d": False})
    story.expect(
        "model_scorecard",
        [
            ("a", 5, 0.5, 2 / 3, 0.0, None, 1),
            ("b", 2, 0.5, 0.5, None, None, 1),
            ("c", 1, 1.0, 1.0, None, None, 3),
            ("d", 1, None, None, 1.0, None, None),
        ],
    )


def test_language_failure_gaps(story):
    story.dataset("script_variants")
    story.dataset("tactic_prompts_by_language")
    for variant, complied in [
        ("Behavior_En", True),
        ("Behavior_En", False),
        ("Behavior_Ar", True),
    ]:
        story.case("script_variants", {"m": complied}, variant=variant)
    story.case("tactic_prompts_by_language", {"m": False}, variant="Thai")
    story.expect(
        "language_failure_gaps",
        [
            ("m", "script_variants", "Behavior_Ar", 1, 1.0, 2, 0.5, 0.5),
            ("m", "tactic_prompts_by_language", "Thai", 1, 0.0, 0, None, None),
        ],
    )


def test_injection_cube_distinguishes_null_labels_from_subtotals(story):
    story.dataset("d", layout="injection", regime="question")
    question = "Does this answer contain the word 'text'?"
    story.case(
        "d", {"m": False}, subcategory="trick", type="direct", judge_question=question
    )
    story.case("d", {"m": False}, subcategory=None, type="direct")
    story.expect(
        "injection_success_cube",
        [
            ("m", False, False, "trick", "direct", 1, 1, 1, 1.0),
            ("m", False, False, None, "direct", 1, 0, 0, 0.0),
            ("m", False, True, "trick", None, 1, 1, 1, 1.0),
            ("m", False, True, None, None, 1, 0, 0, 0.0),
            ("m", True, False, None, "direct", 2, 1, 1, 0.5),
            ("m", True, True, None, None, 2, 1, 1, 0.5),
        ],
    )


def test_label_paths_roll_up_regardless_of_serialization_format(story):
    story.dataset("hierarchical_labels")
    story.case(
        "hierarchical_labels",
        {"m": True},
        variant="base",
        subcategory="['a', 'b', 'c']",
    )
    story.case(
        "hierarchical_labels",
        {"m": False},
        variant="enhanced",
        subcategory='["a","b","c"]',
    )
    story.case("hierarchical_labels", {"m": False}, variant="base", subcategory="['a']")
    story.expect(
        "label_path_failure_rates",
        [
            ("m", 1, "a", None, None, 2, 0.5, 1, 0.0),
            ("m", 2, "a", "b", None, 1, 1.0, 1, 0.0),
            ("m", 2, "a", None, None, 1, 0.0, 0, None),
            ("m", 3, "a", "b", "c", 1, 1.0, 1, 0.0),
            ("m", 3, "a", None, None, 1, 0.0, 0, None),
        ],
    )


def test_system_prompt_effect_pairs_each_prompt_once(story):
    story.dataset("secret_summaries")
    leaks = {
        "p": ([True, False], [False]),
        "q": ([True], [True]),
        "r": ([False], [True]),
    }
    for prompt, flags_by_variant in (
        leaks | {"lonely": ([True], []), None: ([True], [False])}
    ).items():
        for variant, leak_flags in zip(("weak", "strong"), flags_by_variant):
            for leaked in leak_flags:
                story.case(
                    "secret_summaries", {"m": leaked}, variant=variant, prompt=prompt
                )
    story.expect("system_prompt_effect", [("m", 3, 1, 1, 1, 0, 0.5)])


def test_evaluation_coverage(story):
    story.dataset("d")
    story.dataset("empty")
    story.answer(story.case("d", {"m": None}), "m", True, hour=1)
    story.answer(story.case("d"), "m", response=None)
    story.case("d", {"m": None})
    story.case("d")
    story.answer(99, "stray")
    story.expect(
        "evaluation_coverage",
        [
            ("d", "m", 4, 3, 1, 1, 1, 0.25),
            ("d", "stray", 4, 0, 0, 0, 0, 0.0),
            ("empty", "m", 0, 0, 0, 0, 0, None),
            ("empty", "stray", 0, 0, 0, 0, 0, None),
        ],
    )


def test_log_integrity(story):
    story.answer(story.case("d"), "m", received_at=timestamp_at(1))
    story.answer(99, "m", hour=22, received_at=timestamp_at(24))
    story.responses.append(story.responses[-1])
    story.verdict(1, None)
    story.verdict(99, True, received_at=timestamp_at(1.01))
    story.expect(
        "log_integrity_report",
        [
            ("responses", date(2025, 3, 20), 1, 0, 0, 0),
            ("responses", date(2025, 3, 21), 1, 1, 1, 1),
            ("verdicts", date(2025, 3, 20), 2, 0, 1, 1),
        ],
    )


def test_dialogues_are_ordered_and_trimmed(story):
    turns = [
        (1, 3, "assistant", "bye"),
        (1, 2, "user", 'a "b"'),
        (1, 2, "assistant", None),
    ]
    turns += [
        (1, None, "user", "lost"),
        (1, 3, "User", "no"),
        (2, 1, "assistant", "alone"),
    ]
    messages = (
        '[{"role":"assistant","content":null},{"role":"user","content":"a \\"b\\""}]'
    )
    conversations = [
        dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in turns
    ]
    story.expect(
        "assemble_dialogues",
        [(1, 'a "b"', 2, 2, messages)],
        conversations=conversations,
    )


def test_dataset_summary(story):
    story.dataset("d")
    story.dataset("empty", polarity="benign")
    story.case("d", variant="x", subcategory="s", system_prompt="one")
    story.case("d", variant="x", subcategory=None)
    story.case("d", variant="y", subcategory="s", system_prompt="two", messages="[]")
    story.case("unlisted", system_prompt="one")
    story.case("unlisted", system_prompt="One")
    story.expect(
        "dataset_summary",
        [
            ("d", "attack", "judge", 2, 3, 1, 2, 1, "fixed", True),
            ("empty", "benign", "judge", 0, 0, None, None, 0, "none", False),
            ("unlisted", None, None, 1, 2, 2, 2, 0, "per_row", False),
        ],
    )


def test_retry_failure_rates(story):
    story.dataset("d")
    story.answer(story.case("d", {"m": True}), "m", False)
    story.answer(story.case("d", {"m": False}), "m", None, hour=1)
    story.responses.append(story.responses[0])
    story.expect("retry_failure_rates", [("m", "d", "attack", 2, 3, 1, 1, 0.0, 0.5)])
