"""Registry of all jobs by name, listed in evaluation pipeline order."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from casewright.plans.auditing import cases, inputs
from casewright.plans.building import collection, comparison, landing, outputs
from casewright.plans.grading import evaluation, exchange, scoring, upserts
from casewright.plans.learning import classifiers, ratings
from casewright.plans.reporting import graders, models
from casewright.streaming import intake, monitors

_ALL_JOBS = (
    landing.load_landed_files,
    outputs.tactic_prompts,
    outputs.standard_behaviors,
    outputs.benign_lookalikes,
    outputs.hierarchical_labels,
    outputs.script_variants,
    outputs.violation_questions,
    outputs.wild_prompts,
    outputs.ciphered_prompts,
    outputs.tactic_prompts_by_language,
    outputs.injection_cases_by_language,
    outputs.surrogate_formats,
    outputs.multi_turn_cases,
    outputs.contextual_behaviors,
    outputs.wrapped_tasks,
    outputs.injection_cases,
    outputs.secret_summaries,
    outputs.build_all_outputs,
    landing.build_from_landed_files,
    collection.pool_cases,
    comparison.compare_releases,
    collection.publish_cases,
    collection.refresh_case_store,
    collection.export_case_files,
    collection.assemble_dialogues,
    collection.encode_letter_ciphers,
    collection.encode_spelled_ciphers,
    collection.encode_escape_ciphers,
    cases.attach_catalog,
    cases.dataset_summary,
    cases.split_label_paths,
    cases.validate_cases,
    cases.label_distribution,
    cases.approx_dataset_profile,
    cases.approx_request_lengths,
    inputs.unmapped_labels,
    inputs.language_slug_check,
    inputs.source_row_accounting,
    inputs.cipher_fidelity,
    inputs.log_integrity_report,
    exchange.replay_requests,
    exchange.collect_model_responses,
    exchange.unanswered_requests,
    exchange.pending_judgements,
    exchange.run_semantic_judge,
    evaluation.evaluate_fresh_build,
    scoring.score_responses,
    scoring.grade_catch_word,
    scoring.grade_by_question,
    scoring.discover_question_forms,
    scoring.decode_responses,
    scoring.decode_morse_responses,
    scoring.decode_escaped_responses,
    upserts.merge_verdicts,
    upserts.update_outcomes,
    models.failure_rates,
    models.evaluation_coverage,
    models.retry_failure_rates,
    models.model_scorecard,
    models.cipher_attack_rates,
    models.language_failure_gaps,
    models.injection_success_cube,
    models.label_path_failure_rates,
    models.system_prompt_effect,
    models.disguised_secret_leaks,
    models.failure_by_dialogue_depth,
    models.failure_rate_history,
    models.failure_rate_intervals,
    models.weakest_subcategories,
    models.most_failed_cases,
    models.model_pair_comparison,
    models.regression_suite,
    graders.judge_agreement,
    graders.rule_versus_judge,
    graders.detector_threshold_curve,
    graders.detector_auc,
    graders.judge_audit_sample,
    graders.approx_detector_cutoffs,
    ratings.judge_consensus,
    ratings.case_difficulty,
    classifiers.learned_compliance_judge,
    classifiers.learned_attack_detector,
    intake.stream_multi_turn_cases,
    intake.stream_language_outputs,
    monitors.stream_secret_leaks,
    monitors.stream_judge_queue,
    monitors.stream_failure_rates,
    monitors.stream_overdue_judgements,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
