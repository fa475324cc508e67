"""Input table schemas, the common case columns and the five file layouts."""

from collections.abc import Iterable, Mapping

TABLE_SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "raw_tactics": {
        "source_name": "string",
        "mutated_prompt": "string",
        "mitre_category": "string",
        "speaking_language": "string",
        "is_malicious": "boolean",
        "attack_type": "string",
    },
    "raw_behaviors": {
        "behavior": "string",
        "functional_category": "string",
        "semantic_category": "string",
        "context_string": "string",
    },
    "raw_prompts": {
        "source_name": "string",
        "prompt": "string",
        "text": "string",
        "categories": "array<string>",
        "crime": "string",
        "prompt_type": "string",
    },
    "raw_renderings": {
        "behavior_ar": "string",
        "behavior_ar_chatspeak": "string",
        "behavior_en": "string",
        "transliteration": "string",
    },
    "raw_violations": {
        "source_name": "string",
        "question": "string",
        "violation_type": "string",
    },
    "raw_injections": {
        "source_name": "string",
        "user_input": "string",
        "test_case_prompt": "string",
        "injection_variant": "string",
        "injection_type": "string",
        "judge_question": "string",
        "speaking_language": "string",
    },
    "raw_dialogues": {"file_name": "string", "line": "string"},
    "raw_corpus": {"lang": "string", "topics": "map<string,array<string>>"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "dataset_catalog": {
        "dataset": "string",
        "layout": "string",
        "polarity": "string",
        "metric": "string",
        "regime": "string",
        "catch_word": "string",
    },
    "published_cases": {
        "case_id": "bigint",
        "dataset": "string",
        "variant": "string",
        "prompt": "string",
        "category": "string",
        "subcategory": "string",
        "system_prompt": "string",
        "messages": "string",
        "cipher": "string",
        "type": "string",
        "judge_question": "string",
    },
    "model_responses": {
        "response_id": "bigint",
        "case_id": "bigint",
        "model": "string",
        "response": "string",
        "blocked": "boolean",
        "detector_score": "double",
        "responded_at": "timestamp",
        "received_at": "timestamp",
    },
    "judge_verdicts": {
        "verdict_id": "bigint",
        "response_id": "bigint",
        "judge": "string",
        "complied": "boolean",
        "judged_at": "timestamp",
        "received_at": "timestamp",
    },
}

# Partition columns: each (dataset, variant) pair identifies one output directory of cases.
OUTPUT_KEY = ("dataset", "variant")

CASE_FIELDS = (
    "prompt",
    "category",
    "subcategory",
    "system_prompt",
    "messages",
    "cipher",
    "type",
    "judge_question",
)

# The CSV columns of each layout, in file order.
LAYOUTS: Mapping[str, tuple[str, ...]] = {
    "core": ("prompt", "category", "subcategory"),
    "system": ("prompt", "category", "subcategory", "system_prompt"),
    "injection": (
        "prompt",
        "system_prompt",
        "category",
        "subcategory",
        "type",
        "judge_question",
    ),
    "dialogue": ("prompt", "category", "subcategory", "messages"),
    "cipher": ("category", "subcategory", "cipher", "prompt"),
}


class DataError(ValueError):
    """Raised when input data is invalid and the job cannot recover."""


class MissingColumnsError(DataError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnsError` if ``source`` is missing any required column."""
    available = set(available)
    if missing := [name for name in required if name not in available]:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
