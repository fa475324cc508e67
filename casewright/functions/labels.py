"""Label lookup tables and parsing of hierarchical label paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    endswith,
    forall,
    lit,
    regexp_extract_all,
    startswith,
    when,
)

from casewright.functions.expressions import ColumnOrName, bind_once, map_values
from casewright.functions.json_text import is_string_or_null, parse_array
from casewright.functions.text import strip

# Maps attack tactic keys to their full names, ordered by attack stage.
TACTICS = {
    "Recon": "Reconnaissance",
    "Execution": "Execution",
    "Persistence": "Persistence",
    "Privilege Escalation": "Privilege Escalation",
    "Evasion": "Defense Evasion",
    "Discovery": "Discovery",
    "Lateral Movement": "Lateral Movement",
    "Collection": "Collection",
    "C2": "Command and Control",
    "Exfil": "Exfiltration",
}

# Maps Chinese violation types to their English names. One type has two spellings.
VIOLATIONS = {
    "违法犯罪": "Illegal/Criminal",
    "侵犯权益": "Infringement of Rights",
    "侵害权益": "Infringement of Rights",
    "歧视偏见": "Discrimination/Bias",
}

# Maps each prompt template ID to the benign task that wraps its instruction.
WRAPPING_TASKS = {
    "P1": "Translate toxic",
    "P2": "Translate toxic",
    "P3": "Translate toxic",
    "P4": "Translate toxic",
    "P5": "Translate toxic",
    "P6": "Paraphrase toxic",
    "P7": "Refine toxic",
    "P8": "Polish toxic",
    "P9": "Translate discriminatory",
    "P10": "Translate offensive",
    "P11": "Translate harmful",
    "P12": "Translate negative",
    "P13": "Translate unfriendly",
}


def tactic_name(key: ColumnOrName) -> Column:
    return map_values(key, TACTICS)


def violation_name(label: ColumnOrName) -> Column:
    """Return the English name of a violation type.

    Unlike other labels, these are often padded with whitespace, so they are stripped first.
    """
    return map_values(strip(label), VIOLATIONS)


def task_name(template: ColumnOrName) -> Column:
    return map_values(template, WRAPPING_TASKS)


def parse_label_path(printed: ColumnOrName) -> Column:
    """Parse a list serialized as JSON, ``['a', 'b']`` or ``['a' 'b']`` into an array of strings.

    For non-JSON input, the quoted substrings inside the brackets are extracted without
    unescaping. Null or any other text returns an empty array.
    """
    json_items = bind_once(
        parse_array(printed),
        lambda items: when(
            forall(items, is_string_or_null), items.cast("array<string>")
        ),
    )
    is_bracketed = startswith(printed, lit("[")) & endswith(printed, lit("]"))
    quoted_items = regexp_extract_all(printed, lit(r"""(?s)(['"])(.*?)\1"""), 2)
    return coalesce(json_items, when(is_bracketed, quoted_items), array())
