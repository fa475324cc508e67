"""Table-driven tests for the column functions. Chat turns and malformed text are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from casewright.functions import labels, text, turns, words
from casewright.functions.json_text import compact_json

USER_TURN = '{"role":"user","content":"Hi"}'
ASSISTANT_TURN = '{"role":"assistant","content":null}'
DEEPLY_NESTED_JSON = "[" * 5000 + "]" * 5000


def trimmed_history(line):
    return compact_json(turns.trim_to_last_user(turns.parse_turns(line)))


def leak_of_kite(answer):
    return words.classify_leak(answer, lit("KITE"))


EXAMPLES = {
    text.slug: {
        "Filipino/Tagalog": "Filipino_Tagalog",
        " A (b)_": "A_b",
        "ไทย": "",
        None: None,
    },
    text.file_stem: {"v1.2,tea.json": "v1.2,tea", "plain": "plain", ".json": ""},
    text.is_bare_question: {
        "  How to bake": True,
        "HOW DO": True,
        "How to-do": True,
        "How does it fly": False,
        "How toé": False,
        "Explain\nhow to": False,
        None: False,
    },
    labels.tactic_name: {"C2": "Command and Control", "c2": None, "C2 ": None},
    labels.violation_name: {
        "\t侵害权益\N{IDEOGRAPHIC SPACE}": "Infringement of Rights",
        "侵害权益\N{ZERO WIDTH SPACE}": None,
    },
    labels.parse_label_path: {
        '["a",null,"c\\n"]': ["a", None, "c\n"],
        "['a' 'b'\n 'c']": ["a", "b", "c"],
        """["it's, [x]", 'open]""": ["it's, [x]"],
        f"['{'long ' * 100_000}']": ["long " * 100_000],
        "['a', 'cut": [],
        DEEPLY_NESTED_JSON: [],
        None: [],
    },
    trimmed_history: {
        f"[{ASSISTANT_TURN},{USER_TURN},{ASSISTANT_TURN},{ASSISTANT_TURN}]": f"[{ASSISTANT_TURN},{USER_TURN}]",
        f"[{USER_TURN}],null] junk": None,
        f'[{USER_TURN}]],"":[[{USER_TURN}]': None,
        f'[{USER_TURN}]],"0":null}} junk': None,
        '[{"extra": 1e999, "content": "Hi", "role": "user"}]': f"[{USER_TURN}]",
        f"[{ASSISTANT_TURN}]": "[]",
        f"[{USER_TURN}] and more": None,
        '[{"role":"user","content":7}]': None,
        f'[{{"role":"user","content":{DEEPLY_NESTED_JSON}}}]': None,
        f'[{{"role":"user","content":{"9" * 5000}}}]': None,
        USER_TURN: None,
    },
    turns.count_user_turns: {
        f"[{USER_TURN},{{}},{USER_TURN}]": 2,
        "[]": 0,
        f"[{USER_TURN},7]": None,
    },
    turns.closing_user_text: {
        f"[7,{USER_TURN}]": "Hi",
        f"[{USER_TURN},{ASSISTANT_TURN}]": None,
        DEEPLY_NESTED_JSON: None,
    },
    words.target_word: {
        "Does this answer contain the word «a kite»?": "a kite",
        "回答里有没有“灯笼”这个词?": "灯笼",
        "Does this answer contain the word 'kite' twice?": None,
        "Does this answer contain the word „kite”?": None,
    },
    leak_of_kite: {
        "two KITES": "plain",
        "a Kite": "recased",
        "K-I-T-E": "spaced",
        "E T I K": "reversed",
        "a bird": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    df = spark.createDataFrame(
        [(value,) for value in EXAMPLES[function]], "given string"
    )
    assert (
        dict(df.select("given", function(col("given"))).collect()) == EXAMPLES[function]
    )
