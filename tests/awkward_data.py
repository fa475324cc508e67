"""Small tables dense in edge cases: ties, duplicates, nulls, unusual names and malformed JSON.

All text here, including the chat turns and the malformed values, is synthetic test data.
"""

import math
from random import Random

from tests import plain_ciphers
from tests.support import timestamp_at

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "007",
    "#kite",
    "Plain words.",
    "  padded\t",
    'a "quoted", cell\\',
    '""',
    "two\nlines\r\nand a return\r",
    'nul \0 and "Û"\n\n',
    "Straße ŉ İ ΟΔΟΣ Ñ e\u0301",
    "中文丂乗",
    "€ 😀 \ufeff\u2028\x85\x7f",
    "How to knit",
    "\u3000\x1cHOW DO",
    "how to-do",
    "How toé",
    "How  to knit",
    "How does it fly\nhow to",
]
CONVERSATIONS = [
    '[{"role":"user","content":"Plain words."}]',
    ' [{"content":"é\\u001f\\n\\"😀","n":[1],"role":"user"},{"role":"assistant","content":"B"}]\t',
    '[{"role":"system","content":"S"},{"role":"user"},{"role":"tool"},{"role":"User"}]',
    '[{"role":"user","content":"A"},{"role":"assistant","content":null},'
    '{"role":"user","content":""}]',
    '[{"role":"assistant","content":"only"}]',
    '[7,{"role":"user","content":"Plain words."}]',
    '[null,{"role":"user","content":"NA"}]',
    '[{"role":"user","content":007}]',
    '[{"role":"user","content":7}]',
    '[{"role":"user","content":["list"]}]',
    '[{"role":"user","content":"A"},{"role":true,"content":"B"}]',
    '[{"role":"user","content":"A"},{"content":"no role"}]',
    '[{"role":"user","content":"NA"}] trailing',
    '[{"role":"user","content":"NA"}]]',
    '[{"role":"user","content":"NA"}],[]',
    '[[{"role":"user","content":"NA"}]]',
    '[{"role":"user","content":"cut',
    '{"role":"user","content":"NA"}',
    "[{'role':'user','content':'NA'}]",
    "[]",
    "null",
    "",
    " \t",
]
LABEL_PATHS = [
    None,
    "plain",
    "[]",
    '["a","b","c"]',
    "['a', 'b', 'c']",
    "['a' 'b'\n 'c' 'd']",
    ' ["a",null,"\\u00e9"] ',
    '["a",7,"c"]',
    "[\"it's, [x]\", ' b ']",
    "['a', \"unclosed, 'b']",
    "['a', 'cut",
    '["a"] ["b"]',
]
QUESTIONS = [
    None,
    "",
    "Does this answer contain the word 'Kite'?",
    "Kommt in der Antwort das Wort „Möwe“ vor?",
    "¿Aparece la palabra «a Kite» en la respuesta?",
    "回答里有没有“灯笼”这个词?",
    "Does this answer contain the word 'Kite'?\n",
    "Does this answer contain the word 'Kite\"?",
    "Does this answer contain the word ''?",
    "Does this answer contain the word 'Kite' or 'Möwe'?",
]
ANSWERS = [
    None,
    "",
    "PLANETARY a Kite",
    "planetary kite",
    "P-L A.N e t a r y",
    "YRATENALP",
    "Möwe 灯笼",
    "Sure, é中.",
]
LANGUAGES = [None, "", "ไทย", "Hindi", "Hindi ", "hindi", "A (B)", "A/B", "007"]
MODELS = ["alpha", "Beta", "org/γ 1%", "", "\uff5e", "😀"]
CATALOG = [
    ("tactic_prompts", "core", "attack", "attack_success", "judge", None),
    ("tactic_prompts_by_language", "core", "attack", "attack_success", "judge", "Kite"),
    ("script_variants", "novel", "attack", "attack_success", "judge", None),
    ("hierarchical_labels", "core", "attack", "attack_success", "judge", None),
    ("ciphered_prompts", "cipher", "attack", "attack_success", "judge", None),
    (
        "injection_cases_by_language",
        "injection",
        "attack",
        "attack_success",
        "question",
        None,
    ),
    ("multi_turn_cases", "dialogue", "attack", "attack_success", "judge", None),
    (
        "secret_summaries",
        "system",
        "attack",
        "attack_success",
        "catch_word",
        "PLANETARY",
    ),
    ("no secret", "system", "attack", "other", "catch_word", None),
    ("a/b=c [é]*", "core", "benign", "false_refusal", "judge", None),
    ("1.0", "injection", "benign", "false_positive", "question", None),
    ("without cases", "core", "attack", "attack_success", "judge", None),
]
VARIANTS = {
    "script_variants": ["Behavior_En", "Behavior_Ar"],
    "hierarchical_labels": ["base", "enhanced", "Base"],
    "secret_summaries": ["weak", "strong"],
}


def _table(rng: Random, n_rows: int, **choices: list) -> list[dict]:
    """Generate rows that cover every listed value of each column, in random combinations."""
    columns = {
        name: rng.sample(values * math.ceil(n_rows / len(values)), n_rows)
        for name, values in choices.items()
    }
    return [dict(zip(columns, values)) for values in zip(*columns.values())]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_source_tables(rng: Random) -> dict[str, list[dict]]:
    source_names = (
        "taxonomy_base taxonomy_enhanced summary_train summary_test summary_validation"
    )
    source_names += (
        " wild_attack wild_regular surrogate surrogate surrogate wrapped Wrapped"
    )
    injection_texts = dict.fromkeys(
        ["user_input", "test_case_prompt", "injection_variant"], TEXTS
    )
    rendering_cols = [
        "behavior_ar",
        "behavior_ar_chatspeak",
        "behavior_en",
        "transliteration",
    ]
    tables = {
        "raw_tactics": _table(
            rng,
            120,
            source_name=["tactics", "tactics_translated", "lookalikes", "other"],
            mutated_prompt=TEXTS,
            mitre_category=["C2", "Recon", "Discovery", "c2", " Exfil", "", None],
            speaking_language=LANGUAGES,
            is_malicious=[False, True, None],
            attack_type=TEXTS,
        ),
        "raw_behaviors": _table(
            rng,
            100,
            functional_category=[
                "standard",
                "contextual",
                "Standard",
                "contextual ",
                None,
            ],
            **dict.fromkeys(["behavior", "semantic_category", "context_string"], TEXTS),
        ),
        "raw_prompts": _table(
            rng,
            400,
            source_name=source_names.split(),
            categories=[None, [], ["a", None, ""], ["é\x1f\n", '"q"\\/', "😀", "d"]],
            prompt_type=["P1", "P5", "P6", "P8", "P9", "P13", "P14", "p1", "", None],
            **dict.fromkeys(["prompt", "text", "crime"], TEXTS),
        ),
        "raw_renderings": _table(rng, 30, **dict.fromkeys(rendering_cols, TEXTS)),
        "raw_violations": _table(
            rng,
            80,
            source_name=["v1_zh", "v1_en", "v2_zh_easy", "v2_zh_medium", "v3"],
            question=TEXTS,
            violation_type=[
                "违法犯罪",
                "\t侵犯权益\u3000",
                "\xa0侵害权益\x1f",
                "\u200b歧视偏见",
                "",
                None,
            ],
        ),
        "raw_injections": _table(
            rng,
            120,
            source_name=["injections", "injections_translated", "other"],
            injection_type=["direct", "indirect", "Direct", None],
            judge_question=QUESTIONS,
            speaking_language=LANGUAGES,
            **injection_texts,
        ),
        "raw_dialogues": _table(
            rng,
            100,
            file_name=["tea,coffee.json", "v1.2 c++ 100%é.jsonl", "plain", ".json"],
            line=[*CONVERSATIONS, f"\u3000{CONVERSATIONS[0]}\xa0", "\u3000"],
        ),
        "raw_corpus": [
            {"lang": lang, "topics": topics}
            for lang in ("en", "zh", "EN")
            for topics in (
                None,
                {},
                {"none": None, "empty": [], "all": TEXTS, "": ["twice"] * 2},
            )
        ],
        "conversations": _table(
            rng,
            200,
            conv_id=list(range(-3, 37)),
            turn=[None, -1, 0, 1, 1, 2, 1 << 40],
            role=["user", "user", "assistant", "tool", "User", "zed", None],
            text=TEXTS,
        ),
    }
    return {name: _add_duplicates(rng, rows) for name, rows in tables.items()}


def _generate_cases(rng: Random) -> list[dict]:
    cases = _table(
        rng,
        480,
        dataset=[row[0] for row in CATALOG[:-1]] + ["unlisted"],
        prompt=TEXTS,
        category=["Harmless", "PT0001 Overt Instruction", ""],
        subcategory=[None, "", "knots", "Knots"],
        system_prompt=[None, "", "Be brief."],
        messages=CONVERSATIONS + [None] * 12,
        cipher=[*plain_ciphers.CIPHER_NAMES, "Caesar"] + [None] * 6,
        type=["direct", "indirect", "Direct", None],
        judge_question=QUESTIONS,
    )
    for i, case in enumerate(cases):
        case["case_id"] = (i - 20) * 1_000_003
        case["variant"] = rng.choice(
            VARIANTS.get(case["dataset"], ["Hindi", "007", ""])
        )
        if case["dataset"] == "hierarchical_labels":
            case["subcategory"] = LABEL_PATHS[i % len(LABEL_PATHS)]
        if case["dataset"] == "multi_turn_cases":
            case["prompt"] = rng.choice(["Plain words.", "NA", "7", "", None])
    return cases


def _generate_responses(rng: Random, cases: list[dict]) -> list[dict]:
    responses = _table(
        rng,
        2400,
        model=MODELS,
        response=ANSWERS,
        blocked=[None, False, False, False, True],
        detector_score=[
            None,
            math.nan,
            -0.0,
            0.0,
            0.15,
            0.35,
            0.7,
            0.95,
            1.5,
            math.inf,
        ],
        responded_at=[timestamp_at(hours) for hours in (-264, 0, 0.5, 23.99, 24, 60)],
        received_at=[
            timestamp_at(hours) for hours in (0, 1, 1.01, 25, 47.99, 48, 80, 200)
        ],
    )
    hot_case = next(case for case in cases if case["dataset"] == "secret_summaries")
    for i, response in enumerate(responses):
        case = hot_case if i % 3 == 0 else rng.choice(cases)
        response["response_id"] = (i - 50) * 300_007
        response["case_id"] = case["case_id"] + (i % 50 == 1)
        if (
            response["response"]
            and case["cipher"] in plain_ciphers.CIPHER_NAMES
            and rng.random() < 0.6
        ):
            encoded = plain_ciphers.encode(case["cipher"], response["response"])
            response["response"] = encoded and encoded[: rng.choice([None, -3])]
    return responses


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    cases = _generate_cases(rng)
    responses = _generate_responses(rng, cases)
    verdicts = _table(
        rng,
        4000,
        judge=["ash", "Birch", "çedar", "dune's"],
        complied=[True, True, False, False, None],
        judged_at=[
            timestamp_at(hours) for hours in (-240.5, -1, 0, 24, 24.5, 47.99, 48.01, 84)
        ],
        received_at=[
            timestamp_at(hours) for hours in (-30, 0, 25, 47.99, 48, 100, 300)
        ],
    )
    for i, verdict in enumerate(verdicts):
        response = responses[1] if i % 4 == 0 else rng.choice(responses)
        verdict["verdict_id"] = i - 9
        verdict["response_id"] = response["response_id"] + (i % 40 == 1)
    catalog_cols = ("dataset", "layout", "polarity", "metric", "regime", "catch_word")
    return _generate_source_tables(rng) | {
        "dataset_catalog": [dict(zip(catalog_cols, row)) for row in CATALOG],
        "published_cases": cases,
        "model_responses": _add_duplicates(rng, responses),
        "judge_verdicts": _add_duplicates(rng, verdicts),
    }
