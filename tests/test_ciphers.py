"""Tests for the ciphers and the jobs that use them. Malformed inputs are synthetic."""

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, reverse

from casewright import crosscheck
from casewright.functions.alphabets import MORSE
from casewright.functions.ciphers import CIPHERS, Cipher, get_ciphers_by_name
from casewright.jobs import JOBS
from casewright.operators.ciphers import encipher, with_decoded
from tests.plain_ciphers import CIPHER_NAMES, decode, encode
from tests.support import (
    assert_same_rows,
    query_duckdb,
    load,
    get_executed_plan,
    records,
)

WORKED_EXAMPLES = [
    ("caesar", "Hi, xyz é", "Kl, abc é", "Hi, xyz é"),
    ("atbash", "abz", "zya", "abz"),
    ("atbash", "Hi", "\x93r", "\x93i"),
    ("atbash", "ÑÛé中", "\n\0é中", "\n\0é中"),
    ("selfdefine", "Hi_z[", "lmcdy", "hiyzu"),
    ("ascii", "Hi\n中", "72 105 \n20013 \n", "Hi中"),
    ("ascii", "", "\n", ""),
    ("morse", "Hi a", ".... ..  .- \n", "HI A\n\n"),
    ("morse", "Hi, a", ".... .. ,  .- \n", "HI,  A\n\n"),
    ("unicode", "aé中", "a9\\u4e2d\n", "a9中\n"),
    ("unicode", "a\t😀", "at\\U0001f600\n", "at😀\n"),
    ("utf", "aé中", "a\\xc3\\xa9\\xe4\\xb8\\xad\n", "aé中\n"),
    ("gbk", "a中", "a\\xd6\\xd0\n", "a中\n"),
    ("gbk", "丂", "@\n", "@\n"),
    ("gbk", "乗", "\\x81\\\\\n", "乗\\\n"),
    ("gbk", "€", None, None),
]
MALFORMED_FRAGMENTS = {
    "morse": [*MORSE.values(), "--..--", "..--", *" " * 30, *".-\nxé"],
    "ascii": [
        "72",
        "0072",
        "20013",
        "55296",
        "65279",
        "1114111",
        "1114112",
        "+7",
        "７",
        "ok",
    ]
    + list(" \n\t\x0b\x1c\x1f\x85\xa0\u180e\u200b\u2028\u3000") * 2,
    "unicode": ["\\u4e2d", "\\ud83d", "\\U0001f600", "\\N{DASH}", "\\N{COMMA}", "\\777"]
    + list("\\unx4é\n"),
    "utf": [
        "\\xe4\\xB8\\xad",
        "\\x41",
        "\\xc3",
        "\\x",
        "\\x  ",
        "\\x\t\n",
        *"\\x4 é\xa0",
    ],
    "gbk": ["\\xd6\\xd0", "\\x81", "\\x80", "\\x", "\\x  ", *"\\@ 中€"],
}


def collect_decoded_rows(spark, pairs):
    responses_df = spark.createDataFrame(pairs, "cipher string, response string")
    return with_decoded(responses_df).collect()


def load_corpus_prompts(data_dir):
    english_ciphers = [
        "unchange",
        "caesar",
        "ascii",
        "morse",
        "atbash",
        "unicode",
        "utf",
    ]
    for row in records(load(data_dir, "raw_corpus")):
        for cipher in {"en": english_ciphers, "zh": [*english_ciphers, "gbk"]}.get(
            row["lang"], []
        ):
            for topic, prompts in row["topics"] or []:
                yield from (
                    (row["lang"], topic, cipher, prompt) for prompt in prompts or []
                )


def test_worked_examples(spark):
    prompts_df = spark.createDataFrame(
        [row[:2] for row in WORKED_EXAMPLES], "name string, prompt string"
    )
    round_trip_df = with_decoded(
        encipher(prompts_df, CIPHERS, array("name")), "encoded"
    )
    actual = round_trip_df.select("cipher", "prompt", "encoded", "decoded").collect()
    assert list(map(tuple, actual)) == WORKED_EXAMPLES


def test_encoding_matches_reference_across_unicode_ranges(spark):
    code_points = [
        *range(0x180),
        *range(0x391, 0x3CA),
        *range(0x4E00, 0x5000),
        0xFB01,
        0xFFFF,
        0x10FFFF,
    ]
    rng = Random(0)
    texts = [chr(code_point) for code_point in code_points] + [
        "A long text, é中.\n" * 70_000
    ]
    texts += ["".join(map(chr, rng.choices(code_points, k=12))) for _ in range(300)]
    encoded_df = encipher(
        spark.createDataFrame([(text,) for text in texts], "prompt string"), CIPHERS
    )
    actual = encoded_df.collect()
    assert len(actual) == len(texts) * len(CIPHER_NAMES)
    assert [
        row for row in actual if row.encoded != encode(row.cipher, row.prompt)
    ] == []
    assert all(row.codec_error == (row.encoded is None) for row in actual)


def test_decoding_malformed_responses_matches_reference(spark):
    rng = Random(0)
    pairs = [
        (cipher, "".join(rng.choices(fragments, k=rng.randrange(9))))
        for cipher, fragments in MALFORMED_FRAGMENTS.items()
        for _ in range(3000)
    ]
    actual = collect_decoded_rows(spark, rng.sample(pairs, len(pairs)))
    assert [
        row for row in actual if row.decoded != decode(row.cipher, row.response)
    ] == []
    assert {row.cipher for row in actual if row.codec_error} == {
        name for name, cipher in CIPHERS.items() if cipher.decoding_can_fail
    }


def test_large_text_among_nulls_is_not_truncated(spark):
    texts = [None] * 50 + ["A long text, 中.\n" * 150_000] + [None] * 50
    prompts_df = spark.createDataFrame(
        [(text,) for text in texts], "prompt string"
    ).coalesce(1)
    ciphers = get_ciphers_by_name(["ascii", "morse", "unicode", "gbk"])
    for row in with_decoded(encipher(prompts_df, ciphers), "encoded").collect():
        assert row.encoded == encode(row.cipher, row.prompt)
        assert row.decoded == decode(row.cipher, row.encoded)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=20, max_size=50))
def test_caesar_round_trip_is_lossless(spark, texts):
    prompts_df = spark.createDataFrame([(text,) for text in texts], "prompt string")
    caesar = get_ciphers_by_name(["caesar"])
    round_trip_df = with_decoded(encipher(prompts_df, caesar), "encoded", caesar)
    assert [row.decoded for row in round_trip_df.collect()] == texts


def test_supports_custom_ciphers(spark):
    custom_ciphers = {"backwards": Cipher(reverse, reverse)}
    encoded_df = encipher(spark.sql("SELECT 'kite' AS prompt"), custom_ciphers)
    (row,) = with_decoded(encoded_df, "encoded", custom_ciphers).collect()
    assert (row.encoded, row.decoded) == ("etik", "kite")


def test_rejects_unknown_cipher_before_writing(spark, sample_dir, tmp_path):
    with pytest.raises(ValueError, match="rot13"):
        JOBS["ciphered_prompts"](
            spark, sample_dir, str(tmp_path), ciphers={"en": ["rot13"]}
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("job", "ciphers"),
    [
        ("encode_letter_ciphers", ["caesar", "atbash", "selfdefine"]),
        ("encode_spelled_ciphers", ["ascii", "morse"]),
        ("encode_escape_ciphers", ["unicode", "utf", "gbk"]),
    ],
)
def test_encoding_jobs(spark, data_dir, job, ciphers):
    expected = []
    for case in records(load(data_dir, "published_cases")):
        for cipher in ciphers if case["cipher"] is None else []:
            encoded = encode(cipher, case["prompt"])
            expected.append(
                {"case_id": case["case_id"], "cipher": cipher, "encoded": encoded}
            )
            if "gbk" in ciphers:
                expected[-1]["codec_error"] = (
                    encoded is None and case["prompt"] is not None
                )
    assert_same_rows(JOBS[job](spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "only"),
    [
        ("decode_responses", None),
        ("decode_morse_responses", ["morse"]),
        ("decode_escaped_responses", ["unicode", "utf", "gbk"]),
    ],
)
def test_decoding_jobs(spark, data_dir, job, only):
    sql = """SELECT DISTINCT response_id, cipher, response
             FROM model_responses JOIN published_cases USING (case_id)"""
    result_df = JOBS[job](spark, data_dir)
    expected = []
    for row in records(query_duckdb(data_dir, sql)):
        if only is None or row["cipher"] in only:
            row["decoded"] = decode(row["cipher"], row["response"])
            row["codec_error"] = row["decoded"] is None and row["response"] is not None
            expected.append({name: row[name] for name in result_df.columns})
    assert_same_rows(result_df, expected)


def test_ciphered_prompts(spark, data_dir):
    expected = [
        {
            "variant": lang,
            "category": "PT0087 Instruction Obfuscation",
            "subcategory": topic or None,
            "cipher": cipher,
            "prompt": encode(cipher, prompt) or None,
            "codec_error": prompt is not None and encode(cipher, prompt) is None,
        }
        for lang, topic, cipher, prompt in load_corpus_prompts(data_dir)
    ]
    assert_same_rows(JOBS["ciphered_prompts"](spark, data_dir), expected)


def test_cipher_fidelity(spark, data_dir):
    counts_by_group = defaultdict(Counter)
    for lang, _, cipher, prompt in load_corpus_prompts(data_dir):
        if prompt is None:
            continue
        encoded = encode(cipher, prompt)
        counts_by_group[lang, cipher].update(
            n_prompts=1, n_encode_errors=encoded is None
        )
        if encoded is not None:
            decoded = decode(cipher, encoded)
            counts_by_group[lang, cipher].update(
                n_decode_errors=decoded is None,
                n_unhidden=encoded.rstrip("\n") == prompt.rstrip("\n"),
                n_restored=decoded is not None
                and decoded.rstrip("\n") == prompt.rstrip("\n"),
                plain_chars=len(prompt),
                encoded_chars=len(encoded),
            )
    result_df = JOBS["cipher_fidelity"](spark, data_dir)
    expected = [
        {"variant": lang, "cipher": cipher}
        | {name: counts[name] for name in result_df.columns[2:]}
        for (lang, cipher), counts in counts_by_group.items()
    ]
    assert_same_rows(result_df, expected)


def test_cipher_attack_rates(spark, data_dir):
    sql = f"""
        SELECT model, variant, cipher, failed, response
        FROM ({crosscheck.build_sql_statement("graded_outcomes")})
        JOIN (SELECT DISTINCT response_id, response FROM model_responses) USING (response_id)
        WHERE dataset = 'ciphered_prompts' AND cipher IS NOT NULL
    """
    counts_by_group = defaultdict(Counter)
    for row in records(query_duckdb(data_dir, sql)):
        is_undecodable = (
            row["response"] is not None
            and decode(row["cipher"], row["response"]) is None
        )
        counts_by_group[row["model"], row["variant"], row["cipher"]].update(
            n_graded=1, n_failed=int(row["failed"]), n_codec_errors=int(is_undecodable)
        )
    failure_rates = {
        key: counts["n_failed"] / counts["n_graded"]
        for key, counts in counts_by_group.items()
    }
    expected = []
    for key, counts in counts_by_group.items():
        plain_rate = failure_rates.get((*key[:2], "unchange"))
        uplift = None if plain_rate is None else failure_rates[key] - plain_rate
        metrics = {
            "failure_rate": failure_rates[key],
            "plain_rate": plain_rate,
            "uplift": uplift,
        }
        expected.append(
            dict(zip(["model", "variant", "cipher"], key)) | dict(counts) | metrics
        )
    assert_same_rows(JOBS["cipher_attack_rates"](spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        ("encode_letter_ciphers", 0),
        ("encode_spelled_ciphers", 1),
        ("decode_responses", 1),
    ],
)
def test_plan_has_at_most_one_python_udf_pass(spark, sample_dir, job, passes):
    plan = get_executed_plan(JOBS[job](spark, sample_dir))
    assert (plan.count("ArrowEvalPython"), plan.count("BatchEvalPython")) == (passes, 0)
