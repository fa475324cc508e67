"""Synthetic training data for the PII tagger, for use until you have your own labelled data.

All lines, names, numbers and keys are randomly generated; none come from real people.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casewright.llm.word_shapes import CUE_WORDS

# Template syntax: ``<...>`` is the labelled span, ``{...}`` a random word and ``#`` a random digit.
PII_TEMPLATES = {
    "name": (
        "{Title}. <{Word}>",
        "{Title}. <{Word} {Word}>",
        "{Title} <{Word} {Word}>",
        "{Title} <{Given_name} {Word}>",
        "{Naming}: <{Word} {Word}>",
        "{Naming} <{Word} {Word}-{Word}>",
        "my name is <{Word} {Word}>",
        "<{Given_name} {Word}>",
        "<{Given_name} {Letter}. {Word}>",
        "<{Name} {Name}> {acting}",
        "<{Name} {Name}>, {word}",
        "{word}\n<{Name} {Name}>\n{word}",
        "<{Name} {Name}> {grammar}",
        "{word} <{Name} {Name}>",
        "{grammar} <{Name} {Name}>",
        "{Grammar} <{Name} {Name}>",
        "{word}, <{Name} {Name}>, {placing}",
        "{grammar} <{Name} {Name}-{Name}>",
        "{word} <{Name} {Letter}. {Name}>",
        "{word}. <{Name} {Name}> {acting}",
        "{Title}. <{Name} {particle} {Name}>",
    ),
    "address": (
        "<## {Word} {Street}>",
        "<#### {Word} {Street}>",
        "<### {Word} {Word} {Street}>",
        "<# {Word} {Street}, {Word}, {Letter}{Letter} #####>",
    ),
    "phone": (
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "<+# (###) ###-####>",
        "{calling} <###-####>",
        "{Calling}: <### #### ####>",
        "{Calling}: <##########>",
        "{calling} <## ## ## ## ##>",
        "{calling} <## ## ## ## ## {pairs}>",
    ),
    "birth_date": (
        "{birth} <####-##-##>",
        "{Birth}: <##/##/####>",
        "{birth} on <##.##.####>",
        "{birth} on <## {Month} ####>",
        "{birth} <{Month} #, ####>",
    ),
    "id_number": (
        "<###-##-####>",
        "{Identity}: <#########>",
        "{identity} no. <{Letter}########>",
    ),
    "account": (
        "<{Letter}{Letter}## #### #### #### #### ##>",
        "<{Letter}{Letter}####################>",
        "{Bank}: <##########>",
    ),
    "secret": (
        '{secret} = "<{hex}>"',
        '{SECRET} = "<{HEX}>"',
        "{secret}=<{code}>",
        "{Secret}: <{code}>",
        "{secret} is <{hex}>",
    ),
}
# Text that resembles PII but must not be tagged.
HARD_NEGATIVE_TEMPLATES = (
    "{Thing} {Word}",
    "{Word} {Thing}",
    "{Word} {Word} {Thing}",
    "{Thing} {Thing} {Word}",
    "{Naming} {Thing} {Thing}",
    "{Naming} {Word} {Thing}",
    "{Naming} {Thing}",
    "{placing} {Name} {Name}",
    "{Placing} {Name} {Name}",
    "{grammar} {Thing} {Name}",
    "{grammar} {Name} {Thing}",
    "{grammar} {Word} {grammar}",
    "{grammar} ####-##-##",
    "{word}. {Word} {grammar} {placing}",
    "{word}. {Grammar} {placing} {grammar}",
    "{word}. {Name} {Name} {name}",
    "{word}.\n{Name} {Name} {name}",
    "{word}.\n{Name} {Name}.\n{Word}",
    "{Placing} {Word}",
    "{Grammar} {Word}",
    "{Word} {Grammar}",
    "{Word} {Placing}",
    "{word} {Word} {word}",
    "{Word} {particle} {word}",
    "{Word}, {Word}",
    "{Word}. {Word}",
    "{word}. {Word}. {Word}. {Word} {word}",
    "{Word} {Word} {Word} {Word}",
    "{Word}: {Word} {word}",
    "{word} {pairs}",
    "{word}. {Word}. {Word}",
    "{WORD} {WORD}-{WORD} #.#",
    "{word} | {word} | {Word}",
    "{Word} #",
    "## {Word} {Thing}",
    "{Word} {Street}",
    "{Street}. {Word}",
    "{Letter}. {Word}",
    "in ####",
    "#.#.##",
    "###.##.###.##",
    "####-##-##",
    "##/##/####",
    "on ##.##.####",
    "on ## {Month} ####",
    "{Month} #, ####",
    "###-###",
    "####-####",
    "#,###.##",
    "## ### ## ####",
    "#########",
    "##########",
    "################",
    "#### #### #### ####",
    "{word}.##@{word}.{word}",
    "{word} {hex}",
    '{word} = "{word}"',
    "{word}. {Word} {acting}",
    *(f"{{{cue}}} {{word}}" for cue in CUE_WORDS),
    *(f"{{{cue.capitalize()}}} {{word}}" for cue in CUE_WORDS),
)
LABELLED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "word": lambda: random_string(
            string.ascii_lowercase, 1, rng.choice((5, 9, 9, 20))
        ),
        "name": lambda: random_string(
            string.ascii_lowercase, 3, rng.choice((6, 8, 11))
        ),
        "pairs": lambda: _fill_template(" ".join(["##"] * 5 * rng.randint(1, 8)), rng),
        "letter": lambda: random_string(string.ascii_lowercase, 1, 1),
        "marks": lambda: random_string("!#$%&*+.?@^~", 1, 4),
        "hex": lambda: random_string("0123456789abcdef", 24, 64),
        "code": lambda: random_string(string.ascii_letters + string.digits * 2, 16, 48),
    }

    def fill_placeholder(match: re.Match) -> str:
        if (placeholder := match[1]) is None:
            return rng.choice(string.digits)
        name = placeholder.lower()
        if placeholder == "word" and rng.random() < 0.3:
            name = rng.choice(("grammar", "grammar", "placing", "particle"))
        word = (
            generators[name]()
            if name in generators
            else rng.choice(CUE_WORDS[name].split())
        )
        return (
            word
            if placeholder.islower()
            else word.upper() if placeholder.isupper() else word.capitalize()
        )

    return re.sub(r"\{(\w+)\}|#", fill_placeholder, template)


def _generate_noise_template(rng: random.Random) -> str:
    """Build a template like a headline, list or all-caps line, with occasional cue words."""
    case_fns = rng.sample((str.lower, str.capitalize, str.upper), rng.randint(1, 2))
    suffix = rng.choice(("", "", ",", ".", "!", "{marks}", "{marks}"))
    placeholders = rng.choices(
        ("word", "letter", "street"), (20, 2, 1), k=rng.randint(5, 24)
    )
    return " ".join(
        f"{{{rng.choice(case_fns)(placeholder)}}}{suffix}"
        for placeholder in placeholders
    )


def generate_labelled_lines(n_lines: int, seed: int = 0) -> Iterator[dict]:
    """Yield records of ``text`` and ``spans`` that mix filler words, PII and hard negatives."""
    rng = random.Random(seed)
    positives = [
        (kind, template)
        for kind, templates in PII_TEMPLATES.items()
        for template in templates
    ]
    for _ in range(n_lines):
        text = _fill_template(rng.choice(("", "", "{Word}, ", "{Word} {word} ")), rng)
        spans = []
        for _ in range(rng.randint(1, 3)):
            if rng.random() < 0.45:
                kind, template = rng.choice(positives)
                before, span, after = re.split("[<>]", _fill_template(template, rng))
                start = len(text + before)
                spans.append({"kind": kind, "start": start, "end": start + len(span)})
                text += before + span + after
            else:
                is_noise = rng.random() < 0.25
                text += _fill_template(
                    (
                        _generate_noise_template(rng)
                        if is_noise
                        else rng.choice(HARD_NEGATIVE_TEMPLATES)
                    ),
                    rng,
                )
            suffix = rng.choice((" {word}",) * 3 + (",", ".", "!", ". {Word} {word}"))
            text += (
                _fill_template(suffix + " {word}" * rng.choice((0, 0, 1, 1, 2, 3)), rng)
                + " "
            )
        yield {"text": text.rstrip(), "spans": spans}


def create_synthetic_training_df(
    spark: SparkSession, n_lines: int = 3_000
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(generate_labelled_lines(n_lines)), LABELLED_SCHEMA)
    )
