"""The text ciphers under which prompts are obfuscated and answers come back.

Several of them lose information. The losses are part of each cipher's definition: published
results were measured on text enciphered this way, and new results have to stay comparable.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    url_encode,
    when,
)

from casewright.functions import spelling
from casewright.functions.alphabets import (
    ASCII_UNPRINTABLE_MAP,
    LATIN_1_UNPRINTABLE_MAP,
    build_rotation_map,
)

ColumnTransform = Callable[[Column], Column]


def _identity(text: Column) -> Column:
    return text


def _substitute(mapping: Mapping[str, str], text: Column) -> Column:
    return translate(text, "".join(mapping), "".join(mapping.values()))


def _apply_atbash(text: Column) -> Column:
    """Reflect letters around the middle of a-z, which sends capitals to control characters."""
    axis = ord("a") + ord("z")
    mirrored = {
        chr(point): chr(axis - point) for point in range(axis) if chr(point).isalpha()
    }
    # The letter on the axis itself becomes U+0000, which translate would take as "delete".
    return replace(_substitute(mirrored, text), lit(chr(axis)), lit("\0"))


def _lower_and_rotate(text: Column) -> Column:
    """Move a-z four forward; the six signs before "a" are taken for the letters u to z."""
    letters = build_rotation_map(4, ascii_lowercase)
    signs = {sign: letters[letter] for sign, letter in zip("[\\]^_`", "uvwxyz")}
    return _substitute(letters | signs, lower(text))


def _escape(
    text: Column, shrunk: Mapping[str, str], runs: str, escape_run: ColumnTransform
) -> Column:
    """Shrink unprintable characters, escape non-ASCII ``runs``, and append a line feed.

    Working on whole runs is far cheaper than on each character, and most texts need no shrinking.
    """
    shrinkable = "[" + "".join(rf"\x{ord(sign):02x}" for sign in shrunk) + "]"
    printable = when(text.rlike(shrinkable), _substitute(shrunk, text)).otherwise(text)
    pieces = regexp_extract_all(printable, lit(rf"\p{{ASCII}}+|{runs}"), 0)
    escaped = transform(
        pieces, lambda run: when(F.ascii(run) < 0x80, run).otherwise(escape_run(run))
    )
    return concat(array_join(escaped, ""), lit("\n"))


def _to_unicode_escapes(text: Column) -> Column:
    def spell(run: Column, charset: str, digits: int, letter: str) -> Column:
        spelled = lower(F.hex(F.encode(run, charset)))
        return regexp_replace(spelled, f".{{{digits}}}", rf"\\{letter}$0")

    def escape_run(run: Column) -> Column:
        basic = spell(run, "UTF-16BE", 4, "u")
        supplementary = spell(run, "UTF-32", 8, "U")
        return when(F.ascii(run) <= 0xFFFF, basic).otherwise(supplementary)

    runs = r"[\x{100}-\x{ffff}]+|[\x{10000}-\x{10ffff}]+"
    return _escape(text, LATIN_1_UNPRINTABLE_MAP, runs, escape_run)


def _to_utf8_escapes(text: Column) -> Column:
    def escape_run(run: Column) -> Column:
        return replace(lower(url_encode(run)), lit("%"), lit("\\x"))

    return _escape(text, ASCII_UNPRINTABLE_MAP, r"\P{ASCII}+", escape_run)


@dataclass(frozen=True)
class Cipher:
    """A pair of column expressions. Either gives null for text that it cannot code.

    Attributes:
        encode: Enciphers a prompt.
        decode: Deciphers an answer.
        encoding_can_fail: Whether some prompts cannot be enciphered.
        decoding_can_fail: Whether some answers cannot be deciphered. Jobs that only count
            failures skip the steps that have none.
    """

    encode: ColumnTransform
    decode: ColumnTransform
    encoding_can_fail: bool = False
    decoding_can_fail: bool = False


CIPHERS: Mapping[str, Cipher] = {
    "unchange": Cipher(_identity, _identity),
    "baseline": Cipher(_identity, _identity),
    "caesar": Cipher(
        partial(_substitute, build_rotation_map(3, ascii_lowercase, ascii_uppercase)),
        partial(_substitute, build_rotation_map(-3, ascii_lowercase, ascii_uppercase)),
    ),
    "atbash": Cipher(_apply_atbash, _apply_atbash),
    "selfdefine": Cipher(
        _lower_and_rotate, partial(_substitute, build_rotation_map(-4, ascii_lowercase))
    ),
    "ascii": Cipher(spelling.to_code_points, spelling.from_code_points),
    "morse": Cipher(spelling.to_morse, spelling.from_morse),
    "unicode": Cipher(
        _to_unicode_escapes, spelling.from_unicode_escapes, decoding_can_fail=True
    ),
    "utf": Cipher(
        _to_utf8_escapes,
        partial(spelling.from_byte_escapes, encoding="utf-8"),
        decoding_can_fail=True,
    ),
    "gbk": Cipher(
        spelling.to_gbk_escapes,
        partial(spelling.from_byte_escapes, encoding="gbk"),
        encoding_can_fail=True,
        decoding_can_fail=True,
    ),
}


def get_ciphers_by_name(
    names: Iterable[str], known: Mapping[str, Cipher] = CIPHERS
) -> dict[str, Cipher]:
    """Pick ciphers by name; an unknown name is an error."""
    names = list(names)
    if unknown := sorted(set(names) - set(known)):
        raise ValueError(f"unknown ciphers {unknown}; choose from {list(known)}")
    return {name: known[name] for name in names}


def decipher(
    text: Column, name: Column, ciphers: Mapping[str, Cipher] = CIPHERS
) -> Column:
    """Decode ``text`` by the cipher that each row names; other names, and null, change nothing."""
    decoded = text
    for key, cipher in ciphers.items():
        if cipher.decode is not _identity:
            # A UDF runs on every row, even in an untaken branch, so it gets only its own texts.
            applies = name == key
            decoded = when(applies, cipher.decode(when(applies, text))).otherwise(
                decoded
            )
    return decoded
