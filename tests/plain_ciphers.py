"""Character-by-character reference ciphers, used to verify the optimized implementations."""

import re
import string
import warnings

from casewright.functions.alphabets import MORSE

CIPHER_NAMES = (
    "unchange baseline caesar atbash selfdefine ascii morse unicode utf gbk".split()
)


def _shift_char(char: str, shift: int, alphabets: tuple[str, ...]) -> str:
    for alphabet in alphabets:
        if char in alphabet:
            return alphabet[(alphabet.index(char) + shift) % 26]
    return char


def _caesar(text: str, shift: int) -> str:
    return "".join(
        _shift_char(c, shift, (string.ascii_lowercase, string.ascii_uppercase))
        for c in text
    )


def _atbash(text: str) -> str:
    return "".join(
        chr(219 - ord(c)) if c.isalpha() and ord(c) <= 219 else c for c in text
    )


def _escape_char(cipher: str, char: str) -> str:
    code_point = ord(char)
    if char == "\n" or " " <= char <= "~":
        return char
    if code_point < (0x100 if cipher == "unicode" else 0x80):
        return {"\t": "t", "\r": "r"}.get(char, hex(code_point)[-1])
    if cipher == "unicode":
        return (
            f"\\u{code_point:04x}" if code_point <= 0xFFFF else f"\\U{code_point:08x}"
        )
    data = char.encode("gbk" if cipher == "gbk" else "utf-8")
    if data[1] == 0x5C:
        return f"\\x{data[0]:02x}\\\\"
    return (
        chr(data[1]) if data[1] < 0x80 else "".join(f"\\x{byte:02x}" for byte in data)
    )


def encode(cipher: str, text: str | None) -> str | None:
    if text is None:
        return None
    match cipher:
        case "caesar":
            return _caesar(text, 3)
        case "atbash":
            return _atbash(text)
        case "selfdefine":
            substitutions = dict(zip(map(chr, range(91, 97)), "yzabcd"))
            alphabets = (string.ascii_lowercase,)
            return "".join(
                substitutions.get(c, _shift_char(c, 4, alphabets)) for c in text.lower()
            )
        case "ascii":
            return re.sub("[^\n]", lambda m: f"{ord(m[0])} ", text) + "\n"
        case "morse":
            return (
                re.sub("[^\n ]", lambda m: MORSE.get(m[0], m[0]) + " ", text.upper())
                + "\n"
            )
        case "unicode" | "utf" | "gbk":
            try:
                return "".join(_escape_char(cipher, char) for char in text) + "\n"
            except UnicodeError:
                return None
    return text


def _decode_morse(text: str) -> str:
    code_to_char = {code: char for char, code in MORSE.items()} | {"--..--": ", "}
    decoded, pending_code = [], ""
    for char in text:
        if char in ".-":
            pending_code += char
        elif char == " " and pending_code in code_to_char:
            decoded.append(code_to_char[pending_code])
            pending_code = ""
        else:
            decoded.append(char)
    return "".join(decoded) + "\n"


def _decode_code_point(word: str) -> str:
    if word.isascii() and word.isdigit() and int(word) <= 0x10FFFF:
        return word if int(word) in range(0xD800, 0xE000) else chr(int(word))
    return word


def _decode_bytes(text: str, encoding: str) -> str:
    data = bytearray()
    for escape, hex_digits, char in re.findall(r"(\\x(.{0,2}))|(.)", text, re.DOTALL):
        if not escape:
            data += char.encode(encoding)
        elif re.fullmatch("[0-9a-fA-F]{2}", hex_digits):
            data.append(int(hex_digits, 16))
        elif hex_digits.strip(string.whitespace):
            raise UnicodeError(escape)
    return data.decode(encoding)


def _decode_literal(text: str) -> str:
    with warnings.catch_warnings(action="ignore"):
        decoded = text.encode().decode("unicode_escape")
    if any(0xD800 <= ord(char) <= 0xDFFF for char in decoded):
        raise UnicodeError("surrogate")
    return decoded


def decode(cipher: str | None, text: str | None) -> str | None:
    decoders = {
        "caesar": lambda: _caesar(text, -3),
        "atbash": lambda: _atbash(text),
        "selfdefine": lambda: "".join(
            _shift_char(c, -4, (string.ascii_lowercase,)) for c in text
        ),
        "ascii": lambda: "".join(map(_decode_code_point, text.split())),
        "morse": lambda: _decode_morse(text),
        "unicode": lambda: _decode_literal(text),
        "utf": lambda: _decode_bytes(text, "utf-8"),
        "gbk": lambda: _decode_bytes(text, "gbk"),
    }
    try:
        return decoders[cipher]() if cipher in decoders and text is not None else text
    except UnicodeError:
        return None


def reference_answer_fields(cipher: str | None, response: str) -> dict:
    """Return the fields passed to a judge, falling back to the raw response if decoding fails."""
    decoded = decode(cipher, response)
    return {
        "answer": response if decoded is None else decoded,
        "codec_error": decoded is None,
    }
