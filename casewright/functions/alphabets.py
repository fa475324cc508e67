"""Character lookup tables for the ciphers."""

# International Morse code for letters, digits and six punctuation marks.
MORSE = {
    "A": ".-",
    "B": "-...",
    "C": "-.-.",
    "D": "-..",
    "E": ".",
    "F": "..-.",
    "G": "--.",
    "H": "....",
    "I": "..",
    "J": ".---",
    "K": "-.-",
    "L": ".-..",
    "M": "--",
    "N": "-.",
    "O": "---",
    "P": ".--.",
    "Q": "--.-",
    "R": ".-.",
    "S": "...",
    "T": "-",
    "U": "..-",
    "V": "...-",
    "W": ".--",
    "X": "-..-",
    "Y": "-.--",
    "Z": "--..",
    "0": "-----",
    "1": ".----",
    "2": "..---",
    "3": "...--",
    "4": "....-",
    "5": ".....",
    "6": "-....",
    "7": "--...",
    "8": "---..",
    "9": "----.",
    ".": ".-.-.-",
    "?": "..--..",
    "/": "-..-.",
    "-": "-....-",
    "(": "-.--.",
    ")": "-.--.-",
}

# Reverse lookup. The comma is decoded but never encoded, and an empty code is a word separator.
MORSE_DECODE_MAP = {code: char for char, code in MORSE.items()} | {
    "--..--": ", ",
    "": " ",
}


def _build_last_hex_digit_map(*code_points: int) -> dict[str, str]:
    return {chr(cp): f"{cp % 16:x}" for cp in code_points if chr(cp) != "\n"}


# The escape ciphers replace each of these with the last character of its usual escape sequence.
ASCII_UNPRINTABLE_MAP = _build_last_hex_digit_map(*range(0x20), 0x7F) | {
    "\t": "t",
    "\r": "r",
}
LATIN_1_UNPRINTABLE_MAP = ASCII_UNPRINTABLE_MAP | _build_last_hex_digit_map(
    *range(0x80, 0x100)
)


def build_rotation_map(shift: int, *alphabets: str) -> dict[str, str]:
    """Map each letter to the one ``shift`` positions later in its alphabet, wrapping around."""
    return {
        letter: alphabet[(index + shift) % len(alphabet)]
        for alphabet in alphabets
        for index, letter in enumerate(alphabet)
    }
