"""Word-shape features for each word of a text and its neighbours on the same line.

A linear-chain tagger cannot model run lengths, so each word also gets features for the length of
its run of capitalised words or numbers, and for the cue preceding that run. These distinguish a
name from a headline, and a list of phone numbers from a row of figures.
"""

import re
import string
import zlib
from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa

from casewright.llm.arrays import sizes_to_offsets, map_characters, mark_run_starts

# Context words that precede or form part of PII, grouped by category.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "naming": "name dear signed sincerely regards contact attn author patient nom nombre",
    "given_name": "alice anna carlos david emma hans james jane jean john laura maria marie mary "
    "michael paul peter pierre robert sarah thomas william",
    "street": "street st road rd avenue ave lane drive boulevard blvd",
    "calling": "tel phone telephone mobile cell fax call telefon téléphone teléfono",
    "birth": "born dob birth birthday birthdate geboren née nacimiento",
    "month": "january february march april may june july august september october november "
    "december",
    "identity": "ssn passport taxpayer dni",
    "secret": "token password passwd secret key api_key apikey access_token secret_key bearer",
    "bank": "iban account konto",
    "acting": "added agreed arrived asked called came can died had has joined left lives met said "
    "says sent signed spoke told went will won works would writes wrote",
    "particle": "van von de da di del der bin al",
    # Negative cues: a capitalised phrase that follows or contains one is less likely to be a name.
    "placing": "the a an in at near our your its this",
    "grammar": "after all and any are as ask before but by for from he hello her hi his how if is "
    "it last many more most my next no not now of on or please she so some thanks that their then "
    "there these they to today us was we what when where who why with yesterday you",
    "thing": "bank board center centre city code college committee commons company corporation "
    "council county court customer data desk east free general global group help home hospital "
    "hotel house human inc institute island lake library licence license ltd manager market media "
    "museum new news north office open page park policy press privacy project public report "
    "research reserved resources review rights river sales san school service services software "
    "south states store support system systems team terms union united west world monday tuesday "
    "wednesday thursday friday saturday sunday",
}
NEIGHBOUR_OFFSETS = (-2, -1, 0, 1, 2)
N_FEATURES = 1 << 17

_CUE_NAMES = ("", *CUE_WORDS, "opening")
_CUE_ID_BY_WORD = {
    word + suffix: cue_id
    for cue_id, (name, words) in enumerate(CUE_WORDS.items(), 1)
    for word in words.split()
    for suffix in ("", ".", ",", ":", ".:", ".,")
    if not (suffix and name in ("acting", "particle", "placing", "grammar"))
}
_ENTITY_CUE_IDS = [
    _CUE_NAMES.index(name) for name in ("title", "naming", "placing", "grammar")
]
_THING_CUE_ID = _CUE_NAMES.index("thing")
_COMMON_WORD_SUFFIX_PATTERN = re.compile(
    r"..([st]ion|ment|ness|ity|itie|ship|ware|ology|ical|ional|ative|[aeu]ture|[rtn]ing)s?\W*$"
)
# Lower bounds of the length buckets for runs of similarly shaped words.
_RUN_LENGTHS = (1, 2, 3, 4, 5, 7)
_MAX_SHORT_SHAPE_LENGTH = 7
_FEATURES_PER_NEIGHBOUR = N_FEATURES // len(NEIGHBOUR_OFFSETS)


def _get_char_shape(character: str) -> int:
    if character.isspace():
        return ord("\n" if character == "\n" else " ")
    if character.isalnum():
        return ord("d" if character.isdigit() else "X" if character.isupper() else "x")
    return ord(character if character in string.punctuation else "~")


def _hash_shape_features(
    shape: str, cue_id: int = 0, run_bucket: int = 0, run_cue_id: int = 0
) -> list[int]:
    """Return the hashed feature indices for a word shape such as ``Xxxx,`` or ``ddd-dd-dddd``."""
    stripped = shape.strip(string.punctuation)
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    long_shape = re.sub(r"([Xx])\1\1+", r"\1\1\1", stripped)
    if len(short_shape) > _MAX_SHORT_SHAPE_LENGTH:
        short_shape = long_shape = (
            f"mixed {'d' in stripped} {stripped.replace('_', '').replace('-', '').isalnum()}"
        )
    features = (
        f"outline {short_shape}",
        f"detail {long_shape}",
        f"size {short_shape} {min(len(stripped).bit_length(), 6)}",
        f"edges {shape[:1].strip('Xxd')} {shape[-1:].strip('Xxd')} {bool(cue_id)}",
        f"cue {cue_id}",
        f"cased cue {cue_id} {short_shape[:2]}",
        f"run {short_shape[:2]} {run_bucket}",
        f"led run {short_shape[:1]} {run_bucket} {run_cue_id}",
    )
    return [
        zlib.crc32(feature.encode()) % _FEATURES_PER_NEIGHBOUR for feature in features
    ]


class WordShapes:
    """Shape features for a batch of texts, split on whitespace or ``=``. Each line is a sequence.

    Attributes:
        owner, starts, ends: The index of each word's text, and its code point offsets in that text.
        bounds: The word offsets that delimit each non-empty line.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join(["", *texts, ""]).replace("=", " ")
        char_shapes = map_characters(joined, _get_char_shape, np.uint8)
        is_separator = char_shapes <= ord(" ")
        starts, ends = (
            np.flatnonzero(is_separator[:-1] != is_separator[1:]).reshape(-1, 2).T
        )
        offsets = sizes_to_offsets(len(text) + 1 for text in texts)
        self.owner = np.searchsorted(offsets, starts, "right") - 1
        self.starts, self.ends = (
            starts - offsets[self.owner],
            ends - offsets[self.owner],
        )
        self._line = np.searchsorted(
            np.flatnonzero(char_shapes == ord("\n")), starts, "right"
        )
        self.bounds = np.append(
            np.flatnonzero(mark_run_starts(self._line)), len(starts)
        )

        lowercase_words = joined.lower().split()
        cue_ids = np.fromiter(
            map(_CUE_ID_BY_WORD.get, lowercase_words, repeat(0)), np.int64
        )
        run_buckets, run_cue_ids = self._runs(
            char_shapes[starts + 1], char_shapes[ends], cue_ids, lowercase_words
        )

        # There are few distinct combinations of shape, cues and run length, so hash each only once.
        shapes = pa.array(
            char_shapes.tobytes().split(), pa.string()
        ).dictionary_encode()
        shape_vocab = shapes.dictionary.to_pylist()
        dims = (
            len(shape_vocab) + 1,
            len(_CUE_NAMES),
            len(_RUN_LENGTHS) + 1,
            len(_CUE_NAMES),
        )
        word_types = np.ravel_multi_index(
            (shapes.indices.to_numpy(), cue_ids, run_buckets, run_cue_ids), dims
        )
        word_types = pa.array(word_types).dictionary_encode()
        distinct_types = np.transpose(
            np.unravel_index(word_types.dictionary.to_numpy(), dims)
        ).tolist()
        type_features = [
            _hash_shape_features(shape_vocab[shape_id], *rest)
            for shape_id, *rest in distinct_types
        ]
        self._kinds = word_types.indices.to_numpy()
        self._described = np.array([*type_features, _hash_shape_features("")])

    def _runs(
        self,
        first_chars: np.ndarray,
        last_chars: np.ndarray,
        cue_ids: np.ndarray,
        lowercase_words: list[str],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length bucket of each word's run and the ID of the cue preceding that run.

        A run ends at punctuation (except after an initial) and after a cue that introduces a new
        run. A capitalised run containing a common noun gets the ``thing`` cue instead. At the start
        of a sentence, where capitalisation is uninformative, a run gets the ``opening`` cue unless
        informative context follows it.
        """
        is_initial = (first_chars == ord("X")) & (self.ends - self.starts == 2)
        ends_run = ~(np.isin(last_chars, list(b"Xxd")) | is_initial) | np.isin(
            cue_ids, _ENTITY_CUE_IDS
        )
        starts_run = mark_run_starts(self._line, first_chars) | np.roll(ends_run, 1)
        run_ids = np.cumsum(starts_run) - 1
        run_buckets = np.searchsorted(_RUN_LENGTHS, np.bincount(run_ids), "right")[
            run_ids
        ]
        run_cue_ids = (np.roll(cue_ids, 1) * ~mark_run_starts(self._line))[starts_run]
        ends_sentence = np.isin(last_chars, list(b".!?"))
        starts_sentence = mark_run_starts(self._line) | np.roll(ends_sentence, 1)
        is_plain_word = (first_chars == ord("x")) & (cue_ids == 0) & ~starts_sentence
        lacks_context = ends_sentence | ~ends_run & np.roll(is_plain_word, -1)
        is_opening = (
            starts_sentence[starts_run]
            & lacks_context[np.roll(starts_run, -1)]
            & (run_cue_ids == 0)
        )
        run_cue_ids[is_opening] = _CUE_NAMES.index("opening")
        for i in np.flatnonzero((first_chars == ord("X")) & (run_buckets > 1)).tolist():
            if cue_ids[i] == _THING_CUE_ID or _COMMON_WORD_SUFFIX_PATTERN.search(
                lowercase_words[i][-20:]
            ):
                run_cue_ids[run_ids[i]] = _THING_CUE_ID
        has_run_features = first_chars != ord("x")
        return run_buckets * has_run_features, run_cue_ids[run_ids] * has_run_features

    def _neighbours(self):
        """Yield, per offset, the features of each word type and each word's neighbour's type."""
        padding_type = len(self._described) - 1
        positions = np.arange(len(self._kinds))
        for i, offset in enumerate(NEIGHBOUR_OFFSETS):
            neighbours = np.clip(positions + offset, 0, len(positions) - 1)
            on_same_line = (neighbours == positions + offset) & (
                self._line[neighbours] == self._line
            )
            type_ids = np.where(on_same_line, self._kinds[neighbours], padding_type)
            yield self._described + i * _FEATURES_PER_NEIGHBOUR, type_ids

    def features(self) -> np.ndarray:
        """Return the feature indices of each word."""
        return np.hstack(
            [features[type_ids] for features, type_ids in self._neighbours()]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of each word's feature weights."""
        neighbours = self._neighbours()
        return sum(
            weights[features].sum(axis=1).take(type_ids, axis=0)
            for features, type_ids in neighbours
        )
