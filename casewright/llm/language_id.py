"""Language identification by averaged subword embeddings and a linear softmax.

A text is represented as the mean embedding of its hashed character n-grams (Joulin et al., 2017).
The model is trained by stochastic gradient descent on a bounded sample and applied to full texts.
Cross-validation on the sample calibrates the scores and the two rejection criteria: low confidence,
and a text that resembles none of the training languages. The per-fold models are averaged.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

from casewright.functions.expressions import map_values
from casewright.llm.arrays import sizes_to_offsets, map_characters
from casewright.llm.batches import map_texts, broadcast_model, build_struct_array
from casewright.llm.columns import temp_column_name, text_or_empty, with_struct_fields
from casewright.operators.grouping import top_per_large_group
from casewright.operators.sizing import repartition_for_parallelism

UNDETERMINED = "und"

_BUCKET_BITS = 18
_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_CHUNK = 1 << 16
# Short excerpts of each training text are used to train and calibrate the model for short inputs.
_EXCERPT_WORDS = (1, 2, 4, 8, 16, 48)
_N_FOLDS = 2
_MIN_TRAINING_STEPS = 4_000
# Reject a text whose known-subword share is below this fraction of the training set's 1st percentile.
_KNOWN_SHARE_MARGIN = 0.5
# Lower bounds on the rejection thresholds, which apply even with little calibration data.
_LEAST_SCORE, _LEAST_KNOWN_SHARE = 0.5, 0.05
_PREDICTION_SCHEMA = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class Example(NamedTuple):
    """A labelled bag of subwords, from a full text or an excerpt of it."""

    language: int
    buckets: np.ndarray
    shares: np.ndarray
    size: int
    whole: bool


# The examples from one training text; the full text comes first.
TextExamples = list[Example]


def _normalize_character(character: str) -> int:
    """Return the lowercase code point of a letter or mark, or zero (a word boundary) otherwise."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _hash_subwords(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's offset and the hash buckets of the n-grams that start in that chunk.

    An n-gram lies within one word and may include its boundaries. Bucket zero means no n-gram.
    """
    for offset in range(0, len(text), _CHARS_PER_CHUNK):
        n = min(_CHARS_PER_CHUNK, len(text) - offset)
        chunk = text[offset : offset + n + _MAX_SUBWORD_LENGTH].ljust(
            n + _MAX_SUBWORD_LENGTH
        )
        codes = map_characters(chunk, _normalize_character, np.uint32)
        in_word = codes != 0
        buckets = np.empty((_MAX_SUBWORD_LENGTH, n), np.intp)
        hashes, valid = np.uint32(1), in_word[:n]
        for last in range(_MAX_SUBWORD_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 15)) + codes[last : last + n]
            ) * _HASH_MULTIPLIER
            if last == 1:
                valid = valid | in_word[1 : 1 + n]
            elif last:
                valid = valid & in_word[last - 1 : last - 1 + n]
            buckets[last] = np.maximum(hashes >> (32 - _BUCKET_BITS), 1) * valid
        yield offset, buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


class LanguageModel(NamedTuple):
    """A small, picklable trained model.

    Attributes:
        known: Whether each subword bucket occurred in training.
        sharpness, length_power: The logits of a text with ``n`` subwords are scaled by
            ``sharpness * n ** length_power``, because averaging discards the amount of evidence.
        min_score, min_known_share: Rejection thresholds. A text below either is rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    known: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = _LEAST_SCORE
    min_known_share: float = _LEAST_KNOWN_SHARE

    def probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _softmax(logits * (self.sharpness * sizes**self.length_power)[:, None])

    def compacted(self) -> "LanguageModel":
        """Return the model with the linear layer folded into the embeddings, if that is smaller."""
        if len(self.languages) >= len(self.output):
            return self
        identity = np.eye(len(self.languages), dtype=np.float32)
        return self._replace(embeddings=self.embeddings @ self.output, output=identity)


class _Predictor:
    """Batch predictor that stores one row per embedding dimension, for summing over long texts."""

    def __init__(self, model: LanguageModel):
        self._model = model.compacted()
        self._tables = np.vstack([self._model.embeddings.T, model.known]).astype(
            np.float32, "C"
        )

    def _sums(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        bounds = sizes_to_offsets(len(text) + 1 for text in texts)
        sums = np.zeros((len(self._tables), len(texts)))
        sizes = np.zeros(len(texts))
        for offset, buckets in _hash_subwords(" " + " ".join(texts)):
            first = np.searchsorted(bounds, offset, "right") - 1
            text_slice = slice(
                first, np.searchsorted(bounds, offset + buckets.shape[1])
            )
            starts = np.maximum(bounds[text_slice] - offset, 0)
            sizes[text_slice] += np.add.reduceat(
                (buckets != 0).sum(0, np.int32), starts
            )
            for total, table in zip(sums, self._tables):
                total[text_slice] += np.add.reduceat(
                    table.take(buckets, mode="clip").sum(0), starts
                )
        return sums.T, np.maximum(sizes, 1)

    def __call__(self, column: pa.Array) -> pa.Array:
        model, texts = self._model, column.to_pylist()
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        if not model.languages:
            undetermined = [UNDETERMINED] * len(texts)
            return build_struct_array(
                _PREDICTION_SCHEMA, undetermined, np.zeros(len(texts)), ~has_letter
            )
        sums, sizes = self._sums(texts)
        probabilities = model.probabilities(
            sums[:, :-1] / sizes[:, None] @ model.output, sizes
        )
        top_languages = np.array(model.languages, object)[probabilities.argmax(axis=1)]
        scores = probabilities.max(axis=1) * has_letter
        below_threshold = (scores < model.min_score) | (
            sums[:, -1] / sizes < model.min_known_share
        )
        labels = np.where(has_letter, top_languages, UNDETERMINED)
        return build_struct_array(
            _PREDICTION_SCHEMA, labels, scores, below_threshold | ~has_letter
        )


def _build_subword_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the subwords of each sampled text and of random excerpts of it."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        words, rng = row["text"].split(), np.random.default_rng(row["draw"])
        starts = [rng.integers(max(1, len(words) - n + 1)) for n in _EXCERPT_WORDS]
        excerpts = [
            " ".join(words[start : start + n])
            for start, n in zip(starts, _EXCERPT_WORDS)
        ]
        bags = []
        for text in (row["text"], *excerpts):
            buckets = counts = np.zeros(0, np.intp)
            for _, chunk in _hash_subwords(" " + text):
                new_buckets, new_counts = np.unique(
                    chunk[chunk != 0], return_counts=True
                )
                buckets, inverse = np.unique(
                    np.append(buckets, new_buckets), return_inverse=True
                )
                counts = np.bincount(inverse, np.append(counts, new_counts))
            bags.append(np.array([buckets, counts], "<i4").tobytes())
        yield pa.record_batch(
            {"draw": [row["draw"]], "lang": [row["lang"]], "bags": [bags]}
        )


def _sample_per_language(
    docs: DataFrame, text_column: str, label_column: str, max_texts: int
) -> DataFrame:
    """Sample an equal share of ``max_texts`` per language: the distinct texts with the lowest hashes."""
    labelled = docs.filter(col(label_column).isNotNull()).select(
        text_or_empty(text_column).alias("text"),
        text_or_empty(label_column).alias("lang"),
    )
    n_languages = labelled.select("lang").distinct().count()
    if n_languages > max_texts:
        raise ValueError(
            f"max_texts must allow a text for each of the {n_languages} languages"
        )
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    draws = labelled.select("lang", "draw").distinct()
    quota = max_texts // max(n_languages, 1)
    selected_draws = top_per_large_group(draws, ["lang"], "draw", quota, "draw")
    max_draws = dict(selected_draws.groupBy("lang").agg(F.max("draw")).collect())
    sampled = labelled.filter(
        col("draw") <= map_values("lang", max_draws, "bigint")
    ).distinct()
    return sampled.mapInArrow(
        _build_subword_bags, "draw long, lang string, bags array<binary>"
    )


def _iter_examples(bags: Sequence[bytes], language: int) -> Iterator[Example]:
    for index, bag in enumerate(bags):
        buckets, counts = np.frombuffer(bag, "<i4").reshape(2, -1)
        if size := int(counts.sum()):
            yield Example(
                language, buckets, (counts / size).astype(np.float32), size, index == 0
            )


def _run_sgd(
    model: LanguageModel, examples: Sequence[Example], epochs: int, learning_rate: float
) -> None:
    """Minimize cross-entropy in place by SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    epochs = max(epochs, -(-_MIN_TRAINING_STEPS // len(examples)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, index in enumerate(order.tolist()):
        example = examples[index]
        rows = model.embeddings.take(example.buckets, axis=0)
        mean = example.shares @ rows
        error = _softmax(mean @ model.output)
        error[example.language] -= 1
        error *= learning_rate * (1 - step / len(order))
        model.embeddings[example.buckets] = rows - example.shares[:, None] * (
            model.output @ error
        )
        model.output[:] -= mean[:, None] * error


def _find_score_threshold(
    scores: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold that meets ``precision``, capping rejections at the error rate.

    Mislabelled texts count as errors at any score, so an uncapped threshold would reject valid
    texts. A prediction that is more likely wrong than right is never accepted.
    """
    descending_order = np.argsort(-scores)
    meets_precision = np.cumsum(is_correct[descending_order]) >= precision * np.arange(
        1, len(scores) + 1
    )
    if meets_precision[-1]:
        return _LEAST_SCORE
    threshold = scores[descending_order][meets_precision].min(initial=1)
    return max(
        _LEAST_SCORE, float(min(threshold, np.quantile(scores, 1 - is_correct.mean())))
    )


def _fit(
    languages: tuple[str, ...],
    texts: Sequence[TextExamples],
    dimensions: int,
    epochs: int,
    learning_rate: float,
) -> LanguageModel:
    """Train one model. Embeddings start at zero so that unseen subwords favor no language."""
    output = (
        np.random.default_rng(0)
        .normal(size=(dimensions, len(languages)))
        .astype(np.float32)
    )
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    model = LanguageModel(
        languages, embeddings, output, _count_texts_per_bucket(texts) > 0
    )
    if texts:
        _run_sgd(model, list(chain.from_iterable(texts)), epochs, learning_rate)
    return model


def _count_texts_per_bucket(texts: Sequence[TextExamples]) -> np.ndarray:
    counts = np.zeros(1 << _BUCKET_BITS, np.int32)
    for full_text, *_ in texts:
        counts[full_text.buckets] += 1
    return counts


def _estimate_min_known_share(texts: Sequence[TextExamples]) -> float:
    """Estimate the known-subword threshold by leave-one-out, which simulates unseen texts."""
    is_in_others = _count_texts_per_bucket(texts) > 1
    shares = [
        full_text.shares @ is_in_others[full_text.buckets] for full_text, *_ in texts
    ] or [0]
    return max(
        _LEAST_KNOWN_SHARE, _KNOWN_SHARE_MARGIN * float(np.quantile(shares, 0.01))
    )


def _split_folds(
    texts: Sequence[TextExamples],
) -> Iterator[tuple[list[TextExamples], list[TextExamples]]]:
    """Yield each fold's training and validation texts. A language's only text is never held out."""
    text_counts = Counter(full_text.language for full_text, *_ in texts)
    folds = [
        i % _N_FOLDS if text_counts[text[0].language] > 1 else None
        for i, text in enumerate(texts)
    ]
    for validation_fold in range(_N_FOLDS):
        train_texts = [
            text for text, fold in zip(texts, folds) if fold != validation_fold
        ]
        yield train_texts, [
            text for text, fold in zip(texts, folds) if fold == validation_fold
        ]


def _average_models(models: Sequence[LanguageModel]) -> LanguageModel:
    """Combine the models into one that outputs the mean of their logits."""
    return LanguageModel(
        models[0].languages,
        np.hstack([model.embeddings for model in models]),
        np.vstack([model.output for model in models]) / len(models),
        np.any([model.known for model in models], axis=0),
    )


def _calibrate(
    model: LanguageModel,
    predictions: Sequence[tuple[Example, np.ndarray]],
    precision: float,
) -> LanguageModel:
    """Fit the logit scale by maximum likelihood, then choose the score threshold."""
    logits = np.array([logits for _, logits in predictions], np.float64)
    sizes, labels, is_full_text = map(
        np.array, zip(*((e.size, e.language, e.whole) for e, _ in predictions))
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        label_probabilities = candidate.probabilities(logits, sizes)[
            np.arange(len(labels)), labels
        ]
        return np.log(label_probabilities + 1e-6).sum()

    param_grid = product(np.geomspace(0.02, 5, 25), (0, 0.15, 0.3, 0.5))
    candidates = (
        model._replace(sharpness=factor, length_power=power)
        for factor, power in param_grid
    )
    model = max(candidates, key=log_likelihood)
    probabilities = model.probabilities(logits[is_full_text], sizes[is_full_text])
    is_correct = probabilities.argmax(axis=1) == labels[is_full_text]
    return model._replace(
        min_score=_find_score_threshold(
            probabilities.max(axis=1), is_correct, precision
        )
    )


def train_language_model(
    docs: DataFrame,
    max_texts: int = 2_000,
    dimensions: int = 16,
    epochs: int = 3,
    learning_rate: float = 1.0,
    precision: float = 0.98,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on the rows that have a label and a text with at least one letter.

    The result does not depend on row order. Texts are deduplicated, and every language gets the
    same sample quota. Both rejection criteria apply regardless of the sample size.

    Args:
        max_texts: Maximum training sample size; allow a few hundred per language. Only subword
            counts are collected to the driver, so text length does not matter.
        precision: Target fraction of correct predictions among accepted cross-validation texts.
    """
    sample = _sample_per_language(docs, text_column, label_column, max_texts).collect()
    sample.sort(key=lambda row: (row.lang, row.draw))
    languages = tuple(dict.fromkeys(row.lang for row in sample))
    texts = [
        list(_iter_examples(row.bags, languages.index(row.lang))) for row in sample
    ]
    texts = list(filter(None, texts))
    fold_models, predictions = [], []
    for train_texts, validation_texts in _split_folds(texts):
        fold_models.append(
            fold_model := _fit(
                languages, train_texts, dimensions, epochs, learning_rate
            ).compacted()
        )
        for example in chain.from_iterable(validation_texts):
            predictions.append(
                (
                    example,
                    example.shares
                    @ fold_model.embeddings[example.buckets]
                    @ fold_model.output,
                )
            )
    model = _average_models(fold_models)._replace(
        min_known_share=_estimate_min_known_share(texts)
    )
    return _calibrate(model, predictions, precision) if predictions else model


def _build_prediction_column(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    predictor = broadcast_model(docs.sparkSession, _Predictor(model))
    return map_texts(
        lambda texts: predictor.value(texts), _PREDICTION_SCHEMA, text_column
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` to every row.

    Existing columns with those names are replaced. Each prediction depends only on the row's full
    text, and ties go to the language that sorts first. A text that is null or has no letters gets
    ``und`` with score zero and is rejected. A model with no languages always predicts ``und`` but
    rejects only those texts.
    """
    return with_struct_fields(
        repartition_for_parallelism(docs),
        _build_prediction_column(docs, model, text_column),
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``identify_language`` does not reject, unchanged."""
    rejected_column = temp_column_name()
    flag_struct = struct(
        _build_prediction_column(docs, model, text_column)["rejected"].alias(
            rejected_column
        )
    )
    return (
        with_struct_fields(repartition_for_parallelism(docs), flag_struct)
        .filter(~col(rejected_column))
        .drop(rejected_column)
    )
