"""SentencePiece encoding and decoding of text columns, using a model's finite-state transducers."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from casewright.llm.arrays import sizes_to_offsets, mark_run_starts
from casewright.llm.batches import (
    chunk_by_size,
    map_texts,
    broadcast_model,
    build_struct_array,
)
from casewright.llm.columns import with_struct_fields
from casewright.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    Piece,
    PieceModel,
)
from casewright.llm.transducer import IN_WORD, START, Transducer
from casewright.operators.sizing import repartition_for_parallelism

_MAX_CACHE_BYTES = 128 << 20
_BYTES_PER_CACHE_ENTRY = 150
_ENCODING_SCHEMA = pa.struct(
    {"token_ids": pa.list_(pa.int32()), "lossless": pa.bool_()}
)


class Encoder:
    """Encodes texts word by word, storing each word's best path in a size-limited cache."""

    def __init__(self, model: PieceModel):
        self._transducer = Transducer(model)
        self._paths: dict[str, bytes] = {}
        self._size = 0

    def __call__(self, texts: Sequence[str]) -> pa.ListArray:
        transducer = self._transducer
        normaliser = self._transducer.normaliser
        if self._size > _MAX_CACHE_BYTES:
            self._paths, self._size = {}, 0
        words = [
            transducer.segment.findall(normaliser.rewrite_characters(text))
            for text in texts
        ]
        first_words = [
            normaliser.rewrite_spaces(text_words.pop(0), START) if text_words else ""
            for text_words in words
        ]
        uncached = set(chain.from_iterable(words)).difference(self._paths)
        normalised_uncached = [
            normaliser.rewrite_spaces(word, IN_WORD) for word in uncached
        ]
        paths = transducer.best_paths(first_words + normalised_uncached)
        self._paths.update(zip(uncached, paths[len(first_words) :]))
        self._size += _BYTES_PER_CACHE_ENTRY * len(uncached) + sum(
            map(len, chain(uncached, paths))
        )
        ids = [
            first + b"".join(map(self._paths.get, rest))
            for first, rest in zip(paths, words)
        ]
        values = np.frombuffer(b"".join(ids), np.int32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(map(len, ids)) // values.itemsize, values
        )


class Decoder:
    """Decodes token ids with the two-state inverse transducer (before and after the first piece)."""

    def __init__(self, model: PieceModel):
        def get_surface_form(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes.fromhex(piece.text[3:5])
            text = {CONTROL: "", UNKNOWN: model.unknown_surface}.get(
                piece.kind, piece.text
            )
            return text.replace(SPACE_MARK, " ").encode()

        self._kinds = np.array([piece.kind for piece in model.pieces])
        self._unknown = np.argmax(self._kinds == UNKNOWN)
        surfaces = [get_surface_form(piece) for piece in model.pieces]
        prefix = b" " * (model.add_dummy_prefix or model.remove_extra_spaces)
        is_normal = (self._kinds == NORMAL).tolist()
        initial_surfaces = [
            text.removeprefix(prefix * normal)
            for text, normal in zip(surfaces, is_normal)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())

    def __call__(self, token_ids: pa.ListArray) -> list[str]:
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown)
        non_control = np.flatnonzero(self._kinds[ids] != CONTROL)
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        ids[non_control[mark_run_starts(row_indices[non_control])]] += len(self._kinds)
        surfaces = pa.ListArray.from_arrays(
            sizes_to_offsets(lengths), self._surfaces.take(ids)
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(surfaces, b"").to_pylist()
        ]


def encode(docs: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """Tokenise each text, adding ``token_ids`` and a ``lossless`` flag for whether it round-trips.

    The ids match the SentencePiece library's, without BOS or EOS tokens. Ties between unigram paths
    are broken in favour of the longer last piece. A text is not lossless if normalisation changes
    it or it contains ``▁``. Every row is kept and encoded independently, and existing output
    columns are overwritten. Null text is treated as empty and produces no ids.
    """
    tokenizer = broadcast_model(docs.sparkSession, (Encoder(model), Decoder(model)))

    def encode_batch(column: pa.Array) -> pa.Array:
        (encoder, decoder), texts = tokenizer.value, column.to_pylist()
        ids = encoder(texts)
        return build_struct_array(
            _ENCODING_SCHEMA, ids, [a == b for a, b in zip(decoder(ids), texts)]
        )

    return with_struct_fields(
        repartition_for_parallelism(docs),
        map_texts(encode_batch, _ENCODING_SCHEMA, text_column),
    )


def decode(
    df: DataFrame,
    model: PieceModel,
    ids_column: str = "token_ids",
    output_column: str = "text",
) -> DataFrame:
    """Decode token ids into text in ``output_column``, overwriting the column if it exists.

    A null list decodes to null. Control ids are skipped, null or out-of-vocabulary ids decode to
    the model's placeholder for unknown text, and invalid UTF-8 byte sequences decode to U+FFFD.
    """
    decoder = broadcast_model(df.sparkSession, Decoder(model))

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        decoded_chunks = (
            decoder.value(token_ids[chunk]) for chunk in chunk_by_size(lengths)
        )
        return pa.array(chain.from_iterable(decoded_chunks), pa.string())

    ids = col(ids_column).cast("array<long>")
    decoded = arrow_udf(decode_batch, "string")(ids)
    return df.withColumn(output_column, when(ids.isNotNull(), decoded))
