"""SentencePiece encoding and decoding.

The `sentencepiece` package loads the model file and applies its normalisation rules. Segmentation uses
the batched search in `viterbi`, once per distinct word in a batch of texts. Unigram and byte-pair
models are supported; their user-defined symbols are split out first. No shuffle is required.
"""

import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.llm.batches import (
    iter_chunk_slices,
    offsets,
    find_run_starts,
    make_text_udf,
)
from dwellwatch.llm.piece_model import parse_model_metadata
from dwellwatch.llm.viterbi import PieceTable, code_points

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "\u2581"
_CHARS_PER_SEARCH = 2**16
_IDS_PER_DECODE_BATCH = 2**21


class Tokenizer:
    """A serialisable SentencePiece tokenizer that can be shipped to executors."""

    def __init__(self, model_file: str):
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_file=model_file
        )
        model_type, symbol_ids = parse_model_metadata(model.serialized_model_proto())
        if model_type not in ("unigram", "byte-pair"):
            raise ValueError(
                f"{model_file} is a {model_type} model; only unigram and byte-pair models are supported"
            )
        self._adds_space = model.normalize("a").startswith(_SPACE_MARKER)
        pieces, surfaces, byte_ids = {}, [], {}
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
                pieces[piece] = (piece_id, model.get_score(piece_id))
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._spaced = np.isin(
            np.arange(len(model)),
            [pieces[piece][0] for piece in pieces if piece[0] == _SPACE_MARKER],
        )
        self._byte_ids = np.array(
            [byte_ids[value] for value in sorted(byte_ids)], np.int32
        )
        symbols = sorted(map(model.id_to_piece, symbol_ids), key=len, reverse=True)
        self._symbol_pattern = (
            re.compile("|".join(map(re.escape, symbols))) if symbols else None
        )
        self._symbols = pa.array(
            [code_points(symbol).tobytes() for symbol in symbols], pa.large_binary()
        )
        self._symbol_ids = pa.array(
            [pieces.pop(symbol)[0] for symbol in symbols], pa.int32()
        )
        self._table = PieceTable(pieces, by_merges=model_type == "byte-pair")

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        normalized = [
            self._model.normalize(text.decode(errors="replace")) for text in texts
        ]
        chars = code_points("".join(normalized))
        text_starts = offsets(list(map(len, normalized)))
        is_start = np.ones(len(chars) + 1, bool)
        is_start[1:-1] = self._table.borders(chars)
        is_start[text_starts] = True
        if self._symbol_pattern:
            for text, text_start in zip(normalized, text_starts):
                for match in self._symbol_pattern.finditer(text):
                    start = text_start + match.start()
                    end = text_start + match.end()
                    is_start[start + 1 : end], is_start[[start, end]] = False, True
        word_starts = np.flatnonzero(is_start)

        buffers = [
            None,
            pa.py_buffer(word_starts * chars.itemsize),
            pa.py_buffer(chars),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_starts) - 1, buffers
        ).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        starts = encoded.offsets.to_numpy()[np.searchsorted(word_starts, text_starts)]
        if ids.min(initial=0) < 0:
            ids, starts = self._replace_unknown(ids, starts)
        return pa.ListArray.from_arrays(starts, ids)

    def decode(self, encoded: pa.ListArray) -> list[str]:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        starts = offsets(pc.list_value_length(encoded).fill_null(0).to_numpy())
        surfaces = self._surfaces.take(ids)
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(starts, surfaces),
            pa.scalar(b"", pa.large_binary()),
        )
        # The dummy prefix space added by normalisation is part of the first non-control token.
        non_empty = np.flatnonzero(pc.binary_length(surfaces).to_numpy())
        has_prefix = (
            np.append(self._spaced[ids[non_empty]], False)[
                np.searchsorted(non_empty, starts[:-1])
            ]
            & self._adds_space
        )
        return [
            text[skip:].decode(errors="replace")
            for text, skip in zip(joined.to_pylist(), has_prefix.tolist())
        ]

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode each UTF-32 word as token ids. An unknown character becomes the bitwise complement of its code point."""
        lengths = pc.binary_length(words).to_numpy() // 4
        starts = offsets(lengths)
        chars = np.frombuffer(words.buffers()[2] or b"", "<u4", starts[-1])
        path = np.empty(len(chars), np.int32)
        by_length = np.argsort(lengths)
        for bucket in np.split(by_length, find_run_starts(lengths[by_length]))[1:]:
            length = lengths[bucket[0]]
            batch_size = max(1, _CHARS_PER_SEARCH // length)
            for batch_start in range(0, len(bucket), batch_size):
                positions = starts[
                    bucket[batch_start : batch_start + batch_size], None
                ] + np.arange(length)
                path[positions] = self._table.segment(chars[positions])
        ids = np.where(path == self._table.unknown, ~chars.view(np.int32), path)
        symbol_ids = (
            self._symbol_ids.take(pc.index_in(words, self._symbols))
            .fill_null(-1)
            .to_numpy()
        )
        is_piece_end = (path >= 0) & np.repeat(symbol_ids < 0, lengths)
        symbol_ends = starts[1:][symbol_ids >= 0] - 1
        is_piece_end[symbol_ends], ids[symbol_ends] = True, symbol_ids[symbol_ids >= 0]
        return pa.ListArray.from_arrays(
            offsets(is_piece_end)[starts], ids[is_piece_end]
        )

    def _replace_unknown(
        self, ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters, or emit one unknown token per run if there are no byte pieces."""
        is_unknown = ids < 0
        token_counts = np.ones(len(ids), np.int64)
        if len(self._byte_ids):
            token_counts[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], ~ids[is_unknown], side="right"
            )
            utf8_bytes = (
                (~ids[is_unknown]).astype("<u4").tobytes().decode("utf-32-le").encode()
            )
            replacement = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        else:
            token_counts[1:] = ~(is_unknown[1:] & is_unknown[:-1])
            token_counts[starts[starts < len(ids)]] = 1
            replacement = self._model.unk_id()
        ids = np.repeat(ids, token_counts)
        ids[ids < 0] = replacement
        return ids, offsets(token_counts)[starts]


@lru_cache(maxsize=4)
def load_tokenizer(model_file: str | None = None) -> Tokenizer:
    """Load and cache a tokenizer. `model_file` is only needed on the driver and defaults to a model in `TOKENIZER_DIR`."""
    if not (model_file or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"give the path of a model file, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}"
        )
    return Tokenizer(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Tokenize `text`, adding `token_ids`, `n_tokens` and `round_trips` (whether decoding reproduces the text).

    The ids match SentencePiece's output without BOS and EOS tokens; a literal `<s>` is treated as
    plain text. A text does not round-trip if the model's normalisation changes it, or if it contains
    U+2581, which SentencePiece uses as its space marker.

    Null text is treated as empty and has no tokens; long texts are not truncated. Ties between unigram
    paths go to the longer final piece. All rows are preserved, including duplicates, and empty input gives
    empty output. Existing columns with these three names are replaced; all others are kept, nulls included.
    """
    tokenizer = load_tokenizer(model_file)

    def encode_and_verify(texts: list[bytes]) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        round_trips = [
            decoded.encode() == text
            for decoded, text in zip(tokenizer.decode(ids), texts)
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.array(round_trips, pa.bool_())], ["ids", "same"]
        )

    encode_udf = make_text_udf(
        encode_and_verify, "STRUCT<ids ARRAY<INT>, same BOOLEAN>"
    )
    ids = F.col("token_ids.ids")
    round_trips = F.col("token_ids.same")
    columns = {
        "token_ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "round_trips": round_trips,
    }
    return documents.withColumn("token_ids", encode_udf("text")).withColumns(columns)


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add or replace `text`, decoded from `token_ids`.

    Null lists are treated as empty, and control tokens are dropped. Null and out-of-vocabulary ids
    decode as the unknown token, and invalid UTF-8 bytes as U+FFFD. Long lists are not truncated.
    All rows (including duplicates) and all other columns are preserved; empty input gives empty output.
    """
    tokenizer = load_tokenizer(model_file)

    @F.arrow_udf("STRING")
    def decode_udf(ids: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(pc.list_value_length(ids), _IDS_PER_DECODE_BATCH)
        return pa.concat_arrays(
            [pa.array(tokenizer.decode(ids[chunk]), pa.string()) for chunk in chunks]
        )

    return encoded.withColumn("text", decode_udf("token_ids"))
