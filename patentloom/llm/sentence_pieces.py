"""Vectorised SentencePiece BPE encoding and decoding that matches the library's output."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from patentloom.llm.batches import (
    Kernel,
    WordCache,
    to_list_array,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
    packed,
    sliced_udf,
)
from patentloom.llm.documents import sanitized_text, with_struct_fields
from patentloom.llm.piece_merges import ABSORBED, MergeTable
from patentloom.runtime.parallelism import spread

# SentencePiece's whitespace marker, and the surface form of its unknown piece.
SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

# A model that changes only the spaces in this text has no normalisation rules.
_NORMALIZATION_PROBE = " A\tﬁ  é "
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """Lookup tables for a BPE model with byte fallback, read from a file by :func:`load_model`."""

    def __init__(
        self,
        vocab: dict[str, int],
        scores: list[float],
        byte_ids: list[int],
        unknown_id: int,
        begin_id: int,
        end_id: int,
    ) -> None:
        self.unknown_id = unknown_id
        self.begin_id = begin_id
        self.end_id = end_id
        self._merges = MergeTable(vocab, scores)
        self._byte_ids = np.array(byte_ids)
        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, unknown_id, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())

        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        piece_ids = range(len(scores))
        self._opens_word = np.array(
            [surfaces.get(i, b"").startswith(b" ") for i in piece_ids]
        )
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[unknown_id] = UNKNOWN_SURFACE.encode()
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in piece_ids], pa.large_binary()
        )

    def encoder(self, add_begin: bool = True, add_end: bool = True) -> Kernel:
        """Return a kernel that encodes non-null texts as lists of ids, with its own word cache."""
        cache = WordCache(self._encode_words)
        special_tokens = [(self.begin_id, 0)] * add_begin + [(self.end_id, 1)] * add_end

        def encode(texts: pa.Array) -> pa.Array:
            ids, offsets = flatten_lists(cache(_words(texts)))
            ids = ids.to_numpy()
            for token_id, side in special_tokens:
                ids = np.insert(ids, offsets[side : side + len(texts)], token_id)
                offsets = offsets + np.arange(len(offsets))
            return to_list_array(ids, offsets)

        return encode

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text."""
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown_id)
        data, piece_offsets = flatten_strings(self._surfaces.take(ids))
        bounds = piece_offsets[offsets]
        # Strip the dummy prefix space added by encoding if the first non-empty piece has it.
        first_nonempty = np.searchsorted(piece_offsets, bounds[:-1], "right") - 1
        has_prefix_space = np.append(self._opens_word[ids], False)[first_nonempty]
        spans = zip(pairwise(bounds), has_prefix_space, strict=True)
        return pa.array(
            [_decode_utf8(data[a + skip : b]) for (a, b), skip in spans], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_strings(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        symbols = self._character_ids.take(code_points, mode="clip").astype(np.int64)
        is_char_start = data & 0xC0 != 0x80
        is_word_start = np.zeros(len(data), bool)
        is_word_start[offsets[:-1]] = True

        # Allocate one id slot per byte, because unknown characters use byte fallback.
        ids = np.full(len(data), ABSORBED, np.int32)
        ids[is_char_start] = self._merges.merge(symbols, is_word_start[is_char_start])
        is_unknown = (symbols == self.unknown_id)[np.cumsum(is_char_start) - 1]
        ids[is_unknown] = self._byte_ids[data[is_unknown]]
        has_id = ids != ABSORBED
        return to_list_array(ids[has_id], lengths_to_offsets(has_id)[offsets])


def load_model(path: str) -> PieceModel:
    """Load the vocabulary from a ``.model`` file. Executors do not need access to the file.

    Raises:
        ValueError: If the model is not a BPE model with byte fallback, a dummy prefix space,
            identity normalisation, and no pieces that cross word boundaries.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    piece_ids = range(model.get_piece_size())
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    normal_ids = [i for i in piece_ids if not any(check(i) for check in special_checks)]
    vocab = {model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in normal_ids}
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    scores = [model.get_score(i) for i in piece_ids]
    requirements = {
        "BPE scores": all(score.is_integer() for score in scores),
        "byte fallback": all(map(model.is_byte, byte_ids)),
        "identity normalisation": model.normalize(_NORMALIZATION_PROBE)
        == f" {_NORMALIZATION_PROBE}".replace(" ", SPACE_MARK),
        "pieces within words": not any(" " in piece.lstrip(" ") for piece in vocab),
        "a piece for each character": set("".join(vocab)) <= vocab.keys(),
        "only pieces in use": not any(map(model.is_unused, normal_ids)),
    }
    if missing := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"{path} lacks {', '.join(missing)}")
    return PieceModel(
        vocab, scores, byte_ids, model.unk_id(), model.bos_id(), model.eos_id()
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_begin: bool = True, add_end: bool = True
) -> DataFrame:
    """Add ``ids``, the piece ids of each ``text``, without truncation.

    A null or empty text yields only the BOS and EOS ids. Rows are encoded independently, so
    duplicate rows are preserved, other columns pass through, and empty input produces empty output.
    """
    ids = sliced_udf(
        lambda: model.encoder(add_begin, add_end), "array<int>", sanitized_text()
    )
    return spread(docs).withColumn("ids", ids)


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text decoded from each row's ``ids``.

    A null list decodes to an empty string, a null or out-of-range id is treated as the unknown
    piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    return encoded_df.withColumn(
        "decoded", sliced_udf(lambda: model.decode, "string", "ids")
    )


def round_trip_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces` to use one Python worker per task.

    Adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers, and ``decoded``.
    """

    def make_kernel() -> Kernel:
        encode = model.encoder()

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            results = {"packed_ids": packed(ids), "decoded": model.decode(ids)}
            return pa.record_batch(results).to_struct_array()

        return round_trip

    result_col = sliced_udf(
        make_kernel, "packed_ids binary, decoded string", sanitized_text()
    )
    return with_struct_fields(spread(docs), result_col)


def _words(texts: pa.Array) -> pa.ListArray:
    """Prepend a space to each non-empty text, then split it before every run of spaces."""
    data, offsets = flatten_strings(pc.replace_substring(texts, SPACE_MARK, " "))
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_nonempty)
    is_space = data == ord(" ")
    is_word_start = is_space & ~np.roll(is_space, 1)
    is_word_start[offsets[:-1][is_nonempty]] = True
    bounds = np.append(np.flatnonzero(is_word_start), len(data))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)
    return to_list_array(words, np.searchsorted(bounds, offsets))


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return data.tobytes().decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub("�", data.tobytes().decode(errors="surrogateescape"))
