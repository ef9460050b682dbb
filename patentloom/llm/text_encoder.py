"""Text encoding with the ``tokenizers`` library, using caching to minimize tokenizer calls."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from patentloom.llm.batches import (
    SLICE_BYTES,
    Kernel,
    WordCache,
    to_list_array,
    flatten_lists,
)

# The pipeline of a tokenizer that lowercases, drops whitespace, and isolates runs of letters.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Letters in the Latin Unicode blocks whose lowercase form is a single character.
_LATIN = "".join(
    c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1
)
_WORD_WITH_PUNCTUATION = rf"^([{_LATIN}]+)([!-/:-@]+)$"


class TextEncoder:
    """Encodes text with a ``tokenizers`` definition, adding ``end_id`` but no other special tokens.

    Only the process that creates the encoder needs access to the file. If the tokenizer handles
    words independently, each distinct word is encoded once and cached, which yields the same token
    ids. Otherwise, each text is encoded in full.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self.end_id = end_id
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self.is_wordwise = (
            (config["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == WORDWISE_PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
        )

    def kernel(self) -> Kernel:
        """Build a function that maps non-null texts to token id lists, with its own word cache."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not self.is_wordwise:
            return lambda texts: self._ended(_encode_each(tokenizer, texts))
        part_cache = WordCache(_make_part_encoder(tokenizer))
        word_cache = WordCache(
            lambda words: part_cache(_split_words(words)), SLICE_BYTES
        )
        return lambda texts: self._ended(word_cache(pc.ascii_split_whitespace(texts)))

    def _ended(self, id_lists: pa.ListArray) -> pa.ListArray:
        ids, offsets = flatten_lists(id_lists)
        ids = np.insert(ids.to_numpy(), offsets[1:], self.end_id)
        return to_list_array(ids, offsets + np.arange(len(offsets)))


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode texts one at a time, as the batch API would start a thread per core in every task."""
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _is_latin(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, f"^[{_LATIN}]+$")


def _split_words(words: pa.Array) -> pa.ListArray:
    """Split trailing punctuation from Latin words and lowercase them to reduce cardinality."""
    separated = pc.replace_substring_regex(words, _WORD_WITH_PUNCTUATION, r"\1 \2")
    parts, offsets = flatten_lists(pc.split_pattern(separated, " "))
    return to_list_array(
        pc.if_else(_is_latin(parts), pc.ascii_lower(parts), parts), offsets
    )


def _make_part_encoder(tokenizer: Tokenizer) -> Kernel:
    """Build an encoder that passes Latin words, in byte-level form, directly to the BPE model."""
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    byte_level_table = {
        ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LATIN
    }
    tokenize = tokenizer.model.tokenize

    def encode(parts: pa.Array) -> pa.ListArray:
        is_latin = _is_latin(parts).to_numpy(zero_copy_only=False)
        ids, offsets = [], [0]
        for word in parts.filter(is_latin).to_pylist():
            byte_level_word = (
                word if word.isascii() else word.translate(byte_level_table)
            )
            ids += [token.id for token in tokenize(byte_level_word)]
            offsets.append(len(ids))
        non_latin_ids = _encode_each(tokenizer, parts.filter(~is_latin))
        all_ids = pa.concat_arrays(
            [non_latin_ids, to_list_array(pa.array(ids, pa.int32()), offsets)]
        )
        return all_ids.take(np.argsort(np.argsort(is_latin, kind="stable")))

    return encode
