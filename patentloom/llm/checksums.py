"""Checksum and format validation to distinguish real credentials from false positives."""

from __future__ import annotations

import base64
import json
import string
import zlib

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_CRC32_DIGITS = 6

# Bech32 alphabet and generator coefficients (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_DER_SEQUENCE = b"\x30"
_OPENSSH_MAGIC = b"openssh-key-v1\0"


def ends_in_crc32(token: str) -> bool:
    """Check whether the token body (after the prefix) ends in a valid base62-encoded CRC-32."""
    body = token.partition("_")[2]
    expected_crc = 0
    for digit in body[-_CRC32_DIGITS:]:
        expected_crc = expected_crc * len(_BASE62) + _BASE62.index(digit)
    return expected_crc == zlib.crc32(body[:-_CRC32_DIGITS].encode())


def is_bech32(text: str) -> bool:
    """Check whether a string has a valid Bech32 checksum."""
    prefix, _, data = text.lower().rpartition("1")
    if not set(data) <= set(_BECH32):
        return False
    high_bits = [ord(c) >> 5 for c in prefix]
    low_bits = [ord(c) & 31 for c in prefix]
    remainder = 1
    for value in [*high_bits, 0, *low_bits, *map(_BECH32.index, data)]:
        carry, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            remainder ^= coefficient * (carry >> bit & 1)
    return remainder == 1


def has_signed_header(token: str) -> bool:
    """Check whether a JWT header is a JSON object with an ``alg`` field."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


def is_whole_key(block: str) -> bool:
    """Check whether a PEM block holds an OpenSSH key or a DER sequence of its declared length."""
    try:
        data = base64.b64decode(
            block.split("-----")[2].replace("\\n", "").replace("\\r", "")
        )
    except ValueError:
        return False
    if data[:1] != _DER_SEQUENCE or len(data) < 2:
        return data.startswith(_OPENSSH_MAGIC)
    length_bytes = data[1] - 0x80 if data[1] > 0x80 else 0
    declared_length = (
        int.from_bytes(data[2 : 2 + length_bytes]) if length_bytes else data[1]
    )
    return len(data) == 2 + length_bytes + declared_length
