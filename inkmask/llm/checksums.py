"""Checksum validators that distinguish real secrets from false positives with the same format."""

from __future__ import annotations

import string
import zlib
from functools import reduce
from hashlib import sha256

# The alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients of the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Return whether a ``prefix_body`` token ends with the CRC-32 of the rest of its body, as six base-62 digits."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(token: str) -> bool:
    """Return whether the last four decoded bytes match the first four of the payload's double SHA-256 (Base58Check)."""
    number = _decode_base_n(token, BASE58)
    decoded = bytes(len(token) - len(token.lstrip("1"))) + number.to_bytes(
        (number.bit_length() + 7) // 8
    )
    return sha256(sha256(decoded[:-4]).digest()).digest()[:4] == decoded[-4:]


def is_bech32(token: str) -> bool:
    """Return whether a ``prefix1data`` token has a valid Bech32 checksum."""
    prefix, _, data = token.lower().rpartition("1")
    values = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]
    remainder = 1
    for value in values:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def passes_luhn(number: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
