"""Structural validation of private keys and signed tokens."""

import base64
import json
import re

# ASN.1 tags, and the OIDs of the PKCS #5 and PKCS #12 password-based ciphers.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
PASSWORD_CIPHER_OIDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP secret-key packet tag, packet versions and public-key algorithm ids (RFC 9580).
OPENPGP_SECRET_KEY = 5
OPENPGP_VERSIONS = (4, 5, 6)
OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# PEM header that specifies the block cipher and initialisation vector (RFC 1421).
_PEM_CIPHER = re.compile(r"DEK-Info: *[A-Z0-9-]+-CBC,((?:[0-9A-Fa-f]{16}){1,2})\b")

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518, 8037).
SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def is_signed_token(token: str) -> bool:
    """Return whether the signature length matches the algorithm in the token's JSON header."""
    header, _, signature = token.split(".")
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
        return len(decode_base64(signature)) in SIGNATURE_BYTES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def is_encrypted_pem(headers: str, data: bytes) -> bool:
    """Return whether the headers specify a cipher and IV, and ``data`` is block-aligned."""
    cipher_match = _PEM_CIPHER.search(headers)
    return bool(cipher_match and data) and len(data) % (len(cipher_match[1]) // 2) == 0


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is exactly one private key, rejecting public keys and certificates."""
    if data.startswith(OPENSSH_MAGIC):
        return _is_openssh_key(data[len(OPENSSH_MAGIC) :])
    if data and data[0] & 0x80:
        return _is_openpgp_key(data)
    outer = _parse_der_elements(data)
    if [tag for tag, _ in outer] != [SEQUENCE] or not (
        fields := _parse_der_elements(outer[0][1])
    ):
        return False
    tags, values = zip(*fields)

    # PKCS #1 RSA key: the modulus must be the product of the two primes.
    if tags == (INTEGER,) * 9:
        _, modulus, _, _, p, q = (int.from_bytes(value, "big") for value in values[:6])
        return modulus == p * q > 1
    # DSA key in OpenSSL format.
    if tags == (INTEGER,) * 6:
        return values[0] == b"\0" and len(values[1]) >= 64
    # SEC 1 elliptic curve key.
    if tags[:2] == (INTEGER, OCTETS):
        return values[0] == b"\1" and 20 <= len(values[1]) <= 72
    # PKCS #8: an algorithm identifier followed by the key as a single nested element.
    if tags[:3] == (INTEGER, SEQUENCE, OCTETS):
        return (
            bool(_parse_algorithm_oid(values[1]))
            and len(_parse_der_elements(values[2])) == 1
        )
    # Encrypted PKCS #8.
    return tags == (SEQUENCE, OCTETS) and _parse_algorithm_oid(values[0]).startswith(
        PASSWORD_CIPHER_OIDS
    )


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` into DER (tag, content) pairs. Return [] if any length is invalid."""
    elements, offset = [], 0
    while offset + 2 <= len(data):
        tag, length = data[offset], data[offset + 1]
        offset += 2
        if length & 0x80:
            n_octets = length & 0x7F
            if not 1 <= n_octets <= 4:
                return []
            length = int.from_bytes(data[offset : offset + n_octets], "big")
            offset = offset + n_octets
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements if offset == len(data) else []


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    fields = _parse_der_elements(identifier)
    return fields[0][1] if fields and fields[0][0] == OBJECT_ID else b""


def _is_openssh_key(body: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count 1, public and private parts."""

    def skip_strings(offset: int, n: int) -> int:
        for _ in range(n):
            offset += 4 + int.from_bytes(body[offset : offset + 4], "big")
        return offset

    offset = skip_strings(0, 3)
    return body[offset : offset + 4] == b"\0\0\0\1" and skip_strings(
        offset + 4, 2
    ) == len(body)


def _is_openpgp_key(data: bytes) -> bool:
    """Check that the first packet is a secret key: version, 4-byte timestamp, then algorithm."""
    if not (packets := _parse_openpgp_packets(data)):
        return False
    tag, body = packets[0]
    is_key = tag == OPENPGP_SECRET_KEY and len(body) > 32
    return is_key and body[0] in OPENPGP_VERSIONS and body[5] in OPENPGP_ALGORITHMS


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` into OpenPGP (tag, body) pairs. Return [] if any length is invalid."""
    packets, offset = [], 0
    while offset + 2 <= len(data):
        header = data[offset]
        length_octet = data[offset + 1]
        if header >> 6 == 0b10 and header & 3 != 3:
            tag = header >> 2 & 0x0F
            start = offset + 1 + (1 << (header & 3))
            length = int.from_bytes(data[offset + 1 : start], "big")
        elif header >> 6 != 0b11 or 224 <= length_octet < 255:
            return []
        elif length_octet < 192:
            tag = header & 0x3F
            start = offset + 2
            length = length_octet
        else:
            tag = header & 0x3F
            start = offset + (6 if length_octet == 255 else 3)
            length = int.from_bytes(data[offset + 2 : start], "big")
            length += 0 if length_octet == 255 else (length_octet - 192) * 256 + 192
        offset = start + length
        packets.append((tag, data[start:offset]))
    return packets if offset == len(data) else []
