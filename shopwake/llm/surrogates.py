"""Keyed surrogate generation for pseudonymizing PII.

An *entity* is the HMAC of a value's canonical form, so all representations of the value map to the same entity. Its
*shape* retains only character classes and a few non-identifying characters. Surrogates are derived from the entity
and shape alone, so collisions can be resolved without storing any PII.
"""

import hmac
import ipaddress
import random
import unicodedata
from collections.abc import Mapping, Sequence

import regex

from shopwake.llm.pii_detection import iban_remainder, passes_luhn

# Vowels and consonants of the Latin, Cyrillic and Greek scripts. Separate classes keep surrogates pronounceable.
_LETTER_CLASSES = "aeiou bcdfghjklmnpqrstvwxyz аеиоуыэюя бвгджзклмнпрстфхцчшщ αεηιουω βγδζθκλμνξπρστφχψ".split()
# Suffixes that mark gender in Slavic, Greek and Icelandic family names.
_GENDERED_SUFFIX_PATTERN = regex.compile(
    "(?<=..)(?:ova?|eva?|sk[aiy]|skaya|ова?|ева?|ина?|ский|ская|ος|ης|ας|ου|son|dóttir)$"
)
_HEX_PATTERN = regex.compile("[0-9a-f]{8,}|[0-9A-F]{8,}")
_HEX_DIGIT, _FIELD_BREAK = "\x01", "\x1f"

# Number of trailing digits that stay the same regardless of the dialling prefix.
_SUBSCRIBER_DIGITS = 9
# After this many collisions, treat the format as exhausted and lengthen the surrogate by one character.
_ATTEMPTS_PER_LENGTH = 4


class SurrogateGenerator:
    def __init__(
        self, key: bytes, given_names: Mapping[tuple[str, str], Sequence[str]]
    ):
        self._key = key
        # Sort each list of given names by digest and map every name to the next one, wrapping around at the end.
        self._next_name = {}
        for names in given_names.values():
            ring = sorted(
                {(self.entity("given_name", name), name.lower()) for name in names}
            )
            if len(ring) < 2 or any(entity in self._next_name for entity, _ in ring):
                raise ValueError(
                    "Every list needs two given names at least, and no name may be in two lists."
                )
            self._next_name |= {
                entity: name
                for (entity, _), (_, name) in zip(ring, ring[1:] + ring[:1])
            }

    def entity(self, kind: str, mention: str) -> bytes:
        return hmac.digest(
            self._key, f"{kind}:{_canonicalize(kind, mention)}".encode(), "sha256"
        )[:16]

    def claim(self, entity: bytes, kind: str, shape: str, attempt: int) -> bytes:
        """Return the entity digest of a candidate surrogate, for collision detection."""
        return self.entity(kind, self._draw(entity, kind, shape, attempt))

    def replacement(
        self, kind: str, mention: str, attempts: Mapping[bytes, int]
    ) -> str:
        """Return the surrogate for a mention, preserving its format and case.

        ``attempts`` holds the attempt number for each entity whose first candidate collided.
        """
        entity = self.entity(kind, mention)
        if kind == "given_name":
            return (
                self._next_name[entity].upper()
                if mention.isupper()
                else self._next_name[entity].title()
            )
        surrogate = self._draw(
            entity, kind, infer_shape(kind, mention), attempts.get(entity, 0)
        )
        return (
            surrogate
            if kind == "ip_address"
            else _apply_original_format(mention, surrogate)
        )

    def _draw(self, entity: bytes, kind: str, shape: str, attempt: int) -> str:
        rng = random.Random(
            hmac.digest(self._key, entity + attempt.to_bytes(4), "sha256")
        )
        prefix, body, suffix = shape.split(_FIELD_BREAK)
        expansion = attempt // _ATTEMPTS_PER_LENGTH
        if kind == "ip_address" and "." in body:
            return _generate_ip_address(rng, body, expansion)
        if kind != "ip_address":
            body = (
                next(
                    (char for char in body if len(_get_replacement_alphabet(char)) > 1),
                    "0",
                )
                * expansion
                + body
            )
        surrogate = prefix + "".join(
            rng.choice(_get_replacement_alphabet(char)) for char in body
        )
        if kind == "card":
            candidates = (surrogate + check_digit for check_digit in "0123456789")
            return rng.choice(
                [
                    number
                    for number in candidates
                    if passes_luhn(number) == (suffix == "valid")
                ]
            )
        if kind == "iban":
            return f"{prefix}{98 - iban_remainder(f'{prefix}00{surrogate[2:]}'):02d}{surrogate[2:]}"
        return surrogate + suffix


def infer_shape(kind: str, mention: str) -> str:
    """Encode a mention's shape: a preserved prefix, one placeholder per generated character, and a preserved suffix."""
    value, prefix, suffix = _canonicalize(kind, mention), "", ""
    if kind == "card":
        prefix, value, suffix = (
            value[0],
            value[1:-1],
            "valid" if passes_luhn(value) else "invalid",
        )
    elif kind == "iban":
        prefix, value = value[:2], value[4:]
    elif kind == "email":
        value, suffix = value[: value.rindex(".")], value[value.rindex(".") :]
    elif kind == "family_name" and (
        suffix_match := _GENDERED_SUFFIX_PATTERN.search(value)
    ):
        value, suffix = value[: suffix_match.start()], suffix_match[0]
    is_hex = (
        ":" in value
        if kind == "ip_address"
        else kind == "secret" and _HEX_PATTERN.fullmatch(value)
    )
    body = "".join(
        _HEX_DIGIT if is_hex and char != ":" else _get_replacement_alphabet(char)[0]
        for char in value
    )
    return _FIELD_BREAK.join([prefix, body.replace(_FIELD_BREAK, ""), suffix])


def _canonicalize(kind: str, mention: str) -> str:
    if kind == "secret":
        return mention.lower() if _HEX_PATTERN.fullmatch(mention) else mention
    if kind == "ip_address" and ":" in mention:
        return ipaddress.IPv6Address(mention).compressed
    if kind == "ip_address":
        return ".".join(str(int(octet)) for octet in mention.split("."))
    alphanumeric = "".join(filter(str.isalnum, mention))
    # Digit-only strings are never detected as phone numbers, so they must be surrogates and are already canonical.
    if kind == "phone" and not mention.isdigit():
        return (
            alphanumeric[-_SUBSCRIBER_DIGITS:]
            if len(alphanumeric) > _SUBSCRIBER_DIGITS
            else alphanumeric[2:]
        )
    if kind in ("card", "iban", "national_id"):
        return alphanumeric
    # U+0130 (dotted capital I) is the only letter that lowercases to two code points.
    return mention.replace("İ", "I").lower()


def _get_replacement_alphabet(char: str) -> str:
    """Return the allowed replacements for ``char``: its class, or else nearby code points of the same category."""
    if char == _HEX_DIGIT:
        return "0123456789abcdef"
    if not char.isalnum():
        return char
    for alphabet in ("0123456789", *_LETTER_CLASSES, *map(str.upper, _LETTER_CLASSES)):
        if char in alphabet:
            return alphabet
    block_start = ord(char) & ~0x7F
    category = unicodedata.category(char)
    known_letters = "".join(_LETTER_CLASSES)
    same_category = (
        c
        for c in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(c) == category
    )
    candidates = (
        c
        for c in same_category
        if c.lower() not in known_letters and c.upper().lower() == c.lower()
    )
    return "".join(candidates) or _LETTER_CLASSES[1]


def _generate_ip_address(rng: random.Random, body: str, expansion: int) -> str:
    """Generate an IPv4 address with the same octet lengths, falling back to any IPv4, then IPv6, as collisions grow."""
    if expansion >= 3:
        return ipaddress.IPv6Address(0x20010DB8 << 96 | rng.getrandbits(96)).compressed
    ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(rng.choice(range(1, 255) if expansion else ranges[len(octet)]))
        for octet in body.split(".")
    )


def _apply_original_format(mention: str, surrogate: str) -> str:
    """Replace the trailing alphanumeric characters of ``mention`` with those of ``surrogate``.

    Any extra characters are inserted at the first replaced position.
    """
    new_chars = [char for char in surrogate if char.isalnum()]
    result = list(mention)
    positions = [pos for pos, char in enumerate(mention) if char.isalnum()][
        -len(new_chars) :
    ]
    n_leading = len(new_chars) - len(positions) + 1
    for pos, char in zip(
        positions, ["".join(new_chars[:n_leading]), *new_chars[n_leading:]]
    ):
        result[pos] = char.title() if mention[pos].isupper() else char
    return "".join(result).upper() if mention.isupper() else "".join(result)
