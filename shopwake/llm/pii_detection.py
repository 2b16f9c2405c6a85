"""Detect PII and credentials in text."""

import ipaddress
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Common given names by script and gender. Callers can pass larger lists; each name must appear in only one list.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Aisha Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer "
        "Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Priya Sabine Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alexander Antonio Carlos Daniel David George Hans James Javier Jean John Jose Joseph Juan Klaus Louis "
        "Luis Michael Mohammed Omar Paul Peter Pierre Rahul Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος".split(),
    ("Arabic", "female"): "خديجة زينب عائشة فاطمة مريم".split(),
    ("Arabic", "male"): "إبراهيم أحمد خالد محمد يوسف".split(),
}
# Honorifics in English, German, French and Spanish.
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
_NAME_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*"
_CREDENTIAL_KEY_PATTERN = (
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']? ?"""
)
_CREDENTIAL_VALUE_PATTERN = r"""[^\s\x00-\x1f"',;]{5,}[0-9A-Za-z]"""
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


class Mention(NamedTuple):
    """The span of a detected entity, with offsets in code points."""

    start: int
    end: int
    kind: str


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return len(address.replace(":", "")) >= 8


class _DetectionRule(NamedTuple):
    """``cue`` is a linear-time Arrow prefilter that every match must pass; group 1 of ``pattern`` is the mention."""

    kind: str
    cue: str
    pattern: str
    confirm: Callable[[str], bool] = bool


def _make_token_rule(
    kind: str, pattern: str, validator: Callable[[str], bool] = bool, prefix: str = ""
) -> _DetectionRule:
    """Build a rule that matches a standalone token, not part of a longer word or number."""
    return _DetectionRule(
        kind,
        prefix + pattern,
        rf"(?<![0-9A-Za-z]|[0-9]\.){prefix}({pattern})(?![0-9A-Za-z]|\.[0-9])",
        validator,
    )


# Order matters: spans matched by one rule are masked before later rules run.
_DETECTION_RULES = (
    _make_token_rule("secret", r"[0-9A-Z]{16}", prefix="(?:AKIA|ASIA)"),
    _make_token_rule(
        "secret", r"[0-9A-Za-z_-]{20,}", prefix="(?:gh[opsu]_|sk_live_|xox[abp]-)"
    ),
    _DetectionRule(
        "secret",
        _CREDENTIAL_KEY_PATTERN + "=",
        _CREDENTIAL_KEY_PATTERN + rf"""= ?["']?({_CREDENTIAL_VALUE_PATTERN})""",
    ),
    _DetectionRule(
        "secret",
        _CREDENTIAL_KEY_PATTERN + ":",
        _CREDENTIAL_KEY_PATTERN
        + rf""": ?["']?(?=[^\s0-9]{{0,64}}[0-9])({_CREDENTIAL_VALUE_PATTERN})""",
    ),
    _DetectionRule(
        "email",
        "@",
        r"(?<![\w%+-])([\w%+-][\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})",
    ),
    _make_token_rule(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?",
        lambda iban: iban_remainder(iban) == 1,
    ),
    _make_token_rule("card", r"[0-9]{4}(?:[ -]?[0-9]{4}){3}"),
    _make_token_rule("card", r"[3-6][0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{3,9}", passes_luhn),
    _make_token_rule("national_id", r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    _make_token_rule("ip_address", rf"(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}"),
    _make_token_rule(
        "ip_address", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}", _is_ipv6
    ),
    _make_token_rule(
        "phone", r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    ),
    _make_token_rule(
        "phone",
        r"\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9](?:[ .-]?[0-9]){6,11}",
    ),
    _make_token_rule("phone", r"0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,5}"),
)


class PiiDetector:
    """Detect pattern-based PII and person names.

    A name is a capitalized word following an honorific or a known given name. Once a name is detected, every other
    occurrence of its words in that text is also a mention. In caseless scripts, a known given name alone is a match.
    """

    def __init__(self, given_names: Mapping[tuple[str, str], Sequence[str]]):
        self._given = {name for names in given_names.values() for name in names}
        cased = sorted(
            regex.escape(name) for name in self._given if name != name.lower()
        )
        caseless = sorted(
            regex.escape(name) for name in self._given if name == name.lower()
        )
        title_pattern = rf"(?:{'|'.join(_TITLES)})\.?"
        given_pattern = f"(?:{'|'.join(cased) or '(?!)'})"
        self._name_cue = "|".join(
            [rf"(?:{'|'.join([title_pattern, *cased])}) \p{{Lu}}", *caseless]
        )
        name_patterns = [
            rf"{title_pattern} ({_NAME_PATTERN}(?: {_NAME_PATTERN})?)",
            rf"((?:{given_pattern} ){{1,3}}(?:\p{{Lu}}\. )?{_NAME_PATTERN})",
        ]
        self._full_name = regex.compile(
            rf"(?<!\w)(?|{'|'.join(name_patterns + [f'({name})' for name in caseless])})(?!\w)"
        )
        self._patterns = [regex.compile(rule.pattern) for rule in _DETECTION_RULES]

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
        """Yield ``(index, text, mentions)`` for each text containing PII. Mentions are sorted and never overlap."""
        candidate_indices = np.flatnonzero(
            _matches_prefilter(texts, f"[0-9@:=_-]|AKIA|ASIA|{self._name_cue}")
        )
        candidates = texts.take(candidate_indices)
        prefilter_hits = np.stack(
            [
                _matches_prefilter(candidates, prefilter)
                for prefilter in (
                    *(rule.cue for rule in _DETECTION_RULES),
                    self._name_cue,
                )
            ],
            axis=1,
        )
        for index, encoded, (*rule_hits, name_hit) in zip(
            candidate_indices, candidates.cast(pa.binary()), prefilter_hits.tolist()
        ):
            if not (name_hit or any(rule_hits)):
                continue
            text = masked_text = encoded.as_py().decode(errors="replace")
            mentions = []
            for rule, pattern, rule_hit in zip(
                _DETECTION_RULES, self._patterns, rule_hits
            ):
                if rule_hit:
                    matches = (
                        match
                        for match in pattern.finditer(masked_text)
                        if rule.confirm(match[1])
                    )
                    rule_mentions = [
                        Mention(*match.span(1), rule.kind) for match in matches
                    ]
                    masked_text = replace_spans(
                        masked_text,
                        rule_mentions,
                        ["\0" * (end - start) for start, end, _ in rule_mentions],
                    )
                    mentions += rule_mentions
            if name_hit:
                mentions += self._names(masked_text)
            if mentions:
                yield int(index), text, sorted(mentions)

    def _names(self, text: str) -> list[Mention]:
        name_words = {
            word
            for match in self._full_name.finditer(text)
            for word in match[1].split()
            if word[-1] != "."
        }
        kinds = {
            word: "given_name" if word in self._given else "family_name"
            for word in name_words
        }
        kinds |= {word.upper(): kind for word, kind in kinds.items()}
        matches = (
            regex.finditer(r"(?<!\w)\L<words>(?!\w)", text, words=list(kinds))
            if kinds
            else ()
        )
        return [Mention(*match.span(), kinds[match[0]]) for match in matches]


def replace_spans(
    text: str, mentions: Sequence[Mention], replacements: Sequence[str]
) -> str:
    parts, prev_end = [], 0
    for (start, end, _), replacement in zip(mentions, replacements):
        parts += [text[prev_end:start], replacement]
        prev_end = end
    return "".join([*parts, text[prev_end:]])


def _matches_prefilter(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
