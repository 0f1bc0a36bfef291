"""Candidate PII spans and the regex, gazetteer and context labelers that vote on them.

A vote is 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy; `playlake.llm.pii` estimates the reliability
of each.
"""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import regex

from playlake.llm.pii_patterns import is_dialable, passes_luhn

# Gazetteers: common English, Spanish, French and German names, street types, and well-known prefixes.
GIVEN_NAMES = """
    alice andrew anna barbara carlos carmen charles daniel david elizabeth emily emma francisco françois george hans
    isabel jacques james jane javier jean jennifer jessica john jose josé joseph juan julia karen klaus laura linda lisa
    luis maria maría marie mary matthew michael nancy patricia paul peter pierre richard robert sabine sarah sophie
    stefan susan thomas william wolfgang
"""
SURNAMES = """
    anderson becker bernard brown davis dubois dupont durand fernandez fischer garcia garcía gonzalez hernandez jackson
    johnson jones lopez lópez martin martinez meyer miller moore moreau müller rodriguez sanchez schmidt schneider smith
    taylor thompson wagner weber williams wilson
"""
STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road square street terrace way"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo yandex"
CARD_ISSUERS = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Keywords indicating that the following number is a non-personal identifier.
NON_PII_KEYWORDS = "doi ean invoice isbn item order part serial sku timestamp tracking"

_CONTEXT_CHARS, _CONTEXT_WORDS = 40, 3
_WORD_PATTERN = regex.compile(r"\p{L}+")
_ATTACHED_BEFORE_PATTERN = regex.compile(r"(?:[^\W_]|[0-9][.,/-])\Z")
_ATTACHED_AFTER_PATTERN = regex.compile(r"[^\W_]|[.,/-][0-9]")


class Candidate(NamedTuple):
    """A candidate span's text and its surrounding context."""

    before: str
    value: str
    after: str


Labeler = Callable[[Candidate], int]


def make_predicate_labeler(
    predicate: Callable[[str], object], otherwise: int = -1
) -> Labeler:
    return lambda candidate: 1 if predicate(candidate.value) else otherwise


def make_regex_labeler(pattern: str, otherwise: int = -1) -> Labeler:
    return make_predicate_labeler(regex.compile(pattern).fullmatch, otherwise)


def make_gazetteer_labeler(
    entries: str, word_slice: slice, otherwise: int = -1
) -> Labeler:
    """Build a labeler that votes 1 if any of the candidate's words in `word_slice` appears in `entries`."""
    gazetteer = frozenset(entries.split())
    return make_predicate_labeler(
        lambda value: gazetteer.intersection(
            _WORD_PATTERN.findall(value.lower())[word_slice]
        ),
        otherwise,
    )


def make_context_labeler(
    positive_keywords: str, negative_keywords: str = ""
) -> Labeler:
    """Build a labeler that votes based on the nearest keyword among the few words preceding the candidate."""
    keyword_votes = dict.fromkeys(positive_keywords.split(), 1) | dict.fromkeys(
        negative_keywords.split(), -1
    )

    def vote(candidate: Candidate) -> int:
        words = _WORD_PATTERN.findall(candidate.before.lower())[-_CONTEXT_WORDS:]
        return next(
            (keyword_votes[word] for word in reversed(words) if word in keyword_votes),
            0,
        )

    return vote


def stands_alone(candidate: Candidate) -> int:
    """Vote -1 if the candidate is part of a longer word or number, and 1 otherwise."""
    return (
        -1
        if _ATTACHED_BEFORE_PATTERN.search(candidate.before[-2:])
        or _ATTACHED_AFTER_PATTERN.match(candidate.after)
        else 1
    )


def extract_extra_features(candidate: Candidate) -> list[int]:
    """Return binary features that no labeler votes on. The final classifier learns their weights."""
    before, value, _ = candidate
    flags = (
        len(value) >= 16,
        2 * sum(map(str.isdigit, value)) > len(value),
        not value.isalnum(),
        len(set(value)) <= 4,
        before.endswith(("'", '"')),
        before.rstrip(" '\"").endswith(("=", ":")),
    )
    return [int(flag) for flag in flags]


@dataclass(frozen=True)
class PiiKind:
    """A PII kind. `pattern` finds candidate spans; `trigger` is a prefilter that any text with a candidate matches."""

    trigger: str
    pattern: str
    labelers: dict[str, Labeler]
    overlapped: bool = False

    def evidence(self, text: str) -> Iterator[tuple[int, int, list[int]]]:
        """Yield each candidate's start, end and feature vector (labeler votes followed by extra features)."""
        for match in regex.finditer(self.pattern, text, overlapped=self.overlapped):
            start, end = match.span()
            candidate = Candidate(
                text[max(start - _CONTEXT_CHARS, 0) : start],
                match[0],
                text[end : end + 2],
            )
            yield start, end, [
                labeler(candidate) for labeler in self.labelers.values()
            ] + extract_extra_features(candidate)


def _parse_ip_address(
    value: str,
) -> ipaddress.IPv4Address | ipaddress.IPv6Address | None:
    try:
        return ipaddress.ip_address(value)
    except ValueError:
        return None


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_KEY_PREFIX_PATTERN = "|".join(KEY_PREFIXES)
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,30}"

PII_KINDS = {
    "mailbox": PiiKind(
        _AT,
        rf"[A-Za-z0-9._%+-]{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,8}}",
        {
            "format": make_regex_labeler(r".*\W[A-Za-z]{2,}"),
            "provider": make_gazetteer_labeler(
                MAIL_PROVIDERS, slice(1, None), otherwise=0
            ),
            "cue": make_context_labeler(
                "contact email mail mailto write", "install npm scp ssh"
            ),
        },
    ),
    "host": PiiKind(
        r"[0-9]\.[0-9]|:[0-9A-Fa-f]",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9A-Fa-f]{4}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{1,4}",
        {
            "format": make_predicate_labeler(_parse_ip_address),
            "public_range": make_predicate_labeler(
                lambda value: (address := _parse_ip_address(value))
                and address.is_global
            ),
            "cue": make_context_labeler(
                "address client host ip server", "release section v version"
            ),
            "alone": stands_alone,
        },
    ),
    "account": PiiKind(
        r"[0-9]{4}",
        r"[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3}",
        {
            "format": make_regex_labeler(r"(?:[0-9][ -]?){15,16}"),
            "check_digit": make_predicate_labeler(passes_luhn),
            "issuer": make_predicate_labeler(
                lambda value: value.startswith(CARD_ISSUERS)
            ),
            "cue": make_context_labeler(
                "account amex card carte credit karte mastercard tarjeta visa",
                NON_PII_KEYWORDS,
            ),
            "alone": stands_alone,
        },
    ),
    "iban": PiiKind(
        r"[A-Z]{2}[0-9]{2}",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        {
            "format": make_regex_labeler(r"(?=(?:.*?[0-9]){10})(?:\w ?){15,34}"),
            "check_digits": make_predicate_labeler(_passes_mod_97),
            "cue": make_context_labeler(
                "account bank compte cuenta iban konto", NON_PII_KEYWORDS
            ),
            "alone": stands_alone,
        },
    ),
    "telephone": PiiKind(
        r"[0-9]{3}",
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}",
        {
            "format": make_regex_labeler(
                r"[+(].*|0[1-9].*|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"
            ),
            "length": make_predicate_labeler(is_dialable),
            "cue": make_context_labeler(
                "call cell fax mobile phone tel telefon telephone teléfono téléphone",
                NON_PII_KEYWORDS,
            ),
            "alone": stands_alone,
        },
    ),
    "ssn": PiiKind(
        r"-[0-9]{2}-",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        {
            "format": make_regex_labeler(r"(?!000|666|9)...-(?!00)..-(?!0000)...."),
            "cue": make_context_labeler(
                "security social ssn taxpayer", NON_PII_KEYWORDS
            ),
            "alone": stands_alone,
        },
    ),
    "secret": PiiKind(
        rf"[0-9]|{_KEY_PREFIX_PATTERN}",
        rf"(?<![A-Za-z0-9+_-])(?=[A-Za-z+_-]*+[0-9]|{_KEY_PREFIX_PATTERN})[A-Za-z0-9+_-]{{20,}}={{0,2}}",
        {
            "format": make_regex_labeler(
                r"[A-Z]{4}[A-Z0-9]{16}|[a-z]{2,6}(?:_[a-z]+)?_[A-Za-z0-9]{24,}",
                otherwise=0,
            ),
            "mixed": make_predicate_labeler(
                lambda value: len(regex.findall("[0-9][A-Za-z]", value)) >= 3
            ),
            "prefix": make_predicate_labeler(
                lambda value: value.startswith(KEY_PREFIXES), otherwise=0
            ),
            "cue": make_context_labeler(
                "apikey bearer key passwd password secret token",
                "checksum commit hash id md sha uuid",
            ),
        },
    ),
    "name": PiiKind(
        r"\p{Lu}\p{Ll}+ \p{Lu}",
        rf"(?<!\p{{L}}){_CAPITALISED_WORD_PATTERN}(?: \p{{Lu}}\.)? {_CAPITALISED_WORD_PATTERN}",
        {
            "given_name": make_gazetteer_labeler(GIVEN_NAMES, slice(1)),
            "surname": make_gazetteer_labeler(SURNAMES, slice(-1, None), otherwise=0),
            "cue": make_context_labeler(
                "dr frau herr mme mr mrs ms name prof señor señora",
                "lake mount saint san",
            ),
        },
        overlapped=True,
    ),
    "address": PiiKind(
        r"[0-9] \p{Lu}",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        {
            "street": make_gazetteer_labeler(STREET_WORDS, slice(1, None)),
            "cue": make_context_labeler(
                "address lives resides ship", "chapter figure page table"
            ),
        },
    ),
}
