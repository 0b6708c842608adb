"""Regex detectors for PII candidates, and the labeling functions that vote on them.

Quantifiers are possessive or bounded, and a match can only start at the beginning of a run of matching
characters. Matching therefore takes linear time and cannot overflow the stack, regardless of run length.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.llm.columns import bind

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "birth_date", "address", "name")


class Detector(NamedTuple):
    """A regex for candidate spans, applied only to texts that match the cheap ``hint`` prefilter."""

    kind: str
    hint: str
    pattern: str
    is_base: bool = False


_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}{1,24}+"
# Titles and salutations that precede a person's name in English, German, French and Spanish.
_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Dear|Herr|Frau|Monsieur|Madame|Señor|Señora"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Court|Place|Square|Terrace|Way"
_GIVEN_NAMES = (
    "Ahmed|Alice|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Daniel|David|Elizabeth|Emily|Emma|Fatima|François|"
    "George|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Jürgen|Karen|Klaus|"
    "Laura|Linda|Lucía|Luis|Margaret|Maria|María|Marie|Mary|Michael|Miguel|Mohammed|Nathalie|Olivia|Patricia|Paul|"
    "Peter|Philippe|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
_NON_PERSON_WORDS = (
    "Airport|Bank|Center|Church|City|College|Company|Corp|County|Foundation|Hospital|Hotel|Inc|Institute|License|Ltd|"
    "Museum|Park|School|Station|University"
)

DETECTORS = (
    # An e-mail address may also start immediately after the previous match.
    Detector(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        is_base=True,
    ),
    Detector(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_base=True
    ),
    Detector("card", _DIGIT, r"[0-9](?:[\x20-]?[0-9])++", is_base=True),
    Detector("phone", _DIGIT, r"\+[0-9][\x20().0-9-]+[0-9]", is_base=True),
    Detector(
        "email",
        r"[\[(]at",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?{_DOMAIN_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL})++",
    ),
    Detector(
        "ip",
        _DIGIT,
        r"(?<![\w:])[0-9A-Fa-f]{1,4}:(?:[0-9A-Fa-f]{0,4}:){2,6}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    Detector(
        "phone",
        _DIGIT,
        r"(?<![\w+.-])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
    ),
    Detector("ssn", _DIGIT, r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    Detector(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    Detector(
        "secret",
        _DIGIT,
        r"(?<![\w-])(?=[0-9_-]*+[A-Za-z])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
    ),
    Detector(
        "birth_date",
        _DIGIT,
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
    ),
    Detector(
        "address", _DIGIT, rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{2,4}}"
    ),
    Detector(
        "name",
        r" \p{Lu}",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_TITLES}) ){_CAPITALIZED_WORD}(?: \p{{Lu}}\.)?(?: {_CAPITALIZED_WORD}){{1,2}}(?!\p{{L}})",
    ),
)


class LabelingFunction(NamedTuple):
    """A function that votes +1, -1 or 0 (abstain) on a ``(kind, value, before, after)`` candidate, with its prior accuracy."""

    name: str
    accuracy: float
    vote: Callable[[Column], Column]


def passes_base_check(candidate: Column) -> Column:
    """Check whether a base pattern match passes rule-based validation, making it PII regardless of votes."""
    kind, value = candidate.kind, candidate.value
    digits = _extract_digits(value)
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(kind == "card", F.length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _checksum_vote(candidate: Column) -> Column:
    is_valid_card = bind(
        _extract_digits(candidate.value),
        lambda digits: F.length(digits).between(13, 19) & _passes_luhn(digits),
    )
    is_valid = F.when(candidate.kind == "card", is_valid_card).when(
        candidate.kind == "iban", _passes_mod_97(candidate.value)
    )
    return F.coalesce(2 * is_valid.cast("int") - 1, F.lit(0))


def _make_regex_vote(
    field: str, patterns: Mapping[str, str], vote: int, otherwise: int = 0
) -> Callable[[Column], Column]:
    """Build a labeling function that matches ``field`` against a per-kind pattern and abstains on other kinds."""

    def label_candidate(candidate: Column) -> Column:
        text = candidate[field]
        is_match = F.coalesce(
            *(
                F.when(candidate.kind == kind, text.rlike(pattern))
                for kind, pattern in patterns.items()
            )
        )
        return F.coalesce(
            is_match.cast("int") * (vote - otherwise) + otherwise, F.lit(0)
        )

    return label_candidate


def _preceding_cue_pattern(cue_words: str) -> str:
    """Build a regex that matches a cue word followed by at most two other words before the span."""
    return rf"(?iuU)\b(?:{cue_words})(?:\W+\p{{L}}{{1,8}}){{0,2}}\W*$"


_FORMATS = {
    "email": r"(?:\.|dot[\])] ?)[A-Za-z]{2,24}$",
    "ip": r"^(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$|::|^(?:[^:]+:){7}",
    "phone": r"^\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[.-][0-9]{4}$"
    r"|^\(?0[1-9][0-9]{1,3}\)?[ /-][0-9]{3,4}[ -][0-9]{4}$|^\+.{9,20}$",
    "ssn": "^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}
_PLACEHOLDERS = {
    "card": r"^([0-9])(?:[ -]?\1)++$",
    "ssn": "^123-45-6789$",
    "secret": r"(?i)example|x{6}|0{8}|^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "name": r"^(\S+) \1\b| Doe$",
}
_GAZETTEER = {
    "email": r"(?i)(?:@|at[\])] ?)(?:gmail|gmx|hotmail|icloud|mail|orange|outlook|proton|yahoo)",
    # Card number formats for American Express, Diners Club, Visa, Mastercard and Discover, then IBAN country codes.
    "card": r"^(?:3[47](?:\D?\d){13}|3[068](?:\D?\d){12}|(?:4\d|5[1-5]|6[05])(?:\D?\d){14})$",
    "iban": "^(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "secret": "^(?:AKIA|AIza|gh[oprsu]_|glpat-|sk[-_]|xox[abp]-)",
    "address": rf" (?:{_STREET_SUFFIXES})\b",
    "name": f"(?:^| )(?:{_GIVEN_NAMES}) ",
}
_STOP_LIST = {
    "name": rf"\b(?:{_NON_PERSON_WORDS}|{_STREET_SUFFIXES})\b",
    "card": "^[01789]",
}
_CUES_BEFORE = {
    "email": _preceding_cue_pattern("e-?mail|mail|contact|write|courriel|correo"),
    "ip": _preceding_cue_pattern("ip|host|client|login|address"),
    "card": _preceding_cue_pattern("card|visa|mastercard|amex|karte|carte|tarjeta"),
    "phone": _preceding_cue_pattern(
        "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
    ),
    "ssn": _preceding_cue_pattern("ssn|social security"),
    "iban": _preceding_cue_pattern("iban|account|konto|compte|cuenta"),
    "secret": r"""(?i)(?:token|key|secret|password|passwd|bearer)["']?\s*(?:[:=]|is)?\s*["']?$""",
    "birth_date": _preceding_cue_pattern(
        "born|birth|birthday|dob|geboren|née? le|nacid[oa]"
    ),
    "address": _preceding_cue_pattern("address|lives?|resides?|ship|deliver"),
    "name": rf"(?U)(?:\b(?:{_TITLES})\.?|(?i:\bname is|\bname:|sincerely,|regards,))\s+$",
}
_CUES_AFTER = {
    "card": r"(?i)^\W*(?:exp|cvv|cvc)",
    "phone": r"(?i)^\W*(?:ext|mobile|home|work)\b",
    "address": r"^,? (?:Apt|Suite|Flat|Unit)\b|\b[A-Z]{2} [0-9]{5}\b",
    "name": r"^,? (?:Jr|Sr|PhD|said|wrote|aged|was born)\b",
}
_NEGATIVE_CUES = dict.fromkeys(
    ("ip", "card", "phone", "ssn", "secret"),
    _preceding_cue_pattern(
        "build|checksum|commit|invoice|isbn|md5|order|part|serial|sha1|sha256|sku|tracking|version"
    ),
)

LABELING_FUNCTIONS = (
    LabelingFunction(
        "format", 0.85, _make_regex_vote("value", _FORMATS, 1, otherwise=-1)
    ),
    LabelingFunction("checksum", 0.95, _checksum_vote),
    LabelingFunction("placeholder", 0.99, _make_regex_vote("value", _PLACEHOLDERS, -1)),
    LabelingFunction("gazetteer", 0.85, _make_regex_vote("value", _GAZETTEER, 1)),
    LabelingFunction("stop_list", 0.95, _make_regex_vote("value", _STOP_LIST, -1)),
    LabelingFunction("cue_before", 0.9, _make_regex_vote("before", _CUES_BEFORE, 1)),
    LabelingFunction("cue_after", 0.85, _make_regex_vote("after", _CUES_AFTER, 1)),
    LabelingFunction(
        "counter_cue_before", 0.95, _make_regex_vote("before", _NEGATIVE_CUES, -1)
    ),
    LabelingFunction(
        "counter_cue_after",
        0.95,
        _make_regex_vote(
            "after", {"name": rf"^ (?:{_NON_PERSON_WORDS}|{_STREET_SUFFIXES})\b"}, -1
        ),
    ),
)
