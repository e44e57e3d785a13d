"""PII kind definitions: candidate patterns and the rules that the labelers apply to each kind.

The patterns use possessive quantifiers and match only from the start of a run, so that Java evaluates them
in linear time and without recursion, however long a run of letters or digits is.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.llm.expressions import let

_NEVER_MATCH_PATTERN = "(?!)"


class PiiKind(NamedTuple):
    """The candidate ``pattern`` and labeling rules for one kind of PII.

    ``known`` and ``placeholder`` are positive and negative gazetteers, and ``cues`` are context words that
    precede a candidate. A ``well_formed`` candidate of a ``certain`` kind is always reported.
    """

    name: str
    pattern: str
    well_formed: Callable[[Column], Column]
    cues: str
    known: str = _NEVER_MATCH_PATTERN
    placeholder: str = _NEVER_MATCH_PATTERN
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _matches_pattern(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _passes_luhn(value: Column) -> Column:
    def validate_digits(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = F.substring(digits, -position, 1).cast("int") * (
                2 - position % 2
            )
            return acc + weighted - F.when(weighted > 9, 9).otherwise(0)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), validate_digits)


# Common given names in English, Spanish, French and German.
_GIVEN_NAMES = (
    "James|John|Robert|Michael|William|David|Richard|Thomas|Mary|Patricia|Jennifer|Linda|Elizabeth|Susan|Sarah|"
    "José|Juan|Luis|Carlos|Francisco|Miguel|María|Guadalupe|Carmen|Lucía|Sofía|"
    "Jean|Pierre|Philippe|Nicolas|Marie|Nathalie|Isabelle|Camille|"
    "Hans|Peter|Klaus|Jürgen|Stefan|Ursula|Monika|Sabine|Petra"
)
_TITLES = "Mr|Mrs|Ms|Mx|Dr|Prof|Sr|Sra|Mme|Herr|Frau"
_SECRET_NAMES = "token|secret|key|password|passwd"
# Access key prefixes of some widely used services.
_KEY_PREFIXES = "AKIA|ASIA|AIza|ghp_|gho_|sk_live_|sk-|xoxb-|xoxp-"
_PHONE_CUES = "phone|tel|call|mobile|cell|fax|teléfono|téléphone|telefon"

# Context words indicating that the following number or code is not PII.
COUNTER_CUES = (
    "version|release|build|isbn|order|invoice|serial|sku|part|section|commit|checksum"
)

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _matches_pattern("@"),
        cues="e-?mail|contact|write|correo|courriel",
        known=r"(?i)\.(com|org|net|edu|gov|mx|es|fr|de|uk)$",
        placeholder="(?i)^(no-?reply|info|support|admin)@",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        cues="ip|address|host|client|login",
        placeholder=r"^(0|10|127|192\.168|255)\.",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _passes_luhn,
        cues="card|visa|mastercard|amex|tarjeta|carte|karte",
        known=r"^(4[0-9]|5[1-5]|3[47]|6[05])([\x20-]?[0-9]){13,14}$",
        placeholder=r"^([\x20-]?[0-9]){1,12}$",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _has_digit_count(9, 15),
        cues=_PHONE_CUES,
        known=r"^\+(1|33|34|44|49|52)[\x20(.-]",
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![0-9+].|[0-9][\x20.-].)(?:(?<=\()[0-9]{3}\)\x20?|(?<=[0-9])[0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}",
        _matches_pattern(r"^\(?[2-9]"),
        cues=_PHONE_CUES,
        placeholder=r"^\(?8(00|88|77|66)",
    ),
    PiiKind(
        "national_id",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        _matches_pattern("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="ssn|social security|taxpayer",
        placeholder="^123-45-6789$",
    ),
    PiiKind(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+(?<=[0-9][A-Za-z0-9_-]{0,19}|A[KS]IA[A-Z]{16})",
        _matches_pattern(f"^({_KEY_PREFIXES})|[0-9][A-Za-z]++[0-9]"),
        cues=rf"\w*({_SECRET_NAMES})|bearer",
        known=f"^({_KEY_PREFIXES})",
        placeholder="(?i)example|xxxx|^[0-9a-f]{8}-[0-9a-f]{4}-",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?:(?<=(?:{_TITLES})\.?\x20.)\p{{Ll}}++(?:\x20\p{{Lu}}\p{{Ll}}++)?"
        rf"|\p{{Ll}}++(?=\x20\p{{Lu}})(?<={_GIVEN_NAMES})\x20\p{{Lu}}\p{{Ll}}++)",
        _matches_pattern(r"^(?!(\S++)\x20\1$)"),
        cues=f"{_TITLES}|name|dear|signed|patient",
        known=rf"^({_GIVEN_NAMES})\x20",
        placeholder=r"\x20(Street|Avenue|Hospital|University|Doe)$",
    ),
)
