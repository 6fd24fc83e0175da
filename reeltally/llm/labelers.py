"""PII type definitions and the weak labelers that vote on each candidate span.

A vote is 1 for PII, -1 for not PII and 0 to abstain. Quantifiers are possessive, and patterns match
only from the start of a run, to avoid catastrophic backtracking and deep recursion on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.binding import let


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names, words in non-person names, role mailboxes, mail providers,
# top-level domains, calling codes, card issuer prefixes and street suffixes.
_GIVEN_NAMES = _any_of(
    "Ahmed Alice Ana Andreas Anna Antonio Carlos Carmen Claire Daniel David Elena Elizabeth Emily"
    " Emma Fatima François Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan Julia"
    " Jürgen Klaus Laura Linda Luis Maria María Marie Mary Michael Michel Mohammed Monika Nathalie"
    " Olga Patricia Paul Pedro Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan"
    " Thomas Wei William Yuki"
)
_NON_PERSON_WORDS = _any_of(
    "Agreement Avenue Bank City College Company Foundation Hospital Inc Institute Licence License"
    " Ltd Museum Park Public Road School Software States Street University"
)
_ROLE_MAILBOXES = _any_of(
    "abuse admin contact help info no-?reply office postmaster sales support webmaster"
)
_MAIL_HOSTS = _any_of(
    "aol gmail gmx hotmail icloud mail[0-9]* orange outlook proton web yahoo"
)
_TOP_LEVEL_DOMAINS = _any_of("com de edu es eu fr gov io net org uk")
_CALLING_CODES = _any_of("1 7 2[07] 3[0-469] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-58]")
_CARD_ISSUERS = _any_of("2[2-7] 3[457] 4 5[1-5] 6011 6[25]")
_STREET_SUFFIXES = _any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)

_TITLES = (
    "Dear Don Doña Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)
_IDENTIFIER_KEYWORDS = (
    "build invoice isbn order part ref release section serial sku tracking version"
)
_CAPITALIZED = r"\p{Lu}\p{Ll}++"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octet = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
    return value.rlike(rf"^{octet}(?:\.{octet}){{3}}$")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, digit).otherwise(doubled).cast("int")

    def is_valid_number(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid_number)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    The regex ``pattern`` finds candidates in texts that contain a digit or the literal ``needs``.
    The regexes ``usual`` and ``unusual`` check a candidate's format, and ``listed`` and
    ``excluded`` match it against gazetteers. ``cues`` and ``counter_cues`` are context keywords
    that may appear shortly before it. If ``is_certain`` is set, a candidate that passes
    ``is_valid`` is PII regardless of the votes.
    """

    name: str
    pattern: str
    needs: str | None = None
    is_valid: Callable[[Column], Column] | None = None
    is_certain: bool = False
    base_rate: float = 0.5
    usual: str | None = None
    unusual: str | None = None
    listed: str | None = None
    excluded: str | None = None
    cues: str = ""
    counter_cues: str = _IDENTIFIER_KEYWORDS


PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_valid=lambda value: F.lit(True),
        is_certain=True,
        usual=r"\.[A-Za-z]{2,}$",
        unusual="",
        listed=rf"(?i)@{_MAIL_HOSTS}\.|\.{_TOP_LEVEL_DOMAINS}$",
        excluded=f"(?i)^{_ROLE_MAILBOXES}@",
        cues="contact correo courriel e-?mail mailto write",
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_valid=_is_ip_address,
        is_certain=True,
        usual=r"^(?:[12]?[0-9]{1,2}(?:\.|$)){4}$",
        unusual="",
        excluded=r"^(?:0|10|127|192\.168|255)\.",
        cues="address client from host ip login",
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        is_valid=_is_card_number,
        is_certain=True,
        base_rate=0.3,
        usual=r"^[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        unusual="[ -]|.{20}",
        listed=f"^{_CARD_ISSUERS}",
        excluded=f"^(?!{_CARD_ISSUERS})",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="+",
        is_valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        is_certain=True,
        base_rate=0.3,
        usual=r"^\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){3,6}$",
        unusual="",
        listed=rf"^\+{_CALLING_CODES}[ .(-]",
        cues="call fax mobile phone tel telefon teléfono téléphone",
    ),
    PiiType(
        "local_phone",
        r"(?<![0-9(+-]|[0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        base_rate=0.3,
        usual=r"^(?:\([2-9]..\) ?...-|[2-9]..([.-])...\1)",
        excluded=r"^\(?8(?:00|33|44|55|66|77|88)",
        cues="call fax mobile phone tel telefon teléfono téléphone",
    ),
    PiiType(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        base_rate=0.3,
        cues="security social ssn taxpayer",
    ),
    PiiType(
        "address",
        rf"(?<![0-9.])[0-9]{{1,5}}(?: {_CAPITALIZED}){{2,4}}",
        base_rate=0.2,
        listed=rf" {_STREET_SUFFIXES}\b",
        cues="address at lives located resides",
    ),
    PiiType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_of(_TITLES)}\b){_CAPITALIZED}"
        rf"(?: \p{{Lu}}\.)?+(?: {_CAPITALIZED})++",
        needs=" ",
        base_rate=0.2,
        unusual=r"^(?:\S++ ){3}|^(\S++) \1\b",
        listed=f"(?:^| ){_GIVEN_NAMES} ",
        excluded=rf"\b{_NON_PERSON_WORDS}\b",
        cues=f"{_TITLES} name named signed",
    ),
)

LABELERS = ("form", "validity", "gazetteer", "context")


def apply_labelers(pii_type: PiiType, span: Column) -> list[Column]:
    """Return the votes of :data:`LABELERS` for a span struct with ``value`` and ``before``."""

    def matches(text: Column, pattern: str | None) -> Column:
        return F.lit(False) if pattern is None else text.rlike(pattern)

    def is_preceded_by(cues: str) -> Column:
        cue_pattern = (
            rf"(?iU)\b{_any_of(cues)}(?: (?:at|is|me|no|number|on|us))*+\W{{1,3}}$"
        )
        return matches(span["before"], cue_pattern if cues else None)

    def vote(condition: Column, label: int, opposing_condition: Column) -> Column:
        return F.when(condition, label).when(opposing_condition, -label).otherwise(0)

    value = span["value"]
    return [
        vote(matches(value, pii_type.usual), 1, matches(value, pii_type.unusual)),
        (
            vote(pii_type.is_valid(value), 1, F.lit(True))
            if pii_type.is_valid
            else F.lit(0)
        ),
        vote(matches(value, pii_type.excluded), -1, matches(value, pii_type.listed)),
        vote(is_preceded_by(pii_type.cues), 1, is_preceded_by(pii_type.counter_cues)),
    ]
