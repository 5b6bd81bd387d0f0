"""PII types, the regexes that generate candidate spans, and the labelers that vote on them.

All patterns run in linear time and constant stack space on any input: quantifiers are possessive,
and a match can only begin at the start of a run of its leading characters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrata.llm.expressions import let, total

LABELERS = ("regex", "gazetteer", "context")
_NEVER_MATCH = "(?!)"

# Gazetteers: email providers, role mailboxes, calling codes, IBAN countries, access key prefixes,
# common given names, and words that begin or end the names of non-person entities.
_EMAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo yandex"
)
_ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster"
)
_CALLING_CODES = "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 81 82 86 91"
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
_KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ glpat- sk- sk_live_ xoxb- xoxp-"
_GIVEN_NAMES = """
    Ahmed Alice Ana Anna Antonio Barbara Carlos Carmen Claire Daniel David Elena Elizabeth Emma
    Fatima Hans Isabel James Jane Javier Jean Jennifer John José Juan Julia Jürgen Klaus Laura Linda
    Lucía Lukas Manuel Maria Marie Mary María Michael Mohammed Nathalie Nicolas Olga Patricia Paul
    Peter Pierre Priya Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William
"""
_NAME_STOPWORDS = (
    "Avenue Bank City Company Das Der Die Inc Les Los New Road Street The University"
)
# Context keywords: titles that precede a person's name, and words that precede a non-PII number.
_TITLES = "Dear Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
_NON_PII_KEYWORDS = (
    "build checksum commit doi hash invoice isbn md5 order release sha256 sku version"
)


def _alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    ``pattern`` finds candidate spans in texts that match the cheaper ``trigger`` prefilter. The
    regex labeler votes according to ``well_formed`` and abstains on null. The gazetteer votes for
    spans matching ``listed`` and against those matching ``excluded``. The context labeler votes for
    spans that closely follow one of the ``cues``. If ``certain`` is set, well-formed spans are
    accepted regardless of the other votes.
    """

    name: str
    trigger: str
    pattern: str
    well_formed: Callable[[Column], Column]
    cues: str
    listed: str = _NEVER_MATCH
    excluded: str = _NEVER_MATCH
    certain: bool = False

    def votes(self, span: Column, context: Column) -> Column:
        """Return the votes of :data:`LABELERS` on a span's text, given its preceding context."""

        def vote(positive: Column, negative: Column) -> Column:
            return F.when(negative, -1).when(positive, 1).otherwise(0)

        return F.array(
            F.coalesce(2 * self.well_formed(span).cast("int") - 1, F.lit(0)),
            vote(span.rlike(self.listed), span.rlike(self.excluded)),
            vote(
                context.rlike(_preceding_context_pattern(self.cues)),
                context.rlike(_preceding_context_pattern(_NON_PII_KEYWORDS)),
            ),
        )


def _preceding_context_pattern(keywords: str) -> str:
    """Build a regex for text that ends with a keyword followed by at most one other word."""
    return rf"(?iu)(?<!\p{{L}}){_alternation_pattern(keywords)}(?:\P{{L}}++\p{{L}}++)?\P{{L}}*+\z"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_ipv4_address(span: Column) -> Column:
    octet_pattern = "^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)$"
    return F.forall(F.split(span, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(span: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        passes_luhn = (
            total(F.transform(F.split(F.reverse(digits), ""), luhn_term)) % 10 == 0
        )
        return F.when(F.length(digits).between(13, 19), passes_luhn).otherwise(False)

    return let(_extract_digits(span), is_valid)


def _is_iban(span: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        multiplier = F.when(char > "9", 100).otherwise(10)
        return (remainder * multiplier + F.conv(char, 36, 10).cast("int")) % 97

    rotated = F.regexp_replace(F.translate(span, " ", ""), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _looks_random(span: Column) -> Column:
    transitions = F.regexp_count(span, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"))
    return F.when(transitions >= 4, True)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_API_KEY_CHAR = "[A-Za-z0-9_-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"

PII_TYPES = (
    PiiType(
        "email",
        trigger="@",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        well_formed=lambda span: F.lit(True),
        cues="contact correo courriel e-mail email mail mailto write",
        listed=rf"(?i)@{_alternation_pattern(_EMAIL_PROVIDERS)}[0-9]*\.",
        excluded=f"(?i)^{_alternation_pattern(_ROLE_MAILBOXES)}@",
        certain=True,
    ),
    PiiType(
        "ip",
        trigger="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        well_formed=_is_ipv4_address,
        cues="address adresse client dirección host ip server",
        excluded=r"^(?:0|10|127|169\.254|192\.168|255)\.",
        certain=True,
    ),
    PiiType(
        "card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        well_formed=_is_card_number,
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
        listed=r"^(?:3[47]|4[0-9]|5[1-5]|6[05])(?:[\x20-]?[0-9]){13,14}$",
        certain=True,
    ),
    PiiType(
        "phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        well_formed=lambda span: F.length(_extract_digits(span)).between(9, 15),
        cues="call fax mobile phone tel telefon teléfono téléphone",
        listed=rf"^\+{_alternation_pattern(_CALLING_CODES)}(?:[^0-9]*+[0-9]){{6}}",
        certain=True,
    ),
    PiiType(
        "local_phone",
        trigger="[0-9]",
        pattern=(
            r"(?=[(0-9])(?<![0-9+][\x20.-]?)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])"
            r"[0-9]{3}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])"
        ),
        well_formed=lambda span: _extract_digits(span).rlike("^[2-9]..[2-9]"),
        cues="call fax mobile phone tel telefon teléfono téléphone",
        excluded=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiType(
        "national_id",
        trigger="[0-9]",
        pattern=r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        well_formed=lambda span: ~span.rlike("^(?:000|666|9)|-00-|0000$"),
        cues="security ssn taxpayer",
    ),
    PiiType(
        "iban",
        trigger="[0-9]",
        pattern=r"(?=[A-Z])\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        well_formed=_is_iban,
        cues="account compte cuenta iban konto",
        listed=f"^{_alternation_pattern(_IBAN_COUNTRIES)}",
    ),
    PiiType(
        "secret",
        trigger="[0-9]",
        pattern=rf"(?<!{_API_KEY_CHAR})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z]){_API_KEY_CHAR}{{12,}}+",
        well_formed=_looks_random,
        cues="apikey bearer clave key passe passwd password passwort pwd secret token",
        listed=f"^{_alternation_pattern(_KEY_PREFIXES)}",
    ),
    PiiType(
        "name",
        trigger="",
        pattern=(
            rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_alternation_pattern(_TITLES)}\x20)"
            rf"{_CAPITALISED}(?:\x20{_CAPITALISED}){{1,2}}+(?!\p{{L}})"
        ),
        well_formed=lambda span: F.when(span.rlike(r"^(\S++)\x20\1(?!\S)"), False),
        cues=f"{_TITLES} name nom nombre signed",
        listed=rf"(?<!\S){_alternation_pattern(_GIVEN_NAMES)}\x20",
        excluded=rf"(?<!\S){_alternation_pattern(_NAME_STOPWORDS)}(?!\S)",
    ),
)
