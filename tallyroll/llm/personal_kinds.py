"""PII kind definitions: the patterns that find candidates, and the labeling functions that vote on them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.expressions import case_when
from tallyroll.llm.columns import bind_once

# Maps a match, with its `value` and the text `before` and `after` it, to 1 (PII), -1 (not PII) or 0 (abstain).
Labeler = Callable[[Column], Column]


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the matches of `pattern`. `hint` is a prefilter: a substring that any matching text must contain, or
    None for any digit. A candidate whose value passes the `proof` validator is PII regardless of how `labelers` vote.
    """

    name: str
    pattern: str
    hint: str | None
    labelers: Mapping[str, Labeler]
    proof: Callable[[Column], Column] | None = None


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers, written as whitespace-separated entries.
GIVEN_NAMES = _any_of("""
    Ahmed Alice Ana Andrea Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica João
    John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria María Marie Mary Michael
    Michel Miguel Mohammed Monika Nathalie Nicolas Olivia Patricia Paul Pedro Peter Petra Pierre Priya Richard Robert
    Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
""")
ORGANISATIONS_AND_PLACES = _any_of("""
    Airport Avenue Bank Bay Church City College Company Corporation County Foundation Hospital Inc Institute Island
    Lake License Ltd Museum National Park Public Republic River Road School States Street United University
""")
STREET_TYPES = _any_of(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
)
TOP_LEVEL_DOMAINS = _any_of(
    "br ca ch com de edu es eu fr gov in info io it jp net nl org pt uk us"
)
ROLE_MAILBOXES = _any_of(
    "admin contact help info no-reply noreply office postmaster sales support webmaster"
)
CARD_ISSUER_PREFIXES = _any_of("2[2-7] 3[04-8] 4 5[1-5] 6011 62 65")
CALLING_CODES = _any_of(
    "1 7 20 27 3[0-469] 35[1-3] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-2]"
)
TOLL_FREE_CODES = _any_of("800 833 844 855 866 877 888")
NON_PUBLIC_NETWORKS = _any_of(
    r"0 10 127 169\.254 172\.(?:1[6-9]|2[0-9]|3[01]) 192\.168 255"
)

# Context words that precede a name, a phone number and a non-PII number, respectively.
NAME_CONTEXT_WORDS = _any_of("""
    Author Call Contact Dear Dr Frau Hello Herr Madame Monsieur Mr Mrs Ms Name Prof Señor Señora Signed
""")
PHONE_CONTEXT_WORDS = _any_of(
    "call cell fax mobile phone tel telefon telephone téléphone teléfono"
)
NON_PII_CONTEXT_WORDS = _any_of(
    "build invoice isbn item model order part release section serial sku tracking version"
)

OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
MAILBOX_CHAR_PATTERN = r"[A-Za-z0-9._%+-]"
CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"


def _vote_by_pattern(
    text: Column, personal: str | None, impersonal: str | None, otherwise: int = 0
) -> Column:
    cases = [(impersonal, -1), (personal, 1)]
    return case_when(
        ((text.rlike(pattern), vote) for pattern, vote in cases if pattern), otherwise
    )


def format_labeler(format_pattern: str) -> Labeler:
    """Build a labeler that votes 1 if the whole value matches `format_pattern`, and -1 otherwise."""
    return lambda match: _vote_by_pattern(
        match["value"], rf"\A(?:{format_pattern})\z", None, otherwise=-1
    )


def anomaly_labeler(anomaly_pattern: str) -> Labeler:
    """Build a labeler that votes -1 if the value contains `anomaly_pattern`, and abstains otherwise."""
    return lambda match: _vote_by_pattern(match["value"], None, anomaly_pattern)


def gazetteer_labeler(
    personal: str | None = None, impersonal: str | None = None
) -> Labeler:
    """Build a labeler that votes -1 if the value contains an `impersonal` entry, or else 1 for a `personal` entry."""
    return lambda match: _vote_by_pattern(match["value"], personal, impersonal)


def context(context_words: str) -> Labeler:
    """Build a labeler that votes 1 shortly after one of `context_words`, and -1 right after a non-PII context word."""
    personal = rf"(?iuU)\b{context_words}\b(?:\W++\w++){{0,2}}\W*+\z"
    impersonal = rf"(?iU)\b{NON_PII_CONTEXT_WORDS}\b(?:\W++(?:no|number|id))?\W*+\z"
    return lambda match: _vote_by_pattern(match["before"], personal, impersonal)


def title(match: Column) -> Column:
    """Vote 1 if the value directly follows a title or salutation, and abstain otherwise."""
    return _vote_by_pattern(
        match["before"], rf"(?iuU)\b{NAME_CONTEXT_WORDS}(?: is)?[.:]? \z", None
    )


def embedded(match: Column) -> Column:
    """Vote -1 if the value is part of a longer word or number, and abstain otherwise."""
    return F.when(
        match["before"].rlike(r"[\p{L}\p{N}]\z")
        | match["after"].rlike(r"\A[\p{L}\p{N}]"),
        -1,
    ).otherwise(0)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.substring(reversed_digits, position, 1)
            doubled = F.translate(digit, "0123456789", "0246813579")
            return acc + F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

        total = F.aggregate(
            F.sequence(F.lit(1), F.length(reversed_digits)), F.lit(0), add_digit
        )
        return F.when(
            F.length(reversed_digits).between(14, 19), total % 10 == 0
        ).otherwise(False)

    return bind_once(F.reverse(_extract_digits(value)), passes_luhn)


def checksum(match: Column) -> Column:
    """Vote 1 if the value has a valid card number length and checksum, and -1 otherwise."""
    return F.when(is_card_number(match["value"]), 1).otherwise(-1)


MAIL_LABELERS = {
    "gazetteer": gazetteer_labeler(
        rf"(?i)\b{TOP_LEVEL_DOMAINS}\z", rf"(?i)\A{ROLE_MAILBOXES}\b"
    ),
    "context": context(_any_of("contact e-mail email mail mailto reach write")),
}
CARD_LABELERS = {
    "gazetteer": gazetteer_labeler(
        rf"\A{CARD_ISSUER_PREFIXES}", rf"\A(?!{CARD_ISSUER_PREFIXES})"
    ),
    "context": context(
        _any_of("amex card carte credit debit karte mastercard tarjeta visa")
    ),
    "embedded": embedded,
}

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time linear and stack
# depth constant on very long runs of letters or digits.
VERIFIABLE_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{MAILBOX_CHAR_PATTERN})){MAILBOX_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        MAIL_LABELERS,
        proof=F.isnotnull,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        None,
        {
            "layout": format_labeler(rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}"),
            "gazetteer": gazetteer_labeler(impersonal=rf"\A{NON_PUBLIC_NETWORKS}\."),
            "context": context(_any_of("address client host ip login")),
            "embedded": embedded,
        },
        proof=lambda value: value.rlike(
            rf"\A{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}\z"
        ),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        None,
        {
            "layout": format_labeler(
                r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
            ),
            **CARD_LABELERS,
        },
        proof=is_card_number,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        {
            "layout": format_labeler(r"\+(?:[ ().-]{0,2}[0-9]){8,17}"),
            "gazetteer": gazetteer_labeler(rf"\A\+{CALLING_CODES}[ (-].{{7}}"),
            "context": context(PHONE_CONTEXT_WORDS),
            "embedded": embedded,
        },
        proof=lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)
LEARNED_KINDS = (
    PiiKind(
        "spelled_email",
        rf"(?<!{MAILBOX_CHAR_PATTERN}){MAILBOX_CHAR_PATTERN}++ ?\[at\] ?[A-Za-z0-9-]++(?:(?:\.| ?\[dot\] ?)[A-Za-z0-9-]++)++",
        "[at]",
        MAIL_LABELERS,
    ),
    # Adjacent numbers form one long match above, which fails validation. The next two kinds match them separately.
    PiiKind(
        "bare_card",
        r"[0-9](?<![0-9].)[0-9]{13,18}+(?![0-9])",
        None,
        {"checksum": checksum, **CARD_LABELERS},
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![0-9].)[0-9]{2,4}+\)?[ .-][0-9]{3,4}+[ .-][0-9]{4}(?![.-]?[0-9])",
        None,
        {
            "layout": format_labeler(
                r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9 ]+"
            ),
            "gazetteer": gazetteer_labeler(impersonal=rf"\A\(?{TOLL_FREE_CODES}\b"),
            "context": context(PHONE_CONTEXT_WORDS),
            "embedded": embedded,
        },
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        "-",
        {
            "layout": format_labeler(
                r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
            ),
            "context": context(_any_of("insurance security ssn taxpayer")),
            "embedded": embedded,
        },
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![0-9].)[0-9]{{0,4}}+(?: {CAPITALISED_WORD_PATTERN}){{2,4}}+",
        None,
        {
            "gazetteer": gazetteer_labeler(
                rf" {STREET_TYPES}\b", rf"\A(?!.* {STREET_TYPES}\b)"
            ),
            "context": context(_any_of("address deliver live lives resides ship")),
            "embedded": embedded,
        },
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?!{NAME_CONTEXT_WORDS}\b){CAPITALISED_WORD_PATTERN}(?: {CAPITALISED_WORD_PATTERN})++",
        " ",
        {
            "oddity": anomaly_labeler(r"\A(\S++) \1\b|\A(?:\S++ ){4}"),
            "given_name": gazetteer_labeler(rf"(?U)\b{GIVEN_NAMES} "),
            "organisation": gazetteer_labeler(
                impersonal=rf"(?U)\b{ORGANISATIONS_AND_PLACES}\b"
            ),
            "title": title,
        },
    ),
)
DEFAULT_KINDS = VERIFIABLE_KINDS + LEARNED_KINDS
