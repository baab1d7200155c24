"""Replace PII (personal numbers, dates and addresses) with keyed, format-preserving pseudonyms.

A single regex finds candidates. Each is validated by a checksum, range or calendar check and then
permuted within the valid values of its format, so card numbers and dates remain valid. For a given
secret, the mapping is deterministic across documents and runs, and distinct values of a format get
distinct pseudonyms. No lookup table or shuffle is needed: the whole operator is a projection of
built-in expressions.

The secret's digest is part of the query plan. To keep it out of Spark's logs, set
``spark.sql.redaction.string.regex`` to ``pseudonym-key-[0-9a-f]+``.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.llm.feistel import FeistelCipher, let
from tabstack.llm.rows import unpack_rows

# Dates are permuted within a range of 270 * 271 days, from this date into the year 2100.
FIRST_DAY = date(1900, 1, 1)
_DAY_RANGES = 270, 271

_MAILBOX_BLOCK = 18


class PiiFormat(NamedTuple):
    """A PII format. ``rewrite`` returns the pseudonym for a pattern match, or null if invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[FeistelCipher, Column], Column]


def pseudonymise(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace PII in the text and list each ``kind`` and new ``value`` in a ``pseudonyms`` column.

    The kinds are email, iban, card, ssn, date, ipv4 and phone. Lengths, separators and surrounding
    text are preserved, and candidates that fail validation are left unchanged. Null and empty texts
    are unchanged and have no pseudonyms. Each row is processed independently and in full, so
    duplicate rows give identical output and an empty input gives an empty result. Other columns
    pass through, but an existing ``pseudonyms`` column is overwritten.
    """
    cipher = FeistelCipher(secret)
    original = F.col(text).cast("string")
    candidates = F.regexp_extract_all(original, F.lit(_CANDIDATE_PATTERN), 0)
    candidates = F.when(original.rlike("[0-9@]"), candidates).otherwise(F.array())
    rows = docs.select(
        F.struct("*").alias("row"),
        original.alias("original"),
        F.transform(candidates, lambda candidate: _judged(cipher, candidate)).alias(
            "judged"
        ),
    )
    pseudonyms = F.filter("judged", lambda result: result["kind"].isNotNull())
    rewritten = _interleave(
        F.split("original", _CANDIDATE_PATTERN), F.col("judged")["value"]
    )
    rewritten = F.when(F.size(pseudonyms) > 0, rewritten).otherwise(F.col("original"))
    return unpack_rows(rows, {text: rewritten, "pseudonyms": pseudonyms})


def _judged(cipher: FeistelCipher, candidate: Column) -> Column:
    """Return (kind, pseudonym) for the first format that validates, or else (null, candidate)."""

    def make_result(kind: str | None, value: Column) -> Column:
        return F.struct(F.lit(kind).cast("string").alias("kind"), value.alias("value"))

    def try_format(fmt: PiiFormat) -> Column:
        is_match = candidate.rlike(f"^(?:{fmt.pattern})$")
        pseudonym = F.when(is_match, fmt.rewrite(cipher, candidate))
        return let(pseudonym, lambda x: F.when(x.isNotNull(), make_result(fmt.kind, x)))

    return F.coalesce(*map(try_format, FORMATS), make_result(None, candidate))


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(segments, replacements, lambda x, y: F.concat_ws("", x, y)), ""
    )


def _keep_chars(char_class: str, value: Column) -> Column:
    return F.regexp_replace(value, f"[^{char_class}]", "")


def _replace_chars(char_class: str, value: Column, replacements: Column) -> Column:
    """Replace each character matching ``char_class`` with the next one from ``replacements``."""
    return _interleave(F.split(value, f"[{char_class}]"), F.split(replacements, ""))


def _substring_from(text: Column, position: int) -> Column:
    return F.substr(text, F.lit(position))


def _luhn_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for a string of digits."""

    def compute_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(payload), ""), compute_term)
    return F.pmod(-F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), 10).cast(
        "string"
    )


def _pseudonymise_card(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt a card number, keeping the leading network digit and recomputing the check digit."""

    def format_card(payload: Column) -> Column:
        return _replace_chars("0-9", value, F.concat(payload, _luhn_digit(payload)))

    def rewrite(payload: Column) -> Column:
        network = payload.substr(1, 1)
        account = cipher.digits(
            F.concat(F.lit("card"), network), _substring_from(payload, 2)
        )
        is_valid = value.endswith(_luhn_digit(payload))
        return F.when(is_valid, let(F.concat(network, account), format_card))

    return let(F.regexp_replace(value, "[^0-9]|.$", ""), rewrite)


def _mod97(text: Column) -> Column:
    """Return the text's numeric value modulo 97, reading A as 10, B as 11, and so on."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(
        F.split(_keep_chars("0-9A-Z", text), ""), F.lit(0), update_remainder
    )


def _pseudonymise_iban(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt an IBAN, keeping the country code and letters and recomputing the check digits."""
    country = value.substr(1, 2)
    account = _substring_from(value, 5)

    def format_iban(encrypted: Column) -> Column:
        check_digits = 98 - _mod97(F.concat(encrypted, country, F.lit("00")))
        return F.format_string("%s%02d%s", country, check_digits, encrypted)

    digits = _keep_chars("0-9", account)
    encrypted = _replace_chars(
        "0-9", account, cipher.digits(F.concat(F.lit("iban"), country), digits)
    )
    is_valid = _mod97(F.concat(account, value.substr(1, 4))) == 1
    return F.when(
        is_valid & F.length(digits).between(2, 30), let(encrypted, format_iban)
    )


def _pseudonymise_ssn(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    area_rank = area - 1 - (area > 666).cast("int")
    halves = area_rank * 99 + group - 1, serial - 1
    encrypted = cipher.pair(F.lit("ssn"), *halves, F.lit(898 * 99), F.lit(9999))

    def format_ssn(pair: Column) -> Column:
        rank = F.floor(pair["left"] / 99)
        parts = (
            rank + 1 + (rank >= 665).cast("int"),
            pair["left"] % 99 + 1,
            pair["right"] + 1,
        )
        return F.format_string("%03d-%02d-%04d", *parts)

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(is_valid, let(encrypted, format_ssn))


def _pseudonymise_ipv4(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt an IPv4 address, keeping each octet's digit count (0-9, 10-99 or 100-255)."""

    def rank_octet(octet: Column) -> Column:
        start, size = (
            F.lit(x)[F.length(octet) - 1] for x in ([0, 10, 100], [10, 90, 156])
        )
        rank = octet.cast("int") - start
        return F.struct(rank.alias("rank"), start.alias("least"), size.alias("size"))

    def rewrite(octets: Column) -> Column:
        halves = {"left": (octets[0], octets[1]), "right": (octets[2], octets[3])}
        ranks = [
            high["rank"] * low["size"] + low["rank"] for high, low in halves.values()
        ]
        sizes = [high["size"] * low["size"] for high, low in halves.values()]

        def format_ipv4(pair: Column) -> Column:
            new_octets = []
            for half, (high, low) in halves.items():
                new_octets += [high["least"] + F.floor(pair[half] / low["size"])]
                new_octets += [low["least"] + pair[half] % low["size"]]
            return F.concat_ws(".", *new_octets)

        is_valid = F.forall(
            octets, lambda x: (x["rank"] >= 0) & (x["rank"] < x["size"])
        )
        return F.when(
            is_valid, let(cipher.pair(F.lit("ipv4"), *ranks, *sizes), format_ipv4)
        )

    return let(F.transform(F.split(value, r"\."), rank_octet), rewrite)


def _make_date_pseudonymiser(
    date_format: str,
) -> Callable[[FeistelCipher, Column], Column]:
    """Build a pseudonymiser for an eight-digit date format such as ``yyyyMMdd``."""

    def rewrite(cipher: FeistelCipher, value: Column) -> Column:
        parsed_date = F.try_to_date(_keep_chars("0-9", value), date_format)

        def encrypt_date(day_offset: Column) -> Column:
            days = cipher.number(
                F.lit("date"), day_offset, *map(F.lit, _DAY_RANGES)
            ).cast("int")
            digits = F.date_format(F.date_add(F.lit(FIRST_DAY), days), date_format)
            is_valid = day_offset.between(0, _DAY_RANGES[0] * _DAY_RANGES[1] - 1)
            return F.when(is_valid, _replace_chars("0-9", value, digits))

        return let(F.datediff(parsed_date, F.lit(FIRST_DAY)), encrypt_date)

    return rewrite


def _pseudonymise_phone(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt the last ten digits, so a number still matches with or without its country code."""

    def rewrite(digits: Column) -> Column:
        prefix_length = F.length(digits) - 10
        prefix_length = F.when(
            value.startswith("+") & (prefix_length < 1), 2
        ).otherwise(prefix_length)
        encrypted = cipher.digits(F.lit("phone"), F.substr(digits, prefix_length + 1))
        return _replace_chars(
            "0-9", value, F.concat(F.left(digits, prefix_length), encrypted)
        )

    return let(_keep_chars("0-9", value), rewrite)


def _pseudonymise_email(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt the mailbox's ASCII letters and digits as a base-36 number, keeping the domain.

    Case is ignored. Long mailboxes are encrypted in blocks, and each block's tweak includes all
    preceding blocks.
    """
    mailbox = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)

    def rewrite(chars: Column) -> Column:
        def encrypt_block(start: Column) -> Column:
            tweak = F.lower(
                F.concat_ws("@", F.lit("email"), F.left(chars, start), domain)
            )
            return cipher.digits(
                tweak, F.substr(chars, start + 1, F.lit(_MAILBOX_BLOCK)), 36
            )

        starts = F.sequence(F.lit(0), F.length(chars) - 1, F.lit(_MAILBOX_BLOCK))
        encrypted = _replace_chars(
            "0-9A-Za-z", mailbox, F.array_join(F.transform(starts, encrypt_block), "")
        )
        return F.when(chars != "", F.concat(encrypted, F.lit("@"), domain))

    return let(_keep_chars("0-9A-Za-z", mailbox), rewrite)


_MAILBOX_CHARACTER = r"[\w.%+À-ɏ-]"
_DOMAIN = r"(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
_EMAIL_FORMAT = PiiFormat(
    "email", rf"{_MAILBOX_CHARACTER}++@{_DOMAIN}", _pseudonymise_email
)
_CARD_GROUPS = r"\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5}"
_IBAN_GROUPS = r"[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?"
_NUMBER_FORMATS = (
    PiiFormat("iban", rf"[A-Z]{{2}}\d\d(?:{_IBAN_GROUPS})", _pseudonymise_iban),
    PiiFormat("card", rf"[2-6]\d{{3}}(?:{_CARD_GROUPS})", _pseudonymise_card),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat(
        "date", r"\d{4}(?:-\d\d-|/\d\d/)\d\d", _make_date_pseudonymiser("yyyyMMdd")
    ),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", _make_date_pseudonymiser("MMddyyyy")),
    PiiFormat(
        "date",
        r"\d\d(?:\.\d\d\.|-\d\d-|/\d\d/)\d{4}",
        _make_date_pseudonymiser("ddMMyyyy"),
    ),
    PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ipv4),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        _pseudonymise_phone,
    ),
    PiiFormat("phone", r"\+[1-9](?:\)?[ .-]?\(?\d){7,14}", _pseudonymise_phone),
)
FORMATS = (_EMAIL_FORMAT, *_NUMBER_FORMATS)

# Match a number only if it is not part of a longer word or number; a time may follow a date.
_NUMBER_START = r"(?=[0-9A-Z+(])(?<![0-9A-Za-z])(?<!\d[.-])"
_NUMBER_END = r"(?:(?=T\d\d:)|(?![0-9A-Za-z]|[.-]\d))"
_CANDIDATE_PATTERN = (
    f"(?<!{_MAILBOX_CHARACTER}){_EMAIL_FORMAT.pattern}"
    f"|{_NUMBER_START}(?:{'|'.join(fmt.pattern for fmt in _NUMBER_FORMATS)}){_NUMBER_END}"
)
