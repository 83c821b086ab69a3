"""Text expressions: search tokens, phone masking and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A search token is a maximal run of letters or decimal digits that are not
# Han characters, or a single Han character.  Text is lower-cased first.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# A plain integer: optional minus sign and digits.
PLAIN_INTEGER = r"^-?[0-9]+\z"
# A calendar date written yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A date and time written yyyy-MM-dd HH:mm:ss.
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SHOP_ZONE = "+08:00"

# Masked phones keep this many leading characters, then a fixed run of stars.
PHONE_KEEP = 4
PHONE_STARS = "*******"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Search tokens of a text, in order, repeats kept; null text gives null."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def distinct_tokens(text: Column | str) -> Column:
    return F.array_distinct(tokens(text))


def mask_phone(tel: Column | str) -> Column:
    """First four characters of a phone followed by exactly seven stars."""
    c = _col(tel)
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, PHONE_KEEP), F.lit(PHONE_STARS)))


def money(text: Column | str) -> Column:
    """Plain decimal text rounded half up to 2 places; anything else is null."""
    c = _col(text)
    # The third decimal alone decides how the second is rounded.
    cut = F.regexp_extract(c, r"^-?[0-9]+(\.[0-9]{1,3})?", 0)
    return F.round(F.when(c.rlike(PLAIN_DECIMAL), cut).try_cast("decimal(38,3)"), 2).try_cast("decimal(18,2)")


def exact_decimal(text: Column | str) -> Column:
    """Plain decimal text with up to 10 decimals, not rounded to cents; anything else is null."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_DECIMAL), c).try_cast("decimal(28,10)")


def plain_int(text: Column | str) -> Column:
    """Plain integer text as a 64-bit integer; anything else is null."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_INTEGER), c).try_cast("bigint")


def iso_date(text: Column | str) -> Column:
    """A valid ``yyyy-MM-dd`` calendar date, else null."""
    c = _col(text)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def text_before(text: Column | str, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_col(text), sep, 1)


def create_date(create_time: Column | str) -> Column:
    """Date part of a ``yyyy-MM-dd HH:mm:ss`` text: everything before the first space."""
    return text_before(create_time, " ")


def create_hour(create_time: Column | str) -> Column:
    """Text between the first space and the next colon of a creation time."""
    c = _col(create_time)
    rest = F.when(F.instr(c, " ") > 0, F.substring(c, F.instr(c, " ") + 1, 1 << 30))
    return text_before(rest, ":")


def shop_time(text: Column | str) -> Column:
    """The instant of a valid ``yyyy-MM-dd HH:mm:ss`` text on the shop's clock (UTC+08:00), else null."""
    c = _col(text)
    return F.when(c.rlike(DATE_TIME), F.concat(c, F.lit(SHOP_ZONE))).try_cast("timestamp")
