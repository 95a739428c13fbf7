"""Column-level cleaning and parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

__all__ = [
    "WHITESPACE_CHARS",
    "strip_ws",
    "is_blank",
    "whole_number",
    "duration_minutes",
    "height_inches",
    "jersey_number",
    "score_pair",
    "signed_margin",
    "country_name",
    "action_label",
    "game_type_code",
    "hash_key",
    "local_datetime",
    "leading_date",
    "age_on",
    "ratio_or_zero",
    "ratio_by_one",
    "round_half_up",
    "round_half_even",
    "exact_mean",
    "percent_label",
]

# Characters Python's str.strip() treats as white space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of every kind (not only blanks)."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c) -> Column:
    """True for null or text that is empty after stripping white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


# Decimal or exponent notation, optionally signed.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

INTEGER_TYPES = ["tinyint", "smallint", "int", "bigint"]


def whole_number(c, dtype: str = "bigint") -> Column:
    """A whole number of the given integer width, or null.

    Text is stripped and read as a number; it counts only if it has no
    fractional part and fits the width. Blank, non-numeric, NaN, fractional
    and out-of-range values give null. Plain integer text takes a direct
    cast; only other text is stripped and goes through a decimal.
    """
    c = _col(c)
    plain = c.cast("string")
    text = strip_ws(plain)
    # Only text shaped like a number is offered to the decimal parser, which
    # is slow on text it rejects.
    decimal = text.try_cast(DecimalType(38, 18))
    whole = F.when(F.when(text.rlike(NUMBER_PATTERN), decimal) % 1 == 0, decimal)
    # Feeds leave many fields empty, and a failed cast costs far more than a good one.
    read = F.when(plain != "", F.coalesce(plain.try_cast(dtype), text.try_cast(dtype), whole.try_cast(dtype)))
    # The type is known when the query is planned, so an integer column is not read as text. Short expressions
    # matter here: a step whose compiled code grows past 8,000 bytes runs many times slower.
    return F.when(F.typeof(c).isin(INTEGER_TYPES), c.try_cast(dtype)).otherwise(read)


# Duration text such as PT32M15.00S, matched from the start of the text.
DURATION_PATTERN = r"^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?"
# The usual form, which is cut at its letters instead of being matched part by part.
MINUTES_SECONDS = r"^PT\d+M\d+(\.\d+)?S\z"


def duration_minutes(c) -> Column:
    """Minutes of an ISO-8601 duration: 60*H + M + S/60.

    Bare `PT` gives 0; text not starting with `PT`, empty text and null give
    null; anything after the matched prefix is ignored.
    """
    c = _col(c)

    def part(i):
        # A missing part is empty text, which the number parser is slow to reject.
        digits = F.regexp_extract(c, DURATION_PATTERN, i)
        return F.when(digits != "", digits.try_cast("double")).otherwise(F.lit(0.0))

    total = part(1) * 60.0 + part(2) + part(3) / 60.0
    minutes = F.ltrim(F.substring_index(c, "M", 1), F.lit("PT")).try_cast("double")
    seconds = F.rtrim(F.substring_index(c, "M", -1), F.lit("S")).try_cast("double")
    return F.when(c.rlike(MINUTES_SECONDS), minutes + seconds / 60.0).when(c.startswith("PT"), total)


# Height forms: 6-10; 6'10" or 6' 10"; 6 ft 10 in, spacing optional; bare inches.
HEIGHT_FEET_INCHES = r"^(\d+)(?:-(\d+)|' ?(\d+)\"|\s*ft\s*(\d+)\s*in)$"
HEIGHT_BARE_INCHES = r"^(\d+)$"


def height_inches(c) -> Column:
    """Height text to inches; unreadable text gives null."""
    t = strip_ws(_col(c))
    feet = F.regexp_extract(t, HEIGHT_FEET_INCHES, 1).try_cast("int")
    # The inches stand in the group of the form that matched; the others are empty.
    inches = F.concat(*[F.regexp_extract(t, HEIGHT_FEET_INCHES, i) for i in (2, 3, 4)]).try_cast("int")
    bare = F.regexp_extract(t, HEIGHT_BARE_INCHES, 1).try_cast("int")
    value = F.when(t.rlike(HEIGHT_FEET_INCHES), feet * 12 + inches).when(t.rlike(HEIGHT_BARE_INCHES), bare)
    return value.try_cast("smallint")


def jersey_number(c) -> Column:
    """Jersey text to a number in 0..99 (`00` is 0); anything else is null."""
    n = whole_number(c, "int")
    return F.when(n.between(0, 99), n).cast("tinyint")


def score_pair(c) -> Column:
    """Read `H-A` as a struct (home, away), both null unless it holds exactly two integers."""
    parts = F.split(_col(c), "-")
    ok = F.size(parts) == 2
    home = F.when(ok, whole_number(F.get(parts, 0), "int"))
    away = F.when(ok, whole_number(F.get(parts, 1), "int"))
    both = home.isNotNull() & away.isNotNull()
    return F.struct(F.when(both, home).alias("home"), F.when(both, away).alias("away"))


def signed_margin(c) -> Column:
    """Read `+5` or `-12` as a signed integer margin."""
    return whole_number(F.replace(strip_ws(_col(c)), F.lit("+"), F.lit("")), "int")


# Country aliases folded to one name (case-sensitive, after stripping).
COUNTRY_ALIASES = {
    "USA": "United States",
    "US": "United States",
    "United States of America": "United States",
    "UK": "United Kingdom",
    "Great Britain": "United Kingdom",
}
DEFAULT_COUNTRY = "United States"


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def country_name(c) -> Column:
    """Strip, fold the aliases, and default null or empty to United States."""
    t = strip_ws(_col(c))
    folded = F.coalesce(F.try_element_at(_map_literal(COUNTRY_ALIASES), t), t)
    return F.when(t.isNull() | (t == ""), F.lit(DEFAULT_COUNTRY)).otherwise(folded)


# Event subtype spellings folded to one compact form, matched after lower-casing
# and stripping; every other text passes through unchanged.
ACTION_SPELLINGS = {
    "1 of 1": "1of1",
    "1 of 2": "1of2",
    "1 of 3": "1of3",
    "2 of 2": "2of2",
    "2 of 3": "2of3",
    "3 of 3": "3of3",
    "bad pass": "badpass",
    "defensive goaltending": "defensivegoaltending",
    "delay-of-game": "delayofgame",
    "delay of game": "delayofgame",
    "kicked ball": "kickedball",
    "lost ball": "lostball",
    "offensive foul": "offensivefoul",
    "out-of-bounds": "outofbounds",
    "out of bounds": "outofbounds",
    "shot clock": "shotclock",
    "8-second-violation": "8secviolation",
    "8 second violation": "8secviolation",
    "jump shot": "jumpshot",
}


def action_label(c) -> Column:
    """Normalised event subtype: lower-case, stripped, known spellings folded; null is ''."""
    t = strip_ws(F.lower(_col(c)))
    folded = F.coalesce(F.try_element_at(_map_literal(ACTION_SPELLINGS), t), t)
    return F.coalesce(folded, F.lit(""))


# Season-type labels and their game type codes; any other label is 1.
GAME_TYPE_CODES = {
    "Pre Season": 0,
    "Preseason": 0,
    "Regular Season": 1,
    "IST Championship": 1,
    "All-Star": 2,
    "Playoffs": 3,
    "PlayIn": 3,
}
DEFAULT_GAME_TYPE = 1


def game_type_code(c) -> Column:
    """Season-type label to game type code (exact, case-sensitive)."""
    code = F.try_element_at(_map_literal(GAME_TYPE_CODES), _col(c))
    return F.coalesce(code, F.lit(DEFAULT_GAME_TYPE)).cast("tinyint")


def hash_key(*cols, modulus: int = 1_000_000) -> Column:
    """Repeatable key: fields joined by '_', MD5, first 8 hex digits, modulo `modulus`."""
    text = F.concat_ws("_", *[_col(c) for c in cols])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % modulus).cast("int")


def local_datetime(c) -> Column:
    """Date-time text read as local time to the second; a trailing Z is ignored."""
    t = F.regexp_replace(strip_ws(_col(c)), "Z$", "")
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")),
    ).cast("timestamp_ntz")


def leading_date(c) -> Column:
    """The date part of date or date-time text, or null when it is not a valid date."""
    t = F.regexp_extract(strip_ws(_col(c)), r"^(\d{4}-\d{2}-\d{2})(?:$|[T ])", 1)
    return F.try_to_date(F.when(t != "", t), "yyyy-MM-dd")


def age_on(birth_date, season) -> Column:
    """Whole years from the birth date to 30 June of `season`; negative gives null."""
    end = F.make_date(_col(season) if not isinstance(season, int) else F.lit(season), F.lit(6), F.lit(30))
    years = (F.datediff(end, _col(birth_date)) / 365.2422).cast("int")
    return F.when(years >= 0, years)


def ratio_or_zero(num, den) -> Column:
    """num / den, or 0 when the denominator is null or not positive."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def ratio_by_one(num, den) -> Column:
    """num / den, dividing by 1 instead when the denominator is null or 0."""
    num, den = _col(num), _col(den)
    safe = F.when(den.isNull() | (den == 0), F.lit(1)).otherwise(den)
    return num.cast("double") / safe.cast("double")


def round_half_up(c, digits: int) -> Column:
    """Round the scaled double half away from zero (as SQL ROUND does on doubles)."""
    scale = 10.0 ** digits
    return F.round(_col(c) * scale, 0) / scale


def round_half_even(c, digits: int) -> Column:
    """Round the scaled double half to even (as numpy and pandas round)."""
    scale = 10.0 ** digits
    return F.rint(_col(c) * scale) / scale


def exact_mean(c) -> Column:
    """Aggregate: the mean of a fractional column summed as a decimal, then read as a double.

    A double sum depends on the order rows are added in, which differs with
    partitioning; a decimal sum does not, so the mean rounds the same way at
    every scale.
    """
    return F.avg(_col(c).cast(DecimalType(38, 12))).cast("double")


def percent_label(made, attempted, digits: int = 1) -> Column:
    """100 * made / attempted rounded half up, 0 when there are no attempts."""
    return F.when(_col(attempted) > 0, round_half_up(F.lit(100.0) * _col(made) / _col(attempted), digits)).otherwise(F.lit(0.0))
