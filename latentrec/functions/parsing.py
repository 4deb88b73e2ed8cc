"""The line rules of the rating exports and the catalogue, as Column expressions.

Each ``*_fields`` function returns a struct column ``(ok, user_id, item_id,
rating)`` or ``(ok, item_id, title)``.  Everything stays in the JVM: ``split``,
regular expressions and ``try_cast``; no Python runs per line.

Java regular expressions treat ``$`` as "end, or before a final line
terminator", so every anchor here is ``\\z`` (the true end of input): a line
ending in a carriage return must not look like it ends earlier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written with an optional sign and decimal digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The same, allowing ASCII spaces around it (the notebook's int() reading).
PADDED_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

_MAX_DOUBLE = 1.7976931348623157e308


def _int32(text: Column, pattern: str) -> Column:
    """``text`` read as a 32-bit int when it matches ``pattern``, else null."""
    return F.when(text.rlike(pattern), F.trim(text, F.lit(" ")).try_cast("int"))


def _finite_double(text: Column) -> Column:
    """``text`` read as a finite double when it is a decimal number, else null."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def strict_rating_fields(line: Column) -> Column:
    """The training job's rule for one rating line.

    Trailing tabs are removed, then the line must split on tab into exactly
    four fields: two 32-bit integer ids with no spaces or decimal point, a
    finite decimal rating, and a fourth field that may hold anything.
    """
    parts = F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1)
    # ``transform`` gives each step a value of its own, which keeps Spark from splitting a line again for every field.
    return F.transform(F.transform(F.array(parts), _typed_rating), _checked_rating)[0]


def _typed_rating(parts: Column) -> Column:
    return F.struct(
        F.size(parts).alias("n"),
        _int32(F.get(parts, 0), INTEGER_PATTERN).alias("user_id"),
        _int32(F.get(parts, 1), INTEGER_PATTERN).alias("item_id"),
        _finite_double(F.get(parts, 2)).alias("rating"),
    )


def _checked_rating(typed: Column) -> Column:
    names = ("user_id", "item_id", "rating")
    ok = typed["n"] == 4
    for name in names:
        ok &= typed[name].isNotNull()
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), *(F.when(ok, typed[name]).alias(name) for name in names))


def lenient_rating_fields(line: Column) -> Column:
    """The notebook's rule for one rating line.

    The line splits on tab keeping empty fields and needs at least three;
    later fields are ignored.  Ids may carry ASCII spaces around them
    (``' 7'`` is 7, ``'7.0'`` is not an id); the rating must be a finite
    decimal number.
    """
    parts = F.split(line, "\t", -1)
    user_id = _int32(F.get(parts, 0), PADDED_INTEGER_PATTERN)
    item_id = _int32(F.get(parts, 1), PADDED_INTEGER_PATTERN)
    rating = _finite_double(F.get(parts, 2))
    ok = (F.size(parts) >= 3) & user_id.isNotNull() & item_id.isNotNull() & rating.isNotNull()
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, user_id).alias("user_id"),
        F.when(ok, item_id).alias("item_id"),
        F.when(ok, rating).alias("rating"),
    )


def item_fields(line: Column) -> Column:
    """The serving job's rule for one catalogue line.

    The line splits on ``|`` after trailing empty fields are dropped; at
    least two fields must remain and the first must be a 32-bit integer id.
    The second field is the title, kept verbatim ('' is a valid title when a
    later non-empty field follows it).
    """
    parts = F.split(F.regexp_replace(line, r"\|+\z", ""), r"\|", -1)
    item_id = _int32(F.get(parts, 0), INTEGER_PATTERN)
    ok = (F.size(parts) >= 2) & item_id.isNotNull()
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, item_id).alias("item_id"),
        F.when(ok, F.get(parts, 1)).alias("title"),
    )


def request_target(target: Column) -> Column:
    """A serving request's typed id: digits with an optional sign, 32 bits, no spaces."""
    return _int32(target, INTEGER_PATTERN)
