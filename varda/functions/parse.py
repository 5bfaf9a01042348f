"""Lenient parsing of text fields: junk becomes null instead of failing the job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from varda.functions.text import strip_unicode

# A finite decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# ISO date-time with 'T' or space, optional fraction, optional 'Z' or +-HH:MM offset.
ISO_INSTANT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_finite_number(c: Column | str) -> Column:
    """Strip, then parse a finite decimal number as DOUBLE; anything else is null.

    NaN, infinities, '45,2', '7d' and empty text give null, as does a number whose
    exponent overflows a double.
    """
    text = strip_unicode(c)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_iso_instant_seconds(c: Column | str) -> Column:
    """Parse ISO date-time text as a UTC instant truncated to whole seconds.

    Text without an offset is UTC. Invalid calendar values and any other text are null.
    The result does not depend on the session time zone: the offset is always explicit.
    """
    text = F.col(c) if isinstance(c, str) else c
    # The pattern fixes where each part stands, so one match is enough.
    offset = F.when(F.substring(text, -6, 1).isin("+", "-"), F.right(text, F.lit(6))).otherwise(F.lit("Z"))
    normal = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), offset)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of ``value``, computed once per row however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_object(text: Column) -> Column:
    """Text that is one JSON object, as VARIANT; null for anything else."""
    # Parsing ignores what follows a complete value. So the text becomes the first element of a
    # list, and its own digest, which it cannot hold, must come right after it.
    digest = F.sha2(text, 256)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))

    def first(listed: Column) -> Column:
        return F.when(F.try_variant_get(listed, "$[1]", "string") == digest, F.try_variant_get(listed, "$[0]", "variant"))

    return F.when(text.rlike(r"^[ \t\r\n]*\{"), evaluated_once(listed, first))
