"""Strict parsing of CSV values and inference of the narrowest type for a column.

Spark's casts are lenient: they accept padding, `4.0` as an integer or `yes` as a boolean. Here a value must
match its type's pattern exactly, so that a load never silently coerces it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?"

# The pattern for each type, ordered from narrowest to widest. Values that match none are strings.
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN",
    "date": _DATE,
    "timestamp": f"{_DATE}(?:[T ]{_TIME})?",
    "boolean": "(?i:true|false)",
}
_TYPE_BITS = {
    data_type: 1 << bit_index for bit_index, data_type in enumerate(_TYPE_PATTERNS)
}

# Every non-string value starts with one of these characters, so most text can skip regex matching.
_FIRST_CHARACTERS = "0123456789+-.NtTfF"


def _matches_type_pattern(text: Column, data_type: str) -> Column:
    return text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z")


def _type_mask(*data_types: str) -> int:
    return sum(_TYPE_BITS[data_type] for data_type in data_types)


def try_parse_as(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null if it is not a valid value of that type."""
    if data_type == "string":
        return text
    return F.when(_matches_type_pattern(text, data_type), text.try_cast(data_type))


def compatible_types_mask(text: Column) -> Column:
    """Return a bitmask of the types that can represent `text`, or null for null input.

    Aggregate the masks with `bit_and` to find the types compatible with a whole column.
    """
    bigint_value = try_parse_as(text, "bigint")
    has_valid_date = (
        _matches_type_pattern(text, "timestamp")
        & text.substr(1, 10).try_cast("date").isNotNull()
    )
    numeric_mask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _type_mask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), _type_mask("bigint", "double"))
        .otherwise(_type_mask("double"))
    )
    temporal_mask = F.when(
        _matches_type_pattern(text, "date"), _type_mask("date", "timestamp")
    ).otherwise(_type_mask("timestamp"))
    return (
        F.when(~F.ascii(text).isin(*map(ord, _FIRST_CHARACTERS)), 0)
        .when(_matches_type_pattern(text, "double"), numeric_mask)
        .when(has_valid_date, temporal_mask)
        .when(_matches_type_pattern(text, "boolean"), _type_mask("boolean"))
        .when(text.isNotNull(), 0)
    )


def mask_has_type(mask: Column, data_type: str) -> Column:
    """Check whether a bitmask from `compatible_types_mask` includes `data_type`."""
    return mask.bitwiseAND(_TYPE_BITS[data_type]) != 0


def narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest type in a bitmask, or `string` if the mask is zero or null."""
    return F.coalesce(
        *(F.when(mask_has_type(mask, name), name) for name in _TYPE_BITS),
        F.lit("string"),
    )
