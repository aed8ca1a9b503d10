"""Strict parsing of individual CSV lines (RFC 4180) and their field values.

Spark's CSV reader silently repairs malformed quoting and casts leniently. Auditing source files requires strict
validation to identify exactly which lines and values are well-formed.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from pushback.functions import ColumnOrName

# Matches a quoted field bounded by commas or line boundaries. Possessive quantifiers prevent a regex stack
# overflow on long fields.
_QUOTED_FIELD = r'"(?<![^,]")(?:[^"]++|"")*+"(?![^,])'

# Accepted value pattern for each data type, ordered from the narrowest type to the widest.
VALUE_FORMATS = {
    "int": r"-?[0-9]{1,9}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def outline(line: ColumnOrName) -> Column:
    """Replace quoted fields with empty strings. The line is well-formed if no double quotes remain."""
    return F.regexp_replace(line, _QUOTED_FIELD, "")


def field_count(outline_col: str) -> Column:
    """Count a line's fields from the column holding its `outline`. Return null if the line is malformed."""
    comma_count = (
        f"octet_length({outline_col}) - octet_length(replace({outline_col}, ','))"
    )
    return F.expr(f"""if(contains({outline_col}, '"'), NULL, {comma_count} + 1)""")


def split_record(line: ColumnOrName, num_fields: ColumnOrName) -> Column:
    """Split a well-formed line with `num_fields` fields into an array of unquoted values.

    Splitting on double quotes yields alternating unquoted and quoted segments. An empty unquoted segment is an
    escaped quote. Unquoted commas are replaced with newlines, a safe delimiter because no line contains one.
    """

    def decode_segment(segment: Column, index: Column) -> Column:
        outside_quotes = F.when(segment == "", '"').otherwise(
            F.replace(segment, F.lit(","), F.lit("\n"))
        )
        return F.when(index % 2 == 0, outside_quotes).otherwise(segment)

    segments = F.split(F.concat(F.lit(","), line, F.lit(",")), '"')
    parsed_fields = F.slice(
        F.split(F.array_join(F.transform(segments, decode_segment), ""), "\n"),
        2,
        num_fields,
    )
    return F.when(F.contains(line, F.lit('"')), parsed_fields).otherwise(
        F.split(line, ",")
    )


def strip_byte_order_mark(line: ColumnOrName) -> Column:
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so that non-ASCII characters never map to ASCII ones."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def typed_value(field: str, kind: str) -> Column:
    """Cast the SQL expression `field` to type `kind`, returning null for empty or malformed values.

    Strings are preserved verbatim. Other types allow leading and trailing spaces.
    """
    if kind == "string":
        return F.expr(f"if({field} = '', NULL, {field})")
    matches_format = rf"{field} RLIKE r'\A *+{VALUE_FORMATS[kind]} *+\z'"
    return F.expr(f"if({matches_format}, try_cast({field} AS {kind}), NULL)")
