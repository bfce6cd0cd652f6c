"""Strict field parsing for a single CSV line.

Spark's CSV reader is too permissive for a load that must account for every line: it accepts stray
quotes, rounds excess decimal places and parses `1e3` as a number. These expressions reject such input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

# Patterns for quoted content (inner quotes escaped by doubling) and unquoted content. Possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
UNQUOTED_CONTENT_PATTERN = r'[^,"]*+'
FIELD_PATTERN = f'(?:"{QUOTED_CONTENT_PATTERN}"|{UNQUOTED_CONTENT_PATTERN})'
FIELD_CONTENT_PATTERN = (
    f'"?+((?<="){QUOTED_CONTENT_PATTERN}|{UNQUOTED_CONTENT_PATTERN})"?+'
)

# Accepted format for each type. Overflow and invalid calendar dates are handled by the cast.
TYPE_PATTERNS = {
    "int": r"\A-?[0-9]+\z",
    "bigint": r"\A-?[0-9]+\z",
    "decimal": r"\A-?[0-9]+(\.[0-9]{1,4})?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_csv_fields(line: Column) -> Column:
    """Return a line's fields without outer quotes, or null if quoting is malformed. Unquoted lines use a plain split."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"{FIELD_CONTENT_PATTERN},"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A(?:{FIELD_PATTERN},)*+{FIELD_PATTERN}\z"), fields
    )


def parse_field(raw_value: Column, sql_type: str) -> Column:
    """Parse a field from `split_csv_fields` as `sql_type`, returning null if it is empty, malformed or out of range."""
    if sql_type == "string":
        return when(raw_value != "", replace(raw_value, lit('""'), lit('"')))
    return when(
        raw_value.rlike(TYPE_PATTERNS[sql_type.partition("(")[0]]),
        raw_value.try_cast(sql_type),
    )
