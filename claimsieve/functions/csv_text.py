"""Column expressions that parse a CSV line into an array of fields.

Spark's CSV reader applies one schema to all files, skips empty lines and silently repairs
malformed quotes. Input files differ in layout and every line must be accounted for, so lines are
parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
    zip_with,
)

# Null markers exported by spreadsheet and DataFrame tools.
MISSING_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches a comma and the next field. Quoting opens only at the start of a field, and text after
# the closing quote is literal. Possessive quantifiers avoid a regex stack overflow on long fields.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"|(?!"))([^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields; return null if a quoted field is unterminated."""
    prefixed = concat(lit(","), line)
    quoted, plain = (
        regexp_extract_all(prefixed, lit(_FIELD_PATTERN), group) for group in (1, 2)
    )
    unescaped = transform(quoted, lambda text: replace(text, lit('""'), lit('"')))
    fields = zip_with(unescaped, plain, lambda prefix, suffix: concat(prefix, suffix))
    is_well_formed = prefixed.rlike(rf"\A(?:{_FIELD_PATTERN})++\z")
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def null_if_missing(field: Column) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    return when(~field.isin(*MISSING_VALUES), field)
