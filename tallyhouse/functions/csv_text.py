"""Column expressions for parsing the feeds' CSV dialect.

Fields are comma-delimited and records end in LF or CRLF. The last record may omit the LF. A field
that starts with a double quote may contain commas, line breaks and escaped (doubled) quotes. Any
other quote is a literal character. Whitespace is not trimmed, and empty fields are parsed as null.

Spark's CSV reader cannot enforce these rules: no parse mode accepts records with too few fields
while rejecting those with too many, it reads past unclosed quotes, and it turns quoted CRLF to LF.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive groups never backtrack, so matching takes linear time and constant stack space. The
# character classes inside use greedy quantifiers, because Java matches only those in a tight loop.
_OPENING_QUOTE = r'(?<![^,\n])"'
_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
_QUOTED_FIELD = rf'{_OPENING_QUOTE}{_QUOTED_CONTENT}"?+'
_RECORD = rf'(?:[^"\r\n]+|{_QUOTED_FIELD}|"|\r(?!\n|\z))++'
_REST_OF_RECORD = rf'{_QUOTED_CONTENT}"?+(?:[^"\n]+|{_QUOTED_FIELD}|")*+\n?'
_ALL_QUOTES_CLOSED = (
    rf'\A(?:[^"]+|{_OPENING_QUOTE}{_QUOTED_CONTENT}"|(?!{_OPENING_QUOTE})")*+\z'
)
_ALL_QUOTES_PAIRED = rf'\A(?:[^"]+|{_OPENING_QUOTE}{_QUOTED_CONTENT}")*+\z'
_COMMA_AND_FIELD = rf',((?:"{_QUOTED_CONTENT})?+[^,]*)'

# Accepted format for each type. A cast alone would also accept " 7", "1e3" or "2025-9".
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
_TYPE_PATTERNS = {
    "bigint": "-?[0-9]+",
    "decimal": _NUMBER,
    "double": _NUMBER,
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def quote_count(text: Column) -> Column:
    """Count double quotes. An odd count indicates an unclosed quote."""
    return octet_length(text) - octet_length(replace(text, lit('"')))


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(_ALL_QUOTES_CLOSED)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether a file has an odd number of quotes or ends inside a quoted field.

    Most files need only one pass: if all quotes belong to closed fields, both checks are skipped.
    """
    is_unclosed = (quote_count(text) % 2 == 1) | ends_inside_quotes(text)
    return text.contains('"') & ~text.rlike(_ALL_QUOTES_PAIRED) & is_unclosed


def split_lines(text: Column) -> Column:
    """Split text into an array of lines, preserving line endings."""
    return regexp_extract_all(text, lit(r"[^\n]++\n?+|\n"), 0)


def first_line(text: Column) -> Column:
    """Return the first non-empty line, regardless of quoting, or null if there is none."""
    return regexp_substr(text, lit(r"(?:[^\r\n]++|\r(?!\n|\z))++"))


def split_records(text: Column) -> Column:
    """Split a file into an array of records without line endings, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record of a file, or null if it has none."""
    return regexp_substr(text, lit(_RECORD))


def rest_of_record(text: Column) -> Column:
    """Return the rest of the record, with its line ending, for text that starts inside quotes."""
    return regexp_extract(text, _REST_OF_RECORD, 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(_COMMA_AND_FIELD), 1
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def parse_field(field: str) -> Column:
    """Return a field's unquoted value, or null if it is empty.

    ``field`` is a column name or SQL expression. Expressions built for every column of a feed are
    written in SQL, because that takes one JVM call instead of dozens.
    """
    return expr(_unquote_sql(field))


def column_names(fields: str) -> Column:
    """Extract column names from an array of header fields. Missing names become empty strings."""
    return expr(f"transform({fields}, name -> coalesce({_unquote_sql('name')}, ''))")


def parse_value(col_name: str, sql_type: str, is_prevalidated: str = "FALSE") -> Column:
    """Cast a string column to ``sql_type``, returning null for malformed values.

    ``is_prevalidated`` may name a column computed by :func:`all_match_type_patterns`, which lets
    most rows skip the per-column format check.
    """
    if sql_type == "string":
        return col(col_name)
    is_valid_format = (
        rf"{is_prevalidated} OR {col_name} RLIKE r'\A{_spelling(sql_type)}\z'"
    )
    return expr(f"IF({is_valid_format}, try_cast({col_name} AS {sql_type}), NULL)")


def all_match_type_patterns(col_types: Mapping[str, str]) -> Column:
    """Check with a single regex that every column is null or matches its type's pattern."""
    non_string_cols = {
        name: sql_type for name, sql_type in col_types.items() if sql_type != "string"
    }
    concat_args = ", ".join(
        ["','", *(f"coalesce({name}, '')" for name in non_string_cols)]
    )
    row_pattern = ",".join(
        f"(?:{_spelling(sql_type)})?+" for sql_type in non_string_cols.values()
    )
    return expr(rf"concat_ws({concat_args}) RLIKE r'\A{row_pattern}\z'")


def _spelling(sql_type: str) -> str:
    return _TYPE_PATTERNS[sql_type.partition("(")[0]]


def _unquote_sql(field: str) -> str:
    """Build the SQL that unquotes a field and maps empty values to null.

    The first branch is a fast path: most fields sort after any value that starts with a quote.
    """
    return f"""CASE
        WHEN {field} >= '#' THEN {field}
        WHEN {field} IN ('', '""') THEN NULL
        WHEN {field} LIKE '"%"' THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""
