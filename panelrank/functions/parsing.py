"""Parse strings into typed values. Invalid input yields NULL regardless of ANSI mode.

Spark's casts accept more than the file formats allow (``1d``, ``2021-4``, ``yes``), so each
value is validated against a pattern first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_CSV_FIELD_WITH_BARE_QUOTES = r'(?:(?:"[^"]*+")++|(?!")[^,]*+)'


def parse_text(text: str) -> Column:
    """Return the text unchanged."""
    return expr(text)


def parse_decimal(text: str) -> Column:
    """Parse a finite ASCII decimal; sign, leading zeros, fraction and exponent are allowed."""
    number = expr(
        f"CASE WHEN {_matches(text, _DECIMAL)} THEN try_cast({text} AS double) END"
    )
    # Infinity * 0 is NaN, which becomes NULL. Not branching on the value lets Spark parse it once.
    return nanvl(number + number * 0, lit(None))


def parse_integer(text: str) -> Column:
    """Parse an ASCII integer within the bigint range."""
    return expr(
        f"CASE WHEN {_matches(text, _INTEGER)} THEN try_cast({text} AS bigint) END"
    )


def parse_count(text: str) -> Column:
    """Parse an integer, allowing the trailing ``.0`` left by a float conversion."""
    is_count = _matches(text, _INTEGER + r"(?:\.0)?")
    digits = f"substring_index({text}, '.', 1)"
    return expr(f"CASE WHEN {is_count} THEN try_cast({digits} AS bigint) END")


def parse_iso_date(text: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return expr(
        f"CASE WHEN {_matches(text, _ISO_DATE)} THEN try_cast({text} AS date) END"
    )


def parse_flag(text: str) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return expr(f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END")


def iso_date(date: str) -> Column:
    """Format a date as yyyy-MM-dd, independent of the time zone."""
    return expr(f"CAST({date} AS string)")


def csv_fields(line: str, bare_quotes: bool = False) -> Column:
    """Split a CSV line into unquoted fields; NULL if its quoting is malformed.

    ``from_csv`` needs one schema for all rows and silently repairs bad quoting, so it can neither
    read files with mixed schemas nor identify lines to quarantine. With ``bare_quotes``, an
    unquoted field may contain literal quotes, such as an inch mark.
    """
    pattern = _CSV_FIELD_WITH_BARE_QUOTES if bare_quotes else _CSV_FIELD
    is_well_formed = _matches(line, f"{pattern}(?:,{pattern})*+")
    # Fast path: most lines with quotes have one quoted inner field and need no per-field regex.
    has_one_quoted_field = _matches(line, '[^"]*+(?<=,)"[^"]*+",[^"]*+')
    return expr(f"""CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {has_one_quoted_field} THEN concat(
                split(substring_index({line}, ',"', 1), ','),
                array(substring_index(substring_index({line}, '"', 2), '"', -1)),
                split(substring(substring_index({line}, '"', -1), 2), ','))
            WHEN {is_well_formed} THEN transform(
                regexp_extract_all(concat({line}, ','), r'({pattern}),'),
                field -> IF(
                    startswith(field, '"'),
                    replace(substring(field, 2, length(field) - 2), '""', '"'),
                    field))
        END""")


def ends_in_quotes(line: str) -> Column:
    """Check whether a CSV line ends inside an unterminated quoted field."""
    unterminated = '"(?:[^"]++|"")*+'
    return expr(_matches(line, f'(?:(?:{unterminated}"|(?!"))[^,]*+,)*+{unterminated}'))


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"
