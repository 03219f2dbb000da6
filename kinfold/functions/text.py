"""Column expressions for whitespace normalization, postcodes and delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All whitespace characters in the legacy charsets.
WHITESPACE_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# Upper-case Polish letters and their ASCII equivalents, as produced by systems that strip diacritics.
ACCENTED_LETTERS = "ĄĆĘŁŃÓŚŹŻ"
ASCII_REPLACEMENTS = "ACELNOSZZ"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern. Unlike ``$``, this rejects a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace of any kind."""
    # Strip long runs of plain spaces first with Spark's much cheaper space-only trim.
    return F.btrim(F.trim(text), F.lit(WHITESPACE_CHARS))


def squeeze(text: Column | str) -> Column:
    """Trim the text and collapse each internal run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"[{WHITESPACE_CHARS}]+", " "))


def has_irregular_whitespace(text: Column) -> Column:
    """Return whether the text contains any whitespace other than single plain spaces."""
    return text.contains("  ") | text.rlike(f"[{WHITESPACE_CHARS.replace(' ', '')}]")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def pad_postcode(postcode: Column) -> Column:
    """Restore the leading zeros of a postcode that was stored as a number. Other values are unchanged."""
    digits = trim(postcode)
    return F.when(
        is_full_match(digits, "[0-9]{1,5}"), F.lpad(digits, 5, "0")
    ).otherwise(postcode)


def drop_diacritics(text: Column | str) -> Column:
    """Transliterate the Polish letters in upper-case text to ASCII."""
    return F.translate(text, ACCENTED_LETTERS, ASCII_REPLACEMENTS)


def drop_punctuation(text: Column | str) -> Column:
    """Remove spaces, periods, commas and hyphens."""
    return F.regexp_replace(text, "[ .,-]", "")


def split_delimited(line: Column, separator: str) -> Column:
    """Split a delimited record into an array of fields, or return null if its quoting is malformed.

    A field that starts with a double quote may contain separators and doubled quotes, and must end with its
    closing quote. Anywhere else a quote is a literal character. Spark's CSV reader parses malformed quoting
    leniently instead of reporting it, which would let misaligned fields into the tables.
    """
    escaped_sep = f"\\x{{{ord(separator):x}}}"
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    field_pattern = f'"[^"]*+(?:""[^"]*+)*+"|[^"{escaped_sep}][^{escaped_sep}]*+|'
    terminated_line = F.concat(line, F.lit(separator))
    fields = F.regexp_extract_all(
        terminated_line, F.lit(f"({field_pattern}){escaped_sep}"), 1
    )
    return F.when(~line.contains('"'), F.split(line, escaped_sep, -1)).when(
        is_full_match(terminated_line, f"(?:(?:{field_pattern}){escaped_sep})++"),
        F.transform(fields, _unquote),
    )


def quote_field(text: Column, separator: str) -> Column:
    """Format text as a delimited field, quoting it only if it contains the separator, a quote or a line break."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(f'[\\x{{{ord(separator):x}}}"\r\n]'), quoted).otherwise(
        text
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
