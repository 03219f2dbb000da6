"""Expressions for the six name and address columns, the only key that links a person across sources.

The columns have two forms. The *exact* form is upper-cased with a zero-padded postcode. It is the audience join
key, so padding is significant, empty strings match each other and nulls never match. The *normalized* form also
collapses whitespace and converts blanks to null, and is used for identity resolution.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinfold.functions.text import (
    empty_to_null,
    has_irregular_whitespace,
    pad_postcode,
    squeeze,
)

NAME_COLUMNS = ("fname", "lname")
ADDRESS_COLUMNS = ("street_address", "district", "voivodship", "postcode")
IDENTITY_COLUMNS = (*NAME_COLUMNS, *ADDRESS_COLUMNS)

# Counts as whitespace, so it never occurs in a normalized value and composite keys are unambiguous.
FIELD_SEPARATOR = "\x1f"


def exact_identity_columns() -> list[Column]:
    """Return the identity columns in their exact form."""
    return [_uppercase_field(name).alias(name) for name in IDENTITY_COLUMNS]


def normalized_identity_columns(
    names: Sequence[str] = IDENTITY_COLUMNS,
) -> list[Column]:
    """Return the given identity columns in their normalized form. Normalization is idempotent."""
    # A single check on the concatenated columns lets nearly every row skip the per-column regex replacement.
    needs_collapse = has_irregular_whitespace(F.concat_ws("|", *names))
    normalized = (
        F.when(needs_collapse, squeeze(_uppercase_field(name))).otherwise(
            F.trim(_uppercase_field(name))
        )
        for name in names
    )
    return [empty_to_null(value).alias(name) for name, value in zip(names, normalized)]


def build_composite_key(fields: Iterable[Column | str]) -> Column:
    """Concatenate normalized values into a null-safe key. Two keys are equal only if all their fields are."""
    return F.array_join(F.array(*fields), FIELD_SEPARATOR, "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def _uppercase_field(name: str) -> Column:
    return F.upper(pad_postcode(F.col(name)) if name == "postcode" else name)
