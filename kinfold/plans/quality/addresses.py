"""Street address parsing and validation of regions against postcodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.nulls import all_not_null
from kinfold.functions.text import empty_to_null
from kinfold.operators.frames import most_frequent_per_key
from kinfold.operators.joins import lookup_join

STREET_PARTS = ("post_town", "street_kind", "street_name", "house_no", "flat_no")
REGION_COLUMNS = ("district", "voivodship")

# Matches a trailing house number, with an optional flat number after a slash or "M." (mieszkanie).
_HOUSE_NUMBER_PATTERN = r" ([0-9]+[A-Z]?)(?:(?:/| M\. )([0-9]+))?\z"
# Captures the first street type prefix (street, avenue, square or estate) and the text before and after it.
_STREET_PATTERN = r"(?s)\A(|.*? )(UL\.|AL\.|PL\.|OS\.|ULICA )(.*)"


def with_street_parts(addresses: DataFrame) -> DataFrame:
    """Parse a normalized ``street_address`` into the ``STREET_PARTS`` columns and add a ``parsed`` flag.

    An address is parsed only if it ends in a house number. If it has no street type prefix, as in a village,
    everything before the number is treated as the town.
    """
    is_parsed = F.col("street_address").rlike(_HOUSE_NUMBER_PATTERN)
    town_and_street = F.col("_place")
    town = F.when(
        town_and_street.rlike(_STREET_PATTERN),
        F.regexp_extract(town_and_street, _STREET_PATTERN, 1),
    ).otherwise(town_and_street)
    parts = (
        F.regexp_replace(town, r"[ ,]+\z", ""),
        F.substring(F.regexp_extract(town_and_street, _STREET_PATTERN, 2), 1, 2),
        F.trim(F.regexp_extract(town_and_street, _STREET_PATTERN, 3)),
        F.regexp_extract("street_address", _HOUSE_NUMBER_PATTERN, 1),
        F.regexp_extract("street_address", _HOUSE_NUMBER_PATTERN, 2),
    )
    return (
        addresses.withColumn("parsed", is_parsed)
        .withColumn(
            "_place",
            F.when(
                F.col("parsed"),
                F.regexp_replace("street_address", _HOUSE_NUMBER_PATTERN, ""),
            ),
        )
        .withColumns(
            {name: empty_to_null(part) for name, part in zip(STREET_PARTS, parts)}
        )
        .drop("_place")
    )


def find_region_anomalies(records: DataFrame) -> DataFrame:
    """Return records whose district or province is missing or differs from the most frequent for their postcode."""
    region_counts = (
        records.filter(all_not_null(["postcode", *REGION_COLUMNS]))
        .groupBy("postcode", *REGION_COLUMNS)
        .count()
    )
    top_regions = most_frequent_per_key(
        region_counts, ["postcode"], REGION_COLUMNS, "count"
    ).toDF("postcode", "usual_district", "usual_voivodship", "votes")
    has_conflict = (F.col("district") != F.col("usual_district")) | (
        F.col("voivodship") != F.col("usual_voivodship")
    )
    finding = F.when(has_conflict, "conflict").when(
        ~all_not_null(REGION_COLUMNS), "filled"
    )
    return (
        lookup_join(records, top_regions, ["postcode"])
        .select(
            "source",
            "id",
            "postcode",
            *REGION_COLUMNS,
            *top_regions.columns[1:],
            finding.alias("finding")
        )
        .filter(F.isnotnull("finding"))
    )
