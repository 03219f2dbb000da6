"""Canonical spellings of towns, streets, districts and provinces, inferred from their frequency in the records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import (
    ADDRESS_COLUMNS,
    build_composite_key,
    concat_matching_names,
)
from kinfold.functions.nulls import all_not_null
from kinfold.functions.text import drop_diacritics, drop_punctuation
from kinfold.operators.edit_distance import find_pairs_within_two_edits
from kinfold.operators.frames import union_by_name
from kinfold.operators.graphs import resolve_roots
from kinfold.operators.joins import lookup_join
from kinfold.plans.quality.addresses import REGION_COLUMNS, with_street_parts
from kinfold.workspace import materialize

NAMED_PARTS = ("post_town", "street_name", *REGION_COLUMNS)

# Maximum frequency of a typo relative to the correct spelling.
MAX_TYPO_FREQUENCY_RATIO = 1 / 2
# Minimum share of a typo's occurrences that must be in blocks that also contain the correct spelling.
MIN_TYPO_EVIDENCE = 1 / 3
# A spelling at least this many times more frequent than a variant is dominant, and needs less evidence to replace it.
DOMINANCE_RATIO = 20
# A spelling is a distinct name in a postcode if it occurs there at least this often and outnumbers the similar spelling.
MIN_ESTABLISHED_COUNT = 3


def canonicalize_addresses(records: DataFrame) -> DataFrame:
    """Return each account's distinct addresses with their canonical form and the names of the ``corrected`` parts.

    The canonical street address format is ``TOWN UL. STREET 1/2``. A street address that does not end in a house
    number is left unchanged.
    """
    deduplicated = records.groupBy("source", "id", *ADDRESS_COLUMNS).agg(
        F.min("lname").alias("lname")
    )
    addresses = materialize(
        with_street_parts(deduplicated).withColumn(
            "area", F.coalesce("postcode", F.lit(""))
        )
    )
    rules = materialize(derive_spelling_rules(addresses))
    for part in NAMED_PARTS:
        part_rules = (
            rules.filter(F.col("part") == part)
            .drop("part")
            .toDF("area", part, f"usual_{part}")
        )
        addresses = lookup_join(addresses, part_rules, ["area", part], "left")
    canonical = {part: F.coalesce(f"usual_{part}", part) for part in NAMED_PARTS}
    street_prefix = F.concat("street_kind", F.lit("."))
    house_and_flat = F.concat_ws("/", "house_no", "flat_no")
    formatted_address = F.concat_ws(
        " ",
        canonical["post_town"],
        street_prefix,
        canonical["street_name"],
        house_and_flat,
    )
    return addresses.select(
        "source",
        "id",
        *ADDRESS_COLUMNS,
        F.when(F.col("parsed"), formatted_address)
        .otherwise(F.col("street_address"))
        .alias("canonical_street_address"),
        *(canonical[part].alias(f"canonical_{part}") for part in REGION_COLUMNS),
        concat_matching_names(
            {part: F.isnotnull(f"usual_{part}") for part in NAMED_PARTS}
        ).alias("corrected"),
    )


def derive_spelling_rules(addresses: DataFrame) -> DataFrame:
    """Map each variant ``spelling`` to its canonical spelling (``usual``), per address ``part`` and ``area``.

    An area is a postcode, or '' for records without one. Different places often have names a letter or two apart,
    so string similarity alone never identifies a variant. Both spellings must also occur in the same *block* (the
    ``circle`` column), a set of records expected to agree: a postcode for towns and regions, and a household for
    streets. Streets also match within a postcode if the variant is a single typo away from a dominant spelling.
    Whitespace and punctuation variants need no shared block.
    """
    household_columns = ["postcode", "house_no", "lname"]
    household_key = F.when(
        all_not_null(household_columns),
        build_composite_key(["postcode", "house_no", drop_diacritics("lname")]),
    )
    unpivoted = (
        addresses.withColumn("household", household_key)
        .unpivot(
            ["area", "postcode", "household"], list(NAMED_PARTS), "part", "spelling"
        )
        .filter(F.isnotnull("spelling"))
        .withColumn(
            "household", F.when(F.col("part") == "street_name", F.col("household"))
        )
    )
    variants = unpivoted.groupBy("part", "spelling").agg(
        F.struct(F.count("*").alias("votes"), "spelling").alias("variant"),
        drop_punctuation(drop_diacritics("spelling")).alias("text"),
    )
    occurrence_counts = unpivoted.groupBy(*unpivoted.columns).count()
    occurrences = materialize(
        lookup_join(occurrence_counts, variants, ["part", "spelling"]).drop("spelling")
    )
    edges = (
        union_by_name(
            [
                _find_punctuation_variants(occurrences),
                _find_diacritic_variants(occurrences),
                _find_typos(occurrences),
            ]
        )
        .groupBy("part", "variant")
        .agg(F.max("usual").alias("usual"))
        .select(
            F.struct("part", "variant.spelling").alias("node"),
            F.struct("part", "usual.spelling").alias("parent"),
        )
    )
    # Every edge points to a more frequent spelling, so the graph is acyclic.
    global_rules = materialize(
        resolve_roots(edges).select("node.*", F.col("end.spelling").alias("usual"))
    )
    return _apply_rule_by_area(
        global_rules, materialize(unpivoted.groupBy("part", "area", "spelling").count())
    )


def _apply_rule_by_area(global_rules: DataFrame, area_counts: DataFrame) -> DataFrame:
    """Restrict each rule to the areas where its variant is an outlier rather than an established name.

    A rule applies to outliers that share a postcode with the canonical spelling. It also applies to other outliers
    if such cases make up at least half of the variant's occurrences with a postcode, or if only punctuation differs.
    """
    area_rules = lookup_join(
        area_counts.toDF("part", "area", "spelling", "uses"),
        global_rules,
        ["part", "spelling"],
    )
    area_rules = lookup_join(
        area_rules,
        area_counts.toDF("part", "area", "usual", "usual_uses"),
        ["part", "area", "usual"],
        "left",
    )
    variant_count = F.col("uses")
    canonical_count = F.coalesce("usual_uses", F.lit(0))
    has_postcode = F.col("area") != ""
    is_outlier = (
        ~has_postcode
        | (variant_count < MIN_ESTABLISHED_COUNT)
        | (variant_count <= canonical_count)
    )
    has_local_support = has_postcode & is_outlier & (canonical_count > 0)
    net_support = F.sum(
        F.when(has_local_support, variant_count).when(has_postcode, -variant_count)
    ).alias("balance")
    scored_rules = lookup_join(
        area_rules,
        area_rules.groupBy("part", "spelling").agg(net_support),
        ["part", "spelling"],
    )
    applies_globally = (F.col("balance") >= 0) | (
        drop_punctuation("spelling") == drop_punctuation("usual")
    )
    is_applicable = has_local_support | (is_outlier & applies_globally)
    return scored_rules.filter(is_applicable).select(
        "part", "area", "spelling", "usual"
    )


def _find_punctuation_variants(occurrences: DataFrame) -> DataFrame:
    """Find spellings that differ from a dominant spelling only in whitespace or punctuation."""
    keys = ["part", "letters"]
    spellings = occurrences.select(
        "part", "variant", drop_punctuation("variant.spelling").alias("letters")
    ).distinct()
    pairs = lookup_join(
        spellings, spellings.groupBy(*keys).agg(F.max("variant").alias("usual")), keys
    )
    return pairs.filter(
        F.col("usual.votes") >= F.col("variant.votes") * DOMINANCE_RATIO
    ).drop("letters")


def _find_diacritic_variants(occurrences: DataFrame) -> DataFrame:
    """Find spellings that differ from a more frequent one in their postcode only by missing diacritics or punctuation."""
    keys = ["part", "postcode", "text"]
    spellings = occurrences.select(*keys, "variant").distinct()
    pairs = lookup_join(
        spellings, spellings.groupBy(*keys).agg(F.max("variant").alias("usual")), keys
    )
    is_equivalent = drop_punctuation("variant.spelling").isin(
        F.col("text"), drop_punctuation("usual.spelling")
    )
    return pairs.filter((F.col("variant") < F.col("usual")) & is_equivalent).select(
        "part", "variant", "usual"
    )


def _find_typos(occurrences: DataFrame) -> DataFrame:
    """Find rare spellings within edit distance 2 of a frequent spelling in the same blocks."""
    block_key = ["part", "circle"]
    blocked = occurrences.withColumn(
        "circle", F.explode(F.array_compact(F.array("postcode", "household")))
    )
    is_coarse_block = (F.col("part") == "street_name") & (
        F.col("circle") == F.col("postcode")
    )
    candidate = F.struct(
        F.max("variant").alias("variant"),
        F.sum(F.when(is_coarse_block, F.col("count"))).alias("loose_uses"),
    )
    candidates = blocked.groupBy(*block_key, "text").agg(candidate.alias("usual"))
    multi_spelling_blocks = (
        candidates.groupBy(*block_key).count().filter(F.col("count") > 1)
    )
    candidates = materialize(
        lookup_join(candidates, multi_spelling_blocks, block_key, "semi")
    )
    pairs = find_pairs_within_two_edits(candidates.drop("usual"), block_key)
    for side in ("left", "right"):
        side_candidates = candidates.withColumnsRenamed(
            {"text": f"{side}_text", "usual": side}
        )
        pairs = lookup_join(pairs, side_candidates, [*block_key, f"{side}_text"])
    rare = F.least("left", "right")
    frequent = F.greatest("left", "right")
    variant_count = F.col("variant.votes")
    left_letters, right_letters = (
        F.sort_array(F.split(name, "")) for name in ("left_text", "right_text")
    )
    is_single_typo = (F.levenshtein("left_text", "right_text") == 1) | (
        left_letters == right_letters
    )
    is_dominant = (
        F.least(frequent.variant.votes / DOMINANCE_RATIO, frequent.loose_uses)
        >= rare.variant.votes
    )
    return (
        pairs.filter(frequent.loose_uses.isNull() | (is_single_typo & is_dominant))
        .groupBy("part", rare.variant.alias("variant"), frequent.variant.alias("usual"))
        .count()
        .filter(
            (variant_count <= F.col("usual.votes") * MAX_TYPO_FREQUENCY_RATIO)
            & (F.col("count") >= variant_count * MIN_TYPO_EVIDENCE)
        )
        .drop("count")
    )
