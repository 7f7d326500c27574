"""Detection of address variants that split one location across several ranking entries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ADDRESS
from tollgate.functions.addresses import (
    INTERSECTION_SEPARATOR,
    address_key,
    standard_streets,
)
from tollgate.functions.geo import cartesian, has_position
from tollgate.functions.text import most_frequent
from tollgate.operators.cleanse import cast_float
from tollgate.operators.skew import join_lookup, with_group_aggregates
from tollgate.session import materialize

# Names one edit apart match if their most frequent positions are within this distance.
SAME_PLACE_METRES = 75
# If either position is missing, the correction must be at least this many times as frequent.
MIN_FREQUENCY_RATIO = 20


def spelling_groups(raw: DataFrame) -> DataFrame:
    """List the addresses with several spellings that differ in case, spacing or street order."""
    spellings = raw.filter(F.isnotnull(ADDRESS)).groupBy(ADDRESS).count()
    return (
        spellings.groupBy(address_key(ADDRESS).alias("address_key"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            most_frequent(ADDRESS, "count").alias("usual_spelling"),
        )
        .filter((F.col("spellings") > 1) & (F.col("address_key") != ""))
    )


def match_aliases(raw: DataFrame) -> DataFrame:
    """Map every raw address that contains a street name to a canonical `place`.

    Rules strip notes and normalise abbreviations, case, spacing and street order. Names that still
    differ by one edit are merged only with supporting position or frequency evidence, because
    distinct streets often have similar names. `matched_by` is "exact", "rule" or "typo".
    """
    spellings = materialize(_summarise_spellings(raw))
    names = materialize(
        spellings.groupBy("name").agg(
            F.sum("row_count").alias("rows"),
            most_frequent("written", "row_count").alias("written"),
            most_frequent("position", "row_count").alias("position"),
        )
    )
    canonical_name = F.coalesce("meant", "written").alias("place")
    resolved_names = names.join(
        _find_typo_corrections(names), "written", "left"
    ).select("name", "rows", canonical_name, F.isnotnull("meant").alias("is_slip"))
    place_rows = F.sum("rows").alias("place_rows")
    places = with_group_aggregates(materialize(resolved_names), ["place"], place_rows)
    is_exact = F.col(ADDRESS) == F.col("place")
    matched_by = (
        F.when(F.col("is_slip"), "typo").when(is_exact, "exact").otherwise("rule")
    )
    return join_lookup(spellings, places, ["name"]).select(
        ADDRESS, "place", matched_by.alias("matched_by"), "row_count", "place_rows"
    )


def _summarise_spellings(raw: DataFrame) -> DataFrame:
    """Return each address's row count, most frequent position, normalised form and `name` key."""
    position = F.when(has_position(), F.struct("latitude", "longitude")).alias(
        "position"
    )
    return (
        cast_float(raw.filter(F.isnotnull(ADDRESS)), ["latitude", "longitude"])
        .groupBy(ADDRESS, position)
        .count()
        .groupBy(ADDRESS)
        .agg(
            F.sum("count").alias("row_count"),
            most_frequent("position", "count").alias("position"),
        )
        # Explode a single-element array so filter pushdown does not re-evaluate the expression.
        .withColumn("streets", F.explode(F.array(standard_streets(ADDRESS))))
        .filter(F.size("streets") > 0)
        .withColumn("written", F.array_join("streets", INTERSECTION_SEPARATOR))
        .withColumn(
            "name", F.array_join(F.sort_array("streets"), INTERSECTION_SEPARATOR)
        )
        .drop("streets")
    )


def _find_typo_corrections(names: DataFrame) -> DataFrame:
    """Map each likely typo (`written`) to its most frequent candidate correction (`meant`).

    Typos are never used as corrections, so transitive matches cannot merge distinct places.
    """
    candidate_pairs = _find_single_edit_pairs(names)
    is_same_place = _is_same_place(F.col("rare"), F.col("common"), F.col("omission"))
    typo_pairs = materialize(
        candidate_pairs.filter(is_same_place).select("rare.written", "common")
    )
    typo_names = typo_pairs.select(F.col("written").alias("meant")).distinct()
    corrections = typo_pairs.select(
        "written", F.col("common.written").alias("meant"), "common.rows"
    )
    return (
        join_lookup(corrections, typo_names, ["meant"], "anti")
        .groupBy("written")
        .agg(most_frequent("meant", "rows").alias("meant"))
    )


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Pair similar names as `rare` and `common`, flagging deletion-only edits as `omission`.

    Uses symmetric delete matching: two names match if deleting at most one character from each
    makes them equal. Names are bucketed by deletion variant and paired with two candidates per
    bucket: the unmodified name and the most frequent one. The alphabet size bounds each bucket.
    """
    alphanumeric = F.regexp_replace("written", r"[^\p{L}\p{N}]", "").alias("letters")
    # On a frequency tie, treat the shorter name as the typo.
    name_stats = F.struct(
        "rows", F.length("written").alias("length"), "written", "position"
    ).alias("own")
    variant_hash = F.xxhash64(
        F.concat(F.left("letters", "gap"), F.substr("letters", F.col("gap") + 2))
    )
    variants = (
        names.select(name_stats, alphanumeric)
        .filter(F.col("letters") != "")
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length("letters"))))
        .select(
            "own",
            variant_hash.alias("form"),
            (F.col("gap") == F.length("letters")).alias("whole"),
        )
    )
    # Most variants are unique, and filtering them out by count is far cheaper than sorting them.
    shared_variants = materialize(
        variants.groupBy("form").count().filter(F.col("count") > 1)
    )
    variant_window = Window.partitionBy("form")
    unmodified_name = F.max(F.when(F.col("whole"), F.col("own"))).over(variant_window)
    return (
        variants.join(shared_variants, "form", "semi")
        .withColumns(
            {
                "unshortened": unmodified_name,
                "commonest": F.max("own").over(variant_window),
            }
        )
        .withColumn("other", F.explode(F.array("unshortened", "commonest")))
        .filter(F.col("other.written") != F.col("own.written"))
        .select(
            F.least("own", "other").alias("rare"),
            F.greatest("own", "other").alias("common"),
            (F.col("whole") | F.col("other").eqNullSafe(F.col("unshortened"))).alias(
                "omission"
            ),
        )
    )


def _is_same_place(rare: Column, common: Column, is_omission: Column) -> Column:
    """Match by distance or frequency. A changed (not omitted) digit means a different block."""

    def extract_digits(name_stats: Column) -> Column:
        return F.regexp_replace(name_stats["written"], r"\D", "")

    def to_cartesian(name_stats: Column) -> list[Column]:
        return cartesian(
            name_stats["position"]["latitude"], name_stats["position"]["longitude"]
        )

    same_digits = extract_digits(rare) == extract_digits(common)
    distance = F.sqrt(
        sum(
            (a - b) ** 2
            for a, b in zip(to_cartesian(rare), to_cartesian(common), strict=True)
        )
    )
    return F.when(
        distance.isNotNull(),
        (distance <= SAME_PLACE_METRES) & (same_digits | is_omission),
    ).otherwise(same_digits & (common["rows"] >= rare["rows"] * MIN_FREQUENCY_RATIO))
