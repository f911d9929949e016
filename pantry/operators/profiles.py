"""Resolving users to the profile that decides which products they may get.

A profile is a (calorie cap, allergen term) pair. The cap comes from the user's
diet, the term from the user's allergy name in lower case. Profiles are few:
at most (distinct caps) x (distinct terms + 1), both bounded by the diet and
allergy dimension tables, whatever the number of users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
NO_DIET = "no_diet"
UNKNOWN_ALLERGY = "unknown_allergy"
NO_COUNTRY = "no_country"
# The allergy entry of users who declare that they have none.
NO_ALLERGY = "None"


def allergen_term_column(name: Column, overrides: dict[str, str | None] | None = None) -> Column:
    """Lower-cased allergy name, optionally replaced through ``overrides``.

    ``overrides`` maps a lower-case name to the term searched instead; a ``None``
    replacement means the allergy filters nothing.
    """
    lowered = F.lower(name)
    if not overrides:
        return lowered
    expr = None
    for k, v in overrides.items():
        cond = lowered == F.lit(k)
        val = F.lit(v).cast("string")
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(lowered)


def allergen_terms(allergies: DataFrame, overrides: dict[str, str | None] | None = None) -> DataFrame:
    """One row per allergy: id and the term searched in product allergen lists."""
    return allergies.select(
        F.col("id").cast("bigint").alias("id"),
        allergen_term_column(F.col("name"), overrides).alias("term"),
    )


def user_diet(users: DataFrame, regimes: DataFrame) -> DataFrame:
    """Each user's diet id and the diet's calorie cap (NULL when not found)."""
    r = regimes.select(F.col("regime_id").alias("_rid"), F.col("calories_max"))
    return (
        users.select(F.col("id").alias("user_id"), F.col("diet_id"))
        .join(r, F.col("diet_id") == F.col("_rid"), "left")
        .select("user_id", "diet_id", F.col("calories_max").cast("float").alias("calories_max"))
    )


def user_allergy(users: DataFrame, allergies: DataFrame) -> DataFrame:
    """Each user's allergy id, the allergy's name, and whether the id was found."""
    a = allergies.select(F.col("id").alias("_aid"), F.col("name").alias("allergy_name"))
    return (
        users.select(F.col("id").alias("user_id"), F.col("allergy_id"))
        .join(a, F.col("allergy_id") == F.col("_aid"), "left")
        .select(
            "user_id",
            "allergy_id",
            "allergy_name",
            F.col("_aid").isNotNull().alias("found"),
        )
    )


def user_profiles(
    users: DataFrame,
    regimes: DataFrame,
    allergies: DataFrame,
    overrides: dict[str, str | None] | None = None,
) -> DataFrame:
    """Each user's calorie cap, allergen term and status.

    status is 'no_diet' when the diet is missing, unknown or has no cap;
    otherwise 'unknown_allergy' when a declared allergy id matches nothing;
    otherwise 'ok'. The dimension joins are left joins on their keys, so users
    are never dropped or repeated; adaptive execution broadcasts the small sides.
    """
    r = regimes.select(F.col("regime_id").alias("_rid"), F.col("calories_max"))
    a = allergies.select(
        F.col("id").alias("_aid"), allergen_term_column(F.col("name"), overrides).alias("_term")
    )
    joined = (
        users.select(F.col("id").alias("user_id"), "diet_id", "allergy_id")
        .join(r, F.col("diet_id") == F.col("_rid"), "left")
        .join(a, F.col("allergy_id") == F.col("_aid"), "left")
    )
    status = (
        F.when(F.col("calories_max").isNull(), F.lit(NO_DIET))
        .when(F.col("allergy_id").isNotNull() & F.col("_aid").isNull(), F.lit(UNKNOWN_ALLERGY))
        .otherwise(F.lit(OK))
    )
    return joined.select(
        "user_id",
        F.col("calories_max").cast("float").alias("calories_max"),
        F.col("_term").alias("allergen_term"),
        status.alias("status"),
    )


def with_country(profiles: DataFrame, users: DataFrame, country_tags: DataFrame) -> DataFrame:
    """``profiles`` with country_tag, the tag of products sold in the user's country.
    Users who could be served otherwise but have no such tag get status 'no_country'."""
    homes = users.select(F.col("id").alias("user_id"), "country_code").join(
        country_tags.select("country_code", "country_tag"), "country_code"
    )
    missing = (F.col("status") == OK) & F.col("country_tag").isNull()
    return profiles.join(homes.select("user_id", "country_tag"), "user_id", "left").withColumn(
        "status", F.when(missing, NO_COUNTRY).otherwise(F.col("status"))
    )


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """Distinct (calories_max, allergen_term) of servable users, with user counts."""
    return (
        profiles.filter(F.col("status") == OK)
        .groupBy("calories_max", "allergen_term")
        .agg(F.count(F.lit(1)).alias("users"), F.min("user_id").alias("first_user"))
    )
