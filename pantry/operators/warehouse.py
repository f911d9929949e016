"""Reports over an existing menu warehouse (menus, menu days, products)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.operators.cleaning import conform_outputs, newest_per_code, one_row_per_code
from pantry.operators.menus import menu_slots
from pantry.operators.profiles import NO_ALLERGY, OK, allergen_term_column
from pantry.schemas import NUTRIENTS, PRODUCT_COLUMNS, SLOT_COLUMNS, SLOTS
from pantry.session import cut_lineage


def slot_codes(menu_days: DataFrame) -> DataFrame:
    """Every product id in the five slot columns, one row per slot (``code``)."""
    return menu_days.select(
        F.explode(F.array(*[F.col(c).cast("bigint") for c in SLOT_COLUMNS])).alias("code")
    ).filter(F.col("code").isNotNull())


def used_codes(menu_days: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Codes already used: slot values of menu days and stored product ids."""
    codes = slot_codes(menu_days)
    if products is not None:
        codes = codes.unionByName(products.select(F.col("id").cast("bigint").alias("code")))
    return codes.filter(F.col("code").isNotNull()).distinct()


def exclude_used(clean: DataFrame, used: DataFrame) -> DataFrame:
    """Distinct clean codes that no earlier menu used."""
    return clean.select("code").distinct().join(used.select("code"), on="code", how="left_anti")


def used_products(clean: DataFrame, menu_days: DataFrame) -> DataFrame:
    """Warehouse product rows for the codes that menu days use (one clean row each).

    The semi-join runs before choosing a row per code, so only used codes
    reach the per-code aggregate.
    """
    used = slot_codes(menu_days).distinct()
    return conform_outputs(one_row_per_code(clean.join(used, on="code", how="left_semi")))


def dedupe_stored_rows(menu_days: DataFrame) -> DataFrame:
    """One copy of each exactly repeated menu-day row."""
    return menu_days.distinct()


def empty_menus(menus: DataFrame, menu_days: DataFrame) -> DataFrame:
    """Distinct stored menus with no menu day."""
    days = menu_days.select(F.col("menu_id").alias("id")).distinct()
    return menus.select("id", "user_id").distinct().join(days, on="id", how="left_anti")


def users_without_menu(profiles: DataFrame, menus: DataFrame) -> DataFrame:
    """Users with no stored menu, and their profile status."""
    holders = menus.select("user_id").distinct()
    return profiles.join(holders, on="user_id", how="left_anti").select("user_id", "status")


def complete_menus(menu_days: DataFrame) -> DataFrame:
    """Menu ids whose distinct days cover 1..7 exactly once each."""
    distinct_days = menu_days.distinct()
    return (
        distinct_days.groupBy("menu_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("day_of_week").alias("days"),
            F.min("day_of_week").alias("lo"),
            F.max("day_of_week").alias("hi"),
        )
        .filter(
            (F.col("rows") == 7) & (F.col("days") == 7) & (F.col("lo") == 1) & (F.col("hi") == 7)
        )
        .select("menu_id")
    )


def menus_by_diet(
    users: DataFrame, regimes: DataFrame, menus: DataFrame, menu_days: DataFrame
) -> DataFrame:
    """Per diet (plus a NULL row for users without a known diet): users, users
    with a stored menu, and users with a complete stored menu."""
    holders = menus.select("user_id").distinct().withColumn("_has", F.lit(1))
    complete = (
        menus.select(F.col("id").alias("menu_id"), "user_id")
        .join(complete_menus(menu_days), on="menu_id", how="left_semi")
        .select("user_id")
        .distinct()
        .withColumn("_complete", F.lit(1))
    )
    r = regimes.select(F.col("regime_id").alias("_rid"))
    per_user = (
        users.select(F.col("id").alias("user_id"), "diet_id")
        .join(r, F.col("diet_id") == F.col("_rid"), "left")
        .join(holders, on="user_id", how="left")
        .join(complete, on="user_id", how="left")
        .groupBy("_rid")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count("_has").alias("with_menu"),
            F.count("_complete").alias("complete"),
        )
    )
    all_diets = regimes.select("regime_id", "regime_name").unionByName(
        regimes.sparkSession.createDataFrame([(None, None)], "regime_id bigint, regime_name string")
    )
    return all_diets.join(per_user, F.col("regime_id").eqNullSafe(F.col("_rid")), "left").select(
        "regime_id",
        "regime_name",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("with_menu", F.lit(0)).cast("bigint").alias("with_menu"),
        F.coalesce("complete", F.lit(0)).cast("bigint").alias("complete"),
    )


def menu_day_nutrients(menu_days: DataFrame, products: DataFrame) -> DataFrame:
    """Per consistent menu day, the nine nutrient totals over its five slots.

    A product stored several times counts with the mean of its rows; a slot
    whose product has no stored row makes the totals NULL. Totals are added in
    slot order, so the result does not depend on partitioning.
    """
    means = products.groupBy(F.col("id").alias("product_id")).agg(
        *[F.avg(F.col(n).cast("double")).alias(n) for n in NUTRIENTS]
    )
    days = menu_days.distinct()
    consistent = (
        days.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).select("id")
    )
    one = days.join(consistent, on="id", how="left_semi")
    slots = one.select(
        "id",
        "menu_id",
        "day_of_week",
        F.posexplode(F.array(*[F.col(c) for c in SLOT_COLUMNS])).alias("k", "product_id"),
    )
    joined = slots.join(means, on="product_id", how="left").withColumn(
        "_found", F.col(NUTRIENTS[0]).isNotNull() | F.col("product_id").isNull()
    )
    per_slot = joined.groupBy("id", "menu_id", "day_of_week").agg(
        F.min(F.col("product_id").isNotNull() & F.col("_found")).alias("_all"),
        *[
            F.max(F.when(F.col("k") == k, F.col(n))).alias(f"{n}__{k}")
            for n in NUTRIENTS
            for k in range(len(SLOTS))
        ],
    )
    totals = []
    for n in NUTRIENTS:
        s = F.col(f"{n}__0")
        for k in range(1, len(SLOTS)):
            s = s + F.col(f"{n}__{k}")
        totals.append(F.when(F.col("_all"), s).alias(n))
    return per_slot.select(
        "id", F.col("menu_id").cast("bigint"), F.col("day_of_week").cast("int"), *totals
    )


def menu_energy_by_user(users: DataFrame, regimes: DataFrame, menus: DataFrame, day_nutrients: DataFrame) -> DataFrame:
    """Energy of each served user's menu days against the calorie cap of their diet.

    The cap limits single products per 100 g; this shows how far whole days exceed it.
    ``day_nutrients`` are the rows of ``menu_day_nutrients``. Days of unknown energy are
    counted apart; a user of several menus has the days of all.
    """
    energy = F.col("energy_kcal_100g")
    days = menus.select("user_id", F.col("id").alias("menu_id")).distinct().join(
        day_nutrients.select("menu_id", F.when(~F.isnan(energy), energy).alias("energy")), "menu_id"
    )
    caps = users.select(F.col("id").alias("user_id"), "diet_id").join(
        regimes.select(F.col("regime_id").alias("diet_id"), "calories_max"), "diet_id", "left"
    )
    over = F.when(F.round("energy", 2) > F.col("calories_max"), 1).otherwise(0)
    return (
        days.join(caps, "user_id")
        .groupBy("user_id", "calories_max")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("energy").isNull()).alias("unknown_days"),
            F.sum("energy").alias("total_energy"),
            F.avg("energy").alias("energy_per_day"),
            F.max("energy").alias("max_day_energy"),
            F.when(F.col("calories_max").isNotNull(), F.sum(over)).alias("days_over_cap"),
        )
    )


def audit_stored_menus(
    profiles: DataFrame, menus: DataFrame, menu_days: DataFrame, products: DataFrame
) -> DataFrame:
    """Findings (problem, menu_id, product_id) about stored menus.

    'incomplete_week': days other than 1..7 exactly once; 'repeat_in_menu': a
    product in two slots of one menu; 'reused': a product in several menus (one
    row per menu); 'not_eligible': no stored row of the product suits the menu's
    user; 'no_profile': the menu has no known user of status 'ok'.
    """
    days = menu_days.distinct()
    slots = menu_slots(days).select("menu_id", "product_id")
    all_menus = (
        menus.select(F.col("id").alias("menu_id"))
        .unionByName(days.select("menu_id"))
        .distinct()
    )
    null_id = F.lit(None).cast("bigint").alias("product_id")
    incomplete = all_menus.join(complete_menus(days), on="menu_id", how="left_anti").select(
        F.lit("incomplete_week").alias("problem"), "menu_id", null_id
    )
    per_pair = slots.groupBy("menu_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    repeats = per_pair.filter(F.col("_n") > 1).select(
        F.lit("repeat_in_menu").alias("problem"), "menu_id", "product_id"
    )
    shared = (
        per_pair.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_menus"))
        .filter(F.col("_menus") > 1)
        .select("product_id")
    )
    reused = per_pair.join(shared, on="product_id", how="left_semi").select(
        F.lit("reused").alias("problem"), "menu_id", "product_id"
    )
    ok_users = profiles.filter(F.col("status") == OK).select(
        "user_id", "calories_max", "allergen_term"
    )
    menu_users = menus.select(F.col("id").alias("menu_id"), "user_id").distinct().join(
        ok_users, on="user_id", how="inner"
    )
    no_profile = all_menus.join(menu_users, on="menu_id", how="left_anti").select(
        F.lit("no_profile").alias("problem"), "menu_id", null_id
    )
    judged = slots.join(menu_users, on="menu_id", how="inner")
    stored = products.select(
        F.col("id").alias("product_id"), F.col("energy_kcal_100g").alias("_e"), F.col("allergens").alias("_a")
    )
    suitable = (
        judged.join(stored, on="product_id", how="inner")
        .filter(
            (F.col("_e") <= F.col("calories_max"))
            & (
                F.col("allergen_term").isNull()
                | (
                    F.col("_a").isNotNull()
                    & ~F.coalesce(F.contains(F.col("_a"), F.col("allergen_term")), F.lit(False))
                )
            )
        )
        .select("menu_id", "user_id", "product_id")
        .distinct()
    )
    not_eligible = judged.join(suitable, on=["menu_id", "user_id", "product_id"], how="left_anti").select(
        F.lit("not_eligible").alias("problem"), "menu_id", "product_id"
    )
    return incomplete.unionByName(repeats).unionByName(reused).unionByName(no_profile).unionByName(
        not_eligible
    ).distinct()


def product_drift(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Per stored product id: 'missing' (code no longer clean), 'changed' (no clean
    row equals a stored row of the id) or 'same'.

    Comparison is on the 16 warehouse value columns, NULL equal to NULL, floats
    rounded to one decimal; it is an equi-join on all 17 columns.
    """
    value_cols = [dst for dst, _, _ in PRODUCT_COLUMNS]
    nutrient_set = set(NUTRIENTS)

    def normal(df):
        return df.select(
            *[
                (F.round(F.col(c), 1).cast("float") if c in nutrient_set else F.col(c)).alias(c)
                for c in value_cols
            ]
        ).distinct()

    ids = products.select("id").distinct()
    # Only the stored ids' rows are of interest; they are staged for both uses.
    clean_rows = cut_lineage(normal(conform_outputs(clean).join(ids, on="id", how="left_semi")), "stored-ids-clean")
    stored_rows = normal(products.select(*value_cols))
    cond = None
    for c in value_cols:
        e = stored_rows[c].eqNullSafe(clean_rows[c])
        cond = e if cond is None else cond & e
    same_ids = stored_rows.join(clean_rows, cond, "left_semi").select("id").distinct()
    clean_ids = clean_rows.select("id").distinct()
    return (
        ids.join(same_ids.withColumn("_same", F.lit(True)), on="id", how="left")
        .join(clean_ids.withColumn("_clean", F.lit(True)), on="id", how="left")
        .select(
            "id",
            F.when(F.col("_clean").isNull(), F.lit("missing"))
            .when(F.col("_same").isNull(), F.lit("changed"))
            .otherwise(F.lit("same"))
            .alias("status"),
        )
    )


def refresh_products(dated: DataFrame, products: DataFrame) -> DataFrame:
    """One up-to-date row per stored product id, and whether it is ``current``.

    ``dated``: clean catalogue rows with last_modified_t. An id takes all values of its
    newest row, NULLs included. An id that the catalogue has dropped keeps one of its
    stored rows (the smallest), unchanged.
    """
    values = [name for name, _, _ in PRODUCT_COLUMNS if name != "id"]
    stored = products.groupBy("id").agg(F.min(F.struct(*values)).alias("stored"))
    wanted = dated.join(stored.select(F.col("id").alias("code")), on="code", how="left_semi")
    newest = conform_outputs(newest_per_code(wanted)).select("id", F.struct(*values).alias("newest"))
    return (
        stored.join(newest, on="id", how="left")
        .withColumn("row", F.coalesce("newest", "stored"))
        .select("id", *[F.col(f"row.{c}").alias(c) for c in values], F.col("newest").isNotNull().alias("current"))
    )


def _words(text: Column) -> Column:
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_remove(found, "and")


def missed_allergens(
    users: DataFrame, allergies: DataFrame, menus: DataFrame, menu_days: DataFrame, products: DataFrame
) -> DataFrame:
    """Menu products with an allergen tag that names their user's allergy, although the
    allergy's search term does not occur in the product's allergens.

    A tag names an allergy when they share a word ('en:milk' and 'Milk and Dairy'); the
    part of a tag up to its first colon, its language, does not count.
    """
    known = allergies.filter(F.col("name") != NO_ALLERGY).select(
        F.col("id").alias("allergy_id"), _words(F.col("name")).alias("named"), allergen_term_column(F.col("name")).alias("term")
    )
    allergic = users.select(F.col("id").alias("user_id"), "allergy_id").join(known, "allergy_id")
    eaten = (
        menu_slots(menu_days)
        .select("menu_id", "product_id")
        .distinct()
        .join(menus.select(F.col("id").alias("menu_id"), "user_id").distinct(), "menu_id")
        .join(allergic, "user_id")
    )
    tag = F.trim(F.lower("part"))
    tagged = (
        products.select(F.col("id").alias("product_id"), "allergens")
        .distinct()
        .select("product_id", "allergens", F.explode(F.split("allergens", ",")).alias("part"))
        .select("product_id", "allergens", tag.alias("allergen_tag"), _words(F.regexp_replace(tag, "^[^:]*:", "")).alias("said"))
    )
    return (
        eaten.join(tagged, "product_id")
        .filter(F.arrays_overlap("named", "said") & ~F.contains("allergens", "term"))
        .select("user_id", "menu_id", "product_id", "allergen_tag")
        .distinct()
    )
