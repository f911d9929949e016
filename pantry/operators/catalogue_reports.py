"""Quality and content reports over the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.operators.cleaning import (
    country_rule,
    grade_rule,
    present_rule,
    project_cast,
    ranges_rule,
)
from pantry.schemas import CATALOGUE_COLUMNS, DEFAULT_COUNTRY_TAG
from pantry.session import cut_lineage

FUNNEL_STAGES = ["raw", "required", "country", "grade", "ranges", "distinct", "ascii", "codes"]


def cleaning_funnel(raw: DataFrame, tag: str = DEFAULT_COUNTRY_TAG) -> DataFrame:
    """Rows left after each cleaning stage: position, stage, rows.

    One scan computes how far each row gets through the row rules. Rows that stop
    early share a NULL grouping key, so the map-side partial aggregate folds them
    into a handful of groups; only rows that pass every row rule shuffle, once, to
    count distinct rows. A last aggregate counts distinct codes.
    """
    parsed = project_cast(raw)
    reached = (
        F.when(~present_rule(), F.lit(1))
        .when(~country_rule(tag), F.lit(2))
        .when(~grade_rule(), F.lit(3))
        .when(~ranges_rule(), F.lit(4))
        .otherwise(F.lit(5))
    )
    staged = parsed.select(
        reached.alias("reached"),
        F.when(reached == 5, F.struct(*CATALOGUE_COLUMNS)).alias("row"),
    )
    groups = staged.groupBy("reached", "row").agg(F.count(F.lit(1)).alias("n"))
    kept = (F.col("reached") == 5) & F.coalesce(_ascii_of_row(), F.lit(False))
    totals = groups.agg(
        *[F.sum(F.when(F.col("reached") >= k, F.col("n"))).alias(f"s{k}") for k in range(1, 6)],
        F.count_if(F.col("reached") == 5).alias("s6"),
        F.count_if(kept).alias("s7"),
        F.count_distinct(F.when(kept, F.col("row.code"))).alias("s8"),
    )
    stack = ", ".join(
        f"{i + 1}, '{name}', coalesce(CAST(s{i + 1} AS BIGINT), 0L)"
        for i, name in enumerate(FUNNEL_STAGES)
    )
    return totals.selectExpr(f"stack({len(FUNNEL_STAGES)}, {stack}) AS (position, stage, rows)")


def _ascii_of_row():
    # The ASCII rule applied to the fields of the grouped row struct.
    from pantry.functions.text import is_plain_ascii

    return (
        is_plain_ascii(F.col("row.product_name"))
        & is_plain_ascii(F.col("row.categories"))
        & is_plain_ascii(F.col("row.countries_tags"))
    )


def conflicting_code_versions(clean: DataFrame) -> DataFrame:
    """Codes that keep more than one distinct clean row: code, versions."""
    return (
        clean.select(*CATALOGUE_COLUMNS)
        .distinct()
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )


def brand_share(clean: DataFrame) -> DataFrame:
    """Each brands value's distinct codes and its share of all distinct codes.

    The pairs are staged once for both counts. The denominator is a scalar subquery,
    so no row needs to meet the total through a join.
    """
    pairs = cut_lineage(clean.select("brands", "code").distinct(), "brand-codes")
    total = pairs.select(F.count_distinct("code").alias("n")).scalar()
    return (
        pairs.groupBy("brands")
        .agg(F.count(F.lit(1)).alias("codes"))
        .select("brands", "codes", (F.col("codes").cast("double") / total).alias("share"))
    )


def grade_nova_matrix(clean: DataFrame) -> DataFrame:
    """Distinct codes per (nutriscore_grade, nova_group) pair present."""
    return (
        clean.select("nutriscore_grade", "nova_group", "code")
        .distinct()
        .groupBy("nutriscore_grade", "nova_group")
        .agg(F.count(F.lit(1)).alias("codes"))
    )


def product_allergen_tags(clean: DataFrame) -> DataFrame:
    """Each allergen tag of the clean catalogue and the distinct codes carrying it.

    allergens is a comma list; tags are trimmed and kept as written (case
    included), so the report shows exactly the text an allergy term is matched
    against. Tag lists are split map-side and (tag, code) pairs deduplicated
    with a partial aggregate before the shuffle.
    """
    tags = clean.select(
        "code", F.explode(F.split(F.col("allergens"), ",")).alias("tag")
    ).select("code", F.trim(F.col("tag")).alias("tag"))
    return (
        tags.filter(F.col("tag") != "")
        .distinct()
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("codes"))
    )


def _plain_words(text: Column) -> Column:
    """The runs of letters and digits of ``text``, in lower case, joined by single blanks."""
    return F.lower(F.array_join(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), " "))


def undeclared_allergens(rows: DataFrame) -> DataFrame:
    """Codes with an allergen that a row's ingredients name and that row's tags leave out.

    ``rows``: code, allergens, ingredients_text. Allergens are those that any row's tags
    give, without their language prefix. Each stretch of ingredient words as long as some
    allergen meets the allergens by equality, so no row is compared with all of them. NULL
    texts name nothing.
    """
    own = F.transform(
        F.split(F.coalesce("allergens", F.lit("")), ","), lambda tag: _plain_words(F.regexp_replace(tag, r"^[^:]*:", ""))
    )
    known = cut_lineage(
        rows.select("allergens").distinct().select(F.explode(own).alias("allergen")).filter("allergen <> ''").distinct(),
        "allergens",
    )
    lengths = known.select(F.size(F.split("allergen", " ")).alias("n")).agg(F.sort_array(F.collect_set("n")).alias("lengths"))
    said = rows.filter("ingredients_text IS NOT NULL").select(
        "code", own.alias("own"), F.split(_plain_words(F.col("ingredients_text")), " ").alias("words")
    )

    def stretches(n: Column) -> Column:
        last = F.size("words") - n + 1
        starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice("words", i, n), " "))

    named = F.flatten(F.transform(F.array(*[F.lit(n) for n in lengths.first()["lengths"]]).cast("array<int>"), stretches))
    return (
        said.select("code", F.explode(F.array_except(named, "own")).alias("allergen"))
        .join(known, "allergen", "left_semi")
        .select("code", "allergen")
        .distinct()
    )
