"""Which products each diet, allergy or profile may receive.

Diets, allergies and profiles are *entries*: a calorie cap, an allergen term and a
country tag, each optional. Distinct caps, terms and tags go into every row's stage as
literal arrays, so a plan has the same size for ten entries and for thousands.

1. A clean row is reduced to its *kind*: how many caps its energy exceeds, which terms its
   allergens mention, and which tags its countries list.
2. A code's distinct kinds are gathered in one shuffle of one row per code and kind. A code
   suits an entry when one of its kinds does.
3. Codes of the same kinds are judged together: entries meet the few distinct lists of
   kinds, never the catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.operators.profiles import OK, allergen_term_column

# Most entries collected to the driver. Profiles are at most
# (diets) x (allergies + 1); far beyond that the input is not a dimension table.
MAX_ENTRIES = 100_000


PROFILE_COLUMNS = ["calories_max", "allergen_term", "country_tag"]


@dataclass(frozen=True)
class Entry:
    """What a product must meet; a value of ``None`` demands nothing."""

    calories_max: float | None = None
    allergen_term: str | None = None
    country_tag: str | None = None


@dataclass(frozen=True)
class Profile(Entry):
    index: int = 0
    users: int = 0
    first_user: int = 0


def bounded_collect(df: DataFrame, what: str, limit: int = MAX_ENTRIES) -> list:
    """Collects a small table after checking that it is small."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what}: more than the {limit} rows that may be collected")
    return rows


def term_condition(term: str | None) -> Column:
    """Allergen rule: with a term, allergens must be known and not mention it."""
    if term is None:
        return F.lit(True)
    a = F.col("allergens")
    return a.isNotNull() & ~F.contains(a, F.lit(term))


def cap_condition(cap: float | None) -> Column:
    """Calorie rule on the rounded energy per 100 g; equal to the cap passes."""
    if cap is None:
        return F.lit(False)
    return F.col("energy_kcal_100g") <= F.lit(float(cap)).cast("float")


def profile_condition(cap: float | None, term: str | None) -> Column:
    return cap_condition(cap) & term_condition(term)


class Kinds:
    """Judges rows and codes against ``entries``."""

    def __init__(self, entries: Sequence[Entry]):
        self.caps = sorted({e.calories_max for e in entries if e.calories_max is not None})
        self.terms = sorted({e.allergen_term for e in entries if e.allergen_term is not None})
        self.tags = sorted({e.country_tag for e in entries if e.country_tag is not None})
        at = [{v: i for i, v in enumerate(values)} for values in (self.caps, self.terms, self.tags)]
        # An entry without a cap takes every energy; one without a term or tag has -1.
        self.demands = [
            [at[0].get(e.calories_max, len(self.caps)) for e in entries],
            [at[1].get(e.allergen_term, -1) for e in entries],
            [at[2].get(e.country_tag, -1) for e in entries],
        ]

    def kind(self) -> Column:
        """The kind of a clean row."""
        energy, allergens = F.col("energy_kcal_100g"), F.col("allergens")
        exceeded = F.size(F.filter(_literals(self.caps, "float"), lambda cap: ~F.coalesce(energy <= cap, F.lit(False))))
        return F.struct(
            exceeded.alias("exceeded"),
            F.when(allergens.isNotNull(), _mentioned(self.terms, allergens)).alias("terms"),
            (_mentioned(self.tags, F.col("countries_tags")) if self.tags else F.lit(None).cast("array<int>")).alias("tags"),
        )

    def suited(self, kinds: Column) -> Column:
        """The numbers of the entries that one of ``kinds`` suits, ascending."""
        numbers = F.sequence(F.lit(0), F.lit(len(self.demands[0]) - 1))
        entries = F.arrays_zip(*[
            x.alias(name) for x, name in zip((numbers, *[_literals(d, "int") for d in self.demands]), ("n", "cap", "term", "tag"))
        ])

        def suits(e: Column, k: Column) -> Column:
            safe = (e["term"] < 0) | F.coalesce(~F.array_contains(k["terms"], e["term"]), F.lit(False))
            sold = (e["tag"] < 0) | F.coalesce(F.array_contains(k["tags"], e["tag"]), F.lit(False))
            return (k["exceeded"] <= e["cap"]) & safe & sold

        return F.transform(F.filter(entries, lambda e: F.exists(kinds, lambda k: suits(e, k))), lambda e: e["n"])


def _literals(values: list, dtype: str) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{dtype}>")


def _mentioned(words: list[str], text: Column) -> Column:
    """The places in ``words`` of those that ``text`` contains, case-sensitively."""
    places = F.transform(_literals(words, "string"), lambda w, i: F.when(F.contains(text, w), i))
    return F.array_compact(places)


def code_kinds(rows: DataFrame, entries: Sequence[Entry]) -> DataFrame:
    """One row per code: code and kinds, the distinct kinds of its rows.

    Of rows that differ only in energy the lowest suits every entry that another does, so
    they are merged before any is judged.
    """
    judge = Kinds(entries)
    told_apart = ["code", "allergens", *(["countries_tags"] if judge.tags else [])]
    lowest = rows.groupBy(*told_apart).agg(F.min("energy_kcal_100g").alias("energy_kcal_100g"))
    return lowest.select("code", judge.kind().alias("kind")).groupBy("code").agg(F.sort_array(F.collect_set("kind")).alias("kinds"))


def count_kinds(rows: DataFrame, entries: Sequence[Entry]) -> DataFrame:
    """kinds, n (how many codes have them) and suited, the numbers of the entries they suit."""
    return judge_kinds(code_kinds(rows, entries), entries)


def judge_kinds(codes: DataFrame, entries: Sequence[Entry]) -> DataFrame:
    """``count_kinds`` of the result of ``code_kinds``. The rows are few and each costs
    much, so they are spread over the cores before they are judged."""
    counted = codes.groupBy("kinds").agg(F.count(F.lit(1)).alias("n"))
    spread = counted.repartition(codes.sparkSession.sparkContext.defaultParallelism)
    return spread.withColumn("suited", Kinds(entries).suited(F.col("kinds")))


def suited_codes(rows: DataFrame, entries: Sequence[Entry]) -> DataFrame:
    """(idx, code) for every entry, by its number, and code that suits it."""
    kinds = code_kinds(rows, entries)
    return kinds.select(F.explode(Kinds(entries).suited(F.col("kinds"))).alias("idx"), "code")


def lookup(values: list, index: Column, dtype: str) -> Column:
    """Element ``index`` (0-based) of a literal list."""
    return F.element_at(F.array(*[F.lit(v).cast(dtype) for v in values]), index + 1)


# Diets -------------------------------------------------------------------------


def filter_calorie_cap(clean: DataFrame, regimes: DataFrame) -> DataFrame:
    """(regime_id, code) where a clean row of the code is within the diet's cap."""
    diets = [
        (r["regime_id"], r["calories_max"])
        for r in bounded_collect(
            regimes.select("regime_id", "calories_max").filter(F.col("calories_max").isNotNull()),
            "regimes",
        )
    ]
    if not diets:
        return clean.sparkSession.createDataFrame([], "regime_id bigint, code bigint")
    return suited_codes(clean, [Entry(calories_max=cap) for _, cap in diets]).select(
        lookup([int(d) for d, _ in diets], F.col("idx"), "bigint").alias("regime_id"), "code"
    )


# Allergies ---------------------------------------------------------------------


def _allergy_terms(allergies: DataFrame, overrides) -> list[tuple[int, str | None]]:
    rows = bounded_collect(
        allergies.select("id", allergen_term_column(F.col("name"), overrides).alias("term")),
        "allergies",
    )
    return [(int(r["id"]), r["term"]) for r in rows]


def exclude_allergen(
    clean: DataFrame, allergies: DataFrame, overrides: dict[str, str | None] | None = None
) -> DataFrame:
    """(allergy_id, code) where a clean row of the code has known allergens
    that do not mention the allergy's term. NULL allergens never pass."""
    terms = _allergy_terms(allergies, overrides)
    if not terms:
        return clean.sparkSession.createDataFrame([], "allergy_id bigint, code bigint")
    return suited_codes(clean, [Entry(allergen_term=t) for _, t in terms]).select(
        lookup([i for i, _ in terms], F.col("idx"), "bigint").alias("allergy_id"), "code"
    )


def allergen_term_coverage(
    clean: DataFrame, allergies: DataFrame, overrides: dict[str, str | None] | None = None
) -> DataFrame:
    """Per allergy: codes whose allergens mention the term, codes with NULL
    allergens, and codes that stay eligible.

    Codes are counted by their kinds first, so allergies meet the few distinct lists
    of kinds.
    """
    spark = clean.sparkSession
    terms = _allergy_terms(allergies, overrides)
    schema = "allergy_id bigint, term string, matching_codes bigint, null_codes bigint, eligible_codes bigint"
    if not terms:
        return spark.createDataFrame([], schema)
    entries = [Entry(allergen_term=t) for _, t in terms]
    mentioned = F.flatten(F.transform("kinds", lambda k: F.coalesce(k["terms"], F.array().cast("array<int>"))))
    numbered = F.posexplode(_literals(Kinds(entries).demands[1], "int")).alias("idx", "term")
    per_kind = count_kinds(clean, entries).select(
        "n", "suited", mentioned.alias("mentioned"),
        F.exists("kinds", lambda k: k["terms"].isNull()).alias("unknown"),
    )
    return (
        per_kind.select("*", numbered)
        .groupBy("idx")
        .agg(
            *[
                F.coalesce(F.sum(F.when(met, F.col("n"))), F.lit(0)).alias(name)
                for name, met in (
                    ("matching_codes", F.array_contains("mentioned", F.col("term"))),
                    ("null_codes", F.col("unknown")),
                    ("eligible_codes", F.array_contains("suited", F.col("idx"))),
                )
            ]
        )
        .select(
            lookup([i for i, _ in terms], F.col("idx"), "bigint").alias("allergy_id"),
            lookup([t for _, t in terms], F.col("idx"), "string").alias("term"),
            "matching_codes", "null_codes", "eligible_codes",
        )
    )


# Profiles ----------------------------------------------------------------------


def collect_profiles(user_profiles: DataFrame) -> list[Profile]:
    """The distinct profiles of servable users, indexed by their lowest user id. Users
    are told apart by country when ``user_profiles`` has a column country_tag."""
    keys = [c for c in PROFILE_COLUMNS if c in user_profiles.columns]
    rows = bounded_collect(
        user_profiles.filter(F.col("status") == OK)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("users"), F.min("user_id").alias("first_user")),
        "profiles",
    )
    rows = sorted(rows, key=lambda r: r["first_user"])
    return [
        Profile(**{c: r[c] for c in keys}, index=i, users=int(r["users"]), first_user=int(r["first_user"]))
        for i, r in enumerate(rows)
    ]


def eligible_products(clean: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """(calories_max, allergen_term, code) for every servable profile and eligible code."""
    profiles = collect_profiles(user_profiles)
    if not profiles:
        return clean.sparkSession.createDataFrame(
            [], "calories_max float, allergen_term string, code bigint"
        )
    pairs = suited_codes(clean, profiles)
    return pairs.select(
        lookup([p.calories_max for p in profiles], F.col("idx"), "float").alias("calories_max"),
        lookup([p.allergen_term for p in profiles], F.col("idx"), "string").alias("allergen_term"),
        "code",
    )


def profile_pool_sizes(clean: DataFrame, user_profiles: DataFrame, menu_size: int = 35) -> DataFrame:
    """Per profile: servable users, eligible codes and the menus those codes could fill."""
    spark = clean.sparkSession
    schema = "calories_max float, allergen_term string, users bigint, eligible_codes bigint, max_menus bigint"
    profiles = collect_profiles(user_profiles)
    if not profiles:
        return spark.createDataFrame([], schema)
    found = count_kinds(clean, profiles).select("n", F.explode("suited").alias("idx")).groupBy("idx").agg(F.sum("n").alias("n"))
    counted = (
        spark.range(len(profiles))
        .select(F.col("id").cast("int").alias("idx"))
        .join(found, "idx", "left")
        .select("idx", F.coalesce("n", F.lit(0)).alias("eligible_codes"))
    )
    return counted.select(
        lookup([p.calories_max for p in profiles], F.col("idx"), "float").alias("calories_max"),
        lookup([p.allergen_term for p in profiles], F.col("idx"), "string").alias("allergen_term"),
        lookup([p.users for p in profiles], F.col("idx"), "bigint").alias("users"),
        F.col("eligible_codes").cast("bigint").alias("eligible_codes"),
        F.floor(F.col("eligible_codes") / F.lit(menu_size)).cast("bigint").alias("max_menus"),
    )
