"""Exclusive weekly-menu allocation.

Every servable user gets 35 distinct eligible products laid out as 7 days x 5
slots, and no product goes to two users. Eligibility depends only on the user's
profile (calorie cap, allergen term, and country where it matters), and profiles are
few, so the allocation works on profiles rather than on users x products.

Codes that suit the same profiles form a *signature*. Their counts are collected, with a
check of their number, and the driver plans, on counts only, how many codes of each
signature go to each *demand*: the users of one profile who need the same number of codes.

* profiles are taken from the most constrained (smallest eligible supply) to the
  least, and within one the smallest hands first; each demand serves as many waiting
  users as its still-available eligible codes allow, drawing first from signatures that
  the fewest later profiles can use. A demand that cannot serve everyone is left with
  fewer available codes than one hand, and later demands only take more, so the result is
  maximal: an unserved user has fewer eligible codes unused than they need.

Executors then do all row work in one pass: codes are ranked inside their
signature by a seeded hash (``rank_in_groups`` never puts a whole signature in
one task), rank ranges map to (demand, position) through a small broadcast
table, users are ranked inside their demand the same way, and hands of codes meet
their user through an equi-join on (demand, hand).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.functions.keys import seeded_key
from pantry.functions.text import menu_day_key
from pantry.operators.cleaning import conform_outputs
from pantry.operators.eligibility import PROFILE_COLUMNS, Profile, bounded_collect, code_kinds, collect_profiles, judge_kinds, lookup
from pantry.operators.profiles import OK, user_profiles
from pantry.operators.ranking import DEFAULT_ROWS_PER_RANGE, rank_in_groups
from pantry.schemas import (
    CATALOGUE_COLUMNS,
    MENU_DAY_COLUMNS,
    MENU_DAYS_SCHEMA,
    MENU_SIZE,
    MENUS_SCHEMA,
    PRODUCTS_SCHEMA,
    SLOT_COLUMNS,
    SLOTS,
)
from pantry.session import cut_lineage

POOL_EXHAUSTED = "pool_exhausted"
DEFAULT_SEED = 42
# Most distinct sets of profiles that the catalogue's codes may suit.
MAX_SIGNATURES = 1_000_000


@dataclass(frozen=True)
class Demand:
    """Users of one profile who need ``size`` codes each."""

    profile: int
    size: int
    users: int


@dataclass
class Allocation:
    """The tables of one allocation run."""

    menus: DataFrame  # id, user_id
    menu_days: DataFrame  # id, menu_id, day_of_week, five slot ids
    products: DataFrame  # one clean row per used code, warehouse columns
    failures: DataFrame  # user_id, reason
    served: int


def _empty(spark, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def eligible_for_profile(profiles: list[Profile], j: Column) -> Column:
    """Whether the current clean row is eligible for profile index ``j``."""
    cap, term, tag = (lookup([getattr(p, c) for p in profiles], j, t) for c, t in zip(PROFILE_COLUMNS, ("float", "string", "string")))
    a = F.col("allergens")
    safe = term.isNull() | (a.isNotNull() & ~F.coalesce(F.contains(a, term), F.lit(False)))
    return (F.col("energy_kcal_100g") <= cap) & safe & (tag.isNull() | F.contains("countries_tags", tag))


def allocate_menus(
    clean: DataFrame,
    users: DataFrame,
    regimes: DataFrame,
    allergies: DataFrame,
    *,
    seed: int = DEFAULT_SEED,
    overrides: dict[str, str | None] | None = None,
    used_codes: DataFrame | None = None,
    skip_users: DataFrame | None = None,
    first_menu_id: int = 1,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> Allocation:
    """Allocates exclusive weekly menus to every servable user it can.

    ``clean`` is the clean catalogue (rounded, possibly several rows per code).
    ``used_codes`` (column ``code``) are unavailable; ``skip_users`` (column
    ``user_id``) are neither served nor reported. Menu ids are consecutive from
    ``first_menu_id``, ordered by profile and then by the users' seeded rank.
    """
    return allocate_profiles(
        clean,
        user_profiles(users, regimes, allergies, overrides),
        seed=seed,
        used_codes=used_codes,
        skip_users=skip_users,
        first_menu_id=first_menu_id,
        rows_per_range=rows_per_range,
    )


def allocate_profiles(
    clean: DataFrame,
    prof: DataFrame,
    *,
    seed: int = DEFAULT_SEED,
    used_codes: DataFrame | None = None,
    skip_users: DataFrame | None = None,
    first_menu_id: int = 1,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> Allocation:
    """``allocate_menus`` for users whose profiles are known: user_id, calories_max,
    allergen_term, status and, where menus depend on the country, country_tag."""
    spark = clean.sparkSession
    if skip_users is not None:
        prof = prof.join(skip_users.select("user_id"), on="user_id", how="left_anti")
    prof = cut_lineage(prof)
    failures = prof.filter(F.col("status") != OK).select("user_id", F.col("status").alias("reason"))

    profiles = collect_profiles(prof)
    if not profiles:
        return Allocation(
            _empty(spark, MENUS_SCHEMA),
            _empty(spark, MENU_DAYS_SCHEMA),
            _empty(spark, PRODUCTS_SCHEMA),
            failures,
            0,
        )
    hungry = number_profiles(prof.filter(F.col("status") == OK), profiles).select("user_id", "profile", F.lit(MENU_SIZE).alias("size"))
    hands = deal_hands(clean, hungry, profiles, seed=seed, used_codes=used_codes, rows_per_range=rows_per_range)
    first_of, total = {}, first_menu_id
    for demand, served in hands.served.items():
        first_of[demand], total = total, total + served
    first_id = lookup([first_of[d] for d in sorted(first_of)], F.col("demand"), "long")
    menus = hands.users.filter("hand is not null").select((first_id + F.col("hand")).alias("id"), "user_id")
    menu_days = cut_lineage(
        lay_out_days(hands.codes.select((first_id + F.col("hand")).alias("menu_id"), "position", "code"))
    )
    failures = failures.unionByName(
        hands.users.filter("hand is null").select("user_id", F.lit(POOL_EXHAUSTED).alias("reason"))
    )
    products = used_product_rows(clean, hands.codes.select("code", "profile"), profiles)
    return Allocation(menus, menu_days, products, failures, total - first_menu_id)


def number_profiles(users: DataFrame, profiles: list[Profile]) -> DataFrame:
    """``users`` with ``profile``, the index of their profile."""
    keys = [c for c in PROFILE_COLUMNS if c in users.columns]
    table = users.sparkSession.createDataFrame(
        [(p.index, *[getattr(p, c) for c in keys]) for p in profiles],
        ", ".join(["profile int", *[f"_{c} {'float' if c == 'calories_max' else 'string'}" for c in keys]]),
    )
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
    return users.join(F.broadcast(table), same).drop(*[f"_{c}" for c in keys])


@dataclass
class Hands:
    """Codes dealt to users. ``users``: user_id, demand and hand (null if not served);
    ``codes``: demand, hand, profile, position (from 0 in the hand) and code."""

    users: DataFrame
    codes: DataFrame
    served: dict[int, int]  # hands by demand


def deal_hands(
    clean: DataFrame,
    hungry: DataFrame,
    profiles: list[Profile],
    *,
    seed: int = DEFAULT_SEED,
    used_codes: DataFrame | None = None,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> Hands:
    """Deals each of ``hungry`` (user_id, profile, size) ``size`` eligible codes that no
    one else gets and ``used_codes`` (code) does not hold."""
    spark = clean.sparkSession
    sizes = bounded_collect(hungry.groupBy("profile", "size").agg(F.count(F.lit(1)).alias("n")), "demands")
    demands = [Demand(r["profile"], r["size"], r["n"]) for r in sorted(sizes)]
    numbered = spark.createDataFrame(
        [(i, d.profile, d.size) for i, d in enumerate(demands)], "demand int, profile int, size int"
    )
    waiting = cut_lineage(
        hungry.join(F.broadcast(numbered), ["profile", "size"]).select(
            "user_id", "demand", seeded_key(seed, F.col("user_id")).alias("ukey")
        )
    )

    if used_codes is not None:
        clean = clean.join(used_codes.select("code"), on="code", how="left_anti")
    pool = cut_lineage(code_kinds(clean, profiles), "pool")
    judged = cut_lineage(judge_kinds(pool, profiles), "signatures").filter(F.size("suited") > 0)
    signatures = sorted(bounded_collect(judged.groupBy("suited").agg(F.sum("n").alias("n")), "signatures", MAX_SIGNATURES))
    supply = [int(r["n"]) for r in signatures]
    served, takes = plan_takes(supply, [r["suited"] for r in signatures], demands)

    named = spark.createDataFrame([(i, r["suited"]) for i, r in enumerate(signatures)], "sig int, suited array<int>")
    codes = pool.join(judged.join(named, "suited").select("kinds", "sig"), "kinds").select(
        "code", "sig", seeded_key(seed, F.col("code")).alias("dkey")
    )
    used_per_sig: dict[int, int] = {}
    for _, s, lo, c, _ in takes:
        used_per_sig[s] = max(used_per_sig.get(s, 0), lo + c)
    ranked = cut_lineage(
        rank_in_groups(codes, "sig", "dkey", ["code"], dict(enumerate(supply)), used_per_sig, rows_per_range)
    )
    take_table = F.broadcast(
        spark.createDataFrame(
            [(s, lo, lo + c, d, demands[d].profile, demands[d].size, pos) for d, s, lo, c, pos in takes],
            "sig int, lo long, hi long, demand int, profile int, size int, first_pos long",
        )
    )
    at = F.col("first_pos") + F.col("_rank") - F.col("lo")
    dealt = (
        ranked.filter(F.col("_rank").isNotNull())
        .join(take_table, "sig")
        .filter("_rank >= lo and _rank < hi")
        .select(
            "demand", F.floor(at / F.col("size")).cast("long").alias("hand"), "profile",
            (at % F.col("size")).cast("int").alias("position"), "code",
        )
    )
    users = rank_in_groups(
        waiting, "demand", "ukey", ["user_id"], {i: d.users for i, d in enumerate(demands)}, served, rows_per_range
    )
    users = cut_lineage(users.select("user_id", "demand", F.col("_rank").alias("hand")))
    return Hands(users, cut_lineage(dealt, "dealt"), served)


def plan_takes(
    supply: list[int], members: list[list[int]], demands: list[Demand]
) -> tuple[dict[int, int], list[tuple[int, int, int, int, int]]]:
    """Plans on counts how many codes of each signature go to each demand.

    ``supply[s]`` is the number of free codes of signature s and ``members[s]``
    the profiles they are eligible for. Returns the users served per demand and
    the takes ``(demand, signature, first_rank, count, first_position)``: codes
    of signature s with rank first_rank .. first_rank+count-1 become positions
    first_position.. of that demand's dealt codes.
    """
    sigs_of: dict[int, list[int]] = {d.profile: [] for d in demands}
    for s, ms in enumerate(members):
        for j in ms:
            if j in sigs_of:
                sigs_of[j].append(s)
    total = {j: sum(supply[s] for s in sigs) for j, sigs in sigs_of.items()}
    order = sorted(range(len(demands)), key=lambda i: (total[demands[i].profile], demands[i].profile, demands[i].size))
    later = [len(ms) for ms in members]
    left = list(supply)
    taken = [0] * len(supply)
    served: dict[int, int] = {}
    takes: list[tuple[int, int, int, int, int]] = []
    begun = None
    for i in order:
        d = demands[i]
        if d.profile != begun:
            begun = d.profile
            for s in sigs_of[begun]:
                later[s] -= 1
        usable = [s for s in sigs_of[d.profile] if left[s] > 0]
        served[i] = min(d.users, sum(left[s] for s in usable) // d.size)
        need = served[i] * d.size
        position = 0
        for s in sorted(usable, key=lambda s: (later[s], s)):
            if need == 0:
                break
            c = min(left[s], need)
            takes.append((i, s, taken[s], c, position))
            taken[s] += c
            left[s] -= c
            need -= c
            position += c
    return served, takes


def lay_out_days(picks: DataFrame) -> DataFrame:
    """menu_days from picks (menu_id, position 0..34, code)."""
    slots = len(SLOTS)
    day = (F.floor(F.col("position") / slots) + 1).cast("int")
    return (
        picks.groupBy("menu_id", day.alias("day_of_week"))
        .agg(*[F.max(F.when(F.col("position") % slots == k, F.col("code"))).alias(c) for k, c in enumerate(SLOT_COLUMNS)])
        .withColumn("id", menu_day_key(F.col("menu_id"), F.col("day_of_week")))
        .select(*MENU_DAY_COLUMNS)
    )


def used_product_rows(clean: DataFrame, dealt: DataFrame, profiles: list[Profile]) -> DataFrame:
    """One clean row per dealt code, eligible for the profile it was dealt to.

    The smallest eligible row is kept (``min`` over the row struct combines
    map-side, so a code with many versions never gathers in one task).
    """
    versions = clean.join(dealt, on="code", how="inner").filter(
        eligible_for_profile(profiles, F.col("profile"))
    )
    others = [c for c in CATALOGUE_COLUMNS if c != "code"]
    one = versions.groupBy("code").agg(F.min(F.struct(*others)).alias("r")).select(
        "code", *[F.col(f"r.{c}").alias(c) for c in others]
    )
    return conform_outputs(one)
