"""How far the catalogue is from serving all users at once.

Users need 35 codes each and a code goes to one user. Codes that suit the same profiles are
counted together, so the question is a flow between a few hundred counts, not between users
and products: what the fullest plan leaves unfilled, and which profiles it can leave short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.operators.allocation import MAX_SIGNATURES
from pantry.operators.eligibility import bounded_collect, collect_profiles, count_kinds
from pantry.schemas import MENU_SIZE


def unfilled_needs(supply: list[int], members: list[list[int]], needs: list[int]) -> tuple[int, set[int]]:
    """What a plan must leave unfilled, and the profiles that some such plan leaves short.

    ``supply[s]`` codes suit the profiles ``members[s]``; profile j needs ``needs[j]``.
    """
    left, lacking = list(supply), list(needs)
    given: list[dict[int, int]] = [{} for _ in supply]
    sources: list[list[int]] = [[] for _ in needs]
    for s in sorted(range(len(supply)), key=lambda s: len(members[s])):
        for j in members[s]:
            sources[j].append(s)
            given[s][j] = min(left[s], lacking[j])
            left[s] -= given[s][j]
            lacking[j] -= given[s][j]
    while True:
        # From profiles that lack codes to those whose codes they could take over.
        loses_from: dict[int, int | None] = {j: None for j, n in enumerate(lacking) if n}
        taker: dict[int, int] = {}
        queue, free = list(loses_from), None
        for j in queue:
            for s in sources[j]:
                if s in taker:
                    continue
                taker[s] = j
                if left[s]:
                    free = s
                    break
                for k, n in given[s].items():
                    if n and k not in loses_from:
                        loses_from[k] = s
                        queue.append(k)
            if free is not None:
                break
        if free is None:
            return sum(lacking), set(loses_from)
        steps, s = [], free
        while s is not None:
            steps.append((s, taker[s]))
            s = loses_from[taker[s]]
        first = steps[-1][1]
        n = min(left[free], lacking[first], *[given[s][k] for (s, _), (_, k) in zip(steps[1:], steps)])
        left[free] -= n
        lacking[first] -= n
        for i, (s, j) in enumerate(steps):
            given[s][j] += n
            if i:
                given[s][steps[i - 1][1]] -= n


def supply_gap(clean: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """Per profile: its users, how many codes the catalogue lacks to serve everyone (the same
    in every row), and whether further codes for this profile would lower that number."""
    profiles = collect_profiles(user_profiles)
    schema = "calories_max float, allergen_term string, users long, missing_codes long, short boolean"
    if not profiles:
        return clean.sparkSession.createDataFrame([], schema)
    counted = count_kinds(clean, profiles).groupBy("suited").agg(F.sum("n").alias("n")).filter(F.size("suited") > 0)
    signatures = bounded_collect(counted, "signatures", MAX_SIGNATURES)
    missing, short = unfilled_needs(
        [r["n"] for r in signatures], [r["suited"] for r in signatures], [MENU_SIZE * p.users for p in profiles]
    )
    rows = [(p.calories_max, p.allergen_term, p.users, missing, p.index in short) for p in profiles]
    return clean.sparkSession.createDataFrame(rows, schema)
