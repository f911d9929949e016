"""The count-level allocation planner and the range-split ranking, checked
against their definitions on generated inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pantry.operators.allocation import Demand, plan_takes
from pantry.operators.supply import unfilled_needs

@st.composite
def instances(draw):
    profiles = draw(st.integers(1, 6))
    sigs = draw(st.integers(1, 10))
    members = [
        sorted(draw(st.sets(st.integers(0, profiles - 1), min_size=1, max_size=profiles)))
        for _ in range(sigs)
    ]
    supply = [draw(st.integers(0, 200)) for _ in range(sigs)]
    sizes = st.one_of(st.just([35]), st.lists(st.integers(1, 35), min_size=1, max_size=4, unique=True))
    demands = [Demand(j, size, draw(st.integers(0, 6))) for j in range(profiles) for size in draw(sizes)]
    return supply, members, draw(st.permutations(demands))


@settings(max_examples=300, deadline=None)
@given(instances())
def test_plan_is_exclusive_complete_and_maximal(inst):
    supply, members, demands = inst
    served, takes = plan_takes(supply, members, demands)
    taken = [0] * len(supply)
    dealt = [0] * len(demands)
    ranges = {}
    for i, s, lo, count, pos in takes:
        assert demands[i].profile in members[s], "a profile took codes it is not eligible for"
        assert pos == dealt[i], "positions overlap or leave gaps"
        ranges.setdefault(s, []).append((lo, lo + count))
        taken[s] += count
        dealt[i] += count
    for s, rs in ranges.items():
        rs.sort()
        assert rs[0][0] == 0 and all(a[1] == b[0] for a, b in zip(rs, rs[1:])), "ranges overlap or leave gaps"
    assert all(t <= n for t, n in zip(taken, supply)), "a signature gave more codes than it has"
    for i, d in enumerate(demands):
        assert served[i] <= d.users
        assert dealt[i] == d.size * served[i], "hands are not full"
        if served[i] < d.users:
            left = sum(supply[s] - taken[s] for s, ms in enumerate(members) if d.profile in ms)
            assert left < d.size, f"{d} was not served with {left} codes free"


@settings(max_examples=300, deadline=None)
@given(instances())
def test_missing_codes_are_the_least_and_further_codes_help_short_profiles_only(inst):
    supply, members, demands = inst
    needs = [sum(d.size * d.users for d in demands if d.profile == j) for j in range(1 + max(d.profile for d in demands))]

    def least(supply, members):
        """The most that any set of profiles needs beyond all codes that suit one of them."""
        sets = [[j for j in range(len(needs)) if chosen >> j & 1] for chosen in range(2 ** len(needs))]
        return max(sum(needs[j] for j in js) - sum(n for n, ms in zip(supply, members) if set(ms) & set(js)) for js in sets)

    missing, short = unfilled_needs(supply, members, needs)
    assert missing == least(supply, members)
    assert short == {j for j in range(len(needs)) if least([*supply, 1], [*members, [j]]) == missing - 1}
