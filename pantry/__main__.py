"""Runs the menu job from the command line: cleans a catalogue export, plans menus for
every user without one, and loads them into a warehouse folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pantry.operators.allocation import DEFAULT_SEED
from pantry.plans.pipeline import run_menu_etl
from pantry.session import build_session
from pantry.sources.tables import Tables


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pantry", description=__doc__)
    parser.add_argument("catalogue", help="the delimited export, with a header")
    parser.add_argument("tables", help="folder with users.parquet, regimes.parquet and allergies.parquet")
    parser.add_argument("warehouse", help="folder of the menu warehouse; it is made when absent")
    parser.add_argument("--separator", default="\t")
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    chosen = parser.parse_args(arguments)

    spark = build_session()
    t = Tables(spark, chosen.tables)
    made = run_menu_etl(
        spark, chosen.catalogue, t.users, t.regimes, t.allergies, chosen.warehouse, chosen.separator, chosen.seed
    )
    print(f"run {made.run_id}: {made.menus.count()} menus added, {made.failures.count()} users not served")
    for reason, n in made.failures.groupBy("reason").count().sort("reason").collect():
        print(f"  {reason}: {n}")


if __name__ == "__main__":
    main()
