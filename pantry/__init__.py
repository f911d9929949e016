"""pantry: a Spark-native food-catalogue cleaner and weekly-menu planner.

The library is a set of functions from DataFrames to DataFrames:

* ``pantry.operators``  cleaning, eligibility, menu allocation, warehouse checks;
* ``pantry.functions``  column expressions (parsing, ASCII tests, seeded keys);
* ``pantry.sources``    delimited files, JDBC tables, Parquet tables, seed files;
* ``pantry.streaming``  incremental cleaning, reject counts and upserts;
* ``pantry.plans``      whole jobs and ready-made reports over a folder of tables.
"""

__version__ = "0.1.0"
