"""Column lists and output schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine per-100 g nutrient columns, in catalogue order.
NUTRIENTS = [
    "energy_kcal_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
]

# Export files spell two nutrient columns with hyphens; the library uses underscores.
HYPHENATED = {
    "energy_kcal_100g": "energy-kcal_100g",
    "saturated_fat_100g": "saturated-fat_100g",
}

# The 20 catalogue columns the jobs use, with their parsed types.
CATALOGUE_TYPES = [
    ("code", T.LongType()),
    ("product_name", T.StringType()),
    ("brands", T.StringType()),
    ("categories", T.StringType()),
    ("countries_tags", T.StringType()),
    ("allergens", T.StringType()),
    ("nutriscore_score", T.FloatType()),
    ("nutriscore_grade", T.StringType()),
    ("nova_group", T.IntegerType()),
    *[(n, T.FloatType()) for n in NUTRIENTS],
    ("pnns_groups_1", T.StringType()),
    ("pnns_groups_2", T.StringType()),
]
CATALOGUE_COLUMNS = [c for c, _ in CATALOGUE_TYPES]
CATALOGUE_SCHEMA = T.StructType([T.StructField(c, t, True) for c, t in CATALOGUE_TYPES])

TEXT_COLUMNS = [c for c, t in CATALOGUE_TYPES if isinstance(t, T.StringType)]

# Columns of the raw export that the jobs carry but never parse.
EXTRA_RAW_COLUMNS = ["creator", "created_t", "last_modified_t", "quantity", "ingredients_text"]
RAW_COLUMNS = CATALOGUE_COLUMNS + EXTRA_RAW_COLUMNS

# Values that must be present (not NULL, not NaN) for a product to be usable.
REQUIRED_COLUMNS = [
    "code",
    "product_name",
    "categories",
    "nutriscore_score",
    "nutriscore_grade",
    "nova_group",
    "energy_kcal_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "countries_tags",
]

# Valid Nutri-Score grades.
GRADES = ["a", "b", "c", "d", "e"]

# Inclusive plausibility ranges, tested on unrounded values.
RANGES = {
    "nova_group": (1, 4),
    "energy_kcal_100g": (0, 1000),
    "fat_100g": (0, 100),
    "saturated_fat_100g": (0, 100),
    "carbohydrates_100g": (0, 100),
    "sugars_100g": (0, 100),
    "fiber_100g": (0, 100),
    "proteins_100g": (0, 100),
    "salt_100g": (0, 100),
    "sodium_100g": (0, 100),
    "nutriscore_score": (-15, 40),
}

# Columns that must be plain, non-empty ASCII text.
ASCII_COLUMNS = ["product_name", "categories", "countries_tags"]

DEFAULT_COUNTRY_TAG = "en:france"

# Warehouse products table: column order and the renames from the catalogue.
PRODUCT_COLUMNS = [
    ("id", "code", T.LongType()),
    ("product_name", "product_name", T.StringType()),
    ("categories_en", "categories", T.StringType()),
    ("brands", "brands", T.StringType()),
    ("countries_tags", "countries_tags", T.StringType()),
    *[(n, n, T.FloatType()) for n in NUTRIENTS],
    ("allergens", "allergens", T.StringType()),
    ("nutriscore_grade", "nutriscore_grade", T.StringType()),
    ("nova_group", "nova_group", T.IntegerType()),
]
PRODUCTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, _, t in PRODUCT_COLUMNS])

# Meal slots of a day, in order, with their warehouse column names.
SLOTS = ["breakfast", "lunch_1", "lunch_2", "dinner_1", "dinner_2"]
SLOT_COLUMNS = ["breakfast_id", "lunch_id_1", "lunch_id_2", "dinner_id_1", "dinner_id_2"]
DAYS_PER_WEEK = 7
MENU_SIZE = DAYS_PER_WEEK * len(SLOTS)

MENU_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("menu_id", T.LongType(), False),
        T.StructField("day_of_week", T.IntegerType(), False),
        *[T.StructField(c, T.LongType(), True) for c in SLOT_COLUMNS],
    ]
)
MENU_DAY_COLUMNS = [f.name for f in MENU_DAYS_SCHEMA.fields]

MENUS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("user_id", T.LongType(), False)]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("weight", T.FloatType(), True),
        T.StructField("height", T.FloatType(), True),
        T.StructField("diet_id", T.LongType(), True),
        T.StructField("allergy_id", T.LongType(), True),
        T.StructField("country_code", T.StringType(), True),
    ]
)

REGIME_CAPS = [
    "calories_max",
    "fat_max",
    "saturated_fat_max",
    "carbs_max",
    "fiber_max",
    "proteins_max",
    "sodium_max",
    "sugars_max",
    "cholesterol_max",
]
REGIMES_SCHEMA = T.StructType(
    [
        T.StructField("regime_id", T.LongType(), True),
        T.StructField("regime_name", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        *[T.StructField(c, T.FloatType(), True) for c in REGIME_CAPS],
    ]
)

ALLERGIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

COUNTRIES_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType(), True),
        T.StructField("country_name", T.StringType(), True),
    ]
)

DIMENSION_SCHEMAS = {
    "users": USERS_SCHEMA,
    "regimes": REGIMES_SCHEMA,
    "allergies": ALLERGIES_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
}

# Findings of the warehouse checks share one shape.
FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rule", T.StringType(), False),
        T.StructField("value", T.StringType(), True),
        T.StructField("rows", T.LongType(), False),
    ]
)
