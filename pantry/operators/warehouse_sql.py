"""Reference SQL (DuckDB dialect) for the warehouse checks and reports."""

from pantry.operators.catalogue_sql import CLEAN_CTES
from pantry.operators.profiles_sql import PROFILES_CTE
from pantry.schemas import NUTRIENTS

_SLOTS = [
    ("breakfast", "breakfast_id", 0),
    ("lunch_1", "lunch_id_1", 1),
    ("lunch_2", "lunch_id_2", 2),
    ("dinner_1", "dinner_id_1", 3),
    ("dinner_2", "dinner_id_2", 4),
]

# Each stored menu appended twice.
MENUS_TWICE_SQL = "SELECT id, user_id FROM stored_menus UNION ALL SELECT id, user_id FROM stored_menus"

DEDUPE_STORED_ROWS_SQL = "SELECT DISTINCT * FROM stored_menu_days"

MENU_SLOTS_SQL = "\nUNION ALL\n".join(
    f"SELECT menu_id, day_of_week, '{slot}' AS slot, "
    f"CAST((day_of_week - 1) * 5 + {k} AS INTEGER) AS position, {col} AS product_id "
    "FROM stored_menu_days"
    for slot, col, k in _SLOTS
)

PIVOT_MENU_DAYS_SQL = f"""WITH slots AS (SELECT DISTINCT * FROM ({MENU_SLOTS_SQL}))
SELECT CAST(menu_id AS VARCHAR) || '_' || CAST(day_of_week AS VARCHAR) AS id, menu_id, day_of_week,
""" + ",\n".join(
    f"  max(CASE WHEN slot = '{slot}' THEN product_id END) AS {col}" for slot, col, _ in _SLOTS
) + "\nFROM slots GROUP BY menu_id, day_of_week"

MENU_DAY_KEY_SQL = """SELECT menu_id, day_of_week,
       CAST(menu_id AS VARCHAR) || '_' || CAST(day_of_week AS VARCHAR) AS key,
       CAST(menu_id AS VARCHAR) || '_' || CAST(day_of_week AS VARCHAR) = id AS same
FROM stored_menu_days"""

_USED_CTE = "used AS (" + " UNION ".join(
    f"SELECT {col} AS code FROM stored_menu_days" for _, col, _ in _SLOTS
) + " UNION SELECT id FROM stored_products)"

EXCLUDE_USED_SQL = f"""WITH {CLEAN_CTES}, {_USED_CTE}
SELECT DISTINCT code FROM clean
WHERE code NOT IN (SELECT code FROM used WHERE code IS NOT NULL)"""

USERS_WITHOUT_MENU_SQL = f"""WITH {PROFILES_CTE}
SELECT user_id, status FROM profiles
WHERE user_id NOT IN (SELECT user_id FROM stored_menus WHERE user_id IS NOT NULL)"""

EMPTY_MENUS_SQL = """SELECT DISTINCT id, user_id FROM stored_menus
WHERE id NOT IN (SELECT menu_id FROM stored_menu_days WHERE menu_id IS NOT NULL)"""

_PRIMARY_KEYS = [
    ("users", "id", "primary_key"),
    ("regimes", "regime_id", "primary_key"),
    ("allergies", "id", "primary_key"),
    ("countries", "country_code", "primary_key"),
    ("stored_menus", "id", "primary_key"),
    ("stored_menu_days", "id", "primary_key"),
    ("stored_products", "id", "primary_key"),
    ("stored_menus", "user_id", "unique_user"),
]

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{rule}' AS rule, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c, rule in _PRIMARY_KEYS
)

_FOREIGN_KEYS = [
    ("stored_menu_days", "menu_id", "stored_menus", "id"),
    *[("stored_menu_days", col, "stored_products", "id") for _, col, _ in _SLOTS],
    ("stored_menus", "user_id", "users", "id"),
    ("users", "diet_id", "regimes", "regime_id"),
    ("users", "allergy_id", "allergies", "id"),
    ("users", "country_code", "countries", "country_code"),
]

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS rule, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {c}"
    for t, c, p, pc in _FOREIGN_KEYS
)

_REQUIRED = [("users", "name"), ("regimes", "regime_name"), ("allergies", "name")]
_LENGTHS = [
    ("users", "name", 100),
    ("users", "gender", 1),
    ("users", "country_code", 10),
    ("regimes", "regime_name", 100),
    ("allergies", "name", 100),
    ("countries", "country_code", 10),
    ("countries", "country_name", 255),
    ("stored_menu_days", "id", 255),
    ("stored_products", "product_name", 255),
    ("stored_products", "nutriscore_grade", 1),
]

CHECK_COLUMNS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'required:{c}' AS rule, CAST(NULL AS VARCHAR) AS value, "
        f"count(*) AS rows FROM {t} WHERE {c} IS NULL HAVING count(*) > 0"
        for t, c in _REQUIRED
    ]
    + [
        f"SELECT '{t}', 'length:{c}', CAST({c} AS VARCHAR), count(*) FROM {t} "
        f"WHERE length({c}) > {n} GROUP BY {c}"
        for t, c, n in _LENGTHS
    ]
    + [
        "SELECT 'users', 'gender', gender, count(*) FROM users "
        "WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F') GROUP BY gender"
    ]
)

INTEGRITY_REPORT_SQL = (
    f"{CHECK_UNIQUE_SQL}\nUNION ALL\n{CHECK_FOREIGN_KEYS_SQL}\nUNION ALL\n{CHECK_COLUMNS_SQL}"
)

_DISTINCT_DAYS = "days AS (SELECT DISTINCT * FROM stored_menu_days)"
_COMPLETE = """complete AS (
    SELECT menu_id FROM days GROUP BY menu_id
    HAVING count(*) = 7 AND count(DISTINCT day_of_week) = 7
       AND min(day_of_week) = 1 AND max(day_of_week) = 7)"""

AUDIT_STORED_MENUS_SQL = f"""WITH {PROFILES_CTE}, {_DISTINCT_DAYS}, {_COMPLETE},
  slots AS (""" + " UNION ALL ".join(
    f"SELECT menu_id, {col} AS product_id FROM days" for _, col, _ in _SLOTS
) + """),
  all_menus AS (SELECT id AS menu_id FROM stored_menus UNION SELECT menu_id FROM days),
  pairs AS (SELECT menu_id, product_id, count(*) AS n FROM slots GROUP BY menu_id, product_id),
  menu_users AS (
    SELECT DISTINCT m.id AS menu_id, m.user_id, p.calories_max, p.allergen_term
    FROM stored_menus m JOIN profiles p ON p.user_id = m.user_id AND p.status = 'ok'),
  judged AS (SELECT s.menu_id, u.user_id, s.product_id, u.calories_max, u.allergen_term
             FROM slots s JOIN menu_users u ON u.menu_id = s.menu_id),
  suitable AS (
    SELECT DISTINCT j.menu_id, j.user_id, j.product_id FROM judged j
    JOIN stored_products sp ON sp.id = j.product_id
    WHERE sp.energy_kcal_100g <= j.calories_max
      AND (j.allergen_term IS NULL
           OR (sp.allergens IS NOT NULL AND NOT contains(sp.allergens, j.allergen_term))))
SELECT 'incomplete_week' AS problem, menu_id, CAST(NULL AS BIGINT) AS product_id
FROM all_menus WHERE menu_id NOT IN (SELECT menu_id FROM complete)
UNION
SELECT 'repeat_in_menu', menu_id, product_id FROM pairs WHERE n > 1
UNION
SELECT 'reused', menu_id, product_id FROM pairs
WHERE product_id IN (SELECT product_id FROM pairs GROUP BY product_id HAVING count(*) > 1)
UNION
SELECT 'no_profile', menu_id, NULL FROM all_menus
WHERE menu_id NOT IN (SELECT menu_id FROM menu_users)
UNION
SELECT 'not_eligible', j.menu_id, j.product_id FROM judged j
WHERE NOT EXISTS (SELECT 1 FROM suitable s WHERE s.menu_id = j.menu_id
                  AND s.user_id = j.user_id AND s.product_id = j.product_id)"""

_MEANS = "means AS (SELECT id, " + ", ".join(
    f"avg(CAST({n} AS DOUBLE)) AS {n}" for n in NUTRIENTS
) + " FROM stored_products GROUP BY id)"
_ALIASES = ["b", "l1", "l2", "d1", "d2"]

MENU_DAY_NUTRIENTS_SQL = f"""WITH {_DISTINCT_DAYS}, {_MEANS},
  single AS (SELECT id FROM days GROUP BY id HAVING count(*) = 1)
SELECT d.id, d.menu_id, d.day_of_week,
""" + ",\n".join(
    "  " + " + ".join(f"{a}.{n}" for a in _ALIASES) + f" AS {n}" for n in NUTRIENTS
) + "\nFROM days d JOIN single s ON s.id = d.id\n" + "\n".join(
    f"LEFT JOIN means {a} ON {a}.id = d.{col}" for a, (_, col, _) in zip(_ALIASES, _SLOTS)
)

MENUS_BY_DIET_SQL = f"""WITH {_DISTINCT_DAYS}, {_COMPLETE},
  per_user AS (
    SELECT u.id AS user_id, r.regime_id FROM users u
    LEFT JOIN regimes r ON r.regime_id = u.diet_id),
  holders AS (SELECT DISTINCT user_id FROM stored_menus),
  complete_users AS (
    SELECT DISTINCT user_id FROM stored_menus WHERE id IN (SELECT menu_id FROM complete)),
  counts AS (
    SELECT p.regime_id, count(*) AS users, count(h.user_id) AS with_menu,
           count(c.user_id) AS complete
    FROM per_user p LEFT JOIN holders h ON h.user_id = p.user_id
    LEFT JOIN complete_users c ON c.user_id = p.user_id
    GROUP BY p.regime_id),
  diets AS (SELECT regime_id, regime_name FROM regimes
            UNION ALL SELECT CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR))
SELECT d.regime_id, d.regime_name, coalesce(c.users, 0) AS users,
       coalesce(c.with_menu, 0) AS with_menu, coalesce(c.complete, 0) AS complete
FROM diets d LEFT JOIN counts c ON c.regime_id IS NOT DISTINCT FROM d.regime_id"""

_PRODUCT_VALUES = [
    "product_name",
    "categories_en",
    "brands",
    "countries_tags",
    *NUTRIENTS,
    "allergens",
    "nutriscore_grade",
    "nova_group",
]


def _rounded(cols_from: str) -> str:
    out = []
    for c in _PRODUCT_VALUES:
        src = "categories" if (c == "categories_en" and cols_from == "clean") else c
        if c in NUTRIENTS:
            out.append(f"CAST(round({src}, 1) AS FLOAT) AS {c}")
        else:
            out.append(f"{src} AS {c}")
    return ", ".join(out)


PRODUCT_DRIFT_SQL = f"""WITH {CLEAN_CTES},
  c AS (SELECT DISTINCT code AS id, {_rounded('clean')} FROM clean),
  s AS (SELECT DISTINCT id, {_rounded('stored')} FROM stored_products),
  same AS (SELECT DISTINCT s.id FROM s JOIN c ON s.id = c.id AND """ + " AND ".join(
    f"s.{c} IS NOT DISTINCT FROM c.{c}" for c in _PRODUCT_VALUES
) + """)
SELECT DISTINCT p.id,
  CASE WHEN p.id NOT IN (SELECT code FROM clean) THEN 'missing'
       WHEN p.id IN (SELECT id FROM same) THEN 'same' ELSE 'changed' END AS status
FROM stored_products p"""
