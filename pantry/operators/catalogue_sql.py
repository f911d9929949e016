"""Reference SQL (DuckDB dialect) for the catalogue queries.

Each constant states, in plain SQL over the tables registered as views under
their own names, what the matching DataFrame query returns. The tests run both
and compare them.
"""

from pantry.schemas import NUTRIENTS

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _float(c: str) -> str:
    return (
        f"CASE WHEN trim({c}) = 'NaN' THEN CAST('NaN' AS FLOAT) "
        f"WHEN regexp_full_match(trim({c}), '{_DECIMAL}') THEN TRY_CAST(trim({c}) AS FLOAT) END AS {c}"
    )


def _parsed_cte(extra: str = "") -> str:
    """The 20 used columns parsed from text, one row per raw row, plus ``extra``."""
    return f"""parsed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(code), '[0-9]+') THEN TRY_CAST(trim(code) AS BIGINT) END AS code,
    product_name, brands, categories, countries_tags, allergens,
    {_float('nutriscore_score')},
    nutriscore_grade,
    CASE WHEN regexp_full_match(trim(nova_group), '[+-]?[0-9]+(\\.0*)?')
         THEN TRY_CAST(regexp_extract(trim(nova_group), '^[+-]?[0-9]+') AS INTEGER) END AS nova_group,
    {', '.join(_float(n) for n in NUTRIENTS)},
    pnns_groups_1, pnns_groups_2{extra}
  FROM food_products)"""


PARSED_CTE = _parsed_cte()

_COLS = (
    "code, product_name, brands, categories, countries_tags, allergens, nutriscore_score, "
    "nutriscore_grade, nova_group, " + ", ".join(NUTRIENTS) + ", pnns_groups_1, pnns_groups_2"
)
_ROUNDED = (
    "code, product_name, brands, categories, countries_tags, allergens, nutriscore_score, "
    "nutriscore_grade, nova_group, "
    + ", ".join(f"CAST(round({n}, 1) AS FLOAT) AS {n}" for n in NUTRIENTS)
    + ", pnns_groups_1, pnns_groups_2"
)

_REQUIRED = """code IS NOT NULL AND product_name IS NOT NULL AND categories IS NOT NULL
    AND nutriscore_score IS NOT NULL AND NOT isnan(nutriscore_score)
    AND nutriscore_grade IS NOT NULL AND nova_group IS NOT NULL
    AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)
    AND fat_100g IS NOT NULL AND NOT isnan(fat_100g)
    AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)
    AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)
    AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)
    AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)
    AND countries_tags IS NOT NULL"""
_COUNTRY = "coalesce(contains(countries_tags, 'en:france'), false)"
_GRADE = "coalesce(nutriscore_grade IN ('a', 'b', 'c', 'd', 'e'), false)"
_RANGES = (
    "coalesce(nova_group BETWEEN 1 AND 4 AND energy_kcal_100g BETWEEN 0 AND 1000 AND "
    + " AND ".join(f"{n} BETWEEN 0 AND 100" for n in NUTRIENTS[1:])
    + " AND nutriscore_score BETWEEN -15 AND 40 AND NOT isnan(energy_kcal_100g) AND "
    + " AND ".join(f"NOT isnan({n})" for n in NUTRIENTS[1:])
    + " AND NOT isnan(nutriscore_score), false)"
)
_ASCII = (
    "coalesce(regexp_full_match(product_name, '[\\x00-\\x7F]+') "
    "AND regexp_full_match(categories, '[\\x00-\\x7F]+') "
    "AND regexp_full_match(countries_tags, '[\\x00-\\x7F]+'), false)"
)

# The clean catalogue before rounding, and after.
CLEAN_CTES = f"""{PARSED_CTE},
  clean_unrounded AS (
    SELECT DISTINCT * FROM parsed
    WHERE {_REQUIRED} AND {_COUNTRY} AND {_GRADE} AND {_RANGES} AND {_ASCII}),
  clean AS (SELECT {_ROUNDED} FROM clean_unrounded)"""

PROJECT_CAST_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed"
DROP_MISSING_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed WHERE {_REQUIRED}"
FILTER_COUNTRY_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed WHERE {_COUNTRY}"
FILTER_GRADE_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed WHERE {_GRADE}"
FILTER_RANGES_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed WHERE {_RANGES}"
FILTER_ASCII_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed WHERE {_ASCII}"
DEDUPE_ROWS_SQL = f"WITH {PARSED_CTE} SELECT DISTINCT * FROM parsed"
ROUND_NUTRIENTS_SQL = f"WITH {PARSED_CTE} SELECT {_ROUNDED} FROM parsed"
CLEAN_PRODUCTS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean"

CLEANING_FUNNEL_SQL = f"""WITH {PARSED_CTE},
  s2 AS (SELECT * FROM parsed WHERE {_REQUIRED}),
  s3 AS (SELECT * FROM s2 WHERE {_COUNTRY}),
  s4 AS (SELECT * FROM s3 WHERE {_GRADE}),
  s5 AS (SELECT * FROM s4 WHERE {_RANGES}),
  s6 AS (SELECT DISTINCT * FROM s5),
  s7 AS (SELECT * FROM s6 WHERE {_ASCII})
SELECT 1 AS position, 'raw' AS stage, (SELECT count(*) FROM food_products) AS rows
UNION ALL SELECT 2, 'required', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'country', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'grade', (SELECT count(*) FROM s4)
UNION ALL SELECT 5, 'ranges', (SELECT count(*) FROM s5)
UNION ALL SELECT 6, 'distinct', (SELECT count(*) FROM s6)
UNION ALL SELECT 7, 'ascii', (SELECT count(*) FROM s7)
UNION ALL SELECT 8, 'codes', (SELECT count(DISTINCT code) FROM s7)"""

CONFLICTING_CODE_VERSIONS_SQL = f"""WITH {CLEAN_CTES}
SELECT code, count(*) AS versions FROM (SELECT DISTINCT * FROM clean)
GROUP BY code HAVING count(*) > 1"""

BRAND_SHARE_SQL = f"""WITH {CLEAN_CTES},
  total AS (SELECT count(DISTINCT code) AS n FROM clean)
SELECT brands, count(DISTINCT code) AS codes,
       CAST(count(DISTINCT code) AS DOUBLE) / (SELECT n FROM total) AS share
FROM clean GROUP BY brands"""

GRADE_NOVA_MATRIX_SQL = f"""WITH {CLEAN_CTES}
SELECT nutriscore_grade, nova_group, count(DISTINCT code) AS codes
FROM clean GROUP BY nutriscore_grade, nova_group"""

REJECTS_BY_REASON_SQL = f"""WITH {PARSED_CTE},
  judged AS (
    SELECT *, CASE WHEN NOT ({_REQUIRED}) THEN 'missing'
                   WHEN NOT {_COUNTRY} THEN 'country'
                   WHEN NOT {_GRADE} THEN 'grade'
                   WHEN NOT {_RANGES} THEN 'range' END AS reason
    FROM parsed),
  passing AS (SELECT {_COLS}, count(*) AS n FROM judged WHERE reason IS NULL GROUP BY ALL),
  counts AS (
    SELECT reason, count(*) AS rows FROM judged WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'duplicate', sum(n - 1) FROM passing
    UNION ALL SELECT 'non_ascii', count(*) FROM passing WHERE NOT {_ASCII})
SELECT reason, CAST(rows AS BIGINT) AS rows FROM counts WHERE rows > 0"""

# The raw export itself, every column as text.
RAW_CATALOGUE_SQL = "SELECT * FROM food_products"

PRODUCT_ALLERGEN_TAGS_SQL = f"""WITH {CLEAN_CTES},
  tags AS (SELECT DISTINCT code, trim(t) AS tag FROM clean, unnest(string_split(allergens, ',')) AS u(t))
SELECT tag, count(*) AS codes FROM tags WHERE tag <> '' GROUP BY tag"""

_ALL_RULES = f"{_REQUIRED} AND {_COUNTRY} AND {_GRADE} AND {_RANGES} AND {_ASCII}"

# Every raw row that passes the cleaning rules (rounded, copies kept), with its
# modification time when that is an integer.
STAMPED_CLEAN_ROWS_SQL = f"""WITH {_parsed_cte(
    ", CASE WHEN regexp_full_match(trim(last_modified_t), '[0-9]+') "
    "THEN TRY_CAST(trim(last_modified_t) AS BIGINT) END AS last_modified_t")}
SELECT {_ROUNDED}, last_modified_t FROM parsed
WHERE {_ALL_RULES} AND last_modified_t IS NOT NULL"""


def _plain_words(text: str) -> str:
    return f"lower(array_to_string(regexp_extract_all({text}, '[\\p{{L}}\\p{{Nd}}]+'), ' '))"


_TAG_WORDS = _plain_words("regexp_replace(t, '^[^:]*:', '')")
UNDECLARED_ALLERGENS_SQL = f"""WITH {_parsed_cte(', ingredients_text')},
  said AS (SELECT code, string_split(coalesce(allergens, ''), ',') AS tags, {_plain_words('ingredients_text')} AS words
    FROM parsed WHERE {_ALL_RULES}),
  listed AS (SELECT code, words, list_transform(tags, lambda t: {_TAG_WORDS}) AS own FROM said),
  known AS (SELECT DISTINCT unnest(own) AS allergen FROM listed)
SELECT DISTINCT code, allergen FROM listed JOIN known
  ON allergen <> '' AND contains(' ' || words || ' ', ' ' || allergen || ' ') AND NOT list_contains(own, allergen)"""
