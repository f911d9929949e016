"""Reference SQL (DuckDB dialect) for the user-profile and eligibility queries.

Tables are registered as views under their own names; the clean catalogue is
the ``clean`` CTE of the catalogue SQL.
"""

from pantry.operators.catalogue_sql import CLEAN_CTES

# Every dimension row of users, as stored.
USERS_SQL = (
    "SELECT id, name, age, gender, weight, height, diet_id, allergy_id, country_code FROM users"
)

USER_DIET_SQL = """SELECT u.id AS user_id, u.diet_id, CAST(r.calories_max AS FLOAT) AS calories_max
FROM users u LEFT JOIN regimes r ON r.regime_id = u.diet_id"""

USER_ALLERGY_SQL = """SELECT u.id AS user_id, u.allergy_id, a.name AS allergy_name,
       a.id IS NOT NULL AS found
FROM users u LEFT JOIN allergies a ON a.id = u.allergy_id"""

# Each user's diet cap and allergy name, as a database would answer it.
USER_CAPS_SQL = """SELECT u.id AS user_id, CAST(r.calories_max AS FLOAT) AS calories_max,
       a.name AS allergy_name
FROM users u LEFT JOIN regimes r ON r.regime_id = u.diet_id
LEFT JOIN allergies a ON a.id = u.allergy_id"""

ALLERGEN_TERM_SQL = "SELECT id, lower(name) AS term FROM allergies"

PROFILES_CTE = """profiles AS (
  SELECT u.id AS user_id, CAST(r.calories_max AS FLOAT) AS calories_max,
         lower(a.name) AS allergen_term,
         CASE WHEN r.calories_max IS NULL THEN 'no_diet'
              WHEN u.allergy_id IS NOT NULL AND a.id IS NULL THEN 'unknown_allergy'
              ELSE 'ok' END AS status
  FROM users u LEFT JOIN regimes r ON r.regime_id = u.diet_id
  LEFT JOIN allergies a ON a.id = u.allergy_id)"""

USER_PROFILES_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"

DISTINCT_PROFILES_CTE = f"""{PROFILES_CTE},
  distinct_profiles AS (
    SELECT calories_max, allergen_term, count(*) AS users, min(user_id) AS first_user
    FROM profiles WHERE status = 'ok' GROUP BY calories_max, allergen_term)"""

DISTINCT_PROFILES_SQL = f"WITH {DISTINCT_PROFILES_CTE} SELECT * FROM distinct_profiles"

ELIGIBLE_CTE = f"""{CLEAN_CTES}, {DISTINCT_PROFILES_CTE},
  eligible AS (
    SELECT DISTINCT p.calories_max, p.allergen_term, c.code
    FROM distinct_profiles p JOIN clean c
      ON c.energy_kcal_100g <= p.calories_max
     AND (p.allergen_term IS NULL
          OR (c.allergens IS NOT NULL AND NOT contains(c.allergens, p.allergen_term))))"""

ELIGIBLE_PRODUCTS_SQL = f"WITH {ELIGIBLE_CTE} SELECT * FROM eligible"

PROFILE_POOL_SIZES_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT p.calories_max, p.allergen_term, p.users,
       count(e.code) AS eligible_codes, CAST(floor(count(e.code) / 35) AS BIGINT) AS max_menus
FROM distinct_profiles p LEFT JOIN eligible e
  ON e.calories_max = p.calories_max AND e.allergen_term IS NOT DISTINCT FROM p.allergen_term
GROUP BY p.calories_max, p.allergen_term, p.users"""

FILTER_CALORIE_CAP_SQL = f"""WITH {CLEAN_CTES}
SELECT DISTINCT r.regime_id, c.code
FROM regimes r JOIN clean c ON c.energy_kcal_100g <= r.calories_max"""

EXCLUDE_ALLERGEN_SQL = f"""WITH {CLEAN_CTES}
SELECT DISTINCT a.id AS allergy_id, c.code
FROM allergies a JOIN clean c
  ON c.allergens IS NOT NULL AND NOT contains(c.allergens, lower(a.name))"""

ALLERGEN_TERM_COVERAGE_SQL = f"""WITH {CLEAN_CTES},
  terms AS (SELECT id, lower(name) AS term FROM allergies)
SELECT t.id AS allergy_id, t.term,
  (SELECT count(DISTINCT code) FROM clean c WHERE contains(c.allergens, t.term)) AS matching_codes,
  (SELECT count(DISTINCT code) FROM clean c WHERE c.allergens IS NULL) AS null_codes,
  (SELECT count(DISTINCT code) FROM clean c
    WHERE c.allergens IS NOT NULL AND NOT contains(c.allergens, t.term)) AS eligible_codes
FROM terms t"""
