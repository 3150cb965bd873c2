"""Reference SQL (DuckDB dialect) stating what the review jobs return.

Each constant runs over the raw ``biz_lines``, ``review_lines`` and
``reviewer_lines`` tables and is compared with the Spark job in the tests.
"""

# Rating text that parses: optional sign, digits with optional point, exponent.
_RATING = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _positional(table: str, min_fields: int) -> str:
    return f"""(SELECT line_id, line, f, len(f) AS n_fields, len(f) >= {min_fields} AS ok
FROM (SELECT line_id, line, string_split(regexp_replace(line, '\\^+$', ''), '^') AS f FROM {table}))"""


def _strict(table: str, n: int) -> str:
    return f"""(SELECT line_id, line, f, len(f) AS n_fields, len(f) = {n} AS ok
FROM (SELECT line_id, line, list_filter(string_split(line, '^'), lambda x: x <> '') AS f FROM {table}))"""


def _reviews(dialect: str = "positional") -> str:
    src = _positional("review_lines", 4) if dialect == "positional" else _strict("review_lines", 4)
    return f"""(SELECT line_id, f[1] AS review_id, f[2] AS user_id, f[3] AS business_id,
       CAST(t AS DOUBLE) AS stars
FROM (SELECT *, regexp_replace(f[4], '^\\s+|\\s+$', '', 'g') AS t FROM {src} WHERE ok)
WHERE regexp_full_match(t, {_RATING}))"""


def _business(dialect: str, min_fields: int = 3) -> str:
    src = _positional("biz_lines", min_fields) if dialect == "positional" else _strict("biz_lines", 3)
    return f"""(SELECT line_id, f[1] AS business_id, f[2] AS full_address, f[3] AS categories
FROM {src} WHERE ok)"""


def _users(min_fields: int = 2) -> str:
    return f"""(SELECT line_id, f[1] AS user_id, f[2] AS name, f[3] AS url
FROM {_positional('reviewer_lines', min_fields)} WHERE ok)"""


PARSE_BUSINESS_STRICT_SQL = f"SELECT * FROM {_business('strict')}"

PARSE_BUSINESS_POSITIONAL_SQL = f"SELECT * FROM {_business('positional', 3)}"

LOAD_REVIEWS_SQL = f"SELECT * FROM {_reviews()}"

LOAD_USERS_SQL = f"SELECT * FROM {_users()}"

BUSINESS_RATING_SUMMARY_SQL = f"""
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars, min(stars) AS min_stars,
       max(stars) AS max_stars
FROM {_reviews()} GROUP BY business_id"""

USER_RATING_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS n_reviews, avg(stars) AS avg_stars FROM {_reviews()} GROUP BY user_id"""

BUSINESS_STAR_HISTOGRAM_SQL = f"""
SELECT business_id, stars, count(*) AS n FROM {_reviews()} GROUP BY business_id, stars"""

CATEGORY_RATINGS_SQL = f"""
WITH cats AS (
  SELECT DISTINCT business_id, c AS category FROM (
    SELECT business_id,
           unnest(list_transform(string_split(coalesce(categories, ''), ','),
                                 lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS c
    FROM {_business('positional', 3)}) WHERE c <> ''),
r AS (SELECT business_id, count(*) AS n, sum(stars) AS s FROM {_reviews()} GROUP BY business_id)
SELECT category, count(*) AS n_businesses, CAST(sum(n) AS BIGINT) AS n_reviews, sum(s) / sum(n) AS avg_stars
FROM cats JOIN r USING (business_id) GROUP BY category"""

ZIP_CODE_RATINGS_SQL = f"""
WITH z AS (
  SELECT DISTINCT business_id, regexp_extract(full_address, '[0-9]{{5}}') AS zip
  FROM {_business('positional', 2)} WHERE regexp_extract(full_address, '[0-9]{{5}}') <> ''),
r AS (SELECT business_id, count(*) AS n, sum(stars) AS s FROM {_reviews()} GROUP BY business_id)
SELECT zip, count(*) AS n_businesses, CAST(sum(n) AS BIGINT) AS n_reviews, sum(s) / sum(n) AS avg_stars
FROM z JOIN r USING (business_id) GROUP BY zip"""

PALO_ADDRESS_COUNTS_SQL = f"""
SELECT full_address, count(*) AS n FROM {_business('strict')}
WHERE contains(full_address, 'Palo') GROUP BY full_address"""

NY_BUSINESSES_SQL = f"""
SELECT business_id, full_address FROM {_business('strict')}
WHERE contains(full_address, 'NY') ORDER BY business_id"""

TOP_ZIP_CODES_SQL = f"""
SELECT zip, count(*) AS n FROM (
  SELECT regexp_extract(full_address, '[0-9]{{5}}') AS zip FROM {_business('strict')})
WHERE zip <> '' GROUP BY zip ORDER BY n DESC, zip LIMIT 10"""

BEST_RATED_BUSINESSES_SQL = f"""
SELECT business_id, avg(stars) AS avg_stars FROM {_reviews('strict')}
GROUP BY business_id ORDER BY avg_stars DESC, business_id LIMIT 10"""

WORST_RATED_BUSINESSES_SQL = f"""
SELECT business_id, avg(stars) AS avg_stars FROM {_reviews('strict')}
GROUP BY business_id ORDER BY avg_stars ASC, business_id LIMIT 10"""

TOP_RATED_BUSINESS_DETAILS_SQL = f"""
SELECT b.business_id, b.full_address, b.categories, r.avg_stars
FROM (SELECT business_id, avg(stars) AS avg_stars FROM {_reviews()} GROUP BY business_id) r
JOIN {_business('positional', 3)} b ON r.business_id = b.business_id
ORDER BY avg_stars DESC, b.business_id, b.full_address, b.categories LIMIT 10"""

NAMED_USER_AVERAGE_RATING_SQL = f"""
SELECT u.name, u.user_id, r.avg_stars
FROM {_users()} u
JOIN (SELECT user_id, avg(stars) AS avg_stars FROM {_reviews()} GROUP BY user_id) r
  ON u.user_id = r.user_id
WHERE contains(u.name, 'Matt J.')
ORDER BY avg_stars DESC, u.user_id, u.name"""

STANFORD_REVIEW_RATINGS_SQL = f"""
SELECT r.user_id, r.stars FROM {_reviews()} r
JOIN {_business('positional', 2)} b ON r.business_id = b.business_id
WHERE contains(b.full_address, 'Stanford')"""

TOP_REVIEWERS_SQL = f"""
SELECT u.user_id, u.name, count(*) AS n_reviews
FROM (SELECT f[2] AS user_id FROM {_positional('review_lines', 2)} WHERE ok) r
JOIN {_users()} u ON r.user_id = u.user_id
GROUP BY u.user_id, u.name ORDER BY n_reviews DESC, u.user_id, u.name LIMIT 10"""

TEXAS_REVIEW_COUNTS_SQL = f"""
SELECT b.business_id, count(*) AS n_reviews
FROM (SELECT f[3] AS business_id FROM {_positional('review_lines', 3)} WHERE ok) r
JOIN {_business('positional', 2)} b ON r.business_id = b.business_id
WHERE contains(b.full_address, 'TX') GROUP BY b.business_id"""

BUSINESS_RATING_STREAM_SQL = f"""
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM {_reviews()} GROUP BY business_id"""


def _checks(source: str, classified: str, id_expr: str) -> str:
    return f"""
SELECT '{source}' AS source, 'lines' AS "check", count(*) AS n FROM {classified}
UNION ALL SELECT '{source}', 'rejected', count(*) FILTER (WHERE NOT good) FROM {classified}
UNION ALL SELECT '{source}', 'repeated_id', count(*) FROM (
  SELECT {id_expr} FROM {classified} WHERE good GROUP BY {id_expr} HAVING count(*) > 1)
UNION ALL SELECT '{source}', 'repeated_line', count(*) FROM (
  SELECT line FROM {classified} GROUP BY line HAVING count(*) > 1)"""


_REVIEW_CLASSIFIED = f"""(SELECT *, ok AND coalesce(regexp_full_match(
    regexp_replace(f[4], '^\\s+|\\s+$', '', 'g'), {_RATING}), false) AS good
  FROM {_positional('review_lines', 4)})"""

REVIEW_QUALITY_REPORT_SQL = (
    _checks("review", _REVIEW_CLASSIFIED, "f[1]")
    + " UNION ALL " + _checks("business", f"(SELECT *, ok AS good FROM {_positional('biz_lines', 3)})", "f[1]")
    + " UNION ALL " + _checks("user", f"(SELECT *, ok AS good FROM {_positional('reviewer_lines', 2)})", "f[1]")
    + f"""
UNION ALL SELECT 'review', 'unknown_business', count(*) FROM {_REVIEW_CLASSIFIED} r
  WHERE good AND NOT EXISTS (SELECT 1 FROM {_positional('biz_lines', 2)} b WHERE b.ok AND b.f[1] = r.f[3])
UNION ALL SELECT 'review', 'unknown_user', count(*) FROM {_REVIEW_CLASSIFIED} r
  WHERE good AND NOT EXISTS (SELECT 1 FROM {_positional('reviewer_lines', 2)} u WHERE u.ok AND u.f[1] = r.f[2])""")

DROPPED_REVIEW_LINES_SQL = f"""
SELECT reason, count(*) AS count FROM (
  SELECT CASE WHEN NOT ok THEN 'field_count'
              WHEN NOT coalesce(regexp_full_match(regexp_replace(f[4], '^\\s+|\\s+$', '', 'g'), {_RATING}), false)
              THEN 'bad_rating' END AS reason
  FROM {_strict('review_lines', 4)}) WHERE reason IS NOT NULL GROUP BY reason"""

WIDE_REVIEWS_SQL = f"""
WITH r AS (SELECT * FROM {_reviews()} QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_id DESC) = 1),
b AS (SELECT * FROM {_business('positional', 2)} QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_id DESC) = 1),
u AS (SELECT * FROM {_users()} QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1)
SELECT review_id, r.user_id, r.business_id, stars, full_address, categories,
       nullif(regexp_extract(full_address, '[0-9]{{5}}'), '') AS zip, name
FROM r LEFT JOIN b USING (business_id) LEFT JOIN u USING (user_id)"""

BUSINESS_CATEGORY_COOCCURRENCE_SQL = f"""
WITH c AS (
  SELECT DISTINCT line_id, c FROM (
    SELECT line_id, unnest(list_transform(string_split(coalesce(categories, ''), ','),
                                          lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS c
    FROM {_business('positional', 3)}) WHERE c <> '')
SELECT a.c AS category_a, b.c AS category_b, count(*) AS n_lines
FROM c a JOIN c b ON a.line_id = b.line_id AND a.c < b.c GROUP BY ALL"""
