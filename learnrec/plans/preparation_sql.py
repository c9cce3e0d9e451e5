"""Expected-result SQL (DuckDB dialect) for the preparation and profiling jobs.

Each constant states what the matching job in ``preparation`` returns, over
the raw tables registered as views under their own names.
"""

# Unicode white space: \s covers tab, newline, form feed, carriage return and
# space; the rest of the White_Space property is vertical tab, NEL and the
# separator categories.
_SPACE = r"[\s\x{0B}\x{85}\p{Z}]"

CLEAN_NAME = f"regexp_replace(replace(reviewers, 'By', ''), '^{_SPACE}+|{_SPACE}+$', '', 'g')"

REVIEW_DATE = r"""
CASE
  WHEN regexp_matches(date_reviews, '^[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}$')
    THEN try(make_date(
      CAST(regexp_extract(date_reviews, '([0-9]{4})$', 1) AS INTEGER),
      list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                    substr(date_reviews, 1, 3)),
      CAST(regexp_extract(date_reviews, ' ([0-9]{1,2}),', 1) AS INTEGER)))::TIMESTAMP
  WHEN regexp_matches(date_reviews, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    THEN try(make_date(
      CAST(substr(date_reviews, 1, 4) AS INTEGER),
      CAST(substr(date_reviews, 6, 2) AS INTEGER),
      CAST(substr(date_reviews, 9, 2) AS INTEGER)))::TIMESTAMP
END
"""

ACTIVE = f"""
kv AS (
  SELECT reviews, {CLEAN_NAME} AS reviewer, date_reviews, rating, course_id
  FROM course_reviews
  WHERE reviewers IS NOT NULL AND course_id IS NOT NULL AND length(coalesce(reviews, '')) >= 18),
ratio AS (
  SELECT reviewer, count(*) AS n_reviews, count(DISTINCT course_id) AS n_courses,
         count(*)::DOUBLE / count(DISTINCT course_id) AS activity_ratio
  FROM kv GROUP BY 1),
act AS (
  SELECT * FROM kv WHERE reviewer IN (SELECT reviewer FROM ratio WHERE activity_ratio >= pow(2, 1.55))),
ucodes AS (
  SELECT reviewer, row_number() OVER (ORDER BY reviewer) - 1 AS user_id
  FROM (SELECT DISTINCT reviewer FROM act)),
ccodes AS (
  SELECT course_id AS course_key, row_number() OVER (ORDER BY course_id) - 1 AS course_code
  FROM (SELECT DISTINCT course_id FROM act))
"""

REVIEW_LENGTH_FILTER = """
SELECT * FROM course_reviews WHERE length(coalesce(reviews, '')) >= 18
"""

REVIEWER_NAME_CLEAN = f"SELECT reviewers, {CLEAN_NAME} AS reviewer FROM course_reviews"

REVIEW_DATE_PARSE = f"SELECT date_reviews, {REVIEW_DATE} AS reviewed_at FROM course_reviews"

USER_ACTIVITY_RATIO = "WITH " + ACTIVE + " SELECT * FROM ratio"

ACTIVE_USER_FILTER = "WITH " + ACTIVE + " SELECT * FROM act"

DENSE_ID_ENCODE = "WITH " + ACTIVE + """
SELECT a.reviewer, a.course_id AS course_key, u.user_id, c.course_code AS course_id
FROM act a JOIN ucodes u USING (reviewer) JOIN ccodes c ON c.course_key = a.course_id
"""

ID_DICTIONARIES = "WITH " + ACTIVE + """
SELECT 'user' AS kind, user_id AS code, reviewer AS key FROM ucodes
UNION ALL
SELECT 'course' AS kind, course_code AS code, course_key AS key FROM ccodes
"""

CATALOG_ALIGN = "WITH " + ACTIVE + """
SELECT c.course_code AS course_id, l.name, l.institution, l.course_url, l.course_idname
FROM course_listing l JOIN ccodes c ON c.course_key = l.course_idname
"""

RATINGS_PROJECT = "WITH " + ACTIVE + f""",
dated AS (SELECT *, {REVIEW_DATE} AS reviewed_at FROM act)
SELECT u.user_id, c.course_code AS course_id, d.rating, d.reviewed_at
FROM dated d JOIN ucodes u USING (reviewer) JOIN ccodes c ON c.course_key = d.course_id
"""

PREPARE_DATASET = RATINGS_PROJECT

CHRONOLOGICAL_SORT = f"""
WITH dated AS (SELECT *, {REVIEW_DATE} AS reviewed_at FROM course_reviews)
SELECT row_number() OVER (
         ORDER BY reviewed_at ASC NULLS LAST, reviewers ASC NULLS FIRST, course_id ASC NULLS FIRST,
                  rating ASC NULLS FIRST, reviews ASC NULLS FIRST, date_reviews ASC NULLS FIRST) AS pos,
       reviews, reviewers, date_reviews, rating, course_id, reviewed_at
FROM dated
"""

DATASET_COUNTS = "WITH " + ACTIVE + """,
numbered AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY rated_at NULLS LAST, course_id, rating, logged_at) AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM learner_ratings),
labelled AS (
  SELECT CASE WHEN pos <= round_even(n * (2.0::DOUBLE / 3), 0) THEN 'train' ELSE 'test' END AS split
  FROM numbered)
SELECT 'raw_reviews' AS stage, (SELECT count(*) FROM course_reviews) AS n_rows
UNION ALL SELECT 'valid_reviews', (SELECT count(*) FROM kv)
UNION ALL SELECT 'active_reviews', (SELECT count(*) FROM act)
UNION ALL SELECT 'ratings', (SELECT count(*) FROM learner_ratings)
UNION ALL SELECT 'train', (SELECT count(*) FROM labelled WHERE split = 'train')
UNION ALL SELECT 'test', (SELECT count(*) FROM labelled WHERE split = 'test')
"""

_HISTOGRAM = """
stats AS (SELECT min(v) AS lo, max(v) AS hi, count(v) AS total FROM vals),
bins AS (SELECT range::INTEGER AS bin FROM range({bins})),
edges AS (
  SELECT bin, lo + (hi - lo) * bin / {bins} AS e_lo, lo + (hi - lo) * (bin + 1) / {bins} AS e_hi,
         (hi - lo) / {bins} AS width, total
  FROM bins, stats),
assigned AS (
  SELECT CASE WHEN s.hi = s.lo THEN 0
              ELSE (SELECT max(e.bin) FROM edges e WHERE e.e_lo <= v.v) END AS bin
  FROM vals v, stats s WHERE v.v IS NOT NULL)
SELECT e.bin, e.e_lo AS lo, e.e_hi AS hi, count(a.bin) AS n,
       CASE WHEN e.width > 0 THEN count(a.bin) / (e.total * e.width) END AS density
FROM edges e LEFT JOIN assigned a ON a.bin = e.bin
GROUP BY e.bin, e.e_lo, e.e_hi, e.width, e.total
"""

REVIEW_LENGTH_HISTOGRAM = (
    "WITH vals AS (SELECT log10(length(coalesce(reviews, '')) + 0.0001) AS v FROM course_reviews),"
    + _HISTOGRAM.format(bins=150)
)

USER_ACTIVITY_HISTOGRAM = (
    "WITH " + ACTIVE + ", vals AS (SELECT log2(activity_ratio) AS v FROM ratio),"
    + _HISTOGRAM.format(bins=50)
)
