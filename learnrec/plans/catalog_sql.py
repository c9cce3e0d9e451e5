"""Expected-result SQL (DuckDB dialect) for the catalog jobs in ``catalog``."""

from learnrec.plans.recommendations_sql import COURSE_SIMILARITY, ITEM_SCORES, TRAINING_CELLS

ITEM_SEARCH = """
SELECT * FROM course_meta WHERE regexp_matches(name, 'data', 'i')
"""

ITEM_SEARCH_LITERAL = """
SELECT * FROM course_meta WHERE contains(lower(name), lower('Data'))
"""

SEARCH_WITH_STATS = "WITH " + TRAINING_CELLS + """,
stats AS (SELECT course_id, avg(r) AS average_rating, count(*) AS num_ratings FROM cells GROUP BY 1)
SELECT m.*, s.average_rating, coalesce(s.num_ratings, 0) AS num_ratings
FROM course_meta m LEFT JOIN stats s USING (course_id)
WHERE regexp_matches(m.name, 'data', 'i')
"""

USER_LOOKUP = """
SELECT * FROM learner_names WHERE user_id IN (SELECT user_id FROM learner_ratings)
"""

ITEM_LOOKUP = """
SELECT course_id, name, institution, course_url FROM course_meta
WHERE course_id IN (SELECT course_id FROM learner_ratings)
"""

RECS_ENRICH = "WITH " + TRAINING_CELLS + "," + COURSE_SIMILARITY + "," + ITEM_SCORES + """,
stats AS (SELECT course_id, avg(r) AS average_rating, count(*) AS num_ratings FROM cells GROUP BY 1)
SELECT l.user_id, l.course_id, l.score, l.rank, m.name, m.institution, m.course_url,
       s.average_rating, coalesce(s.num_ratings, 0) AS num_ratings
FROM item_lists l JOIN course_meta m USING (course_id) LEFT JOIN stats s USING (course_id)
"""

PERSONALIZED_RECS_BATCH = "WITH " + TRAINING_CELLS + "," + COURSE_SIMILARITY + "," + ITEM_SCORES + """,
stats AS (SELECT course_id, avg(r) AS average_rating, count(*) AS num_ratings FROM cells GROUP BY 1)
SELECT l.user_id, l.course_id, l.score, l.rank, m.name, m.institution, m.course_url,
       s.average_rating, coalesce(s.num_ratings, 0) AS num_ratings
FROM item_lists l JOIN course_meta m USING (course_id) LEFT JOIN stats s USING (course_id)
WHERE l.user_id IN (SELECT user_id FROM learner_names)
"""

USER_HISTORY_TOP = "WITH " + TRAINING_CELLS + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, course_id, r AS user_rating, name, institution, course_url
FROM (
  SELECT c.user_id, c.course_id, c.r, m.name, m.institution, m.course_url,
         row_number() OVER (PARTITION BY c.user_id ORDER BY c.r DESC, c.course_id) AS rank
  FROM cells c JOIN course_meta m USING (course_id)
  WHERE c.user_id IN (SELECT user_id FROM learner_names))
WHERE rank <= 10
"""

ITEM_PAGE = """
SELECT CAST((row_number() OVER w - 1) // 9 + 1 AS INTEGER) AS page,
       CAST((row_number() OVER w - 1) % 9 + 1 AS INTEGER) AS slot,
       CAST(ceil((SELECT count(*) FROM course_meta) / 9.0) AS INTEGER) AS total_pages,
       *
FROM course_meta WINDOW w AS (ORDER BY course_id)
"""

USER_PAGE = """
SELECT CAST((row_number() OVER w - 1) // 9 + 1 AS INTEGER) AS page,
       CAST((row_number() OVER w - 1) % 9 + 1 AS INTEGER) AS slot,
       CAST(ceil((SELECT count(*) FROM learner_names) / 9.0) AS INTEGER) AS total_pages,
       *
FROM learner_names WINDOW w AS (ORDER BY user_id)
"""
