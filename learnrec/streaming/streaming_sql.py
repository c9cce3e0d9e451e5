"""Expected-result SQL (DuckDB dialect) for the streaming jobs' final results."""

from learnrec.plans.preparation_sql import CLEAN_NAME, REVIEW_DATE
from learnrec.plans.recommendations_sql import ITEM_CF_RECS

RATINGS_STREAM_APPEND = "SELECT * FROM learner_ratings"

RATING_MATRIX_STREAM_UPSERT = """
SELECT user_id, course_id, avg(rating) AS rating, count(*) AS n_rows FROM learner_ratings GROUP BY 1, 2
"""

ITEM_STATS_STREAM = """
WITH cells AS (SELECT user_id, course_id, avg(rating) AS r, count(*) AS n FROM learner_ratings GROUP BY 1, 2)
SELECT course_id, sum(n) AS n_rows, count(*) AS n_raters, avg(r) AS average_rating FROM cells GROUP BY 1
"""

REVIEW_CLEAN_STREAM = f"""
SELECT reviews, {CLEAN_NAME} AS reviewer, course_id, rating, {REVIEW_DATE} AS reviewed_at
FROM course_reviews
WHERE reviewers IS NOT NULL AND course_id IS NOT NULL AND length(coalesce(reviews, '')) >= 18
"""

DAILY_COURSE_RATINGS_LATE = """
SELECT course_id, CAST(rated_at AS DATE) AS day, count(*) AS n_rows, avg(rating) AS mean_rating
FROM learner_ratings
WHERE rated_at IS NOT NULL AND logged_at <= rated_at + INTERVAL 48 HOUR
GROUP BY 1, 2
"""

RECS_INCREMENTAL_REFRESH = ITEM_CF_RECS

REVIEW_QUARANTINE = """
SELECT *, CASE WHEN reviewers IS NULL OR course_id IS NULL THEN 'null key' ELSE 'short text' END AS reason
FROM course_reviews
WHERE reviewers IS NULL OR course_id IS NULL OR length(coalesce(reviews, '')) < 18
"""
