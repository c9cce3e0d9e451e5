"""Expected-result SQL (DuckDB dialect) for the recommendation jobs.

Each constant states, as plain SQL over the tables registered as views under
their own names, what the matching job in ``recommendations`` returns.  The
test suite runs both and compares the results.  The SQL computes the same
definitions the slow, obvious way: full windows, self-joins and cross joins.
"""

TRAINING_CELLS = """
numbered AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY rated_at NULLS LAST, course_id, rating, logged_at) AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM learner_ratings),
labelled AS (
  SELECT user_id, course_id, rating, rated_at, logged_at,
         CASE WHEN pos <= round_even(n * (2.0::DOUBLE / 3), 0) THEN 'train' ELSE 'test' END AS split
  FROM numbered),
train AS (SELECT * FROM labelled WHERE split = 'train'),
test AS (SELECT * FROM labelled WHERE split = 'test'),
cells AS (SELECT user_id, course_id, avg(rating) AS r FROM train GROUP BY 1, 2)
"""

COURSE_SIMILARITY = """
course_norms AS (SELECT course_id, sqrt(sum(r * r)) AS nrm FROM cells GROUP BY 1),
course_sims AS (
  SELECT a.course_id AS i, b.course_id AS j, sum(a.r * b.r) / (na.nrm * nb.nrm) AS sim
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.course_id <> b.course_id
  JOIN course_norms na ON na.course_id = a.course_id
  JOIN course_norms nb ON nb.course_id = b.course_id
  GROUP BY a.course_id, b.course_id, na.nrm, nb.nrm),
course_nbrs AS (
  SELECT * FROM (
    SELECT i, j, sim,
           row_number() OVER (PARTITION BY i ORDER BY round(sim, 9) DESC, j) AS rk
    FROM course_sims WHERE sim > 0) WHERE rk <= 20)
"""

LEARNER_SIMILARITY = """
user_norms AS (SELECT user_id, sqrt(sum(r * r)) AS nrm FROM cells GROUP BY 1),
user_sims AS (
  SELECT a.user_id AS u, b.user_id AS v, sum(a.r * b.r) / (na.nrm * nb.nrm) AS sim
  FROM cells a JOIN cells b ON a.course_id = b.course_id AND a.user_id <> b.user_id
  JOIN user_norms na ON na.user_id = a.user_id
  JOIN user_norms nb ON nb.user_id = b.user_id
  GROUP BY a.user_id, b.user_id, na.nrm, nb.nrm),
user_nbrs AS (
  SELECT * FROM (
    SELECT u, v, sim,
           row_number() OVER (PARTITION BY u ORDER BY round(sim, 9) DESC, v) AS rk
    FROM user_sims WHERE sim > 0) WHERE rk <= 20)
"""

ITEM_SCORES = """
item_scores AS (
  SELECT c.user_id, n.j AS course_id, sum(n.sim * c.r) / 20 AS score
  FROM cells c JOIN course_nbrs n ON n.i = c.course_id GROUP BY 1, 2),
item_lists AS (
  SELECT user_id, course_id, score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, course_id) AS rank
    FROM item_scores WHERE score > 0) WHERE rank <= 10)
"""

USER_SCORES = """
user_scores AS (
  SELECT n.u AS user_id, c.course_id, sum(n.sim * c.r) / 20 AS score
  FROM user_nbrs n JOIN cells c ON c.user_id = n.v GROUP BY 1, 2),
user_lists AS (
  SELECT user_id, course_id, score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, course_id) AS rank
    FROM user_scores WHERE score > 0) WHERE rank <= 10)
"""

SPLIT_ORDERED = "WITH " + TRAINING_CELLS + " SELECT * FROM labelled"

RATING_MATRIX = """
SELECT user_id, course_id, avg(rating) AS rating FROM learner_ratings GROUP BY 1, 2
"""

MATRIX_TRANSPOSE = """
SELECT course_id AS row_id, user_id AS col_id, avg(rating) AS rating FROM learner_ratings GROUP BY 1, 2
"""

USER_PROFILE = "WITH " + TRAINING_CELLS + """
SELECT user_id, course_id, r AS rating FROM cells
WHERE user_id IN (SELECT user_id FROM learner_names)
"""

ITEM_RATING_STATS = "WITH " + TRAINING_CELLS + """
SELECT course_id, avg(r) AS average_rating, count(*) AS num_ratings FROM cells GROUP BY 1
"""

COSINE_ALL_PAIRS = "WITH " + TRAINING_CELLS + "," + COURSE_SIMILARITY + """
SELECT i AS course_id, j AS other_id, sim AS similarity FROM course_sims
"""

USER_COSINE_ALL_PAIRS = "WITH " + TRAINING_CELLS + "," + LEARNER_SIMILARITY + """
SELECT u AS user_id, v AS other_id, sim AS similarity FROM user_sims
"""

COSINE_QUERY = "WITH " + TRAINING_CELLS + """
SELECT user_id,
       sum(5 * r) / (sqrt(sum(r * r)) * sqrt(25 * (SELECT count(DISTINCT course_id) FROM cells))) AS similarity
FROM cells GROUP BY user_id
"""

TOP_K_NEIGHBOURS = "WITH " + TRAINING_CELLS + "," + COURSE_SIMILARITY + """
SELECT i AS course_id, j AS neighbour_id, sim AS similarity, CAST(rk AS INTEGER) AS rank FROM course_nbrs
"""

ITEM_CF_RECS = "WITH " + TRAINING_CELLS + "," + COURSE_SIMILARITY + "," + ITEM_SCORES + """
SELECT * FROM item_lists
"""

USER_CF_RECS = "WITH " + TRAINING_CELLS + "," + LEARNER_SIMILARITY + "," + USER_SCORES + """
SELECT * FROM user_lists
"""

TOP_N_RECS = "WITH " + TRAINING_CELLS + "," + COURSE_SIMILARITY + "," + ITEM_SCORES + """,
candidates AS (
  SELECT u.user_id, c.course_id, coalesce(s.score, 0.0) AS score
  FROM (SELECT DISTINCT user_id FROM cells) u
  CROSS JOIN (SELECT DISTINCT course_id FROM cells) c
  LEFT JOIN item_scores s ON s.user_id = u.user_id AND s.course_id = c.course_id)
SELECT user_id, course_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, course_id) AS rank
  FROM candidates) WHERE rank <= 10
"""

RECS_EXCLUDE_SEEN = "WITH " + TRAINING_CELLS + "," + COURSE_SIMILARITY + "," + ITEM_SCORES + """
SELECT user_id, course_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.user_id ORDER BY round(s.score, 9) DESC, s.course_id) AS rank
  FROM item_scores s
  WHERE s.score > 0
    AND NOT EXISTS (SELECT 1 FROM cells c WHERE c.user_id = s.user_id AND c.course_id = s.course_id))
WHERE rank <= 10
"""

COLD_START_RECS = "WITH " + TRAINING_CELLS + "," + COURSE_SIMILARITY + """,
shared AS (
  SELECT n.j AS course_id, sum(n.sim * 5) / 20 AS score
  FROM (SELECT DISTINCT course_id FROM cells) c JOIN course_nbrs n ON n.i = c.course_id GROUP BY 1),
shared_top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, course_id) AS rank
    FROM shared WHERE score > 0) WHERE rank <= 10),
cold AS (
  SELECT user_id FROM learner_names WHERE user_id NOT IN (SELECT user_id FROM train))
SELECT cold.user_id, t.course_id, t.score, CAST(t.rank AS INTEGER) AS rank FROM cold CROSS JOIN shared_top t
"""

SIMILAR_COURSES = "WITH " + TRAINING_CELLS + "," + COURSE_SIMILARITY + """
SELECT n.i AS course_id, CAST(n.rk AS INTEGER) AS rank, n.j AS neighbour_id, n.sim AS similarity,
       m.name, m.institution
FROM course_nbrs n JOIN course_meta m ON m.course_id = n.j
WHERE n.i IN (SELECT course_id FROM course_meta)
"""

SIMILAR_LEARNERS = "WITH " + TRAINING_CELLS + "," + LEARNER_SIMILARITY + """
SELECT n.u AS user_id, CAST(n.rk AS INTEGER) AS rank, n.v AS other_id, n.sim AS similarity, l.reviewer
FROM user_nbrs n LEFT JOIN learner_names l ON l.user_id = n.v
WHERE n.u IN (SELECT user_id FROM learner_names)
"""

EVAL_TEMPLATE = """,
relevant AS (SELECT DISTINCT user_id, course_id FROM test),
test_users AS (SELECT user_id, count(*) AS n_test FROM relevant GROUP BY 1),
listed AS (SELECT DISTINCT user_id, course_id FROM {lists}),
per_user AS (
  SELECT t.user_id,
         (SELECT count(*) FROM listed l WHERE l.user_id = t.user_id) AS n_recommended,
         t.n_test,
         (SELECT count(*) FROM listed l JOIN relevant r
            ON r.user_id = l.user_id AND r.course_id = l.course_id WHERE l.user_id = t.user_id) AS n_hits
  FROM test_users t),
totals AS (
  SELECT sum(n_hits) AS hits, sum(n_recommended) AS rec, sum(n_test) AS rel,
         (SELECT count(DISTINCT course_id) FROM listed WHERE user_id IN (SELECT user_id FROM test_users)) AS n_rc,
         (SELECT count(DISTINCT course_id) FROM train) AS n_tc
  FROM per_user),
ratios AS (
  SELECT CASE WHEN rec > 0 THEN hits / rec ELSE 0 END AS precision,
         CASE WHEN rel > 0 THEN hits / rel ELSE 0 END AS recall,
         CASE WHEN n_tc > 0 THEN n_rc / n_tc ELSE 0 END AS coverage,
         n_rc, n_tc
  FROM totals)
"""

EVAL_RATIOS = """
SELECT precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       coverage
FROM ratios
"""

_ITEM_EVAL = "WITH " + TRAINING_CELLS + "," + COURSE_SIMILARITY + "," + ITEM_SCORES

EVAL_USER_HITS = _ITEM_EVAL + EVAL_TEMPLATE.format(lists="item_lists") + """
SELECT user_id, n_recommended, n_test, n_hits FROM per_user
"""

EVAL_PRECISION_RECALL_F1 = _ITEM_EVAL + EVAL_TEMPLATE.format(lists="item_lists") + """
SELECT precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM ratios
"""

EVAL_COVERAGE = _ITEM_EVAL + EVAL_TEMPLATE.format(lists="item_lists") + """
SELECT n_rc AS n_recommended_courses, n_tc AS n_training_courses, coverage FROM ratios
"""

OFFLINE_EVALUATION = _ITEM_EVAL + """,
top5 AS (SELECT * FROM item_lists WHERE rank <= 5)
""" + EVAL_TEMPLATE.format(lists="top5") + EVAL_RATIOS

USER_CF_EVALUATION = (
    "WITH " + TRAINING_CELLS + "," + LEARNER_SIMILARITY + "," + USER_SCORES
    + EVAL_TEMPLATE.format(lists="user_lists") + EVAL_RATIOS
)

EXCLUDE_SEEN_EVALUATION = _ITEM_EVAL + """,
unseen AS (
  SELECT user_id, course_id FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.user_id ORDER BY round(s.score, 9) DESC, s.course_id) AS rank
    FROM item_scores s
    WHERE s.score > 0
      AND NOT EXISTS (SELECT 1 FROM cells c WHERE c.user_id = s.user_id AND c.course_id = s.course_id))
  WHERE rank <= 10)
""" + EVAL_TEMPLATE.format(lists="unseen") + EVAL_RATIOS

RECS_FOR_LEARNERS = "SELECT * FROM (" + ITEM_CF_RECS + ") WHERE user_id IN (SELECT user_id FROM learner_requests)"

UNSERVED_REQUESTS = "WITH " + TRAINING_CELLS + """
SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM learner_names) AS is_known
FROM learner_requests WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM cells)
"""
