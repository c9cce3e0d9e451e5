"""learnrec: course-rating analytics and recommendations on Spark DataFrames.

The package turns scraped course reviews into clean, id-encoded rating logs,
splits rating logs into training and test halves, recommends courses to every
learner at once (item-based and user-based collaborative filtering, and
Canopy-seeded k-means clustering), scores recommendations offline, and answers
catalog queries (search, lookup, history, paging).  Every operator is a pure
``DataFrame -> DataFrame`` function; the ``plans`` modules bind them to the
Parquet tables of a data folder.
"""

DEFAULT_NEIGHBOURS = 20
DEFAULT_TOP_N = 10
DEFAULT_TRAIN_FRACTION = 2.0 / 3.0
DEFAULT_SEED = 42
