"""Top-N recommendations for every learner at once.

* Item-based CF: each course a learner rated votes for its own ``k`` nearest
  courses, ``score(u, j) = sum(sim(i, j) * r(u, i)) / k``.
* User-based CF: the ``k`` nearest learners vote with their ratings,
  ``score(u, i) = sum(sim(u, v) * r(v, i)) / k``.
* Cold start: a learner without history is treated as rating every course 5.

The divisor is always ``k``, so scores rank courses but are not predicted
ratings.  Scores are compared after rounding to 9 decimals, ties going to the
lower course id.  By default only positive scores are listed and courses the
learner already rated stay candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec import DEFAULT_NEIGHBOURS, DEFAULT_TOP_N
from learnrec.operators.positions import top_n_per_group
from learnrec.operators.similarity import rounded

SCORE_DECIMALS = 9
# Parts that the ratings of one course are dealt into when they meet its neighbours.
PARTS = 8
#: Ratings in one group of learners, least number of groups, and votes that a task multiplies at once.
GROUP_ROWS, LEAST_GROUPS, VOTES = 500_000, 16, 4_000_000


def rank_scores(
    scores: DataFrame, n: int, group_col: str = "user_id", item_col: str = "course_id", apart: str | None = None
) -> DataFrame:
    """Keep the ``n`` best scores per group: ``(group, item, score, rank)``, after ``apart`` if it is given."""
    model = [apart] if apart else []
    ranked = top_n_per_group(
        scores, [*model, group_col], [rounded("score", SCORE_DECIMALS).desc(), F.col(item_col).asc()], n
    )
    return ranked.select(*model, group_col, item_col, "score", "rank")


def item_cf_scores(
    cells: DataFrame,
    item_neighbours: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    user_col: str = "user_id",
    item_col: str = "course_id",
) -> DataFrame:
    """Scores from rated items' neighbour lists ``(item, neighbour_id, similarity)``.

    An item's short list travels as one row.  A copy of it goes to each part of the
    item's ratings, so an item that most users rated is spread over several tasks.
    """
    vote = F.struct(F.col("neighbour_id").alias("id"), "similarity")
    lists = item_neighbours.groupBy(F.col(item_col).alias("_src")).agg(F.collect_list(vote).alias("_votes"))
    lists = lists.withColumn("_part", F.explode(F.array(*map(F.lit, range(PARTS)))))
    dealt = cells.select(user_col, F.col(item_col).alias("_src"), "rating", F.pmod(F.hash(user_col), F.lit(PARTS)).alias("_part"))
    votes = dealt.join(lists, ["_src", "_part"]).select(user_col, "rating", F.inline("_votes"))
    return votes.groupBy(user_col, F.col("id").alias(item_col)).agg(
        (F.sum(F.col("similarity") * F.col("rating")) / F.lit(float(k))).alias("score")
    )


def user_cf_scores(
    cells: DataFrame,
    user_neighbours: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    user_col: str = "user_id",
    item_col: str = "course_id",
) -> DataFrame:
    """Scores from the neighbour learners ``(user, other_id, similarity)``."""
    peers = user_neighbours.select(
        F.col(user_col).alias("_u"), F.col("other_id").alias("_v"), "similarity"
    )
    peer_cells = cells.select(F.col(user_col).alias("_v"), item_col, "rating")
    return (
        peers.join(peer_cells, "_v")
        .groupBy("_u", item_col)
        .agg((F.sum(F.col("similarity") * F.col("rating")) / F.lit(float(k))).alias("score"))
        .withColumnRenamed("_u", user_col)
    )


def _best_voted(given: pa.Table, votes: pa.Table, k: int, n: int, keep_seen: bool) -> pa.Table:
    """``(u, i, score)``: the ``n`` best positive sums of weighted votes, divided by ``k``, for each ``u``."""
    empty = pa.table({"u": pa.array([], pa.int64()), "i": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    if not len(given) or not len(votes):
        return empty
    votes = votes.sort_by("via")
    lists = votes.column("ids").combine_chunks()
    lengths, via = lists.value_lengths().to_numpy().astype(np.int64), votes.column("via").to_numpy()
    ids, weights = (votes.column(c).combine_chunks().flatten().to_numpy() for c in ("ids", "weights"))
    ends, (distinct, code) = np.cumsum(lengths), np.unique(ids, return_inverse=True)
    user, at, weight = (given.column(c).to_numpy() for c in ("u", "via", "weight"))
    order = np.argsort(user, kind="stable")
    user, at, weight = user[order], at[order], weight[order]
    users, user = np.unique(user, return_inverse=True)
    place = np.minimum(np.searchsorted(distinct, at), len(distinct) - 1)
    seen = np.unique((user * len(distinct) + place)[distinct[place] == at])
    place = np.minimum(np.searchsorted(via, at), len(via) - 1)
    known = via[place] == at
    user, place, weight = user[known], place[known], weight[known]
    found = []
    # Parts end where a user ends.
    part = np.cumsum(lengths[place]) // VOTES
    starts = np.flatnonzero(np.diff(user, prepend=-1))
    for rows in np.split(np.arange(len(user)), starts[np.flatnonzero(np.diff(part[starts])) + 1]):
        counts = lengths[place[rows]]
        vote = np.arange(counts.sum()) + np.repeat(ends[place[rows]] - np.cumsum(counts), counts)
        key, which = np.unique(np.repeat(user[rows], counts) * len(distinct) + code[vote], return_inverse=True)
        score = np.bincount(which, weights=np.repeat(weight[rows], counts) * weights[vote], minlength=len(key)) / k
        good = score > 0
        if not keep_seen:
            good &= ~np.isin(key, seen)
        one, item = np.divmod(key[good], len(distinct))
        score = score[good]
        order = np.lexsort((item, -np.round(score, SCORE_DECIMALS), one))
        order = order[np.arange(len(one)) - np.searchsorted(one, one) < n]
        found.append((users[one[order]], distinct[item[order]], score[order]))
    return pa.table(dict(zip(("u", "i", "score"), map(np.concatenate, zip(*found)))))


def _voted(given: DataFrame, votes: DataFrame, k: int, n: int, keep_seen: bool = True, apart: str | None = None) -> DataFrame:
    """``(u, i, score)``: the ``n`` best ``sum(weight * vote) / k`` of each ``u``, before ranking.

    ``given`` is ``(u, via, weight)`` and ``votes`` is ``(via, i, vote)``.  Users are dealt into
    groups, and each group gets the votes of what its users point at once.  Votes are
    thus multiplied and summed inside a task and are never shuffled for each user.
    """
    model = [apart] if apart else []
    most = given.groupBy(*model).count().agg(F.max("count")).first()[0] or 0
    groups = most // GROUP_ROWS + LEAST_GROUPS
    given = given.withColumn("group", F.pmod(F.xxhash64("u"), F.lit(groups)))
    lists = votes.groupBy(*model, "via").agg(F.collect_list(F.struct("i", "vote")).alias("votes"))
    needed = given.select(*model, "group", "via").distinct().join(lists, [*model, "via"])
    renewed = (F.col(c).alias(c) for c in (*model, "group", "via"))  # not the same columns as in ``given``
    needed = needed.select(*renewed, F.col("votes.i").alias("ids"), F.col("votes.vote").alias("weights"))

    def found(own: pa.Table, theirs: pa.Table) -> pa.Table:
        out = _best_voted(own, theirs, k, n, keep_seen)
        if not apart:
            return out
        value = (own if len(own) else theirs).column(apart)[0]
        return out.append_column(apart, pa.repeat(value, len(out)))

    kind = f", {apart} {given.schema[apart].dataType.simpleString()}" if apart else ""
    keys = [*model, "group"]
    return given.groupBy(*keys).cogroup(needed.groupBy(*keys)).applyInArrow(found, "u long, i long, score double" + kind)


def exclude_seen(
    scores: DataFrame, cells: DataFrame, user_col: str = "user_id", item_col: str = "course_id"
) -> DataFrame:
    """Drop scores of items the user already has a cell for."""
    return scores.join(cells.select(user_col, item_col), [user_col, item_col], "left_anti")


def pad_with_zero_scores(
    scores: DataFrame,
    cells: DataFrame,
    n: int,
    user_col: str = "user_id",
    item_col: str = "course_id",
) -> DataFrame:
    """Add every trained item at score 0 where the user has no score for it.

    Only the ``n`` lowest item ids can win a zero-score slot, so those ``n``
    ids (a bounded list) are added to every user with cells.
    """
    lowest = [
        row[item_col]
        for row in cells.select(item_col).distinct().orderBy(item_col).limit(n).collect()
    ]
    if not lowest:
        return scores
    users = cells.select(user_col).distinct()
    zeros = users.select(
        user_col,
        F.explode(F.array(*[F.lit(i).cast("long") for i in lowest])).alias(item_col),
        F.lit(0.0).alias("score"),
    )
    return scores.unionByName(zeros).groupBy(user_col, item_col).agg(F.max("score").alias("score"))


def item_cf_recs(
    cells: DataFrame,
    item_neighbours: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    n: int = DEFAULT_TOP_N,
    keep_seen: bool = True,
    pad: bool = False,
    user_col: str = "user_id",
    item_col: str = "course_id",
    apart: str | None = None,
) -> DataFrame:
    """Item-based top-``n`` lists: ``(user, item, score, rank)``.

    With ``apart``, each value of that column of both tables is a model of its own.
    """
    if pad and not keep_seen:
        raise ValueError("padding applies to lists that keep seen items")
    model = [apart] if apart else []
    given = cells.select(*model, F.col(user_col).alias("u"), F.col(item_col).alias("via"), F.col("rating").alias("weight"))
    votes = item_neighbours.select(*model, F.col(item_col).alias("via"), F.col("neighbour_id").alias("i"), F.col("similarity").alias("vote"))
    scores = _voted(given, votes, k, n, keep_seen, apart).select(*model, F.col("u").alias(user_col), F.col("i").alias(item_col), "score")
    if pad:
        scores = pad_with_zero_scores(scores, cells, n, user_col, item_col)
    return rank_scores(scores, n, user_col, item_col, apart)


def user_cf_recs(
    cells: DataFrame,
    user_neighbours: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    n: int = DEFAULT_TOP_N,
    keep_seen: bool = True,
    pad: bool = False,
    user_col: str = "user_id",
    item_col: str = "course_id",
) -> DataFrame:
    """User-based top-``n`` lists: ``(user, item, score, rank)``."""
    scores = user_cf_scores(cells, user_neighbours, k, user_col, item_col)
    if not keep_seen:
        if pad:
            raise ValueError("padding applies to lists that keep seen items")
        scores = exclude_seen(scores, cells, user_col, item_col)
    if pad:
        scores = pad_with_zero_scores(scores, cells, n, user_col, item_col)
    else:
        scores = scores.where(F.col("score") > 0)
    return rank_scores(scores, n, user_col, item_col)


def cold_start_recs(
    cells: DataFrame,
    item_neighbours: DataFrame,
    cold_users: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    n: int = DEFAULT_TOP_N,
    level: float = 5.0,
    user_col: str = "user_id",
    item_col: str = "course_id",
) -> DataFrame:
    """Lists for users without history, as if they rated every trained item ``level``.

    Every such user gets the same list, so it is computed once (at most ``n``
    rows reach the Spark driver) and attached to each cold user.
    """
    trained = cells.select(item_col).distinct().withColumn("rating", F.lit(float(level)))
    profile = trained.withColumn(user_col, F.lit(0).cast("long"))
    shared = rank_scores(
        item_cf_scores(profile, item_neighbours, k, user_col, item_col).where(F.col("score") > 0),
        n,
        user_col,
        item_col,
    ).collect()
    entries = [
        F.struct(
            F.lit(r[item_col]).cast("long").alias(item_col),
            F.lit(float(r["score"])).alias("score"),
            F.lit(int(r["rank"])).alias("rank"),
        )
        for r in shared
    ]
    if not entries:
        schema = f"{user_col} bigint, {item_col} bigint, score double, rank int"
        return cold_users.sparkSession.createDataFrame([], schema)
    return cold_users.select(user_col, F.explode(F.array(*entries)).alias("_r")).select(
        user_col, f"_r.{item_col}", "_r.score", "_r.rank"
    )
