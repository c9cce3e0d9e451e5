"""Cosine similarity between the rows of a sparse matrix.

``cells`` is a long-form matrix ``(entity, feature, value)``: learners x
courses for user-based models, courses x learners for item-based ones.  The
cosine of two entities is the dot product of their unit vectors, where norms
cover every cell of the entity, not only the shared ones.  Pairs that share no
feature have similarity 0 and produce no row, which is exact for non-negative
ratings.

The pair join runs over the shared feature.  A feature with many entities (a
course rated by a large share of all learners) would put all of its pairs into
one task, so every feature is cut into blocks of at most ``block_size``
entities and each pair of blocks is joined in its own task.  Every unordered
pair is produced once and mirrored afterwards.

``top_k_neighbours`` finds the neighbours of courses: a learner's courses travel as one row,
and pairs exist only inside a task.  Learners would make far too many pairs, since most learners share a popular course with a large part of all others.
``nearest_profiles`` therefore rules pairs out before it compares them:

* Learners whose vectors point the same way form one profile and are compared once.
* Courses are looked at from the rarest to the most popular.  At the first course that
  two profiles share, their similarity is at most the product of the lengths of what
  is left of their vectors from that course on.  For a popular course, little is left.
* Profiles that lie mostly on one course are good partners of everyone who rated it.
  They give each profile a similarity that its neighbours must reach, and only pairs
  whose bound reaches it are compared.
* Pairs that share nothing but popular courses are too many to meet course by course.
  The few weights on popular courses are compared apart, once for each direction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrec.operators.positions import top_n_per_group
from learnrec.sources.store import checkpointed

BLOCK_SIZE = 2_000
SIM_DECIMALS = 9
#: Learners of one course that meet as many others in one task, and how many are multiplied at once.
BLOCK_ROWS, CHUNK_ROWS, CHUNK_FEATURES = 4_096, 256, 1_024
#: Features of one entity that a task takes at once.
FEATURE_ROWS = 100_000
#: Cells of the entities in one group, and least number of groups.
GROUP_CELLS, LEAST_GROUPS = 250_000, 16
#: Profiles in one group when their bounds are looked for.
GROUP_PROFILES = 200_000
#: Pairs that a task makes at once.
PAIRS = 4_000_000
#: Allowance for rounding in bounds.
SLACK = 1e-8
#: Share of all profiles from which on a course is popular, and how many blocks of profiles meet at once on popular courses.
POPULAR_SHARE, PARTS_IN_BLOCK = 0.005, 16
#: Courses of a profile that its bound looks at.
MAIN_FEATURES = 3
#: Parts of vectors whose lengths differ by less may tie after rounding.
NEAR = 1e-6


def unit_cells(cells: DataFrame, entity: str, feature: str, value: str = "rating") -> DataFrame:
    """Cells divided by their entity's Euclidean norm: ``(entity, feature, w)``."""
    norms = cells.groupBy(entity).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_norm"))
    return cells.join(norms, entity).select(
        entity, feature, (F.col(value) / F.col("_norm")).alias("w")
    )


def cosine_pairs(
    cells: DataFrame,
    entity: str,
    feature: str,
    value: str = "rating",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """One row per unordered pair ``a < b`` with a shared feature: ``(a, b, similarity)``."""
    return _unit_pair_sums(unit_cells(cells, entity, feature, value), entity, feature, block_size)


def _unit_pair_sums(unit: DataFrame, entity: str, feature: str, block_size: int) -> DataFrame:
    """``sum(w_a * w_b)`` over shared features for every pair ``a < b``, blocked per feature."""
    degree = unit.groupBy(feature).agg(F.count(F.lit(1)).alias("_deg"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_deg") / F.lit(block_size))).cast("int")
    tagged = (
        unit.join(degree, feature)
        .withColumn("_nb", blocks)
        .withColumn("_blk", F.pmod(F.xxhash64(F.col(entity)), F.col("_nb").cast("long")).cast("int"))
    )
    every_block = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = tagged.select(
        F.col(feature),
        F.col(entity).alias("a"),
        F.col("w").alias("_wa"),
        F.col("_blk").alias("_ba"),
        every_block.alias("_bb"),
    )
    right = tagged.select(
        F.col(feature),
        F.col(entity).alias("b"),
        F.col("w").alias("_wb"),
        every_block.alias("_ba"),
        F.col("_blk").alias("_bb"),
    )
    return (
        left.join(right, [feature, "_ba", "_bb"])
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum(F.col("_wa") * F.col("_wb")).alias("similarity"))
    )


def cosine_all_pairs(
    cells: DataFrame,
    entity: str,
    feature: str,
    other_col: str,
    value: str = "rating",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Both directions of every pair with a shared feature: ``(entity, other_col, similarity)``."""
    half = cosine_pairs(cells, entity, feature, value, block_size)
    forward = half.select(F.col("a").alias(entity), F.col("b").alias(other_col), "similarity")
    backward = half.select(F.col("b").alias(entity), F.col("a").alias(other_col), "similarity")
    return forward.unionByName(backward)


def rounded(col: str, decimals: int = SIM_DECIMALS):
    return F.round(F.col(col), decimals)


def _pair_sums(table: pa.Table, k: int) -> pa.Table:
    """Dot products of a group's own entities with all entities that they share a feature with.

    A row holds the entities of one feature.  A whole group keeps the best ``k`` of each of
    its entities; a part of a very frequent entity's features keeps every sum.
    """
    lists = table.column("ids").combine_chunks()
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    ids, weights, own = (table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("ids", "weights", "own"))
    distinct, code = np.unique(ids, return_inverse=True)
    n, ends, row = len(distinct), np.cumsum(lengths), np.repeat(np.arange(len(lengths)), lengths)
    at = np.flatnonzero(own)
    at = at[np.argsort(code[at], kind="stable")]
    keys, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
    for part in np.split(at, np.flatnonzero(np.diff(np.cumsum(lengths[row[at]]) // PAIRS)) + 1):
        counts = lengths[row[part]]
        left = np.repeat(part, counts)
        right = np.arange(len(left)) + np.repeat(ends[row[part]] - np.cumsum(counts), counts)
        key, place = np.unique(code[left] * n + code[right], return_inverse=True)
        keys.append(key)
        sums.append(np.bincount(place, weights=weights[left] * weights[right], minlength=len(key)))
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    score = np.bincount(place, weights=np.concatenate(sums), minlength=len(key))
    one, other = np.divmod(key, max(n, 1))
    good = (one != other) & (score > 0)
    one, other, score = one[good], other[good], score[good]
    if table.column("to")[0].as_py() >= 0:
        order = np.lexsort((other, -np.round(score, SIM_DECIMALS), one))
        one, other, score = one[order], other[order], score[order]
        best = np.arange(len(one)) - np.searchsorted(one, one) < k
        one, other, score = one[best], other[best], score[best]
    return pa.table({"a": distinct[one], "b": distinct[other], "similarity": score})


def top_k_neighbours(
    cells: DataFrame,
    entity: str,
    feature: str,
    k: int,
    neighbour_col: str = "neighbour_id",
    value: str = "rating",
    block_rows: int = FEATURE_ROWS,
    apart: str | None = None,
) -> DataFrame:
    """The ``k`` most similar other entities of every entity, from all pairs that share a feature.

    Similarities are compared after rounding to 9 decimals, so that summation
    order cannot flip near-ties; remaining ties go to the lower id.  Only
    positive similarities qualify.  Output: ``(entity, neighbour_col,
    similarity, rank)`` with rank 1 the most similar.

    Ids are whole numbers.  With ``apart``, each value of that column has neighbours of its own.

    A feature's cells travel together, as one row for each group of entities that it has
    some of, so pairs are made and summed inside a group and are never shuffled one by one.
    An entity with more than ``block_rows`` features has groups of its own, each with a part
    of them.
    """
    keys, model = ([apart, "e"], [apart]) if apart else (["e"], [])
    given = cells.select(*model, F.col(entity).cast("long").alias("e"), F.col(feature).alias("f"), F.col(value).cast("double").alias("v"))
    most = cells.groupBy(*model).count().agg(F.max("count")).first()[0] or 0
    groups = most // GROUP_CELLS + LEAST_GROUPS
    facts = given.groupBy(*keys).agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"), F.ceil(F.count("*") / block_rows).alias("parts"))
    part = F.pmod(F.xxhash64("f"), F.col("parts"))
    to = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("e"), F.lit(groups))).otherwise(-1 - F.shiftrightunsigned(F.xxhash64("e", part), 1))
    cell = F.struct("e", (F.col("v") / F.col("norm")).alias("w"), to.alias("to"))
    rows = given.join(facts, keys).where("norm > 0").groupBy(*model, "f").agg(F.collect_list(cell).alias("c"))
    rows = rows.select("*", F.explode(F.array_distinct("c.to")).alias("to"))
    rows = rows.select(*model, "to", F.col("c.e").alias("ids"), F.col("c.w").alias("weights"), F.transform("c.to", lambda x: x == F.col("to")).alias("own"))
    kind = cells.schema[apart].dataType.simpleString() if apart else ""

    def found(table: pa.Table) -> pa.Table:
        out = _pair_sums(table, k)
        return out.append_column(apart, pa.repeat(table.column(apart)[0], len(out))) if apart else out

    sums = rows.groupBy(*model, "to").applyInArrow(found, "a long, b long, similarity double" + (f", {apart} {kind}" if apart else ""))
    pairs = sums.groupBy(*model, F.col("a").alias(entity), F.col("b").alias(neighbour_col)).agg(F.sum("similarity").alias("similarity"))
    return top_n_per_group(pairs, [*model, entity], [rounded("similarity").desc(), F.col(neighbour_col).asc()], k)


def profiles(cells: DataFrame, entity: str, feature: str, value: str = "rating") -> DataFrame:
    """``(e, profile, features, weights)`` per entity; equal directions have equal weights and one profile.

    An entity's cells are gathered in one row, so there must be few of them: a
    learner has at most one for each course.
    """
    pairs = F.sort_array(F.collect_list(F.struct(F.col(feature).alias("f"), F.col(value).cast("double").alias("v"))))
    rows = cells.where(F.col(value) > 0).groupBy(F.col(entity).alias("e")).agg(pairs.alias("c"))
    # Dividing by the largest value first gives vectors of one direction equal numbers.
    rows = rows.select("e", F.col("c.f").alias("features"), F.transform("c.v", lambda v: v / F.array_max("c.v")).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, v: total + v * v))
    rows = rows.withColumn("norm", norm).withColumn("weights", F.transform("v", lambda v: v / F.col("norm")))
    return rows.select("e", F.xxhash64("features", "weights").alias("profile"), "features", "weights")


def _by_popularity(distinct: DataFrame) -> DataFrame:
    """``distinct`` with ``cells``, from the rarest feature to the most popular one.

    Each cell is ``(uses, f, w, left)``; ``left`` is the length of the vector from it on.
    """
    each = distinct.select("profile", "members", F.explode(F.arrays_zip("features", "weights")).alias("c"))
    each = each.select("profile", "members", F.col("c.features").alias("f"), F.col("c.weights").alias("w"))
    uses = each.groupBy("f").agg(F.count("*").alias("uses"))
    from_popular = Window.partitionBy("profile").orderBy(F.desc("uses"), F.desc("f"))
    each = each.join(uses, "f").withColumn("left", F.sqrt(F.sum(F.col("w") * F.col("w")).over(from_popular)))
    cells = F.sort_array(F.collect_list(F.struct("uses", "f", "w", "left"))).alias("cells")
    return each.groupBy("profile").agg(F.first("members").alias("members"), cells)


def _reached(own: pa.Table, heavy: pa.Table, k: int) -> pa.Table:
    """``(profile, least)`` from the main features of profiles and the partners listed for each feature."""
    own, heavy = own.sort_by("profile"), heavy.sort_by("f")
    profile, members, feature, weight = (own.column(c).to_numpy() for c in ("profile", "members", "f", "w"))
    (row, other), (_, other_weight), (_, other_members) = (_lists(heavy, c) for c in ("others", "weights", "counts"))
    lengths, place = np.bincount(row, minlength=len(heavy)), np.searchsorted(heavy.column("f").to_numpy(), feature)
    distinct, other = np.unique(other, return_inverse=True)
    ends, found = np.cumsum(lengths), []
    # Parts end where a profile ends.
    starts = np.flatnonzero(np.diff(profile) != 0) + 1
    part = np.cumsum(lengths[place]) // PAIRS
    for rows in np.split(np.arange(len(profile)), starts[np.flatnonzero(np.diff(part[starts], prepend=0))]):
        counts = lengths[place[rows]]
        at = np.arange(counts.sum()) + np.repeat(ends[place[rows]] - np.cumsum(counts), counts)
        who, first, one = np.unique(profile[rows], return_index=True, return_inverse=True)
        key, first_pair, pair = np.unique(np.repeat(one, counts) * len(distinct) + other[at], return_index=True, return_inverse=True)
        similarity = np.bincount(pair, weights=np.repeat(weight[rows], counts) * other_weight[at], minlength=len(key))
        one, partner = np.divmod(key, len(distinct))
        good = who[one] != distinct[partner]
        # A profile's other members are its best partners.
        one = np.concatenate([np.arange(len(who)), one[good]])
        similarity = np.concatenate([np.ones(len(who)), similarity[good]])
        n = np.concatenate([members[rows][first] - 1, other_members[at][first_pair][good]])
        order = np.lexsort((-similarity, one))
        one, similarity, total = one[order], similarity[order], np.cumsum(n[order])
        start = np.searchsorted(one, np.arange(len(who)))
        enough = total - (total[start] - n[order][start])[one] >= k
        least = np.zeros(len(who))
        np.maximum.at(least, one[enough], similarity[enough])
        found.append((who, least))
    return pa.table(dict(zip(("profile", "least"), map(np.concatenate, zip(*found)))))


def _least_similarity(vectors: DataFrame, k: int) -> DataFrame:
    """``(profile, least)``: a similarity that at least ``k`` others of each profile's members reach.

    The partners looked at are, for the features that a profile has most of, the profiles
    with the largest weight on them.  Profiles are dealt into groups, and each group gets the
    partners of its features once, so pairs are made and summed inside a task.
    """
    cells = vectors.select("profile", "members", F.explode("cells").alias("c")).select("profile", "members", "c.f", "c.w")
    heavy = top_n_per_group(cells, ["f"], [F.desc("w"), F.desc("members"), F.col("profile")], k)
    heavy = heavy.groupBy("f").agg(F.collect_list(F.struct("profile", "w", "members")).alias("best"))
    most = F.slice(F.sort_array(F.transform("cells", lambda c: F.struct(c["w"].alias("w"), c["uses"].alias("uses"), c["f"].alias("f"))), asc=False), 1, MAIN_FEATURES)
    groups = vectors.count() // GROUP_PROFILES + LEAST_GROUPS
    main = vectors.select("profile", "members", F.pmod(F.xxhash64("profile"), F.lit(groups)).alias("group"), F.explode(most).alias("c"))
    main = main.select("group", "profile", "members", "c.f", "c.w")
    needed = main.select("group", "f").distinct().join(heavy, "f")
    renewed = (F.col(c).alias(c) for c in ("group", "f"))  # not the same columns as in ``main``
    needed = needed.select(*renewed, F.col("best.profile").alias("others"), F.col("best.w").alias("weights"), F.col("best.members").alias("counts"))
    return main.groupBy("group").cogroup(needed.groupBy("group")).applyInArrow(lambda x, y: _reached(x, y, k), "profile long, least double")


def _lists(rows: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of each entry of a column of lists."""
    lists = rows.column(column).combine_chunks()
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()


def _matrix(rows: pa.Table, known: np.ndarray) -> list[np.ndarray]:
    """Weights of the rows on the ``known`` features, in parts of a few features."""
    (row, feature), (_, weight) = _lists(rows, "features"), _lists(rows, "weights")
    column = np.minimum(np.searchsorted(known, feature), len(known) - 1)
    found = known[column] == feature
    row, column, weight = row[found], column[found], weight[found]
    parts = []
    for start in range(0, len(known), CHUNK_FEATURES):
        here = (column >= start) & (column < start + CHUNK_FEATURES)
        part = np.zeros((len(rows), min(CHUNK_FEATURES, len(known) - start)))
        part[row[here], column[here] - start] = weight[here]
        parts.append(part)
    return parts


def _best(row: np.ndarray, column: np.ndarray, score: np.ndarray, ids: np.ndarray, n: int, near: float):
    """The best ``n`` entries of each row, and each row that has ``n`` with its last one's score.

    Entries that are worse by at most ``near`` stay too, ``n`` of each score.
    """
    rounded_score = np.round(score, SIM_DECIMALS)
    order = np.lexsort((ids[column], -rounded_score, row))
    row, column, score, rounded_score = row[order], column[order], score[order], rounded_score[order]
    at, start, end = np.arange(len(row)), np.searchsorted(row, row), np.searchsorted(row, row, side="right")
    keep, last = at - start < n, at - start == n - 1
    full = row[last], rounded_score[last]
    if near:
        tie = np.maximum.accumulate(np.where((np.diff(row, prepend=-1) != 0) | (np.diff(rounded_score, prepend=-1.0) != 0), at, 0))
        keep |= (rounded_score >= rounded_score[np.minimum(start + n, end) - 1] - near) & (at - tie < n)
    return row[keep], column[keep], score[keep], full


def _compare(asking: pa.Table, others: pa.Table, n: int, near: float = 0.0) -> pa.Table:
    """For each asking row, lists of the best ``n`` of the others within its bound (see ``_best``)."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(asking) and len(others):
        # Those who accept the least come first, and so do those with most left to offer.
        asking = asking.take(np.argsort((asking.column("least").to_numpy() - SLACK) / asking.column("left").to_numpy()))
        others = others.take(np.argsort(-others.column("left").to_numpy()))
        known = np.intersect1d(_lists(others, "features")[1], _lists(asking, "features")[1])
        mine, theirs = _matrix(asking, known), _matrix(others, known)
        ids, left, least = (asking.column(c).to_numpy() for c in ("profile", "left", "least"))
        other_ids, offer = (others.column(c).to_numpy() for c in ("profile", "left"))
        for start in range(0, len(asking), CHUNK_ROWS):
            rows = slice(start, start + CHUNK_ROWS)
            floor = np.maximum(least[rows] - SLACK, np.nextafter(0, 1))
            row, column, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            for first in range(0, len(others), BLOCK_ROWS):
                # The others only get shorter, and a full list asks for more than its bound.
                if (left[rows] * offer[first] + SLACK < floor).all():
                    break
                scores = sum(a[rows] @ b[first : first + BLOCK_ROWS].T for a, b in zip(mine, theirs))
                new_row, new_column = np.nonzero(scores >= floor[:, None])
                if len(new_row):
                    joined = (np.concatenate(x) for x in ((row, new_row), (column, new_column + first), (score, scores[new_row, new_column])))
                    row, column, score, (full, lowest) = _best(*joined, other_ids, n, near)
                    floor[full] = np.maximum(floor[full], lowest - near - SLACK)
            who, lengths = np.unique(row, return_counts=True)  # ``row`` is in order
            found.append((ids[rows][who], lengths, other_ids[column], score))
    profile, lengths, other, similarity = map(np.concatenate, zip(*found))
    ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
    lists = (pa.ListArray.from_arrays(ends, pa.array(x)) for x in (other, similarity))
    return pa.table([pa.array(profile), *lists], ["profile", "others", "similarities"])


_FOUND = "profile long, others array<long>, similarities array<double>"


def _met_on_ordinary(vectors: DataFrame, popular: int, n: int, block_rows: int) -> DataFrame:
    """``(profile, others, similarities)`` from pairs that share a feature with at most ``popular`` uses.

    A pair's whole similarity is found at the rarest feature that both have, so a vector
    is sent to each of its features without the rarer ones.
    """
    ordinary = F.posexplode(F.filter("cells", lambda c: c["uses"] <= popular)).alias("at", "c")
    rest = F.slice("cells", F.col("at") + 1, F.size("cells"))
    postings = vectors.select("profile", "least", "cells", ordinary)
    postings = postings.select("profile", "least", "c.f", "c.left", "c.uses", rest["f"].alias("features"), rest["w"].alias("weights"))
    blocks = F.ceil(F.col("uses") / F.lit(block_rows)).cast("long")
    every, own = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)), F.pmod(F.xxhash64("profile"), blocks)
    asking = postings.where(F.col("least") - SLACK <= F.col("left")).select("profile", "f", "left", "least", "features", "weights", own.alias("a"), every.alias("b"))
    renewed = (F.col(c).alias(c) for c in ("profile", "f", "left", "features", "weights"))  # not the same columns as in ``asking``
    others = postings.select(*renewed, every.alias("a"), own.alias("b"))
    return asking.groupBy("f", "a", "b").cogroup(others.groupBy("f", "a", "b")).applyInArrow(lambda x, y: _compare(x, y, n), _FOUND)


def _met_on_popular(vectors: DataFrame, popular: int, n: int, block_rows: int) -> DataFrame:
    """``(profile, others, similarities)`` from what vectors have in common on features with more than ``popular`` uses.

    Only this part of a vector counts here, and many vectors have parts of one direction.
    They rank all others alike, so they ask once; and of those that are asked, the longest
    parts of a direction are the best for everyone.
    """
    cells = F.filter("cells", lambda c: c["uses"] > popular)
    parts = vectors.select("profile", "least", cells.alias("c")).where(F.size("c") > 0)
    parts = parts.select("profile", "least", F.col("c")[0]["left"].alias("left"), F.col("c.f").alias("features"), F.col("c.w").alias("weights"))
    shape = F.transform("weights", lambda w: F.round(w / F.array_max("weights"), 12))
    parts = checkpointed(parts.withColumn("direction", F.xxhash64("features", shape)))

    equal = top_n_per_group(parts.withColumn("length", F.round("left", 12)), ["direction", "length"], [F.col("profile")], n).drop("rank")
    steps = (F.col("left") / NEAR).cast("long")
    longer = Window.partitionBy("direction").orderBy(F.desc("steps")).rangeBetween(Window.unboundedPreceding, -2)
    others = equal.withColumn("steps", steps).withColumn("longer", F.count("*").over(longer)).where(F.col("longer") < n)
    others = checkpointed(others.select("profile", "left", "features", "weights"))

    asking = parts.where(F.col("least") - SLACK <= F.col("left"))
    unit = F.transform("weights", lambda w: w / F.col("left"))
    asked = asking.groupBy(F.col("direction").alias("profile")).agg(
        F.min((F.col("least") - SLACK) / F.col("left")).alias("least"), F.first("features").alias("features"), F.first(unit).alias("weights")
    )
    asked = checkpointed(asked.withColumn("left", F.lit(1.0)))
    a, b = (F.lit(rows.count() // (PARTS_IN_BLOCK * block_rows) + 1) for rows in (asked, others))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1))
    one = lambda blocks: F.pmod(F.xxhash64("profile"), blocks.cast("long"))
    asked, others = asked.select("*", one(a).alias("a"), every(b).alias("b")), others.select("*", every(a).alias("a"), one(b).alias("b"))
    ranked = asked.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInArrow(lambda x, y: _compare(x, y, n, NEAR), _FOUND)
    ranked = ranked.select(F.col("profile").alias("direction"), F.arrays_zip("others", "similarities").alias("ranked"))
    good = F.filter("ranked", lambda x: F.col("left") * x["similarities"] >= F.col("least") - SLACK)
    met = asking.select("profile", "direction", "left", "least").join(ranked, "direction").select("profile", "left", good.alias("met")).where(F.size("met") > 0)
    return met.select("profile", F.col("met.others").alias("others"), F.transform("met.similarities", lambda s: F.col("left") * s).alias("similarities"))


def nearest_profiles(
    cells: DataFrame,
    entity: str,
    feature: str,
    k: int,
    neighbour_col: str = "neighbour_id",
    value: str = "rating",
    block_rows: int = BLOCK_ROWS,
    popular_share: float = POPULAR_SHARE,
) -> DataFrame:
    """As ``top_k_neighbours``, with the same result, for many entities with few cells each.

    Pairs that a bound rules out are never compared (see the module's description).
    Features of more than ``block_rows`` profiles and this share of all are popular.
    """
    given = checkpointed(profiles(cells, entity, feature, value))
    distinct = given.groupBy(F.col("profile").alias("same")).agg(
        F.count("*").alias("members"), F.min("e").alias("profile"), F.first("features").alias("features"), F.first("weights").alias("weights")
    )
    distinct = checkpointed(distinct)
    vectors = checkpointed(_by_popularity(distinct))
    popular = max(block_rows, int(popular_share * vectors.count()))
    vectors_bound = checkpointed(vectors.join(_least_similarity(vectors, k), "profile"))
    # One more than asked for, as a profile also finds itself.
    found = _met_on_ordinary(vectors_bound, popular, k + 1, block_rows).union(_met_on_popular(vectors_bound, popular, k + 1, block_rows))
    found = found.union(vectors.select("profile", F.array("profile"), F.array(F.lit(1.0))))

    # What was found for a profile meets once, and only its best partners go on.
    met = found.repartition("profile").select("profile", F.explode(F.arrays_zip("others", "similarities")).alias("x"))
    met = met.select("profile", F.col("x.others").alias("other"), F.when(F.col("x.others") == F.col("profile"), 1.0).otherwise(F.col("x.similarities")).alias("similarity"))
    near = met.groupBy("profile", "other").agg(F.max("similarity").alias("similarity"))
    near = top_n_per_group(near, ["profile"], [rounded("similarity").desc(), F.col("other").asc()], k + 1).drop("rank")

    # A profile is named after its first member; up to k others may be needed.
    members = given.join(distinct.select(F.col("same").alias("profile"), F.col("profile").alias("first")), "profile").select("e", F.col("first").alias("profile"))
    further = top_n_per_group(members.where("e != profile"), ["profile"], [F.col("e").asc()], k)
    further = further.groupBy(F.col("profile").alias("other")).agg(F.collect_list("e").alias("further"))
    ids = F.concat(F.array("other"), F.coalesce("further", F.array().cast("array<long>")))
    each = near.join(further, "other", "left").select("profile", "similarity", F.explode(ids).alias("id"))
    lists = top_n_per_group(each, ["profile"], [rounded("similarity").desc(), F.col("id").asc()], k + 1)
    lists = lists.groupBy("profile").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "similarity"))).alias("near"))
    others_of = F.slice(F.filter("near", lambda x: x["id"] != F.col("e")), 1, k)
    found = members.join(lists, "profile").select("e", F.posexplode(others_of).alias("at", "x"))
    return found.select(F.col("e").alias(entity), F.col("x.id").alias(neighbour_col), F.col("x.similarity").alias("similarity"), (F.col("at") + 1).alias("rank"))


def cosine_to_constant(
    cells: DataFrame, entity: str, feature: str, value: str = "rating"
) -> DataFrame:
    """Cosine of every entity with the profile that rates every feature equally.

    The constant profile covers every feature that has a cell; its level
    cancels out of the cosine.  Output: ``(entity, similarity)``.
    """
    n_features = cells.agg(F.count_distinct(feature).alias("_d"))
    per_entity = cells.groupBy(entity).agg(
        F.sum(value).alias("_dot"), F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_norm")
    )
    d = n_features.first()["_d"]
    return per_entity.select(
        entity,
        (F.col("_dot") / (F.sqrt(F.lit(float(d))) * F.col("_norm"))).alias("similarity"),
    )
