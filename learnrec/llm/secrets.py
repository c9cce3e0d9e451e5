"""Find credentials in texts: known forms, and strings that pass tests of randomness.

A candidate is a long run of the characters of one encoding, the smallest that has
all of them.  Had it been drawn at random, each symbol would be equally likely,
values above and below the middle would alternate freely, neighbours would not be
correlated, and pairs of letters that are frequent in words would be as rare as
others.  Four tests measure how far a candidate is from that, and together give
the chance that a random string looks so odd.  Candidates with too
small a chance are ordinary text.  The limit controls the false discovery rate:
of all strings of one encoding and length class that are dropped as ordinary, at
most ``DROPPED_SECRETS`` are expected to be random.

Everything is expressed in DataFrame functions.  Positions count code points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind: a quick test, the pattern, the group whose length counts, and its least length.
KNOWN = {
    "assign": (
        r"(?i:passw|secret|token|api_?key)",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("AKIA", r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": ("[0-9a-f]{24}", r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
KINDS = [*KNOWN, RANDOM]

CANDIDATE = r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,})"
#: Encoding: what its strings look like, and its symbols in order of value.
ENCODINGS = {
    "hex": (r"^(?:[0-9a-f]+|[0-9A-F]+|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}))$", "0123456789abcdef"),
    "letters": (r"^(?:[a-z]+|[A-Z]+)$", "abcdefghijklmnopqrstuvwxyz"),
    "base32": (r"^(?:[a-z2-7]+|[A-Z2-7]+)$", "abcdefghijklmnopqrstuvwxyz234567"),
    "base36": (r"^(?:[a-z0-9]+|[A-Z0-9]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    "base64": (r"^(?=.*[a-z])(?=.*[A-Z])", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
#: Pairs of letters that are frequent in English, German, French or Spanish.
PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li "
    "ch ei ie ge un be sc au el et la ai em os ad ue ci ta do ll ma si om ur ca il us ss di tr no ac ni ec"
).split()
DROPPED_SECRETS = 0.01
#: Steps in which chances are compared, in natural logarithms, and the smallest one told apart.
STEP, SMALLEST = 0.1, 100.0

SPANS = "array<struct<start:bigint,kind:int,end:bigint,size:bigint,match:string>>"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches that don't overlap, with their places and the length of group 1."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), groups.alias("group"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        one = F.struct(
            start.alias("start"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            F.length(part["group"]).cast("bigint").alias("size"),
            part["match"].alias("match"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(one)).alias("spans"))

    zero = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))
    # The text after the last match has a gap but no match.
    return F.aggregate(F.filter(parts, lambda p: p["match"].isNotNull()), zero, step, lambda s: s["spans"])


def known_spans(text: Column, kind: str) -> Column:
    hint, pattern, least = KNOWN[kind]
    found = F.filter(matches(text, pattern, KINDS.index(kind)), lambda m: m["size"] >= least)
    return F.when(text.rlike(hint), found).otherwise(F.array().cast(SPANS))


def encoding(match: Column) -> Column:
    return reduce(lambda rest, e: F.when(match.rlike(ENCODINGS[e][0]), e).otherwise(rest), reversed(ENCODINGS), F.lit(None).cast("string"))


def tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, with a relative error of about 1e-7."""
    terms = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]

    def both(z: Column) -> Column:
        half = lambda t: t * F.exp(-z * z / 2 + reduce(lambda rest, c: rest * t + c, reversed(terms), F.lit(0.0))) / 2
        return _bound(_bound(1 / (1 + F.abs(z) / 8**0.5), half), lambda h: F.when(z >= 0, h).otherwise(1 - h))

    return _bound(z, both)


def wordlike(text: Column, n: Column, symbols: str) -> Column:
    """Bound on the chance that ``n`` random pairs of neighbours have as many frequent ones as ``text`` (Chernoff)."""
    possible = [p for p in PAIRS if set(p) <= set(symbols)]
    usual = len(possible) * (4 if "A" in symbols else 1) / len(symbols) ** 2

    def bound(share: Column) -> Column:
        rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
        return F.when(share > usual, F.exp(-n * (share * F.log(share / usual) + rest))).otherwise(1.0)

    return _bound(F.regexp_count(text, F.lit(f"(?i)(?={'|'.join(possible)})")) / n, bound)


def oddness(match: Column, symbols: str) -> Column:
    """Minus the logarithm of the chance that a random string is as odd as ``match``."""
    size = len(symbols)
    text = F.translate(match, "-_", "+/") if size == 64 else F.replace(F.lower(match), F.lit("-"), F.lit(""))
    n = F.length(text).cast("double")

    def combined(values: Column) -> Column:
        uses = F.aggregate(
            F.split(F.lit(symbols), ""), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2.0))
        )
        freedom = size - 1
        # The cube root of a chi-squared value is close to normal.
        uneven = (F.cbrt((uses * size / n - n) / freedom) - (1 - 2 / (9 * freedom))) / (2 / (9 * freedom)) ** 0.5
        pairs = F.zip_with(
            F.slice(values, F.lit(1), F.size(values) - 1),
            F.slice(values, F.lit(2), F.size(values) - 1),
            lambda a, b: F.struct(((a < 0) != (b < 0)).cast("double").alias("turn"), (a * b).alias("product")),
        )
        turns = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["turn"])
        products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["product"])
        runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = products / ((size * size - 1) / 12) / F.sqrt(n - 1)
        chances = [tail(uneven), 2 * tail(F.abs(runs)), 2 * tail(F.abs(serial)), wordlike(text, n - 1, symbols)]
        # Four times the least chance bounds the chance of all four, however they depend on each other.
        return -F.log(F.least(F.greatest(4 * F.least(*chances), F.lit(1e-30)), F.lit(1.0)))

    values = F.transform(F.split(text, ""), lambda c: F.position(c, F.lit(symbols)).cast("double") - (size + 1) / 2)
    return _bound(values, combined)


def candidates(text: Column) -> Column:
    """Runs of the characters of one encoding, with the encoding and length class and how odd they are."""
    found = F.when(text.rlike(CANDIDATE), matches(text, CANDIDATE, KINDS.index(RANDOM))).otherwise(F.array().cast(SPANS))
    odd = lambda m: reduce(
        lambda rest, e: F.when(encoding(m) == e, oddness(m, ENCODINGS[e][1])).otherwise(rest), ENCODINGS, F.lit(None).cast("double")
    )
    length_class = lambda m: F.least(F.floor(F.log2(F.length(m) / 5.0)), F.lit(9)).cast("string")
    return F.transform(
        F.filter(found, lambda m: encoding(m["match"]).isNotNull()),
        lambda m: F.struct(
            m.alias("span"),
            F.concat(encoding(m["match"]), length_class(m["match"])).alias("class"),
            F.floor(F.least(odd(m["match"]), F.lit(SMALLEST)) / STEP).cast("int").alias("step"),
        ),
    )


def ordinary_from(docs: DataFrame) -> dict[str, int]:
    """For each class, the step of oddness from which candidates count as ordinary text.

    The Benjamini-Hochberg rule on chances rounded up to a step.  At most one row
    for each class and step is gathered from the texts.
    """
    found = docs.select(F.explode(candidates(F.col("text"))).alias("c")).select("c.class", "c.step")
    steps = found.groupBy("class", "step").agg(F.count("*").alias("n"))
    of_class = Window.partitionBy("class")
    odder = F.sum("n").over(of_class.orderBy(F.desc("step")))
    allowed = F.exp(-F.col("step") * STEP) <= DROPPED_SECRETS * F.col("odder") / F.col("all")
    limits = steps.select("class", "step", odder.alias("odder"), F.sum("n").over(of_class).alias("all")).where(allowed)
    return {row["class"]: row["step"] for row in limits.groupBy("class").agg(F.min("step").alias("step")).collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to all columns of ``docs``: spans (start, kind, end) in order of start, then of ``KINDS``.

    Random strings are reported where no known form overlaps them.  A null or
    empty text has no secrets.  Rows are searched each on its own; a column named
    ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    limits = ordinary_from(docs.select(text.alias("text")))
    limit = reduce(lambda rest, c: lambda k: F.when(k == c, limits[c]).otherwise(rest(k)), limits, lambda k: F.lit(1 << 30))
    known = docs.withColumn("_known", F.concat(*(known_spans(text, kind) for kind in KNOWN))).withColumn("_candidates", candidates(text))
    overlaps = lambda c: F.exists("_known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
    random = F.filter("_candidates", lambda c: (c["step"] < limit(c["class"])) & ~overlaps(c["span"]))
    spans = F.array_sort(F.concat("_known", F.transform(random, lambda c: c["span"])))
    named = F.transform(spans, lambda s: F.struct(s["start"], F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["end"]))
    return known.withColumn("secrets", named).drop("_known", "_candidates")


def mask(text: Column, secrets: Column, sign: str = "[SECRET]") -> Column:
    """``text`` with each stretch covered by ``secrets`` replaced by ``sign``."""

    def step(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(sign))
        pieces = F.when(apart, F.concat(state["pieces"], F.array(piece))).otherwise(state["pieces"])
        return F.struct(F.greatest(state["at"], s["end"]).cast("int").alias("at"), pieces.alias("pieces"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    last = lambda s: F.concat(F.array_join(s["pieces"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    spans = F.transform(secrets, lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end")))
    return F.when(F.size(secrets) > 0, F.aggregate(spans, zero, step, last)).otherwise(text)
