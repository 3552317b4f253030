"""Quality rules: base checks and robust outliers among text statistics.

Everything runs as DataFrame expressions.  Four ratios describe a text.  For
each language and source, the minimum-covariance-determinant estimate finds
centre and spread of the half of the documents that lies closest together;
texts far from it, as measured by that spread, are rejected.  The fewer
documents a source has, the more its estimate leans on that of its language.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import without
from reviewlens.llm.components import stored

WINDOW = 8
"""Words in a window that counts as repeated if a text has it twice."""

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("word_length", "symbols", "dup_lines", "repeats")

LEAST_SPREAD = (0.05, 0.05, 0.1, 0.1)
"""Added to the standard deviation of each ratio: most texts have no symbols or
repeats at all, and a few must not make them outliers."""

LEANING = 50
"""Weight, in documents, of the language's estimate in that of each source, and of
the estimate over all documents in that of each language."""

MOST_SENT = 100_000
"""Groups whose estimates are sent to every task; more of them are joined by a shuffle."""

STEPS = 4
"""Concentration steps; each lowers the determinant, and a few reach its minimum."""


def measure_texts(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add statistics of each whole text, all long; null and empty texts have zeros.

    * ``n_words``: runs of characters other than ASCII white space
    * ``word_chars``: code points in words
    * ``n_symbols``: characters out of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words inside windows of eight words that the text has
      twice or more, the first one included
    """
    text = F.coalesce(column, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = docs.withColumns({
        "_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), "_lines": lines,
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")})
    last = F.size("_words") - (WINDOW - 1)
    windows = F.when(last > 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                           lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))
    hashed = words.withColumn("_windows", windows)
    # Equal windows lie side by side once sorted; most texts have none to sort.
    repeated = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.array_sort(
        F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    paired = hashed.withColumn("_sorted", repeated)
    places = F.array_sort(F.transform(F.filter("_sorted", lambda w, i: (
        w["hash"].eqNullSafe(F.get("_sorted", i - 1)["hash"]) | w["hash"].eqNullSafe(F.get("_sorted", i + 1)["hash"]))),
        lambda w: w["at"]))
    placed = paired.withColumn("_places", places)
    covered = F.aggregate(F.sequence(F.lit(0), F.size("_places") - 1), F.lit(0), lambda n, i: n + F.least(
        F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - F.get("_places", i), F.lit(WINDOW))))
    measured = placed.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(F.size("_places") > 0, covered).otherwise(0).cast("long")})
    return measured.drop("_words", "_lines", "_windows", "_sorted", "_places")


def ratios() -> dict[str, Column]:
    """The statistics as ratios on comparable scales; a short text counts as mixed
    with 50 ordinary words, as its own ratios say little."""
    words = F.col("n_words") + F.lit(50.0)
    return {"word_length": F.log((F.col("word_chars") + 250.0) / words), "symbols": F.sqrt(F.col("n_symbols") / words),
            "dup_lines": F.sqrt(F.col("n_dup_lines") / words), "repeats": F.col("n_repeat_words") / words}


def group_name(*columns: str) -> Column:
    return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))


def in_groups(rows: DataFrame) -> DataFrame:
    """The ratios of each row in the three groups it counts in: all documents, its
    language, its language and source.  ``parent`` is the next wider group."""
    everything, language, source = F.lit("all"), group_name("lang"), group_name("lang", "source")
    steps = [(everything, F.lit(None).cast("string")), (language, everything), (source, language)]
    return rows.select(*RATIOS, F.inline(F.array(*[
        F.struct(group.alias("group"), parent.alias("parent")) for group, parent in steps])))


def lean_on_parents(estimates: DataFrame) -> DataFrame:
    """Mix the estimate of each group from ``n`` documents with its parent's, widest groups first."""
    values = [c for c in estimates.columns if c[:2] in ("m_", "c_")]
    level = mixed = estimates.where("parent is null").select("group", *values)
    for _ in range(2):
        above = level.select(F.col("group").alias("parent"), *[F.col(c).alias(f"above_{c}") for c in values])
        level = estimates.join(above, "parent").select("group", *[
            ((F.col("n") * F.col(c) + LEANING * F.col(f"above_{c}")) / (F.col("n") + LEANING)).alias(c) for c in values])
        mixed = mixed.unionByName(level)
    return mixed


def with_factor(estimates: DataFrame, scale: float) -> DataFrame:
    """Replace the covariances ``c_i_j`` by their Cholesky factor ``l_i_j``, spread floor included,
    after each group has leant on its parent."""
    estimates = lean_on_parents(stored(estimates))
    for i in range(len(RATIOS)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") * scale + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j
                                             else rest / F.col(f"l_{j}_{j}"))
    return stored(estimates.select("group", *[c for c in estimates.columns if c[:2] in ("m_", "l_")]))


def beside(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join a stored table of ``groups`` to rows, which stay where they are unless it is large."""
    return rows.join(F.broadcast(groups) if groups.count() <= MOST_SENT else groups, "group")


def with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of each row to its group's centre."""
    joined, parts = beside(rows, estimates), []
    for i, name in enumerate(RATIOS):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
        parts.append(F.col(f"z_{i}") * F.col(f"z_{i}"))
    return joined.withColumn("distance", sum(parts[1:], parts[0])).select(*rows.columns, "distance")


def robust_distances(rows: DataFrame) -> DataFrame:
    """Add ``distance`` from the minimum-covariance-determinant estimate of each row's language and source.

    The start is each ratio's median and quartile range.  A concentration step
    takes the half of the group that is closest to the last estimate and
    estimates anew from it.
    """
    p, members = len(RATIOS), in_groups(rows)
    quartiles = members.groupBy("group", "parent").agg(F.count("*").alias("n"), *[
        F.percentile_approx(r, [0.25, 0.5, 0.75], 1000).alias(r) for r in RATIOS])
    estimates = with_factor(quartiles.select("group", "parent", "n", *[
        F.col(r)[1].alias(f"m_{i}") for i, r in enumerate(RATIOS)], *[
        (F.pow((F.col(r)[2] - F.col(r)[0]) / 1.35, 2) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
        for i, r in enumerate(RATIOS) for j in range(i + 1)]), 1.0)
    # The closest half of normal data has a smaller covariance than all of it.
    half = 2 * (p / 2 - 1 / 3 + 0.02 * (2 / p))  # median of the chi-squared distribution, nearly
    below = 1 - math.exp(-half / 2) * sum((half / 2) ** k / math.factorial(k) for k in range(p // 2 + 1))
    for _ in range(STEPS):
        near = with_distance(members, estimates)
        middle = stored(near.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("middle")))
        closest = beside(near, middle).where("distance <= middle")
        estimates = with_factor(closest.groupBy("group", "parent").agg(
            F.count("*").alias("n"), *[F.avg(r).alias(f"m_{i}") for i, r in enumerate(RATIOS)],
            *[F.covar_pop(r, RATIOS[j]).alias(f"c_{i}_{j}") for i, r in enumerate(RATIOS) for j in range(i + 1)]),
            0.5 / below)
    return with_distance(rows.withColumn("group", group_name("lang", "source")), estimates)


def apply_quality_rules(docs: DataFrame, cutoff: float = 30.0, column: str = "text") -> DataFrame:
    """The statistics and verdict of each document: ``doc_id``, the columns of
    :func:`measure_texts`, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    windows.  The other documents are kept if their squared robust distance is
    at most ``cutoff``; the default is far beyond the 99.9th percentile of
    normal data, 18.5, as clean texts have longer tails.  ``distance`` is null
    for those that failed.  Null languages and sources are groups like others.
    """
    source = docs.select("doc_id", "lang", "source", column)
    measured = stored(without(measure_texts(source, column), column).withColumns(ratios()).withColumn("base_failed", (
        (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))))
    judged = robust_distances(measured.where("not base_failed"))
    failed = measured.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.unionByName(failed, allowMissingColumns=True).select(
        "doc_id", *MEASURES, "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"))
