"""What each document filter removes in every order in which filters can run.

Documents are reduced to which filters they fail, so few kinds are left.  A
filter removes a document in the step in which the order has it; the document
goes at the first of these steps.  That is a min-plus product: of masks, with 0
where a filter fails and infinity elsewhere, and of the filters' places.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.exact_duplicates import find_copies
from reviewlens.session import ship_package

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_checks(column: str = "text") -> dict[str, Column]:
    """The filters that look at one text, by letter: whether it fails.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 %
    capitals; D: markup or other symbols.
    """
    text = F.coalesce(column, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def removal_steps(masks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The step (from 0) in which each order removes each kind of document, or the
    number of filters if it stays.

    ``masks``: whether each kind fails each filter; ``places``: the step of each
    filter in each order.
    """
    n = masks.shape[1]
    costs = np.where(masks, 0, n)
    return np.minimum((costs[:, None, :] + places[None, :, :]).min(axis=2), n)


def audit(masks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The COUNTS of every order and step, from the documents of each kind: all, good and toxic ones."""
    n = masks.shape[1]
    orders = np.array(list(permutations(range(n))))
    steps = removal_steps(masks, np.argsort(orders, axis=1))
    cells = np.arange(len(orders)) * (n + 1) + steps
    removed, good, toxic = (np.bincount(cells.ravel(), np.repeat(w, len(orders)), len(orders) * (n + 1))
                            .reshape(len(orders), n + 1).round().astype(np.int64)[:, :n] for w in weights)
    failing = weights[0] @ masks
    alone = weights[0] @ (masks & (masks.sum(axis=1, keepdims=True) == 1))
    shapley = np.bincount(orders.ravel(), removed.ravel(), n).round().astype(np.int64)
    kept = weights[0].sum() - removed.cumsum(axis=1)
    return np.stack([kept, removed, failing[orders] - removed, alone[orders], good, toxic, shapley[orders]])


def audit_filters(checked: DataFrame, labels: DataFrame, filters: list[str], part: str) -> DataFrame:
    """How many documents each filter removes at each step of every order.

    ``checked`` has ``doc_id``, a boolean column for each of ``filters`` (true:
    fails; null counts as false) and a ``part``; null parts count as the empty one.
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; documents without them
    are neither good nor toxic, and repeated ones count once, by the highest values.
    One row for each part, ``filter_order`` and ``step`` from 1:

    * ``kept``: documents left after the step; ``removed``: documents that it removes
    * ``redundant``: documents that fail its filter, but were removed earlier
    * ``unique_fails``: documents that fail its filter only
    * ``good_lost``, ``toxic_lost``: removed ones with ``quality`` or ``toxic`` 1
    * ``shapley``: documents that its filter removes, added up over all orders
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("_good"), F.max("toxic").alias("_toxic"))
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    kinds = (checked.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask")).join(known, "doc_id", "left")
             .groupBy("part", "mask").agg(F.count("*").alias("all"), F.count_if(F.col("_good") == 1).alias("good"),
                                          F.count_if(F.col("_toxic") == 1).alias("toxic")))
    names = ["".join(filters[f] for f in order) for order in permutations(range(len(filters)))]

    def count(table: pa.Table) -> pa.Table:
        masks = (table["mask"].to_numpy()[:, None] >> np.arange(len(filters)) & 1).astype(bool)
        counts = audit(masks, np.stack([table[c].to_numpy() for c in ("all", "good", "toxic")]))
        rows = counts[0].size
        return pa.table({"part": [table["part"][0].as_py()] * rows, "filter_order": np.repeat(names, len(filters)).tolist(),
                         "step": pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(names))),
                         **{name: c.ravel() for name, c in zip(COUNTS, counts)}})

    ship_package(checked.sparkSession)
    return kinds.groupBy("part").applyInArrow(
        count, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS))


def audit_text_filters(docs: DataFrame, labels: DataFrame, part: str = "source", column: str = "text") -> DataFrame:
    """:func:`audit_filters` for the filters of :func:`text_checks` and E, which fails copies
    of a text with a smaller ``doc_id``.  Null texts count as empty."""
    checks = text_checks(column)
    checked = docs.select("doc_id", column, F.col(part).alias("part"), *[c.alias(f) for f, c in checks.items()])
    marked = find_copies(checked, column, keep="smallest", normalise=lambda texts: texts)
    return audit_filters(marked.withColumn("E", ~F.col("kept")), labels, [*checks, "E"], "part")
