"""How well a text classifier carries over to groups that it has never seen.

The classifier weighs words by how much more often positive texts hold them
(naive Bayes).  Such a model is made of counts, so the one that leaves a group
out is the total less the group's own counts: one pass over the texts gives the
models of all groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.lookup import lookup_words
from reviewlens.session import storage_path

LEAST_EVIDENCE = 3.0
"""Standard errors by which a word's two shares must differ for it to count."""

COUNTS = ("positive", "negative", "train_positive", "train_negative")


def count_labels() -> list[Column]:
    """Positive and negative rows, among all and among those for training."""
    hit = {"positive": F.col("label") == 1, "negative": F.col("label") != 1}
    return [F.count_if(c).alias(name) for name, c in hit.items()] + [
        F.count_if(c & F.col("is_train")).alias(f"train_{name}") for name, c in hit.items()]


def add_totals(counts: DataFrame, by: str | None = None) -> DataFrame:
    """Add the sums of all counts, over all rows or over those with the same ``by``."""
    sums = [F.sum(c).alias(f"all_{c}") for c in COUNTS]
    return counts.join(counts.groupBy(by).agg(*sums), by) if by else counts.crossJoin(counts.agg(*sums))


def rarity(count: Column, rows: Column) -> Column:
    """Log of the share of ``rows`` that hold a word, which is never quite 0 or 1."""
    return F.log((count + 1) / (rows + 2))


def group_transfer(texts: DataFrame, group: str, row_key: str = "review_id") -> DataFrame:
    """One row per value of ``group``: ``reviews``, ``majority`` (share of the commoner
    label), ``unseen_accuracy`` of the model of all other groups on all rows, and
    ``seen_accuracy`` of one model of all groups' training rows on the others.

    ``texts`` has ``row_key``, ``group``, ``words`` (distinct), ``label`` (0 or 1) and
    ``is_train``.  Words that a model's own rows lack, or that say too little in
    them, count for nothing in it.
    An accuracy is null where there are no other groups or no held-out rows.
    """
    spark = texts.sparkSession
    sizes = add_totals(texts.groupBy(group).agg(*count_labels()))
    others = {c: F.col(f"all_{c}") - F.col(c) for c in ("positive", "negative")}
    sizes = sizes.select(
        group, others["positive"].alias("unseen_p"), others["negative"].alias("unseen_n"),
        F.col("all_train_positive").alias("seen_p"), F.col("all_train_negative").alias("seen_n"))
    words = add_totals(texts.select(group, "label", "is_train", F.explode("words").alias("word"))
                            .groupBy(group, "word").agg(*count_labels()), "word").join(sizes, group)

    def weight(positive: Column, negative: Column, model: str) -> Column:
        value = rarity(positive, F.col(f"{model}_p")) - rarity(negative, F.col(f"{model}_n"))
        error = F.sqrt(1 / (positive + 1) + 1 / (negative + 1))
        return F.when(F.abs(value) >= LEAST_EVIDENCE * error, value).otherwise(0.0).alias(model)

    # The weights are read twice: to see how many there are, and to send them.
    folder = storage_path(spark, "transfer", unique=True)
    weights = words.select(own_word(F.col(group), F.col("word")).alias("word"), F.struct(
        weight(others["positive"], others["negative"], "unseen"),
        weight(F.col("all_train_positive"), F.col("all_train_negative"), "seen")).alias("weights"))
    weights.where("weights.unseen != 0 or weights.seen != 0").write.parquet(folder)
    own = texts.select(row_key, group, "label", "is_train", F.transform("words", lambda w: own_word(F.col(group), w)).alias("_own"))
    known = lookup_words(own, "_own", spark.read.parquet(folder), "word", "weights", "_weights", keep_unknown=False, row_key=row_key)

    def right(model: str) -> Column:
        start = F.log((F.col(f"{model}_p") + 1) / (F.col(f"{model}_n") + 1))
        sure = F.aggregate("_weights", start, lambda total, w: total + w[model])
        return ((sure > 0) == (F.col("label") == 1)).cast("double")

    positive = F.avg(F.col("label").cast("double"))
    return known.join(sizes, group).groupBy(group).agg(
        F.count("*").alias("reviews"), F.greatest(positive, 1 - positive).alias("majority"),
        F.avg(F.when(F.col("unseen_p") + F.col("unseen_n") > 0, right("unseen"))).alias("unseen_accuracy"),
        F.avg(F.when(~F.col("is_train"), right("seen"))).alias("seen_accuracy"))


def own_word(group: Column, word: Column) -> Column:
    """A word as its group's model knows it; words hold no tab."""
    return F.concat(group, F.lit("\t"), word)
