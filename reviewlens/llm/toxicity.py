"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon holds words and word beginnings that mark toxic texts.  Its trie is
intersected with a Levenshtein automaton, which gives one table that recognises
every term and everything one edit away; all words of many texts step through
it together.  What surrounds a hit tells a quotation from abuse.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import add_columns, text_slices
from reviewlens.llm.bpe import DIGIT, LETTER, character_kinds
from reviewlens.llm.labelled import labelled_sample
from reviewlens.session import ship_package

MOST_LABELLED = 10_000
"""Labelled documents that the lexicon and the weights are learned from."""

STEM_LENGTHS = (3, 4, 5, 6, 7)
"""Lengths of word beginnings that may enter the lexicon, marked by a star."""

LEAST_EVIDENCE = 15.0
"""Log-likelihood ratio that a term needs; chance gives one word in 10,000 that much."""

CONTEXT = 60
"""Characters before and after a hit that are read with it."""

WORD = re.compile(r"[^\W_]+")
QUOTES = "\"“”„«»"
REPORTS = re.compile(r"\b(?:said|says|wrote|writes|called|quot\w+|the (?:word|term|phrase)|reported|allegedly)\b")
HITS = ("abuse", "quoted", "misspelt", "misspelt_quoted")


def term_counts(sample: DataFrame, column: str) -> DataFrame:
    """How many toxic and clean texts hold each ``term``: whole words, and beginnings with a star."""
    ship_package(sample.sparkSession)

    def count(batches):
        for batch in batches:
            for part in text_slices(batch, column):
                seen = (Counter(), Counter())
                for text, label in zip(part.column(column).to_pylist(), part.column("label").to_pylist()):
                    words = set(WORD.findall((text or "").lower()))
                    stems = {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n}
                    seen[label].update(words | stems)
                terms = list(seen[0] | seen[1])
                yield pa.RecordBatch.from_pydict({"term": terms, "clean": [seen[0][t] for t in terms],
                                                  "toxic": [seen[1][t] for t in terms]})

    parts = sample.select(column, "label").mapInArrow(count, "term string, clean bigint, toxic bigint")
    return parts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def learn_lexicon(sample: DataFrame, column: str = "text") -> list[str]:
    """All terms that tell toxic texts of ``sample`` from clean ones, by ``LEAST_EVIDENCE``."""
    distinct = sample.dropDuplicates([column])  # copies are no further evidence
    totals = distinct.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    clean, toxic = (float(t or 0) for t in totals)
    if not clean or not toxic:
        return []
    seen = F.col("clean") + F.col("toxic")

    def part(count: Column, share: float) -> Column:
        return F.when(count > 0, count * F.log(count / (seen * share))).otherwise(0.0)

    evidence = 2 * (part(F.col("toxic"), toxic / (clean + toxic)) + part(F.col("clean"), clean / (clean + toxic)))
    best = (term_counts(distinct, column).where(F.col("toxic") / toxic > 5 * F.col("clean") / clean)
            .withColumn("evidence", evidence).where(F.col("evidence") > LEAST_EVIDENCE)
            .orderBy(F.desc("evidence"), F.endswith("term", F.lit("*")), F.desc(F.length("term")), "term").collect())
    lexicon: list[str] = []
    for row in best:  # of terms that begin alike, the best one says it all
        stem = row["term"].rstrip("*")
        if not any(
                t[-1] == "*" and stem.startswith(t[:-1]) or row["term"][-1] == "*" and t.startswith(stem) for t in lexicon):
            lexicon.append(row["term"])
    return lexicon


@dataclass(frozen=True)
class Automaton:
    """The words at most one edit away from the terms of a lexicon."""

    letters: dict[str, int]   # column of each letter in the table; 1 is any other one
    table: np.ndarray         # next state by state and letter; state 0 is a dead end, 1 the start
    found: np.ndarray         # of each state at a word's end: 1 a term, 2 a misspelt one, 0 neither

    @classmethod
    def of(cls, lexicon: list[str]) -> Automaton:
        """Terms of five letters or more, and beginnings of six, may have one edit."""
        trie: list[dict[str, int]] = [{}]
        ends: dict[int, tuple[bool, int]] = {}
        for term in lexicon:
            node, word = 0, term.rstrip("*")
            for letter in word:
                if letter not in trie[node]:
                    trie[node][letter] = len(trie)
                    trie.append({})
                node = trie[node][letter]
            ends[node] = (term.endswith("*"), int(len(word) >= 5 + term.endswith("*")))
        letters = {c: i for i, c in enumerate(sorted({c for term in lexicon for c in term.rstrip("*")}), 2)}

        def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Beginnings that are complete stay so: place -1 is past one."""
            past = {(-1, e) for n, e in places if n >= 0 and n in ends and ends[n][0] and e <= ends[n][1]}
            return frozenset(places | past)

        def step(places: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
            to = set()
            for node, edits in places:
                if node < 0:
                    to.add((node, edits))
                    continue
                if letter in trie[node]:
                    to.add((trie[node][letter], edits))
                if not edits:  # a letter too many, a wrong one, one too few
                    to.add((node, 1))
                    for child in trie[node].values():
                        to.add((child, 1))
                        if letter in trie[child]:
                            to.add((trie[child][letter], 1))
            return closed({(n, e) for n, e in to if e == 0 or (n, 0) not in to})

        states = {frozenset(): 0, closed({(0, 0)}): 1}
        queue, rows = list(states), []
        for places in queue:
            row = [0] * (len(letters) + 2)
            for letter, at in [("", 1), *letters.items()]:
                to = step(places, letter)
                if to not in states:
                    states[to] = len(states)
                    queue.append(to)
                row[at] = states[to]
            rows.append(row)

        def verdict(places: frozenset[tuple[int, int]]) -> int:
            edits = [e for n, e in places if n < 0 or n in ends and e <= ends[n][1]]
            edits += [1 for n, e in places if n >= 0 and not e  # the last letter is missing
                      for child in trie[n].values() if child in ends and ends[child][1]]
            return 1 + min(edits) if edits else 0

        return cls(letters, np.array(rows, np.int32), np.array([verdict(p) for p in queue], np.int8))

    def columns(self) -> np.ndarray:
        """The table's column for every code point; 0 for what isn't in words."""
        kinds = character_kinds()
        columns = ((kinds == LETTER) | (kinds == DIGIT)).astype(np.uint8)
        for letter, at in self.letters.items():
            columns[ord(letter)] = at
        return columns

    def find(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and verdict of each word found, given table columns with a 0 at the end."""
        start = np.flatnonzero((letters > 0) & (np.concatenate([[0], letters[:-1]]) == 0))
        at, state, hits = start, np.ones(len(start), np.int32), []
        while len(at):
            letter = letters[at]
            ended = letter == 0
            if ended.any():
                kind = self.found[state]
                hit = ended & (kind > 0)
                hits.append((start[hit], at[hit], kind[hit]))
            state = self.table[state, letter]  # column 0 leads to the dead end
            live = state > 0
            start, at, state = start[live], at[live] + 1, state[live]
        return tuple(np.concatenate(c) for c in zip(*hits)) if hits else (start, start, start)


def is_quoted(before: str, after: str) -> bool:
    """Whether a word stands in quotation marks or after a word that reports speech."""
    marks = sum(before.count(q) for q in QUOTES)
    return marks % 2 == 1 and any(q in after for q in QUOTES) or bool(REPORTS.search(before))


def count_hits(docs: DataFrame, lexicon: list[str], column: str = "text") -> DataFrame:
    """Add the numbers of lexicon words in each whole text: ``abuse`` and ``quoted``
    ones, and ``misspelt`` and ``misspelt_quoted`` ones.  Null texts have none."""
    automaton = docs.sparkSession.sparkContext.broadcast(Automaton.of(lexicon))

    def start():
        known = automaton.value
        columns = known.columns()

        def count(rows: pa.RecordBatch) -> list:
            texts = [(t or "").lower() for t in rows.column(column).to_pylist()]
            joined = "\n".join(texts) + "\n"
            first, end, kind = known.find(columns[np.frombuffer(joined.encode("utf-32-le"), np.uint32)])
            bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
            text = np.searchsorted(bounds, first, side="right") - 1
            counts = np.zeros((len(HITS), len(texts)), np.int64)
            for a, b, k, t in zip(first.tolist(), end.tolist(), kind.tolist(), text.tolist()):
                low, high = max(bounds[t], a - CONTEXT), min(bounds[t + 1], b + CONTEXT)
                counts[2 * (k - 1) + is_quoted(joined[low:a], joined[b:high]), t] += 1
            return [pa.array(row) for row in counts]

        return count

    return add_columns(docs, ", ".join(f"{h} bigint" for h in HITS), column, start)


def score_toxicity(docs: DataFrame, labels: DataFrame, trainable: Column | None = None, threshold: float = 0.3,
                   column: str = "text") -> DataFrame:
    """Add the toxicity ``score`` of each whole text, from 0 to 1, the hits behind it
    and ``predicted``, which is 1 from ``threshold`` on.

    Lexicon and weights come from up to ``MOST_LABELLED`` rows of ``labels``
    (doc_id, toxic) for which ``trainable`` holds.  Only texts are read to
    score.  Null and empty texts get the score of texts without hits.  Without
    labels of both kinds nothing can be learned and all scores are 0.
    """
    sample = labelled_sample(docs.select("doc_id", column), labels, "toxic", MOST_LABELLED, trainable)
    lexicon = learn_lexicon(sample, column)
    scored = count_hits(docs, lexicon, column)
    if not lexicon:
        return scored.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    features = [F.log1p(h).alias(h) for h in HITS]
    rows = VectorAssembler(inputCols=list(HITS), outputCol="features").transform(
        count_hits(sample, lexicon, column).select("label", *features)).select("label", "features").cache()
    model = LogisticRegression(labelCol="label", regParam=1e-3, standardization=False).fit(rows)
    rows.unpersist()
    odds = sum((F.log1p(h) * float(w) for h, w in zip(HITS, model.coefficients)), F.lit(float(model.intercept)))
    return scored.withColumn("score", 1 / (1 + F.exp(-odds))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
