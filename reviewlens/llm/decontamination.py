"""Finding benchmark passages in training documents with positional postings.

The index is partitioned by document: each slice of documents gets postings
lists of the word positions of every benchmark term.  The windows of the
benchmark items are looked up in it from their rarest term on; lists of the
other terms, shifted by their places in the window, are intersected with it.
Documents never move, and a term that most documents hold costs nothing unless
a window has no rarer one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import add_columns, without
from reviewlens.llm.spans import hash_spans

ITEM_BYTES = 32 << 20
"""Benchmark text that is sent to the executors at once; more is searched in turns."""

#: Bytes of words, with A-Z in lower case: digits, letters and all beyond ASCII; others are 0.
WORD_BYTES = np.zeros(256, np.uint8)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    WORD_BYTES[_low:_high + 1] = np.arange(_low, _high + 1)
WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one after another, and each text's number of words."""
    data = WORD_BYTES[np.frombuffer(b" ".join(t or b"" for t in texts) + b" ", np.uint8)]
    inside = np.concatenate([[False], data != 0])
    change = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = change[::2], change[1::2]
    bounds = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
    return hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, bounds))


@dataclass(frozen=True)
class Windows:
    """The word windows of benchmark items."""

    terms: np.ndarray    # hashes of all words of the items, sorted
    places: np.ndarray   # index in terms of each word of each window, a row a window
    lengths: np.ndarray  # words in each window; the places behind them count for nothing
    items: np.ndarray    # index in ids of the item of each window
    ids: list[str | None]

    @classmethod
    def of(cls, rows: list[tuple[str | None, str]], size: int) -> Windows:
        hashes, counts = word_hashes([text.encode() for _, text in rows])
        terms, place = np.unique(hashes, return_inverse=True)
        windows = np.maximum(counts - size + 1, np.minimum(counts, 1))
        items = np.repeat(np.arange(len(rows)), windows)
        first = np.arange(len(items)) - np.repeat(np.cumsum(windows) - windows, windows)
        lengths = np.minimum(counts, size)[items]
        at = ((np.cumsum(counts) - counts)[items] + first)[:, None] + np.minimum(np.arange(size), lengths[:, None] - 1)
        return cls(terms, place[at] if len(at) else np.empty((0, size), np.int64), lengths, items, [i for i, _ in rows])


class Postings:
    """Word positions of the benchmark terms in a slice of documents."""

    def __init__(self, texts: list[bytes | None], windows: Windows, gap: int):
        hashes, self.counts = word_hashes(texts)
        self.first = np.cumsum(self.counts + gap) - self.counts - gap  # position of each text's first word
        position = np.arange(len(hashes)) + np.repeat(np.arange(len(texts)) * gap, self.counts)
        self.reach = int(position[-1]) + 2 * gap if len(position) else 1
        at = np.searchsorted(windows.terms, hashes)
        found = np.flatnonzero(np.append(windows.terms, np.uint64(0))[at] == hashes)
        found = found[at[found] < len(windows.terms)]
        #: One sorted list of all postings: term * reach + position.
        self.keys = np.sort(at[found] * self.reach + position[found])
        self.starts = np.searchsorted(self.keys, np.arange(len(windows.terms) + 1) * self.reach)

    def find(self, windows: Windows, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows, the positions where they start and those of their rarest word: every
        word stands at most ``slop`` words from where the phrase has it, the rarest exactly there."""
        sizes = np.diff(self.starts)[windows.places]
        live = np.flatnonzero(sizes.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
        order = np.argsort(sizes[live], axis=1, kind="stable")
        places = windows.places[live]
        rarest = places[np.arange(len(live)), order[:, 0]]
        lists = np.diff(self.starts)[rarest]
        row = np.repeat(np.arange(len(live)), lists)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(lists) - lists, lists)
        offset = np.minimum(order, windows.lengths[live][:, None] - 1)
        anchor = self.keys[self.starts[rarest][row] + nth] - rarest[row] * self.reach
        start = anchor - offset[row, 0]
        for k in range(1, places.shape[1]):  # from rare to frequent
            if not len(row):
                break
            place = offset[row, k]
            wanted = places[row, place] * self.reach + start + place
            at = np.minimum(np.searchsorted(self.keys, wanted - slop), len(self.keys) - 1)
            kept = (self.keys[at] >= wanted - slop) & (self.keys[at] <= wanted + slop)
            row, start, anchor = row[kept], start[kept], anchor[kept]
        return live[row], start, anchor


def merge_runs(doc: np.ndarray, item: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the overlapping or touching stretches of each document and item."""
    order = np.lexsort((first, item, doc))
    doc, item, first, last = doc[order], item[order], first[order], last[order]
    opens = np.ones(len(doc), bool)  # windows of an item are equally long, so ends rise with starts
    opens[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1] + 1)
    at = np.flatnonzero(opens)
    return doc[at], item[at], first[at], last[np.append(at[1:], len(doc)) - 1] if len(at) else last


def search(docs: DataFrame, rows: list[tuple[str | None, str]], size: int, slop: int, column: str) -> DataFrame:
    """Add ``n_words`` and the ``matches`` of one block of benchmark items."""
    windows = docs.sparkSession.sparkContext.broadcast(Windows.of(rows, size))

    def start():
        known = windows.value

        def find(part: pa.RecordBatch) -> list:
            index = Postings(part.column(column).cast(pa.large_binary()).to_pylist(), known, size + slop + 1)
            matches: list[list[dict]] = [[] for _ in range(part.num_rows)]
            phrases: dict[tuple[int, int], list[tuple[int, int]]] = {}
            for exact in (True, False) if slop and len(known.terms) else (True,):
                if not len(index.keys):
                    break
                window, begin, anchor = index.find(known, 0 if exact else slop)
                doc = np.searchsorted(index.first, anchor, side="right") - 1
                begin = begin - index.first[doc]
                first, last = np.maximum(begin, 0), np.minimum(begin + known.lengths[window], index.counts[doc]) - 1
                for d, i, a, b in zip(*(x.tolist() for x in merge_runs(doc, known.items[window], first, last))):
                    if exact:
                        phrases.setdefault((d, i), []).append((a, b))
                    elif any(a >= x - slop and b <= y + slop for x, y in phrases.get((d, i), ())):
                        continue  # the exact match itself
                    matches[d].append({"item_id": known.ids[i], "exact": exact, "first": a, "last": b})
            return [pa.array(index.counts, pa.int64()), matches]

        return find

    return add_columns(docs, "n_words bigint, matches array<struct<item_id string, exact boolean, first int, last int>>",
                       column, start)


def find_benchmark_items(docs: DataFrame, items: DataFrame, size: int = 10, slop: int = 2,
                         column: str = "text") -> DataFrame:
    """Add where passages of ``items`` (item_id, text) stand in each document.

    Words are runs of letters, digits and characters beyond ASCII, in lower
    case for A-Z.  A window is ``size`` words in a row of an item, or all words
    of a shorter item.  Added columns:

    * ``n_words``: words of the document; null and empty texts have none
    * ``matches``: stretches of document words (first and last, from 0) with
      windows of an item, word for word (``exact``) or, for the others, with
      every word at most ``slop`` places off
    * ``n_hit``: words inside exact matches; ``item_ids``: their items, sorted;
      ``contaminated``: whether there are any

    Items without words match nothing; repeated items count once, and one
    without an id marks words only.  Items go to the executors in blocks of
    ``ITEM_BYTES``; each further block searches the documents once more.
    """
    asked = items.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // ITEM_BYTES
    found, names = without(docs, "matches"), []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        name = f"matches of block {block}"
        found = search(found, [tuple(r) for r in rows], size, slop, column).withColumnRenamed("matches", name)
        names.append(name)
    matches = reduce(lambda a, b: F.concat(a, b), [F.col(f"`{n}`") for n in names])
    exact = F.filter("matches", lambda m: m["exact"])
    words = F.flatten(F.transform(exact, lambda m: F.sequence(m["first"], m["last"])))
    found = without(found.withColumn("matches", matches), *names)
    return found.withColumns({
        "n_hit": F.size(F.array_distinct(words)).cast("long"),
        "item_ids": F.array_sort(F.array_distinct(F.filter(F.transform(exact, lambda m: m["item_id"]),
                                                           lambda i: i.isNotNull()))),
        "contaminated": F.size(exact) > 0})
