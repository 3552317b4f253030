"""Token counts that follow edits without encoding whole documents again.

A document keeps the lengths and token counts of its words in blocks, and their
sums in a segment tree.  An edit splits only the words around it anew, until
the word borders meet the old ones; the rest of the tree stays as it is.
"""

from __future__ import annotations

from collections.abc import Generator
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm.batches import add_columns
from reviewlens.llm.bpe import WORDS, Encoder, Vocabulary

BLOCK = 64
"""Words in a leaf of the tree; edits may make a leaf longer."""

CONTEXT = 3
"""Words before an edit that are split anew: how a word ends depends on at most
two characters behind it, which can be words of their own."""


class TokenTree:
    """The words of one text, with sums over any stretch of blocks."""

    def __init__(self, text: str, lengths: list[int], tokens: list[int]):
        self.text = text
        self.build([(lengths[i:i + BLOCK], tokens[i:i + BLOCK]) for i in range(0, max(len(lengths), 1), BLOCK)])

    def build(self, blocks: list[tuple[list[int], list[int]]]) -> None:
        self.blocks = blocks
        self.width = 1 << (len(blocks) - 1).bit_length()
        empty = [(0, 0)] * (self.width - len(blocks))
        self.sums = [(0, 0)] * self.width + [(sum(n), sum(t)) for n, t in blocks] + empty
        for i in range(self.width - 1, 0, -1):
            self.add_up(i)

    def add_up(self, i: int) -> None:
        (a, b), (c, d) = self.sums[2 * i], self.sums[2 * i + 1]
        self.sums[i] = (a + c, b + d)

    @property
    def n_tokens(self) -> int:
        return self.sums[1][1]

    def locate(self, at: int) -> tuple[int, int]:
        """The block that holds the character ``at``, and where the block starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        return node - self.width, start

    def edit(self, start: int, length: int, put: str) -> Generator[list[str], list[int], int]:
        """Replace ``length`` characters from ``start`` on by ``put``.

        Yields the words that were split anew, is sent their token counts, and
        returns how many characters they have.
        """
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        self.text = self.text[:start] + put + self.text[end:]
        first, base = self.locate(start)
        at = sum(border < start - base for border in accumulate(self.blocks[first][0]))
        while at < CONTEXT and first:  # the context begins in an earlier block
            first -= 1
            at += len(self.blocks[first][0])
            base -= self.sums[self.width + first][0]
        at = max(at - CONTEXT, 0)
        lengths, tokens = list(self.blocks[first][0]), list(self.blocks[first][1])
        last, old, shift = first, at, len(put) - (end - start)
        begin = border = base + sum(lengths[:at])
        words: list[str] = []
        for match in WORDS.finditer(self.text, begin):
            words.append(match[0])
            if match.end() < start + len(put):
                continue
            while border < match.end() - shift:  # pass the old words up to here
                while old == len(lengths):
                    last += 1
                    lengths += self.blocks[last][0]
                    tokens += self.blocks[last][1]
                border += lengths[old]
                old += 1
            if border == match.end() - shift:
                break
        else:  # no border met an old one
            last, old = len(self.blocks) - 1, len(lengths)
        counts = yield words
        self.replace(first, last, lengths[:at] + [len(w) for w in words] + lengths[old:],
                     tokens[:at] + counts + tokens[old:])
        return sum(map(len, words))

    def replace(self, first: int, last: int, lengths: list[int], tokens: list[int]) -> None:
        """Put the words into block ``first``, empty those up to ``last`` and update the sums."""
        if len(lengths) > 8 * BLOCK:  # much new text: deal it out to new leaves
            new = [(lengths[i:i + BLOCK], tokens[i:i + BLOCK]) for i in range(0, len(lengths), BLOCK)]
            self.build(self.blocks[:first] + new + self.blocks[last + 1:])
            return
        changed = set()
        for i in range(first, last + 1):
            self.blocks[i] = (lengths, tokens) if i == first else ([], [])
            self.sums[self.width + i] = (sum(self.blocks[i][0]), sum(self.blocks[i][1]))
            changed.add((self.width + i) // 2)
        while changed and max(changed):
            for i in changed:
                self.add_up(i)
            changed = {i // 2 for i in changed if i > 1}


def count_after_edits(docs: DataFrame, tokenizer: str, edits: str = "edits", column: str = "text") -> DataFrame:
    """Add token counts before and after the edits of each row.

    ``edits`` names an array of ``start``, ``length`` and ``put``: in order,
    each replaces ``length`` characters of the text so far by ``put``.  Null
    edits change nothing, and places beyond the text mean its end.  Added:
    ``n_tokens_before``, ``n_tokens``, and ``n_chars_read``, the characters
    that the edits made the tokenizer read again.  ``tokenizer`` is the path of
    a byte-level ``tokenizer.json``; strings that always are one token are
    ordinary text here.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(replace(Vocabulary.load(tokenizer), added={}))

    def start():
        encoder = Encoder(vocabulary.value)

        def follow(rows: pa.RecordBatch) -> list:
            texts = [t or "" for t in rows.column(column).to_pylist()]
            _, tokens, lengths, words = encoder.encode_words(texts)
            ends = np.cumsum([0, *words]).tolist()
            trees = [TokenTree(t, lengths[a:b].tolist(), tokens[a:b].tolist()) for t, a, b in zip(texts, ends, ends[1:])]
            before, read = [t.n_tokens for t in trees], [0] * len(trees)
            asked = [[e for e in row or [] if e] for row in rows.column(edits).to_pylist()]
            for step in range(max(map(len, asked), default=0)):  # the next edit of every text at once
                open_ = [(i, trees[i].edit(e[step]["start"] or 0, e[step]["length"] or 0, e[step]["put"] or ""))
                         for i, e in enumerate(asked) if step < len(e)]
                split = [next(edit) for _, edit in open_]
                counts = encoder.encode([w for row in split for w in row])[1].tolist()
                end = 0
                for (i, edit), row in zip(open_, split):
                    end += len(row)
                    try:
                        edit.send(counts[end - len(row):end])
                    except StopIteration as done:
                        read[i] += done.value
            return [before, [t.n_tokens for t in trees], read]

        return follow

    return add_columns(docs, "n_tokens_before bigint, n_tokens bigint, n_chars_read bigint", column, start)
