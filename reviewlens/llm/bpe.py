"""Byte-level BPE encoding and decoding in batched merge rounds.

The distinct words of many texts lie in one flat array of symbols.  A round
merges the lowest-ranked pair of every word at once; ranks come from a binary
search over sorted pair keys, repeated only where a merge made new pairs.
"""

from __future__ import annotations

import json
import os
import sys
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reviewlens.llm.batches import add_columns
from reviewlens.llm.spans import gather, hash_spans

#: How byte-level BPE splits text before merging: contractions, letters,
#: digits and other symbols, each with one leading space, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      r"| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, DIGIT, SPACE = range(4)
NO_PAIR = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def character_kinds() -> np.ndarray:
    """The kind of every code point: LETTER, DIGIT, SPACE or OTHER."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    kinds[0xD800:0xE000] = OTHER
    return kinds


@dataclass(frozen=True)
class Vocabulary:
    """Arrays that encode and decode one byte-level BPE vocabulary."""

    byte_ids: np.ndarray       # id of each single byte
    pair_keys: np.ndarray      # left id * size + right id, sorted
    pair_ranks: np.ndarray     # merge rank of each key
    merged_ids: np.ndarray     # id that the merge of each rank makes
    token_bytes: np.ndarray    # bytes of all tokens, one after another
    token_starts: np.ndarray   # where each id's bytes start; one more at the end
    kinds: np.ndarray          # kind of each code point: letter, digit, space or other
    added: dict[str, int]      # strings that always are one token

    @property
    def size(self) -> int:
        return len(self.token_starts) - 1

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a ``tokenizer.json`` file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids, letters = stored["model"]["vocab"], byte_letters()
        added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        size = max([*ids.values(), *added.values()]) + 1
        tokens = [b""] * size
        for token, i in ids.items():
            tokens[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            tokens[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        keys = np.array([ids[a] * size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        return cls(
            byte_ids=np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32),
            pair_keys=keys[order], pair_ranks=order.astype(np.int32),
            merged_ids=np.array([ids[a + b] for a, b in pairs], np.int32),
            token_bytes=np.frombuffer(b"".join(tokens), np.uint8),
            token_starts=np.cumsum([0, *map(len, tokens)]), kinds=character_kinds(), added=added)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, NO_PAIR where they don't merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)


def merge_words(data: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the words whose bytes lie in ``data``, one after another, and
    each word's number of tokens; no word is empty."""
    word = np.repeat(np.arange(len(lengths)), lengths)
    symbols = vocabulary.byte_ids[data]
    ranks = np.full(len(symbols), NO_PAIR, np.int32)
    inner = np.flatnonzero(word[:-1] == word[1:])
    ranks[inner] = vocabulary.ranks(symbols[inner], symbols[inner + 1])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
        open_ = lowest < NO_PAIR
        if not open_.all():  # words without a pair to merge are ready
            done.append((word[~open_], symbols[~open_]))
            word, symbols, ranks, lowest = word[open_], symbols[open_], ranks[open_], lowest[open_]
            if not len(symbols):
                break
        at = np.flatnonzero(ranks == lowest)
        if len(at) > 1:  # in a row of equal symbols every second pair merges
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        symbols[at] = vocabulary.merged_ids[ranks[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        merged = at - np.arange(len(at))
        word, symbols, ranks = word[keep], symbols[keep], ranks[keep]
        new = np.concatenate([merged, merged[merged > 0] - 1])
        ranks[new] = NO_PAIR
        new = new[new + 1 < len(word)]
        new = new[word[new] == word[new + 1]]
        ranks[new] = vocabulary.ranks(symbols[new], symbols[new + 1])
    owner = np.concatenate([w for w, _ in done]) if done else np.empty(0, np.int64)
    ids = np.concatenate([s for _, s in done]) if done else np.empty(0, np.int32)
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))


def word_starts(codes: np.ndarray, edges: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Whether a word of WORDS starts at each character, as ``edges`` one longer than ``codes``.

    ``codes`` holds the code points of many texts, one after another; ``edges``
    is true where a text starts and at the end.
    """
    kind = kinds[codes]
    space, starts = kind == SPACE, edges.copy()
    # A run of one kind is a word and takes one blank before it along; of white
    # space before something else, the last character stands apart.
    starts[1:-1] |= (kind[1:] != kind[:-1]) & (space[1:] | (codes[:-1] != 0x20))
    starts[:-2] |= space[:-1] & ~space[1:] & ~edges[1:-1]
    quotes = np.flatnonzero(starts[:-1] & (codes == ord("'")))
    for ending in CONTRACTIONS:
        at = quotes
        for i, letter in enumerate(ending, 1):
            at = at[~edges[at + i]]
            at = at[codes[at + i] == ord(letter)]
        for i in range(1, len(ending) + 1):
            starts[at + i] = False
        starts[at + len(ending) + 1] = True
    return starts


class Encoder:
    """Encodes many texts at once and keeps the tokens of words it has met."""

    KEPT = 500_000
    """Distinct words kept from one call to the next, to bound memory."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        """Know only the strings that always are one token."""
        words = [w.encode() for w in self.vocabulary.added]
        self.tokens = np.fromiter(self.vocabulary.added.values(), np.int32, len(words))
        self.hashes, self.first = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)
        bounds = np.cumsum([0, *map(len, words)])
        self.keep(hash_spans(np.frombuffer(b"".join(words), np.uint8), bounds[:-1], bounds[1:]), np.arange(len(words)),
                  np.ones(len(words), np.int64))

    def keep(self, hashes: np.ndarray, first: np.ndarray, counts: np.ndarray) -> None:
        """Add words, by the places of their tokens, in the order of their hashes."""
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every)
        self.hashes = every[order]
        self.first = np.concatenate([self.first, first])[order]
        self.counts = np.concatenate([self.counts, counts])[order]

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return at, self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def places(self, hashes: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where each word is kept; words not met before are encoded first."""
        word, distinct = pd.factorize(hashes)
        sample = np.empty(len(distinct), np.int64)
        sample[word[::-1]] = np.arange(len(word))[::-1]
        at, known = self.lookup(distinct)
        if len(self.hashes) + np.count_nonzero(~known) > self.KEPT:
            self.forget()
            at, known = self.lookup(distinct)
        if not known.all():
            new = sample[~known]
            lengths = np.diff(bounds)[new]
            tokens, counts = merge_words(gather(data, bounds[new], lengths), lengths, self.vocabulary)
            self.keep(distinct[~known], len(self.tokens) + np.cumsum(counts) - counts, counts)
            self.tokens = np.concatenate([self.tokens, tokens])
            at, _ = self.lookup(distinct)
        return at[word]

    def encode_words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another; each word's number of tokens
        and of characters; each text's number of words."""
        texts = [t or "" for t in texts]
        joined = "".join(texts)
        data = np.frombuffer(joined.encode(), np.uint8)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_bounds = np.cumsum([0, *map(len, texts)])
        edges = np.zeros(len(codes) + 1, bool)
        edges[text_bounds] = True
        whole = [m.span() for m in self.added.finditer(joined)]
        whole = [(a, b) for a, b in whole if not edges[a + 1:b].any()]
        for a, b in whole:
            edges[[a, b]] = True
        starts = word_starts(codes, edges, self.vocabulary.kinds)
        for a, b in whole:
            starts[a + 1:b] = False
        words = np.flatnonzero(starts)
        bounds = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))[words]
        at = self.places(hash_spans(data, bounds[:-1], bounds[1:]), data, bounds)
        counts = self.counts[at]
        return (gather(self.tokens, self.first[at], counts), counts, np.diff(words),
                np.diff(np.searchsorted(words, text_bounds)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and each text's number of tokens."""
        ids, counts, _, words = self.encode_words(texts)
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *words])])


def decode(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """The text of each run of ``counts`` ids; ids outside the vocabulary have no text,
    bytes that aren't UTF-8 become U+FFFD."""
    valid = (ids >= 0) & (ids < vocabulary.size)
    known = np.where(valid, ids, 0)
    lengths = np.where(valid, np.diff(vocabulary.token_starts)[known], 0)
    data = gather(vocabulary.token_bytes, vocabulary.token_starts[known], lengths).tobytes()
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


def encode_texts(docs: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """Add the token ids of each text: ``token_ids`` array<int> and ``n_tokens`` long.

    ``tokenizer`` is the path of a ``tokenizer.json`` file, read here and sent
    to the executors.  Texts are encoded whole; null counts as empty and has
    no ids.  Repeated rows give repeated results.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer))

    def start():
        encoder = Encoder(vocabulary.value)

        def encode(rows: pa.RecordBatch) -> list:
            ids, counts = encoder.encode(rows.column(column).to_pylist())
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32())), pa.array(counts, pa.int64())]

        return encode

    return add_columns(docs, "token_ids array<int>, n_tokens bigint", column, start)


def decode_texts(encoded: DataFrame, tokenizer: str, column: str = "token_ids", slice_by: str = "text") -> DataFrame:
    """Add ``decoded``, the text of each row's token ids (null ids: empty).

    ``slice_by`` names a text column of about the decoded size; rows are
    handled in slices of bounded size by it.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer))

    def start():
        def text(rows: pa.RecordBatch) -> list:
            ids = rows.column(column)
            counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            return [decode(ids.flatten().to_numpy(zero_copy_only=False), counts, vocabulary.value)]

        return text

    return add_columns(encoded, "decoded string", slice_by, start)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
