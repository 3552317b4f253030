"""The corpus operators against brute force, round trips and held-out labels, on
small invented documents with nulls, empty texts, copies and clashing columns."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from tokenizers import Tokenizer

from reviewlens.llm import bpe, near_duplicates, quality_classifier, toxicity
from reviewlens.llm.decontamination import find_benchmark_items
from reviewlens.llm.quality_classifier import classify_quality
from reviewlens.llm.quality_rules import apply_quality_rules, measure_texts
from reviewlens.llm.sharding import shard_by_bytes
from reviewlens.llm.token_counts import count_after_edits

TOKENIZER = bpe.default_tokenizer()
COLUMNS = ("doc_id long, text string, lang string, source string, Score string, TOKEN_IDS string, fingerprint string, "
           "n_words string, quality string, shard string, `group` string")
WORDS = "the of and river stone light carry under seven maple winter open signal paper cloud".split()


def invented_texts(n: int = 150) -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", "  \n ", "one", "İß é ü 漢字 🙂", "a" * 3000, "word " * 400, "x y\nx y\n\nx y"]
    while len(texts) < n:
        text = " ".join(rng.choice(WORDS) for _ in range(rng.choice([3, 12, 60, 200])))
        texts += [text, text, text + " end"] if rng.random() < 0.1 else [text + rng.choice([".", "!\n", "'s", "  "])]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", *["clash"] * 7)
            for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def labels(spark, texts):
    return spark.createDataFrame([(i, i % 2, None) for i in texts], "doc_id long, quality int, toxic int")


def test_token_ids_equal_the_tokenizers_library(docs, texts):
    reference = Tokenizer.from_file(TOKENIZER)
    rows = bpe.decode_texts(bpe.encode_texts(docs, TOKENIZER), TOKENIZER).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == reference.encode(text, add_special_tokens=False).ids
        assert row["n_tokens"] == len(row["token_ids"]) and row["decoded"] == text


def test_words_split_like_the_library_in_random_texts():
    reference, encoder = Tokenizer.from_file(TOKENIZER), bpe.Encoder(bpe.Vocabulary.load(TOKENIZER))
    rng = random.Random(1)
    texts = ["".join(rng.choice("  \n\t''streld1é!<|endoftext|>") for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += ["a <|endoftext|>  b", "<|endoftext|><|endoftext|>", "aaaaaaa" * 9]
    ids, counts = encoder.encode(texts)
    expected = [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == [i for row in expected for i in row] and counts.tolist() == [len(row) for row in expected]


def test_edited_counts_equal_a_new_count(spark):
    reference, rng, rows, expected = Tokenizer.from_file(TOKENIZER), random.Random(3), [(0, None, None)], [0]
    for i in range(1, 300):
        text = edited = "".join(rng.choice("ab  \n's1,é") for _ in range(rng.choice([0, 3, 30, 900])))
        edits = []
        for _ in range(rng.randrange(5)):
            at, length = rng.randrange(-2, len(edited) + 5), rng.choice([0, 1, 5, 200])
            put = "".join(rng.choice("ab  's1") for _ in range(rng.choice([0, 1, 4, 1200])))
            edits.append((at, length, put))
            at = min(max(at, 0), len(edited))
            edited = edited[:at] + put + edited[at + length:]
        rows.append((i, text, edits))
        expected.append(len(reference.encode(edited, add_special_tokens=False).ids))
    table = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start int, length int, put string>>")
    counted = {r["doc_id"]: r["n_tokens"] for r in count_after_edits(table, TOKENIZER).collect()}
    assert [counted[i] for i in range(300)] == expected


def simhash(text: str | None) -> int:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(1, len(words))))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [1000, 1])
def test_near_duplicate_groups_equal_all_pairs(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    prints = {i: simhash(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            changed |= low < group[a]
            group[a] = min(low, group[a])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows} == {
        i: (prints[i], group[i]) for i in prints}
    kept = near_duplicates.keep_first_of_groups(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_one_bit_links_in_a_crowd_need_a_fingerprint_that_occurs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 1)
    prints = spark.createDataFrame([(1,), (2,), (12,), (13,)], "fingerprint long")
    links = near_duplicates.link_fingerprints(prints, distance=1).collect()
    assert {frozenset(link) for link in links} == {frozenset((12, 13))}


def test_benchmark_passages_equal_a_scan(spark, docs, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    items = {"a": texts[20], "b": "ONE", "c": "the of", "d": None, "e": "", None: texts[31]}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for row in find_benchmark_items(docs, table).collect():
        words, hit, found = split(texts[row["doc_id"]]), set(), set()
        for item, text in items.items():
            asked = split(text)
            for k in range(max(len(asked) - 9, min(len(asked), 1))):
                window = asked[k:k + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(item)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(words), len(hit), sorted(found - {None}))


def test_proximity_finds_a_passage_with_an_extra_word(spark):
    table = spark.createDataFrame([("q", "alpha beta gamma delta epsilon")], "item_id string, text string")
    near = spark.createDataFrame([(1, "so alpha beta new gamma delta epsilon"), (2, "alpha gamma")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in find_benchmark_items(near, table).collect()}
    assert not found[1]["contaminated"] and found[1]["matches"][0]["item_id"] == "q" and not found[2]["matches"]


def test_text_statistics_equal_a_scan(docs, texts):
    for row in measure_texts(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_rules_reject_an_outlier_and_keep_the_rest(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(40, 200))) for _ in range(300)]
    texts.append(" ".join("$$ | ##" for _ in range(3)) + " " + " ".join(f"%{i}% |" for i in range(60)))
    table = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in apply_quality_rules(table).where("not kept").collect()] == [300]


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = shard_by_bytes(docs, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    sizes, slots, places = [0] * 4, [[] for _ in range(4)], {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
    assert max(sizes) < 1.25 * sum(sizes) / 4 and all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_shards_are_even_around_copies_of_nearly_a_shard(spark):
    texts = ["x" * 99] * 90 + [f"{i:049d}" for i in range(110)] + [f"{i:0199d}" for i in range(27)]
    table = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string")
    rows = shard_by_bytes(table, 2).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in (0, 1)]
    assert sum(sizes) == 19_900 and max(sizes) <= 10_150
    assert len({r["shard"] for r in rows if r["doc_id"] < 90}) == 1


def test_automaton_accepts_words_one_edit_away():
    known = toxicity.Automaton.of(["rotten", "foul*", "bad"])
    columns = known.columns()

    def verdict(word: str) -> int:
        found = known.find(columns[[ord(c) for c in word + "\n"]])
        return int(found[2][0]) if len(found[2]) else 0

    assert [verdict(w) for w in ("rotten", "roten", "rottten", "rotxen", "otten", "rotte", "rotxxn")] == [1, 2, 2, 2, 2, 2, 0]
    assert [verdict(w) for w in ("foulest", "foul", "fowlest", "bad", "bat", "good")] == [1, 1, 0, 1, 0, 0]


def test_toxic_words_are_learned_and_quotations_counted_apart(spark):
    # Invented insults; documents from 200 on are not labelled.
    rows = [(i, " ".join([*WORDS, "you grubworm" if i % 4 == 0 else "you friend", str(i)])) for i in range(200)]
    rows += [(200, "what a grubwrm you are"), (201, 'they said "grubworm" again'), (202, "a friend"), (203, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(table, labelled).collect()}
    assert all(scored[i]["predicted"] == (i % 4 == 0) for i in range(200))
    assert (scored[200]["misspelt"], scored[201]["quoted"], scored[201]["abuse"]) == (1, 1, 0)
    assert scored[202]["score"] == scored[203]["score"] < 0.3


def test_classifier_tells_junk_from_prose(spark):
    rng = random.Random(4)
    rows = []
    for i in range(240):  # invented prose, and tables of symbols
        words = [rng.choice(WORDS) + ("" if i % 3 else "%% |") for _ in range(rng.randrange(20, 90))]
        rows.append((i, " ".join(words), "en", f"s{i % 5}"))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labelled = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)], "doc_id long, quality int")
    judged = classify_quality(table, labelled).where("doc_id >= 160").collect()
    assert sum(r["kept"] == (r["doc_id"] % 3 > 0) for r in judged) >= 78


def test_all_confident_documents_teach_the_classifier(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality_classifier, "fit", lambda rows, view, fit=quality_classifier.fit: (
        sizes.append(rows.count()), fit(rows, view))[1])
    table = spark.range(15_000).selectExpr(  # invented prose, and rows of symbols
        "id as doc_id", "if(id % 2 = 0, 'river stone under the maple', '%% | ## $$ | %%') as text", "'en' as lang",
        "if(id % 2 = 0, 'book', 'dump') as source")
    labelled = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(200)], "doc_id long, quality int")
    assert classify_quality(table, labelled).where("kept <> (doc_id % 2 = 0)").count() == 0
    assert sum(size >= 14_800 for size in sizes) == 3  # all but the first fit and the calibration


def test_every_operator_takes_odd_rows_and_empty_tables(spark, docs, no_docs, labels):
    items = spark.createDataFrame([], "item_id long, text string")
    operators = {
        "classifier": lambda d: classify_quality(d, labels), "toxicity": lambda d: toxicity.score_toxicity(d, labels),
        "rules": apply_quality_rules, "contamination": lambda d: find_benchmark_items(d, items),
        "tokens": lambda d: bpe.encode_texts(d, TOKENIZER), "groups": near_duplicates.near_duplicate_groups,
        "shards": lambda d: shard_by_bytes(d, 16)}
    for name, operator in operators.items():
        assert operator(no_docs).collect() == [], name
        twice = operator(docs.union(docs.where("doc_id < 5")))
        assert twice.count() == docs.count() + 5, name
        assert len({c.lower() for c in twice.columns}) == len(twice.columns), name


def test_every_term_with_enough_evidence_enters_the_lexicon(spark):
    rng = random.Random(8)
    insults = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(90)]  # invented
    rows = [(" ".join([*WORDS, *insults[i % 9 * 10:i % 9 * 10 + 10], str(i)]), 1) for i in range(180)]
    rows += [(" ".join([*WORDS, str(i)]), 0) for i in range(200, 380)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert all(any(word.startswith(term.rstrip("*")) for term in lexicon) for word in insults) and len(lexicon) > 60


def test_long_words_of_equal_polynomials_stay_apart(spark):
    # The Thue-Morse word and its complement agree in every polynomial hash modulo 2^64.
    words = ["".join("ab"[(i.bit_count() + flip) % 2] for i in range(4096)) for flip in (0, 1)]
    reference = Tokenizer.from_file(TOKENIZER)
    ids, counts = bpe.Encoder(bpe.Vocabulary.load(TOKENIZER)).encode(words)
    assert [ids[:counts[0]].tolist(), ids[counts[0]:].tolist()] == [reference.encode(w, add_special_tokens=False).ids for w in words]
    item = spark.createDataFrame([("q", words[0])], "item_id string, text string")
    found = find_benchmark_items(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string"), item).collect()
    assert {r["doc_id"]: r["contaminated"] for r in found} == {0: True, 1: False}


def test_near_matches_are_found_beside_exact_ones_and_in_their_own_document(spark):
    item = spark.createDataFrame([("q", "alpha beta gamma delta epsilon")], "item_id string, text string")
    texts = ["alpha beta gamma delta alone", "alpha beta gamma epsilon delta", "alpha beta gamma delta epsilon then alpha beta new gamma delta epsilon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: [(m["exact"], m["first"]) for m in r["matches"]] for r in find_benchmark_items(docs, item, slop=3).collect()}
    assert found[0] == [] and [e for e, _ in found[1]] == [False]
    assert found[2][0] == (True, 0) and any(not exact and first >= 5 for exact, first in found[2])
