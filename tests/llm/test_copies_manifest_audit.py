"""Exact copies, Merkle manifests and filter audits against plain Python, on
small invented documents with nulls, empty and long texts and repeated rows."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest

from reviewlens.llm import exact_duplicates, filter_audit, grouped
from reviewlens.llm.manifest import build_manifest, fold, verify_received

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, KEEP_ID string, Fingerprint string"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def documents(n: int = 400) -> dict[int, tuple[str | None, str | None, str | None]]:
    """Text, language and source by id; a third of the texts are copies of one."""
    rng = random.Random(7)
    texts = [None, "", "Same text", "same TEXT", "Élan", "élan", "x " * 30_000]
    texts += [" ".join(rng.choice("Aa bb C# cc dd ee ff gg hh ii".split()) for _ in range(rng.choice([3, 8, 40, 90])))
              for _ in range(n - len(texts))]
    return {3 * i - 50: ("a hot text" if i % 3 == 2 and i > 10 else t, [None, "de", "en", "en", "fr"][i % 5] if i else "one",
                         None if i % 11 == 0 else f"s{i % 3}") for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, *r, len(r[0] or ""), "x", "y") for i, r in rows.items()], SCHEMA).repartition(5).cache()


def low(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_filters_give_back_what_they_counted_and_merge_without_loss():
    rng = np.random.default_rng(1)
    filters, expected = [], {}
    for size in (0, 1, 2, 500, 3000):
        values = rng.integers(0, 1 << 63, size, np.uint64) * 2
        values = np.concatenate([values, values[:size // 3], np.uint64(7 << 40) + np.arange(20, dtype=np.uint64) % 13,
                                 np.full(size, (1 << 64) - 1, np.uint64)])
        prints, counts = np.unique(values, return_counts=True)
        held = exact_duplicates.QuotientFilter.of(prints, counts)
        back = exact_duplicates.QuotientFilter.from_row(*held.to_row()).content()
        assert np.array_equal(back[0], prints) and np.array_equal(back[1], counts)
        filters.append(held)
        for p, c in zip(prints.tolist(), counts.tolist()):
            expected[p] = expected.get(p, 0) + c
    merged = exact_duplicates.merge(filters).content()
    assert dict(zip(*(x.tolist() for x in merged))) == expected


@pytest.mark.parametrize("limit", [10_000, 1])
def test_copies_equal_grouping_by_text(docs, rows, monkeypatch, limit):
    monkeypatch.setattr(grouped, "MOST_LARGE", limit)
    monkeypatch.setattr(exact_duplicates, "RANGE_ROWS", 100)
    groups: dict[str, list[int]] = {}
    for i, (text, *_) in rows.items():
        groups.setdefault(low(text), []).append(i)
    found = exact_duplicates.find_copies(docs)
    assert len({c.lower() for c in found.columns}) == len(found.columns)
    found = {r["doc_id"]: r for r in found.collect()}
    assert found.keys() == rows.keys()
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (
                max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest())
    assert {r["doc_id"] for r in exact_duplicates.drop_copies(docs).collect()} == {max(ids) for ids in groups.values()}


def test_texts_that_share_a_fingerprint_stay_apart(spark):
    table = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "AB"), (None, "ab"), (3, "AB")], "doc_id long, text string")
    marked = exact_duplicates.find_copies(table, fingerprint=len).collect()
    found = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in marked)
    assert found == [(0, 3, 4, False), (1, 3, 4, False), (2, 2, 1, True), (3, 3, 4, True), (3, 3, 4, True)]


def plain_manifest(rows) -> tuple[dict[int, str], dict, str]:
    """Leaves by id, group roots and the root."""
    def h(*parts: str) -> str:
        return sha256("".join(parts).encode()).hexdigest()

    def value(v) -> str:
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    def root(nodes: list[str]) -> str:
        while len(nodes) > 1:
            nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        return nodes[0]

    leaves = {i: h(*map(value, (i, source, lang, len(text or ""), text))) for i, (text, lang, source) in sorted(rows.items())}
    langs = sorted({r[1] for r in rows.values()}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {g: root([leaf for i, leaf in leaves.items() if rows[i][1] == g]) for g in langs}
    return leaves, groups, root(list(groups.values()))


def test_manifest_equals_a_plain_tree_and_proofs_lead_to_its_root(docs, rows):
    leaves, groups, root = plain_manifest(rows)
    built = build_manifest(docs, FIELDS)
    found = built.withColumn("folded", fold(built["leaf"], built["proof"])).collect()
    assert {r["doc_id"]: r["leaf"] for r in found} == leaves and len(found) == len(rows)
    assert all((r["subroot"], r["root"], r["folded"]) == (groups[rows[r["doc_id"]][1]], root, root) for r in found)


def test_changed_rows_fail_verification(docs, rows):
    received = docs.selectExpr("*", "if(doc_id % 2 = 0, upper(text), text) as got")
    for r in verify_received(received, FIELDS, {"text": "got"}).collect():
        text = rows[r["doc_id"]][0]
        assert r["verified"] == (r["doc_id"] % 2 != 0 or text is None or text == text.upper())


def test_manifests_of_few_repeated_and_no_rows(docs):
    one = build_manifest(docs.where("lang = 'one'"), FIELDS).collect()
    assert len(one) == 1 and one[0]["leaf"] == one[0]["root"] and one[0]["proof"] == []
    twice = docs.where("lang = 'de'").union(docs.where("lang = 'de'"))
    assert build_manifest(twice, FIELDS).select("root").distinct().count() == 1
    assert build_manifest(docs.limit(0), FIELDS).collect() == []


def test_filter_audit_equals_running_every_order(spark, docs, rows):
    labels = {i: (i % 2, int(i % 5 == 0)) for i in list(rows)[::2]}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    fails, first = {}, {}
    for i, (text, *_) in sorted(rows.items()):
        text = text or ""
        words = text.split()
        checks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                  100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), any(c in "#$%&*|" for c in text), text in first)
        first.setdefault(text, i)
        fails[i] = {f for f, failed in zip("ABCDE", checks) if failed}
    parts: dict[str, list[int]] = {}
    for i, r in rows.items():
        parts.setdefault(r[2] or "", []).append(i)
    expected = {}
    for part, ids in parts.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                redundant = sum(f in fails[i] for i in ids) - len(gone)
                left -= gone
                removed_by[f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(fails[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone)]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    found = filter_audit.audit_text_filters(docs, table).collect()
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in filter_audit.COUNTS] for r in found} == expected
    assert len(found) == len(expected)


def test_empty_tables_and_repeated_rows(docs):
    labels = docs.selectExpr("doc_id", "0 as quality", "0 as toxic")
    assert exact_duplicates.find_copies(docs.limit(0)).collect() == []
    assert filter_audit.audit_text_filters(docs.limit(0), labels).collect() == []
    assert exact_duplicates.find_copies(docs.union(docs)).where("kept").count() == 2 * exact_duplicates.find_copies(docs).where("kept").count()
    total = filter_audit.audit_text_filters(docs.union(docs), labels.union(labels)).where("step = 1 and filter_order = 'ABCDE'")
    assert sum(r["kept"] + r["removed"] for r in total.collect()) == 2 * docs.count()
