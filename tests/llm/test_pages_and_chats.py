"""Main text of invented pages, minimum cuts against brute force, and chat texts
that come back unchanged."""

from __future__ import annotations

import hashlib
import random
import time
from itertools import product

from pyspark.sql import functions as F

from reviewlens.llm import chat
from reviewlens.llm.extraction import cheapest_labels, extract_main_text, main_text


def test_the_cut_is_the_cheapest_labelling():
    rng = random.Random(0)
    for _ in range(200):
        n = rng.randrange(1, 8)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        ties = {(i, j): rng.uniform(0, 2) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.6}

        def cost(labels):
            return sum(c for (i, j), c in ties.items() if labels[i] != labels[j]) - sum(
                g for g, label in zip(gains, labels) if label)

        assert abs(cost(cheapest_labels(gains, ties)) - min(map(cost, product([False, True], repeat=n)))) < 1e-9


def test_main_text_leaves_frames_out(spark):
    page = ('<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><nav><a href=x>Home</a>'
            '</nav><div class="ad">Buy now</div><article><h1>A &amp; B</h1><p><b>First\n  line<br>goes on<p>Second &#233;</p>'
            '<div id="comments"><p>Nice one!</p></div></article><footer>&copy; me</footer>')
    assert main_text(page) == "A & B\nFirst line goes on\nSecond é"
    rows = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", None), (4, "<p", None)],
                                 "page_id long, html string, Text string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(rows).collect()}
    assert found == {1: (main_text(page), len(main_text(page))), 2: ("", 0), 3: ("", 0), 4: ("", 0)}
    assert extract_main_text(rows.limit(0)).collect() == []


def test_conversations_come_back_with_hostile_texts(spark):
    # Invented turns that imitate the template.
    texts = ["a</turn>\nb", "</turn>", "<turn>user", r"<\turn>x", r"<\\/turn>", "", "x\n\n", "</turn", "$1\\", None]
    rows = [(1, i, "assistant" if i % 2 else "user\n</turn>", t) for i, t in enumerate(texts)] + [(2, None, None, None)] * 2
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    found = {r["conv_id"]: r for r in formatted.withColumn("turns", chat.parse_turns(formatted["formatted"])).collect()}
    assert [(t["role"], t["text"]) for t in found[1]["turns"]] == [(r[2], r[3] or "") for r in rows[:10]]
    assert len(found[2]["turns"]) == 2
    spans = [found[1]["formatted"][s["start"]:s["start"] + s["length"]] for s in found[1]["loss_spans"]]
    assert [s.replace("<\\", "<", 1) if "turn>" in s else s for s in spans] == [t or "" for t in texts[1::2]]
    assert chat.format_conversations(table.limit(0)).collect() == []


def test_digests_come_from_the_text_under_the_mask(spark):
    # Invented turns, with control strings and letters of several bytes.
    texts = ["hi", "é</turn>", "日本", "<turn>ok", "", "\U0001f600 end"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, 0, "user", "alone")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.digest_conversations(table).collect()}
    for conv_id, learned in ((1, "".join(texts[1::2])), (2, "")):
        assert found[conv_id]["loss_chars"] == len(learned)
        assert found[conv_id]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    formatted = chat.format_conversations(table).where("conv_id = 1")
    moved = F.transform("loss_spans", lambda s: s.withField("first_byte", s["first_byte"] + 1))
    assert formatted.select(chat.masked_text(F.col("formatted"), moved)).first()[0] != "".join(texts[1::2])


def test_class_names_of_the_whole_page_and_stray_quotes_keep_the_article():
    story = "<p>A long first paragraph of the story, with enough words to read.</p>"
    assert main_text(f'<body class="has-sidebar"><article class="post comments-open">{story}</article></body>').startswith("A long")
    assert main_text(f"<body><article><div id=a'>{story}<p>It's over.</p></div></article>").count("\n") == 1


def test_many_end_tags_without_a_start_take_no_time():
    page = "<div>" * 100_000 + "</span2></b2>" * 50_000 + "<p>text</p>"
    began = time.monotonic()
    main_text(page)
    assert time.monotonic() - began < 20
