"""The regex field parser against an independent parse with Python's
HTMLParser, over every record of the test tables."""

from __future__ import annotations

import os
import string
from html.parser import HTMLParser

import pandas as pd
import pytest

from reviewlens.plans import ingest_jobs
from reviewlens.sources.review_tree import parse_fields

ENTITIES = {"lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": "\u00a0", "amp": "&"}


class ReviewFields(HTMLParser):
    """Direct children of <review> with their text; inner tags dropped, the
    six entities decoded and any other entity kept as written.  A child that
    is never closed doesn't count."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.stack: list[str] = []
        self.fields: dict[str, str] = {}
        self.name: str | None = None
        self.parts: list[str] = []

    def _close_field(self):
        if self.name is not None:
            self.fields.pop(self.name, None)
            self.fields[self.name] = "".join(self.parts)
        self.name, self.parts = None, []

    def handle_starttag(self, tag, attrs):
        if self.stack == ["review"] and self.name is None:
            self.name, self.parts = tag, []
        self.stack.append(tag)

    def handle_endtag(self, tag):
        if tag in self.stack:
            while self.stack:
                top = self.stack.pop()
                if len(self.stack) == 1 and top == self.name:
                    if top == tag:
                        self._close_field()
                    self.name, self.parts = None, []
                if top == tag:
                    break

    def handle_data(self, data):
        if self.name is not None:
            self.parts.append(data)

    def handle_entityref(self, name):
        self.handle_data(ENTITIES.get(name, f"&{name};"))

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def letters_and_marks(text: str) -> str:
    """Lower-case letters, digits and ``.?!``; all else separates words, runs of dots are one."""
    kept: list[str] = []
    for c in text.lower():
        c = c if c in string.ascii_lowercase + string.digits + ".?!" else " "
        if not (c in ". " and kept and kept[-1] == c):
            kept.append(c)
    return "".join(kept).strip(" ")


def python_fields(record: str, mode: str) -> dict[str, str]:
    parser = ReviewFields()
    parser.feed(record[record.index("<review>"):])
    parser.close()
    out = {}
    for k, v in parser.fields.items():
        if mode == "strip":
            v = v.strip()
        elif mode == "clean":
            v = letters_and_marks(v)
        out[k] = v
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mode", ["strip", "raw", "clean"])
def test_fields_match_html_parse(spark, data_dir, folder, mode):
    root = os.path.join(data_dir, folder)
    got = getattr(ingest_jobs, f"parse_fields_{mode}")(spark, root).toPandas()
    records = pd.read_parquet(os.path.join(root, "review_records.parquet"))
    records = records[records.record.str.contains("<review>", regex=False)]
    assert len(got) == len(records)
    fields = dict(zip(got.record_id, got.fields))
    for record_id, record in zip(records.record_id, records.record):
        assert dict(fields[record_id]) == python_fields(record, mode), record_id


def test_a_record_is_parsed_once_for_all_its_fields(spark):
    # A made-up record with a repeated tag.
    records = spark.createDataFrame([("<review><a>1</a><b>2</b><a>3</a></review>",), (None,)], "record string")
    parsed = parse_fields(records, "record", "strip", "fields")
    assert [r["fields"] for r in parsed.select("fields").collect()] == [{"a": "3", "b": "2"}, None]
    assert parsed._jdf.queryExecution().analyzed().toString().count("regexp_extract_all") == 2
