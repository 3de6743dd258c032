import re

import pytest

from slabstat.llm import licenses as L

BASE = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def plain(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), sorted((i, label) for label, phrase in BASE.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def phrases(row):
    return sorted((m.word, m.label) for m in row.matches if m.label in BASE)


def test_phrases_match_a_plain_search(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in L.license_matches(docs).collect():
        assert (r.n_words, phrases(r)) == plain(texts[r.doc_id])


TEXTS = [None, "", "cc", "CC\n-BY cc by cc cc by", "by cc", "All rights  reserved. all rights", "é cc by é", "x " * 40000 + "cc by",
         "General Public License general public license", "CCBY c c by", "cc by"]


def test_odd_texts(spark, documents):
    docs = documents(list(enumerate(TEXTS)) + [(3, TEXTS[3]), (None, "cc by")]).withColumnRenamed("n_chars", "n_words")
    rows = L.license_matches(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        assert (r.n_words, phrases(r)) == plain("cc by" if r.doc_id is None else TEXTS[r.doc_id])
    assert L.license_matches(docs.limit(0)).collect() == []


@pytest.mark.parametrize("notice", L.NOTICES, ids=lambda t: t.label)
def test_notices(spark, documents, notice):
    broken = notice.text.replace(notice.key, " other ".join(notice.key.split()))
    rows = L.license_matches(documents([(1, f"Intro. {notice.text.upper()}!"), (2, broken)])).collect()
    found = {r.doc_id: {m.label for m in r.matches} for r in rows}
    assert notice.label in found[1] and notice.label not in found[2]


def test_notice_without_its_rarest_words(spark, documents):
    """Four of 21 words differ, which occur in no text or in the fewest."""
    notice = next(t.text for t in L.NOTICES if t.label == "bsd")
    changed = notice
    for word in ("redistribution", "permitted", "provided", "conditions"):
        changed = changed.replace(word, "other")
    for rows in ([(1, changed)], [(1, changed), (2, notice)]):
        found = {r.doc_id: [(m.label, m.share) for m in r.matches] for r in L.license_matches(documents(rows)).collect()}
        assert found[1] == [("bsd", 17 / 21)]


@pytest.mark.parametrize("text,labels", [
    ("GNU General Public License, version 2", {"gpl-2.0"}),
    ("GNU Lesser General Public License version 3", {"lgpl-3.0"}),
    ("GNU Lesser General Public License, version 2.1", {"lgpl-2.1"}),
    ("the GNU Affero General Public License version 3", {"agpl-3.0"}),
    ("GNU General Public License as published by the Free Software Foundation; either version 2 of the License", {"gpl-2.0"}),
    ("Licensed under CC-BY-SA 3.0", {"cc-by-sa-3.0"}),
    ("Licensed under CC BY-NC-SA 4.0", {"cc-by-nc-sa-4.0"}),
    ("Licensed under CC BY 4.0", {"cc-by-4.0"}),
    ("SPDX-License-Identifier: MIT", {"mit"}),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", {"lgpl-2.1"}),
    ("Licensed under the Apache License, Version 2.0", {"apache-2.0"}),
    ("Licensed under the Apache License, Version 1.1", set()),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     {"isc"})])
def test_each_notice_has_its_one_label(spark, documents, text, labels):
    row = L.license_matches(documents([(1, "Before. " + text + ". After it.")]), L.NOTICES).first()
    assert {m.label for m in row.matches} == labels
