from scorelens.llm import licenses


def found(documents, texts, templates=None):
    rows = licenses.scan_licenses(documents(texts), templates).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    return [[(n.license, n.start, n.stop) for n in r.notices] for r in rows]


def test_every_template_is_found_wherever_it_stands(documents, prose):
    for name, notices in licenses.TEMPLATES.items():
        texts = [f"{prose(i, 37 * i)} {n.upper()}\n{prose(i + 9, 50)}" for i, n in enumerate(notices * 3)]
        for i, (own, notice) in enumerate(zip(found(documents, texts), notices * 3)):
            length = len("".join(c if c.isalnum() else " " for c in notice).split())
            assert (name, 37 * i, 37 * i + length) in own


def test_edited_notices_and_near_misses(documents, prose):
    text = licenses.TEMPLATES["GPL-3.0"][1]
    edited = text.replace("version 3", "version three")
    half = " ".join(text.split()[:15])
    rows = found(documents, [f"{prose(1, 100)} {edited} {prose(2, 80)}", half, "the MIT License", prose(3, 3000)])
    assert [[n for n, *_ in r] for r in rows] == [["GPL-3.0"], [], [], []]


def test_odd_texts_and_own_templates(documents, odd_texts):
    assert found(documents, odd_texts) == [[]] * len(odd_texts)
    own = {"own": ["one two three four five six", "too short"]}
    texts = ["ONE two, three four five six. " * 2, "one two three four five", None, "too short"]
    assert found(documents, texts, own) == [[("own", 0, 6), ("own", 6, 12)], [], [], []]
    assert found(documents, []) == []


def test_reserved_rights_and_related_licences_are_told_apart(documents, prose):
    gpl = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}"
           "General Public License as published by the Free Software Foundation; either version {} of the License")
    texts = [f"{prose(1, 30)} All rights reserved. {prose(2, 9)}", gpl.format("", 2), gpl.format("", 3),
             gpl.format("Affero ", 3), gpl.format("Lesser ", 3), gpl.format("Lesser ", "2.1").replace("program", "library")]
    assert [[n for n, *_ in row] for row in found(documents, texts)] == [
        ["All rights reserved"], ["GPL-2.0"], ["GPL-3.0"], ["AGPL-3.0"], ["LGPL-3.0"], ["LGPL-2.1"]]
