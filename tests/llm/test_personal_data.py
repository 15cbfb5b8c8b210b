"""All addresses and numbers here are made up for the tests."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelens.llm import personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def brute(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and luhn(digits)
                    or kind == 3 and 9 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="a0123456789.@-+ ()é%", max_size=60))
def test_patterns_match_plain_regular_expressions(text):
    assert personal_data.pattern_spans(text) == brute(text)


def test_known_forms_and_long_runs():
    text = "é a.b+c@mail.example.com, 10.0.0.255, 4111 1111-1111 1111, +1 (555) 010-9999, 10.0.0.256"
    assert [k for k, *_ in personal_data.pattern_spans(text)] == [0, 1, 2, 3]
    for run in ("a" * 300_000 + " @x", "1" * 300_000, "1." * 100_000, "@" * 100_000, "+1" * 100_000):
        personal_data.pattern_spans(run)


def made_up(rng, prose, i):
    mail = f"{rng.choice('abcxyz')}{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com"
    phone = f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
    return f"{prose(i, 12)} {rng.choice([mail, phone])} {prose(i + 500, 12)} 12 "


def test_tagger_finds_unseen_spans(prose):
    rng = random.Random(4)
    texts = [made_up(rng, prose, i) for i in range(240)]
    spans = [personal_data.pattern_spans(t) for t in texts]
    tagger = personal_data.fit(texts[:180], spans[:180])
    tagged = tagger.spans(texts[180:])
    assert sum(set(a) <= set(b) for a, b in zip(spans[180:], tagged)) >= 54
    # A long text is tagged like its parts: window edges cut no span.
    joined = "".join(texts[180:])
    assert sum(len(s) for s in tagger.spans([joined])[0:1]) >= 54


def test_tagger_finds_addresses_written_out_in_words(prose):
    rng = random.Random(6)

    def address(at="@", dot="."):
        name = f"{prose(rng.random(), 1)}{dot}{rng.randint(10, 99)}"
        return f"{name}{at}mail{rng.randint(1, 9)}{dot}example{dot}com"

    texts = [f"{prose(i, 30)} {address()} {prose(i + 500, 30)} 4111 1111 1111 {rng.randint(1000, 9999)} {prose(i + 900, 5)}"
             for i in range(400)]
    tagger = personal_data.fit_with_written_out(texts)
    found = clean = 0
    for i in range(100):
        written = address(*personal_data.WRITTEN_OUT[i % len(personal_data.WRITTEN_OUT)])
        unseen = f"{prose(5000 + i, 20)} {written} {prose(6000 + i, 20)}"
        other = f"{prose(7000 + i, 20)} at the dot {prose(8000 + i, 6)} 4111 1111 1111 1112 {prose(9000 + i, 9)}"
        assert not personal_data.pattern_spans(unseen) + personal_data.pattern_spans(other)
        start = unseen.index(written)
        spans, none = (personal_data.added_spans([], s, t) for s, t in zip(tagger.spans([unseen, other]), (unseen, other)))
        # A letter more or less at the edges still masks the address.
        found += any(k == 0 and abs(a - start) <= 1 and abs(b - start - len(written)) <= 1 for k, a, b in spans)
        clean += not none
    assert found >= 85 and clean >= 97


def test_slopes_of_the_network(prose):
    """The slopes are those of the loss, by finite differences."""
    tagger = personal_data.Tagger(size=3)
    tagger.start(1)
    rng = np.random.default_rng(2)
    codes, truth = rng.integers(40, 60, (2, 7)), rng.integers(0, 5, (2, 7))

    def loss():
        scores, switch = tagger._labels(codes)[0], tagger.weights["switch"]
        total = 0.0
        for s, y in zip(scores, truth):
            alpha = s[0]
            for row in s[1:]:
                alpha = np.log(np.exp(alpha[:, None] + switch).sum(axis=0)) + row
            path = s[np.arange(7), y].sum() + switch[y[:-1], y[1:]].sum()
            total += np.log(np.exp(alpha).sum()) - path
        return total / truth.size

    slopes = tagger.train_on(codes, truth)
    for name, weight in tagger.weights.items():
        for at in [np.unravel_index(i, weight.shape) for i in np.argsort(-np.abs(slopes[name]).ravel())[:4]]:
            old, sides = weight[at], []
            for step in (1e-5, -1e-5):
                weight[at] = old + step
                sides.append(loss())
            weight[at] = old
            assert abs((sides[0] - sides[1]) / 2e-5 - slopes[name][at]) < 1e-6


def test_odd_texts_and_masking(documents, odd_texts):
    texts = odd_texts + ["write to a1@mail.example.com now"]
    tagger = personal_data.fit_on_sample(documents(texts))
    rows = personal_data.find_personal_data(documents(texts), personal_data.Tagger()).orderBy("doc_id").collect()
    assert [len(r.base) for r in rows] == [0] * len(odd_texts) + [1] and not any(r.added for r in rows)
    masked = personal_data.mask_personal_data(documents(texts), personal_data.Tagger()).orderBy("doc_id").collect()
    assert [r.text for r in masked] == odd_texts + ["write to <email> now"]
    assert personal_data.find_personal_data(documents([]), tagger).count() == 0
