"""Scoring against a brute-force, loop-based model of the same rules, on
random texts built from lexicon words, degree words, negators, "but",
capitals, punctuation, exclamation marks and several kinds of white space."""

from __future__ import annotations

import math
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.operators.sentiment import DEFAULT_RULES, score_reviews

# An invented lexicon for these tests; the values are not from any real one.
LEX = {"good": 2.0, "bad": -2.4, "fun": 2.2, "boring": -1.4, ":)": 2.0, "meh": -0.3}
WORDS = [
    "good", "GOOD", "Good", "bad", "BAD", "fun", "boring", "meh", ":)", "(good)", "bad,", "...fun!!",
    "very", "really", "slightly", "barely", "not", "never", "isn't", "cannot", "but", "BUT", "the", "game", "!!", "!",
]
SPACES = [" ", "  ", "\t", "\n", " ", " 　 "]


def brute_force(text: str, r=DEFAULT_RULES):
    ws = set(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0     　") | {
        chr(c) for c in range(0x2000, 0x200B)
    }
    if text is None or all(ch in ws for ch in text):
        return None
    pieces, cur = [], ""
    for ch in text:
        if ch in ws:
            if cur:
                pieces.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        pieces.append(cur)
    toks = []
    for p in pieces:
        s = p.strip(string.punctuation)
        toks.append(p if len(s) < 3 else s)
    low = [t.lower() for t in toks]

    def caps(t):
        return t == t.upper() and t != t.lower()

    mixed = any(not caps(t) for t in toks)
    but = low.index(r.contrast_word) if r.contrast_word in low else None
    total = 0.0
    for i, t in enumerate(toks):
        v = LEX.get(low[i])
        if v is None:
            continue
        sg = math.copysign(1.0, v) if v else 0.0
        x = v + (sg * r.caps_boost if caps(t) and mixed else 0.0)
        negs = 0
        for d, w in zip((1, 2, 3), r.degree_weights):
            if i - d < 0:
                continue
            prev = low[i - d]
            if prev in r.boosters:
                x += sg * r.degree_step * w
            elif prev in r.dampeners:
                x -= sg * r.degree_step * w
            if prev in r.negators or prev.endswith("n't"):
                negs += 1
        x *= r.negation_factor**negs
        if but is not None and i < but:
            x *= r.before_but
        elif but is not None and i > but:
            x *= r.after_but
        total += round(x * r.sum_units) / r.sum_units
    bangs = min(text.count("!"), r.exclamation_max)
    sgn = (total > 0) - (total < 0)
    s = total + sgn * r.exclamation_step * bangs
    return round(s / math.sqrt(s * s + r.alpha), 4)


texts = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SPACES)), min_size=0, max_size=12).map(
    lambda parts: "".join(w + sp for w, sp in parts)
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(texts, min_size=1, max_size=40))
def test_scores_equal_the_brute_force_model(spark, batch):
    lexicon = spark.createDataFrame(list(LEX.items()), "token string, valence double")
    df = spark.createDataFrame(list(enumerate(batch)), "review_id bigint, review_text string")
    got = {r.review_id: r.sentiment_compound for r in score_reviews(df, lexicon).collect()}
    assert len(got) == len(batch)
    for i, text in enumerate(batch):
        want = brute_force(text)
        if want is None:
            assert got[i] is None, text
        else:
            assert got[i] is not None and abs(got[i] - want) < 1e-9, (text, got[i], want)
            assert -1.0 <= got[i] <= 1.0
