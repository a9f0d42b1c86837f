"""The Spark scorer against a plain-Python scorer over every stored post.

The Python version follows the scoring rules one token at a time, with no
Spark at all, so it checks the array-function formulation end to end on the
whole sf0.01 store and on the table copy with nulls and repeated rows.
"""
import math
import re
import string
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from pulsewire.plans import queries as q

# White space the tokenizer splits on (same set as the text cleaning steps).
_WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0  -     　"
_SPLIT = re.compile(f"[{_WS}]+")


def _round(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _sign(x: float) -> float:
    return (x > 0) - (x < 0)


def _is_letter(c: str) -> bool:
    return unicodedata.category(c).startswith("L")


def _is_lower(c: str) -> bool:
    return unicodedata.category(c) == "Ll"


def brute_force_polarity(text, lexicon):
    if text is None:
        return None
    tokens = [t.strip(string.punctuation) for t in _SPLIT.split(text)]
    tokens = [t for t in tokens if t]
    lowered = [t.lower() for t in tokens]
    entries = [lexicon.get(t) for t in lowered]
    text_has_lower = any(_is_lower(c) for c in text)
    first_but = lowered.index("but") if "but" in lowered else -1
    total = 0.0
    for i, token in enumerate(tokens):
        entry = entries[i]
        v0 = (entry[1] or 0.0) if entry is not None and entry[0] == "valence" else 0.0
        if v0 == 0:
            continue
        v = v0
        if any(_is_letter(c) for c in token) and not any(_is_lower(c) for c in token) and text_has_lower:
            v += 0.733 * _sign(v0)
        negators = 0
        for back, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - back < 0 or entries[i - back] is None:
                continue
            kind, weight = entries[i - back]
            if kind == "modifier":
                v += (weight or 0.0) * _sign(v0) * decay
            elif kind == "negator":
                negators += 1
        v *= (-0.74) ** negators
        if first_but >= 0 and i < first_but:
            v *= 0.5
        elif first_but >= 0 and i > first_but:
            v *= 1.5
        total += v
    s = _round(total, 9)
    s += _sign(s) * min(text.count("!"), 4) * 0.292
    return float(np.float32(_round(s / math.sqrt(s * s + 15.0), 4)))


def _lexicon(folder):
    table = pq.read_table(f"{folder}/lexicon.parquet").to_pylist()
    return {r["token"].lower(): (r["kind"], r["weight"]) for r in table if r["token"] is not None}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_scorer_matches_plain_python_on_every_post(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    lexicon = _lexicon(folder)
    store = pq.read_table(f"{folder}/post_store.parquet", columns=["_id", "processed_text"]).to_pylist()
    want = Counter((r["_id"], brute_force_polarity(r["processed_text"], lexicon)) for r in store)
    got = Counter((r["_id"], None if r["polarity"] is None else float(r["polarity"]))
                  for r in q.score_polarity(spark, folder).collect())
    assert sum(got.values()) == len(store)
    assert got == want
