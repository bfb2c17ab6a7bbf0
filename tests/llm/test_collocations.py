"""Phrase mining against a plain recount, and the guarantee of its summaries."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np

from linkscope.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string, key int"


def made_up_texts(seed, count):
    """Invented texts over few words, with phrases that return and odd rows."""
    pick = random.Random(seed)
    words = [f"W{n}" for n in range(25)] + ["é", "Ünit"]
    fixed = [[pick.choice(words) for _ in range(pick.randint(2, 7))] for _ in range(8)]
    rows = [(None, "a"), ("", "a"), (" .. \t!\n", None), ("W1 W2 " * 9000, "b"), ("w1\tw2  w3. W4", None)]
    while len(rows) < count:
        text = ""
        for _ in range(pick.randint(0, 30)):
            run = pick.choice(fixed) if pick.random() < 0.5 else [pick.choice(words)]
            text += pick.choice([" ", "  ", "\t", ". ", ",", "\n", "\x0b", "\xa0 "]) + " ".join(run)
        rows.append((text, pick.choice(["a", "b", None])))
    return rows


def recount(rows, longest, threshold, top):
    found, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(own)
            for k in range(1, longest + 1):
                for i in range(len(own) - k + 1):
                    found[lang, tuple(own[i:i + k])] += 1
    frequent = {p: a for p, a in found.items() if a >= threshold and len(p[1]) > 1}
    kept = []
    for (lang, phrase), a in frequent.items():
        inside = any(other != phrase and o_lang == lang and b >= a and len(other) > len(phrase)
                     and any(other[i:i + len(phrase)] == phrase for i in range(len(other)))
                     for (o_lang, other), b in frequent.items())
        cuts = [(Fraction(1000 * a * n[lang], found[lang, phrase[:k]] * found[lang, phrase[k:]]).__floor__(), k)
                for k in range(1, len(phrase))]
        score, k = min(cuts)
        if not inside:
            kept.append((lang, -score, -a, " ".join(phrase).encode(), found[lang, phrase[:k]], found[lang, phrase[k:]]))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, l, r in sorted(kept):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return ranked


def test_collocations_equal_a_recount(spark, monkeypatch):
    monkeypatch.setattr(collocations, "ENTRIES", 50)
    rows = made_up_texts(3, 300)
    docs = spark.createDataFrame([(None, t, lang, "x", "y", 1) for t, lang in rows], SCHEMA)
    for threshold, top in ((15, 12), (40, 1000)):
        found = collocations.collocations(docs, threshold=threshold, top=top)
        expected = recount(rows, 5, threshold, top)
        assert len(expected) > 30
        assert sorted(map(tuple, found.collect())) == expected
    assert collocations.collocations(docs.where("false")).count() == 0


def test_a_full_summary_keeps_every_frequent_key():
    pick = np.random.default_rng(5)
    for entries in (1, 40, 60 * 700 // 50, 2000):
        summary, total = collocations.Summary(50, entries), Counter()
        for _ in range(60):
            keys, counts = np.unique(pick.zipf(1.3, 700) % 5000, return_counts=True)
            total.update(dict(zip(keys.tolist(), counts.tolist())))
            summary.merge(keys.astype("u8"), counts)
        found = set(summary.frequent().tolist())
        assert {k for k, n in total.items() if n >= 50} <= found
        assert summary.lost < 50 and len(summary.keys) <= summary.entries
        assert entries < 60 * 700 // 50 or summary.entries == entries
