"""Collocations against a brute-force count."""

import random
import re
from collections import Counter

import pytest

from vaultweave.llm.collocations import collocations


def expected(rows, least, top, percent):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inside = Counter()
    for (lang, p), a in frequent.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                inside[lang, p[i : i + k]] = max(a, inside[lang, p[i : i + k]])
    found = []
    for (lang, p), a in frequent.items():
        if inside[lang, p] and 100 * inside[lang, p] >= percent * a:
            continue
        cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(p).encode(), l, r))
    out, ranks = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def _texts():
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "é", "ßa", "\x1c", "a" * 300, *(f"w{k}" for k in range(30))]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " \x0b"]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 150))) for _ in range(60)]
    return texts + texts[:5] * 6 + ["new york city hall"] * 9 + [None, "", " ", ".", "one", "x " * 3000, "end", "begin"]


@pytest.mark.parametrize(("least", "top", "percent"), [(2, 5000, 80), (5, 7, 50)])
def test_collocations_equal_a_plain_count(spark, least, top, percent):
    rows = [(["en", "de", None, "und"][k % 4], t) for k, t in enumerate(_texts())]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, own int").repartition(5)
    got = sorted(tuple(r) for r in collocations(docs, least=least, top=top, percent=percent).collect())
    assert got == sorted(expected(rows, least, top, percent))


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
