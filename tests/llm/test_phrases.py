"""Phrase mining against counting in one place, with groups small enough that frequent words and pairs are split."""

from __future__ import annotations

import random
import re
from collections import Counter

from tablesync.llm import phrases

WORDS = "New York city of the river é  x Bank".split(" ") + ["rare%d" % k for k in range(40)]


def mined(rows, least: int, top: int):
    counts: dict[str, Counter] = {}
    sizes = Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            sizes[lang] += len(words)
            counts.setdefault(lang, Counter()).update(" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        scored = []
        for phrase, a in count.items():
            words = phrase.split(" ")
            if len(words) == 1 or a < least:
                continue
            if len(words) == 2 and any(2 * b >= a and b >= least and p.count(" ") == 2 and f" {phrase} " in f" {p} " for p, b in count.items()):
                continue
            cuts = [(1000000 * a * a // (count[" ".join(words[:k])] * count[" ".join(words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            scored.append((-score, -a, phrase.encode(), phrase, a, count[" ".join(words[:k])], count[" ".join(words[k:])]))
        out += [(lang, n + 1, phrase, a, left, right, sizes[lang], -score) for n, (score, _, _, phrase, a, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    draw = random.Random(5)
    rows = [(k, "".join(draw.choice(WORDS[:9] if draw.random() < 0.8 else WORDS) + draw.choice([" "] * 12 + ["\t", "  ", ", ", ".\n", " - "]) for _ in range(80)), draw.choice(["en", "en", "de", None]))
            for k in range(150)]
    rows += [(200, None, "en"), (201, "", "en"), (202, " ., \t", "en"), (203, "the the the " * 3000, "en"), (204, rows[0][1], "en"), (204, rows[0][1], "en")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, first int")
    want = mined(rows, 10, 30)
    for size in (200, 2_000_000):
        assert sorted(tuple(r) for r in phrases.collocations(docs, top=30, group_suffixes=size).collect()) == want
    assert phrases.collocations(docs.limit(0)).count() == 0
