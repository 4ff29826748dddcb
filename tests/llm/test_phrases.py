"""Phrases against plain counting. All texts are made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from fieldforce.llm import lmscore, phrases

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, lang string, text string, h string, rank string"


def expected(rows, least, top):
    counts, n = {}, Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for phrase, a in found.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    inside[phrase[i : i + k]] = max(inside[phrase[i : i + k]], a)
        best = []
        for phrase, a in found.items():
            if inside[phrase] < a:
                cuts = [(1000 * a * n[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                best.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def sample():
    r = random.Random(5)
    words = ["the", "The", "of", "a", "é", "ÉT", "x-1", "\x01b", "z", *[f"w{i}" for i in range(25)]]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", " "]
    runs = ["of the a é z", "w1 w2 w3", "w1 w2 w3 w4 w5 w6 w7", "the the the the"]
    rows = []
    for i in range(400):
        text = "".join(r.choice(runs if r.random() < 0.2 else words) + r.choice(marks) for _ in range(r.randint(0, 50)))
        rows.append((r.choice(["en", "en", "en", "de", None]), text))
    return [*rows, ("en", None), ("fr", ""), ("fr", " .,"), *[rows[3]] * 20, ("de", " ".join(r.choices(words, k=20_000)))]


@pytest.mark.parametrize(("least", "top", "group_starts"), [(5, 10_000, 100), (30, 40, 200_000)])
def test_phrases_equal_those_of_plain_counting(spark, least, top, group_starts):
    rows = sample()
    docs = spark.createDataFrame([(i, *row, "clash", "clash") for i, row in enumerate(rows)], SCHEMA).repartition(4)
    found = phrases.collocations(docs, min_count=least, top=top, group_starts=group_starts)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    wanted = expected(rows, least, top)
    assert len(wanted) > 50
    assert sorted(map(tuple, found.collect())) == wanted


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_windows_grow_in_step_with_the_text(spark):
    """Every word is frequent in both texts, but the word pairs only in the one five times as long."""
    r = random.Random(3)
    rows = [("en", " ".join(r.choices([f"w{i}" for i in range(30)], k=2000)).encode()) for _ in range(60)]
    made = []
    for texts in (spark.createDataFrame(some, "lang string, t binary").coalesce(1) for some in (rows[:12], rows)):
        short = phrases.word_counts(texts).filter("c >= 100")
        made.append(phrases.phrase_windows(texts, phrases.frequent_words(short, 8, 200_000), 8, 5).count())
    assert 20_000 < made[0]
    assert made[1] < 5.5 * made[0]


def test_looking_up_many_pairs_takes_little_memory():
    keys = phrases.mix(np.arange(400_000, dtype=np.uint64))
    segments = np.zeros((lmscore.SEGMENTS, lmscore.SEGMENT_BITS // 8), np.uint8)
    tracemalloc.start()
    assert not lmscore.stored_counts(segments, keys).any()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
