"""Repeated lines against a plain count. All texts are made up for the tests."""

import random

import pytest

from fieldforce.llm import linededup

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_lines string, keeper string"


def line_key(line):
    return line.strip(" \t\n\x0b\f\r").translate(UPPER)


def expected(rows, min_chars, min_documents):
    holders = {}
    for place, (key, text) in enumerate(rows):
        for line in {line_key(line) for line in (text or "").split("\n")}:
            if len(line) >= min_chars:
                holders.setdefault(line, []).append((-(1 << 63) if key is None else key, place))
    keeper = {line: max(held)[0] for line, held in holders.items() if len(held) >= min_documents}
    out = []
    for key, text in rows:
        lines = (text or "").split("\n")
        own = -(1 << 63) if key is None else key
        kept = [line for line in lines if keeper.get(line_key(line), own) == own]
        out.append((key, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def sample():
    r = random.Random(3)
    lines = [f"line {i} " + "é" * r.randint(0, 9) for i in range(60)] + ["", " ", "  No-break blanks stay"]
    forms = [str, str.upper, lambda line: f"\t{line} \r", lambda line: line + "x"]
    texts = ["\n".join(r.choice(forms)(r.choice(lines)) for _ in range(r.randint(1, 12))) for _ in range(150)]
    texts += [None, "", "\n", "\n\n", texts[0], texts[0], texts[1], "\n".join(lines * 200)]
    rows = [(r.randint(-50, 10_000), text) for text in texts]
    return [*rows, rows[5], rows[5], (rows[6][0], rows[7][1]), (None, texts[8]), (None, texts[9]), (10_001, "line 1 ")]


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 2), (4, 5), (9, 5)])
def test_lines_stay_in_their_last_document_only(spark, batches, min_documents):
    rows = sample()
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(3)
    kept = linededup.with_kept_lines(docs, min_chars=8, min_documents=min_documents, batches=batches)
    assert kept.columns == [*docs.columns, "_lines"]
    found = kept.select("doc_id", "_lines.n_lines", "_lines.n_dropped", "_lines.kept").collect()
    wanted = expected(rows, 8, min_documents)
    assert sum(row[2] for row in wanted) > 100
    assert sorted(map(tuple, found), key=repr) == wanted


def test_no_documents(spark):
    assert linededup.with_kept_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_full_levels_become_one_run(spark):
    runs = linededup.LineRuns(spark, fanout=2)
    for i in range(5):
        runs.add(spark.createDataFrame([(h, 0, i) for h in range(i, i + 3)], "h long, g long, keeper int"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted((r.h, r.keeper) for r in runs.rows().collect()) == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 2), (5, 3), (6, 4)]
