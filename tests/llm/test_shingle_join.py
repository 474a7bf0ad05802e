"""The shingle join against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from ridewire.llm.shingle_join import similar_text_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, words: int) -> frozenset:
    found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(found) < words:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[i:i + words]) for i in range(len(found) - words + 1))


def groups_by_brute_force(rows: list[tuple], words: int, percent: int) -> list[tuple]:
    sets = [shingles(text, words) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least: dict[int, int | None] = {}
    for (doc_id, _), x in zip(rows, label, strict=True):
        known = [v for v in (doc_id, least.get(x)) if v is not None]
        least[x] = min(known) if known else None
    return sorted(((doc_id, len(s), least[x]) for (doc_id, _), s, x in zip(rows, sets, label, strict=True)), key=str)


def check(spark, rows: list[tuple], words: int = 4, percent: int = 85) -> None:
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, node string, token int")
    found = similar_text_groups(docs.repartition(3), words, percent)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=str) == groups_by_brute_force(rows, words, percent)


def edited(rng: random.Random, base: list[str], edits: int, choices: int) -> str:
    copy = list(base)
    for _ in range(edits):
        copy[rng.randrange(len(copy))] = f"changed{rng.randrange(choices)}"
    return " ".join(copy)


@pytest.mark.parametrize("choices", [3, 10**6])
def test_family_with_links_near_the_limit(spark, choices):
    """Copies of one text whose edits put many pairs just above or below the limit; with few
    choices the edits repeat, so that copies resemble each other more than the original."""
    rng = random.Random(choices)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    rows = [(i, edited(rng, base, rng.randrange(1, 9), choices)) for i in range(250)]
    parents = list(rows)
    rows += [(1000 + i, edited(rng, rng.choice(parents)[1].split(), rng.randrange(1, 4), choices)) for i in range(100)]
    check(spark, rows)


def test_shared_passages_do_not_link_texts(spark):
    rng = random.Random(7)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, passage + " " + " ".join(f"w{rng.randrange(9999)}" for _ in range(rng.randrange(4, 30))))
            for i in range(120)]
    check(spark, rows)


def test_odd_rows(spark):
    long = " ".join(f"l{i % 7919}" for i in range(60_000))
    rows = [(5, None), (6, ""), (7, " \t\r\n"), (8, "One two"), (3, "one\x0btwo"), (9, "one two three"), (None, "one two"),
            (None, "no id at all here"), (10, "no break here four"), (4, "repeated row of six words"),
            (4, "repeated row of six words"), (4, "other text with the same id"), (11, long), (12, long + " end"),
            (13, "É é É é É é"), (14, "é é é é é é")]
    check(spark, rows)
    check(spark, rows, words=1, percent=50)


def test_empty_table(spark):
    assert similar_text_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
