"""Conversation repair against a plain search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from ridewire.llm.conversation_repair import cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string, cost int"  # the last names clash on purpose


def plain_report(turns: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of one conversation."""
    rows = sorted(((t is not None, t or 0), " " if r is None else r, " " if x is None else x) for t, r, x in turns)
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(at: int, said: str) -> tuple:
        """The least (cost, audit, lines) from turn ``at`` on, after roles ending in ``said``."""
        due = {"": "u", "s": "u", "u": "a", "a": "u"}[said[-1:]]
        found = []
        if at == len(rows):
            if said[-1:] in ("", "a"):
                found.append((0, "", ()))
        else:
            _, role, text = rows[at]
            more = 5 * (faults[at] == "truncated")
            steps = [(2, "D", said, ())]
            if faults[at] in (None, "truncated"):
                if role[:1] == due or (role[:1] == "s" and not said):
                    steps.append((more, "K", role[:1], (f"{role}:{text}",)))
                steps.append((1 + more, "R", due, ({"u": "user", "a": "assistant"}[due] + ":" + text,)))
            for cost, edit, after, line in steps:
                rest = best(at + 1, after)
                found.append((cost + rest[0], edit + rest[1], line + rest[2]))
        if len(said) < 4:  # the length counts inserts in a row; more than three never pay
            rest = best(at, "x" * len(said) + due)
            found.append((5 + rest[0], "I" + rest[1], ({"u": "user:", "a": "assistant:"}[due],) + rest[2]))
        return min(found) if found else (10**9, "", ())

    cost, audit, lines = best(0, "")
    known = [t for t, _, _ in turns if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def check(spark, conversations: dict[int, list[tuple]]) -> None:
    rows = [(c, *turn, "x", 1) for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert report.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    digests = dict(map(tuple, conversation_digests(repaired).collect()))
    empty = hashlib.sha256(b"").hexdigest()
    found = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"], empty)) for r in report.collect()}
    assert found == {c: plain_report(turns) for c, turns in conversations.items()}


def made_up(rng: random.Random, length: int) -> list[tuple]:
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", " \t", "", None, "Why? ", "Sure.\n", "é…"]
    return [(rng.choice([None, i, i, i, i + 2]), rng.choice(roles),
             rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.randrange(10**6)}.") for i in range(length)]


def test_short_conversations(spark):
    rng = random.Random(3)
    check(spark, {c: made_up(rng, rng.randrange(1, 9)) for c in range(400)})


def test_conversation_over_several_partitions(spark):
    """One conversation holds most turns, so that range partitions cut it into pieces."""
    rng = random.Random(4)
    conversations = {c: made_up(rng, 5) for c in range(20)}
    conversations[7] = made_up(rng, 300)
    conversations[8] = [(i, "user", f"Turn {i}.") for i in range(150)] + [(9, "user", "Same.")] * 100
    check(spark, conversations)


def test_long_runs_take_few_steps():
    edits, _, cost, _ = cheapest_edits((("u", 1000), ("a", 1000)))
    assert cost == 1000 and edits.count("R") == 1000
    assert cheapest_edits(())[:3] == ("", "", 0)


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
    report, _ = repair_conversations(spark.createDataFrame([(None, 1, "user", "Hi.", "x", 1)], SCHEMA))
    assert report.count() == 0


@pytest.mark.parametrize(("symbols", "audit"), [
    ("ua", "KK"), ("sua", "KKK"), ("s", "D"), ("u", "D"), ("uu", "KR"), ("uau", "KKD"), ("-", "D"), ("o", "D"),
    ("su", "RR"), ("UA", "DD"), ("uua", "DKK")])
def test_audits_of_short_conversations(symbols, audit):
    """Of equally cheap repairs the first in the alphabet is taken, as in the last case."""
    assert cheapest_edits(tuple((s, 1) for s in symbols))[0] == audit
