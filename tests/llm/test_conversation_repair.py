"""Conversation repair against a search over all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from learnlens.llm.conversation_repair import Costs, repair_conversations, summarize_repairs

SPACE = " \t\n\x0b\x0c\r"


def search(rows: list[tuple[str, str, bool, bool]], costs: Costs) -> tuple[int, str, list[tuple[str, str]]]:
    """Least cost and then least audit of rows (role, text, must go, truncated), by shortest paths over whole edit strings."""
    heap, done = [(0, "", 0, 0, ())], set()
    step = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return cost, audit, list(lines)
        if (i, state) in done:
            continue
        done.add((i, state))
        for speaker in ("user", "assistant"):
            if to := step.get((state, speaker[0])):
                heapq.heappush(heap, (cost + costs.insert, audit + "I", i, to, (*lines, (speaker, ""))))
        if i < len(rows):
            role, text, gone, late = rows[i]
            heapq.heappush(heap, (cost + costs.delete, audit + "D", i + 1, state, lines))
            if not gone:
                for letter, new, price in [("K", role, 0), ("R", "user", costs.rerole), ("R", "assistant", costs.rerole)]:
                    if to := step.get((state, new[:1])):
                        heapq.heappush(heap, (cost + price + costs.truncated * late, audit + letter, i + 1, to, (*lines, (new, text))))


def expected(turns: list[tuple], costs: Costs) -> tuple:
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    rows, seen, counts = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        rows.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit, lines = search(rows, costs)
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=7, insert=2, truncated=1), Costs(1, 1, 1, 1)])
def test_repairs_are_the_cheapest(spark, costs):
    pick = random.Random(sum(costs))
    texts = ["Fine.", "Well?", "Good!\n ", "cut off", "", " \t", "日本語。", "é!", None]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None]
    convs = {c: [(pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.5 else f"Turn {i}.")
                 for i in range(pick.choice([1, 2, 3, 5, 8, 13]))] for c in [None, *range(250)]}
    convs[-1] = [(i, ("user", "assistant")[i % 2], f"Long talk {i}" + ".?"[i % 2]) for i in range(3000)]
    rows = [(c, *t, "extra") for c, turns in convs.items() for t in turns]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    got = {r[0]: tuple(r)[1:] for r in summarize_repairs(repair_conversations(df, costs=costs)).collect()}
    assert got.keys() == convs.keys()
    for conv, turns in convs.items():
        assert got[conv] == expected(turns, costs), turns


def test_repaired_turns_alternate_and_empty_tables_pass(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "So?"), (1, 2, "assistant", "It is"), (1, 3, "assistant", "It is so.")],
                               "conv_id long, turn long, role string, text string")
    rows = repair_conversations(df).collect()
    assert [(r["turn"], r["edit"], r["new_role"], r["fault"]) for r in rows] == [
        (0, "D", None, None), (1, "K", "user", None), (2, "D", None, "truncated"), (3, "K", "assistant", None)]
    empty = repair_conversations(df.limit(0))
    assert empty.collect() == [] and summarize_repairs(empty).collect() == []
