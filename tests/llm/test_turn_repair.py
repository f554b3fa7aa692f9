"""Conversation repair against trying every sequence of edits. All turns are made up."""

import hashlib
import heapq
import random
import re

import pytest

from strata.llm import turn_repair
from strata.llm.turn_repair import repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, conversation string, said int"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """The first by cost, then by alphabet, of all edit sequences that give a sound conversation, tried in that order."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, "\n".join(lines)
        sound_so_far = any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua"))
        if (at, roles, audit) in seen or not sound_so_far:
            continue
        seen.add((at, roles, audit))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + (role[:1] or "?"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + more, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


def expected(rows):
    rows = sorted(((turn is not None, turn or 0), " " if role is None else role, " " if text is None else text) for turn, role, text in rows)
    seen, judged, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        ink = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None
        seen.add((role, text))
        judged.append((role, text, fault))
        if fault:
            counts[fault] += 1
    turns = {t for (known, t), *_ in rows if known}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, text = cheapest(judged)
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", None, "Ünder. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 6))] for c in range(150)} | {
        None: [(0, "user", "Hi."), (1, "assistant", "Hi.")], 1000: [(0, "system", f"{i}.") for i in range(7)]}


def table(spark, talks):
    return spark.createDataFrame([(c, *row, "clash", 1) for c, rows in talks.items() for row in rows], TURNS)


@pytest.mark.parametrize("block", [1 << 16, 2])
def test_repairs_equal_the_cheapest_of_all(talks, block, monkeypatch):
    # With blocks of two turns everything undecided passes through the temporary file.
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", block)
    for conversation, rows in talks.items():
        ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, " " if r[1] is None else r[1], " " if r[2] is None else r[2]))
        report, said = turn_repair.Report(conversation), {}
        for turn, role, text in ordered:
            role, text = " " if role is None else role, " " if text is None else text
            report.add(turn, role, text, said.setdefault((role, text), turn) != turn)
        assert tuple(report.finish().values())[1:] == expected(rows), (conversation, ordered)


def test_report_of_a_table(spark, talks):
    found = repair_report(table(spark, talks), spark.createDataFrame([(c,) for c in [*talks, 7777, 7777]], "conv_id long"))
    got = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert got.pop(7777) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {c: expected(rows) for c, rows in talks.items()}


def test_repaired_turns_are_those_of_the_report(spark, talks):
    texts = {}
    for r in repaired_turns(table(spark, talks)).orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    hashes = {c: hashlib.sha256("\n".join(texts.get(c, [])).encode()).hexdigest() for c in talks}
    assert hashes == {r.conv_id: r.repaired_sha256 for r in repair_report(table(spark, talks)).collect()}


def test_no_turns_give_no_rows(spark):
    empty = spark.createDataFrame([], TURNS)
    assert repair_report(empty).count() == repaired_turns(empty).count() == 0


def test_undecided_turns_of_a_long_conversation_are_spilled():
    kept = []
    repair = turn_repair.Repair(lambda *edit: kept.append(edit))
    for i in range(200_001):
        repair.add("system", f"{i}.", False, False)
    assert len(repair.codes) < turn_repair.BLOCK_TURNS and repair.blocks
    assert repair.finish() == 3 * 200_000
    assert len(kept) == 200_001 and [e[0] for e in kept[:2]] == ["K", "R"] and kept[-1][2] == "200000."
