from __future__ import annotations

import hashlib
import random
import re

from strata.llm.chat_repair import conversation_digests, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Least (cost, audit) and the repaired turns, by trying every sequence of edits."""
    faults = faults_of(turns)
    best = [(3 * len(turns), "D" * len(turns), [])]

    def go(at, cost, audit, out):
        if cost > best[0][0]:
            return
        if at == len(turns) and SOUND.fullmatch("".join(r[:1] or "?" for r, _ in out)):
            best[0] = min(best[0], (cost, audit, out))
        for role in ("user", "assistant"):
            go(at, cost + 2, audit + "I", [*out, (role, "")])
        if at < len(turns):
            role, text = turns[at]
            go(at + 1, cost + 3, audit + "D", out)
            if faults[at] not in ("blank", "duplicate"):
                price = cost + (faults[at] == "truncated")
                go(at + 1, price, audit + "K", [*out, (role, text)])
                for other in ("user", "assistant"):
                    go(at + 1, price + 2, audit + "R", [*out, (other, text)])

    go(0, 0, "", [])
    return best[0]


def check(spark, conversations, partitions=3):
    rows = [(i, t, role, text, "x", -1) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string, step int")
    report, repaired = repair_conversations(table.repartition(partitions))
    report = {r.conv_id: r for r in report.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired).collect()}
    assert set(report) == {i for i, turns in conversations.items() if turns}
    return report, digests


def test_repairs_equal_trying_every_edit(spark):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why", "", " \n", "And so on. ", "Well"]  # made up for the test
    roles = ["user", "assistant", "system", "tool", "", "user", "assistant"]
    chats = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))] for i in range(150)}
    report, digests = check(spark, chats)
    for i, turns in chats.items():
        cost, audit, out = cheapest(turns)
        faults, got = faults_of(turns), report[i]
        assert (got.cost, got.audit) == (cost, audit), (turns, got)
        assert [got.blank, got.duplicate, got.truncated, got.gaps] == [faults.count(f) for f in ("blank", "duplicate", "truncated")] + [0]
        initials = [r[:1] for r, _ in turns]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        text = "\n".join(f"{role}:{text}" for role, text in out)
        assert digests.get(i, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def with_whole_strings(turns):
    """Least (cost, audit) by keeping the whole best string of every state."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_insertions(best):
        for _ in range(3):
            best = {s: min(best[s], (best[after[s]][0] + 2, "I" + best[after[s]][1])) for s in after}
        return best

    best = with_insertions({"": (0, ""), "a": (0, ""), "s": (9**9, ""), "u": (9**9, "")})
    for (role, _), fault in reversed(list(zip(turns, faults_of(turns), strict=True))):
        now = {}
        for s in after:
            ways = [(3 + best[s][0], "D" + best[s][1])]
            if fault not in ("blank", "duplicate"):
                cost, rest = best[after[s]]
                ways.append((cost + 2 + (fault == "truncated"), "R" + rest))
                if role[:1] == after[s] or (s, role[:1]) == ("", "s"):
                    cost, rest = best[role[:1]]
                    ways.append((cost + (fault == "truncated"), "K" + rest))
            now[s] = min(ways)
        best = with_insertions(now)
    return best[""]


def test_a_conversation_of_many_stretches(spark):
    rng = random.Random(8)
    turns = [(rng.choice(["user", "assistant"]), f"Turn {rng.randint(0, 20_000)}{rng.choice('.?!,')}") for _ in range(5_000)]
    report, digests = check(spark, {7: turns, 8: turns[:40], 9: []}, partitions=8)
    for i, n in ((7, 5_000), (8, 40)):
        assert (report[i].cost, report[i].audit) == with_whole_strings(turns[:n])
    assert len(digests) == 2


def test_odd_turns(spark):
    rows = [(1, None, "user", "First?"), (1, 5, "assistant", "Then."), (1, 9, None, None), (2, None, None, "x"), (None, 1, "user", "Lost.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = repair_conversations(table)
    found = {r.conv_id: (r.gaps, r.blank, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert found == {1: (3, 1, 0, 1, 3, "KKD"), 2: (0, 0, 1, 0, 3, "D")}
    assert sorted((r.conv_id, r.role, r.text, r.edit) for r in repaired.collect()) == [(1, "assistant", "Then.", "K"), (1, "user", "First?", "K")]
    report, repaired = repair_conversations(table.where("turn > 100"))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
