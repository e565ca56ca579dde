"""Turn repair against a search through all ways to edit. All turns here are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from placetrail.llm.repair import repair_report, repair_turns


def cheapest(turns):
    """Cost, edits and lines of the cheapest repair; turns are (role, text, fault)."""
    best = {}

    def add(done, state, cost, audit, lines):
        key = (done, state)
        if key not in best or (cost, audit) < best[key][:2]:
            best[key] = (cost, audit, lines)
            return True

    def legal(roles):
        return re.fullmatch("(s?(ua)*u?)?", roles) is not None

    open_paths = [(0, "", 0, "", [])]
    found = []
    while open_paths:
        done, roles, cost, audit, lines = open_paths.pop()
        if cost > 4 * len(turns):  # deleting everything costs no more
            continue
        if done == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit, lines))
        steps = [(done, r[0], 3, "I", [f"{r}:"]) for r in ("user", "assistant")]
        if done < len(turns):
            role, text, fault = turns[done]
            steps.append((done + 1, "", 4, "D", []))
            if fault in (None, "truncated"):
                more = 3 * (fault == "truncated")
                steps.append((done + 1, role[:1] or "?", more, "K", [f"{role}:{text}"]))
                steps += [(done + 1, r[0], 3 + more, "R", [f"{r}:{text}"]) for r in ("user", "assistant")]
        open_paths += [(d, roles + r, cost + c, audit + e, lines + more) for d, r, c, e, more in steps if legal(roles + r)]
    return min(found)


def plain_report(rows):
    out = {}
    for conv_id, own in groupby(sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], r[3])), lambda r: r[0]):
        own, seen, turns = list(own), set(), []
        for _, _, role, text in own:
            ends = text.rstrip(" \t\n\x0b\f\r")
            fault = "blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends[-1] not in ".!?" else None
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = [t for _, t, _, _ in own if t is not None]
        initials = [role[:1] for role, _, _ in turns]
        cost, audit, lines = cheapest(turns)
        out[conv_id] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
                        *[sum(f == fault for _, _, f in turns) for fault in ("blank", "duplicate", "truncated")],
                        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def made_up_turns(conversations, longest):
    rng = random.Random(9)
    rows = []
    for conv_id in range(conversations):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            text = rng.choice(["Yes.", "no", " \t", "Really?\n", f"Line {turn}!", f"Line {turn}!"])
            rows.append((conv_id, rng.choice([turn, turn, turn + 1, None]), role, text))
    # One order for turns of equal number, whatever their texts' hashes.
    return list({(c, t): (c, t, r, x) for c, t, r, x in rows}.values())


TURNS = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("chunk", [1, 2, 256])
def test_equals_search_through_all_edits(spark, chunk):
    rows = made_up_turns(60, 5)
    got = {r[0]: tuple(r[1:]) for r in repair_report(spark.createDataFrame(rows, TURNS), chunk).collect()}
    assert got == plain_report(rows)


def test_chunks_do_not_change_a_long_repair(spark):
    rng = random.Random(4)
    # Long stretches of one kind keep the costs of both parities apart, so that guesses stay wrong for long.
    rows = [(1, i, "tool" if i < 700 else rng.choice(["user", "assistant", "system"]), f"Line {i}.") for i in range(1500)]
    turns = spark.createDataFrame(rows, TURNS)
    assert repair_report(turns, 40).collect() == repair_report(turns, 5000).collect()


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Bye."), (1, 3, "user", "Bye."), (2, None, None, None)]
    got = repair_turns(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "place", "at").collect()
    kept = [r.role[0] for r in got if r.edit != "D"]
    assert re.fullmatch("s?(ua)+", "".join(kept))
    assert [r.edit for r in got if r.conv_id == 2] == ["D"]
    assert repair_turns(spark.createDataFrame([], TURNS)).count() == 0
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
