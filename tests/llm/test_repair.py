"""Conversation repair against a search over whole repairs, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from maltlake.llm import conversation_repair as repair

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}  # what may follow the role said last
NAMES = {"u": "user", "a": "assistant"}


def _cheapest(turns):
    """(cost, edits, lines) of the best repair, from the best repairs of all endings."""
    def inserted(endings):
        for _ in range(4):
            more = {last: (3 + endings[DUE[last]][0], "I" + endings[DUE[last]][1], (NAMES[DUE[last]] + ":", *endings[DUE[last]][2])) for last in DUE}
            endings = {last: min(endings[last], more[last]) for last in DUE}
        return endings

    never = (10**9, "", ())
    endings = inserted({"": (0, "", ()), "a": (0, "", ()), "s": never, "u": never})
    for role, text, fault in reversed(turns):
        direct = {}
        for last in DUE:
            ways = [(4 + endings[last][0], "D" + endings[last][1], endings[last][2])]
            if fault in ("sound", "truncated"):
                extra, due = 3 * (fault == "truncated"), DUE[last]
                ways.append((3 + extra + endings[due][0], "R" + endings[due][1], (f"{NAMES[due]}:{text}", *endings[due][2])))
                if role[:1] == due or (role[:1], last) == ("s", ""):
                    after = endings[role[:1]]
                    ways.append((extra + after[0], "K" + after[1], (f"{role}:{text}", *after[2])))
            direct[last] = min(ways)
        endings = inserted(direct)
    return endings[""]


def _expected(rows):
    found = {}
    for conv, turns in rows.items():
        turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
        seen, judged = set(), []
        for _, role, text in turns:
            role, text = role or "", text or ""
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen else
                     "sound" if text.strip()[-1] in ".!?" else "truncated")
            seen.add((role, text))
            judged.append((role, text, fault))
        known = {t for t, _, _ in turns if t is not None}
        cost, edits, lines = _cheapest(judged)
        found[conv] = (max(known) - min(known) + 1 - len(known) if known else 0, *[sum(f == k for *_, f in judged) for k in ("blank", "duplicate", "truncated")],
                       sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])), cost, edits,
                       hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


@pytest.mark.parametrize("bits", [16, 1])
def test_repairs_are_the_cheapest_for_any_chunks(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "CHUNK_BITS", bits)
    rnd = random.Random(3)
    rows = defaultdict(list)
    for conv in [*range(60), None]:
        for turn in range(rnd.randint(1, 9)):
            rows[conv].append((rnd.choice([turn, turn, turn, None]), rnd.choice(["user", "assistant", "system", "user", "assistant", None, "tool"]),
                               rnd.choice(["Yes.", "No!", f"Turn {turn}?", "cut o", "", None, " \t", "Well. \n"])))
    rows[100] = [(t, "ua"[t % 2] + "", f"{t}.") for t in range(40)]
    rows[101] = [(t, "user" if t % 3 else "assistant", f"{t}" + "." * (t % 5 > 0)) for t in range(60)]
    rows[102] = [(1, "user", "Again.")] * 25
    table = spark.createDataFrame([(c, *t, 0) for c, turns in rows.items() for t in turns], "conv_id long, turn long, role string, text string, at int")
    asked = table.unionByName(spark.createDataFrame([(500,)], "conv_id long"), allowMissingColumns=True)
    edits = repair.repair(table)
    got = {r.conv_id: tuple(r)[1:] for r in repair.report(edits, asked).collect()}
    assert got.pop(500) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == _expected(rows)
    assert edits.where("edit != 'I'").count() == table.count()
    assert repair.report(repair.repair(table.limit(0)), table.limit(0)).count() == 0


def test_wrong_guesses_are_found_and_worked_out_again(spark, monkeypatch):
    monkeypatch.setattr(repair, "CHUNK_BITS", 1)
    runs, settle = [], repair.settle
    monkeypatch.setattr(repair, "settle", lambda df, name: runs.append(name) or settle(df, name))
    # Two user turns in a row: which one to mend depends on what comes later.
    table = spark.createDataFrame([(1, t, "user", f"{t}.") for t in range(12)], "conv_id long, turn long, role string, text string")
    got = repair.report(repair.repair(table), table).first()
    assert (got.cost, got.audit) == _cheapest([("user", f"{t}.", "sound") for t in range(12)])[:2]
    assert runs.count("wrong_guesses") > 1
