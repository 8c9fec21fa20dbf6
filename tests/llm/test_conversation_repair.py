import hashlib
import random

from aerostar.llm.conversation_repair import NEXT, Search, fault_of, repair, repair_report

#: Made-up turns: sound ones, broken-off ones, blank ones and unknown roles.
ROLES = ["user", "assistant", "system", " ", "tool", None]
TEXTS = ["Yes.", "No!", "Why", "", " \t", "Sure?  ", None]
SCHEMA = "conv_id long, turn long, role string, text string, edit int, place string"


def _cheapest(rows):
    """Cost, audit and repaired lines of the best of all edits, by listing them."""
    best = None

    def follow(k, state, cost, audit, lines, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if k == len(rows) and state in (0, 3) and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, lines
        for role in "ua":
            if inserted < 3 and (state, role) in NEXT:
                name = {"u": "user", "a": "assistant"}[role]
                follow(k, NEXT[state, role], cost + 2, audit + "I", [*lines, f"{name}:"], inserted + 1)
        if k < len(rows):
            role, text, fault = rows[k]
            follow(k + 1, state, cost + 3, audit + "D", lines, 0)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                for initial, name, kind, price in [(role[:1], role, "K", 0), ("u", "user", "R", 2), ("a", "assistant", "R", 2)]:
                    if (state, initial) in NEXT:
                        follow(k + 1, NEXT[state, initial], cost + price + extra, audit + kind, [*lines, f"{name}:{text}"], 0)

    follow(0, 0, 0, "", [], 0)
    return best


def _expected(turns):
    """The whole report of one conversation, without the search."""
    or_space = lambda x: " " if x is None else x
    turns = sorted(((t is not None, t or 0), or_space(r), or_space(x)) for _, t, r, x, *_ in turns)
    rows, seen = [], set()
    for _, role, text in turns:
        rows.append((role, text, fault_of(text, (role, text) in seen)))
        seen.add((role, text))
    known = {t for (given, t), *_ in turns if given}
    cost, audit, lines = _cheapest(rows)
    faults = [sum(f == name for *_, f in rows) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(known) - min(known) + 1 - len(known) if known else 0, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_equal_listing_all_edits(spark):
    rng = random.Random(5)
    turns = []
    for conv in range(250):
        for _ in range(rng.randint(1, 6)):
            row = (conv, rng.choice([None, *range(8)]), rng.choice(ROLES[: rng.choice([2, 3, 6])]), rng.choice(TEXTS[: rng.choice([2, 7])]), 1, "x")
            turns += [row] * rng.choice([1, 1, 1, 2])
    turns += [(None, 1, "assistant", "Lost.", 1, "x")]
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(repair(spark.createDataFrame(turns, SCHEMA))).collect()}
    assert got == {conv: _expected([t for t in turns if t[0] == conv]) for conv in {t[0] for t in turns}}


def test_edits_are_listed_in_order(spark):
    turns = [(1, 2, "assistant", "Hi.", 1, "x"), (1, 1, "assistant", "Hello", 1, "x"), (1, 3, "user", "  ", 1, "x")]
    got = sorted(repair(spark.createDataFrame(turns, SCHEMA)).collect(), key=lambda r: r["place"])
    assert [(r["edit"], r["cost"], r["fault"], r["turn"], r["role"], r["text"]) for r in got] == [
        ("R", 3, "truncated", 1, "user", "Hello"), ("K", 0, None, 2, "assistant", "Hi."), ("D", 3, "blank", 3, None, "  ")]
    assert repair(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_long_conversation_leaves_few_edits_open():
    rng, search, handed_on, most = random.Random(1), Search(), 0, 0
    for k in range(20_000):
        search.add(rng.choice("uas"), rng.choice([None, None, "truncated", "blank"]), (k,))
        handed_on += sum(1 for _ in search.final())
        most = max(most, *(len(search._open_edits(edit)) for _, edit in search.best.values()))
    assert most < 200 and handed_on > 19_000
