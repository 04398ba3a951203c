import hashlib
import itertools
import re

import numpy as np
from docflat.llm.turns import audit, repair

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """All sound repairs within reach, tried one by one: the cheapest, then the first by its initials."""
    seen, faults = set(), []
    for role, text in turns:
        marks = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("b" if not marks else "d" if (role, text) in seen else "t" if marks[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    options = [["D"] if f in ("b", "d") and f else ["D", "K", "Ru", "Ra"] for f in faults]
    inserts = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    for chosen in itertools.product(*options):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            cost, letters, out = 0, "", []
            for i in range(len(turns) + 1):
                for a in added[i]:
                    cost, letters = cost + 3, letters + "I"
                    out.append(({"u": "user", "a": "assistant"}[a], ""))
                if i < len(turns):
                    edit = chosen[i]
                    letters += edit[0]
                    cost += {"D": 4, "K": 0, "R": 3}[edit[0]] + (3 if faults[i] == "t" and edit != "D" else 0)
                    if edit != "D":
                        out.append((turns[i][0] if edit == "K" else {"Ru": "user", "Ra": "assistant"}[edit], turns[i][1]))
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                found = cost, letters, "\n".join(f"{r}:{t}" for r, t in out)
                best = min(best or found, found)
    return best, faults


def test_repairs_are_the_cheapest_of_all(spark):
    rng = np.random.default_rng(0)
    # Made-up turns: few roles and texts, so that faults and ties are common.
    roles, texts = ["user", "assistant", "system", "other", ""], ["a.", "b", "c?", " ", "d!", "e."]
    chats = {c: [(str(rng.choice(roles, p=[0.35, 0.35, 0.15, 0.1, 0.05])), str(rng.choice(texts))) for _ in range(rng.integers(1, 4))] for c in range(150)}
    rows = [(c, t, r, x) for c, chat in chats.items() for t, (r, x) in enumerate(chat)]
    found = {r.conv_id: r for r in audit(repair(spark.createDataFrame(rows, TURNS))).collect()}
    assert found.keys() == chats.keys()
    for c, chat in chats.items():
        (cost, letters, text), faults = cheapest(chat)
        got = found[c]
        assert (got.cost, got.audit, got.repaired_sha256) == (cost, letters, hashlib.sha256(text.encode()).hexdigest())
        assert (got.blank, got.duplicate, got.truncated) == tuple(faults.count(f) for f in "bdt")
        assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(chat))


def test_turn_cut_off_is_deleted_where_keeping_it_costs_more(spark):
    # Made-up turns: the third would need an inserted question, and is cut off besides.
    chat = [("user", "a."), ("assistant", "b."), ("assistant", "c"), ("user", "d."), ("assistant", "e.")]
    row = audit(repair(spark.createDataFrame([(1, t, *turn) for t, turn in enumerate(chat)], TURNS))).first()
    assert (row.truncated, row.cost, row.audit) == (1, 4, "KKDKK")


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 5, "user", "x."), (1, 9, "assistant", "y."), (1, 9, "assistant", "y."), (None, 1, "user", "no id."), (2, 3, "system", "only.")]
    chats = spark.createDataFrame([(*r, 7) for r in rows], TURNS + ", place int")
    edits = repair(chats)
    got = {r.conv_id: r for r in audit(edits).collect()}
    assert (got[1].gaps, got[1].audit, got[1].blank, got[1].duplicate) == (3, "DKKD", 1, 1)
    assert (got[None].audit, got[2].audit) == ("KI", "D")
    assert edits.where("edit = 'insert'").select("new_role", "new_text").collect() == [("assistant", "")]
    assert audit(repair(chats.limit(0))).count() == 0


def test_long_conversation_settles_as_it_is_read(spark):
    n = 30_000
    chat = spark.range(n).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    row = audit(repair(chat)).first()
    assert (row.cost, row.gaps, row.audit) == (0, 0, "K" * n)
