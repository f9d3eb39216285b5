import hashlib
import itertools
import random
from collections import defaultdict

import pytest

from sluice.llm import conversations
from sluice.llm.conversations import Parser, repair_conversations, repaired_turns

# All conversations here are made up for the test.
SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"u": b"user", "a": b"assistant", "s": b"system", "x": b"tool"}


def cheapest(turns):
    """The least (cost, audit) of all sequences of edits, tried one by one."""
    best = [(4 * len(turns), "D" * len(turns))]

    def legal(roles):
        rest = roles.removeprefix("s")
        return not roles or bool(rest) and rest == "ua" * (len(rest) // 2)

    def go(at, roles, cost, audit, inserted):
        if cost > best[0][0]:
            return
        if at == len(turns) and legal(roles):
            best[0] = min(best[0], (cost, audit))
        if inserted < 2:
            for role in "ua":
                go(at, roles + role, cost + 3, audit + "I", inserted + 1)
        if at < len(turns):
            role, unusable, truncated = turns[at]
            go(at + 1, roles, cost + 4, audit + "D", 0)
            if not unusable:
                go(at + 1, roles + role, cost + 3 * truncated, audit + "K", 0)
                for other in "ua":
                    go(at + 1, roles + other, cost + 3 + 3 * truncated, audit + "R", 0)

    go(0, "", 0, "", 0)
    return best[0]


@pytest.mark.parametrize("rank_after", [2, 256])
def test_repairs_are_cheapest(monkeypatch, rank_after):
    monkeypatch.setattr(conversations, "RANK_AFTER", rank_after)
    rng = random.Random(rank_after)
    for _ in range(250):
        turns = [(rng.choice("uuaasx"), rng.random() < 0.15, rng.random() < 0.15) for _ in range(rng.randrange(6))]
        parser = Parser()
        for role, *faults in turns:
            parser.read(ROLES[role], b"text.", *faults)
        assert (parser.best().cost, parser.best().audit()) == cheapest(turns), turns


def test_worked_example(spark):
    turns = spark.createDataFrame([
        (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Why? \n"),
        (1, 6, "user", "And how?"), (1, 7, "assistant", "Like th"),
        (2, None, "system", "Be kind."), (2, 3, "tool", "ok."), (2, 4, None, None), (2, 9, "assistant", "Yes."),
        (None, 1, "user", " ")], SCHEMA).selectExpr("*", "1 AS copy", "2 AS fault", "3 AS number")
    reports = repair_conversations(turns)
    rows = {r.conv_id: tuple(r)[1:-1] for r in reports.collect()}
    assert rows[1] == (2, 0, 1, 1, 2, 10, "KKDKIKK")
    assert rows[2] == (4, 1, 0, 0, 3, 7, "KRDK")
    assert rows[None] == (0, 1, 0, 0, 0, 4, "D")
    said = [(r.conv_id, r.turn, r.role, r.text) for r in repaired_turns(turns, reports).orderBy("conv_id", "turn").collect()]
    assert said == [(1, 0, "user", "Hi!"), (1, 1, "assistant", "Hello."), (1, 2, "user", "Why? \n"), (1, 3, "assistant", ""),
                    (1, 4, "user", "And how?"), (1, 5, "assistant", "Like th"),
                    (2, 0, "system", "Be kind."), (2, 1, "user", "ok."), (2, 2, "assistant", "Yes.")]


def test_digest_is_that_of_the_repaired_turns(spark, tables_dir):
    turns = spark.read.parquet(f"{tables_dir}/conversations.parquet").where("turn <> 1 OR conv_id % 3 = 0")
    reports = repair_conversations(turns)
    said = defaultdict(list)
    for row in repaired_turns(turns, reports).orderBy("conv_id", "turn").collect():
        said[row.conv_id].append(f"{row.role}:{row.text}")
    digests = {r.conv_id: r.repaired_sha256 for r in reports.collect()}
    assert digests == {i: hashlib.sha256("\n".join(said[i]).encode()).hexdigest() for i in digests}


def test_long_and_empty_input(spark):
    many = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(many).count() == 0 and repaired_turns(many, repair_conversations(many)).count() == 0
    long = spark.range(30_000).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                          "concat('Turn ', id, '.') AS text")
    report = repair_conversations(long).first()
    assert report.cost == 0 and report.audit == "K" * 30_000
    assert all(len(set(group)) == 1 for group in itertools.batched(report.audit, 1000))
