"""Conversation operators against brute force on made-up turns, odd ones included."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest

from catshift.llm.conversation_repair import cheapest_edits, plan_repairs, repair_turns
from catshift.llm.ordered_digests import digest_in_order
from catshift.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, label long, audit string"


def table(spark, conversations):
    """Turns of invented chats, with columns whose names the operators use inside."""
    rows = [(conv, turn, role, text, "d", 7, "a") for conv, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found = [below(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(leaves for leaves, _ in found) or 1, own + sum(saved for _, saved in found)

    for node, convs in members.items():
        ends = sorted(conv for conv in convs if len(conversations[conv]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
               *below(node), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    conversations = {conv: [(rng.choice("ua"), "x" * rng.randrange(3)) for _ in range(rng.choice((0, 1, 2, 3, 4, 7, 8, 9)))]
                     for conv in range(40)}
    conversations[99] = conversations[3]
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = build_trie(table(spark, conversations), ids)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(trie(conversations), key=repr)


def test_trie_cuts_long_conversations(spark, monkeypatch):
    monkeypatch.setattr("catshift.llm.prefix_trie.PIECE_TURNS", 4)
    rng = random.Random(5)
    shared = [("user", str(turn % 3)) for turn in range(21)]
    conversations = {conv: shared[:rng.randrange(22)] + [("user", "end")] * rng.randrange(3) for conv in range(30)}
    conversations = {conv: turns for conv, turns in conversations.items() if turns}
    found = build_trie(table(spark, conversations))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(trie(conversations), key=repr)


def test_trie_of_nulls_and_nothing(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, None, None, "d", 7, "a"), (2, 0, "", "", "d", 7, "a"), (None, 0, "user", "lost", "d", 7, "a")]
    found = build_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(row.conv_id, row.depth, row.n_convs) for row in sorted(found, key=lambda row: row.depth)] == [(1, 0, 2), (1, 1, 2)]


def cheapest_by_trying(turns):
    """All edits with up to three inserts at a place, by their rules alone."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    best, ways = None, [("", "", 0)]
    for turn in [*turns, None]:
        reached = {}
        for speaker, edits, cost in ways:
            for inserted in ("", *("".join(speakers) for size in (1, 2, 3) for speakers in product("ua", repeat=size))):
                last = speaker
                for new in inserted:
                    if new not in follows[last]:
                        break
                    last = new
                else:
                    so_far = edits + "I" * len(inserted), cost + 3 * len(inserted)
                    if turn is None:
                        if last in ("", "a"):
                            best = min(filter(None, (best, so_far[::-1])))
                        continue
                    extra = 3 if turn.isupper() else 0
                    options = [(last, "D", 4)]
                    if turn != "-":
                        options += [(new, "R", 3 + extra) for new in "ua" if new in follows[last]]
                        options += [(turn.lower(), "K", extra)] if turn.lower() in follows[last] else []
                    for new, edit, price in options:
                        way = (so_far[1] + price, so_far[0] + edit)
                        reached.setdefault(new, []).append(way)
        ways = [(speaker, edits, cost) for speaker, found in reached.items() for cost, edits in sorted(found)[:40]]
    return best


def test_edits_are_the_cheapest_and_first():
    for length in range(4):
        for turns in product("suaxUA-", repeat=length):
            assert cheapest_edits("".join(turns)) == cheapest_by_trying(turns), turns
    rng = random.Random(7)
    for _ in range(40):
        turns = "".join(rng.choice("suaxSUAX-") for _ in range(rng.randrange(4, 12)))
        assert cheapest_edits(turns) == cheapest_by_trying(turns), turns


def test_repairs_and_their_counts(spark):
    chats = {1: [("user", "Hi."), ("assistant", "Hello."), ("assistant", "Hello."), ("user", "  "), ("user", "and")],
             2: [(None, None)], 3: [("system", "Be kind."), ("user", "Why?"), ("assistant", "So.")]}
    turns = table(spark, chats).unionByName(spark.createDataFrame([(1, 9, "user", "Bye!", "d", 7, "a")], SCHEMA))
    plans = plan_repairs(turns)
    found = {row.conv_id: tuple(row)[1:] for row in plans.collect()}
    assert found[1] == (4, 1, 1, 1, 3, 14, "KKDDKR")
    assert found[2] == (0, 1, 0, 0, 0, 4, "D")
    assert found[3] == (0, 0, 0, 0, 0, 0, "KKK")
    said = defaultdict(list)
    for row in repair_turns(turns, plans).collect():
        assert row.turn == len(said[row.conv_id])
        said[row.conv_id].append((row.role, row.text))
    assert said == {1: [("user", "Hi."), ("assistant", "Hello."), ("user", "and"), ("assistant", "Bye!")], 3: chats[3]}


def test_repair_of_a_long_conversation_and_of_none(spark):
    letters = "".join(random.Random(1).choice("suaU-") for _ in range(5000))
    cost, edits = cheapest_edits(letters)
    assert len(edits.replace("I", "")) == 5000 and cost > 0
    empty = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(empty).count() == repair_turns(empty, plan_repairs(empty)).count() == 0


def test_digests_run_over_batches(spark):
    pieces = spark.range(0, 30_000, 1, 1).selectExpr("id div 25000 AS key", "string(id) AS piece")
    found = dict(map(tuple, digest_in_order(pieces, "-").collect()))
    assert found == {key: hashlib.sha256("-".join(map(str, ids)).encode()).hexdigest()
                     for key, ids in ((0, range(25_000)), (1, range(25_000, 30_000)))}
