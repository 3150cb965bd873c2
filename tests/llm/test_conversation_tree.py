import hashlib
import random
from collections import defaultdict

import pytest

from quarry.llm.conversation_tree import shared_openings, turn_sequences
from quarry.llm.radix_tree import RadixTree

TURNS = "conv_id long, turn long, role string, text string, id string"


def plain_tree(conversations: dict[int, tuple]) -> list[tuple]:
    """The same nodes from a dictionary of all openings."""
    members, below, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for opening in members:
        if opening:
            below[opening[:-1]].append(opening)
    for opening in sorted(members, key=len, reverse=True):
        length = len(opening[-1][1]) if opening else 0
        leaves[opening] = sum(leaves[o] for o in below[opening]) or 1
        saved[opening] = sum(saved[o] for o in below[opening]) + (len(members[opening]) - 1) * length
    ends = lambda o: ",".join(str(c) for c in sorted(members[o]) if conversations[c] == o)
    return sorted((min(m), len(o), min(members[o[:-1]]) if o else -1, len(m), len(below[o]), leaves[o], saved[o],
                   hashlib.sha256(ends(o).encode()).hexdigest()) for o, m in members.items())


def rows_of(conversations):
    return [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def found(sequences, **options):
    return sorted(tuple(-1 if v is None else v for v in r) for r in shared_openings(sequences, **options).collect())


@pytest.mark.parametrize("tree_keys", [1, 3, 10_000])
def test_nodes_equal_those_of_a_dictionary(spark, tree_keys):
    # Conversations made up for this test: few different turns, copies, and one that is long.
    rng = random.Random(5)
    words = ["", "hi", "né", "yes yes", "no"]
    made = {c: tuple((rng.choice("ua"), rng.choice(words[:rng.randint(1, 5)])) for _ in range(rng.randint(1, 6)))
            for c in range(-20, 150)}
    made |= {c: (("u", "hi"), ("a", "né"), ("u", "hi")) for c in range(5000, 14_000, 45)}
    made[20_000] = (("u", "hi"),) * 700
    sequences = turn_sequences(spark.createDataFrame(rows_of(made), TURNS).repartition(7))
    assert found(sequences, tree_keys=tree_keys) == plain_tree(made)


def test_nulls_repeats_and_conversations_without_turns(spark):
    # Made-up turns: a missing turn number comes first, missing roles and texts are empty.
    rows = [(1, 0, "u", "b", None), (1, None, None, "a", None), (2, 1, "u", None, None), (2, 1, "u", None, None),
            (None, 0, "u", "lost", None)]
    sequences = turn_sequences(spark.createDataFrame(rows, TURNS))
    empty = spark.createDataFrame([(0, [])], "conv_id long, turns array<string>")
    expected = {0: (), 1: (("", "a"), ("u", "b")), 2: (("u", ""), ("u", ""))}
    assert found(sequences.unionByName(empty)) == plain_tree(expected)
    assert found(empty) == plain_tree({0: ()})
    assert found(empty.limit(0)) == []


def test_radix_tree_keeps_every_key_through_all_layouts():
    rng = random.Random(2)
    keys = {bytes(rng.randrange(256) for _ in range(rng.choice([0, 1, 2, 9]))) for _ in range(4000)}
    keys |= {b"thirty" + bytes([i]) for i in range(30)}
    tree = RadixTree()
    for key in keys:
        tree.insert(key, key)
    nodes = list(tree.bottom_up())
    assert sorted(n.value for n, _, _ in nodes if n.value is not None) == sorted(keys)
    assert all(end == len(n.value) for n, _, end in nodes if n.value is not None)
    assert {type(n.children).__name__ for n, _, _ in nodes} == {"Small", "Indexed", "Direct"}
