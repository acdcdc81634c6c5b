import hashlib
import random

from skyledger.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Every node from its members, by definition. ``conversations`` maps conv_id to turns."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        inner = [below(c) for c in children.get(node, [])]
        own = (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(n for n, _ in inner) or 1, own + sum(s for _, s in inner)

    out = set()
    for node, members in nodes.items():
        leaves, saved = below(node)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        out.add((
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
            len(children.get(node, [])), leaves, saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def trie(spark, conversations, names=None):
    """Turns are invented; the column ``depth`` only has a name that the trie also uses."""
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = None if names is None else spark.createDataFrame([(c,) for c in names], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len({(r.conv_id, r.depth) for r in got}) == len(got)
    return {tuple(r) for r in got}


def test_matches_definition(spark):
    rng = random.Random(5)
    conversations = {}
    for c in range(0, 160, 2):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "é", "long text"])) for _ in range(rng.randrange(6))]
        base = conversations.get(rng.randrange(0, 160, 2), [])
        conversations[c] = base[: rng.randrange(6)] + turns
    assert trie(spark, conversations, conversations) == plain_trie(conversations)


def test_long_conversations_that_part_late(spark):
    """Sixty turns are shared before two conversations part; a third is their opening."""
    shared = [("user", f"turn {i}") for i in range(60)]
    conversations = {9: shared + [("user", "x")], 4: shared + [("user", "y"), ("user", "z")], 7: shared[:30], 8: shared[:30]}
    assert trie(spark, conversations) == plain_trie(conversations)


def test_role_and_text_do_not_run_together(spark):
    conversations = {1: [("ab", "c")], 2: [("a", "bc")], 3: [("", "abc")]}
    assert trie(spark, conversations) == plain_trie(conversations)


def test_nulls_and_repeated_turn_numbers(spark):
    """A null turn comes first; a null text equals an empty one; rows without a conv_id go."""
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "a"), (2, 3, "", ""), (None, 0, "user", "a")]
    got = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    shapes = {(r.conv_id, r.depth, r.n_convs, r.n_children) for r in got.collect()}
    assert shapes == {(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 1), (1, 3, 1, 0)}


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(none).count() == 0
    assert trie(spark, {}, [3, 11]) == plain_trie({3: [], 11: []})
