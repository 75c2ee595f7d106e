"""Filter audit, near-duplicates by sketches and the conversation trie against plain versions of
their rules. All texts and conversations are made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import permutations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use too."""
    rows = [(n, text, sources[n % len(sources)] if sources else None, 1, "x") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long, id string")


def filters_failed(texts):
    seen, out = set(), []
    for text in texts:
        text = text or ""
        words = WORD.findall(text)
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text)) + "E" * (text in seen)
        seen.add(text)
        out.append(fails)
    return out


def test_filter_effects_match_running_the_filters(spark):
    from tickstack.llm.filter_audit import filter_effects

    long = " ".join(f"wörd{n}" for n in range(250))
    texts = [None, "", " \t\n", long, long, long + " #", "A B", "a a a", long.upper(), "same " * 300, long, "x\x1cy", long + "|"]
    labels = spark.createDataFrame([(n, n % 2, n % 3 % 2) for n in range(len(texts))] + [(99, 1, 1), (None, 1, None)], "doc_id long, quality int, toxic int")
    sources = ["web", None, "books"]
    got = {(row["part"], row["filter_order"], row["step"]): row for row in filter_effects(documents(spark, texts, sources), labels).collect()}
    fails = filters_failed(texts)
    assert len(got) == 3 * 600
    for source in sources:
        part = [n for n in range(len(texts)) if sources[n % 3] == source]
        totals = defaultdict(int)
        for order in permutations("ABCDE"):
            left = part
            for step, name in enumerate(order, 1):
                removed = [n for n in left if name in fails[n]]
                left = [n for n in left if name not in fails[n]]
                totals[name] += len(removed)
                row = got[source or "", "".join(order), step]
                assert (row["kept"], row["removed"]) == (len(left), len(removed))
                assert row["redundant"] == sum(name in fails[n] for n in part) - len(removed)
                assert row["unique_fails"] == sum(fails[n] == name for n in part)
                assert (row["good_lost"], row["toxic_lost"]) == (sum(n % 2 for n in removed), sum(n % 3 % 2 for n in removed))
        assert all(got[source or "", "".join(order), step]["shapley"] == totals[name] for order in permutations("ABCDE") for step, name in enumerate(order, 1))
    assert filter_effects(documents(spark, ["x"]).limit(0), labels).count() == 0


def test_rows_without_an_id_are_documents_of_their_own(spark):
    from tickstack.llm.filter_audit import filter_effects

    docs = spark.createDataFrame([(None, "a", "s"), (None, "a", "s"), (1, "a", "s"), (2, "a", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_effects(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first["kept"], first["removed"]) == (3, 1)


def plain_components(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(lower))
        sets.append(frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words))
    roots = list(range(len(texts)))
    for _ in texts:
        before = list(roots)
        for a, x in enumerate(sets):
            for b in range(a):
                if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                    roots[a] = roots[b] = min(roots[a], roots[b])
        if before == roots:
            break
    return [(len(x), root) for x, root in zip(sets, roots)]


def test_near_copies_match_comparing_all_pairs(spark):
    from tickstack.llm.sketch_dedup import near_duplicates

    draw = random.Random(5)

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**9)}"
        return " ".join(words)

    # Groups around one original, whose copies are often too far from it or from each other,
    # copies of copies, and short texts that share frequent words.
    base, other = ([f"{name}{draw.randrange(400)}" for _ in range(150)] for name in "pq")
    texts = [None, "", " \n", "One", "one", "ONE two", " ".join(base), *(edited(base, draw.randrange(30)) for _ in range(60))]
    texts += [edited(other, n) for n in (0, 5, 8, 9)] + [edited(texts[20].split(), n % 16) for n in range(20)]
    texts += [" ".join(f"common{draw.randrange(4)}" for _ in range(draw.randrange(1, 9))) for _ in range(60)] + ["long " * 40_000, texts[6]]
    got = {row["doc_id"]: row for row in near_duplicates(documents(spark, texts), "doc_id", "text").collect()}
    expected = plain_components(texts)
    assert [(got[n]["n_shingles"], got[n]["component_id"]) for n in range(len(texts))] == expected
    assert all(got[n]["kept"] == (root == n) for n, (_, root) in enumerate(expected))
    assert near_duplicates(documents(spark, ["x"]).limit(0), "doc_id", "text").count() == 0


def test_near_copies_without_keys(spark):
    from tickstack.llm.sketch_dedup import near_duplicates

    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "d e f"), (None, None)], "doc_id long, text string")
    rows = sorted((row["n_shingles"], str(row["doc_id"]), str(row["component_id"]), row["kept"]) for row in near_duplicates(docs, "doc_id", "text").collect())
    assert rows == [(0, "None", "None", True), (2, "7", "7", True), (2, "7", "7", True), (2, "None", "7", False), (2, "None", "None", True)]


def test_slots_are_perfect_and_verified():
    import numpy as np

    from tickstack.llm.prefix_trie import Slots

    digests = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000)
    digests[100:200] = digests[0]
    checks = np.arange(5000)
    slots = Slots(digests, checks)
    assert sorted(slots(digests, checks)) == list(range(5000))
    assert (slots(digests, checks + 5000) == -1).all()


def plain_trie(conversations):
    members, endings = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        endings[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, leaves, tokens = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        tokens[node] = own + sum(tokens[child] for child in children[node])
        digest = hashlib.sha256(",".join(map(str, endings[node])).encode()).hexdigest() if endings[node] else None
        parent = members[node[:-1]][0] if node else None
        out[members[node][0], len(node)] = (parent, len(members[node]), len(children[node]), leaves[node], tokens[node], digest)
    return out


def test_trie_matches_a_plain_one(spark, monkeypatch):
    from tickstack.llm import prefix_trie
    from tickstack.llm.prefix_trie import NODE, endings, list_digests, prefixes, trie

    draw = random.Random(3)
    conversations = {n: [(draw.choice(["user", ""]), draw.choice(["Hi", "Hi there", ""])) for _ in range(draw.randrange(7))] for n in range(400)}
    rows = [(n, turn or None, role or None, text or None, "x") for n, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x")], "conv_id long, turn int, role string, text string, digest string")
    ids = spark.createDataFrame([(n,) for n in conversations], "conv_id long")
    expected = plain_trie(conversations)
    for limit in (1_000, 30):
        monkeypatch.setattr(prefix_trie, "SUBTREE", limit)
        paths = prefixes(turns)
        found = trie(paths, ids).join(list_digests(endings(paths, ids), NODE, "conv_id"), NODE, "left").collect()
        got = {(row["conv_id"], row["depth"]): tuple(row[name] for name in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sha256")) for row in found}
        assert len(found) == len(got) and got == expected
    assert trie(prefixes(turns.limit(0)), ids.limit(0)).count() == 0


def test_links_between_any_members_join_components(spark):
    from tickstack.llm.sketch_dedup import merged

    roots = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6), (7, 6)], "node long, root long")
    got = {row["node"]: row["root"] for row in merged(roots, spark.createDataFrame([(2, 4), (5, 7)], "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 5}
