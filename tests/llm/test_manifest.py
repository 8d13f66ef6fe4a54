"""The manifest against a plain tree over the same rows; all rows are made up."""

from __future__ import annotations

import random
from hashlib import sha256

from gamestream.llm import manifest

SCHEMA = "doc_id long, source string, text string, received string, pos int, tree string, leaf int, group string"
FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves):
    """The root, and for each leaf its (before, after) siblings on every level."""
    paths, members, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        for i in range(len(level)):
            first = i - i % 3
            for k in members[i]:
                paths[k].append((level[first:i], level[i + 1:first + 3]))
        members = [sum(members[i:i + 3], []) for i in range(0, len(level), 3)]
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


def test_audit_equals_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(manifest, "PART_LEAVES", 17)
    monkeypatch.setattr(manifest, "RUN_LEAVES", 4)
    chance = random.Random(2)
    sources = [None] * 2 + ["a"] + ["é"] * 10 + ["big"] * 90 + ["z"] * 4
    rows = [(i, source, chance.choice([None, "", "x", f"line\n{i}", "text é"])) for i, source in enumerate(sources)]
    rows = [(i, s, t, t and t.replace("\n", "")) for i, s, t in rows]
    table = spark.createDataFrame([(*row, 1, "t", 2, "g") for row in rows], SCHEMA).repartition(4)
    got = {r.doc_id: r for r in manifest.audit_rows(table, FIELDS, {"text": "received"}).collect()}
    names = sorted(set(sources), key=lambda s: (s is not None, (s or "").encode()))
    groups = [[row for row in rows if row[1] == name] for name in names]
    trees = [plain_tree([leaf(*row[:3]) for row in group]) for group in groups]
    root, above = plain_tree([subroot for subroot, _ in trees])
    assert len(got) == len(rows)
    for group, (subroot, paths), upper in zip(groups, trees, above):
        for (i, source, text, received), path in zip(group, paths):
            value = leaf(i, source, received)
            for before, after in path + upper:
                value = digest(*before, value, *after)
            found = got[i]
            assert (found.leaf, found.subroot, found.root) == (leaf(i, source, text), subroot, root)
            assert found.proof == [h for before, after in path + upper for h in before + after]
            assert found.folded_root == value and found.verified == (text == received)
    assert 0 < sum(not r.verified for r in got.values()) < len(got)


def test_a_part_fetches_only_what_it_cannot_derive():
    assert list(manifest.missing_nodes(range(9), 9)) == []
    assert list(manifest.missing_nodes([0], 10)) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1)]
    assert list(manifest.missing_nodes([0, 1, 3, 4, 5], 9)) == [(0, 2), (1, 2)]


def test_odd_rows(spark, docs):
    audited = manifest.audit_rows(docs, ["doc_id", "text"], {})
    assert audited.count() == docs.count() == audited.where("verified").count()
    assert manifest.audit_rows(docs.limit(0), ["doc_id", "text"], {}).count() == 0
    one = manifest.audit_rows(docs.where("doc_id = 5"), ["doc_id"], {}).first()
    assert one.root == one.subroot == one.leaf == leaf(5) and one.proof == []
