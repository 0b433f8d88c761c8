import hashlib

import pytest

from coursepulse.llm import merkle_manifest
from coursepulse.llm.merkle_manifest import addresses, build_manifest, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes):
    """The root and each leaf's siblings, level by level."""
    siblings, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in groups[k]:
                    siblings[i] += [nodes[j] for j in run if j != k]
        nodes, groups = [digest(*[nodes[k] for k in run]) for run in runs], [[i for k in run for i in groups[k]] for run in runs]
    return nodes[0], siblings


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) of all rows, in plain Python."""
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = [sorted((r[0], leaf(r)) for r in rows if r[2] == lang) for lang in languages]
    trees = [tree([x for _, x in m]) for m in members]
    root, above = tree([t[0] for t in trees])
    return {(d, x, t[0], root, digest(*t[1][i], *above[k])) for k, (m, t) in enumerate(zip(members, trees)) for i, (d, x) in enumerate(m)}


def documents(sizes):
    return [(1000 * k + i, None if i % 5 else "s", lang, i, None if i % 7 == 3 else f"Text {i} é", "x") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]


@pytest.mark.parametrize("height", [1, 2, 4])
def test_equals_a_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(merkle_manifest, "HEIGHT", height)
    rows = documents({"en": 600, None: 64, "de": 65, "é": 1, "fr": 8, "": 9, "z1": 2, "z2": 1, "z3": 1, "z4": 1})
    docs = spark.createDataFrame(rows, SCHEMA)
    found = verify_documents(docs, build_manifest(docs)).collect()
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.verified and r.folded_root == r.root for r in found)


def test_finds_changed_and_missing_documents(spark):
    rows = documents({"en": 40, "de": 3})
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    changed = [(*r[:4], "other", "x") if r[0] == 11 else r for r in rows if r[0] != 12]
    found = {r.doc_id: r for r in verify_documents(spark.createDataFrame(changed, SCHEMA), manifest).collect()}
    assert [i for i, r in sorted(found.items()) if not r.verified] == [11, 12]
    assert found[12].folded_root is None and found[11].folded_root not in (None, manifest.root)


def test_repeated_and_null_ids_long_texts_lone_and_no_documents(spark):
    odd = [(1, "s", "en", 3, "abc", "x")] * 3 + [(None, None, None, None, None, None)] * 2 + [(1, "s", "en", 3, "é" * 300_000, "x")]
    for rows in (odd, odd[:1]):
        docs = spark.createDataFrame(rows, SCHEMA)
        found = verify_documents(docs, build_manifest(docs)).collect()
        assert len(found) == len(rows) and all(r.verified for r in found)
    assert found[0].root == found[0].leaf == leaf(odd[0]) and found[0].proof_sha256 == digest()
    docs = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(docs)
    assert manifest.root is None and verify_documents(docs, manifest).count() == 0


def test_addresses_are_distinct_and_keep_lower_subtrees_together():
    places = addresses(5)
    assert sorted(p for level in places for p in level.tolist()) == list(range(sum(8**k for k in range(5))))
    # Five levels are two above and three below, whose subtrees have 73 nodes.
    assert places[2].tolist() == [9 + 73 * k for k in range(64)] and places[4][:64].max() < 9 + 73
