"""Infilling, benchmark contamination and the conversation trie against brute force.

All texts and chat turns are made up here.
"""

from __future__ import annotations

import hashlib
from random import Random

from pyspark.sql import functions as F

from cinelake.llm import contamination, infilling, prefix_trie


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_infilled_documents_restore_exactly(spark):
    random = Random(1)
    texts = ["".join(random.choices(["ab", "é漢", "\n", " ", "\r"], k=random.randint(1, 80))) for _ in range(60)]
    texts += [None, "", "\n", "has <S> inside\n", "x" * 300, texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    made = infilling.fill_in_middle(infilling.store_frames(docs, frame_chars=16))
    outputs = {r.doc_id: r for r in infilling.output_text(made).collect()}
    for r in infilling.output_digests(made).collect():
        text, output = texts[r.doc_id] or "", outputs[r.doc_id].output
        assert r.restored_sha256 == sha(text) and r.output_sha256 == sha(output)
        if r.form == "plain":
            assert output == text and (not text or "<S>" in text)
            continue
        prefix, middle = text[:r.prefix_chars], text[r.prefix_chars:r.prefix_chars + r.middle_chars]
        suffix = text[r.prefix_chars + r.middle_chars:]
        assert output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if r.form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert all(not part or not rest or part.endswith("\n") for part, rest in ((prefix, middle + suffix), (middle, suffix)))
    assert {r.form for r in outputs.values()} == {"plain", "psm", "spm"}
    assert not infilling.output_digests(infilling.fill_in_middle(infilling.store_frames(docs.limit(0)))).collect()


def test_contamination_matches_brute_force(spark):
    random = Random(2)
    items = [(i, [random.choice("abcd") for _ in range(random.randint(1, 9))]) for i in range(12)]
    docs = [[random.choice("abcde") for _ in range(random.randint(0, 60))] for _ in range(50)]
    found = contamination.find_contamination(
        spark.createDataFrame([(i, " ".join(d).upper(), "x") for i, d in enumerate(docs)] + [(900, None, "x")], "doc_id long, text string, row string"),
        spark.createDataFrame([(i, ", ".join(w)) for i, w in items] + [(50, None), (None, "a b")], "item_id long, text string"), window=4).collect()
    assert len(found) == len(docs) + 1
    for row in found:
        doc, hit, names = docs[row.doc_id] if row.doc_id < 900 else [], set(), set()
        for name, item in items:
            n = min(4, len(item))
            for at in range(len(doc) - n + 1):
                if any(doc[at:at + n] == item[i:i + n] for i in range(len(item) - n + 1)):
                    hit.update(range(at, at + n))
                    names.add(str(name))
        assert (row.n_words, row.n_hit, row["items"]) == (len(doc), len(hit), sorted(names))


def test_trie_matches_brute_force(spark):
    random = Random(3)
    talks = {c: [("user", random.choice("aab")) for _ in range(random.randint(1, 5))] for c in range(25)}
    rows = [(c, None if n == 0 else n, role, text) for c, talk in talks.items() for n, (role, text) in enumerate(talk)] + [(None, 1, "user", "a")]
    turns = prefix_trie.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r.conv_id, r.depth): tuple(r[2:]) for r in prefix_trie.prefix_trie(prefix_trie.graft_starts(turns, F.col("conv") % 3, 5)).collect()}
    paths = {c: talks[c - c % 5][:c % 3] + own[c % 3:] for c, own in talks.items()}
    members: dict[tuple, list[int]] = {}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(c)
    want = {}
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in own if len(paths[c]) == len(node))
        want[(own[0], len(node))] = (members[node[:-1]][0] if node else None, len(own), len(children), len(leaves), saved, sha(ends))
    assert found == want
