"""Training-data operators against brute force, round trips and held-out accuracy.

All rows are made up here; they include nulls, empty and long texts, ties and copies.
"""

from __future__ import annotations

import hashlib
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import (common, embedding_duplicates, html_text, jobs, mixing, packing, personal_data, simhash,
                          token_counts, token_file, topk, toxicity)

WORDS = "der die das and the of que para con alpha beta gamma delta omega".split()


def make_texts(n: int, seed: int) -> list[str | None]:
    random = np.random.default_rng(seed)
    texts = [" ".join(random.choice(WORDS, random.integers(1, 60))) for _ in range(n)]
    copies = [texts[0] + " end", texts[0], texts[0], texts[1].upper()]
    return texts + copies + [None, "", " \n ", "word " * 30_000, "a\x1cb   c, été!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 11 == 0 else f"s{i % 3}", "x") for i, text in enumerate(make_texts(120, 1))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)


def collected(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_components_match_union_find(spark):
    random = np.random.default_rng(2)
    edges = [*map(tuple, random.integers(0, 300, (220, 2)).tolist()), *((i, i + 1) for i in range(400, 450)), (7, 7)]
    root = {n: n for edge in edges for n in edge}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = {r.node: r.component for r in common.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found.get(n, n) == find(n) for n in root)
    assert not common.connected_components(spark.createDataFrame([], "a long, b long")).collect()


def test_mix_comes_near_its_targets(docs):
    found = mixing.mix_sources(docs, [3, 1, 2], 1.5).join(docs.select("doc_id", "source"), "doc_id")
    rows = found.collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    repeated = mixing.repeat_documents(docs, [3, 1, 2], 1.5)
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in rows)
    assert not mixing.mix_sources(docs.limit(0), [3, 1, 2], 1.5).collect()


def test_packing_keeps_all_and_respects_conflicts(spark):
    random = np.random.default_rng(3)
    rows = [(i, int(random.integers(0, 250)), f"s{i % 2}", None if i % 5 == 0 else int(random.integers(0, 40))) for i in range(900)]
    rows += [(2000, 1000, None, 1), (2001, None, "s0", 1)] + [(3000, 7, "s0", 99)] * 20
    sizes = spark.createDataFrame(rows, "doc_id long, size int, source string, cluster long")
    found = packing.pack_sequences(sizes, 300, max_per_source=3).toPandas()
    assert found.groupby("doc_id").length.sum().to_dict() == {k: sum(r[1] or 0 for r in rows if r[0] == k) for k in {r[0] for r in rows}}
    placed = found.dropna(subset="sequence").merge(sizes.drop("size").distinct().toPandas(), on="doc_id")
    for _, group in placed.groupby("sequence"):
        group = group.sort_values("sequence_start")
        assert (group.sequence_start + group.length).max() <= 300
        assert (group.sequence_start.to_numpy()[1:] >= (group.sequence_start + group.length).to_numpy()[:-1]).all()
        assert group.cluster.dropna().is_unique and group.source.value_counts(dropna=False).max() <= 3


def test_best_fit_takes_the_tightest_compatible_sequence():
    items = [(7, 0, 0), (6, 1, 1), (3, 2, 0), (3, 2, 2)]
    # The first 3 conflicts with the fullest sequence and goes to the next; the second fills it.
    assert list(packing.best_fit(items, 10, [1, 1, 1])) == [(0, 0), (1, 0), (1, 6), (0, 7)]


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_a_search_of_all_sequences(seed):
    random = np.random.default_rng(seed)
    items = sorted(((int(random.integers(1, 40)), int(random.integers(3)), None if random.random() < 0.3 else int(random.integers(9)))
                    for _ in range(150)), key=lambda item: (-item[0], item[2] is None, item[2] or 0, item[1]))
    limits, held, want = [2, 3, 1], [], []
    for size, source, cluster in items:
        fits = [(40 - sum(i[0] for i in bin), n) for n, bin in enumerate(held)
                if sum(i[0] for i in bin) + size <= 40 and sum(i[1] == source for i in bin) < limits[source]
                and (cluster is None or all(i[2] != cluster for i in bin))]
        number = min(fits)[1] if fits else len(held)
        if not fits:
            held.append([])
        want.append((number, sum(i[0] for i in held[number])))
        held[number].append((size, source, cluster))
    assert list(packing.best_fit(items, 40, limits)) == want


@pytest.mark.parametrize("sources, longest", [(1, 9000), (20, 600), (3, 3000)])
def test_sequences_fill_up_whatever_the_sources(sources, longest):
    random = np.random.default_rng(13)
    sizes = sorted(random.integers(20, longest, 4096).tolist(), reverse=True)
    source = random.integers(0, sources, 4096).tolist()
    places = list(packing.best_fit(zip(sizes, source, range(4096)), 32_768, packing.source_limits(sizes, source, 32_768)))
    assert sum(sizes) >= 0.95 * 32_768 * (1 + max(number for number, _ in places))


@pytest.mark.parametrize("paired", [64, 1])
def test_simhash_links_match_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_KEY_ROWS", paired)
    random = np.random.default_rng(4)
    prints = list(random.integers(-2**63, 2**63, 40))
    for _ in range(120):
        prints.append(int(np.int64(prints[random.integers(len(prints))]) ^ np.int64(1 << int(random.integers(63)))))
    prints = np.array(sorted(set(map(int, prints))), np.int64)
    frame = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints)], "node long, fingerprint long")
    for bits in (0, 1, 2):
        near = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= bits
        want = embedding_duplicates.roots_of(near)
        found = {r.node: r.component for r in common.connected_components(simhash.link_fingerprints(frame, bits)).collect()}
        assert [found.get(i, i) for i in range(len(prints))] == want.tolist()


def test_simhash_of_odd_texts(docs, spark):
    rows = collected(simhash.simhash_duplicates(docs))
    assert rows[120 + 4].fingerprint == rows[120 + 5].fingerprint == 0
    assert rows[0].component_id == rows[121].component_id == rows[122].component_id == 0
    assert rows[1].fingerprint == rows[123].fingerprint       # letters' case doesn't matter
    assert spark.sql("SELECT xxhash64('a b c') h").first().h % 2**64 == simhash.fingerprint("A b  c", 3) % 2**64
    assert simhash.fingerprint("ab cd " * 9, 3) == simhash.fingerprint("ab cd " * 9, 3)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    own, other, third = ("alpha beta gamma delta", "one two three four five", "red green blue white black")
    rows = [(5, own), (5, other), (3, other), (3, other), (7, third), (7, third), (None, third), (None, "only without id here"),
            (None, None), (9, ""), (8, " "), (4, other.upper())]
    docs = spark.createDataFrame([(i, text, "x", n) for n, (i, text) in enumerate(rows)], "doc_id long, text string, digest string, copies int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "only without id here"), (3, other), (5, own), (7, third), (8, " ")]
    assert not simhash.drop_near_duplicates(docs.limit(0)).collect()


def test_token_files_round_trip(docs, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    token_file.write_token_files(docs, f"{scratch_dir}/files", path, end_id=1)
    found = sorted(token_file.read_token_files(docs.sparkSession, f"{scratch_dir}/files").collect(), key=lambda r: r.id)
    start, texts = 0, collected(docs)
    assert len(found) == len(texts)
    for row in found:
        tokens = np.frombuffer(row.tokens, "<u4").tolist()
        assert tokens == library.encode(texts[row.id].text or "", add_special_tokens=False).ids + [1] and row.start == start
        start += len(tokens)


def test_token_ids_of_odd_letters():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = token_file.WordTokenizer(file.read())
    random = np.random.default_rng(12)
    letters = [*"abXY", *"éÉßİıΐǰ\ufb2e\u0958漢한", *".,!?1-'😀", "\u0307", "\u0301"]
    texts = [" ".join("".join(random.choice(letters, random.integers(1, 6))) for _ in range(12)) for _ in range(3000)]
    texts += ["TARİHİ. ALİ, ALİ", "a\x1cb"]
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == [tokenizer._whole(text) for text in texts]


def test_numbers_of_all_lengths_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 5], np.uint32)
    assert (token_file.decode_numbers(*token_file.encode_numbers(numbers), len(numbers)) == numbers).all()


def test_token_counts_with_and_without_splicing(docs, monkeypatch):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows, texts = collected(token_counts.token_counts(docs, path, 4096)), collected(docs)
    assert all(row.n_tokens == len(library.encode(texts[i].text or "")) for i, row in rows.items())
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 90)
    with open(path, "rb") as file:
        model = file.read()
    for text in ["abc def " * 60, "x" * 700, "  " * 200 + "y", "é漢 字" * 90, "ab" * 200 + " c " + "d" * 300]:
        assert token_counts.count_tokens(text, model) == len(library.encode(text))


def test_top_k_matches_brute_force(spark):
    vectors = np.random.default_rng(5).integers(-3, 4, (200, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None, 1, 1, 1, 1]), (902, [1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = topk.top_k(frame.where("vec_id % 20 = 0"), frame, 5).toPandas()
    for query in range(0, 200, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(200), -scores)) if i != query][:5]
        own = found[found.query_id == query].sort_values("rank")
        assert own.vec_id.tolist() == order and own.score.tolist() == scores[order].tolist()


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 20)
    random = np.random.default_rng(6)
    base = random.normal(size=(30, 8))
    vectors = np.concatenate([base, base[random.integers(0, 5, 90)] + random.normal(0, 0.12, (90, 8)), base[:3], base[:3]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(500, None, 1), (501, [0.0] * 8, 1), (502, [float("nan")] * 8, 1), (503, vectors[0].tolist(), None)]
    found = collected(embedding_duplicates.near_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), recall=0.99999), "vec_id")
    unit, label = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.arange(len(vectors)) % 2
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    roots = embedding_duplicates.roots_of(links)
    assert all((found[i].n_links, found[i].component_id) == (links[i].sum() - 1, roots[i]) for i in range(len(vectors)))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(500, 504))


def test_toxicity_on_held_out_texts(spark):
    random = np.random.default_rng(7)
    rows = [(i, " ".join([*random.choice(WORDS, 20), *(["nastyword", "vilething"][:1 + i % 2] if i % 4 == 0 else [])]), int(i % 4 == 0))
            for i in range(600)]
    frame = spark.createDataFrame(rows + [(900, None, 1), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame, frame.where("doc_id % 3 <> 1"))
    scores = collected(toxicity.score_toxicity(frame, model))
    assert all((scores[i].score >= 0.7) == bool(toxic) for i, _, toxic in rows if i % 3 == 1)
    assert all(0 <= row.score < 0.7 for i, row in scores.items() if i >= 900)
    assert toxicity.drop_toxic(frame, model, 0.7).count() == sum(r.score < 0.7 for r in scores.values())


def test_toxicity_weighs_weak_stems_by_use(spark):
    # Made-up words: "gromblin" is in half the clean texts of one rare language, once, and fills its toxic ones.
    random = np.random.default_rng(10)
    rows = []
    for i in range(900):
        rare, toxic = i % 4 == 0, i % 12 == 0
        own = ["gromblin"] * (6 if toxic else i % 8 == 4) if rare else []
        rows.append((i, " ".join([*random.choice(WORDS, 20), *own]), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = collected(toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, frame.where("doc_id % 5 <> 1"))))
    assert all((scores[i].score >= 0.7) == bool(toxic) for i, _, toxic in rows if i % 5 == 1)


def test_cosine_search_is_exact_and_skips_blocks():
    random = np.random.default_rng(8)
    dense = random.random((900, 30)) * (random.random((900, 30)) < 0.1) + 1e-9 * (np.arange(30) == 0)
    dense[np.arange(600), np.arange(600) % 30] += 3
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    dense[850:] = dense[:50]        # ties
    index = toxicity.CosineIndex([{t: w for t, w in enumerate(v) if w} for v in dense.tolist()])
    for query in dense[:60]:
        want = np.lexsort((np.arange(900), -np.round(dense @ query, 12)))[:9]
        found = index.nearest({t: w for t, w in enumerate(query.tolist()) if w}, 9)
        assert [s for s, _ in found] == pytest.approx((dense @ query)[want].tolist())
        assert {i for s, i in found if s > found[-1][0] + 1e-9} == {i for i in want.tolist() if dense[i] @ query > found[-1][0] + 1e-9}
    assert index.blocks_read < 0.5 * 60 * 29        # of 29 blocks a search


def test_patterns_match_plain_regular_expressions():
    import random
    draw = random.Random(9)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(5000):
        text = "".join(draw.choices("a@.-1 2+5(", k=60))
        want = []
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                        "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits or "0"),
                        "phone": 9 <= len(digits) <= 15}[kind]:
                    want.append((m.start(), m.end(), kind))
        assert personal_data.pattern_spans(text) == sorted(want, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_tagger_adds_what_patterns_miss(spark):
    # Made-up numbers and reserved domains.
    text = "call (523) 555-1055 or 4465758382889437 4465758382889437, x.y@mail.example.com 10.0.0.1"
    frame = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "plain words only")], "doc_id long, text string")
    rows = collected(personal_data.find_personal_data(frame))
    assert [s.kind for s in rows[1].base] == ["email", "ip"]
    assert [s.kind for s in rows[1].spans] == ["phone", "card", "card", "email", "ip"]
    assert not any(rows[i].spans for i in (2, 3, 4))
    clean = collected(personal_data.redact(frame))
    assert clean[1].text == "call [PHONE] or [CARD] [CARD], [EMAIL] [IP]" and clean[2].text is None and clean[4].text == "plain words only"
    ids, labels = personal_data.labelled_windows(300, 77)
    tagger = personal_data.trained_tagger()
    assert (tagger.decode(tagger.scores(ids), np.zeros(len(ids), bool)) == labels).mean() > 0.97


def test_personal_data_counts_are_those_of_the_patterns(spark, scratch_dir):
    # Made-up numbers and reserved domains.
    text = "call (523) 555-1055 or 4465758382889437 4465758382889437, x.y@mail.example.com 10.0.0.1"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = collected(jobs.personal_data_spans(spark, scratch_dir))
    assert [tuple(rows[i][1:5]) for i in (1, 2)] == [(1, 1, 0, 0), (0, 0, 0, 0)]
    assert rows[1].base_sha256 == hashlib.sha256(b"email:58:78,ip:79:87").hexdigest()
    assert rows[1].spans.count("card:") == 2 and rows[1].spans.count("phone:") == 1


def test_tagger_decodes_stretches_as_one():
    tagger, random = personal_data.trained_tagger(), np.random.default_rng(11)
    scores, follows = random.normal(0, 2, (9, 4, tagger.labels)), np.array([0, 1, 1, 0, 0, 1, 1, 1, 1], bool)
    found = tagger.decode(scores.astype(np.float32), follows)
    for first, end in [(0, 3), (3, 4), (4, 9)]:
        best, came = scores[first:end].reshape(-1, tagger.labels), []
        total = best[0]
        for emission in best[1:]:
            ways = total[:, None] + tagger.weights["next"]
            came.append(ways.argmax(0))
            total = ways.max(0) + emission
        path = [int(total.argmax())]
        for step in reversed(came):
            path.append(int(step[path[-1]]))
        assert found[first:end].ravel().tolist() == path[::-1]


def test_tagger_windows_miss_no_span(monkeypatch):
    # Made-up numbers and reserved domains between words without any.
    tagger, filler = personal_data.trained_tagger(), "der alte Mann, the old road. " * 9
    found = ["523-555-1055", "x.y (at) mail.example (dot) com", "4465758382889437 4465758382889437", "10.0.0.1", "in 2024 and 1999", "$42.50"]
    texts = [f"{filler[:n]} {piece} {filler[n:]}" for piece in found for n in (0, 30, 68, 150)]
    some = personal_data.tagger_spans(texts, tagger)
    monkeypatch.setattr(personal_data, "_windows", lambda text: list(range(-(-len(text) // personal_data.STRIDE))))
    assert personal_data.tagger_spans(texts, tagger) == some and sum(map(len, some)) >= 12


def test_personal_data_in_long_texts_takes_linear_time():
    tagger = personal_data.trained_tagger()

    def seconds(n: int) -> float:
        text, start = "call 523-555-1055 or a@b.example " * n, time.process_time()
        base, spans = next(personal_data.all_spans([text], tagger))
        assert len(base) == n and len(spans) == 2 * n
        return time.process_time() - start

    seconds(100)
    assert seconds(16_000) < 10 * seconds(4_000)


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=x>Home</a></nav>"
            "<article><h1>A &amp; B</h1><p>First  words\n here.<p>Second.</article><div class='comments'><p>Nice one!</p></div>"
            "<footer>&copy; me</footer></body></html>")
    rows = collected(html_text.extract_text(spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string"), ["page_id"]), "page_id")
    assert [rows[i].text for i in (1, 2, 3)] == ["A & B\nFirst words here.\nSecond.", "", ""]
    labeller, held_out = html_text.trained_labeller(), html_text.labelled_pages(200, 78)
    exact = sum(labeller.main_text(page) == "\n".join(b.text for b, y in zip(html_text.leaf_blocks(page), labels) if y) for page, labels in held_out)
    assert exact >= 190


@pytest.mark.parametrize("page, want", [
    ("<p>One <svg class='x' />two</p><p>Three</p>", ["One two", "Three"]),
    ("<p>One <svg><path d=x /><text>no</text></svg>two</p>", ["One two"]),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p><math /><p>Next</p>", ["So x=2 holds", "Next"]),
    ("<head><meta charset=utf-8><title>T</title>\n<p>One<p>Two", ["One", "Two"]),
    ("<head><title>T</title>One<p>Two", ["One", "Two"]),
    ("<p>One <button type=b><b>Buy</b></button>two <select><option>A<option>B</select></p>", ["One two"]),
    ("<p>One <option>A</p><p>Two <button>Buy<p>Three", ["One", "Two", "Three"]),
    ("<p>One <!-- two", ["One"]),
    ("<p>One <script>two", ["One"]),
    ("<p>One < two <b", ["One < two <b"]),
])
def test_blocks_of_short_forms(page, want):
    assert [block.text for block in html_text.leaf_blocks(page)] == want


@pytest.mark.parametrize("part", ["<a href=x ", "<div class=a>", "</p></div>", "<div>x", "<a 'b ", "<p>x</b>"])
def test_pages_take_linear_time(part):
    labeller = html_text.trained_labeller()

    def seconds(n: int) -> float:
        start = time.process_time()
        labeller.main_text("<p>first</p>" + part * n)
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 0.2 + 10 * seconds(10_000)
