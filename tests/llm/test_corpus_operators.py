"""Corpus operators against plain versions of what they compute, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shopflow.llm import (
    batches, bpe, language, language_model, mixing, secret_scan, sharding, simhash, url_trust, vector_dedup, vector_search,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, size string"


def _texts(n: int) -> list[str | None]:
    draw = random.Random(5)
    english = "the of and with shall thing other river stone bright".split()
    german = "der die und nicht schule mit über straße haus brücke".split()
    texts = [" ".join(draw.choices(german if i % 3 == 0 else english, k=draw.randint(4, 60))) for i in range(n)]
    return [*texts, None, "", " \n", "word", "12 34 !!", texts[0], texts[0] + " end", "a" * 5000]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts in two languages with nulls, blanks, copies, a long word and a column whose name operators use themselves."""
    rows = [(i, t, "de" if i % 3 == 0 else "en", [None, "a", "b"][i % 3], "x") for i, t in enumerate(_texts(120))]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def _groups(ids, linked) -> dict:
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_vector_search_finds_the_exact_best(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (300, 8))
    vectors[10:20] = vectors[5]
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.nearest_by_inner_product(table.where("vec_id % 50 = 0"), table).collect()
    for query in range(0, 300, 50):
        scores = sorted((-int(vectors[query] @ v), i) for i, v in enumerate(vectors) if i != query)[:10]
        got = sorted((x["rank"], x.vec_id, x.score) for x in found if x.query_id == query)
        assert got == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert vector_search.nearest_by_inner_product(table.limit(0), table).count() == 0


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_dedup, "PART_ROWS", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 5))
    vectors = centres[rng.integers(0, 6, 200)] + rng.normal(scale=0.3, size=(200, 5))
    vectors[:30] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 5), (902, [float("nan")] * 5)]
    got = {x.vec_id: (x.n_links, x.component_id) for x in vector_dedup.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    low = _groups(range(200), list(zip(*np.nonzero(near))))
    assert got == {i: (near[i].sum(), low[i]) for i in range(200)} | {i: (0, i) for i in (900, 901, 902)}


def test_simhash_groups_match_all_pairs(documents, nothing):
    prints = {}
    for row in documents.collect():
        words = (row.text or "").encode().lower().split()
        runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        prints[row.doc_id] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    low = _groups(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    got = {x.doc_id: (x.fingerprint, x.component_id) for x in simhash.group_near_documents(documents).collect()}
    assert got == {i: (f"{p:016x}", low[i]) for i, p in prints.items()}
    assert simhash.group_near_documents(nothing).count() == 0


def test_simhash_anchors_bring_near_fingerprints_together():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 62, 400, dtype=np.uint64)
    for i in range(0, 400, 2):
        bits = rng.choice(64, 3, replace=False)
        prints[i + 1] = prints[i] ^ np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64))
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(np.arange(400))], names=["f", "id"])
    anchors = {}
    for out in simhash._to_anchors([batch]):
        for anchor, _, i in zip(*(x.to_pylist() for x in out.columns)):
            anchors.setdefault(i, set()).add(anchor)
    assert all(anchors[i] & anchors[i + 1] for i in range(0, 400, 2))


def test_languages_are_told_apart(documents, nothing):
    models = language.learn_languages(documents.where("doc_id % 4 <> 1"))
    found = {x.doc_id: x for x in language.identify_languages(documents, models).collect()}
    assert all(found[i].language == ("de" if i % 3 == 0 else "en") for i in range(1, 120, 4))
    assert [found[i].language for i in (120, 121, 122, 124)] == ["und"] * 4 and not found[120].accepted
    kept = language.keep_known_languages(documents, models)
    assert kept.columns == documents.columns and {x.doc_id for x in kept.collect()} >= set(range(120))
    assert {x.language for x in language.identify_languages(documents, language.learn_languages(nothing)).collect()} == {"und"}


def test_encoding_matches_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    texts = [*_texts(10), "don't  stop   now \n \n x", "<|endoftext|>a <|endoftext|>", "é́ ࢏'s 東京 🙂\0", "!" * 700]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    both = bpe.encode_and_decode(rows, file).collect()
    assert both == bpe.decode_ids(bpe.encode_texts(rows, file), file).collect()
    for row in both:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_language_model_beats_token_counts(documents, nothing, monkeypatch):
    every = language_model.score_texts(documents, documents.where("doc_id % 5 <> 0")).collect()
    held_out = [x for x in every if x.doc_id % 5 == 0 and x.doc_id < 120]
    assert sum(x.score for x in held_out) > sum(x.base_score for x in held_out)
    monkeypatch.setattr(language_model, "HEAD_TOKENS", 4)
    joined = {x.doc_id: x for x in language_model.score_texts(documents, documents.where("doc_id % 5 <> 0")).collect()}
    assert all(joined[x.doc_id].n_known == x.n_known and abs(joined[x.doc_id].base_score - x.base_score) < 1e-6 for x in every)
    assert {x.n_known for x in language_model.score_texts(documents, nothing).collect()} == {0}


def test_language_model_learns_which_word_of_a_class_follows(spark):
    """"coat" and "goat" share a class and are equally frequent; only the word before tells which one comes."""
    assert language_model.token_place(b"coat") // language_model.SLOTS == language_model.token_place(b"goat") // language_model.SLOTS
    draw = random.Random(8)
    texts = [" ".join(draw.choice(["wear coat", "feed goat"]) for _ in range(100)) for _ in range(200)]
    table = spark.createDataFrame(list(enumerate([*texts, "wear coat " * 20, "wear goat " * 20])), "doc_id long, text string")
    scores = {x.doc_id: x for x in language_model.score_texts(table, table.where("doc_id < 200")).collect()}
    assert abs(scores[200].base_score - scores[201].base_score) < 1 and scores[200].score > scores[201].score + 10


def test_mix_reaches_its_targets(documents, nothing):
    plan = mixing.plan_mix(documents).collect()
    assert len(plan) == documents.count() and all(x.taken <= 2 * x["size"] for x in plan)
    assert sorted(plan) == sorted(mixing.plan_mix(documents).collect())
    total = sum(x["size"] for x in plan)
    assert abs(sum({x.source_size: x.target for x in plan}.values()) - 1.5 * total) < 1e-6 * total
    documents = documents.withColumns({"_mix": F.lit(1), "_row": F.lit(2), "rate": F.lit("x")})  # names that the mix uses itself
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns and abs(mixed.count() / documents.count() - 1.5) < 0.2
    assert mixing.plan_mix(nothing).count() == 0


def test_shards_keep_equal_texts_together(spark):
    """Copies stay in one shard even where they are a third of it; only those that outweigh a shard are cut."""
    draw = random.Random(7)
    texts = [f"text {draw.random()} " * draw.randint(1, 9) for _ in range(400)] + ["one copy of many " * 3] * 40 + ["another " * 5] * 10
    rows = [(i, text) for i, text in enumerate(texts)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    shards = {x.doc_id: x.shard for x in found}
    assert len({shards[i] for i in range(400, 440)}) == len({shards[i] for i in range(440, 450)}) == 1
    many = spark.createDataFrame([(i, "same" if i % 3 else f"text {i}") for i in range(600)], "doc_id long, text string")
    sizes = sharding.assign_shards(many, 4).groupBy("shard").agg(F.sum("size").alias("size")).collect()
    assert len(sizes) == 4 and max(x["size"] for x in sizes) < 1.2 * min(x["size"] for x in sizes)


def test_shards_are_even_and_slots_gapless(documents, nothing):
    rows = sharding.assign_shards(documents.where("doc_id < 120"), 4).collect()
    sizes = [sum(x["size"] for x in rows if x.shard == s) for s in range(4)]
    assert max(sizes) < 1.2 * min(sizes)
    for shard in range(4):
        slots = sorted(x.slot for x in rows if x.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(nothing, 4).count() == 0


def test_pages_follow_rules_and_links(spark):
    link = '<a href="http://{}/">'
    rows = [
        (1, "http://WWW.Example.com/en/x?q", link.format("friend.org")), (2, "https://a.example.com/en/", link.format("x.org")),
        (3, "http://friend.org/y#z", ""), (4, "http://bad.info/", link.format("shop.net")), (5, "http://shop.net/es/1", ""),
        (6, None, None), (7, "no scheme", ""), (8, "http://alone.org", ""),
    ]
    got = {x.page_id: x for x in url_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].verdict for i in range(1, 9)] == ["allow", "block", "allow", "block", "block", "allow", "allow", "allow"]
    assert (got[1].host, got[1].path, got[1].rule) == ("www.example.com", "/en/x", "www.example.com/en/")
    assert (got[3].path, got[3].rule, got[7].host) == ("/y", None, "")


def test_distrust_stays_within_a_site(spark):
    link = '<a href="http://{}/">'
    rules = [("block", "bad.co.uk", "/"), ("block", "bad.github.io", "/"), ("block", "a.site.org", "/")]
    urls = ["bad.co.uk", "good.co.uk", "bad.github.io", "good.github.io", "a.site.org", "b.site.org"]
    schema = "page_id long, url string, html string"
    pages = spark.createDataFrame([(i, f"http://{x}/", "") for i, x in enumerate(urls)], schema)
    got = {x.host: x.verdict for x in url_trust.judge_pages(pages, rules).collect()}
    assert [got[x] for x in urls] == ["block", "allow", "block", "allow", "block", "block"]
    # Trusted hosts that link to a blocked one show that such a link alone is no ground to block.
    hosts = [*(f"trusted{i}.com" for i in range(4)), "other.info"]
    pages = spark.createDataFrame([(i, f"http://{x}/", link.format("bad.co.uk")) for i, x in enumerate(hosts)] + [(9, "http://bad.co.uk/", "")], schema)
    got = {x.host: x.verdict for x in url_trust.judge_pages(pages, [("allow", "com", "/"), *rules]).collect()}
    assert got["other.info"] == "allow" and got["bad.co.uk"] == "block"


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    rows = [(i, f"http://host{i}.info/", f'<a href="http://host{i + 1}.info/">') for i in range(20)] + [(20, "http://host20.info/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {x.verdict for x in url_trust.judge_pages(pages, [("block", "host20.info", "/")]).collect()} == {"block"}


def test_secrets_are_found_and_hidden(spark, nothing):
    # The keys are random text made up for the test.
    draw = random.Random(9)
    key = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    keys = [key() for _ in range(60)]
    rows = [(i, f'river stone token = "{k}" bright {"river" * 4} {draw.randint(10**17, 10**18)}') for i, k in enumerate(keys)]
    table = spark.createDataFrame([*rows, (60, None), (61, "")], "doc_id long, text string")
    forest = secret_scan.learn_forest(table)
    found = secret_scan.find_secrets(table, forest).collect()
    assert sorted(rows[x.doc_id][1][x.start : x.end] for x in found) == sorted(keys)
    hidden = secret_scan.redact_secrets(table, forest).collect()
    assert len(hidden) == 62 and not any(k in (x.text or "") for x in hidden for k in keys)
    assert secret_scan.find_secrets(nothing, secret_scan.learn_forest(nothing)).count() == 0


def test_short_and_unusual_secrets_are_found_and_hidden(spark):
    # The keys and passwords are made up for the test.
    draw = random.Random(4)
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(i, f'river stone token = "{k}" bright {"river" * 4} {draw.randint(10**17, 10**18)}') for i, k in enumerate(keys)]
    secrets = ["S3cr3t!pass", "p@ss w0rd#1", "x7$Kq2", "Zt9%kk!4Lq", "a1b2c3d4e5f6a7b8c9d0"]
    text = """password = "S3cr3t!pass" pwd: 'p@ss w0rd#1' and passwd=x7$Kq2, {"db_password":"Zt9%kk!4Lq"} my_api_key=a1b2c3d4e5f6a7b8c9d0."""
    table = spark.createDataFrame([*rows, (60, text)], "doc_id long, text string")
    forest = secret_scan.learn_forest(table)
    found = secret_scan.find_secrets(table.where("doc_id = 60"), forest).orderBy("start").collect()
    assert [text[x.start : x.end] for x in found] == secrets
    hidden = secret_scan.redact_secrets(table.where("doc_id = 60"), forest).first().text
    assert hidden == """password = "[secret]" pwd: '[secret]' and passwd=[secret], {"db_password":"[secret]"} my_api_key=[secret]."""


def test_the_value_outweighs_the_name_before_it(spark):
    # The keys are made up for the test.
    draw = random.Random(6)
    some = lambda kinds, n: "".join(draw.choices(kinds, k=n))
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    rows = [(i, f'river stone token = "{some("0123456789abcdef", 40)}" bright {"river" * 4} {draw.randint(10**17, 10**18)}') for i in range(60)]
    keys = ["AKIA" + some("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16), "ghp_" + some(letters, 36), f"eyJ{some(letters, 20)}.eyJ{some(letters, 40)}.{some(letters, 43)}"]
    text = f'api_key = "your-key-goes-here-123" river {keys[0]} stone {keys[1]} Bearer {keys[2]} secret: /river/stone/bright.pem password="xxxxxxxx" token=${{TOKEN}}'
    table = spark.createDataFrame([*rows, (60, text)], "doc_id long, text string")
    found = secret_scan.find_secrets(table.where("doc_id = 60"), secret_scan.learn_forest(table)).orderBy("start").collect()
    assert [text[x.start : x.end] for x in found] == keys
    # Judged findings take the place of derived labels: here people hold long keys after "token" for harmless.
    judged = spark.createDataFrame([(x, x.index('"') + 1, x.index('"') + 41, 0) for _, x in rows] * 5, "text string, start int, end int, label int")
    assert secret_scan.find_secrets(table.where("doc_id < 60"), secret_scan.learn_forest(table, judged)).count() == 0


def test_rare_secrets_and_languages_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "LABELLED_FINDINGS", 20)
    monkeypatch.setattr(secret_scan, "DICTIONARY_WORDS", 2)
    # One text in 1000 holds a key, which is made up for the test.
    rows = [(i, f"river river stone stone bright {10**17 + i}", "en") for i in range(2997)]
    rows += [(3000 + i, f'brücke straße token = "{i}0b45435718dcc700c184a7e303cdc64c6a8f7f"', "de") for i in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionary = secret_scan.common_words(table)
    assert dictionary == ["brücke", "river", "stone", "straße"]
    every = secret_scan.label_findings(secret_scan.find_candidates(table, secret_scan.Forest(dictionary, [])))
    sizes = {x.label: x["count"] for x in secret_scan.sample_by_label(every).groupBy("label").count().collect()}
    assert sizes[1.0] == 3 and 5 <= sizes[0.0] <= 45
    found = secret_scan.find_secrets(table, secret_scan.learn_forest(table)).collect()
    assert sorted(x.doc_id for x in found) == [3000, 3001, 3002]


def test_rows_without_an_id_and_repeated_rows(spark):
    text = "river stone bright thing other shall with and of the"
    rows = [(7, text), (7, text), (5, text), (7, "brücke haus straße über mit"), (None, text), (None, "a text of its own"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    groups = simhash.group_near_documents(table)
    assert sorted((x.doc_id or 0, x.component_id or 0) for x in groups.collect()) == [(0, 0), (0, 0), (0, 0), (5, 5), (7, 5), (7, 5), (7, 7)]

    schema = "vec_id long, embedding array<double>, n string"
    vectors = [(2, [1.0, 2.0], ""), (2, [1.0, 2.0], ""), (1, [1.0, 2.1], ""), (None, [1.0, 2.0], ""), (None, [-3.0, 1.0], ""), (3, [None, 1.0], "")]
    linked = vector_dedup.link_near_vectors(spark.createDataFrame(vectors, schema)).collect()
    assert sorted((x.vec_id or 0, x.n_links, x.component_id or 0, x.kept) for x in linked) == [
        (0, 0, 0, True), (0, 0, 0, True), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 0, 3, True),
    ]
    whole = spark.createDataFrame([(1, [1, 2]), (2, [3, 1]), (2, [3, 1]), (3, [None, 9]), (None, [9, 9])], "vec_id long, vector array<long>")
    found = vector_search.nearest_by_inner_product(whole.where("vec_id = 1"), whole).collect()
    assert [(x.vec_id, x.score) for x in found] == [(2, 5), (2, 5)]


def test_scoring_many_new_words_takes_little_memory():
    models = language.CharacterModels([{"\x02a": 2, "\x02ab": 2, "\x02aba": 2}, {"\x02b": 1, "\x02ba": 1, "\x02bab": 1}])
    words = [f"{i:b}".replace("0", "a").replace("1", "b") for i in range(1, 60_000)]
    scorer = language.WordScorer(models)
    tracemalloc.start()
    sums = scorer.sums([words])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 << 20
    np.testing.assert_allclose(sums[0], language.word_scores(words, models).sum(axis=0))


def test_encoder_forgets_words_after_a_task_if_asked():
    tokenizer = bpe.read_tokenizer(bpe.default_tokenizer())
    batch = pa.RecordBatch.from_pydict({"text": ["river stone", None]})
    for keep in (True, False):
        assert len(list(bpe._encode(iter([batch]), tokenizer, keep=keep))) == 1
        assert ("river" in bpe._encoder(tokenizer).known) == keep


def test_texts_are_split_at_ascii_white_space_only():
    texts = [b" a\tb  a\x0b", None, b"", b" \n", "c\u00a0d\x1fe a".encode(), b"\xff a"]
    numbers, lengths, words = batches.split_texts(pa.array(texts, pa.binary()))
    assert [words[i] for i in numbers] == [word for text in texts if text for word in text.split()]
    assert lengths.tolist() == [len(text.split()) if text else 0 for text in texts]
