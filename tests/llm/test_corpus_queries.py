"""The corpus queries and every pipeline stage on a small written table, which is made up for the tests."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from shopflow.llm import language, language_model, mixing, sharding

KEY = "0b45435718dcc700c184a7e303cdc64c6a8f7f11"  # made up for the test
DOCUMENTS = "doc_id long, text string, lang string, source string"


def _rows() -> list[tuple]:
    draw = random.Random(11)
    words = {"en": "the of and with shall thing other river stone bright".split(), "de": "der die und nicht schule mit über straße haus brücke".split()}
    rows = []
    for i in range(150):
        lang = "de" if i % 3 == 0 else "en"
        rows.append((i, " ".join(draw.choices(words[lang], k=draw.randint(20, 80))), lang, [None, "a", "b", "c"][i % 4 if i % 2 else 1]))
    rows += [(150 + i, f'{rows[i][1]} token = "{KEY[i:]}{KEY[:i]}" {rows[i + 1][1]}', "en", "b") for i in range(1, 30)]
    return [*rows, (200, rows[7][1], "en", "a"), (201, None, None, None), (202, "", "en", "a"), (203, " 12 !", None, "b")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(_rows(), DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    return path


def test_languages_of_held_out_documents(spark, folder):
    found = {x.doc_id: x for x in language.document_languages(spark, folder).collect()}
    assert len(found) == len(_rows())
    for i, text, lang, _ in _rows():
        assert found[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= found[i].score <= 1
        if not any(x.isalpha() for x in text or ""):
            assert found[i].lang_pred == "und"
        elif i < 150:
            assert found[i].lang_pred == lang


def test_scores_match_plain_counts(spark, folder):
    tokens = {i: [*(text or "").lower().split(), ""] for i, text, *_ in _rows()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(x for i, found in tokens.items() if not held_out[i] for x in found)
    total = sum(counts.values())
    for row in language_model.scored_documents(spark, folder).collect():
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[row.doc_id], len(own), sum(x in counts for x in own), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in own), rel_tol=1e-9)


def test_mix_has_the_targets_of_a_plain_share_out(spark, folder):
    sizes, of_source = {i: len((text or "").split()) for i, text, *_ in _rows()}, Counter()
    for i, _, _, source in _rows():
        of_source[source] += sizes[i]
    order = sorted(of_source, key=lambda x: (x is None, x or ""))
    weights, targets, left = {x: (3, 1, 2)[i % 3] for i, x in enumerate(order)}, {}, 1.5 * sum(sizes.values())
    while full := [x for x in weights if left * weights[x] / sum(weights.values()) > 2 * of_source[x]]:
        for x in full:
            targets[x] = 2 * of_source[x]
            del weights[x]
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    targets |= {x: left * weight / sum(weights.values()) for x, weight in weights.items()}
    taken = Counter()
    sources = {i: source for i, _, _, source in _rows()}
    for row in mixing.mixed_documents(spark, folder).collect():
        source = sources[row.doc_id]
        assert (row["size"], row.source_size) == (sizes[row.doc_id], of_source[source]) and math.isclose(row.target, targets[source])
        taken[source] += row.taken
    assert all(abs(taken[x] - targets[x]) < 0.1 * targets[x] + 80 for x in targets)


def test_shards_hold_every_document_once(spark, folder):
    rows = {x.doc_id: x for x in sharding.sharded_documents(spark, folder).collect()}
    for i, text, *_ in _rows():
        body = (text or "").encode()
        assert (rows[i]["size"], rows[i].text_crc32, rows[i].law) == (len(body) + 16, zlib.crc32(body), "bytes") and 0 <= rows[i].shard < 40
    assert rows[7].shard == rows[200].shard and len(rows) == len(_rows())


def test_each_pipeline_stage_does_its_work(spark, folder, empty_folder):
    documents = spark.createDataFrame(_rows(), DOCUMENTS)
    clean = set(range(150))

    known = corpus_pipeline.keep_known_languages(spark, documents, folder)
    assert known.columns == documents.columns and clean <= {x.doc_id for x in known.collect()}
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, documents, folder)
    kept = {x.doc_id for x in single.collect()}
    assert single.columns == documents.columns and 7 in kept and 200 not in kept
    hidden = corpus_pipeline.hide_secrets(spark, documents, folder)
    texts = {x.doc_id: x.text for x in hidden.collect()}
    assert hidden.columns == documents.columns and all(texts[i] == text for i, text, *_ in _rows() if i < 150)
    assert not any(f"{KEY[i:]}{KEY[:i]}" in texts[150 + i] for i in range(1, 30))
    mixed = corpus_pipeline.mix_sources(spark, documents, folder)
    times = Counter(x.doc_id for x in mixed.collect())
    assert mixed.columns == documents.columns and max(times.values()) == 2
    tokens = corpus_pipeline.tokenise(spark, documents, folder).collect()
    assert len(tokens) == len(_rows()) and all(x.lossless for x in tokens)

    assert corpus_pipeline.run(spark, empty_folder).count() == 0
