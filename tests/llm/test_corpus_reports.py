"""Packing, source comparison and filter audit against plain versions of what they compute, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopflow.llm import divergence, filter_audit, packing

DOCUMENTS = "doc_id long, text string, lang string, source string, rank string"


def _rows() -> list[tuple]:
    draw = random.Random(3)
    words = "The river's café stone, it's 12 BRIGHT über straße don't <|endoftext|> x y naïve\u0085z 東京 été".split(" ")
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 40, 250, 700]))) for _ in range(90)]
    texts += [None, "", " \n\t", "word", "$", "a" * 3000, "long text " * 3000, *texts[:8], texts[0], texts[0]]
    return [(i, t, [None, "en", "de"][i % 3], [None, "", "a", "b", "c"][i % 5], "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_pieces_are_the_encoded_documents_and_fill_their_windows(documents, nothing, monkeypatch):
    monkeypatch.setattr(packing, "KEPT_BYTES", 1000)
    pieces = packing.pack_documents(documents, packing.word_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    texts, windows = defaultdict(list), defaultdict(list)
    for x in pieces:
        texts[x.doc_id].append(x)
        windows[x.sequence_id].append((x.offset, len(x.ids) // 4))
    for doc_id, text, *_ in _rows():
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        found = sorted(texts.pop(doc_id), key=lambda x: x.start)
        assert np.frombuffer(b"".join(x.ids for x in found), "<u4").tolist() == expected
        assert [x.start for x in found] == np.cumsum([0, *(len(x.ids) // 4 for x in found)])[:-1].tolist()
        assert {x.doc_tokens for x in found} == {len(expected)}
    assert not texts
    for held in windows.values():
        held.sort()
        assert [offset for offset, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist()
        length = sum(n for _, n in held)
        assert length <= 2048 and not length & length - 1
    assert packing.pack_documents(nothing, packing.word_tokenizer()).count() == 0


@pytest.mark.parametrize("held, most_pieces", [(4096, 1.1), (40, 1.3)])
def test_packing_keeps_most_documents_whole(monkeypatch, held, most_pieces):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", held)
    draw, packer = random.Random(1), packing.WindowPacker(64, iter(range(10**6)))
    lengths = [draw.randint(1, 64) for _ in range(3000)]
    rows = [row for i, n in enumerate(lengths) for row in packer.add(packing.Piece(i, 0, bytes(4 * n), n))]
    rows += packer.finish()
    assert sum(len(x[2]) for x in rows) == 4 * sum(lengths)
    assert len(rows) < most_pieces * len(lengths)


def _plain_comparison(rows) -> dict:
    counts, holding, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda x: x[0].lower(), x) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        holding[lang].update(set(terms))
        groups.add((lang, source))
    result = {}
    for lang, source in groups:
        kept = [x for x, n in holding[lang].items() if n >= 3]

        def chances(group):
            total = sum(counts[lang, group][x] for x in kept)
            return {x: 1 + 10**9 * (counts[lang, group][x] + 1) // (total + len(kept)) for x in kept}

        own, whole = chances(source), chances(None)
        others = [(other, chances(other)) for other_lang, other in groups if other_lang == lang and other != source]
        pairs = [(-sum((own[x] - q[x]) ** 2 // q[x] for x in kept), other) for other, q in others]
        terms = [(-((own[x] - whole[x]) ** 2 // whole[x]), x.encode()) for x in kept if counts[lang, source][x] and own[x] > whole[x]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:5])):
            for rank, (value, item) in enumerate(found, 1):
                result[lang, source, part, rank] = (item if part == "pair" else item.decode(), -value)
    return result


def test_sources_compare_as_in_a_plain_count(documents, nothing, monkeypatch):
    monkeypatch.setattr(divergence, "KEPT_ENTRIES", 10)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 12)
    found = divergence.compare_sources(documents, top_terms=5).collect()
    assert {(x.lang, x.source, x.part, x["rank"]): (x["item"], x.value) for x in found} == _plain_comparison(_rows())
    assert len(found) == len(_plain_comparison(_rows()))
    assert divergence.compare_sources(nothing).count() == 0
    rare = divergence.compare_sources(documents, min_documents=1000).collect()
    assert {x.part for x in rare} == {"pair"} and {x.value for x in rare} == {0}


def test_probabilities_are_exact_for_huge_counts():
    counts, total = 12_345_678_901_234, 98_765_432_109_876
    assert divergence._probability(np.array([counts]), total, 1000)[0] == 1 + 10**9 * (counts + 1) // (total + 1000)


def _plain_audit(rows, labels) -> dict:
    oldest = {}
    for i, text, *_ in rows:
        oldest.setdefault(text or "", i)
    failed, result = defaultdict(list), {}
    for i, text, _, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 bool(re.search("[#$%&*|]", text)), oldest[text] < i]
        failed[source or ""].append(({x for x, y in zip("ABCDE", fails) if y}, *labels.get(i, (0, 0))))
    for part, docs in failed.items():
        removals = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, x in enumerate(order, 1):
                gone = [d for d in left if x in d[0]]
                left = [d for d in left if x not in d[0]]
                removals[x] += len(gone)
                redundant = sum(x in d[0] for d in docs) - len(gone)
                result[part, "".join(order), step] = [len(left), len(gone), redundant, sum(d[0] == {x} for d in docs), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
        for key, values in result.items():
            if key[0] == part:
                values.append(removals[key[1][key[2] - 1]])
    return result


def test_filter_orders_remove_what_running_them_removes(spark, documents, nothing):
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 100, 3)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.failure_counts(documents, table)).collect()
    assert {tuple(x[:3]): list(x[3:]) for x in found} == _plain_audit(_rows(), labels)
    assert filter_audit.audit_orders(filter_audit.failure_counts(nothing, table)).count() == 0


def test_new_words_share_calls_of_the_tokenizer():
    class Counting:
        texts = 0

        def __getattr__(self, name):
            def call(texts, **options):
                self.texts += len(texts)
                return getattr(tokenizer, name)(texts, **options)
            return call

    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    with open(packing.word_tokenizer(), "rb") as file:
        encoder = packing.WordEncoder(file.read())
    encoder.tokenizer = counting = Counting()
    texts = [" ".join(f"{x}é{i},\u0301{x}\u00a0" for i in range(700)) for x in "abc"] + ["\t a  b\x1fc \x0b", " ", "", None]
    found = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts).cast(pa.binary()))]
    assert found == [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]
    assert counting.texts < 10
