"""Finding secrets in texts, with a random forest that removes false findings."""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.batches import chunks
from shopflow.sources.tables import read_table

#: Runs of characters that keys and tokens are made of.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{16,}")
#: Names that credentials are assigned to, up to the value.
_NAMED = r"""(?i)(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|credential)s?["']?\s*(?::=|[:=])\s*"""
CREDENTIAL = re.compile(_NAMED + r"""["']?$""")
#: A credential's name and its value of any characters: quoted, or unbroken and without the punctuation that follows it.
NAMED_VALUE = re.compile(_NAMED + r"""(?:"((?:[^"\\\n]|\\.){6,})"|'((?:[^'\\\n]|\\.){6,})'|["']?([^\s"']{5,}[^\s"'.,;:)\]}>]))""")
ASSIGNED = re.compile(r"""[\w-]+["']?\s*(?::=|[:=])\s*["']?$""")
NEARBY = re.compile(r"(?i)token|secret|passw|key|auth|credential|bearer|login")
#: Documented formats of keys, which are secret with or without a name before them: (start, characters that follow, how many at least).
KEY_FORMATS = (
    ("AKIA", "A-Z0-9", 16), ("ASIA", "A-Z0-9", 16), ("AIza", "A-Za-z0-9_-", 35), ("ghp_", "A-Za-z0-9", 36), ("gho_", "A-Za-z0-9", 36),
    ("ghs_", "A-Za-z0-9", 36), ("github_pat_", "A-Za-z0-9_", 40), ("glpat-", "A-Za-z0-9_-", 20), ("xoxb-", "A-Za-z0-9-", 24),
    ("xoxp-", "A-Za-z0-9-", 24), ("sk_live_", "A-Za-z0-9", 24), ("rk_live_", "A-Za-z0-9", 24), ("npm_", "A-Za-z0-9", 36), ("eyJ", "A-Za-z0-9_.=-", 30),
)
KNOWN_KEY = re.compile("(?:.*[^A-Za-z0-9])?(?:" + "|".join(f"{start}[{kind}]{{{size}}}" for start, kind, size in KEY_FORMATS) + ")")
#: Values that stand in for a secret, refer to one, or repeat one or two characters.
PLACEHOLDER = re.compile(
    r"(?i).*(?:example|sample|placeholder|change.?me|dummy|redacted|replace|insert|goes.?here|\byour?(?:\b|_)|x{4}|\*{3})"
    r"|<[^<>]*>$|\$?\{.*\}$|\[.*\]$|%\w+%$|\$\(?[a-z_]+\)?$|(.{1,2})\1+.?$|(?:none|null|true|false|undefined|required|optional)$"
)
#: Paths, addresses and versions.
LOCATION = re.compile(r"(?:[A-Za-z][\w+.-]*+:/|[.~]{0,2})(?:/[\w.~=-]*+){2,}+$|[vV]?\d+(?:\.\d+){1,3}(?:[.+-][A-Za-z]+\d*(?:\.\d+)*)*$")
CONTEXT = 48
#: The forest learns from about so many findings of each label.
LABELLED_FINDINGS = 20_000
#: The dictionary has so many of the most frequent words of each language.
DICTIONARY_WORDS = 5000
TREES, DEPTH = 20, 6
#: Generated findings of each kind.
EXAMPLES = 30
REPLACEMENT = "[secret]"
FEATURES = (
    "length", "changes", "digits", "upper", "symbols", "distinct", "dictionary", "slashes", "dots", "credential_before", "assigned", "credential_nearby",
    "known_key", "placeholder", "location",
)


def describe(text: str, start: int, end: int, dictionary: list[str]) -> list[float]:
    """Features of one candidate: its length, changes between kinds of characters, dictionary coverage, path marks, neighbouring words and known forms."""
    found, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    kinds = ["d" if x.isdigit() else "u" if x.isupper() else "l" if x.isalpha() else "s" for x in found]
    size = len(found)
    return [
        float(size), sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        *(kinds.count(x) / size for x in "dus"), len(set(found)) / min(size, 64), coverage(found.lower(), dictionary),
        found.count("/") / size, found.count(".") / size,
        float(bool(CREDENTIAL.search(before))), float(bool(ASSIGNED.search(before))), float(bool(NEARBY.search(before + " " + after))),
        *(float(bool(x.match(found))) for x in (KNOWN_KEY, PLACEHOLDER, LOCATION)),
    ]


def coverage(text: str, dictionary: list[str]) -> float:
    """Share of ``text`` that words of the sorted ``dictionary`` cover, read from the left."""
    covered = at = 0
    while at < len(text):
        for size in range(min(12, len(text) - at), 2, -1):
            word = text[at : at + size]
            place = bisect_left(dictionary, word)
            if place < len(dictionary) and dictionary[place] == word:
                covered += size
                at += size
                break
        else:
            at += 1
    return covered / len(text)


class Forest:
    """A trained random forest as plain arrays, which tasks apply to findings as they read the texts."""

    def __init__(self, dictionary: list[str], trees: list[list[tuple]]):
        self.dictionary, self.trees = dictionary, trees

    def chance(self, features: list[float]) -> float:
        """Mean over the trees of the share of true findings in the leaf; 0 before training."""
        total = 0.0
        for nodes in self.trees:
            at = 0
            while len(nodes[at]) > 1:
                feature, threshold, left, right = nodes[at]
                at = left if features[feature] <= threshold else right
            total += nodes[at][0]
        return total / max(len(self.trees), 1)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate, in order: values assigned to a credential's name, and long runs outside of these assignments."""
    named = [(x.start(), *x.span(x.lastindex)) for x in NAMED_VALUE.finditer(text)]
    spans, at = [], 0
    for name, start, end in [*named, (len(text), len(text), len(text))]:
        spans += [x.span() for x in CANDIDATE.finditer(text, at, name)]
        if end > start:
            spans.append((start, end))
        at = end
    return spans


def find_candidates(documents: DataFrame, forest: Forest) -> DataFrame:
    """All candidates of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``start``, ``end``, ``features`` and ``chance``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = [
                    (doc_id, start, end, described := describe(text, start, end, forest.dictionary), forest.chance(described))
                    for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()) if text
                    for start, end in candidate_spans(text)
                ]
                if rows:
                    types = (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=["doc_id", "start", "end", "features", "chance"])

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, start int, end int, features array<double>, chance double")


def label_findings(candidates: DataFrame) -> DataFrame:
    """Label the candidates that speak for themselves, as ``label`` 1 or 0, and drop the others.

    The value decides, whatever stands before it: false are placeholders,
    paths, versions and values that a dictionary largely covers; true are keys
    of a known format. A name counts only for values without such marks: with
    a credential's name mixed characters are true, without one plain numbers
    are false.
    """
    feature = {name: F.col("features")[i] for i, name in enumerate(FEATURES)}
    false = (feature["placeholder"] == 1) | (feature["location"] == 1) | (feature["dictionary"] > 0.5)
    mixed = (feature["digits"] > 0) & (feature["digits"] + feature["symbols"] < 1)
    plain = feature["digits"] + feature["symbols"] == 1
    named = feature["credential_before"] == 1
    label = F.when(feature["placeholder"] == 1, 0.0).when(feature["known_key"] == 1, 1.0).when(false, 0.0).when(named & mixed, 1.0).when(~named & plain, 0.0)
    return candidates.withColumn("label", label).where("label is not null")


def example_findings(dictionary: list[str]) -> list[tuple[float, list[float]]]:
    """Labels and features of generated findings, for kinds that a corpus may lack.

    Keys of all known formats, and placeholders, words, paths and versions,
    each with and without a credential's name before it; and random passwords
    after such a name.
    """
    draw = random.Random(7)
    letters = string.ascii_letters + string.digits
    words = dictionary or ["river", "stone", "bright", "other", "service"]
    some = lambda kinds, least, most: "".join(draw.choices(kinds, k=draw.randint(least, most)))
    phrase = lambda mark, n: mark.join(draw.choices(words, k=n))
    found = []
    for _ in range(EXAMPLES):
        true = [start + some([x for x in letters + "_-" if re.match(f"[{kind}]", x)], size, size + 4) for start, kind, size in KEY_FORMATS]
        false = [
            f"your-{phrase('-', 2)}-here-{draw.randint(1, 999)}", f"<{phrase('_', 2)}>", f"${{{phrase('_', 2).upper()}}}", draw.choice("xX*0") * draw.randint(6, 32),
            f"example-{some(letters, 4, 12)}", phrase("", 3), phrase("-", 3), phrase(" ", 3), f"/{phrase('/', 4)}.{draw.choice(words)}",
            f"{draw.randint(0, 20)}.{draw.randint(0, 20)}.{draw.randint(0, 99)}-beta{draw.randint(1, 9)}",
        ]
        named = draw.choice(['password = "', "api_key: ", "token=", '"secret": "'])
        other = draw.choice(["", " ", "see ", "value = ", "Authorization: Bearer "])
        password = some(letters + "!@#$%^&*", 7, 20)
        for label, before, value in [*((y, b, x) for y, values in ((1.0, true), (0.0, false)) for x in values for b in (named, other)), (1.0, named, password)]:
            found.append((label, describe(before + value, len(before), len(before + value), dictionary)))
    return found


def describe_labelled(labelled: DataFrame, dictionary: list[str]) -> DataFrame:
    """``label`` and ``features`` of findings that people have judged (``text``, ``start``, ``end``, ``label``)."""
    features = F.udf(lambda text, start, end: describe(text, start, end, dictionary), "array<double>")
    return labelled.where("end > start and label is not null").select(F.col("label").cast("double").alias("label"), features("text", "start", "end").alias("features"))


def common_words(documents: DataFrame) -> list[str]:
    """The most frequent words of each language (``lang``, if there is such a column) in all of ``documents``, sorted."""
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b(\p{L}{3,12})\b"), F.lit(1))).alias("word")
    counts = documents.select(lang.alias("lang"), word).groupBy("lang", "word").count()
    # The best of each part first, so that no task sorts all words of a language.
    for part in (F.pmod(F.xxhash64("word"), F.lit(64)), F.lit(0)):
        place = F.row_number().over(Window.partitionBy("lang", "part").orderBy(F.desc("count"), "word"))
        counts = counts.withColumn("part", part).withColumn("place", place).where(F.col("place") <= DICTIONARY_WORDS)
    return sorted(x.word for x in counts.select("word").distinct().collect())


def sample_by_label(findings: DataFrame) -> DataFrame:
    """About ``LABELLED_FINDINGS`` hash-chosen findings of each label, or all if there are fewer."""
    sizes = {x.label: x["count"] for x in findings.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id", "start", "features"), F.lit(1 << 30)) / (1 << 30)
    chosen = [(F.col("label") == label) & (place < LABELLED_FINDINGS / size) for label, size in sizes.items()]
    return findings.where(reduce(or_, chosen, F.lit(False)))


def learn_forest(documents: DataFrame, labelled: DataFrame | None = None) -> Forest:
    """Train the forest on labelled findings from all of ``documents``, a bounded number of each label, and on generated ones.

    A table of ``labelled`` findings (``text``, ``start`` and ``end`` in it, and
    ``label`` 1 or 0) takes the place of the labels that are derived here.
    """
    forest = Forest(common_words(documents), [])
    if labelled is None:
        every = label_findings(find_candidates(documents, forest)).select("doc_id", "start", "label", "features").cache()
        findings = sample_by_label(every).select("label", "features")
    else:
        every = findings = describe_labelled(labelled, forest.dictionary).cache()
    examples = documents.sparkSession.createDataFrame(example_findings(forest.dictionary), "label double, features array<double>")
    findings = findings.unionByName(examples).select("label", array_to_vector("features").alias("features")).cache()
    try:
        trainer = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="sqrt")
        forest.trees = [_tree_nodes(x) for x in trainer.fit(findings).trees]
    finally:
        findings.unpersist()
        every.unpersist()
    return forest


def _tree_nodes(tree) -> list[tuple]:
    """A tree as a list: (feature, threshold, left, right) for a split and (chance,) for a leaf."""
    nodes: list[tuple] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append(())
        if node.subtreeDepth() == 0:
            counts = node.impurityStats().stats()
            nodes[at] = (counts[1] / max(counts[0] + counts[1], 1e-9),)
        else:
            nodes[at] = (node.split().featureIndex(), node.split().threshold(), add(node.leftChild()), add(node.rightChild()))
        return at

    add(tree._java_obj.rootNode())
    return nodes


def find_secrets(documents: DataFrame, forest: Forest) -> DataFrame:
    """The findings that the forest holds for true: ``doc_id``, ``start`` and ``end`` (in characters) and ``chance``.

    Null and empty texts have none; rows that repeat a text repeat its findings.
    """
    return find_candidates(documents, forest).where("chance >= 0.5").select("doc_id", "start", "end", "chance")


def redact_secrets(documents: DataFrame, forest: Forest) -> DataFrame:
    """``documents`` with all rows and columns, and each secret in ``text`` replaced by a mark."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = [x and _redact(x, forest) for x in part.column("text").to_pylist()]
                yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return documents.mapInArrow(redact, documents.schema)


def _redact(text: str, forest: Forest) -> str:
    kept, at = [], 0
    for start, end in candidate_spans(text):
        if forest.chance(describe(text, start, end, forest.dictionary)) >= 0.5:
            kept += [text[at:start], REPLACEMENT]
            at = end
    return "".join([*kept, text[at:]])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return find_secrets(documents, learn_forest(documents))
