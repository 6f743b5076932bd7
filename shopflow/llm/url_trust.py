"""Judging web pages by host rules and by trust that spreads over the link graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root
from shopflow.sources.tables import read_table

#: (verdict, host, start of the path); a rule also holds for the host's subdomains, and the longest one wins.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DAMPING = 0.85
#: Edges that one task follows.
TASK_EDGES = 1_000_000
#: The ranks are settled once they change by less than this in total.
TOLERANCE = 1e-6
#: Steps between two cuts of the plan, each with a test of the change since the last one.
CUT = 8
#: Domains under which unrelated sites live: those of hosting services, and second levels such as co.uk.
SHARED_SUFFIXES = tuple("""
    github.io gitlab.io blogspot.com wordpress.com tumblr.com substack.com weebly.com wixsite.com livejournal.com typepad.com over-blog.com
    herokuapp.com netlify.app vercel.app pages.dev workers.dev web.app firebaseapp.com appspot.com azurewebsites.net cloudfront.net
    amazonaws.com s3.amazonaws.com fly.dev onrender.com surge.sh glitch.me neocities.org readthedocs.io myshopify.com
    altervista.org free.fr jimdo.com jimdofree.com webnode.com ucoz.ru narod.ru eu.org uk.com us.com de.com
""".split())
_SECOND_LEVEL = r"^(?:ac|asso|co|com|edu|gen|go|gob|gouv|gov|gv|info|ltd|me|mil|ne|net|nhs|nom|or|org|plc|sch|web)\.[a-z]{2}$"
#: So many trusted hosts have to receive distrust before they tell how much of it is harmless.
MARGIN_HOSTS = 3
_LINKS = r"""(?i)\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does."""
    fits = [
        F.when(F.concat(F.lit("."), host).endswith(f".{h}") & path.startswith(p), F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule")))
        for v, h, p in sorted(rules, key=lambda x: -len(x[1] + x[2]))
    ]
    return F.coalesce(*fits)


def host_edges(pages: DataFrame, shared=SHARED_SUFFIXES) -> DataFrame:
    """Distinct edges ``source`` to ``target`` between hosts.

    Pages (``host``, ``html``) vouch for the hosts that they link to, and a
    host and its parent domain vouch for each other, up to the registered
    domain: never through a suffix that unrelated sites share, nor between
    numeric addresses.
    """
    linked = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKS), F.lit(1))))
    links = pages.select(F.col("host").alias("source"), linked.alias("target")).select(
        "source", F.translate("target", _UPPER, _LOWER).alias("target")
    ).distinct()
    hosts = pages.select(F.col("host").alias("child")).unionByName(links.select(F.col("target").alias("child"))).distinct()
    # Each host with all domains above it that have a dot.
    labels = F.split("child", r"\.")
    chain = F.explode(F.filter(F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")), lambda x: x.contains(".")))
    parents = hosts.select(chain.alias("child")).distinct().select(
        "child", F.regexp_extract("child", r"^[^.]*\.(.*\..*)$", 1).alias("parent")
    ).where((F.col("parent") != "") & ~F.col("parent").isin(*shared) & ~F.col("parent").rlike(_SECOND_LEVEL) & ~F.col("parent").rlike(r"^[\d.]+(?::\d+)?$"))
    both = F.inline(F.array(
        F.struct(F.col("child").alias("source"), F.col("parent").alias("target")),
        F.struct(F.col("parent").alias("source"), F.col("child").alias("target")),
    ))
    return links.unionByName(parents.select(both)).where("source <> target and source <> '' and target <> ''").distinct()


def host_trust(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Spread trust along ``edges`` and distrust against them: ``host``, ``trust`` and ``distrust``.

    ``seeds`` has ``host``, ``allowed`` and ``blocked``, the pages by which a
    host counts as a trusted or a blocked seed. Both values are personalised
    PageRanks that start from, and return to, their seeds, and spread until they settle.
    The steps run in as many tasks as the edges need, as many small ones would leave many small files.
    """
    flows = edges.select(F.inline(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to")),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to")),
    )))
    outgoing = flows.groupBy("kind", "host").agg((F.lit(DAMPING) / F.count("*")).alias("share"))
    flows = flows.join(outgoing, ["kind", "host"]).checkpoint()
    tasks = flows.count() // TASK_EDGES + 1
    flows = flows.coalesce(tasks)
    start = seeds.select(F.inline(F.array(
        F.struct(F.lit("trust").alias("kind"), "host", F.col("allowed").cast("double").alias("value")),
        F.struct(F.lit("distrust").alias("kind"), "host", F.col("blocked").cast("double").alias("value")),
    ))).where("value > 0")
    totals = start.groupBy("kind").agg(F.sum("value").alias("total"))
    start = start.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("value") / F.col("total")).alias("value")).coalesce(tasks).checkpoint()
    back = start.select("kind", "host", (F.col("value") * (1 - DAMPING)).alias("value"))
    rank, change = start, 1.0
    while change >= TOLERANCE:
        last = rank.select("kind", "host", (-F.col("value")).alias("value"))
        for _ in range(CUT):
            moved = rank.join(flows, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("value") * F.col("share")).alias("value"))
            rank = moved.unionByName(back).groupBy("kind", "host").agg(F.sum("value").alias("value")).coalesce(tasks)
        rank = rank.checkpoint()
        changes = rank.unionByName(last).groupBy("kind", "host").agg(F.abs(F.sum("value")).alias("change"))
        change = changes.agg(F.sum("change")).first()[0] or 0.0
    value = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(value("trust"), value("distrust"))


def block_margin(trust: DataFrame, seeds: DataFrame) -> float:
    """By how much distrust has to outweigh trust for a host without rules to be blocked; 0 at least.

    Seed hosts are judged by what others pass to them, as hosts without rules
    are. The margin is the one with the fewest wrong verdicts on their pages,
    where allowed and blocked pages weigh the same in total.
    """
    total = seeds.agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).first()
    allowed, blocked = max(total.allowed or 0, 1), max(total.blocked or 0, 1)
    own = (1 - DAMPING) * (F.col("blocked") / blocked - F.col("allowed") / allowed)
    excess = F.col("distrust") - F.col("trust") - own
    bins = seeds.join(trust, "host").select(excess.alias("excess"), "allowed", "blocked").where("excess > 1e-12").groupBy(
        F.floor(F.log2("excess") * 4).alias("bin")
    ).agg((F.sum("allowed") / allowed - F.sum("blocked") / blocked).alias("gain"), F.count_if(F.col("allowed") > 0).alias("trusted")).orderBy("bin").collect()
    best = gain = margin = 0.0
    trusted = 0
    for row in bins:
        gain += row.gain
        trusted += row.trusted
        if trusted >= MARGIN_HOSTS and gain > best + 1e-9:
            best, margin = gain, 2 ** ((row.bin + 1) / 4)
    return margin


def judge_pages(pages: DataFrame, rules=RULES, shared=SHARED_SUFFIXES) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; further columns are
    ignored. Returns per row ``page_id``, ``host``, ``path``, ``rule`` (null if
    none fits), ``verdict``, ``trust`` and ``distrust``. A page without a rule
    follows its host: blocked if distrust outweighs trust by more than
    ``block_margin``. Pages without a host, and hosts that nothing reaches, are
    allowed. ``shared`` lists domains whose subdomains are unrelated sites.
    """
    checkpoint_root(pages.sparkSession)
    host = url_host(F.col("url"))
    edges = host_edges(pages.select(host.alias("host"), "html"), shared)
    judged = pages.select("page_id", host.alias("host"), url_path(F.col("url")).alias("path")).withColumn(
        "match", matching_rule(F.col("host"), F.col("path"), rules)
    )
    count = lambda verdict: F.count(F.when(F.col("match.verdict") == verdict, 1))
    seeds = judged.where("match is not null").groupBy("host").agg(count("allow").alias("allowed"), count("block").alias("blocked")).checkpoint()
    trust = host_trust(edges, seeds)
    by_host = F.when(F.col("distrust") - F.col("trust") > block_margin(trust, seeds), "block").otherwise("allow")
    return judged.join(trust, "host", "left").select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", by_host).alias("verdict"), "trust", "distrust"
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages."""
    return judge_pages(read_table(spark, data_dir, "pages"))
