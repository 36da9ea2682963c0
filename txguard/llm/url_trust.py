"""Allows or blocks web pages by rules and, where no rule fits, by trust along links.

A rule is a host and the beginning of a path, like ``example.com/en/``. It fits the
host and its subdomains; the longest rule that fits a page decides.

Other pages follow their host. Links between hosts make a graph on which two scores
spread. Trust starts at hosts with allowed pages and flows along links, shared out
among the hosts linked to, as personalised PageRank does. Distrust starts at hosts
with blocked pages and flows backwards: a host takes on the mean distrust of the hosts
that it links to. So it depends on where a host links, not on how many others link
there too. A host starts with the share of its pages that rules allow or block, so a
host without links that is wholly blocked has a distrust of 1. A host is blocked when
its distrust reaches ``BLOCKED`` and exceeds its trust.

The host is what stands between the first ``://`` and the next ``/``, ``?``, ``#`` or
end, A-Z lower-cased; the path goes on to the next ``?``, ``#`` or end. A url without
``://``, or null, has neither; such pages are allowed, as no host speaks against them.
Repeated rows get equal verdicts and count as pages of their host.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.sources.workspace import materialize

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block")]
#: Share of a score that flows on along links.
DAMPING = 0.85
#: Distrust from which a host is blocked.
BLOCKED = 0.5
#: Spreading ends when no score changes by more.
TOLERANCE = 1e-3
ROUNDS = 30

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url."""
    known = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.when(known, host).otherwise(""), F.when(known, path).otherwise("")


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each host's rules, the longest first: of its own name and of the domains above it."""
    split = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("domain"),
                         F.expr("substring(rule, instr(rule, '/'))").alias("start"))
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    fits = hosts.select("host", F.explode(above).alias("domain")).join(split, "domain")
    order = F.struct((-F.char_length("rule")).alias("order"), "rule", "start", "verdict")
    return fits.groupBy("host").agg(F.sort_array(F.collect_set(order)).alias("rules"))


def _links(pages: DataFrame) -> DataFrame:
    """(source, target): the pairs of hosts with a link from one to the other."""
    targets = F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), lambda t: F.translate(t, _CAPITALS, _SMALL))
    return pages.where("host != ''").select(F.col("host").alias("source"), F.explode(targets).alias("target")).where(
        "source != target").distinct()


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) from ``seeds`` of the same form and ``links`` (source, target), for all
    hosts that have a score."""
    shares = links.join(links.groupBy("source").agg((DAMPING / F.count("target")).alias("share")), "source")
    forward = shares.select(F.col("source").alias("host"), F.col("target").alias("to"), F.col("share").alias("trusts"), F.lit(0.0).alias("doubts"))
    backward = shares.select(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("trusts"), F.col("share").alias("doubts"))
    flows = materialize(forward.unionByName(backward))
    seeds = materialize(seeds.where("trust > 0 OR distrust > 0"))
    scores = moving = seeds
    for _ in range(ROUNDS):
        # Only what came in last flows on; the sum of it all is the score.
        moving = materialize(moving.join(flows, "host").groupBy(F.col("to").alias("host")).agg(
            F.sum(F.col("trust") * F.col("trusts")).alias("trust"), F.sum(F.col("distrust") * F.col("doubts")).alias("distrust")))
        if moving.where(F.greatest("trust", "distrust") > TOLERANCE).isEmpty():
            break
        scores = materialize(scores.unionByName(moving).groupBy("host").agg(
            F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
    return scores


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule (null if none fits) and verdict of each row of ``pages`` (page_id, url,
    html), by ``rules`` (rule, verdict)."""
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    sizes = materialize(parted.groupBy("host").agg(F.count(F.lit(1)).alias("pages")))
    own = materialize(sizes.join(_host_rules(sizes, rules), "host", "left").select("host", "pages", "rules"))
    first = F.expr("get(filter(rules, r -> startswith(path, r.start)), 0)")
    ruled = parted.join(own, "host").withColumn("_first", first)

    def share(verdict: str) -> Column:
        return F.sum(F.when(F.col("_first")["verdict"] == verdict, 1.0).otherwise(0.0)) / F.max("pages")

    seeds = ruled.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = spread(seeds, materialize(_links(parted)))
    blocked = scores.where((F.col("distrust") >= BLOCKED) & (F.col("distrust") > F.col("trust"))).select(
        "host", F.lit("block").alias("by_host"))
    judged = materialize(own.join(blocked, "host", "left").select("host", "rules", "by_host"))
    return parted.drop("html").join(judged, "host").withColumn("_first", first).select(
        "page_id", "host", "path", F.col("_first")["rule"].alias("rule"),
        F.coalesce(F.col("_first")["verdict"], "by_host", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page, by ``RULES`` and links."""
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
