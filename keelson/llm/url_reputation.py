"""URL filtering by rules and, where none fits, by the reputation of the host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keelson.sources.tables import load_table

# (host, path start, verdict)
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
# Bounds of the correlation between one group's labels: a prior weighs from 1 to 19 pages, so that a long record of its own always counts.
LEAST_ALIKE, MOST_ALIKE = 0.05, 0.5
# Blocking a good page costs as much as letting a bad one through, so the likelier outcome decides.
MAX_BAD = 0.5

# Common public suffixes of two labels: second-level labels per country.
SUFFIXES = tuple(f"{label}.{country}" for country, labels in {
    "ar": "com edu gob gov net org", "at": "ac co gv or", "au": "asn com edu gov id net org", "bd": "com edu gov net org",
    "br": "com edu gov net org", "cn": "ac com edu gov net org", "co": "com edu gov net org", "cy": "ac com gov net org",
    "eg": "com edu gov net org", "gr": "com edu gov net org", "hk": "com edu gov idv net org", "hu": "co org",
    "id": "ac co go or sch web", "il": "ac co gov muni net org", "in": "ac co edu firm gen gov ind net org res",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or", "kr": "ac co go ne or pe re", "mx": "com edu gob net org",
    "my": "com edu gov net org", "ng": "com edu gov net org", "nz": "ac co geek gen govt iwi maori net org school",
    "pe": "com edu gob net org", "ph": "com edu gov net org", "pk": "com edu gov net org", "pl": "com edu gov net org",
    "pt": "com edu gov org", "sa": "com edu gov net org", "sg": "com edu gov net org", "th": "ac co go in net or",
    "tr": "com edu gov net org", "tw": "com edu gov idv net org", "ua": "com edu gov net org",
    "uk": "ac co gov ltd me net nhs org plc police", "uy": "com edu gub net org", "ve": "com edu gob net org",
    "vn": "com edu gov net org", "za": "ac co gov net org web"}.items() for label in labels.split())


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for text without `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    for upper in map(chr, range(65, 91)):
        host = F.replace(host, F.lit(upper), F.lit(upper.lower()))
    return host, path


def split_host(host: Column) -> tuple[Column, Column]:
    """Registered domain (the public suffix and one label more) and public suffix."""
    last = F.substring_index(host, ".", -2)
    long = last.isin(*SUFFIXES)
    return (F.when(long, F.substring_index(host, ".", -3)).otherwise(last),
            F.when(long, last).otherwise(F.substring_index(host, ".", -1)))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the URL's."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for h, p, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        out = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def shrink(groups: DataFrame, prior: str) -> DataFrame:
    """Adds each group's `strength` and `mean`: its blocked share drawn towards the prior share.

    The strength of the beta prior comes from the groups themselves. Labels of
    one group agree by a correlation r more than chance would have it, by which
    their shares' squared distances from the prior exceed the binomial ones;
    the prior then weighs as much as 1 / r - 1 labelled pages.
    """
    chance = F.col(prior) * (1 - F.col(prior))
    apart = F.col("n") * F.pow(F.try_divide(F.col("bad"), F.col("n")) - F.col(prior), 2)
    seen = groups.where("n > 0").agg(F.sum(apart - chance).alias("more"), F.sum(chance * (F.col("n") - 1)).alias("most")).first()
    alike = (seen["more"] or 0) / seen["most"] if seen["most"] else 0
    strength = 1 / min(max(alike, LEAST_ALIKE), MOST_ALIKE) - 1
    return groups.withColumn("strength", F.lit(strength)).withColumn("mean", (F.col("bad") + strength * F.col(prior)) / (F.col("n") + strength))


def judge(pages: DataFrame, rules=RULES, max_bad: float = MAX_BAD) -> DataFrame:
    """Verdict per page. Pages that a rule decides are the labelled outcomes.

    The blocked share of all labelled pages is the prior of a suffix, the
    suffix's posterior mean that of a registered domain, and the domain's that
    of a host. A page is blocked when its host's posterior mean less one
    standard deviation exceeds max_bad: by default, when it is clearly likelier
    bad than good. Without labels every page is allowed. A null URL has an
    empty host, and repeated pages each count and each get a row.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("hit", rule_for(F.col("host"), F.col("path"), rules))
    domain, suffix = split_host(F.col("host"))
    rows = rows.withColumn("domain", domain).withColumn("suffix", suffix)
    hosts = rows.groupBy("suffix", "domain", "host").agg(F.count("hit").alias("n"), F.count_if(F.col("hit.verdict") == "block").alias("bad"))
    total = hosts.agg((F.sum("bad") / F.nullif(F.sum("n"), F.lit(0))).alias("share")).first()["share"] or 0.0
    sums = lambda *keys: hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = shrink(sums("suffix").withColumn("prior", F.lit(total)), "prior").select("suffix", F.col("mean").alias("prior"))
    domains = shrink(sums("suffix", "domain").join(suffixes, "suffix"), "prior").select("domain", F.col("mean").alias("prior"))
    scored = shrink(hosts.join(domains, "domain"), "prior").withColumnRenamed("mean", "bad_share")
    spread = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + F.col("strength") + 1))
    scored = scored.select("host", "bad_share", (F.col("bad_share") - spread).alias("bound"))
    return rows.join(scored, "host").select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", F.when(F.col("bound") > max_bad, "block").otherwise("allow")).alias("verdict"), "bad_share")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    return judge(load_table(spark, folder, "pages"))
