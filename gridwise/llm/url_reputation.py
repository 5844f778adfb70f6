"""Judge web addresses by the reputation of their hosts.

Some pages have a label, good or bad.  A host's share of bad pages is shrunk towards
that of its registered domain, the domain's towards that of its suffix and the
suffix's towards that of all pages.  How strongly is learned from the data: the more
the members of a level differ beyond chance, the less their parents count.  A host is
blocked when even the lower bound of its share is too high.  Rules for hosts and paths
come first.  Only DataFrame functions run on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.session import checkpoint_root

# Second-level labels under which country domains register names.
SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
DOMAIN = r"(?:[^.]+\.)?" + SUFFIX
# A parent counts as much as 1 to 999 labelled pages of a member's own.
LEAST_SHARED, MOST_SHARED = 0.001, 0.5
# A key with more than one row in so many is spread over as many sub-keys.
SALTS = 256


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, as struct (verdict, rule), or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    if not rules:
        return F.lit(None).cast("struct<verdict:string,rule:string>")
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    listed = F.array(*[
        F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule"), F.lit("." + h).alias("host"), F.lit(p).alias("path"))
        for v, h, p in longest_first
    ])
    below = F.concat(F.lit("."), host)
    found = F.get(F.filter(listed, lambda r: F.endswith(below, r["host"]) & F.startswith(path, r["path"])), F.lit(0))
    return F.when(found.isNotNull(), F.struct(found["verdict"].alias("verdict"), found["rule"].alias("rule")))


def look_up(rows: DataFrame, table: DataFrame, key: str, members: str, spread_by: list[str]) -> DataFrame:
    """Join ``rows`` with the one row of ``table`` for their ``key``.

    ``members`` is the column of ``table`` that says how many rows have the key.  The
    few keys that hold many rows are spread over sub-keys, by a hash of ``spread_by``.
    """
    total = table.agg(F.sum(members)).first()[0] or 0
    heavy = F.col(members) * SALTS > total
    marked = rows.join(F.broadcast(table.where(heavy).select(key, F.lit(True).alias("heavy"))), key, "left")
    salted = marked.withColumn("salt", F.when(F.col("heavy"), F.pmod(F.xxhash64(*spread_by), F.lit(SALTS))).otherwise(0))
    every = F.when(heavy, F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    return salted.drop("heavy").join(table.withColumn("salt", F.explode(every)).drop(members), [key, "salt"]).drop("salt")


def shrink(level: DataFrame) -> DataFrame:
    """Add the posterior ``mean`` and ``weight`` of every row's share of bad pages.

    ``level`` holds ``labelled`` and ``bad`` pages and the parent's share ``prior``.
    How alike pages of one row are is estimated by the moments of the beta-binomial
    distribution.
    """
    n, prior = F.col("labelled"), F.col("prior")
    chance = prior * (1 - prior)
    squares, alone, pairs = level.agg(
        F.sum((F.col("bad") - n * prior) ** 2), F.sum(n * chance), F.sum(n * (n - 1) * chance)
    ).first()
    shared = min(max((squares - alone) / pairs, LEAST_SHARED), MOST_SHARED) if pairs else LEAST_SHARED
    strength = 1 / shared - 1
    weight = n + strength
    return level.withColumns({"mean": (F.col("bad") + strength * prior) / weight, "weight": weight}).drop("prior")


def under_parents(level: DataFrame, parents: DataFrame, key: str, spread_by: list[str]) -> DataFrame:
    """Add as ``prior`` the share that a row's parent has without the row's own pages."""
    bad, weight = (F.col("parent_mean") * F.col("parent_weight") - F.col("bad")), F.col("parent_weight") - F.col("labelled")
    above = parents.select(key, F.col("members").alias("rows_below"), F.col("mean").alias("parent_mean"), F.col("weight").alias("parent_weight"))
    prior = F.least(F.greatest(bad / weight, F.lit(0.0)), F.lit(1.0))
    return look_up(level, above, key, "rows_below", spread_by).withColumn("prior", prior).drop("parent_mean", "parent_weight")


def host_reputations(hosts: DataFrame) -> DataFrame:
    """Posterior share of bad pages of every host.

    ``hosts`` has one row per ``host`` with its ``pages``, ``labelled`` and ``bad``
    ones.  Returns them with ``mean`` and ``weight``.  A host without labels gets what
    is known of its domain.
    """
    name = F.regexp_replace("host", r"^.*@|\.?(?::[0-9]*)?$", "")
    is_number = name.rlike(r"^[0-9.]+$")
    counts = [F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"), F.count("*").alias("members")]
    named = hosts.withColumns({
        "domain": F.when(is_number, name).otherwise(F.regexp_extract(name, DOMAIN, 0)),
        "suffix": F.when(is_number, F.lit("")).otherwise(F.regexp_extract(name, SUFFIX, 0)),
    }).checkpoint()
    domains = named.groupBy("domain", "suffix").agg(*counts).checkpoint()
    suffixes = domains.groupBy("suffix").agg(*counts).checkpoint()
    labelled, bad = suffixes.agg(F.sum("labelled"), F.sum("bad")).first()
    overall = ((bad or 0) + 0.5) / ((labelled or 0) + 1)
    known = shrink(suffixes.withColumn("prior", F.lit(overall)))
    known = shrink(under_parents(domains, known, "suffix", ["domain"]).checkpoint())
    return shrink(under_parents(named, known, "domain", ["host"]).checkpoint())


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] = [],
    key: str = "page_id", url: str = "url", most_bad: float = 0.5, deviations: float = 1.645,
) -> DataFrame:
    """Allow or block every page by rules and by the reputation of its host.

    ``outcomes`` has labels ``(key, bad)``, 1 for bad pages and 0 for good ones; null
    labels don't count.  Without a rule that fits, a host is blocked when its share of
    bad pages, less ``deviations`` standard deviations, is above ``most_bad``.
    Returns ``key``, ``host``, ``path``, ``rule``, ``verdict`` and that ``bad_bound``.
    Every row of ``pages`` comes back once, null keys and repeated rows too; addresses
    without a host share one reputation.
    """
    checkpoint_root(pages.sparkSession)
    host, path = url_parts(F.col(url))
    read = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    labels = outcomes.select(F.col(key).alias("key"), F.col("bad").cast("long").alias("bad"))
    hosts = read.join(labels, "key", "left").groupBy("host").agg(
        F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    ).join(read.groupBy("host").agg(F.count("*").alias("pages")), "host")
    known = host_reputations(hosts)
    mean = F.col("mean")
    bound = F.greatest(mean - deviations * F.sqrt(mean * (1 - mean) / (F.col("weight") + 1)), F.lit(0.0))
    judged = look_up(read, known.select("host", "pages", bound.alias("bad_bound")).checkpoint(), "host", "pages", ["key", "path"])
    by_host = F.when(F.col("bad_bound") > most_bad, F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        F.col("key").alias(key), "host", "path", "fits.rule", F.coalesce("fits.verdict", by_host).alias("verdict"), "bad_bound"
    )
