"""Allow or block web addresses by rules and by the reputation of their hosts.

Pages with a known outcome, good or bad, are counted for each host, registered
domain and suffix. A host's rate of bad pages has a beta prior centred on its
domain's rate, a domain's on its suffix's, a suffix's on that of all pages. How
strongly a level leans on the one above is estimated from how much its rates
differ. A host is blocked when the lower bound of its posterior rate lies above
a limit, so a few bad pages never block a host of which little is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.tables import stored

#: Address beginnings with a fixed verdict. The longest that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: A host is blocked when its rate of bad pages is above LIMIT with 95% certainty.
LIMIT, DEVIATIONS = 0.4, 1.645
#: Country suffixes below which names are registered at the third level.
SECOND_LEVEL = r"(?:co|com|net|org|gov|edu|ac)\.[a-z]{2}"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", 2)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or above it and whose path begins this path."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _posterior(counts: DataFrame, level: str, above: DataFrame, upper: str) -> DataFrame:
    """``level, upper, pages, bad, a, b``: each name's beta posterior under its parent's rate."""
    rows = counts.join(above, upper)
    n, p = F.col("pages"), F.col("rate")
    unlike = F.sum((F.col("bad") - n * p) * (F.col("bad") - n * p) / (n * p * (1 - p)))
    # method of moments for the correlation of two pages of one name
    fit = rows.where("pages > 0").agg((unlike - F.count("*")).alias("excess"), (F.sum(n) - F.count("*")).alias("pairs"))
    alike = F.greatest(F.lit(0.01), F.least(F.lit(0.9), F.coalesce(F.try_divide("excess", "pairs"), F.lit(0.01))))
    weight = fit.select((1 / alike - 1).alias("weight")).first()["weight"]
    return rows.select(level, upper, (p * weight + F.col("bad")).alias("a"), ((1 - p) * weight + n - F.col("bad")).alias("b"))


def host_reputation(pages: DataFrame) -> DataFrame:
    """``host, rate, lower`` from ``host, bad``: bad is 1, 0 or null for a page without an outcome."""
    registered = F.regexp_extract("host", rf"([^.]+\.(?:{SECOND_LEVEL}|[^.]+))$", 1)
    domain = F.when(registered == "", F.col("host")).otherwise(registered)
    names = (pages.groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
             .withColumn("domain", domain).withColumn("suffix", F.expr("substring(domain, instr(domain, '.') + 1)")))
    names = stored(names, "hosts")
    domains = names.groupBy("domain", "suffix").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    suffixes = names.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad")).withColumn("all", F.lit(1))
    every = names.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("pages"), F.lit(0)) + 1)).alias("rate")).withColumn("all", F.lit(1))
    rate = F.col("a") / (F.col("a") + F.col("b"))
    by_suffix = stored(_posterior(suffixes, "suffix", every, "all").select("suffix", rate.alias("rate")), "suffix-rates")
    by_domain = stored(_posterior(domains, "domain", by_suffix, "suffix").select("domain", rate.alias("rate")), "domain-rates")
    total = F.col("a") + F.col("b")
    return _posterior(names.drop("suffix"), "host", by_domain, "domain").select(
        "host", rate.alias("rate"), (rate - DEVIATIONS * F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1)))).alias("lower"))


def url_verdicts(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_rate`` for every page.

    ``outcomes`` holds ``page_id, bad``; pages without one count for nothing.
    Null addresses and those without a host share one reputation, that of the
    empty host. Repeated pages are judged each; a null page_id has no outcome.
    """
    rules = RULES if rules is None else rules
    host, path = address_parts(F.coalesce(F.col("url").cast("string"), F.lit("")))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    known = outcomes.where("bad IN (0, 1)").groupBy(F.col("page_id").cast("long").alias("known")).agg(F.max("bad").alias("bad"))
    judged = host_reputation(parts.join(known, F.col("page_id") == F.col("known"), "left").select("host", "bad")).withColumnRenamed("host", "of")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    fixed = F.element_at(F.create_map(*[F.lit(x) for item in rules.items() for x in item]), F.col("rule")) if rules else F.lit(None).cast("string")
    return (parts.withColumn("rule", rule).join(judged, F.col("host") == F.col("of"))
            .select("page_id", "host", "path", "rule", F.coalesce(fixed, F.when(F.col("lower") > LIMIT, "block").otherwise("allow")).alias("verdict"), F.col("rate").alias("bad_rate")))


def outcomes_from_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id, bad`` of pages that publish a labelled document.

    An address that ends in a document's number, ``/en/123.html`` or ``/en/123``,
    shows that document. A page is bad when its document is of low quality or toxic.
    """
    _, path = address_parts(F.col("url"))
    shown = pages.select("page_id", F.regexp_extract(path, r"/(\d{1,18})(?:\.html)?/?$", 1).try_cast("long").alias("doc_id"))
    return shown.join(labels.select("doc_id", F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0).alias("bad")), "doc_id").select("page_id", "bad")
