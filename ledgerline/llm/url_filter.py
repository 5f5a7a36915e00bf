"""URL filtering by stated site rules and by association rules mined from the urls that they judge.

The stated rules judge the sites they name. Their verdicts label those urls, and FP-growth finds token
combinations (host labels, path words, query keys) that nearly always go with one verdict. A combination becomes a
rule only if several sites bear it out, each with one vote, so what is true of one large site decides nothing
elsewhere. The mined rules judge all other urls. They are looked up through an inverted index from token to rule,
once per distinct token set and not once per url.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.text import lower_ascii

_LABELS = ("verdict:allow", "verdict:block")
_GROUPS = 32


def url_host(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a url; numbers count as one token, since each page has its own."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    parts = F.concat(
        F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t)),
        F.transform(F.split(lower_ascii(path), r"[/.]+"), lambda t: F.concat(F.lit("path:"), F.regexp_replace(t, r"\d+", "0"))),
        F.transform(F.split(query, "&"), lambda t: F.concat(F.lit("query:"), F.substring_index(t, "=", 1))),
    )
    return F.array_sort(F.array_distinct(F.filter(parts, lambda t: ~t.endswith(":"))))


def stated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host, then path prefix) that fits, or null. ``rules`` is a short list kept by hand."""

    def fits(rule: str) -> Column:
        site, _, rest = rule.partition("/")
        return ((host == site) | host.endswith("." + site)) & path.startswith("/" + rest)

    return F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)])


def fitting_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct row of ``tokens`` with every rule whose tokens it has, found through an index from token to rule."""
    index = rules.select(F.explode("tokens").alias("token"), F.size("tokens").alias("needed"), "rule")
    found = token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    return found.groupBy("tokens", "rule", "needed").count().filter("count = needed").drop("count")


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float, min_sites: int) -> DataFrame:
    """Association rules (``rule``, ``tokens``, ``verdict``, ``confidence``) from rows of ``site``, ``tokens`` and ``verdict``.

    Equal rows count once. A rule needs its support and confidence over them. It also needs ``min_sites`` sites, and
    the same confidence as the mean over sites, which is the one returned. The support bounds the number of rules,
    not the rows.
    """
    labelled = staged(labelled.select("site", "tokens", "verdict").distinct())
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    verdict = F.substring_index(F.col("consequent")[0], ":", -1)
    mined = staged(
        model.associationRules.filter(F.col("consequent")[0].isin(*_LABELS)).select(
            F.xxhash64("antecedent", "consequent").alias("rule"), F.col("antecedent").alias("tokens"), verdict.alias("verdict")
        )
    )
    cases = fitting_rules(labelled.select("tokens").distinct(), mined).join(mined.select("rule", F.col("verdict").alias("expected")), "rule")
    agrees = F.avg((F.col("verdict") == F.col("expected")).cast("int"))
    votes = cases.join(labelled, "tokens").groupBy("rule", "site").agg(agrees.alias("vote"))
    borne_out = votes.groupBy("rule").agg(F.count("site").alias("sites"), F.avg("vote").alias("confidence"))
    return mined.join(borne_out.filter((F.col("sites") >= min_sites) & (F.col("confidence") >= min_confidence)), "rule").drop("sites")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the surest mined rule for each row of ``tokens``; sets that no rule fits are left out.

    Among equally sure rules the one with more tokens wins, then ``block``.
    """
    best = F.max(F.struct("confidence", "needed", "verdict"))
    found = fitting_rules(token_sets, rules).join(rules.drop("tokens"), "rule")
    return found.groupBy("tokens").agg(best["verdict"].alias("mined_verdict"))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], min_support: float = 0.02, min_confidence: float = 0.95, min_sites: int = 3
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every url.

    ``rules`` maps site rules such as ``example.com/en/`` to a verdict. A site is the last two labels of a host. A url
    that neither a stated nor a mined rule fits is allowed; so is a null url or one without ``://``, whose host and
    path are empty. Urls may be long. Repeated rows stay; no rows give no rows; further columns are ignored.
    """
    url, host, path = F.col("url"), F.col("host"), F.col("path")
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    parsed = (
        pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"))
        .withColumn("rule", stated_rule(host, path, rules))
        .withColumn("verdict", F.element_at(verdicts, F.col("rule")) if rules else F.lit(None).cast("string"))
    )
    tokens = url_tokens(url, host, path).alias("tokens")
    columns = ["page_id", "host", "path", "rule", "verdict"]
    stated, others = parsed.filter("verdict IS NOT NULL"), parsed.filter("verdict IS NULL").select(*columns, tokens)
    site = F.substring_index("host", ".", -2).alias("site")
    mined = mine_rules(stated.select(site, tokens, "verdict"), min_support, min_confidence, min_sites)
    # A large site can have one token set for most urls, so each set's verdict is there for several groups of urls.
    groups = F.explode(F.sequence(F.lit(0), F.lit(_GROUPS - 1))).alias("group")
    judged = match_rules(others.select("tokens").distinct(), mined).select("*", groups)
    grouped = others.withColumn("group", F.pmod(F.xxhash64("page_id", "path"), F.lit(_GROUPS)).cast("int"))
    found = grouped.join(judged, ["tokens", "group"], "left").withColumn("verdict", F.coalesce("mined_verdict", F.lit("allow")))
    return stated.select(*columns).unionByName(found.select(*columns))
