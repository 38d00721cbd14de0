"""Block and allow decisions for web pages, carried over to the pages' aliases.

Addresses that lead to one page form a group: an address and its usual form
(what sites redirect to: no scheme, no ``www.`` or ``m.``, no tracking
parameters, no closing slash), a page and its canonical link, and a page and the
target of its refresh redirect. Groups are the connected components of all these
links. A page without a rule of its own takes the decision of its group.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.llm.components import components
from assetflow.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRACKING = r"(?:utm_\w+|ref|fbclid|gclid)=[^&#]*"
CANONICAL = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""")
REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def usual_form(url: Column) -> Column:
    """The address that its variants redirect to."""
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, rf"(?<![^&]){TRACKING}", ""), r"^&+|&+$|&+(?=&)", "")
    path = F.regexp_replace(path_of(url), r"(?:/index\.html?)?/*$", "")
    return F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def own_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, or null. A
    rule holds for its host and all subdomains, and for paths that start with its own."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        at, slash, start = rule.partition("/")
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_pages(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url",
                html: str = "html") -> DataFrame:
    """page_id, host, path, rule and verdict of each row.

    A page's own rule decides. Without one, a group with an allowed page is
    allowed, then one with a blocked page blocked, then all else allowed. Rows
    without an address have an empty host and path and are allowed; repeated
    rows are judged alike.
    """
    address = F.when(F.col(url).contains("://"), F.col(url))
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rows = stored(pages.select(
        F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"),
        own_rule(host, path, rules).alias("rule"), F.xxhash64(address).alias("own"),
        F.when(address.isNotNull(), F.xxhash64(usual_form(address))).alias("usual"),
        F.array_compact(F.array(*[_target(address, F.col(html), kind) for kind in (CANONICAL, REFRESH)])).alias("targets")),
        "pages")
    known = rows.where("usual is not null")
    links = known.select("own", "usual").union(
        known.select("usual", F.explode("targets").alias("t")).select("usual", _resolver()("t.page", "t.link").alias("t"))
        .where(F.col("t").contains("://")).select("usual", F.xxhash64(usual_form(F.col("t")))))
    groups = components(links.toDF("a", "b"))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(v)) for rule, v in rules.items()], F.lit(None).cast("string"))
    judged = stored(rows.drop("targets").join(groups.toDF("usual", "alias_group"), "usual", "left")
                    .withColumn("verdict", verdict)
                    .withColumn("alias_group", F.coalesce("alias_group", "usual")), "judged-pages")
    of_group = stored(judged.where("verdict is not null").groupBy("alias_group")
                      .agg(F.min("verdict").alias("inherited")), "group-verdicts")      # allow comes before block
    return judged.join(of_group, "alias_group", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"), "alias_group")


def _target(address: Column, html: Column, pattern: str) -> Column:
    """A page's address and the link in its tag, or null."""
    found = F.regexp_extract(html, pattern, 1)
    return F.when(found != "", F.struct(address.alias("page"), found.alias("link")))


def _resolve(page: str, link: str) -> str | None:
    try:
        return urljoin(page, link)
    except ValueError:          # no valid address
        return None


def _resolver() -> Column:
    """The absolute address that a link on a page leads to."""
    @F.arrow_udf("string")
    def resolve(page: pa.Array, link: pa.Array) -> pa.Array:
        return pa.array(map(_resolve, page.to_pylist(), link.to_pylist()), pa.string())
    return resolve
