"""Allow and block rules for URLs, carried over to other addresses of the same page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey.llm.common import written
from journey.llm.components import components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that say where a visitor came from, not what the page shows.
TRACKING = "utm_[^=&]*|ref|fbclid|gclid"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty without it."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule fits its host and all subdomains, and paths that begin with its own.

    Of two equally long rules, the one that is last in alphabetical order wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _addresses(url: Column) -> tuple[Column, Column]:
    """Hashes of a URL without scheme and fragment, and of the form that its usual variants share.

    Variants differ by ``www.`` or ``m.`` before the host, a final slash, ``.html`` or an index page, and tracking parameters.
    """
    host, path = host_of(url), path_of(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    plain = F.regexp_replace(F.regexp_replace(query, rf"(^|&)({TRACKING})(=[^&]*)?(?=&|$)", ""), "^&", "")
    page = F.regexp_replace(path, r"(/index)?\.html?$|/+$", "")
    known = lambda *parts: F.when(host != "", F.xxhash64(*parts))
    return known(host, path, query), known(F.lit("page"), F.regexp_replace(host, r"^(www|m)\.(?=.*\.)", ""), page, plain)


def _declared(html: Column) -> Column:
    """Targets that a page names: its canonical link and a refresh to another address."""
    quoted = r"[\"']?([^\"'\s>]+)"
    canonical = F.when(
        F.instr(html, "canonical") > 0,
        F.array(
            F.regexp_extract(html, rf"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*\bhref={quoted}", 1),
            F.regexp_extract(html, rf"(?i)<link\b[^>]*\bhref={quoted}[^>]*\brel=[\"']?canonical\b", 1),
        ),
    )
    refresh = F.when(F.instr(F.lower(html), "http-equiv") > 0, F.array(F.regexp_extract(html, rf"(?i)<meta\b[^>]*\brefresh\b[^>]*\burl={quoted}", 1)))
    return F.concat(*[F.coalesce(x, F.array().cast("array<string>")) for x in (canonical, refresh)])


def _resolved(target: Column, url: Column) -> Column:
    """A target's full address; a relative one starts at the page's scheme, host or folder. Null if it isn't a web address."""
    origin = F.regexp_extract(url, r"^([^:/?#]*://[^/?#]*)", 1)
    folder = F.concat(origin, F.coalesce(F.nullif(F.regexp_extract(path_of(url), r"^(.*/)", 1), F.lit("")), F.lit("/")))
    relative = (
        F.when(target.startswith("//"), F.concat(F.regexp_extract(url, r"^([^:/?#]*:)", 1), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(~target.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|[?#]|$)"), F.concat(folder, target))
    )
    return F.when(target.rlike(r"^[^/?#]*://"), target).when(origin != "", relative)


def judge_urls(
    pages: DataFrame, rules: dict[str, str], redirects: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str | None = "html"
) -> DataFrame:
    """``page_id, host, path, rule, verdict, reason``: whether to crawl or keep each page.

    ``rules`` maps a host and path such as ``example.org/es/`` to ``allow`` or ``block``; the longest that fits a
    page decides. Pages without a rule follow their aliases, all addresses that are connected by variants of one
    URL, canonical links and refreshes in ``html`` and the given ``redirects`` (``from_url``, ``to_url``): one
    allowed alias allows them, else one blocked alias blocks them, else they are allowed. ``reason`` is ``rule``,
    ``alias`` or ``none``.

    The rules become one expression, so they are meant for a list kept by hand. A null URL or one without ``://`` has
    an empty host and path, no alias and is allowed. Rows stay as they come; other columns are not read.
    """
    url = F.col("url")
    targets = _declared(F.col(html_col)) if html_col else F.array().cast("array<string>")
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), targets.alias("targets"))
    moves = own.select("url", F.explode("targets").alias("to_url")).select("url", _resolved(F.col("to_url"), url).alias("to_url"))
    if redirects is not None:
        moves = moves.unionByName(redirects.select(F.col("from_url").alias("url"), "to_url"))
    moves = written(moves.where("to_url like '%://%'"), "redirects")
    node, joint = _addresses(url)
    rule = matching_rule(host_of(url), path_of(url), rules)
    judged = own.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), node.alias("node"), joint.alias("joint"), rule.alias("rule"))
    judged = written(judged, "judged_urls")
    ends = moves.select(F.explode(F.array("url", "to_url")).alias("url")).select(node.alias("node"), joint.alias("joint"), rule.alias("rule"))
    steps = moves.select(_addresses(url)[0].alias("a"), _addresses(F.col("to_url"))[0].alias("b"))
    nodes = judged.select("node", "joint", "rule").unionByName(ends)
    roots = written(components(steps.unionByName(nodes.select(F.col("node").alias("a"), F.col("joint").alias("b")))), "aliases")
    verdict = F.lit(None).cast("string")
    for name, action in rules.items():
        verdict = F.when(F.col("rule") == name, F.lit(action)).otherwise(verdict)
    decided = nodes.where("rule is not null").groupBy("node").agg(F.min(verdict).alias("alias"))
    # "allow" sorts before "block", so the least action of a group gives allow precedence.
    decided = decided.join(roots, "node").groupBy("root").agg(F.min("alias").alias("alias"))
    aliases = roots.join(decided, "root").select("node", "alias")
    open_pages = judged.where("rule is null").join(aliases, "node", "left")
    both = judged.where("rule is not null").withColumn("alias", F.lit(None).cast("string")).unionByName(open_pages)
    reason = F.when(F.col("rule").isNotNull(), "rule").when(F.col("alias").isNotNull(), "alias").otherwise("none")
    return both.select("page_id", "host", "path", "rule", F.coalesce(verdict, "alias", F.lit("allow")).alias("verdict"), reason.alias("reason"))
