"""Held-out accuracy of the learned operators, and URL verdicts against a plain loop."""

import re

import numpy as np

from journey.llm.jobs import URL_RULES, held_out
from journey.llm.languages import identify_languages, learn_languages
from journey.llm.quality_votes import learn_quality, score_quality
from journey.llm.url_rules import judge_urls


def test_languages_of_held_out_texts_and_mixed_ones(spark, data_dir, odd_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    field = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs, field, carry=True).where(held_out()).select("*", "row.lang").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97 and all(0 <= r.score <= 1 for r in found)
    of = {r.lang: r.row.text.split()[:40] for r in sorted(found, key=lambda r: len(r.row.text)) if r.row.text and len(r.row.text.split()) > 40}
    mixed = spark.createDataFrame([(1, " ".join(of["en"] + of["de"]))], "doc_id long, text string")
    runs = identify_languages(mixed, field).first().runs
    assert runs[0].lang == "en" and runs[-1].lang == "de" and sum(r.n_words for r in runs if r.lang in ("en", "de")) > 70
    odd = {r.doc_id: r for r in identify_languages(odd_docs, field).collect()}
    blank = {r.doc_id for r in odd_docs.collect() if not re.search(r"[^\W\d_]", r.text or "")}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == blank
    signs = spark.createDataFrame([(1, "½ ²"), (2, "① ๑"), (3, "12 _ …")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_languages(signs, field).collect()} == {"und"}
    nothing = identify_languages(odd_docs, learn_languages(odd_docs.limit(0)))
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}


def test_quality_of_held_out_texts(spark, data_dir, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    votes = learn_quality(docs, labels.where(~held_out()))
    assert len(votes.vectors) <= 3000
    found = score_quality(docs.join(labels, "doc_id").where(held_out()), votes).join(labels, "doc_id").collect()
    right = {y: np.mean([(r.score >= 0.5) == y for r in found if r.quality == y]) for y in (0, 1)}
    assert min(right.values()) > 0.97
    scored = score_quality(odd_docs, votes).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in score_quality(odd_docs, learn_quality(odd_docs, labels.limit(0))).collect()} == {0.5}


def plain_rule(url):
    host = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), host[1]), host[2]) if host else ("", "")
    fits = [r for r in URL_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_url_verdicts(spark, data_dir):
    urls = [
        None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/1?x=://b", "https://example.org/en/12", "https://example.org", "http://x.com/de",
        "http://m.x.com/de/", "http://y.com/de?page=2", "http://old.net/a", "http://older.net/b", "http://free.net/c", "http://z.net/d#top", "http://z.net/d",
    ]
    html = {10: '<link href="http://shop.com/de/5" rel="canonical">', 12: "<meta http-equiv='refresh' content='0; url=http://ok.org/x'>"}
    rows = [(i, u, html.get(i), "x") for i, u in enumerate(urls)]
    pages = spark.createDataFrame([*rows, rows[5]], "page_id long, url string, html string, node string")
    redirects = spark.createDataFrame([("http://older.net/b", "http://old.net/a"), ("http://free.net/c", "http://old.net/a?q=1"), ("http://free.net/c", "http://v.com/de/"), (None, "http://a.b/c")], "from_url string, to_url string")
    found = judge_urls(pages, URL_RULES, redirects).collect()
    assert len(found) == len(rows) + 1
    got = {r.page_id: r for r in found}
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == plain_rule(url)
    verdicts = {i: (r.verdict, r.reason) for i, r in got.items() if not r.rule}
    blocked = {i for i, (v, _) in verdicts.items() if v == "block"}
    # 7 follows its variant with a slash; 10 its canonical link; 11 follows 10; 12 has a blocked and an allowed alias.
    assert blocked == {7, 10, 11} and verdicts[12] == ("allow", "alias") and verdicts[13] == ("allow", "none")
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0
    real = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    wanted = {(r.page_id, *plain_rule(r.url)) for r in real.select("page_id", "url").collect()}
    assert {(r.page_id, r.host, r.path, r.rule) for r in judge_urls(real, URL_RULES).collect()} == wanted


def test_relative_canonical_links_and_equally_long_rules(spark):
    link = lambda to: f'<link rel="canonical" href="{to}">'
    rows = [
        ("http://a.net/x/1", link("/de/5")), ("http://a.net/x/2?q=/", link("../3")), ("http://a.net/de/3", link("")), ("http://b.net", link("//a.net/de/9")),
        ("http://a.net/d/e", link("f")), ("http://a.net/g", link("d/f")), ("http://c.net/y", link("mailto:a")), (None, link("/de/5")),
    ]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    found = {r.page_id: (r.verdict, r.reason) for r in judge_urls(pages, {"net/de/": "block", "a.net/d/e": "block"}).collect()}
    assert found == {i: ("block", "alias") if i in (0, 3, 5) else ("block", "rule") if i in (2, 4) else ("allow", "none") for i in range(8)}
    ties = spark.createDataFrame([(1, "http://a.org/abc", None)], "page_id long, url string, html string")
    assert judge_urls(ties, {"org/ab": "allow", "a.org/": "block"}).first().rule == "org/ab"
