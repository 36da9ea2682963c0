import random
import re

from txguard.llm.url_trust import DAMPING, RULES, judge_pages, spread


def _split(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def _rule(host, path):
    fits = [(len(r), r, v) for r, v in RULES for d, _, p in [r.partition("/")]
            if (host == d or host.endswith("." + d)) and path.startswith("/" + p)]
    return max(fits)[1:] if fits else (None, None)


def test_verdicts_on_odd_urls(spark):
    urls = [None, "", "no scheme.com/x", "http://", "http://com", "http://com/", "HTTP://A.Example.COM/en/x?q=/fr/",
            "http://www.example.com/en/", "http://m.www.example.com/en/#a", "http://xexample.com/en/", "http://a.net/es/1",
            "http://a.net/fr", "http://a.net?x=/fr/", "a://b://net/es/", "http://a.org/en/", "http://Ä.net/fr/\n2", "http://b.net:80/es/"]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate([*urls, urls[6]])],
                                  "page_id long, url string, html string, host string")
    got = {r["page_id"]: r for r in judge_pages(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()}
    assert len(got) == len(urls) + 1
    for i, url in enumerate(urls):
        host, path = _split(url)
        rule, verdict = _rule(host, path)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        assert verdict in (None, got[i]["verdict"]), url
    assert judge_pages(pages.limit(0), spark.createDataFrame(RULES, "rule string, verdict string")).count() == 0


def test_links_carry_trust_and_distrust(spark):
    link = lambda *hosts: "".join(f'<a class=x href="https://{h}/y">y</a>' for h in hosts)
    rows = [("http://bad.net/fr/", ""), ("http://bad.net/es/", ""), ("http://farm.org/", link("spam.net", "FARM.org")),
            ("http://spam.net/es/", ""),
            ("http://good.com/", link("fine.org", "bad.net")), ("http://fine.org/", ""), ("http://mixed.org/", link("bad.net", "good.com")),
            ("http://lone.org/", None), ("http://bad.net/en/", "")]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(rows)], "page_id long, url string, html string")
    got = {r["host"] + r["path"]: r["verdict"]
           for r in judge_pages(pages, spark.createDataFrame([*RULES, ("bad.net/", "block")], "rule string, verdict string")).collect()}
    assert got["lone.org/"] == got["fine.org/"] == got["good.com/"] == "allow"
    assert got["bad.net/en/"] == got["farm.org/"] == "block"


def test_distrust_does_not_shrink_with_the_number_of_linkers(spark):
    link = lambda *hosts: "".join(f'<a href="http://{h}/">y</a>' for h in hosts)
    rows = [("http://spam.net/es/", "")] + [(f"http://farm{i}.org/", link("spam.net")) for i in range(40)]
    rows += [("http://far.org/", link("farm3.org")), ("http://wide.org/", link("spam.net", "a.org", "b.org"))]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(rows)], "page_id long, url string, html string")
    got = {r["host"]: r["verdict"] for r in judge_pages(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()}
    assert {h for h, v in got.items() if v == "allow"} == {"wide.org"}


def test_scores_equal_power_iteration(spark):
    pick = random.Random(4)
    hosts = [f"h{i}" for i in range(30)]
    links = sorted({(a, b) for a in hosts for b in pick.sample(hosts, 4) if a != b})
    seeds = {h: (float(i % 5 == 0), float(i % 7 == 0)) for i, h in enumerate(hosts)}
    trust = {h: s[0] for h, s in seeds.items()}
    doubt = {h: s[1] for h, s in seeds.items()}
    out = {h: sum(a == h for a, _ in links) for h in hosts}
    for _ in range(200):
        trust = {h: seeds[h][0] + DAMPING * sum(trust[a] / out[a] for a, b in links if b == h) for h in hosts}
        doubt = {h: seeds[h][1] + DAMPING * sum(doubt[b] / out[a] for a, b in links if a == h) for h in hosts}
    got = spread(spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"),
                 spark.createDataFrame(links, "source string, target string")).collect()
    assert len(got) == 30
    assert all(abs(r["trust"] - trust[r["host"]]) < 0.05 and abs(r["distrust"] - doubt[r["host"]]) < 0.05 for r in got)
