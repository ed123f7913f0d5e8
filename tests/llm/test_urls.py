import random
import time

from roadpulse.llm.urls import judged_pages, longest_rule


def plain_rule(host, path, rules):
    fits = [(len(h + p), len(h), v == "allow", h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[3:] if fits else (None, None)


def test_longest_rule_equals_a_plain_search():
    rng = random.Random(1)
    host = lambda: ".".join(rng.choices("ab", k=rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choices("x/", k=rng.randint(0, 4)))
    for _ in range(300):
        rules = [(rng.choice(["allow", "block"]), host(), path()) for _ in range(rng.randint(0, 12))]
        find = longest_rule(rules)
        for _ in range(10):
            place = rng.choice(["", host()]), rng.choice(["", path()])
            assert find(*place) == plain_rule(*place, rules)


def test_a_hundred_thousand_rules(spark):
    rules = [("block", f"site{i // 2}.example", f"/{i % 2}/") for i in range(100_000)]
    pages = spark.range(20_000).selectExpr("id as page_id", "concat('http://www.site', id * 5, '.example/', id % 3, '/x') as url", "'' as html")
    started = time.monotonic()
    found = judged_pages(pages, rules).groupBy("verdict").count().collect()
    blocked = sum(i * 5 < 50_000 and i % 3 < 2 for i in range(20_000))
    assert {r.verdict: r["count"] for r in found} == {"block": blocked, "allow": 20_000 - blocked}
    assert time.monotonic() - started < 120


def test_shared_decisions_equal_a_graph_search(spark):
    """Made-up pages that name each other as their canonical address."""
    rng = random.Random(9)
    urls = [f"http://h{i}.{'net' if i % 23 == 0 else 'org' if i % 31 == 0 else 'example'}/{'fr' if i % 2 else 'a'}/{i}" for i in range(300)]
    links = [rng.choice(urls[i // 10 * 10:i // 10 * 10 + 10]) if i % 3 else None for i in range(300)]
    near = {u: {u} for u in urls}
    for a, b in zip(urls, links, strict=True):
        if b:
            near[a].add(b)
            near[b].add(a)
    own = {u: plain_rule(u.split("/")[2], "/" + u.split("/", 3)[3], [("block", "net", "/"), ("allow", "org", "/fr/")])[1] for u in urls}
    expected = {}
    for i, url in enumerate(urls):
        seen, todo = set(), [url]
        while todo:
            node = todo.pop()
            if node not in seen:
                seen.add(node)
                todo.extend(near[node])
        expected[i] = own[url] or min((own[u] for u in seen if own[u]), default="allow")
    rows = [(i, u, f'<link rel="canonical" href="{v}">' if v else None) for i, (u, v) in enumerate(zip(urls, links, strict=True))]
    found = judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in found} == expected and set(expected.values()) == {"allow", "block"}


def test_rules_and_shared_decisions(spark):
    link = '<html><link href="{}" rel="canonical"></html>'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://A.Example.NET/en/1?x=1", None, "example.net/en/", "allow"),
        (2, "http://a.example.net/de/1", "", "net/", "block"),
        (3, "http://example.com/de/1", "", "example.com/de/", "block"),
        (4, "http://notexample.com/de/1", "", None, "allow"),
        (5, "http://x.org/fr/1", "", "org/fr/", "allow"),
        (6, "http://copy.example/1", link.format("http://a.example.net/de/1"), None, "block"),
        (7, "http://copy.example/2", refresh.format("http://www.copy.example/1"), None, "block"),
        (8, "http://mirror.example/1", link.format("http://both.net/x"), None, "allow"),
        (9, "http://mirror.example/1", link.format("https://example.net/en/9"), None, "allow"),
        (10, "https://bare.net", "", None, "block"),
        (11, None, None, None, "allow"),
        (12, "no address", link.format("http://a.net/"), None, "allow"),
        (12, "no address", link.format("http://a.net/"), None, "allow"),
        (13, "", "", None, "allow"),
        (14, "http://www.com/1", "", None, "allow"),
        (15, "http://m.com/1", link.format("http://x.net/"), None, "block"),
        (16, "http://site.example/a/b/start.html", refresh.format("../../de/./old.html?x=1&amp;y=2"), None, "block"),
        (17, "http://site.example/de/old?y=2&x=1", link.format("https://gone.net"), None, "block"),
        (18, "http://site.example/a/b/other.html", link.format("start.html"), None, "block"),
        (19, "http://site.example/a/b/free.html", link.format("mailto:start.html"), None, "allow"),
        (20, "http://site.example", link.format("?x=1"), None, "allow"),
    ]
    rows = spark.createDataFrame([p[:3] + ("clash",) for p in pages], "page_id long, url string, html string, node string")
    found = sorted((r.page_id, r.rule, r.verdict) for r in judged_pages(rows).collect())
    assert found == sorted((p[0], p[3], p[4]) for p in pages)
    first = judged_pages(rows).where("page_id = 1").first()
    assert (first.host, first.path) == ("a.example.net", "/en/1")


def test_no_rows(spark):
    assert judged_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
