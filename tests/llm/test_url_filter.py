"""URL filters: parts and rules by hand, templates on made-up sites."""

from coursepulse.llm.url_filter import judge_urls

BY_HAND = {
    "https://Blog.Example.ORG/es/1?x=/": ("blog.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://a.com/fr/x#://": ("a.com", "/fr/x", "com/fr/", "allow"),
    "x://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
    "http://notorg/": ("notorg", "/", None, "allow"),
    "http://example.org?q=1": ("example.org", "", None, "allow"),
    "no address": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
}


def test_parts_and_rules(spark):
    pages = spark.createDataFrame(list(enumerate(BY_HAND)), "page_id long, url string").selectExpr("*", "1 AS host", "2 AS rule")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == dict(enumerate(BY_HAND.values()))


def test_templates_reject_what_their_neighbours_are(spark):
    rules = (("bad.net", "/buy/a", "block"), ("bad.net", "/news/a", "allow"))
    urls = [f"http://bad.net/{part}/{letter}{word}/view" for part in ("buy", "news") for letter in "ab" for word in map(chr, range(97, 122))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge_urls(pages, rules).where("rule is null").collect():
        assert r.template.split("/")[1] == "*"
        assert r.verdict == ("block" if "/buy/" in r.path else "allow")
    assert judge_urls(pages.limit(0)).count() == 0


def test_pages_of_one_shape_share_a_template_however_many_a_user_has(spark):
    urls = [f"http://a.net/user/{name}/post/w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k, name in enumerate(20 * ["ann", "bo", "cy", "di", "ed", "flo", "gus", "hal", "ida"])]
    urls += [f"http://a.net/user/x{chr(97 + k)}/post/only" for k in range(12)] + ["http://a.net/about", "http://a.net/" + "deep/" * 30]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.template for r in judge_urls(pages).collect()}
    assert found == {"user/*/post/*", "about", "/".join(["deep"] * 12)}


def test_a_branch_unlike_its_siblings_keeps_its_name(spark):
    rules = (("shop.net", "/t/spam/", "block"), ("shop.net", "/t/", "allow"))
    urls = [f"http://shop.net/t/{topic}/{chr(97 + k)}" for topic in ["spam", *map(chr, range(97, 117))] for k in range(25)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, levels=2)
    shares = {r.template: r.blocked_share for r in found.collect()}
    assert shares.keys() == {"t/*", "t/spam"} and shares["t/spam"] > 0.7 > 0.1 > shares["t/*"]


def test_very_long_addresses(spark):
    url = "http://long.net/" + "é" * 300_000 + "/x?" + "q" * 100_000
    row = judge_urls(spark.createDataFrame([(1, url), (1, url)], "page_id long, url string")).collect()
    assert len(row) == 2 and row[0].path == "/" + "é" * 300_000 + "/x"
