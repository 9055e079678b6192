"""URL verdicts that depend on a path segment far from the host; the URLs are made up for the test."""

from starloom.llm import url_rules


def test_rules_are_mined_from_deep_segments(spark):
    rules = [url_rules.ListedRule("allow", "good.org", "/"), url_rules.ListedRule("block", "bad.org", "/")]
    urls = [f"http://{host}.org/a{i}/b{i}/{page}" for i in range(20) for host, page in (("good", "news"), ("bad", "spam"))]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://c.net/x/y/spam"])), "page_id long, url string")
    verdicts = {row["page_id"]: row["verdict"] for row in url_rules.judge_urls(pages, rules).collect()}
    assert verdicts[len(urls)] == "block"
