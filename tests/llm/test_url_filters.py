"""Test URL rules against a plain Python reference, and reputation scoring on synthetic hosts."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from fieldgauge.llm import queries
from fieldgauge.llm.url_filters import ReputationPolicy, host_reputation, classify_urls
from tests.llm.corpora import collect_by_id

OUTCOMES_SCHEMA = "url string, bad boolean"


def ruled(url):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_sample_pages_match_reference(spark, tables):
    pages = pq.read_table(f"{tables['sf0.01']}/pages.parquet").to_pylist()
    result_df = queries.url_verdicts(spark, tables["sf0.01"])
    actual = {
        page_id: tuple(row)[1:5]
        for page_id, row in collect_by_id(result_df, "page_id").items()
    }
    assert actual == {page["page_id"]: ruled(page["url"]) for page in pages}
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )


def test_handles_edge_case_urls_duplicates_column_conflicts_and_empty_labels(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://xorg/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/en/10?x#y",
        "http://notexample.org/es/",
        "http://É.com/DE/",
    ]
    urls += [
        "http://a.com:80/de/",
        "x://a.com?u=http://b.org/",
        "http://a.com/de/\n" + "x" * 10**5,
    ]
    rows = [(None, url, "mine") for url in urls * 2]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, host string")
    empty_outcomes_df = spark.createDataFrame([], OUTCOMES_SCHEMA)
    result = classify_urls(pages_df, empty_outcomes_df, queries.URL_RULES).collect()
    assert Counter(tuple(row)[1:5] for row in result) == Counter(map(ruled, urls * 2))
    assert classify_urls(pages_df.limit(0), empty_outcomes_df).collect() == []


def test_hosts_with_few_labels_fall_back_to_domain_reputation(spark):
    counts = {f"h{h}.fine{d}.co.test": (1, 20) for d in range(12) for h in range(3)}
    counts |= {f"h{h}.junk.co.test": (19, 20) for h in range(3)}
    counts |= {"unlucky.fine0.co.test": (1, 1), "hacked.fine1.co.test": (300, 320)}
    labels = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n) in counts.items()
        for i in range(n)
    ]
    expected = {
        "h0.junk.co.test": "block",
        "me@h0.junk.co.test.:8080": "block",
        "new.junk.co.test": "block",
        "hacked.fine1.co.test": "block",
        "unlucky.fine0.co.test": "allow",
        "new.co.test": "allow",
        "192.0.2.1": "allow",
    }
    labels += [(None, None), ("http://new.co.test/", None)]
    pages_df = spark.createDataFrame(
        [(0, f"https://{h}/") for h in expected], ["page_id", "url"]
    )
    outcomes_df = spark.createDataFrame(labels, OUTCOMES_SCHEMA)
    classified_df = classify_urls(
        pages_df, outcomes_df, policy=ReputationPolicy(public_suffixes=["co.test"])
    )
    assert {row.host: row.verdict for row in classified_df.collect()} == expected


def test_reputation_is_shared_only_within_registered_domain(spark):
    suffixes = [
        "org.uk",
        "gov.uk",
        "co.za",
        "com.mx",
        "k12.ca.us",
        "github.io",
        "any.ck",
    ]
    suffixes += ["kent.sch.uk", "公司.cn", "xn--55qx5d.cn", "unlisted"]
    # The public suffixes and the two exception rules are real; hosts and labels are synthetic.
    bad_domains = [*(f"junk.{suffix}" for suffix in suffixes), "www.ck", "city.kobe.jp"]
    counts = {f"old.{domain}": 19 for domain in bad_domains}
    counts |= {
        f"fine{d}.{suffix}": 1 for suffix in [*suffixes, "kobe.jp"] for d in range(4)
    }
    labels = [
        (f"http://{host}/", i < n_bad)
        for host, n_bad in counts.items()
        for i in range(20)
    ]
    expected = {f"new.{domain}": "block" for domain in bad_domains}
    expected |= {f"stranger.{suffix}": "allow" for suffix in suffixes}
    expected |= {"org.uk": "allow", "kobe.jp": "allow"}
    pages_df = spark.createDataFrame(
        [(0, f"https://{h}/") for h in expected], ["page_id", "url"]
    )
    classified_df = classify_urls(
        pages_df, spark.createDataFrame(labels, OUTCOMES_SCHEMA)
    )
    assert {
        host: row.verdict for host, row in collect_by_id(classified_df, "host").items()
    } == expected


def test_shrinkage_reduces_error_and_lower_bound_holds(spark):
    rng = random.Random(0)
    true_rates, raw_rates, labels = {}, {}, []
    for domain in range(150):
        domain_mean = rng.betavariate(2, 4)
        for host in (f"h{i}.d{domain}.test" for i in range(5)):
            true_rates[host] = rng.betavariate(15 * domain_mean, 15 * (1 - domain_mean))
            samples = [
                rng.random() < true_rates[host] for _ in range(rng.randint(1, 12))
            ]
            raw_rates[host] = sum(samples) / len(samples)
            labels += [(f"http://{host}/", is_bad) for is_bad in samples]
    outcomes_df = spark.createDataFrame(labels, OUTCOMES_SCHEMA)
    reputations = collect_by_id(host_reputation(outcomes_df, outcomes_df), "site")

    shrinkage_error = sum(
        (reputations[host].bad_rate - rate) ** 2 for host, rate in true_rates.items()
    )
    assert shrinkage_error < 0.4 * sum(
        (raw_rates[host] - rate) ** 2 for host, rate in true_rates.items()
    )
    bound_violations = sum(
        reputations[host].bad_rate_bound > rate for host, rate in true_rates.items()
    )
    assert bound_violations < 0.07 * len(true_rates)
