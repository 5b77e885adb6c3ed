import re
from fnmatch import fnmatchcase
from itertools import product

import duckdb
import pytest
from pyspark.sql.functions import explode, lit

from feedtide.llm import plans, url_filter
from tests.llm import texts
from tests.support.compare import assert_same_rows

RULE_SCHEMA = "verdict string, host string, path string"
RULES = [
    *plans.URL_RULES,
    ("block", "ADS.*.net", None),
    ("block", "*", "/*.exe"),
    ("allow", "*amp*", "/e"),
    ("allow", "example.net", "/a+(b)"),
    ("block", "example.net", "/a+(b)"),
    ("block", "example.net", "/a+(b)"),
    ("block", None, "/"),
    (None, "com", "/"),
]

# These URLs are synthetic test data.
HOSTS = """example.org WWW.Example.ORG notexample.org example.org.net example.org:80 org É.com
    ads.example.net ads.example.network example.net exampleXorg""".split()
URL_SUFFIXES = [
    "",
    "/",
    "/es/",
    "/ES/",
    "/es",
    "/en/1",
    "/en/12#/es/",
    "?x=/es/",
    "/fr/x://com/de/",
]
URL_SUFFIXES += ["/de/\nx", "/a+(b)", "/aab", "/dir/setup.exe", "/x/example.org/es/"]
URL_SUFFIXES += ["/es/" + "y/" * 9_999]
URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    *map("".join, product(["http://"], HOSTS, URL_SUFFIXES)),
]


def get_reference_verdict(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (host_pattern.lower() + (path_prefix or ""), verdict)
        for verdict, host_pattern, path_prefix in RULES
        if verdict and host_pattern and fnmatchcase(path, f"{path_prefix or ''}*")
        if fnmatchcase(host, host_pattern.lower())
        or fnmatchcase(host, f"*.{host_pattern.lower()}")
    ]
    best_match = max(
        matching_rules,
        key=lambda rule: (len(rule[0]), *rule[::-1]),
        default=(None, "review"),
    )
    return host, path, *best_match


@pytest.fixture(scope="module")
def pages(spark):
    rows = [*enumerate(URLS), (6, URLS[6]), (None, URLS[6])]
    return spark.createDataFrame(rows, "page_id long, url string")


@pytest.mark.parametrize("broadcast_bytes", [0, url_filter.BROADCAST_BYTES])
def test_verdicts_match_brute_force_reference(spark, pages, broadcast_bytes):
    rules_df = spark.createDataFrame(RULES, RULE_SCHEMA)
    pages_df = texts.with_clashing_columns(pages)
    verdicts_df = url_filter.classify_urls(
        pages_df, rules_df, "review", broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(
        verdicts_df,
        [(page_id, *get_reference_verdict(url)) for page_id, url in pages.collect()],
    )


def test_rule_is_indexed_by_rarest_token(spark):
    patterns_df = spark.range(1).select(
        lit("r").alias("rule"), lit(list("abc")).alias("tokens")
    )
    postings_df = spark.range(1).select(explode(lit(list("aaabcc"))).alias("token"))
    assert url_filter.build_rule_index(patterns_df, postings_df).collect() == [
        ("r", "b")
    ]


def test_handles_empty_rules_and_empty_pages(spark, pages):
    rules_df = spark.createDataFrame(RULES, RULE_SCHEMA)
    verdicts_df = url_filter.classify_urls(pages, rules_df.limit(0)).select(
        "rule", "verdict"
    )
    assert verdicts_df.collect() == [(None, "allow")] * (len(URLS) + 2)
    assert url_filter.classify_urls(pages.limit(0), rules_df).isEmpty()


def test_plan_matches_reference_sql_without_python_udfs(spark, sample_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_data}/sf0.01/pages.parquet").create_view("pages")
    verdicts_df = plans.url_verdicts(spark, f"{sample_data}/sf0.01")
    assert_same_rows(verdicts_df, connection.sql(plans.URL_VERDICTS_SQL).fetchall())
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|RDD|NestedLoop|Cartesian", plan)
