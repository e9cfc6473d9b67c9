"""Tests for URL classification. The URLs defined here are synthetic."""

import itertools

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from skyledger.llm.queries import url_verdicts
from skyledger.llm.urls import classify_urls
from skyledger.sql import load_statement
from tests.llm.corpora import sort_rows, collect_rows, table


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = table(
        spark, [*enumerate(urls)], page_id=pa.int64(), url=pa.string(), host=pa.int8()
    )
    rules = table(spark, rules, host=pa.string(), path=pa.string(), verdict=pa.string())
    rows = classify_urls(pages_df, rules, **options).orderBy("page_id").collect()
    return [(row.rule, row.verdict) for row in rows]


def test_default_rules_match_reference_sql(spark, data_root, tmp_path):
    hosts = [
        "NET",
        "a.b.Example.net",
        "badexample.net",
        "example.com:80",
        "É.org",
        "",
        ".net.",
    ]
    suffixes = [
        "",
        "/",
        "/en",
        "/en/x?u=http://org/fr/",
        "/EN/",
        "/de/",
        "?/fr/",
        "/fr" * 9000,
    ]
    edge_case_urls = [
        None,
        "",
        "example.net/en/",
        *[f"s://{host}{suffix}" for host in hosts for suffix in suffixes],
    ]
    sample_pages = pq.read_table(
        data_root / "sf0.01/pages.parquet", columns=["page_id", "url"]
    )
    edge_case_pages = pa.table(
        {"page_id": [None, *range(1, len(edge_case_urls))], "url": edge_case_urls},
        sample_pages.schema,
    )
    pages = pa.concat_tables([sample_pages, edge_case_pages, edge_case_pages])
    pq.write_table(pages, tmp_path / "pages.parquet")
    with duckdb.connect() as connection:
        connection.register("pages", pages)
        expected = connection.sql(load_statement("llm", "url_verdicts")).fetchall()
    assert collect_rows(url_verdicts(spark, str(tmp_path))) == sort_rows(expected)


def test_custom_rules_match_brute_force(spark):
    hosts = ["c", "b.c", "a.b.c", "ab.c", "d"]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y/z", "/y"]
    all_rules = [*itertools.product(hosts[:-1], paths, ["allow", "block"])]
    rules = all_rules[::3] + all_rules[1::7] + all_rules[:1]
    expected = []
    for host, path in itertools.product(hosts, paths):
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(max(matching_rules)[2:] if matching_rules else (None, "block"))
    urls = [f"http://{host}{path}" for host, path in itertools.product(hosts, paths)]
    malformed_rules = [
        (None, "/", "allow"),
        ("", "/", "allow"),
        ("a.b.", "c/x/y/z", "allow"),
    ]
    assert (
        collect_url_verdicts(spark, urls, rules + malformed_rules, default="block")
        == expected
    )


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    assert collect_url_verdicts(spark, ["http://a.test/"], []) == [(None, "allow")]
    assert collect_url_verdicts(spark, [], [("test", None, "block")]) == []
    with pytest.raises(SparkRuntimeException, match="verdict must be"):
        collect_url_verdicts(spark, [], [("test", "/", "maybe")])
