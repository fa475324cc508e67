import random
import re
from collections import Counter

from casewright import crosscheck
from casewright.llm import prefix_join, queries
from casewright.llm.url_filter import apply_url_rules
from tests.llm.support import read_table_rows, table
from tests.support import assert_same_rows, query_duckdb, get_executed_plan

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def reference_url_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for host_suffix, path_prefix, verdict in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_sample_pages_match_brute_force(spark, sample_dir):
    rules = [tuple(rule.values()) for rule in queries.URL_RULES]
    pages = read_table_rows(sample_dir, "pages")
    result_df = queries.url_filtering(spark, sample_dir)
    assert result_df.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert set(map(tuple, result_df.collect())) == {
        (page["page_id"], *reference_url_verdict(page["url"], rules)) for page in pages
    }
    assert_same_rows(
        result_df,
        query_duckdb(sample_dir, crosscheck.build_sql_statement("url_filtering")),
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))


def test_deeply_nested_rules_and_edge_case_urls_match_brute_force(spark, eager_salting):
    rng = random.Random(0)

    def random_host():
        return ".".join(
            rng.choices(["a", "aa", "a-a", "é", "\U0010ffff"], k=rng.randint(1, 4))
        )

    def random_path():
        return "/" + "".join(rng.choices("ab/é\U0010ffff", k=rng.randrange(5)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(600)
    ]
    rules += [("deep", "/" + "x" * n, ["allow", "block"][n % 2]) for n in range(150)]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?q=/a', '#b'])}"
        for _ in range(2_000)
    ]
    urls += [f"x://w.DEEP/{'x' * n}" for n in (0, 61, 62, 63, 149, 50_000)] + [
        "http://a/"
    ] * 900
    urls += [
        None,
        "",
        "a/b",
        "://",
        "http://a",
        "http://.a/",
        "http://a./",
        "u?://É.A/\n://b/",
    ]
    pages = [(n % 1_000 or None, url) for n, url in enumerate(urls)]
    pages_df = table(spark, pages, PAGES).selectExpr(
        "*", "1 host", "2 key", "3 stack", "4 verdict"
    )
    result_df = apply_url_rules(pages_df, table(spark, rules, RULES))
    actual = result_df.select(
        "page_id", "host", "path", "rule", "verdict", "key"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, *reference_url_verdict(url, rules), 2) for page_id, url in pages
    )


def test_skewed_host_is_split_across_ranges(spark):
    key_expr = "binary(if(id % 3 = 0, 'hot', string(id)) || '/' || id) AS key"
    keys_df = spark.range(30_000).selectExpr(key_expr)
    range_counts_df = keys_df.groupBy(
        prefix_join._find_range_index(
            "key", prefix_join._sample_range_boundaries(keys_df)
        )
    ).count()
    assert max(size for _, size in range_counts_df.collect()) < 2_500


def test_handles_incomplete_rules_and_empty_tables(spark):
    pages_df = table(spark, [(1, "http://a.org/x"), (2, "http://b.net/x")], PAGES)
    rules = [
        ("ORG", None, "allow"),
        (None, "/", "allow"),
        ("net", "/", None),
        ("net", "/", "?"),
    ]
    actual = apply_url_rules(
        pages_df, table(spark, rules, RULES), default="block"
    ).collect()
    assert {(row.rule, row.verdict) for row in actual} == {
        ("org/", "allow"),
        (None, "block"),
    }
    assert (
        apply_url_rules(pages_df, table(spark, [], RULES)).where("rule IS NULL").count()
        == 2
    )
    assert (
        apply_url_rules(table(spark, [], PAGES), table(spark, rules, RULES)).collect()
        == []
    )
