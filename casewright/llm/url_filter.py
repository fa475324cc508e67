"""Allow or block URLs by host and path rules, in built-in functions only.

Reversing a host's labels turns "this host and its subdomains" into a key prefix. One sweep gives
each URL the stack of rule hosts above it, and a second one the longest rule path under each of
those hosts. Rules are never broadcast or collected, so there may be as many as there are URLs.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    substring,
    translate,
    when,
)

from casewright.llm.columns import temp_column_name, text_or_empty
from casewright.llm.prefix_join import join_matching_prefixes
from casewright.operators.joins import salted_join
from casewright.sources.folders import ScratchDir

ALLOW, BLOCK = "allow", "block"
# UTF-8 never holds this byte, so it can part the fields of a key.
_FIELD_TERMINATOR = b"\xfe"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowered; else empty."""
    return _lower_ascii(regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def _reverse_host_key(host: Column) -> Column:
    """``www.example.org`` becomes ``org.example.www.``"""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).cast("binary")


def _fields(first: Column, *others: Column) -> Column:
    parts = (
        part
        for other in others
        for part in (lit(_FIELD_TERMINATOR), other.cast("binary"))
    )
    return concat(first.cast("binary"), *parts)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    path = when(text_or_empty("path") != "", text_or_empty("path")).otherwise("/")
    host = _lower_ascii(text_or_empty("host"))
    return (
        rules.select(host.alias("host"), path.alias("path"), "verdict")
        .filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy("host", "path")
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("label")
        )
    )


def _find_longest_matching_rules(
    targets: DataFrame, rules: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """The longest rule of each distinct ``host`` and ``path`` that any rule fits."""
    host, path = col("host"), col("path")
    rule_hosts = rules.select(
        _reverse_host_key(host).alias("key"), lit("").alias("label")
    ).distinct()
    # Keys end in the rest of the URL, so that the URLs of a dominant host or path span many ranges.
    by_host = targets.withColumn("key", _fields(_reverse_host_key(host), path))
    stacked = join_matching_prefixes(by_host, rule_hosts).withColumn(
        "depth", explode("stack.length")
    )
    rule_host = substring("key", 1, col("depth"))
    by_path = scratch.hold(
        stacked.drop("stack").withColumn("key", _fields(rule_host, path, host))
    )

    rule_paths = rules.select(
        _fields(_reverse_host_key(host), path).alias("key"), "label"
    )
    top = element_at("stack", -1)
    rule = concat(
        substring(host.cast("binary"), 1 - col("depth"), col("depth")),
        substring(path.cast("binary"), 1, top["length"] - col("depth") - 1),
    ).cast("string")
    ranked = struct(
        length(rule), "depth", rule.alias("rule"), top["label"].alias("verdict")
    )
    fitting = join_matching_prefixes(by_path, rule_paths).filter(size("stack") > 0)
    return fitting.groupBy("host", "path").agg(F.max(ranked).alias("winner"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and its ``verdict`` to every row.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains, if the URL's path
    starts with the rule's. The longest rule wins; at equal length the longer host does, and a rule
    listed with both verdicts blocks. Without a fitting rule, as for a null or malformed URL,
    ``rule`` is null and ``verdict`` is ``default``. A rule's null or empty path means ``/``; rules
    without a host or a valid verdict are ignored. Columns of the four names are replaced.
    """
    scratch = ScratchDir(pages.sparkSession)
    key = temp_column_name()
    winner = temp_column_name()
    located = pages.withColumns(
        {"host": extract_host(url_column), "path": path_of(url_column)}
    )
    targets = scratch.hold(located.select("host", "path").distinct())
    winners = _find_longest_matching_rules(
        targets, scratch.hold(_normalize_rules(rules)), scratch
    )
    address = concat("host", "path")
    # The winners grow with the pages, and compress too well for their file size to be trusted.
    winners = winners.select(address.alias(key), col("winner").alias(winner)).hint(
        "shuffle_hash"
    )
    judged = salted_join(located.withColumn(key, address), winners, key, "left")
    verdict = coalesce(col(winner)["verdict"], lit(default))
    return judged.withColumns({"rule": col(winner)["rule"], "verdict": verdict}).drop(
        key, winner
    )
