"""URL filtering with allow and block patterns that scales to large rule lists.

Each rule is indexed by its least frequent literal token, counted across all addresses. Joining addresses to
the index on token yields a small set of candidate rules, and only their regular expressions are evaluated.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    struct,
    substring_index,
    translate,
    when,
)

from larder.llm.columns import join_lookup, null_to_empty
from larder.session import materialize, working_tables

RULE_SCHEMA = "verdict string, rule string"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = "[A-Za-z0-9]+"
# A token next to a wildcard may match only part of an address token, so it cannot be used as a join key.
WHOLE_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){TOKEN_PATTERN}(?![A-Za-z0-9*])"
# Added to every address as the fallback join key for rules without a whole token.
MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has a ``verdict`` and a ``rule`` such as ``example.org/es/`` or ``ads*.com/*/track``. A rule matches
    its host and all subdomains, with a prefix match on the path; ``*`` matches any text within the host or
    the path. Host matching ignores ASCII case; path matching is case-sensitive. The longest rule takes precedence,
    with ties going to ``block`` and then to the last rule in code point order. If no rule matches, ``rule`` is
    null and ``verdict`` is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated, and duplicate
    rows are kept. Rules with a null field are ignored, either input may be empty, and existing columns with
    the same names as the four output columns are overwritten.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
    address = concat("host", "path")
    with working_tables(pages.sparkSession, "urls") as store:
        tokens = array_union(
            regexp_extract_all("address", lit(TOKEN_PATTERN), 0),
            array(lit(MATCH_ALL_TOKEN)),
        )
        address_tokens = store(
            parsed_pages.select(address.alias("address")).distinct()
        ).withColumn("token", explode(tokens))
        rule_index = store(
            index_rules(store(rules.select("verdict", "rule")), address_tokens)
        )
        matches = address_tokens.join(rule_index, "token").where(
            rlike("address", "regex")
        )
        precedence = struct(
            length("rule"), col("verdict") == "block", "rule", "verdict"
        )
        best_matches = matches.groupBy("address").agg(F.max(precedence).alias("best"))
        verdicts = materialize(
            best_matches.select("address", "best.rule", "best.verdict"), "verdicts"
        )
    return join_lookup(parsed_pages, {"address": address}, verdicts).withColumn(
        "verdict", coalesce("verdict", lit(default))
    )


def index_rules(rules: DataFrame, address_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its whole ``token`` that is least frequent in ``address_tokens``."""
    host = _lower_ascii(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    prefix_pattern = concat(host, path, when(path != "", "*").otherwise(""))
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    tokens = explode_outer(
        regexp_extract_all(prefix_pattern, lit(WHOLE_TOKEN_PATTERN), 0)
    )
    rule_tokens = (
        rules.select("rule", "verdict")
        .dropna()
        .select("*", regex.alias("regex"), tokens.alias("token"))
    )
    token_counts = (
        address_tokens.join(rule_tokens, "token", "left_semi").groupBy("token").count()
    )
    candidates = rule_tokens.join(token_counts, "token", "left").fillna(
        {"count": 0, "token": MATCH_ALL_TOKEN}
    )
    return candidates.groupBy("rule", "verdict", "regex").agg(
        F.min(struct("count", "token"))["token"].alias("token")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    return regexp_replace(
        regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"), r"\*+", wildcard_regex
    )
