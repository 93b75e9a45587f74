"""Allow and block lists for URLs, matched by an equi-join on hashed host and path expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    translate,
    unhex,
)

from vialflow.llm.frames import salt_for, join_results
from vialflow.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NUM_SALTS = 1024


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    id_column: str = "page_id",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the ``rule`` that decides it and the ``verdict``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path goes on up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict``, and may be of any size. A rule fits its
    host and all subdomains where the path starts with its own. The longest rule wins, then one that
    blocks, then the one with the longer host. Where none fits, the rule is null and the verdict is
    ``default``. A null rule path fits every path; a rule without a host, or with a verdict other
    than allow or block, is ignored.

    Each URL is expanded into its host suffixes and path prefixes of the shapes that rules have.
    These meet the rules on ``prefix_bytes`` of their SHA-256, and the whole digest confirms.

    Every row comes back once, with its other columns unless they have one of the four names.
    ``id_column`` only spreads the rows of a very common URL, and may repeat or be null.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}")
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    parts = _lower_ascii(host).alias("host"), path.alias("path")
    address = struct(*parts, salt_for(id_column, lit(_NUM_SALTS)).alias("salt")).alias(
        "address"
    )

    rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    # As text, "block" is greater than "allow".
    precedence = struct(
        length(concat("host", "path")).alias("length"),
        "verdict",
        length("host").alias("host_length"),
        concat("host", "path").alias("rule"),
    )
    listed = _with_hash_prefix(rules, prefix_bytes).select(
        "prefix", col("digest").alias("listed_digest"), precedence.alias("precedence")
    )
    expressions = _with_hash_prefix(
        _build_lookup_expressions(pages.select(address), rules), prefix_bytes
    )
    winners = (
        lookup(expressions, listed, "prefix")
        # Unlike an equality, this does not become part of the join's key.
        .filter(startswith("digest", "listed_digest"))
        .groupBy("address")
        .agg(F.max("precedence").alias("winner"))
    )

    def judgement(found: Column) -> Column:
        verdict = coalesce(found["winner"]["verdict"], lit(default))
        return struct(
            *parts, found["winner"]["rule"].alias("rule"), verdict.alias("verdict")
        )

    return join_results(pages, address, winners, judgement)


def _build_lookup_expressions(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Cut each address to every shape of rule: so many host labels and path characters."""
    shape = struct(
        size(_host_labels("host")).alias("labels"), length("path").alias("characters")
    )
    shapes = rules.select(collect_set(shape)).scalar()
    labels = col("labels")
    characters = col("characters")
    return (
        addresses.select(
            "address", _host_labels("address.host").alias("all"), shapes.alias("shapes")
        )
        .select("address", "all", inline("shapes"))
        .filter((labels <= size("all")) & (characters <= length("address.path")))
        .select(
            "address",
            array_join(F.slice("all", -labels, labels), ".").alias("host"),
            left("address.path", characters).alias("path"),
        )
    )


def _with_hash_prefix(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    # No URL's host or path holds "#", so the two cannot run into each other.
    digested = expressions.withColumn(
        "digest", sha2(concat_ws("#", "host", "path"), 256)
    )
    return digested.withColumn(
        "prefix", unhex(substring("digest", 1, 2 * prefix_bytes))
    )


def _host_labels(host: str) -> Column:
    return split(host, r"\.")


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
