"""Allow or block pages by URL, and propagate blocks to URL aliases.

Redirects and canonical links are edges between addresses of the same page. Each connected component is
treated as one page, so a mirror or a short link cannot reintroduce blocked content.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    length,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from cohortkit.functions.columns import named
from cohortkit.llm.components import connected_components
from cohortkit.llm.documents import null_to_empty
from cohortkit.llm.groups import with_group_totals
from cohortkit.llm.urls import (
    address_of,
    extract_alias_links,
    extract_host,
    extract_path,
    resolve_link,
)
from cohortkit.operators.joins import LookupTable
from cohortkit.runtime import ScratchTables, materialize

ALLOW, BLOCK = "allow", "block"

# Field order defines precedence: the matching rule with the greatest struct value is applied.
_RANKED_RULE_TYPE = "struct<length: int, allows: boolean, rule: string, prefix: string, verdict: string>"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    *,
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for every row.

    ``rules`` is a table of ``host``, ``path`` and ``verdict``, of any size. A rule matches URLs on its host
    or any subdomain whose path starts with the rule's path. The longest rule takes precedence, and allow
    rules win ties. Rules without a host or a known verdict are ignored; a null path matches every path.

    A page with no matching rule is blocked if it is connected to an address, crawled or not, that a rule
    blocks; ``blocked_alias`` holds the first such address. Otherwise it is allowed. A page that a rule
    allows stays allowed regardless of its aliases. Edges are read from the HTML and from ``redirects``,
    a two-column table of source and target, such as a crawler's log of HTTP redirects.

    A URL that is null or has no ``://`` has an empty host and path, no aliases, and is allowed. Null
    HTML has no links; HTML of any length is scanned in full. Ids are only passed through, so null ids,
    duplicate ids and duplicate rows are accepted. Other columns are ignored, and empty input returns an
    empty result.
    """
    url = named(url_column)
    parsed_pages = materialize(
        pages.select(
            named(id_column).alias("id"),
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            address_of(url).alias("address"),
            extract_alias_links(named(html_column)).alias("links"),
        )
    )
    links = parsed_pages.select(
        col("address").alias("source"), explode("links").alias("link")
    )
    if redirects is not None:
        links = links.union(redirects)
    index = _RuleIndex.of(rules)
    with ScratchTables() as scratch:
        source = col("source")
        edges = links.select(
            address_of(source).alias("source"),
            resolve_link(col("link"), source).alias("target"),
        )
        blocked_lookup = LookupTable.of(
            materialize(_find_blocked_aliases(scratch.store(edges).dropna(), index)),
            ["address"],
        )

    blocked_alias = when(
        col("rule").isNull(), substr("blocked_alias", lit(len("://") + 1))
    )
    return index.with_rulings(blocked_lookup.attach(parsed_pages, "left")).select(
        col("id").alias(id_column),
        "host",
        "path",
        "rule",
        coalesce("verdict", when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)).alias(
            "verdict"
        ),
        blocked_alias.alias("blocked_alias"),
    )


@dataclass(frozen=True)
class _RuleIndex:
    """Rules indexed by domain, with one lookup table per domain label count.

    Each lookup is joined on the host suffix with that many labels, which avoids exploding and regrouping rows.
    """

    by_labels: Mapping[int, LookupTable]

    @classmethod
    def of(cls, rules: DataFrame) -> _RuleIndex:
        domain = extract_host(concat(lit("://"), "host"))
        prefix = null_to_empty(col("path"))
        verdict = col("verdict")
        rule = concat(domain, prefix)
        ranked_rule = struct(
            length(rule), verdict == ALLOW, rule, prefix, verdict
        ).cast(_RANKED_RULE_TYPE)
        domains = materialize(
            rules.filter((domain != "") & verdict.isin(ALLOW, BLOCK))
            .groupBy(domain.alias("domain"))
            .agg(collect_set(ranked_rule).alias("rules"))
            .withColumn("labels", size(split("domain", r"\.")))
        )
        label_counts = sorted(
            row.labels for row in domains.select("labels").distinct().collect()
        )
        return cls(
            {
                n: LookupTable.of(
                    domains.filter(col("labels") == n).drop("labels"), ["domain"]
                )
                for n in label_counts
            }
        )

    def with_rulings(self, urls: DataFrame) -> DataFrame:
        """Add the best matching ``rule`` and its ``verdict`` for each ``host`` and ``path``, or nulls if none matches."""
        matching_rules = F.filter(
            "rules", lambda rule: col("path").startswith(rule["prefix"])
        )
        urls = urls.withColumn("best", lit(None).cast(_RANKED_RULE_TYPE))
        for n_labels, lookup in self.by_labels.items():
            urls_with_domain = urls.withColumn(
                "domain", substring_index("host", ".", -n_labels)
            )
            urls = lookup.attach(urls_with_domain, "left", costly=True)
            urls = urls.withColumn(
                "best", greatest("best", array_max(matching_rules))
            ).drop("domain", "rules")
        return urls.select("*", "best.rule", "best.verdict").drop("best")


def _find_blocked_aliases(edges: DataFrame, index: _RuleIndex) -> DataFrame:
    """Return each ``address`` whose component contains a blocked address, with the smallest as ``blocked_alias``."""
    address = col("address")
    components = connected_components(edges).withColumnRenamed("node", "address")
    members = components.union(
        components.select(col("component").alias("address"), "component").distinct()
    )
    verdicts = index.with_rulings(
        members.withColumns(
            {"host": extract_host(address), "path": extract_path(address)}
        )
    )
    first_blocked = F.min(when(col("verdict") == BLOCK, address)).alias("blocked_alias")
    return (
        with_group_totals(verdicts, "component", address, first_blocked)
        .select(address, "blocked_alias")
        .dropna()
    )
