"""Match URLs against a rule list that is too large to broadcast, using only equi-joins.

Each host suffix of a URL is first joined to the path prefix lengths of that suffix's rules. Only the
URL's path prefixes of those lengths are then looked up. This avoids a cross product for hosts with
many pages and many rules, and all lookups are salted so that such hosts do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.urls.lexical import lower_ascii
from snapgraph.operators.skew import salted_lookup
from snapgraph.sources.scratch import materialize

# When duplicate rules conflict, the verdict that sorts last takes precedence.
ALLOW = "allow"
BLOCK = "block"
_UNKNOWN = "unknown"

_PLACE = ["host", "path"]
_RULE_KEY = ["ending", "prefix"]


def with_best_rule(split: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``best`` struct with the best-matching ``rule`` and its ``verdict``, or null if none match.

    ``split`` must have ``host`` and ``path``. ``rules`` must have ``rule`` and ``verdict``; its other
    columns are ignored. Duplicate rules are deduplicated, with block taking precedence over allow.
    Raises ``ValueError`` if a rule has no host or an unknown verdict.
    """
    rules_df = materialize(_parse_rules(rules))
    has_no_host = F.coalesce("ending", F.lit("")) == ""
    invalid_rule = F.when(
        has_no_host | (F.col("fit.verdict") == _UNKNOWN), F.col("fit")
    )
    max_depth, invalid_example = rules_df.agg(
        F.max("fit.depth"), F.min(invalid_rule)
    ).first()
    if invalid_example:
        raise ValueError(
            f"A rule needs a host and '{ALLOW}' or '{BLOCK}': {invalid_example.rule}"
        )

    depths_sql = f"sequence(1, least({max_depth or 1}, size(split(host, '[.]'))))"
    suffix_sql = f"explode(transform({depths_sql}, n -> substring_index(host, '.', -n))) AS ending"
    suffixes_df = split.select(_PLACE).distinct().selectExpr(*_PLACE, suffix_sql)
    lengths_df = rules_df.groupBy("ending").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefix_sql = "explode(transform(filter(lengths, n -> n <= length(path)), n -> left(path, n)))"
    candidates_df = salted_lookup(suffixes_df, lengths_df, ["ending"], _PLACE)
    prefixes_df = candidates_df.selectExpr(*_PLACE, "ending", f"{prefix_sql} AS prefix")
    matches_df = salted_lookup(prefixes_df, rules_df, _RULE_KEY, _PLACE)
    best_match_df = matches_df.groupBy(_PLACE).agg(F.max("fit").alias("best"))

    # The lookup materializes its input first, so these row IDs are stable across task retries.
    numbered_df = split.withColumn("_row", F.monotonically_increasing_id())
    return salted_lookup(numbered_df, best_match_df, _PLACE, ["_row"], "left").drop(
        "_row"
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Return one row per host suffix (``ending``) and path ``prefix``, keeping the highest ``fit``."""
    rule = F.col("rule").cast("string")
    host = F.substring_index(rule, "/", 1)
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        _UNKNOWN
    )
    priority = F.struct(
        F.length(rule).alias("size"),
        F.size(F.split(host, "[.]")).alias("depth"),
        verdict.alias("verdict"),
        rule.alias("rule"),
    )
    key_columns = lower_ascii(host).alias("ending"), F.substr(
        rule, F.length(host) + 1
    ).alias("prefix")
    return rules.groupBy(*key_columns).agg(F.max(priority).alias("fit"))
