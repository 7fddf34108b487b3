"""Allow or block pages by URL rules, falling back to a model when no rule matches."""

import re
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.urls import lexical, lists
from snapgraph.llm.urls.lists import ALLOW, BLOCK
from snapgraph.llm.urls.model import UrlModel
from snapgraph.operators.frames import with_pushdown_barrier, create_local_df

Rules = Mapping[str, str] | DataFrame

# Size limit for rules passed as a mapping, which is broadcast. A rules DataFrame has no limit.
MAX_RULE_BYTES = 64 << 20

_RULE_MATCH_TYPE = (
    "struct<size: int, depth: int, rule: string, path: string, verdict: string>"
)


def judge(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model ``risk``.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``.
    A rule matches its host and all subdomains. The longest match takes precedence, with ties
    broken by the more specific host. If no rule matches, ``rule`` is null and the page is blocked
    when its risk exceeds ``threshold``. Rule lists of any size can be passed as a DataFrame
    instead (see :mod:`lists`).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. A ``url`` that is null or has no ``://`` gets an empty host and path and falls back
    to the model. Long URLs are not truncated. Duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output. Pages are shuffled only if ``rules`` is a
    DataFrame.
    """
    verdicts_df = _with_verdicts(
        pages.selectExpr("page_id", "string(url) AS url"), rules, model, threshold
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "risk")


def keep_allowed(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`judge` allows, preserving all columns regardless of name."""
    nested_df = pages.selectExpr("struct(*) AS page", "string(url) AS url")
    verdicts_df = _with_verdicts(nested_df, rules, model, threshold)
    return verdicts_df.filter(F.col("verdict") == ALLOW).select("page.*")


def _with_verdicts(
    urls: DataFrame, rules: Rules, model: UrlModel, threshold: float
) -> DataFrame:
    with_best_rule = (
        lists.with_best_rule if isinstance(rules, DataFrame) else _with_best_rule
    )
    df = with_best_rule(model.score(lexical.with_url_parts(urls)), rules)
    model_verdict = F.when(F.col("risk") > threshold, BLOCK).otherwise(ALLOW)
    verdict = with_pushdown_barrier(F.coalesce("best.verdict", model_verdict))
    return df.withColumn("verdict", verdict).withColumn("rule", F.col("best.rule"))


def _with_best_rule(split: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    df = split.withColumn("best", F.lit(None).cast(_RULE_MATCH_TYPE))
    for depth, rules_by_host in _group_rules_by_depth(rules).items():
        entries = [
            {"ending": host, "fits": host_rules}
            for host, host_rules in rules_by_host.items()
        ]
        rules_df = create_local_df(
            split.sparkSession,
            entries,
            f"ending string, fits array<{_RULE_MATCH_TYPE}>",
        )
        matching_rules = F.filter(
            "fits", lambda rule: F.col("path").startswith(rule["path"])
        )
        df = (
            df.withColumn("ending", F.substring_index("host", ".", -depth))
            .join(F.broadcast(rules_df), "ending", "left")
            .withColumn("best", F.greatest("best", F.array_max(matching_rules)))
            .select(*df.columns)
        )
    return df


def _group_rules_by_depth(rules: Mapping[str, str]) -> dict[int, dict[str, list[dict]]]:
    """Validate the rules and group them by host depth (number of domain labels), then by host."""
    if sum(len(rule.encode()) for rule in rules) > MAX_RULE_BYTES:
        raise ValueError(
            f"The rules take more than {MAX_RULE_BYTES} bytes; give them as a table"
        )
    rules_by_depth = defaultdict(lambda: defaultdict(list))
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        if not host or verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule needs a host and '{ALLOW}' or '{BLOCK}': {rule} {verdict}"
            )
        depth = host.count(".") + 1
        host = re.sub("[A-Z]+", lambda match: match[0].lower(), host)
        parsed_rule = {
            "size": len(rule),
            "depth": depth,
            "rule": rule,
            "path": slash + path,
        }
        rules_by_depth[depth][host].append({**parsed_rule, "verdict": verdict})
    return rules_by_depth
