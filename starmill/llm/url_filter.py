"""Allows or blocks URLs using explicit rules, falling back to a model trained on rule-labelled URLs."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, translate, when

from starmill.llm.documents import text_or_empty
from starmill.llm.tasks import apply_text_udf
from starmill.llm.url_model import UrlModel, normalise_url, fit_url_model

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path, as in `example.com/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Check whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the name of the matching `rule` and its `verdict`.

    The host follows the first `://`, and only A to Z are lowercased. A URL that is null or has no `://` gets an empty
    host and path. If several rules match, the longest name takes precedence, and block rules win ties. If none match,
    `rule` and `verdict` are null. Existing columns with these four names are replaced.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )

    def select_first_match(values: list[str]) -> Column:
        cases = (
            when(rule.fits(col("host"), col("path")), value)
            for rule, value in zip(ranked_rules, values)
        )
        return coalesce(*cases, lit(None).cast("string"))

    names = [rule.name for rule in ranked_rules]
    verdicts = [rule.verdict for rule in ranked_rules]
    return parsed.withColumns(
        {"rule": select_first_match(names), "verdict": select_first_match(verdicts)}
    )


def fit_from_rules(pages: DataFrame, rules: Sequence[Rule]) -> UrlModel:
    """Fit a model on all URLs that match a rule, using the rule verdicts as labels."""
    labelled = apply_rules(pages.select("url"), rules)
    return fit_url_model(
        labelled.select("url", (col("verdict") == BLOCK).alias("rejected"))
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the `apply_rules` columns and the model's `block_chance` to every row, including duplicates.

    URLs that match no rule are blocked if `block_chance` exceeds `threshold`, and allowed otherwise. Null URLs are
    scored as empty strings, and long URLs are not truncated. Requires no shuffle.
    """
    block_prob = apply_text_udf(
        pages.sparkSession, normalise_url("url"), model.chances, "double"
    )
    model_verdict = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    scored = apply_rules(pages, rules).withColumn("block_chance", block_prob)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))
