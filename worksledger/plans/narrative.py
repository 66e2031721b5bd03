"""Render delay analysis metrics as a Markdown summary that can be read without querying the tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

HEADLINE_TEMPLATE = "Of {contracts:,} contracts, {ongoing:,} are ongoing and {delayed:,} of those ({delay_rate_pct}%) are late."
COST_TEMPLATE = "The median cost of late contracts is {cost_comparison}: {median_cost_ratio} times that of the rest."
MODEL_QUALITY_TEMPLATE = "On held-out contracts the model's ROC AUC is {test_roc_auc:.3f}, which is {auc_band}."
REGIONAL_TEMPLATES = {
    "highest_delay_rate": "{region} has the highest delay rate: {fact_value:.1f}% of {contracts:,} ongoing contracts.",
    "lowest_delay_rate": "{region} has the lowest delay rate: {fact_value:.1f}% of {contracts:,} ongoing contracts.",
    "most_delayed_per_100k": "{region} has the most delays for its size: {fact_value:.2f} per 100,000 people.",
    "fewest_delayed_per_100k": "{region} has the fewest delays for its size: {fact_value:.2f} per 100,000 people.",
    "no_contracts": "{region} has no contracts in the data and is not ranked.",
}
TOP_FEATURE_COUNT = 3


def render_findings(metrics: Mapping[str, Any]) -> str:
    """Render one bullet per finding from 'summary', 'regional_findings', 'model' and 'feature_importance'."""
    bullets = "".join(f"- {sentence}\n" for sentence in _iter_sentences(metrics))
    caveat = (
        "All of this describes a single snapshot. None of it shows what causes a delay."
    )
    return f"# Contract delays as of {metrics['summary']['as_of']}\n\n{bullets}\n{caveat}\n"


def _iter_sentences(metrics: Mapping[str, Any]) -> Iterator[str]:
    summary = metrics["summary"]
    findings = metrics["regional_findings"]
    model = metrics["model"]
    yield HEADLINE_TEMPLATE.format(**summary)
    if summary["cost_comparison"]:
        yield COST_TEMPLATE.format(**summary)
    for fact, template in REGIONAL_TEMPLATES.items():
        yield from sorted(
            template.format(**finding)
            for finding in findings
            if finding["fact"] == fact
        )
    if "skipped" in model:
        yield f"No model was fitted: {model['skipped']}."
    elif model["auc_band"]:
        yield MODEL_QUALITY_TEMPLATE.format(**model)
        ranked = sorted(
            metrics["feature_importance"],
            key=lambda feature: feature["importance_rank"],
        )
        yield f"It leans most on {', '.join(feature['feature'] for feature in ranked[:TOP_FEATURE_COUNT])}."
