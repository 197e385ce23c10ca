"""Label maps of log streams and metric series."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_map(json_text: Column | str) -> Column:
    """Parse a JSON object of string labels into ``map<string,string>``."""
    c = F.col(json_text) if isinstance(json_text, str) else json_text
    return F.from_json(c, "map<string,string>")


def label(labels: Column, key: str, default: str | None = "") -> Column:
    """A label's value; a missing label gives ``default``."""
    v = F.try_element_at(labels, F.lit(key))
    return v if default is None else F.coalesce(v, F.lit(default))


def series_key(labels: Column, drop: list[str] | None = None) -> Column:
    """Label pairs sorted by key, written ``key=value`` and joined by ``,``."""
    m = labels
    if drop:
        m = F.map_filter(m, lambda k, v: ~k.isin(*drop))
    entries = F.array_sort(F.map_entries(m))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")


def matches(labels: Column, matchers: list[tuple[str, str, str]]) -> Column:
    """Whether every ``(label, op, value)`` holds on a label map.

    ``=`` and ``!=`` compare exactly; ``=~`` and ``!~`` test the whole value. A missing label counts as the empty string.
    """
    holds = F.lit(True)
    for key, op, value in matchers:
        if op not in ("=", "!=", "=~", "!~"):
            raise ValueError(f"unknown matcher op {op!r}")
        have = label(labels, key, "")
        hit = have.rlike("(?Ud)^(?:" + value + r")\z") if op.endswith("~") else have == F.lit(value)
        holds = holds & (~hit if op.startswith("!") else hit)
    return holds


_MATCHER = r'([A-Za-z_]\w*)\s*(=~|!~|!=|=)\s*"((?:[^"\\]|\\.)*)"'
_PLAIN = r'[A-Za-z_]\w*\s*(?:=~|!~|!=|=)\s*"(?:[^"\\]|\\.)*"\s*'
_SELECTOR = re.compile(rf"\s*([A-Za-z_:][\w:]*)\s*(?:\{{\s*((?:{_PLAIN}(?:,\s*{_PLAIN})*(?:,\s*)?)?)\}})?\s*")


def selector(text: str) -> tuple[str, list[tuple[str, str, str]]]:
    """Metric name and matchers of a series selector such as ``queue_depth{queue="orders",job!="test"}``."""
    found = _SELECTOR.fullmatch(text)
    if not found:
        raise ValueError(f"malformed series selector {text!r}")
    return found[1], [(k, op, re.sub(r'\\(["\\])', r"\1", v)) for k, op, v in re.findall(_MATCHER, found[2] or "")]
