"""What each column of a raw extract row adds to the margin of many stored models at once.

A model's margin is a sum over the columns of its encoding, so a value adds the
same amount wherever it occurs. These amounts are worked out once for every
known value, as an array with one place a model, and enter the plan as one
constant a column. Scoring a row by another model then costs a few additions
and leaves the plan as it is.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabml.functions.columns import finite

Weights = tuple[dict, list[float]]  # a column's part of an encoding and the coefficients of its slots


def _constant(value: dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def category_effects(column: str, models: list[Weights | None]) -> Column:
    """Effect of a category's value under each model; null values have none, and a model without the column gets 0."""
    def effect(model: Weights | None, value: str | None) -> float:
        if model is None:
            return 0.0
        part, weights = model
        place = part["levels"].index(value) if value in part["levels"] else len(part["levels"])
        if part["kind"] == "ordinal":
            return weights[0] * place
        return weights[place] if place < len(weights) else 0.0

    values = {v for m in models if m for v in m[0]["levels"]}
    known = _constant({"levels": {v: [effect(m, v) for m in models] for v in values}, "other": [effect(m, None) for m in models],
                       "missing": [None if m else 0.0 for m in models]},
                      "levels map<string,array<double>>, other array<double>, missing array<double>")
    text = F.col(column).cast("string")
    return F.when(text.isNull(), known["missing"]).otherwise(F.coalesce(F.try_element_at(known["levels"], text), known["other"]))


def number_effects(column: str, models: list[Weights | None]) -> Column:
    """Effect of a scaled number under each model; missing and non-finite numbers have none."""
    scales = [{"w": m[1][0] if m[0]["std"] else 0.0, "mean": m[0]["mean"], "std": m[0]["std"] or 1.0} if m else None for m in models]
    x = F.col(column).cast("double")
    usable = F.when(finite(x), x)
    return F.transform(_constant({"s": scales}, "s array<struct<w:double,mean:double,std:double>>")["s"],
                       lambda s: F.when(s.isNull(), 0.0).otherwise(s["w"] * ((usable - s["mean"]) / s["std"])))


def model_margins(intercepts: list[float], effects: list[Column]) -> Column:
    """Margin under each model: its intercept and the effects of all columns; null where an effect is missing."""
    start = _constant({"b": intercepts}, "b array<double>")["b"]
    return F.aggregate(F.array(*effects), start, lambda total, e: F.zip_with(total, e, lambda a, b: a + b))
