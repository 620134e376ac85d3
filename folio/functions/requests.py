"""Typed requests from the shop's raw request log.

Each log row carries an action and its JSON body as text. Bodies are parsed
once per row, and the JSON type of each key is checked, so that a number sent as
text, a cut-short body or a missing key are told apart.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys each action must carry, with their JSON type: "string", "whole" (a whole
# number; checked against a range below) or "number".
REQUIRED_KEYS: dict[str, tuple[tuple[str, str], ...]] = {
    "add_to_cart": (("product_id", "string"), ("quantity", "whole")),
    "set_quantity": (("product_id", "string"), ("quantity", "whole")),
    "remove_item": (("product_id", "string"),),
    "apply_coupon": (("code", "string"),),
    "checkout": (("address_id", "string"),),
    "review": (("title", "string"), ("content", "string"), ("product_id", "string"),
               ("rating", "whole")),
    "login": (("jti", "string"), ("token_type", "string"), ("expires", "number")),
    "logout": (("jti", "string"),),
    "logout_all": (),
}

# Inclusive bounds on whole-number keys.
WHOLE_BOUNDS = {"quantity": (1, None), "rating": (1, 5)}

# Typed output columns of a request and their Spark types.
REQUEST_COLUMNS = (
    ("product_id", "string"), ("quantity", "bigint"), ("code", "string"), ("address_id", "string"),
    ("coupon_code", "string"), ("content", "string"), ("title", "string"), ("rating", "int"),
    ("published", "boolean"), ("jti", "string"), ("token_type", "string"), ("expires", "bigint"),
    ("except_jti", "string"),
)


def json_type(variant: Column, key: str) -> Column:
    """The JSON type name of ``key`` in an object variant; null when the key is absent."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{key}", "variant"))


def is_string(variant: Column, key: str) -> Column:
    return F.coalesce(json_type(variant, key) == F.lit("STRING"), F.lit(False))


def is_number(variant: Column, key: str) -> Column:
    t = json_type(variant, key)
    return F.coalesce(t.startswith("DECIMAL") | t.isin("BIGINT", "DOUBLE", "FLOAT"), F.lit(False))


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


_SPARK_TYPES = {"string": "string", "int": "int", "bigint": "bigint", "boolean": "boolean"}
_INT_MAX = 2147483647
# The largest value of a bigint column; whole numbers beyond it are stored as this value.
MOST_UNITS = (1 << 63) - 1


def _is_whole(value) -> bool:
    return (isinstance(value, (int, float)) and not isinstance(value, bool)
            and math.isfinite(value) and value == int(value))


def _check_body(action: str, body) -> tuple[str | None, dict | None]:
    """(problem, parsed object) for one request body; problem is None when valid."""
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return "unparsable_body", None
    if not isinstance(obj, dict):
        return "body_not_object", None
    if action not in REQUIRED_KEYS:
        return "unknown_action", obj
    for key, kind in REQUIRED_KEYS[action]:
        value = obj.get(key)
        if kind == "string":
            ok = isinstance(value, str)
        elif kind == "number":
            ok = isinstance(value, (int, float)) and not isinstance(value, bool)
        else:
            lo, hi = WHOLE_BOUNDS[key]
            ok = _is_whole(value) and lo <= value and (hi is None or value <= hi)
            if ok and hi is None:
                obj[key] = min(int(value), MOST_UNITS)
        if not ok:
            return f"bad_{key}", obj
    return None, obj


def _typed(value, dtype: str):
    if dtype == "string":
        return value if isinstance(value, str) else None
    if dtype == "boolean":
        return value if isinstance(value, bool) else None
    if not isinstance(value, (int, float)) or isinstance(value, bool) or not math.isfinite(value):
        return None
    if dtype == "int":
        return int(value) if _is_whole(value) and -_INT_MAX - 1 <= value <= _INT_MAX else None
    return int(value) if -(1 << 63) <= value < (1 << 63) else None


def _body_parser(columns: tuple[tuple[str, str], ...]):
    schema = ", ".join([f"{name} {_SPARK_TYPES[t]}" for name, t in columns] + ["problem string"])

    @F.pandas_udf(f"struct<{schema}>")
    def parse(action: pd.Series, body: pd.Series) -> pd.DataFrame:
        rows = []
        for a, b in zip(action, body):
            problem, obj = _check_body(a, b)
            obj = obj or {}
            rows.append([_typed(obj.get(name), t) for name, t in columns] + [problem])
        # As objects, since numbers beside nulls would become floats and lose digits.
        frame = pd.DataFrame(rows, columns=[n for n, _ in columns] + ["problem"], dtype=object)
        for name, t in columns:
            if t in ("int", "bigint"):
                frame[name] = pd.array(frame[name].tolist(), dtype="Int64")
            elif t == "boolean":
                frame[name] = frame[name].astype("boolean")
        return frame

    # Evaluated once per row: marking it non-deterministic keeps the optimizer from
    # copying the call into pushed-down filters.
    return parse.asNondeterministic()


def distinct_requests(events: DataFrame) -> DataFrame:
    """One row per request: rows repeating a ``seq`` are redeliveries of the same request."""
    return events.dropDuplicates(["seq"])


def parse_requests(events: DataFrame, actions: tuple[str, ...] | None = None,
                   columns: tuple[str, ...] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed requests with a ``valid`` flag and the first ``problem`` of invalid ones.

    Input: request log rows (seq, ts, user_id, action, body), already free of
    repeated seq. Output: seq, ts, user_id, action, the typed ``columns`` (all
    of ``REQUEST_COLUMNS`` by default; null when absent or of the wrong JSON
    type), ``problem`` and ``valid``. A body is valid when it is a JSON object
    holding the action's required keys with the right JSON types and ranges;
    extra keys are allowed; numbers given as text are wrong types. ``keep`` names
    further input columns to carry along.

    Each body is parsed once, in Arrow batches; the checks are a few lines of
    per-row Python.
    """
    if actions is not None:
        events = events.where(F.col("action").isin(*actions))
    wanted = tuple(c for c in REQUEST_COLUMNS if columns is None or c[0] in columns)
    parsed = events.withColumn("__r", _body_parser(wanted)(F.col("action"), F.col("body")))
    return parsed.select("seq", "ts", "user_id", "action", *keep, *[F.col(f"__r.{n}").alias(n) for n, _ in wanted],
                         F.col("__r.problem").alias("problem")) \
        .withColumn("valid", F.col("problem").isNull())


def valid_requests(events: DataFrame, actions: tuple[str, ...] | None = None,
                   columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct, valid, typed requests (optionally of some actions and columns only)."""
    if actions is not None:
        events = events.where(F.col("action").isin(*actions))
    return parse_requests(distinct_requests(events), actions, columns).where("valid") \
        .drop("problem", "valid")
