"""Upload lines sent as JSON objects whose fields differ from line to line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numbers that upload lines are known to hold, and the types they are kept in.
KNOWN_FIELDS = {"sitting_id": "bigint", "math_score": "int", "reading_score": "int", "writing_score": "int"}


def _field(body: Column, name: str) -> Column:
    return F.try_variant_get(body, f"$['{name}']", "variant")


def read_json_lines(df: DataFrame, body: str, known: Mapping[str, str] = KNOWN_FIELDS) -> DataFrame:
    """Replace the JSON text in `body` by a column for each `known` field, plus
    `wrong_types` and `extra`.

    A known field keeps a number that fits its type and is NULL otherwise;
    `wrong_types` names those that hold something else, comma-joined in order.
    `extra` lists all other fields by name, with texts unchanged and other values
    as JSON text, so new fields need no change here.  JSON nulls count as absent.
    Text that is no JSON object raises an error."""
    rows = df.withColumn("_body", F.parse_json(body))
    numbers, wrong = [], []
    for name, kind in known.items():
        value = _field(F.col("_body"), name)
        is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        number = F.try_variant_get(F.col("_body"), f"$['{name}']", kind)
        numbers.append(F.when(is_number, number).alias(name))
        present = value.isNotNull() & ~F.is_variant_null(value)
        wrong.append(F.when(present & ~(is_number & number.isNotNull()), F.lit(name)))
    fields = F.map_entries(F.variant_get("_body", "$", "map<string, string>"))
    extra = F.array_sort(F.filter(fields, lambda e: ~e["key"].isin(*known) & e["value"].isNotNull()))
    return rows.select(*[c for c in df.columns if c != body], *numbers, F.concat_ws(",", *wrong).alias("wrong_types"),
                       F.transform(extra, lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value"))).alias("extra"))
