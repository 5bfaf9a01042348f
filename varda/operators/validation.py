"""Schema rules for nested documents, checked as Spark expressions.

Each rule yields a violation text 'KIND:PATH' (for example 'required:name.last' or
'minimum:items.quantity'). Raw JSON documents are also checked for JSON types
('type:PATH') before they are converted to the declared schema. A document's violations are sorted and distinct; it is valid
when there are none. Value rules apply only to present values, and every rule is
wrapped so that a null comparison counts as "no violation".
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varda.functions.parse import evaluated_once, json_object


@dataclass(frozen=True)
class DocumentRules:
    """Rules of one collection; paths are dotted, array element fields use ``array.field``."""

    required: Sequence[str] = ()
    enums: Mapping[str, Sequence[str]] = field(default_factory=dict)
    minimums: Mapping[str, float] = field(default_factory=dict)
    min_items: Mapping[str, int] = field(default_factory=dict)
    element_required: Mapping[str, Sequence[str]] = field(default_factory=dict)
    element_minimums: Mapping[str, Mapping[str, float]] = field(default_factory=dict)


def _flag(condition: Column, message: str) -> Column:
    return F.when(F.coalesce(condition, F.lit(False)), F.lit(message))


def _element_missing(name: str):
    return lambda x: x[name].isNull()


def _element_below(name: str, low: float):
    return lambda x: x[name].isNotNull() & (x[name] < F.lit(low))


def rule_checks(rules: DocumentRules) -> list[Column]:
    """One nullable violation text per rule."""
    checks = [_flag(F.col(p).isNull(), f"required:{p}") for p in rules.required]
    for path, allowed in rules.enums.items():
        value = F.col(path)
        checks.append(_flag(value.isNotNull() & ~value.isin(*allowed), f"enum:{path}"))
    for path, low in rules.minimums.items():
        value = F.col(path)
        checks.append(_flag(value.isNotNull() & (value < F.lit(low)), f"minimum:{path}"))
    for path, n in rules.min_items.items():
        value = F.col(path)
        checks.append(_flag(value.isNotNull() & (F.size(value) < F.lit(n)), f"minItems:{path}"))
    for array, fields in rules.element_required.items():
        for name in fields:
            checks.append(
                _flag(F.exists(F.col(array), _element_missing(name)), f"required:{array}.{name}")
            )
    for array, lows in rules.element_minimums.items():
        for name, low in lows.items():
            checks.append(
                _flag(F.exists(F.col(array), _element_below(name, low)), f"minimum:{array}.{name}")
            )
    return checks


def violations(rules: DocumentRules) -> Column:
    """Sorted, distinct violation texts of a document (empty when valid)."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*rule_checks(rules)))))


def validate(df: DataFrame, rules: DocumentRules, id_col: str) -> DataFrame:
    """(id, valid, violations) for every input row."""
    checked = df.select(F.col(id_col), violations(rules).alias("violations"))
    return checked.select(id_col, (F.size("violations") == 0).alias("valid"), "violations")


# ---------------------------------------------------------------- raw JSON documents

# JSON type names (as Spark's VARIANT reports them) accepted for each declared type.
_JSON_KINDS = {
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
    "int": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "bigint": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "double": ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL"),
}


def _kind_matches(value: Column, dtype: T.DataType) -> Column:
    # Objects and arrays are told by converting one level; naming their kind would read all inside.
    if isinstance(dtype, T.StructType):
        return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()
    if isinstance(dtype, T.ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        return elements.isNotNull() & ~_has_element(elements, lambda x: ~_kind_matches(x, dtype.elementType))
    kind = F.schema_of_variant(value)
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        # ISO text; text of any other form does not convert.
        return kind.startswith("STRING") & F.try_variant_get(value, "$", dtype.simpleString()).isNotNull()
    allowed = _JSON_KINDS.get(dtype.simpleString(), None)
    if allowed is None:
        return F.lit(True)
    test = kind.rlike(f"^({'|'.join(allowed)})")
    if isinstance(dtype, T.IntegralType):  # a number may be too large for its type
        test = test & F.try_variant_get(value, "$", dtype.simpleString()).isNotNull()
    return test


def _has_element(elements: Column, test: Callable[[Column], Column]) -> Column:
    """Whether an array has an element, not null, that passes the test."""
    return F.coalesce(F.exists(elements, lambda x: _present(x) & test(x)), F.lit(False))


def _present(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def type_checks(body: Column, schema: T.StructType, prefix: str = "") -> Column:
    """Array with 'type:PATH' for each present value whose JSON type differs from the declaration, else null.

    Nested objects are checked field by field, and arrays of objects element by element.
    """
    return F.flatten(F.array(*[_field_checks(body, field, f"{prefix}{field.name}") for field in schema.fields]))


def _field_checks(body: Column, field: T.StructField, path: str) -> Column:
    dtype = field.dataType

    def inner_checks(elements: Column) -> Column:
        wrong = [(f"type:{path}.{f.name}", F.exists(elements, _element_wrong_kind(f))) for f in dtype.elementType.fields]
        return F.array(*[_flag(test, message) for message, test in wrong])

    def checks(value: Column) -> Column:
        own = F.array(_flag(_present(value) & ~_kind_matches(value, dtype), f"type:{path}"))
        if isinstance(dtype, T.StructType):
            return F.concat(own, type_checks(value, dtype, f"{path}."))
        if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            return F.concat(own, evaluated_once(F.try_variant_get(value, "$", "array<variant>"), inner_checks))
        return own

    return evaluated_once(F.try_variant_get(body, f"$.{field.name}", "variant"), checks)


def _element_wrong_kind(field: T.StructField):
    def check(element: Column) -> Column:
        value = F.try_variant_get(element, f"$.{field.name}", "variant")
        return _present(value) & ~_kind_matches(value, field.dataType)

    return check


def _covered(types: Column) -> Callable[[Column], Column]:
    """Whether a violation concerns a field of a wrong type, or one inside it."""

    def check(violation: Column) -> Column:
        path = F.concat(F.split_part(violation, F.lit(":"), F.lit(2)), F.lit("."))
        return F.exists(types, lambda wrong: path.startswith(F.concat(F.substr(wrong, F.lit(6)), F.lit("."))))

    return check


def validate_json(df: DataFrame, text_col: str, schema: T.StructType, rules: DocumentRules) -> DataFrame:
    """``df`` plus ``document``, typed as ``schema``, and its ``violations``.

    Types are checked on the raw JSON, so a number written as text is caught and not
    converted. A field of a wrong type has no other violation, nor have fields inside it.
    Text that is not one JSON object gives only 'malformed_json'.
    """

    def wrong_types(body: Column) -> Column:
        # Null for text that is no JSON object.
        return F.when(body.isNotNull(), F.array_compact(type_checks(body, schema)))

    parsed = df.select(
        F.struct(*df.columns).alias("_row"),
        F.from_json(text_col, schema).alias("_document"),
        evaluated_once(json_object(F.col(text_col)), wrong_types).alias("_types"),
    )
    other = F.filter(violations(rules), lambda found: ~_covered(F.col("_types"))(found))
    found = F.when(F.col("_types").isNull(), F.array(F.lit("malformed_json"))).otherwise(
        F.array_sort(F.array_union("_types", other))
    )
    return parsed.select("*", "_document.*").select("_row.*", F.col("_document").alias("document"), found.alias("violations"))
