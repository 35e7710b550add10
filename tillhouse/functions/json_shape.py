"""Validate parsed JSON against a declared schema.

``from_json`` returns null for missing keys, explicit nulls and many type mismatches alike. VARIANT
distinguishes them, so documents are parsed as VARIANT and the checks below are generated from the
schema. They take and generate SQL strings, which need one call where the Column API would need
hundreds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# SQL predicate for the values each declared leaf type accepts. VOID is the JSON null.
_LEAF_TYPE_CHECKS = {
    "bigint": "schema_of_variant({0}) IN ('BIGINT', 'VOID')",
    "string": "schema_of_variant({0}) IN ('STRING', 'VOID')",
    "double": (
        "(substring_index(schema_of_variant({0}), '(', 1) IN ('DECIMAL', 'BIGINT', 'VOID')"
        " OR schema_of_variant({0}) = 'DOUBLE' AND abs(try_cast({0} AS double)) < double('inf'))"
    ),
}


def elements_match_schema(values: str, schema: DataType) -> Column:
    """Check each element of a VARIANT array against the schema, returning an array of booleans.

    A valid element has every declared key, no null object or array, and no leaf of the wrong type.
    """
    cast_sql = f"try_cast({values} AS array<{_to_variant_schema(schema)}>)"
    return F.expr(
        f"transform({cast_sql}, root -> ({_schema_check_sql('root', schema, 0)}) IS TRUE)"
    )


def faults(value: str, schema: DataType) -> Column:
    """Return all schema violations in a VARIANT, as structs of ``path`` and ``fault``.

    ``fault`` is ``missing_key``, ``null_container`` or ``wrong_type``. Children of an invalid value
    are not reported. Paths are relative to the value, e.g. ``.products[0].price``.
    """
    return F.expr(_faults(value, schema, "''", 0))


def find_undeclared_keys(values: str, schema: StructType, name: str) -> Column:
    """Return the paths (e.g. ``name[].note``) of undeclared keys in an array of valid values."""
    element_sql = _undeclared_keys_sql("root", schema, f"{name}[]", 0)
    return F.expr(f"flatten(transform({values}, root -> {element_sql}))")


def _to_variant_schema(schema: DataType) -> str:
    """Return the schema as DDL with VARIANT leaves, so a single cast exposes every leaf."""
    if isinstance(schema, StructType):
        return f"struct<{', '.join(f'{f.name}: {_to_variant_schema(f.dataType)}' for f in schema)}>"
    if isinstance(schema, ArrayType):
        return f"array<{_to_variant_schema(schema.elementType)}>"
    return "variant"


def _variant_field_sql(value: str, key: str) -> str:
    return f"variant_get({value}, '$.{key}')"


def _schema_check_sql(value: str, schema: DataType, depth: int) -> str:
    """Build a SQL predicate that validates a value cast to the ``_to_variant_schema`` type.

    A missing key or an invalid container makes the predicate null.
    """
    if isinstance(schema, StructType):
        return " AND ".join(
            _schema_check_sql(f"{value}.{f.name}", f.dataType, depth) for f in schema
        )
    if isinstance(schema, ArrayType):
        item = f"item{depth}"
        return f"forall({value}, {item} -> {_schema_check_sql(item, schema.elementType, depth + 1)})"
    return _LEAF_TYPE_CHECKS[schema.simpleString()].format(value)


def _faults(value: str, schema: DataType, path: str, depth: int) -> str:
    """Build SQL listing a value's nested violations, or its own if it fails the type check.

    ``path`` is also a SQL expression, since it includes array indices. ``depth`` keeps nested
    lambda variable names unique.
    """
    if isinstance(schema, StructType):
        type_check = f"try_cast({value} AS struct<>) IS NOT NULL"
        field_violations = (
            _faults(
                _variant_field_sql(value, f.name),
                f.dataType,
                f"{path} || '.{f.name}'",
                depth,
            )
            for f in schema
        )
        nested_sql = f"concat({', '.join(field_violations)})"
    elif isinstance(schema, ArrayType):
        items = f"try_cast({value} AS array<variant>)"
        item = f"item{depth}"
        index = f"i{depth}"
        type_check = f"{items} IS NOT NULL"
        element_sql = _faults(
            item, schema.elementType, f"{path} || '[' || {index} || ']'", depth + 1
        )
        nested_sql = f"flatten(transform({items}, ({item}, {index}) -> {element_sql}))"
    else:
        type_check = _LEAF_TYPE_CHECKS[schema.simpleString()].format(value)
        nested_sql = "array()"
    violation = (
        f"CASE WHEN {value} IS NULL THEN 'missing_key'"
        f" WHEN is_variant_null({value}) THEN 'null_container' ELSE 'wrong_type' END"
    )
    return f"if({type_check}, {nested_sql}, array(named_struct('path', {path}, 'fault', {violation})))"


def _undeclared_keys_sql(value: str, schema: DataType, path: str, depth: int) -> str:
    """Build SQL listing undeclared key paths, recursing into declared objects and arrays."""
    if isinstance(schema, ArrayType):
        item = f"item{depth}"
        element_sql = _undeclared_keys_sql(
            item, schema.elementType, f"{path}[]", depth + 1
        )
        return f"flatten(transform(try_cast({value} AS array<variant>), {item} -> {element_sql}))"
    prefix = f"{path}." if path else ""
    declared = ", ".join(f"'{name}'" for name in schema.names)
    keys = f"map_keys(try_cast({value} AS map<string, variant>))"
    top_level = f"transform(filter({keys}, key -> key NOT IN ({declared})), key -> '{prefix}' || key)"
    nested = [
        _undeclared_keys_sql(
            _variant_field_sql(value, f.name), f.dataType, prefix + f.name, depth
        )
        for f in schema
        if isinstance(f.dataType, (StructType, ArrayType))
    ]
    return f"concat({', '.join([top_level, *nested])})"
