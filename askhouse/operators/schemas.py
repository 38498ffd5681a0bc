"""Align source DataFrames with the schema and key names of a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NullType,
    StructType,
)

from askhouse.functions.names import column

# Column names used for the user id, in order of preference.
USER_KEY_ALIASES = ("id", "owner_user_id", "user_id", "owner_id")

# Maps each type to the types it can be widened to without data loss.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "float", "double", "string"),
    "smallint": ("int", "bigint", "float", "double", "string"),
    "int": ("bigint", "double", "string"),
    "bigint": ("string",),
    "float": ("double",),
    "date": ("timestamp_ntz", "timestamp"),
    "string": ("binary",),
    "binary": ("string",),
}
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")


class SchemaError(ValueError):
    """Raised when the source schema is incompatible with the target table."""


def conform_to_schema(
    source: DataFrame, schema: StructType, *, drop_unknown: bool = False
) -> DataFrame:
    """Rename and cast source columns to the target schema, matching names case-insensitively.

    The source may omit columns. Extra columns raise ``SchemaError`` unless ``drop_unknown`` is
    set. A cast that could lose data always raises.
    """
    target_fields = {field.name.lower(): field for field in schema}
    unknown_cols = [
        name for name in source.columns if name.lower() not in target_fields
    ]
    if unknown_cols and not drop_unknown:
        raise SchemaError(
            f"Unknown columns {unknown_cols}; the table has {schema.names}"
        )
    matched_fields = {
        name: target_fields[name.lower()]
        for name in source.columns
        if name not in unknown_cols
    }
    if not matched_fields:
        raise SchemaError(
            f"No shared column. {_describe_columns(source.columns, schema.names)}"
        )
    if len({field.name for field in matched_fields.values()}) < len(matched_fields):
        raise SchemaError(f"Some of the columns {source.columns} differ only in case")
    is_utc = source.sparkSession.conf.get("spark.sql.session.timeZone") in _UTC_NAMES
    for name, field in matched_fields.items():
        if not _is_lossless_cast(
            field.dataType, source_type := source.schema[name].dataType, is_utc
        ):
            raise SchemaError(
                f"Column {name} is {source_type.simpleString()}, "
                f"and would lose values as the stored {field.dataType.simpleString()}"
            )
    return source.select(
        *(
            column(name).cast(field.dataType).alias(field.name)
            for name, field in matched_fields.items()
        )
    )


def align_keys(
    source: DataFrame,
    target_columns: Sequence[str],
    keys: Sequence[str],
    *,
    match_substring: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Rename source key columns to match the target; return the DataFrame and target key names.

    A user id key may use a different alias on either side. With ``match_substring``, an
    unresolved key falls back to the first shared column whose name contains it. This is off by
    default because it allows ``id`` to match ``post_id``.
    """
    source_names = {name.lower(): name for name in source.columns}
    target_names = {name.lower(): name for name in target_columns}
    normalized_keys = [key.lower() for key in keys]
    renames = {}
    for key in normalized_keys:
        source_candidates = [
            name for name in source_names if name == key or name not in normalized_keys
        ]
        target_candidates = [
            name for name in target_names if name == key or name not in normalized_keys
        ]
        pair = _resolve_key_columns(
            key, source_candidates, target_candidates, match_substring
        )
        if pair is None:
            no_shared_columns = not renames and source_names.keys().isdisjoint(
                target_names
            )
            error_prefix = (
                "No shared column holds" if no_shared_columns else "Cannot resolve"
            )
            raise SchemaError(
                f"{error_prefix} the key '{key}'. {_describe_columns(source.columns, target_columns)}"
            )
        renames[source_names.pop(pair[0])] = target_names.pop(pair[1])
    return source.withColumnsRenamed(renames), list(renames.values())


def _is_lossless_cast(
    target_type: DataType, source_type: DataType, is_utc: bool
) -> bool:
    """Return whether a cast is lossless. Timestamp/timestamp_ntz casts require a UTC session."""
    type_names = target_type.simpleString(), source_type.simpleString()
    match target_type, source_type:
        case _, NullType():
            return True
        case ArrayType(), ArrayType():
            return _is_lossless_cast(
                target_type.elementType, source_type.elementType, is_utc
            )
        case MapType(), MapType():
            type_pairs = (target_type.keyType, source_type.keyType), (
                target_type.valueType,
                source_type.valueType,
            )
            return all(_is_lossless_cast(*pair, is_utc) for pair in type_pairs)
        case StructType(), StructType():
            return len(target_type) == len(source_type) and all(
                target.name.lower() == source.name.lower()
                and _is_lossless_cast(target.dataType, source.dataType, is_utc)
                for target, source in zip(target_type, source_type)
            )
        case DecimalType(), DecimalType():
            return (
                0
                <= target_type.scale - source_type.scale
                <= target_type.precision - source_type.precision
            )
        case DecimalType(), _ if type_names[1] in _INTEGER_DIGITS:
            return (
                target_type.precision - target_type.scale
                >= _INTEGER_DIGITS[type_names[1]]
            )
    if set(type_names) == {"timestamp", "timestamp_ntz"}:
        return is_utc
    return type_names[0] in (type_names[1], *_WIDER_TYPES.get(type_names[1], ()))


def _resolve_key_columns(
    key: str,
    source_columns: Sequence[str],
    target_columns: Sequence[str],
    match_substring: bool,
) -> tuple[str, str] | None:
    """Return the (source, target) column names for ``key``, or None if it cannot be resolved."""
    shared = [name for name in source_columns if name in target_columns]
    candidates = [(key, key)] if key in shared else []
    if key in USER_KEY_ALIASES:
        aliases = (key, *USER_KEY_ALIASES)
        # A column present on both sides has the same meaning in each, so it is never renamed.
        source_only = [
            name for name in aliases if name in source_columns and name not in shared
        ]
        target_only = [
            name for name in aliases if name in target_columns and name not in shared
        ]
        candidates += zip(source_only, target_only)
        if key not in source_columns and key not in target_columns:
            candidates += [(name, name) for name in aliases if name in shared]
    if match_substring:
        candidates += [(name, name) for name in shared if key in name]
    return next(iter(candidates), None)


def _describe_columns(
    source_columns: Sequence[str], target_columns: Sequence[str]
) -> str:
    return f"The source has {list(source_columns)} and the table has {list(target_columns)}"
