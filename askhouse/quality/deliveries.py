"""Data quality reports on raw export rows, before deduplication."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DatetimeType,
    NumericType,
    StringType,
    StructField,
)

from askhouse.functions.dates import day_of
from askhouse.functions.names import column
from askhouse.operators.aggregates import count_by, sum_or_zero
from askhouse.operators.joins import union_all

_DIGEST_LENGTH = 64
_STANDARD_ERRORS = 4


def profile_columns(df: DataFrame, group_by: str) -> DataFrame:
    """Compute row, null and distinct counts per group and column.

    String columns also get an empty-string count and a maximum length.

    All columns are unpivoted in a single scan. Values longer than a SHA-256 digest are compared
    by their digest, so long strings are read in full but never shuffled.
    """
    fields = [field for field in df.schema if field.name != group_by]
    fingerprints = F.array(*map(_value_fingerprint, fields))
    lengths = F.array(
        *(F.length(column(f.name)) if _is_text(f) else F.lit(None) for f in fields)
    )
    cells = df.select(
        group_by, lengths.cast("array<int>").alias("lengths"), fingerprints.alias("all")
    )
    cells = cells.select(
        group_by, "lengths", F.posexplode("all").alias("index", "value")
    )
    length = F.col("lengths")[F.col("index")].alias("length")
    value_counts = count_by(cells, [group_by, "index", "value", length], "copies")

    column_name = F.lit([field.name for field in fields])[F.col("index")]
    is_text = F.lit([_is_text(field) for field in fields])[F.col("index")]
    frequency = F.col("copies")
    profile_df = value_counts.groupBy(group_by, "index").agg(
        column_name.alias("column_name"),
        F.sum(frequency).alias("num_rows"),
        sum_or_zero(F.when(F.isnull("value"), frequency)).alias("num_nulls"),
        F.count("value").alias("num_distinct"),
        F.when(is_text, sum_or_zero(F.when(F.col("length") == 0, frequency))).alias(
            "num_empty"
        ),
        F.max("length").alias("max_length"),
    )
    return profile_df.drop("index")


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _value_fingerprint(field: StructField) -> Column:
    """Return a short string that uniquely identifies each value, hashing long values."""
    value = column(field.name)
    text = (
        value.cast("string")
        if isinstance(field.dataType, AtomicType)
        else F.to_json(value)
    )
    if isinstance(field.dataType, NumericType | DatetimeType):
        return text
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def late_arrivals(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count late-arriving, re-exported, moved and misfiled records per table and file year.

    A record is late if it was first exported more than one calendar day after its creation.
    """
    return union_all(
        _arrival_stats(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in exports.items()
    )


def _arrival_stats(raw_df: DataFrame) -> DataFrame:
    records = raw_df.groupBy("id").agg(
        F.max_by("file_year", "exported_at").alias("file_year"),
        F.max_by(day_of("creation_date"), "exported_at").alias("created"),
        day_of(F.min("exported_at")).alias("arrived"),
        (F.min("exported_at") < F.max("exported_at")).alias("reexported"),
        (F.min("file_year") < F.max("file_year")).alias("moved"),
    )
    delay_days = F.datediff("arrived", "created")
    return records.groupBy("file_year").agg(
        F.count("*").alias("num_records"),
        F.count_if(delay_days > 1).alias("num_late"),
        F.max(delay_days).alias("max_delay_days"),
        F.count_if("reexported").alias("num_reexported"),
        F.count_if("moved").alias("num_moved"),
        F.count_if(F.year("created") != F.col("file_year")).alias("num_misfiled"),
    )


def detect_volume_anomalies(
    exports: Mapping[str, DataFrame], lookback_days: int = 28, max_ratio: float = 3.0
) -> DataFrame:
    """Return anomalous nightly exports per table, labeled ``missing``, ``thin`` or ``surge``.

    Each day's row count is compared with the median of the preceding ``lookback_days``. It is
    anomalous if it differs by more than a factor of ``max_ratio`` and by more than Poisson noise.
    """
    export_days = union_all(
        df.select(F.lit(name).alias("table_name"), day_of("exported_at").alias("day"))
        for name, df in exports.items()
    )
    counts = count_by(export_days, ["table_name", "day"], "delivered")
    # Each table now has one row per day, so the window partitions are small.
    next_day = F.lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    date_ranges = counts.withColumn("until", F.coalesce(F.date_sub(next_day, 1), "day"))
    daily_df = date_ranges.withColumn(
        "export_day", F.explode(F.sequence("day", "until"))
    )
    row_count = F.when(
        F.col("export_day") == F.col("day"), F.col("delivered")
    ).otherwise(0)

    window = (
        Window.partitionBy("table_name")
        .orderBy("export_day")
        .rowsBetween(-lookback_days, -1)
    )
    daily_df = daily_df.select("table_name", "export_day", row_count.alias("num_rows"))
    daily_df = daily_df.withColumn(
        "usual_rows", F.percentile("num_rows", 0.5).over(window)
    )
    actual = F.col("num_rows")
    baseline = F.col("usual_rows")
    anomaly = (
        F.when(actual == 0, "missing")
        .when(actual * max_ratio < baseline, "thin")
        .when(actual > baseline * max_ratio, "surge")
    )
    is_significant = F.abs(actual - baseline) > _STANDARD_ERRORS * F.sqrt(baseline + 1)
    return daily_df.withColumn("finding", anomaly).filter(
        is_significant & anomaly.isNotNull()
    )
