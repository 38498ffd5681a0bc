"""Gold layer: metric tables computed from silver."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.concurrency import run_concurrently
from askhouse.functions.dates import utc_now
from askhouse.model import LOAD_DATE
from askhouse.operators.joins import anti_join_keys, union_all
from askhouse.operators.schemas import align_keys, conform_to_schema
from askhouse.operators.upsert import UpsertSpec
from askhouse.plans.merge import create_or_merge, create_or_replace, build_audit_columns
from askhouse.plans.profiles import FULL, Metric, Profile
from askhouse.plans.report import RowCount, log_row_count
from askhouse.storage.layer import AnyLayer, AnyTable
from askhouse.storage.scratch import materialize, scratch_scope


def upsert_gold(
    table: AnyTable,
    metric: DataFrame,
    keys: Sequence[str],
    load_time: datetime | None = None,
    *,
    audit_column: str = LOAD_DATE,
    match_substring: bool = False,
    only_changes: bool = False,
) -> int:
    """Upsert a metric into its table by key and return the metric's row count.

    Keys missing from the metric are retained. The table keeps its schema and key names: only
    shared columns are written, and user keys are matched across their aliases. A metric with
    duplicate keys is rejected. Set ``only_changes`` for a small input that is cheap to rescan,
    to avoid rewriting the rest of the table.
    """
    df = metric.drop(audit_column)
    if table.exists():
        schema = table.schema()
        df, keys = align_keys(df, schema.names, keys, match_substring=match_substring)
        df = conform_to_schema(df, schema, drop_unknown=True)
    spec = UpsertSpec(
        keys,
        on_insert=build_audit_columns(audit_column, load_time),
        probe_keys=only_changes,
    )
    return create_or_merge(table, df, spec)


def replace_gold(
    table: AnyTable,
    metric: DataFrame,
    keys: Sequence[str],
    load_time: datetime | None = None,
    *,
    audit_column: str = LOAD_DATE,
) -> int:
    """Overwrite the table with the metric, dropping stale keys, and return the row count."""
    spec = UpsertSpec(keys, on_insert=build_audit_columns(audit_column, load_time))
    return create_or_replace(table, metric, spec)


def run_gold(
    silver: AnyLayer,
    gold: AnyLayer,
    profile: Profile = FULL,
    load_time: datetime | None = None,
    *,
    replace: bool = False,
) -> list[RowCount]:
    """Compute the profile's metrics from silver and upsert or overwrite their gold tables."""
    load_time = load_time or utc_now()
    write_metric = replace_gold if replace else upsert_gold
    write_metric = partial(
        write_metric, load_time=load_time, audit_column=profile.gold_audit_column
    )
    inputs = _read_metric_inputs(silver, profile)
    gold.create()

    def load_metric(metric: Metric) -> RowCount:
        num_rows = write_metric(
            gold.table(metric.table), metric.compute(inputs), metric.keys
        )
        return log_row_count(metric.table, "result", num_rows)

    def count_input_rows(name: str) -> RowCount:
        return log_row_count(name, "filtered", inputs[name].count())

    load_tasks = [partial(load_metric, metric) for metric in profile.metrics]
    count_tasks = [
        partial(count_input_rows, name) for name in inputs if profile.count_inputs
    ]
    return run_concurrently(gold.spark, load_tasks + count_tasks)


def find_stale_rows(
    silver: AnyLayer, gold: AnyLayer, profile: Profile = FULL
) -> dict[str, DataFrame]:
    """Return, for each gold table, the rows whose keys its metric no longer produces.

    Upserts never delete, so these rows keep their old values until the table is overwritten.
    """
    inputs = _read_metric_inputs(silver, profile)
    return {
        metric.table: anti_join_keys(
            gold.table(metric.table).read(), metric.compute(inputs).select(*metric.keys)
        )
        for metric in profile.metrics
    }


def reconcile_gold(
    silver: AnyLayer,
    gold: AnyLayer,
    profile: Profile = FULL,
    load_time: datetime | None = None,
) -> None:
    """Reconcile the gold tables with their recomputed metrics, writing only changed rows.

    Unlike an upsert, this deletes stale keys. Unlike an overwrite, it preserves audit timestamps.
    """
    inputs = _read_metric_inputs(silver, profile)
    upsert_changes = partial(
        upsert_gold, audit_column=profile.gold_audit_column, only_changes=True
    )

    def reconcile_metric(metric: Metric) -> None:
        table = gold.table(metric.table)
        with scratch_scope():
            expected_df = materialize(metric.compute(inputs))
            expected_df, keys = align_keys(
                expected_df, table.schema().names, metric.keys
            )
            expected_df = conform_to_schema(
                expected_df, table.schema(), drop_unknown=True
            )
            current_df = table.read().select(*expected_df.columns)
            stale_keys = materialize(
                anti_join_keys(current_df.select(*keys), expected_df.select(*keys))
            )
            upsert_changes(
                table, materialize(expected_df.subtract(current_df)), keys, load_time
            )
            table.remove(stale_keys)

    run_concurrently(
        gold.spark, (partial(reconcile_metric, metric) for metric in profile.metrics)
    )


def union_metrics(
    tables: Mapping[str, DataFrame], profile: Profile, *passthrough_cols: str
) -> DataFrame:
    """Union all gold tables into one schema: numeric ``id``, string ``label``, ``n1``, ``n2``...

    The ``n`` columns hold the counts. ``passthrough_cols`` are appended unchanged.
    """
    metric_dfs = []
    for metric in profile.metrics:
        df = tables[metric.table]
        dtypes = dict(df.dtypes)
        key_cols = {"id": F.lit(None), "label": F.lit(None)}
        key_cols |= {
            "label" if dtypes[key] == "string" else "id": F.col(key)
            for key in metric.keys
        }
        count_cols = [
            name
            for name in dtypes
            if dtypes[name] == "bigint" and name not in metric.keys
        ]
        metric_dfs.append(
            df.select(
                F.lit(metric.table).alias("gold_table"),
                key_cols["id"].cast("long").alias("id"),
                key_cols["label"].cast("string").alias("label"),
                *(
                    F.col(name).alias(f"n{index}")
                    for index, name in enumerate(count_cols, 1)
                ),
                *passthrough_cols,
            )
        )
    combined_df = union_all(metric_dfs)
    return combined_df.select(
        *combined_df.drop(*passthrough_cols).columns, *passthrough_cols
    )


def _read_metric_inputs(silver: AnyLayer, profile: Profile) -> dict[str, DataFrame]:
    table_names = profile.gold_inputs()
    return {
        name: profile.counted_rows(name, silver.table(name).read())
        for name in table_names
    }
