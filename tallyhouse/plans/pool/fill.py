"""Fill a pool with the Cartesian product of all primary keys and a sample of each extra key.

No join is needed. The sampled keys are embedded in the plan as literals (the SMALLINT setting
caps them at 32,767 per column), and each candidate's id determines its key combination.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.randomness import DEFAULT_SEED, Seed, random_in_range, uniform
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import assign_ids
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.sampling import sample_n
from tallyhouse.plans.pool.layout import ensure_table, explode_spec_entries
from tallyhouse.plans.pool.spec import (
    DATA_TYPES,
    DEFAULT_SPEC_JSON,
    PoolColumn,
    SpecError,
    parse_spec,
    build_pool_table,
)
from tallyhouse.plans.pool.store import count_candidates
from tallyhouse.plans.settings.versions import (
    VERSION_ORDER,
    Settings,
    get_active_settings,
)
from tallyhouse.schemas import (
    EMPLOYEES,
    POOL_SPECS,
    RETAIL_TABLES,
    SETTINGS_LOG,
    SHOPS,
    STOCK_COUNTS,
    VISIT_POOL,
    VISITS,
    Table,
)
from tallyhouse.sources.sequences import reserve_ids
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Snapshot, Transaction, create_scratch_warehouse

logger = logging.getLogger(__name__)

DEFAULT_DAY = date(2024, 7, 1)
DEFAULT_SOURCES = (EMPLOYEES, STOCK_COUNTS, SHOPS, VISITS)

# Each primary key's candidates are generated in chunks, which are distributed evenly across tasks.
CHUNK_ROWS = 10_000
ROWS_PER_TASK = 5_000_000

# Overrides that point any settings version at the visit pool, regardless of its own pool and spec.
VISIT_POOL_SETTINGS = {
    "pool_namespace": VISIT_POOL.namespace,
    "pool_name": VISIT_POOL.name,
    "source_namespace": VISITS.namespace,
    "spec_json": DEFAULT_SPEC_JSON,
}

# Source DataFrames keyed by table name.
Sources = Mapping[str, DataFrame]

_SOURCE_TABLES_BY_NAME = {table.name: table for table in RETAIL_TABLES}
_NUMERIC_TYPES = ("int", "bigint", "float", "double")


@dataclass(frozen=True)
class Candidates:
    """The rows generated by one fill, with ``id`` ranging from 1 to ``count``.

    ``places`` maps each extra key to a function that converts an id to an index into that key's sample.
    ``shares`` has one row per primary key source row, with its generated row count in ``_rows``.
    """

    rows: DataFrame
    count: int
    places: Mapping[str, Callable[[Column], Column]]
    shares: DataFrame


@dataclass(frozen=True)
class FillResult:
    """The result of ``fill_pool``. ``places`` gives each added row's 0-based index into each extra key's sorted sample."""

    pool: Table
    was_due: bool
    rows_added: int = 0
    places: Mapping[str, Column] = field(default_factory=dict)
    shares: DataFrame | None = None


def build_candidates(
    sources: Sources,
    spec: list[PoolColumn],
    keys_per_column: int,
    day: date,
    seed: Seed,
) -> Candidates | None:
    """Generate the candidates for ``day``, or return None if a key column has no rows or a range column no values."""
    primary_column, extra_columns, range_columns = _split_columns_by_function(spec)
    keys = _get_primary_keys(sources, primary_column)
    seed = f"{seed}/{day}"
    stats = _collect_source_stats(
        sources, keys, extra_columns, range_columns, keys_per_column, seed
    )
    rows_per_key = math.prod(stats[column.name].size for column in extra_columns)
    count = stats.key_count * rows_per_key
    if count == 0 or any(stats[column.name].low is None for column in range_columns):
        return None

    column_exprs = {
        "id": F.expr(f"(id - 1) * {rows_per_key} + combination + 1"),
        "pool_date": F.lit(day),
    }
    stride, index_fns = rows_per_key, {}
    for column in extra_columns:
        sample = stats[column.name]
        stride //= sample.size
        index_fns[column.name] = partial(_sample_index, stride=stride, size=sample.size)
        # Pass the keys as a single JSON literal; ``lit`` on a list would build one expression per key.
        key_array = F.from_json(F.lit(sample.json), f"array<{column.data_type}>")
        column_exprs[column.name] = F.get(
            key_array, index_fns[column.name](column_exprs["id"])
        )
    for column in range_columns:
        random_value = uniform(
            f"{seed}/{column.name}", primary_column.name, "combination"
        )
        column_exprs[column.name] = random_in_range(
            stats[column.name].low, stats[column.name].high, random_value
        )

    indexed_keys = assign_ids(
        keys, [primary_column.name], after=0, count=stats.key_count
    )
    row_counts = keys.withColumn("_rows", F.lit(rows_per_key))
    return Candidates(
        _expand_combinations(indexed_keys, rows_per_key, count).withColumns(
            column_exprs
        ),
        count,
        index_fns,
        row_counts,
    )


def _sample_index(candidate_id: Column, stride: int, size: int) -> Column:
    return (F.call_function("div", candidate_id - 1, F.lit(stride)) % size).cast("int")


def _read_sources(
    snapshot: Snapshot, namespace: str, spec: list[PoolColumn]
) -> Sources:
    """Read the source tables referenced by a fillable spec from ``namespace``."""
    primary_column, extra_columns, range_columns = _split_columns_by_function(spec)
    tables = [
        replace(_SOURCE_TABLES_BY_NAME[c.source_table], namespace=namespace)
        for c in (primary_column, *extra_columns, *range_columns)
    ]
    if missing_tables := [
        table.full_name
        for table in tables
        if snapshot.declared(table.full_name) is None
    ]:
        raise SpecError(f"there is no table {missing_tables[0]}")
    return {table.name: snapshot.read(table) for table in tables}


def _split_columns_by_function(
    spec: list[PoolColumn],
) -> tuple[PoolColumn, list[PoolColumn], list[PoolColumn]]:
    """Validate that a spec is fillable and return its primary key, extra key and random range columns."""
    primary_columns = []
    extra_columns = []
    range_columns = []
    for column in spec:
        source = _SOURCE_TABLES_BY_NAME.get(column.source_table)
        if source is None or column.source_column not in source.columns:
            raise SpecError(
                f"there is no column {column.source_table}.{column.source_column}"
            )
        if column.function == "random_range":
            if not {source.columns[column.source_column], column.data_type} <= set(
                _NUMERIC_TYPES
            ):
                raise SpecError(f"the random range {column.name} must be numeric")
            range_columns.append(column)
        elif column.function == "all" and column.role in ("primary", "extra"):
            (primary_columns if column.role == "primary" else extra_columns).append(
                column
            )
        else:
            raise SpecError(f"{column.name} is neither a key nor a random range")
    if len(primary_columns) != 1:
        raise SpecError("a spec needs exactly one primary key")
    return primary_columns[0], extra_columns, range_columns


def _select_source_column(sources: Sources, column: PoolColumn) -> DataFrame:
    """Return the source table with the pool column added, cast to its declared type."""
    df = sources[column.source_table]
    return df.withColumn(
        column.name, F.col(column.source_column).cast(column.data_type)
    )


def _get_primary_keys(sources: Sources, primary_column: PoolColumn) -> DataFrame:
    keys = _select_source_column(sources, primary_column).select(primary_column.name)
    is_unique = _SOURCE_TABLES_BY_NAME[primary_column.source_table].key == [
        primary_column.source_column
    ]
    return keys if is_unique else keys.distinct()


def _collect_source_stats(
    sources: Sources,
    keys: DataFrame,
    extra_columns: list[PoolColumn],
    range_columns: list[PoolColumn],
    keys_per_column: int,
    seed: Seed,
) -> Row:
    """Collect the primary key count, each extra key's sample and each range's bounds in a single query."""

    def build_sample_subquery(column: PoolColumn) -> Column:
        source_key = _SOURCE_TABLES_BY_NAME[column.source_table].key
        df = _select_source_column(sources, column).select(*source_key, column.name)
        sample = sample_n(df, source_key, keys_per_column, f"{seed}/{column.name}")
        # Wrap the keys in structs to preserve nulls, which ``collect_list`` would otherwise drop.
        values = F.sort_array(F.collect_list(F.struct(column.name)))[column.name]
        stats = F.struct(F.to_json(values).alias("json"), F.count("*").alias("size"))
        return sample.agg(stats).scalar().alias(column.name)

    def build_bounds_subquery(column: PoolColumn) -> Column:
        value = F.col(column.source_column).cast("double")
        stats = F.struct(F.min(value).alias("low"), F.max(value).alias("high"))
        return (
            _select_source_column(sources, column)
            .agg(stats)
            .scalar()
            .alias(column.name)
        )

    key_count = keys.agg(F.count("*")).scalar().alias("key_count")
    single_row_df = keys.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        key_count,
        *map(build_sample_subquery, extra_columns),
        *map(build_bounds_subquery, range_columns),
    ).first()


def _expand_combinations(keys: DataFrame, rows_per_key: int, count: int) -> DataFrame:
    """Explode each key into ``rows_per_key`` rows, numbered from 0 in ``combination``."""
    parallelism = keys.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(count / ROWS_PER_TASK),
        min(parallelism, math.ceil(count / CHUNK_ROWS)),
    )
    chunk_start_sql = f"explode(sequence(0L, {rows_per_key - 1}, {CHUNK_ROWS}))"
    combination_sql = (
        f"explode(sequence(start, least(start + {CHUNK_ROWS}, {rows_per_key}) - 1))"
    )
    return (
        keys.withColumn("start", F.expr(chunk_start_sql))
        .repartition(num_partitions, "id", "start")
        .withColumn("combination", F.expr(combination_sql))
    )


def filter_fillable_versions(settings_log: DataFrame) -> DataFrame:
    """Return the versions whose spec has exactly one primary key and only known columns, types and functions."""
    source_types = {
        f"{t.name}.{name}": dtype
        for t in RETAIL_TABLES
        for name, dtype in t.columns.items()
    }

    def is_numeric(column: Column, types_by_name: dict[str, str]) -> Column:
        return column.isin(
            [name for name, dtype in types_by_name.items() if dtype in _NUMERIC_TYPES]
        )

    qualified_name = F.concat_ws(".", "source_table", "source_column")
    data_type = F.col("data_type")
    is_key = F.expr("fill_function = 'all' AND key_role IN ('primary', 'extra')")
    is_range = F.expr("fill_function = 'random_range'")
    is_valid = (
        is_key
        & qualified_name.isin(list(source_types))
        & data_type.isin(list(DATA_TYPES))
    ) | (
        is_range
        & is_numeric(qualified_name, source_types)
        & is_numeric(data_type, DATA_TYPES)
    )
    is_primary = F.expr("fill_function = 'all' AND key_role = 'primary'")
    is_fillable = (F.count_if(is_valid) == F.count("*")) & (F.count_if(is_primary) == 1)
    validation_df = (
        explode_spec_entries(settings_log)
        .groupBy("id")
        .agg(is_fillable.alias("is_fillable"))
    )
    return settings_log.join(validation_df.filter("is_fillable"), "id", "left_semi")


def fill_pool(
    tx: Transaction, settings: Settings, day: date, seed: Seed = DEFAULT_SEED
) -> FillResult:
    """Create the pool if needed and append candidates for ``day``, unless some remain for that day.

    Raises ``SpecError`` before modifying the pool if the spec is not fillable.
    """
    spec = parse_spec(settings.spec_json)
    sources = _read_sources(tx, settings.source_namespace, spec)
    target_table = build_pool_table(settings.pool_namespace, settings.pool_name, spec)
    ensure_table(tx, target_table)
    pool = tx.declared(target_table.full_name)
    if count_candidates(tx, pool, day):
        return FillResult(pool, was_due=False)
    candidates = build_candidates(sources, spec, settings.keys_per_column, day, seed)
    if candidates is None:
        logger.warning(
            "pool %s: no candidates for %s, as a column has nothing to draw on",
            pool.name,
            day,
        )
        return FillResult(pool, was_due=True)
    id_offset = reserve_ids(tx, pool, candidates.count)
    tx.append(
        pool, candidates.rows.withColumn("id", F.col("id") + id_offset), rebalance=False
    )
    logger.info("pool %s: %d candidates for %s", pool.name, candidates.count, day)
    sample_indexes = {
        name: index_fn(F.col("id") - id_offset)
        for name, index_fn in candidates.places.items()
    }
    return FillResult(pool, True, candidates.count, sample_indexes, candidates.shares)


def fill_candidate_pool(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Fill the visit pool for ``day``; return the stored rows with 1-based product and shop sample indexes."""
    settings = (
        get_active_settings(read_table(spark, data_dir, SETTINGS_LOG)) or Settings()
    )
    warehouse = create_scratch_warehouse(spark, data_dir, *DEFAULT_SOURCES)
    with warehouse.transaction() as tx:
        sample_indexes = fill_pool(
            tx, replace(settings, **VISIT_POOL_SETTINGS), day, seed
        ).places
    return warehouse.read(VISIT_POOL).select(
        "employers_id",
        (sample_indexes.get("product_id", F.lit(0)) + 1).alias("product_no"),
        (sample_indexes.get("shops_id", F.lit(0)) + 1).alias("shop_no"),
        *[name for name in VISIT_POOL.columns if name != "employers_id"],
    )


def fill_pool_from_any_spec(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Fill the pool of the latest version with a fillable spec; return it with that ``settings_id``.

    Logs a warning if the active version is skipped. The tables in ``data_dir`` are used as the sources,
    whichever source namespace the version specifies.
    """
    settings_log = read_table(spark, data_dir, SETTINGS_LOG)
    active = get_active_settings(settings_log)
    selected = get_active_settings(filter_fillable_versions(settings_log))
    pool = VISIT_POOL
    selected_id = selected.version_id if selected else None
    if active and active.version_id != selected_id:
        logger.warning(
            "the spec of version %d cannot be filled; version used: %s",
            active.version_id,
            selected_id,
        )
    sources = (
        [replace(table, namespace=selected.source_namespace) for table in RETAIL_TABLES]
        if selected
        else []
    )
    warehouse = create_scratch_warehouse(spark, data_dir, *sources)
    if selected:
        with warehouse.transaction() as tx:
            pool = fill_pool(tx, selected, day, seed).pool
    return warehouse.read(pool).withColumn(
        "settings_id", F.lit(selected_id).cast("bigint")
    )


def fill_all_pools(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Fill every pool in every namespace from its latest spec; report the rows added or the spec error.

    Each pool is a separate table and job, so one settings row per pool is collected to the driver.
    """
    specs_df = read_table(spark, data_dir, POOL_SPECS)
    warehouse = create_scratch_warehouse(spark, data_dir, *RETAIL_TABLES)
    report = []
    with warehouse.transaction() as tx:
        for version in latest_per_key(
            specs_df, ["gen_store_schema", "day_gen_store"], VERSION_ORDER
        ).collect():
            try:
                outcome = (
                    fill_pool(tx, Settings.of(version), day, seed).rows_added,
                    None,
                )
            except SpecError as error:
                outcome = (0, str(error))
            report.append(
                (version.gen_store_schema, version.day_gen_store, version.id, *outcome)
            )
    schema = "namespace string, pool_name string, settings_id bigint, rows_added bigint, refusal string"
    return spark.createDataFrame(report, schema)


def count_for_day(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Count the remaining candidates and distinct employees per date; 0 for ``day`` means a fill is due."""
    requested_day_df = spark.range(1).select(F.lit(day).alias("pool_date"))
    return (
        union_all([read_table(spark, data_dir, VISIT_POOL), requested_day_df])
        .groupBy("pool_date")
        .agg(
            F.count("id").alias("candidates"),
            F.count_distinct("employers_id").alias("employees"),
        )
    )
