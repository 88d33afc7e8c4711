"""Partial updates to a pool's ``launched`` flag or sample size that leave its other settings unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_value
from tallyhouse.operators.joins import join_null_safe, union_all
from tallyhouse.operators.ordered import forward_fill, scan
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.plans.settings.versions import PATCHED_LOG, append_versions
from tallyhouse.schemas import REQUESTS, SETTINGS_LOG, Table
from tallyhouse.sources.changes import filter_new_rows
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Transaction, create_scratch_warehouse

PATCH_RESULTS = Table(
    "audit",
    "patch_results",
    {
        "request_id": "bigint",
        "status": "string",
        "base_id": "bigint",
        "launched": "boolean",
        "gen_records": "smallint",
        "extra_columns_length_limit": "smallint",
    },
    key=["request_id"],
)

REJECTED_PATCHES = Table(
    "quarantine",
    "patches",
    {
        "request_id": "bigint",
        "dt": "timestamp_ntz",
        "day_gen_store": "string",
        "reason": "string",
        "sent": "struct<launched:string,gen_records:string>",
    },
    key=["request_id"],
)

_INHERITED_FIELDS = [
    "source_schema",
    "gen_store_schema",
    "external_day_gen_store",
    "source_tables",
    "extra_columns_length_limit",
]


def parse_patches(requests: DataFrame) -> DataFrame:
    """Parse patch requests into typed values (null if omitted), keeping the raw strings in ``sent``.

    Any invalid field invalidates the whole patch: ``problem`` is set and both values are nulled.
    """
    parsed = requests.filter("route = 'patch'").select(
        "request_id",
        F.col("received_at").alias("dt"),
        "day_gen_store",
        F.struct("launched", "gen_records").alias("sent"),
        F.expr(
            "CASE launched WHEN 'True' THEN true WHEN 'False' THEN false END AS launched"
        ),
        parse_value(F.col("gen_records"), "smallint").alias("gen_records"),
    )
    validation_error = F.expr("""CASE
             WHEN sent.launched IS NULL AND sent.gen_records IS NULL THEN 'nothing_to_change'
             WHEN sent.launched IS NOT NULL AND launched IS NULL THEN 'bad_launched'
             WHEN sent.gen_records IS NOT NULL AND gen_records IS NULL THEN 'bad_gen_records'
           END""")
    return parsed.withColumn("problem", validation_error).withColumns(
        {
            name: F.expr(f"IF(problem IS NULL, {name}, NULL)")
            for name in ("launched", "gen_records")
        }
    )


def build_patched_versions(log: DataFrame, patches: DataFrame) -> DataFrame:
    """Return one row per parsed patch with its ``status`` and, if ``applied``, the resulting version.

    Stored versions and patches are merged into one timeline per pool, and each field is
    forward-filled along it. A patch with no preceding stored version gets the status ``no_base``.
    """
    # Wrap the sample size in a struct so that a stored null is forward-filled too.
    stored_versions = log.select(
        "day_gen_store",
        "dt",
        "id",
        F.struct(F.col("id").alias("base_id"), *_INHERITED_FIELDS).alias("base"),
        "launched",
        F.struct("gen_records").alias("draw_size"),
    )
    patch_events = patches.withColumns(
        {
            "draw_size": F.expr("IF(gen_records IS NULL, NULL, struct(gen_records))"),
            "patch": F.struct("request_id", "launched", "gen_records"),
        }
    )
    # Stored versions have a null request id, so they sort before patches with the same timestamp.
    timeline = scan(
        union_all([stored_versions, patch_events]),
        ["day_gen_store"],
        ["dt", "request_id", "id"],
        base=forward_fill("base"),
        launched=forward_fill("launched"),
        draw_size=forward_fill("draw_size"),
    )
    status_sql = """CASE WHEN problem IS NOT NULL THEN 'invalid'
                     WHEN base IS NULL THEN 'no_base'
                     ELSE 'applied' END"""
    version_sql = (
        "IF(status = 'applied', struct(base.*, launched, draw_size.gen_records), NULL)"
    )
    return (
        timeline.filter("request_id IS NOT NULL")
        .withColumn("status", F.expr(status_sql))
        .withColumns(
            {"version": F.expr(version_sql), "reason": F.coalesce("problem", "status")}
        )
        .select(
            "request_id",
            "dt",
            "day_gen_store",
            "sent",
            "patch",
            "status",
            "reason",
            "version.*",
        )
    )


def apply_patches(tx: Transaction, requests: DataFrame) -> None:
    """Append a complete settings version for every valid patch that has not been processed yet.

    A late-arriving patch changes the values that later patches inherit. Corrected versions of those
    patches are appended, so the settings in effect at any time do not depend on arrival order.
    """
    patches = filter_new_rows(tx, stage(parse_patches(requests)), PATCH_RESULTS)
    log = tx.read(PATCHED_LOG)
    existing = _get_latest_patch_versions(log) if tx.is_written(PATCH_RESULTS) else None
    if existing:
        affected_versions = existing.join(patches, "day_gen_store", "left_semi")
        # Materialize first: the timeline is sampled before it is sorted, which would recompute these joins.
        patches = stage(
            union_all(
                [patches, affected_versions.select("dt", "day_gen_store", "patch.*")]
            )
        )
    all_results = stage(build_patched_versions(log.filter("patch IS NULL"), patches))

    new_results = all_results.filter("sent IS NOT NULL")
    tx.append(PATCH_RESULTS, new_results)
    tx.append(REJECTED_PATCHES, new_results.filter("status != 'applied'"))
    versions = all_results.filter("status = 'applied'")
    append_versions(
        tx,
        _filter_new_or_changed_versions(versions, existing) if existing else versions,
        tiebreak="request_id",
    )


def _get_latest_patch_versions(log: DataFrame) -> DataFrame:
    """Return the latest logged version for each applied patch."""
    patched = log.filter("patch IS NOT NULL").withColumn(
        "request_id", F.col("patch.request_id")
    )
    return stage(latest_per_key(patched, ["request_id"], ["id"]).drop("id"))


def _filter_new_or_changed_versions(
    versions: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return new or changed versions, plus existing versions that share a timestamp with them.

    Ids break timestamp ties, so the tied versions need new ids as well.
    """
    changed = join_null_safe(
        versions.select(*existing.columns), existing, existing.columns, "left_anti"
    )
    tied = existing.join(changed, "dt", "left_semi").join(
        changed.select("request_id"), "request_id", "left_anti"
    )
    return stage(union_all([changed, tied]))


def apply_settings_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all settings patches to the log and return the result of each."""
    warehouse = create_scratch_warehouse(spark, data_dir, SETTINGS_LOG)
    with warehouse.transaction() as tx:
        apply_patches(tx, read_table(spark, data_dir, REQUESTS))
    return warehouse.read(PATCH_RESULTS)


def validate_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patch's parsed values or validation error, without reading the settings log."""
    return parse_patches(read_table(spark, data_dir, REQUESTS)).drop("sent")
