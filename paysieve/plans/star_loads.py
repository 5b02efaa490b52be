"""Jobs that build, publish and validate the star schema."""

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.errors import require
from paysieve.functions.text import record_hash
from paysieve.operators import star
from paysieve.operators.cleaning import (
    has_invalid_timestamp,
    with_event_time,
    with_lineage,
)
from paysieve.operators.ordered import dense_keys
from paysieve.operators.star import DIMENSIONS, Dimension, Star
from paysieve.operators.star_updates import StarUpdate
from paysieve.plans.incremental import merge_deliveries, get_merged_rows
from paysieve.plans.ingestion import load_delivered_lines
from paysieve.plans.shared import CLEAN_TABLE, load_warehouse_rows
from paysieve.runtime import run_concurrently, scratch_scope, create_small_dataframe
from paysieve.sources.inputs import DELIVERIES, LANDING_LINES, STAGED
from paysieve.sources.tables import PendingCommit, KeyedTable, Table
from paysieve.sources.warehouse import Warehouse

FACT_TABLE = "marts.fact_transactions"
VIEW_NAME = "fraud_analytics"
LOAD_REPORT = "star_load"
LOAD_METRICS = (
    "source_rows",
    "fact_rows",
    *(f"dim_{dimension.name}" for dimension in DIMENSIONS),
    *(f"null_{key}" for key in star.FACT_KEYS),
)


def _get_dimension_table_name(dimension: Dimension) -> str:
    return f"curated.dim_{dimension.name}"


def _get_dimension_table(warehouse: Warehouse, dimension: Dimension) -> Table:
    return warehouse.table(_get_dimension_table_name(dimension))


def _require_unique(dimension: Dimension, table: DataFrame) -> int:
    """Validate that the dimension's business keys are unique and return the key count."""
    key_count, row_count = (
        table.groupBy(*dimension.business_key)
        .count()
        .selectExpr("count(*)", "sum(count)")
        .first()
    )
    require(
        key_count == (row_count or 0),
        f"the {dimension.name} dimension has {row_count} rows for {key_count} keys",
    )
    return key_count


def read_star(warehouse: Warehouse) -> Star:
    """Read the current fact table and its matching dimension versions, even if a later load failed partway."""
    fact_table = warehouse.table(FACT_TABLE)
    commits = fact_table.live()
    fact_df = fact_table.read_commits(commits)
    return Star(
        fact_df,
        {
            dim: _get_dimension_table(warehouse, dim).read(commits[0].tag)
            for dim in DIMENSIONS
        },
    )


def register_star(warehouse: Warehouse) -> str:
    """Register the current fact table, dimensions and denormalized view, and return the view's catalog name."""
    load_tag = warehouse.table(FACT_TABLE).newest().tag
    dimensions = {
        dim: warehouse.register(_get_dimension_table_name(dim), load_tag)
        for dim in DIMENSIONS
    }
    return warehouse.register_view(
        f"marts.{VIEW_NAME}",
        star.build_view_query(warehouse.register(FACT_TABLE), dimensions),
    )


def _refresh_catalog(warehouse: Warehouse) -> None:
    if warehouse.spark.catalog.tableExists(warehouse.catalog_name(FACT_TABLE)):
        register_star(warehouse)


@scratch_scope()
def load_star(
    warehouse: Warehouse,
    transactions: DataFrame,
    hashed_time: Column | str = "transaction_datetime",
    strict: bool = False,
) -> Star:
    """Overwrite the six dimensions and the fact table, and report row counts and failed lookups.

    All seven tables share one load tag. The fact table is committed last, and only if every business key is
    unique and its row count matches the source. If an ID has conflicting attributes, the latest values are
    used; with `strict`, the load fails instead.
    """
    warehouse.create_layers()
    load_tag = uuid4().hex
    # The hash is incompressible, so add it after `dense_keys` has materialized its copy of the data.
    source_df = dense_keys(transactions, "transaction_key").withColumn(
        "record_hash", record_hash(hashed_time)
    )
    metrics = {"source_rows": source_df.count()}
    if strict:
        conflict = star.key_violations(source_df).filter("problem = 'conflict'").first()
        require(
            conflict is None, f"an id comes with conflicting attributes: {conflict}"
        )

    def validate_dimension(dimension: Dimension, table: DataFrame) -> None:
        metrics[f"dim_{dimension.name}"] = _require_unique(dimension, table)

    def validate_fact(df: DataFrame) -> None:
        metrics.update(star.count_null_keys(df).first().asDict())
        require(
            metrics["fact_rows"] == metrics["source_rows"],
            f"fact and source row counts differ: {metrics}",
        )

    def publish_dimension(dimension: Dimension) -> DataFrame:
        df = with_lineage(
            star.build_dimension_table(
                star.prefilter_dimension_source(source_df, dimension), dimension
            )
        )
        return _get_dimension_table(warehouse, dimension).replace(
            df, load_tag, partial(validate_dimension, dimension)
        )

    dimensions = run_concurrently(
        warehouse.spark, {dim: partial(publish_dimension, dim) for dim in DIMENSIONS}
    )
    fact_df = warehouse.table(FACT_TABLE).replace(
        with_lineage(star.fact_table(source_df, dimensions)), load_tag, validate_fact
    )
    warehouse.report(LOAD_REPORT, **{name: metrics[name] for name in LOAD_METRICS})
    _refresh_catalog(warehouse)
    return Star(fact_df, dimensions)


def load_raw_star(warehouse: Warehouse, raw: DataFrame) -> Star:
    """Load the star schema from raw records, using the original timestamp string in the audit hash.

    A valid timestamp has only one string representation, so the original is retained only for invalid ones.
    """
    raw_timestamp = F.col("transaction_timestamp")
    df = with_event_time(raw).withColumn(
        "transaction_timestamp", F.when(has_invalid_timestamp(), raw_timestamp)
    )
    return load_star(
        warehouse,
        df,
        hashed_time=F.coalesce(
            raw_timestamp, F.col("transaction_datetime").cast("string")
        ),
    )


@scratch_scope()
def repair_unknown_members(warehouse: Warehouse, loaded: Star) -> Star:
    """Republish the star schema with Unknown members, requiring every foreign key to match exactly one row."""
    load_tag = uuid4().hex
    repaired_star = loaded.with_unknown_members()
    write_jobs = {
        dimension: partial(
            _get_dimension_table(warehouse, dimension).replace,
            with_lineage(df),
            load_tag,
        )
        for dimension, df in repaired_star.dimensions.items()
    }
    dimensions = run_concurrently(warehouse.spark, write_jobs)

    def validate_foreign_keys(df: DataFrame) -> None:
        violation = Star(df, dimensions).broken_keys().first()
        require(violation is None, f"a fact key is null or dangling: {violation}")

    fact_df = warehouse.table(FACT_TABLE).replace(
        repaired_star.fact, load_tag, validate_foreign_keys
    )
    _refresh_catalog(warehouse)
    return Star(fact_df, dimensions)


@scratch_scope()
def update_star(warehouse: Warehouse, versions: KeyedTable) -> None:
    """Incrementally apply pending merged batches to the published clean, dimension and fact tables.

    Only the affected dimension and fact rows are recomputed. Nothing is committed unless business keys are unique,
    no foreign key is orphaned and the fact and clean row counts match. The fact table is committed last and records
    its source batches, so an interrupted update can be safely rerun.
    """
    fact_table = warehouse.table(FACT_TABLE)
    batches = versions.batches()
    load_tag = uuid4().hex
    loaded = fact_table.source() or []
    if loaded == batches:
        return
    previous = read_star(warehouse) if fact_table.newest() else None
    clean_draft = warehouse.table(CLEAN_TABLE).draft(
        get_merged_rows(versions), source=batches
    )
    # A full load records no source batches, so its fact table is rebuilt while its dimension keys are preserved.
    update = StarUpdate(
        clean_draft.rows,
        versions.changes(batches[len(loaded) :]),
        previous.fact if loaded else None,
    )

    def draft_dimension(dimension: Dimension) -> PendingCommit:
        df = update.dimension(
            dimension, previous and previous.dimensions[dimension], batches[-1]
        )
        draft = _get_dimension_table(warehouse, dimension).draft(df, load_tag)
        _require_unique(dimension, draft.rows)
        return draft

    dimension_drafts = run_concurrently(
        warehouse.spark, {dim: partial(draft_dimension, dim) for dim in DIMENSIONS}
    )
    dimensions = {
        dimension: draft.rows for dimension, draft in dimension_drafts.items()
    }
    fact_draft = fact_table.draft(update.fact(dimensions), load_tag, source=batches)
    violation = (
        Star(fact_draft.rows, dimensions)
        .broken_keys()
        .filter("key IS NOT NULL")
        .first()
    )
    require(violation is None, f"a fact key is dangling: {violation}")
    row_counts = fact_draft.rows.count(), clean_draft.rows.count()
    require(
        row_counts[0] == row_counts[1],
        f"fact and clean row counts differ: {row_counts}",
    )
    for draft in (clean_draft, *dimension_drafts.values(), fact_draft):
        draft.commit()


def refresh_warehouse(warehouse: Warehouse, data_dir: str) -> str:
    """Load unprocessed files and deliveries into the warehouse, and return the view's catalog name."""
    spark = warehouse.spark
    load_delivered_lines(warehouse, LANDING_LINES.read(spark, data_dir))
    update_star(
        warehouse,
        merge_deliveries(
            warehouse, STAGED.read(spark, data_dir), DELIVERIES.read(spark, data_dir)
        ),
    )
    return register_star(warehouse)


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load landed files and deliveries into the star schema and its view, preserving surrogate keys.

    The staging table and landed files form the first batch. Late-arriving records for a loaded batch fail the job.
    """
    warehouse = Warehouse(spark, output)
    refresh_warehouse(warehouse, data_dir)
    audit_columns = ["merchant_id", "load_batch_id", "record_hash", *star.FACT_KEYS]
    return read_star(warehouse).select([*star.VIEW_COLUMNS, *audit_columns])


def warehouse_first_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the star schema directly from staging, with one fact row per raw record.

    IDs with conflicting attributes are written to `quarantine.key_violations`.
    """
    warehouse = Warehouse(spark, output)
    raw_df = STAGED.read(spark, data_dir)
    jobs = {
        "star": lambda: load_raw_star(warehouse, raw_df),
        "violations": lambda: warehouse.publish(
            "quarantine.key_violations", star.key_violations(raw_df)
        ),
    }
    return run_concurrently(spark, jobs)["star"].with_business_keys()


def warehouse_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and validate the star schema from clean transactions, with audit hashes."""
    return load_star(
        Warehouse(spark, output), load_warehouse_rows(spark, data_dir)
    ).with_business_keys()


def warehouse_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return row counts and failed lookups for star schemas loaded from raw and from clean records.

    The raw star schema is built separately from the main one, under `first_load`.
    """
    clean_warehouse = Warehouse(spark, output)
    warehouses = {
        "raw": Warehouse(spark, clean_warehouse.path("first_load")),
        "clean": clean_warehouse,
    }
    load_jobs = {
        "raw": lambda: load_raw_star(warehouses["raw"], STAGED.read(spark, data_dir)),
        "clean": lambda: load_star(
            clean_warehouse, load_warehouse_rows(spark, data_dir)
        ),
    }
    run_concurrently(spark, load_jobs)
    rows = [
        (name, *warehouse.reported(LOAD_REPORT).values())
        for name, warehouse in warehouses.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "load_name string, " + ", ".join(f"{name} bigint" for name in LOAD_METRICS),
    )


def fact_unknown_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map failed lookups to Unknown members so that no foreign key is null, and return the repaired fact rows."""
    warehouse = Warehouse(spark, output)
    repaired_star = repair_unknown_members(
        warehouse, load_star(warehouse, load_warehouse_rows(spark, data_dir))
    )
    return star.facts_with_unknown_members(repaired_star.fact)


def dimension_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business keys that would violate a dimension's uniqueness or not-null constraint."""
    return star.key_violations(load_warehouse_rows(spark, data_dir))


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    columns = dict.fromkeys(
        [*star.RECENCY_ORDER, *dimension.business_key, *dimension.attributes]
    )
    return star.build_dimension_table(
        load_warehouse_rows(spark, data_dir, list(columns)), dimension
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with each customer's latest attributes."""
    return _build_dimension(spark, data_dir, star.CUSTOMER)


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension with each merchant's latest category."""
    return _build_dimension(spark, data_dir, star.MERCHANT)


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device dimension with each device's latest type and IP address."""
    return _build_dimension(spark, data_dir, star.DEVICE)


def dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from regions and the international flag."""
    return _build_dimension(spark, data_dir, star.GEO)


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel dimension from channels and payment methods."""
    return _build_dimension(spark, data_dir, star.CHANNEL)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension. With one row per distinct timestamp, it is nearly as large as the fact table."""
    return _build_dimension(spark, data_dir, star.TIME)
