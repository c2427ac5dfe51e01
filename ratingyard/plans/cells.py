"""Read, maintenance and bulk load jobs for the versioned cell store, plus warehouse joins."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
    when,
)

from ratingyard.functions.numbers import parse_count, parse_price
from ratingyard.functions.ratings import stars
from ratingyard.operators.cells import (
    CELL_KEY,
    CELL_COLUMNS,
    CHANGED_CELLS_SQL,
    LOGGED_CELLS_SQL,
    VISIBLE_PUTS_SQL,
    RowRequest,
    apply_deletes,
    column_value,
    get_current_cells,
    is_delete,
    get_latest_versions,
    values_as_of,
    filter_visible_cells,
)
from ratingyard.sources.cell_store import (
    MAX_FILE_BYTES,
    CellStore,
    write_cell_files,
    write_sorted_cells,
)
from ratingyard.sources.folders import publishing
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import new_temp_path, stash

# 2024-07-01 00:00 UTC, as a cell version.
SNAPSHOT_CUTOFF_MICROS = 1_719_792_000_000_000
STANDARD_REQUESTS = {
    "get": RowRequest(key="PA17C0DE21"),
    "range": RowRequest(start="P2", stop="P5"),
    "prefix": RowRequest(prefix="PA"),
}


def cells_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of every cell in the log."""
    return get_current_cells(load_table(spark, data_dir, "cell_log"))


CURRENT_CELLS_SQL = f"""
    SELECT rowkey, family, qualifier, cell_version, cell_value FROM ({LOGGED_CELLS_SQL})
"""


def cells_newest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest visible versions of every cell."""
    return get_latest_versions(load_table(spark, data_dir, "cell_log"), 3)


LATEST_VERSIONS_SQL = f"""
    WITH log AS (SELECT * FROM cell_log),
    versions AS (
        SELECT * FROM ({VISIBLE_PUTS_SQL})
        QUALIFY seq_id = max(seq_id) OVER (PARTITION BY rowkey, family, qualifier, cell_version)
    )
    SELECT rowkey, family, qualifier, cell_version, cell_value,
           CAST(row_number() OVER (PARTITION BY rowkey, family, qualifier
                                   ORDER BY cell_version DESC) AS INTEGER) AS version_rank
    FROM versions QUALIFY version_rank <= 3
"""


def cells_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge tombstones and the versions they mask from the log, then write and return it."""
    purged = apply_deletes(load_table(spark, data_dir, "cell_log"))
    return write_table(purged, new_temp_path(spark, "purged")).drop("op")


PURGED_LOG_SQL = f"""
    WITH log AS (SELECT * FROM cell_log) SELECT * EXCLUDE op FROM ({VISIBLE_PUTS_SQL})
"""


def profile_column_families(log: DataFrame) -> DataFrame:
    """Compute size metrics per column family, including max cells per row and writes per cell.

    Aggregates by cell, then by row, then by family, so no stage materializes a whole row.
    """
    latest_version_aggs = {
        "last_put": F.max(when(~is_delete(), col("cell_version"))),
        "last_delete": F.max(when(is_delete(), col("cell_version"))),
    }
    is_live = coalesce(
        col("last_put") > col("last_delete"), col("last_put").isNotNull()
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in ("n_writes", "n_deletes", "value_bytes")
    ]
    return (
        log.groupBy(*CELL_KEY)
        .agg(
            count("*").alias("n_writes"),
            count_if(is_delete()).alias("n_deletes"),
            coalesce(F.sum(octet_length("cell_value")), lit(0)).alias("value_bytes"),
            *(version.alias(name) for name, version in latest_version_aggs.items()),
        )
        .groupBy("family", "rowkey")
        .agg(
            count("*").alias("n_cells"),
            count_if(is_live).alias("n_live_cells"),
            F.max("n_writes").alias("max_cell_writes"),
            *sum_aggs,
        )
        .groupBy("family")
        .agg(
            count("*").alias("n_rows"),
            F.sum("n_cells").alias("n_cells"),
            F.sum("n_live_cells").alias("n_live_cells"),
            *sum_aggs,
            F.max("n_cells").alias("max_row_cells"),
            F.max("max_cell_writes").alias("max_cell_writes"),
        )
    )


def cell_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each column family and how much of it a purge would remove."""
    return profile_column_families(load_table(spark, data_dir, "cell_log"))


FAMILY_PROFILES_SQL = f"""
    SELECT family, count(DISTINCT rowkey) AS n_rows, count(DISTINCT (rowkey, qualifier)) AS n_cells,
           count(*) FILTER (is_current) AS n_live_cells, count(*) AS n_writes,
           count(*) FILTER (op = 'D') AS n_deletes,
           CAST(coalesce(sum(strlen(cell_value)), 0) AS BIGINT) AS value_bytes,
           max(row_cells) AS max_row_cells, max(cell_writes) AS max_cell_writes
    FROM (
        SELECT *, seq_id IN (SELECT seq_id FROM ({LOGGED_CELLS_SQL})) AS is_current,
               count(DISTINCT qualifier) OVER (PARTITION BY family, rowkey) AS row_cells,
               count(*) OVER (PARTITION BY family, rowkey, qualifier) AS cell_writes
        FROM cell_log
    )
    GROUP BY family
"""


def snapshot_cells(log: DataFrame, as_of: int, output_dir: str) -> DataFrame:
    """Write a point-in-time snapshot of the cells at ``as_of`` (epoch microseconds)."""
    return write_table(get_current_cells(log, as_of), output_dir)


def cells_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the full cell store as of 2024-07-01 00:00 UTC."""
    log = load_table(spark, data_dir, "cell_log")
    return snapshot_cells(log, SNAPSHOT_CUTOFF_MICROS, new_temp_path(spark, "snapshot"))


SNAPSHOT_CELLS_SQL = f"""
    WITH log AS (SELECT * FROM cell_log WHERE cell_version <= {SNAPSHOT_CUTOFF_MICROS})
    SELECT rowkey, family, qualifier, cell_version, cell_value FROM ({VISIBLE_PUTS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY rowkey, family, qualifier ORDER BY cell_version DESC, seq_id DESC) = 1
"""


def scan_rows(cells: DataFrame, requests: Mapping[str, RowRequest]) -> DataFrame:
    """Return the cells matching each named request, using one pruned scan per request."""
    results = (
        cells.filter(request.condition()).select(
            lit(name).alias("request"), *CELL_COLUMNS
        )
        for name, request in requests.items()
    )
    return reduce(DataFrame.unionByName, results)


def cells_row_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current cells in key order, then run a get, a range scan and a prefix scan."""
    sorted_cells = write_sorted_cells(
        cells_latest(spark, data_dir), new_temp_path(spark, "cells")
    )
    return scan_rows(sorted_cells, STANDARD_REQUESTS)


REQUESTED_CELLS_SQL = f"""
    WITH cells AS ({CURRENT_CELLS_SQL})
    SELECT 'get' AS request, * FROM cells WHERE rowkey = 'PA17C0DE21'
    UNION ALL SELECT 'range', * FROM cells WHERE rowkey >= 'P2' AND rowkey < 'P5'
    UNION ALL SELECT 'prefix', * FROM cells WHERE starts_with(rowkey, 'PA')
"""


def pivot_product_cells(cells: DataFrame) -> DataFrame:
    """Pivot current cells into one typed row per row key; unparseable numbers become null."""
    return cells.groupBy("rowkey").agg(
        column_value("info", "title").alias("title"),
        column_value("info", "brand").alias("brand"),
        parse_price(column_value("offer", "price")).alias("price"),
        parse_count(column_value("offer", "stock")).alias("stock"),
        count_if(col("family") == "stars").alias("n_star_cells"),
        F.max("cell_version").alias("row_version"),
    )


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell store as a wide table for SQL users."""
    return pivot_product_cells(cells_latest(spark, data_dir))


PRODUCT_ROWS_SQL = rf"""
    SELECT rowkey,
           max(cell_value) FILTER (family = 'info' AND qualifier = 'title') AS title,
           max(cell_value) FILTER (family = 'info' AND qualifier = 'brand') AS brand,
           CAST(max(cell_value) FILTER (
               family = 'offer' AND qualifier = 'price'
               AND regexp_full_match(cell_value, '\d{{1,8}}\.\d\d')) AS DECIMAL(10, 2)) AS price,
           CAST(max(cell_value) FILTER (
               family = 'offer' AND qualifier = 'stock'
               AND regexp_full_match(cell_value, '\d{{1,9}}')) AS INTEGER) AS stock,
           count(*) FILTER (family = 'stars') AS n_star_cells, max(cell_version) AS row_version
    FROM ({LOGGED_CELLS_SQL}) GROUP BY rowkey
"""


def serve_cells(
    log: DataFrame,
    changes: DataFrame,
    store_dir: str,
    requests: Mapping[str, RowRequest],
) -> DataFrame:
    """Upsert changes in ``batch_no`` order and return the request results as of each batch.

    A new store is initialized from ``log``. The batch number determines the store version, so a
    replayed batch is queried again but not reapplied.
    """
    store = CellStore(log.sparkSession, store_dir)
    store.start(log)

    def get_store_version(batch_no: int) -> int:
        """Offset any 32-bit batch number, even a negative one, past the initial version 0."""
        return batch_no + 10**10

    def scan_as_of_batch(batch_no: int) -> DataFrame:
        results = scan_rows(store.read(get_store_version(batch_no)), requests)
        return results.select(lit(batch_no).alias("batch_no"), "*")

    batch_nos = sorted(
        number for (number,) in changes.select("batch_no").distinct().collect()
    )
    for batch_no in batch_nos:
        store.upsert(
            get_store_version(batch_no), changes.filter(col("batch_no") == batch_no)
        )
    return reduce(
        DataFrame.union, map(scan_as_of_batch, batch_nos), scan_as_of_batch(0).limit(0)
    )


def cell_store_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a get, a range scan and a prefix scan after each batch of pending changes."""
    log, changes = (
        load_table(spark, data_dir, name) for name in ("cell_log", "cell_changes")
    )
    return serve_cells(log, changes, new_temp_path(spark, "cells"), STANDARD_REQUESTS)


SERVED_CELLS_SQL = """
    WITH batches AS (SELECT DISTINCT batch_no FROM cell_changes),
    entries AS (SELECT *, NULL AS since FROM cell_log UNION ALL SELECT * FROM cell_changes),
    deciding AS (
        SELECT * FROM batches JOIN entries ON coalesce(since <= batch_no, true)
        QUALIFY row_number() OVER (
            PARTITION BY batch_no, rowkey, family, qualifier
            ORDER BY cell_version DESC, op = 'D' DESC, since IS NOT NULL DESC, seq_id DESC) = 1
    )
    SELECT batch_no, request, rowkey, family, qualifier, cell_version, cell_value
    FROM deciding JOIN (VALUES ('get'), ('range'), ('prefix')) AS requests(request)
      ON CASE request WHEN 'get' THEN rowkey = 'PA17C0DE21'
                      WHEN 'range' THEN rowkey >= 'P2' AND rowkey < 'P5'
                      ELSE starts_with(rowkey, 'PA') END
    WHERE op <> 'D'
"""


def upsert_cells(
    log: DataFrame, changes: DataFrame, store_dir: str, feed_no: int = 1
) -> DataFrame:
    """Upsert a change set and return each cell's outcome. A new store is initialized from ``log``.

    ``feed_no`` must increase with each change set and stay the same on a replay.
    Only cells whose latest write comes from this change set are compared with the previous version.
    """
    store = CellStore(log.sparkSession, store_dir)
    store.start(log)
    with store.table.by_key() as before:
        matched_cells = filter_visible_cells(before).join(
            changes.select(*CELL_KEY).distinct(), list(CELL_KEY), "left_semi"
        )
        existing_keys = stash(
            matched_cells.select(*CELL_KEY, lit(True).alias("existed"))
        )
    store.upsert(store.table.version() + 1, changes, feed_no)

    after = store.table.read()
    is_changed = col("feed_no") == feed_no
    existed = col("existed").isNotNull()
    is_live = ~is_delete()
    changed_cells = (
        after.filter(is_changed)
        .join(existing_keys, list(CELL_KEY), "left")
        .filter(existed | is_live)
        .select(
            *CELL_KEY,
            when(is_live, col("cell_version")),
            when(is_live, col("cell_value")),
            when(~existed, "inserted").when(is_live, "updated").otherwise("deleted"),
        )
    )
    return (
        filter_visible_cells(after.filter(~is_changed))
        .withColumn("outcome", lit("kept"))
        .union(changed_cells)
    )


def cells_upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending changes into the cell store and return the outcome for each cell."""
    return upsert_cells(
        load_table(spark, data_dir, "cell_log"),
        load_table(spark, data_dir, "cell_changes"),
        new_temp_path(spark, "cells"),
    )


UPSERT_OUTCOMES_SQL = f"""
    SELECT rowkey, family, qualifier, later.cell_version, later.cell_value,
           CASE WHEN earlier.op IS NULL THEN 'inserted' WHEN later.op IS NULL THEN 'deleted'
                WHEN later.feed_no = 1 THEN 'updated' ELSE 'kept' END AS outcome
    FROM ({LOGGED_CELLS_SQL}) AS earlier
    FULL JOIN ({CHANGED_CELLS_SQL}) AS later USING (rowkey, family, qualifier)
"""


def load_review_cells(
    reviews: DataFrame, output_dir: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Write reviews as sorted ``cells`` keyed by ``item#review_id``, for a bulk load.

    Reviews with a null item or timestamp are written to ``rejected``. Including the review ID in
    the row key lets a hot item be split across as many files as needed.
    """
    has_key = col("item").isNotNull() & col("ts").isNotNull()
    keyed_reviews = reviews.filter(has_key).select(
        concat_ws("#", "item", "review_id").alias("rowkey"),
        unix_micros("ts").alias("cell_version"),
        "category",
        stars().cast("decimal(2,1)").cast("string").alias("rating"),
        "reviewer",
        "text",
    )

    def build_sorted_cells(n_files: int) -> DataFrame:
        partitioned = keyed_reviews.distinct().repartitionByRange(n_files, "rowkey")
        return _unpivot_to_cells(partitioned.sortWithinPartitions("rowkey"))

    spark = reviews.sparkSession
    with publishing(spark, output_dir) as staging_dir:
        cells = write_cell_files(
            build_sorted_cells,
            _unpivot_to_cells(keyed_reviews),
            f"{staging_dir}/cells",
            max_file_bytes,
        )
        reviews.filter(~has_key).distinct().write.parquet(f"{staging_dir}/rejected")
    return spark.read.schema(cells.schema).parquet(f"{output_dir}/cells")


def _unpivot_to_cells(df: DataFrame) -> DataFrame:
    """Unpivot each row into cells in qualifier order, so callers can sort rows instead of cells."""
    id_columns = ["rowkey", "cell_version"]
    qualifiers = sorted(df.drop(*id_columns).columns)
    return (
        df.unpivot(id_columns, qualifiers, "qualifier", "cell_value")
        .filter(col("cell_value").isNotNull())
        .withColumn("family", lit("review"))
        .select(*CELL_COLUMNS)
    )


def reviews_to_cells_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews as bulk load files in the cell layout and read them back."""
    return load_review_cells(
        load_table(spark, data_dir, "reviews"), new_temp_path(spark, "load")
    )


REVIEW_CELLS_SQL = """
    WITH wide AS (
        SELECT DISTINCT item || '#' || review_id AS rowkey, epoch_us(ts) AS cell_version,
               category, reviewer, text,
               CASE WHEN rating BETWEEN 1 AND 5
                    THEN rating::VARCHAR::DECIMAL(2, 1)::VARCHAR END AS rating
        FROM reviews WHERE item IS NOT NULL AND ts IS NOT NULL
    )
    SELECT rowkey, 'review' AS family, qualifier, cell_version, cell_value
    FROM (UNPIVOT wide ON category, rating, reviewer, text INTO NAME qualifier VALUE cell_value)
"""


def join_prices_as_of_review(reviews: DataFrame, log: DataFrame) -> DataFrame:
    """As-of join each review to its item's price at review time, or null if there was none."""
    price_history = log.filter(
        (col("family") == "offer") & (col("qualifier") == "price")
    )
    requests = reviews.select(
        "review_id", col("item").alias("rowkey"), unix_micros("ts").alias("as_of")
    )
    return values_as_of(requests, price_history, "review_id").select(
        "review_id",
        col("rowkey").alias("item"),
        timestamp_micros("as_of").alias("ts"),
        col("cell_version").alias("price_version"),
        parse_price(col("cell_value")).alias("price"),
    )


def price_at_review_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each reviewed item's price at review time in the cell store's history."""
    return join_prices_as_of_review(
        load_table(spark, data_dir, "reviews"), load_table(spark, data_dir, "cell_log")
    )


REVIEW_TIME_PRICES_SQL = r"""
    WITH prices AS (
        SELECT * FROM cell_log WHERE family = 'offer' AND qualifier = 'price'
        QUALIFY row_number() OVER (
            PARTITION BY rowkey, cell_version ORDER BY op = 'D' DESC, seq_id DESC) = 1
    )
    SELECT review_id, item, ts, CASE WHEN op <> 'D' THEN cell_version END AS price_version,
           CASE WHEN op <> 'D' AND regexp_full_match(cell_value, '\d{1,8}\.\d\d')
                THEN CAST(cell_value AS DECIMAL(10, 2)) END AS price
    FROM (SELECT DISTINCT review_id, item, ts, epoch_us(ts) AS as_of FROM reviews)
    ASOF LEFT JOIN prices ON item = rowkey AND as_of >= cell_version
"""


def reconcile_catalog(products: DataFrame, log: DataFrame) -> DataFrame:
    """Return title and brand mismatches between the catalog and the ``info`` column family."""
    fields = ["title", "brand"]
    catalog = products.select("item", *fields).distinct()
    info_cells = get_current_cells(
        log.filter((col("family") == "info") & col("qualifier").isin(fields))
    )
    status = (
        when(col("cell_value").isNull(), "only_catalog")
        .when(col("catalog_value").isNull(), "only_cells")
        .otherwise("different")
    )
    return (
        catalog.unpivot("item", fields, "field", "catalog_value")
        .join(
            info_cells.withColumnsRenamed({"rowkey": "item", "qualifier": "field"}),
            ["item", "field"],
            "full",
        )
        .filter(~col("catalog_value").eqNullSafe(col("cell_value")))
        .select("item", "field", "catalog_value", "cell_value", status.alias("status"))
    )


def catalog_cell_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the warehouse catalog and the cell store."""
    return reconcile_catalog(
        load_table(spark, data_dir, "products"), load_table(spark, data_dir, "cell_log")
    )


CATALOG_DISAGREEMENTS_SQL = f"""
    SELECT item, field, catalog_value, cell_value,
           CASE WHEN cell_value IS NULL THEN 'only_catalog'
                WHEN catalog_value IS NULL THEN 'only_cells' ELSE 'different' END AS status
    FROM (
        SELECT item, 'title' AS field, title AS catalog_value FROM products
        UNION SELECT item, 'brand', brand FROM products
    )
    FULL JOIN (
        SELECT rowkey AS item, qualifier AS field, cell_value FROM ({LOGGED_CELLS_SQL})
        WHERE family = 'info' AND qualifier IN ('title', 'brand')
    ) USING (item, field)
    WHERE catalog_value IS DISTINCT FROM cell_value
"""
