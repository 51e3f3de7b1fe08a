"""Publishing written tables in the session catalog.

The build writes Parquet folders; publishing registers each folder as an
external table of a database (created if missing), so SQL users can query
``cardlens_model.fact_transactions`` directly.  Re-publishing replaces the
registration only; the data stays where the build wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.sources.builds import table_folders


def replace_table(df: DataFrame, database: str, name: str, path: str | None = None) -> str:
    """Create the database if missing and replace ``database.name`` with the
    frame's rows, so reruns are idempotent.  With ``path`` the table's files
    live there (shared storage) instead of the warehouse folder."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(f"`{database}`.`{name}`")
    return f"{database}.{name}"


def _drop(spark: SparkSession, database: str, name: str) -> None:
    """Remove the registration of a view or of a folder; a table that owns its data is left."""
    if spark.catalog.tableExists(f"{database}.{name}"):
        kind = {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(spark.catalog.getTable(f"{database}.{name}").tableType)
        if kind:
            spark.sql(f"DROP {kind} `{database}`.`{name}`")


def publish_tables(spark: SparkSession, folders: dict[str, str],
                   database: str = "cardlens_model") -> list[str]:
    """Register each ``name -> Parquet folder`` as ``database.name``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    published = []
    for name, folder in folders.items():
        _drop(spark, database, name)
        spark.catalog.createTable(f"{database}.{name}", path=folder, source="parquet")
        published.append(f"{database}.{name}")
    return published


def publish_build(spark: SparkSession, build_dir: str,
                  database: str = "cardlens_model") -> list[str]:
    """Register the seven model tables of a finished build.

    The fact becomes a view over its folders once deliveries were taken in; publish
    the build again after each.
    """
    from cardlens.schemas import MODEL_TABLE_WIDTHS
    folders = {t: table_folders(spark, build_dir.rstrip("/"), "model", t) for t in MODEL_TABLE_WIDTHS}
    published = publish_tables(spark, {t: f[0] for t, f in folders.items() if len(f) == 1}, database)
    for name, parts in folders.items():
        if len(parts) > 1:
            _drop(spark, database, name)
            rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{part}`" for part in parts)
            spark.sql(f"CREATE VIEW `{database}`.`{name}` AS {rows}")
            published.append(f"{database}.{name}")
    return published
