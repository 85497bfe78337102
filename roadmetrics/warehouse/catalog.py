"""A database of Snappy-compressed Parquet tables under one root directory."""

import json
import re
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, from_json, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from roadmetrics import storage
from roadmetrics.session import run_concurrently

IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
DAY_PARTITION_COLUMNS = ["dt"]


class Warehouse:
    """Tables registered as ``<database>.<table>`` and stored in ``<root>/<table>``.

    The tables are external and their definitions are also persisted under ``root``, so a session without
    a metastore can rediscover them. Each table supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = _validate_identifier(database)
        self.root = storage.qualify_path(spark, root)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory for the lifetime of the application."""
        return cls(
            spark,
            f"roadmetrics_{uuid.uuid4().hex}",
            storage.create_scratch_folder(spark),
        )

    @property
    def zone(self) -> str | None:
        """The time zone used to derive days and hours, or None for the default, UTC+8."""
        return storage.read_marker(self.spark, self.path("_time_zone")) or None

    @zone.setter
    def zone(self, zone: str) -> None:
        # Fail fast on an unknown time zone, before persisting it.
        self.spark.sql(
            "SELECT from_utc_timestamp(now(), :zone)", {"zone": zone}
        ).first()
        storage.write_marker(self.spark, self.path("_time_zone"), zone)

    def name(self, table: str) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self.database}.{_validate_identifier(table)}"

    def path(self, name: str) -> str:
        """Return the path of a table or other entry under the warehouse root."""
        return f"{self.root}/{name}"

    def has(self, table: str) -> bool:
        """Return whether the table exists in storage, regardless of which session wrote it."""
        return storage.exists(self.spark, self.path(_validate_identifier(table)))

    def read(self, table: str) -> DataFrame:
        """Read a table or view, falling back to Parquet schema inference if it has no definition."""
        if self.attach(table):
            return self.spark.table(self.name(table))
        return self.spark.read.parquet(self.path(table))

    def attach(self, table: str) -> bool:
        """Register a saved table or view in the session catalog if needed, and return whether it exists."""
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        if definition := self.recall(f"_catalog/{table}"):
            self._register(table, definition)
        return bool(definition)

    def attach_all(self) -> list[str]:
        """Attach every table and view with a saved definition, and return their names."""
        return [
            table
            for table in storage.list_folder(self.spark, self.path("_catalog"))
            if self.attach(table)
        ]

    def note(self, name: str, metadata: Mapping) -> None:
        """Write metadata to a JSON marker file in the warehouse."""
        storage.write_marker(self.spark, self.path(name), json.dumps(metadata))

    def recall(self, name: str) -> dict:
        """Read metadata from a JSON marker file. Return an empty dict if it is missing or partially written."""
        try:
            return json.loads(storage.read_marker(self.spark, self.path(name)) or "{}")
        except json.JSONDecodeError:
            return {}

    def declare(
        self, table: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> None:
        """Register a table over any existing files in its directory, unless it is already registered."""
        if not self.spark.catalog.tableExists(self.name(table)):
            storage.make_folder(self.spark, self.path(table))
            self._create(table, schema, partition_by)

    def define_files(
        self, table: str, location: str, schema: str, file_format: str, options: Mapping
    ) -> DataFrame:
        """Create or replace an external table over the files at ``location``, and return it."""
        options_sql = ", ".join(
            f"{key} {_quote_sql_string(str(value))}" for key, value in options.items()
        )
        layout = f"({schema}) USING {file_format} OPTIONS ({options_sql})"
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        return self._define(
            table,
            {"layout": layout, "location": storage.qualify_path(self.spark, location)},
        )

    def define_view(self, view: str, query: str, source: str) -> DataFrame:
        """Create or replace a view and return it. ``{source}`` in the query is a placeholder for table ``source``."""
        return self._define(view, {"query": query, "source": source})

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        dealt: bool = False,
    ) -> DataFrame:
        """Drop a table, rebuild it from ``df`` and return it. It is re-registered only after the write completes.

        Set ``dealt`` to skip the shuffle when ``df`` is already distributed by the partition columns.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        if self.has(table):
            self.note(f"_catalog/{table}", {})
        writer = (df if dealt else _rebalance(df, partition_by)).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self.path(table),
            mode="overwrite",
            partitionBy=list(partition_by),
            compression="snappy",
        )
        return self._create(table, df.schema, partition_by)

    def append_once(
        self,
        table: str,
        df: DataFrame,
        source: str,
        load_no: int = 0,
        split_by: str | None = None,
    ) -> None:
        """Append rows to a table partitioned by ``dt``. Idempotent for the latest load of ``source``.

        Files are staged, the load is recorded, and the files are then moved into the table. Each file is either
        staged or in the table, so a retry moves the remainder. No file mixes values of the ``split_by`` column.
        """
        load_marker = f"{table}/_loads/{source}"
        if (latest_load := self.recall(load_marker)).get("load_no") == load_no:
            self._move_in(table, latest_load["staged"])
            return
        df = df.select(self.read(table).columns)
        partition_by = DAY_PARTITION_COLUMNS
        if split_by:
            df = df.withColumn("apart", col(split_by))
            partition_by = [*DAY_PARTITION_COLUMNS, "apart"]
        with storage.folder_kept_on_failure(
            self.spark, self.path(f"_staging/{table}")
        ) as staging_dir:
            partitioned_df = _sort_by_hour(_rebalance(df, partition_by), partition_by)
            partitioned_df.write.parquet(
                f"{staging_dir}/rows", partitionBy=partition_by, compression="snappy"
            )
            self.note(load_marker, {"load_no": load_no, "staged": staging_dir})
            self._move_in(table, staging_dir)

    def overwrite_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        files_per_day: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        An interruption may leave those partitions incomplete until the call is retried, so ``df`` must
        not read from them. If it does, use ``rewrite_days``. ``files_per_day`` caps each day's file count.
        """
        df = df.select(self.read(table).columns)
        partitioned_df = (
            _sort_by_hour(
                _repartition_into_files(df, files_per_day), DAY_PARTITION_COLUMNS
            )
            if files_per_day
            else _rebalance(df, partition_by)
        )
        partitioned_df.write.insertInto(self.name(table), overwrite=True)
        # A streaming query writes through its own session, leaving this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name(table))

    def rewrite_days(
        self,
        table: str,
        df: DataFrame,
        files_per_day: Mapping[str, int] | None = None,
        then_clear: Mapping[str, Sequence[str]] | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite day partitions with rows derived from them, then truncate each table's days in ``then_clear``.

        The new rows are staged first. If the job is interrupted during the overwrite or truncation,
        ``finish_rewrite`` completes both from the staged copy. ``kept`` holds additional rows for the
        days in ``df``. They are written only once, without repartitioning, and then moved into the table.
        """
        with storage.folder_kept_on_failure(
            self.spark, self.path(f"_staging/{table}")
        ) as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            if kept is not None:
                kept.write.parquet(
                    f"{staging_dir}/kept/rows",
                    partitionBy=DAY_PARTITION_COLUMNS,
                    compression="snappy",
                )
            self.note(
                _pending(table),
                {
                    "staged": staging_dir,
                    "files": files_per_day,
                    "clear": then_clear or {},
                },
            )
            self.finish_rewrite(table)

    def finish_rewrite(self, table: str) -> None:
        """Complete a pending ``rewrite_days``, if any. Call this before writing to the table again."""
        if pending := self.recall(_pending(table)):
            staging_dir = pending["staged"]
            # Skip a completed overwrite on retry: it would delete any ``kept`` files already moved in.
            if not storage.exists(self.spark, f"{staging_dir}/_replaced"):
                staged_df = self.spark.read.schema(self.read(table).schema).parquet(
                    f"{staging_dir}/rows"
                )
                self.overwrite_partitions(
                    table, staged_df, DAY_PARTITION_COLUMNS, pending["files"]
                )
                storage.write_marker(self.spark, f"{staging_dir}/_replaced")
            self._move_in(table, f"{staging_dir}/kept")
            for table_to_clear, days in pending["clear"].items():
                self.clear_days(table_to_clear, days)
            self.note(_pending(table), {})

    def clear_days(self, table: str, days: Iterable[str]) -> None:
        """Truncate the given ``dt`` partitions. Dynamic overwrite cannot, as it skips partitions with no input rows."""
        nulls = ", ".join("NULL" for _ in self.read(table).columns[1:])
        for day in days:
            target = f"{self.name(table)} PARTITION (dt = {_quote_sql_string(day)})"
            self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")

    def _create(
        self, table: str, schema: StructType | str, partition_by: Sequence[str]
    ) -> DataFrame:
        columns_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        layout = f"({columns_ddl}) USING parquet OPTIONS (compression 'snappy', partitionOverwriteMode 'dynamic')"
        return self._define(
            table,
            {
                "layout": f"{layout} {partition_clause}",
                "partitioned": bool(partition_by),
            },
        )

    def _define(self, table: str, definition: dict) -> DataFrame:
        self._register(table, definition)
        if self.recall(f"_catalog/{table}") != definition:
            self.note(f"_catalog/{table}", definition)
        return self.spark.table(self.name(table))

    def _register(self, table: str, definition: dict) -> None:
        if "query" in definition:
            self.attach(definition["source"])
            query = definition["query"].replace(
                "{source}", self.name(definition["source"])
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS {query}")
            return
        location = _quote_sql_string(definition.get("location", self.path(table)))
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} {definition['layout']} LOCATION {location}"
        )
        if definition.get("partitioned"):
            self.spark.catalog.recoverPartitions(self.name(table))

    def _move_in(self, table: str, staging_dir: str) -> None:
        # Register new partitions first, so an interruption cannot leave files in an unregistered partition.
        if partition_dirs := [
            name
            for name in storage.list_folder(self.spark, f"{staging_dir}/rows")
            if name.startswith("dt=")
        ]:
            partition_specs = " ".join(
                f"PARTITION (dt = {_quote_sql_string(folder.removeprefix('dt='))})"
                for folder in partition_dirs
            )
            self.attach(table)
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {partition_specs}"
            )
            moves = [
                (f"{staging_dir}/rows/{folder}", self.path(f"{table}/{folder}"))
                for folder in partition_dirs
            ]
            run_concurrently(
                self.spark,
                [partial(storage.move_parts, self.spark, *move) for move in moves],
            )
            self.spark.catalog.refreshTable(self.name(table))


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``dt`` values. Safe to collect, as the result has only one row per day."""
    return sorted(row.dt for row in df.select("dt").distinct().collect())


def filter_by_days(df: DataFrame, days: Iterable[str]) -> DataFrame:
    """Filter to the given days. On a table partitioned by ``dt``, all other partitions are pruned."""
    return df.filter(col("dt").isin(list(days)))


def filter_by_files(
    df: DataFrame, file_names_by_day: Mapping[str, Collection[str]]
) -> DataFrame:
    """Filter a table partitioned by ``dt`` to the rows stored in the given files for each day."""
    file_name = col("_metadata.file_name")
    file_keys = [
        f"{day}/{file}"
        for day, day_files in file_names_by_day.items()
        for file in day_files
    ]
    # Spark prunes files by name alone, but one write can reuse a name across partitions, so also match the day.
    pruned_df = filter_by_days(df, file_names_by_day).filter(
        file_name.isin(sorted(set().union(*file_names_by_day.values())))
    )
    return pruned_df.filter(concat_ws("/", "dt", file_name).isin(file_keys))


def _pending(table: str) -> str:
    # The marker is stored in the table directory, so replacing the table also cancels a pending rewrite.
    return f"{table}/_pending_rewrite"


def _rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance each partition into a few evenly sized files. Unlike ``repartition``, this splits skewed partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _repartition_into_files(
    df: DataFrame, files_per_day: Mapping[str, int]
) -> DataFrame:
    max_files = from_json(lit(json.dumps(files_per_day)), "map<string, int>")[col("dt")]
    return df.repartition("dt", pmod(xxhash64(*df.columns), max_files))


def _sort_by_hour(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Sort within partitions by any hour number columns, so hour filters can skip Parquet pages."""
    return df.sortWithinPartitions(
        *partition_by, *(name for name in df.columns if name.endswith("hour_no"))
    )


def _validate_identifier(identifier: str) -> str:
    if not IDENTIFIER.fullmatch(identifier):
        raise ValueError(f"{identifier!r} is not a valid database or table name")
    return identifier


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
