"""Storage for all of a deployment's tables under a single root directory."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradesieve import schema
from tradesieve.functions.clock import load_day, rejection_month
from tradesieve.session import new_scratch_path
from tradesieve.sources.filesystem import HadoopFileSystem
from tradesieve.sources.tables import Table


class Store:
    """The tables under ``root``. All state is persisted there, so any process can resume from it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store under the shared checkpoint directory, for trial runs."""
        return cls(spark, new_scratch_path(spark, "store"))

    def exists(self) -> bool:
        return HadoopFileSystem(self.spark, self.root).exists(self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        table_schema: StructType,
        key_columns: Sequence[str] = (),
        period: Column | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), table_schema, key_columns, period)

    @cached_property
    def landing(self) -> Table:
        """Raw JSON documents as received, partitioned by load day. Append-only."""
        return self.table("landing", schema.LANDING, period=load_day())

    @cached_property
    def load_history(self) -> Table:
        """The load outcome of each file. Append-only."""
        return self.table("load_history", schema.LOAD_HISTORY)

    @cached_property
    def messages(self) -> Table:
        """Typed messages partitioned by load day, stored so that each document is parsed only once. Append-only."""
        return self.table("messages", schema.MESSAGE, period=load_day())

    @cached_property
    def valid_trades(self) -> Table:
        """The current state of every valid trade."""
        return self.table("valid_trades", schema.VALID_TRADE, ["trade_id"])

    @cached_property
    def rejections(self) -> Table:
        """The rejection audit log, partitioned by month. Entries are immutable and removed only when archived."""
        return self.table("rejections", schema.REJECTION, period=rejection_month())

    @cached_property
    def archive(self) -> Table:
        """Audit entries past their retention period, partitioned by month. Append-only."""
        return self.table("archive", schema.REJECTION, period=rejection_month())

    @cached_property
    def archived_keys(self) -> Table:
        """Deduplication keys of archived entries, stored so that appending to the log never scans the archive."""
        return self.table("archived_keys", schema.LOG_KEY_SCHEMA)

    @cached_property
    def contenders(self) -> Table:
        """Messages processed by incremental runs whose outcome later runs can still change."""
        return self.table("contenders", schema.MESSAGE, ["trade_id"])

    @cached_property
    def withdrawn_files(self) -> Table:
        """Files that were rolled back and are excluded from subsequent full and incremental builds."""
        return self.table("withdrawn_files", schema.WITHDRAWN_FILE)

    @cached_property
    def renamed_keys(self) -> Table:
        """The mapping from payload key aliases to canonical field names."""
        return self.table("renamed_keys", schema.RENAMED_KEY)

    @cached_property
    def check_history(self) -> Table:
        """The result of every data quality check that was run. Append-only."""
        return self.table("check_history", schema.CHECK_HISTORY)

    @cached_property
    def run_history(self) -> Table:
        """The success or failure status of each completed daily run. Append-only."""
        return self.table("run_history", schema.RUN_HISTORY)

    @cached_property
    def run_changes(self) -> Table:
        """Load and change metrics for each incremental daily run."""
        return self.table("run_changes", schema.RUN_CHANGES, ["run_at"])

    def logged_keys(self) -> DataFrame:
        """Return the deduplication keys of all audit entries, including archived ones."""
        return (
            self.rejections.read()
            .select(*schema.LOG_KEY_COLUMNS)
            .unionByName(self.archived_keys.read())
        )
