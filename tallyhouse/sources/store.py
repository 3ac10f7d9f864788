"""A single root directory for source tables, master data, the loaders' tables, the warehouse and the data mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import configure_session
from tallyhouse.sources.janitor import PathCleaner
from tallyhouse.sources.ledger import LEDGER_SCHEMAS, Ledger
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.tables import Tables, TableSource
from tallyhouse.sources.workspace import Workspace

MASTER_DATA = "mdm"
WAREHOUSE = "dwh"
MART = "dm"
LIVE = "live"
BACKLOGS = "backlogs"
DEAD_LETTERS = "dead_letters"

_HISTORY_LINK = "history.txt"
_MASTER_TABLES = ("app_users", "currencies", "source_systems", "validation_rules")
_DAY_COLUMNS = {
    (WAREHOUSE, "transactions"): "transaction_date",
    (MART, "fact_transaction"): "date_key",
}


def source_tables(spark: SparkSession, root: object) -> Tables:
    """Return the source tables of the store at ``root``."""
    link = _require_existing_path(spark, root) / _HISTORY_LINK
    return Tables(
        spark,
        _require_existing_path(spark, link.read_text()) if link.exists() else root,
    )


class Store:
    """The tables under ``root``. ``store[name]`` returns the current state of a source table.

    Data that jobs have not written yet is read from ``history``, which defaults to the ``<name>.parquet`` tables in the
    directory the store was created with, or else in ``root``. History is read-only, and reading a store writes nothing.
    Each instance represents one run: its ``janitor`` can delete paths written and replaced through that instance.
    """

    def __init__(
        self, spark: SparkSession, root: object, history: TableSource | None = None
    ):
        self.spark = configure_session(spark)
        self.root = SharedPath(spark, root)
        self.history = source_tables(spark, root) if history is None else history
        self.janitor = PathCleaner()
        self.ledger = Ledger(self.root / "ledger", self.history, self.janitor)

    @classmethod
    def create(
        cls, spark: SparkSession, root: object, tables_dir: object | None = None
    ) -> Store:
        """Create a store, permanently linked to the source tables in ``tables_dir`` if given."""
        folder = SharedPath(spark, root)
        if tables_dir is not None:
            if folder.names():
                raise FileExistsError(
                    f"Only an empty store can be given source tables: {root}"
                )
            (folder / _HISTORY_LINK).write_text(
                _require_existing_path(spark, tables_dir).absolute()
            )
        folder.make_folder()
        return cls(spark, root)

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: object) -> Store:
        """Create a scratch store on top of ``data_dir``, to run a job without modifying that data."""
        return cls(spark, Workspace(spark), history=cls(spark, data_dir))

    def table(self, layer: str, name: str) -> StoredTable:
        return StoredTable(
            self.root / layer / name, _DAY_COLUMNS.get((layer, name)), self.janitor
        )

    def located(self, name: str) -> DataFrame:
        """Read a ledger table with its ``data_file`` column, for a store that uses this one as its history."""
        return self.ledger.read(name, located=True)

    def unused_paths(self) -> list[SharedPath]:
        """List paths that no current table references. They are safe to delete if listed while no job was running."""
        layers = (MASTER_DATA, WAREHOUSE, MART, LIVE, BACKLOGS)
        tables = [
            self.table(layer, name)
            for layer in layers
            for name in (self.root / layer).names()
        ]
        return [
            path for owner in (self.ledger, *tables) for path in owner.unused_paths()
        ]

    def __contains__(self, name: str) -> bool:
        return (
            name in LEDGER_SCHEMAS
            or name in self.history
            or self.table(MASTER_DATA, name).exists
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in LEDGER_SCHEMAS:
            return self.ledger.read(name)
        if (
            name in _MASTER_TABLES
            and (master_table := self.table(MASTER_DATA, name)).exists
        ):
            return master_table.read()
        return self.history[name]


def _require_existing_path(spark: SparkSession, path: object) -> SharedPath:
    """Return the path, or raise ``FileNotFoundError`` if it does not exist.

    Missing tables are treated as empty, so a mistyped path would otherwise look like an empty store.
    """
    if not (folder := SharedPath(spark, path)).exists():
        raise FileNotFoundError(f"No such folder: {path}")
    return folder
