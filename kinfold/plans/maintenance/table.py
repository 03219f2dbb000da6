"""An incrementally maintained table that is initialized from stored rows and merges each delivered file exactly once."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import lookup_join
from kinfold.sources.layouts import Layout
from kinfold.sources.records import get_loaded_rows, parse_records, get_rejected_records
from kinfold.sources.tables import Tables
from kinfold.sources.versions import DraftVersion, Versions
from kinfold.workspace import short_lived_tables, run_concurrently

_FILE_KEY = ["feed", "file_name"]


@dataclass(frozen=True)
class MaintainedTable:
    """The load and merge logic for one table. Delivered rows are keyed by the name of their stored table.

    Attributes:
        feeds: the feeds that update the table.
        start: initializes ``rows`` from the stored tables.
        merge: applies delivered rows to ``rows``.
    """

    feeds: Collection[Layout]
    start: Callable[[DraftVersion, Tables], None]
    merge: Callable[[DraftVersion, Tables], None]

    def update(self, version_store: Versions, tables: Tables) -> DataFrame:
        """Run :meth:`catch_up` and return the updated table."""
        self.catch_up(version_store, tables)
        return version_store.read("rows")

    @short_lived_tables()
    def catch_up(
        self, version_store: Versions, tables: Tables, files: DataFrame | None = None
    ) -> None:
        """Merge any unprocessed archived files. If there are none, the merge is skipped.

        Only the first run reads the stored tables. In addition to ``rows``, a version holds the ``files`` merged so
        far, their records under each feed's name, and the ``quarantine``. These are committed atomically, so an
        interrupted run changes nothing. Pass the archive's ``files`` listing to avoid scanning records for file names.
        """
        if not version_store.current().tables:
            with version_store.draft() as draft:
                self.start(draft, tables)
        file_names = (
            tables[layout.feed].select(F.lit(layout.feed).alias("feed"), "file_name")
            for layout in self.feeds
        )
        pending = find_unmerged_files(
            version_store,
            (
                union_by_name(file_names).distinct()
                if files is None
                else files.select(*_FILE_KEY)
            ),
        )
        if not pending.isEmpty():
            with version_store.draft() as draft:
                self.merge(
                    draft, self._stage(draft, tables, draft.append("files", pending))
                )

    def _stage(self, draft: DraftVersion, tables: Tables, files: DataFrame) -> Tables:
        def stage_feed(layout: Layout) -> DataFrame:
            raw_records = lookup_join(
                tables[layout.feed],
                files.filter(F.col("feed") == layout.feed),
                ["file_name"],
                "semi",
            )
            return draft.append(layout.feed, parse_records(raw_records, layout))

        parsed = dict(
            zip(self.feeds, run_concurrently(draft.spark, stage_feed, self.feeds))
        )
        draft.append(
            "quarantine",
            union_by_name(
                get_rejected_records(records, layout)
                for layout, records in parsed.items()
            ),
        )
        return {
            layout.table: get_loaded_rows(records) for layout, records in parsed.items()
        }


def find_unmerged_files(version_store: Versions, files: DataFrame) -> DataFrame:
    """Return the ``files``, keyed by ``feed`` and ``file_name``, that are not yet merged into the current version."""
    version = version_store.current()
    return (
        files.join(version.read("files"), _FILE_KEY, "anti")
        if "files" in version.tables
        else files
    )
