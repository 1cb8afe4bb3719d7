"""Read input tables from a directory, each stored as a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwatch import schemas
from cardwatch.functions.clock import date_in
from cardwatch.sources.feeds import Feeds, Masters

INPUT_SCHEMAS = {
    "card_transactions": schemas.STAGED_TRANSACTION,
    "terminal_snapshots": schemas.STAGED_TERMINAL,
    "blacklist_snapshots": schemas.STAGED_BLACKLIST_ENTRY,
    "cards": schemas.CARD,
    "accounts": schemas.ACCOUNT,
    "bank_clients": schemas.CLIENT,
    "master_inserts": schemas.MASTER_INSERT,
    "feed_archives": schemas.ARCHIVE,
    "inbox_files": schemas.DELIVERY,
    "case_reviews": schemas.CASE_REVIEW,
}


@dataclass(frozen=True)
class Inputs:
    """Reads each input table with an explicit schema to avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def transactions(self) -> DataFrame:
        return self.read("card_transactions")

    def terminals(self) -> DataFrame:
        return self.read("terminal_snapshots")

    def blacklist(self) -> DataFrame:
        return self.read("blacklist_snapshots")

    def inbox(self) -> DataFrame:
        return self.read("inbox_files")

    def reviews(self) -> DataFrame:
        return self.read("case_reviews")

    def masters(self) -> Masters:
        return Masters(
            self.read("cards"), self.read("accounts"), self.read("bank_clients")
        )

    def feeds(self, dates: Collection[date] | None = None) -> Feeds:
        """Return the three staged feeds. Pass `dates` to limit the scan to those file dates."""
        date_filter = "true" if dates is None else date_in("file_date", dates)
        return Feeds.of(
            *(
                df.filter(date_filter)
                for df in (self.blacklist(), self.terminals(), self.transactions())
            )
        )
