"""Common interface for raw topic sources."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from shopwake.functions.wire import AmountEncoding
from shopwake.operators.changelog import union_tables
from shopwake.operators.messages import decode
from shopwake.schema import TABLES, Table


class TopicSource(ABC):
    """Provides one topic per source table, read from the earliest offset."""

    amounts: AmountEncoding

    @abstractmethod
    def messages(self, table: Table) -> DataFrame:
        """Return the raw messages of a table's topic, with the columns of ``MESSAGE_SCHEMA``."""

    def all_messages(self) -> DataFrame:
        """Union the raw messages of all topics, tagged with ``source_table``."""
        return union_tables({table: self.messages(table) for table in TABLES})

    def changes(self, table: Table) -> DataFrame:
        """Decode a table's topic into a typed change log. For a projected table, parse only the selected columns."""
        return decode(self.messages(table), table, self.amounts)
