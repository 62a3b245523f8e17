"""Parse text columns once per distinct value rather than once per row."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phoneshelf.operators.frequencies import value_counts
from phoneshelf.operators.lookup import SizedTable

# Source text column -> output column -> function that builds the parsing expression.
Readers = Mapping[str, Mapping[str, Callable[[Column], Column]]]


class Readings(SizedTable):
    """A lookup of the values that ``readers`` parse from each string in a frequency table.

    Strings repeat across a product's variants and visits, so there are far fewer of them than rows.
    ``table`` is the frequency table plus the parsed columns, which are null in the rows of other
    attributes; their statistics can be computed from it without another scan.
    """

    def __init__(self, counts: DataFrame, readers: Readers):
        attribute = F.col("attribute")
        parsed_columns = {
            name: F.when(attribute == source, parse(F.col("value")))
            for source, parsers in readers.items()
            for name, parse in parsers.items()
        }
        super().__init__(
            counts.filter(attribute.isin(*readers)).withColumns(parsed_columns)
        )
        self.readers = readers

    @classmethod
    def from_rows(cls, df: DataFrame, readers: Readers) -> "Readings":
        """Count the distinct strings in one scan of just the source columns, then parse them."""
        return cls(value_counts(df, list(readers), "string"), readers)

    def of(self, source: str) -> DataFrame:
        """Return the rows of ``table`` for one source column."""
        return self.table.filter(F.col("attribute") == source)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the parsed columns to ``df``, any subset of the counted rows, without shuffling it.

        Falls back to parsing each row if the lookup is too large to broadcast.
        """
        for source, parsers in self.readers.items():
            if self.is_small:
                lookup_df = F.broadcast(
                    self.of(source).select(F.col("value").alias("_text"), *parsers)
                )
                df = df.join(lookup_df, F.equal_null(source, "_text"), "left").drop(
                    "_text"
                )
            else:
                df = df.withColumns(
                    {name: parse(F.col(source)) for name, parse in parsers.items()}
                )
        return df
