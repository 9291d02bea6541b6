"""Find the rows whose text holds one of many names anywhere.

Comparing every text with every name would cost their product. Instead a text is cut into
the stretches that the names' characters can form, and these into pieces as long as a name;
pieces and names then meet in one join. With names such as hexadecimal tokens a log line
has few such pieces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pieces_of_length(stretches: Column, n: int) -> Column:
    """All pieces of ``n`` characters in an array of texts."""

    def pieces(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n))

    return F.flatten(F.transform(F.filter(stretches, lambda s: F.length(s) >= n), pieces))


class NameSearch:
    """Searches texts for the names in the one column of ``names``. Nulls there are ignored.

    Only the distinct characters and lengths of the names come to the driver."""

    def __init__(self, names: DataFrame):
        self.names = names.select(F.col(names.columns[0]).alias("piece")).where("piece is not null").distinct()
        self.lengths = sorted(r[0] for r in self.names.select(F.length("piece")).distinct().collect())
        if self.lengths and self.lengths[0] == 0:
            raise ValueError("an empty name is part of every text")
        letters = self.names.select(F.explode(F.split("piece", "")).alias("c")).distinct().collect()
        self.letters = "".join(rf"\x{{{ord(r.c):x}}}" for r in letters if r.c)

    def _pieces(self, text: Column) -> Column:
        stretches = F.regexp_extract_all(text, F.lit(f"[{self.letters}]{{{self.lengths[0]},}}+"), F.lit(0))
        return F.concat(*(_pieces_of_length(stretches, n) for n in self.lengths))

    def _all_pieces(self, texts: list[str]) -> Column:
        """The distinct pieces of several columns; texts shorter than every name have none."""
        long = (F.when(F.length(t) >= self.lengths[0], F.col(t)) for t in texts)
        return F.array_distinct(F.flatten(F.array(*(self._pieces(F.coalesce(t, F.lit(""))) for t in long))))

    def holding(self, rows: DataFrame, texts: list[str], keep: list[str]) -> DataFrame:
        """The distinct ``keep`` columns of the rows where any of the columns ``texts`` holds a name.

        Upper and lower case differ. Null texts hold nothing."""
        if not self.lengths:
            return rows.select(*keep).limit(0)
        found = rows.select(*keep, F.explode(self._all_pieces(texts)).alias("piece")).join(self.names, "piece", "left_semi")
        return found.select(*keep).distinct()

    def occurs_in(self, rows: DataFrame, texts: list[str]) -> bool:
        """Whether any of the columns ``texts`` holds a name in any row.

        Each distinct piece is looked up once, however many rows share it."""
        if not self.lengths:
            return False
        pieces = rows.select(F.explode(self._all_pieces(texts)).alias("piece")).distinct()
        return pieces.join(self.names, "piece", "left_semi").count() > 0
