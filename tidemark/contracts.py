"""Table contracts and the bundled movie catalog.

A contract is what the ingest and quality jobs know about a table: where its
CSV file is called, the schema its records are parsed with, which columns form
its candidate key and which columns must hold a value.  Keys and required
columns are measured, never enforced.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class TableContract:
    """Everything the jobs need to land and profile one table."""

    name: str
    file_name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    csv_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        names = set(self.schema.names)
        for column in (*self.key, *self.required):
            if column not in names:
                raise ValueError(f"{self.name}: column {column!r} is not in the schema {self.schema.names}")

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    def type_of(self, column: str) -> DataType:
        return self.schema[column].dataType

    def with_options(self, **options: str) -> TableContract:
        """Same table, with extra CSV reader options (for example a dialect)."""
        return replace(self, csv_options={**self.csv_options, **options})


class Catalog(Mapping[str, TableContract]):
    """Ordered table contracts; an unknown name raises KeyError."""

    def __init__(self, contracts: list[TableContract]) -> None:
        self._contracts = {c.name: c for c in contracts}
        self._by_file = {c.file_name: c for c in contracts}

    def __getitem__(self, name: str) -> TableContract:
        return self._contracts[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._contracts)

    def __len__(self) -> int:
        return len(self._contracts)

    def by_file_name(self, file_name: str) -> TableContract:
        return self._by_file[file_name]

    @property
    def file_names(self) -> list[str]:
        return list(self._by_file)


def _schema(*fields: tuple[str, DataType, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


def catalog(id_type: DataType | None = None) -> Catalog:
    """The six movie-catalog tables in processing order.

    Ids are 32-bit integers as declared; pass ``id_type=LongType()`` for data
    whose ids exceed that range.  Non-nullable flags are declarations only:
    Spark's CSV reader lands nulls regardless, and the quality report counts them.
    """
    i = id_type or IntegerType()
    s, d, b = StringType(), DoubleType(), LongType()
    return Catalog(
        [
            TableContract(
                "movies",
                "movie.csv",
                _schema(("movieId", i, False), ("title", s, False), ("genres", s, True)),
                key=("movieId",),
                required=("movieId", "title"),
            ),
            TableContract(
                "ratings",
                "rating.csv",
                _schema(("userId", i, False), ("movieId", i, False), ("rating", d, False), ("timestamp", b, False)),
                key=("userId", "movieId", "timestamp"),
                required=("userId", "movieId", "rating", "timestamp"),
            ),
            TableContract(
                "tags",
                "tag.csv",
                _schema(("userId", i, False), ("movieId", i, False), ("tag", s, True), ("timestamp", s, False)),
                key=("userId", "movieId", "tag", "timestamp"),
                required=("userId", "movieId", "tag", "timestamp"),
            ),
            TableContract(
                "links",
                "link.csv",
                _schema(("movieId", i, False), ("imdbId", s, True), ("tmdbId", s, True)),
                key=("movieId",),
                required=("movieId",),
            ),
            TableContract(
                "genome_scores",
                "genome_scores.csv",
                _schema(("movieId", i, False), ("tagId", i, False), ("relevance", d, False)),
                key=("movieId", "tagId"),
                required=("movieId", "tagId", "relevance"),
            ),
            TableContract(
                "genome_tags",
                "genome_tags.csv",
                _schema(("tagId", i, False), ("tag", s, False)),
                key=("tagId",),
                required=("tagId", "tag"),
            ),
        ]
    )


# The catalog as declared, with 32-bit ids.
CATALOG = catalog()
# The same catalog with 64-bit ids, matching tables that store ids as bigint.
WIDE_CATALOG = catalog(LongType())


@dataclass(frozen=True)
class Reference:
    """A column of one table whose values should occur in a column of another table."""

    table: str
    column: str
    parent: str
    parent_column: str


# Id columns of the catalog that point at another table's key.
CATALOG_REFERENCES = (
    Reference("ratings", "movieId", "movies", "movieId"),
    Reference("tags", "movieId", "movies", "movieId"),
    Reference("links", "movieId", "movies", "movieId"),
    Reference("genome_scores", "movieId", "movies", "movieId"),
    Reference("genome_scores", "tagId", "genome_tags", "tagId"),
)
