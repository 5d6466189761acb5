"""Access to the audited source tables and the monitored tables built on them.

A *source table* is a stored table (``rr_data``, ``crawl_stats`` ...).  A
*monitored table* is what the audit counts: either a whole source table or
the rows of a shared source table with one discriminator value (the spec's
``sources`` mapping).  Reads always apply the declared schema, so a column's
type never depends on what a file happens to hold.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowwatch.sources.schemas import DNS_SCHEMAS
from rowwatch.spec import DNS_SPEC, AuditSpec


def read_parquet_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    schema = schema if schema is not None else DNS_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")


class SourceTables:
    """The source tables of one database extract, read lazily by name."""

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame] | None = None,
        folder: str | None = None,
        spec: AuditSpec = DNS_SPEC,
        schemas: Mapping[str, StructType] = DNS_SCHEMAS,
        reader: Callable[[str, StructType], DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self.schemas = dict(schemas)
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._reader = reader

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str, spec: AuditSpec = DNS_SPEC) -> SourceTables:
        """Tables stored as ``{folder}/{name}.parquet``."""
        return cls(spark, folder=folder, spec=spec)

    @classmethod
    def from_reader(
        cls,
        spark: SparkSession,
        reader: Callable[[str, StructType], DataFrame],
        spec: AuditSpec = DNS_SPEC,
        schemas: Mapping[str, StructType] = DNS_SCHEMAS,
    ) -> SourceTables:
        """Tables read on first use by ``reader(name, declared_schema)``.

        For a SQL database, pass a reader built on
        :func:`rowwatch.sources.jdbc.read_table`, for example with the id
        range of each table so it is read in parallel slices.
        """
        return cls(spark, spec=spec, schemas=schemas, reader=reader)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._reader is not None:
                self._frames[name] = self._reader(name, self.schemas[name])
            elif self.folder is not None:
                self._frames[name] = read_parquet_table(
                    self.spark, self.folder, name, self.schemas.get(name)
                )
            else:
                raise KeyError(f"no table {name!r}")
        return self._frames[name]

    def monitored(self, name: str) -> DataFrame:
        """The rows of one monitored table."""
        src = self.spec.source_of(name)
        df = self.table(src.table)
        if src.column is not None:
            df = df.where(F.col(src.column) == F.lit(src.value))
        return df

    def side(self, archive: bool) -> dict[str, DataFrame]:
        """The root, payload-key and signature frames of one side.

        ``payload`` has columns ``(set_id, payload)``: every payload row of the
        side with the name of the payload table it belongs to.  Payload tables
        that share a source table are read with one scan.
        """
        spec = self.spec
        pick = (lambda p: p.archive) if archive else (lambda p: p.live)
        root = self.monitored(pick(spec.root))
        sigs = self.monitored(pick(spec.signatures))
        by_source: dict[str, list[tuple[str, object]]] = {}
        for pair in spec.payloads:
            src = spec.source_of(pick(pair))
            by_source.setdefault(src.table, []).append((pair.live, src))
        parts = []
        for table, members in by_source.items():
            df = self.table(table)
            col = members[0][1].column
            if col is not None and all(m[1].column == col for m in members):
                name_of = F.create_map(
                    *[x for live, s in members for x in (F.lit(s.value), F.lit(live))]
                )
                parts.append(
                    df.where(F.col(col).isin([s.value for _, s in members])).select(
                        F.col(spec.parent_col).alias("set_id"),
                        name_of[F.col(col)].alias("payload"),
                    )
                )
            else:
                for live, s in members:
                    part = self.monitored(pick(next(p for p in spec.payloads if p.live == live)))
                    parts.append(
                        part.select(F.col(spec.parent_col).alias("set_id"), F.lit(live).alias("payload"))
                    )
        payload = parts[0]
        for part in parts[1:]:
            payload = payload.unionByName(part)
        return {"root": root, "payload": payload, "signatures": sigs}
