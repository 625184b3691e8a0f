"""Versioned table folders on shared storage.

A table is a folder of complete versions ``v000001``, ``v000002`` ... Each
version is written by one Spark job and counts only once Spark's committer
has written its ``_SUCCESS`` marker, so a reader always sees the last
complete version and a crash mid-write leaves the previous one readable.
Writing never touches the version being read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutbook.operators.versions import pick_current, tag_landed, tag_stored
from scoutbook.sources.tables import _fs

SUCCESS = "_SUCCESS"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints: the session's checkpoint directory."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; scoutbook needs a shared folder")
    return d.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared work root for one run of a job."""
    return f"{work_root(spark)}/scoutbook/{label}-{uuid.uuid4().hex[:12]}"


def semi_join_null_safe(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Rows whose columns named like those of `values` match one of its rows; null matches null."""
    v = values.select(*[F.col(c).alias(f"_v_{c}") for c in values.columns]).distinct()
    cond = None
    for c in values.columns:
        e = rows[c].eqNullSafe(v[f"_v_{c}"])
        cond = e if cond is None else cond & e
    return rows.join(v, cond, "left_semi")


class VersionedTable:
    """A folder of immutable, numbered versions of one table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _versions(self) -> tuple[list[str], dict[str, str]]:
        """All folders, and for each complete version its folder.

        A write that was interrupted leaves a folder without marker, and its retry goes to a folder of
        the same version with a suffix.  Of several complete ones the first counts.
        """
        p, fs = _fs(self.spark, self.path)
        if not fs.exists(p):
            return [], {}
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
        names = [n for n in names if n.startswith("v")]
        done: dict[str, str] = {}
        for n in names:
            q, _ = _fs(self.spark, f"{self.path}/{n}/{SUCCESS}")
            if n.partition("-")[0] not in done and fs.exists(q):
                done[n.partition("-")[0]] = n
        return names, done

    def complete_versions(self) -> list[str]:
        """Names of the versions that were written to the end, oldest first."""
        return list(self._versions()[1])

    def current_version(self) -> str | None:
        return next(reversed(self.complete_versions()), None)

    def has_version(self, name: str) -> bool:
        return name in self._versions()[1]

    def read(self, version: str | None = None) -> DataFrame | None:
        _, done = self._versions()
        version = version or next(reversed(done), None)
        if version is None:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{done[version]}")

    def write(self, df: DataFrame, version: str | None = None) -> str:
        """Write df as a new version and return its name; an existing complete version is kept."""
        names, done = self._versions()
        folder = None
        if version is None:
            last = max((int(n[1:7]) for n in names if n[1:7].isdigit()), default=0)
            version = f"v{last + 1:06d}"
        elif version in done:
            return version
        elif version in names:
            # An earlier attempt of this version did not finish; never reuse its folder.
            folder = f"{version}-{uuid.uuid4().hex[:8]}"
        df.select([f.name for f in self.schema.fields]).write.parquet(f"{self.path}/{folder or version}")
        return version


class DeltaLog:
    """A table kept as a base version plus one delta for each applied batch of changes.

    Deltas are named by batch number and a complete delta is never rewritten, so a replayed batch
    changes nothing.  Folding the deltas into a new base now and then keeps their number small.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, extra: list[tuple[str, T.DataType]]):
        """extra: columns that the log keeps beside the table's own."""
        self.spark = spark
        self.schema = schema
        self.cols = [f.name for f in schema.fields]
        full = T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in extra])
        self.base = VersionedTable(spark, f"{path.rstrip('/')}/base", full)
        self.deltas = VersionedTable(spark, f"{path.rstrip('/')}/delta", full)

    @staticmethod
    def _name(n: int) -> str:
        return f"v{n:06d}"

    def has_batch(self, n: int) -> bool:
        return self.deltas.has_version(self._name(n))

    def rows_upto(self, upto: int | None = None) -> DataFrame:
        """Every row of the base and the deltas up to batch `upto` (default: every applied batch)."""
        base = [b for b in self.base.complete_versions() if upto is None or int(b[1:]) <= upto][-1]
        rows = self.base.read(base)
        for d in self.deltas.complete_versions():
            if int(d[1:]) > int(base[1:]) and (upto is None or int(d[1:]) <= upto):
                rows = rows.unionByName(self.deltas.read(d))
        return rows


class UpsertLog(DeltaLog):
    """A table kept as a base version plus one small delta per applied batch.

    Upserts here keep, per id, the version with the greatest ordering key, a rule that
    is associative and idempotent.  So a batch need not rewrite the table: it writes
    only its own winners (one row per id of the batch, with landing provenance) as a
    delta, and the table at any batch is the same max-by over the base and the deltas
    up to that batch.  Every ``compact_every`` batches the deltas are folded into a new
    base, which keeps the provenance so later deltas still order correctly against it.
    """

    PROVENANCE = [("_src", T.IntegerType()), ("landed_at", T.TimestampType()),
                  ("page_id", T.LongType()), ("position", T.IntegerType())]

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by_updated: bool):
        super().__init__(spark, path, schema, self.PROVENANCE)
        self.by_updated = by_updated

    def initialise(self, stored: DataFrame) -> None:
        if self.base.current_version() is None:
            self.base.write(tag_stored(stored.select(*self.cols)), self._name(0))

    def append(self, n: int, landed: DataFrame) -> None:
        """Write batch n's winners (landed records with page_id, position, landed_at)."""
        if self.has_batch(n):
            return
        winners = pick_current(tag_landed(landed.select(*self.cols, "landed_at", "page_id", "position")),
                               self.cols, self.by_updated, keep_provenance=True)
        self.deltas.write(winners, self._name(n))

    def current(self, upto: int | None = None, keep_provenance: bool = False) -> DataFrame:
        """The table as of batch `upto` (default: every applied batch)."""
        return pick_current(self.rows_upto(upto), self.cols, self.by_updated, keep_provenance)

    def before_and_after(self, ids: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
        """Current rows of the given ids before and after batch n, from one pass over the log.

        The rows after batch n are the rows before it merged with batch n's own delta.
        """
        ids = ids.select("id").distinct()
        before = pick_current(self.rows_upto(n - 1).join(ids, "id", "left_semi"), self.cols,
                              self.by_updated, keep_provenance=True).checkpoint()
        delta = self.deltas.read(self._name(n)).join(ids, "id", "left_semi")
        after = pick_current(before.unionByName(delta), self.cols, self.by_updated)
        return before.select(*self.cols), after

    def compact(self, n: int) -> None:
        """Fold base and deltas up to batch n into a new base (kept if it already exists)."""
        if not self.base.has_version(self._name(n)):
            self.base.write(self.current(n, keep_provenance=True), self._name(n))


class GroupReplaceLog(DeltaLog):
    """A derived table whose rows are replaced one whole group at a time.

    Tables such as per-event ratings change by recomputing the groups a batch touched.
    Each batch writes a delta with the new rows of those groups plus one marker row per
    touched group (so a group left with no rows is emptied); a reader keeps, for every
    group, the rows of the latest delta or base that wrote it.  A batch therefore writes
    only what it recomputed.  ``compact`` folds the deltas into a new base.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, group_col: str):
        super().__init__(spark, path, schema, [("_n", T.IntegerType()), ("_mark", T.BooleanType())])
        self.group = group_col

    def _tagged(self, rows: DataFrame, n: int) -> DataFrame:
        return rows.select(*self.cols).withColumn("_n", F.lit(n)).withColumn("_mark", F.lit(False))

    def initialise(self, rows: DataFrame) -> None:
        if self.base.current_version() is None:
            self.base.write(self._tagged(rows, 0), self._name(0))

    def replace(self, n: int, touched: DataFrame, rows: DataFrame) -> None:
        """Batch n's new rows for the groups in `touched` (one column named like the group)."""
        if self.has_batch(n):
            return
        marks = touched.select(*[F.col(c) if c == self.group else F.lit(None).cast(self.schema[c].dataType).alias(c)
                                 for c in self.cols]).withColumn("_n", F.lit(n)).withColumn("_mark", F.lit(True))
        self.deltas.write(self._tagged(rows, n).unionByName(marks), self._name(n))

    def current(self, upto: int | None = None) -> DataFrame:
        parts = self.rows_upto(upto)
        latest = parts.groupBy(self.group).agg(F.max("_n").alias("_latest"))
        latest = latest.withColumnRenamed(self.group, "_g")
        kept = parts.join(latest, parts[self.group].eqNullSafe(latest["_g"]) & (parts["_n"] == latest["_latest"]))
        return kept.where(~F.col("_mark")).select(*self.cols)

    def compact(self, n: int) -> None:
        if not self.base.has_version(self._name(n)):
            self.base.write(self._tagged(self.current(n), n), self._name(n))


class SumLog(DeltaLog):
    """Running sums by key, kept current by signed differences.

    What a changed row added before is subtracted, what it adds now is added, so a batch costs as much as
    it changes.  Sums are of whole numbers, which doubles and longs add exactly in any order.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], count: str):
        """schema: the keys and sums; a key is dropped when its sum `count` is 0."""
        super().__init__(spark, path, schema, [])
        self.keys, self.count = keys, count

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.cols if c not in self.keys]).select(*self.cols)

    def initialise(self, sums: DataFrame) -> None:
        if self.base.current_version() is None:
            self.base.write(sums, self._name(0))

    def change(self, n: int, before: DataFrame, after: DataFrame) -> None:
        """Replace, as batch n, what some rows added to the sums (before) by what they add now (after)."""
        if not self.has_batch(n):
            minus = before.select(*self.keys, *[(-F.col(c)).alias(c) for c in self.cols if c not in self.keys])
            sums = self._summed(minus.unionByName(after.select(*self.cols)))
            self.deltas.write(sums.where(" or ".join(f"`{c}` <> 0" for c in self.cols if c not in self.keys)), self._name(n))

    def changed_by(self, n: int) -> DataFrame:
        """Differences that batch n made."""
        return self.deltas.read(self._name(n))

    def current(self, upto: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The sums as of batch `upto`; with `only`, of keys that match one of its rows."""
        rows = self.rows_upto(upto)
        rows = rows if only is None else semi_join_null_safe(rows, only)
        return self._summed(rows).where(F.col(self.count) != 0)

    def compact(self, n: int) -> None:
        if not self.base.has_version(self._name(n)):
            self.base.write(self.current(n), self._name(n))
