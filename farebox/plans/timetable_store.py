"""The loaded timetable, kept up to date archive by archive.

A new archive is conformed, checked and merged on its own. Foreign keys are looked up in
the stored tables, whose rows carry the archive that first loaded their key, so earlier
archives are not read again, and only the buckets of a table that new keys fall in are
written. The tables are those of a full load of everything landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import static as ST
from farebox.sources.buckets import BucketedTables, State, bucket_of

ARCHIVE = ["feed_id", "archive"]


@dataclass
class TimetableStore:
    """Timetable tables below ``out_dir``; ``keep_states`` is for how many loads readers of earlier tables are left alone."""

    spark: SparkSession
    out_dir: str
    buckets: int = 16
    keep_states: int = 2

    def __post_init__(self):
        self.tables = BucketedTables(self.spark, self.out_dir)

    def _latest(self) -> tuple[int, State]:
        done = self.tables.updates()
        return (done[-1], self.tables.state(done[-1])) if done else (-1, State())

    def load(self, rows: DataFrame, sources: DataFrame) -> DataFrame:
        """Take in the archives among ``rows`` that are not loaded yet; returns the load report of all archives.

        An archive counts as whole as it has landed. If one has gained rows since it was loaded, or one lands
        that was fetched before another that is loaded, the order of loading changes and everything is loaded anew.
        """
        # one row per archive
        landed = {(r.feed_id, r.archive): [r.fetched, r.rows] for r in rows.groupBy(*ARCHIVE).agg(
            F.unix_micros(F.min("fetched_at")).alias("fetched"), F.count("*").alias("rows")).collect()}
        number, state = self._latest()
        known = {(p["feed_id"], p["archive"]): [p["fetched"], p["rows"]] for p in state.progress}
        new = landed.keys() - known.keys()
        newest = max(((fetched, archive) for (_, archive), (fetched, _) in known.items()), default=None)
        if any(landed.get(a) != what for a, what in known.items()) or (newest and any((landed[a][0], a[1]) <= newest for a in new)):
            state, new = State(), set(landed)
        if new or number < 0:
            state = state.copy()
            ids = self.spark.createDataFrame(sorted(new), f"feed_id {rows.schema['feed_id'].dataType.simpleString()}, archive string")
            # the list of paths is pushed down to the files
            fresh = rows.where(F.col("archive").isin(sorted({archive for _, archive in new}))).join(F.broadcast(ids), ARCHIVE, "left_semi")
            self._load(state, fresh, sources, number + 1)
            state.progress = [{"feed_id": f, "archive": a, "fetched": fetched, "rows": n} for (f, a), (fetched, n) in landed.items()]
            self.tables.commit(number + 1, state)
            self.tables.keep(self.keep_states)
        return self.tables.read(state, "load_report")

    def _load(self, state: State, rows: DataFrame, sources: DataFrame, number: int) -> None:
        # stored by table, so that each table's rows are read once and without the others
        parts = f"{self.out_dir}/landed/{number}"
        chosen = ST.chosen_rows(rows)
        chosen.write.mode("overwrite").partitionBy("table_name").parquet(parts)
        chosen = self.spark.read.schema(chosen.schema).parquet(parts)
        reports = []
        for spec in ST.TABLES:
            parents = {r.parent: self.first_loaded(state, r.parent) for r in spec.references}
            loaded = ST.load_table(ST.conform(chosen, spec, sources), spec, parents)
            loaded.hold(loaded.checked)
            self._merge(state, spec, loaded)
            refused = (F.size("reasons") > 0) | (F.size("missing") > 0)
            report = loaded.checked.groupBy(*ARCHIVE, "table_name").agg(
                F.count("*").alias("rows_read"), F.count_distinct(F.when(refused, F.col("row_pos"))).alias("rows_rejected"))
            rejected = loaded.rejected.select(*ST.ROW_ID, "reasons", "missing")
            part = State()
            self.tables.write(part, {"load_report": report.withColumn("bucket", F.lit(number)), "rejected_rows": rejected.withColumn("bucket", F.lit(number))})
            reports.append(part)
            loaded.release()
        for part in reports:
            state.add(part)

    def _merge(self, state: State, spec: ST.TableSpec, loaded: ST.LoadedTable) -> None:
        """The last valid row of each key wins; its key keeps the archive that loaded it first."""
        rows = ST.typed(loaded.valid, spec).withColumn("first_loaded", ST.archive_order())
        touched = {r.bucket for r in rows.select(bucket_of(list(spec.key), self.buckets).alias("bucket")).distinct().collect()}
        if spec.name in state.schemas:
            rows = self.tables.read(state, spec.name, touched).unionByName(rows)
        values = [c for c in rows.columns if c not in (*spec.key, "first_loaded")]
        merged = rows.groupBy(*spec.key).agg(F.max_by(F.struct(*values), ST.load_order()).alias("w"), F.min("first_loaded").alias("first_loaded"))
        merged = merged.select(*spec.key, "w.*", "first_loaded", bucket_of(list(spec.key), self.buckets).alias("bucket"))
        part = State()
        self.tables.write(part, {spec.name: merged})
        state.forget(spec.name, touched)
        state.add(part)

    def first_loaded(self, state: State, name: str) -> DataFrame:
        """The keys of a table with the archive that loaded each first."""
        return self.tables.read(state, name).select(*ST.SPECS[name].key, "first_loaded.fetched_at", "first_loaded.archive")

    def table(self, name: str) -> DataFrame:
        """The loaded ``timetable_<name>`` table."""
        return self.tables.read(self._latest()[1], name).select(*ST.SPECS[name].column_names)
