"""Differences between successive timetable archives of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators import static as ST


def _texts(chosen: DataFrame, spec: ST.TableSpec) -> DataFrame:
    """Rows of one table with their key and their other columns as an array of texts."""
    own = [c for c in spec.column_names if not (spec.inject_agency and c == "agency_id")]
    key = [c for c in spec.key if c in own]
    text = {c: f"nullif({ST.cell_sql(c)}, '')" for c in own}
    values = ", ".join(text[c] for c in sorted(own) if c not in key)
    return chosen.filter(F.col("table_name") == spec.name).selectExpr(
        "feed_id", "archive", "table_name", "row_pos", f"{text[key[0]]} AS key_1",
        f"{text[key[1]] if len(key) > 1 else 'CAST(NULL AS string)'} AS key_2", f"array({values}) AS cells")


def timetable_changes(rows: DataFrame) -> DataFrame:
    """One row per key that an archive adds, removes or changes against the feed's archive before it.

    Every row is sent to the comparison of its own archive and to that of the
    next one, so a single grouping by key compares all archives of all tables.
    A table that one of the two archives lacks is not compared.
    """
    chosen = ST.chosen_rows(rows)
    archives = rows.groupBy("feed_id", "archive").agg(F.min("fetched_at").alias("fetched_at"))
    order = Window.partitionBy("feed_id").orderBy("fetched_at", "archive")
    steps = archives.select("feed_id", "archive", F.lag("archive").over(order).alias("previous_archive")).dropna()
    present = chosen.select("feed_id", "archive", "table_name").distinct()
    compared = steps.join(present, ["feed_id", "archive"]).join(
        present.withColumnRenamed("archive", "previous_archive"), ["feed_id", "previous_archive", "table_name"])
    sides = compared.select("feed_id", "table_name", F.col("archive").alias("into"), "previous_archive", F.explode(F.array(
        F.struct(F.col("archive"), F.lit(True).alias("new")),
        F.struct(F.col("previous_archive").alias("archive"), F.lit(False).alias("new")))).alias("side")).select("*", "side.*").drop("side")

    tables = None
    for spec in ST.TABLES:
        part = _texts(chosen, spec)
        tables = part if tables is None else tables.unionByName(part)

    def last(new: bool):
        return F.max_by(F.when(F.col("new") == new, F.col("cells")), F.when(F.col("new") == new, F.col("row_pos")))

    pairs = tables.join(sides, ["feed_id", "archive", "table_name"]).groupBy(
        "feed_id", "into", "previous_archive", "table_name", "key_1", "key_2").agg(last(False).alias("old"), last(True).alias("new"))
    differs = pairs.filter(~F.col("old").eqNullSafe(F.col("new")))
    names = F.create_map(*[x for s in ST.TABLES for x in (F.lit(s.name), F.array(*[
        F.lit(c) for c in sorted(s.column_names) if c not in s.key and not (s.inject_agency and c == "agency_id")]))])
    changed = F.filter(names[F.col("table_name")], lambda c, i: ~F.get("old", i).eqNullSafe(F.get("new", i)))
    return differs.select(
        "feed_id", F.col("into").alias("archive"), "previous_archive", "table_name", "key_1", "key_2",
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
        F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
