"""Static timetable loading: members, conforming, validation and keyed replace.

Input is ``gtfs_feed_rows``: one row per data row of every member of every
landed archive, with the header-to-cell map as read from the CSV file.

Rules, in load order (archives by ``fetched_at`` then path; rows by
``row_pos``):

* a member's base name is the text after its last ``/``; among copies with
  the same base name in one archive, the highest ``member_pos`` is read;
* header names lose one leading byte-order mark; cells bind by header name,
  missing or empty cells are NULL, other text is kept exactly;
* stops, trips and shapes carry the agency configured for the feed;
* each row is checked for type, not-null, length and range rules and then
  for foreign keys against the valid rows of this and earlier archives;
* valid rows replace earlier rows with the same key; keys missing from a
  later archive remain.

Everything is a DataFrame expression.  Load order is a struct compared
directly, so no global sort or unpartitioned window is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"

# Column kinds: ("text", max_length), ("small",) tinyint code, ("int",) 32-bit,
# ("dec7",) decimal(10,7), ("dec3",) decimal(10,3), ("date",) yyyyMMdd.
TEXT64 = ("text", 64)
TEXT255 = ("text", 255)
SMALL = ("small",)
INT = ("int",)
DEC7 = ("dec7",)
DEC3 = ("dec3",)
DATE = ("date",)


@dataclass(frozen=True)
class Reference:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, tuple], ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    inject_agency: bool = False
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def member(self) -> str:
        return f"{self.name}.txt"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, column: str) -> tuple:
        return dict(self.columns)[column]


AGENCY = TableSpec(
    "agency",
    (("agency_id", TEXT64), ("agency_name", TEXT255), ("agency_url", TEXT255),
     ("agency_timezone", TEXT64), ("agency_lang", ("text", 16)), ("agency_phone", TEXT64),
     ("agency_fare_url", TEXT255), ("agency_email", TEXT255)),
    key=("agency_id",),
    required=("agency_id", "agency_name", "agency_url", "agency_timezone"),
)

STOPS = TableSpec(
    "stops",
    (("agency_id", TEXT64), ("stop_id", TEXT64), ("stop_code", TEXT64), ("stop_name", TEXT255),
     ("stop_desc", TEXT255), ("stop_lat", DEC7), ("stop_lon", DEC7), ("zone_id", TEXT64),
     ("stop_url", TEXT255), ("location_type", SMALL), ("parent_station", TEXT64),
     ("wheelchair_boarding", SMALL), ("platform_code", TEXT64)),
    key=("stop_id",),
    required=("stop_id", "stop_name", "stop_lat", "stop_lon"),
    inject_agency=True,
    references=(Reference(("agency_id",), "agency", ("agency_id",)),),
)

ROUTES = TableSpec(
    "routes",
    (("route_id", TEXT64), ("agency_id", TEXT64), ("route_short_name", TEXT64),
     ("route_long_name", TEXT255), ("route_desc", TEXT255), ("route_type", INT),
     ("route_url", TEXT255), ("route_color", ("text", 6)), ("route_text_color", ("text", 6))),
    key=("route_id", "agency_id"),
    required=("route_id", "agency_id", "route_type"),
    references=(Reference(("agency_id",), "agency", ("agency_id",)),),
)

_DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

CALENDAR = TableSpec(
    "calendar",
    (("service_id", TEXT64), *[(d, SMALL) for d in _DAYS], ("start_date", DATE), ("end_date", DATE)),
    key=("service_id",),
    required=("service_id", *_DAYS, "start_date", "end_date"),
)

CALENDAR_DATES = TableSpec(
    "calendar_dates",
    (("service_id", TEXT64), ("date", DATE), ("exception_type", SMALL)),
    key=("service_id", "date"),
    required=("service_id", "date", "exception_type"),
)

TRIPS = TableSpec(
    "trips",
    (("route_id", TEXT64), ("agency_id", TEXT64), ("service_id", TEXT64), ("trip_id", TEXT64),
     ("trip_headsign", TEXT255), ("trip_short_name", TEXT64), ("direction_id", SMALL),
     ("block_id", TEXT64), ("shape_id", TEXT64), ("wheelchair_accessible", SMALL),
     ("bikes_allowed", SMALL)),
    key=("trip_id",),
    required=("route_id", "agency_id", "service_id", "trip_id"),
    inject_agency=True,
    references=(Reference(("route_id", "agency_id"), "routes", ("route_id", "agency_id")),),
)

STOP_TIMES = TableSpec(
    "stop_times",
    (("trip_id", TEXT64), ("arrival_time", ("text", 8)), ("departure_time", ("text", 8)),
     ("stop_id", TEXT64), ("stop_sequence", INT), ("stop_headsign", TEXT255),
     ("pickup_type", SMALL), ("drop_off_type", SMALL), ("shape_dist_traveled", DEC3),
     ("timepoint", SMALL)),
    key=("trip_id", "stop_sequence"),
    required=("trip_id", "stop_id", "stop_sequence"),
    references=(Reference(("trip_id",), "trips", ("trip_id",)),
                Reference(("stop_id",), "stops", ("stop_id",))),
)

SHAPES = TableSpec(
    "shapes",
    (("agency_id", TEXT64), ("shape_id", TEXT64), ("shape_pt_lat", DEC7), ("shape_pt_lon", DEC7),
     ("shape_pt_sequence", INT), ("shape_dist_traveled", DEC3)),
    key=("agency_id", "shape_id", "shape_pt_sequence"),
    required=("agency_id", "shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence"),
    inject_agency=True,
    references=(Reference(("agency_id",), "agency", ("agency_id",)),),
)

# Parents first: a table's references point only at tables earlier in this list.
TABLES: tuple[TableSpec, ...] = (AGENCY, STOPS, ROUTES, CALENDAR, CALENDAR_DATES, TRIPS, STOP_TIMES, SHAPES)
SPECS = {t.name: t for t in TABLES}
KNOWN_MEMBERS = [t.member for t in TABLES]
#: Tables that hold most rows of a timetable; they are never persisted whole.
LARGE = ("stop_times", "shapes")

ROW_ID = ["feed_id", "archive", "table_name", "row_pos"]


# --- members ---------------------------------------------------------------

def base_name(member: Column) -> Column:
    return F.substring_index(member, "/", -1)


def archive_members(rows: DataFrame) -> DataFrame:
    """One row per (feed, archive, base name): the copy read and how many exist."""
    members = rows.select("feed_id", "archive", "member", "member_pos").distinct()
    return (
        members.withColumn("base_name", base_name(F.col("member")))
        .groupBy("feed_id", "archive", "base_name")
        .agg(
            F.max_by("member", "member_pos").alias("member"),
            F.count("*").cast("int").alias("copies"),
        )
        .withColumn("known", F.col("base_name").isin(KNOWN_MEMBERS))
    )


def _known_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("base_name", base_name(F.col("member"))).filter(F.col("base_name").isin(KNOWN_MEMBERS))


def chosen_members(rows: DataFrame) -> DataFrame:
    """Per archive and known member, the position of the copy that is read."""
    return _known_rows(rows).groupBy("feed_id", "archive", "base_name").agg(F.max("member_pos").alias("member_pos"))


def chosen_rows(rows: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Rows of the copy read for every known member, tagged with ``table_name``.

    The copy is found by an aggregate over member positions, one row per member
    of an archive, which goes to all tasks, so the rows are neither dealt nor sorted.
    ``members`` passes it if it is known already.
    """
    return (
        _known_rows(rows).join(F.broadcast(members or chosen_members(rows)), ["feed_id", "archive", "base_name", "member_pos"], "left_semi")
        .withColumn("table_name", F.regexp_replace("base_name", r"\.txt$", ""))
    )


def _q(name: str) -> str:
    return f"`{name}`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def cell_sql(name: str) -> str:
    """SQL for the cell under header ``name``; the first header may carry a byte-order mark."""
    return f"coalesce(try_element_at(fields, {_lit(name)}), try_element_at(fields, {_lit(BOM + name)}))"


def cell(name: str) -> Column:
    return F.expr(cell_sql(name))


def csv_cells(chosen: DataFrame) -> DataFrame:
    """One row per data row and header cell, header names without the mark."""
    return chosen.select(
        "feed_id", "archive", "table_name", "row_pos",
        F.explode("fields").alias("column_name", "value"),
    ).withColumn("column_name", F.regexp_replace("column_name", "^" + BOM, ""))


# --- conforming ------------------------------------------------------------

def configured_agency(sources: DataFrame) -> DataFrame:
    return sources.select(F.col("source_id").alias("feed_id"), F.col("agency_id").alias("configured_agency_id"))


def conform(chosen: DataFrame, spec: TableSpec, sources: DataFrame | None = None) -> DataFrame:
    """Rows of one table bound by header name; missing or empty cells are NULL.

    For tables that carry the configured agency, ``file_agency_id`` keeps the
    file's cell and ``agency_id`` is the feed's configured value.

    Cells come out of a generator (``inline``), so each is looked up once; as plain
    columns, Spark would repeat the lookup wherever a later filter mentions the cell.
    """
    rows = chosen.filter(F.col("table_name") == spec.name)
    cols = []
    for name in spec.column_names:
        if spec.inject_agency and name == "agency_id":
            continue
        cols.append(f"nullif({cell_sql(name)}, '') AS {_q(name)}")
    base = ["feed_id", "archive", "fetched_at", "table_name", "row_pos"]
    if spec.inject_agency:
        if sources is None:
            raise ValueError(f"{spec.name} needs the source catalog for its agency id")
        out = rows.selectExpr(*base, _once(f"nullif({cell_sql('agency_id')}, '') AS file_agency_id", *cols))
        out = out.join(configured_agency(sources), "feed_id", "left").withColumnRenamed(
            "configured_agency_id", "agency_id")
        return out.select(*base, "file_agency_id", *spec.column_names)
    return rows.selectExpr(*base, _once(*cols))


def _once(*columns: str) -> str:
    return f"inline(array(struct({', '.join(columns)})))"


# --- types and constraints -------------------------------------------------

_INT_RE = r"^ *[+-]?[0-9]+ *$"
_DEC_RE = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"
_DATE_RE = r"^ *[0-9]{8} *$"


def type_ok_sql(value: str, kind: tuple) -> str:
    """SQL that is true when a non-NULL value converts to its column kind."""
    k = kind[0]
    if k in ("small", "int"):
        return f"({value} RLIKE {_lit(_INT_RE)})"
    if k in ("dec7", "dec3"):
        return f"({value} RLIKE {_lit(_DEC_RE)})"
    if k == "date":
        return f"({value} RLIKE {_lit(_DATE_RE)} AND try_to_date(trim({value}), 'yyyyMMdd') IS NOT NULL)"
    return "true"


def parsed_sql(value: str, kind: tuple) -> str:
    """SQL for the typed value; decimals are rounded half up to their scale."""
    k = kind[0]
    if k in ("small", "int"):
        return f"try_cast(try_cast(trim({value}) AS decimal(38,0)) AS int)"
    if k == "dec7":
        return f"try_cast(round(try_cast(trim({value}) AS decimal(38,18)), 7) AS decimal(10,7))"
    if k == "dec3":
        return f"try_cast(round(try_cast(trim({value}) AS decimal(38,18)), 3) AS decimal(10,3))"
    if k == "date":
        return f"try_to_date(trim({value}), 'yyyyMMdd')"
    return value


def range_ok_sql(value: str, kind: tuple) -> str:
    """SQL that is true when a well-typed value fits its column."""
    k = kind[0]
    if k == "small":
        return f"coalesce(try_cast(trim({value}) AS decimal(38,0)) BETWEEN -128 AND 127, false)"
    if k == "int":
        return f"coalesce(try_cast(trim({value}) AS decimal(38,0)) BETWEEN -2147483648 AND 2147483647, false)"
    if k in ("dec7", "dec3"):
        scale, bound = (7, 1000) if k == "dec7" else (3, 10 ** 7)
        return f"coalesce(abs(round(try_cast(trim({value}) AS decimal(38,18)), {scale})) < {bound}, false)"
    return "true"


def reasons_sql(spec: TableSpec) -> str:
    """SQL for the sorted ``rule:column`` names of every rule a conformed row breaks."""
    checks = []
    for name, kind in spec.columns:
        c = _q(name)
        if name in spec.required:
            checks.append(f"CASE WHEN {c} IS NULL THEN 'null:{name}' END")
        if kind[0] == "text":
            checks.append(f"CASE WHEN length({c}) > {kind[1]} THEN 'length:{name}' END")
        else:
            ok = type_ok_sql(c, kind)
            checks.append(f"CASE WHEN {c} IS NOT NULL AND NOT {ok} THEN 'type:{name}' END")
            if kind[0] != "date":
                checks.append(f"CASE WHEN {c} IS NOT NULL AND {ok} AND NOT {range_ok_sql(c, kind)} "
                              f"THEN 'range:{name}' END")
    return f"array_sort(array_compact(array({', '.join(checks)})))"


def reasons(spec: TableSpec) -> Column:
    return F.expr(reasons_sql(spec))


def checked(conformed: DataFrame, spec: TableSpec) -> DataFrame:
    """Adds the rules that each row breaks, worked out once per row."""
    return conformed.select("*", F.explode(F.array(reasons(spec))).alias("reasons"))


def type_failures(conformed: DataFrame, spec: TableSpec) -> DataFrame | None:
    """One row per non-empty cell that does not convert to its declared type."""
    typed_cols = [(n, k) for n, k in spec.columns if k[0] != "text"]
    if not typed_cols:
        return None
    cells = ", ".join(
        f"named_struct('column_name', '{n}', 'value', {_q(n)}, 'ok', {type_ok_sql(_q(n), k)})"
        for n, k in typed_cols
    )
    return (
        conformed.selectExpr(*ROW_ID, f"explode(array({cells})) AS c")
        .filter("c.value IS NOT NULL AND NOT c.ok")
        .select(*ROW_ID, "c.column_name", "c.value")
    )


def typed(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Conformed rows with every column converted to its declared type."""
    cols = [f"{parsed_sql(_q(n), k)} AS {_q(n)}" for n, k in spec.columns]
    return valid.selectExpr("feed_id", "archive", "fetched_at", "row_pos", *cols)


# --- foreign keys ----------------------------------------------------------

def archive_order() -> Column:
    return F.struct(F.col("fetched_at"), F.col("archive"))


def load_order() -> Column:
    return F.struct(F.col("fetched_at"), F.col("archive"), F.col("row_pos"))


def absent_parents(rows: DataFrame, reference: Reference, parent: DataFrame) -> DataFrame:
    """The keys that rows of each archive refer to although no valid parent row with them was loaded by then.

    A parent exists for a row when a valid parent row with that key came from
    this archive or an earlier one; keys are never removed by later loads, so
    the first archive that loaded the key decides.
    """
    keys = list(reference.columns)
    first = parent.groupBy(*[F.col(p).alias(c) for p, c in zip(reference.parent_columns, keys)]).agg(F.min(archive_order()).alias("first_loaded"))
    asked = rows.select(*keys, "fetched_at", "archive").dropna(subset=keys).distinct()
    return asked.join(first, keys, "left").where(F.col("first_loaded").isNull() | (F.col("first_loaded") > archive_order())).drop("first_loaded")


@dataclass
class LoadedTable:
    """Conformed rows of a table with constraint reasons and missing parents (``checked``); ``held`` lists what is persisted for it."""

    spec: TableSpec
    checked: DataFrame
    held: list[DataFrame] = field(default_factory=list)

    @property
    def valid(self) -> DataFrame:
        return self.checked.filter((F.size("reasons") == 0) & (F.size("missing") == 0)).drop("reasons", "missing")

    @cached_property
    def rejected(self) -> DataFrame:
        return self.checked.filter((F.size("reasons") > 0) | (F.size("missing") > 0))

    def hold(self, df: DataFrame) -> DataFrame:
        self.held.append(df.persist())
        return df

    def release(self) -> None:
        for df in self.held:
            df.unpersist()


def load_table(conformed: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> LoadedTable:
    """Checks conformed rows and adds ``missing``: the parent tables a row refers to that were not loaded yet.

    A NULL reference passes, and rows that already break a constraint are not
    checked. Keys without a parent are few as a rule. They are found first and
    stored, so that Spark knows their size and need not deal all rows by each
    reference to look them up.
    """
    rows = checked(conformed, spec)
    loaded = LoadedTable(spec, rows)
    out, flags = rows, []
    for i, ref in enumerate(spec.references):
        absent = loaded.hold(absent_parents(conformed, ref, parents[ref.parent]))
        absent.count()
        absent = absent.select(*[F.col(c).alias(f"_p{i}_{c}") for c in absent.columns], F.lit(True).alias(f"_m{i}"))
        same = F.lit(True)
        for c in (*ref.columns, "fetched_at", "archive"):
            same = same & F.col(c).eqNullSafe(F.col(f"_p{i}_{c}"))
        out = out.join(absent, same, "left")
        flags.append(F.when((F.size("reasons") == 0) & F.col(f"_m{i}"), F.lit(ref.parent)))
    missing = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
    loaded.checked = out.select(*rows.columns, missing.alias("missing"))
    return loaded


#: Tables that others refer to. They are read again for each reference.
PARENTS = {r.parent for t in TABLES for r in t.references}


def validate(chosen: DataFrame, sources: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> LoadedTable:
    """Conform and check one table against the valid rows of its ``parents``.

    Persisted (and recomputed from lineage if an executor is lost) are tables
    that others refer to, and the rejected rows of all; the large tables,
    stop times and shapes, are not.
    """
    loaded = load_table(conform(chosen, spec, sources), spec, parents)
    loaded.hold(loaded.checked if spec.name in PARENTS else loaded.rejected)
    return loaded


def replace_by_key(valid: DataFrame, spec: TableSpec, provenance: bool = False) -> DataFrame:
    """The last valid row per key in load order supplies every column.

    Few keys repeat, so rows are dealt by key at once instead of being sorted and combined before that too.
    """
    typed_rows = typed(valid, spec).withColumn("_order", load_order()).repartition(*spec.key)
    keep = [*spec.column_names]
    if provenance:
        keep += ["feed_id", "archive", "row_pos"]
    winner = typed_rows.groupBy(*spec.key).agg(
        F.max_by(F.struct(*[c for c in keep if c not in spec.key]), "_order").alias("w")
    )
    return winner.select(*spec.key, "w.*").select(*keep)


# Reference SQL (DuckDB dialect) stating what the per-member row counts are.
STATIC_ROW_COUNTS_SQL = """
WITH m AS (
    SELECT feed_id, archive, member_pos, regexp_extract(member, '[^/]*$') AS base_name FROM gtfs_feed_rows
), chosen AS (
    SELECT feed_id, archive, base_name, max(member_pos) AS member_pos FROM m GROUP BY ALL
)
SELECT m.feed_id, m.archive, regexp_replace(m.base_name, '\\.txt$', '') AS table_name, count(*) AS rows
FROM m JOIN chosen USING (feed_id, archive, base_name, member_pos)
WHERE m.base_name IN ('agency.txt', 'stops.txt', 'routes.txt', 'calendar.txt', 'calendar_dates.txt',
                      'trips.txt', 'stop_times.txt', 'shapes.txt')
GROUP BY ALL
"""
