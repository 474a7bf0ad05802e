"""Geofence and map-grid expressions.

The city box is split into a grid of cells of roughly 100 m, numbered row by row from
the north-west corner starting at 0, 250 cells per row.  Each formula is written once,
as SQL text, and used both as a DataFrame column and as the body of a SQL function, so
the two forms cannot drift apart.  Inputs are read as 32-bit floats and widened to
double before any arithmetic, which is what the cell ids are defined on.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bounding box of the city in degrees: west and east longitude, north and south
# latitude; then the longitude and latitude step of one cell and the cells per row.
LON_WEST = -74.05
LON_EAST = -73.7
LAT_NORTH = 41.0
LAT_SOUTH = 40.5
DELTA_LON = 0.0014
DELTA_LAT = 0.00125
CELLS_PER_ROW = 250

# Beyond this coordinate magnitude a cell id no longer fits a 32-bit integer, so the
# cell is null.
MAX_MAGNITUDE = 10000.0

_WIDE = "CAST(CAST({c} AS FLOAT) AS DOUBLE)"

# true when the point lies in the box, bounds included; null for a null input,
# false for NaN (NaN sorts above every number, so one bound test fails).
IN_BOX_SQL = (
    "CASE WHEN {lon} IS NULL OR {lat} IS NULL THEN NULL ELSE "
    "({wlon} BETWEEN -74.05D AND -73.7D) AND ({wlat} BETWEEN 40.5D AND 41.0D) END"
)

# Cell id of a point; null for null, NaN, or a magnitude above MAX_MAGNITUDE.
CELL_SQL = (
    "CASE WHEN isnan({wlon}) OR isnan({wlat}) OR abs({wlon}) > 10000D "
    "OR abs({wlat}) > 10000D THEN NULL ELSE CAST("
    "floor((74.05D - abs({wlon})) / 0.0014D) + 250 * floor((41.0D - {wlat}) / 0.00125D)"
    " AS INT) END"
)

# Centre of a cell.  x and y use truncating remainder and division, so negative
# ids keep their sign; the sums run in double and are rounded to 32-bit float.
CENTRE_LON_SQL = (
    "CASE WHEN {cell} IS NULL THEN NULL ELSE "
    "-CAST(74.05D - ({cell} % 250) * 0.0014D - 0.0007D AS FLOAT) END"
)
CENTRE_LAT_SQL = (
    "CASE WHEN {cell} IS NULL THEN NULL ELSE "
    "CAST(41.0D - (({cell} - {cell} % 250) div 250) * 0.00125D - 0.000625D AS FLOAT) END"
)


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _point_sql(template: str, lon: str, lat: str) -> str:
    lon_ref, lat_ref = _name(lon), _name(lat)
    return template.format(lon=lon_ref, lat=lat_ref,
                           wlon=_WIDE.format(c=lon_ref), wlat=_WIDE.format(c=lat_ref))


def in_box(lon: str, lat: str) -> Column:
    """Whether the point (lon, lat) lies in the city box, bounds included."""
    return F.expr(_point_sql(IN_BOX_SQL, lon, lat))


def grid_cell(lon: str, lat: str) -> Column:
    """Grid cell id of (lon, lat), with no range check (a point outside the box still
    gets an id, e.g. (0, 0) gives 8252892)."""
    return F.expr(_point_sql(CELL_SQL, lon, lat))


def centre_lon(cell: str) -> Column:
    """Longitude of the centre of a cell id column."""
    return F.expr(CENTRE_LON_SQL.format(cell=_name(cell)))


def centre_lat(cell: str) -> Column:
    """Latitude of the centre of a cell id column."""
    return F.expr(CENTRE_LAT_SQL.format(cell=_name(cell)))


def register_sql_functions(spark: SparkSession) -> None:
    """Make isInNYC, toCellId and toCoords callable by name from SQL.

    They are SQL functions, so Catalyst inlines them into generated code on tables and
    streams alike; no Python runs per row.
    """
    point = dict(lon="lon", lat="lat", wlon="CAST(lon AS DOUBLE)", wlat="CAST(lat AS DOUBLE)")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION isInNYC(lon FLOAT, lat FLOAT) "
        f"RETURNS BOOLEAN RETURN {IN_BOX_SQL.format(**point)}")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION toCellId(lon FLOAT, lat FLOAT) "
        f"RETURNS INT RETURN {CELL_SQL.format(**point)}")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION toCoords(cell INT) "
        "RETURNS STRUCT<lon: FLOAT, lat: FLOAT> RETURN CASE WHEN cell IS NULL THEN NULL "
        f"ELSE named_struct('lon', {CENTRE_LON_SQL.format(cell='cell')}, "
        f"'lat', {CENTRE_LAT_SQL.format(cell='cell')}) END")
