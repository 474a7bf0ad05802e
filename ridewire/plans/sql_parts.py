"""SQL fragments for the reference queries that check the jobs.

The reference queries run in DuckDB over the same tables, registered as views under
their table names.  They restate each job's definition independently of the Spark
code, so a test comparing the two catches errors in either.
"""

from __future__ import annotations


def wide(c: str) -> str:
    """A float column widened to double."""
    return f"CAST(CAST({c} AS FLOAT) AS DOUBLE)"


def in_box(lon: str, lat: str) -> str:
    return (f"(CASE WHEN {lon} IS NULL OR {lat} IS NULL THEN NULL ELSE "
            f"({wide(lon)} BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE) AND "
            f"({wide(lat)} BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE) END)")


def cell(lon: str, lat: str) -> str:
    return (f"(CASE WHEN isnan({wide(lon)}) OR isnan({wide(lat)}) OR abs({wide(lon)}) > 10000 "
            f"OR abs({wide(lat)}) > 10000 THEN NULL ELSE CAST("
            f"floor((74.05::DOUBLE - abs({wide(lon)})) / 0.0014::DOUBLE) + "
            f"250 * floor((41.0::DOUBLE - {wide(lat)}) / 0.00125::DOUBLE) AS INTEGER) END)")


def centre_lon(c: str) -> str:
    return (f"(-CAST(74.05::DOUBLE - ({c} % 250) * 0.0014::DOUBLE - 0.0007::DOUBLE AS FLOAT))")


def centre_lat(c: str) -> str:
    return (f"CAST(41.0::DOUBLE - (({c} - {c} % 250) // 250) * 0.00125::DOUBLE "
            f"- 0.000625::DOUBLE AS FLOAT)")


def ride_time(c: str) -> str:
    """A ride time text as a timestamp, null unless exactly yyyy-MM-dd HH:mm:ss."""
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)")
