"""SQL text fragments shared by the SQL statements of the plans.

The fragments are written for DuckDB, which the tests use to state what a
job returns independently of Spark.
"""

# Characters stripped from both ends of a callsign (Unicode White_Space plus
# U+001C-001F), as an RE2 character class.
EDGE_SPACE = (
    "[\\x{9}-\\x{D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def round2(x: str) -> str:
    """Round to two places on the exact binary value, ties to even."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE CAST(printf('%.2f', {x}) AS DOUBLE) + 0.0 END)"


def whole(x: str) -> str:
    """floor(x + 0.5) as integer text."""
    return f"CAST(CAST(floor({x} + 0.5) AS BIGINT) AS VARCHAR)"


def fixed(x: str, digits: int) -> str:
    """Fixed-point text with exact binary ties moved away from zero."""
    scale = {1: 4, 4: 32}[digits]
    return (
        f"printf('%.{digits}f', CASE WHEN abs({x} * {scale}) % 2 = 1 "
        f"THEN {x} + sign({x}) * 1e-9 ELSE {x} END)"
    )


POSITIONED = (
    "latitude IS NOT NULL AND longitude IS NOT NULL "
    "AND NOT isnan(latitude) AND NOT isnan(longitude)"
)

LATEST_ORDER = (
    "time_position DESC NULLS LAST, last_contact DESC NULLS LAST, "
    "latitude DESC NULLS LAST, longitude DESC NULLS LAST, "
    "baro_altitude DESC NULLS LAST, geo_altitude DESC NULLS LAST, "
    "velocity DESC NULLS LAST, true_track DESC NULLS LAST, "
    "vertical_rate DESC NULLS LAST, on_ground DESC NULLS LAST, "
    "callsign DESC NULLS LAST, origin_country DESC NULLS LAST"
)


# The best row of each aircraft and position time.
FIXES = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
    f"PARTITION BY icao24, time_position ORDER BY {LATEST_ORDER}) AS rn "
    f"FROM flight_states WHERE {POSITIONED}) WHERE rn = 1"
)


# Tie-break among rows equal in all ranking columns: newest ingestion first.
HISTORY_TIES = (
    "ingest_ts DESC NULLS LAST, sensors DESC NULLS LAST, squawk DESC NULLS LAST, "
    "spi DESC NULLS LAST, position_source DESC NULLS LAST, category DESC NULLS LAST"
)


def latest(source: str, ties: str = HISTORY_TIES) -> str:
    """Latest positioned row per icao24 of ``source`` (a table or subquery)."""
    order = LATEST_ORDER + (", " + ties if ties else "")
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
        f"PARTITION BY icao24 ORDER BY {order}) AS rn "
        f"FROM {source} WHERE {POSITIONED}) WHERE rn = 1"
    )


def flights(source: str, ties: str = HISTORY_TIES) -> str:
    """Live-view display records over ``source``."""
    return (
        "SELECT coalesce(icao24, '') AS icao24, "
        f"regexp_replace(coalesce(callsign, ''), '^{EDGE_SPACE}+|{EDGE_SPACE}+$', '', 'g') AS callsign, "
        "coalesce(origin_country, '') AS origin_country, "
        "latitude AS lat, longitude AS lon, "
        f"{round2('baro_altitude')} AS altitude, {round2('geo_altitude')} AS geo_altitude, "
        f"{round2('velocity')} AS velocity, {round2('true_track')} AS heading, "
        f"{round2('vertical_rate')} AS vertical_rate, "
        "coalesce(on_ground, false) AS on_ground, time_position "
        f"FROM ({latest(source, ties)})"
    )


LIVE = flights("flight_states")


# Lenient JSON typing in SQL: text holding an integer, or a decimal number.
INTEGER_TEXT = "[+-]?[0-9]+"
NUMBER_TEXT = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def json_value(e: str, sql_type: str, containers: bool = True, arrays_only: bool = False) -> str:
    """One JSON value ``e`` converted to ``sql_type`` by the lenient rules."""
    t = f"json_type({e})"
    s = f"json_extract_string({e}, '$')"
    if arrays_only:
        return f"(CASE WHEN {t} = 'ARRAY' THEN CAST({e} AS VARCHAR) END)"
    if sql_type == "VARCHAR":
        extra = f" WHEN {t} IN ('ARRAY', 'OBJECT') THEN CAST({e} AS VARCHAR)" if containers else ""
        return f"(CASE WHEN {t} = 'VARCHAR' THEN {s}{extra} END)"
    if sql_type in ("BIGINT", "INTEGER"):
        d = f"CAST({e} AS DOUBLE)"
        return (
            f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST({e} AS VARCHAR) AS {sql_type}) "
            f"WHEN {t} = 'DOUBLE' AND {d} = floor({d}) THEN TRY_CAST({d} AS {sql_type}) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{INTEGER_TEXT}') THEN TRY_CAST({s} AS {sql_type}) END)"
        )
    if sql_type == "DOUBLE":
        return (
            f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({e} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{NUMBER_TEXT}') THEN TRY_CAST({s} AS DOUBLE) END)"
        )
    if sql_type == "BOOLEAN":
        return f"(CASE WHEN {t} = 'BOOLEAN' THEN CAST({e} AS BOOLEAN) END)"
    raise ValueError(sql_type)
