"""DuckDB expressions shared by the reference SQL of the jobs.

The reference statements restate what each job computes in plain SQL (join,
then aggregate; one global window) so that the Spark plans, which aggregate
before joining and avoid global windows, can be checked independently.  Instants
are handled as epoch microseconds so that no session time zone is involved.
"""

from __future__ import annotations


def ts_from_canonical(text: str) -> str:
    """Instant of a ``YYYY-MM-DD HH:MM:SS+HH:MM`` text, as a naive UTC timestamp."""
    return f"make_timestamp(epoch_us(try_strptime({text}, '%Y-%m-%d %H:%M:%S%z')))"


def transaction_time(col: str) -> str:
    return f"""(CASE
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN {ts_from_canonical(f"{col} || ' 00:00:00+00:00'")}
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN {ts_from_canonical(f"{col} || '+00:00'")}
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
        THEN {ts_from_canonical(f"replace(replace({col}, 'T', ' '), 'Z', '+00:00')")}
    END)"""


def created_time(col: str) -> str:
    return f"""(CASE
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN {ts_from_canonical(f"{col} || ' 00:00:00+00:00'")}
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}')
        THEN {ts_from_canonical(f"substr({col}, 1, 10) || ' ' || substr({col}, 12, 8) || '+00:00'")}
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
        THEN {ts_from_canonical(f"substr({col}, 1, 10) || ' ' || substr({col}, 12, 8) || '+00:00'")}
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}')
        THEN {ts_from_canonical(f"substr({col}, 1, 10) || ' ' || substr({col}, 12)")}
    END)"""


def event_time(col: str) -> str:
    return f"""(CASE
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN {ts_from_canonical(f"{col} || '+00:00'")}
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
        THEN {ts_from_canonical(f"replace(replace({col}, 'T', ' '), 'Z', '+00:00')")}
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}')
        THEN {ts_from_canonical(f"replace({col}, 'T', ' ')")}
    END)"""


def iso_date(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d')::DATE END)"


def utc_day(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000.0) AS INTEGER))"


def utc_month(ts: str) -> str:
    return f"strftime({utc_day(ts)}, '%Y-%m')"


def rnd(x: str, d: int) -> str:
    """Half-to-even rounding on the scaled double."""
    scale = 10 ** d
    return f"(round_even(CAST({x} AS DOUBLE) * {scale}, 0) / {scale} + 0.0)"


def meta(col: str, key: str) -> str:
    return f"json_extract_string(CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' THEN {col} END, '$.{key}')"
