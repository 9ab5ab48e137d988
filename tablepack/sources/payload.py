"""Running a stored payload query for one period."""

from __future__ import annotations

import logging
import re
import threading
from contextlib import contextmanager

from pyspark.errors import AnalysisException, ParseException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

_DIGITS = re.compile(r"^[0-9]+$")
_NAMED = re.compile(r":period\b")


def fill_placeholders(template: str, period: str) -> str:
    """Put the period text in place of every ``?`` of a stored query.

    Stored queries use ``?`` as a bare text placeholder, so it is replaced as
    text, also inside string literals, exactly like the jobs that wrote them
    expect. Only a digits-only period may be spliced into SQL this way.
    """
    if not _DIGITS.match(period or ""):
        raise ValueError(f"period must be digits only, got {period!r}")
    return template.replace("?", period)


def payload_query(spark: SparkSession, template: str, period: str) -> DataFrame:
    """The payload of a stored job for one period, as a lazy DataFrame.

    ``?`` placeholders are filled in as text; a ``:period`` marker is bound as
    a string parameter, so the period never has to be quoted by hand.
    """
    sql = fill_placeholders(template, period)
    if _NAMED.search(sql):
        return spark.sql(sql, args={"period": period})
    return spark.sql(sql)


def monthly_interface(name: str | None) -> bool:
    """Monthly interfaces carry ``_M_`` in their name; all others are daily."""
    return name is not None and "_M_" in name


def period_for(name: str | None, daily_period: str) -> str:
    """The period a job gets in a daily batch: months use the first six digits."""
    return daily_period[:6] if monthly_interface(name) else daily_period


_quiet_lock = threading.Lock()
_quiet_depth = 0
_quiet_saved = logging.NOTSET


@contextmanager
def expected_analysis_errors():
    """Silence PySpark's error log for analysis failures the caller handles.

    Stored payloads may name tables that no longer exist; callers report that
    as a missing result, so the exception's own error log would only be noise.
    Safe to nest and to use from several threads.
    """
    global _quiet_depth, _quiet_saved
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    with _quiet_lock:
        if _quiet_depth == 0:
            _quiet_saved = logger.level
            logger.setLevel(logging.CRITICAL)
        _quiet_depth += 1
    try:
        yield
    finally:
        with _quiet_lock:
            _quiet_depth -= 1
            if _quiet_depth == 0:
                logger.setLevel(_quiet_saved)


def try_payload_query(spark: SparkSession, template: str, period: str) -> DataFrame | None:
    """The payload for a period, or None when its SQL does not analyse."""
    with expected_analysis_errors():
        try:
            return payload_query(spark, template, period)
        except AnalysisException:
            return None


def _items(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def tables_read(spark: SparkSession, sql: str) -> set[str] | None:
    """Names of all tables that a query reads, wherever they stand, in lower case; None where it is no valid SQL.

    The names come from Spark's own parser: joins, subqueries, set operations
    and definitions by WITH are all followed. A name that WITH defines is no
    table where that definition holds.
    """
    with expected_analysis_errors():
        try:
            plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
        except ParseException:
            return None
    found: set[str] = set()
    todo = [(plan, frozenset())]
    while todo:
        node, defined = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "UnresolvedRelation":
            name = ".".join(_items(node.multipartIdentifier())).lower()
            if name not in defined:
                found.add(name)
        if kind == "UnresolvedWith":
            # A definition sees those before it, and what it covers itself.
            for relation in _items(node.cteRelations()):
                todo.append((relation._2(), defined))
                defined |= {relation._1().lower()}
            todo.append((node.child(), defined))
        else:
            todo += [(child, defined) for child in _items(node.children()) + _items(node.innerChildren())]
    if not found:
        # The parser takes a keyword without its operand for a name, as in SELECT * FROM. Without tables, analysis tells.
        with expected_analysis_errors():
            try:
                spark.sql(f"SELECT * FROM (\n{sql}\n)", args={"period": "0"})
            except AnalysisException:
                return None
    return found
