"""Checking a user's SQL before it runs: it may query the given tables, and nothing else.

Spark's own parser turns the statement into a plan. The check reads that plan, not the text, so comments, quoting and
spelling cannot hide anything from it.
"""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

#: What a parsed query may consist of. All else is refused: commands, inserts, scripts, table functions, and what later versions add.
QUERY_PARTS = set("""
    Project Filter UnresolvedHaving Aggregate Join Sort GlobalLimit LocalLimit Offset Distinct Union Except Intersect
    SubqueryAlias UnresolvedSubqueryColumnAliases UnresolvedWith UnresolvedRelation UnresolvedInlineTable OneRowRelation
    WithWindowDefinition UnresolvedPivot Pivot Unpivot Generate Sample PipeOperator UnresolvedHint
""".split())

#: Built-in functions that call Java code by its name.
JAVA_CALLS = {"java_method", "reflect", "try_reflect"}


class RefusedStatement(ValueError):
    """Raised for a statement that does more than query the tables it may read."""


def check_query(spark: SparkSession, statement: str, tables: set[str]) -> None:
    """Raise :class:`RefusedStatement` unless ``statement`` is one query over ``tables`` with built-in functions that stay in Spark.

    ``SELECT`` may come with ``WITH``, set operations, windows and subqueries. Syntax errors are Spark's own.
    """
    built_in = {row[0] for row in spark.sql("SHOW SYSTEM FUNCTIONS").collect()} - JAVA_CALLS
    plans = [*_plans(spark._jsparkSession.sessionState().sqlParser().parsePlan(statement))]
    named = {part._1().lower() for plan in plans if _kind(plan) == "UnresolvedWith" for part in _items(plan.cteRelations())}
    for plan in plans:
        if _kind(plan) not in QUERY_PARTS:
            raise RefusedStatement(f"only queries may run here, not {_kind(plan)}")
        if _kind(plan) == "UnresolvedRelation":
            name = [*_items(plan.multipartIdentifier())]
            if len(name) > 1 or name[0].lower() not in named | tables:
                raise RefusedStatement(f"no table to read here: {'.'.join(name)}")
        for part in _expressions(_items(plan.expressions())):
            if _kind(part) == "ExpressionWithUnresolvedIdentifier":
                raise RefusedStatement("names may not be computed")
            if _kind(part) in ("UnresolvedFunction", "UnresolvedGenerator"):
                name = ".".join(_items(part.nameParts())) if _kind(part) == "UnresolvedFunction" else part.name().funcName()
                if name.lower() not in built_in:
                    raise RefusedStatement(f"function not allowed: {name}")


def _kind(part: JavaObject) -> str:
    return part.getClass().getSimpleName().rstrip("$")


def _items(sequence: JavaObject) -> Iterator:
    return (sequence.apply(i) for i in range(sequence.size()))


def _plans(plan: JavaObject) -> Iterator[JavaObject]:
    """A plan with all its parts, also those of subqueries and WITH clauses."""
    yield plan
    inner = [part._2() for part in _items(plan.cteRelations())] if _kind(plan) == "UnresolvedWith" else []
    for part in (*_items(plan.children()), *_items(plan.subqueries()), *inner):
        yield from _plans(part)


def _expressions(parts: Iterator[JavaObject]) -> Iterator[JavaObject]:
    for part in parts:
        yield part
        yield from _expressions(_items(part.children()))
