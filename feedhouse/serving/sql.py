"""Ad hoc SQL queries over the published warehouse tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame

from feedhouse.errors import InvalidRequestError, WarehouseNotBuiltError
from feedhouse.sources.warehouse import TABLES, Warehouse


def run_query(
    warehouse: Warehouse, sql: str, params: Sequence[Any] | Mapping[str, Any] = ()
) -> DataFrame:
    """Run a single query, binding ``params`` to its ``?`` or ``:name`` placeholders.

    Parameters are never interpolated into the SQL. The query runs as a subquery, where Spark's
    grammar disallows writes, and references published tables by name without leaving temporary
    views in the session. This protects the tables but is not a sandbox for untrusted SQL.
    """
    tables = warehouse.read_available()
    if not tables:
        raise WarehouseNotBuiltError(
            f"no build has published anything in {warehouse.root} yet"
        )
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = sql.rstrip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    args = dict(params) if isinstance(params, Mapping) else list(params)
    try:
        return warehouse.spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{query}\n)", args, **tables
        )
    except ParseException as error:
        raise InvalidRequestError(f"not a single read-only query: {sql}") from error
    except AnalysisException as error:
        relation = (
            (error.getMessageParameters() or {})
            .get("relationName", "")
            .strip("`")
            .lower()
        )
        if relation in TABLES:
            raise WarehouseNotBuiltError(
                f"no build has published {relation} yet"
            ) from error
        raise
