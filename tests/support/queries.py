"""Named queries and the reference SQL defined in their modules."""

import inspect

from rollcall.plans.catalog import named_queries

QUERIES = named_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
