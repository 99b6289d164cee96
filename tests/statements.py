"""Built-in queries and their reference SQL statements (where defined), keyed by query name."""

from inspect import getmodule
from itertools import pairwise

from halfstar.cli import get_available_queries

QUERIES = get_available_queries()
MODULES = list(dict.fromkeys(getmodule(query) for query in QUERIES.values()))

# A query's reference SQL is the *_SQL constant defined directly after it.
SQL_STATEMENTS = {
    name: getattr(module, next_name)
    for module in MODULES
    for name, next_name in pairwise(
        key for key in vars(module) if not key.startswith("_")
    )
    if getmodule(QUERIES.get(name)) is module and next_name.endswith("_SQL")
}
