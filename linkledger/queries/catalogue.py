"""Registry of all queries by name, used by the CLI."""

import inspect

from linkledger.queries import analytics, jobs, live, models, report, steps

QUERIES = {
    name: function
    for module in (report, jobs, live, analytics, models, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
