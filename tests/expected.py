"""Expected job results, computed by a SQL or brute-force reference implementation."""

from chartroom.jobs import JOBS
from tests.bruteforce import catalog, releases, values
from tests.bruteforce.tables import Tables
from tests.support import sql_result

BRUTE_FORCE = {
    name: function
    for module in (catalog, releases, values)
    for name, function in vars(module).items()
    if name in JOBS
}


def expected_rows(data_dir: str, job: str) -> list:
    return (
        list(BRUTE_FORCE[job](Tables(data_dir)))
        if job in BRUTE_FORCE
        else sql_result(data_dir, job)
    )
